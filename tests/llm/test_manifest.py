"""Merkle manifests against trees built whole. All rows are made up; changed texts are changed on purpose."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cartlens.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        found.append(nodes)
    return found


def root_of(rows):
    """Root of all rows, from every source's tree built whole."""
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    ids = {s: sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in order}
    subroots = [levels([leaf(r) for r in ids[s]])[-1][0] for s in order]
    return levels(subroots)[-1][0], dict(zip(order, subroots))


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_proofs_and_versions(spark, block_levels):
    rows = [(i, source, "en", i % 7, f"Line {i}\nand é") for source, n in (("a", 1), ("b", 28), ("é", 3), (None, 4)) for i in range(n)]
    rows += [(None, "b", None, None, None), (5, "b", "xx", 0, ""), (6, "c", "en", 1, "twice"), (6, "c", "en", 1, "twice")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("place", F.lit(1)).withColumn("digest", F.lit("x"))
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    found = manifest.manifest(docs, changed, block_levels).collect()
    root, subroots = root_of(rows)
    assert sorted(r.leaf for r in found) == sorted(map(leaf, rows))
    for r in found:
        assert (r.root, r.subroot) == (root, subroots[r.source])
        assert manifest.folded(r.leaf, [tuple(x) for x in r.path]) == root
    by_leaf = {r.leaf: r for r in found}
    for row in rows:
        tampered = (*row[:4], row[4].replace("\n", "")) if row[0] is not None and row[0] % 2 == 0 else row
        # One row of the table changed; equal rows stand side by side, so either may be the one.
        others = list(rows)
        others.remove(row)
        expected = root if tampered == row else manifest.folded(leaf(tampered), [tuple(x) for x in by_leaf[leaf(row)].path])
        assert by_leaf[leaf(row)].changed_root == expected
        if row[1] == "b" and row[0] == 8:
            assert root_of(others + [tampered])[0] == expected != root


def test_versions_share_untouched_nodes():
    old = manifest.tree([str(i) for i in range(20)], 3)
    new = manifest.with_leaf(old, 3, 10, "changed")
    assert new.digest == manifest.tree([str(i) if i != 10 else "changed" for i in range(20)], 3).digest
    assert new.children[0] is old.children[0] and new.children[1].children[1] is old.children[1].children[1]


def test_empty_and_single(spark):
    assert manifest.manifest(spark.createDataFrame([], DOCS)).count() == 0
    row = (1, "s", "en", 1, "x")
    only = manifest.manifest(spark.createDataFrame([row], DOCS)).first()
    assert only.leaf == only.subroot == only.root == only.changed_root == leaf(row) and only.path == []
