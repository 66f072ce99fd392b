"""Merkle manifest of a dataset: one digest for all rows, with a proof for each.

The rows of a source, in order of their id, are the leaves of a tree in which every run of three
nodes has a parent; the sources' roots are the leaves of a last such tree. Trees are built in
aligned blocks, each small enough for one task, and the blocks' roots are the leaves of the next
stage, until one node is left. Proofs come back down the same stages.

Within a block the tree is persistent: a changed leaf gives a new version, which copies only the
leaf's ancestors and shares all other nodes. From the block's root, a version goes on through the
stages above by the siblings that the block has there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.tables import stored
from cartlens.operators.dense_ids import with_dense_ids

#: Children of a node.
WIDTH = 3
#: Levels of the tree that a block holds above its leaves: 2187 leaves to a block.
BLOCK_LEVELS = 7
#: Columns that a leaf's digest covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Node(NamedTuple):
    """A node of a persistent tree; nodes are never changed, only shared between versions."""

    digest: str
    children: tuple[Node, ...] = ()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(sha256("".join(c.digest for c in children).encode()).hexdigest(), children)


def height(leaves: int) -> int:
    """Levels that a tree of so many leaves has above them."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // WIDTH), levels + 1
    return levels


def tree(leaves: list[str], levels: int) -> Node:
    """The tree over ``leaves`` with so many levels above them; a run of one has a parent too."""
    nodes = [Node(leaf) for leaf in leaves]
    for _ in range(levels):
        nodes = [parent(tuple(nodes[i : i + WIDTH])) for i in range(0, len(nodes), WIDTH)]
    return nodes[0]


def with_leaf(node: Node, levels: int, place: int, leaf: str) -> Node:
    """A version of the tree with another leaf: new ancestors of it, all other nodes shared."""
    if not levels:
        return Node(leaf)
    at, place = divmod(place, WIDTH ** (levels - 1))
    changed = with_leaf(node.children[at], levels - 1, place, leaf)
    return parent(node.children[:at] + (changed,) + node.children[at + 1 :])


def siblings(node: Node, levels: int, place: int) -> list[tuple[str, str]]:
    """Digests before and after the path to a leaf, from the leaf upwards."""
    path = []
    for level in reversed(range(levels)):
        at, place = divmod(place, WIDTH**level)
        before, after = ("".join(c.digest for c in part) for part in (node.children[:at], node.children[at + 1 :]))
        path.append((before, after))
        node = node.children[at]
    return path[::-1]


def folded(digest: str, path: list[tuple[str, str]]) -> str:
    """The root that a node and its siblings up to there lead to."""
    for before, after in path:
        digest = sha256((before + digest + after).encode()).hexdigest()
    return digest


def leaf_digest(row: dict[str, Column]) -> Column:
    """Digest of a row's ``FIELDS``: each as its UTF-8 length, a colon and its value, or - if null."""
    values = [row[c].cast("string") for c in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _block_roots(nodes: DataFrame, most: int) -> DataFrame:
    """The next stage's nodes: (tree, place, nodes, digest), one for each block of ``nodes``."""
    width = WIDTH**most

    def climb(block: pa.Table) -> pa.Table:
        rows = sorted(zip(block["place"].to_pylist(), block["digest"].to_pylist()))
        size = block["nodes"][0].as_py()
        root = tree([digest for _, digest in rows], min(most, height(size)))
        found = [{"tree": block["tree"][0].as_py(), "place": rows[0][0] // width, "nodes": -(-size // width), "digest": root.digest}]
        return pa.Table.from_pylist(found, block.schema)

    columns = nodes.select("tree", "place", "nodes", "digest")
    return columns.groupBy("tree", F.expr(f"place div {width}")).applyInArrow(climb, columns.schema)


def _stages(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes`` and the stages above it, the last having one node for each tree."""
    stages = [nodes]
    while len(stages) == 1 or (stages[-1].agg(F.max("nodes")).first()[0] or 1) > 1:
        stages.append(stored(_block_roots(stages[-1], most), "tree-stage"))
    return stages


_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_ABOVE = "root string, subroot string, path array<struct<before:string,after:string>>"


def _with_paths(nodes: DataFrame, above: DataFrame, most: int) -> DataFrame:
    """Adds to each node what ``above`` (tree, place, root, subroot, path) says of its block.

    Returns ``nodes`` with ``root``, ``subroot``, ``path`` (all siblings up to the root) and
    ``changed_root``, the root of the version in which the node is ``changed``, if it is.
    """

    def descend(block: pa.Table, blocks: pa.Table) -> Iterator[pa.Table]:
        rows = sorted(block.to_pylist(), key=lambda row: row["place"])
        levels = min(most, height(rows[0]["nodes"]))
        root = tree([row["digest"] for row in rows], levels)
        upper = blocks.to_pylist()[0]
        higher = [(x["before"], x["after"]) for x in upper["path"]]
        for place, row in enumerate(rows):
            row.update(root=upper["root"], subroot=upper["subroot"], changed_root=upper["root"])
            row["path"] = [{"before": b, "after": a} for b, a in siblings(root, levels, place) + higher]
            if row["changed"] is not None and row["changed"] != row["digest"]:
                row["changed_root"] = folded(with_leaf(root, levels, place, row["changed"]).digest, higher)
        extra = [("root", pa.string()), ("subroot", pa.string()), ("path", _PATH), ("changed_root", pa.string())]
        return pa.Table.from_pylist(rows, pa.schema(list(block.schema) + [pa.field(*x) for x in extra]))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    blocks = nodes.groupBy("tree", F.expr(f"place div {WIDTH**most}"))
    return blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(descend, f"{fields}, {_ABOVE}, changed_root string")


def manifest(docs: DataFrame, changed_text: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Digest, proof and root of every row of ``docs`` (doc_id, source, lang, n_chars, text).

    Returns one row per row: ``doc_id``, ``source``, ``leaf``, ``subroot`` (of its source), ``root``,
    ``path`` and ``changed_root``. ``path`` lists from the leaf upwards the digests ``before`` and
    ``after`` it under each parent; hashing them together with it, level by level, gives ``root``.
    ``changed_root`` is the root that the same siblings give if the row's text were ``changed_text``,
    an expression on ``docs``; where that is null or not given, it equals ``root``.

    Any field may be null. Within a source rows stand by id, null first, then by digest, so rows that
    repeat an id have a fixed order and equal rows are interchangeable. An empty table gives an empty
    result. Other columns are ignored.
    """
    row = {c: docs[c] for c in FIELDS}
    none = F.lit(None).cast("string")
    changed = none if changed_text is None else F.when(changed_text.isNotNull(), leaf_digest(row | {"text": changed_text}))
    leaves = docs.select(row["doc_id"].alias("doc_id"), row["source"].alias("source"), leaf_digest(row).alias("digest"), changed.alias("changed"))
    placed = with_dense_ids(stored(leaves, "manifest-leaves"), ["source", "doc_id", "digest"], "place", start=0)
    counts = placed.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("nodes"))
    # One row per source.
    trees = stored(counts.withColumn("tree", F.row_number().over(Window.orderBy("first")).cast("long") - 1), "manifest-trees")
    joined = placed.alias("p").join(trees.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
    nodes = joined.select("doc_id", "p.source", "tree", (F.col("place") - F.col("first")).alias("place"), "nodes", "digest", "changed")

    stages = _stages(nodes, block_levels)
    subroots = stages[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees.count()).cast("long").alias("nodes"), "digest")
    upper = _stages(subroots, block_levels)
    path = F.array().cast("array<struct<before:string,after:string>>").alias("path")
    above = upper[-1].select("tree", "place", F.col("digest").alias("root"), none.alias("subroot"), path)
    for stage in reversed(upper[:-1]):
        above = _with_paths(stage.withColumn("changed", none), above, block_levels).select("tree", "place", "root", F.col("digest").alias("subroot"), "path")
    above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "root", "subroot", "path")
    for stage in reversed(stages[1:-1]):
        above = _with_paths(stage.withColumn("changed", none), above, block_levels).select("tree", "place", "root", "subroot", "path")
    found = _with_paths(nodes, above, block_levels)
    return found.select("doc_id", "source", F.col("digest").alias("leaf"), "subroot", "root", "path", "changed_root")
