"""Source mixing against a plain allocation and its own promises. All texts are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import mixing

DOCS = "doc_id long, text string, source string"


def made_up(random, sizes, source):
    first = int(random.integers(1 << 40))
    return [(first + i, " ".join(["word"] * int(n)), source) for i, n in enumerate(sizes)]


def plain_targets(words, weights, share, most):
    """Deal out the words by weight, cap, and deal out again what the caps cut off."""
    got = dict.fromkeys(words, 0.0)
    left = min(share, most) * sum(words.values())
    while left > 1e-6:
        open_ = [s for s in words if got[s] < most * words[s] - 1e-9]
        total = sum(weights[s] for s in open_)
        for s in open_:
            got[s] += left * weights[s] / total
        left = sum(max(0.0, got[s] - most * words[s]) for s in words)
        got = {s: min(x, most * words[s]) for s, x in got.items()}
    return got


def test_words_are_runs_between_white_space(spark):
    texts = [None, "", " \n", "a", " a\x0bb\tc ", "é\xa0ü x"]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.count_words(F.col("text"))).collect()
    assert [r[0] for r in found] == [0, 0, 0, 1, 3, 2]


def test_targets_match_repeated_dealing(spark):
    random = np.random.default_rng(3)
    for share in (0.3, 1.5, 2.0):
        words = {f"s{i}": int(n) for i, n in enumerate(random.integers(0, 1000, 9) ** 2)}
        weights = {s: int(w) for s, w in zip(words, random.integers(1, 9, 9))}
        sources = spark.createDataFrame(list(words.items()), "source string, words long")
        found = mixing.targets(sources, spark.createDataFrame(list(weights.items()), "source string, weight int"), share, 2)
        want = plain_targets(words, weights, share, 2)
        for row in found.collect():
            assert row.target == pytest.approx(want[row.source], rel=1e-9, abs=1e-6)


def test_mix_meets_targets_and_repeats(spark):
    random = np.random.default_rng(4)
    rows = made_up(random, random.lognormal(3, 1.5, 400) + 1, "large")
    rows += made_up(random, random.lognormal(3, 1.5, 40) + 1, "small") + made_up(random, [900, 30, 20, 10, 5, 5], None)
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("large", 1.0), ("small", 9.0), (None, 1.0)], "source string, weight double")
    found = mixing.mix(docs, weights, share=0.5).collect()
    assert sorted((r.doc_id, r.text, str(r.source)) for r in found) == sorted((i, t, str(s)) for i, t, s in rows)
    for source in ("large", "small", None):
        part = [r for r in found if r.source == source]
        assert abs(sum(r.words * r.copies for r in part) - part[0].target) <= max(6, 0.01 * part[0].target)
    assert {r.copies for r in found} <= {0, 1, 2}
    again = mixing.mix(docs.repartition(7), weights, share=0.5).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in found}


def test_favoured_documents_are_drawn_more_often(spark):
    docs = spark.createDataFrame([(i, "one two three", "s") for i in range(2000)], DOCS)
    weights = spark.createDataFrame([("s", 1)], "source string, weight int")
    found = mixing.mix(docs, weights, share=0.25, favour=F.when(F.col("doc_id") < 1000, 4).otherwise(1)).collect()
    drawn = [sum(r.copies for r in found if (r.doc_id < 1000) == half) for half in (True, False)]
    assert sum(drawn) == 500 and 370 <= drawn[0] <= 430


def test_odd_rows(spark):
    rows = [(1, None, "s"), (2, "", "s"), (3, "a b", None), (None, "c d", "s")] + [(4, "x y z", "s")] * 6
    docs = spark.createDataFrame(rows, DOCS).withColumn("copies", F.lit("mine")).withColumn("row", F.lit(1)).withColumn("doc", F.lit(2))
    weights = spark.createDataFrame([("s", 1), (None, 1)], "source string, weight int")
    found = mixing.mix(docs, weights, share=1.0)
    assert found.columns == ["doc_id", "text", "source", "row", "doc", "words", "source_words", "target", "copies"]
    assert found.count() == len(rows)
    assert mixing.copied(found).count() == sum(r.copies for r in found.collect())
    part = [r for r in found.collect() if r.source == "s"]
    assert abs(sum(r.words * r.copies for r in part) - part[0].target) <= 3
    assert mixing.mix(docs.limit(0), weights).count() == 0
