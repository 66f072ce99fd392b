"""Fill-in-middle texts against regular expressions and by undoing them. All texts are made up."""

import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from cartlens.llm import fill_in_middle
from cartlens.llm.fill_in_middle import WaveletMatrix

PARTS = ["word", "A", "é", "漢字", "😀", " ", "\n", "7", "<", "<P", "S>", "-", "\x00"]


def plain(doc_id, text):
    """The transformation of one text, by plain regular expressions."""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text or "")
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not tokens or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text or ""
    a, b = sorted(d % (len(tokens) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(tokens[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    form = "spm" if draws[3] % 100 < 20 else "psm"
    first = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return len(tokens), form, len(prefix), len(middle), f"{first}<M>{middle}"


def test_ranks_match_counting():
    random = np.random.default_rng(5)
    for n in (0, 1, 63, 64, 65, 1000):
        values = random.integers(0, 8, n).astype(np.uint8)
        matrix, ends = WaveletMatrix(values, 3), np.arange(n + 1)
        for value in range(8):
            assert matrix.rank(value, ends).tolist() == [int((values[:end] == value).sum()) for end in ends]


def test_matches_regular_expressions_and_can_be_undone(spark):
    random = np.random.default_rng(6)
    rows = [(i, "".join(PARTS[k] for k in random.integers(0, len(PARTS), random.integers(0, 30)))) for i in range(600)]
    rows += [(600, None), (601, ""), (None, "no id"), (602, "long é " * 200_000), (603, "has <M> in it"), (1, "again"), (1, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("x"))
    found = fill_in_middle.fill_in_middle(docs).withColumn("text", fill_in_middle.restored(F.col("form"), F.col("output"))).collect()
    assert sorted(((str(r[0]), *map(str, r[1:6])) for r in found)) == sorted((str(i), *map(str, plain(i, t))) for i, t in rows)
    assert sorted(r.text for r in found) == sorted(t or "" for _, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
