"""Quality selection: importance resampling towards texts that people labelled as good.

Two generative models over hashed byte n-grams, one of good texts and one of all texts, give each
text a log importance weight. Adding Gumbel noise and keeping the k highest draws k texts without
replacement, each in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.tables import label_sample, stored
from cartlens.llm.wordhash import pieces

#: Bytes per n-gram and buckets they are hashed to.
GRAM, BUCKETS = 4, 1 << 16
#: Share of the good labelled texts whose weight the number of kept texts is to reach.
KEPT_TARGETS = 0.998


def _grams(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that begins at each byte."""
    code = np.zeros(max(0, len(data) - GRAM + 1), np.uint32)
    for k in range(GRAM):
        code = (code << np.uint32(8)) | data[k : k + len(code)]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def _whole(offsets: np.ndarray, n_grams: int) -> np.ndarray:
    """Which n-grams lie within one text."""
    inside = np.ones(n_grams, bool)
    for k in range(1, GRAM):
        cut = offsets[1:-1] - k
        inside[cut[(cut >= 0) & (cut < n_grams)]] = False
    return inside


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        good = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for at, to, data, offsets in pieces(batch.column(0)):
            grams = _grams(data)
            inside = _whole(offsets, len(grams))
            counts[0] += np.bincount(grams[inside], minlength=BUCKETS)
            of_good = np.repeat(good[at:to], np.diff(offsets))[: len(grams)] & inside
            counts[1] += np.bincount(grams[of_good], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, counts)], ["bucket", "n_all", "n_good"])


def fit(flagged: DataFrame) -> np.ndarray:
    """Log ratio of an n-gram's share in good texts and in all texts, per bucket.

    ``flagged`` has every text, with ``good`` true for the target texts. The counts cover all
    rows; what reaches the driver is one row per bucket.
    """
    counts = flagged.select("text", "good").mapInArrow(_count, "bucket bigint, n_all bigint, n_good bigint")
    sums = counts.groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_good").alias("n_good")).toPandas()
    n_all, n_good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    n_all[sums["bucket"]], n_good[sums["bucket"]] = sums["n_all"], sums["n_good"]
    if not n_good.sum():
        return np.zeros(BUCKETS)
    base = (n_all + 1) / (n_all.sum() + BUCKETS)
    return np.log((n_good + BUCKETS * base) / (n_good.sum() + BUCKETS)) - np.log(base)


def log_weight(ratios: np.ndarray, text: F.Column) -> F.Column:
    """A text's log importance weight: the sum of its n-grams' log ratios."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for _, _, data, offsets in pieces(texts):
            grams = _grams(data)
            totals = np.concatenate([[0.0], np.cumsum(np.where(_whole(offsets, len(grams)), ratios[grams], 0.0))])
            found.append(np.diff(totals[np.minimum(offsets, len(grams))]))
        return pa.array(np.concatenate(found))

    return weigh(text)


def highest(scores: DataFrame, column: str, k: int) -> float:
    """The k-th highest value of a column, by counting ever finer ranges of values."""
    low, high = scores.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return float("inf")
    for _ in range(4):
        width = (high - low) / 4096
        if width <= 0:
            break
        steps = F.least(F.floor((F.col(column) - low) / width), F.lit(4095))
        counts = scores.where(F.col(column).between(low, high)).groupBy(steps.alias("step")).count().collect()
        above = scores.where(F.col(column) > high).count()
        for step, n in sorted(((r["step"], r["count"]) for r in counts), reverse=True):
            above += n
            if above >= k:
                low, high = low + step * width, min(high, low + (step + 1) * width)
                break
        else:
            return low
    return low


def resample(docs: DataFrame, labels: DataFrame, kept_targets: float = KEPT_TARGETS) -> DataFrame:
    """Keep the texts of ``docs`` that importance resampling towards good ones draws.

    ``labels`` (doc_id, quality 0/1) names good texts; as many texts are drawn as have at least
    the weight that the share ``kept_targets`` of the good texts reach. Returns the rows and
    columns of ``docs`` that stay, and ``log_weight``. Null and empty texts have no n-grams and
    weight 0; equal rows share one fate; without good texts all rows stay. Extra columns pass
    through; if one is called ``log_weight`` itself, it stays and the weight is not returned.
    """
    known = label_sample(labels, "quality").select("doc_id", F.col("quality").alias("_quality"))
    flagged = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left")
    # Half of the good texts teach the model, the other half tell what weight good texts reach.
    good, taught = F.coalesce(F.col("_quality") == 1, F.lit(False)), F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    flagged = flagged.withColumn("good", good & taught).withColumn("held", good & ~taught)
    ratios = fit(flagged)
    weight = log_weight(ratios, F.col("text"))
    chance = (F.pmod(F.xxhash64("doc_id", "log_weight"), F.lit(1 << 40)) + 0.5) / F.lit(float(1 << 40))
    drawn = F.col("log_weight") - F.log(-F.log(chance))
    scores = stored(flagged.select("doc_id", "held", weight.alias("log_weight")).withColumn("drawn", drawn), "importance")
    least = scores.where("held").agg(F.percentile_approx("log_weight", F.lit(1 - kept_targets), F.lit(10_000))).first()[0]
    weighed = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), "doc_id", weight.alias("log_weight"))
    if least is not None:
        cut = highest(scores, "drawn", scores.where(F.col("log_weight") >= least).count())
        weighed = weighed.where(drawn >= cut)
    return weighed.select("row.*", *(["log_weight"] if "log_weight" not in docs.columns else []))
