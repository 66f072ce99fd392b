"""Frequent items in one bounded-memory pass (Misra-Gries summaries).

Each task keeps at most ``capacity`` counters: it adds each Arrow batch's exact counts to its
counters and, when more than ``capacity`` keys are held, subtracts the (capacity+1)-th largest
count from all of them and drops those at or below zero. A key's counter then undercounts it
by at most (rows seen) / (capacity + 1). The per-task summaries (``capacity`` rows each) are
added up by key in Spark; the sum undercounts any key by at most V / (capacity + 1), V being
all rows. Memory per task is bounded by the capacity and the batch size, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NULL = "\u0000null"  # stands for a NULL key inside a task
_TOTAL = "\u0000total"  # carries the task's row count


def _summaries(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            keys = batch["k"].fillna(_NULL)
            seen += len(keys)
            counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"k": counters.index.astype(str), "n": counters.values.astype("int64")})
        out = pd.concat([out, pd.DataFrame({"k": [_TOTAL], "n": [seen]})], ignore_index=True)
        yield out

    return summarise


def frequent_items(df: DataFrame, key: str, min_share: float, capacity: int = 2000) -> DataFrame:
    """Keys whose estimated share of rows is at least ``min_share``, with estimated counts.

    Estimates are lower bounds within V / (capacity + 1) of the exact count.
    """
    if capacity * min_share < 1:
        raise ValueError("capacity must be at least 1 / min_share so every hit can be reported")
    keyed = df.select(F.col(key).cast("string").alias("k"))
    summary = keyed.mapInPandas(_summaries(capacity), schema="k string, n long")
    merged = summary.groupBy("k").agg(F.sum("n").alias("n"))
    # Estimates sum to at most V, so at most 1/min_share keys can reach min_share * V, and all
    # of them rank among the capacity + 1 largest merged counts, next to the total row (the
    # largest of all). A distributed top-k keeps that bounded set; the window runs over it.
    top = merged.orderBy(F.desc("n"), F.asc("k")).limit(capacity + 1)
    total = F.max(F.when(F.col("k") == _TOTAL, F.col("n"))).over(Window.partitionBy())
    with_total = top.withColumn("_v", total).filter(F.col("k") != _TOTAL)
    hits = with_total.filter(F.col("n") >= F.lit(min_share) * F.col("_v"))
    value = F.when(F.col("k") != _NULL, F.col("k")).cast(df.schema[key].dataType)
    return hits.select(value.alias(key), F.col("n").alias("count"))
