"""Top-k selection with a deterministic tie-break.

``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps its own k best rows
and only those reach the final merge, so the cost does not grow with the group count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The k rows with the largest ``measure``; ties broken by ``keys`` ascending, NULLs last."""
    order = [F.desc_nulls_last(measure)] + [F.asc_nulls_last(c) for c in keys]
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int = 10, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order``, a repeatable choice (ascending, NULLs last)."""
    if order:
        df = df.orderBy(*[F.asc_nulls_last(c) for c in order])
    return df.limit(n)


def sort_bounded(df: DataFrame, *order) -> DataFrame:
    """Sort a result whose size is bounded by its grouping domain (e.g. 24 hours of a day).

    Such a result is gathered into one partition and sorted there, which skips the sampling
    job and range shuffle of a global sort. Use only where the bound is structural.
    """
    return df.coalesce(1).sortWithinPartitions(*order)
