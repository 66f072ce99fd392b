"""Largest inner products of two tables of vectors, block by block.

Both tables are dealt into blocks of a bounded number of vectors, and every two blocks meet in a
task of their own. A task holds two blocks and a strip of their products, whatever the size of the
tables, and returns a few matches for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors in a block, and products that a task holds at once.
BLOCK, PRODUCTS = 1 << 14, 1 << 23

MATCHES = "id bigint, found array<struct<score:float,other:bigint>>"


def matrix(column: pa.Array) -> np.ndarray:
    """The single-precision vectors of a binary column without nulls, as rows of a matrix."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(np.float32)
    return values.reshape(len(column), -1)


def _meet(queries: pa.Table, targets: pa.Table) -> pa.Table:
    """For each query of a block its best ``most`` targets of another that reach its ``least`` product."""
    lists = pa.table({"id": pa.array([], pa.int64()), "found": pa.array([], pa.list_(pa.struct([("score", pa.float32()), ("other", pa.int64())])))})
    if not len(queries) or not len(targets):
        return lists
    targets, queries = targets.sort_by("id").combine_chunks(), queries.sort_by("most").combine_chunks()
    others = targets["id"].to_numpy()
    of_targets = matrix(pa.concat_arrays(targets["vector"].chunks)).astype(np.float64).T
    of_queries = matrix(pa.concat_arrays(queries["vector"].chunks)).astype(np.float64)
    ids, mosts, leasts = (queries[c].to_numpy() for c in ("id", "most", "least"))
    # ``least`` may come from single-precision products, which are off by this share of the lengths.
    slack = 1e-5 * np.linalg.norm(of_queries, axis=1) * np.linalg.norm(of_targets, axis=0).max()
    found, strip = [lists], max(1, PRODUCTS // len(others))
    for at in range(0, len(ids), strip):
        part = slice(at, at + strip)
        products, most, floor = of_queries[part] @ of_targets, mosts[part], leasts[part] - slack[part]
        many = np.flatnonzero((products >= floor[:, None]).sum(axis=1) > most)
        if len(many):
            # As many of some targets reach this floor as are wanted, so the best of all do too.
            wanted = min(int(most.max()), len(others))
            some = products[many, :: min(8, len(others) // wanted)]
            last = some.shape[1] - wanted
            floor[many] = np.maximum(floor[many], np.partition(some, last, axis=1)[:, last])
        row, column = np.nonzero(products >= floor[:, None])
        order = np.lexsort((column, -products[row, column], row))
        row, column = row[order], column[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < most[row]
        row, column = row[kept], column[kept]
        once, first = np.unique(row, return_index=True)
        scores = pa.array(products[row, column].astype(np.float32))
        hits = pa.StructArray.from_arrays([scores, pa.array(others[column])], ["score", "other"])
        ends = pa.array(np.append(first, len(row)), pa.int32())
        found.append(pa.table({"id": ids[part][once], "found": pa.ListArray.from_arrays(ends, hits)}))
    return pa.concat_tables(found)


def largest_products(queries: DataFrame, targets: DataFrame, most: Column, least: Column, blocks: tuple[int, int] = (BLOCK, BLOCK)) -> DataFrame:
    """For each query and block of ``targets``, its matches with the largest inner products: (id, found).

    Both tables have ``id`` and ``vector``, the bytes of single-precision components. A block gives a query at
    most ``most`` matches, ties going to smaller ids, and none with a product clearly below ``least``.
    ``blocks`` has the numbers of queries and of targets in a block.
    """
    parts = [max(1, -(-x.count() // block)) for x, block in zip((queries, targets), blocks)]
    own = [F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in parts]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in parts]
    asked = queries.select("id", "vector", most.cast("long").alias("most"), least.cast("double").alias("least"), own[0].alias("row"), every[1].alias("column"))
    held = targets.select("id", "vector", own[1].alias("column"), every[0].alias("row"))
    return asked.groupBy("row", "column").cogroup(held.groupBy("row", "column")).applyInArrow(_meet, MATCHES)
