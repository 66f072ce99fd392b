"""Approximate nearest neighbours by inner product: an NN-descent graph and greedy search on it.

Random projection trees give every vector first neighbours. In each descent step, the neighbours
of a vector are held against each other, which shows every vector the neighbours of its
neighbours, in both directions; the best stay. A search starts at a query's own neighbours and
follows the graph from the best found. All steps are joins of bounded lists; vectors travel as
single-precision copies, scaled by one power of two for the whole table so that products stay in range,
and the last candidates are ranked by the original ones.

Equal vectors are one point of the graph, or they would fill each other's lists and cut themselves off.
Where vectors have no structure that a graph could follow, a search misses some neighbours, so a check
holds every query against all vectors and adds those that beat what the search found. The check's
time grows with queries times vectors, at a few billion products a second and core.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.tables import stored
from cartlens.operators.block_products import MATCHES, largest_products, matrix

#: Neighbours per vector in the graph, trees and leaf size for the first ones.
DEGREE, TREES, LEAF = 32, 6, 200
#: Best others each member of a neighbourhood tells, and the share of new neighbours below which the
#: descent ends.
TOLD, LEAST_NEW = 16, 0.02
#: Best candidates a search keeps, how many of them it goes on from, and steps along the graph.
POOL, ONWARD, HOPS = 96, 64, 3
#: Vectors that one task builds a tree over; a larger partition makes several trees.
TREE_VECTORS = 1 << 15

#: Scored pairs as three arrays of one length: ids, scores, others.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _top(pairs: Pairs, most: int) -> Pairs:
    """For each id its best ``most`` distinct others, in order of ids and falling scores."""
    ids, scores, others = pairs
    order = np.lexsort((others, ids))
    ids, scores, others = ids[order], scores[order], others[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (others[1:] != others[:-1])
    ids, scores, others = ids[new], scores[new], others[new]
    order = np.lexsort((others, -scores, ids))
    rank = np.arange(len(ids)) - np.searchsorted(ids, ids)
    order = order[rank < most]
    return ids[order], scores[order], others[order]


def _lists(pairs: Pairs) -> pa.RecordBatch:
    """One row per id; ``pairs`` come in order of ids."""
    ids, scores, others = pairs
    once, first = np.unique(ids, return_index=True)
    hits = pa.StructArray.from_arrays([pa.array(scores, pa.float32()), pa.array(others, pa.int64())], ["score", "other"])
    ends = pa.array(np.append(first, len(ids)), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(once, pa.int64()), pa.ListArray.from_arrays(ends, hits)], ["id", "found"])


def _joined(parts: list[Pairs]) -> Pairs:
    return tuple(np.concatenate(x) for x in zip(*parts))


def _within(ids: np.ndarray, vectors: np.ndarray, most: int) -> Pairs:
    """For each vector of a group, the best others of the group."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    most = min(most, len(ids) - 1)
    best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
    return np.repeat(ids, most), np.take_along_axis(scores, best, 1).reshape(-1), ids[best].reshape(-1)


def _trees(tree: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if not held or (batch is not None and sum(map(len, held)) < TREE_VECTORS):
                continue
            ids = np.concatenate([b.column(0).to_numpy() for b in held])
            vectors = np.concatenate([matrix(b.column(1)) for b in held if len(b)])
            held, random, open_ = [], np.random.default_rng(tree), [np.arange(len(ids))]
            while open_:
                part = open_.pop()
                if len(part) > LEAF:
                    side = vectors[part] @ random.standard_normal(vectors.shape[1]).astype(np.float32)
                    order = part[np.argsort(side, kind="stable")]
                    open_ += [order[: len(order) // 2], order[len(order) // 2 :]]
                elif len(part) > 1:
                    yield _lists(_top(_within(ids[part], vectors[part], DEGREE), DEGREE))

    return build


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hold the members of each group (centre, id, vector), which come in a row, against each other."""
    rest = None
    for batch in chain(batches, [None]):
        table = batch if rest is None else rest if batch is None else pa.concat_batches([rest, batch])
        if table is None or not len(table):
            continue
        centres = table.column(0).to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(centres)) + 1).tolist(), len(centres)]
        if batch is not None:
            rest = table.slice(bounds[-2])
            bounds = bounds[:-1]
        if len(bounds) < 2:
            continue
        ids, vectors = table.column(1).to_numpy(), matrix(table.column(2).slice(0, bounds[-1]))
        told = [_within(ids[a:b], vectors[a:b], TOLD) for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1]
        if told:
            yield _lists(_top(_joined(told), DEGREE))


def _merged(most: int):
    """Merge lists of the same id, which come in a row; holds no more than a batch and one list."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            lists = batch.column(1)
            hits = lists.flatten()
            ids = np.repeat(batch.column(0).to_numpy(), lists.value_lengths().to_numpy())
            pairs = ids, hits.field("score").to_numpy(), hits.field("other").to_numpy()
            best = _top(pairs if rest is None else _joined([rest, pairs]), most)
            if len(best[0]):
                last = np.searchsorted(best[0], best[0][-1])
                rest = tuple(x[last:] for x in best)
                if last:
                    yield _lists(tuple(x[:last] for x in best))
        if rest is not None:
            yield _lists(rest)

    return merge


def _best(lists: DataFrame, most: int) -> DataFrame:
    """Merge the lists of each id and keep its best others."""
    return lists.repartition("id").sortWithinPartitions("id").mapInArrow(_merged(most), MATCHES)


def neighbour_graph(points: DataFrame) -> DataFrame:
    """The graph over ``points`` (id, copy): each id with its ``DEGREE`` best others found."""
    parts = max(1, points.count() // TREE_VECTORS)
    lists = None
    for tree in range(TREES):
        dealt = points.repartition(parts, F.xxhash64("id", F.lit(tree)))
        found = dealt.mapInArrow(_trees(tree), MATCHES)
        lists = found if lists is None else lists.union(found)
    graph = stored(_best(lists, DEGREE), "neighbours")
    new_share = 1.0
    while new_share > LEAST_NEW:
        members = F.explode(F.array_append(F.transform("found", lambda x: x["other"]), F.col("id")))
        edges = graph.select(F.col("id").alias("centre"), members.alias("id")).join(points, "id").select("centre", "id", "copy")
        seen = edges.repartition("centre").sortWithinPartitions("centre").mapInArrow(_descend, MATCHES)
        last = graph.select("id", F.col("found.other").alias("last"))
        graph = stored(_best(graph.union(seen), DEGREE), "neighbours")
        new = F.size(F.array_except("found.other", "last"))
        new_share = graph.join(last, "id").agg(F.sum(new) / F.sum(F.size("found"))).first()[0] or 0.0
    return graph


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score candidates (query, id, copy, query_copy); a batch gives each query its best ones."""
    for batch in batches:
        if len(batch):
            scores = np.einsum("ij,ij->i", matrix(batch.column(2)), matrix(batch.column(3)))
            yield _lists(_top((batch.column(0).to_numpy(), scores, batch.column(1).to_numpy()), POOL))


def _copies(largest: float):
    """Single-precision copies of vectors, divided by ``largest``."""

    @F.arrow_udf(T.BinaryType())
    def copy(vectors: pa.Array) -> pa.Array:
        return pa.array([(np.array(v.as_py(), np.float64) / largest).astype(np.float32).tobytes() for v in vectors], pa.binary())

    return copy


def nearest(vectors: DataFrame, is_query: F.Column, k: int) -> DataFrame:
    """The ``k`` nearest other vectors of each query, by largest inner product.

    ``vectors`` has (vec_id, embedding); ``is_query`` picks the rows to search for. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the original
    vectors in double precision; ties go to the smaller id. Vectors that are null, empty or zero,
    or hold a null or non-finite component, take no part, nor do rows without an id; of rows that
    repeat an id one takes part. Fewer than ``k`` others are all returned.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    once = stored(vectors.where(usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    largest = once.agg(F.max(F.array_max(F.transform("embedding", F.abs)))).first()[0] or 1.0
    # No query needs more than k + 1 copies of a vector, as one of them may be the query itself.
    copy_no = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = once.withColumn("copy_no", copy_no).where(F.col("copy_no") <= k + 1)
    distinct = few.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.array_sort(F.collect_list("vec_id")).alias("ids"))
    points = stored(distinct.withColumn("copy", _copies(2.0 ** np.frexp(float(largest))[1])("embedding")), "points")
    copies = points.select("id", "copy")
    graph = neighbour_graph(copies)

    asked = stored(once.where(is_query).join(points, "embedding").select(F.col("vec_id").alias("query_id"), "id"), "queries")
    queries = copies.join(asked, "id", "left_semi").select(F.col("id").alias("query"), F.col("copy").alias("query_copy"))
    pool = graph.join(queries.select(F.col("query").alias("id")), "id").select("id", "found")
    onward = graph.select(F.col("id").alias("at"), F.transform("found", lambda x: x["other"]).alias("next"))
    for _ in range(HOPS):
        at = pool.select(F.col("id").alias("query"), F.explode(F.slice(F.transform("found", lambda x: x["other"]), 1, ONWARD)).alias("at"))
        new = at.join(onward, "at").select("query", F.explode("next").alias("id")).where("query != id").distinct()
        scored = new.join(copies, "id").join(queries, "query").select("query", "id", "copy", "query_copy").mapInArrow(_scored, MATCHES)
        pool = stored(_best(pool.union(scored), POOL), "search")

    # The check also finds the query's own vector, whose other copies are neighbours too.
    bounds = queries.select(F.col("query").alias("id"), F.col("query_copy").alias("vector")).join(
        pool.select("id", F.get("found", F.lit(k))["score"].alias("reached")), "id", "left"
    )
    least = F.coalesce("reached", F.lit(float("-inf")))
    missed = largest_products(bounds, copies.withColumnRenamed("copy", "vector"), F.lit(k + 1), least)
    pool = _best(pool.union(missed), max(POOL, 2 * k))

    exact = F.aggregate(
        F.zip_with("embedding", "of_query", lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda a, x: a + x
    )
    last = pool.select(F.col("id").alias("query"), F.explode(F.transform("found", lambda x: x["other"])).alias("id"))
    scored = last.join(points.select("id", "embedding", "ids"), "id").join(
        points.select(F.col("id").alias("query"), F.col("embedding").alias("of_query")), "query"
    ).select("query", F.struct((-exact).alias("cost"), "id", "ids").alias("hit"))
    ranked = scored.groupBy("query").agg(F.slice(F.array_sort(F.collect_list("hit")), 1, k + 1).alias("hits"))
    named = F.flatten(F.transform("hits", lambda x: F.transform(x["ids"], lambda i: F.struct(x["cost"].alias("cost"), i.alias("vec_id")))))
    near = ranked.select(F.col("query").alias("id"), F.slice(F.array_sort(named), 1, k + 1).alias("hits"))
    others = F.slice(F.filter("hits", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    rows = asked.join(near, "id").select("query_id", F.posexplode(others).alias("position", "hit"))
    return rows.select("query_id", (F.col("position") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.cost")).alias("score"))
