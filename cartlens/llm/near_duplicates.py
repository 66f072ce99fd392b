"""Near-duplicate documents: b-bit MinHash signatures joined by a multi-index.

A text's signature has one short symbol per hash function; texts of similarity J share about that
share of them. The signature is split into chunks, and every chunk enters the index once per set of
symbols that may differ in it. By the pigeonhole principle, texts whose signatures differ in fewer
places than all chunks allow together then meet under some key. Every link is confirmed on the full
sets of shingles.

Texts with the same set are one class from the start. In each key's group, classes are first held
against the best connected one; only classes outside its component are held against all others
there, so that a group of many copies costs about as many comparisons as it has members. A sketch of
each set, whose bits tell whether an odd number of shingles fell on them, bounds from below how many
shingles two sets do not share, and rules out most of those comparisons without losing a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.components import components
from cartlens.llm.tables import stored
from cartlens.llm.wordhash import SPACES, Words, mix, word_pieces

#: Chunks of a signature, symbols per chunk, bits per symbol, and symbols that may differ per chunk.
CHUNKS, SYMBOLS, BITS, ERRORS = 7, 5, 12, 1
#: Most of the signature's parity bits that may differ between texts compared outside a component.
#: At similarity 0.8 their number is 3.5 on average, with a standard deviation of 1.8.
PARITY_ERRORS = 13
#: Words of 64 bits in the sketch of a set.
SKETCH = 4

_FACTORS = mix(np.arange(1, CHUNKS * SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words.

    A text of fewer words has one shingle, all of it; a text without words has none.
    """
    hashes, first = words.hashes(), words.first
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        runs = mix(runs + hashes[k : k + len(runs)])
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            found.append(np.unique(runs[a : b - width + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole + h)
            found.append(whole)
    return found


def set_hash(values: np.ndarray) -> np.uint64:
    """One hash for a set of shingles; equal sets have equal hashes."""
    return mix(np.array([np.add.reduce(mix(values), dtype=np.uint64) + np.uint64(len(values))]))[0]


def _rows(matrix: np.ndarray) -> pa.Array:
    n, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(matrix.reshape(-1).view(np.int64)))


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in word_pieces(batch.column(1), SPACES):
                sets = shingle_sets(words, width)
                sizes = np.array([len(s) for s in sets])
                some = np.flatnonzero(sizes)
                chunks = np.zeros((len(sets), CHUNKS), np.uint64)
                parity = np.zeros(len(sets), np.uint64)
                sketch = np.zeros((len(sets), SKETCH), np.uint64)
                if len(some):
                    joined, begins = np.concatenate(sets), (np.cumsum(sizes) - sizes)[some]
                    for k, factor in enumerate(_FACTORS):
                        symbol = mix(np.minimum.reduceat(joined * factor, begins)) & np.uint64((1 << BITS) - 1)
                        chunks[some, k // SYMBOLS] |= symbol << np.uint64(BITS * (k % SYMBOLS))
                        parity[some] |= (symbol & np.uint64(1)) << np.uint64(k)
                    place = joined >> np.uint64(32)
                    for k in range(SKETCH):
                        bit = (place // np.uint64(64) % np.uint64(SKETCH) == k).astype(np.uint64) << (place % np.uint64(64))
                        sketch[some, k] = np.bitwise_xor.reduceat(bit, begins)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, to - at),
                        batch.column(2).slice(at, to - at),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array([set_hash(s) for s in sets], np.uint64).view(np.int64)),
                        _rows(chunks),
                        pa.array(parity.view(np.int64)),
                        _rows(sketch),
                    ],
                    ["doc_id", "digest", "n_shingles", "class", "chunks", "parity", "sketch"],
                )

    return sign


def _sets(width: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in word_pieces(batch.column(1), SPACES):
                wanted = batch.column(0).slice(at, to - at).to_pylist()
                sets = {c: s for c, s in zip(wanted, shingle_sets(words, width)) if int(set_hash(s).astype(np.int64)) == c}
                if not sets:
                    continue
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets.values()])])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(list(sets), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(list(sets.values())).view(np.int64))),
                    ],
                    ["class", "shingles"],
                )

    return collect


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    first = sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    similar = 100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)
    return pairs.join(first, "a").join(second, "b").where(similar).select("a", "b")


def _row_id(digest: F.Column) -> F.Column:
    """What finds a row's text again: its id or, without one, the digest of its text."""
    return F.coalesce(F.col("doc_id"), digest)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by near-equal texts.

    Links rows of ``docs`` (doc_id, text) whose sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``class`` (equal for equal sets) and ``component_id``, the least doc_id
    reachable by links. Null and empty texts have no shingles and link with nothing, so their
    component is their own id; rows that repeat an id are judged by their own texts; other columns
    are ignored.
    """
    return _grouped(docs, width, percent).select("doc_id", "n_shingles", "class", "component_id")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The rows of ``near_duplicates`` with the ``digest`` of their text and their ``group``, null without shingles."""
    signs = "doc_id bigint, digest bigint, n_shingles bigint, class bigint, chunks array<bigint>, parity bigint, sketch array<bigint>"
    signed = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).mapInArrow(_signatures(width), signs), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.min(_row_id(F.col("digest"))).alias("row_id"), F.min("n_shingles").alias("n"), F.min("parity").alias("parity"),
        *(F.min(F.col("chunks")[k]).alias(f"chunk_{k}") for k in range(CHUNKS)),
        *(F.min(F.col("sketch")[k]).alias(f"sketch_{k}") for k in range(SKETCH)),
    )
    classes = stored(classes, "classes")

    masks = [
        (1 << BITS * SYMBOLS) - 1 - sum(((1 << BITS) - 1) << BITS * k for k in differ)
        for differ in combinations(range(SYMBOLS), ERRORS)
    ]
    keys = F.array(*(
        F.xxhash64(F.lit(c * len(masks) + m), F.col(f"chunk_{c}").bitwiseAND(F.lit(mask)))
        for c in range(CHUNKS) for m, mask in enumerate(masks)
    ))
    index = classes.select(F.posexplode(keys).alias("place", "key"), "class")
    shared = index.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    index = stored(index.join(shared, "key"), "shared-keys")

    # The class that meets most others is the hub of its groups.
    met = index.groupBy("class").agg(F.sum("members").alias("met"))
    hubs = index.join(met, "class").groupBy("key").agg(F.max_by("class", F.struct("met", "class")).alias("hub"))
    index = stored(index.join(hubs, "key").drop("members"), "hub-keys")

    wanted = index.select("class").distinct().join(classes, "class").select("row_id", "class")
    texts = docs.select(_row_id(F.xxhash64("text")).alias("row_id"), "text").join(wanted, "row_id").select("class", "text")
    sets = texts.mapInArrow(_sets(width), "class bigint, shingles array<bigint>")
    sets = stored(sets.dropDuplicates(["class"]), "shingle-sets")

    pairs = index.where("class != hub").select(F.col("class").alias("a"), F.col("hub").alias("b")).distinct()
    links = stored(_confirmed(pairs, sets, percent), "hub-links")

    group = components(links).withColumnRenamed("component", "group")
    of_class = group.select(F.col("node").alias("class"), "group")
    of_hub = group.select(F.col("node").alias("hub"), F.col("group").alias("hub_group"))
    placed = index.join(of_class, "class", "left").join(of_hub, "hub", "left").select(
        "key", "place", "class", F.coalesce("group", "class").alias("group"), F.coalesce("hub_group", "hub").alias("hub_group")
    )
    placed = stored(placed, "placed-keys")
    outside = F.col("group") != F.col("hub_group")
    placed = placed.join(placed.where(outside).select("key").distinct(), "key", "left_semi")
    placed = stored(placed.join(classes.drop("doc_id", "row_id"), "class"), "open-keys")
    traits = [c for c in placed.columns if c not in ("key", "place", "hub_group")]
    a = placed.where(outside).select("key", "place", *(F.col(c).alias(f"a_{c}") for c in traits))
    b = placed.select("key", *(F.col(c).alias(f"b_{c}") for c in traits))

    def differing(trait: str) -> F.Column:
        return F.col(f"a_{trait}").bitwiseXOR(F.col(f"b_{trait}"))

    unshared = sum(F.bit_count(differing(f"sketch_{k}")) for k in range(SKETCH))
    # A pair that meets under several keys is taken at the first.
    first = F.coalesce(*(
        F.when(differing(f"chunk_{c}").bitwiseAND(F.lit(mask)) == 0, F.lit(c * len(masks) + m))
        for c in range(CHUNKS) for m, mask in enumerate(masks)
    ))
    near = (
        (F.col("a_group") != F.col("b_group"))
        & (100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
        & (F.bit_count(differing("parity")) <= PARITY_ERRORS)
        & ((100 + percent) * unshared <= (100 - percent) * (F.col("a_n") + F.col("b_n")))
        & (first == F.col("place"))
    )
    rest = a.join(b, "key").where(near).select(F.least("a_class", "b_class").alias("a"), F.greatest("a_class", "b_class").alias("b")).distinct()
    links = links.union(_confirmed(rest, sets, percent))

    found = components(links)
    linked = classes.join(found, classes["class"] == found["node"]).select("class", "component", "doc_id")
    lowest = linked.groupBy("component").agg(F.min("doc_id").alias("lowest"))
    linked = linked.join(lowest, "component").select("class", "component", "lowest")
    ids = classes.select("class", "doc_id").join(linked, "class", "left")
    ids = ids.select("class", F.coalesce("component", "class").alias("group"), F.coalesce("lowest", "doc_id").alias("component_id"))
    ids = stored(ids, "class-components")
    return signed.join(ids, "class", "left").select(
        "doc_id", "digest", "n_shingles", "class", "group",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but one row of each group; columns pass through.

    A row of the least id stays; rows without an id come last. Rows are told apart by id and text,
    so one that shares its id with a copy stays if its own text is no copy. Of rows that repeat both,
    one stays, whichever it is. Rows without words belong to no group and all stay.
    """
    rows = _grouped(docs, width, percent).where("group is not null").groupBy("group", "doc_id", "digest").agg(F.count("*").alias("n"))
    rows = stored(rows, "grouped-rows")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    first = rows.groupBy("group").agg(F.min(order).alias("first"))
    stays = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.digest") == F.col("digest"))
    marked = rows.join(first, "group").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "n", stays.alias("stays"))
    marked = stored(marked.where("n > 1 or not stays"), "repeated-rows")

    def same(other: DataFrame) -> F.Column:
        return docs["doc_id"].eqNullSafe(other["_id"]) & (F.xxhash64(docs["text"]) == other["_digest"])

    repeated = marked.where("stays")
    whole = F.struct(*(docs[f"`{c}`"] for c in docs.columns))
    once = docs.join(repeated, same(repeated)).groupBy(repeated["_id"], repeated["_digest"]).agg(F.first(whole).alias("row")).select("row.*")
    return docs.join(marked, same(marked), "left_anti").union(once)
