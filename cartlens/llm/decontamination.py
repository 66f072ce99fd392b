"""Benchmark passages in documents: edit distance by the CGK random walk.

The walk reads a passage word by word and, by a random bit per step and word, stays or moves on; it
turns passages a few edits apart into sequences that agree in many places. Hashing a few places,
many times over, brings such windows and benchmark items together, and the exact edit distance
between them decides. Windows are as long as the items and start at every word. An item cut into more
parts than it may have edits keeps one part whole, so windows without any such part cannot be near an
item and are passed over. Items too short for an edit are searched as they are. Text written without
spaces is read character by character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.wordhash import NON_ALNUM, Words, characters_apart, mix, word_pieces

#: Least share of an item's words that a window holds unedited.
SIMILARITY = 0.8
#: Items of fewer words leave no room for an edit and have one key, of all their words.
SHORTEST = 5
#: Independent walks, samples per walk, and places per sample: 48 keys, of which a window that
#: agrees with an item in 40 % of the places shares one with probability 0.9998.
WALKS, SAMPLES, PLACES = 6, 8, 2
#: Items held against all documents at once; more are taken block by block.
BLOCK = 20_000


def walks(windows: np.ndarray, walk: int) -> np.ndarray:
    """The part of each row's CGK sequence that is sampled: two steps per word, zeros after the end."""
    n, length = windows.shape
    ended = np.column_stack([windows, np.zeros(n, np.uint64)])
    at, rows = np.zeros(n, np.int64), np.arange(n)
    out = np.zeros((n, 2 * length), np.uint64)
    for step in range(2 * length):
        word = ended[rows, at]
        out[:, step] = word
        coin = mix(word + np.uint64((walk << 20) + step + 1)) & np.uint64(1)
        at = np.minimum(at + coin.astype(np.int64), length)
    return out


def sample_keys(windows: np.ndarray) -> np.ndarray:
    """One key per row and sample: a hash of the words at a few places of a walk."""
    length, keys = windows.shape[1], []
    if length < SHORTEST:
        whole = np.zeros(len(windows), np.uint64)
        for place in range(length):
            whole = mix(whole * np.uint64(31) + windows[:, place])
        return whole[:, None]
    for walk in range(WALKS):
        sequence = walks(windows, walk)
        places = np.random.default_rng(walk).integers(0, 2 * length, (SAMPLES, PLACES))
        for sample, chosen in enumerate(places):
            key = np.full(len(windows), walk * SAMPLES + sample, np.uint64)
            for place in chosen:
                key = mix(key * np.uint64(31) + sequence[:, place])
            keys.append(key)
    return np.column_stack(keys)


def most_edits(length: int) -> int:
    """Words in which a window may differ from an item of this length."""
    return length - int(np.ceil(SIMILARITY * length))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every ``size`` words in a row."""
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(31) + hashes[k : k + len(runs)])
    return runs


def edit_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Word edit distance between equal rows of two arrays of equal shape."""
    n, length = a.shape
    steps = np.arange(length + 1)
    row = np.tile(steps, (n, 1))
    for i in range(length):
        best = np.minimum(row[:, 1:] + 1, row[:, :-1] + (a[:, i : i + 1] != b))
        best = np.column_stack([np.full(n, i + 1), best])
        row = np.minimum.accumulate(best - steps, axis=1) + steps
    return row[:, -1]


@dataclass
class _Items:
    """Items of one length: their words, and their keys in order."""

    numbers: np.ndarray
    words: np.ndarray
    keys: np.ndarray
    owners: np.ndarray


class LeakFinder:
    """Finds windows near any of a bounded number of items."""

    def __init__(self, texts: list[str | None]) -> None:
        self.lengths: dict[int, _Items] = {}
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for at, _, words in word_pieces(characters_apart(pa.array(texts, pa.string())), NON_ALNUM):
            hashes = words.hashes()
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                if b > a:
                    by_length.setdefault(int(b - a), []).append((at + i, hashes[a:b]))
        for length, items in by_length.items():
            words_of = np.stack([w for _, w in items])
            keys = sample_keys(words_of)
            order = np.argsort(keys.reshape(-1), kind="stable")
            owners = np.repeat(np.arange(len(items)), keys.shape[1])[order]
            self.lengths[length] = _Items(np.array([n for n, _ in items]), words_of, keys.reshape(-1)[order], owners)
        # Parts of items by their size: their hashes, and for each length of item which of them it has.
        self.parts: dict[int, tuple[np.ndarray, dict[int, np.ndarray]]] = {}
        of_length = {length: self._parts(items.words) for length, items in self.lengths.items()}
        for size in {size for size, _ in of_length.values()}:
            same = {length: hashes for length, (s, hashes) in of_length.items() if s == size}
            every = np.unique(np.concatenate(list(same.values())))
            self.parts[size] = every, {length: np.isin(every, hashes) for length, hashes in same.items()}

    @staticmethod
    def _parts(items: np.ndarray) -> tuple[int, np.ndarray]:
        """Size and hashes of one part more than the items, of one length, may have edits."""
        number = most_edits(items.shape[1]) + 1
        size = items.shape[1] // number
        parts = items[:, : number * size].reshape(-1, size)
        return size, np.unique(np.concatenate([run_hashes(part, size) for part in parts]))

    def _starts(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each length of item with the places where windows of that length hold a part of one."""
        for size, (every, by_length) in self.parts.items():
            runs = run_hashes(hashes, size)
            part = np.minimum(np.searchsorted(every, runs), len(every) - 1)
            places = np.flatnonzero(every[part] == runs)
            part = part[places]
            for length, has in by_length.items():
                starts = places[has[part]][:, None] - np.arange(length - size + 1)
                yield length, np.unique(starts[starts >= 0])

    def find(self, words: Words) -> list[tuple[int, int, int, int, int]]:
        """Leaks (text, item, first word, last word + 1, distance), the nearest window of each item."""
        hashes, first, best = words.hashes(), words.first, {}
        row = words.rows()
        last = first[1:][row]
        for length, starts in self._starts(hashes):
            items = self.lengths[length]
            starts = starts[starts + length <= last[starts]]
            for part in np.array_split(starts, len(starts) // 4096 + 1) if len(starts) else []:
                windows = hashes[part[:, None] + np.arange(length)]
                keys = sample_keys(windows)
                low, high = np.searchsorted(items.keys, keys, "left"), np.searchsorted(items.keys, keys, "right")
                pairs = [np.zeros(0, np.int64)]
                while (more := low < high).any():
                    window = np.nonzero(more)[0]
                    pairs.append(np.unique(window * len(items.words) + items.owners[low[more]]))
                    low = low + more
                pair = np.unique(np.concatenate(pairs))
                window, item = pair // len(items.words), pair % len(items.words)
                distance = edit_distances(windows[window], items.words[item])
                for i in np.flatnonzero(distance <= most_edits(length)):
                    start = int(part[window[i]])
                    text = int(row[start])
                    found = int(distance[i]), start - int(first[text]), length
                    key = text, int(items.numbers[item[i]])
                    best[key] = min(best.get(key, found), found)
        return sorted((text, item, start, start + n, d) for (text, item), (d, start, n) in best.items())


def _blocks(items: DataFrame) -> Iterator[tuple[list, LeakFinder]]:
    """Item ids and a finder for each block of items of bounded size."""
    n = -(-items.count() // BLOCK)
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).select("item_id", "text").collect()
        yield [r["item_id"] for r in rows], LeakFinder([r["text"] for r in rows])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) that texts of ``docs`` (doc_id, text) contain.

    Returns one row per document and item with a window of the item's length within its edit
    distance: ``doc_id``, ``item_id``, ``start_word``, ``end_word`` and ``distance`` in words, of
    the nearest such window. Items of fewer than five words are found only unedited; characters of
    scripts without spaces count as words. Null and empty texts hold and make no leaks; repeated rows give
    repeated results; other columns are ignored. Documents never leave the task that reads them.
    """
    schema = "doc_id bigint, item_id bigint, start_word bigint, end_word bigint, distance bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, finder in _blocks(items):

        def scan(batches: Iterator[pa.RecordBatch], ids: list = ids, finder: LeakFinder = finder) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, _, words in word_pieces(characters_apart(batch.column(1)), NON_ALNUM):
                    leaks = finder.find(words)
                    columns = [[batch.column(0)[at + t].as_py() for t, *_ in leaks], [ids[i] for _, i, *_ in leaks]]
                    columns += [[leak[k] for leak in leaks] for k in (2, 3, 4)]
                    names = ["doc_id", "item_id", "start_word", "end_word", "distance"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        found = found.union(docs.select("doc_id", "text").mapInArrow(scan, schema))
    return found


def _is_clean(finder: LeakFinder, text: str) -> F.Column:
    """Whether a text holds none of a block's items."""

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        kept = np.ones(len(texts), bool)
        for at, _, words in word_pieces(characters_apart(texts), NON_ALNUM):
            kept[[at + t for t, *_ in finder.find(words)]] = False
        return pa.array(kept)

    return clean(text)


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item; all columns pass through."""
    for _, finder in _blocks(items):
        docs = docs.where(_is_clean(finder, "text"))
    return docs
