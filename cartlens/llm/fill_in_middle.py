"""Fill-in-middle transformation: texts cut into prefix, middle and suffix, the middle moved last.

Cuts fall between tokens, a token being a run of letters or any other single character. The UTF-8
bytes of many texts together form one sequence of character classes, held in a wavelet matrix. Two
of the classes begin a token, so their ranks add up to the number of tokens before any place, and
bisection on that number finds the place of a given token. All texts of a batch are counted and cut
in the same few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.wordhash import pieces

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, those left plain; of 100 others, those with the suffix first.
PLAIN, SUFFIX_FIRST = 10, 20

#: Character classes of bytes: inside a character, later letter of a run, first letter, other character.
INSIDE, LETTER, FIRST_LETTER, OTHER = range(4)
_CLASS = np.full(256, OTHER, np.uint8)
_CLASS[0x80:0xC0] = INSIDE
_CLASS[65:91] = _CLASS[97:123] = LETTER


class WaveletMatrix:
    """A sequence of small numbers that counts any of them before any place in constant time."""

    def __init__(self, values: np.ndarray, bits: int) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        for bit in reversed(range(bits)):
            ones = (values >> bit & 1).astype(bool)
            words = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before, len(ones) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """How often ``value`` stands before each of ``ends``."""
        starts = np.zeros_like(ends)
        for level, (words, before, zeros) in enumerate(self.levels):
            one = value >> (len(self.levels) - 1 - level) & 1
            starts, ends = (self._moved(x, words, before, zeros, one) for x in (starts, ends))
        return ends - starts

    @staticmethod
    def _moved(places: np.ndarray, words: np.ndarray, before: np.ndarray, zeros: int, one: int) -> np.ndarray:
        """Where the places of one level lie in the next, ones coming after all zeros."""
        part = words[places >> 6] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1))
        ones = before[places >> 6] + np.bitwise_count(part)
        return zeros + ones if one else places - ones


def _classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    classes = _CLASS[data]
    first = classes == LETTER
    edges = offsets[:-1][offsets[:-1] < len(data)]
    at_edge = first[edges]
    first[1:] &= classes[:-1] != LETTER
    first[edges] = at_edge
    classes[first] = FIRST_LETTER
    return classes


def cut_texts(data: np.ndarray, offsets: np.ndarray, draws: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, byte places of both cuts, and characters before each, of consecutive UTF-8 texts.

    ``draws`` are two random numbers per text; modulo the number of cuts a text allows, the smaller
    gives the first cut and the larger the second. Returns (tokens, first, second, characters), the
    last with one row for the text's start and each cut.
    """
    matrix = WaveletMatrix(_classes(data, offsets), 2)

    def tokens_before(places: np.ndarray) -> np.ndarray:
        return matrix.rank(FIRST_LETTER, places) + matrix.rank(OTHER, places)

    starts, ends = offsets[:-1], offsets[1:]
    earlier = tokens_before(starts)
    n = tokens_before(ends) - earlier
    a, b = (draw % (n + 1) for draw in draws)
    cuts = []
    for wanted in (np.minimum(a, b), np.maximum(a, b)):
        # The last place with no more tokens before it than wanted is where the next token begins.
        low, high = starts.copy(), ends.copy()
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = tokens_before(middle) - earlier <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        cuts.append(low)
    places = np.stack([starts, *cuts])
    return n, *cuts, places - matrix.rank(INSIDE, places)


def restored(form: F.Column, output: F.Column) -> F.Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Rearrange every text of ``docs`` (doc_id, text) for learning to fill in a missing middle.

    Returns one row per row of ``docs``: ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. Form ``psm`` puts prefix, suffix and middle after their marks,
    ``spm`` the suffix first, and ``plain`` leaves the text as it is, with null lengths. Plain are a
    share of the texts, empty ones, and those that hold a mark themselves. Form and cuts depend on
    ``seed`` and ``doc_id`` only, so repeated rows give repeated results; a null id counts as empty
    and a null text as an empty one. Other columns are ignored.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw_{k}") for k in range(4)]
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [np.asarray(batch.column(k)) for k in range(2, 6)]
            for at, to, data, offsets in pieces(batch.column(1)):
                one, two, plain, order = (x[at:to] for x in numbers)
                n, first, second, characters = cut_texts(data, offsets, (one, two))
                raw, forms, outputs = data.tobytes(), [], []
                for i, (start, end, a, b) in enumerate(zip(*(x.tolist() for x in (offsets[:-1], offsets[1:], first, second)))):
                    text = raw[start:end]
                    if not text or plain[i] % 100 >= 100 - PLAIN or any(m in text for m in marks):
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    prefix, middle, suffix = marks[0] + raw[start:a], marks[2] + raw[a:b], marks[1] + raw[b:end]
                    forms.append("spm" if order[i] % 100 < SUFFIX_FIRST else "psm")
                    outputs.append((suffix + prefix if forms[-1] == "spm" else prefix + suffix) + middle)
                is_plain = np.array([f == "plain" for f in forms], bool)
                lengths = np.diff(characters, axis=0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array(n), pa.array(forms, pa.string()),
                     *(pa.array(x, mask=is_plain) for x in lengths), pa.array(outputs, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    schema = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return docs.select("doc_id", "text", digest.alias("digest")).select("doc_id", "text", *draws).mapInArrow(rearrange, schema)
