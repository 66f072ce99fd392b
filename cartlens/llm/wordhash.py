"""Vectorised word hashing of Arrow text columns, the common ground of the word-based operators.

Texts are cut into words on bytes, after folding A-Z to a-z; every word (or word prefix) gets a
64-bit polynomial hash from one running sum over the bytes, so no Python object is made per word.
Equal words have equal hashes in every task; different words collide with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

#: Words end at white space only.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: Words are runs of digits, letters and non-ASCII characters.
NON_ALNUM = np.ones(256, bool)
NON_ALNUM[48:58] = NON_ALNUM[65:91] = NON_ALNUM[97:123] = NON_ALNUM[128:] = False

#: Scripts written without spaces between words; each of their characters counts as a word.
UNSPACED = "Han Hiragana Katakana Thai Lao Khmer Myanmar".split()
_UNSPACED = "([" + "".join(rf"\p{{{script}}}" for script in UNSPACED) + "])"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """One hash per word, or per word cut to its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        inverse = _power_tables(len(self.sums))[1]
        return mix((self.sums[ends] - self.sums[self.starts]) * inverse[self.starts])

    def rows(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its offsets; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def characters_apart(texts: pa.Array) -> pa.Array:
    """The texts with spaces around every character of the ``UNSPACED`` scripts; a null becomes empty."""
    texts = pc.fill_null(texts, "")
    other = pc.invert(pc.string_is_ascii(texts))
    return pc.replace_with_mask(texts, other, pc.replace_substring_regex(texts.filter(other), _UNSPACED, r" \1 "))


def words_of(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Cut texts into words; ``separators`` says for each byte value whether it ends a word."""
    data = _FOLD[data]
    n = len(data)
    inside = np.zeros(n + 1, bool)
    np.logical_not(separators[data], out=inside[:n])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    over = inside[:-1] & ~inside[1:]
    edges = offsets[:-1][(offsets[:-1] > 0) & (offsets[:-1] < n)]
    begins[edges] |= inside[edges]
    over[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(begins[:n]), np.flatnonzero(over) + 1
    sums = np.zeros(n + 1, np.uint64)
    if n:
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_tables(n + 1)[0][:n], out=sums[1:])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), sums)


def pieces(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of consecutive texts of at most ``most`` bytes together: (from, to, bytes, offsets)."""
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def word_pieces(texts: pa.Array, separators: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """``pieces`` cut into words."""
    for at, to, data, offsets in pieces(texts, most):
        yield at, to, words_of(data, offsets, separators)
