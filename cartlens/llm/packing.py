"""Packing documents into token sequences: first-fit decreasing in randomised groups.

Documents are tokenised where they are read and dealt out at random. Each task packs groups of a
bounded number of documents: whole sequences are cut off long documents, the rest goes to the
first sequence with room, found by a tournament tree of the room left in each. What room remains
is filled by cutting up the emptiest sequences, and the last tokens of a group make sequences
whose length is a power of two, which need no padding either.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from tokenizers import Tokenizer

SEQUENCE = 4096
END_OF_DOCUMENT = 2
#: Most documents and most tokens of a group; a longer document is a group of its own.
GROUP_DOCS, GROUP_TOKENS = 8192, 1 << 23
#: Words that a worker learns before it forgets those it has not met again since the last time.
MOST_WORDS = 400_000

# How many tokenizers split texts. It keeps runs of letters whole, and these normalizers leave lower-case ones as they are.
_LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]

# A word of Latin letters, all in lower case and composed, and the signs behind it. An apostrophe may belong to letters.
_LATIN = re.compile(r"([a-zß-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")

# Special tokens begin so.
_SPECIAL = b"<|"


class WordEncoder:
    """Token ids of texts, with the ids of each word kept for its next appearance.

    Right for tokenizers that drop white space and never join characters across it. All tasks of a
    worker process share one encoder, and with it the words it knows.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition

    def __reduce__(self) -> tuple:
        return _shared_encoder, (self.definition,)

    def _load(self) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.definition)
        self.for_letters = _for_letters(self.definition)
        vocabulary = self.tokenizer.get_vocab()
        # Tokens that end a word, if the vocabulary tells them apart.
        self.closing = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encode_apart(self, words: list[str], tokenizer: Tokenizer) -> Iterator[bytes]:
        """The ids of each word, from one call for some hundred words."""
        for at in range(0, len(words), 500):
            part = words[at : at + 500]
            found = tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(found.ids, np.uint32)
            if tokenizer is self.for_letters:
                cuts = np.flatnonzero(self.closing[ids]) + 1
            if tokenizer is not self.for_letters or len(cuts) != len(part):
                # A word's ids are those of the tokens that begin in it.
                begins = np.fromiter((a for a, _ in found.offsets), np.int64, len(ids))
                cuts = np.searchsorted(begins, np.cumsum([len(w) + 1 for w in part]))
            raw, ends = ids.tobytes(), (4 * cuts).tolist()
            yield from (raw[a:b] for a, b in zip([0, *ends], ends))

    def _learn(self, words: set[bytes]) -> None:
        known = words & self.older.keys()
        self.words.update((w, self.older[w]) for w in known)
        words -= known
        if self.for_letters:
            parts = {w: found.groups() for w in words if (found := _LATIN.fullmatch(w.decode().lower()))}
            # Letters and the signs behind them have ids of their own, which other words share.
            letters = {a for a, _ in parts.values()}
            ids = {a: x for a in letters if (x := self.words.get(a.encode()))}
            new = list(letters - ids.keys())
            ids.update(zip(new, self._encode_apart(new, self.for_letters)))
            signs = list({b for _, b in parts.values()} - {""})
            signs = {"": b""} | dict(zip(signs, self._encode_apart(signs, self.tokenizer)))
            self.words.update((w, ids[a] + signs[b]) for w, (a, b) in parts.items())
            words -= parts.keys()
        others = list(words)
        self.words.update(zip(others, self._encode_apart([w.decode() for w in others], self.tokenizer)))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each UTF-8 text."""
        if not hasattr(self, "tokenizer"):
            self._load()
        if len(self.words) > MOST_WORDS:
            self.older, self.words = self.words, {}
        # A tokenizer with a faster one for letters ignores case.
        split = [None if _SPECIAL in t else (t.lower() if self.for_letters else t).split() for t in texts]
        new = set().union(*(words for words in split if words)).difference(self.words)
        if new:
            self._learn(new)
        return [
            np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32).tobytes()
            if words is None
            else b"".join(map(self.words.__getitem__, words))
            for text, words in zip(texts, split)
        ]


def _for_letters(definition: str) -> Tokenizer | None:
    """A faster tokenizer with the same ids for lower-case words of ASCII letters, if one is known.

    Such words need no normalising, and white space alone tells them apart.
    """
    from tokenizers import Tokenizer

    parts = json.loads(definition)
    split, *rest = (parts["pre_tokenizer"] or {}).get("pretokenizers") or [None]
    whole = {"type": "Split", "pattern": {"Regex": _LETTER_RUNS}, "behavior": "Removed", "invert": True}
    lowers = (parts["normalizer"] or {}).get("normalizers") == _NORMALIZERS
    if not lowers or split != whole or [r["type"] for r in rest] != ["ByteLevel"] or rest[0]["use_regex"]:
        return None
    if any(not token["content"].startswith("<|") for token in parts["added_tokens"]):
        return None
    pre_tokenizer = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, *rest]}
    return Tokenizer.from_str(json.dumps(parts | {"added_tokens": [], "normalizer": None, "pre_tokenizer": pre_tokenizer}))


@lru_cache(maxsize=1)
def _shared_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def first_fit(sizes: list[int], room: int) -> list[list[int]]:
    """Put items, largest first, into the first bin with room for them; returns each bin's items."""
    leaves = 1 << max(0, (len(sizes) - 1).bit_length())
    left = [room] * (2 * leaves)
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, node = sizes[item], 1
        while node < leaves:
            node = 2 * node + (left[2 * node] < size)
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        left[node] -= size
        while node > 1:
            node //= 2
            left[node] = max(left[2 * node], left[2 * node + 1])
    return bins


def pack_group(sizes: list[int], room: int = SEQUENCE) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that hold every token of a group once."""
    whole = [[(d, s, room)] for d, size in enumerate(sizes) for s in range(0, size - room + 1, room)]
    rests = [(d, size - size % room, size % room) for d, size in enumerate(sizes) if size % room]
    bins = [[rests[i] for i in items] for items in first_fit([r[2] for r in rests], room)]
    bins.sort(key=lambda pieces: -sum(p[2] for p in pieces))
    total = sum(r[2] for r in rests)
    full = total // room
    loose = [p for pieces in bins[full:] for p in pieces][::-1]
    ends = [1 << k for k in reversed(range(room.bit_length())) if total % room >> k & 1]
    targets = [(pieces, room) for pieces in bins[:full]] + [([], size) for size in ends]
    for pieces, size in targets:
        need = size - sum(p[2] for p in pieces)
        while need:
            doc, start, length = loose.pop()
            taken = min(length, need)
            pieces.append((doc, start, taken))
            if taken < length:
                loose.append((doc, start + taken, length - taken))
            need -= taken
    return whole + [pieces for pieces, _ in targets]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack all texts of ``docs`` (doc_id, text) into sequences of at most 4096 tokens.

    ``tokenizer`` is the path of a tokenizer definition (default: ``word_bpe_49k.json`` in
    ``TOKENIZER_DIR``). Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` within the sequence. Each document ends with id 2; a null or empty text is that id
    alone. Repeated rows are packed each; other columns are ignored.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_OF_DOCUMENT], np.uint32).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [
                    np.frombuffer(x + end, np.uint32).astype(np.uint16 if narrow else np.uint32).tobytes()
                    for x in encoder([t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()])
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        for names, ids in _groups(batches, 2 if narrow else 4):
            columns: list[list] = [[], [], [], [], [], []]
            for pieces in pack_group([len(x) for x in ids]):
                offset = 0
                for d, start, length in pieces:
                    row = names[d], start, ids[d][start : start + length].astype(np.uint32).tobytes(), len(ids[d]), sequence, offset
                    for column, value in zip(columns, row):
                        column.append(value)
                    offset += length
                sequence += 1
                if len(columns[0]) >= 1024:
                    yield _batch(columns)
                    columns = [[], [], [], [], [], []]
            yield _batch(columns)

    # Half the bytes are enough to send the ids of most vocabularies.
    narrow = _vocabulary(encoder.definition) <= 1 << 16
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tokens = docs.select("doc_id", "text").mapInArrow(tokenise, "doc_id bigint, ids binary")
    dealt = tokens.repartition(parts).sortWithinPartitions(F.xxhash64("doc_id", "ids"))
    schema = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return dealt.mapInArrow(place, schema)


def _vocabulary(definition: str) -> int:
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition).get_vocab_size()


def _groups(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Consecutive documents (ids of documents, token ids) in groups of bounded size."""
    names: list = []
    ids: list[np.ndarray] = []
    tokens = 0
    for batch in batches:
        for name, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(np.frombuffer(raw.as_py(), f"<u{width}"))
            names.append(name)
            tokens += len(ids[-1])
            if len(ids) == GROUP_DOCS or tokens >= GROUP_TOKENS:
                yield names, ids
                names, ids, tokens = [], [], 0
    if ids:
        yield names, ids


def _batch(columns: list[list]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
