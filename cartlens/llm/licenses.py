"""Licence scan: a generalised suffix automaton of licence wording, streamed over whole texts.

The automaton holds every run of words of every template. Reading a text word by word gives its
matching statistics: at each word, the longest run ending there that some template contains.
Runs that cannot grow are then chained, in template order and with small gaps, into spans; a span
that covers enough of its template gives the text that template's label. Phrases are templates
too, whose places are all reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlens.llm.wordhash import NON_ALNUM, pieces

#: Phrases whose every place counts, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Usual licence wording by label.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        "Licensed under the BSD License",
    ],
    "cc-by-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY 4.0",
    ],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0"],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0"],
    "gpl-notice": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published"
        " by the Free Software Foundation",
        "Licensed under the GNU General Public License",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
        "Licensed under the MIT License",
        "Released under the MIT License",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "public-domain": ["This is free and unencumbered software released into the public domain"],
}

#: Shortest run of words that takes part in a span, if the template is not shorter itself.
SHORTEST_RUN = 3
#: Most words that a text may skip between two runs of one span.
WIDEST_GAP = 4
#: Least share of a template's words that a span covers to give the label.
LEAST_SHARE = 0.8

_TO_WORDS = bytes(32 if NON_ALNUM[b] else b + 32 * (65 <= b <= 90) for b in range(256))


def split_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of letters, digits and non-ASCII characters, A-Z folded."""
    return text.translate(_TO_WORDS).split()


@dataclass
class LicenceAutomaton:
    """Generalised suffix automaton over the words of phrases and templates."""

    phrases: dict[str, str]
    templates: dict[str, list[str]]
    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])
    word_ids: dict[bytes, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        wording = [(label, split_words(text.encode())) for text, label in self.phrases.items()]
        wording += [(label, split_words(t.encode())) for label, texts in self.templates.items() for t in texts]
        self.wording = [(label, len(words)) for label, words in wording]
        ends: list[tuple[int, int, int]] = []
        for number, (_, words) in enumerate(wording):
            last = 0
            for at, word in enumerate(words):
                last = self._extend(last, self.word_ids.setdefault(word, len(self.word_ids)))
                ends.append((last, number, at + 1))
        # A state's strings end wherever those of the states that link to it end.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.steps]
        for state, number, at in ends:
            while state > 0:
                self.ends[state].append((number, at))
                state = self.links[state]
        # A phrase ends at a word if the state there, or one it links to, holds the whole phrase.
        self.phrase_ends: list[list[tuple[int, int]]] = [
            [(number, at) for number, at in found if number < len(self.phrases) and at == self.wording[number][1]]
            for found in self.ends
        ]
        for state in sorted(range(1, len(self.steps)), key=self.longest.__getitem__):
            own = [x for x in self.phrase_ends[state] if x[1] <= self.longest[state]]
            self.phrase_ends[state] = own + [x for x in self.phrase_ends[max(0, self.links[state])] if x not in own]

    def _state(self, steps: dict[int, int], link: int, longest: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.longest.append(longest)
        return len(self.steps) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the strings of ``target`` that end a shorter run a state of their own."""
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._state(dict(self.steps[target]), self.links[target], self.longest[state] + 1)
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.links[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word, self.steps[last][word])
        new, state = self._state({}, 0, self.longest[last] + 1), last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.links[state]
        if state >= 0:
            self.links[new] = self._split(state, word, self.steps[state][word])
        return new

    def runs(self, words: Iterable[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Phrase places (start, phrase) and runs that cannot grow (end, length, state) of a text."""
        steps, links, longest, phrase_ends = self.steps, self.links, self.longest, self.phrase_ends
        places, runs, state, length = [], [], 0, 0
        for i, word in enumerate(map(self.word_ids.get, words)):
            if word is None:
                if length > 1:
                    runs.append((i, length, state))
                state = length = 0
                continue
            if word not in steps[state]:
                if length > 1:
                    runs.append((i, length, state))
                while state > 0 and word not in steps[state]:
                    state = links[state]
                length = longest[state]
            state, length = steps[state].get(word, 0), length + 1
            if phrase_ends[state]:
                places += [(i + 1 - size, number) for number, size in phrase_ends[state] if size <= length]
        if length > 1:
            runs.append((i + 1, length, state))
        return places, runs

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chain runs into spans (label, start, end, share of the template covered)."""
        chains: dict[int, list[int]] = {}
        found: dict[tuple[str, int, int], float] = {}

        def close(number: int) -> None:
            start, end, _, covered = chains.pop(number)
            label, size = self.wording[number]
            if covered >= LEAST_SHARE * size:
                found[label, start, end] = max(covered / size, found.get((label, start, end), 0.0))

        for end, length, state in runs:
            for number, at in self.ends[state]:
                if number < len(self.phrases) or length < min(SHORTEST_RUN, self.wording[number][1]):
                    continue
                chain = chains.get(number)
                if chain and end > chain[1] and at > chain[2] and end - length <= chain[1] + WIDEST_GAP:
                    chain[3] += min(length, end - chain[1], at - chain[2])
                    chain[1:3] = end, at
                    continue
                if chain and end - length < chain[1]:
                    if length <= chain[3]:
                        continue
                    chains.pop(number)
                elif chain:
                    close(number)
                chains[number] = [end - length, end, at, length]
        for number in list(chains):
            close(number)
        return sorted((label, start, end, share) for (label, start, end), share in found.items())


_SPAN = "struct<label:string,start_word:bigint,end_word:bigint,share:double>"


def scan_licences(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    templates: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Licence phrases and spans of every text of ``docs`` (doc_id, text).

    Returns one row per input row: ``doc_id``, ``n_words``, ``phrases`` (places of phrases) and
    ``spans`` (covered template wording), both as (label, start_word, end_word, share), by start.
    A null text counts as empty; empty texts have no words and no spans; repeated rows give
    repeated results; other columns are ignored. Memory is bounded by the longest single text.
    """
    automaton = LicenceAutomaton(phrases or PHRASES, TEMPLATES if templates is None else templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in pieces(batch.column(1)):
                raw, n_words, places, spans = data.tobytes(), [], [], []
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    words = split_words(raw[a:b])
                    starts, runs = automaton.runs(words)
                    n_words.append(len(words))
                    places.append([
                        {"label": label, "start_word": s, "end_word": s + size, "share": 1.0}
                        for s, (label, size) in sorted((s, automaton.wording[n]) for s, n in starts)
                    ])
                    spans.append([
                        {"label": label, "start_word": s, "end_word": e, "share": share}
                        for label, s, e, share in sorted(automaton.spans(runs), key=lambda x: (x[1], x))
                    ])
                struct = pa.struct([("label", pa.string()), ("start_word", pa.int64()), ("end_word", pa.int64()), ("share", pa.float64())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array(np.array(n_words, np.int64)),
                     pa.array(places, pa.list_(struct)), pa.array(spans, pa.list_(struct))],
                    ["doc_id", "n_words", "phrases", "spans"],
                )

    schema = f"doc_id bigint, n_words bigint, phrases array<{_SPAN}>, spans array<{_SPAN}>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
