"""Secret scan: all rules compiled into one minimal deterministic automaton over bytes.

Rules are regular expressions. Subset construction turns their common search automaton into a
transition array and minimisation shrinks it; one pass over a text's bytes then tells which rules
match at all. Only for those, the rule's own automata fix the spans: a search ends at the earliest
match, a reversed automaton walks back to its start, and a forward one on to its longest end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlens.llm.wordhash import pieces


@dataclass(frozen=True)
class Rule:
    """A pattern and the least length of its match, or of what follows ``value_after`` in it."""

    kind: str
    pattern: str
    least: int = 1
    value_after: str = ""
    any_case: bool = False


_ASSIGN_HEAD = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

#: The first three are the base rules; a match is taken first and dropped after if too short.
RULES = (
    Rule("assign", _ASSIGN_HEAD + r"[A-Za-z0-9+/_.=-]+", 6, _ASSIGN_HEAD, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24}[0-9a-f]*", 24),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
)

BASE_KINDS = ("assign", "access", "hex")


class _Parser:
    """Parse literals, ``[...]``, groups, ``|`` and the repeats ``? * + {n}`` into nested tuples."""

    def __init__(self, pattern: str, any_case: bool) -> None:
        self.text, self.at, self.any_case = pattern, 0, any_case
        self.tree = self._choice()
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")

    def _peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def _take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def _choice(self) -> tuple:
        options = [self._sequence()]
        while self._peek() == "|":
            self._take()
            options.append(self._sequence())
        return options[0] if len(options) == 1 else ("or", options)

    def _sequence(self) -> tuple:
        items = []
        while self._peek() not in ("", "|", ")"):
            item, repeat = self._item(), self._peek()
            if repeat and repeat in "?*+":
                self._take()
                item = {"?": ("or", [item, ("seq", [])]), "*": ("many", item), "+": ("seq", [item, ("many", item)])}[repeat]
            elif repeat == "{":
                end = self.text.index("}", self.at)
                item, self.at = ("seq", [item] * int(self.text[self.at + 1 : end])), end + 1
            items.append(item)
        return ("seq", items)

    def _item(self) -> tuple:
        char = self._take()
        if char == "(":
            tree = self._choice()
            self._take()
            return tree
        if char != "[":
            return self._bytes({self._escaped(char)})
        found: set[int] = set()
        while self._peek() != "]":
            first = self._escaped(self._take())
            if self._peek() == "-" and self.text[self.at + 1] != "]":
                self._take()
                found |= set(range(first, self._escaped(self._take()) + 1))
            else:
                found.add(first)
        self._take()
        return self._bytes(found)

    def _escaped(self, char: str) -> int:
        if char != "\\":
            return ord(char)
        char = self._take()
        if char == "x":
            self.at += 2
            return int(self.text[self.at - 2 : self.at], 16)
        return ord(char)

    def _bytes(self, found: set[int]) -> tuple:
        if self.any_case:
            found = found | {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper()) if chr(b).isascii()}
        return ("bytes", frozenset(found))


def _reversed(tree: tuple) -> tuple:
    kind, rest = tree
    if kind == "seq":
        return kind, [_reversed(x) for x in reversed(rest)]
    return tree if kind == "bytes" else (kind, [_reversed(x) for x in rest] if kind == "or" else _reversed(rest))


def _shortest(tree: tuple) -> tuple:
    """The tree without repeats at its end: it matches as soon as the whole tree first does."""
    kind, rest = tree
    if kind != "seq" or not rest:
        return tree
    if rest[-1][0] == "many":
        return _shortest(("seq", rest[:-1]))
    return ("seq", [*rest[:-1], _shortest(rest[-1])])


class Automaton:
    """A minimal deterministic automaton.

    ``table[state + byte]`` is the next state; states are multiples of 256 and those from
    ``accepting`` on end a match of the rules in ``matches``. State 0 is the start. With
    ``search`` a match may start anywhere; without it ``dead`` is the state nothing leaves.
    """

    def __init__(self, trees: list[tuple], search: bool) -> None:
        self._free: list[list[int]] = []
        self._moves: list[tuple[frozenset, int] | None] = []
        goals = {}
        starts = []
        for number, tree in enumerate(trees):
            goal = self._node()
            goals[goal] = number
            starts.append(self._build(tree, goal))
        start = self._closure(starts)
        classes = self._byte_classes()
        picks = [int(np.flatnonzero(classes == c)[0]) for c in range(classes.max() + 1)]
        states, rows = {start: 0}, []
        for now in (queue := [start]):
            row = []
            for byte in picks:
                to = self._closure([m[1] for x in now if (m := self._moves[x]) and byte in m[0]])
                to = to | start if search else to
                if to not in states:
                    states[to] = len(states)
                    queue.append(to)
                row.append(states[to])
            rows.append(row)
        labels = [tuple(sorted(goals[x] for x in s if x in goals)) for s in queue]
        self._minimise(np.array(rows), labels, classes)

    def _node(self) -> int:
        self._free.append([])
        self._moves.append(None)
        return len(self._free) - 1

    def _build(self, tree: tuple, goal: int) -> int:
        """Nodes for ``tree`` that lead to ``goal``; returns their entry."""
        kind, rest = tree
        if kind == "seq":
            for item in reversed(rest):
                goal = self._build(item, goal)
            return goal
        node = self._node()
        if kind == "bytes":
            self._moves[node] = (rest, goal)
        elif kind == "or":
            self._free[node] = [self._build(x, goal) for x in rest]
        else:
            self._free[node] = [goal, self._build(rest, node)]
        return node

    def _closure(self, nodes: list[int]) -> frozenset:
        found, queue = set(nodes), list(nodes)
        while queue:
            for x in self._free[queue.pop()]:
                if x not in found:
                    found.add(x)
                    queue.append(x)
        return frozenset(found)

    def _byte_classes(self) -> np.ndarray:
        """Bytes that no rule tells apart share a class."""
        sets = sorted({m[0] for m in self._moves if m}, key=sorted)
        member = np.array([[b in s for s in sets] for b in range(256)])
        return np.unique(member, axis=0, return_inverse=True)[1].reshape(-1)

    def _minimise(self, rows: np.ndarray, labels: list[tuple], classes: np.ndarray) -> None:
        kinds = {label: n for n, label in enumerate(sorted(set(labels)))}
        part = np.array([kinds[x] for x in labels])
        while True:
            finer = np.unique(np.column_stack([part, part[rows]]), axis=0, return_inverse=True)[1].reshape(-1)
            if finer.max() == part.max():
                break
            part = finer
        first = {p: s for s, p in reversed(list(enumerate(part.tolist())))}
        order = sorted(first, key=lambda p: (labels[first[p]] != (), p != part[0], p))
        number = {p: n for n, p in enumerate(order)}
        table = np.array([[number[p] for p in part[rows[first[p]]]] for p in order])[:, classes] * 256
        self.table = table.reshape(-1).tolist()
        self.matches = {number[p] * 256: labels[first[p]] for p in order}
        self.accepting = 256 * sum(labels[first[p]] == () for p in order)
        stuck = [n * 256 for n, row in enumerate(table) if (row == n * 256).all() and n * 256 < self.accepting]
        self.dead = stuck[0] if stuck else -1


class _RuleSpans:
    """All leftmost, longest, non-overlapping spans of one rule."""

    def __init__(self, rule: Rule) -> None:
        tree = _Parser(rule.pattern, rule.any_case).tree
        self.rule = rule
        self.search, self.onward = Automaton([_shortest(tree)], True), Automaton([tree], False)
        self.back = Automaton([_reversed(tree)], False)
        self.head = Automaton([_Parser(rule.value_after, rule.any_case).tree], False) if rule.value_after else None

    @staticmethod
    def _furthest(automaton: Automaton, data: bytes, positions: range) -> int:
        """The last position after which the automaton, started at the first, has a match."""
        state, found, table = 0, -1, automaton.table
        for i in positions:
            state = table[state + data[i]]
            if state >= automaton.accepting:
                found = i
            elif state == automaton.dead:
                break
        return found

    def spans(self, data: bytes) -> Iterator[tuple[int, int]]:
        table, accepting, at, n = self.search.table, self.search.accepting, 0, len(data)
        while at < n:
            state, i = 0, at
            while i < n and (state := table[state + data[i]]) < accepting:
                i += 1
            if i == n:
                return
            start = self._furthest(self.back, data, range(i, at - 1, -1))
            at = self._furthest(self.onward, data, range(start, n)) + 1
            value = self._furthest(self.head, data, range(start, at)) + 1 if self.head else start
            if at - value >= self.rule.least:
                yield start, at


class SecretScanner:
    """One search automaton for all rules and the span automata of each."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules = rules
        self.all = Automaton([_shortest(_Parser(r.pattern, r.any_case).tree) for r in rules], True)
        self.each = [_RuleSpans(r) for r in rules]

    def matching(self, data: bytes) -> set[int]:
        """Numbers of the rules that match anywhere, by one pass over the bytes."""
        table, accepting, state, found = self.all.table, self.all.accepting, 0, set()
        for byte in data:
            state = table[state + byte]
            if state >= accepting:
                found.update(self.all.matches[state])
        return found

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """Spans (start, rule number, end) in characters, by start, then in the order of the rules."""
        found = sorted((s, n, e) for n in self.matching(data) for s, e in self.each[n].spans(data))
        if found and not data.isascii():
            begins = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            chars = np.concatenate([[0], begins])
            found = [(int(chars[s]), n, int(chars[e])) for s, n, e in found]
        return found


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of secrets in every text of ``docs`` (doc_id, text).

    Returns one row per input row: ``doc_id`` and ``spans``, an array of (kind, start, end) in
    code points, end exclusive, by start and then by the order of the rules. A null text counts as
    empty; empty texts have no spans; repeated rows give repeated results; other columns are
    ignored. Memory is bounded by the longest single text.
    """
    scanner = SecretScanner(rules)
    struct = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in pieces(batch.column(1)):
                raw, cuts = data.tobytes(), offsets.tolist()
                spans = [
                    [{"kind": rules[n].kind, "start": s, "end": e} for s, n, e in scanner.scan(raw[a:b])]
                    for a, b in zip(cuts[:-1], cuts[1:])
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array(spans, pa.list_(struct))], ["doc_id", "spans"]
                )

    schema = "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
