"""Secrets in texts, found by one automaton that holds the full patterns of all rules.

Each rule's pattern becomes an automaton that looks for it everywhere, by subset construction
over matches that began at different places; it is minimised.  All of them run as one: a state
of the combined automaton stands for one state of each rule, and only combinations that some
text reaches are kept.  A text is read once, byte by byte, and every state says which rules
hold there, which gives the ends of all spans.  Where a span ends, the rule's pattern read
backwards gives its beginning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` gives the ASCII spans of a kind, leftmost first and without overlap. Those
    shorter than ``least``, or with fewer than ``value`` characters from where the pattern first
    holds, are dropped.

    A pattern must go on holding until its span ends, as ``AKIA[A-Z0-9]+`` does.
    """

    kind: str
    pattern: str
    least: int = 0
    value: int = 0


_KEY = "(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
RULES = (
    Rule("assign", _KEY + "[\"']?\\x20*[:=]\\x20*[\"']?[A-Za-z0-9+/_.=-]+", value=12),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]+", value=16),
    Rule("github", "gh[opsru]_[A-Za-z0-9]+", 40),
    Rule("google", "AIza[A-Za-z0-9_-]+", 39),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", 15),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BLOCK = 1 << 16  # bytes whose states are held at a time


class _Nfa:
    """A pattern as states with steps on sets of bytes and steps that read nothing."""

    def __init__(self, pattern: str, backwards: bool = False) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []
        self.order: Callable = reversed if backwards else iter
        start = self.state()
        self.final = self.add(parser.parse(pattern), start)
        self.first = self.reach({start})

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, tree: parser.SubPattern, at: int) -> int:
        """Append a parsed expression behind ``at``; return the state where it ends."""
        for kind, value in self.order(list(tree)):
            if kind in (op.LITERAL, op.IN):
                end = self.state()
                self.steps[at].append((_bytes(kind, value), end))
                at = end
            elif kind is op.SUBPATTERN:
                at = self.add(value[-1], at)
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, at)].append(end)
                at = end
            elif kind is op.MAX_REPEAT:
                least, most, part = value
                for _ in range(least):
                    at = self.add(part, at)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.free[at].append(loop)
                    self.free[self.add(part, loop)].append(loop)
                    at = loop
                else:
                    end = self.state()
                    self.free[at].append(end)
                    for _ in range(most - least):
                        at = self.add(part, at)
                        self.free[at].append(end)
                    at = end
            else:
                raise ValueError(f"a rule can't use {kind}")
        return at

    def reach(self, states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for nxt in self.free[todo.pop()]:
                if nxt not in states:
                    states.add(nxt)
                    todo.append(nxt)
        return frozenset(states)

    def after(self, states: frozenset[int], byte: int) -> frozenset[int]:
        return self.reach({to for s in states for chars, to in self.steps[s] if byte in chars})


def _bytes(kind: object, value: object) -> frozenset[int]:
    if kind is op.LITERAL:
        return frozenset((value,))
    return frozenset(b for k, v in value for b in (range(v[0], v[1] + 1) if k is op.RANGE else (v,)))


def _table(first: object, after: Callable[[object, int], object], holds: Callable[[object], bool]) -> tuple[np.ndarray, np.ndarray]:
    """All states that ``after`` reaches from ``first``, which is number 0: a row of 256 next
    states for each, and whether it holds."""
    numbers, order, rows = {first: 0}, [first], []
    for state in order:
        row = [after(state, byte) for byte in range(256)]
        for nxt in row:
            if nxt not in numbers:
                numbers[nxt] = len(order)
                order.append(nxt)
        rows.append([numbers[n] for n in row])
    return np.array(rows), np.array([holds(s) for s in order])


def searching(pattern: str) -> tuple[np.ndarray, np.ndarray]:
    """The minimal automaton that holds wherever a text is inside a span of the pattern and the
    pattern is satisfied: next states by state and byte, and the states that hold.

    A state lists the matches under way, the leftmost first.
    """
    nfa = _Nfa(pattern)

    def holds(matches: tuple[frozenset[int], ...]) -> bool:
        return bool(matches) and nfa.final in matches[0]

    def after(matches: tuple[frozenset[int], ...], byte: int) -> tuple[frozenset[int], ...]:
        if holds(matches):
            longer = nfa.after(matches[0], byte)
            nxt = (longer,) if longer else after((), byte)
            if bool(longer) != holds(nxt):
                raise ValueError(f"{pattern} doesn't hold until its span ends, or spans touch")
            return nxt
        going, seen = [], frozenset()
        for states in (*matches, nfa.first):
            states = nfa.after(states, byte) - seen
            if states:
                going.append(states)
                seen |= states
        if nfa.final in seen and nfa.final not in going[0]:
            raise ValueError(f"{pattern} can hold inside a longer span that began before")
        return (going[0],) if nfa.final in seen else tuple(going)

    table, hold = _table((), after, holds)
    block = hold.astype(int)  # states are split until those of a block move alike
    while True:
        _, one, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_index=True, return_inverse=True)
        if finer.max() == block.max():
            break
        block = finer
    rank = np.argsort(np.argsort(one))  # the first state stays number 0
    return rank[finer[table[np.sort(one)]]], hold[np.sort(one)]


def combined(patterns: tuple[str, ...]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """One automaton for all patterns: the class of each byte, next states by state and class,
    and for each state a bit for every pattern that holds.

    It is minimal: two states differ in the state of some pattern, whose bit tells them apart.
    """
    single = [searching(p) for p in patterns]
    _, some, classes = np.unique(np.vstack([t for t, _ in single]), axis=1, return_index=True, return_inverse=True)
    sizes = [len(t) for t, _ in single]
    states = np.array([0])
    while True:
        parts = np.unravel_index(states, sizes)
        moves = np.ravel_multi_index([t[p][:, some] for (t, _), p in zip(single, parts, strict=True)], sizes)
        reached = np.union1d(states, moves)
        if len(reached) == len(states):
            break
        states = reached
    bits = sum(hold[p].astype(np.int64) << i for i, ((_, hold), p) in enumerate(zip(single, parts, strict=True)))
    return bytes(classes.ravel().tolist()), np.searchsorted(states, moves), bits


class Scanner:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.classes, moves, bits = combined(tuple(r.pattern for r in rules))
        width = moves.shape[1]
        self.moves = (moves * width).ravel().tolist()  # a state is the place where its row begins
        self.bits = np.repeat(bits.astype(np.min_scalar_type((1 << len(rules)) - 1)), width)
        self.backwards = []
        for rule in rules:
            nfa = _Nfa(rule.pattern, backwards=True)
            table, whole = _table(nfa.first, nfa.after, lambda states, final=nfa.final: final in states)
            stuck = (table == np.arange(len(table))[:, None]).all(axis=1) & ~whole
            self.backwards.append((table.tolist(), whole.tolist(), stuck.tolist()))

    def holding(self, data: bytes) -> np.ndarray:
        """For each byte, the bits of the rules that hold there."""
        moves, state, found = self.moves, 0, [self.bits[:0]]
        coded = data.translate(self.classes)
        for at in range(0, len(coded), BLOCK):
            states = [state := moves[state + c] for c in coded[at : at + BLOCK]]
            found.append(self.bits[np.array(states)])
        return np.concatenate(found)

    def beginning(self, order: int, data: bytes, end: int, least: int) -> int:
        """The leftmost place, not before ``least``, where this rule's span that ends at ``end`` begins."""
        table, whole, stuck = self.backwards[order]
        state, begin = 0, end
        for at in range(end - 1, least - 1, -1):
            state = table[state][data[at]]
            if stuck[state]:
                break
            if whole[state]:
                begin = at
        return begin

    def spans(self, text: str | None) -> Iterator[tuple[str, int, int]]:
        """``(kind, start, end)`` in code points, by start and then in the order of the rules."""
        data = (text or "").encode()
        holding = self.holding(data)
        some, found = np.bitwise_or.reduce(holding), []
        for order, rule in enumerate(self.rules):
            if some >> order & 1:
                edges = np.flatnonzero(np.diff(holding >> order & 1, prepend=0, append=0))
                firsts, ends = edges[::2], edges[1::2]
                for i in np.flatnonzero(ends - firsts >= rule.value).tolist():
                    end = int(ends[i])
                    start = self.beginning(order, data, end, int(ends[i - 1]) if i else 0)
                    if end - start >= rule.least:
                        found.append((start, order, end))
        before, chars = 0, 0
        for start, order, end in sorted(found):
            chars += len(data[before:start].decode())
            before = start
            yield self.rules[order].kind, chars, chars + end - start  # patterns are ASCII


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One scanner for each Python process and set of rules."""
    return Scanner(rules)


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", out: str = "secrets") -> DataFrame:
    """Add an array of ``(kind, start, end)`` for each whole text.

    ``start`` and ``end`` count code points, ``end`` is exclusive. Null and empty texts give an
    empty array; each row stands alone.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        own = scanner(rules)
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in own.spans(t.as_py())] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return docs.withColumn(out, scan(F.col(text)))
