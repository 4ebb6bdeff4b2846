"""Regular expressions as deterministic automata over bytes.

The dialect: literals, ``\\xHH`` and escaped characters, ``[...]`` classes
with ranges, groups, ``|`` and the repeats ``? * + {n} {n,} {n,m}``. Patterns
become one automaton by subset construction; equal states are merged, and
bytes that no state tells apart share a column of the transition table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class Pattern:
    """Parses patterns into a shared nondeterministic automaton."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, pattern: str) -> tuple[int, int]:
        """First and last state of a pattern."""
        self.text, self.at = pattern, 0
        ends = self._either()
        if self.at != len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")
        return ends

    def turn(self) -> None:
        """Reverse all transitions, so that texts are read from their end."""
        edges, free = self.edges, self.free
        self.edges, self.free = [[] for _ in edges], [[] for _ in edges]
        for state in range(len(edges)):
            for members, to in edges[state]:
                self.edges[to].append((members, state))
            for to in free[state]:
                self.free[to].append(state)

    def _more(self) -> str:
        return self.text[self.at : self.at + 1]

    def _either(self) -> tuple[int, int]:
        first, last = self.state(), self.state()
        while True:
            a, b = self._sequence()
            self.free[first].append(a)
            self.free[b].append(last)
            if self._more() != "|":
                return first, last
            self.at += 1

    def _sequence(self) -> tuple[int, int]:
        first = last = self.state()
        while self._more() not in ("", "|", ")"):
            start = self.at
            a, b = self._atom()
            end = self.at
            low, high = self._repeat()
            for k in range(max(low, high or 1)):
                if k:
                    self.at, after = start, self.at
                    a, b = self._atom()
                    self.at = after if self.at == end else self.at
                if k >= low:
                    self.free[last].append(b)
                self.free[last].append(a)
                last = b
            if high is None:
                self.free[b].append(a)
        return first, last

    def _repeat(self) -> tuple[int, int | None]:
        """Fewest and most repeats after an atom; None: no limit."""
        sign = self._more()
        if sign and sign in "?*+":
            self.at += 1
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        if sign != "{":
            return 1, 1
        end = self.text.index("}", self.at)
        low, comma, high = self.text[self.at + 1 : end].partition(",")
        self.at = end + 1
        return int(low), (int(high) if high else None) if comma else int(low)

    def _character(self) -> int:
        c = self.text[self.at]
        self.at += 1
        if c != "\\":
            return ord(c)
        c = self.text[self.at]
        self.at += 1
        if c != "x":
            return ord(c)
        self.at += 2
        return int(self.text[self.at - 2 : self.at], 16)

    def _atom(self) -> tuple[int, int]:
        c = self._more()
        if c == "(":
            self.at += 1
            ends = self._either()
            self.at += 1
            return ends
        if c == "[":
            self.at += 1
            members: set[int] = set()
            while self._more() != "]":
                low = high = self._character()
                if self._more() == "-" and self.text[self.at + 1] != "]":
                    self.at += 1
                    high = self._character()
                members.update(range(low, high + 1))
            self.at += 1
        else:
            members = {self._character()}
        first, last = self.state(), self.state()
        self.edges[first].append((frozenset(members), last))
        return first, last


@dataclass(frozen=True)
class Automaton:
    """State 0 is the start. ``accepts[s]`` has bit k set if pattern k may end in state s.

    ``columns`` maps a byte to its column (for bytes.translate), ``next`` is
    the transition table by row of ``width`` columns: next[state * width +
    column] is again a state times width. ``dead`` is the state (times width)
    from which nothing can match any more, -1 if there is none.
    """

    columns: bytes
    width: int
    next: list[int]
    accepts: list[int]
    dead: int


def _minimise(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no text tells apart (repeated refinement), the start staying first."""
    _, group = np.unique(accepts, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == group.max():
            break
        group = finer
    _, first = np.unique(group, return_index=True)
    order = np.argsort(first)  # number groups by their first state
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return number[group[table[first[order]]]], accepts[first[order]]


def build(patterns: list[str], anywhere: bool, backward: bool = False) -> Automaton:
    """The minimal automaton of the patterns; ``anywhere``: a match may begin at every byte.

    A ``backward`` one reads texts from their end and accepts where a match begins.
    """
    nfa = Pattern()
    ends = [nfa.add(p) for p in patterns]
    if backward:
        nfa.turn()
        ends = [(last, first) for first, last in ends]
    final = {last: 1 << k for k, (_, last) in enumerate(ends)}

    def closure(states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in nfa.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(s for s in seen if nfa.edges[s] or s in final)

    kinds: dict[tuple[bool, ...], int] = {}
    classes = sorted({members for edges in nfa.edges for members, _ in edges}, key=sorted)
    columns = bytes(kinds.setdefault(tuple(b in c for c in classes), len(kinds)) for b in range(256))
    example = {columns[b]: b for b in range(256)}

    start = closure({first for first, _ in ends})
    numbers, sets, table = {start: 0}, [start], []
    for states in sets:
        row = []
        for k in range(len(kinds)):
            to = {t for s in states for members, t in nfa.edges[s] if example[k] in members}
            after = closure(to) | (start if anywhere else frozenset())
            if after not in numbers:
                numbers[after] = len(sets)
                sets.append(after)
            row.append(numbers[after])
        table.append(row)
    accepts = np.array([sum(final.get(s, 0) for s in states) for states in sets])
    small, accepts = _minimise(np.array(table), accepts)
    stuck = np.flatnonzero((small == np.arange(len(small))[:, None]).all(axis=1) & (accepts == 0))
    dead = int(stuck[0]) * len(kinds) if len(stuck) else -1
    return Automaton(columns, len(kinds), (small * len(kinds)).ravel().tolist(), accepts.tolist(), dead)
