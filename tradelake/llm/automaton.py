"""Regular expressions compiled into one table-driven byte automaton.

Several byte patterns become one deterministic automaton: the parsed patterns
are laid out as a nondeterministic graph, subset construction makes it
deterministic, and partition refinement merges equivalent states. The result is
a dense array of next states, indexed by state and byte class, so one pass over
the bytes follows all patterns at once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np


class _Graph:
    """A nondeterministic automaton over bytes with empty moves."""

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append([])
        return len(self.empty) - 1

    def add(self, items, begin: int, fold: bool = False) -> int:
        """Lay out a parsed pattern from ``begin``; returns its last state."""
        at = begin
        for kind, value in items:
            if kind is sre.SUBPATTERN:
                _, added, removed, inner = value
                folded = (fold or bool(added & re.IGNORECASE)) and not removed & re.IGNORECASE
                at = self.add(inner, at, folded)
            elif kind is sre.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.empty[self.add(branch, at, fold)].append(end)
                at = end
            elif kind is sre.MAX_REPEAT:
                at = self._repeat(value, at, fold)
            else:
                end = self.state()
                self.moves[at].append((_bytes_of(kind, value, fold), end))
                at = end
        return at

    def _repeat(self, value, at: int, fold: bool) -> int:
        least, most, inner = value
        for _ in range(least):
            at = self.add(inner, at, fold)
        if most is sre.MAXREPEAT:
            loop = self.state()
            self.empty[at].append(loop)
            self.empty[self.add(inner, loop, fold)].append(loop)
            return loop
        end = self.state()
        self.empty[at].append(end)
        for _ in range(most - least):
            at = self.add(inner, at, fold)
            self.empty[at].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for target in self.empty[todo.pop()]:
                if target not in seen:
                    seen.add(target)
                    todo.append(target)
        return frozenset(seen)


def _bytes_of(kind, value, fold: bool) -> frozenset[int]:
    """The bytes that one parsed character or character class matches."""
    if kind is sre.LITERAL:
        found = {value}
    elif kind is sre.IN:
        found = set()
        for inner, content in value:
            if inner is sre.LITERAL:
                found.add(content)
            elif inner is sre.RANGE:
                found.update(range(content[0], content[1] + 1))
            elif inner is not sre.NEGATE:
                raise ValueError(f"unsupported character class: {inner}")
        if value[0][0] is sre.NEGATE:
            return frozenset(range(256)) - found
    else:
        raise ValueError(f"unsupported pattern element: {kind}")
    if fold:
        found |= {ord(chr(b).swapcase()) for b in found if b < 128}
    return frozenset(found)


@dataclass(frozen=True)
class ByteAutomaton:
    """A deterministic automaton over byte classes.

    ``classes`` maps a byte to its class, ``table[state, class]`` is the next
    state and ``ends[state]`` the numbers of the patterns that end there. State
    0 is dead and state 1 is the start.
    """

    classes: bytes
    table: np.ndarray
    ends: tuple[frozenset[int], ...]


def compile_patterns(patterns: list[bytes], search: bool = False) -> ByteAutomaton:
    """One minimal automaton for all ``patterns``.

    Anchored by default: a run from the start state follows matches that begin
    at its first byte. With ``search`` a match may begin at any byte, and the
    automaton stays in an end state once it has reached one.
    """
    graph = _Graph()
    root = graph.state()
    last = {}
    for number, pattern in enumerate(patterns):
        begin = graph.state()
        graph.empty[root].append(begin)
        last[graph.add(sre_parser.parse(pattern), begin)] = number
    classes, examples = _byte_classes(graph)
    start = graph.closure([root])
    numbers, order = {frozenset(): 0, start: 1}, [frozenset(), start]
    rows, ends = [], []
    for subset in order:
        ended = frozenset(last[s] for s in subset if s in last)
        ends.append(ended)
        row = []
        for byte in examples:
            if search and ended:
                target = subset
            else:
                moved = [to for s in subset for allowed, to in graph.moves[s] if byte in allowed]
                target = graph.closure(moved + [root] * search) if moved or search else frozenset()
            if target not in numbers:
                numbers[target] = len(order)
                order.append(target)
            row.append(numbers[target])
        rows.append(row)
    return _minimise(classes, np.array(rows, dtype=np.int64), ends)


def _byte_classes(graph: _Graph) -> tuple[bytes, list[int]]:
    """Bytes that no move tells apart share a class; one example byte of each class."""
    sets = {allowed for moves in graph.moves for allowed, _ in moves}
    numbers: dict[tuple[bool, ...], int] = {}
    examples, classes = [], bytearray(256)
    for byte in range(256):
        told = tuple(byte in allowed for allowed in sets)
        if told not in numbers:
            numbers[told] = len(examples)
            examples.append(byte)
        classes[byte] = numbers[told]
    return bytes(classes), examples


def _minimise(classes: bytes, table: np.ndarray, ends: list[frozenset[int]]) -> ByteAutomaton:
    """Merge states that no input tells apart, by refining a partition until it is stable."""
    kinds = {ended: number for number, ended in enumerate(dict.fromkeys(ends))}
    group = np.array([kinds[ended] for ended in ends])
    count = 0
    while count != len(np.unique(group)):
        count = len(np.unique(group))
        told = np.column_stack([group, group[table]])
        group = np.unique(told, axis=0, return_inverse=True)[1].reshape(-1)
    # Number the merged states by first appearance: dead stays 0 and start stays 1.
    _, first = np.unique(group, return_index=True)
    keep = np.sort(first)
    renumber = np.empty(count, dtype=np.int64)
    renumber[group[keep]] = np.arange(count)
    merged = renumber[group[table[keep]]]
    return ByteAutomaton(classes, merged.astype(np.int32), tuple(ends[k] for k in keep))
