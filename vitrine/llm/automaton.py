"""Regular expressions over bytes, compiled to minimal deterministic automata.

A small pattern language is enough for scanning rules: literals, ``\\xHH`` and
``\\<punctuation>`` escapes, ``[...]`` classes with ranges and negation, ``(...)``,
``(?i:...)`` for ASCII letters in either case, ``|`` and the repeats ``? * + {m} {m,}
{m,n}``. Patterns describe ASCII text; a byte of a multi-byte UTF-8 character is matched
only by a negated class.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Automaton:
    """Transition arrays of a minimal DFA.

    Bytes are first mapped to ``width`` classes (``classes``, a translation table for
    ``bytes.translate``). A state is the offset of its row, so one step is
    ``state = steps[state + byte_class]``. States from ``first_accepting`` on accept the
    patterns listed in ``accepts[state]``. ``dead`` is the row no match leaves, or -1.
    """

    classes: bytes
    width: int
    steps: list[int]
    start: int
    first_accepting: int
    accepts: dict[int, tuple[int, ...]]
    dead: int


class _Parser:
    """Recursive descent from pattern text to a tree of (kind, ...) tuples."""

    def __init__(self, pattern: str):
        self.text, self.at, self.any_case = pattern, 0, False

    def parse(self):
        tree = self.alternatives()
        if self.at != len(self.text):
            raise ValueError(f"unexpected {self.text[self.at]!r} at {self.at} in {self.text!r}")
        return tree

    def peek(self) -> str:
        return self.text[self.at:self.at + 1]

    def take(self) -> str:
        char = self.text[self.at]
        self.at += 1
        return char

    def alternatives(self):
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return ("any", options)

    def sequence(self):
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeated(self.atom()))
        return ("all", parts)

    def repeated(self, item):
        bounds = {"?": (0, 1), "*": (0, None), "+": (1, None)}
        if self.peek() in bounds and self.peek():
            return ("repeat", item, *bounds[self.take()])
        if self.peek() == "{":
            close = self.text.index("}", self.at)
            low, comma, high = self.text[self.at + 1:close].partition(",")
            self.at = close + 1
            return ("repeat", item, int(low), int(high) if high else None if comma else int(low))
        return item

    def atom(self):
        char = self.take()
        if char == "(":
            outer = self.any_case
            if self.text.startswith("?i:", self.at):
                self.at += 3
                self.any_case = True
            tree = self.alternatives()
            self.take()
            self.any_case = outer
            return tree
        if char == "[":
            return ("bytes", self.byte_class())
        return ("bytes", self.cased({self.literal(char)}))

    def literal(self, char: str) -> int:
        if char != "\\":
            return ord(char)
        char = self.take()
        if char == "x":
            self.at += 2
            return int(self.text[self.at - 2:self.at], 16)
        if char.isalnum():
            raise ValueError(f"unsupported escape \\{char} in {self.text!r}")
        return ord(char)

    def byte_class(self) -> frozenset[int]:
        negated = self.peek() == "^"
        if negated:
            self.take()
        members: set[int] = set()
        while self.peek() != "]":
            low = self.literal(self.take())
            high = low
            if self.peek() == "-" and self.text[self.at + 1] != "]":
                self.take()
                high = self.literal(self.take())
            members.update(range(low, high + 1))
        self.take()
        members = set(self.cased(members))
        return frozenset(set(range(256)) - members if negated else members)

    def cased(self, members: set[int]) -> frozenset[int]:
        if self.any_case:
            letters = {b for b in members if chr(b).isascii() and chr(b).isalpha()}
            members = members | {b ^ 0x20 for b in letters}
        return frozenset(members)


class _Nfa:
    """Thompson construction; ``backwards`` builds the automaton of the reversed language."""

    def __init__(self, backwards: bool):
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.backwards = backwards

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, tree, begin: int) -> int:
        """Append ``tree`` after state ``begin``; return the state where it ends."""
        kind = tree[0]
        if kind == "bytes":
            end = self.state()
            self.moves[begin].append((tree[1], end))
            return end
        if kind == "all":
            for part in reversed(tree[1]) if self.backwards else tree[1]:
                begin = self.add(part, begin)
            return begin
        end = self.state()
        if kind == "any":
            for option in tree[1]:
                self.free[self.add(option, begin)].append(end)
            return end
        _, item, low, high = tree
        for _ in range(low):
            begin = self.add(item, begin)
        if high is None:
            loop = self.state()
            self.free[begin].append(loop)
            self.free[self.add(item, loop)].append(loop)
            self.free[loop].append(end)
            return end
        for _ in range(high - low):
            self.free[begin].append(end)
            begin = self.add(item, begin)
        self.free[begin].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, queue = set(states), list(states)
        while queue:
            for follower in self.free[queue.pop()]:
                if follower not in seen:
                    seen.add(follower)
                    queue.append(follower)
        return frozenset(seen)


def compile_patterns(patterns: Sequence[str], anywhere: bool, backwards: bool = False) -> Automaton:
    """One minimal DFA for all ``patterns``.

    With ``anywhere`` a match may begin at every byte (for searching); otherwise only at
    the first byte read. ``backwards`` matches the reversed text.
    """
    nfa = _Nfa(backwards)
    ends: dict[int, int] = {}
    begins = []
    for rule, pattern in enumerate(patterns):
        begin = nfa.state()
        begins.append(begin)
        ends[nfa.add(_Parser(pattern).parse(), begin)] = rule

    # Bytes that no pattern tells apart share a class.
    sets = sorted({members for moves in nfa.moves for members, _ in moves}, key=sorted)
    kinds: dict[tuple[bool, ...], int] = {}
    classes = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
    width = len(kinds)
    sample = [classes.index(c) for c in range(width)]

    # Subset construction.
    start = nfa.closure(begins)
    number = {start: 0}
    order, rows = [start], []
    while len(rows) < len(order):
        current = order[len(rows)]
        moves = [move for state in current for move in nfa.moves[state]]
        row = []
        for byte in sample:
            reached = {target for members, target in moves if byte in members}
            after = nfa.closure(reached | set(begins) if anywhere else reached)
            if after not in number:
                number[after] = len(order)
                order.append(after)
            row.append(number[after])
        rows.append(row)
    accepted = [tuple(sorted(ends[s] for s in states if s in ends)) for states in order]
    return _minimal(classes, width, np.array(rows), accepted)


def _minimal(classes: bytes, width: int, rows: np.ndarray, accepted: list[tuple[int, ...]]) -> Automaton:
    """Merge states that no input tells apart, by refining the partition until it is stable."""
    kinds = {a: i for i, a in enumerate(sorted(set(accepted)))}
    block = np.array([kinds[a] for a in accepted])
    while True:
        seen = np.column_stack([block, block[rows]])
        _, refined = np.unique(seen, axis=0, return_inverse=True)
        refined = refined.reshape(-1)
        if refined.max() == block.max():
            break
        block = refined
    # Accepting states are numbered last, so one comparison recognises them.
    members = {b: int(np.flatnonzero(block == b)[0]) for b in range(block.max() + 1)}
    ranked = sorted(members, key=lambda b: (bool(accepted[members[b]]), b))
    place = {b: i * width for i, b in enumerate(ranked)}
    steps = [place[int(t)] for b in ranked for t in block[rows[members[b]]]]
    accepts = {place[b]: accepted[members[b]] for b in ranked if accepted[members[b]]}
    dead = [p for b, p in place.items()
            if p not in accepts and all(t == p for t in steps[p:p + width])]
    return Automaton(classes, width, steps, place[int(block[0])],
                     min(accepts, default=len(steps)), accepts, dead[0] if dead else -1)
