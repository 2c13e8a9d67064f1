"""Credentials in text, found by one deterministic automaton for all rules.

``find_secrets`` reads every text once, byte by byte, through the combined automaton of
all rules. Where it accepts, the rule's own small automata fix the match: one read
backwards gives the leftmost start, one read forwards the longest end. Matches of one
rule do not overlap; matches of different rules may.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.llm.automaton import Automaton, compile_patterns

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``tail`` is the shortest allowed run of the pattern's last,
    repeated class; a shorter match is dropped but still uses up its text.

    A match must keep matching as it grows, as patterns that end in a repeated class or
    have one length do: a rule's match never lies strictly inside another of its matches.
    Give minimum lengths by ``tail``; long counted repeats multiply the combined states.
    ``rest`` may follow a match of ``pattern`` and then belongs to it; only the rule's own
    automaton reads it, so it may be as involved as it needs to be.
    """

    kind: str
    pattern: str
    tail: int = 1
    rest: str = ""


ASSIGNED, ACCESS_KEY, HEX_KEY = "assign", "access", "hex"

# A private key reaches from its BEGIN to its END marker. Where the text breaks off before
# that, it is the header fields and lines of key characters that follow; line ends may be escaped.
_KEY_NAME = r"[A-Z ]*PRIVATE KEY( BLOCK)?-----"
_UP_TO_DASHES = r"([^\-]|-[^\-]|--[^\-]|---[^\-]|----[^\-])*"
_LINE_END = r"[\x20\x09]*(\x0D?\x0A|(\\r)?\\n)[\x20\x09]*"
_KEY_LINES = (rf"({_LINE_END}([A-Za-z\-]+:[^\x0A\\]*)?)*{_LINE_END}[A-Za-z0-9+/=]{{16}}[A-Za-z0-9+/=]*"
              rf"(({_LINE_END})+[A-Za-z0-9+/=]+)*")

RULES = (
    Rule(ASSIGNED, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=\-]+""", 6),
    Rule(ACCESS_KEY, r"AKIA[A-Z0-9]+", 16),
    Rule(HEX_KEY, r"[0-9a-f]{24,}"),
    Rule("private_key", rf"-----BEGIN {_KEY_NAME}",
         rest=rf"{_UP_TO_DASHES}-----END {_KEY_NAME}|{_KEY_LINES}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9\-]+", 10),
    Rule("code_host_token", r"gh[opsu]_[A-Za-z0-9]+", 36),
)


class Scanner:
    """The automata of a rule set and the scan that uses them."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = tuple(rules)
        patterns = [r.pattern for r in rules]
        self.combined = compile_patterns(patterns, anywhere=True)
        self.search = [compile_patterns([p], anywhere=True) for p in patterns]
        self.forward = [compile_patterns([f"{r.pattern}({r.rest})?" if r.rest else r.pattern], anywhere=False)
                        for r in rules]
        self.backward = [compile_patterns([p], anywhere=False, backwards=True) for p in patterns]

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of every match in ``data``, sorted; byte offsets."""
        dfa = self.combined
        steps, accepting, accepts = dfa.steps, dfa.first_accepting, dfa.accepts
        state = dfa.start
        free = [0] * len(self.rules)  # where the next match of each rule may begin
        found: list[tuple[int, int, int]] = []
        for at, byte in enumerate(data.translate(dfa.classes), 1):
            state = steps[state + byte]
            if state >= accepting:
                for rule in accepts[state]:
                    if at > free[rule]:
                        self._settle(rule, data, at, free, found)
        return sorted(found)

    def _settle(self, rule: int, data: bytes, end: int, free: list[int], found: list) -> None:
        """Record the match of ``rule`` that first accepts at ``end``, if one begins at or
        after ``free[rule]``; move ``free[rule]`` past the text that is dealt with."""
        start = self._leftmost(rule, data, free[rule], end)
        if start is None:
            # Only a match that overlaps the last one ends here. Search on from that one.
            dfa = self.search[rule]
            state, at = dfa.start, free[rule]
            while at < len(data):
                state = dfa.steps[state + dfa.classes[data[at]]]
                at += 1
                if state >= dfa.first_accepting:
                    start = self._leftmost(rule, data, free[rule], at)
                    break
                if state == dfa.start and at >= end:
                    break
            if start is None:
                free[rule] = at
                return
        first, last = self._longest(self.forward[rule], data, start)
        free[rule] = last
        if last - first + 1 >= self.rules[rule].tail:
            found.append((start, rule, last))

    def _leftmost(self, rule: int, data: bytes, low: int, end: int) -> int | None:
        dfa = self.backward[rule]
        state, start = dfa.start, None
        for at in range(end - 1, low - 1, -1):
            state = dfa.steps[state + dfa.classes[data[at]]]
            if state == dfa.dead:
                break
            if state >= dfa.first_accepting:
                start = at
        return start

    @staticmethod
    def _longest(dfa: Automaton, data: bytes, start: int) -> tuple[int, int]:
        """The first and the last end of a match that begins at ``start``."""
        state, ends = dfa.start, []
        for at in range(start, len(data)):
            state = dfa.steps[state + dfa.classes[data[at]]]
            if state == dfa.dead:
                break
            if state >= dfa.first_accepting:
                ends = [ends[0] if ends else at + 1, at + 1]
        return ends[0], ends[1]


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    """The compiled rules, built once on the driver and sent to the tasks."""
    return Scanner(rules)


def text_spans(text: str, scan: Scanner) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, by start, then rule order; offsets
    count code points and ``end`` is exclusive."""
    data = text.encode("utf-8", "replace")
    found = scan.scan(data)
    rules = scan.rules
    if len(data) == len(text):
        return [(rules[r].kind, s, e) for s, r, e in found]
    spans, done, chars = [], 0, 0
    for start, rule, end in found:
        chars += len(data[done:start].decode("utf-8"))
        done = start
        spans.append((rules[rule].kind, chars, chars + len(data[start:end].decode("utf-8"))))
    return spans


def find_secrets(text: str | Column, rules: Sequence[Rule] = RULES) -> Column:
    """Every secret in a text column, as an array of (kind, start, end) sorted by start,
    then by rule order. Null and empty texts give an empty array."""
    scan = scanner(tuple(rules))

    @F.pandas_udf(SPANS_TYPE)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in text_spans(t, scan)]
                             if t else [] for t in texts], dtype=object)

    return spans(F.col(text) if isinstance(text, str) else text)


def mask_secrets(text: str | Column, spans: str | Column) -> Column:
    """The text with every span that ``find_secrets`` gave replaced by ``[<kind>]``.

    Overlapping spans are replaced together, named after the first. Null stays null.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, s) for t, s in zip(texts, found)], dtype=object)

    as_column = [F.col(c) if isinstance(c, str) else c for c in (text, spans)]
    return masked(*as_column)


def without_secrets(text: str | Column, rules: Sequence[Rule] = RULES) -> Column:
    """The text as ``mask_secrets`` leaves it, found and masked in one pass."""
    scan = scanner(tuple(rules))

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, [{"kind": k, "start": s, "end": e} for k, s, e in text_spans(t, scan)] if t else ())
                          for t in texts], dtype=object)

    return cleaned(F.col(text) if isinstance(text, str) else text)


def _masked(text: str | None, spans) -> str | None:
    if text is None or spans is None or len(spans) == 0:
        return text
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done:span["start"]], f"[{span['kind']}]"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])
