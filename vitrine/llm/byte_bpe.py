"""Byte-level BPE encoding and decoding by tree reduction.

Encodings form a monoid: those of two neighbouring strings join to that of their
concatenation. So a text is halved until the parts are short, and neighbours are joined on
the way back up. A join works anew on a window around the seam and widens it until what
lies outside provably stays.

The tokenizer's split pattern cuts a text into pieces that are encoded one by one, so the
tree has two storeys:

* Texts: the halves' pieces are split anew around the seam, until a piece begins where one
  of the right half began. From there on the pattern sees what it saw before.
* Pieces too long to merge at once: tokens around the seam are merged anew, until those at
  the window's two edges come out unchanged and still stand beside their outer neighbours.
  A sequence of tokens is the encoding of its bytes exactly when every two neighbours are
  the encoding of theirs, and all pairs outside the window are untouched.

Decoding concatenates the bytes of the halves, up the same kind of tree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate, batched, chain
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern that belongs to the published rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# What it means for ASCII texts, in terms of the faster standard module.
ASCII_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+"
                 r"|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")

# Before a single blank between two words the pattern always starts a new piece, whatever
# went before, so a long text can be cut there.
_SEAM = re.compile(r"\S(?= \S)")
STRETCH = 1 << 18      # characters that are encoded together; longer texts are cut at the next seam

LEAF_CHARS = 1 << 10   # texts up to this length are split into pieces at once
READ_ON = 3            # characters by which the pattern may look beyond the end of a piece
LEAF_BYTES = 32        # pieces up to this length are merged at once
LEAF_TOKENS = 1 << 10  # tokens that are decoded at once
WINDOW = 4             # pieces or tokens beside a seam that are encoded anew first
TOGETHER = 1 << 13     # short pieces that are merged side by side
REMEMBERED = 48 << 20  # bytes that a process spends on encodings of known pieces
ENTRY_BYTES = 200      # what remembering a piece takes beside its characters and ids
UNRANKED = 1 << 62     # stands for the rank of a pair that is no token


class BytePairEncoder:
    """Encodes and decodes with one table of ranks (bytes to token id)."""

    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int = LEAF_BYTES):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.any_pieces = regex.compile(SPLIT_PATTERN).findall
        self.ascii_pieces = re.compile(ASCII_PATTERN).findall
        self.leaf_bytes = max(leaf_bytes, 1)
        self.known: dict[str, bytes] = {}  # a piece's ids as the bytes of an int32 array
        self.known_bytes = 0
        pairs = sorted((ranks[token[:at]] << 32 | ranks[token[at:]], rank) for token, rank in ranks.items()
                       for at in range(1, len(token)) if token[:at] in ranks and token[at:] in ranks)
        self.pairs, self.merged = np.array([*pairs, (UNRANKED, UNRANKED)]).T.copy()
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        self.byte_pairs = self.pair_ranks(self.byte_ids[:, None], self.byte_ids)

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; special tokens' strings are ordinary text."""
        return self.encode_all([text])[0].tolist()

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of every text (none for null), encoding new pieces of many texts together."""
        ids: list[list[np.ndarray]] = [[np.empty(0, np.int32)] for _ in texts]
        waiting, characters = [], 0
        for number, stretch in chain(((n, s) for n, text in enumerate(texts) for s in stretches(text or "")),
                                     [(None, "")]):
            waiting.append((number, self.pieces(stretch)))
            characters += len(stretch)
            if characters >= STRETCH or number is None:
                self.learn(set().union(*(pieces for _, pieces in waiting)).difference(self.known))
                for owner, pieces in waiting:
                    if pieces:
                        ids[owner].append(np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32))
                waiting, characters = [], 0
                if self.known_bytes > REMEMBERED:
                    self.known.clear()
                    self.known_bytes = 0
        return [np.concatenate(parts) for parts in ids]

    def pieces(self, text: str) -> list[str]:
        """The matches of the split pattern: those of the text's halves, joined."""
        if len(text) <= LEAF_CHARS:
            return self.split(text)
        middle = len(text) // 2
        return self.join_pieces(self.pieces(text[:middle]), self.pieces(text[middle:]))

    def split(self, text: str) -> list[str]:
        return self.ascii_pieces(text) if text.isascii() else self.any_pieces(text)

    def join_pieces(self, left: list[str], right: list[str]) -> list[str]:
        """The pieces of two neighbours' concatenated text, from their pieces."""
        before = ""
        while left and len(before) < READ_ON:
            before = left.pop() + before
        width = WINDOW
        while True:
            window = self.split(before + "".join(right[:width]))
            if width >= len(right):
                return left + window
            # Where pieces of the right half begin, as far as the window's end has no say in them.
            ends = list(accumulate(map(len, right[:width]), initial=len(before)))
            starts = {end: at for at, end in enumerate(ends) if end <= ends[-1] - READ_ON}
            for at, end in enumerate(accumulate(map(len, window)), 1):
                if end in starts:
                    return left + window[:at] + right[starts[end]:]
            width *= 2

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces and remember the results: short ones together, long ones by halves."""
        by_width: dict[int, dict[str, bytes]] = {}
        pieces = list(pieces)
        for piece in pieces:
            raw = piece.encode("utf-8", "replace")
            if raw in self.ranks:
                self.known[piece] = np.int32(self.ranks[raw]).tobytes()
            elif len(raw) > self.leaf_bytes:
                self.known[piece] = np.array(self.encode_piece(raw), np.int32).tobytes()
            else:
                by_width.setdefault(-(-len(raw) // 8) * 8, {})[piece] = raw
        for width, group in by_width.items():
            for part in batched(group.items(), TOGETHER):
                ids, ends = self.merge_all([raw for _, raw in part], width)
                start, raw_ids = 0, ids.tobytes()
                for (piece, _), end in zip(part, (ends * ids.itemsize).tolist()):
                    self.known[piece] = raw_ids[start:end]
                    start = end
        self.known_bytes += sum(ENTRY_BYTES + len(piece) + len(self.known[piece]) for piece in pieces)

    def merge_all(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """``merge`` for many pieces of at most ``width`` bytes at once, a row for each:
        all their ids in one array, and where each piece's ids end in it."""
        count = len(pieces)
        lengths = np.array([len(piece) for piece in pieces])
        codes = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(-1, width)
        places = np.arange(width + 1)
        # One column more than the widest piece; -1 stands where no token is.
        tokens = np.full((count, width + 1), -1)
        tokens[:, :width] = np.where(places[:-1] < lengths[:, None], self.byte_ids[codes], -1)
        ranks = np.full((count, width + 1), UNRANKED)
        ranks[:, :width - 1] = np.where(places[1:width] < lengths[:, None], self.byte_pairs[codes[:, :-1], codes[:, 1:]],
                                        UNRANKED)
        # A merged pair stays in its left place; the places beside each token skip the gaps.
        after = np.tile(np.minimum(places + 1, width), (count, 1))
        before = np.tile(np.maximum(places - 1, 0), (count, 1))
        rows = np.arange(count)
        while len(rows):
            at = ranks[rows].argmin(axis=1)
            lowest = ranks[rows, at]
            some = lowest != UNRANKED
            rows, at, lowest = rows[some], at[some], lowest[some]
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            tokens[rows, at], tokens[rows, gone], ranks[rows, gone] = lowest, -1, UNRANKED
            after[rows, at], before[rows, following] = following, at
            ranks[rows, at] = self.pair_ranks(lowest, tokens[rows, following])
            inner = at > 0
            rows_in, previous = rows[inner], previous[inner]
            ranks[rows_in, previous] = self.pair_ranks(tokens[rows_in, previous], lowest[inner])
        there = tokens >= 0
        return tokens[there].astype(np.int32), there.sum(axis=1).cumsum()

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of every two neighbours' merger; ``UNRANKED`` where they make no token."""
        keys = np.where(right < 0, UNRANKED, left << 32 | right)
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.merged[at], UNRANKED)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode one piece: cut it in two, encode both parts, join them.

        The left part's length is a power of two. So in a long run of one character the
        tokens end at the seams, and joining them changes nothing.
        """
        if len(piece) <= self.leaf_bytes:
            return self.merge(piece)
        middle = 1 << (len(piece) - 1).bit_length() - 1
        return self.join(self.encode_piece(piece[:middle]), self.encode_piece(piece[middle:]))

    def merge(self, piece: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until no pair has a rank."""
        size, rank_of = len(piece), self.ranks.get
        # Where the token that starts at a place ends, and where the one before it starts. A
        # place where no token starts any more has the end of the piece, whose own entry is -1.
        ends, before = [*range(1, size + 1), -1], list(range(-1, size))
        pairs = [(rank, at, at + 2) for at in range(size - 1) if (rank := rank_of(piece[at:at + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, start, end = heappop(pairs)
            middle = ends[start]
            if ends[middle] != end:
                continue  # one of the two has been merged since
            ends[start], ends[middle], before[end] = end, size, start
            for a, b in ((before[start], end), (start, ends[end])):
                if a >= 0 and b >= 0 and (rank := rank_of(piece[a:b])) is not None:
                    heappush(pairs, (rank, a, b))
        ids, start = [], 0
        while start < size:
            ids.append(self.ranks[piece[start:ends[start]]])
            start = ends[start]
        return ids

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbours' concatenated bytes, from their encodings."""
        width = WINDOW
        while True:
            a, b = max(len(left) - width, 0), min(width, len(right))
            window = self.merge(self.decode(left[a:]) + self.decode(right[:b]))
            if (a == 0 or self.settled(left[a - 1], left[a], window[0])) and \
                    (b == len(right) or self.settled(right[b], right[b - 1], window[-1], after=True)):
                return left[:a] + window + right[b:]
            width *= 2

    def settled(self, outer: int, was: int, now: int, after: bool = False) -> bool:
        """Whether a window's edge token is unchanged and still stands beside ``outer``."""
        pair = [now, outer] if after else [outer, now]
        return was == now and self.merge(self.decode(pair)) == pair

    def decode(self, ids) -> bytes:
        """The bytes of a token sequence: those of its halves, concatenated."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def stretches(text: str) -> Iterator[str]:
    """``text`` in parts whose pieces are the pieces of the whole, to bound memory."""
    start = 0
    while seam := _SEAM.search(text, start + STRETCH):
        yield text[start:seam.end()]
        start = seam.end()
    yield text[start:]


def portions(texts: pd.Series) -> Iterator[list[str | None]]:
    """A batch in parts of about ``STRETCH`` characters, so that results leave early."""
    part, characters = [], 0
    for text in texts:
        part.append(text)
        characters += len(text or "")
        if characters >= STRETCH:
            yield part
            part, characters = [], 0
    if part:
        yield part


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank file's table: one base64 token and its id per line."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a rank file, built once per Python process."""
    return BytePairEncoder(read_ranks(path))


def encode_text(text: str | Column, ranks_path: str) -> Column:
    """Token ids (array<int>) of a text column by the rank file at ``ranks_path``, which
    every executor must be able to read. Null and empty texts give an empty array."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoder(ranks_path)
        for texts in batches:
            for part in portions(texts):
                yield pd.Series(bpe.encode_all(part), dtype=object)

    return ids(F.col(text) if isinstance(text, str) else text)


def decode_tokens(ids: str | Column, ranks_path: str) -> Column:
    """The bytes (binary) that an array of token ids stands for; null stays null."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoder(ranks_path)
        for arrays in batches:
            yield pd.Series([None if a is None else bpe.decode(a.tolist()) for a in arrays], dtype=object)

    return decoded(F.col(ids) if isinstance(ids, str) else ids)


def round_trip(text: str | Column, ranks_path: str) -> Column:
    """A text column as struct<ids, decoded>: its token ids and the bytes they stand for,
    made in one pass, so that the ids need not travel to Python again."""

    @F.pandas_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = encoder(ranks_path)
        for texts in batches:
            for part in portions(texts):
                ids = bpe.encode_all(part)
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object),
                                    "decoded": pd.Series([bpe.decode(i.tolist()) for i in ids], dtype=object)})

    return both(F.col(text) if isinstance(text, str) else text)
