"""Aligning the tokens of two tokenizers over a corpus, by inverted pair bitmaps.

Tokenizer A is a byte-level BPE, given by its ranks; tokenizer B a sentencepiece model. Two
token occurrences are linked if their bytes overlap in a text. How well two token ids
correspond shows in how many documents hold them linked.

Every text is encoded once. Documents are gathered into segments, and for each pair of ids a
segment keeps the set of its documents that hold the pair, as a list of places or a bitmap,
whichever is shorter. How often a document holds it stands in further bitmaps, one for each
binary digit of the number of links beyond the first. The sets of one pair from different
segments hold different documents, so their sizes add up to the size of their union. At the
end each set gives its pair's count back to its documents.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.byte_bpe import SPLIT_PATTERN
from vitrine.llm.tables import settle

SEGMENT_LINKS = 4_000_000  # links after which a segment is closed
SEGMENT_DOCS = 1 << 16     # documents in a segment, whose places are two bytes long
BATCH_ROWS = 50_000        # rows handed to Spark at once
DECODED_BITMAPS = 256      # bitmaps unpacked at once


class TokenPair:
    """Both tokenizers, with the byte length and the decimal forms of every id."""

    def __init__(self, rank_path: str, piece_path: str):
        with open(rank_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.a_length, self.b_length = (np.array([len(t) for t in s]) for s in (self.a_bytes, self.b_bytes))
        # An id's decimal form with what follows it, inside a group or at its end; 0 fills the rows.
        forms = [f"{i}{after}" for size, ends in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;"))
                 for after in ends for i in range(size)]
        width = max(map(len, forms))
        self.written = np.frombuffer(b"".join(f.encode().ljust(width, b"\0") for f in forms), np.uint8).reshape(-1, width)

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Both tokenizers' ids of a text after one space; None if it has none, or if the
        tokens of B do not spell it exactly. Those of A always do: its ranks hold every byte."""
        if not text:
            return None
        b = self.b.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, b)) != f" {text}".encode():
            return None
        return np.array(self.a.encode_ordinary(f" {text}"), dtype=np.int64), np.array(b, dtype=np.int64)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, bytes, np.ndarray]:
        """The number of groups between common token ends, all groups as text, and the links:
        one number, ``a * size of B + b``, for every two occurrences that share a byte."""
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        is_end = np.zeros((2, a_end[-1] + 1), dtype=bool)
        is_end[0, a_end], is_end[1, b_end] = True, True
        a_closes, b_closes = is_end[1, a_end], is_end[0, b_end]

        # In the text, a group's A tokens come after all tokens of the groups before.
        a_group, b_group = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
        a_before, b_before = (np.append(0, np.flatnonzero(closes) + 1) for closes in (a_closes, b_closes))
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + b_before[a_group]] = a + len(self.a_bytes) * a_closes
        order[np.arange(len(b)) + a_before[b_group + 1]] = b + 2 * len(self.a_bytes) + len(self.b_bytes) * b_closes
        written = self.written[order].ravel()

        b_ends = np.cumsum(is_end[1])
        first = b_ends[a_end - self.a_length[a]]
        count = b_ends[a_end - 1] - first + 1
        partner = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        return len(a_before) - 1, written[written > 0][:-1].tobytes(), np.repeat(a, count) * len(self.b_bytes) + b[partner]


@lru_cache(maxsize=1)
def token_pair(rank_path: str, piece_path: str) -> TokenPair:
    return TokenPair(rank_path, piece_path)


def pack_sets(owner: np.ndarray, place: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Sets of places, given as sorted (owner, place) rows: each set's owner, size and bytes.
    A set is the list of its places, or a bitmap of ``docs`` bits if that is shorter."""
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.empty(0, np.int64)
    ends = np.append(starts[1:], len(owner))[:len(starts)]
    listed, width = place.astype(np.uint16).tobytes(), -(-docs // 8)

    def packed(start: int, end: int) -> bytes:
        if 2 * (end - start) <= width:
            return listed[2 * start:2 * end]
        bits = np.zeros(docs, np.uint8)
        bits[place[start:end]] = 1
        return np.packbits(bits).tobytes()

    return owner[starts], ends - starts, [packed(s, e) for s, e in zip(starts.tolist(), ends.tolist())]


def unpack_sets(sets: list[bytes], sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The members of packed sets as (set, place) rows, in portions."""
    is_list = np.array([len(s) for s in sets]) == 2 * sizes
    lists = np.flatnonzero(is_list)
    yield np.repeat(lists, sizes[lists]), np.frombuffer(b"".join(sets[i] for i in lists), np.uint16)
    bitmaps = np.flatnonzero(~is_list)
    for at in range(0, len(bitmaps), DECODED_BITMAPS):
        some = bitmaps[at:at + DECODED_BITMAPS]
        bits = np.frombuffer(b"".join(sets[i] for i in some), np.uint8).reshape(len(some), -1)
        owner, place = np.nonzero(np.unpackbits(bits, axis=1))
        yield some[owner], place


def _postings(links: list[np.ndarray], b_size: int) -> Iterator[dict]:
    """The packed sets of one segment: for every pair its documents (``weight`` 1, ``first``),
    then one set per binary digit of the links beyond the first."""
    place = np.repeat(np.arange(len(links)), [len(found) for found in links])
    held, times = np.unique(np.concatenate(links) * SEGMENT_DOCS + place, return_counts=True)
    pair, place, more = held // SEGMENT_DOCS, held % SEGMENT_DOCS, times - 1
    digits = int(more.max()).bit_length() if len(more) else 0
    for digit in range(-1, digits):
        chosen = slice(None) if digit < 0 else (more >> digit) & 1 == 1
        owner, size, sets = pack_sets(pair[chosen], place[chosen], len(links))
        yield {"a": owner // b_size, "b": owner % b_size, "weight": np.full(len(owner), 1 << max(digit, 0)),
               "first": np.full(len(owner), digit < 0), "size": size, "docs": sets}


def segments(docs: DataFrame, rank_path: str, piece_path: str) -> DataFrame:
    """Encode (``doc_id``, ``text``) rows into segments, written once.

    The table holds two kinds of rows. A document has its ``segment`` and ``place`` in it,
    ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``groups_sha256``. A posting has
    ``segment``, the ids ``a`` and ``b``, the packed ``docs``, their number ``size``, and by
    how many links each of them counts (``weight``); ``first`` marks the set of all documents
    with the pair.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    document = {"place": "int", "doc_id": id_type, "n_a": "long", "n_b": "long", "n_groups": "long",
                "groups_sha256": "string"}
    posting = {"a": "int", "b": "int", "weight": "long", "first": "boolean", "size": "long", "docs": "binary"}
    columns = {"segment": "string", **document, **posting}

    def close(rows: list[tuple], links: list[np.ndarray], b_size: int) -> Iterator[pd.DataFrame]:
        found = pd.DataFrame(dict(zip(document, map(list, zip(*rows)))), dtype=object)
        segment = uuid4().hex
        for table in (found, *map(pd.DataFrame, _postings(links, b_size))):
            absent = {name: None for name in columns if name not in table}
            for at in range(0, len(table), BATCH_ROWS):
                yield table.iloc[at:at + BATCH_ROWS].assign(**absent).assign(segment=segment)[list(columns)]

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, rows, links, open_links = token_pair(rank_path, piece_path), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = tokens.encode(text)
                if ids is None:
                    rows.append((len(rows), doc_id, 0, 0, 0, ""))
                    links.append(np.empty(0, np.int64))
                else:
                    n_groups, groups, found = tokens.align(*ids)
                    rows.append((len(rows), doc_id, len(ids[0]), len(ids[1]), n_groups, sha256(groups).hexdigest()))
                    links.append(found)
                    open_links += len(found)
                if open_links >= SEGMENT_LINKS or len(rows) == SEGMENT_DOCS:
                    yield from close(rows, links, len(tokens.b_bytes))
                    rows, links, open_links = [], [], 0
        if rows:
            yield from close(rows, links, len(tokens.b_bytes))

    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    return settle(docs.select("doc_id", "text").mapInPandas(build, schema))


def pair_counts(encoded: DataFrame) -> DataFrame:
    """How well each two ids ``a`` and ``b`` correspond: the number of ``docs`` that hold them
    linked, of ``links`` in all, and whether no other B id has more documents with this A id
    (``is_best``)."""
    counts = encoded.where("a is not null").groupBy("a", "b").agg(
        F.sum(F.when(F.col("first"), F.col("size"))).alias("docs"), F.sum(F.col("weight") * F.col("size")).alias("links"))
    return counts.withColumn("is_best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def _scores(sets: pd.DataFrame) -> pd.DataFrame:
    """Per document of one segment, the links that are best ones and the sum of link counts."""
    weight, count = sets["weight"].to_numpy(), sets["count"].to_numpy()
    best = weight * sets["is_best"].to_numpy()
    totals = np.zeros((2, SEGMENT_DOCS), dtype=np.int64)
    for owner, place in unpack_sets(sets["docs"].tolist(), sets["size"].to_numpy()):
        np.add.at(totals[0], place, best[owner])
        np.add.at(totals[1], place, (weight * count)[owner])
    held = np.flatnonzero(totals[1])
    return pd.DataFrame({"segment": sets["segment"].iloc[0], "place": held, "n_best": totals[0, held],
                         "count_sum": totals[1, held]})


def align_tokens(docs: DataFrame, rank_path: str, piece_path: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Align both tokenizers' tokens in every text.

    Returns one row per row of ``docs``: ``doc_id``; its tokens ``n_a`` and ``n_b``; the groups
    ``n_groups`` that common token ends cut them into, and ``groups_sha256``, the digest of
    ``a1,a2|b1;a3|b2,b3``; its ``n_links``; how many of them join an A id to one of the B ids
    it shares most documents with (``n_best``); and ``count_sum``, the sum over links of the
    number of documents with that pair.

    A null or empty text has no tokens, nor has one that either tokenizer cannot spell
    exactly: its counts are 0 and the digest is ''. Every row is a document of its own, with
    or without an id. All executors must be able to read both files.
    """
    encoded = segments(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), rank_path, piece_path)
    counts = pair_counts(encoded).select("a", "b", F.col("docs").alias("count"), "is_best")
    scores = (encoded.where("a is not null").select("segment", "a", "b", "weight", "size", "docs")
              .join(counts, ["a", "b"]).groupBy("segment")
              .applyInPandas(_scores, "segment string, place int, n_best long, count_sum long"))
    none = F.lit(0).cast("bigint")
    return (encoded.where("place is not null").join(scores, ["segment", "place"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
                    F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"),
                    "groups_sha256"))
