"""Removing byte strings that documents have in common, by longest-previous-factor arrays.

Where two places share 200 bytes, some 80-byte run in them has the smallest hash: their
anchor. Neighbouring windows of 200 bytes mostly share one and form a stretch. Anchors and
stretches are first compared by hash alone. A stretch found in several places is repeated as
a whole, so copied texts are settled without sending them anywhere. Text is only sent where
one anchor has different surroundings, once for each of them.

These strings are sorted in suffix order. There, the longest match that a suffix has at an
earlier place is the one with its previous or its next neighbour of smaller place: the
longest previous factor. Later copies of a match go while the first stays; or all of them go.

An anchor with very many surroundings is no burden on one task: their windows are told apart
by longer anchors, until few surroundings share one or the anchor is the window itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import settle

WINDOW_BYTES = 200
ANCHOR_BYTES = 80
BUCKET_STRINGS = 5_000   # surroundings of one anchor that are sorted in one task
TASK_WINDOWS = 400_000   # windows of many anchors that one task sorts together
PIECE_BYTES = 1 << 20    # of a text, hashed at once

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = ["doc_id", "version", "start", "windows"]


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours, by doubling."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(PIECE_BYTES + WINDOW_BYTES, base, np.uint64))


_BYTE = np.random.default_rng(13).integers(0, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_UP, _DOWN = _powers(int(_MIX)), _powers(pow(int(_MIX), -1, 1 << 64))


def _run_hashes(data: np.ndarray, run: int) -> np.ndarray:
    """A hash of the ``run`` bytes from every place on, from running sums."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _DOWN[:len(data)])])
    hashes = (sums[run:] - sums[:-run]) * _UP[:len(data) - run + 1]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def stretches(data: bytes, run: int = ANCHOR_BYTES) -> list[tuple[int, int, int, bool]]:
    """Cut the windows of a text into stretches that share an anchor of ``run`` bytes.

    Each is (first window, number of windows, anchor, whether its anchor occurs in it twice,
    so that it may match itself). A text of under 200 bytes has none.
    """
    found, reach = [], WINDOW_BYTES - run
    for base in range(0, len(data) - WINDOW_BYTES + 1, PIECE_BYTES):
        piece = np.frombuffer(data, np.uint8, min(PIECE_BYTES + WINDOW_BYTES - 1, len(data) - base), base)
        hashes = _run_hashes(piece, run)
        lowest = _extreme(hashes, reach + 1, np.minimum)
        edge = np.zeros(reach, np.uint64)
        anchors = np.flatnonzero(hashes == _extreme(np.concatenate([edge, lowest, edge]), reach + 1, np.maximum))
        by_hash = anchors[np.argsort(hashes[anchors], kind="stable")]
        again = (hashes[by_hash[1:]] == hashes[by_hash[:-1]]) & (np.diff(by_hash) <= reach)
        starts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
        sizes = np.diff(np.append(starts, len(lowest)))
        if sizes.max() > reach + 1:  # a run of one hash over and over
            parts = -(-sizes // (reach + 1))
            within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(starts, parts) + within * (reach + 1)
            sizes = np.diff(np.append(starts, len(lowest)))
        keys = lowest[starts]
        own = np.isin(keys, hashes[by_hash[1:][again]]) if again.any() else np.zeros(len(keys), bool)
        found += zip((starts + base).tolist(), sizes.tolist(), keys.view(np.int64).tolist(), own.tolist())
    return found


def _cut(data: Column, run: int, content_type: str) -> Column:
    """The stretches of a column of texts, each with its own bytes (``binary``) or only a
    hash of them (``long``) as its ``content``."""
    @F.pandas_udf(f"array<struct<start:int,windows:int,key:long,own:boolean,content:{content_type}>>")
    def cut(texts: pd.Series) -> pd.Series:
        def content(string: bytes):
            return string if content_type == "binary" else xxhash.xxh3_64_intdigest(string) - (1 << 63)

        return pd.Series([[{"start": s, "windows": n, "key": k, "own": o,
                            "content": content(data[s:s + n + WINDOW_BYTES - 1])}
                           for s, n, k, o in stretches(data, run)] for data in texts], dtype=object)

    return cut(data)


def longest_match(place: np.ndarray, common: np.ndarray, least: int) -> np.ndarray:
    """For every suffix in suffix order, its longest common prefix with one of smaller place.

    ``common`` is the length of the prefix each has in common with the one before. Only
    matches of ``least`` and more count; without one the result is 0.
    """
    def looking_back(place: np.ndarray, common: np.ndarray) -> np.ndarray:
        before, common = np.arange(len(place)) - 1, common.copy()

        def unsettled(at: np.ndarray) -> np.ndarray:
            at = at[common[at] >= least]
            return at[place[before[at]] > place[at]]

        at = unsettled(np.arange(len(place)))
        while len(at):  # everything between a suffix and the one before it has a greater place
            over = before[at]
            common[at], before[at] = np.minimum(common[at], common[over]), before[over]
            at = unsettled(at)
        return np.where(common >= least, common, 0)

    after = np.append(common[1:], 0)[::-1]
    return np.maximum(looking_back(place, common), looking_back(place[::-1], after)[::-1])


def _matched(keep_first: bool):
    """A function that finds the windows with a match among the strings of one task."""

    def match(strings: pd.DataFrame) -> pd.DataFrame:
        strings = strings.sort_values(["doc_id", "version", "start"])
        sizes = strings["windows"].to_numpy()
        data = np.frombuffer(b"".join(strings["content"]), np.uint8)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = offset + np.repeat(np.cumsum(sizes + WINDOW_BYTES - 1) - (sizes + WINDOW_BYTES - 1), sizes)
        suffixes = np.lib.stride_tricks.sliding_window_view(data, WINDOW_BYTES)[place].view(f"S{WINDOW_BYTES}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        common = np.append(0, np.where(suffixes[1:] == suffixes[:-1], WINDOW_BYTES, 0))
        found = longest_match(place[order], common, WINDOW_BYTES)
        if not keep_first:
            found = np.maximum(found, longest_match(-place[order], common, WINDOW_BYTES))
        hit = np.sort(order[found > 0])
        first = np.flatnonzero(np.append(True, (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0))) if len(hit) else hit
        last = np.append(first[1:], len(hit)) - 1 if len(hit) else hit
        rows, begin = owner[hit[first]], strings["start"].to_numpy()
        return pd.DataFrame({"doc_id": strings["doc_id"].to_numpy()[rows],
                             "version": strings["version"].to_numpy()[rows],
                             "start": begin[rows] + offset[hit[first]],
                             "windows": hit[last] - hit[first] + 1})

    return match


def _collapse(places: DataFrame, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """Places (with ``key``, ``content``, ``own``) whose content is found elsewhere too, and
    one place for each content of the keys that have several."""
    contents = settle(places.groupBy("key", "content").agg(
        F.count(F.lit(1)).alias("n"), F.max("own").alias("own"), F.min(F.struct(*_PLACE)).alias("first")))
    repeated = places.join(contents.where("n > 1").select("key", "content", "first"), ["key", "content"])
    if keep_first:
        repeated = repeated.where(F.struct(*_PLACE) != F.col("first"))
    open_keys = contents.groupBy("key").agg(F.count(F.lit(1)).alias("contents"), F.max("own").alias("any_own"))
    rest = contents.join(open_keys.where("contents > 1 or any_own").select("key", "contents"), "key")
    return repeated.select(*_PLACE), rest.select("key", "content", "own", "contents", "first.*")


def repeated_stretches(docs: DataFrame, doc_id: str, text: str, keep_first: bool) -> DataFrame:
    """The windows that also start elsewhere: ``doc_id``, ``version`` (the text's hash), the
    first of neighbouring windows ``start`` and their number ``windows``."""
    @F.pandas_udf("array<struct<key:long,own:boolean,contents:long,start:int,windows:int,content:binary>>")
    def pack(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        return pd.Series([[{**w, "content": data[w["start"]:w["start"] + w["windows"] + WINDOW_BYTES - 1]}
                           for w in some] for data, some in zip(texts, wanted)], dtype=object)

    known = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"),
                        F.col(text).cast("binary").alias("data")).where("doc_id is not null and data is not null")
    places = settle(known.select("doc_id", "version", F.explode(_cut(F.col("data"), ANCHOR_BYTES, "long")).alias("s"))
                    .select("doc_id", "version", "s.*"))
    shared = settle(places.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("own"))
                    .where("n > 1 or own").select("key"))
    found, rest = _collapse(settle(places.join(shared, "key")), keep_first)
    wanted = settle(rest.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("key", "own", "contents", "start", "windows")).alias("wanted")))
    # Rows that are equal in id and text are sent once.
    strings = settle(known.join(wanted, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"])
                     .select("doc_id", "version", F.explode(pack("data", "wanted")).alias("s"))
                     .select("doc_id", "version", "s.*"))

    matches, id_type, run = [found], docs.schema[doc_id].dataType.simpleString(), ANCHOR_BYTES
    while True:
        few = strings.where(F.col("contents") <= BUCKET_STRINGS)
        tasks = (few.agg(F.sum("windows")).first()[0] or 0) // TASK_WINDOWS + 1
        matches.append(few.groupBy(F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("task"))
                       .applyInPandas(_matched(keep_first),
                                      f"doc_id {id_type}, version long, start int, windows int"))
        many = strings.where(F.col("contents") > BUCKET_STRINGS)
        if many.isEmpty():
            break
        run += (WINDOW_BYTES - run + 1) // 2
        parts = many.select("doc_id", "version", F.col("start").alias("from"),
                            F.explode(_cut(F.col("content"), run, "binary")).alias("s"))
        parts = parts.select("doc_id", "version", (F.col("from") + F.col("s.start")).alias("start"),
                             "s.windows", "s.key", "s.own", "s.content")
        found, rest = _collapse(settle(parts), keep_first)
        matches.append(found)
        strings = settle(rest)
    everything = matches[0]
    for more in matches[1:]:
        everything = everything.unionByName(more)
    return everything


def remove_repeated_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            keep_first: bool = True) -> DataFrame:
    """Drop every byte that is covered by a 200-byte string also found elsewhere.

    With ``keep_first`` only later copies go: strings that also start at an earlier place, in
    a document of smaller id or earlier in the same. Without it every copy goes. Texts are
    taken as UTF-8; matches never cross documents, may overlap, and are judged on the input,
    not on what is left.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, how many of them are removed
    (``n_removed``) in how many separate runs (``n_spans``), and the ``kept`` bytes. Null and
    empty texts have no bytes. A row without an id keeps all of its own and removes nothing
    elsewhere; rows equal in id and text are copies of each other, of which ``keep_first``
    removes none.
    """
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut_out(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        def cut(data: bytes | None, ranges) -> tuple[int, int, int, bytes]:
            data, kept, done, spans = data or b"", [], 0, 0
            for start, windows in sorted((r["start"], r["windows"]) for r in (ranges if ranges is not None else ())):
                if start > done or spans == 0:
                    kept.append(data[done:start])
                    spans += 1
                done = max(done, start + windows + WINDOW_BYTES - 1)
            left = b"".join([*kept, data[done:]])
            return len(data), len(data) - len(left), spans, left

        return pd.DataFrame([cut(t, r) for t, r in zip(texts, repeats)],
                            columns=["n_bytes", "n_removed", "n_spans", "kept"])

    repeats = settle(repeated_stretches(docs, doc_id, text, keep_first).groupBy("doc_id", "version")
                     .agg(F.collect_set(F.struct("start", "windows")).alias("repeats")))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("version"),
                       F.col(text).cast("binary").alias("data"))
    return (rows.join(repeats, ["doc_id", "version"], "left")
            .select("doc_id", cut_out("data", "repeats").alias("r")).select("doc_id", "r.*"))
