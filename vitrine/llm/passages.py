"""Removing passages that an earlier document already has, by super-k-mer partitioning.

A passage repeats where 13 consecutive words do. Every such window is represented by its
minimiser, the four-word run in it with the smallest hash. Neighbouring windows mostly
share one; they travel together as one packed string of words to the minimiser's bucket.
Equal windows always meet there, and sorting the bucket's windows finds each one's first
document exactly.

Only minimisers that occur in several documents can hide a repeated window, so those are
found first from their hashes alone, and only documents that have some send any text. A
minimiser found in very many places would overfill its bucket: its windows are combined by
content before they are sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import settle

WINDOW_WORDS = 13
RUN_WORDS = 4            # words of a minimiser
BUCKET_STRINGS = 50_000  # packed strings that one bucket sorts


def words_of(text: str | None) -> list[bytes]:
    """The runs of anything but ASCII white space in a whole text."""
    return (text or "").encode("utf-8", "replace").split()


def minimisers(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch of neighbouring windows with one minimiser: the minimiser's hash
    and the stretch's first window. Texts of fewer than 13 words have none."""
    if len(words) < WINDOW_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)
    count = len(words) - RUN_WORDS + 1
    runs = np.zeros(count, np.uint64)
    for place in range(RUN_WORDS):
        runs = (runs ^ hashes[place:place + count]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    span = WINDOW_WORDS - RUN_WORDS + 1
    lowest = np.lib.stride_tricks.sliding_window_view(runs, span).min(axis=1)
    starts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    return lowest[starts].view(np.int64), starts


def _keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([np.unique(minimisers(words_of(t))[0]) for t in texts], dtype=object)


def _packed(texts: pd.Series, shared: pd.Series) -> pd.Series:
    def pack(text: str | None, wanted: np.ndarray) -> list[dict]:
        words = words_of(text)
        keys, starts = minimisers(words)
        ends = np.append(starts[1:], len(words) - WINDOW_WORDS + 1)
        sent = np.isin(keys, wanted)
        return [{"key": k, "start": s, "words": b" ".join(words[s:e + WINDOW_WORDS - 1]).decode()}
                for k, s, e in zip(keys[sent].tolist(), starts[sent].tolist(), ends[sent].tolist())]

    return pd.Series([pack(t, w) for t, w in zip(texts, shared)], dtype=object)


def _without(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    def cut(text: str | None, ranges) -> tuple[int, int, str]:
        words = words_of(text)
        keep = np.ones(len(words), dtype=bool)
        for r in ranges if ranges is not None else ():
            keep[r["first"]:r["last"] + WINDOW_WORDS] = False
        return len(words), int((~keep).sum()), b" ".join(w for w, k in zip(words, keep) if k).decode()

    return pd.DataFrame([cut(t, r) for t, r in zip(texts, repeats)], columns=["n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop every word covered by a 13-word window that also starts in a document of a
    smaller id.

    Returns one row per row of ``docs``: ``doc_id``, its ``n_words``, how many of them are
    removed (``n_removed``) and the ``kept`` words joined by single blanks. Windows are
    judged on the input, not on what is left. Null and empty texts have no words; a row
    without an id keeps all of its own and removes none elsewhere.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    keys = F.pandas_udf(_keys, "array<long>")
    packed = F.pandas_udf(_packed, "array<struct<key:long,start:int,words:string>>")
    without = F.pandas_udf(_without, "n_words long, n_removed long, kept string")
    known = rows.where("doc_id is not null and text is not null")
    places = known.select("doc_id", F.explode(keys("text")).alias("key"))
    shared = settle(places.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                              F.count(F.lit(1)).alias("n"))
                    .where("low < high").select("key", (F.col("n") > BUCKET_STRINGS).alias("crowded")))
    crowded_keys = shared.where("crowded").select("key")
    # A document's shared minimisers: at most one for each of its words.
    involved = settle(places.join(shared, "key").groupBy("doc_id").agg(F.collect_list("key").alias("keys")))

    # Rows that share an id are told apart by their text.
    strings = (known.join(involved, "doc_id")
               .select("doc_id", F.xxhash64("text").alias("version"), F.explode(packed("text", "keys")).alias("p"))
               .select("doc_id", "version", "p.*"))
    has_crowded = not crowded_keys.isEmpty()
    if has_crowded:
        strings = settle(strings)
    words = F.split("words", " ")
    contents = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1)),
                           lambda i: F.array_join(F.slice(words, i, WINDOW_WORDS), " "))

    def windows(some: DataFrame) -> DataFrame:
        return (some.select("doc_id", "version", "key", "start", F.posexplode(contents).alias("offset", "window"))
                .withColumn("at", F.col("start") + F.col("offset")))

    # In a bucket: sort the windows by content and document; the first is the original.
    calm = strings.join(crowded_keys, "key", "left_anti") if has_crowded else strings
    bucket = windows(calm.repartition("key"))
    earlier = (Window.partitionBy("key", "window").orderBy("doc_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (bucket.withColumn("original", F.first("doc_id").over(earlier))
             .where("original < doc_id").select("doc_id", "version", "at"))
    if has_crowded:
        crowded = (windows(strings.join(crowded_keys, "key"))
                   .select("doc_id", "version", "at", F.unhex(F.md5("window")).alias("content")))
        originals = crowded.groupBy("content").agg(F.min("doc_id").alias("original"))
        found = found.unionByName(crowded.join(originals, "content").where("original < doc_id")
                                  .select("doc_id", "version", "at"))

    # Consecutive repeated windows become one range per stretch.
    order = Window.partitionBy("doc_id", "version").orderBy("at")
    repeats = settle(found
                     .withColumn("stretch", F.col("at") - F.dense_rank().over(order))
                     .groupBy("doc_id", "version", "stretch")
                     .agg(F.min("at").alias("first"), F.max("at").alias("last"))
                     .groupBy("doc_id", "version")
                     .agg(F.collect_list(F.struct("first", "last")).alias("repeats")))
    return (rows.withColumn("version", F.xxhash64("text")).join(repeats, ["doc_id", "version"], "left")
            .select("doc_id", without("text", "repeats").alias("r")).select("doc_id", "r.*"))
