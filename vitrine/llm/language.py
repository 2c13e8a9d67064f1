"""Language identification by rank-order n-gram profiles.

Each language is described by its most frequent letter n-grams, most frequent first. A
text gets the language whose profile differs least from the text's own: the distance sums
how far every n-gram of the text is out of place, with a full penalty for one the profile
lacks.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import settle

UNKNOWN = "und"
PROFILE_GRAMS = 300    # n-grams kept per language and per text
SAMPLE_TEXTS = 2000    # labelled texts per language that a profile is learned from
HASH_BITS = 52         # low bits of a text's hash; the 12 above them number its block

# An n-gram is one number: its code points, 21 bits each, the last one lowest.
_BITS, _BLANK = 21, 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: 2 for a letter, 1 for a mark that belongs to one, else 0."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0)
                     for c in range(0x110000)], dtype=np.int8)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-letter n-grams of a whole text's lower-cased words, and how
    often each occurs. A word counts with a blank on either side."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    kinds = _letters()[codes]
    if not (kinds == 2).any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.where(kinds > 0, codes, _BLANK).astype(np.int64)
    blank = codes == _BLANK
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    codes, blank = codes[keep], blank[keep]
    pairs = codes[:-1] << _BITS | codes[1:]
    triples = (pairs[:-1] << _BITS | codes[2:])[~blank[1:-1]]
    return np.unique(np.concatenate([codes[~blank], pairs, triples]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, keep: int = PROFILE_GRAMS) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties in numeric order."""
    return grams[np.lexsort((grams, -counts))[:keep]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                   sample_texts: int = SAMPLE_TEXTS) -> dict[str, np.ndarray]:
    """Each language's n-grams, most frequent first, learned from at most ``sample_texts`` distinct
    labelled texts per language (those of smallest hash), each counted once. Rows without text or language are left out.

    The profiles (300 numbers per language) are all that reaches the driver.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    keyed = rows.withColumn("key", F.xxhash64("text"))
    hashes = settle(keyed.select("lang", "key").distinct().withColumn("block", F.shiftright("key", HASH_BITS)))
    # Blocks are ranges of hashes: only the first ones, up to the sample's size, need ranking.
    before = Window.partitionBy("lang").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (hashes.groupBy("lang", "block").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .where(F.col("before") < sample_texts))
    pick = Window.partitionBy("lang").orderBy("key")
    chosen = (hashes.join(F.broadcast(blocks), ["lang", "block"], "left_semi")
              .withColumn("place", F.row_number().over(pick)).where(F.col("place") <= sample_texts))
    sample = (keyed.join(F.broadcast(chosen.select("lang", "key")), ["lang", "key"], "left_semi")
              .groupBy("lang", "key").agg(F.min("text").alias("text")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                grams, counts = gram_counts("\n".join(texts))
                yield pd.DataFrame({"lang": language, "gram": grams, "n": counts})

    counts = (sample.select("lang", "text")
              .mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counts.withColumn("rank", F.row_number().over(rank))
           .where(F.col("rank") <= PROFILE_GRAMS))
    profiles: dict[str, list[int]] = {}
    for row in top.select("lang", "gram", "rank").orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {language: np.array(grams) for language, grams in profiles.items()}


def nearest_language(text: str | None, profiles: dict[str, np.ndarray]) -> tuple[str, float]:
    """(language, score) of one text. The score is 1 for a text in the profile's own order
    and 0 if they share no n-gram; without letters or profiles the answer is ``und``, 0."""
    grams = ranked(*gram_counts(text)) if text else ()
    if not len(grams) or not profiles:
        return UNKNOWN, 0.0
    places = np.arange(len(grams))

    def distance(profile: np.ndarray) -> int:
        order = np.argsort(profile)
        at = order[np.minimum(np.searchsorted(profile, grams, sorter=order), len(profile) - 1)]
        return int(np.where(profile[at] == grams, np.abs(at - places), PROFILE_GRAMS).sum())

    best, language = min((distance(profile), language) for language, profile in profiles.items())
    return language, 1.0 - best / (PROFILE_GRAMS * len(grams))


def identify_language(text: str | Column, profiles: dict[str, np.ndarray]) -> Column:
    """The language of a text column as struct<lang, score>; see ``nearest_language``."""

    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest_language(t, profiles) for t in texts], columns=["lang", "score"])

    return identified(F.col(text) if isinstance(text, str) else text)
