"""A word index over the catalogue, for ranked search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.models.delivery import latest_versions
from vitrine.models.indexed import FILE_COL, ROW_COL, materialize
from vitrine.schemas import FT

WORD = r"[\p{L}\p{M}\p{Nd}]+"  # letters, combining marks and decimal digits
SATURATION = 1.2               # how soon further occurrences of a word stop to matter
LENGTH_SHARE = 0.75            # how much of an object's length counts against it


def words(text: Column) -> Column:
    """The words of a text in lower case, in order and with repeats; none for null."""
    found = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    return F.coalesce(F.transform(found, F.lower), F.array().cast("array<string>"))


def search_index(records: DataFrame) -> DataFrame:
    """One row per word and object that holds it in its title, notes or names: how often
    (``occurrences``) and the word's ranking ``weight`` for that object (BM25).

    An object is an id in its latest version. Only ids and words are written and shuffled. A
    word that most objects hold is counted before the shuffle; joining its count back is left
    to Spark's splitting of skewed joins.
    """
    latest = latest_versions(records, "latest").select(f"latest.{FILE_COL}", f"latest.{ROW_COL}")
    texts = F.concat(F.array("title"), *[F.coalesce(F.col(f"{FT}.{part}.content"), F.array().cast("array<string>"))
                                         for part in ("notes", "name")])
    held = records.select("id", FILE_COL, ROW_COL, F.flatten(F.transform(texts, words)).alias("words"))
    objects = materialize(held.join(latest, [FILE_COL, ROW_COL], "left_semi").select("id", "words")
                          .withColumn("length", F.size("words")).filter("length > 0"), "search")
    total = objects.agg(F.count(F.lit(1)).alias("objects"), F.avg("length").alias("length")).first()

    found = materialize(objects.select("id", "length", F.explode("words").alias("word"))
                        .groupBy("word", "id", "length").agg(F.count(F.lit(1)).alias("occurrences")), "search")
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (total["objects"] - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(total["length"]))
    return found.join(holders, "word").select(
        "word", "id", "occurrences",
        (rarity * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + damping)).alias("weight"))
