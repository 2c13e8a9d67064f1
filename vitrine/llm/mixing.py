"""Mixing sources to target weights by systematic sampling.

Every source gets a target share of all words. A document's expected number of copies is
its source's target over the source's size. Laid end to end, the expected copies of a
source's documents form a line; one random offset shifts it, and a document is emitted
once for every whole number its stretch crosses. So a source's number of copies is exact
to one, and as neighbours on the line have similar sizes, its number of words is close.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tables import settle
from vitrine.operators.ordinals import with_row_id

WEIGHTS = (5, 2, 1)    # of the sources in code point order, repeating
MOST_COPIES = 3        # a target stops at this multiple of its source's size
BLOCK_ROWS = 1 << 13   # documents that are put in order together


def word_count(text: str | Column) -> Column:
    """Words (runs of anything but ASCII white space) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text,
                                     F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most: float = MOST_COPIES) -> DataFrame:
    """One row per ``source`` (null included) with its documents ``docs``, its ``words``
    and the ``target`` number of words, for rows of (source, size).

    The targets add up to all words and follow the weights, except that none exceeds
    ``most`` times its source's size; what a source cannot take is shared among the rest.
    """
    per_source = (sizes.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("words"))
                  .withColumn("unnamed", F.col("source").isNull()))
    placed = with_row_id(per_source, ["unnamed", "source"], "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = settle(placed.withColumn("weight", F.get(cycle, F.col("place") % len(weights)))
                     .withColumn("limit", F.col("words") * float(most)))

    # The level is the number of words per unit of weight. Sources whose limit lies below
    # their share are full; the others share what is left, until no more fill up.
    level, full = 0.0, -1
    while True:
        is_full = (F.col("limit") <= F.col("weight") * level) & F.lit(full >= 0)
        row = weighed.agg(F.sum("words").alias("all"),
                          F.sum(F.when(is_full, F.col("limit")).otherwise(0.0)).alias("taken"),
                          F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("open"),
                          F.count(F.when(is_full, 1)).alias("full")).first()
        if not row["open"] or row["full"] == full:
            break
        level, full = (row["all"] - row["taken"]) / row["open"], row["full"]
    return weighed.select("source", "docs", "words",
                          F.least(F.col("limit"), F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source",
                size: Column | None = None, weights: Sequence[float] = WEIGHTS,
                most: float = MOST_COPIES, seed: int = 7) -> DataFrame:
    """How often each document enters the mix.

    Returns every input row as the struct ``row`` beside its ``size``, its source's
    ``source_size`` and ``target``, and ``copies`` (0 to ``most``). ``size`` defaults to
    the word count of ``text``. The same rows and seed give the same mix. Repeated rows
    are mixed one by one; a source without words has target 0 and no copies.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"),
                       (word_count("text") if size is None else size).alias("size"),
                       F.xxhash64(*[F.col(c) for c in (doc_id, *[c for c in ("text",) if c in docs.columns])])
                       .alias("key"))
    targets = source_targets(rows.select("source", "size"), weights, most)
    named = targets.select(F.col("source").alias("of"), "docs", F.col("words").alias("source_size"), "target")
    blocks = F.ceil(F.col("docs") / BLOCK_ROWS)
    placed = (rows.join(named, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("block", F.pmod("key", blocks)))

    # Documents before each block of a source, from one narrow row per block.
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("source", "block").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("source").alias("of_source"), F.col("block").alias("of_block"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("source", "block").orderBy("size", "key")
    line = (placed.withColumn("at", F.row_number().over(within))
            .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block"))))

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30)
    end = F.col("before") + F.col("at")
    crossed = F.floor(expected * end + offset) - F.floor(expected * (end - 1) + offset)
    return line.select("row", "size", "source_size", "target",
                       F.least(crossed, F.ceil(expected)).cast("bigint").alias("copies"))
