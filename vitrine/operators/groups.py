"""Groups of ids that are tied together, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.models.indexed import materialize

PARTS = 64  # into which the holders of every value are dealt


def links_by_value(held: DataFrame) -> DataFrame:
    """Links (a, b) that tie together all ids holding the same value, for distinct rows of
    (id, value): as many as rows, not as pairs.

    A value's holders are dealt into parts. Each id is linked with the lowest of its part, and
    that one with the lowest of all, so even a value that everything holds is no single task.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(PARTS))
    dealt = held.select("id", "value", part.alias("part"))
    lowest = dealt.groupBy("value", "part").agg(F.min("id").alias("low"))
    within = dealt.join(lowest, ["value", "part"]).select(F.col("id").alias("a"), F.col("low").alias("b"))
    overall = lowest.groupBy("value").agg(F.min("low").alias("b"))
    across = lowest.join(overall, "value").select(F.col("low").alias("a"), "b")
    return within.unionByName(across).filter("a <> b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group_id) for every id in ``links`` (a, b): the lowest id it can reach.

    Each round hands every id's higher neighbours to the lowest neighbour, then every id's
    lower neighbours likewise. That keeps groups whole, shortens their longest way by about
    half, and ends with all ids of a group linked with its lowest. Every round is written, so
    a lost executor costs no more than the round.
    """
    def written(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        out = materialize(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .filter("a <> b").distinct(), "groups")
        return out, tuple(out.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def handed_on(pairs: DataFrame) -> DataFrame:
        """Every (a, b) beside the lowest id that ``a`` is paired with, itself included."""
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
        return pairs.join(lowest, "a")

    pairs, state = written(links)
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = handed_on(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lower = handed_on(higher)
        before = state
        pairs, state = written(lower.select("a", F.col("low").alias("b"))
                               .unionByName(lower.select(F.col("b").alias("a"), F.col("low").alias("b"))))
        if state == before:
            named = pairs.select(F.col("a").alias("id"), F.col("b").alias("group_id"))
            return named.unionByName(named.select(F.col("group_id").alias("id"), "group_id").distinct())
