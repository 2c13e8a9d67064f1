"""Connected components of a link table, and all-pairs work cut into bounded blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.tables import settle


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id it can reach.

    Every round ties each id's neighbours to the smallest of them, first those above the
    id, then those below, which roughly halves all distances; it ends when no link
    changes. Minima are combined before the shuffle, so an id with very many links is no
    burden on one task. Links with a null end are ignored.
    """
    edges = settle(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = (both.join(_smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        below = above.join(_smallest(above), "a")
        edges = settle(below.select("a", F.col("low").alias("b"))
                       .unionByName(below.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                       .distinct())
        before, state = state, _fingerprint(edges)
        if state == before:
            roots = edges.select("b").distinct()
            return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
                    .unionByName(roots.select(F.col("b").alias("id"), F.col("b").alias("component"))))


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def pair_blocks(rows: DataFrame, key: str, item: str, block: int) -> DataFrame:
    """Spread each key's items over blocks so that every two of them meet in exactly one.

    A key of more than ``block`` items has them dealt into parts of about that size, and
    each part meets every part, itself included, as one (``key``, ``low``, ``high``)
    group; a row's own part is ``part``. So a hot key becomes many bounded groups, while
    all other keys stay whole and are not copied.
    """
    zero = F.lit(0).cast("bigint")
    hot = settle(rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block).alias("parts")).where("parts > 1"))
    own = (rows.join(hot, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("bigint")))
           .withColumn("part", F.when(F.col("parts") > 1, F.pmod(F.xxhash64(item), "parts")).otherwise(zero)))
    met = own.withColumn("other", F.explode(F.sequence(zero, F.col("parts") - 1)))
    return (met.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("parts", "other"))


class Groups:
    """Union-find over row numbers that records which joins were needed."""

    def __init__(self, size: int):
        self.root = np.arange(size)  # equal for rows of one group
        self.joins: list[tuple[int, int]] = []

    def find(self, row: int) -> int:
        while self.root[row] != row:
            row = self.root[row]
        return row

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        apart = self.root[left] != self.root[right]
        for a, b in zip(left[apart].tolist(), right[apart].tolist()):
            x, y = self.find(a), self.find(b)
            if x != y:
                self.root[max(x, y)] = min(x, y)
                self.joins.append((a, b))
        if apart.any():
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]
