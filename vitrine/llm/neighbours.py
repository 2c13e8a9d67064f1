"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, each quantised by its own small set of centroids; a pair of
centroids is a cell of the index. A query visits cells in the order of the summed distance
of its halves to the two centroids, taken from a heap, until it has seen the wanted share
of the vectors; those are ranked by their exact distance.

The index is spread over shards that hold equally many vectors each, whatever cells they
lie in, so a crowded cell burdens no task. Queries are sent to every shard in batches.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.vectors import is_usable, matrix

CENTROIDS = 32           # per half
TRAINING_VECTORS = 20_000
ROUNDS = 12              # of k-means
SHARE = 0.6              # of a shard's vectors that a query is compared with
SHARD_VECTORS = 1 << 18  # most vectors of a shard
LEAST_SHARD = 1 << 12    # smaller shards are not worth a task
FEWEST_SHARDS = 64       # as soon as there are vectors enough
BATCH_QUERIES = 1 << 15  # queries that a shard answers at a time


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(axis=1)[:, None] - 2 * a @ b.T + (b ** 2).sum(axis=1)


def centroids(points: np.ndarray, count: int, seed: int = 3) -> np.ndarray:
    """k-means centroids of the rows of ``points``."""
    draw = np.random.default_rng(seed)
    centres = points[draw.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(ROUNDS):
        nearest = squared_distances(points, centres).argmin(axis=1)
        for c in range(len(centres)):
            if (nearest == c).any():
                centres[c] = points[nearest == c].mean(axis=0)
    return centres


class MultiIndex:
    """One shard's vectors by cell."""

    def __init__(self, vectors: np.ndarray, halves: tuple[np.ndarray, np.ndarray]):
        self.halves, self.middle = halves, halves[0].shape[1]
        first = squared_distances(vectors[:, :self.middle], halves[0]).argmin(axis=1)
        second = squared_distances(vectors[:, self.middle:], halves[1]).argmin(axis=1)
        cells = first * len(halves[1]) + second
        self.order = np.argsort(cells, kind="stable")
        self.starts = np.searchsorted(cells[self.order], np.arange(len(halves[0]) * len(halves[1]) + 1)).tolist()

    def candidates(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Rows of the nearest cells, whole cells at a time, until ``wanted`` are found."""
        sides = [squared_distances(part[None], centres)[0] for part, centres in
                 zip((query[:self.middle], query[self.middle:]), self.halves)]
        orders = [np.argsort(side, kind="stable") for side in sides]
        near = [side[order].tolist() for side, order in zip(sides, orders)]
        first, second = (order.tolist() for order in orders)
        width, starts = len(second), self.starts
        heap, taken, found = [(near[0][0] + near[1][0], 0, 0)], 0, []
        while heap and taken < wanted:
            _, i, j = heappop(heap)
            cell = first[i] * width + second[j]
            if starts[cell] < starts[cell + 1]:
                found.append(self.order[starts[cell]:starts[cell + 1]])
                taken += starts[cell + 1] - starts[cell]
            # Each pair enters once: along the second half, and down the first from column 0.
            if j + 1 < width:
                heappush(heap, (near[0][i] + near[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (near[0][i + 1] + near[1][0], i + 1, 0))
        return np.concatenate(found)


def nearest_neighbours(rows: DataFrame, is_query: Column, vec_id: str = "vec_id", vector: str = "embedding",
                       neighbours: int = 10, share: float = SHARE) -> DataFrame:
    """The nearest other rows of every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean
    distance in double precision; ties go to the smaller id, and a query with fewer other
    rows gets them all. Rows without an id or whose vector is null, zero or holds null or
    non-finite components take no part, nor do vectors of another length than most of the
    training sample. The centroids are learned from at most 20,000 vectors; every vector
    is indexed.
    """
    usable = (rows.where(is_usable(vector) & F.col(vec_id).isNotNull())
              .select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"),
                      F.coalesce(is_query, F.lit(False)).alias("asks")))
    schema = "query_id long, vec_id long, score double"
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(TRAINING_VECTORS).select("vector").toPandas()["vector"]
    if not len(sample):
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = int(sample.map(len).mode()[0])
    points = matrix(sample[sample.map(len) == length])
    middle = length // 2
    halves = centroids(points[:, :middle], CENTROIDS), centroids(points[:, middle:], CENTROIDS)

    usable = usable.where(F.size("vector") == length)
    total, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards = max(-(-total // SHARD_VECTORS), min(-(-total // LEAST_SHARD), FEWEST_SHARDS))
    batches = max(-(-asking // BATCH_QUERIES), 1)

    def answer(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(stored):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, ids = matrix(stored["vector"]), stored["id"].to_numpy()
        index = MultiIndex(vectors, halves)
        # One more than asked for, since the query itself may be among them.
        wanted = max(int(np.ceil(share * len(ids))), neighbours + 1)
        results = []
        for query_id, query in zip(queries["id"], matrix(queries["vector"])):
            near = index.candidates(query, wanted)
            near = near[ids[near] != query_id]
            away = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], away))[:neighbours]
            results.append((np.full(len(best), query_id), ids[near[best]], away[best]))
        query_ids, found, scores = (np.concatenate(column) for column in zip(*results))
        return pd.DataFrame({"query_id": query_ids, "vec_id": found, "score": scores})

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    queries = usable.where("asks").select("id", "vector", dealt(batches).alias("batch"), every(shards).alias("shard"))
    stored = usable.select("id", "vector", dealt(shards).alias("shard"), every(batches).alias("batch"))
    found = (queries.groupBy("shard", "batch").cogroup(stored.groupBy("shard", "batch"))
             .applyInPandas(answer, schema))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
