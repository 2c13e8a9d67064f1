"""Near-duplicate embeddings by hashing to points of the E8 lattice.

In each of several tables a vector's direction is projected at random to eight dimensions
and decoded to the nearest point of the E8 lattice, the densest packing there; the next
nearest points are probed too. Vectors of one label that share a point are compared by a
sketch of random signs, which rules out all but similar ones. What is left falls into
small groups, and inside each the exact cosine of every pair decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import Groups, connected_components, pair_blocks
from vitrine.llm.tables import settle
from vitrine.llm.vectors import is_usable, matrix

COSINE = 0.93
TABLES = 5             # independent projections
PROBES = 2             # further lattice points tried in each
CELL = 1.5             # lattice spacing, in deviations of a projected unit vector
SKETCH_BITS = 128
MOST_UNLIKE = 32       # signs that may differ: 15 on average at cosine 0.93, 64 at 0
BLOCK_VECTORS = 1024   # vectors of one lattice point or group compared in one task


@lru_cache(maxsize=1)
def neighbour_steps() -> np.ndarray:
    """The 240 shortest vectors of E8: the way from a point to each of its neighbours."""
    steps = [np.eye(8)[i] * a + np.eye(8)[j] * b
             for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    steps += [np.array(signs) / 2 for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(steps)


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: the better of the nearest whole-numbered point
    with an even sum and the nearest such point moved by one half in every dimension."""

    def even(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        rest = y - point
        rows, worst = np.arange(len(y)), np.abs(rest).argmax(axis=1)
        step = np.where(rest[rows, worst] >= 0, 1.0, -1.0)
        point[rows, worst] += np.where(point.sum(axis=1) % 2 != 0, step, 0.0)
        return point

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_keys(directions: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For every unit vector, one number per table and probed point; equal numbers mean
    the same label, table and lattice point."""
    draw = np.random.default_rng(8)
    steps = neighbour_steps()
    weights = draw.integers(1, 1 << 62, size=(TABLES, 10), dtype=np.int64) * 2 + 1
    keys = []
    for table in range(TABLES):
        x = directions @ draw.standard_normal((directions.shape[1], 8)) / CELL
        own = nearest_points(x)
        towards = np.argpartition(-((x - own) @ steps.T), PROBES, axis=1)[:, :PROBES]
        for point in [own, *[own + steps[towards[:, p]] for p in range(PROBES)]]:
            mixed = (np.rint(point * 2).astype(np.int64) * weights[table, :8]).sum(axis=1)
            keys.append(mixed + labels * weights[table, 8] + weights[table, 9])
    return np.column_stack(keys)


def sketches(directions: np.ndarray) -> np.ndarray:
    """The signs of random projections, packed into 64-bit words."""
    planes = np.random.default_rng(9).standard_normal((directions.shape[1], SKETCH_BITS))
    return np.packbits(directions @ planes > 0, axis=1).view(np.int64)


def _alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of ids that connect all rows whose key is equal and whose sketches are alike.

    Rows arrive sorted by key; a key's rows may span two batches, so the last key of a
    batch waits for the next. Every row is compared with the one after it, then with the
    second after it, and so on, for all keys at once.
    """
    waiting = None
    for batch in batches:
        batch = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        last = (batch[["key", "low", "high"]] == batch[["key", "low", "high"]].iloc[-1]).all(axis=1)
        waiting = batch[last]
        yield _alike_rows(batch[~last])
    if waiting is not None:
        yield _alike_rows(waiting)


def _alike_rows(rows: pd.DataFrame) -> pd.DataFrame:
    key, low, high, ids = (rows[c].to_numpy() for c in ("key", "low", "high", "id"))
    sketch = rows[["sketch0", "sketch1"]].to_numpy().view(np.uint64)
    groups, at, step = Groups(len(rows)), np.arange(len(rows)), 1
    while len(at):
        at = at[at + step < len(rows)]
        to = at + step
        same = (key[at] == key[to]) & (low[at] == low[to]) & (high[at] == high[to])
        at, to = at[same], to[same]
        unlike = np.bitwise_count(sketch[at] ^ sketch[to]).sum(axis=1)
        alike = unlike <= MOST_UNLIKE
        groups.join(at[alike], to[alike])
        step += 1
    joins = np.array(groups.joins, dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": ids[joins[:, 0]], "b": ids[joins[:, 1]]})


def _linked(block: pd.DataFrame) -> pd.DataFrame:
    """Each vector's number of links inside one block, and links that connect them all."""
    vectors = matrix(block["vector"])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, part = block["id"].to_numpy(), block["part"].to_numpy()
    left, right = np.flatnonzero(part == block["low"].iloc[0]), np.flatnonzero(part == block["high"].iloc[0])
    close = vectors[left] @ vectors[right].T >= COSINE
    close &= ids[left][:, None] != ids[right]
    links = np.zeros(len(block), dtype=np.int64)
    links[left] += close.sum(axis=1)
    if block["low"].iloc[0] != block["high"].iloc[0]:
        links[right] += close.sum(axis=0)
    groups = Groups(len(block))
    for row in range(len(left)):
        to = right[close[row]]
        groups.join(np.full(len(to), left[row]), to)
    joins = np.array(groups.joins, dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({"id": np.concatenate([ids, ids[joins[:, 0]]]),
                         "other": np.concatenate([ids, ids[joins[:, 1]]]),
                         "links": np.concatenate([links, np.zeros(len(joins), np.int64)])})


def similar_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """One row per row of ``rows``: its ``vec_id``, the number ``n_links`` of other vectors
    of its label with a cosine of at least 0.93 that were found, and its ``component_id``,
    the smallest id it is linked to directly or through others (its own, if none).

    Vectors without a direction (null, zero, or holding null or non-finite components)
    and rows without a label are linked with nothing. Vectors of different lengths are
    never compared. Rows that share an id are one vertex and are not linked to each other.
    """
    named = rows.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"),
                        F.xxhash64(F.col(label), F.size(vector)).alias("label"),
                        (is_usable(vector) & F.col(label).isNotNull() & F.col(vec_id).isNotNull()).alias("usable"))
    usable = named.where("usable").select("id", "vector", "label")

    @F.pandas_udf("keys array<long>, sketch0 long, sketch1 long")
    def hashed(vectors: pd.Series, labels: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame(index=vectors.index, columns=["keys", "sketch0", "sketch1"], dtype=object)
        for _, same in vectors.groupby(vectors.map(len)):
            directions = matrix(same)
            directions /= np.linalg.norm(directions, axis=1, keepdims=True)
            signs = sketches(directions)
            keys = lattice_keys(directions, labels[same.index].to_numpy())
            out.loc[same.index] = pd.DataFrame({"keys": list(keys), "sketch0": signs[:, 0], "sketch1": signs[:, 1]},
                                               index=same.index)
        return out.astype({"sketch0": "int64", "sketch1": "int64"})

    postings = (usable.select("id", hashed("vector", "label").alias("h"))
                .select("id", "h.sketch0", "h.sketch1", F.explode("h.keys").alias("key")))
    met = (pair_blocks(postings, "key", "id", BLOCK_VECTORS)
           .select("key", "low", "high", "id", "sketch0", "sketch1")
           .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high"))
    groups = settle(connected_components(met.mapInPandas(_alike, "a long, b long")))

    members = usable.join(groups, "id").select("id", "vector", F.xxhash64("component", "label").alias("key"))
    found = settle(pair_blocks(members, "key", "id", BLOCK_VECTORS).groupBy("key", "low", "high")
                   .applyInPandas(_linked, "id long, other long, links long"))
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    return (named.select("id", "usable").join(links, "id", "left").join(components, "id", "left")
            .select(F.col("id").alias("vec_id"),
                    F.when(F.col("usable"), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("bigint")
                    .alias("n_links"),
                    F.when(F.col("usable"), F.coalesce("component", "id")).otherwise(F.col("id"))
                    .alias("component_id")))
