"""Near-duplicate documents by MinHash with sequential Bayesian verification.

A document is its set of distinct five-word shingles. Documents with equal sets are one
class and are compared once. Classes whose signatures agree in a whole band are candidates;
a candidate pair's signatures are compared batch by batch, and it is dropped as soon as the
posterior probability that it is similar enough falls below the chosen miss probability.
Survivors are confirmed on their full sets.

Buckets never list their pairs. First every class is held against the smallest class it
shares most bands with; where a bucket still spans several groups, its classes are compared
inside the tasks, which pass on only the pairs that join groups. The resulting groups hold
every pair that may be similar enough; the full sets decide inside each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.components import Groups, connected_components, pair_blocks
from vitrine.llm.tables import settle

SHINGLE_WORDS = 5
SIMILARITY = 0.75
HASHES = 128           # signature length
BAND_HASHES = 4        # 32 bands: a pair at the threshold is missed once in 200,000
BATCH_HASHES = 16      # hashes compared between two looks at the posterior
MISS_PROBABILITY = 1e-4
BLOCK_CLASSES = 1024   # classes of one bucket compared in one task
BLOCK_TEXTS = 256      # texts of one group compared in one task


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text. Words are separated
    by ASCII white space and A-Z are lower-cased; a text of fewer than five words is one
    shingle, a text without words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    last = max(len(words) - SHINGLE_WORDS, 0) + 1
    return np.unique(np.array([xxhash.xxh3_64_intdigest(b" ".join(words[i:i + SHINGLE_WORDS]))
                               for i in range(last)], dtype=np.uint64))


@lru_cache(maxsize=1)
def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(20).integers(0, 1 << 63, size=(2, HASHES, 1), dtype=np.uint64)
    return draw[0] * np.uint64(2) + np.uint64(1), draw[1]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    factors, terms = _multipliers()
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (factors * shingles[at:at + 4096] + terms).min(axis=1))
    return (lowest >> np.uint64(32)).astype(np.uint32)


@lru_cache(maxsize=4)
def fewest_agreements(similarity: float = SIMILARITY, miss: float = MISS_PROBABILITY) -> tuple[int, ...]:
    """For each number of hashes compared, in batches, the fewest that must agree.

    With a uniform prior, the similarity after m of n agreements follows Beta(m+1, n-m+1),
    which exceeds t with the probability that at most m of n+1 draws at rate t succeed.
    """
    needed = []
    for n in range(BATCH_HASHES, HASHES + 1, BATCH_HASHES):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        needed.append(m)
    return tuple(needed)


def plausible(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of two aligned signature matrices may still be similar enough."""
    alive = np.arange(len(left))
    agreed = np.zeros(len(left), dtype=np.int32)
    for batch, fewest in enumerate(fewest_agreements()):
        columns = slice(batch * BATCH_HASHES, (batch + 1) * BATCH_HASHES)
        agreed[alive] += (left[alive, columns] == right[alive, columns]).sum(axis=1, dtype=np.int32)
        alive = alive[agreed[alive] >= fewest]
    kept = np.zeros(len(left), dtype=bool)
    kept[alive] = True
    return kept


def are_similar(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two full shingle sets reach the similarity."""
    if min(len(left), len(right)) < SIMILARITY * max(len(left), len(right)):
        return False
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common >= SIMILARITY * (len(left) + len(right) - common)


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint32).reshape(-1, HASHES)


def _sketched(texts: Column) -> Column:
    @F.pandas_udf("n_shingles long, digest binary, signature binary")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch]
            yield pd.DataFrame({"n_shingles": [len(s) for s in sets],
                                "digest": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                                "signature": [signature(s).tobytes() if len(s) else b"" for s in sets]})

    return sketch(texts)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its ``doc_id``, the size of its shingle set
    ``n_shingles`` and its ``component_id``, the smallest id it is linked to directly or
    through others (its own, if none).

    Texts without words are linked with nothing. Rows that share an id count as one
    document for linking; a row without an id gets the component of its text's class.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = settle(texts.select("doc_id", _sketched(F.col("text")).alias("s")).select("doc_id", "s.*"))
    # One representative per distinct set: the smallest id.
    classes = settle(sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
                     .agg(F.min(F.struct("doc_id", "signature")).alias("r"))
                     .select("digest", F.col("r.doc_id").alias("id"), "r.signature"))
    bands = HASHES // BAND_HASHES
    width = BAND_HASHES * 4
    band_keys = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", b * width + 1, width))
                          for b in range(bands)])
    postings = classes.select("id", F.explode(band_keys).alias("band"))
    buckets = (postings.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"))
               .where("first < last"))
    shared = settle(postings.join(buckets, "band"))

    best = Window.partitionBy("a").orderBy(F.desc("n"), "b")
    nearest = (shared.where("id <> first").groupBy(F.col("id").alias("a"), F.col("first").alias("b"))
               .agg(F.count(F.lit(1)).alias("n")).withColumn("place", F.row_number().over(best))
               .where("place = 1").select("a", "b"))
    close = settle(_unpruned(nearest, classes))

    # Where a bucket still spans several groups, compare across them.
    placed = (shared.join(connected_components(close), "id", "left")
              .select("band", "id", F.coalesce("component", "id").alias("component")))
    spread = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    contested = placed.join(spread.where("low < high").select("band"), "band")
    joins = (pair_blocks(contested, "band", "id", BLOCK_CLASSES).join(classes.select("id", "signature"), "id")
             .groupBy("band", "low", "high").applyInPandas(_joined_by_signature, "a long, b long"))
    groups = settle(connected_components(close.unionByName(joins)))

    members = pair_blocks(groups.select("id", F.col("component").alias("key")), "key", "id", BLOCK_TEXTS)
    links = (members.join(texts.withColumnRenamed("doc_id", "id"), "id").groupBy("key", "low", "high")
             .applyInPandas(_joined_by_sets, "a long, b long"))
    components = connected_components(links)
    named = (classes.select("digest", "id").join(components, "id", "left")
             .select("digest", F.coalesce("component", "id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def _unpruned(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) that the sequential comparison of their signatures lets through."""

    @F.pandas_udf("boolean")
    def survives(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(plausible(_signatures(left), _signatures(right)))

    def side(name: str) -> DataFrame:
        return classes.select(F.col("id").alias(name), F.col("signature").alias(f"signature_{name}"))

    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(survives("signature_a", "signature_b")).select("a", "b"))


def _across(block: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a block's lower part with the rows of its upper part it must meet."""
    low, high = block["low"].iloc[0], block["high"].iloc[0]
    part = block["part"].to_numpy()
    others = np.flatnonzero(part == high)
    for row in np.flatnonzero(part == low):
        yield row, others[others > row] if low == high else others


def _joins(block: pd.DataFrame, groups: Groups) -> pd.DataFrame:
    ids, joins = block["id"].to_numpy(), np.array(groups.joins, dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": ids[joins[:, 0]], "b": ids[joins[:, 1]]})


def _joined_by_signature(block: pd.DataFrame) -> pd.DataFrame:
    """Pairs that join the components of one block, by their signatures."""
    signatures = _signatures(block["signature"])
    groups = Groups(len(block))
    _, first, component = np.unique(block["component"], return_index=True, return_inverse=True)
    groups.root = first[component]
    for row, others in _across(block):
        others = others[groups.root[others] != groups.root[row]]
        alike = others[plausible(np.broadcast_to(signatures[row], (len(others), HASHES)), signatures[others])]
        groups.join(np.full(len(alike), row), alike)
    return _joins(block, groups)


def _joined_by_sets(block: pd.DataFrame) -> pd.DataFrame:
    """Pairs of one block whose full sets are similar enough, as many as connect all that are."""
    sets = [shingle_set(text) for text in block["text"]]
    groups = Groups(len(block))
    for row, others in _across(block):
        for other in others:
            if groups.root[row] != groups.root[other] and are_similar(sets[row], sets[other]):
                groups.join(np.array([row]), np.array([other]))
    return _joins(block, groups)
