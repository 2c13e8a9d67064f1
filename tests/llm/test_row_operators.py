"""Operators that compare or weigh rows, against brute force on small made-up tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_near_duplicates
from vitrine.llm import passages
from vitrine.llm.components import connected_components
from vitrine.llm.lattice import similar_vectors
from vitrine.llm.minhash import near_duplicates
from vitrine.llm.mixing import mix_sources
from vitrine.llm.neighbours import nearest_neighbours
from vitrine.llm.passages import remove_repeated_passages


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["id"]: r["component"] for r in found.collect()} == {
        **{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200, 202: 200}


def test_near_duplicates_keep_unlike_texts_apart(spark):
    draw = random.Random(5)
    words = [f"w{draw.randrange(10**6)}" for _ in range(200)]
    changed = [*words[:100], "new", *words[101:]]
    rows = [(7, " ".join(words)), (3, " ".join(changed)), (9, " ".join(words).upper()), (4, " ".join(words[:60])),
            (5, "two words"), (6, "Two  WORDS"), (1, ""), (2, None), (None, "two words")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: r["component_id"] for r in found.collect()} == {7: 3, 3: 3, 9: 3, 4: 4, 5: 5, 6: 5, 1: 1, 2: 2, None: 5}


def test_near_duplicates_are_told_by_id_and_text(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(1, one), (2, one), (2, two), (2, two), (3, two + " more"), (None, one), (None, three), (None, three),
            (None, three + " more"), (5, ""), (6, ""), (None, ""), (None, "")]
    kept = keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    told = sorted(((r["doc_id"] or 0, r["text"].removesuffix(" more")) for r in kept))
    assert told == sorted([(1, one), (2, two), (0, three), (5, ""), (6, ""), (0, ""), (0, "")])


@pytest.mark.parametrize("bucket_strings", [passages.BUCKET_STRINGS, 1])
def test_repeated_passages_go_from_later_documents(spark, monkeypatch, bucket_strings):
    monkeypatch.setattr(passages, "BUCKET_STRINGS", bucket_strings)
    shared = [f"s{i}" for i in range(20)]
    texts = {1: ["a", *shared, "b"], 2: ["c", "d", *shared], 3: [*shared[:12], "e"], 4: [*shared[3:16], "f"], 5: []}
    rows = [(i, " ".join(w)) for i, w in texts.items()] + [(6, None), (None, " ".join(shared))]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: (r["n_removed"], r["kept"]) for r in found.collect()} == {
        1: (0, " ".join(texts[1])), 2: (20, "c d"), 3: (0, " ".join(texts[3])), 4: (13, "f"), 5: (0, ""), 6: (0, ""),
        None: (0, " ".join(shared))}


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(4)
    points = draw.standard_normal((400, 32))
    points[200:230] = points[0] + 0.02 * draw.standard_normal((30, 32))
    rows = [(i, p.tolist(), int(i % 2)) for i, p in enumerate(points)]
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [float("nan")] * 32, 0), (903, [None] * 32, 0), (904, points[1].tolist(), None)]
    return points, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").cache()


def test_similar_vectors_equal_brute_force(vectors):
    points, table = vectors
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    found = {r["vec_id"]: r["n_links"] for r in similar_vectors(table).collect()}
    assert found == {**{i: int(close[i].sum()) - 1 for i in range(400)}, **{i: 0 for i in range(900, 905)}}


def test_nearest_neighbours_recall(vectors):
    points, table = vectors
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, 400, 20):
        away = np.linalg.norm(points - points[query], axis=1)
        away[query] = np.inf
        mine = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [rank for rank, _ in mine] == list(range(1, 11))
        hits += len({v for _, v in mine} & set(np.argsort(away)[:10].tolist()))
    assert hits >= 0.85 * 200


def test_mix_reaches_its_targets(spark):
    draw = random.Random(6)
    rows = [(i, "abc"[i % 3] if i % 7 else None, " ".join("w" * draw.randrange(1, 40))) for i in range(3000)]
    mixed = mix_sources(spark.createDataFrame([*rows, (9999, "d", None)], "doc_id long, source string, text string"))
    sums = (mixed.groupBy("row.source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"),
                                            F.first("target").alias("target"), F.max("copies").alias("most")).collect())
    assert all(abs(r["taken"] - r["target"]) <= 0.02 * r["target"] and r["most"] <= 3 for r in sums)
    assert sum(r["target"] for r in sums) == pytest.approx(mixed.agg(F.sum("size")).first()[0])
