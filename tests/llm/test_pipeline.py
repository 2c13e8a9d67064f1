"""Every stage of the pipeline, and all of them, on documents made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row_key string, key string"


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeiounrstlm", k=draw.randrange(3, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = {1: prose(1), 2: prose(2), 3: prose(1), 4: prose(2) + " end", 5: None, 6: "", 7: "12 34", 8: prose(3),
             # A made-up password.
             9: prose(4) + " password=hunter2hunter"}
    rows = [(i, t, "en", "web" if i % 2 else "books", len(t or ""), f"row {i}", "k") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[7]], COLUMNS)


def test_texts_without_a_language_go(spark, docs):
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 8, 8, 9] and kept.columns == docs.columns


def test_one_near_duplicate_stays_with_its_own_columns(spark, docs):
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert {r.doc_id: r.row_key for r in kept.collect()} == {i: f"row {i}" for i in (1, 2, 5, 6, 7, 8, 9)}
    assert kept.count() == 7 and kept.columns == docs.columns


def test_secrets_are_masked_and_counted_anew(spark, docs):
    rows = {r.doc_id: r for r in pipeline.hide_secrets(spark, docs, "").collect()}
    assert rows[9].text == prose(4) + " [assign]" and rows[9].n_chars == len(rows[9].text)
    assert rows[5].text is None and rows[1].text == prose(1) and len(rows) == 9


def test_mix_repeats_whole_documents(spark, docs):
    mixed = pipeline.mix_to_target_weights(spark, docs, "")
    assert mixed.columns == docs.columns and not mixed.isEmpty() and mixed.subtract(docs).isEmpty()


def test_tokens_are_lossless(spark, docs):
    rows = pipeline.encode_to_tokens(spark, docs, "").collect()
    assert len(rows) == docs.count() and all(r.is_lossless and r.n_tokens == len(r.token_ids) for r in rows)


def test_the_whole_run_and_an_empty_table(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    found = {r.doc_id for r in pipeline.run(spark, f"{scratch}/some").collect()}
    assert found and found <= {1, 2, 8, 9}
    assert pipeline.run(spark, f"{scratch}/none").count() == 0
