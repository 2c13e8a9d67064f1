"""Named queries checked against each other and against brute-force forms."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.models import items as im
from vitrine.models.indexed import index_records
from vitrine.operators.relational import keep_first
from vitrine.queries import items, normalized, records, snapshot, star


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_approximate_key_counts_within_five_percent(spark, sf001):
    exact = {r.column_name: r.distinct_values
             for r in records.record_key_distinct_counts(spark, sf001).collect()}
    for r in records.approx_record_key_distinct_counts(spark, sf001).collect():
        assert abs(r.approx_distinct - exact[r.column_name]) <= 0.05 * exact[r.column_name]


def test_table_row_counts_match_each_query(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    got = {r.table_name: (r.rows, r.columns) for r in records.table_row_counts(spark, tables).collect()}
    for name, fn in [("main_table", normalized.main_table), ("physical_description",
                     normalized.physical_description), ("dim_notes", star.dim_notes),
                     ("fact_artifact", star.fact_artifact), ("media_items", items.media_items)]:
        df = fn(spark, tables)
        assert got[name] == (df.count(), len(df.columns)), name
    assert len(got) == 18


def test_fact_row_count_equals_built_fact(spark, odd, sf001):
    from vitrine.models import star as star_model
    for tables in (odd, sf001):
        idx = index_records(snapshot(spark, tables))
        want = star_model.fact_artifact(idx, idx).count()
        assert star_model.fact_row_count(idx, idx).first().rows == want


def test_flat_records_columns(spark, sf001):
    df = records.flat_records(spark, sf001)
    assert df.columns[:9] == ["id", "unitcode", "type", "url", "title", "hash", "docsignature",
                              "timestamp", "lasttimeupdated"]
    types = dict(df.dtypes)
    assert types["content_indexedstructured_geolocation"] == \
        "array<struct<l2:struct<type:string,content:string>>>"
    assert "idsid:string" in types["content_descriptivenonrepeating_online_media_media"]
    assert df.count() == spark.read.parquet(os.path.join(sf001, "catalog_records.parquet")).count()


def test_media_items_equal_join_then_keep_first(spark, odd):
    recs = snapshot(spark, odd)
    idx = index_records(recs)
    joined = im.media_renditions(recs, idx).join(im.object_profile(recs, idx), "id")
    brute = keep_first(joined, ["media_url"], ["resource_id", "pd_id", "history_id"])
    cols = list(im.ITEM_NAMES)
    assert sorted(brute.select(*cols).collect()) == sorted(im.media_items(recs, idx).select(*cols)
                                                           .collect())


def test_record_positions_equal_global_row_number(spark, odd):
    recs = snapshot(spark, odd)
    brute = recs.select("id", (F.row_number().over(Window.orderBy("_file", "_row")) - 1)
                        .alias("main_id"))
    assert sorted(brute.collect()) == sorted(records.record_positions(spark, odd)
                                             .select("id", "main_id").collect())


def test_items_with_a_hot_inventory_number_and_url(spark):
    from handmade import medium, record, records_df, resource
    # Made-up records: every third one shares inventory number A-HOT and a placeholder URL.
    recs = []
    for i in range(60):
        r = record(i, notes=2, phys=2, names=2,
                   media=[medium(i, [resource("shared.jpg"), resource(f"u{i}")])])
        if i % 3 == 0:
            r["content"]["freetext"]["identifier"][0]["content"] = "A-HOT"
        recs.append(r)
    df = records_df(spark, recs)
    idx = index_records(df)
    joined = im.media_renditions(df, idx).join(im.object_profile(df, idx), "id")
    brute = keep_first(joined, ["media_url"], ["resource_id", "pd_id", "history_id"])
    cols = list(im.ITEM_NAMES)
    got = im.media_items(df, idx).select(*cols)
    assert sorted(brute.select(*cols).collect()) == sorted(got.collect())
    hot = im.object_profile(df, idx).filter(F.col("identifier") == "A-HOT").count()
    assert hot == (2 * 20) * (2 * 20)
    salted = im.object_profile(df, idx, chunk=5)
    assert sorted(salted.collect()) == sorted(im.object_profile(df, idx).collect())
