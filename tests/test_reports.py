"""Reports that avoid building large tables, against the tables themselves."""

import os

import pytest
from handmade import record, records_df, resource, medium, three_records
from pyspark.sql import functions as F

from vitrine.models import star
from vitrine.models.indexed import index_records
from vitrine.models.items import media_items
from vitrine.queries import snapshot


@pytest.fixture(params=["sf0.001", "odd"])
def indexed(spark, data_dir, request):
    return index_records(snapshot(spark, os.path.join(data_dir, request.param))).cache()


def test_holdings_equal_the_joined_fact(indexed):
    dims = star.dimensions(indexed, indexed)
    joined = (star.fact_artifact(indexed, indexed).select("id", "manufacturer_id", "resources_id", "invty_desc_id")
              .join(dims["dim_invty_desc"].select("invty_desc_id", "object_type", "place"), "invty_desc_id")
              .join(dims["dim_manufacturer"].select("manufacturer_id", "label", F.col("content").alias("maker")),
                    "manufacturer_id")
              .join(dims["dim_media_resources"].select("resources_id", F.col("url").alias("image")), "resources_id"))
    expected = joined.cube("object_type", "place").agg(
        F.count_distinct("id"), F.count_distinct(F.when(F.col("label") == "Manufacturer", F.col("maker"))),
        F.count_distinct("image"))
    got = star.holdings_summary(indexed)
    assert got.count() > 3
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.toDF(*got.columns).collect()))


def test_coverage_equals_the_built_models(indexed):
    items = media_items(indexed, indexed)
    rows = {r.main_id: r for r in star.model_coverage(indexed, items).collect()}
    built = {r.main_id: r["count"] for r in star.fact_artifact(indexed, indexed).groupBy("main_id").count().collect()}
    per_id = {r.id: r["count"] for r in items.groupBy("id").count().collect()}
    held = {name: {r.main_id for r in dim.select("main_id").distinct().collect()}
            for name, dim in star.dimensions(indexed, indexed).items()}
    assert len(rows) == indexed.count()
    for main_id, row in rows.items():
        assert row.fact_rows == built.get(main_id, 0) and row["items"] == per_id.get(row.id, 0)
        assert row.missing_dimensions == [name for name in held if main_id not in held[name]]


def test_subtotals_are_counted_anew(spark):
    # One shared maker and image, so subtotals are less than the sums of their rows.
    recs = [record(i, object_type=[kind], media=[medium(i, [resource("shared"), resource(f"own{i}")])])
            for i, kind in enumerate(["Kite", "Kite", "Balloon"])]
    for r in recs:
        r["content"]["freetext"]["name"][0]["content"] = "One maker"
    found = {(r.object_type, r.place): (r.objects, r.makers, r.images)
             for r in star.holdings_summary(records_df(spark, recs)).collect()}
    assert found == {("Kite", "Here"): (2, 1, 3), ("Kite", None): (2, 1, 3), ("Balloon", "Here"): (1, 1, 2),
                     ("Balloon", None): (1, 1, 2), (None, "Here"): (3, 1, 4), (None, None): (3, 1, 4)}
    assert star.holdings_summary(records_df(spark, three_records()).limit(0)).count() == 0
