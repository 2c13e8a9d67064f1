"""Picking and numbering records without moving whole ones, on records made up for the tests."""

import json
import os

from handmade import records_df, record, three_records

from vitrine.models.delivery import rows_at, upsert_delivery_records
from vitrine.models.indexed import FILE_COL, ROW_COL

PLACES = f"{FILE_COL} string, {ROW_COL} bigint"


def test_rows_are_picked_by_file_and_row(spark):
    numbers = [0, 1, 2, 7, 8, 9, 32767, 32768, 32769, 70000]
    rows = [(file, n) for file in ("a", "b") for n in numbers] + [("a", 8), ("a", None), (None, 1)]
    places = [("a", 0), ("a", 8), ("a", 32768), ("a", 70000), ("b", 1), ("b", 32769), ("b", 3), ("c", 1), ("a", None),
              (None, 1)]
    found = rows_at(spark.createDataFrame(rows, PLACES), spark.createDataFrame(places, PLACES))
    assert sorted(map(tuple, found.collect())) == sorted(r for r in rows if r in places and None not in r)


def test_merging_joins_no_whole_records_by_shuffle(spark):
    snapshot, delivery = records_df(spark, three_records()), records_df(spark, [record(1), record(9)], "b")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        merged = upsert_delivery_records(snapshot, delivery)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "LeftSemi" not in plan
        assert sorted(r.id for r in merged.collect()) == ["rec-0", "rec-1", "rec-2", "rec-9"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
