"""Column functions and generic operators."""

import datetime as dt

from pyspark.sql import functions as F

from vitrine.functions import (
    epoch_to_timestamp,
    strip_apostrophes,
    truncate_text,
)
from vitrine.operators.nested import flatten_struct
from vitrine.operators.profiling import null_counts
from vitrine.operators.relational import dedupe_columns, fill_missing, keep_first, rename_columns


def test_truncate_counts_code_points(spark):
    df = spark.createDataFrame([("é" * 250,), ("é" * 251,), ("ab",), (None,)], "t string")
    out = [r[0] for r in df.select(truncate_text("t", 250)).collect()]
    assert out == ["é" * 250, "é" * 250, "ab", None]


def test_strip_apostrophes_keeps_curly_quotes(spark):
    df = spark.createDataFrame([("O'Neil’s",), (None,)], "t string")
    assert [r[0] for r in df.select(strip_apostrophes("t")).collect()] == ["ONeil’s", None]


def test_epoch_is_zone_independent(spark):
    df = spark.createDataFrame([(0,), (86_400,), (None,)], "s bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(epoch_to_timestamp("s")).collect()]
            assert got == [dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 2), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_rename_is_simultaneous_and_dedupe_keeps_first(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_columns(df, {"a": "b", "b": "c"}).columns == ["b", "c"]
    dup = df.select("a", "b", F.col("b").alias("a"))
    assert dedupe_columns(dup).collect()[0].asDict() == {"a": 1, "b": 2}


def test_fill_missing_all_columns_as_text(spark):
    df = spark.createDataFrame([(None, "x"), (3, None)], "n int, s string")
    assert [tuple(r) for r in fill_missing(df, "").collect()] == [("", "x"), ("3", "")]


def test_keep_first_needs_total_order(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, "a"), ("j", 5, "c")], "k string, o int, v string")
    assert sorted(tuple(r) for r in keep_first(df, ["k"], ["o"]).collect()) == \
        [("j", 5, "c"), ("k", 1, "a")]


def test_null_counts_count_nan(spark):
    df = spark.createDataFrame([(float("nan"), ""), (None, None), (1.0, "x")], "d double, s string")
    assert {r.column_name: r.nulls for r in null_counts(df).collect()} == {"d": 2, "s": 1}


def test_flatten_lower_cases_nested_names(spark):
    df = spark.createDataFrame([({"In": {"Deep": 1}, "L": [{"Ab": 1}]},), (None,)],
                               "o struct<In: struct<Deep: int>, L: array<struct<Ab: int>>>")
    flat = flatten_struct(df)
    assert flat.columns == ["o_in_deep", "o_l"]
    assert flat.schema["o_l"].dataType.elementType.names == ["ab"]
    assert [tuple(r) for r in flat.collect()][1] == (None, None)
