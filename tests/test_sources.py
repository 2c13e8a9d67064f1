"""Landing selection and copy, record files, and delivery line handling."""

import datetime as dt
import json
import os

import pytest
from handmade import medium, record, resource
from pyspark.sql import functions as F

from vitrine.models.indexed import index_records
from vitrine.sources import records as rs

T0 = dt.datetime(2026, 1, 1)

# Keys of a made-up source tree: (key, lands?, read as records?)
TREE = [
    ("source/unit/00.txt", True, True),
    ("source/unit/01.txt", True, True),
    ("source/unit/02.txt.bak", True, False),
    ("source/unit/index.txt", False, True),
    ("source/unit/sub/03.txt", False, True),
    ("source/unit2/04.txt", False, True),
    ("source/other/unit/05.txt", False, True),
    ("source/unit/_tmp.txt", True, True),
    ("source/unit/empty.txt", True, True),
]


def listing_df(spark, keys, size=10):
    return spark.createDataFrame([(k, size, T0, '"e"') for k in keys],
                                 "key string, size_bytes bigint, last_modified timestamp, etag string")


def test_record_files_read_each_file(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    lines = [json.dumps(record(i)) for i in range(3)]
    with open(os.path.join(folder, "00.txt"), "w") as f:
        f.write("\n".join(lines[:2]) + "\n")
    with open(os.path.join(folder, "01.txt"), "w") as f:
        f.write(lines[2])  # no final newline
    df = rs.read_record_files(spark, [os.path.join(folder, "00.txt"), os.path.join(folder, "01.txt")])
    idx = index_records(df, rs.FILE_ORDER, block=[F.col("_file"), F.col("_split")])
    assert [r.id for r in idx.orderBy("main_id").collect()] == ["rec-0", "rec-1", "rec-2"]


def test_malformed_file_fails_the_read(spark, scratch):
    path = os.path.join(scratch, "bad.txt")
    with open(path, "w") as f:
        f.write(json.dumps(record(0)) + "\n{\"id\": \n")
    with pytest.raises(Exception):
        rs.read_record_files(spark, path).collect()


# Made-up delivery lines covering each kind.
LINES = [
    ("d/a.txt", 1, "﻿" + json.dumps(record(0)), "record"),
    ("d/a.txt", 2, "", "blank"),
    ("d/a.txt", 3, " \t ", "blank"),
    ("d/a.txt", 4, "null", "malformed"),
    ("d/a.txt", 5, "[]", "malformed"),
    ("d/a.txt", 6, '{"id": ', "malformed"),
    ("d/a.txt", 7, "<html>503</html>", "malformed"),
    ("d/a.txt", 8, '{"id": "x"} {"id": "y"}', "malformed"),
    ("d/a.txt", 9, "  " + json.dumps(record(1)).replace('"unitCode"', '"unitcode"'), "record"),
    ("d/a.txt", 10, json.dumps(record(2, media=[medium(2, [resource("u")])]))
     .replace('"width": 100', '"width": "100"'), "record"),
    ("d/b.txt.bak", 1, "null", "ignored"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([x[:3] for x in LINES], "file_key string, line_no bigint, line string")


def test_line_kinds(lines):
    kinds = {r.line_no: r.kind for r in rs.classify_lines(rs.record_file_lines(lines)).collect()}
    assert kinds == {n: k for f, n, _, k in LINES if f.endswith(".txt")}
    receipts = rs.delivery_file_receipts(lines).collect()
    assert [(r.file_key, r.lines, r.records, r.malformed, r.blank) for r in receipts] == \
        [("d/a.txt", 10, 3, 5, 2)]


def test_delivery_records_are_read_leniently(lines):
    recs = {r.id: r for r in rs.read_delivery_records(lines).collect()}
    assert set(recs) == {"rec-0", "rec-1", "rec-2"}
    assert recs["rec-1"].unitCode == "UNIT"
    res = recs["rec-2"].content.descriptiveNonRepeating.online_media.media[0].resources[0]
    assert res.width == 100 and res.height == 50


def test_record_file_order_survives_splits(spark, scratch):
    folder = os.path.join(scratch, "many")
    os.makedirs(folder)
    for f in range(2):
        with open(os.path.join(folder, f"{f:02d}.txt"), "w") as out:
            for i in range(300):
                out.write(json.dumps(record(f * 1000 + i)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = rs.read_record_files(spark, folder)
        assert df.rdd.getNumPartitions() > 4
        idx = index_records(df, rs.FILE_ORDER, block=[F.col("_file"), F.col("_split")])
        got = [r.id for r in idx.orderBy("main_id").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [f"rec-{f * 1000 + i}" for f in range(2) for i in range(300)]
