"""Landing of object contents, the stream of current records and item changes, on rows made
up for the tests."""

import copy
import hashlib
import json
import os

from handmade import record, records_df, three_records

from vitrine.models.items import item_source, media_items
from vitrine.operators.changes import table_changes
from vitrine.plans.items import write_item_changes
from vitrine.streaming.current import current_versions, read_current, take_in_lines

LINES = "file_key string, line_no bigint, line string"


def test_stream_ignores_order_grouping_replays_and_restarts(spark, scratch):
    def version(i, updated, digest):
        return json.dumps(record(i) | {"lastTimeUpdated": updated, "hash": digest})

    rows = [("a.txt", 1, version(0, 5, "x")), ("a.txt", 2, version(0, 9, "y")), ("a.txt", 3, "null"), ("a.txt", 4, ""),
            ("b.txt", 1, version(0, 9, "z")), ("b.txt", 2, version(1, None, "n")), ("b.txt", 3, version(0, 1, "late")),
            ("c.txt", 1, version(0, 9, "z")), ("c.bak", 1, version(2, 1, "no"))]
    expected = {("rec-0", "z", 9, "c.txt", 1, 5), ("rec-1", "n", None, "b.txt", 2, 1)}
    assert {tuple(r) for r in current_versions(spark.createDataFrame(rows, LINES)).collect()} == expected

    source = f"{scratch}/lines"
    deliveries = [rows[5:], rows[2:6], rows[:3], rows]  # backwards, overlapping, then all again
    for part in deliveries:
        spark.createDataFrame(part, LINES).coalesce(1).write.mode("append").parquet(source)
        take_in_lines(spark, source, f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=1)
    assert {tuple(r) for r in read_current(spark, f"{scratch}/out").collect()} == expected
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/malformed").collect()] == [rows[2]]


def test_table_changes_compare_column_by_column(spark):
    schema = "k int, a string, b string, n int"
    old = spark.createDataFrame([(1, "x", None, 1), (2, "x", "y", 1), (3, "x", "y", 1), (4, None, "y", 1)], schema)
    new = spark.createDataFrame([(1, "x", None, 2), (2, "z", None, 1), (4, "x", "y", 1), (5, "x", "y", 1)], schema)
    got = {r.k: (r.change, r.changed_columns) for r in table_changes(old, new, ["k"], ["n"]).collect()}
    assert got == {2: ("changed", ["a", "b"]), 3: ("removed", []), 4: ("changed", ["a"]), 5: ("added", [])}


def test_item_changes_are_written(spark, scratch):
    before, after = three_records(), copy.deepcopy(three_records())
    after[0]["title"] = "Renamed"
    after[0]["content"]["descriptiveNonRepeating"]["online_media"]["media"].pop()  # u3
    after.append(record(5, media=three_records()[0]["content"]["descriptiveNonRepeating"]["online_media"]["media"][1:]))
    changes = write_item_changes(spark, media_items(records_df(spark, before)), media_items(records_df(spark, after)),
                                 scratch)
    got = {(r.identifier, r.media_url): (r.change, r.changed_columns) for r in changes.collect()}
    # An image that passes to another inventory number is removed there and added here.
    assert got == {("A0", "u1"): ("changed", ["title"]), ("A0", "u2"): ("changed", ["title"]),
                   ("A0", "u3"): ("removed", []), ("A5", "u3"): ("added", [])}
    put = {(r.identifier, r.media_url): r.title for r in spark.read.json(f"{scratch}/put").collect()}
    assert put == {("A0", "u1"): "Renamed", ("A0", "u2"): "Renamed", ("A5", "u3"): "Objects 5"}
    assert [tuple(r)[:2] for r in spark.read.json(f"{scratch}/remove").collect()] == [("A0", "u3")]


def test_items_need_no_note_texts(spark):
    records = records_df(spark, three_records())
    source = item_source(records)
    assert source.schema.simpleString() == records.schema.simpleString()
    assert "note 0.0" not in str(source.collect()) and "wood 0.0" not in str(source.collect())
    assert sorted(map(str, media_items(source).collect())) == sorted(map(str, media_items(records).collect()))
