"""Incremental delivery ingest takes each file once."""

import json
import os

from handmade import record

from vitrine.streaming.delivery import LINE_SCHEMA, ingest_delivery_lines


def test_ingest_is_incremental(spark, scratch):
    source, target = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    # Made-up delivery lines: two records and one cut-off line, then one more record.
    first = [("u/a.txt", 1, json.dumps(record(0))), ("u/a.txt", 2, '{"id": '),
             ("u/a.txt", 3, json.dumps(record(1))), ("u/a.txt.bak", 1, "null")]
    spark.createDataFrame(first, LINE_SCHEMA).coalesce(1).write.parquet(f"{source}/b1")
    ingest_delivery_lines(spark, f"{source}/*", target, ckpt)
    spark.createDataFrame([("u/b.txt", 1, json.dumps(record(2)))], LINE_SCHEMA) \
        .coalesce(1).write.parquet(f"{source}/b2")
    ingest_delivery_lines(spark, f"{source}/*", target, ckpt)
    ingest_delivery_lines(spark, f"{source}/*", target, ckpt)
    recs = spark.read.parquet(f"{target}/records")
    assert sorted(r.id for r in recs.collect()) == ["rec-0", "rec-1", "rec-2"]
    bad = spark.read.parquet(f"{target}/malformed").collect()
    assert [(r.file_key, r.line_no) for r in bad] == [("u/a.txt", 2)]
