"""Ids do not depend on files, splits, block size or partitioning."""

import os

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.models.indexed import START_COLUMNS, index_records, read_snapshot
from vitrine.operators.ordinals import numeric_block, with_positions, with_row_id


def offsets(df):
    return sorted(tuple(r) for r in df.select(*START_COLUMNS).collect())


def test_ids_survive_file_split_and_block_size(spark, sf001, scratch):
    src = os.path.join(sf001, "catalog_records.parquet")
    whole = offsets(index_records(read_snapshot(spark, src)))
    table = pq.read_table(src)
    folder = os.path.join(scratch, "split")
    os.makedirs(folder)
    step = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"),
                       row_group_size=100)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        split = read_snapshot(spark, folder)
        assert offsets(index_records(split)) == whole
        assert offsets(index_records(split, block_rows=7)) == whole
        assert offsets(index_records(split.repartition(13), block_rows=5)) == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_positions_are_dense(spark, sf001):
    df = index_records(read_snapshot(spark, os.path.join(sf001, "catalog_records.parquet")))
    ids = [r.main_id for r in df.select("main_id").collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_row_id_matches_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"),
                                     (F.col("id") % 3).alias("g")).repartition(7)
    expected = df.withColumn("rn", F.row_number().over(Window.orderBy("k", "g")) - 1)
    got = with_row_id(df, ["k", "g"], "rn")
    assert sorted(got.collect()) == sorted(expected.collect())
    blocked = with_positions(df, ["k", "g"], "rn", [numeric_block("k", 64)])
    assert sorted(blocked.select("k", "g", "rn").collect()) == sorted(expected.collect())


def test_no_single_task_window_over_records(spark, sf001):
    from vitrine.queries.normalized import obj_type
    plan = obj_type(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # The only all-to-one exchange is the small per-block table.
    assert plan.count("SinglePartition") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
