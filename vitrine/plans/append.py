"""Appending a delivery's new records to the loaded normalized tables, without a rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models.delivery import compare_versions, rows_at
from vitrine.models.indexed import FILE_COL, ROW_COL, START_COLUMNS, index_records, slots_in_all
from vitrine.plans.normalized import write_normalized
from vitrine.schemas import NORMALIZED_ORDER, RECORD_COLUMNS
from vitrine.sources import records as rs
from vitrine.sources.tables import (
    appended_parts,
    new_run_id,
    publish,
    published_paths,
    read_table,
    write_version,
)

SET_ASIDE = "_quarantine/"  # before a table's name: the rows of a delivery kept out of it


def index_new_records(snapshot: DataFrame, delivery: DataFrame) -> DataFrame:
    """The delivered records whose id the ``snapshot`` lacks, each in its latest version, with
    positions and slots that count on from the snapshot's end."""
    new = compare_versions(snapshot, delivery, "left").filter(F.col("change") == "new")
    chosen = index_records(rows_at(delivery, new.select(f"sent.{FILE_COL}", f"sent.{ROW_COL}")))
    ends = slots_in_all(snapshot)
    return chosen.select(*RECORD_COLUMNS, *[(F.col(c) + ends[c]).alias(c) for c in START_COLUMNS])


def append_delivery(spark: SparkSession, snapshot: DataFrame, lines: DataFrame, target: str, delivery: str,
                    run_id: str | None = None) -> DataFrame:
    """Append the new records among ``lines`` to the normalized tables published at ``target``,
    which were built from ``snapshot``.

    Each table gets one more folder, parents before children. They count once a manifest lists
    them, all together and under the ``delivery``'s name. So a delivery that is already in
    adds nothing, and one whose run stopped is appended afresh, without repeats. Rows that
    break a constraint, or whose key is loaded already, are set aside.

    Returns one row per table: ``snapshot_rows``, ``delivery_rows`` and ``quarantined_rows``.
    """
    run_id, root = run_id or new_run_id(), target.rstrip("/")
    parts = appended_parts(spark, root)
    if delivery not in {name for _, _, name in parts}:
        staging = f"{root}/_staging/run={run_id}"
        records = spark.read.parquet(write_version(rs.read_delivery_records(lines), f"{staging}/delivery"))
        staged = spark.read.parquet(write_version(index_new_records(snapshot, records), f"{staging}/indexed"))
        before = {name: read_table(spark, root, name) for name in NORMALIZED_ORDER}
        loaded, set_aside = write_normalized(spark, staged, root, run_id, before=before)
        parts += [(name, loaded[name], delivery) for name in NORMALIZED_ORDER]
        parts += [(SET_ASIDE + name, set_aside[name], delivery) for name in NORMALIZED_ORDER]
        publish(spark, root, run_id, published_paths(spark, root), parts)
    return append_report(spark, root, delivery)


def append_report(spark: SparkSession, target: str, delivery: str) -> DataFrame:
    """Rows per table from the snapshot and from one delivery, and that delivery's rows set
    aside, counted from the published files."""
    base = published_paths(spark, target)
    folders = {"snapshot_rows": base, "delivery_rows": {}, "quarantined_rows": {}}
    for table, path, name in appended_parts(spark, target):
        if name == delivery:
            kind = "quarantined_rows" if table.startswith(SET_ASIDE) else "delivery_rows"
            folders[kind][table.removeprefix(SET_ASIDE)] = path
    rows = spark.createDataFrame([(name, "snapshot_rows", 0) for name in base], "table_name string, kind string, n int")
    for kind, paths in folders.items():
        for table, path in paths.items():
            rows = rows.unionByName(spark.read.parquet(path).select(
                F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), F.lit(1).alias("n")))
    return rows.groupBy("table_name").agg(*[
        F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(kind) for kind in folders])
