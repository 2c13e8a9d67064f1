"""Weekly full refresh of the normalized model, with constraint checks and quarantine."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models import normalized as nm
from vitrine.operators.constraints import settle_table
from vitrine.plans.concurrent import run_all
from vitrine.plans.staging import stage_indexed
from vitrine.sources.tables import (
    conform,
    create_table,
    new_run_id,
    publish,
    version_path,
    write_version,
)
from vitrine.schemas import NORMALIZED_ORDER, NORMALIZED_SPECS

# Tables whose parents are all in earlier levels.
SETTLE_LEVELS = (("main_table",), ("item_description", "media", "origin"),
                 ("obj_type", "physical_description", "history", "media_resource"))


def refresh_normalized(spark: SparkSession, records: DataFrame, target: str,
                       on_violation: str = "quarantine", run_id: str | None = None,
                       staged: DataFrame | None = None) -> DataFrame:
    """Write the eight tables (``write_normalized``) and publish them together once all are
    written. With ``on_violation='fail'`` any violation stops the run before anything is
    published.

    Returns one row per table: ``rows_built``, ``rows_loaded``, ``rows_quarantined``,
    counted from the written files.
    """
    run_id = run_id or new_run_id()
    root = target.rstrip("/")
    run_all({name: (lambda n=name: create_table(spark, f"{root}/_empty/{n}",
                                                NORMALIZED_SPECS[n], reset=True))
             for name in NORMALIZED_ORDER})
    staged = stage_indexed(spark, records, f"{root}/_staging/run={run_id}/indexed", staged)
    loaded, quarantined = write_normalized(spark, staged, root, run_id, on_violation)
    publish(spark, root, run_id, loaded)
    return load_report(spark, loaded, quarantined)


def write_normalized(spark: SparkSession, staged: DataFrame, root: str, run_id: str,
                     on_violation: str = "quarantine",
                     before: Mapping[str, DataFrame] | None = None) -> tuple[dict[str, str], dict[str, str]]:
    """Build the eight tables from indexed records, settle their constraints parents first,
    and write loaded rows and set-aside rows (``<root>/_quarantine/<table>``). Returns the
    folders of both by table; nothing is published. The rows that the tables have ``before``
    an append count as parents, and their keys as taken."""
    built = nm.build_all(staged, staged)
    loaded_paths: dict[str, str] = {}
    quarantine_paths: dict[str, str] = {}
    loaded: dict[str, DataFrame] = {}

    def settle_and_write(name: str) -> None:
        spec = NORMALIZED_SPECS[name]
        # Both writes read the settled rows; keep them rather than settle twice.
        tagged = settle_table(built[name], spec, loaded, (before or {}).get(name)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            qpath = f"{root}/_quarantine/{name}/run={run_id}"
            write_version(tagged.filter(F.col("_reason").isNotNull())
                          .withColumnRenamed("_reason", "reason"), qpath)
            quarantine_paths[name] = qpath
            if on_violation == "fail" and spark.read.parquet(qpath).count() > 0:
                raise ValueError(f"{name}: rows break the declared constraints; see {qpath}")
            lpath = version_path(root, name, run_id)
            write_version(conform(tagged.filter(F.col("_reason").isNull()), spec), lpath)
            loaded_paths[name] = lpath
        finally:
            tagged.unpersist()

    # Parents settle before children; tables of one level are independent. Children
    # check against their parents' written versions, so each check starts from files.
    for level in SETTLE_LEVELS:
        run_all({name: (lambda n=name: settle_and_write(n)) for name in level})
        for name in level:
            rows = spark.read.parquet(loaded_paths[name])
            loaded[name] = before[name].unionByName(rows) if before else rows
    return {n: loaded_paths[n] for n in NORMALIZED_ORDER}, quarantine_paths


def load_report(spark: SparkSession, loaded: dict[str, str],
                quarantined: dict[str, str]) -> DataFrame:
    """Rows built, loaded and set aside per table, counted from the written files."""
    parts = []
    for name, path in loaded.items():
        parts.append(spark.read.parquet(path).select(
            F.lit(name).alias("table_name"), F.lit(1).alias("l"), F.lit(0).alias("q")))
        parts.append(spark.read.parquet(quarantined[name]).select(
            F.lit(name).alias("table_name"), F.lit(0).alias("l"), F.lit(1).alias("q")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    names = spark.createDataFrame([(n,) for n in loaded], "table_name string")
    counts = rows.groupBy("table_name").agg(F.sum("l").alias("l"), F.sum("q").alias("q"))
    return names.join(counts, "table_name", "left").select(
        "table_name",
        (F.coalesce(F.col("l"), F.lit(0)) + F.coalesce(F.col("q"), F.lit(0)))
        .cast("bigint").alias("rows_built"),
        F.coalesce(F.col("l"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.col("q"), F.lit(0)).cast("bigint").alias("rows_quarantined"))
