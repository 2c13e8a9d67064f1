"""The weekly chain over a delivery: read the record files, then build all three models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.items import refresh_items
from vitrine.plans.normalized import refresh_normalized
from vitrine.plans.staging import stage_indexed
from vitrine.plans.star import refresh_star
from vitrine.sources import records as rs
from vitrine.sources.tables import new_run_id, write_version


def refresh_from_delivery(spark: SparkSession, lines: DataFrame, target: str,
                          run_id: str | None = None) -> DataFrame:
    """Read the delivery's ``.txt`` record files line by line, set malformed lines
    aside (``<target>/_malformed``), and refresh the normalized model, the star
    schema and the item table from the records, each published on its own success.

    Records keep (file key, line number) as their order, so every id follows it.
    Returns one row per published table: ``model``, ``table_name``, ``rows``.
    """
    run_id = run_id or new_run_id()
    root = target.rstrip("/")
    write_version(rs.malformed_lines(lines), f"{root}/_malformed/run={run_id}")
    # Parse and number the records once; the three models read the staged table.
    records = rs.read_delivery_records(lines)
    staged = stage_indexed(spark, records, f"{root}/_staging/run={run_id}/indexed")
    normalized = refresh_normalized(spark, staged, f"{root}/normalized", run_id=run_id,
                                    staged=staged)
    star_report = refresh_star(spark, staged, f"{root}/star", run_id=run_id, staged=staged)
    items = refresh_items(spark, staged, f"{root}/items", run_id=run_id, staged=staged)
    return (normalized.select(F.lit("normalized").alias("model"), "table_name",
                              F.col("rows_loaded").alias("rows"))
            .unionByName(star_report.select(F.lit("star").alias("model"), "table_name", "rows"))
            .unionByName(items.select(F.lit("items").alias("model"),
                                      F.lit("items").alias("table_name"),
                                      F.col("items").alias("rows"))))
