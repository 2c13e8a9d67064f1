"""Staging and reporting shared by the refresh jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models.indexed import START_COLUMNS, index_records
from vitrine.schemas import RECORD_COLUMNS


def stage_indexed(spark: SparkSession, records: DataFrame, path: str,
                  staged: DataFrame | None = None) -> DataFrame:
    """Index the records and write them with their ids to ``path``; return the staged
    table. Every model table of the run is then a narrow projection of it, and the
    write cuts the lineage, so a lost executor re-reads staged files instead of
    recomputing the numbering. ``staged`` is an indexed table staged earlier in the
    same run, reused as is."""
    if staged is not None:
        return staged
    indexed = index_records(records).select(*RECORD_COLUMNS, *START_COLUMNS)
    indexed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def count_tables(spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows per written table, in one job: ``model``, ``table_name`` and ``rows``, 0 for a
    table without rows."""
    names = spark.createDataFrame([(*name, 0) for name in tables], "model string, table_name string, n int")
    for (model, table), rows in tables.items():
        names = names.unionByName(rows.select(F.lit(model).alias("model"), F.lit(table).alias("table_name"),
                                              F.lit(1).alias("n")))
    return names.groupBy("model", "table_name").agg(F.sum("n").alias("rows"))
