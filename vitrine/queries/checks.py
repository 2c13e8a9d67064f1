"""Constraint checks of the normalized model, over the tables as built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models import normalized as nm
from vitrine.operators.constraints import (
    check_foreign_key,
    check_primary_key,
    key_text,
    not_null_counts,
    settle,
)
from vitrine.models.indexed import index_records, materialize
from vitrine.queries import snapshot
from vitrine.schemas import NORMALIZED_ORDER, NORMALIZED_SPECS


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    idx = materialize(index_records(snapshot(spark, tables_dir)))
    return nm.build_all(idx, idx)


def normalized_not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and required column, the rows holding a null there (when any do)."""
    tables = _tables(spark, tables_dir)
    parts = [not_null_counts(tables[n], list(NORMALIZED_SPECS[n].not_null))
             .select(F.lit(n).alias("table_name"), "column_name", "rows")
             for n in NORMALIZED_ORDER]
    return _union(parts).filter(F.col("rows") > 0)


def normalized_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key values that are null or held by several rows, per table."""
    tables = _tables(spark, tables_dir)
    parts = []
    for n in NORMALIZED_ORDER:
        pk = list(NORMALIZED_SPECS[n].primary_key)
        if pk:
            bad = check_primary_key(tables[n], pk)
            parts.append(bad.select(F.lit(n).alias("table_name"),
                                    key_text(bad, pk).alias("key_value"), "rows"))
    return _union(parts)


def normalized_foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null references with no parent row, per child table and column."""
    tables = _tables(spark, tables_dir)
    parts = []
    for n in NORMALIZED_ORDER:
        for col, parent, pcol in NORMALIZED_SPECS[n].foreign_keys:
            bad = check_foreign_key(tables[n], tables[parent], (col, pcol))
            parts.append(bad.select(F.lit(n).alias("child_table"), F.lit(col).alias("fk_column"),
                                    F.col(col).cast("string").alias("fk_value"), "rows"))
    return _union(parts)


def quarantine_key(name: str) -> list[str]:
    """The columns that identify a set-aside row of a table: its primary key, or for
    a table without one, its reference to the main table."""
    spec = NORMALIZED_SPECS[name]
    return list(spec.primary_key) or [spec.foreign_keys[0][0]]


def normalized_quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the normalized refresh sets aside, per table, key value and first broken rule."""
    settled = settle(_tables(spark, tables_dir), NORMALIZED_SPECS, NORMALIZED_ORDER)
    parts = []
    for n in NORMALIZED_ORDER:
        df = settled[n].filter(F.col("_reason").isNotNull())
        key = quarantine_key(n)
        parts.append(df.groupBy(key_text(df, key).alias("key_value"), "_reason")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(n).alias("table_name"), "key_value",
                             F.col("_reason").alias("reason"), "rows"))
    return _union(parts)
