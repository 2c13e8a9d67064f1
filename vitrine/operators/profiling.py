"""Whole-table profiles: distinct and null counts, sizes and join growth.

Each profile is one aggregation (partial aggregates are combined map-side), turned
into one row per column with ``stack``, so the profile of a wide table is one job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _stack(df: DataFrame, names: Sequence[str], value: str, key: str = "column_name") -> DataFrame:
    pairs = ", ".join(f"'{n}', `_v{i}`" for i, n in enumerate(names))
    return df.selectExpr(f"stack({len(names)}, {pairs}) as ({key}, {value})")


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None,
                    with_rows: bool = False) -> DataFrame:
    """Exact number of distinct non-null values per column (``distinct_values``);
    with ``with_rows`` also the table's row count as ``rows``."""
    names = list(cols) if cols else df.columns
    aggs = [F.count_distinct(F.col(f"`{c}`")).alias(f"_v{i}") for i, c in enumerate(names)]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("_rows"))
    row = df.agg(*aggs)
    if not with_rows:
        return _stack(row, names, "distinct_values")
    pairs = ", ".join(f"'{n}', `_v{i}`, _rows" for i, n in enumerate(names))
    return row.selectExpr(
        f"stack({len(names)}, {pairs}) as (column_name, distinct_values, rows)")


def approx_distinct_counts(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column (``approx_distinct``,
    relative standard deviation ``rsd``), with the exact row count as ``rows``."""
    aggs = [F.approx_count_distinct(F.col(f"`{c}`"), rsd).cast("double").alias(f"_v{i}")
            for i, c in enumerate(cols)]
    row = df.agg(*aggs, F.count(F.lit(1)).alias("_rows"))
    pairs = ", ".join(f"'{n}', `_v{i}`, _rows" for i, n in enumerate(cols))
    return row.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, approx_distinct, rows)")


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """A column's distinct values, null included, with the rows holding each."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows where each column is null (``nulls``); NaN counts as missing for floats.
    An empty string is not null."""
    names = list(cols) if cols else df.columns
    aggs = []
    for i, c in enumerate(names):
        miss = F.col(f"`{c}`").isNull()
        if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            miss = miss | F.isnan(F.col(f"`{c}`"))
        aggs.append(F.count_if(miss).alias(f"_v{i}"))
    return _stack(df.agg(*aggs), names, "nulls")


def table_sizes(tables: Mapping[str, DataFrame],
                counted: Mapping[str, tuple[DataFrame, int]] | None = None) -> DataFrame:
    """Rows and columns of each named table, one row per table. ``counted`` names
    tables whose row count is known without building them: a single-row frame with
    column ``rows`` and the table's column count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows",
                     F.lit(len(df.columns)).alias("columns"))
             for name, df in tables.items()]
    parts += [rows.select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"),
                          F.lit(width).alias("columns"))
              for name, (rows, width) in (counted or {}).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_fanout(frames: Mapping[str, DataFrame], on: str,
                steps: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Rows of each input and of each step of a chain of inner joins on ``on``,
    without running the joins: per key the step has the product of its inputs'
    counts, summed over keys. One grouped count per input, then a full outer join of
    those small per-key counts."""
    counts = None
    for name, df in frames.items():
        c = df.groupBy(on).agg(F.count(F.lit(1)).alias(name))
        counts = c if counts is None else counts.join(c, on, "full")
    counts = counts.na.fill(0, list(frames))
    for step, inputs in steps:
        prod = F.lit(1).cast("bigint")
        for i in inputs:
            prod = prod * F.col(i)
        counts = counts.withColumn(step, prod)
    names = [*frames, *[s for s, _ in steps]]
    totals = counts.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(f"_v{i}")
                          for i, n in enumerate(names)])
    return _stack(totals, names, "rows", key="name")
