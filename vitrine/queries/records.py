"""Queries over the raw records: positions, slot offsets, flattening, repeats, keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import first_content
from vitrine.models import links
from vitrine.models import normalized as nm
from vitrine.models.indexed import FILE_COL, ROW_COL, START_COLUMNS, index_records, materialize
from vitrine.models.search import search_index
from vitrine.models.star import kept_rows
from vitrine.operators.nested import flatten_struct
from vitrine.operators.profiling import approx_distinct_counts, distinct_counts
from vitrine.operators.relational import preview
from vitrine.queries import snapshot
from vitrine.schemas import FT, RECORD_COLUMNS

KEY_CANDIDATES = ("id", "hash", "docSignature")


def record_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense zero-based record numbers in storage order."""
    return index_records(snapshot(spark, tables_dir)).select("main_id", "id")


def child_slot_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's first slot in every exploded list."""
    return index_records(snapshot(spark, tables_dir)).select(*START_COLUMNS)


def flat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records flattened into lower-case path columns, lists left whole."""
    return flatten_struct(snapshot(spark, tables_dir).select(*RECORD_COLUMNS))


def preview_main_table(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of main_table in storage order, with their positions."""
    recs = snapshot(spark, tables_dir)
    first = preview(recs, n, [FILE_COL, ROW_COL])
    position = F.row_number().over(Window.orderBy(FILE_COL, ROW_COL)).cast("bigint") - 1
    return first.select(position.alias("position"), *nm.main_columns())


def repeated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more rows equal in every field, nested values included."""
    recs = snapshot(spark, tables_dir).select(*RECORD_COLUMNS)
    groups = recs.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") >= 2).select("id", "hash", "copies")


def record_key_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct counts of the candidate keys against the row count."""
    return distinct_counts(snapshot(spark, tables_dir), KEY_CANDIDATES, with_rows=True)


def approx_record_key_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct counts of the candidate keys (HyperLogLog++, 1% standard error)."""
    return approx_distinct_counts(snapshot(spark, tables_dir), KEY_CANDIDATES, rsd=0.01)


def history_type_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labels of the kept name entries, with the history rows holding each."""
    # History keeps the complete entries of records with an inventory number.
    numbered = snapshot(spark, tables_dir).filter(first_content(f"{FT}.identifier").isNotNull())
    entries = numbered.select(F.explode(kept_rows()["dim_manufacturer"]).alias("entry"))
    return entries.groupBy(F.col("entry.label").alias("type")).agg(F.count(F.lit(1)).alias("rows"))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of every model table as its query defines it."""
    from vitrine.models import items as im
    from vitrine.models import star
    from vitrine.operators.profiling import table_sizes
    idx = materialize(index_records(snapshot(spark, tables_dir)))
    recs = idx
    tables = nm.build_all(recs, idx)
    tables.update(star.dimensions(recs, idx))
    tables["media_items"] = im.media_items(recs, idx)
    # The fact is counted from per-record dimension counts, never exploded.
    fact = (star.fact_row_count(recs, idx), len(star.fact_artifact(recs, idx).columns))
    return table_sizes(tables, {"fact_artifact": fact})


def unit_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of each owning unit code: per code as trimmed and upper-cased, every raw
    spelling with its row count, to spot lower-case and space-padded variants before
    the codes are loaded as they are."""
    recs = snapshot(spark, tables_dir).filter(F.col("unitCode").isNotNull())
    return recs.groupBy(F.upper(F.trim("unitCode")).alias("unit_code"),
                        F.col("unitCode").alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))


def catalogue_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of titles, notes and names, with their ranking weight per object."""
    return search_index(snapshot(spark, tables_dir))


def linked_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects tied together by a shared inventory number or medium, for review."""
    return links.linked_objects(snapshot(spark, tables_dir))
