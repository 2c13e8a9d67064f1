"""Queries of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.models import items, star
from vitrine.models.indexed import index_records, materialize
from vitrine.queries import snapshot


def dim_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media dimension."""
    return star.dim_media(snapshot(spark, tables_dir))


def dim_media_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource dimension: complete resources of kept media."""
    return star.dim_media_resources(snapshot(spark, tables_dir))


def dim_physical_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical-description dimension, text cut to 250 characters."""
    return star.dim_physical_desc(snapshot(spark, tables_dir))


def dim_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maker dimension."""
    return star.dim_manufacturer(snapshot(spark, tables_dir))


def dim_setname(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set-name dimension."""
    return star.dim_setname(snapshot(spark, tables_dir))


def dim_creditline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit-line dimension."""
    return star.dim_creditline(snapshot(spark, tables_dir))


def dim_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes dimension, text cut to 250 characters."""
    return star.dim_notes(snapshot(spark, tables_dir))


def dim_invty_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory dimension."""
    return star.dim_invty_desc(snapshot(spark, tables_dir))


def fact_artifact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artifact fact: per record, every combination of its dimension rows."""
    return star.fact_artifact(snapshot(spark, tables_dir))


def fact_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the dimensions and of each step of the fact's join chain."""
    return star.fact_fanout(snapshot(spark, tables_dir))


def overlong_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Note and physical-description texts wider than the 10,000-character column."""
    return star.overlong_texts(snapshot(spark, tables_dir))


def holdings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, makers and images per object type and place, with subtotals and a total."""
    return star.holdings_summary(snapshot(spark, tables_dir))


def record_model_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record, its rows in the fact, the dimensions that keep it out, and its items."""
    indexed = materialize(index_records(snapshot(spark, tables_dir)))
    return star.model_coverage(indexed, items.media_items(indexed, indexed))
