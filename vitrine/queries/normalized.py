"""Queries of the normalized model: the eight tables as built, before any checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.models import normalized as nm
from vitrine.queries import snapshot


def main_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per catalogue record with its top-level fields."""
    return nm.main_table(snapshot(spark, tables_dir))


def item_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record: inventory number, credit line, data source, rights."""
    return nm.item_description(snapshot(spark, tables_dir))


def obj_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete notes with position-based ids."""
    return nm.obj_type(snapshot(spark, tables_dir))


def physical_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical-description slots, placeholders included."""
    return nm.physical_description(snapshot(spark, tables_dir))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete name entries with position-based ids."""
    return nm.history(snapshot(spark, tables_dir))


def media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete online media with position-based ids."""
    return nm.media(snapshot(spark, tables_dir))


def media_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete image resources with position-based ids, orphans kept."""
    return nm.media_resource(snapshot(spark, tables_dir))


def origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First geographic location per record."""
    return nm.origin(snapshot(spark, tables_dir))
