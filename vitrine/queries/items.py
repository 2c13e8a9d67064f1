"""Queries of the item model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models import items as im
from vitrine.operators.constraints import check_primary_key
from vitrine.operators.profiling import distinct_counts, null_counts
from vitrine.models.indexed import index_records, materialize
from vitrine.plans.items import apply_item_deletes, refresh_items
from vitrine.queries import read, snapshot
from vitrine.schemas import ITEM_KEY, ITEM_SCHEMA
from vitrine.session import scratch_path
from vitrine.sources.tables import export_documents, read_table


def indexed_snapshot(spark: SparkSession, tables_dir: str):
    """The records with their ids, computed once: the item tables read them several times."""
    return materialize(index_records(im.item_source(snapshot(spark, tables_dir))))


def _items(spark: SparkSession, tables_dir: str):
    idx = indexed_snapshot(spark, tables_dir)
    return im.media_items(idx, idx)


def object_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inventory number: each physical-description slot paired with each name entry."""
    idx = indexed_snapshot(spark, tables_dir)
    return im.object_profile(idx, idx)


def media_renditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete image resources of complete media."""
    return im.media_renditions(snapshot(spark, tables_dir))


def media_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-value items: one per distinct media URL."""
    return _items(spark, tables_dir)


def positional_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renditions and profiles paired by position, as text."""
    idx = indexed_snapshot(spark, tables_dir)
    return im.positional_items(idx, idx)


def shared_media_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs shared by renditions of several records, and the record whose item keeps each."""
    idx = indexed_snapshot(spark, tables_dir)
    return im.shared_media_urls(idx, idx)


def export_item_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item as one JSON document of its non-null attributes, as read back from the export."""
    path = export_documents(_items(spark, tables_dir), scratch_path(spark, "documents"), ITEM_SCHEMA.names)
    key = F.from_json("value", "identifier string, media_url string")
    return spark.read.text(path).select(key.alias("key"), F.col("value").alias("document")).select("key.*", "document")


def delete_items_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The items left after removing those named by the delete requests from the published
    item table, as its readers see them then."""
    target = scratch_path(spark, "item-deletes")
    refresh_items(spark, snapshot(spark, tables_dir), target)
    apply_item_deletes(spark, target, read(spark, tables_dir, "item_deletes"))
    return read_table(spark, target, "items").select("identifier", "media_url", "id")


def item_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item keys with a null part or held by more than one item."""
    return check_primary_key(_items(spark, tables_dir), list(ITEM_KEY))


def item_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per item attribute."""
    return null_counts(_items(spark, tables_dir))


def item_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null values per item attribute."""
    return distinct_counts(_items(spark, tables_dir))
