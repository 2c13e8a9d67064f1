"""Weekly full refresh of the key-value item table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models import items as im
from vitrine.operators.changes import table_changes
from vitrine.operators.constraints import check_primary_key
from vitrine.plans.staging import stage_indexed
from vitrine.schemas import ITEM_KEY, ITEM_SCHEMA
from vitrine.sources.tables import (
    export_documents,
    new_run_id,
    publish,
    published_paths,
    version_path,
    write_items,
    write_version,
)


class ItemKeyError(ValueError):
    """The item key is null or repeated; nothing was replaced."""


def refresh_items(spark: SparkSession, records: DataFrame, target: str,
                  run_id: str | None = None, staged: DataFrame | None = None) -> DataFrame:
    """Recreate the item table keyed by (identifier, media_url).

    The items are staged first and their key checked; a null or repeated key fails
    the run before anything is replaced. Then the items are written laid out by key,
    exported as JSON Lines documents, and published.

    Returns one row: ``items`` written and ``key_violations`` (0 on success).
    """
    run_id = run_id or new_run_id()
    root = target.rstrip("/")
    staged = stage_indexed(spark, im.item_source(records), f"{root}/_staging/run={run_id}/indexed", staged)
    items_stage = f"{root}/_staging/run={run_id}/items"
    write_version(im.media_items(staged, staged), items_stage)
    items = spark.read.parquet(items_stage)
    violations = check_primary_key(items, list(ITEM_KEY)).count()
    if violations:
        raise ItemKeyError(f"{violations} item keys are null or repeated; see {items_stage}")
    path = version_path(root, "items", run_id)
    write_items(items, path, *ITEM_KEY)
    export_documents(items, version_path(root, "items_documents", run_id),
                     [f.name for f in ITEM_SCHEMA.fields])
    publish(spark, root, run_id, {"items": path,
                                  "items_documents": version_path(root, "items_documents",
                                                                  run_id)})
    written = spark.read.parquet(path)
    return written.agg(F.count(F.lit(1)).cast("bigint").alias("items")) \
        .withColumn("key_violations", F.lit(violations).cast("bigint"))


def apply_item_deletes(spark: SparkSession, target: str, deletes: DataFrame,
                       run_id: str | None = None) -> DataFrame:
    """Remove the items named by ``deletes`` (identifier, media_url) from the published
    item table and from its documents: the remaining items are written to new versions
    of both, and readers switch to them together once the writes have completed.
    Returns the remaining items."""
    run_id = run_id or new_run_id()
    current = published_paths(spark, target)
    path = write_version(im.remaining_items(spark.read.parquet(current["items"]), deletes),
                         version_path(target, "items", run_id))
    remaining = spark.read.parquet(path)
    documents = version_path(target, "items_documents", run_id)
    export_documents(remaining, documents, [f.name for f in ITEM_SCHEMA.fields])
    publish(spark, target, run_id, {**current, "items": path, "items_documents": documents})
    return remaining


RENUMBERED = ("obj_id", "pd_id", "history_id")  # ids that every run gives out anew


def write_item_changes(spark: SparkSession, old: DataFrame, new: DataFrame, target: str,
                       run_id: str | None = None) -> DataFrame:
    """Write what brings a key-value store from the ``old`` items to the ``new`` ones: the
    documents to put (``<target>/put``, added and changed items, JSON Lines) and the keys to
    remove (``<target>/remove``, JSON Lines).

    Returns one row per key that needs a write: the key, ``change`` and ``changed_columns``.
    An item whose only difference is a renumbered id needs none.
    """
    run_id, root = run_id or new_run_id(), target.rstrip("/")
    path = write_version(table_changes(old, new, ITEM_KEY, RENUMBERED), f"{root}/_staging/run={run_id}/changes")
    changes = spark.read.parquet(path)
    export_documents(changes.filter(F.col("change") != "removed").select("new.*"), f"{root}/put/run={run_id}",
                     ITEM_SCHEMA.names)
    export_documents(changes.filter(F.col("change") == "removed"), f"{root}/remove/run={run_id}", ITEM_KEY)
    return changes.drop("new")
