"""The whole weekly run: merge the delivery, rebuild every model, publish all tables at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.models import items as im
from vitrine.models.delivery import upsert_delivery_records
from vitrine.models.indexed import FILE_COL, ROW_COL
from vitrine.operators.constraints import check_primary_key
from vitrine.plans.items import ItemKeyError
from vitrine.plans.normalized import write_normalized
from vitrine.plans.staging import count_tables, stage_indexed
from vitrine.plans.star import write_star
from vitrine.schemas import ITEM_KEY, ITEM_SCHEMA, RECORD_COLUMNS
from vitrine.sources import records as rs
from vitrine.sources.tables import (
    export_documents,
    new_run_id,
    publish,
    published_paths,
    version_path,
    write_items,
    write_version,
)

DOCUMENTS = "items/item_documents"  # the one table that is stored as JSON Lines


def refresh_catalogue(spark: SparkSession, snapshot: DataFrame, lines: DataFrame, deletes: DataFrame,
                      target: str, run_id: str | None = None) -> DataFrame:
    """Merge a delivery (``lines``) into the ``snapshot`` and rebuild all models from the result.

    The run writes the merged records, the malformed lines, the normalized tables with their
    quarantine, the star schema, and the items that ``deletes`` does not name, once as a table
    and once as documents. One manifest then switches readers to all 21 tables, so nobody sees
    tables of two weeks, or a deleted item in only one of its forms. A run that fails before
    that leaves the last publication as it was, and the next run starts afresh.

    Returns one row per published table: ``model``, ``table_name`` and ``rows``, counted from
    the written files.
    """
    run_id, root = run_id or new_run_id(), target.rstrip("/")
    delivery = f"{root}/_staging/run={run_id}/delivery"
    write_version(rs.read_delivery_records(lines), delivery)  # parsed once, read several times
    paths = {"catalogue/catalog_records": version_path(root, "catalogue/catalog_records", run_id),
             "catalogue/malformed_lines": version_path(root, "catalogue/malformed_lines", run_id)}
    staged = stage_indexed(spark, upsert_delivery_records(snapshot, spark.read.parquet(delivery)),
                           paths["catalogue/catalog_records"])
    write_version(rs.malformed_lines(lines), paths["catalogue/malformed_lines"])

    normalized, _ = write_normalized(spark, staged, f"{root}/normalized", run_id)
    star, _ = write_star(staged, f"{root}/star", run_id)
    paths |= {f"normalized/{name}": path for name, path in normalized.items()}
    paths |= {f"star/{name}": path for name, path in star.items()}
    paths |= write_items_and_documents(spark, im.media_items(staged, staged), deletes, root, run_id)

    publish(spark, root, run_id, paths)
    return publication_report(spark, root)


def write_items_and_documents(spark: SparkSession, items: DataFrame, deletes: DataFrame, root: str,
                              run_id: str) -> dict[str, str]:
    """Write the items left after ``deletes`` as a table, and from its files as documents, so
    that both hold the same keys. A null or repeated key fails the run."""
    stage = write_version(im.remaining_items(items, deletes), f"{root}/_staging/run={run_id}/items")
    remaining = spark.read.parquet(stage)
    violations = check_primary_key(remaining, list(ITEM_KEY)).count()
    if violations:
        raise ItemKeyError(f"{violations} item keys are null or repeated; see {stage}")
    table, documents = version_path(root, "items/items", run_id), version_path(root, DOCUMENTS, run_id)
    write_items(remaining, table, *ITEM_KEY)
    export_documents(spark.read.parquet(table), documents, ITEM_SCHEMA.names)
    return {"items/items": table, DOCUMENTS: documents}


def read_catalogue(spark: SparkSession, target: str) -> DataFrame:
    """The records that the last run published, as the snapshot of the next one: their
    positions are their storage order."""
    path = published_paths(spark, target)["catalogue/catalog_records"]
    return spark.read.parquet(path).selectExpr(*RECORD_COLUMNS, f"'' as {FILE_COL}", f"main_id as {ROW_COL}")


def publication_report(spark: SparkSession, target: str) -> DataFrame:
    """Rows of every published table."""
    return count_tables(spark, {
        tuple(name.split("/")): spark.read.text(path) if name == DOCUMENTS else spark.read.parquet(path)
        for name, path in published_paths(spark, target).items()})
