"""The normalized model: eight tables with keys, foreign keys and required columns.

Each builder takes the records (with ``_file``/``_row`` storage order, as
``read_snapshot`` or ``read_delivery_records`` give them) and returns one table as
declared in ``vitrine.schemas.NORMALIZED_SPECS``. Tables with surrogate ids take them
from ``index_records``; ids are computed before incomplete rows are dropped, so
dropped rows leave gaps and the same element has the same id in every model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import epoch_to_timestamp, first_content, first_element
from vitrine.models.indexed import index_records, medium_resource_offset
from vitrine.operators.nested import with_child_ids
from vitrine.operators.relational import drop_incomplete
from vitrine.schemas import FT, IX, MEDIA


def main_columns() -> list[Column]:
    """The columns of ``main_table`` as expressions over a record."""
    return [
        F.col("id"),
        F.col("unitCode").alias("unitcode"),
        F.col("type"),
        F.col("url"),
        F.col("hash"),
        F.col("docSignature").alias("docsignature"),
        epoch_to_timestamp("timestamp").alias("timestamp"),
        F.col("lastTimeUpdated").alias("lasttimeupdated"),
    ]


def main_table(records: DataFrame) -> DataFrame:
    """One row per record with its top-level fields; creation time as a timestamp."""
    return records.select(*main_columns())


def identifier_of() -> Column:
    """The record's inventory number: content of element 0 of its identifier list."""
    return first_content(f"{FT}.identifier")


def item_description(records: DataFrame) -> DataFrame:
    """One row per record: inventory number, credit line (' ' when missing), source, rights."""
    return records.select(
        identifier_of().alias("identifier"),
        "id",
        F.coalesce(first_content(f"{FT}.creditLine"), F.lit(" ")).alias("credit_line"),
        first_content(f"{FT}.dataSource").alias("data_source"),
        first_content(f"{FT}.objectRights").alias("restriction_rights"),
    )


def _labelled(indexed: DataFrame, list_path: str, start_col: str, id_name: str,
              label_name: str, content_name: str) -> DataFrame:
    rows = with_child_ids(indexed, list_path, start_col, id_name,
                          {"identifier": identifier_of()})
    return rows.select(id_name, "identifier",
                       F.col("_el.label").alias(label_name),
                       F.col("_el.content").alias(content_name))


def obj_type(records: DataFrame, indexed: DataFrame | None = None) -> DataFrame:
    """One row per complete note, with its slot id and the record's inventory number."""
    idx = indexed if indexed is not None else index_records(records)
    rows = _labelled(idx, f"{FT}.notes", "notes_start", "obj_id",
                     "object_description_type", "object_description")
    return drop_incomplete(rows)


def physical_description(records: DataFrame, indexed: DataFrame | None = None) -> DataFrame:
    """One row per physical-description slot; placeholders of records without one stay."""
    idx = indexed if indexed is not None else index_records(records)
    return _labelled(idx, f"{FT}.physicalDescription", "physical_start", "pd_id",
                     "description_type", "description")


def history(records: DataFrame, indexed: DataFrame | None = None) -> DataFrame:
    """One row per complete name entry (maker, owner and the like)."""
    idx = indexed if indexed is not None else index_records(records)
    rows = _labelled(idx, f"{FT}.name", "name_start", "history_id", "type", "description")
    return drop_incomplete(rows)


def media_slots(indexed: DataFrame, keep: dict[str, Column]) -> DataFrame:
    """One row per media slot with ``media_id``, ``_mpos`` and the medium ``_m``."""
    return indexed.select(
        *[c.alias(n) for n, c in keep.items()], "media_start", "resource_start",
        F.col(MEDIA).alias("_media"),
        F.posexplode_outer(F.col(MEDIA)).alias("_mpos", "_m"),
    ).withColumn("media_id", F.col("media_start") + F.coalesce(F.col("_mpos"), F.lit(0)))


def media(records: DataFrame, indexed: DataFrame | None = None) -> DataFrame:
    """One row per complete online medium, with its slot id and the record id."""
    idx = indexed if indexed is not None else index_records(records)
    rows = media_slots(idx, {"id": F.col("id")}).select(
        "media_id", "id",
        F.col("_m.type").alias("type"),
        F.col("_m.guid").alias("guid"),
        F.col("_m.idsId").alias("idsid"),
        F.col("_m.thumbnail").alias("thumbnail"),
        F.col("_m.content").alias("content"),
    )
    return drop_incomplete(rows)


def resource_slots(indexed: DataFrame, keep: dict[str, Column]) -> DataFrame:
    """One row per resource slot: ``resource_id``, ``media_id``, the medium ``_m`` and
    the resource ``_r`` (null in placeholder slots)."""
    per_medium = media_slots(indexed, keep).withColumn(
        "_rstart",
        F.col("resource_start") + medium_resource_offset(F.col("_media"), F.col("_mpos")))
    return per_medium.select(
        *keep, "media_id", "_mpos", "_m", "_rstart",
        F.posexplode_outer(F.col("_m.resources")).alias("_rpos", "_r"),
    ).withColumn("resource_id", F.col("_rstart") + F.coalesce(F.col("_rpos"), F.lit(0)))


def media_resource(records: DataFrame, indexed: DataFrame | None = None) -> DataFrame:
    """One row per complete resource; orphans of media dropped from ``media`` stay."""
    idx = indexed if indexed is not None else index_records(records)
    rows = resource_slots(idx, {}).select(
        "resource_id", "media_id",
        F.col("_r.label").alias("label"),
        F.col("_r.width").alias("width"),
        F.col("_r.height").alias("height"),
        F.col("_r.url").alias("url"),
    )
    return drop_incomplete(rows)


def origin(records: DataFrame) -> DataFrame:
    """Place type and place of a record's first geographic location; complete rows only."""
    first = first_element(f"{IX}.geoLocation").getField("L2")
    rows = records.select(
        "id",
        first.getField("type").alias("location_type"),
        first.getField("content").alias("location"),
    )
    return drop_incomplete(rows)


BUILDERS = {
    "main_table": lambda recs, idx: main_table(recs),
    "item_description": lambda recs, idx: item_description(recs),
    "obj_type": obj_type,
    "physical_description": physical_description,
    "history": history,
    "media": media,
    "media_resource": media_resource,
    "origin": lambda recs, idx: origin(recs),
}


def build_all(records: DataFrame, indexed: DataFrame | None = None) -> dict[str, DataFrame]:
    """All eight tables over one shared indexing of the records."""
    idx = indexed if indexed is not None else index_records(records)
    return {name: build(records, idx) for name, build in BUILDERS.items()}
