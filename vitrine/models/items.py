"""The item model: one wide row per media URL for a key-value store.

``object_profile`` pairs every physical-description slot of an inventory number
with every name entry of it, carrying the first record and first complete note of
that number. ``media_renditions`` lists complete resources of complete media.
``media_items`` joins the two on the record id and keeps, per URL, the row with the
lowest (resource_id, pd_id, history_id).

``media_items`` never builds that many-to-many join. The lowest profile row of an id
is found from per-number minima, the lowest rendition of a URL with a map-side
combined ``min``, and the two are joined once per URL. The tests check it against
the literal join-then-keep-first form.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import first_content, strip_apostrophes, to_item
from vitrine.models import normalized as nm
from vitrine.models.indexed import index_records
from vitrine.operators.ordinals import numeric_block, with_positions, with_row_id
from vitrine.operators.relational import salted_join
from vitrine.schemas import FREETEXT_LISTS, FT, ITEM_COLUMNS, LABELLED, RECORD_SCHEMA

RECORD_FIELDS = ("id", "unitcode", "type_x", "url", "hash", "docsignature", "lasttimeupdated",
                 "title", "identifier", "credit_line", "data_source", "restriction_rights")

PROFILE_COLUMNS = (*RECORD_FIELDS, "obj_id", "object_description_type", "pd_id",
                   "description_type", "history_id", "type_y", "description_y")

RENDITION_COLUMNS = ("resource_id", "id", "guid", "idsid", "thumbnail", "content", "label",
                     "width", "height", "media_url")

ITEM_NAMES = tuple(c for c, _ in ITEM_COLUMNS)


def _idx(records: DataFrame, indexed: DataFrame | None) -> DataFrame:
    return indexed if indexed is not None else index_records(records)


def item_source(records: DataFrame) -> DataFrame:
    """The records without what no item, profile or rendition shows: set names, indexed terms
    and the texts of notes and physical descriptions (a note's is '' where it has one, since
    only complete notes count). Lists keep their lengths, so ids stay the same.

    Apply it before records are numbered, merged or written for items alone: the texts are the
    largest part of a record.
    """
    def labels(name: str, content: Callable[[Column], Column]) -> Column:
        return F.transform(f"{FT}.{name}", lambda e: F.struct(e["label"].alias("label"), content(e).alias("content")))

    lists = {name: F.col(f"{FT}.{name}") for name in FREETEXT_LISTS}
    lists["notes"] = labels("notes", lambda e: F.when(e["content"].isNotNull(), ""))
    lists["physicalDescription"] = labels("physicalDescription", lambda e: F.lit(None).cast("string"))
    lists["setName"] = F.lit(None).cast(LABELLED)
    content = F.when(F.col("content").isNotNull(), F.struct(
        F.when(F.col(FT).isNotNull(), F.struct(*[c.alias(name) for name, c in lists.items()])).alias("freetext"),
        F.lit(None).cast(RECORD_SCHEMA["content"].dataType["indexedStructured"].dataType).alias("indexedStructured"),
        "content.descriptiveNonRepeating"))
    return records.withColumn("content", content)


def record_fields(indexed: DataFrame) -> DataFrame:
    """Per record: position, inventory number and the fields an item carries."""
    return indexed.select(
        "main_id", "id",
        F.col("unitCode").alias("unitcode"),
        F.col("type").alias("type_x"),
        "url", "hash",
        F.col("docSignature").alias("docsignature"),
        F.col("lastTimeUpdated").alias("lasttimeupdated"),
        strip_apostrophes("title").alias("title"),
        first_content(f"{FT}.identifier").alias("identifier"),
        strip_apostrophes(F.coalesce(first_content(f"{FT}.creditLine"), F.lit(" ")))
        .alias("credit_line"),
        first_content(f"{FT}.dataSource").alias("data_source"),
        first_content(f"{FT}.objectRights").alias("restriction_rights"),
    )


def _first_records(indexed: DataFrame) -> DataFrame:
    """Per inventory number, the fields of its first record in storage order."""
    recs = record_fields(indexed).filter(F.col("identifier").isNotNull())
    first = recs.groupBy("identifier").agg(
        F.min(F.struct("main_id", *[c for c in RECORD_FIELDS if c != "identifier"])).alias("_r"))
    return first.select("identifier", *[F.col(f"_r.{c}").alias(c)
                                        for c in RECORD_FIELDS if c != "identifier"])


def _first_notes(indexed: DataFrame) -> DataFrame:
    """Per inventory number, its complete note with the lowest id."""
    notes = nm.obj_type(indexed, indexed)
    return notes.groupBy("identifier").agg(
        F.min(F.struct("obj_id", "object_description_type")).alias("_n")
    ).select("identifier", F.col("_n.obj_id").alias("obj_id"),
             F.col("_n.object_description_type").alias("object_description_type"))


def _profile_heads(indexed: DataFrame) -> DataFrame:
    """One row per inventory number that has a first record and a first note."""
    return _first_records(indexed).join(_first_notes(indexed), "identifier")


def _slots_of(indexed: DataFrame):
    pd = nm.physical_description(indexed, indexed).filter(F.col("identifier").isNotNull()) \
        .select("identifier", "pd_id", "description_type")
    hist = nm.history(indexed, indexed).select(
        "identifier", "history_id", F.col("type").alias("type_y"),
        strip_apostrophes("description").alias("description_y"))
    return pd, hist


def object_profile(records: DataFrame, indexed: DataFrame | None = None,
                   chunk: int = 100_000) -> DataFrame:
    """One row per (physical-description slot, name entry) pair of an inventory number,
    with the number's first record and first complete note. Texts of notes and
    descriptions are not carried; apostrophes are removed from the title, credit line
    and name.

    The pairs are a many-to-many join on the inventory number; an inventory number
    with many slots or names is salted, so its pairs are made by many tasks.
    """
    idx = _idx(records, indexed)
    pd, hist = _slots_of(idx)
    slots = salted_join(pd, _profile_heads(idx), "identifier", chunk)
    out = salted_join(slots, hist, "identifier", chunk)
    return out.select(*PROFILE_COLUMNS)


def rendition_rows(indexed: DataFrame) -> DataFrame:
    """Complete resources of complete media, with ``media_id`` kept."""
    rows = nm.resource_slots(indexed, {"id": F.col("id")})
    medium_ok = (F.col("id").isNotNull() & F.col("_m.type").isNotNull()
                 & F.col("_m.guid").isNotNull() & F.col("_m.idsId").isNotNull()
                 & F.col("_m.thumbnail").isNotNull() & F.col("_m.content").isNotNull())
    resource_ok = (F.col("_r.label").isNotNull() & F.col("_r.width").isNotNull()
                   & F.col("_r.height").isNotNull() & F.col("_r.url").isNotNull())
    return rows.filter(medium_ok & resource_ok).select(
        "resource_id", "media_id", "id",
        F.col("_m.guid").alias("guid"),
        F.col("_m.idsId").alias("idsid"),
        F.col("_m.thumbnail").alias("thumbnail"),
        F.col("_m.content").alias("content"),
        F.col("_r.label").alias("label"),
        F.col("_r.width").alias("width"),
        F.col("_r.height").alias("height"),
        F.col("_r.url").alias("media_url"),
    )


def media_renditions(records: DataFrame, indexed: DataFrame | None = None) -> DataFrame:
    """One row per complete resource of a complete medium (``media`` joined to
    ``media_resource`` on media_id). Both come from the same record, so the join is
    a filter on the exploded slots."""
    return rendition_rows(_idx(records, indexed)).select(*RENDITION_COLUMNS)


def best_profile_per_id(indexed: DataFrame) -> DataFrame:
    """Per record id, the profile row with the lowest (pd_id, history_id)."""
    pd, hist = _slots_of(indexed)
    pd_min = pd.groupBy("identifier").agg(F.min(F.struct("pd_id", "description_type")).alias("_p"))
    hist_min = hist.groupBy("identifier").agg(
        F.min(F.struct("history_id", "type_y", "description_y")).alias("_h"))
    heads = _profile_heads(indexed).join(pd_min, "identifier").join(hist_min, "identifier")
    payload = [c for c in PROFILE_COLUMNS if c not in ("id", "pd_id", "history_id",
                                                       "description_type", "type_y",
                                                       "description_y")]
    best = heads.groupBy("id").agg(F.min(F.struct(
        F.col("_p.pd_id").alias("pd_id"), F.col("_h.history_id").alias("history_id"),
        F.col("_p.description_type").alias("description_type"),
        F.col("_h.type_y").alias("type_y"), F.col("_h.description_y").alias("description_y"),
        *payload)).alias("_b"))
    return best.select("id", *[F.col(f"_b.{c}").alias(c) for c in PROFILE_COLUMNS if c != "id"])


def media_items(records: DataFrame, indexed: DataFrame | None = None) -> DataFrame:
    """One item per distinct media URL: the rendition with the lowest resource_id
    among those whose record id has a profile, with that id's first profile row."""
    idx = _idx(records, indexed)
    profiles = best_profile_per_id(idx)
    rend = rendition_rows(idx).join(profiles.select("id"), "id", "left_semi")
    fields = [c for c in RENDITION_COLUMNS if c not in ("resource_id", "media_url")]
    winner = rend.groupBy("media_url").agg(
        F.min(F.struct("resource_id", *fields)).alias("_w")).select(
        "media_url", *[F.col(f"_w.{c}").alias(c) for c in fields])
    items = winner.join(profiles, "id")
    return items.select(*ITEM_NAMES)


def positional_items(records: DataFrame, indexed: DataFrame | None = None) -> DataFrame:
    """The earlier item design: renditions in resource order and profile rows in
    (pd_id, history_id) order paired by position, all values as text, '' for
    missing ones, including a side that has run out."""
    idx = _idx(records, indexed)
    rend = rendition_rows(idx)
    rend = with_positions(rend, ["resource_id"], "item_id", [numeric_block("resource_id")])
    rend = rend.select("item_id", F.col("media_id").alias("resources_id"),
                       F.col("id").alias("id_x"), "guid", "idsid", "thumbnail", "content",
                       "label", "width", "height", "media_url")
    prof = object_profile(records, idx).withColumnRenamed("id", "id_y")
    prof = with_row_id(prof, ["pd_id", "history_id"], "item_id")
    both = rend.join(prof, "item_id", "full")
    text_cols = [c for c in both.columns if c != "item_id"]
    out = both.select(
        "item_id",
        F.col("item_id").cast("string").alias("media_id"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in text_cols])
    order = ["item_id", "media_id", "resources_id", "id_x", "guid", "idsid", "thumbnail",
             "content", "label", "width", "height", "media_url", "id_y",
             *[c for c in PROFILE_COLUMNS if c != "id"]]
    return out.select(*order)


def shared_media_urls(records: DataFrame, indexed: DataFrame | None = None) -> DataFrame:
    """URLs of renditions of two or more distinct record ids, with the id of the item
    that keeps each (null when no item holds it)."""
    idx = _idx(records, indexed)
    rend = media_renditions(records, idx)
    shared = rend.groupBy("media_url").agg(
        F.count_distinct("id").alias("records"),
        F.count(F.lit(1)).alias("renditions")).filter(F.col("records") >= 2)
    kept = media_items(records, idx).select("media_url", F.col("id").alias("kept_id"))
    return shared.join(kept, "media_url", "left")


def item_documents(items: DataFrame) -> DataFrame:
    """Each item as one JSON document of its non-null attributes, under its key."""
    return items.select("identifier", "media_url", to_item(*ITEM_NAMES).alias("document"))


def remaining_items(items: DataFrame, deletes: DataFrame) -> DataFrame:
    """Items whose (identifier, media_url) is named by no delete request. Both parts
    compare exactly; a request with a null part removes nothing."""
    keys = deletes.select("identifier", "media_url").filter(
        F.col("identifier").isNotNull() & F.col("media_url").isNotNull())
    return items.join(keys, ["identifier", "media_url"], "left_anti")
