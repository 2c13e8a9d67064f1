"""The star schema: eight dimensions and the artifact fact.

Every dimension keeps one row per complete occurrence (no deduplication) and carries
``main_id``, the record's position. The fact is, per record, the product of its rows
in the eight dimensions. Since all eight come from the same record, the fact is
built without joins: each record's kept dimension ids are collected into arrays in
place and exploded one after another, so it needs no shuffle beyond the indexing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import char_length, epoch_to_timestamp, first_element, truncate_text
from vitrine.models.indexed import index_records, medium_resource_offset
from vitrine.models.normalized import media_slots, resource_slots
from vitrine.operators.relational import drop_incomplete
from vitrine.schemas import FT, IX, MEDIA, STAR_DIMENSIONS

TEXT_CHARS = 250  # characters kept of note and physical-description texts

# Labelled-list dimensions: name -> (list path, start column, id column, truncated?)
LABELLED_DIMS = {
    "dim_physical_desc": (f"{FT}.physicalDescription", "physical_start", "phys_desc_id", True),
    "dim_manufacturer": (f"{FT}.name", "name_start", "manufacturer_id", False),
    "dim_setname": (f"{FT}.setName", "setname_start", "setname_id", False),
    "dim_creditline": (f"{FT}.creditLine", "creditline_start", "creditline_id", False),
    "dim_notes": (f"{FT}.notes", "notes_start", "notes_id", True),
}

DIM_IDS = {"dim_media": "media_id", "dim_media_resources": "resources_id",
           **{name: spec[2] for name, spec in LABELLED_DIMS.items()},
           "dim_invty_desc": "invty_desc_id"}


def _idx(records: DataFrame, indexed: DataFrame | None) -> DataFrame:
    return indexed if indexed is not None else index_records(records)


def _complete_medium(m: Column) -> Column:
    return (m.getField("thumbnail").isNotNull() & m.getField("idsId").isNotNull()
            & m.getField("guid").isNotNull() & m.getField("type").isNotNull())


def _complete_resource(r: Column) -> Column:
    return (r.getField("width").isNotNull() & r.getField("height").isNotNull()
            & r.getField("label").isNotNull() & r.getField("url").isNotNull()
            & r.getField("dimensions").isNotNull())


def _complete_entry(e: Column) -> Column:
    return e.getField("label").isNotNull() & e.getField("content").isNotNull()


def dim_media(records: DataFrame, indexed: DataFrame | None = None) -> DataFrame:
    """One row per complete online medium, with its record's position."""
    rows = media_slots(_idx(records, indexed), {"main_id": F.col("main_id")}).select(
        "media_id", "main_id",
        F.col("_m.thumbnail").alias("thumbnail"),
        F.col("_m.idsId").alias("idsid"),
        F.col("_m.guid").alias("guid"),
        F.col("_m.type").alias("type"),
    )
    return drop_incomplete(rows)


def dim_media_resources(records: DataFrame, indexed: DataFrame | None = None) -> DataFrame:
    """One row per complete resource of a medium that ``dim_media`` keeps."""
    rows = resource_slots(_idx(records, indexed), {"main_id": F.col("main_id")})
    rows = rows.filter(_complete_medium(F.col("_m")))
    rows = rows.select(
        F.col("resource_id").alias("resources_id"), "media_id", "main_id",
        F.col("_r.width").cast("double").alias("width"),
        F.col("_r.height").cast("double").alias("height"),
        F.col("_r.label").alias("label"),
        F.col("_r.url").alias("url"),
        F.col("_r.dimensions").alias("dimensions"),
    )
    return drop_incomplete(rows)


def labelled_dimension(records: DataFrame, name: str, indexed: DataFrame | None = None,
                       max_chars: int | None = TEXT_CHARS) -> DataFrame:
    """One row per complete (label and content present) entry of a labelled list.

    ``max_chars`` cuts the content of the note and physical-description dimensions;
    ``None`` keeps the full text.
    """
    path, start, id_name, truncated = LABELLED_DIMS[name]
    idx = _idx(records, indexed)
    rows = idx.select("main_id", start, F.posexplode_outer(F.col(path)).alias("_pos", "_el"))
    content = F.col("_el.content")
    if truncated and max_chars is not None:
        content = truncate_text(content, max_chars)
    rows = rows.select(
        (F.col(start) + F.coalesce(F.col("_pos"), F.lit(0))).alias(id_name),
        "main_id",
        F.col("_el.label").alias("label"),
        content.alias("content"),
    )
    return drop_incomplete(rows)


def dim_physical_desc(records, indexed=None, max_chars: int | None = TEXT_CHARS):
    """Physical-description entries, text cut to ``max_chars`` characters."""
    return labelled_dimension(records, "dim_physical_desc", indexed, max_chars)


def dim_manufacturer(records, indexed=None):
    """Name entries of every label (maker, owner, designer and so on)."""
    return labelled_dimension(records, "dim_manufacturer", indexed)


def dim_setname(records, indexed=None):
    """Set-name entries."""
    return labelled_dimension(records, "dim_setname", indexed)


def dim_creditline(records, indexed=None):
    """Credit-line entries, every element of the list, no blank fill."""
    return labelled_dimension(records, "dim_creditline", indexed)


def dim_notes(records, indexed=None, max_chars: int | None = TEXT_CHARS):
    """Notes, text cut to ``max_chars`` characters."""
    return labelled_dimension(records, "dim_notes", indexed, max_chars)


def _inventory_columns() -> list[Column]:
    return [
        F.col("title"),
        first_element(f"{IX}.object_type").alias("object_type"),
        first_element(f"{IX}.place").alias("place"),
        first_element(f"{IX}.usage_flag").alias("usage_flag"),
    ]


def dim_invty_desc(records: DataFrame, indexed: DataFrame | None = None) -> DataFrame:
    """One row per record with title and first object type, place and usage flag."""
    rows = _idx(records, indexed).select(
        F.col("main_id").alias("invty_desc_id"), "main_id", *_inventory_columns())
    return drop_incomplete(rows)


def dimensions(records: DataFrame, indexed: DataFrame | None = None,
               max_chars: int | None = TEXT_CHARS) -> dict[str, DataFrame]:
    """All eight dimensions over one indexing."""
    idx = _idx(records, indexed)
    out = {"dim_media": dim_media(records, idx),
           "dim_media_resources": dim_media_resources(records, idx)}
    for name in LABELLED_DIMS:
        out[name] = labelled_dimension(records, name, idx, max_chars)
    out["dim_invty_desc"] = dim_invty_desc(records, idx)
    return {name: out[name] for name in STAR_DIMENSIONS}


# ---------------------------------------------------------------- fact

def _kept_ids(path: str, start: str, keep) -> Column:
    """Ids (start + position) of the list elements that pass ``keep``."""
    tagged = F.transform(F.col(path), lambda e, i: F.struct(
        (F.col(start) + i).alias("id"), keep(e).alias("ok")))
    return F.coalesce(F.transform(F.filter(tagged, lambda t: t.getField("ok")),
                                  lambda t: t.getField("id")),
                      F.array().cast("array<bigint>"))


def _kept_resource_ids() -> Column:
    """Ids of the complete resources of complete media, in slot order."""
    media = F.col(MEDIA)

    def per_medium(m: Column, i: Column) -> Column:
        first = F.col("resource_start") + medium_resource_offset(media, i)
        res = F.transform(m.getField("resources"), lambda r, j: F.struct(
            (first + j).alias("id"), _complete_resource(r).alias("ok")))
        kept = F.transform(F.filter(res, lambda t: t.getField("ok")), lambda t: t.getField("id"))
        return F.when(_complete_medium(m), F.coalesce(kept, F.array().cast("array<bigint>"))) \
            .otherwise(F.array().cast("array<bigint>"))

    return F.coalesce(F.flatten(F.transform(media, per_medium)), F.array().cast("array<bigint>"))


def _fact_arrays() -> dict[str, Column]:
    """Per record, the ids it keeps in each dimension, by the fact's id column."""
    inv_ok = F.col("title").isNotNull()
    for c in _inventory_columns()[1:]:
        inv_ok = inv_ok & c.isNotNull()
    return {
        "media_id": _kept_ids(MEDIA, "media_start", _complete_medium),
        "resources_id": _kept_resource_ids(),
        **{spec[2]: _kept_ids(spec[0], spec[1], _complete_entry)
           for spec in LABELLED_DIMS.values()},
        "invty_desc_id": F.when(inv_ok, F.array(F.col("main_id")))
                          .otherwise(F.array().cast("array<bigint>")),
    }


def fact_row_count(records: DataFrame, indexed: DataFrame | None = None) -> DataFrame:
    """The fact's row count without building it: the sum over records of the product
    of the record's kept-id counts in the eight dimensions. One narrow pass and a
    single-row aggregate, however large the fact itself would be."""
    idx = _idx(records, indexed)
    rows = F.lit(1).cast("bigint")
    for ids in _fact_arrays().values():
        rows = rows * F.size(ids).cast("bigint")
    return idx.agg(F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias("rows"))


def fact_artifact(records: DataFrame, indexed: DataFrame | None = None) -> DataFrame:
    """Every combination of a record's rows in the eight dimensions, matched only by
    the record, with the record's own fields and no measures."""
    idx = _idx(records, indexed)
    arrays = _fact_arrays()
    per_record = idx.select(
        "id", "main_id", "url", "hash", F.col("docSignature").alias("docsignature"),
        epoch_to_timestamp("timestamp").alias("timestamp"),
        F.col("lastTimeUpdated").cast("double").alias("lasttimeupdated"), "title",
        *[a.alias(f"_a_{n}") for n, a in arrays.items()])
    # A record missing from any dimension has an empty array and gives no rows.
    nonempty = F.lit(True)
    for n in arrays:
        nonempty = nonempty & (F.size(f"_a_{n}") > 0)
    out = per_record.filter(nonempty)
    for n in arrays:
        out = out.withColumn(n, F.explode(f"_a_{n}")).drop(f"_a_{n}")
    return out.select("id", "main_id", "url", "hash", "docsignature", "timestamp",
                      "lasttimeupdated", "title", "media_id", "resources_id", "phys_desc_id",
                      "manufacturer_id", "setname_id", "creditline_id", "notes_id",
                      "invty_desc_id")


# ---------------------------------------------------------------- reports on the fact

def kept_rows() -> dict[str, Column]:
    """Per record, the list elements it keeps in each dimension; they need no numbering.
    The inventory dimension keeps its (object_type, place)."""
    inventory = _inventory_columns()
    complete = F.lit(True)
    for c in inventory:
        complete = complete & c.isNotNull()
    media = F.filter(MEDIA, _complete_medium)
    kept = {"dim_media": media,
            "dim_media_resources": F.flatten(F.transform(media, lambda m: F.coalesce(
                F.filter(m.getField("resources"), _complete_resource), F.array()))),
            **{name: F.filter(spec[0], _complete_entry) for name, spec in LABELLED_DIMS.items()},
            "dim_invty_desc": F.filter(F.array(F.struct(inventory[1].alias("object_type"),
                                                        inventory[2].alias("place"))), lambda _: complete)}
    return {name: kept[name] for name in STAR_DIMENSIONS}


def _sizes(kept: dict[str, Column]) -> dict[str, Column]:
    return {name: F.coalesce(F.when(rows.isNotNull(), F.size(rows)), F.lit(0)).cast("bigint")
            for name, rows in kept.items()}


def holdings_summary(records: DataFrame) -> DataFrame:
    """Distinct objects, makers and images of the fact per object type and place, with
    subtotals (null: all) and a grand total, each counted anew.

    A fact row repeats what its record holds, so the records that reach the fact are counted
    instead of the exploded fact. What is counted becomes one row a value and is made distinct
    before every count, so no group's values meet in one task.
    """
    kept = kept_rows()
    is_in_fact = F.lit(True)
    for size in _sizes(kept).values():
        is_in_fact = is_in_fact & (size > 0)

    def counted(kind: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    makers = F.filter(kept["dim_manufacturer"], lambda e: e["label"] == "Manufacturer")
    held = F.concat(counted("objects", F.array("id")), counted("makers", makers["content"]),
                    counted("images", kept["dim_media_resources"]["url"]))
    values = (records.filter(is_in_fact)
              .select(kept["dim_invty_desc"][0].alias("at"), F.explode(held).alias("held"))
              .select("at.object_type", "at.place", "held.kind", "held.value").distinct())
    levels = F.array(*[F.struct((F.col("object_type") if by_type else F.lit(None)).alias("object_type"),
                                (F.col("place") if by_place else F.lit(None)).alias("place"))
                       for by_type in (True, False) for by_place in (True, False)])
    return (values.select(F.explode(levels).alias("at"), "kind", "value").distinct()
            .groupBy("at.object_type", "at.place")
            .agg(*[F.count(F.when((F.col("kind") == kind) & F.col("value").isNotNull(), 1)).alias(kind)
                   for kind in ("objects", "makers", "images")]))


def model_coverage(indexed: DataFrame, items: DataFrame) -> DataFrame:
    """Per record, how many rows it has in the fact and which dimensions without a row of it
    keep it out, and how many ``items`` carry its id. The fact is not built."""
    sizes = _sizes(kept_rows())
    fact_rows = F.lit(1).cast("bigint")
    for size in sizes.values():
        fact_rows = fact_rows * size
    missing = F.filter(F.array(*[F.when(size == 0, name) for name, size in sizes.items()]),
                       lambda name: name.isNotNull())
    per_id = items.groupBy("id").agg(F.count(F.lit(1)).alias("items"))
    return (indexed.select("main_id", "id", fact_rows.alias("fact_rows"), missing.alias("missing_dimensions"))
            .join(per_id, "id", "left")
            .select("main_id", "id", "fact_rows", "missing_dimensions",
                    F.coalesce("items", F.lit(0).cast("bigint")).alias("items")))


# ---------------------------------------------------------------- checks over the star

# Steps of the fact's join chain, as (name, inputs); inputs are dimensions or steps.
FANOUT_STEPS = (
    ("med_rs", ("dim_media", "dim_media_resources")),
    ("pdesc_mfg", ("dim_physical_desc", "dim_manufacturer")),
    ("pdesc_mfg_sn", ("pdesc_mfg", "dim_setname")),
    ("pdesc_mfg_sn_cl2", ("pdesc_mfg_sn", "dim_creditline")),
    ("pdesc_mfg_sn_cl2_notes", ("pdesc_mfg_sn_cl2", "dim_notes")),
    ("pdesc_mfg_sn_cl2_notes_inv", ("pdesc_mfg_sn_cl2_notes", "dim_invty_desc")),
    ("all_dims", ("pdesc_mfg_sn_cl2_notes_inv", "med_rs")),
    ("fact_mm", ("fact", "all_dims")),
)


def fact_fanout(records: DataFrame) -> DataFrame:
    """Rows of each dimension and of each step of the fact's join chain, without
    running the joins: a step's rows are the sum over records of the product of its
    inputs' per-record counts. Counts are taken in place per record (array sizes), so
    this is one pass over the records, which need no numbers for it."""
    counts = records.select(*[n.alias(name) for name, n in _sizes(kept_rows()).items()],
                            F.lit(1).cast("bigint").alias("fact"))
    for step, (a, b) in FANOUT_STEPS:
        counts = counts.withColumn(step, F.col(a) * F.col(b))
    names = [*STAR_DIMENSIONS, "fact", *[s for s, _ in FANOUT_STEPS]]
    totals = counts.agg(*[F.sum(n).alias(n) for n in names])
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stack}) as (name, rows)") \
        .select("name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def overlong_texts(records: DataFrame, indexed: DataFrame | None = None,
                   width: int = 10_000) -> DataFrame:
    """Untruncated physical-description and note texts longer than ``width`` characters."""
    idx = _idx(records, indexed)
    parts = []
    for name in ("dim_physical_desc", "dim_notes"):
        dim = labelled_dimension(records, name, idx, max_chars=None)
        id_name = LABELLED_DIMS[name][2]
        parts.append(dim.select(
            F.lit(name).alias("table_name"), F.col(id_name).alias("row_id"), "main_id",
            char_length("content").alias("chars")).filter(F.col("chars") > width))
    return parts[0].unionByName(parts[1])
