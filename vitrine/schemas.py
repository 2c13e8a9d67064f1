"""The catalogue record layout and the declared shape of every target table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
L = LongType()

LABELLED = ArrayType(StructType([StructField("label", S), StructField("content", S)]))

RESOURCE = StructType([
    StructField("label", S),
    StructField("width", IntegerType()),
    StructField("height", IntegerType()),
    StructField("url", S),
    StructField("dimensions", S),
])

MEDIUM = StructType([
    StructField("type", S),
    StructField("guid", S),
    StructField("idsId", S),
    StructField("thumbnail", S),
    StructField("content", S),
    StructField("resources", ArrayType(RESOURCE)),
])

FREETEXT_LISTS = ("identifier", "creditLine", "dataSource", "objectRights",
                  "notes", "physicalDescription", "name", "setName")

RECORD_SCHEMA = StructType([
    StructField("id", S),
    StructField("unitCode", S),
    StructField("type", S),
    StructField("url", S),
    StructField("title", S),
    StructField("hash", S),
    StructField("docSignature", S),
    StructField("timestamp", L),
    StructField("lastTimeUpdated", L),
    StructField("content", StructType([
        StructField("freetext", StructType([StructField(n, LABELLED) for n in FREETEXT_LISTS])),
        StructField("indexedStructured", StructType([
            StructField("object_type", ArrayType(S)),
            StructField("place", ArrayType(S)),
            StructField("usage_flag", ArrayType(S)),
            StructField("geoLocation", ArrayType(StructType([
                StructField("L2", StructType([StructField("type", S), StructField("content", S)])),
            ]))),
        ])),
        StructField("descriptiveNonRepeating", StructType([
            StructField("online_media", StructType([StructField("media", ArrayType(MEDIUM))])),
        ])),
    ])),
])

RECORD_COLUMNS = tuple(f.name for f in RECORD_SCHEMA.fields)

# Paths of the nested lists the models explode.
FT = "content.freetext"
IX = "content.indexedStructured"
MEDIA = "content.descriptiveNonRepeating.online_media.media"


@dataclass(frozen=True)
class TableSpec:
    """Declared columns, keys and limits of one target table."""

    name: str
    columns: tuple[tuple[str, DataType], ...]
    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    max_chars: dict[str, int] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, t) for c, t in self.columns])


TS = TimestampNTZType()
I = IntegerType()
D = DoubleType()

NORMALIZED_SPECS: dict[str, TableSpec] = {s.name: s for s in [
    TableSpec("main_table",
              (("id", S), ("unitcode", S), ("type", S), ("url", S), ("hash", S),
               ("docsignature", S), ("timestamp", TS), ("lasttimeupdated", L)),
              primary_key=("id",),
              not_null=("id", "unitcode", "type", "url", "hash", "docsignature",
                        "timestamp", "lasttimeupdated")),
    TableSpec("item_description",
              (("identifier", S), ("id", S), ("credit_line", S), ("data_source", S),
               ("restriction_rights", S)),
              primary_key=("identifier",),
              not_null=("identifier", "data_source", "restriction_rights"),
              foreign_keys=(("id", "main_table", "id"),)),
    TableSpec("obj_type",
              (("obj_id", L), ("identifier", S), ("object_description_type", S),
               ("object_description", S)),
              primary_key=("obj_id",),
              not_null=("obj_id", "object_description"),
              foreign_keys=(("identifier", "item_description", "identifier"),)),
    TableSpec("physical_description",
              (("pd_id", L), ("identifier", S), ("description_type", S), ("description", S)),
              primary_key=("pd_id",),
              not_null=("pd_id", "description_type", "description"),
              foreign_keys=(("identifier", "item_description", "identifier"),)),
    TableSpec("history",
              (("history_id", L), ("identifier", S), ("type", S), ("description", S)),
              primary_key=("history_id",),
              not_null=("history_id", "type", "description"),
              foreign_keys=(("identifier", "item_description", "identifier"),)),
    TableSpec("media",
              (("media_id", L), ("id", S), ("type", S), ("guid", S), ("idsid", S),
               ("thumbnail", S), ("content", S)),
              primary_key=("media_id",),
              not_null=("media_id", "type", "guid", "idsid", "thumbnail", "content"),
              foreign_keys=(("id", "main_table", "id"),)),
    TableSpec("media_resource",
              (("resource_id", L), ("media_id", L), ("label", S), ("width", I), ("height", I),
               ("url", S)),
              primary_key=("resource_id",),
              not_null=("resource_id", "label", "width", "height", "url"),
              foreign_keys=(("media_id", "media", "media_id"),)),
    TableSpec("origin",
              (("id", S), ("location_type", S), ("location", S)),
              not_null=("location_type", "location"),
              foreign_keys=(("id", "main_table", "id"),)),
]}

# Parents before children: the order in which tables are checked and loaded.
NORMALIZED_ORDER = ("main_table", "item_description", "obj_type", "physical_description",
                    "history", "media", "media_resource", "origin")

STAR_TEXT_WIDTH = 10_000  # characters of the wide note and physical-description columns

STAR_SPECS: dict[str, TableSpec] = {s.name: s for s in [
    TableSpec("dim_media",
              (("media_id", L), ("main_id", L), ("thumbnail", S), ("idsid", S), ("guid", S),
               ("type", S)), not_null=("media_id",)),
    TableSpec("dim_media_resources",
              (("resources_id", L), ("media_id", L), ("main_id", L), ("width", D), ("height", D),
               ("label", S), ("url", S), ("dimensions", S)), not_null=("resources_id",)),
    TableSpec("dim_physical_desc",
              (("phys_desc_id", L), ("main_id", L), ("label", S), ("content", S)),
              not_null=("phys_desc_id",), max_chars={"content": STAR_TEXT_WIDTH}),
    TableSpec("dim_manufacturer",
              (("manufacturer_id", L), ("main_id", L), ("label", S), ("content", S)),
              not_null=("manufacturer_id",)),
    TableSpec("dim_setname",
              (("setname_id", L), ("main_id", L), ("label", S), ("content", S)),
              not_null=("setname_id",)),
    TableSpec("dim_creditline",
              (("creditline_id", L), ("main_id", L), ("label", S), ("content", S)),
              not_null=("creditline_id",)),
    TableSpec("dim_notes",
              (("notes_id", L), ("main_id", L), ("label", S), ("content", S)),
              not_null=("notes_id",), max_chars={"content": STAR_TEXT_WIDTH}),
    TableSpec("dim_invty_desc",
              (("invty_desc_id", L), ("main_id", L), ("title", S), ("object_type", S),
               ("place", S), ("usage_flag", S)), not_null=("invty_desc_id",)),
    TableSpec("fact_artifact",
              (("id", S), ("main_id", L), ("url", S), ("hash", S), ("docsignature", S),
               ("timestamp", TS), ("lasttimeupdated", D), ("title", S), ("media_id", L),
               ("resources_id", L), ("phys_desc_id", L), ("manufacturer_id", L),
               ("setname_id", L), ("creditline_id", L), ("notes_id", L), ("invty_desc_id", L))),
]}

STAR_DIMENSIONS = ("dim_media", "dim_media_resources", "dim_physical_desc", "dim_manufacturer",
                   "dim_setname", "dim_creditline", "dim_notes", "dim_invty_desc")

# Storage layout of the fact: distribution key and sort keys.
FACT_BUCKETS = 16  # raise with the data, to keep a bucket under about a gigabyte
FACT_DIST_KEY = "id"
FACT_SORT_KEYS = ("main_id", "invty_desc_id", "notes_id")

ITEM_COLUMNS = (("guid", S), ("idsid", S), ("thumbnail", S), ("content", S), ("label", S),
                ("width", I), ("height", I), ("media_url", S), ("id", S), ("title", S),
                ("unitcode", S), ("type_x", S), ("url", S), ("hash", S), ("docsignature", S),
                ("lasttimeupdated", L), ("identifier", S), ("credit_line", S),
                ("data_source", S), ("restriction_rights", S), ("obj_id", L),
                ("object_description_type", S), ("pd_id", L), ("description_type", S),
                ("history_id", L), ("type_y", S), ("description_y", S))
ITEM_SCHEMA = StructType([StructField(c, t) for c, t in ITEM_COLUMNS])
ITEM_KEY = ("identifier", "media_url")
