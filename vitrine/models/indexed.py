"""Record positions and child slot offsets: the base of every surrogate key.

Records are numbered in storage order. ``main_id`` is a record's zero-based position.
For an exploded list L a record takes ``max(size(L), 1)`` consecutive slots, so a
missing or empty list still takes one (its placeholder row); element j of a record
gets the record's first slot plus j. Resources are numbered the same way inside
media: each media slot takes ``max(size(resources), 1)`` resource slots, and a
record without media takes one.

All offsets are exclusive running sums over records in storage order, computed in
one pass by ``vitrine.operators.ordinals.prefix_offsets``. Only the offsets a query
selects are computed: Catalyst prunes unused window and aggregate expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import list_slots
from vitrine.operators.ordinals import BLOCK_ROWS, prefix_offsets
from vitrine.schemas import FT, MEDIA, RECORD_SCHEMA
from vitrine.session import scratch_path

FILE_COL = "_file"
ROW_COL = "_row"

# Start-offset column -> the list it numbers.
LIST_STARTS = {
    "notes_start": f"{FT}.notes",
    "physical_start": f"{FT}.physicalDescription",
    "name_start": f"{FT}.name",
    "setname_start": f"{FT}.setName",
    "creditline_start": f"{FT}.creditLine",
    "media_start": MEDIA,
}

# One short leaf of each list: the slot counts read it instead of the whole list, so
# the counting scan does not read note texts or media URLs.
_SIZE_LEAF = {
    "notes_start": f"{FT}.notes.label",
    "physical_start": f"{FT}.physicalDescription.label",
    "name_start": f"{FT}.name.label",
    "setname_start": f"{FT}.setName.label",
    "creditline_start": f"{FT}.creditLine.label",
    "media_start": f"{MEDIA}.type",
}

START_COLUMNS = ("main_id", *LIST_STARTS, "resource_start")


def record_resource_slots() -> Column:
    """Resource slots a record takes: the sum over its media slots, one without media."""
    # media.resources (one list per medium) lets the scan skip the media's own fields.
    per_medium = F.transform(F.col(f"{MEDIA}.resources"), list_slots)
    total = F.aggregate(per_medium, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return F.greatest(F.coalesce(total, F.lit(0).cast("bigint")), F.lit(1).cast("bigint"))


def medium_resource_offset(media: Column, pos: Column) -> Column:
    """Resource slots taken by the media before position ``pos`` within the record."""
    per_medium = F.transform(media, lambda m: list_slots(m.getField("resources")))
    earlier = F.slice(per_medium, F.lit(1), F.coalesce(pos, F.lit(0)))
    return F.coalesce(F.aggregate(earlier, F.lit(0).cast("bigint"), lambda acc, x: acc + x),
                      F.lit(0).cast("bigint"))


def read_snapshot(spark, path: str) -> DataFrame:
    """Read catalogue records stored as Parquet, with their storage order.

    The declared record schema is applied, so fields a file lacks read as null. Each
    row carries ``_file`` (its file) and ``_row`` (its position in that file), which
    together are the storage order.
    """
    df = spark.read.schema(RECORD_SCHEMA).parquet(path)
    return df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                     F.col("_metadata.row_index").alias(ROW_COL))


def materialize(df: DataFrame, label: str = "indexed") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Queries that build several tables from one indexing use this, so the numbering
    runs once and every table is a narrow projection of files that reads only the
    columns it needs; the write also cuts the lineage, so a lost executor re-reads
    files instead of recomputing the numbering.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def slots_taken() -> dict[str, Column]:
    """How many positions or slots a record takes, by the column that holds its first one."""
    return {"main_id": F.lit(1), **{name: list_slots(F.col(leaf)) for name, leaf in _SIZE_LEAF.items()},
            "resource_start": record_resource_slots()}


def slot_ends(indexed: DataFrame) -> dict[str, int]:
    """The first free position and slots after indexed records; 0 without records."""
    return indexed.agg(*[F.coalesce(F.max(F.col(name) + taken), F.lit(0)).alias(name)
                         for name, taken in slots_taken().items()]).first().asDict()


def slots_in_all(records: DataFrame) -> dict[str, int]:
    """The first free position and slots after ``records`` numbered from 0, without numbering
    them."""
    return records.agg(*[F.coalesce(F.sum(taken), F.lit(0)).alias(name)
                         for name, taken in slots_taken().items()]).first().asDict()


def index_records(records: DataFrame, order: Sequence[str] = (FILE_COL, ROW_COL),
                  block: Sequence[Column] | None = None,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``main_id`` and every list's first slot to records in ``order``.

    ``order`` is (file, row within the file) and must be unique. The default blocks
    are (file, row // block_rows), so each holds at most ``block_rows`` records; pass
    ``block`` for another bounded grouping that is monotone in ``order``.
    """
    if block is None:
        block = [F.col(order[0]), F.floor(F.col(order[-1]) / F.lit(block_rows))]
    return prefix_offsets(records, list(order), block, slots_taken())
