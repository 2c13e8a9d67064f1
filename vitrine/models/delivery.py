"""Merging a weekly delivery into the record snapshot.

Per id the *version* of a side is its row with the greatest ``lastTimeUpdated`` (a
null is older than any value); ties go to the later storage position. Versions are
found from narrow columns with a map-side-combined ``max`` over a struct, so an id
repeated in a third of all rows costs one partial row per task. Whole records are then
picked where they are read (``rows_at``); none travels to be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.models.indexed import FILE_COL, ROW_COL
from vitrine.schemas import RECORD_COLUMNS

TAKEN = ("new", "newer")  # changes for which the delivered version is taken


def latest_versions(records: DataFrame, side: str) -> DataFrame:
    """Per non-null id, its version: ``id`` and a struct named ``side`` of its ``updated``
    time, storage position (``_file``, ``_row``) and ``hash``."""
    rank = F.struct(F.col("lastTimeUpdated").alias("updated"), FILE_COL, ROW_COL, "hash")
    return records.filter(F.col("id").isNotNull()).groupBy("id").agg(F.max(rank).alias(side))


def compare_versions(snapshot: DataFrame, delivery: DataFrame, how: str = "full") -> DataFrame:
    """The versions of every id in ``old`` and ``sent``, and their ``change``: ``new`` (unknown
    id), ``unchanged`` (same hash), ``newer`` (delivery not older), ``late``, or null for ids
    that were not delivered."""
    both = latest_versions(delivery, "sent").join(latest_versions(snapshot, "old"), "id", how)
    not_older = F.col("old.updated").isNull() | (F.col("sent.updated") >= F.col("old.updated"))
    return both.withColumn("change", F.when(F.col("sent").isNull(), F.lit(None))
                           .when(F.col("old").isNull(), "new")
                           .when(F.col("sent.hash").eqNullSafe(F.col("old.hash")), "unchanged")
                           .when(not_older, "newer").otherwise("late"))


def rows_at(records: DataFrame, places: DataFrame) -> DataFrame:
    """The ``records`` whose storage position (``_file``, ``_row``) is one of ``places``.

    Every task gets the positions as bitmaps, one bit for a row of a file (a megabyte for eight
    million rows), so that whole records need no shuffle to find out which of them are wanted.
    """
    bucket, bit = F.bitmap_bucket_number(ROW_COL), F.bitmap_bit_position(ROW_COL)
    wanted = (places.select(FILE_COL, bucket.alias("_bucket"), bit.alias("_bit")).repartition(FILE_COL, "_bucket")
              .groupBy(FILE_COL, "_bucket")
              .agg(F.bitmap_construct_agg("_bit").alias("_bits"), F.max("_bit").alias("_last"))
              .select(FILE_COL, "_bucket", F.expr("substring(_bits, 1, int(_last div 8) + 1)").alias("_bits")))
    byte = F.conv(F.hex(F.expr("substring(_bits, int(_bit div 8) + 1, 1)")), 16, 10).cast("int")
    return (records.withColumns({"_bucket": bucket, "_bit": bit})
            .join(F.broadcast(wanted), [FILE_COL, "_bucket"])
            .filter(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
            .select(*records.columns))


def record_changes(snapshot: DataFrame, delivery: DataFrame) -> DataFrame:
    """Classify each delivered id against the snapshot."""
    return compare_versions(snapshot, delivery, "left").select(
        "id", "change", F.col("old.updated").alias("snapshot_updated"),
        F.col("sent.updated").alias("delivery_updated"))


def upsert_delivery_records(snapshot: DataFrame, delivery: DataFrame) -> DataFrame:
    """The snapshot with delivered versions merged in, one latest row per id: an id's
    delivered version replaces the snapshot's when it is ``new`` or ``newer``.

    The rows' order is that of the snapshot's remaining rows, then of the delivery's; it
    stands in ``_file`` and ``_row``.
    """
    versions = compare_versions(snapshot, delivery)
    is_taken = F.coalesce(F.col("change").isin(*TAKEN), F.lit(False))

    def chosen(records: DataFrame, side: str, rows: DataFrame, first: str) -> DataFrame:
        return rows_at(records, rows.select(f"{side}.{FILE_COL}", f"{side}.{ROW_COL}")).select(
            *RECORD_COLUMNS, F.concat(F.lit(first), FILE_COL).alias(FILE_COL), ROW_COL)

    return (chosen(snapshot, "old", versions.filter(~is_taken), "1 ")
            .unionByName(chosen(delivery, "sent", versions.filter(is_taken), "2 ")))


def record_versions(snapshot: DataFrame, delivery: DataFrame) -> DataFrame:
    """Every version of every record, found in either table, and when it was current.

    A version is an (id, hash) with its lowest update time ``valid_from``; it ends
    (``valid_to``) where the next one begins, so periods have neither gaps nor overlaps and
    late versions take their place. Rows without id, hash or update time are left out.
    """
    def found(records: DataFrame, in_snapshot: bool) -> DataFrame:
        return records.select("id", "hash", F.col("lastTimeUpdated").alias("updated"),
                              F.lit(in_snapshot).alias("in_snapshot")).dropna()

    versions = found(snapshot, True).unionByName(found(delivery, False)).groupBy("id", "hash").agg(
        F.min("updated").alias("valid_from"), F.max("in_snapshot").alias("in_snapshot"),
        F.max(~F.col("in_snapshot")).alias("in_delivery"))
    order = Window.partitionBy("id").orderBy("valid_from", "hash")
    return (versions.withColumn("version", F.row_number().over(order).cast("bigint"))
            .withColumn("valid_to", F.lead("valid_from").over(order))
            .withColumn("current", F.col("valid_to").isNull())
            .select("id", "hash", "version", "valid_from", "valid_to", "current", "in_snapshot", "in_delivery"))
