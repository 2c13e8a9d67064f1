"""Bringing the published star schema up to date with a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models.delivery import TAKEN, compare_versions, rows_at
from vitrine.models.indexed import FILE_COL, ROW_COL, START_COLUMNS, index_records, slot_ends
from vitrine.plans.star import LOADED_RECORDS, write_star
from vitrine.schemas import RECORD_COLUMNS
from vitrine.sources import records as rs
from vitrine.sources.tables import new_run_id, publish, read_table, version_path, write_version


def replace_records(loaded: DataFrame, delivery: DataFrame, taken: DataFrame) -> DataFrame:
    """The ``loaded`` records, with ids, after the delivered versions in ``taken`` (id and place
    in the delivery) took the place of all rows of their record.

    Records that stay keep their position and slots. Those that come in are numbered in file
    and line order from where the loaded ones end, so no number is ever used twice.
    """
    ends = slot_ends(loaded)
    incoming = index_records(rows_at(delivery, taken))
    numbered = incoming.select(*RECORD_COLUMNS, *[(F.col(c) + ends[c]).alias(c) for c in START_COLUMNS])
    return loaded.join(taken, "id", "left_anti").unionByName(numbered)


def update_star(spark: SparkSession, lines: DataFrame, target: str, run_id: str | None = None) -> bool:
    """Take the new and newer records among a delivery's ``lines`` into the star schema that
    ``refresh_star`` published at ``target``; tells whether anything changed.

    The delivery is compared with the records that the published tables were built from. So
    running it again finds nothing new and publishes nothing. The tables are written anew from
    the records, which are far smaller than the fact, and switched together: a run that stops
    leaves the earlier ones in place.
    """
    run_id, root = run_id or new_run_id(), target.rstrip("/")
    staging = f"{root}/_staging/run={run_id}"
    loaded = read_table(spark, root, LOADED_RECORDS)
    delivery = spark.read.parquet(write_version(rs.read_delivery_records(lines), f"{staging}/delivery"))
    in_order = loaded.withColumns({FILE_COL: F.lit(""), ROW_COL: F.col("main_id")})
    changes = compare_versions(in_order, delivery, "left").filter(F.col("change").isin(*TAKEN))
    taken = spark.read.parquet(write_version(changes.select("id", f"sent.{FILE_COL}", f"sent.{ROW_COL}"),
                                             f"{staging}/taken"))
    if taken.isEmpty():
        return False
    path = write_version(replace_records(loaded, delivery, taken), version_path(root, LOADED_RECORDS, run_id))
    tables, _ = write_star(spark.read.parquet(path), root, run_id)
    publish(spark, root, run_id, tables, [(LOADED_RECORDS, path, run_id)])
    return True
