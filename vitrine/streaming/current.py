"""The current version of every delivered record, kept up to date as lines arrive.

A line is known by its file key and number, so one that is taken in again counts once. Spark
keeps both as state: the lines seen, spread over all tasks by line, and per record id its
current version and number of deliveries, combined before the shuffle. Every micro-batch
writes the rows of the ids it touched to a folder of its own, which a replay of that batch
replaces. Neither the order of lines nor their grouping into batches matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.models.indexed import FILE_COL, ROW_COL
from vitrine.sources import records as rs
from vitrine.streaming.delivery import LINE_SCHEMA

LINE_KEY = ["file_key", "line_no"]


def current_versions(lines: DataFrame) -> DataFrame:
    """Per non-null id its current version, the one last updated (ties to the greatest file
    key, then line number), and how many ``deliveries`` it had. Works on a stream of lines
    as on a table of them."""
    version = F.struct(F.col("lastTimeUpdated").alias("lasttimeupdated"), F.col(FILE_COL).alias("file_key"),
                       F.col(ROW_COL).alias("line_no"), "hash")
    found = (rs.read_delivery_records(lines.dropDuplicates(LINE_KEY)).filter(F.col("id").isNotNull())
             .groupBy("id").agg(F.max(version).alias("v"), F.count(F.lit(1)).alias("deliveries")))
    return found.select("id", "v.hash", "v.lasttimeupdated", "v.file_key", "v.line_no", "deliveries")


def take_in_lines(spark: SparkSession, source: str, target: str, checkpoint: str,
                  files_per_batch: int = 100) -> None:
    """Take in all Parquet files of delivery lines under ``source`` that earlier runs with this
    ``checkpoint`` have not, and return when they are done.

    Touched ids go to ``<target>/current``, malformed lines, each once, to
    ``<target>/malformed``. A stopped run goes on where it was.
    """
    lines = (spark.readStream.schema(LINE_SCHEMA)
             .option("maxFilesPerTrigger", files_per_batch).parquet(source))

    def write_batch(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/current/batch={batch}")

    def started(writer, name: str):
        return writer.option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}").trigger(availableNow=True)

    malformed = rs.malformed_lines(lines.dropDuplicates(LINE_KEY))
    queries = [started(current_versions(lines).writeStream.outputMode("update").foreachBatch(write_batch),
                       "current").start(),
               started(malformed.writeStream.format("parquet").option("path", f"{target.rstrip('/')}/malformed"),
                       "malformed").start()]
    for query in queries:
        query.awaitTermination()


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current version of every id taken in so far: its row of the latest batch."""
    rows = spark.read.parquet(f"{target.rstrip('/')}/current")
    columns = [c for c in rows.columns if c not in ("id", "batch")]
    return (rows.groupBy("id").agg(F.max(F.struct("batch", *columns)).alias("v"))
            .select("id", *[f"v.{c}" for c in columns]))
