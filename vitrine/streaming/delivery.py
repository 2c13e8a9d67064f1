"""Incremental ingest of delivery lines as they arrive.

New Parquet files of delivery lines (``file_key``, ``line_no``, ``line``) dropped in
a folder are picked up by file streams: records go to ``<target>/records`` and malformed
lines to ``<target>/malformed``. Each stream's checkpoint records which files were taken
and Spark's file sink which of its files count, so every line arrives exactly once even
if a batch is replayed after a failure. An ``availableNow`` trigger makes the weekly run
a bounded batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources import records as rs

LINE_SCHEMA = "file_key string, line_no bigint, line string"


def ingest_delivery_lines(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_batch: int = 100) -> None:
    """Take every not yet ingested Parquet file of delivery lines under ``source``.

    Runs until all files present at the start are processed, then returns.
    """
    lines = (spark.readStream.schema(LINE_SCHEMA)
             .option("maxFilesPerTrigger", max_files_per_batch).parquet(source))
    classified = rs.classify_lines(rs.record_file_lines(lines), schema=rs.PARSE_SCHEMA)
    parsed = F.col("_parsed").cast(rs.PARSED_SCHEMA)
    outputs = {
        "records": classified.filter(F.col("kind") == "record")
        .select(*rs.conform_parsed(parsed), "file_key", "line_no"),
        "malformed": classified.filter(F.col("kind") == "malformed").select("file_key", "line_no", "line"),
    }
    queries = [rows.writeStream.format("parquet").option("path", f"{target.rstrip('/')}/{name}")
               .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
               .trigger(availableNow=True).start() for name, rows in outputs.items()]
    for query in queries:
        query.awaitTermination()
