"""Reading input tables, sharing this package with the executors, and cutting lineage."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import vitrine
from vitrine.session import scratch_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` files or folders."""
    share_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def share_package(spark: SparkSession) -> None:
    """Send this package's code to the executors, whose Python tasks import it."""
    shipped = _package_archive()
    if not any(path.endswith(Path(shipped).name) for path in spark.sparkContext.listFiles):
        spark.sparkContext.addPyFile(shipped)


@lru_cache(maxsize=1)
def _package_archive() -> str:
    """A zip file of the package on the driver, from where Spark hands it out."""
    folder = Path(vitrine.__file__).parent
    target = tempfile.mkdtemp(prefix="vitrine-code-")
    return shutil.make_archive(f"{target}/vitrine-code", "zip", folder.parent, folder.name)


_scopes: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Delete, at the end of the block, the folders that ``settle`` made inside it.

    Yields the list of those folders; take one out of it to keep it.
    """
    folders: list[str] = []
    _scopes.append(folders)
    try:
        yield folders
    finally:
        _scopes.remove(folders)
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def use_small_batches(spark: SparkSession) -> None:
    """From now on hand texts to this session's Python tasks in portions of 500 rows or 4 MB,
    and write Parquet files in row groups of 16 MB.

    For jobs of several steps, whose Python processes live on between them and keep the memory
    of the largest portion they ever had.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    spark.conf.set("parquet.block.size", str(16 << 20))


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the folder all executors share and go on from the files.

    Used where a table is read several times: it cuts the lineage, so a lost executor
    costs a re-read of files rather than a recomputation, and the files' real size tells
    Spark which side of a later join is small enough to broadcast. The files lie under
    the session's checkpoint folder and live as long as its other checkpoints, or until
    the end of the ``temporary_tables`` block around the call.
    """
    path = scratch_path(df.sparkSession, "settled")
    df.write.parquet(path)
    if _scopes:
        _scopes[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
