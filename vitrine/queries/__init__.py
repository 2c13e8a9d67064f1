"""Named queries over a folder of tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet dataset per table (``<name>.parquet``), for example
``catalog_records`` with the nested catalogue records. Beside each query module lie
``<query>.sql`` files: DuckDB statements over the same tables that state, without
the library's code, what a query returns. The tests compare the two.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from vitrine.models.indexed import read_snapshot


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue records with their storage order."""
    return read_snapshot(spark, table_path(tables_dir, "catalog_records"))


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def duckdb_statement(name: str) -> str | None:
    """The DuckDB statement that states what query ``name`` returns, if there is one."""
    f = resources.files(__package__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def duckdb_statement_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
