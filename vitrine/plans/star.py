"""Weekly full refresh of the star schema: eight dimensions and the artifact fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import char_length
from vitrine.models import star
from vitrine.plans.concurrent import run_all
from vitrine.plans.staging import stage_indexed
from vitrine.schemas import (
    FACT_DIST_KEY,
    FACT_SORT_KEYS,
    STAR_DIMENSIONS,
    STAR_SPECS,
    STAR_TEXT_WIDTH,
)
from vitrine.sources.tables import (
    conform,
    new_run_id,
    publish,
    version_path,
    write_clustered,
    write_version,
)

STAR_TABLES = (*STAR_DIMENSIONS, "fact_artifact")
LOADED_RECORDS = "_records"  # listed beside the published tables: the records they were built from


def refresh_star(spark: SparkSession, records: DataFrame, target: str, keep_main_id: bool = False,
                 max_chars: int | None = star.TEXT_CHARS, width: int | None = None,
                 run_id: str | None = None, staged: DataFrame | None = None) -> DataFrame:
    """Write the nine tables (``write_star``) and publish them together once all are written,
    with the indexed records that ``update_star`` goes on from (unless ``staged`` brings them).

    Returns one row per table: ``rows`` loaded and ``overlong`` rejected.
    """
    run_id = run_id or new_run_id()
    root = target.rstrip("/")
    path = version_path(root, LOADED_RECORDS, run_id)
    loaded = [] if staged is not None else [(LOADED_RECORDS, path, run_id)]
    staged = stage_indexed(spark, records, path, staged)
    paths, rejected = write_star(staged, root, run_id, keep_main_id, max_chars, width)
    publish(spark, root, run_id, paths, loaded)
    return star_report(spark, paths, rejected)


def write_star(staged: DataFrame, root: str, run_id: str, keep_main_id: bool = False,
               max_chars: int | None = star.TEXT_CHARS,
               width: int | None = None) -> tuple[dict[str, str], dict[str, str]]:
    """Build the dimensions and the fact from indexed records and write each with its
    declared types (the fact clustered by id and sorted by main_id, invty_desc_id, notes_id).

    The weekly form drops ``main_id`` from the dimensions and cuts note and
    physical-description texts to ``max_chars``. The wide form (``keep_main_id=True``,
    ``max_chars=None``, ``width=10_000``) keeps both and sets aside texts longer than
    ``width`` characters; the fact is loaded whole. Returns the folders of loaded and of
    rejected rows by table; nothing is published.
    """
    tables = star.dimensions(staged, staged, max_chars=max_chars)
    tables["fact_artifact"] = star.fact_artifact(staged, staged)
    paths: dict[str, str] = {}
    rejected: dict[str, str] = {}

    def write_table(name: str) -> None:
        spec = STAR_SPECS[name]
        df = conform(tables[name], spec)
        limit = spec.max_chars.get("content") if width is not None else None
        if limit is not None:
            too_long = F.coalesce(char_length("content"), F.lit(0)) > F.lit(min(limit, width))
            rpath = f"{root}/_rejected/{name}/run={run_id}"
            write_version(df.filter(too_long), rpath)
            rejected[name] = rpath
            df = df.filter(~too_long)
        if name != "fact_artifact" and not keep_main_id:
            df = df.drop("main_id")
        path = version_path(root, name, run_id)
        if name == "fact_artifact":
            write_clustered(df, path, FACT_DIST_KEY, FACT_SORT_KEYS)
        else:
            write_version(df, path)
        paths[name] = path

    # The nine tables are independent: their writes run side by side.
    run_all({name: (lambda n=name: write_table(n)) for name in STAR_TABLES})
    return {name: paths[name] for name in STAR_TABLES}, rejected


def star_report(spark: SparkSession, paths: dict[str, str], rejected: dict[str, str]) -> DataFrame:
    """Rows loaded and rows rejected for length per table, from the written files."""
    parts = []
    for name, path in paths.items():
        parts.append(spark.read.parquet(path).select(
            F.lit(name).alias("table_name"), F.lit(1).alias("r"), F.lit(0).alias("o")))
        if name in rejected:
            parts.append(spark.read.parquet(rejected[name]).select(
                F.lit(name).alias("table_name"), F.lit(0).alias("r"), F.lit(1).alias("o")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    names = spark.createDataFrame([(n,) for n in paths], "table_name string")
    counts = rows.groupBy("table_name").agg(F.sum("r").alias("r"), F.sum("o").alias("o"))
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col("r"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("o"), F.lit(0)).cast("bigint").alias("overlong"))


def refresh_star_wide(spark: SparkSession, records: DataFrame, target: str,
                      run_id: str | None = None) -> DataFrame:
    """The notebook form: dimensions keep ``main_id`` and full text, and texts wider
    than the 10,000-character columns are rejected and counted."""
    return refresh_star(spark, records, target, keep_main_id=True, max_chars=None,
                        width=STAR_TEXT_WIDTH, run_id=run_id)
