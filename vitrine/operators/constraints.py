"""Declared constraints as distributed checks that return their violations.

Spark's file tables neither enforce primary or foreign keys nor stop a null from
entering a NOT NULL column, so each constraint is a query: an empty result means
the table satisfies it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(df: DataFrame, cols: Sequence[str]) -> Column:
    """A key as text: numbers in plain decimal, parts joined by '|'; null if any
    part is null."""
    parts = [F.col(c).cast("string") for c in cols]
    if len(parts) == 1:
        return parts[0]
    anynull = F.lit(False)
    for p in parts:
        anynull = anynull | p.isNull()
    return F.when(~anynull, F.concat_ws("|", *parts))


def check_primary_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values that are null (in any part) or held by two or more rows, with
    ``rows``, the rows holding each. Counted with a map-side-combined aggregate, so a
    key repeated in a third of all rows costs one partial row per task."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    anynull = F.lit(False)
    for c in cols:
        anynull = anynull | F.col(c).isNull()
    return counts.filter(anynull | (F.col("rows") > 1))


def check_foreign_key(child: DataFrame, parent: DataFrame, on: str | tuple[str, str]) -> DataFrame:
    """Non-null child keys with no parent row, with ``rows``, the child rows holding
    each. ``on`` is a column name or (child column, parent column)."""
    ccol, pcol = (on, on) if isinstance(on, str) else on
    keys = child.filter(F.col(ccol).isNotNull()).groupBy(ccol).agg(
        F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(pcol).alias(ccol)).filter(F.col(ccol).isNotNull())
    return keys.join(parents, ccol, "left_anti")


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in any required column."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def not_null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per required column, the rows where it is null (``column_name``, ``rows``)."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_v{i}") for i, c in enumerate(cols)]
    pairs = ", ".join(f"'{c}', `_v{i}`" for i, c in enumerate(cols))
    return df.agg(*aggs).selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, rows)")


def check_length(df: DataFrame, limits: Mapping[str, int], unit: str = "chars") -> DataFrame:
    """Rows with a value longer than its declared width, in characters (code points)
    or, with ``unit='bytes'``, in UTF-8 bytes."""
    measure = F.char_length if unit == "chars" else F.octet_length
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | (F.coalesce(measure(F.col(c)), F.lit(0)) > n)
    return df.filter(cond)


def settle_table(df: DataFrame, spec, loaded_parents: Mapping[str, DataFrame],
                 loaded: DataFrame | None = None) -> DataFrame:
    """Tag each row of one table with the first declared constraint it breaks.

    Adds ``_reason``: ``primary_key`` (a null key part, or a key held by several rows,
    all of them), ``not_null`` (a required column is null) or ``foreign_key`` (a
    non-null reference with no row in the *loaded* parent); null when the row can be
    loaded. Keys of the rows that the table has already (``loaded``, when appending) count
    as held too. Repeated keys are found with a grouped count joined back, not a window,
    so a key held by a third of all rows is counted map-side.
    """
    checks: list[tuple[str, Column]] = []
    tagged = df
    if spec.primary_key:
        pk = list(spec.primary_key)
        repeated = (df.groupBy(*pk).agg(F.count(F.lit(1)).alias("_n"))
                    .filter(F.col("_n") > 1).select(*pk))
        if loaded is not None:
            repeated = repeated.union(df.select(*pk).join(loaded, pk, "left_semi")).distinct()
        repeated = repeated.withColumn("_dup", F.lit(True))
        tagged = tagged.join(repeated, pk, "left")
        nullkey = F.lit(False)
        for c in pk:
            nullkey = nullkey | F.col(c).isNull()
        checks.append(("primary_key", nullkey | F.coalesce(F.col("_dup"), F.lit(False))))
    required = [c for c in spec.not_null if c not in spec.primary_key]
    if required:
        anynull = F.lit(False)
        for c in required:
            anynull = anynull | F.col(c).isNull()
        checks.append(("not_null", anynull))
    for i, (col, parent, pcol) in enumerate(spec.foreign_keys):
        # Loaded parent keys are unique, so this join never multiplies rows.
        keys = loaded_parents[parent].select(F.col(pcol).alias(col), F.lit(True).alias(f"_fk{i}"))
        tagged = tagged.join(keys, col, "left")
        checks.append(("foreign_key", F.col(col).isNotNull() & F.col(f"_fk{i}").isNull()))
    reason = F.lit(None).cast("string")
    for label, cond in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return tagged.withColumn("_reason", reason).select(*df.columns, "_reason")


def settle(tables: Mapping[str, DataFrame], specs: Mapping[str, object],
           order: Sequence[str]) -> dict[str, DataFrame]:
    """``settle_table`` for every table, parents first (``order``), so a child of a
    set-aside parent is set aside too."""
    settled: dict[str, DataFrame] = {}
    loaded: dict[str, DataFrame] = {}
    for name in order:
        settled[name] = settle_table(tables[name], specs[name], loaded)
        loaded[name] = settled[name].filter(F.col("_reason").isNull()).drop("_reason")
    return settled
