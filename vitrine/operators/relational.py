"""Projections, filters, joins, deduplication and previews over DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ordinals import with_row_id


def keep_columns(df: DataFrame, cols: Sequence[str], strict: bool = True) -> DataFrame:
    """Project onto ``cols``. The strict form fails on an absent column; the lenient
    form keeps only the columns that exist."""
    if strict:
        missing = [c for c in cols if c not in df.columns]
        if missing:
            raise ValueError(f"columns not found: {missing}")
        return df.select(*cols)
    return df.select(*[c for c in cols if c in df.columns])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove the named columns; absent names are ignored."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all at once, so ``a -> b`` with ``b -> c`` does not chain."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Keep the first of equally named columns."""
    names = df.columns
    tmp = [f"_c{i}" for i in range(len(names))]
    seen: dict[str, int] = {}
    for i, n in enumerate(names):
        seen.setdefault(n, i)
    renamed = df.toDF(*tmp)
    return renamed.select(*[F.col(tmp[i]).alias(n) for n, i in seen.items()])


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``cols`` (all columns by default).
    An empty string is not missing."""
    return df.na.drop("any", subset=list(cols) if cols else None)


def fill_missing(df: DataFrame, value: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with ``value`` in ``cols`` (all columns by default). Filled columns
    become text (numbers in plain decimal), so that any ``value`` fits."""
    targets = list(cols) if cols else df.columns
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in targets:
            c = F.coalesce(c.cast("string"), F.lit(value))
        out.append(c.alias(f.name))
    return df.select(*out)


def inner_join(left: DataFrame, right: DataFrame, on: Sequence[str],
               suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Many-to-many inner equi-join; non-key names on both sides get the suffixes."""
    keys = list(on)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lhs = left.select(*[F.col(c).alias(c + suffixes[0] if c in clash else c)
                        for c in left.columns])
    rhs = right.select(*[F.col(c).alias(c + suffixes[1] if c in clash else c)
                         for c in right.columns])
    return lhs.join(rhs, keys, "inner")


def attach_parent(children: DataFrame, parents: DataFrame, ordinal: str) -> DataFrame:
    """Give each exploded row its parent's columns, matched on the parent's ordinal.
    (The models avoid this join by carrying parent columns through the explode.)"""
    return children.join(parents, ordinal, "inner")


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[str],
                    right_order: Sequence[str], position: str = "position",
                    left_position: DataFrame | None = None,
                    right_position: DataFrame | None = None) -> DataFrame:
    """Put two frames side by side, row i with row i, the shorter padded with nulls.

    Each side is numbered in its own order (``with_row_id``) unless a frame with a
    ``position`` column is given, then the two are full-outer joined on the number.
    """
    lhs = left_position if left_position is not None else with_row_id(left, left_order, position)
    rhs = right_position if right_position is not None else with_row_id(right, right_order,
                                                                         position)
    return lhs.join(rhs, position, "full")


def salted_join(left: DataFrame, right: DataFrame, on: str, chunk: int = 100_000) -> DataFrame:
    """Inner equi-join on ``on`` that spreads keys held by many rows of either side.

    A key's rows are dealt into ``ceil(rows / chunk)`` parts on each side, and every part
    of one side meets every part of the other in a task of its own. Keys of up to
    ``chunk`` rows on both sides have one part each, so they join unchanged.
    """
    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(on).agg(F.ceil(F.count(F.lit(1)) / chunk).alias(name))

    split = parts(left, "_lefts").join(parts(right, "_rights"), on).where("_lefts > 1 or _rights > 1")

    def dealt(df: DataFrame, own: str, other: str, part: str, met: str) -> DataFrame:
        one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
        row = F.xxhash64(*[F.col(c) for c in df.columns])
        return (df.join(split, on, "left")
                .withColumn(part, F.pmod(row, F.coalesce(own, one)))
                .withColumn(met, F.explode(F.sequence(zero, F.coalesce(other, one) - 1)))
                .drop("_lefts", "_rights"))

    return (dealt(left, "_lefts", "_rights", "_l", "_r")
            .join(dealt(right, "_rights", "_lefts", "_r", "_l"), [on, "_l", "_r"]).drop("_l", "_r"))


def join_all(base: DataFrame, frames: Sequence[DataFrame], on: str) -> DataFrame:
    """Chain inner joins on one key: per key, the product of all inputs' rows."""
    out = base
    for frame in frames:
        out = out.join(frame, on, "inner")
    return out


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column."""
    return df.distinct()


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key in ``order_by`` (which must break all ties).

    Planned as a window with a per-group limit, so only one row per key and partition
    survives the sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def preview(df: DataFrame, n: int, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` (a top-k, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
