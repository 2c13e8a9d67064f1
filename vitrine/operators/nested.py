"""Operators over nested objects and arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def expand_struct(df: DataFrame, col: str) -> DataFrame:
    """Lift one level of an object into columns; deeper values stay nested. A null
    object gives nulls in all its columns."""
    others = [c for c in df.columns if c != col.split(".")[0]]
    return df.select(*others, f"{col}.*")


def lower_names(dt: DataType) -> DataType:
    """The same type with every struct field name lower-cased, at any depth."""
    if isinstance(dt, StructType):
        return StructType([StructField(f.name.lower(), lower_names(f.dataType), f.nullable)
                           for f in dt.fields])
    if isinstance(dt, ArrayType):
        return ArrayType(lower_names(dt.elementType), dt.containsNull)
    if isinstance(dt, MapType):
        return MapType(dt.keyType, lower_names(dt.valueType), dt.valueContainsNull)
    return dt


def _leaves(prefix: list[str], dt: DataType):
    if isinstance(dt, StructType):
        for f in dt.fields:
            yield from _leaves([*prefix, f.name], f.dataType)
    else:
        yield prefix, dt


def flatten_struct(df: DataFrame, cols: Sequence[str] | None = None, sep: str = "_",
                   lower: bool = True) -> DataFrame:
    """Flatten objects at every depth into columns named by path (``a_b_c``); arrays
    stay whole. With ``lower`` the names, and field names inside arrays, are
    lower-cased. A missing object gives null in every column beneath it."""
    out: list[Column] = []
    for f in df.schema.fields:
        if cols is not None and f.name not in cols:
            continue
        for path, dt in _leaves([f.name], f.dataType):
            c = F.col(path[0])
            for p in path[1:]:
                c = c.getField(p)
            name = sep.join(path)
            if lower:
                name = name.lower()
                if isinstance(dt, (ArrayType, MapType)):
                    c = c.cast(lower_names(dt))
            out.append(c.alias(name))
    return df.select(*out)


def explode_children(df: DataFrame, path: str, keep: Sequence[str], pos: str = "pos",
                     element: str = "element") -> DataFrame:
    """One row per element with its position and the parent's ``keep`` columns; a
    null or empty array gives one row with null position and element."""
    return df.select(*keep, F.posexplode_outer(F.col(path)).alias(pos, element))


def explode_nested(df: DataFrame, outer: str, inner: str, keep: Sequence[str]) -> DataFrame:
    """Two-level explode that keeps both ancestors: one row per inner element of each
    outer element, with ``outer_pos``, ``outer``, ``inner_pos`` and ``inner``."""
    first = df.select(*keep, F.posexplode_outer(F.col(outer)).alias("outer_pos", "outer"))
    return first.select(*keep, "outer_pos", "outer",
                        F.posexplode_outer(F.col(f"outer.{inner}")).alias("inner_pos", "inner"))


def with_child_ids(df: DataFrame, path: str, start_col: str, id_name: str,
                   keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per slot of the list at ``path``: element j of a row gets
    ``start_col + j`` as ``id_name``; a row without elements gives one placeholder
    row at its first slot whose element ``_el`` is null. ``start_col`` comes from
    ``vitrine.operators.ordinals.prefix_offsets`` over the list's slot counts."""
    keep = keep or {}
    return df.select(
        *[c.alias(n) for n, c in keep.items()], F.col(start_col),
        F.posexplode_outer(F.col(path)).alias("_pos", "_el"),
    ).select(
        (F.col(start_col) + F.coalesce(F.col("_pos"), F.lit(0))).alias(id_name),
        *keep, "_el",
    )
