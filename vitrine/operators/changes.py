"""What changed between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """The keys by which ``new`` differs from ``old``, compared column by column.

    Returns the ``keys``, ``change`` (``added``, ``removed`` or ``changed``),
    ``changed_columns`` in the tables' order (empty unless ``changed``) and the ``new`` row as
    a struct. Nulls are equal to each other; columns in ``ignore`` are not compared. Keys must
    be unique and not null in both tables, which have the same columns.
    """
    compared = [c for c in new.columns if c not in {*keys, *ignore}]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*df.columns).alias(name))

    both = side(old, "old").join(side(new, "new"), list(keys), "full")
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
                                   for c in compared]), lambda name: name.isNotNull())
    is_in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (both.withColumn("changed_columns", F.when(is_in_both, differing)
                            .otherwise(F.array().cast("array<string>")))
            .filter(~is_in_both | (F.size("changed_columns") > 0))
            .select(*keys, change.alias("change"), "changed_columns", "new"))
