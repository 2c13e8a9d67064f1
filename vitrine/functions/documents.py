"""Attribute documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_item(*cols: str) -> Column:
    """One JSON object per row whose members are the row's non-null columns.

    ``to_json`` leaves null members out, strings keep every character and numbers
    stay JSON numbers.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "true"})
