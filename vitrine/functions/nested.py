"""Functions over nested arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions._util import as_col


def first_element(col: Column | str) -> Column:
    """Element 0 of an array, null when the array is null or empty (never an error)."""
    return F.get(as_col(col), 0)


def first_content(col: Column | str) -> Column:
    """``content`` of element 0 of a labelled list."""
    return first_element(col).getField("content")


def list_slots(col: Column | str) -> Column:
    """Slots a list takes in a numbering: its size, but one for a null or empty list."""
    return F.greatest(F.coalesce(F.size(as_col(col)), F.lit(0)), F.lit(1))
