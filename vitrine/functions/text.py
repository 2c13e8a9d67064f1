"""Text functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions._util import as_col


def strip_apostrophes(col: Column | str) -> Column:
    """Remove every ASCII apostrophe (U+0027); other quotes stay, null stays null."""
    return F.replace(as_col(col), F.lit("'"), F.lit(""))


def truncate_text(col: Column | str, n: int = 250) -> Column:
    """The first ``n`` characters, counted in Unicode code points, not bytes."""
    return F.substring(as_col(col), 1, n)


def char_length(col: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(as_col(col))
