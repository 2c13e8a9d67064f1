"""Time functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions._util import as_col

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_to_timestamp(col: Column | str) -> Column:
    """Epoch seconds as a timestamp without time zone.

    Adds the seconds to the NTZ epoch, so 0 is 1970-01-01 00:00:00 whatever the
    session time zone; null stays null.
    """
    return F.timestamp_add("SECOND", as_col(col).cast("bigint"), F.expr(_EPOCH_NTZ))
