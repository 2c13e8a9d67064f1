"""What the vector operators share: which rows take part, and vectors as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: not null or zero, all components finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series, dtype=np.float64) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    return np.stack(vectors.to_numpy()).astype(dtype) if len(vectors) else np.empty((0, 0), dtype)
