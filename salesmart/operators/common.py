"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct orders of a micro-batch up to which its order headers are broadcast.
BROADCAST_ROW_LIMIT = 200_000


def ordered(df: DataFrame, first_desc: str, *ties: str) -> DataFrame:
    """Sort by one measure descending (nulls last), then ties ascending (nulls first)."""
    return df.orderBy(F.col(first_desc).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ties])
