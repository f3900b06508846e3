"""JSON output: report datasets as JSON lines, and JSON text of a whole document.

Decimals are written as JSON numbers keeping their two decimals, counts as
integers and NULLs as ``null`` (null fields are kept, not dropped).  Text is
UTF-8 and escaped only where JSON requires it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def write_json_lines(df: DataFrame, path: str) -> int:
    """Write ``df`` as JSON lines, replacing what is at ``path``; return the rows written.

    The row count is observed during the write itself, so the data is read once.
    """
    obs = Observation(f"rows_{abs(hash(path))}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    return int(obs.get["rows"])


def json_text(c: Column) -> Column:
    """Compact JSON text of a struct, array or map column."""
    return F.to_json(c, JSON_OPTIONS)


def write_text(df: DataFrame, column: str, path: str) -> None:
    """Write one string column as plain text, one row per line, replacing ``path``."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
