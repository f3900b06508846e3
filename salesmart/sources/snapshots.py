"""Tables that are replaced whole while others read them.

Each version is written in full before a small record names it as the current one, so a stop
at any point leaves the version before in place.  Versions take turns in two folders: a new
one replaces the one before the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.tables import read_table_if_exists


def _current(spark: SparkSession, path: str) -> tuple[int, int | None]:
    versions = read_table_if_exists(spark, path, "versions")
    found = None if versions is None else versions.agg(F.max(F.struct("version", "covers"))).first()[0]
    return tuple(found) if found else (0, None)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version at ``path``, or None if none was completed."""
    version, _ = _current(spark, path)
    return spark.read.parquet(f"{path}/{version % 2}") if version else None


def covered(spark: SparkSession, path: str) -> int | None:
    """What the current version covers, as its writer stated."""
    return _current(spark, path)[1]


def write_snapshot(df: DataFrame, path: str, covers: int | None = None) -> None:
    """Make ``df``, which may read the current version, the next one.

    ``covers`` can say up to where it goes, such as the last batch in it.
    """
    spark = df.sparkSession
    version = _current(spark, path)[0] + 1
    df.write.mode("overwrite").parquet(f"{path}/{version % 2}")
    record = spark.createDataFrame([(version, covers)], "version long, covers long")
    record.coalesce(1).write.mode("append").parquet(f"{path}/versions")
