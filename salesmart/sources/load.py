"""Loading raw operational extracts into the source tables.

Each extract is read with its declared schema (no inference).  Rows load as
they are -- repeats, broken references and untrimmed text included, because
the checks report those later -- except rows with a NULL primary-key column,
which are set aside under ``<target>/_rejected/<table>``.  A rerun replaces
the tables; it never appends.

Counts are observed while the table is written, so each extract is read once
for the load (plus a scan for NULL keys that Parquet statistics mostly skip).

``load_valid_source`` loads only rows whose keys and references hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.session import work_dir
from salesmart.sources.schemas import SOURCE_KEYS, SOURCE_REFERENCES, SOURCE_TABLES
from salesmart.sources.tables import read_source, write_source

LOAD_REPORT_SCHEMA = "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint"


def _null_key(table: str) -> F.Column:
    cond = F.lit(False)
    for c in SOURCE_KEYS[table]:
        cond = cond | F.col(c).isNull()
    return cond


def load_table(
    spark: SparkSession, extract_root: str, target_root: str, table: str, fmt: str = "parquet"
) -> tuple[str, int, int, int]:
    """Load one extract (Parquet, CSV or JSON lines); return (table, rows read, rows loaded, rows rejected)."""
    raw = read_source(spark, extract_root, table, fmt=fmt)
    obs = Observation(f"load_{table}")
    observed = raw.observe(
        obs,
        F.count(F.lit(1)).alias("read"),
        F.count_if(_null_key(table)).alias("rejected"),
    )
    write_source(observed.where(~_null_key(table)), target_root, table)
    metrics = obs.get
    read, rejected = int(metrics["read"]), int(metrics["rejected"])
    raw.where(_null_key(table)).write.mode("overwrite").parquet(f"{target_root.rstrip('/')}/_rejected/{table}")
    return table, read, read - rejected, rejected


def load_operational_tables(
    spark: SparkSession, extract_root: str, target_root: str, fmt: str = "parquet"
) -> DataFrame:
    """Load all eight extracts from ``extract_root`` into ``target_root``; return counts per table."""
    report = [load_table(spark, extract_root, target_root, t, fmt) for t in SOURCE_TABLES]
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)


VALID_REPORT_SCHEMA = (
    "table_name string, rows_read bigint, repeats bigint, key_conflicts bigint, broken_references bigint, rows_kept bigint"
)


def _same(left: DataFrame, right: DataFrame, columns: tuple[str, ...]) -> F.Column:
    """Equal in all columns, where NULL equals NULL."""
    both = [left[c].eqNullSafe(right[c]) for c in columns]
    found = both[0]
    for more in both[1:]:
        found = found & more
    return found


def _sorted_out(rows: DataFrame, table: str, kept: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``rows`` with the ``reason`` for which they can't be loaded, if any.

    Keys and references are reduced to the few that are wrong before they meet the rows, so
    that the rows stay where they are and a value that fills the table is no burden.
    """
    key = SOURCE_KEYS[table]
    counts = rows.groupBy(*key).agg(F.count("*").alias("_n"))
    shared = counts.where((F.col("_n") > 1) | _null_key(table)).drop("_n").withColumn("_conflict", F.lit(True))
    found = rows.join(shared, _same(rows, shared, key), "left").select(rows["*"], "_conflict")
    broken = F.lit(False)
    for child, column, parent, parent_column in SOURCE_REFERENCES:
        if child == table:
            values = rows.select(F.col(column).alias("_value")).where("_value IS NOT NULL").distinct()
            parents = kept[parent].select(F.col(parent_column).alias("_value"))
            lost = values.join(parents, "_value", "left_anti").withColumn(f"_lost_{column}", F.lit(True))
            found = found.join(lost, F.col(column) == F.col("_value"), "left").drop("_value")
            broken = broken | F.coalesce(F.col(f"_lost_{column}"), F.lit(False))
    reason = F.when(F.col("_conflict"), "key_conflict").when(broken, "broken_reference")
    return found.select(*rows.columns, reason.alias("reason"))


def load_valid_source(spark: SparkSession, extract_root: str, target_root: str) -> DataFrame:
    """Load the eight extracts so that every declared key and reference holds; return counts per table.

    Of equal rows one is loaded; the others are repeats.  Different rows that share a primary
    key, or lack one, are set aside as key conflicts, and then rows whose reference finds no
    loaded row as broken references, also where the row that they refer to was itself set
    aside.  Rows set aside are written to ``<target>/_set_aside/<table>`` with the ``reason``
    and the number of ``copies``.  A rerun replaces both.
    """
    work = work_dir(spark, "valid-source")
    kept: dict[str, DataFrame] = {}
    report = []
    # Parents come before their children.
    for table in SOURCE_TABLES:
        raw = read_source(spark, extract_root, table)
        raw.groupBy(*raw.columns).agg(F.count("*").alias("_copies")).write.parquet(f"{work}/{table}/distinct")
        rows = spark.read.parquet(f"{work}/{table}/distinct")
        _sorted_out(rows, table, kept).write.parquet(f"{work}/{table}/sorted")
        rows = spark.read.parquet(f"{work}/{table}/sorted")

        write_source(rows.where("reason IS NULL").drop("reason", "_copies"), target_root, table)
        kept[table] = read_source(spark, target_root, table)
        repeats = rows.where("_copies > 1").withColumns({"_copies": F.col("_copies") - 1, "reason": F.lit("repeat")})
        aside = rows.where("reason IS NOT NULL").withColumn("_copies", F.lit(1).cast("long")).unionByName(repeats)
        aside = aside.withColumnRenamed("_copies", "copies")
        aside.write.mode("overwrite").parquet(f"{target_root.rstrip('/')}/_set_aside/{table}")

        count = lambda reason: F.count_if(F.col("reason").eqNullSafe(F.lit(reason)))
        sizes = [F.coalesce(F.sum("_copies"), F.lit(0)), F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0))]
        report.append((table, *rows.agg(*sizes, count("key_conflict"), count("broken_reference"), count(None)).first()))
    return spark.createDataFrame(report, VALID_REPORT_SCHEMA)
