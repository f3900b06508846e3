"""Reading source extracts and reading/writing warehouse tables.

All table I/O goes through this module, so the same operators work over
freshly read extracts, over stored warehouse tables, or over DataFrames that a
caller builds itself.  Source tables live at ``<root>/<name>.parquet`` (a file
or a folder of part files); warehouse tables at ``<root>/<name>``.

Tables that grow with the number of orders are stored in parts, source tables by blocks of
order numbers and warehouse tables by month, so that an update replaces only the parts it
touches (``replace_parts``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.errors import AnalysisException

from salesmart.sources.schemas import (
    SALES_FACTS,
    SOURCE_SCHEMAS,
    SOURCE_TABLES,
    WAREHOUSE_DEFAULTS,
    WAREHOUSE_SCHEMAS,
)


# The column that names a row's part, and the orders in a part of a source table.
PART = "part"
ORDERS_IN_PART = 1_000_000


def month(date: Column | str) -> Column:
    """A date's month as a number such as 202501; 0 without a date."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0))


def order_part(order_number: str) -> Column:
    """The block of order numbers that an order is in; -1 without a number."""
    return F.coalesce(F.expr(f"{order_number} div {ORDERS_IN_PART}"), F.lit(-1))


def part_of(table: str) -> Column | None:
    """The part of a row of ``table``, or None for tables stored in one piece."""
    if table in ("order_headers", "orderdetails"):
        return order_part("orderNumber")
    if table == "dim_order_details" or table in SALES_FACTS:
        return month("date_key")
    return None


def source_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


EXTRACT_FORMATS = ("parquet", "csv", "json")


def read_source(
    spark: SparkSession,
    root: str,
    table: str,
    columns: Iterable[str] | None = None,
    fmt: str = "parquet",
    parts: Iterable[int] | None = None,
) -> DataFrame:
    """Read one operational extract with its declared schema.

    ``fmt`` is ``parquet`` (``<root>/<table>.parquet``), ``csv`` (with a header
    line, ``<root>/<table>.csv``) or ``json`` (JSON lines, ``<root>/<table>.json``).
    Columns an extract lacks read as NULL.  Selecting ``columns`` here lets
    Catalyst prune the scan to them.  With ``parts`` only those parts of a table stored in
    parts are read.
    """
    if fmt not in EXTRACT_FORMATS:
        raise ValueError(f"extract format must be one of {EXTRACT_FORMATS}")
    reader = spark.read.schema(SOURCE_SCHEMAS[table])
    if fmt == "parquet":
        df = reader.parquet(source_path(root, table))
    elif fmt == "csv":
        df = (
            reader.option("header", "true")
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(f"{root.rstrip('/')}/{table}.csv")
        )
    else:
        df = reader.option("mode", "PERMISSIVE").json(f"{root.rstrip('/')}/{table}.json")
    if parts is not None and PART in df.columns:
        df = df.where(F.col(PART).isin(list(parts)))
    elif parts is not None and not df.isEmpty():
        raise ValueError(f"{source_path(root, table)} is not stored in parts; write it with write_source")
    # A table stored in parts has a column more.
    return df.select(*(columns if columns is not None else SOURCE_SCHEMAS[table].names))


class Sources:
    """Lazy access to the eight source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SOURCE_SCHEMAS:
            raise AttributeError(table)
        return read_source(self.spark, self.root, table)

    def table(self, table: str) -> DataFrame:
        return read_source(self.spark, self.root, table)

    def all(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in SOURCE_TABLES}


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def read_table(spark: SparkSession, root: str, table: str, parts: Iterable[int] | None = None) -> DataFrame:
    """Read a stored warehouse table with its declared schema.

    With ``parts`` only those months of a table stored by month are read.
    """
    schema = WAREHOUSE_SCHEMAS.get(table)
    if schema is None:
        return spark.read.parquet(table_path(root, table))
    if part_of(table) is None:
        return spark.read.schema(schema).parquet(table_path(root, table))
    stored = spark.read.schema(StructType([*schema, StructField(PART, IntegerType())])).parquet(table_path(root, table))
    return (stored if parts is None else stored.where(F.col(PART).isin(list(parts)))).select(*schema.names)


def read_table_if_exists(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Read a stored warehouse table, or return None when it was never written."""
    try:
        df = read_table(spark, root, table)
        df.schema  # resolves the path now, so a missing table fails here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def write_table(df: DataFrame, root: str, table: str, mode: str = "overwrite") -> None:
    """Write a warehouse table as Parquet, by month if it is stored so.

    Rows are gathered by month first, a large month in several files, and sorted by
    ``date_key`` inside each file, so that reports on a date range skip row groups.
    """
    _write(df, table_path(root, table), table, mode)


def write_source(df: DataFrame, root: str, table: str) -> None:
    """Write a source table as Parquet, by blocks of order numbers if it is stored so."""
    _write(df, source_path(root, table), table, "overwrite")


def _write(df: DataFrame, path: str, table: str, mode: str, replaced: str = "static") -> None:
    part = part_of(table)
    if part is None:
        df.write.mode(mode).parquet(path)
        return
    sort = [PART, *(c for c in df.columns if c in ("date_key", "orderNumber"))]
    gathered = df.withColumn(PART, part).hint("rebalance", PART).sortWithinPartitions(*sort)
    gathered.write.mode(mode).option("partitionOverwriteMode", replaced).partitionBy(PART).parquet(path)


def replace_parts(df: DataFrame, path: str, table: str, parts: Iterable[int]) -> None:
    """Replace the named parts of the table stored at ``path`` by the rows of ``df``, which must lie in them.

    Other parts keep their files.  ``df`` must not read the table.  A replacement that was
    stopped is finished by repeating it.
    """
    _write(df, path, table, "overwrite", "dynamic")
    filled = {row[0] for row in df.select(part_of(table)).distinct().collect()}
    for part in sorted(set(parts) - filled):
        df.limit(0).write.mode("overwrite").parquet(f"{path}/{PART}={part}")


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], WAREHOUSE_SCHEMAS[table])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast and order columns to a warehouse table's declared schema.

    A column missing from ``df`` takes the table's declared default (0 for a
    fact measure, ``Healthy`` for the stock band) or else NULL of the declared
    type.  Columns that are present keep their values, NULLs included.
    """
    defaults = WAREHOUSE_DEFAULTS.get(table, {})
    cols = []
    for field in WAREHOUSE_SCHEMAS[table].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def create_tables(spark: SparkSession, root: str, schemas: dict) -> None:
    """Create (or empty) one table per schema under ``root``: a dropped and recreated database.

    Source tables are written at ``<root>/<name>.parquet`` and warehouse tables
    at ``<root>/<name>``, matching the readers above.
    """
    for name, schema in schemas.items():
        path = source_path(root, name) if schema is SOURCE_SCHEMAS.get(name) else table_path(root, name)
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def read_source_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    source_table: str | None = None,
) -> DataFrame:
    """Read one operational table from a database in ``num_partitions`` parallel range scans.

    The rows are split on a numeric ``partition_column`` (for example the
    order number) between the bounds, so each executor reads one slice; the
    result is cast to the declared schema.  ``source_table`` is the table's
    name in the database when it differs (the source system calls
    ``order_headers`` ``orders``).
    """
    df = spark.read.jdbc(
        url,
        source_table or table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[table].fields])
