"""Which office each customer belonged to, and when, so that past sales stay with their office.

The history has a row per customer and unbroken stretch of days with the same office.  Rows
that have ended are only ever added; those that still hold are kept apart as a snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import facts
from salesmart.sources.snapshots import read_snapshot, write_snapshot
from salesmart.sources.tables import read_table_if_exists, table_path

COLUMNS = ("customer_key", "office_key", "first_day", "last_day")


def _paths(warehouse_root: str) -> tuple[str, str]:
    folder = table_path(warehouse_root, "customer_history")
    return f"{folder}/ended", f"{folder}/open"


def customer_history(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """All rows: ``customer_key``, ``office_key``, ``first_day`` and ``last_day``.

    A null ``first_day`` is the beginning of time, a null ``last_day`` means until further notice.
    """
    ended, now = _paths(warehouse_root)
    ended = read_table_if_exists(spark, ended, "")
    now = read_snapshot(spark, now).select(*COLUMNS)
    return now if ended is None else now.unionByName(ended.select(*COLUMNS))


def update_customer_history(
    spark: SparkSession, warehouse_root: str, dim_customer: DataFrame, from_day: dt.date | None = None
) -> None:
    """Record the offices that customers have from ``from_day`` on (None: have always had).

    ``dim_customer`` may hold all customers or only some; the others keep their office.  A new
    sales rep in the same office adds no row.  Updates come in the order of their days: a row
    that begins later than ``from_day`` stays as it is.  Repeating an update, also after a
    stop, changes nothing more.
    """
    ended_path, open_path = _paths(warehouse_root)
    day = F.lit(from_day).cast("date")
    given = dim_customer.select("customer_key", F.col("office_key").alias("_office"), F.lit(True).alias("_given"))
    now = read_snapshot(spark, open_path)
    if now is None:
        now = spark.createDataFrame([], "customer_key long, office_key string, first_day date, last_day date")
    both = now.withColumn("_known", F.lit(True)).join(given, "customer_key", "full")
    new = F.col("_known").isNull()
    later = F.coalesce(F.col("first_day") > day, F.lit(from_day is None))
    moved = F.col("_known") & F.col("_given") & ~F.col("office_key").eqNullSafe(F.col("_office")) & ~later
    moved = F.coalesce(moved, F.lit(False))
    # A row that would end before it begins is replaced instead.
    ends = moved & ~F.col("first_day").eqNullSafe(day)
    ended = both.where(ends).select("customer_key", "office_key", "first_day", F.date_sub(day, 1).alias("last_day"))
    stored = read_table_if_exists(spark, ended_path, "")
    if stored is not None:
        # Those that a stopped update has added already.
        ended = ended.join(stored.where(F.col("last_day") == F.date_sub(day, 1)), ["customer_key", "last_day"], "left_anti")
    ended.select(*COLUMNS).write.mode("append").parquet(ended_path)
    change = new | moved
    write_snapshot(
        both.select(
            "customer_key",
            F.when(change, F.col("_office")).otherwise(F.col("office_key")).alias("office_key"),
            F.when(change, day).otherwise(F.col("first_day")).alias("first_day"),
            F.lit(None).cast("date").alias("last_day"),
        ),
        open_path,
    )


def office_sales_as_sold(orders: DataFrame, history: DataFrame, dim_customer: DataFrame, dim_office: DataFrame) -> DataFrame:
    """Daily revenue, orders and customers per office, by the office each customer had that day.

    ``orders`` is as ``facts.order_totals`` gives it.  Orders are summed per customer and day
    before they meet the history, which has a few rows per customer.  Sales without a date go
    to the customer's latest office.
    """
    daily = facts.customer_daily_from_orders(orders, dim_customer).drop("office_key")
    history = history.withColumnRenamed("customer_key", "_customer")
    day = F.col("date_key")
    within = (F.col("first_day").isNull() | (day >= F.col("first_day"))) & (
        F.col("last_day").isNull() | (day <= F.col("last_day"))
    )
    holds = F.when(day.isNull(), F.col("last_day").isNull()).otherwise(within)
    sold = daily.join(history, (F.col("customer_key") == F.col("_customer")) & holds)
    return facts.office_sales_from_customer_daily(sold, dim_office)
