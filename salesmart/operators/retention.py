"""Whether new customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import period_label
from salesmart.functions.measures import as_total


def customer_retention(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per quarter of customers' first order and later quarter: how many order then, and for how much.

    ``share`` is their part of all customers that began in the same quarter.  Lines are summed
    per customer and quarter first, which leaves a customer a few rows.
    """
    amount = F.coalesce("quantity_ordered", F.lit(0)) * F.coalesce("price_each", F.lit(0))
    known = dim_customer.select("customer_key").distinct()
    quarters = (
        lines.where("date_key IS NOT NULL")
        .groupBy("customer_key", F.trunc("date_key", "quarter").alias("quarter"))
        .agg(F.sum(amount).alias("revenue"))
        .join(known, "customer_key", "left_semi")
    )
    # A customer's quarters are gathered once, which also finds the first.
    first = F.min("quarter").over(Window.partitionBy("customer_key"))
    periods = quarters.withColumn("first", first).groupBy("first", "quarter").agg(
        F.count("*").alias("customers"), as_total(F.sum("revenue")).alias("revenue")
    )
    began = F.max(F.when(F.col("first") == F.col("quarter"), F.col("customers"))).over(Window.partitionBy("first"))
    return periods.withColumn("began", began).select(
        period_label(F.col("first"), "quarterly").alias("first_period"),
        period_label(F.col("quarter"), "quarterly").alias("period"),
        "customers",
        (F.col("customers") / F.col("began")).alias("share"),
        "revenue",
    )
