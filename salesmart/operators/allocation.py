"""Stock handed out to orders, first come, first served."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.accounts import running_totals


def short_orders(dim_product: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders that can't be delivered in full, per product, if stock goes to the oldest orders first.

    An order gets what the orders before it leave of its quantity.  Missing or negative stock
    is none, and quantities of 0 or less neither take nor add any.
    """
    quantity = F.sum(F.coalesce("quantity_ordered", F.lit(0))).cast("long")
    orders = lines.groupBy("product_key", "order_number", "date_key").agg(quantity.alias("units_ordered"))
    queue = running_totals(orders.where("units_ordered > 0"), "product_key", ["date_key", "order_number"], "units_ordered")
    stock = F.greatest(F.coalesce("quantity_in_stock", F.lit(0)), F.lit(0))
    left = stock - (F.col("total") - F.col("units_ordered"))
    allocated = F.greatest(F.lit(0), F.least("units_ordered", left)).cast("long")
    return (
        queue.join(dim_product.select("product_key", "quantity_in_stock"), "product_key")
        .select("product_key", "order_number", "date_key", "units_ordered", allocated.alias("units_allocated"))
        .withColumn("units_short", F.col("units_ordered") - F.col("units_allocated"))
        .where("units_short > 0")
    )
