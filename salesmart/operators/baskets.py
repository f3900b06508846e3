"""Products that customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """How many orders hold each pair of products, and how much more often than by chance.

    ``lines`` are order lines as in ``dim_order_details``.  ``lift`` is 1 for products that
    meet as often as independent ones would.

    Each order's products are joined with each other and counted per pair before the shuffle:
    a task's memory holds counts per pair, not orders, so a product in most orders costs no
    more than others.  Lines that are already dealt out by order stay where they are.
    """
    known = dim_product.select("product_key").distinct()
    held = lines.select("order_number", "product_key").distinct().join(known, "product_key", "left_semi")
    per_product = held.groupBy("product_key").agg(F.count("*").alias("orders"))
    pairs = (
        held.withColumnRenamed("product_key", "product_a")
        .join(held.withColumnRenamed("product_key", "product_b"), "order_number")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(per_product.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    orders = held.agg(F.count_distinct("order_number")).first()[0]
    by_chance = (F.col("orders_a") * F.col("orders_b")).cast("double")
    lift = (F.col("orders_together") * F.lit(orders)).cast("double") / by_chance
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
