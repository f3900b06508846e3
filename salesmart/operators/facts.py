"""Fact builds: stock health and the four daily sales facts.

``lines`` is the atomic order-line table (``dim_order_details``).  Revenue is
always the exact sum of quantity x unit price.

Plan shape, chosen for very large line tables:

* Lines are aggregated to the fact grain *before* any dimension join, so joins
  see one row per group instead of one per line, and a hot product or customer
  is absorbed by map-side partial aggregation instead of skewing a join.
* The customer-daily aggregate (date, customer) is built once; the office fact
  is rolled up from it, so distinct customers per office-day are a plain row
  count and no query needs two distinct aggregates (which Spark would expand).
* The product-line fact is rolled up from the product-daily aggregate.
* The kind of each join is left to Spark's size estimates and AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import as_total, line_amount, stock_status
from salesmart.sources.tables import conform


def amount() -> F.Column:
    """Exact revenue of one order line."""
    return line_amount("quantity_ordered", "price_each")


def stock_health(dim_product: DataFrame, lines: DataFrame) -> DataFrame:
    """Stock health per product: units ever ordered, remaining stock, value at cost, band.

    Every product appears, sold or not.  Remainders may be negative and are not
    clamped.  A NULL stock or price gives NULL in what depends on it.
    """
    ordered = lines.groupBy("product_key").agg(F.sum("quantity_ordered").alias("units"))
    return stock_health_from_totals(dim_product, ordered)


def stock_health_from_totals(dim_product: DataFrame, ordered: DataFrame) -> DataFrame:
    """Stock health from units ordered per product (``product_key``, ``units``)."""
    p = dim_product.join(ordered.select("product_key", F.col("units").alias("_ordered")), "product_key", "left")
    total = F.coalesce(F.col("_ordered"), F.lit(0)).cast("bigint")
    remaining = F.col("quantity_in_stock").cast("bigint") - total
    return conform(
        p.select(
            *dim_product.columns,
            total.alias("total_ordered"),
            remaining.alias("remaining_stock"),
            as_total(remaining * F.col("buy_price")).alias("remaining_value"),
            stock_status(remaining, F.col("quantity_in_stock")).alias("status"),
        ),
        "fact_stock_health",
    )


def order_sums(orderdetails: DataFrame) -> DataFrame:
    """Revenue of each order's lines as ``_sum``."""
    return orderdetails.groupBy("orderNumber").agg(F.sum(line_amount("quantityOrdered", "priceEach")).alias("_sum"))


def order_totals(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """Revenue of each order that has lines, with its date and customer, from the source tables.

    Lines are summed before they meet the headers, so an order with a large
    share of all lines is reduced on the map side and joins as one row.
    """
    headers = order_headers.select(
        "orderNumber", F.col("orderDate").alias("date_key"), F.col("customerNumber").alias("customer_key")
    )
    # A repeated header repeats its order's revenue, but is one order.
    return (
        order_sums(orderdetails)
        .join(headers, "orderNumber")
        .groupBy(F.col("orderNumber").alias("order_number"), "date_key", "customer_key")
        .agg(F.sum("_sum").alias("revenue"))
    )


def customer_daily(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue and distinct orders per date and known customer, from stored order lines."""
    per_order = lines.groupBy("order_number", "date_key", "customer_key").agg(F.sum(amount()).alias("revenue"))
    return customer_daily_from_orders(per_order, dim_customer)


def customer_daily_from_orders(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue and distinct orders per date and known customer, with the customer's place and office.

    ``orders`` has one row per order, date and customer, so the distinct order
    count is a plain row count.  Days are aggregated partially on the map side,
    which absorbs a customer with a huge share of the orders.
    """
    daily = orders.groupBy("date_key", "customer_key").agg(
        as_total(F.sum("revenue")).alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
    )
    customers = dim_customer.select("customer_key", "city", "country", "office_key")
    return daily.join(customers, "customer_key", "inner")


def city_sales(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Daily revenue and order count per customer, tagged with the customer's city and country."""
    return city_sales_from_customer_daily(customer_daily(lines, dim_customer))


def city_sales_from_customer_daily(daily: DataFrame) -> DataFrame:
    """The columns of customer-days that the city fact keeps."""
    return conform(daily, "fact_city_sales").drop("fact_id")


def office_sales_from_customer_daily(daily: DataFrame, dim_office: DataFrame) -> DataFrame:
    """Roll customer-days up to office-days through each customer's office.

    ``customer_count`` counts customer-day rows, which equals the distinct
    customers of the office on that day, because ``daily`` has one row per
    date and customer.  ``order_count`` adds per-customer distinct orders,
    which is exact because an order belongs to one customer.
    """
    offices = dim_office.select("office_key", F.col("city").alias("_city"), F.col("country").alias("_country"))
    rolled = (
        daily.where(F.col("office_key").isNotNull())
        .groupBy("date_key", "office_key")
        .agg(
            as_total(F.sum("total_revenue")).alias("total_revenue"),
            F.sum("order_count").alias("order_count"),
            F.count(F.lit(1)).alias("customer_count"),
        )
    )
    joined = rolled.join(offices, "office_key", "inner")
    return conform(
        joined.select(
            "date_key",
            "office_key",
            F.col("_city").alias("city"),
            F.col("_country").alias("country"),
            "total_revenue",
            "order_count",
            "customer_count",
        ),
        "fact_office_sales",
    ).drop("fact_id")


def office_sales(lines: DataFrame, dim_customer: DataFrame, dim_office: DataFrame) -> DataFrame:
    """Daily revenue, orders and customers per office, reached through each customer's rep."""
    return office_sales_from_customer_daily(customer_daily(lines, dim_customer), dim_office)


def product_sales(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Daily revenue and units per known product, with its name and line."""
    daily = lines.groupBy("date_key", "product_key").agg(
        as_total(F.sum(amount())).alias("total_revenue"),
        F.sum("quantity_ordered").cast("bigint").alias("units_sold"),
    )
    products = dim_product.select("product_key", "product_name", "product_line")
    return conform(daily.join(products, "product_key", "inner"), "fact_product_sales").drop("fact_id")


def productline_sales_from_product_sales(product_daily: DataFrame) -> DataFrame:
    """Roll product-days up to product-line-days (a NULL line is its own group)."""
    rolled = product_daily.groupBy("date_key", "product_line").agg(
        as_total(F.sum("total_revenue")).alias("total_revenue"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
    )
    return conform(rolled, "fact_productline_sales").drop("fact_id")


def productline_sales(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Daily revenue and units per product line."""
    return productline_sales_from_product_sales(product_sales(lines, dim_product))


# fact_id = (day number + DAY_OFFSET) * ID_SPAN + bucket * BUCKET_SPAN + rank within (day, bucket).
DAY_OFFSET = 1_000_000
ID_SPAN = 1_000_000_000_000
ID_BUCKETS = 1024
BUCKET_SPAN = ID_SPAN // ID_BUCKETS


def day_base(date_key: F.Column) -> F.Column:
    """First fact id of a day's block: positive, and 0 for rows without a date."""
    days = F.datediff(date_key, F.lit("1970-01-01").cast("date")) + F.lit(DAY_OFFSET)
    return F.coalesce(days.cast("bigint"), F.lit(0).cast("bigint")) * F.lit(ID_SPAN)


def id_bucket(grain: tuple[str, ...] | list[str]) -> F.Column:
    """The sub-block of its day's ids that a row belongs to."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in grain if c != "date_key"]), F.lit(ID_BUCKETS))


def with_fact_ids(df: DataFrame, grain: tuple[str, ...] | list[str], stored: DataFrame | None = None) -> DataFrame:
    """Give every row of a daily fact a unique positive ``fact_id``.

    Each day owns a block of ids, split into ``ID_BUCKETS`` sub-blocks by a
    hash of the rest of the grain; a row's id is its sub-block base plus its
    rank there.  The numbering is deterministic, so rebuilding the same fact
    gives the same ids, and the ranking window is partitioned by day and
    bucket, so even a day holding a large share of the rows is spread over
    many tasks (no single-partition ranking).

    With ``stored``, rows of the same fact that have ids, numbers go on after
    the largest stored one of the day and bucket.
    """
    order = [F.col(c).asc_nulls_first() for c in grain if c != "date_key"]
    w = Window.partitionBy("date_key", "_bucket").orderBy(*order)
    df = df.withColumn("_bucket", id_bucket(grain))
    start = day_base(F.col("date_key")) + F.col("_bucket") * F.lit(BUCKET_SPAN)
    if stored is not None:
        last = stored.groupBy(F.col("date_key").alias("_day"), id_bucket(grain).alias("_of")).agg(F.max("fact_id").alias("_last"))
        df = df.join(last, F.col("date_key").eqNullSafe(F.col("_day")) & (F.col("_bucket") == F.col("_of")), "left")
        start = F.coalesce("_last", start)
    ident = start + F.row_number().over(w)
    hidden = ("fact_id", "_bucket", "_day", "_of", "_last")
    return df.select(ident.cast("bigint").alias("fact_id"), *[c for c in df.columns if c not in hidden])


def stock_status_summary(stock: DataFrame) -> DataFrame:
    """Products, remaining units and remaining value at cost per product line and band."""
    return stock.groupBy("product_line", "status").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("remaining_stock").cast("bigint").alias("remaining_stock"),
        as_total(F.sum("remaining_value")).alias("remaining_value"),
    )


def revenue_reconciliation(
    lines: DataFrame,
    city: DataFrame,
    productline: DataFrame,
    product: DataFrame,
    office: DataFrame,
    stock: DataFrame,
) -> DataFrame:
    """Revenue, units and orders per table, so losses between them stand out.

    Each input is reduced to one row by a global aggregate; the six rows are
    then stacked.  Sums over no rows are 0.
    """

    def zero(c: F.Column) -> F.Column:
        return F.coalesce(c, F.lit(0))

    def row(name: str, df: DataFrame, revenue, units, orders) -> DataFrame:
        none_dec = F.lit(None).cast("decimal(18,2)")
        none_int = F.lit(None).cast("bigint")
        return df.agg(
            F.lit(name).alias("table_name"),
            (as_total(zero(revenue)) if revenue is not None else none_dec).alias("revenue"),
            (zero(units).cast("bigint") if units is not None else none_int).alias("units"),
            (zero(orders).cast("bigint") if orders is not None else none_int).alias("orders"),
        )

    parts = [
        row(
            "dim_order_details",
            lines,
            F.sum(amount()),
            F.sum("quantity_ordered"),
            F.count_distinct("order_number"),
        ),
        row("fact_city_sales", city, F.sum("total_revenue"), None, F.sum("order_count")),
        row("fact_productline_sales", productline, F.sum("total_revenue"), F.sum("units_sold"), None),
        row("fact_product_sales", product, F.sum("total_revenue"), F.sum("units_sold"), None),
        row("fact_office_sales", office, F.sum("total_revenue"), None, F.sum("order_count")),
        row("fact_stock_health", stock, None, F.sum("total_ordered"), None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
