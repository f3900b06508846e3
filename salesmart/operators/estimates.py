"""Approximate distinct counts and quantiles for dashboard-scale questions.

These use Spark's mergeable sketches: ``approx_count_distinct`` (HyperLogLog++)
and ``percentile_approx`` (a quantile summary).  Each map task builds one small
sketch per group and only the sketches are shuffled, so the final aggregation
does not grow with the number of distinct values.  Orders are first reduced to
distinct customer-periods, so a hot customer cannot skew the customer join.
Groups themselves are exact; only the measures are estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import period_label
from salesmart.operators.facts import order_sums

# Relative standard deviation of the distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketches: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def ordered_with_lines(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """Order headers that have at least one line (a semi-join on distinct order numbers)."""
    with_lines = orderdetails.select("orderNumber").distinct()
    return order_headers.join(with_lines, "orderNumber", "left_semi")


def buyer_periods(order_headers: DataFrame, orderdetails: DataFrame, view: str) -> DataFrame:
    """Distinct (customer, period) pairs of orders with lines.

    Reducing orders to one row per customer and period before any join means
    a customer with a huge share of the orders contributes one row per period,
    so the following join with customers cannot skew on it.
    """
    orders = ordered_with_lines(order_headers.select("orderNumber", "orderDate", "customerNumber"), orderdetails)
    return orders.select("customerNumber", period_label(F.col("orderDate"), view).alias("period")).distinct()


def country_buyers(customers: DataFrame, order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per customer country and quarter."""
    pairs = buyer_periods(order_headers, orderdetails, "quarterly")
    joined = pairs.join(customers.select("customerNumber", "country"), "customerNumber")
    return joined.groupBy("country", "period").agg(
        F.approx_count_distinct("customerNumber", DISTINCT_RSD).cast("double").alias("buyers_est")
    )


def office_customers(
    dim_customer: DataFrame, dim_office: DataFrame, order_headers: DataFrame, orderdetails: DataFrame
) -> DataFrame:
    """Estimated distinct buying customers per office and year (office via the customer's rep)."""
    pairs = buyer_periods(order_headers, orderdetails, "annual")
    cust = dim_customer.select(F.col("customer_key").alias("customerNumber"), "office_key").where(
        F.col("office_key").isNotNull()
    )
    offices = dim_office.select("office_key")
    joined = pairs.join(cust, "customerNumber").join(offices, "office_key")
    return joined.groupBy("office_key", "period").agg(
        F.approx_count_distinct("customerNumber", DISTINCT_RSD).cast("double").alias("customers_est")
    )


def order_value_quantiles(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile order value per order year.

    Order values are exact sums of their lines, taken before the headers are
    joined; the quantiles per year come from mergeable quantile summaries.
    """
    years = order_headers.select("orderNumber", F.year("orderDate").alias("year"))
    values = (
        order_sums(orderdetails)
        .join(years, "orderNumber")
        .groupBy("orderNumber", "year")
        .agg(F.sum("_sum").alias("value"))
        .where(F.col("value").isNotNull() & F.col("year").isNotNull())
    )
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.groupBy("year").agg(q.alias("q")).select(
        F.col("year").cast("int"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
