"""Dashboard reports over the daily facts.

Every report takes one fact DataFrame (stored or computed on the fly) and a
``ReportParams``.  Filters are applied to the daily rows before they are
bucketed into periods, so a date range that cuts a quarter still labels the
rows with that quarter.  Date filters are plain comparisons on ``date_key``
and reach the Parquet scan of a stored fact as pushed filters.

Ordering: revenue descending (NULL last), ties broken by the group keys
ascending in column order, NULL first.  Top-k reports sort and limit, which
Spark plans as a bounded per-partition top-k (``TakeOrderedAndProject``)
rather than a full sort.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_range_filter, named_period_filter, period_label
from salesmart.functions.measures import as_total
from salesmart.operators.common import ordered

CITY_TOP = 15
PRODUCT_TOP = 8


@dataclass(frozen=True)
class ReportParams:
    """Parameters of the sales reports.

    ``view``: ``annual`` (default and fallback), ``semi`` or ``quarterly``.
    ``date_from``/``date_to``: inclusive ISO dates; the range applies only when
    both are given ("" and "0" count as absent).  ``country``: exact value, or
    ``all``/empty for no filter; it narrows city sales by the customer's country
    and office sales by the office's country, and no other report.
    ``named_period``/``period_year``: a named quarter, half or year (``Q1``..
    ``Q4``, ``H1``, ``H2``, ``Y``), optionally of one year.
    ``exact_country``: a country as stored, taken literally even when it reads
    ``all`` or is empty; it goes before ``country``.
    ``collation``: compare the country under a Spark collation such as
    ``UNICODE_CI_AI`` (case- and accent-insensitive) instead of exactly.
    """

    view: str = "annual"
    date_from: str | dt.date | None = None
    date_to: str | dt.date | None = None
    country: str | None = "all"
    named_period: str | None = None
    period_year: int | None = None
    collation: str | None = None
    exact_country: str | None = None

    def date_filters(self, d: Column) -> list[Column]:
        out = []
        for f in (
            date_range_filter(d, self.date_from, self.date_to),
            named_period_filter(d, self.named_period, self.period_year),
        ):
            if f is not None:
                out.append(f)
        return out

    def country_filter(self, c: Column) -> Column | None:
        if self.exact_country is not None:
            return c == F.lit(self.exact_country)
        if self.country is None or self.country in ("", "0", "all"):
            return None
        if self.collation:
            return F.collate(c, self.collation) == F.collate(F.lit(self.country), self.collation)
        return c == F.lit(self.country)


def _filtered(fact: DataFrame, params: ReportParams, use_country: bool) -> DataFrame:
    out = fact
    for f in params.date_filters(F.col("date_key")):
        out = out.where(f)
    if use_country:
        cf = params.country_filter(F.col("country"))
        if cf is not None:
            out = out.where(cf)
    return out


def city_sales(fact_city_sales: DataFrame, params: ReportParams = ReportParams(), limit: int = CITY_TOP) -> DataFrame:
    """Top city-periods by revenue, with order counts (the customer's city and country)."""
    rows = (
        _filtered(fact_city_sales, params, use_country=True)
        .groupBy("city", "country", period_label(F.col("date_key"), params.view).alias("period"))
        .agg(
            as_total(F.sum("total_revenue")).alias("revenue"),
            F.sum("order_count").cast("bigint").alias("orders"),
        )
    )
    return ordered(rows, "revenue", "city", "country", "period").limit(limit)


def productline_sales(fact_productline_sales: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Revenue and units per product line and period, all groups."""
    rows = (
        _filtered(fact_productline_sales, params, use_country=False)
        .groupBy("product_line", period_label(F.col("date_key"), params.view).alias("period"))
        .agg(
            as_total(F.sum("total_revenue")).alias("revenue"),
            F.sum("units_sold").cast("bigint").alias("units"),
        )
    )
    return ordered(rows, "revenue", "product_line", "period")


def product_sales(
    fact_product_sales: DataFrame, params: ReportParams = ReportParams(), limit: int = PRODUCT_TOP
) -> DataFrame:
    """Top product-name periods by revenue; products sharing a name and line merge."""
    rows = (
        _filtered(fact_product_sales, params, use_country=False)
        .groupBy(
            "product_name", "product_line", period_label(F.col("date_key"), params.view).alias("period")
        )
        .agg(
            as_total(F.sum("total_revenue")).alias("revenue"),
            F.sum("units_sold").cast("bigint").alias("units"),
        )
    )
    return ordered(rows, "revenue", "product_name", "product_line", "period").limit(limit)


def office_sales(fact_office_sales: DataFrame, params: ReportParams = ReportParams()) -> DataFrame:
    """Revenue, orders and customer-days per office and period, all groups.

    ``customers`` adds daily distinct counts, so it counts customer-days.
    """
    rows = (
        _filtered(fact_office_sales, params, use_country=True)
        .groupBy(
            "office_key", "city", "country", period_label(F.col("date_key"), params.view).alias("period")
        )
        .agg(
            as_total(F.sum("total_revenue")).alias("revenue"),
            F.sum("order_count").cast("bigint").alias("orders"),
            F.sum("customer_count").cast("bigint").alias("customers"),
        )
    )
    return ordered(rows, "revenue", "office_key", "city", "country", "period")


def stock_health(fact_stock_health: DataFrame) -> DataFrame:
    """The whole inventory, largest remaining stock first; never filtered."""
    cols = [c for c in fact_stock_health.columns if c != "fact_id"]
    return fact_stock_health.select(*cols).orderBy(
        F.col("remaining_stock").desc_nulls_last(), F.col("product_key").asc_nulls_first()
    )


def customer_countries(dim_customer: DataFrame) -> DataFrame:
    """Distinct non-null customer countries, compared exactly, in code-point order."""
    return (
        dim_customer.select("country")
        .where(F.col("country").isNotNull())
        .distinct()
        .orderBy("country")
    )


def order_date_bounds(lines: DataFrame) -> DataFrame:
    """First and last order-line date as ``yyyy-MM-dd`` text; empty strings when there are none."""
    agg = lines.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    return agg.select(
        F.coalesce(F.date_format("lo", "yyyy-MM-dd"), F.lit("")).alias("date_min"),
        F.coalesce(F.date_format("hi", "yyyy-MM-dd"), F.lit("")).alias("date_max"),
    )


def office_distinct_customers(
    fact_city_sales: DataFrame, dim_customer: DataFrame, dim_office: DataFrame, params: ReportParams = ReportParams()
) -> DataFrame:
    """Exact distinct buying customers per office and period, next to the customer-days of ``office_sales``.

    Customer-days are reduced to distinct (office, period, customer) before
    counting, so a customer active on many days counts once per period.
    Offices are reached through each customer's sales rep, as in the office
    fact; ``country`` filters on the office's country.
    """
    offices = dim_office.select(
        "office_key", F.col("city").alias("office_city"), F.col("country").alias("office_country")
    )
    days = _filtered(fact_city_sales.drop("country", "city"), params, use_country=False)
    rows = (
        days.join(
            dim_customer.select("customer_key", "office_key").where(F.col("office_key").isNotNull()), "customer_key"
        )
        .join(offices, "office_key")
        .select(
            "office_key",
            F.col("office_city").alias("city"),
            F.col("office_country").alias("country"),
            period_label(F.col("date_key"), params.view).alias("period"),
            "customer_key",
        )
    )
    cf = params.country_filter(F.col("country"))
    if cf is not None:
        rows = rows.where(cf)
    counted = rows.groupBy("office_key", "city", "country", "period").agg(
        F.count_distinct("customer_key").alias("customers")
    )
    return ordered(counted, "customers", "office_key", "city", "country", "period")
