"""Data-quality checks over the source tables.

Parquet enforces no keys, so every declared constraint and every stated data
rule is a job that returns its violations.  Checks report; they never change
or stop anything.  Comparisons are exact: case and spaces count.

Scaling notes:

* Key checks are one ``groupBy(key).count()`` per table; partial aggregation
  makes a massively repeated key cheap.
* Reference checks first reduce the child column to distinct values with their
  row counts, then anti-join against the parent keys, so the join sees one row
  per value however skewed the child is.
* How checks join products, a small reference table, is left to Spark's size estimates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import as_total, line_amount, linked_order_number
from salesmart.sources.schemas import (
    SOURCE_KEYS,
    SOURCE_LENGTHS,
    SOURCE_NON_NEGATIVE,
    SOURCE_REFERENCES,
    SOURCE_TABLES,
)


def _any_null(cols) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def duplicate_keys(table: DataFrame, key: tuple[str, ...] | list[str]) -> DataFrame:
    """Key values on more than one row, or with a NULL in any key column, with their row count ``n``.

    NULLs compare equal for grouping, so all rows with the same partial key form one group.
    """
    counts = table.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") > 1) | _any_null(key))


def key_health(table: DataFrame, key: tuple[str, ...] | list[str]) -> DataFrame:
    """One row: repeated non-null keys, surplus rows beyond one per key, and rows with a NULL key."""
    counts = table.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).withColumn("_null", _any_null(key))
    clean = ~F.col("_null")
    return counts.agg(
        F.coalesce(F.sum(F.when(clean & (F.col("n") > 1), 1)), F.lit(0)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(clean, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("surplus_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    )


def primary_key_summary(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Key health of all eight source tables, one row each."""
    parts = [
        key_health(sources[t].select(*SOURCE_KEYS[t]), SOURCE_KEYS[t]).select(
            F.lit(t).alias("table_name"), "duplicate_keys", "surplus_rows", "null_keys"
        )
        for t in SOURCE_TABLES
    ]
    return _stack(parts)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null child values that match no parent key, with their row counts ``n``."""
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return values.join(keys, column, "left_anti")


def foreign_key_summary(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan rows and orphan values for each of the seven declared references."""
    parts = []
    for child, column, parent, parent_column in SOURCE_REFERENCES:
        found = orphans(sources[child].select(column), column, sources[parent].select(parent_column), parent_column)
        parts.append(
            found.agg(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).cast("bigint").alias("orphan_values"),
            )
        )
    return _stack(parts)


def orphan_order_lines(orderdetails: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose order or product is missing, with ``missing`` = order, product or both.

    The orphan order numbers and product codes are found first (distinct values
    anti-joined with their parents); the line table is then joined only with
    those small sets.
    """
    lost_orders = orphans(
        orderdetails.select("orderNumber"), "orderNumber", order_headers.select("orderNumber"), "orderNumber"
    ).select("orderNumber", F.lit(True).alias("_no_order"))
    lost_products = orphans(
        orderdetails.select("productCode"), "productCode", products.select("productCode"), "productCode"
    ).select("productCode", F.lit(True).alias("_no_product"))
    flagged = orderdetails.join(lost_orders, "orderNumber", "left").join(
        lost_products, "productCode", "left"
    )
    missing = (
        F.when(F.col("_no_order") & F.col("_no_product"), F.lit("both"))
        .when(F.col("_no_order"), F.lit("order"))
        .when(F.col("_no_product"), F.lit("product"))
    )
    return flagged.where(missing.isNotNull()).select(
        "orderNumber", "productCode", "quantityOrdered", "priceEach", "orderLineNumber", missing.alias("missing")
    )


def column_rule_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Values longer than their declared length (``too_long``) or below zero (``negative``).

    One aggregate pass per table counts every rule at once; the counts are then
    unpivoted and zero counts dropped.  NULLs break neither rule.
    """
    parts = []
    for table in SOURCE_TABLES:
        checks: list[tuple[str, str, F.Column]] = []
        for column, limit in SOURCE_LENGTHS.get(table, {}).items():
            checks.append((column, "too_long", F.length(F.col(column)) > limit))
        for column in SOURCE_NON_NEGATIVE.get(table, ()):
            checks.append((column, "negative", F.col(column) < 0))
        if not checks:
            continue
        counts = sources[table].agg(
            *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
        )
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"c{i}").alias("n"))
                        for i, (col, rule, _) in enumerate(checks)
                    ]
                )
            ).alias("r")
        ).select(F.lit(table).alias("table_name"), "r.column_name", "r.rule", F.col("r.n").cast("bigint").alias("n"))
        parts.append(stacked)
    return _stack(parts).where(F.col("n") > 0)


def price_band_violations(orderdetails: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines sold below the product's buy price or above its list price (both ends allowed)."""
    p = products.select("productCode", "buyPrice", "MSRP")
    lines = orderdetails.select("orderNumber", "productCode", "priceEach")
    joined = lines.join(p, "productCode", "inner")
    known = F.col("priceEach").isNotNull() & F.col("buyPrice").isNotNull() & F.col("MSRP").isNotNull()
    outside = (F.col("priceEach") < F.col("buyPrice")) | (F.col("priceEach") > F.col("MSRP"))
    return joined.where(known & outside).select(
        "orderNumber", "productCode", "priceEach", "buyPrice", "MSRP"
    )


def multi_price_products(orderdetails: DataFrame) -> DataFrame:
    """Products whose lines carry more than one distinct non-null unit price."""
    return (
        orderdetails.groupBy("productCode")
        .agg(F.count_distinct("priceEach").alias("n_prices"))
        .where(F.col("n_prices") > 1)
    )


def order_payment_totals(orderdetails: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: expected total of its lines and total paid by payments linked to it.

    Lines and payments are each reduced to one row per order before a full
    outer join, so the join never sees more than one row per order and side.
    """
    expected = orderdetails.groupBy("orderNumber").agg(
        as_total(F.sum(line_amount("quantityOrdered", "priceEach"))).alias("expected")
    )
    paid = (
        payments.select(linked_order_number(F.col("checkNumber")).alias("orderNumber"), "amount")
        .where(F.col("orderNumber").isNotNull())
        .groupBy("orderNumber")
        .agg(as_total(F.sum("amount")).alias("paid"))
    )
    return expected.join(paid, "orderNumber", "full")


def payment_amount_mismatches(orderdetails: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose linked payments do not add up to their line total (NULL counts as a value)."""
    totals = order_payment_totals(orderdetails, payments)
    return totals.where(~F.col("expected").eqNullSafe(F.col("paid"))).select("orderNumber", "expected", "paid")


def payment_date_mismatches(order_headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments linked to an existing order whose date differs from the order date."""
    linked = payments.select(
        linked_order_number(F.col("checkNumber")).alias("orderNumber"), "paymentDate"
    ).where(F.col("orderNumber").isNotNull())
    joined = linked.join(order_headers.select("orderNumber", "orderDate"), "orderNumber", "inner")
    return joined.where(~F.col("paymentDate").eqNullSafe(F.col("orderDate"))).select(
        "orderNumber", "orderDate", "paymentDate"
    )


def late_payments(
    order_headers: DataFrame, payments: DataFrame, dim_customer: DataFrame, dim_office: DataFrame
) -> DataFrame:
    """Payments dated after the order they pay, per office and year of the order.

    A payment is linked to its order by check number; the office is the one
    of the order's customer (through the customer's sales rep).  Per office and
    year: late payments, their amount, and the longest delay in days.  Orders
    of customers without a known office are left out.
    """
    linked = payments.select(
        linked_order_number(F.col("checkNumber")).alias("orderNumber"), "paymentDate", "amount"
    ).where(F.col("orderNumber").isNotNull())
    orders = order_headers.select("orderNumber", "orderDate", F.col("customerNumber").alias("customer_key"))
    late = linked.join(orders, "orderNumber").where(F.col("paymentDate") > F.col("orderDate"))
    offices = dim_office.select("office_key")
    placed = late.join(dim_customer.select("customer_key", "office_key"), "customer_key").join(offices, "office_key")
    out = placed.groupBy("office_key", F.year("orderDate").cast("string").alias("period")).agg(
        F.count(F.lit(1)).alias("late_payments"),
        as_total(F.sum("amount")).alias("late_amount"),
        F.max(F.datediff("paymentDate", "orderDate")).cast("int").alias("max_delay_days"),
    )
    return out.orderBy(F.col("office_key").asc_nulls_first(), F.col("period").asc_nulls_first())


def unpaid_orders(
    order_headers: DataFrame,
    orderdetails: DataFrame,
    payments: DataFrame,
    dim_customer: DataFrame,
    dim_office: DataFrame,
) -> DataFrame:
    """Orders with lines but no linked payment, per office and year of the order.

    Line totals are reduced to one row per order and payments to their distinct
    linked order numbers before the anti-join, so neither side can be skewed by
    repeated rows.  The office is the one of the order's customer; orders of
    customers without a known office are left out.
    """
    totals = orderdetails.groupBy("orderNumber").agg(F.sum(line_amount("quantityOrdered", "priceEach")).alias("value"))
    paid = (
        payments.select(linked_order_number(F.col("checkNumber")).alias("orderNumber"))
        .where(F.col("orderNumber").isNotNull())
        .distinct()
    )
    unpaid = totals.join(paid, "orderNumber", "left_anti")
    orders = order_headers.select("orderNumber", "orderDate", F.col("customerNumber").alias("customer_key"))
    offices = dim_office.select("office_key")
    placed = (
        unpaid.join(orders, "orderNumber")
        .join(dim_customer.select("customer_key", "office_key"), "customer_key")
        .join(offices, "office_key")
    )
    out = placed.groupBy("office_key", F.year("orderDate").cast("string").alias("period")).agg(
        F.count(F.lit(1)).alias("unpaid_orders"),
        as_total(F.sum("value")).alias("unpaid_value"),
    )
    return out.orderBy(F.col("office_key").asc_nulls_first(), F.col("period").asc_nulls_first())


def source_audit(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Key and reference violations of all source tables as (table_name, rule, column_name, n)."""
    parts = []
    for table in SOURCE_TABLES:
        key = SOURCE_KEYS[table]
        health = key_health(sources[table].select(*key), key)
        parts.append(
            health.select(
                F.explode(
                    F.array(
                        F.struct(F.lit("duplicate_key").alias("rule"), F.col("duplicate_keys").alias("n")),
                        F.struct(F.lit("null_key").alias("rule"), F.col("null_keys").alias("n")),
                    )
                ).alias("r")
            ).select(
                F.lit(table).alias("table_name"), "r.rule", F.lit(",".join(key)).alias("column_name"), "r.n"
            )
        )
    for child, column, parent, parent_column in SOURCE_REFERENCES:
        found = orphans(sources[child].select(column), column, sources[parent].select(parent_column), parent_column)
        parts.append(
            found.agg(
                F.lit(child).alias("table_name"),
                F.lit("orphan").alias("rule"),
                F.lit(column).alias("column_name"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
            )
        )
    return _stack(parts).where(F.col("n") > 0)


def data_rules_counts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of the four stated data rules, always four rows."""
    s = sources
    parts = [
        price_band_violations(s["orderdetails"], s["products"]).agg(
            F.lit("price_band").alias("rule"), F.count(F.lit(1)).alias("violations")
        ),
        multi_price_products(s["orderdetails"]).agg(
            F.lit("single_price").alias("rule"), F.count(F.lit(1)).alias("violations")
        ),
        payment_amount_mismatches(s["orderdetails"], s["payments"]).agg(
            F.lit("payment_amount").alias("rule"), F.count(F.lit(1)).alias("violations")
        ),
        payment_date_mismatches(s["order_headers"], s["payments"]).agg(
            F.lit("payment_date").alias("rule"), F.count(F.lit(1)).alias("violations")
        ),
    ]
    return _stack(parts).select("rule", F.col("violations").cast("bigint"))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_column_checks(df: DataFrame) -> list[tuple[str, str, F.Column]]:
    """(column, rule, count expression) for the column rules of one dimension.

    ``null`` counts rows with a NULL in the column; ``too_long`` counts values
    longer than the declared length of columns that have one.
    """
    from salesmart.sources.schemas import DIMENSION_LENGTHS

    checks: list[tuple[str, str, F.Column]] = []
    for column in df.columns:
        checks.append((column, "null", F.count_if(F.col(column).isNull())))
        if column in DIMENSION_LENGTHS:
            too_long = F.coalesce(F.length(F.col(column)) > DIMENSION_LENGTHS[column], F.lit(False))
            checks.append((column, "too_long", F.count_if(too_long)))
    return checks


def dimension_violations(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of the warehouse's own constraints on built dimensions, before they are written.

    Rules: ``duplicate_key`` (distinct non-null key values on more than one
    row) on each dimension key, ``null`` (rows with a NULL) on every column, and
    ``too_long`` (values longer than the declared length) on the text columns
    that have one.  One aggregate pass per table, plus one grouping per key.
    """
    from salesmart.sources.schemas import DIMENSION_KEYS

    parts = []
    for table, df in dimensions.items():
        checks = dimension_column_checks(df)
        counts = df.agg(*[expr.alias(f"c{i}") for i, (_, _, expr) in enumerate(checks)])
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"c{i}").alias("n"))
                            for i, (c, r, _) in enumerate(checks)
                        ]
                    )
                ).alias("x")
            ).select(
                F.lit(table).alias("table_name"), "x.column_name", "x.rule", F.col("x.n").cast("bigint").alias("n")
            )
        )
        key = DIMENSION_KEYS.get(table)
        if key is not None:
            parts.append(
                key_health(df.select(key), [key]).select(
                    F.lit(table).alias("table_name"),
                    F.lit(key).alias("column_name"),
                    F.lit("duplicate_key").alias("rule"),
                    F.col("duplicate_keys").alias("n"),
                )
            )
    return _stack(parts).where(F.col("n") > 0)
