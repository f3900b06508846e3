"""Dimension builds: dates, products, customers, offices and the order-line table.

Each function takes source DataFrames (as read by ``salesmart.sources``) and
returns the dimension with warehouse column names and types.  Values are copied
unchanged: no trimming, case folding or defaulting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_attributes
from salesmart.sources.tables import conform


def dim_date(order_headers: DataFrame, payments: DataFrame | None = None) -> DataFrame:
    """One row per distinct non-null order or payment date, with calendar attributes.

    Dates come from orders whether or not they have lines.  No calendar is
    filled in: days with neither an order nor a payment are absent.
    """
    dates = order_headers.select(F.col("orderDate").alias("date_key"))
    if payments is not None:
        dates = dates.union(payments.select(F.col("paymentDate").alias("date_key")))
    dates = dates.where(F.col("date_key").isNotNull()).distinct()
    return dates_with_attributes(dates)


def dates_with_attributes(dates: DataFrame) -> DataFrame:
    """Add the calendar columns of the date dimension to a column of ``date_key``."""
    d = F.col("date_key")
    return conform(dates.select(d, *date_attributes(d)), "dim_date")


def dim_product(products: DataFrame) -> DataFrame:
    """Every product under warehouse names; products of unknown lines are kept."""
    return conform(
        products.select(
            F.col("productCode").alias("product_key"),
            F.col("productName").alias("product_name"),
            F.col("productLine").alias("product_line"),
            F.col("quantityInStock").alias("quantity_in_stock"),
            F.col("buyPrice").alias("buy_price"),
            F.col("MSRP").alias("msrp"),
        ),
        "dim_product",
    )


def _rep_offices(employees: DataFrame) -> DataFrame:
    return employees.select(
            F.col("employeeNumber").alias("_rep"), F.col("officeCode").alias("office_key")
        )


def dim_customer(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Every customer with city, country and the office of their sales rep.

    The office is the rep's, wherever the customer is.  It is NULL when the rep
    is NULL, matches no employee, or has no office.
    """
    c = customers.select(
        F.col("customerNumber").alias("customer_key"),
        F.col("customerName").alias("customer_name"),
        "city",
        "country",
        F.col("salesRepEmployeeNumber").alias("_rep"),
    )
    joined = c.join(_rep_offices(employees), "_rep", "left")
    return conform(joined, "dim_customer")


def customers_without_office(customers: DataFrame, employees: DataFrame) -> DataFrame:
    """Customers whose sales cannot be assigned to an office, with the reason.

    ``no_rep`` when the sales rep is NULL, ``rep_not_found`` when the rep is no
    employee, ``rep_without_office`` when the rep has no office.
    """
    reps = employees.select(
            F.col("employeeNumber").alias("_rep"),
            F.col("officeCode").alias("_office"),
            F.lit(True).alias("_found"),
        )
    c = customers.select(
        F.col("customerNumber").alias("customer_key"), F.col("salesRepEmployeeNumber").alias("_rep")
    )
    joined = c.join(reps, "_rep", "left")
    reason = (
        F.when(F.col("_rep").isNull(), F.lit("no_rep"))
        .when(F.col("_found").isNull(), F.lit("rep_not_found"))
        .when(F.col("_office").isNull(), F.lit("rep_without_office"))
    )
    return joined.select("customer_key", reason.alias("reason")).where(F.col("reason").isNotNull())


def dim_office(offices: DataFrame) -> DataFrame:
    """Every office with its city and country."""
    return conform(
        offices.select(F.col("officeCode").alias("office_key"), "city", "country"), "dim_office"
    )


def dim_order_details(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """Order lines flattened with their order's customer and date.

    The one join of two large tables: a shuffle join on the order number, which
    is unique among headers, so no key is hot on the header side; AQE splits
    skewed line partitions.  Repeated lines stay repeated, lines of unknown
    orders drop out, and order status is ignored.
    """
    headers = order_headers.select(
        F.col("orderNumber").alias("order_number"),
        F.col("customerNumber").alias("customer_key"),
        F.col("orderDate").alias("date_key"),
    )
    lines = orderdetails.select(
        F.col("orderNumber").alias("order_number"),
        F.col("productCode").alias("product_key"),
        F.col("quantityOrdered").alias("quantity_ordered"),
        F.col("priceEach").alias("price_each"),
    )
    return conform(lines.join(headers, "order_number", "inner"), "dim_order_details")


def missing_dates(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Rows of ``candidates`` whose ``date_key`` the existing date dimension lacks."""
    return candidates.join(existing.select("date_key"), "date_key", "left_anti")


def merge_customers(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch into the customer dimension: insert new keys, replace changed ones.

    Rows of ``existing`` whose key is not in ``changes`` are kept as they are.
    Merging the same batch again gives the same result.
    """
    kept = existing.join(changes.select("customer_key"), "customer_key", "left_anti")
    return conform(kept.unionByName(conform(changes, "dim_customer")), "dim_customer")
