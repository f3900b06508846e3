"""Orders and payments of each customer: statements, debts, and payments that name no order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import as_total, linked_order_number
from salesmart.session import work_dir


def _or_zero(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0))


def order_values(order_headers: DataFrame, orderdetails: DataFrame) -> DataFrame:
    """Each order that has lines, with their ``total``; missing quantities and prices count as 0."""
    value = _or_zero("quantityOrdered") * _or_zero("priceEach")
    totals = orderdetails.groupBy("orderNumber").agg(as_total(F.sum(value)).alias("total"))
    return order_headers.select("orderNumber", "customerNumber", "orderDate").join(totals, "orderNumber")


def match_unlinked_payments(order_headers: DataFrame, orderdetails: DataFrame, payments: DataFrame) -> DataFrame:
    """The order behind each payment whose check number names none.

    A payment matches an unpaid order of the same customer with the same total, if neither has
    another to match: then it is ``matched``; without such an order ``unmatched``, else
    ``ambiguous``.  Both sides are counted per customer and amount, so that no pairs are listed
    however many orders and payments are alike.
    """
    payments = payments.distinct().withColumn("_order", linked_order_number(F.col("checkNumber")))
    known = order_headers.select(F.col("orderNumber").alias("_order")).distinct()
    paid = known.join(payments.select("_order"), "_order", "left_semi").withColumnRenamed("_order", "orderNumber")
    unpaid = order_values(order_headers, orderdetails).join(paid, "orderNumber", "left_anti")
    orders = unpaid.groupBy("customerNumber", F.col("total").alias("amount")).agg(
        F.count("*").alias("_orders"), F.min("orderNumber").alias("orderNumber")
    )
    open_payments = payments.join(known, "_order", "left_anti").drop("_order")
    rivals = open_payments.groupBy("customerNumber", "amount").agg(F.count("*").alias("_payments"))
    alike = orders.join(rivals, ["customerNumber", "amount"])
    status = (
        F.when(F.col("_orders").isNull(), "unmatched")
        .when((F.col("_orders") == 1) & (F.col("_payments") == 1), "matched")
        .otherwise("ambiguous")
    )
    return open_payments.join(alike, ["customerNumber", "amount"], "left").select(
        *payments.drop("_order").columns,
        F.when(status == "matched", F.col("orderNumber")).alias("orderNumber"),
        status.alias("match_status"),
    )


def running_totals(df: DataFrame, key: str, order: list[str], amount: str) -> DataFrame:
    """Number the rows of each ``key`` from 1 in the given order, with the running sum of ``amount``.

    Adds ``number`` and ``total``.  Rows are sorted over all tasks by key and order, so that a
    key with a large share of them spans many tasks; each task then adds up its own rows, and
    what the tasks before it hold of the same key is added on.
    """
    path = work_dir(df.sparkSession, "running-totals")
    ordered = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    # Stored, the order of rows holds for all that follows.
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_task", F.shiftright("_row", 33))
    before = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    held = rows.groupBy(key, "_task").agg(F.count("*").alias("_n"), F.sum(amount).alias("_sum"))
    held = held.select(
        F.col(key).alias("_key"),
        F.col("_task").alias("_of"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_sum_before"),
    )
    within = Window.partitionBy(key, "_task").orderBy("_row")
    rows = rows.withColumns(
        {
            "number": F.row_number().over(within),
            "total": F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )
    joined = rows.join(held, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_task") == F.col("_of")))
    return joined.select(
        *df.columns,
        (F.col("number") + F.col("_rows_before")).cast("long").alias("number"),
        (F.col("total") + F.col("_sum_before")).alias("total"),
    )


def account_statement(
    customers: DataFrame, order_headers: DataFrame, orderdetails: DataFrame, payments: DataFrame
) -> DataFrame:
    """Every customer's orders and payments in date order, with the running balance.

    Orders add to the balance and payments reduce it.  ``over_limit`` marks entries after
    which it exceeds the customer's credit limit.  On one day orders come before payments.
    """
    orders = order_values(order_headers, orderdetails).select(
        "customerNumber",
        F.col("orderDate").alias("entry_date"),
        F.lit("order").alias("entry_type"),
        F.col("orderNumber").cast("string").alias("reference"),
        F.col("total").alias("amount"),
    )
    paid = payments.select(
        "customerNumber",
        F.col("paymentDate").alias("entry_date"),
        F.lit("payment").alias("entry_type"),
        F.col("checkNumber").alias("reference"),
        as_total(-_or_zero("amount")).alias("amount"),
    )
    entries = orders.unionByName(paid).where("customerNumber IS NOT NULL")
    order = ["entry_date", "entry_type", "reference", "amount"]
    totals = running_totals(entries, "customerNumber", order, "amount")
    limits = customers.select("customerNumber", "creditLimit")
    return totals.join(limits, "customerNumber", "left").select(
        "customerNumber",
        F.col("number").alias("entry_no"),
        "entry_date",
        "entry_type",
        "reference",
        "amount",
        as_total(F.col("total")).alias("balance"),
        (F.col("total") > F.col("creditLimit")).alias("over_limit"),
    )


def open_receivables(
    order_headers: DataFrame, orderdetails: DataFrame, payments: DataFrame, as_of: dt.date
) -> DataFrame:
    """What is still owed on each order, and for how many days on ``as_of``.

    A payment goes to the order that its check number names, if that is one of the customer's
    own.  What is left over, and payments that name no order, pay off the customer's other
    orders, the oldest first.
    """
    orders = order_values(order_headers, orderdetails).where("customerNumber IS NOT NULL")
    payments = payments.select(
        "customerNumber",
        linked_order_number(F.col("checkNumber")).alias("orderNumber"),
        _or_zero("amount").alias("paid"),
    )
    payments = payments.groupBy("customerNumber", "orderNumber").agg(F.sum("paid").alias("paid"))
    both = ["customerNumber", "orderNumber"]
    balances = orders.join(payments, both, "left").select(
        *both, "orderDate", F.col("total").alias("amount"), as_total(F.col("total") - _or_zero("paid")).alias("balance")
    )
    over = balances.where("balance < 0").select("customerNumber", (-F.col("balance")).alias("credit"))
    unnamed = payments.join(orders, both, "left_anti").select("customerNumber", F.col("paid").alias("credit"))
    credit = over.union(unnamed).groupBy("customerNumber").agg(F.sum("credit").alias("credit"))
    owed = running_totals(balances.where("balance > 0"), "customerNumber", ["orderDate", "orderNumber"], "balance")
    # Credit pays an order once it has paid all older ones.
    left = F.least(F.col("balance"), F.col("total_owed") - F.greatest(_or_zero("credit"), F.lit(0)))
    days = F.date_diff(F.lit(as_of), "orderDate")
    owed = owed.select(*both, "orderDate", "amount", "balance", F.col("total").alias("total_owed"))
    return (
        owed.join(credit, "customerNumber", "left")
        .select(*both, "orderDate", "amount", as_total(left).alias("open_amount"), days.alias("days_open"))
        .where("open_amount > 0")
    )
