"""Payments, account statements and baskets on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

from salesmart.operators.accounts import match_unlinked_payments, running_totals
from salesmart.operators.baskets import products_bought_together
from tests.conftest import rows_of

DAY = dt.date(2025, 1, 1)


def test_payments_that_match_and_that_do_not(spark):
    orders = {1: (7, 10), 2: (7, 20), 3: (7, 20), 4: (7, 30), 5: (8, 10), 6: (7, 40), 7: (None, 50)}
    headers = [(number, DAY, customer) for number, (customer, _) in orders.items()]
    headers = spark.createDataFrame(headers, "orderNumber long, orderDate date, customerNumber long")
    lines = [(number, 1, Decimal(total)) for number, (_, total) in orders.items()] + [(1, None, Decimal(5))]
    lines = spark.createDataFrame(lines, "orderNumber long, quantityOrdered int, priceEach decimal(10,2)")
    payments = {
        "matched": (7, 10),
        "two orders fit": (7, 20),
        "fits with the next": (7, 30),
        "fits with the last": (7, 30),
        "no such order": (7, 99),
        "no amount": (7, None),
        "CHK-6": (7, 40),
        "paid already": (7, 40),
        "CHK-06": (8, 11),
    }
    rows = [(customer, check, DAY, amount and Decimal(amount)) for check, (customer, amount) in payments.items()]
    payments = spark.createDataFrame(rows + rows[:1], "customerNumber long, checkNumber string, paymentDate date, amount decimal(10,2)")
    found = {row.checkNumber: (row.match_status, row.orderNumber) for row in match_unlinked_payments(headers, lines, payments).collect()}
    assert found == {
        "matched": ("matched", 1),
        "two orders fit": ("ambiguous", None),
        "fits with the next": ("ambiguous", None),
        "fits with the last": ("ambiguous", None),
        "no such order": ("unmatched", None),
        "no amount": ("unmatched", None),
        "paid already": ("unmatched", None),
        "CHK-06": ("unmatched", None),
    }


def test_running_totals_of_a_very_large_customer(spark):
    """One customer has nearly all entries, which lie in several tasks."""
    rows = [(1, i % 977, i % 13 - 6) for i in range(20_000)] + [(n, 5, n) for n in range(2, 40)] + [(2, None, 3)]
    df = spark.createDataFrame(rows, "customer long, day int, amount long").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = running_totals(df, "customer", ["day", "amount"], "amount")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected, numbers, totals = [], Counter(), Counter()
    for customer, day, amount in sorted(rows, key=lambda row: (row[0], row[1] is not None, row[1] or 0, row[2])):
        numbers[customer] += 1
        totals[customer] += amount
        expected.append((customer, numbers[customer], day, amount, totals[customer]))
    found = found.select("customer", "number", "day", "amount", "total")
    assert sorted(rows_of(found), key=lambda row: row[:2]) == expected


def test_pairs_with_a_hot_product_and_a_large_order(spark):
    baskets = {n: {"hot", f"p{n % 17}"} for n in range(300)} | {1000: {f"p{i}" for i in range(200)}}
    lines = [(order, product) for order, products in baskets.items() for product in products]
    lines = spark.createDataFrame(lines + lines[:50] + [(5, "unknown")], "order_number long, product_key string")
    products = spark.createDataFrame([("hot",), *[(f"p{i}",) for i in range(200)]], "product_key string")
    together = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    single = Counter(product for basket in baskets.values() for product in basket)
    expected = [(a, b, n, single[a], single[b], n * 301 / (single[a] * single[b])) for (a, b), n in together.items()]
    assert sorted(rows_of(products_bought_together(lines, products))) == sorted(expected)
