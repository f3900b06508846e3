"""An order with most of the lines, and countries whose stored text reads like a wildcard."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart.operators import facts
from salesmart.operators.estimates import order_value_quantiles
from salesmart.operators.reports import ReportParams, city_sales

DAY = dt.date(2025, 3, 1)


def _orders(spark):
    """Made-up orders: order 1 has 5,000 of the 5,003 lines; order 4 has no lines."""
    headers = spark.createDataFrame(
        [(1, DAY, 7), (2, DAY, 7), (3, DAY, None), (4, DAY, 7)], "orderNumber long, orderDate date, customerNumber long"
    )
    lines = [(1, 2, Decimal("1.50"))] * 5000 + [(2, 1, Decimal("4.00")), (3, 1, Decimal("1.00")), (9, 1, Decimal("1.00"))]
    return headers, spark.createDataFrame(lines, "orderNumber long, quantityOrdered int, priceEach decimal(10,2)")


def test_lines_are_summed_before_the_join(spark):
    totals = facts.order_totals(*_orders(spark))
    assert {tuple(r) for r in totals.collect()} == {
        (1, DAY, 7, Decimal("15000.00")),
        (2, DAY, 7, Decimal("4.00")),
        (3, DAY, None, Decimal("1.00")),
    }
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[orderNumber" in plan[plan.index("Join") :]


def test_large_order_in_customer_days_and_quantiles(spark):
    headers, lines = _orders(spark)
    customers = spark.createDataFrame([(7, "Arlo", "all", "O1")], "customer_key long, city string, country string, office_key string")
    daily = facts.customer_daily_from_orders(facts.order_totals(headers, lines), customers).collect()
    assert [(r.total_revenue, r.order_count) for r in daily] == [(Decimal("15004.00"), 2)]
    found = order_value_quantiles(headers, lines).first()
    assert (found.year, found.p50, found.p99) == (2025, 4.0, 15000.0)


def test_exact_country_is_taken_literally(spark):
    rows = [(DAY, city, country, Decimal("1.00"), 1) for city, country in (("Arlo", "all"), ("Bex", ""), ("Cim", "0"), ("Dov", "Norn"))]
    fact = spark.createDataFrame(
        rows, "date_key date, city string, country string, total_revenue decimal(18,2), order_count long"
    )
    for city, country in (("Arlo", "all"), ("Bex", ""), ("Cim", "0"), ("Dov", "Norn")):
        assert [r.city for r in city_sales(fact, ReportParams(exact_country=country)).collect()] == [city]
    assert city_sales(fact, ReportParams(country="all")).count() == 4
