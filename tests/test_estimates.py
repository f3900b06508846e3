"""Sketch-based estimates stay within 5% of the exact answer, with exact groups."""

from __future__ import annotations

import math

import pytest

from salesmart.operators.estimates import order_value_quantiles
from salesmart.plans import jobs
from salesmart.sources.tables import Sources
from tests.conftest import duck, sample

LINES = """
    SELECT h.orderNumber, h.orderDate, h.customerNumber, d.quantityOrdered * d.priceEach AS amount
    FROM orderdetails d JOIN order_headers h ON h.orderNumber = d.orderNumber
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return sample(request.param)


def _close(est: float, exact: float, tol: float = 0.05) -> bool:
    return abs(est - exact) <= tol * abs(exact) + 1e-9


def test_country_buyers(spark, folder):
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in duck(folder).execute(
            f"""SELECT c.country, CAST(year(l.orderDate) AS VARCHAR) || ' Q' || CAST(quarter(l.orderDate) AS VARCHAR),
                       COUNT(DISTINCT l.customerNumber)
                FROM ({LINES}) l JOIN customers c ON c.customerNumber = l.customerNumber GROUP BY ALL"""
        ).fetchall()
    )
    got = {(r.country, r.period): r.buyers_est for r in jobs.approx_country_buyers(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[k], exact[k]) for k in exact)


def test_office_customers(spark, folder):
    exact = dict(
        ((r[0], r[1]), r[2])
        for r in duck(folder).execute(
            f"""SELECT o.officeCode, CAST(year(l.orderDate) AS VARCHAR), COUNT(DISTINCT l.customerNumber)
                FROM ({LINES}) l
                JOIN customers c ON c.customerNumber = l.customerNumber
                JOIN employees e ON e.employeeNumber = c.salesRepEmployeeNumber
                JOIN offices o ON o.officeCode = e.officeCode
                GROUP BY ALL"""
        ).fetchall()
    )
    got = {(r.office_key, r.period): r.customers_est for r in jobs.approx_office_customers(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[k], exact[k]) for k in exact)


def _exact_quantile(values: list[float], q: float) -> float:
    values = sorted(values)
    # smallest v with at least q of the values <= v
    k = max(1, math.ceil(q * len(values)))
    return values[k - 1]


def test_order_value_quantiles(spark, folder):
    rows = duck(folder).execute(
        f"SELECT year(orderDate), SUM(amount) FROM ({LINES}) l GROUP BY orderNumber, year(orderDate)"
    ).fetchall()
    by_year: dict[int, list[float]] = {}
    for year, value in rows:
        if year is not None and value is not None:
            by_year.setdefault(year, []).append(float(value))
    got = {r.year: r for r in jobs.approx_order_value_quantiles(spark, folder).collect()}
    assert set(got) == set(by_year)
    for year, values in by_year.items():
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _close(getattr(got[year], name), _exact_quantile(values, q)), (year, name)


def test_order_values_are_grouped_once_after_the_join(spark):
    """Each grouping by order keeps all orders of a task in memory."""
    src = Sources(spark, sample("sf0.001"))
    plan = order_value_quantiles(src.order_headers, src.orderdetails)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 3
