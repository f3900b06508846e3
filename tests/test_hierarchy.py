"""Reporting chains and team revenue against a brute-force walk of a made-up org chart."""

from __future__ import annotations

from decimal import Decimal

from salesmart.operators.hierarchy import reporting_chains, team_revenue
from salesmart.sources.schemas import SOURCE_SCHEMAS

# employee -> manager.  1 is the top of a 40-deep chain; 100 reports to itself;
# 200 -> 201 -> 202 -> 200 is a cycle that 203 and 204 lead into; 300 reports
# to a number that is no employee; 400 is a top on its own.
LINKS = {1: None}
LINKS.update({n: n - 1 for n in range(2, 41)})
LINKS.update({100: 100, 200: 201, 201: 202, 202: 200, 203: 200, 204: 203, 300: 999, 301: 300, 400: None})
LINKS.update({41: 20, 42: 41})


def walk(e):
    seen = [e]
    while True:
        m = LINKS[seen[-1]]
        if m is None:
            return "ok", seen
        if m not in LINKS:
            return "broken", seen
        if m in seen:
            return "cycle", seen
        seen.append(m)


def _employees(spark):
    rows = [(e, None, None, None, None, None, m, None) for e, m in LINKS.items()]
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["employees"])


def test_reporting_chains(spark):
    got = {r.employeeNumber: (r.chain_status, r.top_manager, r.depth) for r in reporting_chains(_employees(spark)).collect()}
    expected = {}
    for e in LINKS:
        status, chain = walk(e)
        expected[e] = (status, chain[-1], len(chain) - 1) if status == "ok" else (status, None, None)
    assert got == expected


def test_team_revenue(spark):
    employees = _employees(spark)
    # Made-up customers: one per employee, rep = that employee; 5000 has an unknown rep.
    customers = spark.createDataFrame(
        [(e + 10_000, None, None, None, None, None, None, None, None, None, None, e, None) for e in LINKS]
        + [(5000, None, None, None, None, None, None, None, None, None, None, 777, None)],
        SOURCE_SCHEMAS["customers"],
    )
    headers = spark.createDataFrame(
        [(e, None, None, None, None, None, e + 10_000) for e in LINKS] + [(5000, None, None, None, None, None, 5000)],
        SOURCE_SCHEMAS["order_headers"],
    )
    lines = spark.createDataFrame(
        [(e, "P", 2, Decimal("1.50"), 1) for e in LINKS] + [(e, "Q", 1, Decimal("0.25"), 2) for e in LINKS]
        + [(5000, "P", 9, Decimal("9.00"), 1)],
        SOURCE_SCHEMAS["orderdetails"],
    )
    got = {r.employeeNumber: (r.team_size, r.team_revenue) for r in team_revenue(employees, customers, headers, lines).collect()}
    own = Decimal("3.25")
    expected = {}
    for m in LINKS:
        team = [e for e in LINKS if m in walk(e)[1]]
        expected[m] = (len(team), own * len(team))
    assert got == expected
