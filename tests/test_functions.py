"""Column functions against plain-Python statements of the same rules, on generated rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_range_filter, named_period_filter, period_label
from salesmart.functions.measures import linked_order_number, stock_status


def band(remaining, stock):
    if remaining is None:
        return None
    if remaining <= 0:
        return "Out of Stock"
    if stock is not None and stock > 0 and remaining / stock < 0.20:
        return "Low Stock"
    if stock is not None and stock > 0 and remaining / stock < 0.50:
        return "Watch out"
    return "Healthy"


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 32000), st.integers(0, 40000)), min_size=1, max_size=200))
def test_stock_band_matches_the_ratio_rule(spark, pairs):
    rows = [(stock, stock - ordered) for stock, ordered in pairs] + [(10, 2), (10, 5), (10, None), (0, 0)]
    df = spark.createDataFrame(rows, "stock long, remaining long")
    got = [r.status for r in df.select(stock_status(F.col("remaining"), F.col("stock")).alias("status")).collect()]
    assert got == [band(r, s) for s, r in rows]


def label(d, view):
    if view == "quarterly":
        return f"{d.year} Q{(d.month - 1) // 3 + 1}"
    if view == "semi":
        return f"{d.year} H{1 if d.month <= 6 else 2}"
    return str(d.year)


dates = st.dates(dt.date(1990, 1, 1), dt.date(2040, 12, 31))


@settings(max_examples=15, deadline=None)
@given(st.lists(dates, min_size=1, max_size=100), st.sampled_from(["annual", "semi", "quarterly", "weekly"]))
def test_period_labels(spark, days, view):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r.p for r in df.select(period_label(F.col("d"), view).alias("p")).collect()]
    assert got == [label(d, view) for d in days]


@settings(max_examples=15, deadline=None)
@given(st.lists(dates, min_size=1, max_size=100), dates, dates)
def test_date_range_is_inclusive_and_needs_both_bounds(spark, days, lo, hi):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    both = date_range_filter(F.col("d"), lo.isoformat(), hi.isoformat())
    assert sorted(r.d for r in df.where(both).collect()) == sorted(d for d in days if lo <= d <= hi)
    assert date_range_filter(F.col("d"), lo.isoformat(), None) is None
    assert date_range_filter(F.col("d"), "", hi.isoformat()) is None
    assert date_range_filter(F.col("d"), "0", hi.isoformat()) is None


def test_malformed_date_raises():
    with pytest.raises(ValueError):
        date_range_filter(F.col("d"), "2025-13-01", "2025-12-31")


@settings(max_examples=10, deadline=None)
@given(st.lists(dates, min_size=1, max_size=100), st.sampled_from(["Q1", "Q2", "Q3", "Q4", "H1", "H2", "Y"]))
def test_named_periods(spark, days, name):
    months = {"Q1": (1, 3), "Q2": (4, 6), "Q3": (7, 9), "Q4": (10, 12), "H1": (1, 6), "H2": (7, 12), "Y": (1, 12)}[name]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    f = named_period_filter(F.col("d"), name)
    got = sorted(r.d for r in (df.where(f) if f is not None else df).collect())
    assert got == sorted(d for d in days if months[0] <= d.month <= months[1])
    f2025 = named_period_filter(F.col("d"), name, 2025)
    got = sorted(r.d for r in df.where(f2025).collect())
    assert got == sorted(d for d in days if d.year == 2025 and months[0] <= d.month <= months[1])


def link(check):
    if check is None or not check.startswith("CHK-"):
        return None
    digits = check[4:]
    if not digits.isascii() or not digits.isdigit():
        return None
    n = int(digits)
    return n if str(n) == digits and n < 2**63 else None


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.integers(0, 10**20).map(lambda n: f"CHK-{n}"),
            st.integers(0, 999).map(lambda n: f"CHK-0{n}"),
            st.text(max_size=12),
            st.just("CHK-"),
            st.none(),
        ),
        min_size=1,
        max_size=100,
    )
)
def test_payment_links(spark, checks):
    df = spark.createDataFrame([(c,) for c in checks], "c string")
    got = [r.n for r in df.select(linked_order_number(F.col("c")).alias("n")).collect()]
    assert got == [link(c) for c in checks]
