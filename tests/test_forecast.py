"""The demand forecast equals a brute-force least-squares fit per product."""

from __future__ import annotations

import datetime as dt

import numpy as np

from salesmart.operators.forecast import demand_forecast
from salesmart.sources.schemas import WAREHOUSE_SCHEMAS


def _lines(spark, rows):
    return spark.createDataFrame(rows, WAREHOUSE_SCHEMAS["dim_order_details"])


def test_forecast_matches_numpy_fit(spark):
    rng = np.random.default_rng(7)
    rows = []
    # Made-up sales: product A grows steadily, B is flat and noisy, C sells only once, D never sells.
    for m in range(1, 16):
        day = dt.date(2024 + (m - 1) // 12, (m - 1) % 12 + 1, 10)
        rows.append((m, 1, day, "A", 10 * m, None))
        rows.append((m, 1, day, "B", int(rng.integers(20, 40)), None))
    rows.append((99, 1, dt.date(2024, 6, 1), "C", 5, None))
    # The latest order falls in a partial month, which the fit must leave out.
    rows.append((100, 1, dt.date(2025, 4, 2), "A", 1, None))
    lines = _lines(spark, rows)
    stock = spark.createDataFrame(
        [("A", "a", 500), ("B", "b", 50), ("C", "c", 10), ("D", "d", 0)],
        "product_key string, product_name string, remaining_stock bigint",
    )
    out = demand_forecast(lines, stock, window=12, horizon=3).orderBy("product_key", "months_ahead").collect()
    assert [r.product_key for r in out] == ["A"] * 3 + ["B"] * 3 + ["C"] * 3 + ["D"] * 3

    # The twelve complete months before the latest order's month: 2024-04 .. 2025-03.
    months = [dt.date(2024 + (3 + i) // 12, (3 + i) % 12 + 1, 1) for i in range(12)]
    assert months[0] == dt.date(2024, 4, 1) and months[-1] == dt.date(2025, 3, 1)
    units = {}
    for _, _, day, product, q, _ in rows:
        key = (product, day.replace(day=1))
        units[key] = units.get(key, 0) + q
    for product, remaining in (("A", 500), ("B", 50), ("C", 10), ("D", 0)):
        t = np.arange(-11, 1, dtype=float)
        y = np.array([units.get((product, m), 0) for m in months], dtype=float)
        slope, intercept = np.polyfit(t, y, 1)
        expected = [max(0.0, intercept + slope * h) for h in (1, 2, 3)]
        got = [r for r in out if r.product_key == product]
        assert [r.month for r in got] == [dt.date(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 6, 1)]
        assert np.allclose([r.forecast_units for r in got], expected, atol=1e-3)
        # One unit of A is already sold in April, the first month forecast.
        sold = 1 if product == "A" else 0
        cum = np.cumsum([max(0, got[0].forecast_units - sold), *[r.forecast_units for r in got[1:]]])
        assert np.allclose([r.projected_remaining for r in got], remaining - cum)
        assert [r.stockout for r in got] == list(remaining - cum < 0)


def test_forecast_of_empty_history_is_empty(spark):
    stock = spark.createDataFrame([("A", "a", 5)], "product_key string, product_name string, remaining_stock bigint")
    assert demand_forecast(_lines(spark, []), stock).count() == 0


def test_the_whole_history_counts_and_a_begun_month_only_for_its_rest(spark):
    # Made-up sales: 10 a month for two years, then 8 of the 10 expected in the begun month.
    days = [dt.date(2023 + m // 12, m % 12 + 1, 5) for m in range(24)]
    rows = [(i, 1, day, "A", 10, None) for i, day in enumerate(days)] + [(99, 1, dt.date(2025, 1, 20), "A", 8, None)]
    stock = spark.createDataFrame([("A", "a", 12)], "product_key string, product_name string, remaining_stock bigint")
    out = demand_forecast(_lines(spark, rows), stock).orderBy("months_ahead").collect()
    assert [round(r.forecast_units, 3) for r in out] == [10, 10, 10]
    # 2 more in January, 10 in February, 10 in March.
    assert [round(r.projected_remaining, 3) for r in out] == [10, 0, -10]
    assert [r.stockout for r in out] == [False, False, True]
