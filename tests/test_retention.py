"""Customers that come back, by the quarter of their first order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart.operators.retention import customer_retention
from tests.conftest import rows_of

LINES = [
    (1, dt.date(2025, 1, 5), 2, Decimal("3.00")),
    (1, dt.date(2025, 2, 5), 1, Decimal("1.00")),
    (1, dt.date(2025, 7, 5), None, Decimal("9.00")),
    (2, dt.date(2025, 3, 5), 1, Decimal("5.00")),
    (3, dt.date(2025, 4, 5), 1, Decimal("4.00")),
    (4, dt.date(2024, 4, 5), 1, Decimal("8.00")),
    (3, None, 1, Decimal("7.00")),
]


def test_order_lines_are_read_once(spark, tmp_path, capsys):
    schema = "customer_key long, date_key date, quantity_ordered int, price_each decimal(10,2)"
    spark.createDataFrame(LINES, schema).write.parquet(f"{tmp_path}/lines")
    # Customer 4 is unknown, and 2 is listed twice.
    spark.createDataFrame([(1,), (2,), (2,), (3,)], "customer_key long").write.parquet(f"{tmp_path}/customers")
    found = customer_retention(spark.read.parquet(f"{tmp_path}/lines"), spark.read.parquet(f"{tmp_path}/customers"))
    found.explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line and "date_key" in line]
    assert len(scans) == 1
    assert sorted(rows_of(found)) == [
        ("2025 Q1", "2025 Q1", 2, 1.0, Decimal("12.00")),
        ("2025 Q1", "2025 Q3", 1, 0.5, Decimal("0.00")),
        ("2025 Q2", "2025 Q2", 1, 1.0, Decimal("4.00")),
    ]
