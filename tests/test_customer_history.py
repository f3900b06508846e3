"""The customer history keeps ended rows as they are and gives past sales to the office of the time."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.plans import customer_history as history
from tests.conftest import rows_of

MAY, JUNE, JULY = dt.date(2025, 5, 1), dt.date(2025, 6, 1), dt.date(2025, 7, 1)
LAST_OF_MAY, LAST_OF_JUNE = dt.date(2025, 5, 31), dt.date(2025, 6, 30)


def _offices(spark, rows):
    return spark.createDataFrame(list(rows.items()), "customer_key long, office_key string")


def _rows(spark, root):
    return sorted(rows_of(history.customer_history(spark, root)), key=lambda row: (row[0], row[2] or dt.date.min))


def test_offices_over_time(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    history.update_customer_history(spark, root, _offices(spark, {1: "A", 2: "B", 3: None}))
    history.update_customer_history(spark, root, _offices(spark, {1: "B", 2: "B", 3: "A", 4: "C"}), JUNE)
    ended = {path: path.read_bytes() for path in tmp_path.rglob("ended/part-*")}
    july = _offices(spark, {1: None, 2: "C"})

    # Stopped once the ended rows are added.
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(history, "write_snapshot", lambda *_: (_ for _ in ()).throw(InterruptedError))
        history.update_customer_history(spark, root, july, JULY)
    for _ in range(2):
        history.update_customer_history(spark, root, july, JULY)
    # Comes too late to count.
    history.update_customer_history(spark, root, _offices(spark, {1: "Z"}), MAY)
    assert _rows(spark, root) == [
        (1, "A", None, LAST_OF_MAY),
        (1, "B", JUNE, LAST_OF_JUNE),
        (1, None, JULY, None),
        (2, "B", None, LAST_OF_JUNE),
        (2, "C", JULY, None),
        (3, None, None, LAST_OF_MAY),
        (3, "A", JUNE, None),
        (4, "C", JUNE, None),
    ]
    assert all(path.read_bytes() == content for path, content in ended.items())


def test_sales_stay_with_the_office_of_the_day(spark, tmp_path):
    root = str(tmp_path)
    history.update_customer_history(spark, root, _offices(spark, {1: "A"}))
    history.update_customer_history(spark, root, _offices(spark, {1: "B"}), JUNE)
    orders = [(10, LAST_OF_MAY, 1, 5), (11, JUNE, 1, 7), (12, None, 1, 9)]
    orders = spark.createDataFrame(orders, "order_number long, date_key date, customer_key long, revenue int")
    customers = spark.createDataFrame([(1, "x", "y", "B")], "customer_key long, city string, country string, office_key string")
    offices = spark.createDataFrame([("A", "a", "z"), ("B", "b", "z")], "office_key string, city string, country string")
    sales = history.office_sales_as_sold(orders, history.customer_history(spark, root), customers, offices)
    assert {(r.date_key, r.office_key, int(r.total_revenue)) for r in sales.collect()} == {
        (LAST_OF_MAY, "A", 5),
        (JUNE, "B", 7),
        (None, "B", 9),
    }
