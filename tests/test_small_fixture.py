"""Hand-checked results on a tiny made-up company, covering the easy-to-get-wrong cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from types import SimpleNamespace

import pytest

from salesmart.operators import quality, reports
from salesmart.operators.reports import ReportParams
from salesmart.plans.model import SalesModel
from salesmart.plans.refresh import DimensionCheckFailed, refresh_warehouse
from salesmart.sources.schemas import SOURCE_SCHEMAS

d = dt.date


def _table(spark, name, columns, rows):
    schema = SOURCE_SCHEMAS[name]
    full = []
    for row in rows:
        values = dict(zip(columns, row))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "products": _table(
            spark,
            "products",
            ["productCode", "productName", "productLine", "quantityInStock", "buyPrice", "MSRP"],
            [
                ("A", "Lamp", "Light", 10, D("2.00"), D("6.00")),
                ("B", "Lamp", "Light", 10, D("3.00"), D("6.00")),
                ("C", "Mic", "Audio", 10, D("4.00"), D("12.00")),
                ("D", "Amp", "Audio", 10, D("5.00"), D("25.00")),
                ("E", "Cable", "Audio", 0, D("1.00"), D("2.00")),
                ("F", "Stand", "Light", 7, D("1.50"), D("3.00")),
            ],
        ),
        "productlines": _table(spark, "productlines", ["productLine"], [("Light",), ("Audio",)]),
        "offices": _table(
            spark, "offices", ["officeCode", "city", "country"], [("O1", "Oslo", "Norway"), ("O2", "Lima", "Peru")]
        ),
        "employees": _table(spark, "employees", ["employeeNumber", "officeCode"], [(1, "O1"), (2, "O2")]),
        "customers": _table(
            spark,
            "customers",
            ["customerNumber", "customerName", "city", "country", "salesRepEmployeeNumber"],
            [
                (1, "One", "Oslo", "Norway", 1),
                (2, "Two", "Cusco", "Peru", 1),
                (3, "Three", "Lima", "Peru", 2),
                (4, "Four", "Quito", "Ecuador", None),
            ],
        ),
        "order_headers": _table(
            spark,
            "order_headers",
            ["orderNumber", "orderDate", "status", "customerNumber"],
            [
                (1, d(2025, 3, 31), "Shipped", 1),
                (2, d(2025, 3, 31), "Pending", 1),
                (3, d(2025, 4, 1), "Shipped", 1),
                (4, d(2025, 6, 30), "Shipped", 2),
                (5, d(2025, 7, 1), "Shipped", 3),
                (6, d(2026, 1, 1), "Shipped", 4),
                (7, d(2026, 2, 1), "Pending", 3),
            ],
        ),
        "orderdetails": _table(
            spark,
            "orderdetails",
            ["orderNumber", "productCode", "quantityOrdered", "priceEach"],
            [
                (1, "A", 6, D("5.00")),
                (1, "C", 3, D("10.00")),
                (2, "B", 4, D("5.00")),
                (3, "A", 6, D("5.00")),
                (4, "C", 5, D("10.00")),
                (5, "D", 5, D("20.00")),
                (6, "B", 5, D("7.00")),
            ],
        ),
        "payments": _table(
            spark,
            "payments",
            ["customerNumber", "checkNumber", "paymentDate", "amount"],
            [
                (1, "CHK-1", d(2025, 3, 31), D("60.00")),
                (1, "CHK-2", d(2025, 4, 15), D("20.00")),
                (1, "CHK-3", d(2025, 4, 1), D("29.00")),
            ],
        ),
    }


@pytest.fixture(scope="module")
def model(spark, tables):
    return SalesModel(spark, "unused", sources=SimpleNamespace(**tables))


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_date_dimension_includes_payment_only_dates(model):
    dates = {r.date_key for r in model.dim_date.collect()}
    assert len(dates) == 7 and d(2025, 4, 15) in dates and d(2026, 2, 1) in dates


def test_stock_bands_at_exact_thresholds(model):
    got = rows(reports.stock_health(model.fact_stock_health), "product_key", "remaining_stock", "remaining_value", "status")
    assert got == [
        ("F", 7, D("10.50"), "Healthy"),
        ("D", 5, D("25.00"), "Healthy"),
        ("C", 2, D("8.00"), "Watch out"),
        ("B", 1, D("3.00"), "Low Stock"),
        ("E", 0, D("0.00"), "Out of Stock"),
        ("A", -2, D("-4.00"), "Out of Stock"),
    ]


def test_city_sales(model):
    annual = rows(reports.city_sales(model.fact_city_sales), "city", "period", "revenue", "orders")
    assert annual == [
        ("Oslo", "2025", D("110.00"), 3),
        ("Lima", "2025", D("100.00"), 1),
        ("Cusco", "2025", D("50.00"), 1),
        ("Quito", "2026", D("35.00"), 1),
    ]
    q2 = ReportParams(view="quarterly", date_from="2025-04-01", date_to="2025-06-30")
    assert rows(reports.city_sales(model.fact_city_sales, q2), "city", "period", "revenue", "orders") == [
        ("Cusco", "2025 Q2", D("50.00"), 1),
        ("Oslo", "2025 Q2", D("30.00"), 1),
    ]
    lone = ReportParams(date_from="2025-04-01")
    assert rows(reports.city_sales(model.fact_city_sales, lone), "city") == [(c,) for c, *_ in annual]
    reversed_range = ReportParams(date_from="2026-01-01", date_to="2025-01-01")
    assert reports.city_sales(model.fact_city_sales, reversed_range).count() == 0
    peru = ReportParams(country="Peru")
    assert rows(reports.city_sales(model.fact_city_sales, peru), "city") == [("Lima",), ("Cusco",)]


def test_productline_and_product_sales(model):
    semi = ReportParams(view="semi")
    assert rows(reports.productline_sales(model.fact_productline_sales, semi), "product_line", "period", "revenue", "units") == [
        ("Audio", "2025 H2", D("100.00"), 5),
        ("Audio", "2025 H1", D("80.00"), 8),
        ("Light", "2025 H1", D("80.00"), 16),
        ("Light", "2026 H1", D("35.00"), 5),
    ]
    assert rows(reports.product_sales(model.fact_product_sales), "product_name", "period", "revenue", "units") == [
        ("Amp", "2025", D("100.00"), 5),
        ("Lamp", "2025", D("80.00"), 16),
        ("Mic", "2025", D("80.00"), 8),
        ("Lamp", "2026", D("35.00"), 5),
    ]


def test_office_sales_count_customer_days(model):
    got = rows(reports.office_sales(model.fact_office_sales), "office_key", "period", "revenue", "orders", "customers")
    assert got == [("O1", "2025", D("160.00"), 4, 3), ("O2", "2025", D("100.00"), 1, 1)]
    peru = ReportParams(country="Peru")
    assert rows(reports.office_sales(model.fact_office_sales, peru), "office_key") == [("O2",)]


def test_filter_metadata(model):
    assert rows(reports.customer_countries(model.dim_customer), "country") == [("Ecuador",), ("Norway",), ("Peru",)]
    assert rows(reports.order_date_bounds(model.lines), "date_min", "date_max") == [("2025-03-31", "2026-01-01")]


def test_data_rules(tables):
    t = tables
    assert rows(quality.price_band_violations(t["orderdetails"], t["products"]), "orderNumber") == [(6,)]
    assert rows(quality.multi_price_products(t["orderdetails"]), "productCode", "n_prices") == [("B", 2)]
    mismatches = sorted(rows(quality.payment_amount_mismatches(t["orderdetails"], t["payments"]), "orderNumber", "expected", "paid"))
    assert mismatches == [(3, D("30.00"), D("29.00")), (4, D("50.00"), None), (5, D("100.00"), None), (6, D("35.00"), None)]
    assert rows(quality.payment_date_mismatches(t["order_headers"], t["payments"]), "orderNumber") == [(2,)]


def test_customer_without_rep_fails_the_default_refresh(spark, tables, tmp_path):
    with pytest.raises(DimensionCheckFailed) as failed:
        refresh_warehouse(spark, tables, str(tmp_path / "wh"))
    assert ("dim_customer", "office_key", "null", 1) in failed.value.violations
    report = refresh_warehouse(spark, tables, str(tmp_path / "kept"), missing_office="keep")
    assert dict(report.counts)["fact_office_sales"] == 4
