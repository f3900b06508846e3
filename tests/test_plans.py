"""Physical plans: built-in expressions only, pruned scans, pushed filters, bounded top-k."""

from __future__ import annotations

import contextlib
import io

import pytest

from salesmart.operators import reports
from salesmart.operators.reports import ReportParams
from salesmart.plans import jobs
from salesmart.plans.refresh import refresh_warehouse
from salesmart.sources.tables import Sources, read_table
from tests.conftest import sample

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
LAZY_JOBS = [
    "dim_order_details",
    "fact_city_sales",
    "fact_office_sales",
    "fact_stock_health",
    "city_sales_quarterly",
    "office_sales_country",
    "product_sales_named_half",
    "productline_sales_date_range",
    "check_payment_amount",
    "orphan_order_lines",
    "source_quality_audit",
    "approx_country_buyers",
    "approx_order_value_quantiles",
    "product_demand_forecast",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plans(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sample("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), name


def test_scans_read_only_needed_columns(spark):
    text = plan_text(jobs.city_sales_quarterly(spark, sample("sf0.001")))
    assert "orderLineNumber" not in text and "productDescription" not in text and "comments" not in text
    assert "ReadSchema: struct<orderNumber:bigint,quantityOrdered:int,priceEach:decimal(10,2)>" in text


def test_top_k_is_bounded(spark):
    text = plan_text(jobs.product_sales_annual(spark, sample("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_date_range_reaches_the_stored_fact_scan(spark, tmp_path):
    root = str(tmp_path / "wh")
    refresh_warehouse(spark, Sources(spark, sample("sf0.001")).all(), root, missing_office="keep")
    params = ReportParams(view="quarterly", date_from="2025-01-01", date_to="2025-12-31", country="Dunloia")
    text = plan_text(reports.office_sales(read_table(spark, root, "fact_office_sales"), params))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(date_key" in pushed[0] and "LessThanOrEqual(date_key" in pushed[0]
    assert "EqualTo(country,Dunloia)" in pushed[0]
