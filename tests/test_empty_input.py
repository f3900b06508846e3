"""Every job runs on empty source tables and gives empty or zero results."""

from __future__ import annotations

import json

import pytest

from salesmart.plans import jobs
from salesmart.sources.schemas import SOURCE_SCHEMAS
from salesmart.sources.tables import create_tables


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    create_tables(spark, root, SOURCE_SCHEMAS)
    return root


def test_dashboard_document_on_empty_input(spark, empty_root):
    doc = json.loads(jobs.dashboard_export_defaults(spark, empty_root).collect()[0].document)
    assert doc == {
        "stock_health": [],
        "city_sales": [],
        "productline_sales": [],
        "product_sales": [],
        "office_sales": [],
        "meta": {"countries": [], "date_min": "", "date_max": ""},
    }


@pytest.mark.parametrize(
    "name",
    [
        "dim_date",
        "fact_city_sales",
        "fact_office_sales",
        "city_sales_quarterly",
        "office_sales_annual",
        "customer_countries",
        "check_primary_keys_source",
        "check_foreign_keys",
        "check_payment_amount",
        "source_quality_audit",
        "employee_reporting_chain",
        "manager_team_revenue",
        "approx_order_value_quantiles",
        "product_demand_forecast",
        "warehouse_refresh",
        "warehouse_refresh_strict",
    ],
)
def test_jobs_run_on_empty_input(spark, empty_root, name):
    rows = getattr(jobs, name)(spark, empty_root).collect()
    if name in ("check_primary_keys_source",):
        assert len(rows) == 8 and all(r.duplicate_keys == r.surplus_rows == r.null_keys == 0 for r in rows)
    elif name == "check_foreign_keys":
        assert len(rows) == 7 and all(r.orphan_rows == r.orphan_values == 0 for r in rows)
    elif name == "warehouse_refresh":
        assert len(rows) == 10 and all(r.rows_written == 0 for r in rows)
    else:
        assert rows == []


def test_order_date_bounds_are_empty_strings(spark, empty_root):
    assert [tuple(r) for r in jobs.order_date_bounds(spark, empty_root).collect()] == [("", "")]


def test_reconciliation_sums_to_zero(spark, empty_root):
    rows = {r.table_name: r for r in jobs.revenue_reconciliation(spark, empty_root).collect()}
    assert rows["dim_order_details"].revenue == 0 and rows["dim_order_details"].orders == 0
    assert rows["fact_stock_health"].units == 0 and rows["fact_stock_health"].revenue is None
