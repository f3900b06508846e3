"""The dashboard document and report datasets hold exactly the report rows."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pytest

from salesmart.plans import jobs, jobs_sql
from tests.conftest import duck, sample

MEMBERS = {
    "dashboard_export": {
        "stock_health": "stock_health",
        "city_sales": "city_sales_date_range",
        "productline_sales": "productline_sales_date_range",
        "product_sales": "product_sales_date_range",
        "office_sales": "office_sales_date_range",
    },
    "dashboard_export_defaults": {
        "stock_health": "stock_health",
        "city_sales": "city_sales_annual",
        "productline_sales": "productline_sales_annual",
        "product_sales": "product_sales_annual",
        "office_sales": "office_sales_annual",
    },
    "dashboard_export_country": {
        "stock_health": "stock_health",
        "city_sales": "city_sales_country",
        "productline_sales": "productline_sales_annual",
        "product_sales": "product_sales_annual",
        "office_sales": "office_sales_country",
    },
}


def _expected_objects(con, query: str) -> list[dict]:
    result = con.execute(jobs_sql.STATEMENTS[query])
    cols = [d[0] for d in result.description]
    return [dict(zip(cols, row)) for row in result.fetchall()]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(MEMBERS))
def test_document_holds_the_reports(spark, folder_name, job):
    folder = sample(folder_name)
    rows = getattr(jobs, job)(spark, folder).collect()
    assert len(rows) == 1
    text = rows[0].document
    doc = json.loads(text, parse_float=Decimal)
    assert list(doc) == ["stock_health", "city_sales", "productline_sales", "product_sales", "office_sales", "meta"]
    con = duck(folder)
    for member, query in MEMBERS[job].items():
        expected = _expected_objects(con, query)
        assert doc[member] == expected, member
        if expected:
            assert list(doc[member][0]) == list(expected[0])
    countries = [r["country"] for r in _expected_objects(con, "customer_countries")]
    bounds = _expected_objects(con, "order_date_bounds")[0]
    assert doc["meta"] == {"countries": countries, "date_min": bounds["date_min"], "date_max": bounds["date_max"]}
    # Money keeps exactly two decimals; the text is compact.
    for number in re.findall(r'"(?:buy_price|msrp|remaining_value|revenue)":(-?[0-9.]+|null)', text):
        assert number == "null" or re.fullmatch(r"-?[0-9]+\.[0-9]{2}", number), number
    assert "\n" not in text


def test_report_datasets(spark):
    folder = sample("sf0.01")
    written = {r.dataset: r.row_count for r in jobs.report_export_json(spark, folder).collect()}
    con = duck(folder)
    expected = {
        "stock_health": "stock_health",
        "city_sales": "city_sales_date_range",
        "productline_sales": "productline_sales_date_range",
        "product_sales": "product_sales_date_range",
        "office_sales": "office_sales_date_range",
        "countries": "customer_countries",
        "date_bounds": "order_date_bounds",
    }
    assert list(written) == list(expected)
    for dataset, query in expected.items():
        assert written[dataset] == len(_expected_objects(con, query)), dataset


def test_json_lines_round_trip(spark, tmp_path):
    from salesmart.operators.reports import ReportParams, city_sales
    from salesmart.plans.model import SalesModel
    from salesmart.sources.export import write_json_lines

    model = SalesModel(spark, sample("sf0.01"))
    report = city_sales(model.fact_city_sales, ReportParams(view="quarterly"))
    path = str(tmp_path / "city")
    assert write_json_lines(report, path) == 15
    assert write_json_lines(report, path) == 15  # a rerun replaces, never appends
    back = spark.read.schema(report.schema).json(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, report.collect()))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_every_choice_is_the_single_document(spark, folder_name, tmp_path):
    from salesmart.operators.reports import ReportParams
    from salesmart.plans.dashboard import dashboard_document, every_dashboard, warehouse_reports
    from salesmart.plans.refresh import refresh_warehouse
    from salesmart.sources.tables import Sources, read_table

    root = str(tmp_path)
    refresh_warehouse(spark, Sources(spark, sample(folder_name)).all(), root, missing_office="keep")
    found = {(row.view, row.country): row.document for row in every_dashboard(spark, root).collect()}
    countries = {row[0] for row in read_table(spark, root, "dim_customer").select("country").distinct().collect()}
    countries = sorted(countries - {None, "all", "", "0"})
    assert found.keys() == {(view, c) for view in ("annual", "semi", "quarterly") for c in ["all", *countries]}
    for view, country in [("annual", "all"), ("quarterly", "all"), ("semi", countries[0]), ("annual", countries[-1])]:
        params = ReportParams(view=view, country=country)
        assert found[view, country] == dashboard_document(warehouse_reports(spark, root, params)).first()[0]
