"""Warehouse refresh: contents, idempotence, strict failure, restart, and source loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from salesmart.plans import jobs_sql
from salesmart.plans.refresh import DimensionCheckFailed, refresh_warehouse
from salesmart.sources.load import load_operational_tables
from salesmart.sources.schemas import SALES_FACTS, SOURCE_SCHEMAS, WAREHOUSE_TABLES
from salesmart.sources.tables import Sources, read_table, write_table
from tests.conftest import assert_same_rows, duck, rows_of, sample

TABLE_SQL = {
    "dim_date": jobs_sql.DIM_DATE,
    "dim_product": jobs_sql.DIM_PRODUCT,
    "dim_customer": jobs_sql.DIM_CUSTOMER,
    "dim_office": jobs_sql.DIM_OFFICE,
    "dim_order_details": jobs_sql.DIM_ORDER_DETAILS,
    "fact_stock_health": jobs_sql.FACT_STOCK_HEALTH,
    "fact_city_sales": jobs_sql.FACT_CITY_SALES,
    "fact_productline_sales": jobs_sql.FACT_PRODUCTLINE_SALES,
    "fact_product_sales": jobs_sql.FACT_PRODUCT_SALES,
    "fact_office_sales": jobs_sql.FACT_OFFICE_SALES,
}


def snapshot(spark, root):
    return {t: sorted(rows_of(read_table(spark, root, t)), key=repr) for t in WAREHOUSE_TABLES}


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    sources = Sources(spark, sample("odd")).all()
    report = refresh_warehouse(spark, sources, root, missing_office="keep")
    return root, report


def test_stored_tables_equal_their_definitions(spark, refreshed):
    root, report = refreshed
    con = duck(sample("odd"))
    for table, sql in TABLE_SQL.items():
        stored = read_table(spark, root, table)
        cols = [c for c in stored.columns if c != "fact_id"]
        expected = [tuple(r) for r in con.execute(sql).fetchall()]
        assert_same_rows(rows_of(stored.select(*cols)), expected)
    assert dict(report.counts)["dim_order_details"] == len(con.execute(jobs_sql.DIM_ORDER_DETAILS).fetchall())


def test_refresh_keeps_its_report(spark, refreshed):
    root, report = refreshed
    counts = {r.table_name: r.rows_written for r in spark.read.json(f"{root}/_refresh/counts").collect()}
    assert counts == dict(report.counts)
    stored = {(r.table_name, r.column_name, r.rule, r.n) for r in spark.read.json(f"{root}/_refresh/violations").collect()}
    assert stored == set(report.violations)
    assert ("dim_customer", "office_key", "null") in {v[:3] for v in report.violations}


def test_fact_ids_are_unique_and_positive(spark, refreshed):
    root, _ = refreshed
    for table in SALES_FACTS:
        ids = [r.fact_id for r in read_table(spark, root, table).select("fact_id").collect()]
        assert all(i is not None and i > 0 for i in ids)
        assert len(set(ids)) == len(ids)


def test_second_refresh_changes_nothing(spark, refreshed):
    root, _ = refreshed
    before = snapshot(spark, root)
    refresh_warehouse(spark, Sources(spark, sample("odd")).all(), root, missing_office="keep")
    assert snapshot(spark, root) == before


def test_strict_refresh_fails_before_writing(spark, tmp_path):
    root = str(tmp_path / "strict")
    with pytest.raises(DimensionCheckFailed) as failed:
        refresh_warehouse(spark, Sources(spark, sample("odd")).all(), root)
    rules = {(t, c, r) for t, c, r, _ in failed.value.violations}
    assert ("dim_customer", "office_key", "null") in rules
    assert not os.path.exists(root)


def test_missing_office_keep_still_stops_on_duplicate_keys(spark, tmp_path):
    sources = Sources(spark, sample("sf0.01")).all()
    sources["products"] = sources["products"].unionByName(sources["products"].limit(1))
    with pytest.raises(DimensionCheckFailed) as failed:
        refresh_warehouse(spark, sources, str(tmp_path / "dup"), missing_office="keep")
    assert [v[:3] for v in failed.value.violations] == [("dim_product", "product_key", "duplicate_key")]


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_after", [1, 4, 7])
def test_restart_after_stop_equals_one_run(spark, refreshed, tmp_path, stop_after):
    root, _ = refreshed
    target = str(tmp_path / "restarted")
    sources = Sources(spark, sample("odd")).all()
    written = []

    def stop(table):
        written.append(table)
        if len(written) == stop_after:
            raise Stop(table)

    with pytest.raises(Stop):
        refresh_warehouse(spark, sources, target, missing_office="keep", on_written=stop)
    # A killed writer leaves uncommitted files behind in the next table's folder.
    nxt = WAREHOUSE_TABLES[stop_after]
    stray = os.path.join(target, nxt, "_temporary", "0", "task_0")
    os.makedirs(stray, exist_ok=True)
    with open(os.path.join(stray, "part-00000.parquet"), "wb") as fh:
        fh.write(b"partial")
    refresh_warehouse(spark, sources, target, missing_office="keep")
    assert snapshot(spark, target) == snapshot(spark, root)


def test_dim_date_keeps_stale_dates(spark, tmp_path):
    root = str(tmp_path / "dates")
    stale = spark.createDataFrame(
        [(dt.date(2001, 1, 1), 2001, 1, 1, 1, "Old", "Q1 2001", "H1 2001")],
        "date_key date, year smallint, quarter tinyint, half_year tinyint, month tinyint, "
        "month_name string, quarter_label string, half_label string",
    )
    write_table(stale, root, "dim_date")
    refresh_warehouse(spark, Sources(spark, sample("sf0.01")).all(), root, missing_office="keep")
    dates = read_table(spark, root, "dim_date")
    assert dates.where("month_name = 'Old'").count() == 1
    assert dates.count() == dates.select("date_key").distinct().count()
    assert dates.count() == 1 + len(duck(sample("sf0.01")).execute(jobs_sql.DIM_DATE).fetchall())


def test_load_sets_aside_rows_with_null_keys(spark, tmp_path):
    extracts = str(tmp_path / "extracts")
    for table, schema in SOURCE_SCHEMAS.items():
        spark.read.schema(schema).parquet(f"{sample('sf0.001')}/{table}.parquet").write.parquet(
            f"{extracts}/{table}.parquet"
        )
    # Made-up order lines with broken keys, appended to the copied extract.
    bad = spark.createDataFrame(
        [(None, "X-1", 1, None, 1), (5, None, 2, None, 2), (7, "X-1", 3, None, 3)],
        SOURCE_SCHEMAS["orderdetails"],
    )
    bad.write.mode("append").parquet(f"{extracts}/orderdetails.parquet")
    target = str(tmp_path / "source")
    report = {r.table_name: r for r in load_operational_tables(spark, extracts, target).collect()}
    n = spark.read.parquet(f"{sample('sf0.001')}/orderdetails.parquet").count()
    line = report["orderdetails"]
    assert (line.rows_read, line.rows_loaded, line.rows_rejected) == (n + 3, n + 1, 2)
    assert spark.read.parquet(f"{target}/orderdetails.parquet").count() == n + 1
    assert spark.read.parquet(f"{target}/_rejected/orderdetails").count() == 2
    again = {r.table_name: r.rows_loaded for r in load_operational_tables(spark, extracts, target).collect()}
    assert spark.read.parquet(f"{target}/orderdetails.parquet").count() == again["orderdetails"] == n + 1
