"""Incremental maintenance ends exactly as a full rebuild and leaves untouched rows alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.plans import incremental
from salesmart.plans.incremental import apply_new_orders, apply_order_changes, merge_customer_batch
from salesmart.plans.refresh import refresh_warehouse
from salesmart.sources.schemas import FACT_GRAIN, FACTS, SALES_FACTS
from salesmart.sources.tables import Sources, read_source, read_table, write_source
from tests.conftest import rows_of, sample


ORDER_TABLES = ("order_headers", "orderdetails")


class Stopped(Exception):
    """Stands for a lost driver in the middle of an update."""


def _stopping_after(writes: int, write):
    """``write`` that raises once it has been called ``writes`` times."""
    calls = []

    def stopping(*args, **kwargs):
        write(*args, **kwargs)
        calls.append(1)
        if len(calls) == writes:
            raise Stopped

    return stopping


def _loaded(spark, root, tables):
    for table, df in tables.items():
        write_source(df, root, table)
    return Sources(spark, root).all()


def _files(folder):
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def _assert_rebuilt(spark, warehouse, rebuilt):
    """All facts equal those of a full refresh, and ids are unique."""
    for table in FACTS:
        updated, expected = read_table(spark, warehouse, table), read_table(spark, rebuilt, table)
        cols = [c for c in expected.columns if c != "fact_id"]
        assert sorted(rows_of(updated.select(*cols)), key=repr) == sorted(rows_of(expected.select(*cols)), key=repr), table
        if "fact_id" in updated.columns:
            ids = [r.fact_id for r in updated.select("fact_id").collect()]
            assert len(ids) == len(set(ids)) and all(i and i > 0 for i in ids)


def _changes(tables):
    """Orders ending in 0 are new, in 1 withdrawn, in 2 a day later and larger; made up for the test."""
    digit = F.col("orderNumber") % 10
    before, after, batch = dict(tables), dict(tables), []
    for table in ORDER_TABLES:
        df = tables[table]
        value = F.date_add("orderDate", 1) if table == "order_headers" else F.col("quantityOrdered") + 1
        column = "orderDate" if table == "order_headers" else "quantityOrdered"
        after[table] = df.where(digit != 1).withColumn(column, F.when(digit == 2, value).otherwise(F.col(column)))
        before[table] = df.where(digit != 0)
        batch.append(after[table].where(digit.isin(0, 2)))
    numbers = tables["order_headers"].select("orderNumber").union(tables["orderdetails"].select("orderNumber"))
    return before, after, batch, numbers.where(digit == 1)


# Stops after the record of the staged update, and after some of the stored tables.
@pytest.mark.parametrize("stop", [None, ("_record", 1), ("replace_parts", 4)])
def test_changes_match_a_full_rebuild(spark, tmp_path, monkeypatch, stop):
    source, warehouse, full = str(tmp_path / "src"), str(tmp_path / "wh"), str(tmp_path / "full")
    tables = Sources(spark, sample("sf0.001" if stop else "odd")).all()
    if stop:
        # Few months, and so few files, are enough to stop at.
        tables["order_headers"] = tables["order_headers"].where("year(orderDate) = 2025 AND month(orderDate) < 3")
    before, after, batch, withdrawn = _changes(tables)
    refresh_warehouse(spark, _loaded(spark, source, before), warehouse, missing_office="keep")
    stored = {t: {tuple(r[c] for c in FACT_GRAIN[t]): r for r in read_table(spark, warehouse, t).collect()} for t in SALES_FACTS}
    lines = read_table(spark, warehouse, "dim_order_details")
    touched = lines.where("order_number % 10 in (1, 2)").select("date_key", "customer_key", "product_key").collect()
    if stop:
        name, writes = stop
        with monkeypatch.context() as patched, pytest.raises(Stopped):
            patched.setattr(incremental, name, _stopping_after(writes, getattr(incremental, name)))
            apply_order_changes(spark, source, warehouse, *batch, withdrawn)
    apply_order_changes(spark, source, warehouse, *batch, withdrawn)
    apply_order_changes(spark, source, warehouse, *batch, withdrawn)

    refresh_warehouse(spark, after, full, missing_office="keep")
    _assert_rebuilt(spark, warehouse, full)
    for table in ORDER_TABLES:
        assert sorted(rows_of(read_source(spark, source, table)), key=repr) == sorted(rows_of(after[table]), key=repr)

    more = spark.read.parquet(f"{full}/dim_order_details").where("order_number % 10 in (0, 2)")
    touched += more.select("date_key", "customer_key", "product_key").collect() if not stop else []
    for table, key in (("fact_city_sales", "customer_key"), ("fact_product_sales", "product_key")):
        keys = {(r.date_key, r[key]) for r in touched}
        now = {tuple(r[c] for c in FACT_GRAIN[table]): r for r in read_table(spark, warehouse, table).collect()}
        same = [k for k in stored[table] if k not in keys]
        if not stop:
            assert same and all(now[k] == stored[table][k] for k in same)
        # A key that goes on existing keeps its id.
        assert all(now[k].fact_id == row.fact_id for k, row in stored[table].items() if k in now)


def test_a_small_batch_leaves_other_months_alone(spark, tmp_path):
    source, warehouse = str(tmp_path / "src"), tmp_path / "wh"
    tables = _loaded(spark, source, Sources(spark, sample("sf0.001")).all())
    refresh_warehouse(spark, tables, str(warehouse), missing_office="keep")
    before = _files(warehouse)
    order = tables["order_headers"].where("trunc(orderDate, 'month') = date'2024-05-01'").agg(F.min("orderNumber").alias("orderNumber"))
    headers = tables["order_headers"].join(order, "orderNumber", "left_semi")
    apply_order_changes(spark, source, str(warehouse), headers.limit(0), tables["orderdetails"].limit(0), headers)
    after = _files(warehouse)
    months = {path.split("/")[1] for path in before.keys() ^ after.keys() if path.split("/")[0] in SALES_FACTS}
    assert months == {"part=202405"}


def test_new_orders_are_added_once(spark, tmp_path):
    """Lines of stored orders, and orders of stored lines, arrive in the second batch."""
    source, warehouse, full = str(tmp_path / "src"), str(tmp_path / "wh"), str(tmp_path / "full")
    tables = Sources(spark, sample("odd")).all()
    late = {"order_headers": F.col("orderNumber") % 10 == 3, "orderdetails": (F.col("orderNumber") + F.length("productCode")) % 7 == 1}
    first = {name: df.where(~late[name]) if name in late else df for name, df in tables.items()}
    refresh_warehouse(spark, _loaded(spark, source, first), warehouse, missing_office="keep")
    for _ in range(2):
        batch = [tables[name].where(late[name]) for name in ORDER_TABLES]
        apply_new_orders(spark, source, warehouse, *batch, batch_id="late")
    refresh_warehouse(spark, tables, full, missing_office="keep")
    _assert_rebuilt(spark, warehouse, full)


def test_customer_merge_is_an_upsert(spark, tmp_path):
    src = Sources(spark, sample("sf0.01"))
    root = str(tmp_path / "wh")
    refresh_warehouse(spark, src.all(), root, missing_office="keep")
    before = {r.customer_key: r for r in read_table(spark, root, "dim_customer").collect()}
    # A made-up customer next to a renamed existing one.
    batch = src.customers.where(F.col("customerNumber") == 100002).withColumn("customerName", F.lit("Renamed"))
    new = src.customers.limit(1).withColumn("customerNumber", F.lit(999999999).cast("bigint"))
    merge_customer_batch(spark, root, batch.unionByName(new), src.employees)
    after = {r.customer_key: r for r in read_table(spark, root, "dim_customer").collect()}
    assert set(after) == set(before) | {999999999}
    assert after[100002].customer_name == "Renamed"
    assert all(after[k] == v for k, v in before.items() if k != 100002)
