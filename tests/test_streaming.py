"""Streaming jobs equal the batch facts over the rows that arrived, across batches and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.operators import dimensions as dims
from salesmart.operators import facts, quality
from salesmart.sources.schemas import SOURCE_SCHEMAS
from salesmart.streaming import sales
from tests.conftest import rows_of

D = Decimal
day = dt.date


def _df(spark, table, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[table])


@pytest.fixture(scope="module")
def world(spark):
    # Made-up orders: order 4 is dated long before the others and arrives last;
    # order 5 has no header; order 1 has a repeated line in a later file.
    headers = _df(
        spark,
        "order_headers",
        [
            (1, day(2025, 5, 1), None, None, "Shipped", None, 10),
            (2, day(2025, 5, 2), None, None, "Shipped", None, 11),
            (3, day(2025, 5, 2), None, None, "Shipped", None, 10),
            (4, day(2023, 1, 1), None, None, "Shipped", None, 12),
            (6, None, None, None, "Shipped", None, 10),
        ],
    )
    products = _df(
        spark,
        "products",
        [("P1", "One", "L", None, None, None, 100, D("1.00"), D("9.00")), ("P2", "Two", "L", None, None, None, 5, D("1.00"), D("9.00"))],
    )
    customers = _df(
        spark,
        "customers",
        [(10, "A", None, None, None, None, None, "Oslo", None, None, "NO", 1, None), (11, "B", None, None, None, None, None, None, None, None, "PE", None, None)],
    )
    employees = _df(spark, "employees", [(1, None, None, None, None, "O1", None, None)])
    files = [
        [(1, "P1", 2, D("3.00"), 1), (2, "P2", 1, D("4.00"), 1)],
        [(1, "P2", 5, D("2.00"), 2), (3, "P1", 1, None, 1), (5, "P1", 7, D("1.00"), 1)],
        [(1, "P1", 2, D("3.00"), 1), (6, "P1", 1, D("1.00"), 1), (2, "X", 1, D("1.00"), 2)],
        [(4, "P1", 3, D("2.50"), 1), (4, "P2", 1, D("1.00"), 2)],
    ]
    return headers, products, customers, employees, files


def _land(spark, base, table, files):
    for i, rows in enumerate(files):
        _df(spark, table, rows).coalesce(1).write.mode("append").parquet(f"{base}/{table}")
    return f"{base}/{table}"


def _all_lines(spark, files):
    return _df(spark, "orderdetails", [r for f in files for r in f])


def test_product_sales_stream_with_restart(spark, world, tmp_path):
    headers, products, _, _, files = world
    landing = _land(spark, str(tmp_path), "orderdetails", files[:2])
    product = dims.dim_product(products)
    log = sales.product_sales_log(str(tmp_path / "out"))
    checkpoint = str(tmp_path / "checkpoint")

    def run():
        handler = sales.product_sales_handler(headers, product, log)
        stream = sales.read_arrivals(spark, landing, "orderdetails", 1)
        sales.start(stream, handler, checkpoint, "product_sales_test").awaitTermination()

    run()
    # More files arrive after the stop; the restarted query picks up from its checkpoint.
    _land(spark, str(tmp_path), "orderdetails", files[2:])
    run()
    got = rows_of(sales.product_sales_table(spark, log))
    expected = rows_of(facts.product_sales(dims.dim_order_details(headers, _all_lines(spark, files)), product))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    # Folding the log into a base snapshot changes nothing.
    log.compact(spark)
    assert sorted(rows_of(sales.product_sales_table(spark, log)), key=repr) == sorted(expected, key=repr)


def test_replayed_batch_is_not_counted_twice(spark, world, tmp_path):
    headers, products, _, _, files = world
    product = dims.dim_product(products)
    log = sales.product_sales_log(str(tmp_path / "out"))
    handler = sales.product_sales_handler(headers, product, log)
    batch = _df(spark, "orderdetails", files[0])
    handler(batch, 0)
    handler(batch, 0)
    expected = rows_of(facts.product_sales(dims.dim_order_details(headers, batch), product))
    assert sorted(rows_of(sales.product_sales_table(spark, log)), key=repr) == sorted(expected, key=repr)


def test_city_stream_keeps_distinct_orders_exact(spark, world, tmp_path):
    headers, _, customers, employees, files = world
    landing = _land(spark, str(tmp_path), "orderdetails", files)
    customer = dims.dim_customer(customers, employees)
    log = sales.city_orders_log(str(tmp_path / "out"))
    stream = sales.read_arrivals(spark, landing, "orderdetails", 1)
    sales.start(stream, sales.city_sales_handler(headers, customer, log), str(tmp_path / "cp"), "city_test").awaitTermination()
    got = rows_of(sales.city_sales_table(spark, log))
    expected = rows_of(facts.city_sales(dims.dim_order_details(headers, _all_lines(spark, files)), customer))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_stock_stream_lists_every_product(spark, world, tmp_path):
    headers, products, _, _, files = world
    landing = _land(spark, str(tmp_path), "orderdetails", files[:1])
    log = sales.stock_log(str(tmp_path / "out"))
    stream = sales.read_arrivals(spark, landing, "orderdetails", 1)
    sales.start(stream, sales.stock_handler(headers, log), str(tmp_path / "cp"), "stock_test").awaitTermination()
    product = dims.dim_product(products)
    got = rows_of(sales.stock_health_table(spark, log, product))
    expected = rows_of(facts.stock_health(product, dims.dim_order_details(headers, _all_lines(spark, files[:1]))))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_payment_check_with_payments_ahead(spark, world, tmp_path):
    _, _, _, _, files = world
    # Made-up payments: a wire reference and a zero-padded check number name no order.
    payments = [
        [(10, "CHK-1", day(2025, 5, 1), D("26.00")), (11, "CHK-2", day(2025, 5, 2), D("4.00")), (10, "CHK-9", None, D("1.00"))],
        [(10, "WIRE-7", None, D("5.00")), (10, "CHK-007", None, D("5.00"))],
    ]
    line_landing = _land(spark, str(tmp_path), "orderdetails", files[:1])
    pay_landing = _land(spark, str(tmp_path), "payments", payments)
    log = sales.payment_log(str(tmp_path / "out"))
    checkpoint = str(tmp_path / "cp")

    def run():
        stream = sales.payment_arrivals(
            sales.read_arrivals(spark, line_landing, "orderdetails", 1),
            sales.read_arrivals(spark, pay_landing, "payments", 1),
        )
        sales.start(stream, sales.payment_handler(log), checkpoint, "payments_test").awaitTermination()

    run()
    early = {r[0] for r in rows_of(sales.payment_mismatch_table(spark, log))}
    assert 1 in early  # order 1 is underpaid until its later lines arrive
    _land(spark, str(tmp_path), "orderdetails", files[1:])
    run()
    got = rows_of(sales.payment_mismatch_table(spark, log))
    pay = _df(spark, "payments", [r for f in payments for r in f])
    expected = rows_of(quality.payment_amount_mismatches(_all_lines(spark, files), pay))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_date_stream_inserts_each_date_once(spark, world, tmp_path):
    headers, _, _, _, _ = world
    header_rows = [tuple(r) for r in headers.collect()]
    pay_rows = [(10, "CHK-1", day(2025, 5, 1), D("1.00")), (10, "CHK-2", day(2024, 2, 29), D("1.00"))]
    h_landing = _land(spark, str(tmp_path), "order_headers", [header_rows[:2], header_rows[2:]])
    p_landing = _land(spark, str(tmp_path), "payments", [pay_rows])
    warehouse = str(tmp_path / "wh")
    dates = sales.arriving_dates(
        sales.read_arrivals(spark, h_landing, "order_headers", 1), sales.read_arrivals(spark, p_landing, "payments", 1)
    )
    sales.start(dates, sales.date_handler(warehouse), str(tmp_path / "cp"), "dates_test").awaitTermination()
    from salesmart.sources.tables import read_table

    got = rows_of(read_table(spark, warehouse, "dim_date"))
    assert sorted(got) == sorted(rows_of(dims.dim_date(headers, _df(spark, "payments", pay_rows))))


def test_compaction_between_batches_and_replays(spark, world, tmp_path):
    headers, products, _, _, files = world
    product = dims.dim_product(products)
    log = sales.product_sales_log(str(tmp_path / "out"))
    handler = sales.product_sales_handler(headers, product, log)
    batches = [_df(spark, "orderdetails", rows) for rows in files]
    handler(batches[0], 0)
    handler(batches[1], 1)
    log.compact(spark)
    handler(batches[1], 1)  # a replay of a batch already folded into the base
    handler(batches[2], 2)
    log.compact(spark)
    handler(batches[3], 3)
    expected = rows_of(facts.product_sales(dims.dim_order_details(headers, _all_lines(spark, files)), product))
    assert sorted(rows_of(sales.product_sales_table(spark, log)), key=repr) == sorted(expected, key=repr)


def test_a_stopped_fold_loses_nothing(spark, tmp_path, monkeypatch):
    """The stream folds by itself; a fold stopped after its data was written is repeated with its batch."""
    from pyspark.sql import DataFrameWriter

    from salesmart.streaming.changelog import DeltaLog

    schema = sales.STOCK_SCHEMA
    log = DeltaLog(str(tmp_path / "log"), schema, ("product_key",), batches_per_base=3)
    batch = lambda n: spark.createDataFrame([("a", 10**n), (f"p{n}", 1)], schema)
    units = lambda: {row.product_key: row.units for row in log.current(spark).collect()}
    write = DataFrameWriter.parquet

    def stopping(writer, path, *args, **kwargs):
        if path.endswith("versions"):
            raise InterruptedError
        write(writer, path, *args, **kwargs)

    for n in range(9):
        if n in (2, 5):
            with monkeypatch.context() as patched, pytest.raises(InterruptedError):
                patched.setattr(DataFrameWriter, "parquet", stopping)
                log.write(batch(n), n)
            assert units()["a"] == int("1" * (n + 1))
        log.write(batch(n), n)
        assert units() == {"a": int("1" * (n + 1)), **{f"p{i}": 1 for i in range(n + 1)}}
    # All nine batches are in the base; none is read any more.
    assert log._newer(spark).count() == 0


def test_a_fold_after_an_empty_batch(spark, tmp_path):
    from salesmart.streaming.changelog import DeltaLog

    log = DeltaLog(str(tmp_path / "log"), sales.STOCK_SCHEMA, ("product_key",), batches_per_base=2)
    row = spark.createDataFrame([("a", 1)], sales.STOCK_SCHEMA)
    for n, batch in enumerate([row, row.limit(0), row, row]):
        log.write(batch, n)
        log.write(batch, n)
    assert rows_of(log.current(spark)) == [("a", 3)]
