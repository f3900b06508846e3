"""Incremental maintenance of a stored warehouse.

* ``apply_order_changes``: new, corrected and withdrawn orders.  The source tables, the
  order-line table, the five facts and ``dim_date`` end exactly as after a full rebuild.
* ``apply_new_orders``: the same for a batch that only adds orders and order lines.
* ``add_new_dates``: insert the dates the date dimension lacks.
* ``merge_customer_batch``: upsert new and changed customers into ``dim_customer``.

An update reads and writes only the months in which a changed order was or is dated, and the
blocks of order numbers that hold one.  In those months the order lines are put together
anew: the stored ones without the changed orders, and these orders' new lines.  Fact rows
that a changed order touches, by its old state or its new one, are computed from them again,
so that rows left without lines are gone; all others keep their values and ``fact_id``.

Updates are staged first.  Once everything is staged the update is recorded in the warehouse,
and only then do stored tables change.  An update that was stopped after that is finished by
the next one, before it does its own work.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import dimensions as dims
from salesmart.operators import facts
from salesmart.sources.schemas import FACT_GRAIN, SALES_FACTS, SOURCE_SCHEMAS
from salesmart.sources.tables import (
    conform,
    month,
    order_part,
    read_source,
    read_table,
    read_table_if_exists,
    replace_parts,
    source_path,
    table_path,
    write_table,
)

UPDATE_SCHEMA = "id string, stage string, parts string"
ORDER_TABLES = ("order_headers", "orderdetails")


def replace_table(spark: SparkSession, df: DataFrame, root: str, table: str) -> None:
    """Replace a stored table with ``df``, which may itself read that table."""
    stage = f"{root.rstrip('/')}/_staging/{table}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(stage)
    write_table(spark.read.schema(df.schema).parquet(stage), root, table)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Iterable[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; right-side key copies are prefixed ``_r_``."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how)


def _numbers(df: DataFrame, value: F.Column) -> list[int]:
    """The distinct values of a column that has few: months, or blocks of order numbers."""
    return sorted(row[0] for row in df.select(value).distinct().collect())


def _with_changes(stored: DataFrame, rebuilt: DataFrame, touched: DataFrame, table: str) -> DataFrame:
    """A fact's months after an update.

    ``rebuilt`` has the new values of the ``touched`` keys, as far as these still have lines.
    Keys that were stored keep their ``fact_id``.
    """
    grain = FACT_GRAIN[table]
    rebuilt = rebuilt.select(*[c for c in stored.columns if c != "fact_id"])
    kept = _null_safe_join(stored, touched, grain, "left_anti")
    ids = stored.select(*grain, "fact_id")
    matched = _null_safe_join(rebuilt, ids, grain, "left").select(*rebuilt.columns, "fact_id")
    fresh = facts.with_fact_ids(matched.where("fact_id IS NULL").drop("fact_id"), grain, stored)
    return conform(kept.unionByName(matched.where("fact_id IS NOT NULL")).unionByName(fresh), table)


class _Stage:
    """A folder in which the new content of tables is put together."""

    def __init__(self, spark: SparkSession, warehouse_root: str):
        self.spark, self.root = spark, f"{warehouse_root.rstrip('/')}/_staging/{uuid.uuid4().hex[:12]}"

    def put(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")


def apply_order_changes(
    spark: SparkSession,
    source_root: str,
    warehouse_root: str,
    headers: DataFrame,
    lines: DataFrame,
    withdrawn: DataFrame | None = None,
    batch_id: str | None = None,
) -> None:
    """Apply new, corrected and withdrawn orders to the source tables and the warehouse.

    ``headers`` and ``lines`` (source schemas of ``order_headers`` and ``orderdetails``) hold
    the whole new state of every new or corrected order; ``withdrawn`` has the ``orderNumber``
    of those to remove.  Orders that the batch doesn't name stay as they are.

    Applying a batch again changes nothing more, and an update that was stopped is finished
    by calling this again with the same batch.  A batch whose ``batch_id`` was applied
    before is left alone.  The source tables must be stored in parts, as
    ``load_operational_tables`` and ``write_source`` leave them.
    """
    finish_update(spark, source_root, warehouse_root)
    if batch_id is not None and _is_done(spark, warehouse_root, batch_id):
        return
    stage, parts = _Stage(spark, warehouse_root), {}
    new = {"order_headers": stage.put("new_headers", headers), "orderdetails": stage.put("new_lines", lines)}
    named = [df.select("orderNumber") for df in (*new.values(), *([withdrawn] if withdrawn is not None else []))]
    changed = named[0]
    for more in named[1:]:
        changed = changed.union(more)
    changed = stage.put("changed", changed.select(F.col("orderNumber").cast("long")).distinct())
    blocks = _numbers(changed, order_part("orderNumber"))

    def in_blocks(table: str) -> DataFrame:
        return read_source(spark, source_root, table, parts=blocks)

    before = in_blocks("order_headers").join(changed, "orderNumber", "left_semi")
    months = _numbers(before.select("orderDate").union(new["order_headers"].select("orderDate")), month("orderDate"))
    for table in ORDER_TABLES:
        stored = in_blocks(table)
        others = _null_safe_join(stored, changed, ["orderNumber"], "left_anti")
        stage.put(table, others.unionByName(new[table].select(*stored.columns)))
        parts[table] = blocks

    details = read_table(spark, warehouse_root, "dim_order_details", months)
    changed = changed.withColumnRenamed("orderNumber", "order_number")
    more = dims.dim_order_details(new["order_headers"], new["orderdetails"])
    touched = details.join(changed, "order_number", "left_semi").unionByName(more)
    touched = stage.put("touched", touched.select("date_key", "customer_key", "product_key").distinct())
    details = stage.put("dim_order_details", _null_safe_join(details, changed, ["order_number"], "left_anti").unionByName(more))
    parts["dim_order_details"] = months
    _stage_facts(spark, warehouse_root, stage, details, touched, months)
    parts |= dict.fromkeys(SALES_FACTS, months)

    record = [(batch_id or stage.root, stage.root, json.dumps(parts))]
    _record(spark, warehouse_root, "prepared", record)
    finish_update(spark, source_root, warehouse_root)


def _stage_facts(
    spark: SparkSession, warehouse_root: str, stage: _Stage, lines: DataFrame, touched: DataFrame, months: list[int]
) -> None:
    """Put together the facts' new months from all order lines of these months."""
    product, customer, office = (
        read_table(spark, warehouse_root, table) for table in ("dim_product", "dim_customer", "dim_office")
    )

    def staged(table: str, keys: DataFrame, rebuilt: DataFrame) -> DataFrame:
        stored = read_table(spark, warehouse_root, table, months)
        return stage.put(table, _with_changes(stored, rebuilt, keys, table))

    def only(rows: DataFrame, keys: DataFrame) -> DataFrame:
        return _null_safe_join(rows, keys, keys.columns, "left_semi")

    keys = touched.select("date_key", "product_key").distinct()
    by_product = staged("fact_product_sales", keys, facts.product_sales(only(lines, keys), product))
    keys = keys.join(product.select("product_key", "product_line"), "product_key").select("date_key", "product_line").distinct()
    rebuilt = facts.productline_sales_from_product_sales(only(by_product.drop("fact_id"), keys))
    staged("fact_productline_sales", keys, rebuilt)

    keys = touched.select("date_key", "customer_key").distinct()
    by_customer = staged("fact_city_sales", keys, facts.city_sales(only(lines, keys), customer))
    offices = customer.select("customer_key", "office_key").where("office_key IS NOT NULL")
    keys = keys.join(offices, "customer_key").select("date_key", "office_key").distinct()
    daily = only(by_customer.drop("fact_id").join(offices, "customer_key"), keys)
    staged("fact_office_sales", keys, facts.office_sales_from_customer_daily(daily, office))

    # Units ever ordered are those of the product fact, in the stored months and the new ones.
    stored = read_table(spark, warehouse_root, "fact_product_sales").where(~month("date_key").isin(months))
    units = stored.select("product_key", "units_sold").union(by_product.select("product_key", "units_sold"))
    units = units.groupBy("product_key").agg(F.sum("units_sold").alias("units"))
    stage.put("fact_stock_health", facts.stock_health_from_totals(product, units))


def _updates(warehouse_root: str) -> str:
    return f"{warehouse_root.rstrip('/')}/_updates"


def _record(spark: SparkSession, warehouse_root: str, kind: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{_updates(warehouse_root)}/{kind}")


def _is_done(spark: SparkSession, warehouse_root: str, batch_id: str) -> bool:
    done = read_table_if_exists(spark, _updates(warehouse_root), "done")
    return done is not None and not done.where(F.col("id") == batch_id).isEmpty()


def finish_update(spark: SparkSession, source_root: str, warehouse_root: str) -> None:
    """Finish the update that was stopped while it changed stored tables, if there is one."""
    prepared = read_table_if_exists(spark, _updates(warehouse_root), "prepared")
    if prepared is None:
        return
    done = read_table_if_exists(spark, _updates(warehouse_root), "done")
    if done is not None:
        prepared = prepared.join(done.select("stage"), "stage", "left_anti")
    # Updates run one at a time, so at most one is open.
    for update in prepared.collect():
        for table, parts in json.loads(update.parts).items():
            staged = f"{update.stage}/{table}"
            if table in ORDER_TABLES:
                rows, path = spark.read.schema(SOURCE_SCHEMAS[table]).parquet(staged), source_path(source_root, table)
            else:
                rows, path = spark.read.parquet(staged), table_path(warehouse_root, table)
            replace_parts(rows, path, table, parts)
        write_table(spark.read.parquet(f"{update.stage}/fact_stock_health"), warehouse_root, "fact_stock_health")
        add_new_dates(spark, warehouse_root, spark.read.parquet(f"{update.stage}/new_headers"))
        _record(spark, warehouse_root, "done", [(update.id, update.stage, update.parts)])


def apply_new_orders(
    spark: SparkSession,
    source_root: str,
    warehouse_root: str,
    new_headers: DataFrame,
    new_lines: DataFrame,
    batch_id: str | None = None,
) -> None:
    """Add a batch of orders and order lines to the source tables and bring the warehouse up to date.

    Lines may belong to stored orders, and orders to lines stored before them.  With a
    ``batch_id``, an update that was stopped is finished by calling it again with the same
    id, and one that was finished is left alone; without one, each call adds the rows again.
    """
    finish_update(spark, source_root, warehouse_root)
    if batch_id is not None and _is_done(spark, warehouse_root, batch_id):
        return
    numbers = new_headers.select("orderNumber").union(new_lines.select("orderNumber")).distinct()
    blocks = _numbers(numbers, order_part("orderNumber"))
    whole = []
    for table, new in zip(ORDER_TABLES, (new_headers, new_lines)):
        stored = read_source(spark, source_root, table, parts=blocks)
        whole.append(_null_safe_join(stored, numbers, ["orderNumber"], "left_semi").unionByName(new))
    apply_order_changes(spark, source_root, warehouse_root, *whole, batch_id=batch_id)


def add_new_dates(
    spark: SparkSession, warehouse_root: str, order_headers: DataFrame, payments: DataFrame | None = None
) -> None:
    """Insert into ``dim_date`` the order and payment dates it lacks; change nothing else."""
    candidates = dims.dim_date(order_headers, payments)
    existing = read_table_if_exists(spark, warehouse_root, "dim_date")
    new = candidates if existing is None else dims.missing_dates(existing, candidates)
    write_table(new, warehouse_root, "dim_date", mode="append")


def merge_customer_batch(
    spark: SparkSession, warehouse_root: str, batch_customers: DataFrame, employees: DataFrame
) -> None:
    """Upsert a batch of source customer rows into the stored ``dim_customer``.

    The batch's office is derived as the dimension derives it (the rep's
    office).  New keys are inserted, keys in the batch replaced, all other
    rows left untouched; merging the same batch again changes nothing.
    """
    changes = dims.dim_customer(batch_customers, employees)
    existing = read_table(spark, warehouse_root, "dim_customer")
    replace_table(spark, dims.merge_customers(existing, changes), warehouse_root, "dim_customer")
