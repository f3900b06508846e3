"""Warehouse refresh: source tables -> five dimensions -> stock health and four daily facts.

Flow of one refresh:

1. Build the dimensions lazily from the source tables.
2. Check them before anything is written.  Duplicate or NULL dimension keys
   always stop the refresh; with ``missing_office="fail"`` (the default) every
   dimension check is fatal, including customers whose sales cannot reach an
   office.  With ``missing_office="keep"`` the other checks are reported.
3. Write the dimensions.  Every table is replaced, except ``dim_date``, which
   only gains the dates it lacks and never loses old ones.
4. Reread the written dimensions and build the facts from them, each sales
   fact with a unique ``fact_id``; write the facts.
5. Report the rows each warehouse table holds.

Restarting: every step is idempotent (replacing writes, and an insert of
missing dates computed against what is already stored), and facts are always
rebuilt from the dimensions written by the same run.  A refresh that stopped
anywhere -- between two writes or inside one -- is resumed by running it
again; the warehouse then equals the result of one uninterrupted run.
Uncommitted output of a killed write sits in ``_temporary`` folders, which
readers ignore and the next write of that table replaces.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import dimensions as dims
from salesmart.operators import facts
from salesmart.operators.quality import dimension_column_checks, dimension_violations
from salesmart.sources.schemas import DIMENSION_KEYS, FACT_GRAIN, SALES_FACTS, WAREHOUSE_TABLES
from salesmart.sources.tables import read_table, read_table_if_exists, write_table

MISSING_OFFICE_MODES = ("fail", "keep")
VIOLATION_SCHEMA = "table_name string, column_name string, rule string, n bigint"


class DimensionCheckFailed(RuntimeError):
    """Raised before any write when built dimensions break the warehouse's constraints."""

    def __init__(self, violations: list[tuple[str, str, str, int]]):
        self.violations = violations
        lines = ", ".join(f"{t}.{c} {r}={n}" for t, c, r, n in violations)
        super().__init__(f"dimension checks failed ({len(violations)} violations): {lines}")


@dataclass
class RefreshReport:
    counts: list[tuple[str, int]]
    violations: list[tuple[str, str, str, int]]


def build_dimensions(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five dimensions as lazy DataFrames, in write order."""
    return {
        "dim_date": dims.dim_date(sources["order_headers"], sources["payments"]),
        "dim_product": dims.dim_product(sources["products"]),
        "dim_customer": dims.dim_customer(sources["customers"], sources["employees"]),
        "dim_office": dims.dim_office(sources["offices"]),
        "dim_order_details": dims.dim_order_details(sources["order_headers"], sources["orderdetails"]),
    }


def check_dimensions(built: Mapping[str, DataFrame]) -> list[tuple[str, str, str, int]]:
    """All dimension violations, as small tuples (at most a few per column)."""
    return [tuple(r) for r in dimension_violations(built).collect()]


def fatal_violations(
    violations: list[tuple[str, str, str, int]], missing_office: str
) -> list[tuple[str, str, str, int]]:
    """The violations that stop a refresh under the given mode."""
    if missing_office == "fail":
        return list(violations)
    return [
        v
        for v in violations
        if v[2] == "duplicate_key" or (v[2] == "null" and DIMENSION_KEYS.get(v[0]) == v[1])
    ]


def _write_counted(df: DataFrame, root: str, table: str, mode: str = "overwrite", checks=None) -> dict[str, int]:
    """Write a table, observing its row count (and optional check counts) during the write."""
    metrics = [F.count(F.lit(1)).alias("rows")]
    for i, (_, _, expr) in enumerate(checks or []):
        metrics.append(expr.alias(f"c{i}"))
    obs = Observation(f"write_{table}_{uuid.uuid4().hex[:8]}")
    write_table(df.observe(obs, *metrics), root, table, mode=mode)
    return {k: int(v) for k, v in obs.get.items()}


def _run_concurrently(tasks: dict[str, Callable[[], object]], workers: int) -> dict[str, object]:
    """Run independent Spark writes from several threads; Spark schedules their jobs side by side.

    Every task runs to completion; the first error is raised afterwards.
    """
    if workers <= 1 or len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    results: dict[str, object] = {}
    errors: list[BaseException] = []
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except BaseException as exc:
                errors.append(exc)
    if errors:
        raise errors[0]
    return results


def _notifier(on_written: Callable[[str], None] | None) -> Callable[[str], None]:
    lock = threading.Lock()

    def notify(name: str) -> None:
        if on_written:
            with lock:
                on_written(name)

    return notify


def write_dimensions(
    spark: SparkSession,
    built: Mapping[str, DataFrame],
    root: str,
    on_written: Callable[[str], None] | None = None,
    observe_line_checks: bool = False,
    workers: int = 1,
) -> tuple[dict[str, int], list[tuple[str, str, str, int]]]:
    """Write the dimensions: replace all but ``dim_date``, which only gains missing dates.

    Returns the rows each table holds afterwards and, with
    ``observe_line_checks``, the column violations of ``dim_order_details``
    counted while it was written (so the large table is read once).  The
    dimensions are independent, so up to ``workers`` of them are written at
    the same time.
    """
    notify = _notifier(on_written)
    found: list[tuple[str, str, str, int]] = []

    def write_one(name: str, df: DataFrame) -> int:
        if name == "dim_date":
            existing = read_table_if_exists(spark, root, name)
            held = 0 if existing is None else existing.count()
            new = df if existing is None else dims.missing_dates(existing, df)
            rows = held + _write_counted(new, root, name, mode="append")["rows"]
        elif name == "dim_order_details" and observe_line_checks:
            checks = dimension_column_checks(df)
            metrics = _write_counted(df, root, name, checks=checks)
            rows = metrics["rows"]
            found.extend(
                (name, c, r, metrics[f"c{i}"]) for i, (c, r, _) in enumerate(checks) if metrics[f"c{i}"] > 0
            )
        else:
            rows = _write_counted(df, root, name)["rows"]
        notify(name)
        return rows

    tasks = {name: (lambda n=name, d=df: write_one(n, d)) for name, df in built.items()}
    counts = _run_concurrently(tasks, workers)
    return {name: int(rows) for name, rows in counts.items()}, found


def _with_ids(df: DataFrame, table: str) -> DataFrame:
    return facts.with_fact_ids(df, FACT_GRAIN[table])


def write_facts(
    spark: SparkSession,
    root: str,
    on_written: Callable[[str], None] | None = None,
    workers: int = 1,
) -> dict[str, int]:
    """Build the five facts from the stored dimensions and write them.

    The order-line table is aggregated twice (per product-day and per
    customer-day) plus once for stock; the product-line fact is rolled up from
    the written product fact, and the office fact from the written city fact
    and each customer's office, so no aggregate of the lines is recomputed.
    Stock, city and product facts are independent and written side by side,
    then the two roll-ups.
    """
    lines = read_table(spark, root, "dim_order_details")
    product = read_table(spark, root, "dim_product")
    customer = read_table(spark, root, "dim_customer")
    office = read_table(spark, root, "dim_office")
    notify = _notifier(on_written)

    def put(name: str, build: Callable[[], DataFrame]) -> Callable[[], int]:
        def run() -> int:
            rows = _write_counted(build(), root, name)["rows"]
            notify(name)
            return rows

        return run

    def productline() -> DataFrame:
        stored = read_table(spark, root, "fact_product_sales").drop("fact_id")
        return _with_ids(facts.productline_sales_from_product_sales(stored), "fact_productline_sales")

    def office_daily() -> DataFrame:
        stored = read_table(spark, root, "fact_city_sales").drop("fact_id")
        daily = stored.join(customer.select("customer_key", "office_key"), "customer_key", "inner")
        return _with_ids(facts.office_sales_from_customer_daily(daily, office), "fact_office_sales")

    counts = _run_concurrently(
        {
            "fact_stock_health": put("fact_stock_health", lambda: facts.stock_health(product, lines)),
            "fact_city_sales": put(
                "fact_city_sales", lambda: _with_ids(facts.city_sales(lines, customer), "fact_city_sales")
            ),
            "fact_product_sales": put(
                "fact_product_sales", lambda: _with_ids(facts.product_sales(lines, product), "fact_product_sales")
            ),
        },
        workers,
    )
    counts.update(
        _run_concurrently(
            {
                "fact_productline_sales": put("fact_productline_sales", productline),
                "fact_office_sales": put("fact_office_sales", office_daily),
            },
            workers,
        )
    )
    return {name: int(rows) for name, rows in counts.items()}


def table_counts(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """Rows held by each warehouse table (Parquet footers answer these counts)."""
    return [(name, read_table(spark, root, name).count()) for name in WAREHOUSE_TABLES]


def refresh_warehouse(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    root: str,
    missing_office: str = "fail",
    on_written: Callable[[str], None] | None = None,
    workers: int = 4,
) -> RefreshReport:
    """Rebuild the warehouse under ``root`` from the source tables.

    Raises ``DimensionCheckFailed`` before any write when a fatal check fails.
    With ``missing_office="keep"`` only key checks are fatal, so the large
    order-line table is not checked in advance: its column checks are counted
    while it is written and reported with the others.  ``on_written`` is called
    with each table name after its write completes.  Independent tables are
    written by up to ``workers`` concurrent Spark jobs.
    """
    if missing_office not in MISSING_OFFICE_MODES:
        raise ValueError(f"missing_office must be one of {MISSING_OFFICE_MODES}")
    built = build_dimensions(sources)
    keep = missing_office == "keep"
    if not keep:
        # Checked before the write and then written: computed once, kept on
        # executors' memory and disk; lost blocks are recomputed from lineage.
        built["dim_order_details"] = built["dim_order_details"].persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked = {k: v for k, v in built.items() if not (keep and k == "dim_order_details")}
        violations = check_dimensions(checked)
        fatal = fatal_violations(violations, missing_office)
        if fatal:
            raise DimensionCheckFailed(fatal)
        counts, line_violations = write_dimensions(
            spark, built, root, on_written, observe_line_checks=keep, workers=workers
        )
    finally:
        if not keep:
            built["dim_order_details"].unpersist()
    counts.update(write_facts(spark, root, on_written, workers=workers))
    report = RefreshReport([(t, counts[t]) for t in WAREHOUSE_TABLES], violations + line_violations)
    write_report(spark, root, report)
    return report


def write_report(spark: SparkSession, root: str, report: RefreshReport) -> None:
    """Keep the last refresh's row counts and reported violations as JSON lines under ``_refresh``.

    Readers of the warehouse ignore the underscore folder; operators read it to
    see what the last refresh wrote and which dimension checks it reported.
    """
    base = f"{root.rstrip('/')}/_refresh"
    counts_frame(spark, report.counts).coalesce(1).write.mode("overwrite").json(f"{base}/counts")
    violations_frame(spark, report.violations).coalesce(1).write.mode("overwrite").json(f"{base}/violations")


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def violations_frame(spark: SparkSession, violations: list[tuple[str, str, str, int]]) -> DataFrame:
    return spark.createDataFrame(violations, VIOLATION_SCHEMA)


def fact_id_report(spark: SparkSession, root: str) -> DataFrame:
    """Per stored sales fact: rows, distinct non-null fact ids, and rows without one."""
    parts = [
        read_table(spark, root, name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("fact_id").alias("distinct_ids"),
            F.count_if(F.col("fact_id").isNull()).alias("null_ids"),
        )
        for name in SALES_FACTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", *[F.col(c).cast("bigint") for c in ("row_count", "distinct_ids", "null_ids")])


__all__ = [
    "DimensionCheckFailed",
    "RefreshReport",
    "build_dimensions",
    "check_dimensions",
    "counts_frame",
    "fact_id_report",
    "refresh_warehouse",
    "table_counts",
    "violations_frame",
]
