"""Streaming versions of the daily facts, the stock snapshot, the payment check and the date dimension.

Order lines (and, where needed, payments or order headers) arrive as Parquet
files in landing folders and are read with Spark's file stream source; the
other tables are read whole.  Each micro-batch is handled in ``foreachBatch``:

1. The batch's order lines are matched to their headers by reading only the
   headers the batch needs: a range filter on the order number, which Parquet
   row-group statistics use to skip data (order numbers rise with time, so a
   batch of new lines touches a narrow range), plus a semi-join with the
   batch's distinct order numbers, broadcast after a size check.  The large
   header table is never shuffled per batch.
2. The batch is aggregated to the result's grain.
3. The partial aggregate is written into the batch's own partition of a
   ``DeltaLog``, replacing any earlier attempt, so replays after a failure or a
   restart never count a row twice; progress is kept in the query checkpoint.

The current result sums the partials.  Nothing is dropped for lateness: a row
with an old order date updates its old day.  Distinct order counts stay exact
because partials are kept per order, and orders are counted after summing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from salesmart.functions.measures import as_total, line_amount, linked_order_number
from salesmart.operators import dimensions as dims
from salesmart.operators import facts
from salesmart.operators.common import BROADCAST_ROW_LIMIT
from salesmart.sources.schemas import SOURCE_SCHEMAS
from salesmart.sources.tables import read_table_if_exists, write_table
from salesmart.streaming.changelog import DeltaLog

SUM = DecimalType(38, 2)


def read_arrivals(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of ``table`` arriving as Parquet files under ``landing``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``handle``.

    With ``available_now`` it processes everything that has arrived, in as many
    micro-batches as the source allows, and then stops.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def batch_order_lines(batch_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Order lines of one micro-batch with their order's customer and date.

    Only headers within the batch's order-number range are read, and they are
    semi-joined with the batch's distinct order numbers; lines of unknown
    orders drop out, as in the batch fact.  When the batch holds at most
    ``BROADCAST_ROW_LIMIT`` distinct orders, the matching headers (one per
    order) are broadcast, so the micro-batch needs no shuffle at all.
    """
    lo, hi, orders = batch_lines.agg(
        F.min("orderNumber"), F.max("orderNumber"), F.count_distinct("orderNumber")
    ).first()
    if lo is None:
        return dims.dim_order_details(order_headers.limit(0), batch_lines.limit(0))
    numbers = batch_lines.select("orderNumber").distinct()
    small = orders <= BROADCAST_ROW_LIMIT
    if small:
        numbers = F.broadcast(numbers)
    headers = order_headers.where(F.col("orderNumber").between(lo, hi)).join(numbers, "orderNumber", "left_semi")
    return dims.dim_order_details(F.broadcast(headers) if small else headers, batch_lines)


def _persisted(handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Keep a micro-batch in memory while it is read several times."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    return run


# ------------------------------------------------------------- product sales

PRODUCT_SCHEMA = StructType(
    [
        StructField("date_key", DateType()),
        StructField("product_key", StringType()),
        StructField("product_name", StringType()),
        StructField("product_line", StringType()),
        StructField("total_revenue", SUM),
        StructField("units_sold", LongType()),
    ]
)


def product_sales_log(path: str) -> DeltaLog:
    return DeltaLog(path, PRODUCT_SCHEMA, ("date_key", "product_key", "product_name", "product_line"))


def product_sales_handler(order_headers: DataFrame, dim_product: DataFrame, log: DeltaLog):
    """``foreachBatch`` handler adding a batch's revenue and units per day and known product."""
    products = dim_product.select("product_key", "product_name", "product_line")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch_order_lines(batch, order_headers).join(products, "product_key")
        partial = lines.groupBy("date_key", "product_key", "product_name", "product_line").agg(
            F.sum(facts.amount()).cast(SUM).alias("total_revenue"),
            F.sum("quantity_ordered").cast("bigint").alias("units_sold"),
        )
        log.write(partial, batch_id)

    return _persisted(handle)


def product_sales_table(spark: SparkSession, log: DeltaLog) -> DataFrame:
    """Current daily revenue and units per product."""
    cur = log.current(spark)
    return cur.select(
        "date_key", "product_key", "product_name", "product_line",
        as_total(F.col("total_revenue")).alias("total_revenue"), F.col("units_sold").cast("bigint"),
    )


# ---------------------------------------------------------------- city sales

CITY_SCHEMA = StructType(
    [
        StructField("date_key", DateType()),
        StructField("customer_key", LongType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
        StructField("order_number", LongType()),
        StructField("revenue", SUM),
    ]
)


def city_orders_log(path: str) -> DeltaLog:
    return DeltaLog(path, CITY_SCHEMA, ("date_key", "customer_key", "city", "country", "order_number"))


def city_sales_handler(order_headers: DataFrame, dim_customer: DataFrame, log: DeltaLog):
    """``foreachBatch`` handler adding a batch's revenue per order of a known customer.

    Partials are kept per order, so an order whose lines arrive in several
    batches is still counted once per customer-day.
    """
    customers = dim_customer.select("customer_key", "city", "country")

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_order = batch_order_lines(batch, order_headers).groupBy("order_number", "date_key", "customer_key").agg(
            F.sum(facts.amount()).cast(SUM).alias("revenue")
        )
        log.write(per_order.join(customers, "customer_key"), batch_id)

    return _persisted(handle)


def city_sales_table(spark: SparkSession, log: DeltaLog) -> DataFrame:
    """Current daily revenue and distinct orders per customer."""
    orders = log.current(spark)
    return orders.groupBy("date_key", "customer_key", "city", "country").agg(
        as_total(F.sum("revenue")).alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
    )


# --------------------------------------------------------------- stock health

STOCK_SCHEMA = StructType([StructField("product_key", StringType()), StructField("units", LongType())])


def stock_log(path: str) -> DeltaLog:
    return DeltaLog(path, STOCK_SCHEMA, ("product_key",))


def stock_handler(order_headers: DataFrame, log: DeltaLog):
    """``foreachBatch`` handler adding a batch's units ordered per product."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch_order_lines(batch, order_headers)
        log.write(lines.groupBy("product_key").agg(F.sum("quantity_ordered").cast("bigint").alias("units")), batch_id)

    return _persisted(handle)


def stock_health_table(spark: SparkSession, log: DeltaLog, dim_product: DataFrame) -> DataFrame:
    """Every product, sold or not, with its current remaining stock and band."""
    return facts.stock_health_from_totals(dim_product, log.current(spark))


# ------------------------------------------------------------- payment check

PAYMENT_SCHEMA = StructType(
    [StructField("orderNumber", LongType()), StructField("expected", SUM), StructField("paid", SUM)]
)


def payment_log(path: str) -> DeltaLog:
    return DeltaLog(path, PAYMENT_SCHEMA, ("orderNumber",))


def payment_arrivals(line_stream: DataFrame, payment_stream: DataFrame) -> DataFrame:
    """One stream of line amounts and linked payment amounts per order; either may run ahead."""
    expected = line_stream.select(
        "orderNumber",
        line_amount("quantityOrdered", "priceEach").cast(SUM).alias("expected"),
        F.lit(None).cast(SUM).alias("paid"),
    )
    paid = payment_stream.select(
        linked_order_number(F.col("checkNumber")).alias("orderNumber"),
        F.lit(None).cast(SUM).alias("expected"),
        F.col("amount").cast(SUM).alias("paid"),
    ).where(F.col("orderNumber").isNotNull())
    return expected.unionByName(paid)


def payment_handler(log: DeltaLog):
    """``foreachBatch`` handler adding a batch's expected and paid amounts per order."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("orderNumber").agg(F.sum("expected").alias("expected"), F.sum("paid").alias("paid"))
        log.write(partial, batch_id)

    return handle


def payment_mismatch_table(spark: SparkSession, log: DeltaLog) -> DataFrame:
    """Orders whose payments currently disagree with their line total (NULL counts as a value).

    A listed order drops out once later arrivals make the totals agree.
    """
    cur = log.current(spark).select(
        "orderNumber", as_total(F.col("expected")).alias("expected"), as_total(F.col("paid")).alias("paid")
    )
    return cur.where(~F.col("expected").eqNullSafe(F.col("paid")))


# ------------------------------------------------------------ date dimension


def arriving_dates(header_stream: DataFrame, payment_stream: DataFrame) -> DataFrame:
    """Order and payment dates as they arrive (non-null)."""
    dates = header_stream.select(F.col("orderDate").alias("date_key")).unionByName(
        payment_stream.select(F.col("paymentDate").alias("date_key"))
    )
    return dates.where(F.col("date_key").isNotNull())


def date_handler(warehouse_root: str):
    """``foreachBatch`` handler adding new dates to ``dim_date``; existing rows are never rewritten.

    The insert is computed against what is stored, so each date is inserted
    once and a replayed micro-batch inserts nothing twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = dims.dates_with_attributes(batch.distinct())
        existing = read_table_if_exists(spark, warehouse_root, "dim_date")
        new = candidates if existing is None else dims.missing_dates(existing, candidates)
        write_table(new, warehouse_root, "dim_date", mode="append")

    return handle
