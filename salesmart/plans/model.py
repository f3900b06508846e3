"""The warehouse as lazy DataFrames computed straight from the source tables.

``SalesModel`` wires the dimension and fact builders together so that any
report or check can run over a folder of source extracts without a stored
warehouse.  Nothing is computed until a DataFrame is written or collected;
Catalyst prunes each plan to the columns and tables it needs.
"""

from __future__ import annotations

from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import dimensions as dims
from salesmart.operators import facts
from salesmart.sources.tables import Sources

# Order lines that a task gets when they are dealt out by order.
LINES_IN_TASK = 1_000_000


class SalesModel:
    """Dimensions and facts of one source folder, as their builders define them."""

    def __init__(self, spark: SparkSession, source_root: str, sources: Sources | None = None):
        self.spark = spark
        self.source_root = source_root
        self.src = sources or Sources(spark, source_root)

    # dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.src.order_headers, self.src.payments)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product(self.src.products)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer(self.src.customers, self.src.employees)

    @cached_property
    def dim_office(self) -> DataFrame:
        return dims.dim_office(self.src.offices)

    @cached_property
    def dim_order_details(self) -> DataFrame:
        return dims.dim_order_details(self.src.order_headers, self.src.orderdetails)

    @property
    def lines(self) -> DataFrame:
        return self.dim_order_details

    @cached_property
    def lines_by_order(self) -> DataFrame:
        """The order-line table with each order's lines in one task, for jobs that keep rows of whole orders.

        There is a task per ``LINES_IN_TASK`` lines, so that a task's memory does not grow with the table.
        """
        tasks = ceil(self.src.orderdetails.count() / LINES_IN_TASK) or 1
        headers, lines = (df.repartition(tasks, "orderNumber") for df in (self.src.order_headers, self.src.orderdetails))
        return dims.dim_order_details(headers, lines)

    # facts
    @cached_property
    def fact_stock_health(self) -> DataFrame:
        return facts.stock_health(self.dim_product, self.lines)

    @cached_property
    def customer_daily(self) -> DataFrame:
        orders = facts.order_totals(self.src.order_headers, self.src.orderdetails)
        return facts.customer_daily_from_orders(orders, self.dim_customer)

    @cached_property
    def fact_city_sales(self) -> DataFrame:
        return facts.city_sales_from_customer_daily(self.customer_daily)

    @cached_property
    def fact_office_sales(self) -> DataFrame:
        return facts.office_sales_from_customer_daily(self.customer_daily, self.dim_office)

    @cached_property
    def fact_product_sales(self) -> DataFrame:
        return facts.product_sales(self.lines, self.dim_product)

    @cached_property
    def fact_productline_sales(self) -> DataFrame:
        return facts.productline_sales_from_product_sales(self.fact_product_sales)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
