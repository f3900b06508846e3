"""The dashboard: five reports and the filter metadata under one parameter set.

``dashboard_reports`` returns the seven report DataFrames.  They can be
written as separate JSON-lines datasets (``export_reports``), which scales to
any size, or assembled into one JSON document (``dashboard_document``) for a
single-request consumer.

The document is built inside Spark: each report becomes one array (rows in
report order) in a one-row aggregate, the arrays are turned into JSON text,
and the six members are stitched together in a final one-row aggregate.  No
rows pass through Python.  Rows become JSON text in parallel, so the last step only
joins strings; it holds the whole document, which the reference tables (products,
offices, product lines) and the top-k limits bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import period_label
from salesmart.functions.measures import as_total
from salesmart.operators import reports
from salesmart.operators.reports import CITY_TOP, PRODUCT_TOP, ReportParams
from salesmart.sources.export import json_text, write_json_lines, write_text
from salesmart.sources.tables import read_table

DOCUMENT_MEMBERS = ("stock_health", "city_sales", "productline_sales", "product_sales", "office_sales")
DATASETS = DOCUMENT_MEMBERS + ("countries", "date_bounds")


def dashboard_reports(
    fact_stock_health: DataFrame,
    fact_city_sales: DataFrame,
    fact_productline_sales: DataFrame,
    fact_product_sales: DataFrame,
    fact_office_sales: DataFrame,
    dim_customer: DataFrame,
    lines: DataFrame,
    params: ReportParams = ReportParams(),
) -> dict[str, DataFrame]:
    """The seven dashboard datasets for one parameter set, in document order."""
    return {
        "stock_health": reports.stock_health(fact_stock_health),
        "city_sales": reports.city_sales(fact_city_sales, params),
        "productline_sales": reports.productline_sales(fact_productline_sales, params),
        "product_sales": reports.product_sales(fact_product_sales, params),
        "office_sales": reports.office_sales(fact_office_sales, params),
        "countries": reports.customer_countries(dim_customer),
        "date_bounds": reports.order_date_bounds(lines),
    }


def _in_order(df: DataFrame, value: F.Column) -> DataFrame:
    """One row, one column ``a``: ``value`` of each row of a sorted report, in order.

    The position comes from ``monotonically_increasing_id`` taken right after
    the sort, which follows the sorted partition order.
    """
    positioned = df.select(F.monotonically_increasing_id().alias("_pos"), value.alias("_value"))
    gathered = positioned.agg(F.array_sort(F.collect_list(F.struct("_pos", "_value"))).alias("_items"))
    return gathered.select(F.transform("_items", lambda x: x["_value"]).alias("a"))


def _member(slot: int, name: str, text: F.Column, df: DataFrame) -> DataFrame:
    return df.select(F.lit(slot).alias("slot"), F.lit(name).alias("name"), text.alias("text"))


def _meta(countries: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row, column ``m``: the filter choices."""
    countries = _in_order(countries, F.col("country")).withColumnRenamed("a", "c")
    # countries (one row) and bounds (one row) are combined by a union and a
    # one-row aggregate rather than a join.
    no_text = F.lit(None).cast("string")
    meta_rows = countries.select("c", no_text.alias("lo"), no_text.alias("hi")).unionByName(
        bounds.select(
            F.lit(None).cast("array<string>").alias("c"), F.col("date_min").alias("lo"), F.col("date_max").alias("hi")
        )
    )
    return meta_rows.agg(
        F.struct(
            F.coalesce(F.first("c", ignorenulls=True), F.array().cast("array<string>")).alias("countries"),
            F.coalesce(F.first("lo", ignorenulls=True), F.lit("")).alias("date_min"),
            F.coalesce(F.first("hi", ignorenulls=True), F.lit("")).alias("date_max"),
        ).alias("m")
    )


def dashboard_document(datasets: dict[str, DataFrame]) -> DataFrame:
    """One row, column ``document``: the compact JSON dashboard document.

    Members in order: stock_health, city_sales, productline_sales,
    product_sales, office_sales, meta{countries, date_min, date_max}.
    """
    parts = []
    for slot, name in enumerate(DOCUMENT_MEMBERS):
        rows = _in_order(datasets[name], json_text(F.struct(*datasets[name].columns)))
        parts.append(_member(slot, name, F.concat(F.lit("["), F.array_join("a", ","), F.lit("]")), rows))
    meta = _meta(datasets["countries"], datasets["date_bounds"])
    parts.append(_member(len(DOCUMENT_MEMBERS), "meta", json_text(F.col("m")), meta))
    members = parts[0]
    for p in parts[1:]:
        members = members.unionByName(p)
    ordered = F.array_sort(F.collect_list(F.struct("slot", "name", "text")))
    body = F.array_join(F.transform(ordered, lambda x: F.concat(F.lit('"'), x["name"], F.lit('":'), x["text"])), ",")
    return members.agg(F.concat(F.lit("{"), body, F.lit("}")).alias("document"))


def write_document(spark: SparkSession, document: DataFrame, path: str) -> DataFrame:
    """Write the document as one line of text at ``path`` and return it as read back."""
    write_text(document, "document", path)
    return spark.read.text(path).select(F.col("value").alias("document"))


def export_reports(datasets: dict[str, DataFrame], root: str) -> list[tuple[str, int]]:
    """Write each dataset as JSON lines under ``root/<name>``; return (name, rows written)."""
    return [(name, write_json_lines(datasets[name], f"{root.rstrip('/')}/{name}")) for name in DATASETS]


def warehouse_reports(spark: SparkSession, root: str, params: ReportParams = ReportParams()) -> dict[str, DataFrame]:
    """The seven dashboard datasets over a stored warehouse (filters reach the Parquet scans)."""
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    return dashboard_reports(
        t("fact_stock_health"),
        t("fact_city_sales"),
        t("fact_productline_sales"),
        t("fact_product_sales"),
        t("fact_office_sales"),
        t("dim_customer"),
        t("dim_order_details"),
        params,
    )


VIEWS = ("annual", "semi", "quarterly")
# Countries that a reader of the dashboard can't choose: they stand for no filter.
NO_FILTER = ("all", "", "0")


def _per_view(fact: DataFrame, groups: list[str], sums: dict[str, str]) -> DataFrame:
    """A daily fact summed per group and period, for all views at once.

    Days are summed by quarter first; halves and years are made of quarters.
    """
    quarters = fact.groupBy(*groups, F.trunc("date_key", "quarter").alias("_start")).agg(
        *[F.sum(column).alias(name) for name, column in sums.items()]
    )
    periods = [F.struct(F.lit(v).alias("view"), period_label(F.col("_start"), v).alias("period")) for v in VIEWS]
    rows = quarters.select("*", F.inline(F.array(*periods))).groupBy("view", *groups, "period")
    return rows.agg(*[F.sum(name).alias(name) for name in sums]).withColumn("revenue", as_total(F.col("revenue")))


def _arrays(rows: DataFrame, name: str, columns: list[str], by: list[str], top: int | None = None) -> DataFrame:
    """The JSON array ``name`` of each ``by``: its rows, or the ``top`` ones, in report order."""
    ties = [F.col(c).asc_nulls_first() for c in columns if c not in ("revenue", "orders", "units", "customers")]
    order = [F.col("revenue").desc_nulls_last(), *ties]
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    if top is not None:
        ranked = ranked.where(F.col("_rank") <= top)
    items = F.array_sort(F.collect_list(F.struct("_rank", json_text(F.struct(*columns)).alias("text"))))
    texts = F.array_join(F.transform(items, lambda item: item["text"]), ",")
    return ranked.groupBy(*by).agg(F.concat(F.lit("["), texts, F.lit("]")).alias(name))


def every_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard document of every view and country, from the warehouse stored under ``root``.

    Returns ``view``, ``country`` (``all``, or a customer country as stored) and ``document``,
    as ``dashboard_document`` makes it without a date range.  Each fact is read once for all
    choices; the overall top rows are taken from those of each country.
    """
    city = _per_view(
        read_table(spark, root, "fact_city_sales"), ["city", "country"], {"revenue": "total_revenue", "orders": "order_count"}
    )
    columns = ["city", "country", "period", "revenue", "orders"]
    order = [F.col("revenue").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in columns[:3]]]
    rank = F.row_number().over(Window.partitionBy("view", "country").orderBy(*order))
    city = city.withColumn("_rank", rank).where(F.col("_rank") <= CITY_TOP).drop("_rank")

    def choices(rows: DataFrame) -> DataFrame:
        """Rows once for their country and once for all."""
        chosen = F.array(F.lit("all"), F.when(~F.col("country").isin(*NO_FILTER), F.col("country")))
        return rows.withColumn("choice", F.explode(F.array_compact(chosen)))

    by_choice = ["view", "choice"]
    cities = _arrays(choices(city), "city_sales", columns, by_choice, CITY_TOP)
    office = _per_view(
        read_table(spark, root, "fact_office_sales"),
        ["office_key", "city", "country"],
        {"revenue": "total_revenue", "orders": "order_count", "customers": "customer_count"},
    )
    columns = ["office_key", "city", "country", "period", "revenue", "orders", "customers"]
    offices = _arrays(choices(office), "office_sales", columns, by_choice)
    measures = {"revenue": "total_revenue", "units": "units_sold"}
    line = _per_view(read_table(spark, root, "fact_productline_sales"), ["product_line"], measures)
    lines = _arrays(line, "productline_sales", ["product_line", "period", "revenue", "units"], ["view"])
    product = _per_view(read_table(spark, root, "fact_product_sales"), ["product_name", "product_line"], measures)
    columns = ["product_name", "product_line", "period", "revenue", "units"]
    products = _arrays(product, "product_sales", columns, ["view"], PRODUCT_TOP)

    # The members that are the same in all documents.
    empty = {name: F.lit("[]") for name in ("city_sales", "productline_sales", "product_sales", "office_sales")}
    countries = reports.customer_countries(read_table(spark, root, "dim_customer"))
    stock = reports.stock_health(read_table(spark, root, "fact_stock_health"))
    stock = _in_order(stock, json_text(F.struct(*stock.columns)))
    stock = stock.select(F.concat(F.lit("["), F.array_join("a", ","), F.lit("]")).alias("stock_health"))
    meta = _meta(countries, reports.order_date_bounds(read_table(spark, root, "dim_order_details")))
    views = F.explode(F.array(*map(F.lit, VIEWS))).alias("view")
    chosen = countries.where(~F.col("country").isin(*NO_FILTER)).select(F.col("country").alias("choice"))
    chosen = chosen.union(spark.createDataFrame([("all",)], "choice string")).select(views, "choice")
    documents = (
        chosen.join(cities, by_choice, "left")
        .join(offices, by_choice, "left")
        .join(lines, "view", "left")
        .join(products, "view", "left")
        .join(stock.select(views, "stock_health"), "view")
        .join(meta.select(views, json_text(F.col("m")).alias("meta")), "view")
    )
    members = [(name, F.coalesce(name, empty.get(name, F.lit("")))) for name in (*DOCUMENT_MEMBERS, "meta")]
    body = F.concat_ws(",", *[F.concat(F.lit(f'"{name}":'), text) for name, text in members])
    return documents.select("view", F.col("choice").alias("country"), F.concat(F.lit("{"), body, F.lit("}")).alias("document"))
