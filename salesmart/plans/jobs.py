"""Named jobs over a folder of source tables.

Each function takes ``(spark, source_root)`` -- a session and the folder
holding the eight operational extracts (``<name>.parquet``) -- and returns a
lazy DataFrame.  They are the runnable catalogue of what the library computes:
the warehouse tables as their builders define them, the dashboard reports
under fixed parameter sets, the data-quality checks, and the analyses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import reports
from salesmart.operators.reports import ReportParams
from salesmart.plans.model import SalesModel
from salesmart.sources.tables import read_source

# The office whose country the single-country reports use.
COUNTRY_OFFICE = "BR0100"

YEAR_2025 = dict(date_from="2025-01-01", date_to="2025-12-31")


def office_country(spark: SparkSession, source_root: str, office_code: str = COUNTRY_OFFICE) -> str | None:
    """Country of one office exactly as stored (None when the office is absent)."""
    rows = (
        read_source(spark, source_root, "offices", ["officeCode", "country"])
        .where(F.col("officeCode") == office_code)
        .select("country")
        .limit(2)
        .collect()
    )
    return rows[0][0] if len(rows) == 1 else None


def _office_country_params(spark: SparkSession, source_root: str, **kw) -> tuple[ReportParams, bool]:
    """Parameters for a one-country report; False when the office has no country to match."""
    country = office_country(spark, source_root)
    return ReportParams(exact_country=country, **kw), country is not None


def _none(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


# ----------------------------------------------------------------- dimensions


def dim_date(spark: SparkSession, source_root: str) -> DataFrame:
    """Date dimension: each distinct order or payment date with year, quarter, half, month and labels."""
    return SalesModel(spark, source_root).dim_date


def dim_product(spark: SparkSession, source_root: str) -> DataFrame:
    """Product dimension: every product with name, line, stock and prices under warehouse names."""
    return SalesModel(spark, source_root).dim_product


def dim_customer(spark: SparkSession, source_root: str) -> DataFrame:
    """Customer dimension: every customer with city, country and the office of their sales rep."""
    return SalesModel(spark, source_root).dim_customer


def dim_office(spark: SparkSession, source_root: str) -> DataFrame:
    """Office dimension: every office with its city and country."""
    return SalesModel(spark, source_root).dim_office


def dim_order_details(spark: SparkSession, source_root: str) -> DataFrame:
    """Order lines with their order's customer and date; repeats kept, lines of unknown orders dropped."""
    return SalesModel(spark, source_root).dim_order_details


def customers_without_office(spark: SparkSession, source_root: str) -> DataFrame:
    """Customers whose sales cannot reach an office, with the reason, to fix before a refresh."""
    from salesmart.operators.dimensions import customers_without_office as build

    m = SalesModel(spark, source_root)
    return build(m.src.customers, m.src.employees)


# ---------------------------------------------------------------------- facts


def fact_stock_health(spark: SparkSession, source_root: str) -> DataFrame:
    """Per product: units ever ordered, remaining stock, its value at cost and a stock band."""
    return SalesModel(spark, source_root).fact_stock_health


def fact_city_sales(spark: SparkSession, source_root: str) -> DataFrame:
    """Daily revenue and distinct orders per customer, with the customer's city and country."""
    return SalesModel(spark, source_root).fact_city_sales


def fact_productline_sales(spark: SparkSession, source_root: str) -> DataFrame:
    """Daily revenue and units per product line."""
    return SalesModel(spark, source_root).fact_productline_sales


def fact_product_sales(spark: SparkSession, source_root: str) -> DataFrame:
    """Daily revenue and units per product, with its name and line."""
    return SalesModel(spark, source_root).fact_product_sales


def fact_office_sales(spark: SparkSession, source_root: str) -> DataFrame:
    """Daily revenue, orders and customers per office, reached through each customer's rep."""
    return SalesModel(spark, source_root).fact_office_sales


def stock_status_summary(spark: SparkSession, source_root: str) -> DataFrame:
    """Products, remaining units and value at cost per product line and stock band."""
    from salesmart.operators.facts import stock_status_summary as build

    return build(SalesModel(spark, source_root).fact_stock_health)


def revenue_reconciliation(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue, units and orders per table, so losses between the line table and the facts stand out."""
    from salesmart.operators.facts import revenue_reconciliation as build

    m = SalesModel(spark, source_root)
    return build(
        m.lines,
        m.fact_city_sales,
        m.fact_productline_sales,
        m.fact_product_sales,
        m.fact_office_sales,
        m.fact_stock_health,
    )


# -------------------------------------------------------------------- reports


def stock_health(spark: SparkSession, source_root: str) -> DataFrame:
    """The whole inventory's stock health, largest remaining stock first."""
    return reports.stock_health(SalesModel(spark, source_root).fact_stock_health)


def _city(spark: SparkSession, source_root: str, params: ReportParams) -> DataFrame:
    return reports.city_sales(SalesModel(spark, source_root).fact_city_sales, params)


def city_sales_annual(spark: SparkSession, source_root: str) -> DataFrame:
    """Top 15 customer city-years by revenue."""
    return _city(spark, source_root, ReportParams(view="annual"))


def city_sales_quarterly(spark: SparkSession, source_root: str) -> DataFrame:
    """Top 15 customer city-quarters by revenue."""
    return _city(spark, source_root, ReportParams(view="quarterly"))


def city_sales_semi(spark: SparkSession, source_root: str) -> DataFrame:
    """Top 15 customer city-half-years by revenue."""
    return _city(spark, source_root, ReportParams(view="semi"))


def city_sales_country(spark: SparkSession, source_root: str) -> DataFrame:
    """Top 15 city-years by revenue among customers of one office's country."""
    params, can_match = _office_country_params(spark, source_root, view="annual")
    out = _city(spark, source_root, params)
    return out if can_match else _none(out)


def city_sales_country_range(spark: SparkSession, source_root: str) -> DataFrame:
    """Top 15 city-quarters in 2025 among customers of one office's country."""
    params, can_match = _office_country_params(spark, source_root, view="quarterly", **YEAR_2025)
    out = _city(spark, source_root, params)
    return out if can_match else _none(out)


def city_sales_date_range(spark: SparkSession, source_root: str) -> DataFrame:
    """Top 15 customer city-quarters by revenue within calendar 2025."""
    return _city(spark, source_root, ReportParams(view="quarterly", **YEAR_2025))


def city_sales_lone_bound(spark: SparkSession, source_root: str) -> DataFrame:
    """City-year top 15 with only a start date, which is ignored."""
    return _city(spark, source_root, ReportParams(view="annual", date_from="2026-01-01"))


def city_sales_reversed_range(spark: SparkSession, source_root: str) -> DataFrame:
    """City-year top 15 for a reversed date range, which selects nothing."""
    return _city(
        spark, source_root, ReportParams(view="annual", date_from="2026-01-01", date_to="2025-01-01")
    )


def city_sales_named_quarter(spark: SparkSession, source_root: str) -> DataFrame:
    """Top 15 customer city-quarters within the fourth quarter of every year."""
    return _city(spark, source_root, ReportParams(view="quarterly", named_period="Q4"))


def _office(spark: SparkSession, source_root: str, params: ReportParams) -> DataFrame:
    return reports.office_sales(SalesModel(spark, source_root).fact_office_sales, params)


def office_sales_annual(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue, orders and customer-days per office and year."""
    return _office(spark, source_root, ReportParams(view="annual"))


def office_sales_quarterly(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue, orders and customer-days per office and quarter."""
    return _office(spark, source_root, ReportParams(view="quarterly"))


def office_sales_semi(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue, orders and customer-days per office and half-year."""
    return _office(spark, source_root, ReportParams(view="semi"))


def office_sales_country(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue, orders and customer-days per office and year for one office's country."""
    params, can_match = _office_country_params(spark, source_root, view="annual")
    out = _office(spark, source_root, params)
    return out if can_match else _none(out)


def office_sales_date_range(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue, orders and customer-days per office and quarter within calendar 2025."""
    return _office(spark, source_root, ReportParams(view="quarterly", **YEAR_2025))


def office_sales_named_quarter_year(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue, orders and customer-days per office for the second quarter of 2025."""
    return _office(
        spark, source_root, ReportParams(view="quarterly", named_period="Q2", period_year=2025)
    )


def _productline(spark: SparkSession, source_root: str, params: ReportParams) -> DataFrame:
    return reports.productline_sales(SalesModel(spark, source_root).fact_productline_sales, params)


def productline_sales_annual(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue and units per product line and year."""
    return _productline(spark, source_root, ReportParams(view="annual"))


def productline_sales_semi(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue and units per product line and half-year."""
    return _productline(spark, source_root, ReportParams(view="semi"))


def productline_sales_quarterly(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue and units per product line and quarter."""
    return _productline(spark, source_root, ReportParams(view="quarterly"))


def productline_sales_date_range(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue and units per product line and quarter within calendar 2025."""
    return _productline(spark, source_root, ReportParams(view="quarterly", **YEAR_2025))


def _product(spark: SparkSession, source_root: str, params: ReportParams) -> DataFrame:
    return reports.product_sales(SalesModel(spark, source_root).fact_product_sales, params)


def product_sales_annual(spark: SparkSession, source_root: str) -> DataFrame:
    """Top 8 product-name years by revenue (same-named products merge)."""
    return _product(spark, source_root, ReportParams(view="annual"))


def product_sales_quarterly(spark: SparkSession, source_root: str) -> DataFrame:
    """Top 8 product-name quarters by revenue."""
    return _product(spark, source_root, ReportParams(view="quarterly"))


def product_sales_semi(spark: SparkSession, source_root: str) -> DataFrame:
    """Top 8 product-name half-years by revenue."""
    return _product(spark, source_root, ReportParams(view="semi"))


def product_sales_date_range(spark: SparkSession, source_root: str) -> DataFrame:
    """Top 8 product-name quarters by revenue within calendar 2025."""
    return _product(spark, source_root, ReportParams(view="quarterly", **YEAR_2025))


def product_sales_named_half(spark: SparkSession, source_root: str) -> DataFrame:
    """Top 8 product-name half-years within the second half of every year."""
    return _product(spark, source_root, ReportParams(view="semi", named_period="H2"))


def customer_countries(spark: SparkSession, source_root: str) -> DataFrame:
    """Sorted distinct customer countries, the dashboard's country choices."""
    return reports.customer_countries(SalesModel(spark, source_root).dim_customer)


def order_date_bounds(spark: SparkSession, source_root: str) -> DataFrame:
    """First and last order-line date, for the dashboard's date pickers."""
    return reports.order_date_bounds(SalesModel(spark, source_root).lines)


# ------------------------------------------------------------- data quality


def _sources(spark: SparkSession, source_root: str) -> dict[str, DataFrame]:
    from salesmart.sources.tables import Sources

    return Sources(spark, source_root).all()


def check_primary_key_orderdetails(spark: SparkSession, source_root: str) -> DataFrame:
    """Order-line keys (order, product) on more than one row or partly NULL."""
    from salesmart.operators.quality import duplicate_keys

    return duplicate_keys(read_source(spark, source_root, "orderdetails"), ("orderNumber", "productCode"))


def check_primary_key_payments(spark: SparkSession, source_root: str) -> DataFrame:
    """Payment keys (customer, check number) on more than one row or partly NULL."""
    from salesmart.operators.quality import duplicate_keys

    return duplicate_keys(read_source(spark, source_root, "payments"), ("customerNumber", "checkNumber"))


def check_primary_keys_source(spark: SparkSession, source_root: str) -> DataFrame:
    """Repeated keys, surplus rows and NULL keys of all eight source tables."""
    from salesmart.operators.quality import primary_key_summary

    return primary_key_summary(_sources(spark, source_root))


def check_foreign_keys(spark: SparkSession, source_root: str) -> DataFrame:
    """Orphan rows and values of the seven declared source references."""
    from salesmart.operators.quality import foreign_key_summary

    return foreign_key_summary(_sources(spark, source_root))


def orphan_order_lines(spark: SparkSession, source_root: str) -> DataFrame:
    """Order lines whose order or product is missing, to repair or quarantine."""
    from salesmart.operators.quality import orphan_order_lines as build

    s = _sources(spark, source_root)
    return build(s["orderdetails"], s["order_headers"], s["products"])


def check_columns_source(spark: SparkSession, source_root: str) -> DataFrame:
    """Values longer than their declared length or negative where amounts must not be."""
    from salesmart.operators.quality import column_rule_counts

    return column_rule_counts(_sources(spark, source_root))


def check_price_band(spark: SparkSession, source_root: str) -> DataFrame:
    """Order lines sold below buy price or above list price."""
    from salesmart.operators.quality import price_band_violations

    s = _sources(spark, source_root)
    return price_band_violations(s["orderdetails"], s["products"])


def check_single_price(spark: SparkSession, source_root: str) -> DataFrame:
    """Products sold at more than one unit price."""
    from salesmart.operators.quality import multi_price_products

    return multi_price_products(read_source(spark, source_root, "orderdetails"))


def check_payment_amount(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders whose linked payments differ from their line total."""
    from salesmart.operators.quality import payment_amount_mismatches

    s = _sources(spark, source_root)
    return payment_amount_mismatches(s["orderdetails"], s["payments"])


def check_payment_date(spark: SparkSession, source_root: str) -> DataFrame:
    """Payments dated differently from the order they pay."""
    from salesmart.operators.quality import payment_date_mismatches

    s = _sources(spark, source_root)
    return payment_date_mismatches(s["order_headers"], s["payments"])


def source_quality_audit(spark: SparkSession, source_root: str) -> DataFrame:
    """Key and reference violations across the source tables, one row per rule and column."""
    from salesmart.operators.quality import source_audit

    return source_audit(_sources(spark, source_root))


def data_rules_audit(spark: SparkSession, source_root: str) -> DataFrame:
    """Violation counts of the four data rules: price band, single price, payment amount and date."""
    from salesmart.operators.quality import data_rules_counts

    return data_rules_counts(_sources(spark, source_root))


# ---------------------------------------------------------------- hierarchy


def employee_reporting_chain(spark: SparkSession, source_root: str) -> DataFrame:
    """Each employee's top manager and depth, with broken or circular chains flagged."""
    from salesmart.operators.hierarchy import reporting_chains

    return reporting_chains(read_source(spark, source_root, "employees", ["employeeNumber", "reportsTo"]))


def manager_team_revenue(spark: SparkSession, source_root: str) -> DataFrame:
    """Revenue of each employee's team: their customers and those of everyone below them."""
    from salesmart.operators.hierarchy import team_revenue

    s = _sources(spark, source_root)
    return team_revenue(s["employees"], s["customers"], s["order_headers"], s["orderdetails"])


# ------------------------------------------------------------ estimates


def approx_country_buyers(spark: SparkSession, source_root: str) -> DataFrame:
    """Estimated distinct buying customers per customer country and quarter."""
    from salesmart.operators.estimates import country_buyers

    s = _sources(spark, source_root)
    return country_buyers(s["customers"], s["order_headers"], s["orderdetails"])


def approx_office_customers(spark: SparkSession, source_root: str) -> DataFrame:
    """Estimated distinct buying customers per office and year."""
    from salesmart.operators.estimates import office_customers

    m = SalesModel(spark, source_root)
    return office_customers(m.dim_customer, m.dim_office, m.src.order_headers, m.src.orderdetails)


def approx_order_value_quantiles(spark: SparkSession, source_root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile order value per year."""
    from salesmart.operators.estimates import order_value_quantiles

    s = _sources(spark, source_root)
    return order_value_quantiles(s["order_headers"], s["orderdetails"])


def product_demand_forecast(spark: SparkSession, source_root: str) -> DataFrame:
    """Units forecast per product for the next months, set against remaining stock."""
    from salesmart.operators.forecast import demand_forecast

    m = SalesModel(spark, source_root)
    return demand_forecast(m.lines, m.fact_stock_health)


# ---------------------------------------------------------------- dashboard


def _dashboard_datasets(spark: SparkSession, source_root: str, params: ReportParams, narrow_nothing: bool = False):
    from salesmart.plans.dashboard import dashboard_reports

    m = SalesModel(spark, source_root)
    datasets = dashboard_reports(
        m.fact_stock_health,
        m.fact_city_sales,
        m.fact_productline_sales,
        m.fact_product_sales,
        m.fact_office_sales,
        m.dim_customer,
        m.lines,
        params,
    )
    if narrow_nothing:
        datasets["city_sales"] = _none(datasets["city_sales"])
        datasets["office_sales"] = _none(datasets["office_sales"])
    return datasets


def _document(spark: SparkSession, datasets) -> DataFrame:
    from salesmart.plans.dashboard import dashboard_document, write_document
    from salesmart.session import work_dir

    return write_document(spark, dashboard_document(datasets), work_dir(spark, "dashboard"))


def dashboard_export(spark: SparkSession, source_root: str) -> DataFrame:
    """Dashboard document for 2025 by quarter, all countries."""
    params = ReportParams(view="quarterly", **YEAR_2025)
    return _document(spark, _dashboard_datasets(spark, source_root, params))


def dashboard_export_defaults(spark: SparkSession, source_root: str) -> DataFrame:
    """Dashboard document under default parameters: annual, no dates, all countries."""
    return _document(spark, _dashboard_datasets(spark, source_root, ReportParams()))


def dashboard_export_country(spark: SparkSession, source_root: str) -> DataFrame:
    """Dashboard document for the country of one office, annual, no dates."""
    params, can_match = _office_country_params(spark, source_root, view="annual")
    return _document(spark, _dashboard_datasets(spark, source_root, params, narrow_nothing=not can_match))


def report_export_json(spark: SparkSession, source_root: str) -> DataFrame:
    """Write the seven dashboard datasets (2025 by quarter) as JSON lines; return rows per dataset."""
    from salesmart.plans.dashboard import export_reports
    from salesmart.session import job_dir

    params = ReportParams(view="quarterly", **YEAR_2025)
    written = export_reports(_dashboard_datasets(spark, source_root, params), job_dir(spark, "reports", source_root))
    return spark.createDataFrame(written, "dataset string, row_count bigint")


# ---------------------------------------------------------- loads and refresh


def load_operational_tables(spark: SparkSession, source_root: str) -> DataFrame:
    """Load the eight extracts into source tables; rows read, loaded and rejected per table."""
    from salesmart.session import job_dir
    from salesmart.sources.load import load_operational_tables as load

    return load(spark, source_root, job_dir(spark, "source", source_root))


def warehouse_refresh(spark: SparkSession, source_root: str) -> DataFrame:
    """Refresh an empty warehouse, keeping customers without an office; rows per table."""
    from salesmart.plans.refresh import counts_frame, refresh_warehouse
    from salesmart.session import work_dir

    report = refresh_warehouse(spark, _sources(spark, source_root), work_dir(spark, "warehouse"), missing_office="keep")
    return counts_frame(spark, report.counts)


def warehouse_refresh_strict(spark: SparkSession, source_root: str) -> DataFrame:
    """Refresh with default (strict) checks; the violations that stopped it, or none."""
    from salesmart.plans.refresh import DimensionCheckFailed, refresh_warehouse, violations_frame
    from salesmart.session import work_dir

    try:
        refresh_warehouse(spark, _sources(spark, source_root), work_dir(spark, "warehouse"))
    except DimensionCheckFailed as failed:
        return violations_frame(spark, failed.violations)
    return violations_frame(spark, [])


def assign_fact_ids(spark: SparkSession, source_root: str) -> DataFrame:
    """Refresh a warehouse and report that every stored sales fact row has a unique id."""
    from salesmart.plans.refresh import fact_id_report, refresh_warehouse
    from salesmart.session import work_dir

    root = work_dir(spark, "warehouse")
    refresh_warehouse(spark, _sources(spark, source_root), root, missing_office="keep")
    return fact_id_report(spark, root)


def office_distinct_customers(spark: SparkSession, source_root: str) -> DataFrame:
    """Exact distinct buying customers per office and year, all offices."""
    m = SalesModel(spark, source_root)
    params = ReportParams(view="annual")
    return reports.office_distinct_customers(m.fact_city_sales, m.dim_customer, m.dim_office, params)


def late_payments(spark: SparkSession, source_root: str) -> DataFrame:
    """Payments dated after their order, per office and order year."""
    from salesmart.operators.quality import late_payments as build

    m = SalesModel(spark, source_root)
    return build(m.src.order_headers, m.src.payments, m.dim_customer, m.dim_office)


def unpaid_orders_by_office(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders with lines but no linked payment, per office and order year."""
    from salesmart.operators.quality import unpaid_orders

    m = SalesModel(spark, source_root)
    return unpaid_orders(m.src.order_headers, m.src.orderdetails, m.src.payments, m.dim_customer, m.dim_office)


def load_valid_source(spark: SparkSession, source_root: str) -> DataFrame:
    """Load only rows whose keys and references hold; rows kept and set aside per table."""
    from salesmart.session import job_dir
    from salesmart.sources.load import load_valid_source as load

    return load(spark, source_root, job_dir(spark, "valid-source", source_root))


def dashboard_every_choice(spark: SparkSession, source_root: str) -> DataFrame:
    """Refresh the warehouse once, then write the dashboard document of every view and country."""
    from salesmart.plans.dashboard import every_dashboard
    from salesmart.plans.refresh import refresh_warehouse
    from salesmart.session import work_dir

    root = work_dir(spark, "warehouse")
    refresh_warehouse(spark, _sources(spark, source_root), root, missing_office="keep")
    every_dashboard(spark, root).write.parquet(f"{root}/dashboards")
    return spark.read.parquet(f"{root}/dashboards")


def match_unlinked_payments(spark: SparkSession, source_root: str) -> DataFrame:
    """The order behind each payment whose check number names none."""
    from salesmart.operators.accounts import match_unlinked_payments as match

    s = _sources(spark, source_root)
    return match(s["order_headers"], s["orderdetails"], s["payments"])


def customer_account_statement(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders and payments of every customer in date order, with the running balance."""
    from salesmart.operators.accounts import account_statement

    s = _sources(spark, source_root)
    return account_statement(s["customers"], s["order_headers"], s["orderdetails"], s["payments"])


def products_bought_together(spark: SparkSession, source_root: str) -> DataFrame:
    """Pairs of products in the same orders, and how much more often than by chance."""
    from salesmart.operators.baskets import products_bought_together as pairs

    m = SalesModel(spark, source_root)
    return pairs(m.lines_by_order, m.dim_product)


# The day on which open_receivables looks at the debts.
RECEIVABLES_AS_OF = dt.date(2026, 12, 31)


def open_receivables(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders not fully paid at the end of 2026, after payments are set against the oldest ones."""
    from salesmart.operators.accounts import open_receivables as receivables

    s = _sources(spark, source_root)
    return receivables(s["order_headers"], s["orderdetails"], s["payments"], RECEIVABLES_AS_OF)


def allocate_stock(spark: SparkSession, source_root: str) -> DataFrame:
    """Orders that can't be delivered in full when stock goes to the oldest orders first."""
    from salesmart.operators.allocation import short_orders

    m = SalesModel(spark, source_root)
    return short_orders(m.dim_product, m.lines_by_order)


def customer_retention(spark: SparkSession, source_root: str) -> DataFrame:
    """How many of each quarter's new customers order again in later quarters, and for how much."""
    from salesmart.operators.retention import customer_retention as retention

    m = SalesModel(spark, source_root)
    return retention(m.lines, m.dim_customer)
