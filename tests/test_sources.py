"""Source formats, empty-table creation, declared defaults and collated country filters."""

from __future__ import annotations


from salesmart.operators import reports
from salesmart.operators.reports import ReportParams
from salesmart.plans.model import SalesModel
from salesmart.sources.load import load_operational_tables
from salesmart.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, WAREHOUSE_SCHEMAS
from salesmart.sources.tables import conform, create_tables, read_source, read_table
from tests.conftest import rows_of, sample


def test_csv_and_json_extracts_load_like_parquet(spark, tmp_path):
    for fmt in ("csv", "json"):
        extracts = str(tmp_path / fmt)
        for table in SOURCE_TABLES:
            df = read_source(spark, sample("sf0.001"), table)
            if table == "productlines":
                df = df.drop("image")
            writer = df.coalesce(1).write
            if fmt == "csv":
                writer = (
                    writer.option("header", "true")
                    .option("ignoreLeadingWhiteSpace", "false")
                    .option("ignoreTrailingWhiteSpace", "false")
                )
                writer.csv(f"{extracts}/{table}.csv")
            else:
                writer.json(f"{extracts}/{table}.json")
        target = str(tmp_path / f"src_{fmt}")
        report = {r.table_name: r.rows_loaded for r in load_operational_tables(spark, extracts, target, fmt).collect()}
        for table in SOURCE_TABLES:
            original = read_source(spark, sample("sf0.001"), table)
            loaded = read_source(spark, target, table)
            assert report[table] == original.count()
            if table != "productlines":
                assert sorted(rows_of(loaded), key=repr) == sorted(rows_of(original), key=repr), (fmt, table)


def test_create_tables_makes_empty_tables(spark, tmp_path):
    root = str(tmp_path / "db")
    create_tables(spark, root, SOURCE_SCHEMAS)
    create_tables(spark, root, WAREHOUSE_SCHEMAS)
    assert all(read_source(spark, root, t).count() == 0 for t in SOURCE_TABLES)
    assert read_table(spark, root, "fact_city_sales").schema == WAREHOUSE_SCHEMAS["fact_city_sales"]


def test_conform_fills_declared_defaults_only_for_missing_columns(spark):
    df = spark.createDataFrame([("P1", None)], "product_key string, total_ordered bigint")
    row = conform(df, "fact_stock_health").collect()[0]
    assert row.total_ordered is None and row.remaining_stock == 0 and row.status == "Healthy"
    assert row.product_name is None


def test_collated_country_filter(spark):
    model = SalesModel(spark, sample("sf0.01"))
    exact = reports.city_sales(model.fact_city_sales, ReportParams(country="Dunloia"), limit=1000)
    loose = reports.city_sales(model.fact_city_sales, ReportParams(country="dunloia", collation="UNICODE_CI_AI"), limit=1000)
    countries = {r.country for r in loose.collect()}
    assert {r.country for r in exact.collect()} == {"Dunloia"}
    assert "Dunloia" in countries and all(c.lower().strip() == "dunloia" for c in countries)
