"""Declared schemas of the operational (source) tables and the warehouse.

Nothing is inferred: every extract is read with the schema declared here, so a
changed file layout fails loudly instead of silently changing types, and only
the columns a job selects are read from Parquet.

Types follow the source system: ids are ``bigint``, money ``decimal(10,2)``,
dates ``date``, stock and line numbers ``smallint``.  Warehouse sums are widened
to ``decimal(18,2)`` and ``bigint`` so that no daily total can overflow.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(10, 2)
TOTAL = DecimalType(18, 2)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()

SOURCE_SCHEMAS: dict[str, StructType] = {
    "productlines": _schema(
        ("productLine", S),
        ("textDescription", S),
        ("htmlDescription", S),
        ("image", BinaryType()),
    ),
    "offices": _schema(
        ("officeCode", S),
        ("city", S),
        ("phone", S),
        ("addressLine1", S),
        ("addressLine2", S),
        ("state", S),
        ("country", S),
        ("postalCode", S),
        ("territory", S),
    ),
    "employees": _schema(
        ("employeeNumber", LongType()),
        ("lastName", S),
        ("firstName", S),
        ("extension", S),
        ("email", S),
        ("officeCode", S),
        ("reportsTo", LongType()),
        ("jobTitle", S),
    ),
    "customers": _schema(
        ("customerNumber", LongType()),
        ("customerName", S),
        ("contactLastName", S),
        ("contactFirstName", S),
        ("phone", S),
        ("addressLine1", S),
        ("addressLine2", S),
        ("city", S),
        ("state", S),
        ("postalCode", S),
        ("country", S),
        ("salesRepEmployeeNumber", LongType()),
        ("creditLimit", MONEY),
    ),
    "products": _schema(
        ("productCode", S),
        ("productName", S),
        ("productLine", S),
        ("productScale", S),
        ("productVendor", S),
        ("productDescription", S),
        ("quantityInStock", ShortType()),
        ("buyPrice", MONEY),
        ("MSRP", MONEY),
    ),
    "order_headers": _schema(
        ("orderNumber", LongType()),
        ("orderDate", DateType()),
        ("requiredDate", DateType()),
        ("shippedDate", DateType()),
        ("status", S),
        ("comments", S),
        ("customerNumber", LongType()),
    ),
    "orderdetails": _schema(
        ("orderNumber", LongType()),
        ("productCode", S),
        ("quantityOrdered", IntegerType()),
        ("priceEach", MONEY),
        ("orderLineNumber", ShortType()),
    ),
    "payments": _schema(
        ("customerNumber", LongType()),
        ("checkNumber", S),
        ("paymentDate", DateType()),
        ("amount", MONEY),
    ),
}

# The order in which the source tables are created and loaded (parents first).
SOURCE_TABLES: tuple[str, ...] = (
    "productlines",
    "offices",
    "employees",
    "customers",
    "products",
    "order_headers",
    "orderdetails",
    "payments",
)

# Declared primary keys of the source tables.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "productlines": ("productLine",),
    "offices": ("officeCode",),
    "employees": ("employeeNumber",),
    "customers": ("customerNumber",),
    "products": ("productCode",),
    "order_headers": ("orderNumber",),
    "orderdetails": ("orderNumber", "productCode"),
    "payments": ("customerNumber", "checkNumber"),
}

# Declared foreign keys: (child table, child column, parent table, parent column).
SOURCE_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("employees", "officeCode", "offices", "officeCode"),
    ("customers", "salesRepEmployeeNumber", "employees", "employeeNumber"),
    ("products", "productLine", "productlines", "productLine"),
    ("order_headers", "customerNumber", "customers", "customerNumber"),
    ("orderdetails", "orderNumber", "order_headers", "orderNumber"),
    ("orderdetails", "productCode", "products", "productCode"),
    ("payments", "customerNumber", "customers", "customerNumber"),
)

# Declared maximum string lengths (characters) of source columns, per table.
SOURCE_LENGTHS: dict[str, dict[str, int]] = {
    "productlines": {"productLine": 50},
    "offices": {"officeCode": 10, "city": 50, "country": 50},
    "employees": {"officeCode": 10, "email": 100},
    "customers": {"customerName": 50, "city": 50, "country": 50},
    "products": {"productCode": 15, "productName": 70, "productLine": 50},
    "order_headers": {"status": 15},
    "orderdetails": {"productCode": 15},
    "payments": {"checkNumber": 50},
}

# Source columns that only make sense as non-negative amounts, per table.
SOURCE_NON_NEGATIVE: dict[str, tuple[str, ...]] = {
    "customers": ("creditLimit",),
    "products": ("quantityInStock", "buyPrice", "MSRP"),
    "orderdetails": ("quantityOrdered", "priceEach"),
    "payments": ("amount",),
}


WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_date": _schema(
        ("date_key", DateType()),
        ("year", ShortType()),
        ("quarter", ByteType()),
        ("half_year", ByteType()),
        ("month", ByteType()),
        ("month_name", S),
        ("quarter_label", S),
        ("half_label", S),
    ),
    "dim_product": _schema(
        ("product_key", S),
        ("product_name", S),
        ("product_line", S),
        ("quantity_in_stock", IntegerType()),
        ("buy_price", MONEY),
        ("msrp", MONEY),
    ),
    "dim_customer": _schema(
        ("customer_key", LongType()),
        ("customer_name", S),
        ("city", S),
        ("country", S),
        ("office_key", S),
    ),
    "dim_office": _schema(("office_key", S), ("city", S), ("country", S)),
    "dim_order_details": _schema(
        ("order_number", LongType()),
        ("customer_key", LongType()),
        ("date_key", DateType()),
        ("product_key", S),
        ("quantity_ordered", IntegerType()),
        ("price_each", MONEY),
    ),
    "fact_stock_health": _schema(
        ("product_key", S),
        ("product_name", S),
        ("product_line", S),
        ("quantity_in_stock", IntegerType()),
        ("buy_price", MONEY),
        ("msrp", MONEY),
        ("total_ordered", LongType()),
        ("remaining_stock", LongType()),
        ("remaining_value", TOTAL),
        ("status", S),
    ),
    "fact_city_sales": _schema(
        ("fact_id", LongType()),
        ("date_key", DateType()),
        ("customer_key", LongType()),
        ("city", S),
        ("country", S),
        ("total_revenue", TOTAL),
        ("order_count", LongType()),
    ),
    "fact_productline_sales": _schema(
        ("fact_id", LongType()),
        ("date_key", DateType()),
        ("product_line", S),
        ("total_revenue", TOTAL),
        ("units_sold", LongType()),
    ),
    "fact_product_sales": _schema(
        ("fact_id", LongType()),
        ("date_key", DateType()),
        ("product_key", S),
        ("product_name", S),
        ("product_line", S),
        ("total_revenue", TOTAL),
        ("units_sold", LongType()),
    ),
    "fact_office_sales": _schema(
        ("fact_id", LongType()),
        ("date_key", DateType()),
        ("office_key", S),
        ("city", S),
        ("country", S),
        ("total_revenue", TOTAL),
        ("order_count", LongType()),
        ("customer_count", LongType()),
    ),
}

DIMENSIONS: tuple[str, ...] = (
    "dim_date",
    "dim_product",
    "dim_customer",
    "dim_office",
    "dim_order_details",
)
SALES_FACTS: tuple[str, ...] = (
    "fact_city_sales",
    "fact_productline_sales",
    "fact_product_sales",
    "fact_office_sales",
)
FACTS: tuple[str, ...] = ("fact_stock_health",) + SALES_FACTS
WAREHOUSE_TABLES: tuple[str, ...] = DIMENSIONS + FACTS

# Keys of the dimensions (dim_order_details is the atomic fact and has none).
DIMENSION_KEYS: dict[str, str] = {
    "dim_date": "date_key",
    "dim_product": "product_key",
    "dim_customer": "customer_key",
    "dim_office": "office_key",
}

# Grain of each daily sales fact: the columns that identify one row.
FACT_GRAIN: dict[str, tuple[str, ...]] = {
    "fact_stock_health": ("product_key",),
    "fact_city_sales": ("date_key", "customer_key"),
    "fact_productline_sales": ("date_key", "product_line"),
    "fact_product_sales": ("date_key", "product_key"),
    "fact_office_sales": ("date_key", "office_key"),
}

# Declared maximum lengths of warehouse string columns.
DIMENSION_LENGTHS: dict[str, int] = {
    "product_key": 15,
    "product_name": 70,
    "product_line": 50,
    "customer_name": 50,
    "city": 50,
    "country": 50,
    "office_key": 10,
}


# Values the warehouse gives a column that an insert omits (explicit NULLs stay NULL):
# measures of the facts default to 0 and the stock band to "Healthy".
WAREHOUSE_DEFAULTS: dict[str, dict[str, object]] = {
    "fact_stock_health": {"total_ordered": 0, "remaining_stock": 0, "remaining_value": 0, "status": "Healthy"},
    "fact_city_sales": {"total_revenue": 0, "order_count": 0},
    "fact_productline_sales": {"total_revenue": 0, "units_sold": 0},
    "fact_product_sales": {"total_revenue": 0, "units_sold": 0},
    "fact_office_sales": {"total_revenue": 0, "order_count": 0, "customer_count": 0},
}
