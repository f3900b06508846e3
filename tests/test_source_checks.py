"""Key, reference and column checks on small tables with planted faults; rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from salesmart.operators.quality import (
    column_rule_counts,
    duplicate_keys,
    foreign_key_summary,
    orphan_order_lines,
    primary_key_summary,
)
from salesmart.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from tests.conftest import rows_of

ROWS = {
    "offices": [{"officeCode": "B1"}, {"officeCode": "B" * 11}],
    "employees": [{"employeeNumber": 1, "officeCode": "B1"}, {"employeeNumber": 2, "officeCode": "b1"}, {"employeeNumber": 2}],
    "customers": [
        {"customerNumber": 10, "salesRepEmployeeNumber": 1, "creditLimit": Decimal("-1.00")},
        {"customerNumber": 11, "salesRepEmployeeNumber": 9},
        {"customerNumber": None, "salesRepEmployeeNumber": 9},
    ],
    "products": [{"productCode": "P1", "productName": "n" * 70}, {"productCode": "P2", "productName": "n" * 71}],
    "order_headers": [{"orderNumber": 100, "customerNumber": 10}],
    "orderdetails": [
        {"orderNumber": 100, "productCode": "P1", "quantityOrdered": 1},
        {"orderNumber": 100, "productCode": "P1", "quantityOrdered": -2},
        {"orderNumber": 100, "productCode": "P9", "quantityOrdered": 0},
        {"orderNumber": 101, "productCode": "P1"},
        {"orderNumber": 101, "productCode": "P9"},
        {"orderNumber": None, "productCode": "P1"},
    ],
}


def _tables(spark):
    return {table: spark.createDataFrame(ROWS.get(table, []), SOURCE_SCHEMAS[table]) for table in SOURCE_TABLES}


def test_keys(spark):
    tables = _tables(spark)
    found = rows_of(duplicate_keys(tables["orderdetails"], ("orderNumber", "productCode")))
    assert sorted(found, key=str) == [(100, "P1", 2), (None, "P1", 1)]
    found = {row.table_name: (row.duplicate_keys, row.surplus_rows, row.null_keys) for row in primary_key_summary(tables).collect()}
    assert {table: counts for table, counts in found.items() if any(counts)} == {
        "employees": (1, 1, 0),
        "customers": (0, 0, 1),
        "orderdetails": (1, 1, 1),
    }
    assert len(found) == 8


def test_references(spark):
    """Case counts, and a missing value refers to nothing."""
    tables = _tables(spark)
    found = [tuple(row) for row in foreign_key_summary(tables).collect()]
    broken = {row[:2]: tuple(v for v in row if isinstance(v, int)) for row in found if any(isinstance(v, int) and v for v in row)}
    assert len(found) == 7
    assert broken == {
        ("employees", "officeCode"): (1, 1),
        ("customers", "salesRepEmployeeNumber"): (2, 1),
        ("orderdetails", "orderNumber"): (2, 1),
        ("orderdetails", "productCode"): (2, 1),
    }
    lines = orphan_order_lines(tables["orderdetails"], tables["order_headers"], tables["products"])
    assert sorted((r.orderNumber, r.productCode, r.missing) for r in lines.collect()) == [
        (100, "P9", "product"),
        (101, "P1", "order"),
        (101, "P9", "both"),
    ]


def test_lengths_and_signs(spark):
    found = {(row[0], row[1], row[2]): row[3] for row in column_rule_counts(_tables(spark)).collect() if row[3]}
    assert found == {
        ("offices", "officeCode", "too_long"): 1,
        ("customers", "creditLimit", "negative"): 1,
        ("products", "productName", "too_long"): 1,
        ("orderdetails", "quantityOrdered", "negative"): 1,
    }
