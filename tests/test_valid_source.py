"""Loading only valid rows: counts equal plain loops, and what is kept loads again in full."""

from __future__ import annotations

from collections import Counter

import pytest

from salesmart.sources.load import load_valid_source
from salesmart.sources.schemas import SOURCE_KEYS, SOURCE_REFERENCES, SOURCE_SCHEMAS, SOURCE_TABLES
from salesmart.sources.tables import read_source, write_source
from tests.conftest import rows_of, sample


def plain_load(tables):
    """Counts per table, by loops over rows as tuples."""
    kept, report = {}, []
    for table in SOURCE_TABLES:
        place = {name: i for i, name in enumerate(SOURCE_SCHEMAS[table].names)}
        key = lambda row: tuple(row[place[c]] for c in SOURCE_KEYS[table])
        rows = set(tables[table])
        owners = Counter(map(key, rows))
        single = [row for row in rows if owners[key(row)] == 1 and None not in key(row)]
        kept[table] = single
        for child, column, parent, parent_column in SOURCE_REFERENCES:
            if child == table:
                at = SOURCE_SCHEMAS[parent].names.index(parent_column)
                known = {row[at] for row in kept[parent]} | {None}
                kept[table] = [row for row in kept[table] if row[place[column]] in known]
        read = len(tables[table])
        report.append((table, read, read - len(rows), len(rows) - len(single), len(single) - len(kept[table]), len(kept[table])))
    return report


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_counts_and_a_second_load(spark, tmp_path, name):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    as_tuples = lambda df: [tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in rows_of(df)]
    expected = plain_load({t: as_tuples(read_source(spark, sample(name), t)) for t in SOURCE_TABLES})
    assert rows_of(load_valid_source(spark, sample(name), first)) == expected
    again = rows_of(load_valid_source(spark, first, second))
    assert [(row[1], row[2:5]) for row in again] == [(row[5], (0, 0, 0)) for row in expected]


def test_a_lost_parent_takes_its_children_along(spark, tmp_path):
    """A sales rep who is not on staff costs their customer, its order, the order's line and the payment."""
    given = {
        "offices": [("B1",), ("B1",)],
        "employees": [(1, "B1"), (2, None), (3, "B9")],
        "customers": [(10, 1), (11, 3), (12, None)],
        "products": [("P", None), ("P", "other")],
        "order_headers": [(100, 10), (101, 11)],
        "orderdetails": [(100, "P"), (101, "P")],
        "payments": [(10, "a"), (11, "b"), (12, "c"), (12, "c")],
    }
    columns = {"employees": ("employeeNumber", "officeCode"), "customers": ("customerNumber", "salesRepEmployeeNumber")}
    columns |= {"offices": ("officeCode",), "products": ("productCode", "productName"), "order_headers": ("orderNumber", "customerNumber")}
    columns |= {"orderdetails": ("orderNumber", "productCode"), "payments": ("customerNumber", "checkNumber")}
    for table in SOURCE_TABLES:
        rows = [dict(zip(columns[table], row)) for row in given.get(table, [])]
        write_source(spark.createDataFrame(rows, SOURCE_SCHEMAS[table]), str(tmp_path / "in"), table)
    # Reads its own output twice: a rerun replaces what was there.
    for _ in range(2):
        found = {row[0]: row[1:] for row in rows_of(load_valid_source(spark, str(tmp_path / "in"), str(tmp_path / "out")))}
    assert found == {
        "productlines": (0, 0, 0, 0, 0),
        "offices": (2, 1, 0, 0, 1),
        "employees": (3, 0, 0, 1, 2),
        "customers": (3, 0, 0, 1, 2),
        "products": (2, 0, 2, 0, 0),
        "order_headers": (2, 0, 0, 1, 1),
        "orderdetails": (2, 0, 0, 2, 0),
        "payments": (4, 1, 0, 1, 2),
    }
    aside = spark.read.parquet(str(tmp_path / "out/_set_aside/payments")).select("checkNumber", "reason", "copies")
    assert sorted(rows_of(aside)) == [("b", "broken_reference", 1), ("c", "repeat", 1)]
