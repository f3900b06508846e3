"""Calendar attributes, report periods and date filters as Spark columns.

Everything here is a built-in expression, so it stays inside whole-stage
codegen and date predicates reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEWS = ("annual", "semi", "quarterly")


def half_of_year(d: Column) -> Column:
    """1 for January to June, 2 for July to December."""
    return F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(2))


def month_name(d: Column) -> Column:
    """Full English month name, January to December."""
    return F.date_format(d, "MMMM")


def date_attributes(d: Column) -> list[Column]:
    """The calendar columns of the date dimension, derived from a date."""
    year = F.year(d)
    quarter = F.quarter(d)
    half = half_of_year(d)
    return [
        year.cast("smallint").alias("year"),
        quarter.cast("tinyint").alias("quarter"),
        half.cast("tinyint").alias("half_year"),
        F.month(d).cast("tinyint").alias("month"),
        month_name(d).alias("month_name"),
        F.concat(F.lit("Q"), quarter.cast("string"), F.lit(" "), year.cast("string")).alias(
            "quarter_label"
        ),
        F.concat(F.lit("H"), half.cast("string"), F.lit(" "), year.cast("string")).alias(
            "half_label"
        ),
    ]


def period_label(d: Column, view: str | None) -> Column:
    """Report period of a date: ``2025 Q3``, ``2025 H2`` or ``2025``.

    ``quarterly`` and ``semi`` pick quarters and half-years; anything else,
    including an unknown view, is annual.
    """
    year = F.year(d).cast("string")
    if view == "quarterly":
        return F.concat(year, F.lit(" Q"), F.quarter(d).cast("string"))
    if view == "semi":
        return F.concat(year, F.lit(" H"), half_of_year(d).cast("string"))
    return year


def _bound(value: str | dt.date | None) -> dt.date | None:
    """Parse one date bound; empty, ``"0"`` and None count as absent."""
    if value is None:
        return None
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if text in ("", "0"):
        return None
    return dt.date.fromisoformat(text)


def date_range_filter(
    d: Column, date_from: str | dt.date | None, date_to: str | dt.date | None
) -> Column | None:
    """Inclusive ``date_from <= d <= date_to``, active only when both bounds are given.

    A lone bound is ignored; a reversed range matches nothing.  A malformed date
    raises ``ValueError`` instead of being passed on.
    """
    lo, hi = _bound(date_from), _bound(date_to)
    if lo is None or hi is None:
        return None
    return d.between(F.lit(lo), F.lit(hi))


_NAMED = {
    "Q1": (1, 3),
    "Q2": (4, 6),
    "Q3": (7, 9),
    "Q4": (10, 12),
    "H1": (1, 6),
    "H2": (7, 12),
    "Y": (1, 12),
}


def named_period_filter(d: Column, period: str | None, year: int | None = None) -> Column | None:
    """Filter for a named quarter (``Q1``-``Q4``), half (``H1``, ``H2``) or year (``Y``).

    With a year the filter is a date range, which Parquet can push down; without
    one it selects those months in every year.
    """
    if period is None:
        return None
    key = period.strip().upper()
    if key not in _NAMED:
        raise ValueError(f"unknown named period {period!r}; expected one of {sorted(_NAMED)}")
    first, last = _NAMED[key]
    if year is not None:
        start = dt.date(year, first, 1)
        end = dt.date(year + (last == 12), 1 if last == 12 else last + 1, 1) - dt.timedelta(days=1)
        return d.between(F.lit(start), F.lit(end))
    if key == "Y":
        return None
    return F.month(d).between(first, last)
