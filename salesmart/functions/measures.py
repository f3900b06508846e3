"""Money, stock and payment-link expressions shared by facts, checks and streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.sources.schemas import TOTAL


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Exact line revenue, quantity x unit price, as an exact decimal."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def as_total(c: Column) -> Column:
    """Cast a sum of money to the warehouse's ``decimal(18,2)``."""
    return c.cast(TOTAL)


def stock_status(remaining: Column, stock: Column) -> Column:
    """Stock band of a product; the first matching rule wins.

    ``Out of Stock`` at or below zero remaining, ``Low Stock`` below 20% of the
    stock on hand, ``Watch out`` below 50%, otherwise ``Healthy``.  The ratios
    are compared without division (``5 * remaining < stock``), which is exact:
    exactly 20% is ``Watch out`` and exactly 50% is ``Healthy``.  A null
    remainder gives a null status.
    """
    return (
        F.when(remaining.isNull(), F.lit(None).cast("string"))
        .when(remaining <= 0, F.lit("Out of Stock"))
        .when(remaining * 5 < stock, F.lit("Low Stock"))
        .when(remaining * 2 < stock, F.lit("Watch out"))
        .otherwise(F.lit("Healthy"))
    )


CHECK_PREFIX = "CHK-"


def linked_order_number(check_number: Column) -> Column:
    """Order number a payment pays, read from its check number.

    A payment belongs to order N when its check number is exactly ``CHK-``
    followed by N written in decimal digits (so ``CHK-007`` names no order).
    Anything else, including wire references, gives NULL.
    """
    digits = F.regexp_extract(check_number, r"^CHK-([0-9]+)$", 1)
    # try_cast keeps an over-long number from failing the job under ANSI mode.
    n = F.when(digits != "", digits).try_cast("bigint")
    return F.when(F.concat(F.lit(CHECK_PREFIX), n.cast("string")) == check_number, n)
