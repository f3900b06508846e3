"""Demand forecast per product, to warn before stock runs out.

Method: monthly units per product over the complete months of history (months
without orders count as 0), a least-squares linear trend over the whole history (or
its last ``window`` months), projected ``horizon`` months ahead and floored at zero.
The fit is computed with plain aggregates (sums of t, y, t*y, t*t per
product), so it runs inside Spark's aggregation without any Python.  The
forecast is set against the product's current remaining stock to show when
it would run out; of the month that has begun only the part not yet ordered counts,
because the remaining stock is already without the rest.

The series are small (products x months), but every step is a distributed
grouping or join; only the latest order date is read back as a scalar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root

HORIZON_MONTHS = 3


def monthly_units(lines: DataFrame) -> DataFrame:
    """Units ordered per product and calendar month (first day of the month)."""
    return (
        lines.where(F.col("date_key").isNotNull())
        .groupBy("product_key", F.trunc("date_key", "month").alias("month"))
        .agg(F.sum("quantity_ordered").cast("double").alias("units"))
    )


def demand_forecast(
    lines: DataFrame,
    stock: DataFrame,
    window: int | None = None,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Forecast units per product for the next ``horizon`` months.

    ``lines`` is the order-line table; ``stock`` is the stock-health fact (one
    row per product with ``remaining_stock``).  History ends with the last
    complete month before the latest order date; forecasts start at the month
    after it.  Output: product_key, product_name, month (first day),
    months_ahead, forecast_units, remaining_stock, projected_remaining and
    stockout (True once the cumulative forecast exceeds the remaining stock).
    """
    checkpoint_root(lines.sparkSession)
    monthly = monthly_units(lines).checkpoint()
    earliest, latest = monthly.agg(F.min("month"), F.max("month")).first()
    last = F.add_months(F.lit(latest).cast("date"), -1)
    first = F.add_months(last, -(window - 1)) if window else F.least(F.lit(earliest).cast("date"), last)
    grid = stock.select(
        "product_key",
        "product_name",
        "remaining_stock",
        last.alias("last_month"),
        F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"),
    )
    series = grid.join(monthly, ["product_key", "month"], "left").select(
        "product_key",
        "product_name",
        "remaining_stock",
        "last_month",
        F.months_between("month", "last_month").cast("double").alias("t"),
        F.coalesce("units", F.lit(0.0)).alias("y"),
    )
    fit = series.groupBy("product_key", "product_name", "remaining_stock", "last_month").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.select(
        "product_key",
        "product_name",
        "remaining_stock",
        "last_month",
        slope.alias("slope"),
        ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("intercept"),
    )
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead")
    out = fit.select("*", ahead)
    forecast = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("months_ahead"))
    out = out.select(
        "product_key",
        "product_name",
        F.add_months("last_month", F.col("months_ahead")).alias("month"),
        F.col("months_ahead").cast("int").alias("months_ahead"),
        F.round(forecast, 3).alias("forecast_units"),
        "remaining_stock",
    )
    begun = monthly.where(F.col("month") == F.lit(latest)).select("product_key", F.col("units").alias("_sold"))
    out = out.join(begun, "product_key", "left")
    sold = F.when(F.col("months_ahead") == 1, F.coalesce("_sold", F.lit(0.0))).otherwise(0.0)
    cum = F.sum(F.greatest(F.lit(0.0), F.col("forecast_units") - sold)).over(
        Window.partitionBy("product_key").orderBy("months_ahead").rowsBetween(Window.unboundedPreceding, 0)
    )
    return out.select(
        *[c for c in out.columns if c != "_sold"],
        (F.col("remaining_stock") - cum).alias("projected_remaining"),
        ((F.col("remaining_stock") - cum) < 0).alias("stockout"),
    )
