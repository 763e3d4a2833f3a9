"""Ranges around forecasts, as wide as past errors say (split conformal calibration)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import INSUFFICIENT_HISTORY, OK
from replenish.models.seasonal import floor_at_zero

#: The share of days whose demand should lie in the range, as a fraction.
COVERAGE = (4, 5)


def forecast_intervals(backtest: DataFrame, forecast: DataFrame, coverage: tuple[int, int] = COVERAGE) -> DataFrame:
    """``forecast`` (category, forecast_date, seasonal_pred) with a range that should hold the demand.

    ``backtest`` (category, quantity, seasonal_pred) has held-out days with their
    forecasts. Half the range's width is the smallest of a category's absolute
    errors that, counting one more unknown error, ``coverage`` of all don't exceed.
    With too few held-out days there is none, and the range is NULL.
    """
    share, of = coverage
    errors = backtest.select("category", F.abs(F.col("quantity") - F.col("seasonal_pred")).alias("error"))
    own = Window.partitionBy("category")
    ranked = errors.select(
        "category", "error", F.row_number().over(own.orderBy("error")).alias("place"), F.count(F.lit(1)).over(own).alias("n")
    )
    needed = F.expr(f"({share} * (n + 1) + {of - 1}) div {of}")
    widths = ranked.groupBy("category", "n").agg(F.max(F.when(F.col("place") == needed, F.col("error"))).alias("half_width"))
    joined = forecast.join(widths, "category", "left")
    middle, half = F.col("seasonal_pred"), F.col("half_width")
    return joined.select(
        "category", "forecast_date", F.when(half.isNull(), F.lit(INSUFFICIENT_HISTORY)).otherwise(F.lit(OK)).alias("status"),
        F.coalesce("n", F.lit(0)).cast("long").alias("calibration_days"), "seasonal_pred", "half_width",
        floor_at_zero(middle - half).alias("lower"), (middle + half).alias("upper"),
    )
