"""Forecasts of categories, departments and the whole business that add up.

Of all non-negative forecasts that add up, those closest to the independent ones
are taken, by the sum of squared differences over every level.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The name of the one series of the level ``total``.
TOTAL = "all"


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` with the least ``|a x - b|``, for independent columns of ``a`` (active sets of Lawson and Hanson)."""
    square, mixed = a.T @ a, a.T @ b
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    tolerance = 1e-10 * max(1.0, float(np.abs(mixed).max(initial=0.0)))
    while True:
        slope = np.where(free, -np.inf, mixed - square @ x)
        if free.all() or slope.max(initial=-np.inf) <= tolerance:
            return x
        free[slope.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[free] = np.linalg.solve(square[np.ix_(free, free)], mixed[free])
            below = free & (best <= 0)
            if not below.any():
                break
            step = (x[below] / np.maximum(x[below] - best[below], 1e-300)).min()
            x += step * (best - x)
            free &= x > tolerance * 1e-6
            x[~free] = 0.0
        x = best


def reconcile(forecasts: DataFrame, parents: DataFrame) -> DataFrame:
    """``forecasts`` (level, name, forecast_date, base_forecast) with a column ``forecast`` that adds up.

    Levels are ``category``, ``department`` and ``total``; ``parents`` (name,
    department) gives each category's department. A date is one group with one row
    per series, so its size is that of the catalog.
    """
    known = parents.select(F.lit("category").alias("level"), "name", "department")
    rows = forecasts.join(known, ["level", "name"], "left").select("level", "name", "department", "forecast_date", "base_forecast")

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        group = group.reset_index(drop=True)
        bottom = group[group["level"] == "category"]
        is_own = (group["level"] == "category").to_numpy()[:, None] & (group["name"].to_numpy()[:, None] == bottom["name"].to_numpy())
        is_part = (group["level"] == "department").to_numpy()[:, None] & (group["name"].to_numpy()[:, None] == bottom["department"].to_numpy())
        sums = (is_own | is_part | (group["level"] == "total").to_numpy()[:, None]).astype(float)
        group["forecast"] = sums @ nonnegative_least_squares(sums, group["base_forecast"].to_numpy(float))
        return group.drop(columns="department")

    return rows.groupBy("forecast_date").applyInPandas(add_up, "level string, name string, forecast_date date, base_forecast double, forecast double")


def demand_by_level(daily: DataFrame, categories: DataFrame) -> DataFrame:
    """level, name, order_date and quantity of every series, dates without lines included.

    ``daily`` is (category_id, order_date, quantity); ids that ``categories``
    lacks are dropped. Each series runs from its own first date to the latest of all.
    """
    named = daily.join(categories.select("category_id", "category_name", "department_name"), "category_id")
    levels = F.array(
        F.struct(F.lit("category").alias("level"), F.col("category_name").alias("name")),
        F.struct(F.lit("department").alias("level"), F.col("department_name").alias("name")),
        F.struct(F.lit("total").alias("level"), F.lit(TOTAL).alias("name")),
    )
    sums = named.select("order_date", "quantity", F.inline(levels)).groupBy("level", "name", "order_date").agg(F.sum("quantity").alias("quantity"))
    last = named.agg(F.max("order_date")).scalar()
    dates = sums.groupBy("level", "name").agg(F.min("order_date").alias("first")).select(
        "level", "name", F.explode(F.sequence(F.col("first"), last)).alias("order_date")
    )
    return dates.join(sums, ["level", "name", "order_date"], "left").withColumn("quantity", F.coalesce("quantity", F.lit(0)))
