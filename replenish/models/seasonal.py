"""Per-series trend plus seasonality: y(t) = m + k t + sum_j d_j max(t - s_j, 0) + yearly + weekly.

This is the additive model of Taylor and Letham, "Forecasting at Scale"
(2018), with its default priors, fitted as a maximum a posteriori point
estimate. Time is scaled to [0, 1] over a series' training dates and the
target is divided by its largest absolute value. Up to 25 changepoints s_j sit
evenly by row over the first 80% of the training rows. Seasonality is a
Fourier series in days since 1970-01-01: order 10 at period 365.25 and order 3
at period 7. Priors: k, m ~ N(0, 5); d_j ~ Laplace(0, 0.05); Fourier
coefficients ~ N(0, 10); noise ~ half-N(0, 0.5).

The fit is penalised least squares with an L1 term on the changepoint deltas,
solved per series by iteratively reweighted ridge steps that alternate with a
closed-form noise update. Each series is one group of ``applyInPandas``; a
group holds at most one row per calendar day, so its size is bounded by the
span of dates, never by the number of order lines. Coefficients are stored as
arrays with their scales, so forecasting is a native Spark expression.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from replenish.config import INSUFFICIENT_HISTORY, OK

YEARLY_PERIOD = 365.25
YEARLY_ORDER = 10
WEEKLY_PERIOD = 7.0
WEEKLY_ORDER = 3
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
TREND_PRIOR_SD = 5.0
CHANGEPOINT_PRIOR_SCALE = 0.05
SEASONALITY_PRIOR_SD = 10.0
NOISE_PRIOR_SD = 0.5
NOISE_FLOOR = 1e-4
MIN_ROWS = 2

COEFFICIENTS = StructType([
    StructField("category", StringType(), False),
    StructField("status", StringType(), False),
    StructField("n_rows", LongType(), False),
    StructField("start_day", DoubleType(), True),
    StructField("t_scale", DoubleType(), True),
    StructField("y_scale", DoubleType(), True),
    StructField("k", DoubleType(), True),
    StructField("m", DoubleType(), True),
    StructField("changepoints", ArrayType(DoubleType()), True),
    StructField("deltas", ArrayType(DoubleType()), True),
    StructField("yearly", ArrayType(DoubleType()), True),
    StructField("weekly", ArrayType(DoubleType()), True),
    StructField("sigma", DoubleType(), True),
])


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for i in range(1, order + 1):
        x = 2.0 * math.pi * i * days / period
        cols += [np.sin(x), np.cos(x)]
    return np.column_stack(cols)


def fit_series(days: np.ndarray, y: np.ndarray, iterations: int = 200) -> dict:
    """MAP coefficients for one series given its days since 1970 and values."""
    order = np.argsort(days, kind="stable")
    days, y = days[order].astype(float), y[order].astype(float)
    n = len(y)
    start = days[0]
    t_scale = days[-1] - days[0] if days[-1] > days[0] else 1.0
    t = (days - start) / t_scale
    y_scale = float(np.max(np.abs(y))) or 1.0
    ys = y / y_scale
    hist = int(math.floor(n * CHANGEPOINT_RANGE))
    n_cp = min(N_CHANGEPOINTS, max(hist - 1, 0))
    if n_cp > 0:
        idx = np.round(np.linspace(0, hist - 1, n_cp + 1)).astype(int)[1:]
        cps = t[idx]
    else:
        cps = np.zeros(0)
    X = np.column_stack([
        np.ones(n), t,
        *(np.maximum(t - s, 0.0) for s in cps),
        _fourier(days, YEARLY_PERIOD, YEARLY_ORDER),
        _fourier(days, WEEKLY_PERIOD, WEEKLY_ORDER),
    ])
    p = X.shape[1]
    d_slice = slice(2, 2 + len(cps))
    ridge = np.full(p, 1.0 / SEASONALITY_PRIOR_SD ** 2)
    ridge[:2] = 1.0 / TREND_PRIOR_SD ** 2
    theta = np.zeros(p)
    if np.ptp(ys) == 0.0:
        # A constant series is fitted exactly by its level alone; with the noise at its
        # floor the priors would otherwise trade the intercept for low-frequency terms
        # that extrapolate badly outside the training span.
        theta[0] = ys[0]
        return _pack(theta, cps, start, t_scale, y_scale, NOISE_FLOOR)
    xtx, xty = X.T @ X, X.T @ ys
    sigma2 = max(float(np.var(ys)), NOISE_FLOOR ** 2) if n > 1 else 1.0
    for _ in range(iterations):
        prec = ridge.copy()
        prec[d_slice] = 1.0 / (CHANGEPOINT_PRIOR_SCALE * np.maximum(np.abs(theta[d_slice]), 1e-8))
        new = np.linalg.solve(xtx / sigma2 + np.diag(prec), xty / sigma2)
        rss = float(np.sum((ys - X @ new) ** 2))
        sigma2 = max((-n + math.sqrt(n * n + 16.0 * rss)) / 8.0, NOISE_FLOOR ** 2)
        done = np.max(np.abs(new - theta)) < 1e-10
        theta = new
        if done:
            break
    return _pack(theta, cps, start, t_scale, y_scale, math.sqrt(sigma2))


def _pack(theta, cps, start, t_scale, y_scale, sigma) -> dict:
    nd = len(cps)
    return {
        "start_day": float(start), "t_scale": float(t_scale), "y_scale": y_scale,
        "m": float(theta[0]), "k": float(theta[1]),
        "changepoints": [float(v) for v in cps],
        "deltas": [float(v) for v in theta[2:2 + nd]],
        "yearly": [float(v) for v in theta[2 + nd:2 + nd + 2 * YEARLY_ORDER]],
        "weekly": [float(v) for v in theta[2 + nd + 2 * YEARLY_ORDER:]],
        "sigma": sigma * y_scale,
    }


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    category = pdf["category"].iloc[0]
    n = len(pdf)
    row = {f.name: None for f in COEFFICIENTS.fields}
    row.update(category=category, n_rows=n)
    if n < MIN_ROWS:
        row["status"] = INSUFFICIENT_HISTORY
    else:
        row["status"] = OK
        row.update(fit_series(pdf["day"].to_numpy(float), pdf["quantity"].to_numpy(float)))
    return pd.DataFrame([row])


def fit_seasonal(series: DataFrame, category: str = "category", date: str = "order_date",
                 target: str = "quantity") -> DataFrame:
    """One coefficient row per series; fewer than two rows gives ``insufficient_history``."""
    rows = series.select(
        F.col(category).alias("category"),
        F.datediff(F.col(date), F.lit("1970-01-01").cast("date")).cast("double").alias("day"),
        F.col(target).cast("double").alias("quantity"),
    )
    return rows.groupBy("category").applyInPandas(_fit_group, COEFFICIENTS)


def forecast_column(day: Column) -> Column:
    """The model's value at ``day`` (days since 1970), using the joined coefficient columns."""
    t = (day - F.col("start_day")) / F.col("t_scale")
    bends = F.aggregate(
        F.zip_with("changepoints", "deltas", lambda s, d: d * F.greatest(t - s, F.lit(0.0))),
        F.lit(0.0), lambda acc, v: acc + v,
    )
    trend = F.col("m") + F.col("k") * t + bends
    season = F.lit(0.0)
    for name, period, order in (("yearly", YEARLY_PERIOD, YEARLY_ORDER),
                                ("weekly", WEEKLY_PERIOD, WEEKLY_ORDER)):
        for i in range(1, order + 1):
            x = F.lit(2.0 * math.pi * i / period) * day
            season = season + F.col(name)[2 * (i - 1)] * F.sin(x) + F.col(name)[2 * (i - 1) + 1] * F.cos(x)
    return (trend + season) * F.col("y_scale")


def floor_at_zero(x: Column) -> Column:
    """Negative forecasts become 0; a NULL stays NULL (``greatest`` would turn it into 0)."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def predict_seasonal(coefficients: DataFrame, dates: DataFrame, date: str = "order_date",
                     out: str = "seasonal_pred") -> DataFrame:
    """Forecast each (category, date) row of ``dates`` with its series' coefficients, floored at 0.

    The coefficient table has one row per series and joins on category; rows of
    series without a fitted model drop out.
    """
    ok = coefficients.where(F.col("status") == OK).drop("status", "n_rows", "sigma")
    j = dates.join(ok, "category")
    day = F.datediff(F.col(date), F.lit("1970-01-01").cast("date")).cast("double")
    pred = floor_at_zero(forecast_column(day))
    return j.select(*dates.columns, pred.alias(out))
