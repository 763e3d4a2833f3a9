"""Forecast error aggregates: WAPE, MAPE and MAE, usable inside any ``agg``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from replenish.config import MAPE_EPSILON


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def abs_error(actual: Column | str, predicted: Column | str) -> Column:
    return F.abs(_col(actual).cast("double") - _col(predicted))


def wape(actual: Column | str, predicted: Column | str) -> Column:
    """100 * sum|y - p| / sum y; NULL when the actuals sum to zero."""
    return F.try_divide(F.sum(abs_error(actual, predicted)), F.sum(_col(actual))) * F.lit(100.0)


def mape(actual: Column | str, predicted: Column | str) -> Column:
    """100 * mean(|y - p| / max(|y|, 2**-52))."""
    denom = F.greatest(F.abs(_col(actual).cast("double")), F.lit(MAPE_EPSILON))
    return F.avg(abs_error(actual, predicted) / denom) * F.lit(100.0)


def mae(actual: Column | str, predicted: Column | str) -> Column:
    """mean|y - p|."""
    return F.avg(abs_error(actual, predicted))


def error_metrics(actual: str = "quantity", predicted: str = "pred") -> list[Column]:
    """n_rows, wape, mape and mae, in that order."""
    return [
        F.count(F.lit(1)).alias("n_rows"),
        wape(actual, predicted).alias("wape"),
        mape(actual, predicted).alias("mape"),
        mae(actual, predicted).alias("mae"),
    ]
