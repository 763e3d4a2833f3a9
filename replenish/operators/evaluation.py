"""Held-out error metrics per category and overall, and the worst predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish.functions.metrics import error_metrics


def metrics_by_category(scored: DataFrame, predicted: str, actual: str = "quantity",
                        by: tuple[str, ...] = ()) -> DataFrame:
    """n_rows, WAPE, MAPE and MAE per (``by``..., category) and per ``by`` over all categories.

    The overall row has a NULL category. One grouping-sets aggregate computes both
    levels in a single shuffle.
    """
    keys = [*by, "category"]
    grouped = scored.select(*keys, actual, F.col(predicted).alias("__p")).groupingSets(
        [keys, list(by)], *keys
    )
    return grouped.agg(*error_metrics(actual, "__p")).select(
        *keys, "n_rows", "wape", "mape", "mae"
    )


def naive_forecasts(test_rows: DataFrame, models: tuple[str, ...] = ("lag_7", "rolling_mean_30")
                    ) -> DataFrame:
    """Long form of stand-in forecasts: one row per (test row, model), the model's column as pred."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).cast("double").alias("pred"))
                  for m in models])
    )
    return test_rows.select("category", "order_date", "quantity", stacked.alias("s")).select(
        "s.model", "category", "order_date", "quantity", "s.pred"
    )


def naive_forecast_metrics(split: DataFrame) -> DataFrame:
    """Errors of predicting lag_7 and rolling_mean_30 on the held-out rows."""
    test = split.where(~F.col("is_train"))
    return metrics_by_category(naive_forecasts(test), "pred", by=("model",)).select(
        "model", "category", "n_rows", "wape", "mape", "mae"
    )


def worst_predictions(scored: DataFrame, predicted: str = "pred", k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest absolute percentage error (NULL when quantity is 0).

    Ties go to category, then date; NULL errors rank last.
    """
    q = F.col("quantity")
    ape = F.try_divide(F.lit(100.0) * F.abs(q.cast("double") - F.col(predicted)), q)
    rows = scored.select(
        "category", "order_date", "quantity", F.col(predicted).alias("pred"),
        ape.alias("abs_pct_error"),
    )
    order = [F.col("abs_pct_error").desc_nulls_last(), F.col("category"), F.col("order_date")]
    top = rows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "category", "order_date", "quantity", "pred", "abs_pct_error",
    )
