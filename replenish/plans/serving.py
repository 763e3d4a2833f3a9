"""Served forecasts: several days ahead from the tree model, and the next day from the chosen blend."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replenish.config import INSUFFICIENT_HISTORY, NO_OVERLAP, OK, ROLLING_WINDOWS, UNSEEN_CATEGORY
from replenish.functions.rounding import round_half_even
from replenish.models import trees
from replenish.operators import features
from replenish.plans.forecasting import ensemble_backtest, seasonal_forecast_horizon
from replenish.plans.ingest import stored_daily_demand
from replenish.plans.model_store import trained_tree_model
from replenish.plans.workspace import run_dir

HORIZON = ("category string, forecast_date date, code int, n_days int, "
           "lag_1 double, lag_7 double, rolling_mean_7 double, tree_pred double")


def tree_horizon(daily: DataFrame, nodes: DataFrame, codes: DataFrame, days: int = 7,
                 trained: bool = True) -> DataFrame:
    """The tree model's forecast for the ``days`` days after each category's last one.

    Each day's prediction is the quantity that the next day's lags and means
    see. Only the rows that these can reach are gathered, 30 per category, so all
    categories of a batch step forward together. Statuses: ``unseen_category``
    (no saved code), ``insufficient_history`` (fewer than 30 rows, or a model
    without training rows: ``trained`` false) and ``ok``; only ``ok`` rows have
    numbers.
    """
    need = max(ROLLING_WINDOWS)
    latest = Window.partitionBy("category").orderBy(F.desc("order_date"))
    recent = daily.withColumn("back", F.row_number().over(latest)).where(F.col("back") <= need)
    covariates = F.struct(*[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("avg_discount_rate", "late_delivery_risk")])
    series = recent.groupBy("category").agg(
        F.max("order_date").alias("last_date"),
        F.transform(F.sort_array(F.collect_list(F.struct("order_date", "quantity"))),
                    lambda x: x["quantity"].cast("double")).alias("past"),
        F.min_by(covariates, "back").alias("c"),
    )
    series = features.attach_codes(series, codes).select("category", "last_date", "past", "c.*", "category_code")
    model = trees.node_arrays(nodes)

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Shorter series are padded; their numbers are dropped below.
            past = np.array([np.pad(x, (need - len(x), 0)) for x in batch["past"]], dtype=float).reshape(-1, need)
            for ahead in range(1, days + 1):
                date = pd.to_datetime(batch["last_date"]) + pd.Timedelta(days=ahead)
                known = {
                    "category_code": batch["category_code"], "day_of_week": date.dt.dayofweek,
                    "is_weekend": date.dt.dayofweek >= 5, "month": date.dt.month, "week_of_year": date.dt.isocalendar().week,
                    "lag_1": past[:, -1], "lag_7": past[:, -7], "lag_14": past[:, -14],
                    "rolling_mean_7": past[:, -7:].mean(axis=1), "rolling_mean_30": past[:, -30:].mean(axis=1),
                    "avg_discount_rate": batch["avg_discount_rate"], "late_delivery_risk": batch["late_delivery_risk"],
                }
                inputs = [np.asarray(known[name], dtype=float) for name in model.names] or [np.zeros(len(batch))]
                pred = model.predict(np.column_stack(inputs))
                yield pd.DataFrame({
                    "category": batch["category"], "forecast_date": date.dt.date,
                    "code": batch["category_code"].astype("Int32"), "n_days": batch["past"].str.len(),
                    **{name: known[name] for name in ("lag_1", "lag_7", "rolling_mean_7")}, "tree_pred": pred,
                })
                past = np.column_stack([past, pred])

    status = (
        F.when(F.col("code").isNull(), F.lit(UNSEEN_CATEGORY))
        .when((F.col("n_days") < need) | F.lit(not trained), F.lit(INSUFFICIENT_HISTORY))
        .otherwise(F.lit(OK))
    )
    numbers = [F.when(status == OK, F.col(c)).alias(c) for c in ("lag_1", "lag_7", "rolling_mean_7", "tree_pred")]
    return series.mapInPandas(step, HORIZON).select("category", "forecast_date", status.alias("status"), *numbers)


def tree_forecast_horizon_job(spark: SparkSession, data_dir: str, lines: str = "wholesale_lines") -> DataFrame:
    """A week of tree forecasts per category of the wholesale channel."""
    run = trained_tree_model(spark, data_dir, lines)
    daily = stored_daily_demand(spark, data_dir, run_dir(spark, "tree_forecast_horizon"), lines)
    return tree_horizon(daily, run.kept_nodes(), run.codes, trained=not run.training.isEmpty())


def blend_forecast(tree: DataFrame, seasonal: DataFrame, weights: DataFrame) -> DataFrame:
    """Next-day forecasts of both models, weighted as each category's backtest chose.

    ``tree`` has the first day of ``tree_horizon``, ``seasonal`` the same day of the
    seasonal model, and ``weights`` has ``best_weight`` per category. A category
    without a weight is ``no_overlap``.
    """
    both = tree.join(seasonal, ["category", "forecast_date"], "left").join(
        weights.select("category", F.col("best_weight").alias("w")), "category", "left"
    )
    status = F.when((F.col("status") == OK) & F.col("w").isNull(), F.lit(NO_OVERLAP)).otherwise(F.col("status"))
    ok = status == OK
    blend = F.col("w") * F.col("tree_pred") + (1 - F.col("w")) * F.col("seasonal_pred")
    return both.select(
        "category", status.alias("status"), F.date_sub("forecast_date", 1).alias("last_date"),
        F.col("forecast_date").alias("scored_date"), F.when(ok, F.col("w")).alias("weight"),
        F.when(ok, F.col("tree_pred")).alias("tree_pred"), F.when(ok, F.col("seasonal_pred")).alias("seasonal_pred"),
        F.when(ok, round_half_even(blend)).alias("predicted_demand"),
    )


def served_blend_forecast_job(spark: SparkSession, data_dir: str, lines: str = "wholesale_lines") -> DataFrame:
    """Tomorrow's demand per category of the wholesale channel, from its best blend."""
    run = trained_tree_model(spark, data_dir, lines)
    daily = stored_daily_demand(spark, data_dir, run_dir(spark, "served_blend_forecast"), lines)
    tree = tree_horizon(daily, run.kept_nodes(), run.codes, days=1, trained=not run.training.isEmpty())
    return blend_forecast(tree, seasonal_forecast_horizon(daily, 1), ensemble_backtest(spark, data_dir, lines))
