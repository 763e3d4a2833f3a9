"""Model jobs: tree backtest and its reports, early-stopping curve, saved-model check,
attributions, point and next-day forecasts, seasonal backtest and horizon, blend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.config import (
    INSUFFICIENT_HISTORY,
    MODEL_INPUTS,
    NOT_FOUND,
    OK,
    ROLLING_WINDOWS,
    UNSEEN_CATEGORY,
)
from replenish.functions.rounding import round_half_even
from replenish.models import attributions, seasonal, trees
from replenish.operators import blend, evaluation, features, profile, splits
from replenish.plans.ingest import daily_demand, stored_daily_demand
from replenish.plans.model_store import TreeRun, trained_tree_model
from replenish.plans.workspace import read_table, run_dir, write_parquet

# ------------------------------------------------------------------ trees


def tree_predictions(run: TreeRun) -> DataFrame:
    """Held-out rows scored by the kept trees."""
    return trees.score(run.test_rows(), run.kept_nodes()).select(
        "category", "order_date", "quantity", "tree_pred"
    )


def tree_backtest(spark: SparkSession, data_dir: str, lines: str = "order_lines") -> tuple[DataFrame, str]:
    """Fit (or reuse) the pooled model, score the held-out rows and write the reports.

    Writes the predictions, overall and per-category error metrics, the ten worst
    predictions and the monthly mean quantity per category of the training rows.
    """
    run = trained_tree_model(spark, data_dir, lines)
    out = run_dir(spark, "tree_backtest")
    preds = write_parquet(tree_predictions(run), f"{out}/predictions")
    write_parquet(evaluation.metrics_by_category(preds, "tree_pred"), f"{out}/metrics")
    write_parquet(evaluation.worst_predictions(preds, "tree_pred"), f"{out}/worst_predictions")
    write_parquet(profile.monthly_mean_demand(run.training), f"{out}/monthly_mean_demand")
    return preds, out


def tree_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_backtest(spark, data_dir)[0]


def tree_metrics_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = trained_tree_model(spark, data_dir)
    return evaluation.metrics_by_category(tree_predictions(run), "tree_pred").select(
        "category", "n_rows", "wape", "mape", "mae"
    )


def fit_boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept trees of the pooled fit, as a node table."""
    return trained_tree_model(spark, data_dir).kept_nodes()


def tree_early_stopping_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trained_tree_model(spark, data_dir).curve


def save_model_tables(run: TreeRun, folder: str) -> None:
    """The model as two tables: kept nodes and category codes."""
    run.kept_nodes().write.mode("overwrite").parquet(f"{folder}/nodes")
    run.codes.write.mode("overwrite").parquet(f"{folder}/category_codes")


def load_model_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.schema(trees.NODE_SCHEMA).parquet(f"{folder}/nodes"),
            spark.read.parquet(f"{folder}/category_codes"))


def model_save_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model tables, read them back and score the held-out rows again."""
    run = trained_tree_model(spark, data_dir)
    folder = f"{run_dir(spark, 'model_save_reload')}/model"
    save_model_tables(run, folder)
    nodes, codes = load_model_tables(spark, folder)
    test = run.test_rows()
    before = trees.score(test, run.kept_nodes(), "pred_before").select(
        "category", "order_date", "pred_before", F.col("category_code").alias("code_before")
    )
    reloaded = features.attach_codes(test.drop("category_code"), codes)
    after = trees.score(reloaded, nodes, "pred_after").select(
        "category", "order_date", "pred_after", F.col("category_code").alias("code_after")
    )
    return before.join(after, ["category", "order_date"]).select(
        "category", "order_date", "pred_before", "pred_after", "code_before", "code_after"
    )


def explain_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute a reproducible sample of training rows; write the long table, rank the inputs."""
    run = trained_tree_model(spark, data_dir)
    sample = splits.sample_rows(run.training)
    long = attributions.tree_attributions(sample, run.kept_nodes(), MODEL_INPUTS)
    stored = write_parquet(long, f"{run_dir(spark, 'explain_model')}/attributions")
    return attributions.feature_importance(stored)


# ------------------------------------------------------------------ serving


def point_forecast(daily: DataFrame, nodes: DataFrame, codes: DataFrame) -> DataFrame:
    """Per category: the model's prediction for its latest complete feature row.

    Codes come from the saved code table; a category it lacks is
    ``unseen_category``; one without a complete row is ``insufficient_history``.
    """
    cats = daily.select("category").distinct()
    latest = features.latest_feature_row(daily)
    j = features.attach_codes(cats.join(latest, "category", "left"), codes)
    scored = trees.score(j, nodes, "__pred")
    status = (
        F.when(F.col("category_code").isNull(), F.lit(UNSEEN_CATEGORY))
        .when(F.col("order_date").isNull(), F.lit(INSUFFICIENT_HISTORY))
        .otherwise(F.lit(OK))
    )
    return scored.select(
        "category",
        status.alias("status"),
        F.when(status == OK, round_half_even(F.col("__pred"))).alias("predicted_next_day_demand"),
        F.col("quantity").cast("double").alias("last_actual_demand"),
        F.col("order_date").alias("last_date"),
        F.col("order_date").alias("scored_date"),
    )


def point_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = trained_tree_model(spark, data_dir)
    return point_forecast(daily_demand(spark, data_dir), run.kept_nodes(), run.codes)


def forecast_request_answers(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each logged request with its category's point forecast; ``days`` is echoed only."""
    j = requests.join(forecasts.withColumnRenamed("category", "category_name"), "category_name", "left")
    return j.select(
        "request_id", "category_name", "days",
        F.coalesce("status", F.lit(NOT_FOUND)).alias("status"),
        "predicted_next_day_demand", "last_actual_demand", "last_date", "scored_date",
    )


def forecast_request_answers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers the logged forecast requests from the latest model."""
    return forecast_request_answers(read_table(spark, data_dir, "forecast_requests"), point_forecast_job(spark, data_dir))


def next_day_forecast(daily: DataFrame, nodes: DataFrame, codes: DataFrame) -> DataFrame:
    """Per category, the forecast for the day after its last observed day.

    A row dated last_date + 1 with unknown quantity and the last row's
    covariates is appended to each series; features are computed over the
    whole series, so its lags and means use the real rows before it.
    """
    last = daily.groupBy("category").agg(
        F.max("order_date").alias("last_date"),
        F.max_by(F.struct("avg_discount_rate", "late_delivery_risk"), F.col("order_date")).alias("c"),
        F.count(F.lit(1)).alias("n_days"),
    )
    extra = last.select(
        "category",
        F.date_add("last_date", 1).alias("order_date"),
        F.lit(None).cast("bigint").alias("quantity"),
        F.lit(None).cast("double").alias("sales"),
        F.coalesce(F.col("c.avg_discount_rate"), F.lit(0.0)).alias("avg_discount_rate"),
        F.coalesce(F.col("c.late_delivery_risk"), F.lit(0.0)).alias("late_delivery_risk"),
    )
    series = daily.select(*extra.columns).unionByName(extra)
    feats = features.build_features(series).join(
        last.select("category", "last_date", "n_days"), "category"
    ).where(F.col("order_date") > F.col("last_date"))
    coded = features.attach_codes(feats, codes)
    scored = trees.score(coded, nodes, "__pred")
    need = max(ROLLING_WINDOWS)
    status = (
        F.when(F.col("category_code").isNull(), F.lit(UNSEEN_CATEGORY))
        .when(F.col("n_days") < need, F.lit(INSUFFICIENT_HISTORY))
        .otherwise(F.lit(OK))
    )
    return scored.select(
        "category", status.alias("status"), F.col("order_date").alias("scored_date"), "last_date",
        F.when(status == OK, round_half_even(F.col("__pred"))).alias("predicted_demand"),
    )


def next_day_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = trained_tree_model(spark, data_dir)
    return next_day_forecast(daily_demand(spark, data_dir), run.kept_nodes(), run.codes)


# ------------------------------------------------------------------ stand-in trees

# Stand-in ensemble used to check scoring and attribution exactly. Nodes are
# (node_id, feature, threshold, left_id, right_id, value, training count).
# Tree A: rolling_mean_30 <= 40 -> 20; else lag_7 <= 50 -> 45, else 80 (counts 600, 300, 100).
# Tree B: is_weekend <= 0.5 -> -2, else 5. Tree A has weight 1, tree B weight 0.5.
STAND_IN_TREE_A = [
    (0, "rolling_mean_30", 40.0, 1, 2, 33.5, 1000),
    (1, None, None, None, None, 20.0, 600),
    (2, "lag_7", 50.0, 3, 4, 52.5, 400),
    (3, None, None, None, None, 45.0, 300),
    (4, None, None, None, None, 80.0, 100),
]
STAND_IN_TREE_B = [
    (0, "is_weekend", 0.5, 1, 2, 1.5, 1000),
    (1, None, None, None, None, -2.0, 500),
    (2, None, None, None, None, 5.0, 500),
]


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.training_set(daily_demand(spark, data_dir))


def score_boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = trees.stand_in_nodes(spark, [(1.0, STAND_IN_TREE_A), (0.5, STAND_IN_TREE_B)])
    return trees.score(_training(spark, data_dir), nodes).select("category", "order_date", "tree_pred")


def tree_attributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = trees.stand_in_nodes(spark, [(1.0, STAND_IN_TREE_A)])
    return attributions.tree_attributions(_training(spark, data_dir), nodes, MODEL_INPUTS)


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return attributions.feature_importance(tree_attributions_job(spark, data_dir))


# ------------------------------------------------------------------ seasonal


def seasonal_backtest(spark: SparkSession, data_dir: str, lines: str = "order_lines") -> tuple[DataFrame, str]:
    """Fit each series on its early 80%, forecast the rest; write coefficients, predictions, errors."""
    out = run_dir(spark, "seasonal_backtest")
    split = splits.split_per_series(stored_daily_demand(spark, data_dir, out, lines))
    coef = write_parquet(seasonal.fit_seasonal(split.where(F.col("is_train"))), f"{out}/coefficients")
    test = split.where(~F.col("is_train")).select("category", "order_date", "quantity")
    preds = write_parquet(seasonal.predict_seasonal(coef, test), f"{out}/predictions")
    write_parquet(evaluation.metrics_by_category(preds, "seasonal_pred"), f"{out}/metrics")
    return preds, out


def seasonal_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_backtest(spark, data_dir)[0]


def seasonal_metrics_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    preds, _ = seasonal_backtest(spark, data_dir)
    return evaluation.metrics_by_category(preds, "seasonal_pred").select(
        "category", "n_rows", "wape", "mape", "mae"
    )


def fit_seasonal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = splits.split_per_series(daily_demand(spark, data_dir))
    return seasonal.fit_seasonal(split.where(F.col("is_train")))


def seasonal_forecast_horizon(daily: DataFrame, horizon: int = 28) -> DataFrame:
    """Fit each series on all its rows and forecast the ``horizon`` days after its last day."""
    coef = seasonal.fit_seasonal(daily)
    last = daily.groupBy("category").agg(F.max("order_date").alias("last_date"))
    dates = last.select(
        "category",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon)))
        .alias("forecast_date"),
    )
    return seasonal.predict_seasonal(coef, dates, date="forecast_date").select(
        "category", "forecast_date", "seasonal_pred"
    )


def seasonal_forecast_horizon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "seasonal_forecast_horizon")
    return seasonal_forecast_horizon(stored_daily_demand(spark, data_dir, out))


def _doubles(values) -> F.Column:
    return F.array(*[F.lit(float(v)) for v in values])


def stand_in_coefficients(split: DataFrame) -> DataFrame:
    """Stand-in seasonal model per series: m (1 + 0.1 sin(2 pi u / 7) + 0.2 cos(2 pi u / 365.25)),
    with m the mean of the series' train rows and u the days since 1970-01-01."""
    yearly = [0.0] * (2 * seasonal.YEARLY_ORDER)
    yearly[1] = 0.2
    weekly = [0.0] * (2 * seasonal.WEEKLY_ORDER)
    weekly[0] = 0.1
    means = split.where(F.col("is_train")).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("quantity").alias("y_scale")
    )
    return means.select(
        "category", F.lit(OK).alias("status"), "n_rows",
        F.lit(0.0).alias("start_day"), F.lit(1.0).alias("t_scale"), "y_scale",
        F.lit(0.0).alias("k"), F.lit(1.0).alias("m"),
        F.array().cast("array<double>").alias("changepoints"),
        F.array().cast("array<double>").alias("deltas"),
        _doubles(yearly).alias("yearly"), _doubles(weekly).alias("weekly"), F.lit(None).cast("double").alias("sigma"),
    )


def predict_seasonal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = splits.split_per_series(daily_demand(spark, data_dir))
    test = split.where(~F.col("is_train")).select("category", "order_date", "quantity")
    return seasonal.predict_seasonal(stand_in_coefficients(split), test)


# ------------------------------------------------------------------ blend


def ensemble_backtest(spark: SparkSession, data_dir: str, lines: str = "order_lines") -> DataFrame:
    """Blend the two backtests per category; the full weight grid is written beside the result."""
    tree_preds, _ = tree_backtest(spark, data_dir, lines)
    seasonal_preds, _ = seasonal_backtest(spark, data_dir, lines)
    aligned = blend.align_predictions(tree_preds, seasonal_preds)
    grid = write_parquet(blend.blend_grid(aligned), f"{run_dir(spark, 'ensemble_backtest')}/grid")
    return blend.best_blend(aligned, grid, blend.categories_of(tree_preds, seasonal_preds))


def ensemble_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensemble_backtest(spark, data_dir)
