"""Feature, split and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.operators import evaluation, features, profile, splits
from replenish.plans.ingest import daily_demand, stored_daily_demand
from replenish.plans.workspace import run_dir, write_parquet


def calendar_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.calendar_features(daily_demand(spark, data_dir))


def lag_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.lag_features(daily_demand(spark, data_dir))


def rolling_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rolling_means(daily_demand(spark, data_dir))


def encode_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.encode_category(daily_demand(spark, data_dir))


def build_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_features(daily_demand(spark, data_dir))


def write_training_set(daily: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store the training set and the category codes that scoring must reuse."""
    rows, codes = features.training_set_with_codes(daily)
    stored_codes = write_parquet(codes, f"{out_dir}/category_codes")
    stored_rows = write_parquet(rows, f"{out_dir}/training_set")
    return stored_rows, stored_codes


def training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_training_set(spark, data_dir, "training_set")


def stored_training_set(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The training set written once for a job that reads it more than once.

    The split cutoff, for one, is a scalar subquery that runs as its own query;
    reading a stored table keeps it from recomputing the roll-up and features.
    """
    out = run_dir(spark, job)
    return write_training_set(stored_daily_demand(spark, data_dir, out), out)[0]


def latest_feature_row_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.latest_feature_row(daily_demand(spark, data_dir))


def split_global_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = stored_training_set(spark, data_dir, "split_global")
    return splits.split_global(ts).select("category", "order_date", "quantity", "is_train", "cutoff_date")


def split_per_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    d = daily_demand(spark, data_dir)
    return splits.split_per_series(d).select("category", "order_date", "quantity", "is_train", "cutoff_date")


SAMPLE_COLUMNS = (
    "category", "order_date", "quantity", "category_code", "day_of_week", "is_weekend", "month",
    "week_of_year", "lag_1", "lag_7", "lag_14", "rolling_mean_7", "rolling_mean_30",
    "avg_discount_rate", "late_delivery_risk",
)


def sample_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = stored_training_set(spark, data_dir, "sample_rows")
    return splits.sample_rows(ts).select(*SAMPLE_COLUMNS)


def monthly_mean_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.monthly_mean_demand(features.training_set(daily_demand(spark, data_dir)))


def _global_split(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return splits.split_global(stored_training_set(spark, data_dir, job))


def naive_forecast_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.naive_forecast_metrics(_global_split(spark, data_dir, "naive_forecast_metrics"))


def worst_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _global_split(spark, data_dir, "worst_predictions").where(~F.col("is_train"))
    return evaluation.worst_predictions(test.withColumn("pred", F.col("rolling_mean_30")))


def stand_in_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Held-out stand-in forecasts: lag_7 for the trees, the train mean for the seasonal model.

    Daily demand feeds both sides, so it is written once and read back.
    """
    out = run_dir(spark, "stand_in_predictions")
    daily = stored_daily_demand(spark, data_dir, out)
    rows, _ = write_training_set(daily, out)
    tree = (
        splits.split_global(rows).where(~F.col("is_train"))
        .select("category", "order_date", "quantity", F.col("lag_7").alias("tree_pred"))
    )
    per = splits.split_per_series(daily)
    means = per.where(F.col("is_train")).groupBy("category").agg(
        F.avg("quantity").alias("seasonal_pred")
    )
    seasonal = per.where(~F.col("is_train")).join(means, "category").select(
        "category", "order_date", "quantity", "seasonal_pred"
    )
    return tree, seasonal
