"""Profile and ranking jobs over the raw export and its daily roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replenish.operators import demand, profile
from replenish.plans.ingest import daily_demand, raw_lines


def order_items(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return demand.order_items(raw_lines(spark, data_dir), extra=extra)


def dataset_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.dataset_profile(raw_lines(spark, data_dir))


def approx_dataset_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_dataset_profile(raw_lines(spark, data_dir))


def top_by_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_by_order_lines(order_items(spark, data_dir))


def top_category_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_category_series(daily_demand(spark, data_dir), order_items(spark, data_dir))


def top_by_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_by_quantity(daily_demand(spark, data_dir))


def approx_top_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_top_categories(order_items(spark, data_dir))


def longest_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.longest_series(daily_demand(spark, data_dir))


def list_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.list_categories(daily_demand(spark, data_dir))


def weekday_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.weekday_distribution(daily_demand(spark, data_dir))


def approx_weekday_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_weekday_distribution(daily_demand(spark, data_dir))


def weekday_profile_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.weekday_profile_by_category(daily_demand(spark, data_dir))


def category_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.category_report(daily_demand(spark, data_dir), order_items(spark, data_dir))


def late_arrival_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.late_arrival_profile(order_items(spark, data_dir, extra=("ingest_ts",)))
