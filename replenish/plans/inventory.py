"""Inventory jobs: plans at default parameters, the dashboard top list, requests, what-if grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replenish.config import DEFAULT_LEAD_TIME_DAYS
from replenish.operators import as_known, demand, inventory, splits
from replenish.plans.forecasting import seasonal_forecast_horizon
from replenish.plans.ingest import daily_demand, raw_lines, stored_daily_demand
from replenish.plans.workspace import read_table, run_dir, write_parquet
from replenish.sources.order_lines import typed_order_lines


def demand_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.demand_stats(daily_demand(spark, data_dir)).drop("total_quantity")


def inventory_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.inventory_plan(inventory.demand_stats(daily_demand(spark, data_dir)))


def top_inventory_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard summary, written as the plan table and returned from it."""
    plan = inventory.top_inventory_plan(inventory.demand_stats(daily_demand(spark, data_dir)))
    return write_parquet(plan, f"{run_dir(spark, 'top_inventory_plan')}/inventory_plan")


def inventory_request_answers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = inventory.demand_stats(daily_demand(spark, data_dir))
    return inventory.inventory_request_answers(read_table(spark, data_dir, "inventory_requests"), stats)


def inventory_plan_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.inventory_plan_grid(inventory.demand_stats(daily_demand(spark, data_dir)))


def product_inventory_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan per product, whatever its name or category."""
    daily = demand.daily_demand_by_product(raw_lines(spark, data_dir)).withColumnRenamed("product_id", "category")
    return inventory.inventory_plan(inventory.demand_stats(daily)).withColumnRenamed("category", "product_id")


def reorder_point_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service level that each category's reorder point would have reached on its held-out days."""
    daily = stored_daily_demand(spark, data_dir, run_dir(spark, "reorder_point_backtest"))
    return inventory.reorder_point_backtest(splits.split_per_series(daily))


def forecast_reorder_point_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder points from the seasonal forecast of the coming lead time."""
    daily = stored_daily_demand(spark, data_dir, run_dir(spark, "forecast_reorder_point"))
    forecast = seasonal_forecast_horizon(daily, DEFAULT_LEAD_TIME_DAYS)
    return inventory.forecast_reorder_point(daily, forecast)


def requests_as_known_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request answered from the lines that had arrived by then, beside today's reorder point."""
    lines = typed_order_lines(raw_lines(spark, data_dir), extra=("ingest_ts",))
    requests = read_table(spark, data_dir, "inventory_requests")
    arrivals = write_parquet(as_known.arrivals(lines, requests), f"{run_dir(spark, 'requests_as_known')}/arrivals")
    return as_known.requests_as_known(requests, arrivals)
