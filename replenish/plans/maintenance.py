"""Incremental maintenance job of the stored daily demand table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replenish.plans.ingest import raw_lines
from replenish.plans.workspace import run_dir
from replenish.streaming import incremental


def incremental_daily_demand_upsert_job(spark: SparkSession, data_dir: str,
                                        stop_after: int | None = 500) -> DataFrame:
    """Apply every arrival day to a new stored table, stopping once after ``stop_after``
    increments and resuming from the commit log, as a restarted job would.
    Returns the final stored table."""
    state = run_dir(spark, "daily_demand_upsert")
    raw = raw_lines(spark, data_dir)
    if stop_after is not None:
        incremental.apply_increments(spark, raw, state, max_increments=stop_after)
    incremental.apply_increments(spark, raw, state)
    return incremental.stored_daily_demand(spark, state)
