"""Ingest jobs: typed lines, strict date parsing, validation, de-duplication, daily demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish import schemas
from replenish.config import ORDER_TS_LAYOUT
from replenish.functions.dates import parse_timestamp_ntz
from replenish.operators import demand, validation
from replenish.plans.workspace import read_table, run_dir, write_parquet
from replenish.sources.order_lines import typed_order_lines
from replenish.sources.stage_csv import read_stage_csv, write_stage_csv


def raw_lines(spark: SparkSession, data_dir: str, lines: str = "order_lines") -> DataFrame:
    """The raw export of a sales channel; ``lines`` names its table."""
    return read_table(spark, data_dir, lines)


def daily_demand(spark: SparkSession, data_dir: str, layout: str = ORDER_TS_LAYOUT,
                 lines: str = "order_lines") -> DataFrame:
    """Daily demand as a lazy plan over the raw export."""
    return demand.daily_demand_from_raw(raw_lines(spark, data_dir, lines), layout)


def stored_daily_demand(spark: SparkSession, data_dir: str, out_dir: str,
                        lines: str = "order_lines") -> DataFrame:
    """Daily demand written once, for jobs that read it more than once."""
    return write_parquet(daily_demand(spark, data_dir, lines=lines), f"{out_dir}/daily_demand")


def read_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row as a typed line; nothing is dropped."""
    return typed_order_lines(raw_lines(spark, data_dir)).select(
        "order_item_id", "category", "order_ts", "quantity", "sales", "discount_rate", "late_flag"
    )


def parse_order_dates(raw: DataFrame, layout: str = ORDER_TS_LAYOUT, strict: bool = True) -> DataFrame:
    """Lines with a parsed order time; lines with a NULL order time are dropped in both modes.

    ``strict=False`` also drops lines whose text does not parse. ``strict=True``
    fails the job on the first such line, quoting its text; the check runs inside
    the same scan, so no extra pass over the data is made.
    """
    ts = parse_timestamp_ntz("order_ts", layout)
    lines = raw.select(
        "order_item_id",
        F.col("category_name").alias("category"),
        F.col("order_ts").alias("__text"),
        ts.alias("order_ts"),
    ).where(F.col("__text").isNotNull())
    if strict:
        failed = F.raise_error(F.concat(
            F.lit(f"order_ts does not match layout {layout}: '"), F.col("__text"), F.lit("'")
        ))
        lines = lines.withColumn(
            "order_ts", F.when(F.col("order_ts").isNull(), failed.cast("timestamp_ntz"))
            .otherwise(F.col("order_ts"))
        )
    return lines.where(F.col("order_ts").isNotNull()).select("order_item_id", "category", "order_ts")


def parse_order_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the lenient parse; the strict parse of the same export fails on its bad dates."""
    return parse_order_dates(raw_lines(spark, data_dir), strict=False)


def dedupe_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order item with all its columns unchanged."""
    return demand.distinct_order_items(raw_lines(spark, data_dir))


def build_daily_demand(spark: SparkSession, raw: DataFrame, out_dir: str,
                       layout: str = ORDER_TS_LAYOUT) -> DataFrame:
    """Write the daily demand table and the set-aside lines; return the stored daily table.

    ``out_dir/daily_demand`` is overwritten; ``out_dir/dropped_lines`` holds one
    row per dropped order item with its reason.
    """
    write_parquet(demand.rejected_order_lines(raw, layout), f"{out_dir}/dropped_lines")
    return write_parquet(demand.daily_demand_from_raw(raw, layout), f"{out_dir}/daily_demand")


def daily_demand_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "daily_demand_build")
    return build_daily_demand(spark, raw_lines(spark, data_dir), out)


def daily_demand_csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily demand as a headed CSV stage and return it read back with declared types."""
    path = f"{run_dir(spark, 'daily_demand_csv')}/daily_demand_csv"
    write_stage_csv(daily_demand(spark, data_dir), path)
    return read_stage_csv(spark, path, schemas.DAILY_DEMAND)


def validate_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine and its per-reason counts; return the quarantine rows."""
    out = run_dir(spark, "validate_order_lines")
    quarantine = validation.quarantine(
        raw_lines(spark, data_dir), read_table(spark, data_dir, "categories")
    )
    stored = write_parquet(quarantine, f"{out}/quarantine")
    write_parquet(validation.reason_counts(stored), f"{out}/reason_counts")
    return stored
