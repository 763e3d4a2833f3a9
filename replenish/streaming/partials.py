"""Mergeable partial aggregates of daily demand.

Sums and counts merge by addition, so daily demand can be kept current from
pieces computed at different times (micro-batches, arrival days) and the means
still come out exactly as if every line were aggregated at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

KEYS = ("category", "order_date")
MEASURES = ("quantity", "sales_sum", "sales_n", "discount_sum", "discount_n", "late_sum", "late_n")

PARTIALS = StructType([
    StructField("category", StringType(), True),
    StructField("order_date", DateType(), True),
    StructField("quantity", LongType(), True),
    StructField("sales_sum", DoubleType(), True),
    StructField("sales_n", LongType(), True),
    StructField("discount_sum", DoubleType(), True),
    StructField("discount_n", LongType(), True),
    StructField("late_sum", DoubleType(), True),
    StructField("late_n", LongType(), True),
])


def line_partials(kept_lines: DataFrame) -> DataFrame:
    """Sums and counts per (category, order_date) of kept typed lines."""
    return line_partials_by(kept_lines)


def line_partials_by(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Sums and counts per (extra keys..., category, order_date) of typed lines.

    Undated or uncategorised lines may be included: their groups are dropped after
    the aggregation, so the order time is parsed once per line.
    """
    grouped = lines.groupBy(*extra_keys, "category", F.to_date("order_ts").alias("order_date")).agg(
        F.sum("quantity").alias("quantity"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales_sum"),
        F.count("sales").alias("sales_n"),
        F.coalesce(F.sum("discount_rate"), F.lit(0.0)).alias("discount_sum"),
        F.count("discount_rate").alias("discount_n"),
        F.coalesce(F.sum(F.col("late_flag").cast("double")), F.lit(0.0)).alias("late_sum"),
        F.count("late_flag").alias("late_n"),
        F.count("order_ts").alias("__dated"),
    )
    return grouped.where((F.col("__dated") > 0) & F.col("category").isNotNull()).drop("__dated")


def merge_partials(partials: DataFrame) -> DataFrame:
    """Add up partials that share a key."""
    return partials.groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES])


def daily_from_partials(partials: DataFrame) -> DataFrame:
    """Daily demand (means included) from merged partials."""
    m = merge_partials(partials)
    return m.select(
        "category",
        "order_date",
        "quantity",
        F.col("sales_sum").alias("sales"),
        F.try_divide("discount_sum", "discount_n").alias("avg_discount_rate"),
        F.try_divide("late_sum", "late_n").alias("late_delivery_risk"),
    )
