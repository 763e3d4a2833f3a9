"""Ingest rules and the daily demand roll-up.

Daily demand has one row per (category, day) that had a kept order line. A line
is kept when its order timestamp parses strictly and its category is not NULL;
repeated deliveries of an order item count once. The category is the text as
given, so a variant spelling forms its own series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.config import ORDER_TS_LAYOUT
from replenish.functions.dates import parse_timestamp_ntz
from replenish.sources.order_lines import typed_order_lines

# Reasons a raw line does not reach daily demand.
MISSING_ORDER_TS = "missing_order_ts"
BAD_ORDER_TS = "bad_order_ts"
MISSING_CATEGORY = "missing_category"


def distinct_order_items(raw: DataFrame) -> DataFrame:
    """One row per order item; copies share every column, so any copy will do.

    Only repeated items have to meet in one place. Their ids are hashed into a
    table of bits, at most ``2 ** 20`` words of 64 whatever the input's size. A line
    whose bit is not set has no copy and is passed on where it is read; the others,
    some of them single lines that share a bit, go through whole-row de-duplication.
    """
    digest = F.xxhash64("order_item_id")
    word, bit = F.pmod(digest, F.lit(2 ** 20)), F.shiftrightunsigned(digest, 58).cast("int")
    repeated = raw.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")
    marks = repeated.select(word.alias("__word"), bit.alias("__bit")).groupBy("__word").agg(
        F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits"))
    marked = raw.withColumn("__word", word).join(F.broadcast(marks), "__word", "left").withColumn(
        "__repeats", F.coalesce(F.getbit("__bits", bit) == 1, F.lit(False)))
    single, several = marked.where(~F.col("__repeats")), marked.where("__repeats")
    return single.select(*raw.columns).unionByName(several.select(*raw.columns).distinct())


def drop_reason(raw_ts: str = "order_ts", parsed_ts: str = "order_ts_parsed",
                category: str = "category_name"):
    """The first reason a line is set aside, or NULL when it is kept."""
    return (
        F.when(F.col(raw_ts).isNull(), F.lit(MISSING_ORDER_TS))
        .when(F.col(parsed_ts).isNull(), F.lit(BAD_ORDER_TS))
        .when(F.col(category).isNull(), F.lit(MISSING_CATEGORY))
    )


def order_items(raw: DataFrame, layout: str = ORDER_TS_LAYOUT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed lines, each order item once, undated and uncategorised ones included.

    Aggregations over kept lines can count ``order_ts`` (NULL when undated) and
    drop NULL categories after grouping, so every order time is parsed once.
    """
    return typed_order_lines(raw, layout, extra).distinct()


def rejected_order_lines(raw: DataFrame, layout: str = ORDER_TS_LAYOUT) -> DataFrame:
    """Distinct order items that daily demand drops, with the raw text and the reason."""
    items = raw.select("order_item_id", "order_ts", "category_name").distinct()
    return (
        items.withColumn("order_ts_parsed", parse_timestamp_ntz("order_ts", layout))
        .withColumn("reason", drop_reason())
        .where(F.col("reason").isNotNull())
        .select("order_item_id", "reason", "order_ts", "category_name")
    )


def daily_demand(lines: DataFrame) -> DataFrame:
    """Roll kept lines up to one row per (category, order_date).

    quantity sums every line (zeros and negatives included); sales sums the
    non-NULL values, 0 if none; discount rate and late flag are unweighted means
    of their non-NULL values, NULL if none. The date is the written calendar date.

    Lines without an order time or a category may be passed in too: they land in
    groups with a NULL key, which are dropped after the aggregation. Dropping them
    there, by a condition on an aggregate, keeps the optimizer from pushing the
    check below the projection, where it would parse every order time twice.
    """
    grouped = lines.groupBy("category", F.to_date("order_ts").alias("order_date")).agg(
        F.sum("quantity").alias("quantity"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"),
        F.avg("discount_rate").alias("avg_discount_rate"),
        F.avg("late_flag").alias("late_delivery_risk"),
        F.count("order_ts").alias("__dated"),
    )
    return grouped.where((F.col("__dated") > 0) & F.col("category").isNotNull()).drop("__dated")


def daily_demand_by_product(raw: DataFrame, layout: str = ORDER_TS_LAYOUT) -> DataFrame:
    """Quantity per product and day; lines without a category name count too."""
    return daily_demand_by(raw, "product_id", layout)


def daily_demand_by(raw: DataFrame, key: str, layout: str = ORDER_TS_LAYOUT) -> DataFrame:
    """Quantity per day and value of the raw column ``key``, from lines with a valid order time."""
    items = raw.select(
        "order_item_id", key, parse_timestamp_ntz("order_ts", layout).alias("order_ts"), "quantity"
    ).distinct()
    grouped = items.groupBy(key, F.to_date("order_ts").alias("order_date")).agg(
        F.sum("quantity").alias("quantity"), F.count("order_ts").alias("__dated")
    )
    return grouped.where(F.col("__dated") > 0).drop("__dated")


def daily_demand_from_raw(raw: DataFrame, layout: str = ORDER_TS_LAYOUT) -> DataFrame:
    """Ingest rules and roll-up in one plan: each order item once, then the roll-up,
    which drops undated and uncategorised lines."""
    return daily_demand(typed_order_lines(raw, layout).distinct())
