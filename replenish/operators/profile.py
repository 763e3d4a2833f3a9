"""Profiles, rankings and distributions of the order lines and their daily roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import ORDER_TS_LAYOUT, TOP_CATEGORIES
from replenish.functions.dates import day_of_week, epoch_micros_as_utc, parse_timestamp_ntz
from replenish.operators.ranking import dense_position, rank_desc, top_k


def dataset_profile(raw: DataFrame, layout: str = ORDER_TS_LAYOUT) -> DataFrame:
    """One row: sizes of the raw export, its parsed order-time range, categories, daily rows.

    The export is read once: copies of an order item collapse first, then items
    of a category and day, and the few rows left give every figure.
    """
    items = raw.select(
        "order_item_id", F.col("category_name").alias("category"), parse_timestamp_ntz("order_ts", layout).alias("ts")
    ).groupBy("order_item_id", "category", "ts").agg(F.count(F.lit(1)).alias("copies"))
    days = items.groupBy("category", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("copies").alias("copies"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    dated = F.col("day").isNotNull()
    return days.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("raw_rows"),
        F.lit(len(raw.columns)).cast("int").alias("raw_columns"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("distinct_order_items"),
        F.coalesce(F.sum(F.when(dated, F.col("copies"))), F.lit(0)).alias("dated_rows"),
        F.min("first").alias("first_order_ts"),
        F.max("last").alias("last_order_ts"),
        F.count_distinct(F.when(dated, F.col("category"))).alias("categories"),
        F.count_if(dated & F.col("category").isNotNull()).alias("daily_rows"),
    )


def approx_dataset_profile(raw: DataFrame, lg_k: int = 16) -> DataFrame:
    """One pass, no shuffle of ids: HyperLogLog sketches built per partition and merged.

    ``lg_k`` = 16 gives 65,536 buckets, a relative standard error near 0.4%, so
    every estimate stays well within 2% of the truth. NULLs are not counted.
    """
    def est(c: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("bigint")

    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        est("order_item_id").alias("distinct_order_items"),
        est("order_id").alias("distinct_orders"),
        est("customer_id").alias("distinct_customers"),
        est("category_name").alias("distinct_categories"),
    )


def lines_per_category(items: DataFrame) -> DataFrame:
    """Kept lines per category from order items (undated items may be included; they
    are not counted, and a category with none left is dropped)."""
    per = items.groupBy("category").agg(F.count("order_ts").alias("order_lines"))
    return per.where(F.col("category").isNotNull() & (F.col("order_lines") > 0))


def top_by_order_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the most kept order lines."""
    return top_k(lines_per_category(lines), "order_lines", k).select(
        F.col("rank").cast("int"), "category", "order_lines"
    )


def quantity_per_category(daily: DataFrame) -> DataFrame:
    return daily.groupBy("category").agg(F.sum("quantity").alias("total_quantity"))


def top_by_quantity(daily: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The ``k`` categories with the largest total quantity over all their daily rows."""
    return top_k(quantity_per_category(daily), "total_quantity", k).select(
        F.col("rank").cast("int"), "category", "total_quantity"
    )


def approx_top_categories(items: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Top categories by total quantity of kept lines, in a single aggregation pass.

    The per-category totals come from one hash aggregate with map-side partial
    sums; the number of categories is small, so the totals are exact and their
    error is zero, well within any stated bound.
    """
    dated = F.col("order_ts").isNotNull()
    totals = items.groupBy("category").agg(
        F.sum(F.when(dated, F.col("quantity"))).alias("est_quantity"),
        F.count("order_ts").alias("__n"),
    ).where(F.col("category").isNotNull() & (F.col("__n") > 0)).drop("__n")
    return top_k(totals, "est_quantity", k).select(
        F.col("rank").cast("int"), "category", "est_quantity"
    )


def select_series(daily: DataFrame, category: str) -> DataFrame:
    """One category's daily (order_date, quantity), in date order: the data of a demand chart."""
    return (
        daily.where(F.col("category") == F.lit(category))
        .select("category", "order_date", "quantity")
        .orderBy("order_date")
    )


def category_series(daily: DataFrame, category: DataFrame) -> DataFrame:
    """Daily (category, order_date, quantity) of the categories in ``category``, by date.

    ``category`` is a small frame of names (such as a top-1 ranking); it is
    broadcast, because its size is bounded by construction.
    """
    return (
        daily.join(F.broadcast(category.select("category")), "category", "left_semi")
        .select("category", "order_date", "quantity")
    )


def top_category_series(daily: DataFrame, lines: DataFrame) -> DataFrame:
    """The daily series of the category with the most order lines: the line chart's data."""
    return category_series(daily, top_by_order_lines(lines, 1))


def longest_series(daily: DataFrame) -> DataFrame:
    """The category with the most active days, with its first and last date."""
    per = daily.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return top_k(per, "n_days", 1).select("category", "n_days", "first_date", "last_date")


def list_categories(daily: DataFrame) -> DataFrame:
    """Every category of daily demand with its 0-based place in binary order."""
    return dense_position(daily, "category", "position")


def _box(df: DataFrame, keys: list[str], quartiles: DataFrame) -> DataFrame:
    """Whiskers and outlier counts given per-group quartiles (one small row per group)."""
    fences = quartiles.select(
        *keys,
        "n_rows",
        "q1",
        "median",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    )
    lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    q = F.col("quantity")
    joined = df.join(F.broadcast(fences), keys)
    return joined.groupBy(*keys, "n_rows", "q1", "median", "q3").agg(
        F.min(F.when(q >= lo, q)).alias("lower_whisker"),
        F.max(F.when(q <= hi, q)).alias("upper_whisker"),
        F.count(F.when((q < lo) | (q > hi), F.lit(1))).alias("outliers"),
    )


def weekday_distribution(daily: DataFrame) -> DataFrame:
    """Box-plot figures of daily quantity per weekday (Monday 0), all categories together.

    Quartiles interpolate linearly at position p * (n - 1) of the sorted values.
    Everything comes from one histogram of (weekday, quantity) -> rows, built in a
    single pass with map-side partial counts; the histogram has one row per
    distinct value, so the quantile search runs over a small table. The value at
    0-based position k is the smallest quantity whose running count exceeds k.
    """
    hist = daily.groupBy(day_of_week("order_date").alias("day_of_week"), "quantity").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("day_of_week")
    running = hist.select(
        "*",
        F.sum("rows").over(w.orderBy("quantity").rowsBetween(Window.unboundedPreceding, 0)).alias("through"),
        F.sum("rows").over(w).alias("n_rows"),
    )
    quartiles = []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = F.lit(p) * (F.col("n_rows") - F.lit(1))
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo = F.min(F.when(F.col("through") > lo, F.col("quantity"))).over(w)
        v_hi = F.min(F.when(F.col("through") > hi, F.col("quantity"))).over(w)
        quartiles.append((v_lo + (pos - lo) * (v_hi - v_lo)).cast("double").alias(name))
    # The histogram stays partitioned by weekday, so the quartile windows and the
    # whisker aggregate below share one exchange and no second pass is made.
    fenced = running.select("day_of_week", "quantity", "rows", "n_rows", *quartiles)
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - F.lit(1.5) * iqr, F.col("q3") + F.lit(1.5) * iqr
    q = F.col("quantity")
    return fenced.groupBy("day_of_week", "n_rows", "q1", "median", "q3").agg(
        F.min(F.when(q >= lo_f, q)).alias("lower_whisker"),
        F.max(F.when(q <= hi_f, q)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((q < lo_f) | (q > hi_f), F.col("rows"))), F.lit(0)).cast("bigint").alias("outliers"),
    ).select(
        F.col("day_of_week").cast("int"), "n_rows", "q1", "median", "q3",
        "lower_whisker", "upper_whisker", "outliers",
    )


def approx_weekday_distribution(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``weekday_distribution``, with quartiles from mergeable approximate summaries.

    ``percentile_approx`` returns values present in the data with rank error at
    most n / accuracy, and its summaries merge map-side, so a weekday's values
    are never gathered in one place.
    """
    d = daily.select(day_of_week("order_date").alias("day_of_week"), "quantity")
    qs = F.percentile_approx("quantity", [0.25, 0.5, 0.75], accuracy)
    quart = d.groupBy("day_of_week").agg(F.count(F.lit(1)).alias("n_rows"), qs.alias("qs"))
    quart = quart.select(
        "day_of_week",
        "n_rows",
        F.col("qs")[0].cast("double").alias("q1"),
        F.col("qs")[1].cast("double").alias("median"),
        F.col("qs")[2].cast("double").alias("q3"),
    )
    return _box(d, ["day_of_week"], quart).select(
        F.col("day_of_week").cast("int"), "n_rows", "q1", "median", "q3",
        "lower_whisker", "upper_whisker", "outliers",
    )


def weekday_profile_by_category(daily: DataFrame) -> DataFrame:
    """Per category and weekday: active days, mean and median daily quantity."""
    return daily.groupBy("category", day_of_week("order_date").cast("int").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("quantity").alias("mean_quantity"),
        F.percentile("quantity", F.lit(0.5)).alias("median_quantity"),
    )


def monthly_mean_demand(df: DataFrame) -> DataFrame:
    """Mean daily quantity per category and calendar month (first day of the month)."""
    return df.groupBy("category", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("quantity").alias("mean_quantity"),
    )


def category_report(daily: DataFrame, lines: DataFrame) -> DataFrame:
    """One overview row per category: counts, totals, date range and three rankings.

    The per-category tables have one row per category, so the ranking windows
    run over a small table.
    """
    per_day = daily.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    per = lines_per_category(lines).withColumnRenamed("order_lines", "n_lines").join(
        per_day, "category"
    )
    return per.select(
        "category",
        "n_lines",
        "n_days",
        "total_quantity",
        "first_date",
        "last_date",
        rank_desc("n_lines").alias("rank_by_lines"),
        rank_desc("total_quantity").alias("rank_by_quantity"),
        rank_desc("n_days").alias("rank_by_days"),
    )


def late_arrival_profile(items_with_arrival: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per category: kept lines, lines arriving more than a day after ordering, longest delay.

    The delay reads the written order time as UTC and compares it with the
    arrival instant ``ingest_ts``.
    """
    delay = (F.unix_micros("ingest_ts") - epoch_micros_as_utc("order_ts")) / F.lit(1e6)
    d = items_with_arrival.select("category", delay.alias("delay"))
    late = F.count(F.when(F.col("delay") > late_after_seconds, F.lit(1)))
    per = d.groupBy("category").agg(
        F.count("delay").alias("n_lines"),
        late.alias("late_lines"),
        (late / F.count("delay")).alias("late_share"),
        (F.max("delay") / F.lit(86400.0)).alias("max_delay_days"),
    )
    return per.where(F.col("category").isNotNull() & (F.col("n_lines") > 0))
