"""Inventory policy per category: safety stock, reorder point and economic order quantity.

Demand statistics come from one grouped aggregate over daily demand (active
days only, no volume filter); the formulas are a projection on top of it, so
any number of parameter sets or requests costs one pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import (
    DEFAULT_HOLDING_COST,
    DEFAULT_LEAD_TIME_DAYS,
    DEFAULT_ORDER_COST,
    DEFAULT_SERVICE_LEVEL,
    INSUFFICIENT_HISTORY,
    INVALID_PARAMETERS,
    MIN_PLAN_DAYS,
    NOT_FOUND,
    OK,
    TOP_CATEGORIES,
)
from replenish.functions import inventory as inv
from replenish.functions.rounding import round_half_even
from replenish.operators.ranking import top_k

PLAN_MEASURES = (
    "avg_daily_demand", "demand_std", "safety_stock", "reorder_point",
    "economic_order_quantity", "annual_demand_estimate",
)


def demand_stats(daily: DataFrame, min_rows: int = MIN_PLAN_DAYS) -> DataFrame:
    """Active days, mean, sample standard deviation and mean x 365 per category."""
    stats = daily.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("quantity").alias("mean_quantity"),
        F.stddev_samp("quantity").alias("std_quantity"),
        F.sum("quantity").alias("total_quantity"),
    )
    return stats.select(
        "category",
        F.when(F.col("n_days") < min_rows, F.lit(INSUFFICIENT_HISTORY)).otherwise(F.lit(OK))
        .alias("status"),
        "n_days",
        "mean_quantity",
        F.when(F.col("n_days") >= 2, F.col("std_quantity")).alias("std_quantity"),
        inv.annual_demand(F.col("mean_quantity")).alias("annual_demand"),
        "total_quantity",
    )


def plan_columns(mean: Column, sd: Column, lead_time: Column, service_level: Column,
                 order_cost: Column, holding_cost: Column, ok: Column) -> list[Column]:
    """The six computed plan measures, NULL wherever ``ok`` is false."""
    ss = inv.safety_stock(sd, lead_time, service_level)
    annual = inv.annual_demand(mean)
    values = {
        "avg_daily_demand": round_half_even(mean),
        "demand_std": round_half_even(sd),
        "safety_stock": ss,
        "reorder_point": inv.reorder_point(mean, lead_time, ss),
        "economic_order_quantity": inv.economic_order_quantity(annual, order_cost, holding_cost),
        "annual_demand_estimate": round_half_even(annual, 0),
    }
    return [F.when(ok, v).alias(k) for k, v in values.items()]


def inventory_plan(stats: DataFrame, lead_time_days: int = DEFAULT_LEAD_TIME_DAYS,
                   service_level: float = DEFAULT_SERVICE_LEVEL,
                   order_cost: float = DEFAULT_ORDER_COST,
                   holding_cost: float = DEFAULT_HOLDING_COST,
                   min_rows: int = MIN_PLAN_DAYS) -> DataFrame:
    """Plan per category at one parameter set; fewer than ``min_rows`` days gives NULL measures."""
    if lead_time_days < 0 or order_cost < 0:
        raise ValueError("lead time and order cost must not be negative")
    ok = F.col("n_days") >= min_rows
    L = F.lit(int(lead_time_days))
    sl = F.lit(float(service_level))
    cols = plan_columns(F.col("mean_quantity"), F.col("std_quantity"), L, sl,
                        F.lit(float(order_cost)), F.lit(float(holding_cost)), ok)
    return stats.select(
        "category",
        F.when(ok, F.lit(OK)).otherwise(F.lit(INSUFFICIENT_HISTORY)).alias("status"),
        cols[0], cols[1],
        L.cast("int").alias("lead_time_days"),
        sl.alias("service_level"),
        *cols[2:],
    )


def top_inventory_plan(stats: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The default plan of the ``k`` categories with the largest total quantity, in rank order."""
    top = top_k(stats, "total_quantity", k)
    plan = inventory_plan(top.drop("status"))
    return top.select("rank", "category", "total_quantity").join(plan, "category").select(
        F.col("rank").cast("int"), "category", "total_quantity", "status",
        "avg_daily_demand", "demand_std", "lead_time_days", "service_level",
        "safety_stock", "reorder_point", "economic_order_quantity", "annual_demand_estimate",
    ).orderBy("rank")


def inventory_plan_grid(stats: DataFrame, service_levels=(0.90, 0.95, 0.97, 0.99),
                        lead_times=(3, 7, 14, 28), order_cost: float = DEFAULT_ORDER_COST,
                        holding_cost: float = DEFAULT_HOLDING_COST,
                        min_rows: int = MIN_PLAN_DAYS) -> DataFrame:
    """What-if plans: every category under every (service level, lead time) of the grid.

    The grid is a literal array exploded per category row, so no join is needed.
    """
    grid = F.explode(F.array(*[
        F.struct(F.lit(float(s)).alias("service_level"), F.lit(int(L)).alias("lead_time_days"))
        for s in service_levels for L in lead_times
    ])).alias("g")
    g = stats.select("*", grid).select("*", "g.service_level", "g.lead_time_days").drop("g")
    ok = F.col("n_days") >= min_rows
    cols = plan_columns(F.col("mean_quantity"), F.col("std_quantity"), F.col("lead_time_days"),
                        F.col("service_level"), F.lit(float(order_cost)),
                        F.lit(float(holding_cost)), ok)
    return g.select(
        "category", "service_level", "lead_time_days",
        F.when(ok, F.lit(OK)).otherwise(F.lit(INSUFFICIENT_HISTORY)).alias("status"),
        *cols,
    )


def inventory_request_answers(requests: DataFrame, stats: DataFrame,
                              min_rows: int = MIN_PLAN_DAYS) -> DataFrame:
    """Answer each logged request with its own parameters; NULL parameters take the defaults.

    The category must match a daily-demand category exactly. Statuses:
    ``not_found`` (NULL or unmatched name), ``invalid_parameters`` (negative lead
    time or order cost), ``insufficient_history`` and ``ok``; only ``ok`` rows
    carry measures. The per-category statistics are one row per category; the
    join strategy is left to the planner, which broadcasts them when small.
    """
    s = stats.select(
        F.col("category").alias("category_name"), "n_days", "mean_quantity", "std_quantity",
    )
    return answer_requests(requests.join(s, "category_name", "left"), min_rows=min_rows)


def answer_requests(requests: DataFrame, *extra: str, min_rows: int = MIN_PLAN_DAYS) -> DataFrame:
    """Answers for requests that carry their category's statistics (``n_days`` NULL: not found).

    ``extra`` names columns that are kept, after those of the answer.
    """
    j = requests.select(
        "request_id",
        "category_name",
        F.coalesce("lead_time_days", F.lit(DEFAULT_LEAD_TIME_DAYS)).cast("int").alias("lead_time_days"),
        F.coalesce("service_level", F.lit(DEFAULT_SERVICE_LEVEL)).alias("service_level"),
        F.coalesce("order_cost", F.lit(DEFAULT_ORDER_COST)).alias("order_cost"),
        F.coalesce("holding_cost", F.lit(DEFAULT_HOLDING_COST)).alias("holding_cost"),
        "n_days", "mean_quantity", "std_quantity", *extra,
    )
    status = (
        F.when(F.col("n_days").isNull(), F.lit(NOT_FOUND))
        .when((F.col("lead_time_days") < 0) | (F.col("order_cost") < 0), F.lit(INVALID_PARAMETERS))
        .when(F.col("n_days") < min_rows, F.lit(INSUFFICIENT_HISTORY))
        .otherwise(F.lit(OK))
    )
    j = j.withColumn("status", status)
    ok = F.col("status") == F.lit(OK)
    cols = plan_columns(F.col("mean_quantity"), F.col("std_quantity"), F.col("lead_time_days"),
                        F.col("service_level"), F.col("order_cost"), F.col("holding_cost"), ok)
    return j.select(
        "request_id", "category_name", "status", "lead_time_days", "service_level",
        "order_cost", "holding_cost", *cols, *extra,
    )


def reorder_point_backtest(split: DataFrame, lead_time_days: int = DEFAULT_LEAD_TIME_DAYS,
                           service_level: float = DEFAULT_SERVICE_LEVEL) -> DataFrame:
    """How often a reorder point from the training days would have covered later demand.

    ``split`` is daily demand with ``is_train`` and ``cutoff_date``. Every run of
    ``lead_time_days`` calendar days after the cutoff, up to the last day with
    orders, is one window; days without orders count as zero. Fewer than ten
    training days or no window gives ``insufficient_history``.
    """
    plan = inventory_plan(demand_stats(split.where("is_train")), lead_time_days, service_level)
    spans = split.groupBy("category").agg(F.max("cutoff_date").alias("cutoff"), F.max("order_date").alias("last"))
    days = spans.where(F.col("last") > F.col("cutoff")).select(
        "category", "cutoff", F.explode(F.sequence(F.date_add("cutoff", 1), F.col("last"))).alias("order_date")
    )
    held_out = split.where("NOT is_train").select("category", "order_date", "quantity")
    run = Window.partitionBy("category").orderBy("order_date").rowsBetween(1 - lead_time_days, 0)
    windows = days.join(held_out, ["category", "order_date"], "left").select(
        "category", F.datediff("order_date", "cutoff").alias("day"), F.coalesce(F.sum("quantity").over(run), F.lit(0)).alias("total")
    ).where(F.col("day") >= lead_time_days)
    points = plan.select("category", "status", F.col("reorder_point").alias("point"))
    counts = windows.join(points, "category").groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("total") <= F.col("point")).alias("covered")
    )
    n = F.coalesce("n", F.lit(0))
    ok = (F.col("status") == OK) & (n > 0)
    return points.join(counts, "category", "left").select(
        "category",
        F.when(ok, F.lit(OK)).otherwise(F.lit(INSUFFICIENT_HISTORY)).alias("status"),
        F.lit(float(service_level)).alias("service_level"),
        F.when(ok, F.col("point")).alias("reorder_point"),
        n.alias("n_windows"),
        F.when(ok, F.col("covered")).alias("covered_windows"),
        F.when(ok, F.col("covered") / F.col("n")).alias("achieved_service_level"),
    )


def forecast_reorder_point(daily: DataFrame, forecast: DataFrame) -> DataFrame:
    """Reorder points from forecast demand beside those from the historical mean, for every category.

    ``forecast`` (category, forecast_date, seasonal_pred) covers the plan's lead
    time, from the day after the category's last one in ``daily``. Categories that
    are too young for a plan, or for a forecast, give ``insufficient_history``.
    """
    plan = inventory_plan(demand_stats(daily))
    last = daily.groupBy("category").agg(F.max("order_date").alias("last_date"))
    ahead = forecast.groupBy("category").agg(F.sum("seasonal_pred").alias("demand"))
    ok = F.col("status") == OK
    return plan.join(last, "category").join(ahead, "category", "left").select(
        "category", "status", "last_date", F.when(ok, F.col("demand")).alias("forecast_demand"), "safety_stock",
        F.when(ok, round_half_even(F.col("demand") + F.col("safety_stock"))).alias("forecast_reorder_point"),
        F.col("reorder_point").alias("historical_reorder_point"),
    )
