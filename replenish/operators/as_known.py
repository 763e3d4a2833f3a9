"""Past answers as they were known: each request sees only the order lines that had arrived by then.

The join is an as-of join on running totals. Each arrival changes a category's
number of days, its total, and its total of squares by amounts that follow from
the day's quantity before it. Requests are sorted in among the arrivals, so one
pass over both answers all of them, and no request is paired with lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.operators.inventory import answer_requests, demand_stats, inventory_request_answers

#: Arrivals and requests are sorted within blocks of so many seconds of a category; blocks have opening totals.
BLOCK_SECONDS = 3600
TOTALS = ("n_days", "total", "squares")


def arrivals(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """category, order_date, arrived_at and quantity: kept lines, summed where no request can tell them apart.

    ``lines`` are typed order lines with ``ingest_ts``, repeats included. What
    arrived before the first request counts as if it had arrived with it.
    """
    first = requests.agg(F.min("requested_at").alias("at")).scalar()
    grouped = lines.distinct().groupBy(
        "category", F.to_date("order_ts").alias("order_date"), F.greatest("ingest_ts", first).alias("arrived_at")
    ).agg(F.sum("quantity").alias("quantity"), F.count("order_ts").alias("__dated"))
    return grouped.where((F.col("__dated") > 0) & F.col("category").isNotNull()).drop("__dated")


def _block(at: str) -> Column:
    return F.floor(F.unix_micros(at) / (BLOCK_SECONDS * 1_000_000))


def _changes(arrived: DataFrame) -> DataFrame:
    """What each arrival adds to its category's number of days, total, and total of squared daily quantities."""
    day = Window.partitionBy("category", "order_date").orderBy("arrived_at")
    before = F.coalesce(F.sum("quantity").over(day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return arrived.select(
        "category", F.col("arrived_at").alias("at"),
        (F.row_number().over(day) == 1).cast("long").alias("n_days"),
        F.col("quantity").alias("total"),
        (F.col("quantity") * (2 * before + F.col("quantity"))).alias("squares"),
    )


def known_stats(requests: DataFrame, arrived: DataFrame) -> DataFrame:
    """request_id, n_days, mean_quantity and std_quantity of the request's category at that time.

    Requests for a category without any line by then have no row.
    """
    asked = requests.where(F.col("category_name").isNotNull()).select(
        F.col("category_name").alias("category"), F.col("requested_at").alias("at"), "request_id"
    )
    changes = _changes(arrived)
    nothing = [F.lit(0).cast("long").alias(c) for c in TOTALS]
    events = changes.withColumn("request_id", F.lit(None).cast("long")).unionByName(asked.select("*", *nothing))
    events = events.withColumn("block", _block("at"))
    # A line that arrives at the very time of a request was known.
    within = Window.partitionBy("category", "block").orderBy("at", F.col("request_id").asc_nulls_first())
    running = events.select(
        "category", "block", "request_id", *(F.sum(c).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in TOTALS)
    ).where(F.col("request_id").isNotNull())
    blocks = events.groupBy("category", "block").agg(*(F.sum(c).alias(c) for c in TOTALS))
    earlier = Window.partitionBy("category").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opening = blocks.select("category", "block", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"opening_{c}") for c in TOTALS))
    n, total, squares = (F.col(c) + F.col(f"opening_{c}") for c in TOTALS)
    known = running.join(opening, ["category", "block"]).select("request_id", n.alias("n"), total.alias("s"), squares.alias("q")).where("n > 0")
    # Exact whole numbers until the last division, as squares and total nearly cancel for even demand.
    spread = F.expr("CAST(CAST(n AS DECIMAL(18, 0)) * CAST(q AS DECIMAL(19, 0)) - CAST(s AS DECIMAL(19, 0)) * CAST(s AS DECIMAL(18, 0)) AS DOUBLE)")
    return known.select(
        "request_id", F.col("n").alias("n_days"), (F.col("s") / F.col("n")).alias("mean_quantity"),
        F.when(F.col("n") >= 2, F.sqrt(spread / (F.col("n") * (F.col("n") - 1)))).alias("std_quantity"),
    )


def requests_as_known(requests: DataFrame, arrived: DataFrame) -> DataFrame:
    """Each request's answer from the lines known when it was made, and the reorder point it would get now.

    ``arrived`` comes from :func:`arrivals`. ``known_days`` is the number of the
    category's days with known lines, whatever the status. Later lines change
    nothing but ``current_reorder_point``.
    """
    known = requests.join(known_stats(requests, arrived), "request_id", "left")
    then = answer_requests(known.withColumn("known_days", F.coalesce("n_days", F.lit(0))), "requested_at", "known_days")
    daily = arrived.groupBy("category", "order_date").agg(F.sum("quantity").alias("quantity"))
    now = inventory_request_answers(requests, demand_stats(daily)).select("request_id", F.col("reorder_point").alias("current_reorder_point"))
    return then.join(now, "request_id").select(
        "request_id", "requested_at", "category_name", "status", "lead_time_days", "service_level", "order_cost", "holding_cost",
        "known_days", "avg_daily_demand", "demand_std", "safety_stock", "reorder_point", "economic_order_quantity",
        "annual_demand_estimate", "current_reorder_point",
    )
