"""Demand rates of products that sell rarely: sizes and gaps are smoothed apart.

This is Croston's method with the correction of Syntetos and Boylan. A product's
days with demand are folded in date order; there is at most one per calendar day,
so a group stays small however many lines a product has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.config import INSUFFICIENT_HISTORY, OK

SMOOTHING = 0.1


def intermittent_forecast(daily: DataFrame, key: str = "product_id", smoothing: float = SMOOTHING) -> DataFrame:
    """Expected units per day of every ``key`` in ``daily`` (key, order_date, quantity).

    Days whose quantity isn't above 0 count as days without demand. The size
    starts as the first day's quantity and the gap as the days from the first to
    the second; later ones move them by the share ``smoothing``. Fewer than two
    days with demand give ``insufficient_history``.
    """
    sold = F.when(F.col("quantity") > 0, F.struct(F.col("order_date").alias("day"), F.col("quantity").cast("double").alias("units")))
    days = daily.groupBy(key).agg(F.sort_array(F.collect_list(sold)).alias("days"))
    first = F.get("days", F.lit(0))
    start = F.struct(first["units"].alias("size"), F.lit(None).cast("double").alias("gap"), first["day"].alias("day"))

    def step(state, today):
        wait = F.date_diff(today["day"], state["day"]).cast("double")
        return F.struct(
            (state["size"] + smoothing * (today["units"] - state["size"])).alias("size"),
            F.coalesce(state["gap"] + smoothing * (wait - state["gap"]), wait).alias("gap"),
            today["day"].alias("day"),
        )

    n = F.size("days")
    folded = days.select(
        key, n.cast("long").alias("n_demand_days"), F.get("days", n - 1)["day"].alias("last_demand_date"),
        F.when(n >= 2, F.aggregate(F.slice("days", F.lit(2), F.greatest(n - 1, F.lit(0))), start, step)).alias("end"),
    )
    return folded.select(
        key, F.when(F.col("end").isNotNull(), F.lit(OK)).otherwise(F.lit(INSUFFICIENT_HISTORY)).alias("status"),
        "n_demand_days", "last_demand_date", "end.size", "end.gap",
        ((1 - smoothing / 2) * F.col("end.size") / F.col("end.gap")).alias("units_per_day"),
    )
