"""Replays stock policies on demand that they were not planned with."""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.config import DAYS_PER_YEAR, DEFAULT_HOLDING_COST, DEFAULT_LEAD_TIME_DAYS, DEFAULT_ORDER_COST, INSUFFICIENT_HISTORY, OK
from replenish.operators.inventory import demand_stats, inventory_plan_grid

RESULT = (
    "category string, service_level double, status string, reorder_point long, lot long, n_dates long, "
    "n_orders long, fill_rate double, mean_stock double, total_cost double"
)


def replay(demand: np.ndarray, reorder_point: int, lot: int, lead_time: int) -> tuple[int, float | None, float]:
    """Orders placed, the share of demand served (None without demand) and the mean closing stock.

    Stock starts one lot above the reorder point. Unserved demand is lost, and
    returns add stock. Whenever stock and outstanding orders are at most the
    reorder point, the fewest lots that lift them above it are ordered; they can
    be used once ``lead_time`` whole days have passed.
    """
    stock, outstanding, orders, served, closing = reorder_point + lot, 0, 0, 0, 0
    arriving = np.zeros(len(demand) + lead_time + 1, dtype=np.int64)
    for day, wanted in enumerate(demand.tolist()):
        stock += int(arriving[day])
        outstanding -= int(arriving[day])
        sold = min(wanted, max(stock, 0))
        served += max(sold, 0)
        stock -= sold
        if stock + outstanding <= reorder_point:
            order = ((reorder_point - stock - outstanding) // lot + 1) * lot
            arriving[day + lead_time + 1] += order
            outstanding += order
            orders += 1
        closing += stock
    total = int(demand[demand > 0].sum())
    return orders, served / total if total else None, closing / len(demand)


def policy_replay(split: DataFrame, lead_time: int = DEFAULT_LEAD_TIME_DAYS, order_cost: float = DEFAULT_ORDER_COST,
                  holding_cost: float = DEFAULT_HOLDING_COST) -> DataFrame:
    """Demand served, stock held and cost per category and service level, on the days after the cutoff.

    ``split`` is daily demand with ``is_train`` and ``cutoff_date``. Plans come from
    the training days; dates without orders have no demand. A category is one
    group, of at most one row per calendar day.
    """
    plans = inventory_plan_grid(demand_stats(split.where("is_train")), lead_times=(lead_time,), order_cost=order_cost, holding_cost=holding_cost)
    plans = plans.groupBy("category").agg(F.sort_array(F.collect_list(F.struct("service_level", "reorder_point", "economic_order_quantity"))).alias("plans"))
    later = F.when(~F.col("is_train"), F.struct(F.date_diff("order_date", "cutoff_date").alias("day"), "quantity"))
    days = split.groupBy("category").agg(F.sort_array(F.collect_list(later)).alias("days"))
    rows = plans.join(days, "category").select(
        "category", F.transform("plans", lambda p: F.array(p["service_level"], p["reorder_point"], p["economic_order_quantity"])).alias("plans"),
        F.col("days.day").alias("days"), F.col("days.quantity").alias("quantities"),
    )

    def run(batches):
        for batch in batches:
            out = []
            for category, plans, days, quantities in batch.itertuples(index=False):
                demand = np.zeros(int(max(days, default=0)), dtype=np.int64)
                for day, quantity in zip(days, quantities):
                    demand[int(day) - 1] = quantity
                for level, point, lot in plans:
                    if not len(demand) or pd.isna(point) or pd.isna(lot) or lot <= 0:
                        out.append((category, level, INSUFFICIENT_HISTORY, *[None] * 7))
                        continue
                    point, lot = ceil(point), ceil(lot)
                    orders, fill, stock = replay(demand, point, lot, lead_time)
                    cost = order_cost * orders + holding_cost * stock * len(demand) / DAYS_PER_YEAR
                    out.append((category, level, OK, point, lot, len(demand), orders, fill, stock, cost))
            columns = [c.split()[0] for c in RESULT.split(", ")]
            frame = pd.DataFrame(out, columns=columns)
            yield frame.astype({c: "Int64" for c in ("reorder_point", "lot", "n_dates", "n_orders")})

    return rows.mapInPandas(run, RESULT)
