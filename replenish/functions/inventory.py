"""Inventory policy formulas as Column expressions.

Parameters may be literals or columns, so one projection can answer many requests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from replenish.config import DAYS_PER_YEAR, FALLBACK_Z, SERVICE_LEVEL_Z
from replenish.functions.rounding import round_half_even


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def service_level_z(service_level) -> Column:
    """z score for a tabulated service level; any other level falls back to 1.65."""
    sl = _c(service_level)
    expr = None
    for level, z in SERVICE_LEVEL_Z:
        expr = (F.when if expr is None else expr.when)(sl == F.lit(level), F.lit(z))
    return expr.otherwise(F.lit(FALLBACK_Z))


def safety_stock(demand_std, lead_time_days, service_level) -> Column:
    """r1(z * sigma * sqrt(L))."""
    return round_half_even(
        service_level_z(service_level) * _c(demand_std) * F.sqrt(_c(lead_time_days).cast("double"))
    )


def reorder_point(avg_daily_demand, lead_time_days, rounded_safety_stock) -> Column:
    """r1(mu * L + SS), with unrounded mu and the already rounded safety stock."""
    return round_half_even(_c(avg_daily_demand) * _c(lead_time_days) + _c(rounded_safety_stock))


def economic_order_quantity(annual_demand, order_cost, holding_cost) -> Column:
    """r1(sqrt(2 * D * S / H)); NULL unless the holding cost is positive and the demand not negative."""
    h = _c(holding_cost)
    return F.when(
        (h > 0) & (_c(annual_demand) >= 0),
        round_half_even(F.sqrt(F.lit(2.0) * _c(annual_demand) * _c(order_cost) / h)),
    )


def annual_demand(mean_daily) -> Column:
    """Mean daily demand over active days times 365."""
    return _c(mean_daily) * F.lit(float(DAYS_PER_YEAR))
