import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import daily_rows, days
from replenish import schemas
from replenish.functions.rounding import round_half_even
from replenish.operators import inventory


def _alternating(spark, n=10):
    return daily_rows(spark, [("A", d, 10 if i % 2 == 0 else 20) for i, d in enumerate(days(dt.date(2016, 1, 1), n))])


def test_rounding_half_even(spark):
    df = spark.createDataFrame([(0.15,), (0.25,), (0.35,), (2.45,)], "x double")
    assert [r[0] for r in df.select(round_half_even(F.col("x"))).collect()] == [0.2, 0.2, 0.4, 2.4]


@pytest.mark.parametrize("kwargs,expected", [
    ({}, (23.0, 128.0, 523.2)),
    ({"service_level": 0.99}, (32.5, 137.5, 523.2)),
    ({"service_level": 0.98}, (23.0, 128.0, 523.2)),
    ({"holding_cost": 0.0}, (23.0, 128.0, None)),
])
def test_plan_hand_case(spark, kwargs, expected):
    r = inventory.inventory_plan(inventory.demand_stats(_alternating(spark)), **kwargs).first()
    assert (r["avg_daily_demand"], r["demand_std"], r["annual_demand_estimate"]) == (15.0, 5.3, 5475.0)
    assert (r["safety_stock"], r["reorder_point"], r["economic_order_quantity"]) == expected
    assert r["status"] == "ok"


def test_short_history(spark):
    r = inventory.inventory_plan(inventory.demand_stats(_alternating(spark, 9))).first()
    assert r["status"] == "insufficient_history"
    assert all(r[c] is None for c in inventory.PLAN_MEASURES)
    assert (r["lead_time_days"], r["service_level"]) == (7, 0.95)


def test_requests(spark):
    stats = inventory.demand_stats(_alternating(spark).unionByName(
        _alternating(spark, 9).withColumn("category", F.lit("Short"))))
    req = spark.createDataFrame([
        (1, dt.datetime(2018, 2, 1), "A", None, None, None, None),
        (2, dt.datetime(2018, 2, 1), "a", None, None, None, None),
        (3, dt.datetime(2018, 2, 1), None, None, None, None, None),
        (4, dt.datetime(2018, 2, 1), "A", -1, None, None, None),
        (5, dt.datetime(2018, 2, 1), "Short", None, None, None, None),
        (6, dt.datetime(2018, 2, 1), "A", None, 0.99, 50.0, 0.0),
    ], schemas.INVENTORY_REQUESTS)
    got = {r["request_id"]: r for r in inventory.inventory_request_answers(req, stats).collect()}
    assert [got[i]["status"] for i in range(1, 7)] == [
        "ok", "not_found", "not_found", "invalid_parameters", "insufficient_history", "ok"]
    assert (got[1]["safety_stock"], got[1]["reorder_point"], got[1]["economic_order_quantity"]) == (23.0, 128.0, 523.2)
    assert (got[6]["safety_stock"], got[6]["economic_order_quantity"]) == (32.5, None)
    assert got[4]["safety_stock"] is None and got[4]["lead_time_days"] == -1


def test_grid_and_top(spark):
    stats = inventory.demand_stats(_alternating(spark))
    assert inventory.inventory_plan_grid(stats).count() == 16
    top = inventory.top_inventory_plan(stats).collect()
    assert top[0]["rank"] == 1 and top[0]["total_quantity"] == 150


@pytest.mark.parametrize("mean,sd,annual,stock,point,order", [
    (73.3, 16.7, 26752, 72.9, 586.0, 1156.6), (13.6, 3.7, 4981, 16.3, 111.8, 499.1), (4.7, 3.1, 1700, 13.6, 46.2, 291.5),
])
def test_published_plan_rows_agree(spark, mean, sd, annual, stock, point, order):
    # Published plan figures. The deviation is known to one decimal only, hence the first tolerance;
    # the others allow one step of the last decimal, as the published annual demand is rounded.
    stats = spark.createDataFrame([("A", "ok", 900, annual / 365, sd)],
                                  "category string, status string, n_days long, mean_quantity double, std_quantity double")
    plan = inventory.inventory_plan(stats).first()
    assert (plan["avg_daily_demand"], plan["annual_demand_estimate"]) == (mean, annual)
    assert abs(plan["safety_stock"] - stock) <= 0.3
    assert abs(plan["reorder_point"] - plan["safety_stock"] - (point - stock)) <= 0.11
    assert abs(plan["economic_order_quantity"] - order) <= 0.11
