import datetime as dt
import os

import pytest

from helpers import daily_rows, days
from replenish import schemas
from replenish.operators import features, inventory, splits
from replenish.plans import forecasting, serving

TREE = [
    (0, "lag_1", 20.0, 1, 2, 0.0, 10),
    (1, "day_of_week", 3.0, 3, 4, 0.0, 5),
    (2, "rolling_mean_7", 19.0, 5, 6, 0.0, 5),
    (3, None, None, None, None, 31.5, 1),
    (4, None, None, None, None, 12.25, 1),
    (5, None, None, None, None, 18.0, 1),
    (6, "week_of_year", 6.0, 7, 8, 0.0, 1),
    (7, None, None, None, None, 40.0, 1),
    (8, None, None, None, None, 3.0, 1),
]


def made_up_demand(spark):
    rows = [("A", d, (k * 7) % 41) for k, d in enumerate(days(dt.date(2016, 1, 1), 33))]
    rows += [("B", d, 5) for d in days(dt.date(2016, 1, 1), 29)] + [("new", d, 5) for d in days(dt.date(2016, 1, 1), 40)]
    return daily_rows(spark, rows)


def test_blend_forecast(spark):
    day = dt.date(2016, 3, 2)
    tree = spark.createDataFrame(
        [("a", day, "ok", 10.0), ("b", day, "ok", 10.0), ("c", day, "unseen_category", None)],
        "category string, forecast_date date, status string, tree_pred double",
    )
    seasonal = spark.createDataFrame([(c, day, 20.0) for c in "abc"], "category string, forecast_date date, seasonal_pred double")
    weights = spark.createDataFrame([("a", 0.3), ("b", None), ("c", 0.1)], "category string, best_weight double")
    got = {r["category"]: tuple(r)[1:] for r in serving.blend_forecast(tree, seasonal, weights).collect()}
    last = day - dt.timedelta(days=1)
    assert got == {
        "a": ("ok", last, day, 0.3, 10.0, 20.0, 17.0),
        "b": ("no_overlap", last, day, None, None, None, None),
        "c": ("unseen_category", last, day, None, None, None, None),
    }


def test_forecast_requests(spark):
    day = dt.date(2018, 1, 31)
    forecasts = spark.createDataFrame(
        [("A", "ok", 4.5, 7.0, day, day), ("New", "unseen_category", None, 2.0, day, day)],
        "category string, status string, predicted_next_day_demand double, last_actual_demand double, last_date date, scored_date date",
    )
    asked = dt.datetime(2018, 2, 1)
    requests = spark.createDataFrame(
        [(1, asked, "A", 7), (2, asked, "A", None), (3, asked, "New", 1), (4, asked, "a", 1), (5, asked, None, 1)],
        schemas.FORECAST_REQUESTS,
    )
    got = forecasting.forecast_request_answers(requests, forecasts).orderBy("request_id").collect()
    assert [tuple(r) for r in got] == [
        (1, "A", 7, "ok", 4.5, 7.0, day, day),
        (2, "A", None, "ok", 4.5, 7.0, day, day),
        (3, "New", 1, "unseen_category", None, 2.0, day, day),
        (4, "a", 1, "not_found", None, None, None, None),
        (5, None, 1, "not_found", None, None, None, None),
    ]


def test_reorder_point_covers_constant_demand(spark):
    rows = [("even", d, 4) for d in days(dt.date(2016, 1, 1), 50)] + [("short", d, 4) for d in days(dt.date(2016, 1, 1), 12)]
    rows += [("late", d, 4 if k < 41 else 9) for k, d in enumerate(days(dt.date(2016, 1, 1), 50))]
    daily = daily_rows(spark, rows)
    got = {r["category"]: tuple(r)[1:] for r in inventory.reorder_point_backtest(splits.split_per_series(daily)).collect()}
    assert got == {
        "even": ("ok", 0.95, 28.0, 4, 4, 1.0),
        "late": ("ok", 0.95, 28.0, 4, 0, 0.0),
        "short": ("insufficient_history", 0.95, None, 0, None, None),
    }


def test_forecast_reorder_point_has_every_category(spark):
    rows = [("even", d, 4) for d in days(dt.date(2016, 1, 1), 50)] + [("young", d, 4) for d in days(dt.date(2016, 1, 1), 9)]
    daily = daily_rows(spark, rows + [("single", dt.date(2016, 3, 1), 4)])
    found = inventory.forecast_reorder_point(daily, forecasting.seasonal_forecast_horizon(daily, 7))
    got = {r["category"]: tuple(r)[1:] for r in found.collect()}
    assert got.pop("young") == ("insufficient_history", dt.date(2016, 1, 9), None, None, None, None)
    assert got.pop("single") == ("insufficient_history", dt.date(2016, 3, 1), None, None, None, None)
    assert got.pop("even") == ("ok", dt.date(2016, 2, 19), pytest.approx(28, rel=0.01), 0.0, pytest.approx(28, rel=0.01), 28.0)
    assert not got
