import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import daily_rows, raw_rows
from replenish.operators import demand, evaluation, profile


@pytest.mark.parametrize("distribution", [profile.weekday_distribution, profile.approx_weekday_distribution])
def test_weekday_box_plot(spark, distribution):
    # Nine Mondays with one far outlier, and a single Tuesday.
    monday = dt.date(2018, 1, 1)
    rows = [("A", monday + dt.timedelta(weeks=k), q) for k, q in enumerate([5, 1, 4, 2, 3, 8, 7, 6, 100])]
    got = distribution(daily_rows(spark, [*rows, ("B", monday + dt.timedelta(days=1), 4)])).orderBy("day_of_week").collect()
    assert [tuple(r) for r in got] == [(0, 9, 3.0, 5.0, 7.0, 1, 8, 1), (1, 1, 4.0, 4.0, 4.0, 4, 4, 0)]


@pytest.fixture()
def export(spark):
    """Made-up lines: two categories tie on every figure, some lines come twice, and some have no valid time or category."""
    def line(item, category, when, quantity):
        return {"order_item_id": item, "category_name": category, "order_ts": when, "quantity": quantity}

    rows = [
        line(1, "b", "1/1/2018 9:00", 2), line(2, "b", "1/3/2018 9:00", 3), line(3, "B", "1/2/2018 9:00", 4), line(4, "B", "2/1/2018 23:59", 1),
        line(5, "c ", "1/1/2018 9:05", 9), line(6, None, "12/31/2017 0:00", 50), line(7, "b", None, 50), line(8, "d", "2/30/2018 9:00", 50),
        line(9, "d", "2018-01-01 09:00:00", 50), line(10, "e", "1/5/2018 7:00", -1),
    ]
    return raw_rows(spark, [*rows, rows[0], rows[0], rows[4], rows[5]])


def listed(df):
    return [tuple(r) for r in df.collect()]


def test_dataset_profile_by_hand(export):
    first, last = dt.datetime(2017, 12, 31), dt.datetime(2018, 2, 1, 23, 59)
    assert listed(profile.dataset_profile(export)) == [(14, len(export.columns), 10, 11, first, last, 4, 6)]
    assert listed(profile.dataset_profile(export.limit(0))) == [(0, len(export.columns), 0, 0, None, None, 0, 0)]


def test_rankings_by_hand(export):
    items, daily = demand.order_items(export), demand.daily_demand_from_raw(export)
    # "B" comes before "b" where they tie, in binary order.
    assert listed(profile.top_by_order_lines(items)) == [(1, "B", 2), (2, "b", 2), (3, "c ", 1), (4, "e", 1)]
    assert listed(profile.top_by_order_lines(items, 1)) == [(1, "B", 2)]
    assert listed(profile.top_by_quantity(daily)) == [(1, "c ", 9), (2, "B", 5), (3, "b", 5), (4, "e", -1)]
    assert listed(profile.top_by_quantity(daily, 2)) == [(1, "c ", 9), (2, "B", 5)]
    assert listed(profile.longest_series(daily)) == [("B", 2, dt.date(2018, 1, 2), dt.date(2018, 2, 1))]
    assert sorted(listed(profile.list_categories(daily))) == [(0, "B"), (1, "b"), (2, "c "), (3, "e")]


def test_series_by_hand(export):
    items, daily = demand.order_items(export), demand.daily_demand_from_raw(export)
    assert listed(profile.select_series(daily, "b")) == [("b", dt.date(2018, 1, 1), 2), ("b", dt.date(2018, 1, 3), 3)]
    assert listed(profile.select_series(daily, "c")) == []
    assert sorted(listed(profile.top_category_series(daily, items))) == [("B", dt.date(2018, 1, 2), 4), ("B", dt.date(2018, 2, 1), 1)]


def test_monthly_means_by_hand(export):
    got = sorted(listed(profile.monthly_mean_demand(demand.daily_demand_from_raw(export))))
    january, february = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
    assert got == [("B", january, 1, 4.0), ("B", february, 1, 1.0), ("b", january, 2, 2.5), ("c ", january, 1, 9.0), ("e", january, 1, -1.0)]


def test_category_report_by_hand(export):
    report = {r[0]: r[1:] for r in listed(profile.category_report(demand.daily_demand_from_raw(export), demand.order_items(export)))}
    assert report["B"] == (2, 2, 5, dt.date(2018, 1, 2), dt.date(2018, 2, 1), 1, 2, 1)
    assert report["b"] == (2, 2, 5, dt.date(2018, 1, 1), dt.date(2018, 1, 3), 2, 3, 2)
    assert report["c "][-3:] == (3, 1, 3) and report["e"][-3:] == (4, 4, 4)


def test_metrics_without_held_out_rows(spark):
    rows = spark.createDataFrame([("A", dt.date(2018, 1, 1), 5, 4.0, 5.0, True)], "category string, order_date date, quantity long, lag_7 double, rolling_mean_30 double, is_train boolean")
    assert listed(evaluation.naive_forecast_metrics(rows)) == []
    held_out = listed(evaluation.naive_forecast_metrics(rows.withColumn("is_train", F.lit(False))))
    assert sorted(held_out, key=str) == [("lag_7", "A", 1, 20.0, 20.0, 1.0), ("lag_7", None, 1, 20.0, 20.0, 1.0),
                                         ("rolling_mean_30", "A", 1, 0.0, 0.0, 0.0), ("rolling_mean_30", None, 1, 0.0, 0.0, 0.0)]
