import datetime as dt

from pyspark.sql import functions as F

from helpers import daily_rows, days
from replenish.operators import features

START = dt.date(2016, 12, 1)


def _two_series(spark):
    rows = [("A", d, i + 1) for i, d in enumerate(days(START, 35))]
    rows += [("B", d, 101 + i) for i, d in enumerate(days(START, 35))]
    return daily_rows(spark, rows)


def test_lags_and_rolling_means(spark):
    f = features.build_features(_two_series(spark))
    a = f.where((F.col("category") == "A") & (F.col("order_date") == dt.date(2016, 12, 31))).first()
    assert (a["lag_1"], a["lag_7"], a["lag_14"], a["lag_30"]) == (30.0, 24.0, 17.0, 1.0)
    assert (a["rolling_mean_7"], a["rolling_mean_30"]) == (27.0, 15.5)
    assert (a["day_of_week"], a["is_weekend"]) == (5, 1)
    b = f.where(F.col("category") == "B").orderBy("order_date").collect()
    assert all(r["rolling_mean_30"] is None for r in b[:30])
    assert all(r["rolling_mean_30"] is not None for r in b[30:])
    assert b[0]["lag_1"] is None and b[1]["lag_1"] == 101.0
    complete = f.dropna(subset=list(features.COMPLETE_INPUTS)).groupBy("category").count()
    assert {r["category"]: r["count"] for r in complete.collect()} == {"A": 5, "B": 5}


def test_lags_count_rows_not_days(spark):
    d = daily_rows(spark, [("A", dt.date(2016, 1, 1), 5), ("A", dt.date(2016, 1, 9), 7)])
    r = features.lag_features(d).where(F.col("order_date") == dt.date(2016, 1, 9)).first()
    assert r["lag_1"] == 5.0


def test_no_leakage_from_current_or_later_rows(spark):
    base = _two_series(spark)
    changed = base.withColumn(
        "quantity",
        F.when(F.col("order_date") >= dt.date(2016, 12, 20), F.col("quantity") * 1000).otherwise(F.col("quantity")),
    )
    cols = ["lag_1", "lag_7", "lag_14", "lag_30", "rolling_mean_7", "rolling_mean_30"]
    before = features.build_features(base).where(F.col("order_date") <= dt.date(2016, 12, 20))
    after = features.build_features(changed).where(F.col("order_date") <= dt.date(2016, 12, 20))
    key = ["category", "order_date"]
    assert sorted(map(tuple, before.select(*key, *cols).collect())) == \
        sorted(map(tuple, after.select(*key, *cols).collect()))


def test_results_survive_repartitioning(spark):
    d = _two_series(spark)
    one = sorted(map(tuple, features.build_features(d.coalesce(1)).collect()))
    many = sorted(map(tuple, features.build_features(d.repartition(7, "order_date")).collect()))
    assert one == many


def test_codes_are_reused_for_a_single_category(spark):
    codes = features.encode_category(_two_series(spark))
    assert {r["category"]: r["category_code"] for r in codes.collect()} == {"A": 0, "B": 1}
    only_b = features.attach_codes(features.build_features(_two_series(spark).where("category = 'B'")), codes)
    assert {r["category_code"] for r in only_b.collect()} == {1}


def test_volume_filter_runs_before_features(spark):
    rows, codes = features.training_set_with_codes(_two_series(spark))
    assert {r["category"]: r["category_code"] for r in codes.collect()} == {"A": 0, "B": 1}
    kept = {r["category"] for r in rows.select("category").distinct().collect()}
    assert kept == {"B"}
    busy_a = features.training_rows(_two_series(spark)).where("category = 'A'")
    assert busy_a.count() == 21


def test_latest_feature_row_fills_covariates(spark):
    d = daily_rows(spark, [("A", dd, i + 1, None, None) for i, dd in enumerate(days(START, 35))])
    r = features.latest_feature_row(d).first()
    assert r["order_date"] == START + dt.timedelta(days=34)
    assert (r["avg_discount_rate"], r["late_delivery_risk"]) == (0.0, 0.0)
    short = daily_rows(spark, [("S", dd, 1) for dd in days(START, 30)])
    assert features.latest_feature_row(short).count() == 0
