import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from replenish.models import seasonal
from replenish.operators import splits


def _series(spark):
    rng = np.random.default_rng(42)
    rows = []
    start = dt.date(2015, 1, 1)
    for c, level in (("P", 50.0), ("Q", 120.0)):
        for t in range(3 * 365):
            q = level + 0.02 * t + 8 * math.sin(2 * math.pi * t / 7) + 12 * math.sin(2 * math.pi * t / 365.25)
            rows.append((c, start + dt.timedelta(days=t), int(round(q + rng.normal(0, 1)))))
    for t in range(200):
        rows.append(("CONST", start + dt.timedelta(days=t), 7))
        rows.append(("ZERO", start + dt.timedelta(days=t), 0))
        rows.append(("FALL", start + dt.timedelta(days=t), max(0, 400 - 3 * t)))
    rows.append(("ONE", start, 5))
    return spark.createDataFrame(rows, "category string, order_date date, quantity bigint")


def test_backtest_laws(spark):
    split = splits.split_per_series(_series(spark))
    coef = seasonal.fit_seasonal(split.where("is_train")).persist()
    status = {r["category"]: r["status"] for r in coef.collect()}
    assert status["ONE"] == "insufficient_history" and status["P"] == "ok"
    test = split.where("not is_train").select("category", "order_date", "quantity")
    pred = seasonal.predict_seasonal(coef, test).persist()
    assert pred.where(F.col("seasonal_pred").isNull() | (F.col("seasonal_pred") < 0)).count() == 0
    const = pred.where("category = 'CONST'").agg(F.min("seasonal_pred"), F.max("seasonal_pred")).first()
    assert 7 * 0.99 <= const[0] <= const[1] <= 7 * 1.01
    assert pred.where("category = 'ZERO'").agg(F.max("seasonal_pred")).first()[0] == 0.0
    assert pred.where("category = 'FALL'").agg(F.min("seasonal_pred")).first()[0] == 0.0
    means = split.where("is_train").groupBy("category").agg(F.avg("quantity").alias("m"))
    for c in ("P", "Q"):
        r = pred.where(F.col("category") == c).join(means, "category").agg(
            F.sum(F.abs(F.col("quantity") - F.col("seasonal_pred"))).alias("model"),
            F.sum(F.abs(F.col("quantity") - F.col("m"))).alias("mean")).first()
        assert r["model"] < r["mean"]


def test_weekly_pattern_shows_in_horizon(spark):
    rows = [("W", dt.date(2016, 1, 4) + dt.timedelta(days=t), 100 if t % 7 == 5 else 20) for t in range(400)]
    df = spark.createDataFrame(rows, "category string, order_date date, quantity bigint")
    coef = seasonal.fit_seasonal(df)
    dates = spark.createDataFrame([("W", dt.date(2017, 2, 11)), ("W", dt.date(2017, 2, 13))],
                                  "category string, order_date date")
    got = {r["order_date"]: r["seasonal_pred"] for r in seasonal.predict_seasonal(coef, dates).collect()}
    assert got[dt.date(2017, 2, 11)] > got[dt.date(2017, 2, 13)]


def test_native_forecast_matches_numpy_fit(spark):
    days = np.arange(16000, 16400, dtype=float)
    y = 30 + 5 * np.sin(2 * np.pi * days / 7)
    c = seasonal.fit_series(days, y)
    df = spark.createDataFrame([("S", dt.date(1970, 1, 1) + dt.timedelta(days=int(d)), float(v))
                                for d, v in zip(days, y)], "category string, order_date date, quantity double")
    pred = seasonal.predict_seasonal(seasonal.fit_seasonal(df), df.select("category", "order_date"))
    worst = pred.join(df, ["category", "order_date"]).agg(F.max(F.abs(F.col("seasonal_pred") - F.col("quantity")))).first()[0]
    assert worst < 0.5
    assert c["y_scale"] == pytest.approx(35.0, rel=1e-2)
