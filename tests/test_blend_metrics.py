import datetime as dt

import pytest
from pyspark.sql import functions as F

from replenish.functions.metrics import mae, mape, wape
from replenish.operators import blend, evaluation


def _aligned(spark, tree, seasonal, actual=(10, 20, 30)):
    rows = [("A", dt.date(2016, 1, i + 1), q, float(t), float(s))
            for i, (q, t, s) in enumerate(zip(actual, tree, seasonal))]
    return spark.createDataFrame(rows, "category string, order_date date, quantity bigint, "
                                       "tree_pred double, seasonal_pred double")


def test_metrics_hand_case(spark):
    df = _aligned(spark, (14, 24, 34), (9, 19, 29))
    r = df.agg(wape("quantity", "tree_pred").alias("tw"), mape("quantity", "tree_pred").alias("tm"),
               mae("quantity", "tree_pred").alias("ta"), wape("quantity", "seasonal_pred").alias("sw"),
               mape("quantity", "seasonal_pred").alias("sm"), mae("quantity", "seasonal_pred").alias("sa")).first()
    assert r["tw"] == pytest.approx(20) and r["tm"] == pytest.approx(24.4444444) and r["ta"] == pytest.approx(4)
    assert r["sw"] == pytest.approx(5) and r["sm"] == pytest.approx(6.1111111) and r["sa"] == pytest.approx(1)


def test_best_weight(spark):
    df = _aligned(spark, (14, 24, 34), (9, 19, 29))
    grid = blend.blend_grid(df)
    assert grid.count() == 8
    best = blend.best_blend(df, grid, df.select("category")).first()
    assert best["best_weight"] == pytest.approx(0.2)
    assert best["best_wape"] == pytest.approx(0.0, abs=1e-9)
    assert best["status"] == "ok" and best["n_rows"] == 3


def test_exact_models_pick_zero_weight(spark):
    df = _aligned(spark, (10, 20, 30), (10, 20, 30))
    assert blend.best_blend(df, blend.blend_grid(df), df.select("category")).first()["best_weight"] == 0.0


def test_zero_actuals_give_null_wape_and_no_overlap(spark):
    df = _aligned(spark, (1, 2, 3), (1, 2, 3), actual=(0, 0, 0))
    assert df.agg(wape("quantity", "tree_pred")).first()[0] is None
    cats = spark.createDataFrame([("A",), ("Z",)], "category string")
    got = {r["category"]: r["status"] for r in blend.best_blend(df, blend.blend_grid(df), cats).collect()}
    assert got == {"A": "no_overlap", "Z": "no_overlap"}


def test_join_uses_category_and_date(spark):
    t = spark.createDataFrame([("A", dt.date(2016, 1, 1), 5, 1.0)], "category string, order_date date, quantity bigint, tree_pred double")
    s = spark.createDataFrame([("B", dt.date(2016, 1, 1), 5, 2.0)], "category string, order_date date, quantity bigint, seasonal_pred double")
    assert blend.align_predictions(t, s).count() == 0
    assert {tuple(r) for r in blend.alignment_report(t, s).collect()} == {("A", "tree_only"), ("B", "seasonal_only")}


def test_metrics_by_category_has_overall_row(spark):
    df = _aligned(spark, (14, 24, 34), (9, 19, 29)).unionByName(
        _aligned(spark, (1, 1, 1), (1, 1, 1)).withColumn("category", F.lit("B")))
    m = {r["category"]: r for r in evaluation.metrics_by_category(df, "tree_pred").collect()}
    assert set(m) == {"A", "B", None}
    assert m[None]["n_rows"] == 6


def test_worst_predictions_rank_nulls_last(spark):
    df = spark.createDataFrame([("A", dt.date(2016, 1, 1), 0, 5.0), ("A", dt.date(2016, 1, 2), 10, 5.0),
                                ("B", dt.date(2016, 1, 1), 10, 5.0)],
                               "category string, order_date date, quantity bigint, pred double")
    rows = evaluation.worst_predictions(df, k=10).orderBy("rank").collect()
    assert [(r["rank"], r["category"], r["abs_pct_error"]) for r in rows] == [(1, "A", 50.0), (2, "B", 50.0), (3, "A", None)]
