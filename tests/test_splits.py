import datetime as dt

from pyspark.sql import functions as F

from helpers import daily_rows, days
from replenish.operators import splits


def _counts(df):
    r = df.agg(F.sum(F.col("is_train").cast("int")).alias("tr"), F.count("*").alias("n")).first()
    return r["tr"], r["n"] - r["tr"]


def test_seven_days_split_five_two(spark):
    d = daily_rows(spark, [("A", x, 1) for x in days(dt.date(2016, 1, 1), 7)])
    assert _counts(splits.split_global(d)) == (5, 2)
    assert _counts(splits.split_per_series(d)) == (5, 2)


def test_ties_go_to_train(spark):
    base = dt.date(2016, 1, 1)
    rows = [(c, base + dt.timedelta(days=o), 1) for c, o in
            [("A", 0), ("B", 0), ("A", 1), ("B", 1), ("C", 1), ("D", 1)]]
    out = splits.split_global(daily_rows(spark, rows))
    assert _counts(out) == (6, 0)
    assert {r["cutoff_date"] for r in out.collect()} == {base + dt.timedelta(days=1)}


def test_long_series_cutoff(spark):
    d = daily_rows(spark, [("A", x, 1) for x in days(dt.date(2015, 1, 1), 1006)])
    out = splits.split_per_series(d)
    assert _counts(out) == (805, 201)
    assert out.where(~F.col("is_train")).agg(F.min("order_date")).first()[0] == dt.date(2017, 3, 16)
    assert _counts(splits.split_global(d)) == (805, 201)


def test_one_row_series_is_all_train(spark):
    d = daily_rows(spark, [("A", dt.date(2016, 1, 1), 3)] + [("B", x, 1) for x in days(dt.date(2016, 1, 1), 10)])
    out = splits.split_per_series(d)
    assert _counts(out.where("category = 'A'")) == (1, 0)
    train_max = out.where("is_train").groupBy("category").agg(F.max("order_date").alias("m"))
    test_min = out.where("not is_train").groupBy("category").agg(F.min("order_date").alias("m"))
    for r in train_max.join(test_min, "category").collect():
        assert r[1] < r[2]


def test_sample_is_reproducible_and_exact(spark):
    d = daily_rows(spark, [(c, x, 1) for c in "ABCDE" for x in days(dt.date(2015, 1, 1), 500)])
    a = splits.sample_rows(d, n=300)
    b = splits.sample_rows(d.repartition(11).orderBy(F.rand(3)), n=300)
    ka = sorted((r["category"], r["order_date"]) for r in a.collect())
    kb = sorted((r["category"], r["order_date"]) for r in b.collect())
    assert ka == kb and len(ka) == 300 and len(set(ka)) == 300
    assert splits.sample_rows(d.limit(40), n=300).count() == 40
