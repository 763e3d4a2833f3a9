import datetime as dt

import pytest
from pyspark.sql import functions as F

from replenish.functions.dates import calendar_columns, epoch_micros_as_utc, layout_regex, parse_timestamp_ntz


def test_layout_regex_fields():
    regex, fields = layout_regex("M/d/yyyy H:mm")
    assert fields == ["month", "day", "year", "hour", "minute"]
    assert regex.startswith("^") and regex.endswith(r"\z")
    with pytest.raises(ValueError):
        layout_regex("M/d H:mm")


@pytest.mark.parametrize("text,expected", [
    ("3/7/2016 9:05", dt.datetime(2016, 3, 7, 9, 5)),
    ("12/31/2017 23:59", dt.datetime(2017, 12, 31, 23, 59)),
    ("2/29/2016 0:00", dt.datetime(2016, 2, 29, 0, 0)),
    ("2/29/2015 0:00", None),
    ("2/30/2016 13:27", None),
    ("13/29/2015 14:36", None),
    ("3/7/2016 24:00", None),
    (" 3/7/2016 9:05", None),
    ("3/7/2016 9:05 ", None),
    ("3/7/2016 9:05\n", None),
    ("2016-03-07 09:05:00", None),
    ("7.3.2016 9:05", None),
    ("3/7/2016 9:5", None),
    ("N/A", None),
    ("", None),
    (None, None),
])
def test_strict_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_timestamp_ntz("s").alias("t")).first()["t"]
    assert got == expected


def test_parse_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("3/13/2016 2:30",)], "s string")
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(parse_timestamp_ntz("s").alias("t")).select(
            "t", epoch_micros_as_utc("t").alias("us")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert row["t"] == dt.datetime(2016, 3, 13, 2, 30)
    assert row["us"] == int(dt.datetime(2016, 3, 13, 2, 30, tzinfo=dt.timezone.utc).timestamp() * 1e6)


def test_calendar_fields(spark):
    df = spark.createDataFrame([(dt.date(2016, 12, 31),), (dt.date(2017, 1, 1),), (dt.date(2016, 1, 1),)],
                               "order_date date")
    rows = {r["order_date"]: r for r in df.select("order_date", *calendar_columns()).collect()}
    assert rows[dt.date(2016, 12, 31)]["day_of_week"] == 5
    assert rows[dt.date(2016, 12, 31)]["is_weekend"] == 1
    jan1 = rows[dt.date(2017, 1, 1)]
    assert (jan1["year"], jan1["week_of_year"], jan1["day_of_week"]) == (2017, 52, 6)
    assert rows[dt.date(2016, 1, 1)]["week_of_year"] == 53
