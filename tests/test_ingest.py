import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import raw_rows
from replenish import schemas
from replenish.operators import demand, validation
from replenish.plans.ingest import parse_order_dates
from replenish.sources.order_lines import read_order_lines, read_raw_order_lines
from replenish.sources.stage_csv import read_stage_csv, write_stage_csv

# Hand-computed roll-up: two lines on one day, one later day, an accented name, a line
# without a time and a line without a category.
ROLLUP = [
    ("A", "1/1/2015 0:00", 2, 20.0, 0.10, 1),
    ("A", "1/1/2015 23:59", 3, 30.0, 0.20, 0),
    ("A", "1/3/2015 9:05", 1, 10.0, None, 0),
    ("Café", "1/1/2015 12:00", 4, 8.0, 0.00, 1),
    ("A", None, 9, 9.0, 0.00, 0),
    (None, "1/1/2015 1:00", 9, 9.0, 0.00, 0),
]


def _rollup_frame(spark):
    return raw_rows(spark, [
        dict(category_name=c, order_ts=t, quantity=q, sales=s, discount_rate=d, late_delivery_risk=l)
        for c, t, q, s, d, l in ROLLUP
    ])


def _as_set(df):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}


EXPECTED_DAILY = {
    ("A", dt.date(2015, 1, 1), 5, 50.0, 0.15, 0.5),
    ("A", dt.date(2015, 1, 3), 1, 10.0, None, 0.0),
    ("Café", dt.date(2015, 1, 1), 4, 8.0, 0.0, 1.0),
}


def test_daily_rollup_hand_case(spark):
    assert _as_set(demand.daily_demand_from_raw(_rollup_frame(spark))) == EXPECTED_DAILY


def test_latin1_csv_source(spark, scratch):
    raw = _rollup_frame(spark)
    header = ",".join(f.name for f in schemas.ORDER_LINES.fields)
    lines = [header]
    for r in raw.collect():
        vals = []
        for v in r:
            if v is None:
                vals.append("")
            elif isinstance(v, dt.datetime):
                vals.append(v.strftime("%Y-%m-%d %H:%M:%S"))
            else:
                vals.append(f'"{v}"' if isinstance(v, str) else str(v))
        lines.append(",".join(vals))
    path = f"{scratch}/export.csv"
    with open(path, "w", encoding="iso-8859-1") as fh:
        fh.write("\n".join(lines) + "\n")
    back = read_raw_order_lines(spark, path, fmt="csv")
    assert _as_set(demand.daily_demand_from_raw(back)) == EXPECTED_DAILY
    typed = read_order_lines(spark, path, fmt="csv")
    assert typed.count() == len(ROLLUP)


def test_repeated_delivery_counts_once(spark):
    rows = [dict(order_item_id=7, category_name="A", order_ts="1/1/2015 0:00", quantity=2, sales=2.0)] * 3
    rows.append(dict(order_item_id=8, category_name="A", order_ts="1/1/2015 1:00", quantity=5, sales=5.0))
    daily = demand.daily_demand_from_raw(raw_rows(spark, rows)).first()
    assert (daily["quantity"], daily["sales"]) == (7, 7.0)


def test_only_repeated_items_are_moved(spark):
    """Made-up lines: items 5 and 9 come three times, and all others stay where they are read."""
    ids = [*range(1, 201), 5, 9, 5, 9]
    raw = raw_rows(spark, [dict(order_item_id=k, order_id=k) for k in ids]).coalesce(1)
    got = [r["order_item_id"] for r in demand.distinct_order_items(raw).collect()]
    assert sorted(got) == list(range(1, 201))
    assert got[:198] == [k for k in range(1, 201) if k not in (5, 9)]


def test_strict_parse_fails_quoting_the_value(spark):
    raw = raw_rows(spark, [dict(order_ts="1/1/2015 0:00"), dict(order_ts="2/30/2015 1:00")])
    with pytest.raises(Exception, match="2/30/2015 1:00"):
        parse_order_dates(raw, strict=True).collect()
    assert parse_order_dates(raw, strict=False).count() == 1
    assert parse_order_dates(raw.where(F.col("order_ts") != "2/30/2015 1:00"), strict=True).count() == 1


def test_quarantine_reasons(spark):
    cats = spark.createDataFrame([(1, "Boots", 10, "Dept")], schemas.CATEGORIES)
    raw = raw_rows(spark, [
        dict(order_item_id=1, category_name="Boots", order_ts="1/1/2015 0:00", quantity=1),
        dict(order_item_id=2, category_name="Boots ", order_ts="N/A", quantity=0),
        dict(order_item_id=3, category_name=None, order_ts=None, quantity=-1),
        dict(order_item_id=4, category_name="Boots", order_ts="1/1/2015 0:00", quantity=2),
        dict(order_item_id=4, category_name="Boots", order_ts="1/1/2015 0:00", quantity=2),
    ])
    got = {(r["order_item_id"], r["reason"], r["copies"], r["raw_value"])
           for r in validation.quarantine(raw, cats).collect()}
    assert got == {
        (2, "bad_order_ts", 1, "N/A"), (2, "category_mismatch", 1, "Boots "),
        (2, "nonpositive_quantity", 1, "0"),
        (3, "missing_order_ts", 1, None), (3, "missing_category", 1, None),
        (3, "nonpositive_quantity", 1, "-1"),
        (4, "repeated_delivery", 2, None),
    }


def test_stage_csv_round_trip(spark, scratch):
    # Made-up names that stress the CSV writer: spaces at both ends, tab, quotes, comma, accents.
    names = [" lead", "trail ", "tab\t", 'say "hi"', "a,b", "it's", "Café", "Péche", ""]
    rows = [(n, dt.date(2016, 1, i + 1), i, 0.1 + i / 3.0, None if i % 2 else 1 / 3.0, 2 / 7.0)
            for i, n in enumerate(names)]
    rows.append((None, dt.date(2016, 2, 1), 1, 1e-300, 5e300, None))
    df = spark.createDataFrame(rows, schemas.DAILY_DEMAND)
    path = f"{scratch}/daily_csv"
    write_stage_csv(df, path)
    write_stage_csv(df, path)
    back = read_stage_csv(spark, path, schemas.DAILY_DEMAND)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_columns_are_found_by_header(spark, scratch):
    path = f"{scratch}/published.csv"
    with open(path, "w", encoding="latin-1") as file:
        file.write("Rate,Units,Unused,Name,Ordered,Id,Total\n0.1,3,x,Caf\u00e9,3/7/2016 9:05,11,99.0\n")
    headers = {"order_item_id": "Id", "category_name": "Name", "order_ts": "Ordered", "quantity": "Units", "sales": "Total", "discount_rate": "Rate"}
    row = read_raw_order_lines(spark, path, fmt="csv", headers=headers, multi_line=False).first()
    assert (row["order_item_id"], row["category_name"], row["quantity"], row["sales"], row["discount_rate"]) == (11, "Caf\u00e9", 3, 99.0, 0.1)
    assert row["product_id"] is None
    with pytest.raises(ValueError, match="order_item_id"):
        read_raw_order_lines(spark, path, fmt="csv")
