"""Ranges, pooled effects, rare demand, replays and reconciled or past forecasts, against plain versions."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from helpers import daily_rows, days, raw_rows
from replenish.operators import as_known, discounts, intermittent, intervals, policy_replay, splits
from replenish.operators.reconciliation import nonnegative_least_squares
from replenish.plans import backtests
from replenish.schemas import INVENTORY_REQUESTS
from replenish.sources.order_lines import typed_order_lines

START = dt.date(2016, 1, 1)


def test_intermittent_demand(spark):
    rng = np.random.default_rng(1)
    series = {
        1: [(0, 3), (10, 3), (20, 3)], 2: [(5, 2)], 3: [(1, 0), (2, -1)], 4: [(0, 2), (1, 0), (4, 6), (30, 1), (31, -2)],
        5: [(int(d), int(q)) for d, q in zip(np.cumsum(rng.integers(1, 40, 50)), rng.integers(-1, 9, 50))],
    }
    rows = [(p, START + dt.timedelta(days=d), q) for p, s in series.items() for d, q in s]
    got = {r["product_id"]: tuple(r)[1:] for r in intermittent.intermittent_forecast(spark.createDataFrame(rows, "product_id long, order_date date, quantity long")).collect()}
    for product, s in series.items():
        sold = [(d, q) for d, q in s if q > 0]
        last = START + dt.timedelta(days=sold[-1][0]) if sold else None
        if len(sold) < 2:
            assert got[product] == ("insufficient_history", len(sold), last, None, None, None)
            continue
        size, gap = sold[0][1], None
        for (before, _), (d, q) in zip(sold, sold[1:]):
            size += 0.1 * (q - size)
            gap = d - before if gap is None else gap + 0.1 * (d - before - gap)
        assert got[product] == ("ok", len(sold), last, pytest.approx(size), pytest.approx(gap), pytest.approx(0.95 * size / gap))
    assert got[1][3:5] == (3.0, 10.0)


@pytest.mark.parametrize("n, place", [(0, None), (3, None), (4, 4), (5, 5), (9, 8), (10, 9)])
def test_interval_covers_four_in_five(spark, n, place):
    errors = [5.0, 1.0, 1.0, 2.0, 9.0, 4.0, 3.0, 7.0, 8.0, 6.0][:n]
    backtest = spark.createDataFrame([("A", 10, 10 + (-1) ** k * e) for k, e in enumerate(errors)], "category string, quantity long, seasonal_pred double")
    forecast = spark.createDataFrame([("A", START, 2.0)], "category string, forecast_date date, seasonal_pred double")
    got = tuple(intervals.forecast_intervals(backtest, forecast).first())[2:]
    if place is None:
        assert got == ("insufficient_history", n, 2.0, None, None, None)
    else:
        half = sorted(errors)[place - 1]
        assert got == ("ok", n, 2.0, half, max(2.0 - half, 0.0), 2.0 + half)


def pooled_effects(rows):
    months = defaultdict(list)
    for c, d, q, x in rows:
        if q > 0 and x is not None:
            months[c, d.year, d.month].append((x, math.log(q)))
    centred = defaultdict(list)
    for (c, *_), points in months.items():
        centred[c] += [(x - np.mean([p[0] for p in points]), y - np.mean([p[1] for p in points])) for x, y in points]
    own = {}
    for c, points in centred.items():
        x, y = np.array(points).T
        freedom = len(x) - sum(1 for k in months if k[0] == c) - 1
        if freedom >= 10 and x @ x > 1e-9:
            b = x @ y / (x @ x)
            v = ((y - b * x) ** 2).sum() / (freedom * (x @ x))
            if v > 1e-9:
                own[c] = b, v
    b, v = (np.array([z[k] for z in own.values()]) for k in (0, 1))
    w = 1 / v
    t = max(0.0, ((w * (b - (w @ b) / w.sum()) ** 2).sum() - len(b) + 1) / (w.sum() - (w @ w) / w.sum())) if len(b) > 1 else 0.0
    common = (b / (v + t)).sum() / (1 / (v + t)).sum()
    return {c: (own[c][0], common, (t * own[c][0] + own[c][1] * common) / (t + own[c][1])) if c in own else (None, common, common) for c in {r[0] for r in rows}}


def test_discount_response(spark):
    # Made-up demand with planted effects; one category has few days, and one never a discount.
    rng = np.random.default_rng(3)
    rows = []
    for category, effect in (("weak", 0.5), ("strong", 4.0), ("middle", 2.0)):
        for d in days(START, 300):
            x = float(rng.choice([0.0, 0.1, 0.2]))
            rows.append((category, d, int(500 * math.exp(effect * x + 0.3 * math.sin(d.month) + rng.normal() * 0.05)), x))
    rows += [("few", d, 5 + k, 0.1 * (k % 2)) for k, d in enumerate(days(START, 8))] + [("never", d, 5 + k % 3, 0.0) for k, d in enumerate(days(START, 60))]
    rows += [("weak", dt.date(2018, 1, 1), -3, 0.1), ("weak", dt.date(2018, 1, 2), 3, None)]
    want = pooled_effects(rows)
    got = {r["category"]: r for r in discounts.discount_response(daily_rows(spark, rows)).collect()}
    assert set(got) == set(want)
    for c, (own, common, effect) in want.items():
        assert got[c]["status"] == ("insufficient_history" if own is None else "ok")
        assert [got[c][k] for k in ("own_effect", "common_effect", "effect")] == [own and pytest.approx(own), pytest.approx(common), pytest.approx(effect)]
        assert got[c]["uplift_at_10_percent"] == pytest.approx(math.expm1(effect / 10))
    assert got["strong"]["effect"] == pytest.approx(4.0, abs=0.2) and got["weak"]["effect"] == pytest.approx(0.5, abs=0.2)
    alone = discounts.discount_response(daily_rows(spark, [r for r in rows if r[0] == "few"])).first()
    assert (alone["status"], alone["common_effect"], alone["effect"]) == ("insufficient_history", None, None)


@pytest.mark.parametrize("demand, want", [
    # From 5: 4, 3, 2 (a lot is ordered on the third day and usable from the eleventh), 1, 0, then nothing for four days.
    ([1] * 9, (1, 5 / 9, 10 / 9)),
    ([0, -2, 0], (0, None, 19 / 3)),
    ([100], (1, 0.05, 0.0)),
    # The order of the first day arrives on the ninth, whose sale brings the next one.
    ([5] + [0] * 7 + [1], (2, 1.0, 2 / 9)),
])
def test_replay_by_hand(demand, want):
    orders, fill, stock = policy_replay.replay(np.array(demand), reorder_point=2, lot=3, lead_time=7)
    assert (orders, fill, stock) == (want[0], want[1] and pytest.approx(want[1]), pytest.approx(want[2]))


def test_policy_replay(spark):
    rows = [("even", d, 4) for d in days(START, 100)] + [("short", d, 4) for d in days(START, 11)] + [("one", START, 4)]
    got = policy_replay.policy_replay(splits.split_per_series(daily_rows(spark, rows))).collect()
    assert sorted((r["category"], r["service_level"]) for r in got) == [(c, s) for c in ("even", "one", "short") for s in (0.9, 0.95, 0.97, 0.99)]
    for r in got:
        if r["category"] == "even":
            assert (r["status"], r["reorder_point"], r["lot"], r["n_dates"]) == ("ok", 28, 271, 20)
            assert (r["n_orders"], r["fill_rate"]) == (0, 1.0) and r["mean_stock"] == pytest.approx(299 - 4 * 10.5)
        else:
            assert tuple(r)[2:] == ("insufficient_history", *[None] * 7)


def test_nonnegative_least_squares():
    rng = np.random.default_rng(6)
    for size in (1, 3, 12, 40):
        sums = np.vstack([np.eye(size), np.arange(size) % 3 == np.arange(3)[:, None], np.ones((1, size))])
        target = np.maximum(rng.normal(size=len(sums)) * 10, 0) * rng.integers(0, 2, len(sums))
        x = nonnegative_least_squares(sums, target)
        slope = sums.T @ (sums @ x - target)
        # The conditions that only the best non-negative values meet.
        assert (x >= 0).all() and (slope > -1e-7).all() and abs(slope * x).max() < 1e-6


def test_reconciled_forecasts(spark, scratch):
    catalog = [(1, "Ski: long", 1, "Snow"), (2, "Sled", 1, "Snow"), (3, "Kayak", 2, "Water")]
    categories = spark.createDataFrame(catalog, "category_id int, category_name string, department_id int, department_name string")
    lines = [{"category_id": 1 + k % 2, "category_name": None, "quantity": 5 + k % 7, "order_ts": f"{d.month}/{d.day}/{d.year} 9:00"} for k, d in enumerate(days(START, 120))]
    lines += [{"category_id": 3, "quantity": 8, "order_ts": "4/20/2016 9:00"}, {"category_id": 9, "quantity": 800, "order_ts": "4/20/2016 9:00"}]
    found = backtests.reconciled_forecasts(raw_rows(spark, lines), categories, scratch).collect()
    by = {(r["level"], r["name"], r["forecast_date"]): r for r in found}
    assert len(by) == len(found) == 28 * 6
    for day in {r["forecast_date"] for r in found}:
        value = lambda level, name: by[level, name, day]["forecast"]
        assert value("department", "Snow") == pytest.approx(value("category", "Ski: long") + value("category", "Sled"))
        assert value("total", "all") == pytest.approx(value("department", "Snow") + value("department", "Water"))
    assert min(by)[2] and {r["forecast_date"] for r in found} == set(days(dt.date(2016, 4, 30), 28))


def requests(spark, rows):
    return spark.createDataFrame([(k, at, name, None, None, None, None) for k, (at, name) in enumerate(rows)], INVENTORY_REQUESTS)


def test_later_lines_leave_past_answers_alone(spark):
    at = lambda day, hour=0, minute=0: dt.datetime(2018, 2, day, hour, minute, tzinfo=dt.timezone.utc)
    old = [{"order_ts": f"1/{d}/2018 9:00", "category_name": "A", "quantity": d % 5, "ingest_ts": at(1, d % 3)} for d in range(1, 20)]
    later = [{"order_ts": f"1/{d}/2018 9:00", "category_name": c, "quantity": 7, "ingest_ts": at(3, 10, d)} for d in range(5, 25) for c in "AB"]
    asked = requests(spark, [(at(1), "A"), (at(2), "A"), (at(2), "B"), (at(3, 10, 14), "B"), (at(3, 10, 15), "A"), (at(9), "A"), (at(9), None)])
    def answers(lines):
        typed = typed_order_lines(raw_rows(spark, lines), extra=("ingest_ts",))
        return {r["request_id"]: r for r in as_known.requests_as_known(asked, as_known.arrivals(typed, asked)).collect()}
    before, after = answers(old), answers(old + later)
    for k in (0, 1, 2):
        assert tuple(before[k])[:-1] == tuple(after[k])[:-1]
    assert before[1]["current_reorder_point"] != after[1]["current_reorder_point"]
    assert [after[k]["status"] for k in range(7)] == ["insufficient_history", "ok", "not_found", "ok", "ok", "ok", "not_found"]
    assert [after[k]["known_days"] for k in range(7)] == [6, 19, 0, 10, 19, 24, 0]
    assert after[5]["reorder_point"] == after[5]["current_reorder_point"]


def test_walk_forward_uses_known_lines_only(spark, scratch):
    line = lambda d, q, arrived: {"order_ts": f"{d.month}/{d.day}/{d.year} 9:00", "category_name": "A", "quantity": q, "ingest_ts": dt.datetime.combine(arrived, dt.time(23, 59), dt.timezone.utc)}
    dates = days(dt.date(2016, 1, 1), 500)
    lines = [line(d, 6, d) for d in dates]
    end = dates[-1]
    late = [line(d, 90, end) for d in dates[:400:7]]
    typed = lambda rows: typed_order_lines(raw_rows(spark, rows), extra=("ingest_ts",))
    plain = {r["order_date"]: r for r in backtests.walk_forward_backtest(typed(lines), scratch).collect()}
    more = {r["order_date"]: r for r in backtests.walk_forward_backtest(typed(lines + late), scratch).collect()}
    assert set(plain) == set(more) == set(dates[-13 * 28 :])
    for d, r in more.items():
        assert r["cutoff_date"] == end - dt.timedelta(days=28 * ((end - d).days // 28 + 1))
        assert (r["seasonal_pred"], r["naive_pred"]) == (plain[d]["seasonal_pred"], 6.0)
        assert r["seasonal_pred"] == pytest.approx(6, rel=0.01)
        assert r["quantity"] == 6 + 90 * (d in dates[:400:7])
    errors = spark.read.parquet(f"{scratch}/wape_by_cutoff_date")
    assert errors.count() == 13 and errors.columns == ["cutoff_date", "seasonal_wape", "naive_wape"]
