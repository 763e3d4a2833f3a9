"""Reorder alerts against a line-by-line simulation, with different batches and a restart after each."""

import datetime as dt
import random

import pytest

from replenish.streaming import alerts

PLAN = {1: (10.3, 4), 2: (0.0, 1), 3: (7.5, 50), 4: (5.0, 3)}


def lines(n=600):
    """Made-up lines with returns, bulk orders, ties in arrival time and repeated deliveries."""
    rng = random.Random(5)
    start = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    out = []
    for k in range(n):
        out.append((k * 7 % 1009, rng.choice([1, 1, 1, 2, 3, 4, 9]), rng.choice([1, 1, 2, 3, 0, -1, -6, 40]), start + dt.timedelta(hours=k // 3)))
        if k % 9 == 0:
            out.append(out[-1])
    return out


def simulated(rows):
    stock = {p: point + lot for p, (point, lot) in PLAN.items()}
    number, out = dict.fromkeys(PLAN, 0), []
    for item, product, quantity, at in sorted(set(rows), key=lambda r: (r[3], r[0])):
        if product in PLAN:
            point, lot = PLAN[product]
            stock[product] -= quantity
            order = 0
            while round(stock[product] + order, 6) <= point:
                order += lot
            if order:
                stock[product] += order
                number[product] += 1
                out.append((product, number[product], at.replace(tzinfo=None), item, point, order))
    return sorted(out)


@pytest.mark.parametrize("parts", [1, 4])
def test_alerts_are_those_of_a_simulation(spark, scratch, parts):
    rows = lines()
    plan = spark.createDataFrame([(p, *v) for p, v in PLAN.items()], "product_id long, reorder_point double, lot long")
    cuts = [len(rows) * k // parts for k in range(parts + 1)]
    for k in range(parts):
        # A cut never parts lines that arrive together.
        times = {r[3] for r in rows[cuts[k] : cuts[k + 1]]} - {r[3] for r in rows[: cuts[k]]}
        spark.createDataFrame([r for r in rows if r[3] in times], alerts.LINES).repartition(3).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(alerts.LINES).parquet(f"{scratch}/landing")
        alerts.start_alert_stream(stream, plan, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    got = [(*r[:2], r[2].astimezone(dt.timezone.utc).replace(tzinfo=None), *r[3:]) for r in map(tuple, alerts.current_alerts(spark, f"{scratch}/out").collect())]
    assert sorted(got) == simulated(rows) and len(got) > 100


def test_repeated_batch_changes_nothing(spark, scratch):
    plan = spark.createDataFrame([(p, *v) for p, v in PLAN.items()], "product_id long, reorder_point double, lot long")
    sink = alerts.AlertSink(plan, scratch)
    rows = sorted(set(lines()), key=lambda r: (r[3], r[0]))
    for batch, part in ((0, rows[:250]), (1, rows[250:]), (1, rows[250:])):
        sink(spark.createDataFrame(part, alerts.LINES), batch)
    got = alerts.current_alerts(spark, scratch).count()
    assert got == len(simulated(rows))


def test_only_products_with_an_order_quantity(spark):
    plan = spark.createDataFrame([(1, 5.0, 2.1), (2, 5.0, 0.0), (3, None, None)], "product_id long, reorder_point double, economic_order_quantity double")
    assert [tuple(r) for r in alerts.lots_from_plan(plan).collect()] == [(1, 5.0, 3)]
