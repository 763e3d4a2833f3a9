import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import raw_rows
from replenish.operators import demand, inventory
from replenish.streaming import incremental, jobs

UTC = dt.timezone.utc


def _lines(spark):
    """Made-up arrivals over several days: a repeat split across files, a late line,
    a line arriving after its day closed, and lines without a time or category."""
    t0 = dt.datetime(2016, 3, 1, 12, 0, tzinfo=UTC)
    spec = [
        (1, "A", "3/1/2016 9:00", 2, t0),
        (2, "A", "3/1/2016 10:00", 3, t0 + dt.timedelta(hours=1)),
        (3, "B", "3/1/2016 11:00", 4, t0 + dt.timedelta(hours=2)),
        (2, "A", "3/1/2016 10:00", 3, t0 + dt.timedelta(hours=1)),
        (4, "A", "3/2/2016 9:00", 5, t0 + dt.timedelta(days=1)),
        (5, "B", "3/1/2016 8:00", 6, t0 + dt.timedelta(days=2)),
        (6, "A", "3/1/2016 7:00", 7, t0 + dt.timedelta(days=4)),
        (7, None, "3/2/2016 7:00", 1, t0 + dt.timedelta(days=4)),
        (8, "B", "N/A", 1, t0 + dt.timedelta(days=4)),
        (9, "B", "3/5/2016 7:00", 2, t0 + dt.timedelta(days=5)),
    ]
    rows = [dict(order_item_id=i, category_name=c, order_ts=t, quantity=q, sales=float(q),
                 discount_rate=0.1 * q, late_delivery_risk=q % 2, ingest_ts=ts) for i, c, t, q, ts in spec]
    return raw_rows(spark, rows)


def _land(df, landing, groups):
    ordered = df.withColumn("__g", F.dense_rank().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ingest_ts")))
    for g in groups:
        ordered.where(F.col("__g").isin(list(g))).drop("__g").coalesce(1).write.mode("append").parquet(landing)


def _set(df):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r)
            for r in df.select("category", "order_date", "quantity", "sales", "avg_discount_rate",
                               "late_delivery_risk").collect()}


def _run(spark, scratch, **kw):
    raw = _lines(spark)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    for groups in ([(1, 2), (3,)], [(4,), (5, 6), (7, 8)]):
        _land(raw, landing, groups)
        q = jobs.start_daily_demand_stream(jobs.read_order_line_stream(spark, landing), out, ckpt, **kw)
        q.awaitTermination()
        assert q.exception() is None
    return raw, out


def test_stream_equals_batch_after_restart(spark, scratch):
    raw, out = _run(spark, scratch)
    assert _set(jobs.current_daily_demand(spark, out)) == _set(demand.daily_demand_from_raw(raw))
    rejected = spark.read.parquet(f"{out}/rejected")
    assert {r["order_item_id"] for r in rejected.collect()} == {7, 8}


def test_compacted_partials_give_the_same_table(spark, scratch):
    raw, out = _run(spark, scratch, compact_every=2, plan_after_batch=True)
    assert spark.read.parquet(f"{out}/compacted").count() > 0
    assert _set(jobs.current_daily_demand(spark, out)) == _set(demand.daily_demand_from_raw(raw))
    batch = inventory.inventory_plan(inventory.demand_stats(demand.daily_demand_from_raw(raw)))
    assert sorted(map(tuple, jobs.current_plan(spark, out).select(*batch.columns).collect())) == \
        sorted(map(tuple, batch.collect()))


def test_closed_days_divert_late_lines(spark, scratch):
    raw, out = _run(spark, scratch, close_days=True)
    late = {r["order_item_id"] for r in jobs.late_lines(spark, out).collect()}
    assert late == {6}
    kept = raw.where(F.col("order_item_id") != 6)
    assert _set(jobs.current_daily_demand(spark, out)) == _set(demand.daily_demand_from_raw(kept))
    closed = jobs.closed_days(spark, out)
    emitted = [(r["category"], r["order_date"]) for r in closed.collect()]
    assert len(emitted) == len(set(emitted))
    assert ("A", dt.date(2016, 3, 1)) in emitted


def test_small_tables_of_a_batch_are_one_file(spark, scratch):
    """Later batches read these files, so their number must not follow the shuffle partitions."""
    raw = raw_rows(spark, [dict(category_name=f"c{k}", order_ts="3/1/2016 9:00") for k in range(40)])
    raw.coalesce(1).write.parquet(f"{scratch}/landing")
    stream = jobs.read_order_line_stream(spark, f"{scratch}/landing")
    jobs.start_daily_demand_stream(stream, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert len(glob.glob(f"{scratch}/out/partials/batch_id=0/*.parquet")) == 1
    assert jobs.current_daily_demand(spark, f"{scratch}/out").count() == 40


def test_order_items_seen_are_kept_on_disk(spark, scratch):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    _run(spark, scratch, plan_after_batch=True)
    assert spark.conf.get(name) == before
    with open(f"{scratch}/ckpt/offsets/0") as log:
        assert "RocksDBStateStoreProvider" in log.read()


def test_state_has_few_partitions(spark, scratch):
    """Every batch opens and writes each of them, however many partitions the session's shuffles have."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    _lines(spark).coalesce(1).write.parquet(f"{scratch}/landing")
    try:
        for shuffles, wanted in ((12, 5), (3, 3)):
            spark.conf.set(name, shuffles)
            stream = jobs.read_order_line_stream(spark, f"{scratch}/landing")
            out, ckpt = f"{scratch}/out-{shuffles}", f"{scratch}/ckpt-{shuffles}"
            jobs.start_daily_demand_stream(stream, out, ckpt, state_partitions=5).awaitTermination()
            assert spark.conf.get(name) == str(shuffles)
            assert len(glob.glob(f"{ckpt}/state/0/[0-9]*")) == wanted
            assert jobs.current_daily_demand(spark, out).count() == 4
    finally:
        spark.conf.set(name, before)


def test_plan_stream_matches_batch_plan(spark, scratch):
    raw, out = _run(spark, scratch, plan_after_batch=True)
    batch = inventory.inventory_plan(inventory.demand_stats(demand.daily_demand_from_raw(raw)))
    cols = batch.columns
    assert sorted(map(tuple, jobs.current_plan(spark, out).select(*cols).collect())) == \
        sorted(map(tuple, batch.collect()))


def test_dedupe_stream_emits_each_item_once(spark, scratch):
    raw = _lines(spark)
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    for groups in ([(1, 2)], [(3, 4), (5, 6, 7, 8)]):
        _land(raw, landing, groups)
        q = jobs.start_dedupe_stream(jobs.read_order_line_stream(spark, landing), sink, ckpt)
        q.awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == 9 and got.select("order_item_id").distinct().count() == 9
    assert len(got.columns) == len(raw.columns)


def test_upsert_resumes_without_double_counting(spark, scratch):
    raw = _lines(spark)
    state = f"{scratch}/state"
    assert incremental.apply_increments(spark, raw, state, max_increments=2, block=1) == 2
    after_two = incremental.stored_daily_demand(spark, state)
    cutoff = dt.datetime(2016, 3, 3, tzinfo=UTC)
    assert _set(after_two) == _set(demand.daily_demand_from_raw(raw.where(F.col("ingest_ts") < cutoff)))
    assert incremental.apply_increments(spark, raw, state, block=2) > 0
    assert incremental.apply_increments(spark, raw, state) == 0
    assert _set(incremental.stored_daily_demand(spark, state)) == _set(demand.daily_demand_from_raw(raw))


def test_upsert_waits_for_the_end_of_an_arrival_day(spark, scratch):
    raw = _lines(spark)
    state = f"{scratch}/state"
    days = sorted(r[0] for r in raw.select(incremental.arrival_day()).distinct().collect())
    noon = raw.where(F.col("ingest_ts") < dt.datetime.combine(days[-1], dt.time(12), UTC))
    incremental.apply_increments(spark, noon, state, today=days[-1])
    assert incremental.applied_increments(spark, state)[-1] < days[-1]
    incremental.apply_increments(spark, raw, state, today=days[-1] + dt.timedelta(days=1))
    assert _set(incremental.stored_daily_demand(spark, state)) == _set(demand.daily_demand_from_raw(raw))


def test_committed_days_without_versions_are_an_error(spark, scratch):
    os.makedirs(f"{scratch}/state/log")
    with open(f"{scratch}/state/log/2016-03-01.done", "w") as log:
        log.write("2016-03-01\n")
    with pytest.raises(AnalysisException):
        incremental.stored_daily_demand(spark, f"{scratch}/state").collect()
