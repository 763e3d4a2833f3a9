"""Structured Streaming jobs over an order-line landing folder.

Every job reads the landing folder as a file stream and passes each order item
on once, using Spark's streaming de-duplication (its state lives in the
query's checkpoint). Each micro-batch is then handled by ``foreachBatch``
with set-based DataFrame work, and every table it writes is keyed by the
batch id and overwritten as a whole: a batch replayed after a failure writes
the same rows to the same place, so a stop and restart never loses or double
counts a line.

The de-duplication state holds one key per order item ever seen, because a
repeat may arrive at any time, so new streams keep it in the RocksDB state
store. A stream goes on with the store that its checkpoint began with.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from replenish import schemas
from replenish.config import ORDER_TS_LAYOUT
from replenish.operators import demand, inventory
from replenish.sources.order_lines import typed_order_lines
from replenish.streaming.partials import PARTIALS, daily_from_partials, line_partials, merge_partials

# Seconds after the end of an order day (00:00 UTC of the next day) during which lines still count.
CLOSE_AFTER_SECONDS = 3 * 24 * 3600

#: The raw columns that daily demand is made of; the others need not go through the de-duplication.
DEMAND_COLUMNS = ("order_item_id", "category_name", "order_ts", "quantity", "sales", "discount_rate",
                  "late_delivery_risk", "ingest_ts")

#: Spark turns this off for streams. Without it each table of a batch is a file for every
#: shuffle partition, and later batches have to read all these files.
SIZED_BY_DATA = {"spark.sql.adaptive.enabled": "true"}
#: Keeps the order items seen on the executors' disks; the default store keeps them on the heap.
#: Their number is not tracked, as that takes another look-up for each new item.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
#: Every batch opens the store of each partition of the state and waits until its changes are on disk,
#: however few they are, so a new stream gets no more partitions than this.
STATE_PARTITIONS = 48


def read_order_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """The landing folder as a stream of raw order lines, oldest files first.

    With ``files_per_batch=None`` a batch takes every file that has landed by then.
    """
    reader = spark.readStream.schema(schemas.ORDER_LINES)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Sets session options and puts the former values back."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _new_state(spark: SparkSession, partitions: int) -> dict[str, str]:
    """Session options for the state of a new stream; one that goes on keeps the partitions it began with."""
    name = "spark.sql.shuffle.partitions"
    return STATE_ON_DISK | {name: str(min(partitions, int(spark.conf.get(name))))}


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.hint("rebalance").write.mode("overwrite").parquet(_batch_path(root, batch_id))


def _read_log(spark: SparkSession, root: str, schema, upto: int | None = None) -> DataFrame:
    """All batches of a batch-keyed table (optionally up to ``upto``), with ``batch_id``."""
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in full.fields])
    df = spark.read.schema(full).parquet(root)
    return df if upto is None else df.where(F.col("batch_id") <= upto)


def partials_upto(spark: SparkSession, out_dir: str, upto: int | None = None,
                  snapshots_before: int | None = None) -> DataFrame:
    """All partial sums up to batch ``upto``: the latest compacted snapshot plus later batches.

    ``snapshots_before`` ignores snapshots from that batch on, so a replayed batch
    folds its snapshot again from the previous one.
    """
    snaps = _read_log(spark, f"{out_dir}/compacted", PARTIALS, upto)
    if snapshots_before is not None:
        snaps = snaps.where(F.col("batch_id") < snapshots_before)
    last = snaps.agg(F.max("batch_id")).first()[0]
    fresh = _read_log(spark, f"{out_dir}/partials", PARTIALS, upto)
    if last is None:
        return fresh.drop("batch_id")
    base = snaps.where(F.col("batch_id") == last)
    return base.unionByName(fresh.where(F.col("batch_id") > last)).drop("batch_id")


def _classified(batch: DataFrame, layout: str) -> DataFrame:
    typed = typed_order_lines(batch, layout, extra=("ingest_ts",))
    reason = F.when(F.col("order_ts").isNull(), F.lit("unparsed_or_missing_order_ts")).when(
        F.col("category").isNull(), F.lit(demand.MISSING_CATEGORY)
    )
    return typed.withColumn("reason", reason)


def _close_ts(order_ts: str = "order_ts"):
    """End of the order day (next midnight, written time read as UTC) plus the closing delay."""
    day = F.unix_date(F.to_date(order_ts)).cast("long")
    return F.timestamp_seconds((day + F.lit(1)) * F.lit(86400) + F.lit(CLOSE_AFTER_SECONDS))


class DailyDemandSink:
    """``foreachBatch`` handler that keeps daily demand current from batch partials.

    Tables under ``out_dir``: ``partials`` (sums and counts per key and batch),
    ``rejected`` (lines without a parseable time or a category, with the reason)
    and, when ``close_days`` is set, ``late`` (lines arriving after their day
    closed), ``clock`` (latest arrival per batch) and ``closed`` (each day's
    final row, written in the batch where the arrival clock passes its close).
    With ``plan_after_batch`` the inventory plan of every category that
    received lines is recomputed into ``plans`` after each batch.

    Every ``compact_every`` batches the partials so far are folded into one
    snapshot under ``compacted``, so readers touch one snapshot plus the batches
    after it instead of every batch since the start.
    """

    def __init__(self, out_dir: str, layout: str = ORDER_TS_LAYOUT, close_days: bool = False,
                 plan_after_batch: bool = False, compact_every: int = 50):
        self.out_dir = out_dir
        self.layout = layout
        self.close_days = close_days
        self.plan_after_batch = plan_after_batch
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with _settings(batch.sparkSession, SIZED_BY_DATA):
            self._write_tables(batch, batch_id)

    def _write_tables(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        out = self.out_dir
        lines = _classified(batch, self.layout).persist()
        try:
            _write_batch(lines.where(F.col("reason").isNotNull()), f"{out}/rejected", batch_id)
            kept = lines.where(F.col("reason").isNull())
            if self.close_days:
                kept = kept.withColumn("__close", _close_ts())
                _write_batch(kept.where(F.col("ingest_ts") > F.col("__close")).drop("__close"),
                             f"{out}/late", batch_id)
                kept = kept.where(F.col("ingest_ts") <= F.col("__close"))
                _write_batch(lines.agg(F.max("ingest_ts").alias("clock")), f"{out}/clock", batch_id)
            _write_batch(line_partials(kept), f"{out}/partials", batch_id)
            if (batch_id + 1) % self.compact_every == 0:
                folded = merge_partials(partials_upto(spark, out, batch_id, snapshots_before=batch_id))
                _write_batch(folded, f"{out}/compacted", batch_id)
            if self.close_days:
                self._emit_closed(spark, batch_id)
            if self.plan_after_batch:
                self._plan(spark, batch_id)
        finally:
            lines.unpersist()

    def _emit_closed(self, spark: SparkSession, batch_id: int) -> None:
        clocks = _read_log(spark, f"{self.out_dir}/clock",
                           StructType([StructField("clock", TimestampType())]), batch_id)
        before = clocks.where(F.col("batch_id") < batch_id).agg(F.max("clock")).scalar()
        now = clocks.agg(F.max("clock")).scalar()
        partials = partials_upto(spark, self.out_dir, batch_id)
        close = F.timestamp_seconds(
            (F.unix_date("order_date").cast("long") + F.lit(1)) * F.lit(86400) + F.lit(CLOSE_AFTER_SECONDS)
        )
        # A line that arrives at the very end still counts, and may be in the next batch.
        closing = partials.where((close < now) & (before.isNull() | (close >= before)))
        _write_batch(daily_from_partials(closing), f"{self.out_dir}/closed", batch_id)

    def _plan(self, spark: SparkSession, batch_id: int) -> None:
        touched = _read_log(spark, f"{self.out_dir}/partials", PARTIALS, batch_id).where(
            F.col("batch_id") == batch_id).select("category").distinct()
        partials = partials_upto(spark, self.out_dir, batch_id)
        daily = daily_from_partials(partials.join(touched, "category", "left_semi"))
        plan = inventory.inventory_plan(inventory.demand_stats(daily))
        _write_batch(plan, f"{self.out_dir}/plans", batch_id)


def start_daily_demand_stream(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                              close_days: bool = False, plan_after_batch: bool = False,
                              available_now: bool = True, compact_every: int = 50,
                              state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Start keeping daily demand current from a stream of raw order lines.

    The state of a new stream has at most ``state_partitions`` partitions, and no more than
    the session's shuffles; a cluster with many cores needs more of them.
    """
    sink = DailyDemandSink(out_dir, close_days=close_days, plan_after_batch=plan_after_batch,
                           compact_every=compact_every)
    writer = (
        lines.select(*DEMAND_COLUMNS).dropDuplicates(["order_item_id"]).writeStream
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _settings(lines.sparkSession, _new_state(lines.sparkSession, state_partitions)):
        return writer.start()


def current_daily_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily demand table as of the last completed batch."""
    return daily_from_partials(partials_upto(spark, out_dir))


def closed_days(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_log(spark, f"{out_dir}/closed", schemas.DAILY_DEMAND)


def late_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/late")


def current_plan(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each category's plan from the latest batch that recomputed it."""
    plans = spark.read.parquet(f"{out_dir}/plans")
    cols = [c for c in plans.columns if c not in ("category", "batch_id")]
    latest = plans.groupBy("category").agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("p"))
    return latest.select("category", "p.*")


def start_dedupe_stream(lines: DataFrame, sink_dir: str, checkpoint_dir: str,
                        available_now: bool = True,
                        state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Pass each order item on once, with its full column set, to a Parquet sink.

    The file sink commits each batch through the checkpoint's log, so a restart
    never emits an id twice. ``state_partitions`` is as in :func:`start_daily_demand_stream`.
    """
    writer = (
        lines.dropDuplicates(["order_item_id"]).writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _settings(lines.sparkSession, _new_state(lines.sparkSession, state_partitions)):
        return writer.start()
