"""Incremental upkeep of a stored daily demand table, one arrival day at a time.

Increments are the UTC arrival days of the order lines, oldest first. The
stored table is versioned by increment: version k holds, for every
(category, order_date) that increment k touched, its running sums and counts
after merging day k; the table as of day k is the latest version of each key
up to k. Versions are written block by block (a folder per block of
consecutive days, the day kept as a column), and a commit file naming the
block's days is written only after the block's versions are. A restart reads
the commit files and carries on with the day after the last committed one,
ignoring any version beyond it, so no increment is applied twice and none is
lost.

A run first stages its backlog: one pass over the lines that arrived after
the last applied day (a range filter on ``ingest_ts`` that Parquet statistics
turn into row-group skipping) reduces them to mergeable sums and counts per
(arrival day, category, order_date). Consecutive days are then merged in
blocks: a running sum per key over arrival days, seeded with the stored
totals, yields every day's version in one job, each written to its own
partition. The versions hold one row per key touched per day, so they are
bounded by categories x days x the spread of arrival delays, never by the
number of lines.

Copies of an order item share every column, arrival time included, so they
always fall into the same increment, where they are reduced to one line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from replenish.config import ORDER_TS_LAYOUT
from replenish.operators.demand import order_items
from replenish.streaming.partials import KEYS, MEASURES, PARTIALS, daily_from_partials, line_partials_by

_EPOCH = dt.date(1970, 1, 1)
VERSIONS = StructType([*PARTIALS.fields, StructField("increment", DateType())])


def arrival_day(ts: str = "ingest_ts") -> F.Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def applied_increments(spark: SparkSession, state_dir: str) -> list[dt.date]:
    """Increments recorded as applied, oldest first."""
    jvm = spark.sparkContext._jvm
    p, fs = _hadoop(spark, f"{state_dir}/log")
    if not fs.exists(p):
        return []
    days: set[dt.date] = set()
    for st in fs.listStatus(p):
        if not st.getPath().getName().endswith(".done"):
            continue
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(st.getPath()), "UTF-8"))
        try:
            line = reader.readLine()
            while line is not None:
                if line.strip():
                    days.add(dt.date.fromisoformat(line.strip()))
                line = reader.readLine()
        finally:
            reader.close()
    return sorted(days)


def _record(spark: SparkSession, state_dir: str, days: list[dt.date]) -> None:
    """Commit a block: a file naming its days, written under a temporary name, then renamed."""
    jvm = spark.sparkContext._jvm
    name = days[-1].isoformat()
    tmp, fs = _hadoop(spark, f"{state_dir}/log/.{name}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray("\n".join(d.isoformat() for d in days).encode()))
    out.close()
    fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{state_dir}/log/{name}.done"))


def _versions(spark: SparkSession, state_dir: str, upto: dt.date | None) -> DataFrame:
    if upto is None:
        return spark.createDataFrame([], VERSIONS)
    # Committed days have versions; if they can't be read, going on would build on nothing.
    v = spark.read.parquet(f"{state_dir}/versions").select(*[f.name for f in VERSIONS.fields])
    return v.where(F.col("increment") <= F.lit(upto))


def stored_totals(spark: SparkSession, state_dir: str, upto: dt.date | None) -> DataFrame:
    """Sums and counts per key as of increment ``upto``: the latest version of each key."""
    v = _versions(spark, state_dir, upto)
    latest = v.groupBy(*KEYS).agg(F.max_by(F.struct(*MEASURES), F.col("increment")).alias("t"))
    return latest.select(*KEYS, *[F.col(f"t.{m}").alias(m) for m in MEASURES])


def staged_partials(raw: DataFrame, after: dt.date | None, layout: str = ORDER_TS_LAYOUT) -> DataFrame:
    """Sums and counts per (arrival day, category, order_date) of every day after ``after``."""
    lines = raw
    if after is not None:
        start = ((after - _EPOCH).days + 1) * 86_400_000_000
        lines = raw.where(F.col("ingest_ts") >= F.timestamp_micros(F.lit(start)))
    items = order_items(lines, layout, extra=("ingest_ts",)).withColumn("increment", arrival_day())
    return line_partials_by(items, "increment")


def apply_increments(spark: SparkSession, raw: DataFrame, state_dir: str,
                     max_increments: int | None = None, block: int = 366,
                     layout: str = ORDER_TS_LAYOUT, today: dt.date | None = None) -> int:
    """Apply pending arrival days in order, stopping after ``max_increments``; returns how many ran.

    Only days before ``today`` (by default the current UTC date) are applied:
    more lines may still arrive on a day that has not ended.

    ``block`` days are merged per job; ``block=1`` writes and commits one day per job. Within
    a run the current totals are carried forward from block to block through a
    reliable checkpoint in the shared checkpoint folder, which also keeps the
    plan from growing with the number of blocks.
    """
    done = applied_increments(spark, state_dir)
    last = done[-1] if done else None
    staged = staged_partials(raw, last, layout).persist()
    totals = stored_totals(spark, state_dir, last).persist()
    held = [staged, totals]
    try:
        pending = [r[0] for r in staged.select("increment").distinct().orderBy("increment").collect()]
        today = today or dt.datetime.now(dt.timezone.utc).date()
        pending = [day for day in pending if day < today]
        if max_increments is not None:
            pending = pending[:max_increments]
        w = Window.partitionBy(*KEYS).orderBy(F.col("increment").asc_nulls_first()).rowsBetween(
            Window.unboundedPreceding, 0
        )
        for i in range(0, len(pending), block):
            days = pending[i:i + block]
            in_block = F.col("increment").between(F.lit(days[0]), F.lit(days[-1]))
            part = staged.where(in_block)
            touched = part.select(*KEYS).distinct()
            seed = totals.join(touched, list(KEYS), "left_semi").withColumn(
                "increment", F.lit(None).cast("date")
            )
            running = seed.unionByName(part).select(
                *KEYS, *[F.sum(m).over(w).alias(m) for m in MEASURES], "increment"
            ).where(in_block).persist()
            held.append(running)
            running.write.mode("overwrite").parquet(f"{state_dir}/versions/block={days[0].isoformat()}")
            _record(spark, state_dir, days)
            last = days[-1]
            newest = running.groupBy(*KEYS).agg(
                F.max_by(F.struct(*MEASURES), F.col("increment")).alias("t")
            ).select(*KEYS, *[F.col(f"t.{m}").alias(m) for m in MEASURES])
            totals = totals.join(touched, list(KEYS), "left_anti").unionByName(newest)
            totals = totals.checkpoint()
    finally:
        for df in held:
            df.unpersist()
    return len(pending)


def stored_daily_demand(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored table after the last applied increment, as daily demand."""
    done = applied_increments(spark, state_dir)
    return daily_from_partials(stored_totals(spark, state_dir, done[-1] if done else None))
