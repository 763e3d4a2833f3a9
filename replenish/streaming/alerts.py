"""Reorder alerts from a stream of order lines, each raised once whatever the batches or restarts.

A product's stock starts one lot above its reorder point, and every alert orders
whole lots at once. Stock is therefore known from two running figures: all units
sold so far, and the lots ordered so far, which are the most whole lots that the
units sold ever came to. Both continue from batch to batch, so a micro-batch is
handled by windows over its lines and needs no replay of earlier ones.

Tables under the output folder are keyed by batch: ``alerts``, and ``state`` with
the figures of every product after the batch. A batch reads the state of the one
before it only, and one that is repeated after a failure writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType

#: Columns of a stream of lines, whatever their channel.
LINES = StructType([
    StructField("order_item_id", LongType()), StructField("product_id", LongType()),
    StructField("quantity", LongType()), StructField("ingest_ts", TimestampType()),
])
STATE = StructType([StructField(c, LongType()) for c in ("product_id", "sold", "lots", "alerts")])
ALERTS = StructType([
    StructField("product_id", LongType()), StructField("alert_no", LongType()), StructField("alerted_at", TimestampType()),
    StructField("order_item_id", LongType()), StructField("reorder_point", DoubleType()), StructField("order_quantity", LongType()),
])
#: Repeats of a line carry its arrival time; they are recognised while the stream's clock is within this of it.
REPEATS_WITHIN = "1 day"


def lots_from_plan(plan: DataFrame) -> DataFrame:
    """product_id, reorder_point and lot (whole units) of the products whose plan has an order quantity above 0."""
    lot = F.ceil("economic_order_quantity").cast("long")
    return plan.where(F.col("economic_order_quantity") > 0).select("product_id", "reorder_point", lot.alias("lot"))


def follow_stock(lines: DataFrame, state: DataFrame, plan: DataFrame) -> DataFrame:
    """`lines` of planned products, in arrival order, with the figures after each and the alert it raises, if any.

    ``state`` has the figures before the first line; a product that it lacks starts from nothing.
    """
    known = lines.join(plan, "product_id").join(state, "product_id", "left")
    order = Window.partitionBy("product_id").orderBy("ingest_ts", "order_item_id")
    so_far, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    start = lambda c: F.coalesce(F.col(c), F.lit(0))
    steps = known.select(
        "product_id", "order_item_id", "ingest_ts", "reorder_point", "lot", start("lots").alias("lots_at_start"), start("alerts").alias("alerts_at_start"),
        (start("sold") + F.sum("quantity").over(so_far)).alias("sold"),
    )
    steps = steps.withColumn("reached", F.floor(F.col("sold") / F.col("lot")))
    steps = steps.withColumn("ordered", F.greatest("lots_at_start", F.max("reached").over(before)))
    steps = steps.withColumn("lots", F.greatest("ordered", "reached"))
    raised = (F.col("lots") > F.col("ordered")).cast("long")
    return steps.select(
        "product_id", "order_item_id", F.col("ingest_ts").alias("alerted_at"), "reorder_point", "sold", "lots",
        ((F.col("lots") - F.col("ordered")) * F.col("lot")).alias("order_quantity"),
        (F.col("alerts_at_start") + F.sum(raised).over(so_far)).alias("alert_no"),
    )


class AlertSink:
    """``foreachBatch`` handler that writes a batch's alerts and the state after it."""

    def __init__(self, plan: DataFrame, out_dir: str):
        self.plan, self.out_dir = plan, out_dir

    def _state(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], STATE)
        return spark.read.schema(STATE).parquet(f"{self.out_dir}/state/batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self._state(batch.sparkSession, batch_id - 1)
        steps = follow_stock(batch, before, self.plan).persist()
        try:
            steps.where("order_quantity > 0").select(ALERTS.names).write.mode("overwrite").parquet(f"{self.out_dir}/alerts/batch_id={batch_id}")
            # Figures only grow towards the last line, but for the units sold, which returns lower.
            newest = F.max_by("sold", F.struct("alerted_at", "order_item_id"))
            after = steps.groupBy("product_id").agg(newest.alias("sold"), F.max("lots").alias("lots"), F.max("alert_no").alias("alerts"))
            rest = before.join(after, "product_id", "left_anti")
            after.unionByName(rest).write.mode("overwrite").parquet(f"{self.out_dir}/state/batch_id={batch_id}")
        finally:
            steps.unpersist()


def start_alert_stream(lines: DataFrame, plan: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Raises alerts for ``lines`` (a stream with the columns of ``LINES``, batches in arrival order).

    ``plan`` comes from :func:`lots_from_plan`. Repeated deliveries count once.
    """
    once = lines.withWatermark("ingest_ts", REPEATS_WITHIN).dropDuplicatesWithinWatermark(["order_item_id"])
    writer = once.writeStream.foreachBatch(AlertSink(plan, out_dir)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.schema(ALERTS).parquet(f"{out_dir}/alerts").select(ALERTS.names)
