"""Line-level checks of the raw export, producing a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.config import ORDER_TS_LAYOUT
from replenish.functions.dates import parse_timestamp_ntz

REASONS = (
    "missing_order_ts", "bad_order_ts", "missing_category", "category_mismatch",
    "nonpositive_quantity", "repeated_delivery",
)


def quarantine(raw: DataFrame, categories: DataFrame, layout: str = ORDER_TS_LAYOUT) -> DataFrame:
    """One row per (order_item_id, reason) for every rule some row with that id breaks.

    Rows sharing an id are copies, so grouping by the id and the checked columns
    reduces the export to one row per id with its copy count (a hash aggregate
    with map-side partial counts, so a heavily repeated id collapses before the
    shuffle); the rules then run on that row. The catalog join is left to the planner, which broadcasts the
    catalog when it is small. ``raw_value`` is the offending text, or NULL.
    """
    per_id = raw.groupBy("order_item_id", "order_ts", "category_name", "category_id", "quantity").agg(
        F.count(F.lit(1)).alias("copies")
    )
    cat = categories.select("category_id", F.col("category_name").alias("__catalog_name"))
    j = per_id.join(cat, "category_id", "left")
    ts = F.col("order_ts")
    name = F.col("category_name")
    q = F.col("quantity")
    checks = [
        (ts.isNull(), F.lit("missing_order_ts"), F.lit(None).cast("string")),
        (ts.isNotNull() & parse_timestamp_ntz(ts, layout).isNull(), F.lit("bad_order_ts"), ts),
        (name.isNull(), F.lit("missing_category"), F.lit(None).cast("string")),
        (name.isNotNull() & ~name.eqNullSafe(F.col("__catalog_name")),
         F.lit("category_mismatch"), name),
        (q <= 0, F.lit("nonpositive_quantity"), q.cast("string")),
        (F.col("copies") > 1, F.lit("repeated_delivery"), F.lit(None).cast("string")),
    ]
    found = F.filter(
        F.array(*[
            F.when(cond, F.struct(reason.alias("reason"), value.alias("raw_value")))
            for cond, reason, value in checks
        ]),
        lambda x: x.isNotNull(),
    )
    return j.select("order_item_id", "copies", F.explode(found).alias("r")).select(
        "order_item_id", "r.reason", "copies", "r.raw_value"
    )


def reason_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
