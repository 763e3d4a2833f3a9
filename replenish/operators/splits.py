"""Chronological train/test splits and the reproducible sample of rows to explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import EXPLAIN_SAMPLE_ROWS, SAMPLE_SEED, TRAIN_FRACTION


def split_global(df: DataFrame, date: str = "order_date") -> DataFrame:
    """Add ``is_train`` and one shared ``cutoff_date``.

    With n rows, the cutoff is the date at 0-based position floor(4 (n - 1) / 5)
    of all row dates sorted (a date counts once per row), in exact integer
    arithmetic. Rows on the cutoff date go to train, so the test side may be
    empty. Rows are counted per distinct date first; the running sum runs over
    distinct dates only, and the cutoff comes back as a scalar subquery.
    """
    num, den = TRAIN_FRACTION
    per_date = df.groupBy(date).agg(F.count(F.lit(1)).alias("__rows"))
    running = per_date.select(
        date,
        F.sum("__rows").over(Window.orderBy(date).rowsBetween(Window.unboundedPreceding, 0))
        .alias("__through"),
        F.sum("__rows").over(Window.partitionBy()).alias("__n"),
    )
    pos = F.expr(f"({num} * (__n - 1)) div {den}")
    cutoff = running.where(F.col("__through") > pos).agg(F.min(date).alias("c")).scalar()
    return df.select(
        "*",
        (F.col(date) <= cutoff).alias("is_train"),
        cutoff.alias("cutoff_date"),
    )


def split_per_series(df: DataFrame, category: str = "category", date: str = "order_date") -> DataFrame:
    """Add ``is_train`` and ``cutoff_date`` per series, with the same position rule.

    Each series has one row per date. A one-row series has only a train row.
    """
    num, den = TRAIN_FRACTION
    part = Window.partitionBy(category)
    ordered = part.orderBy(date)
    with_pos = df.select(
        "*",
        (F.row_number().over(ordered) - 1).alias("__pos"),
        F.count(F.lit(1)).over(part).alias("__n"),
    )
    cut = F.max(
        F.when(F.col("__pos") == F.expr(f"({num} * (__n - 1)) div {den}"), F.col(date))
    ).over(part)
    out = with_pos.withColumn("cutoff_date", cut)
    return out.select(
        *df.columns,
        (F.col(date) <= F.col("cutoff_date")).alias("is_train"),
        "cutoff_date",
    )


def sample_rows(df: DataFrame, n: int = EXPLAIN_SAMPLE_ROWS, seed: int = SAMPLE_SEED,
                keys: tuple[str, ...] = ("category", "order_date")) -> DataFrame:
    """Exactly min(n, rows) distinct rows, chosen by a seeded hash of the row key.

    The choice depends only on the key and the seed, never on partitioning or
    row order; ties of the hash fall back to the key itself. Planned as a
    per-partition top-n and a merge, so no full sort happens.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return df.orderBy(h, *keys).limit(n)
