"""Small DataFrame helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.plans.workspace import run_dir, table_path, write_parquet


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Writes `df` to the shared folder and reads it back, so that a lost executor costs no recomputation."""
    return write_parquet(df, run_dir(df.sparkSession, job))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Marks a side of a join for broadcast if it has at most `max_rows` rows, and leaves it to the planner if more."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def fold(doc_id: Column | str, folds: int = 3) -> Column:
    """A fixed fold of each document, from 0, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds
