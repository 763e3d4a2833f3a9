"""Rankings with a deterministic tie-break (smaller name in binary order wins)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int, name: str = "category",
          rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties to the smaller ``name``, ranked from 1.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of
    at most k rows per partition, so no full sort happens. The rank is then
    numbered over those k rows only.
    """
    order = [F.col(measure).desc(), F.col(name).asc()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def dense_position(df: DataFrame, name: str, out: str) -> DataFrame:
    """0-based position of each distinct ``name`` in ascending binary order.

    The window runs over distinct names only (one row per category), which is
    small however large the fact table grows.
    """
    names = df.select(name).where(F.col(name).isNotNull()).distinct()
    return names.select(
        (F.row_number().over(Window.orderBy(F.col(name).asc())) - 1).cast("int").alias(out),
        name,
    )


def rank_desc(measure: str, name: str = "category") -> Column:
    """Rank 1 = largest ``measure``; no shared ranks, ties to the smaller name."""
    return F.row_number().over(Window.orderBy(F.col(measure).desc(), F.col(name).asc())).cast("int")
