"""Aligning two models' held-out predictions and searching the blend weight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.config import BLEND_TIE_TOLERANCE, BLEND_WEIGHTS, NO_OVERLAP, OK
from replenish.functions.metrics import mape, wape


def align_predictions(tree: DataFrame, seasonal: DataFrame) -> DataFrame:
    """Inner join on (category, order_date): only rows both models scored.

    Joining on the date alone would pair one category's forecast with another's.
    """
    return tree.select("category", "order_date", "quantity", "tree_pred").join(
        seasonal.select("category", "order_date", "seasonal_pred"), ["category", "order_date"]
    )


def alignment_report(tree: DataFrame, seasonal: DataFrame) -> DataFrame:
    """Categories found on one side only, with the side that has them."""
    t = tree.select("category").distinct().withColumn("__t", F.lit(True))
    s = seasonal.select("category").distinct().withColumn("__s", F.lit(True))
    both = t.join(s, "category", "full_outer")
    return both.where(F.col("__t").isNull() | F.col("__s").isNull()).select(
        "category",
        F.when(F.col("__t").isNull(), F.lit("seasonal_only")).otherwise(F.lit("tree_only"))
        .alias("found_on"),
    )


def blend_grid(aligned: DataFrame, weights=BLEND_WEIGHTS) -> DataFrame:
    """MAPE and WAPE of w * tree + (1 - w) * seasonal for each grid weight, per category.

    Rows are exploded over the literal weights and reduced by one grouped
    aggregate with map-side partial sums.
    """
    w = F.explode(F.array(*[F.lit(float(x)) for x in weights])).alias("weight")
    exploded = aligned.select("category", "quantity", "tree_pred", "seasonal_pred", w)
    blend = F.col("weight") * F.col("tree_pred") + (F.lit(1.0) - F.col("weight")) * F.col("seasonal_pred")
    return exploded.select("category", "weight", "quantity", blend.alias("blend")).groupBy(
        "category", "weight"
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        mape("quantity", "blend").alias("mape"),
        wape("quantity", "blend").alias("wape"),
    )


def best_blend(aligned: DataFrame, grid: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category, the grid weight with the lowest WAPE beside each model's own WAPE.

    Weights within a relative 1e-9 of the minimum count as tied and the smallest
    wins. ``categories`` lists every category of either input; one without
    aligned rows, or whose errors are all NULL, gets status ``no_overlap``.
    """
    best_wape = grid.groupBy("category").agg(F.min("wape").alias("best_wape"))
    tol = F.lit(BLEND_TIE_TOLERANCE)
    best = grid.join(best_wape, "category").where(
        F.col("wape") <= F.col("best_wape") + tol * F.abs(F.col("best_wape"))
    ).groupBy("category", "best_wape").agg(F.min("weight").alias("best_weight"))
    own = aligned.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        wape("quantity", "tree_pred").alias("tree_wape"),
        wape("quantity", "seasonal_pred").alias("seasonal_wape"),
    )
    out = categories.select("category").distinct().join(own, "category", "left").join(
        best, "category", "left"
    )
    ok = F.col("best_wape").isNotNull()
    return out.select(
        "category",
        F.when(ok, F.lit(OK)).otherwise(F.lit(NO_OVERLAP)).alias("status"),
        F.when(ok, F.col("n_rows")).alias("n_rows"),
        F.when(ok, F.col("best_weight")).alias("best_weight"),
        F.when(ok, F.col("best_wape")).alias("best_wape"),
        F.when(ok, F.col("tree_wape")).alias("tree_wape"),
        F.when(ok, F.col("seasonal_wape")).alias("seasonal_wape"),
    )


def categories_of(*frames: DataFrame) -> DataFrame:
    out = None
    for f in frames:
        c = f.select("category")
        out = c if out is None else out.unionByName(c)
    return out.distinct()
