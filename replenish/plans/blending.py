"""Blend jobs on stand-in predictions: alignment, weight grid and best weight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replenish.operators import blend
from replenish.plans.features import stand_in_predictions
from replenish.plans.workspace import run_dir, write_parquet


def align_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned stand-in predictions; categories found on one side only are written beside them."""
    tree, seasonal = stand_in_predictions(spark, data_dir)
    write_parquet(blend.alignment_report(tree, seasonal), f"{run_dir(spark, 'align')}/one_sided")
    return blend.align_predictions(tree, seasonal)


def blend_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tree, seasonal = stand_in_predictions(spark, data_dir)
    return blend.blend_grid(blend.align_predictions(tree, seasonal))


def best_blend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tree, seasonal = stand_in_predictions(spark, data_dir)
    aligned = blend.align_predictions(tree, seasonal)
    return blend.best_blend(aligned, blend.blend_grid(aligned), blend.categories_of(tree, seasonal))
