"""A corpus for training, from raw documents to tokens.

Each stage takes the documents that the one before has kept, as a table of its
own, so a stage that fails is run again without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replenish.llm import decontaminate, jaccard_join, line_dedup, quality, sentence_pieces
from replenish.llm.frames import documents, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are likelier marked as bad than as good."""
    return quality.keep_good(docs, quality.fit_quality(docs, documents(spark, data_dir, "labels")))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes the lines that many sources share."""
    return line_dedup.remove_boilerplate(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one of each group of copies and near copies."""
    return jaccard_join.keep_one(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    return decontaminate.drop_contaminated(docs, documents(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turns the texts into pieces, with the next best segmentations for regularised training."""
    return sentence_pieces.encode(docs, sentence_pieces.read_pieces())


STAGES = [
    ("quality", keep_good_quality),
    ("shared lines", remove_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark texts", drop_benchmark_texts),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after another, on the table `documents` of `data_dir`."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
