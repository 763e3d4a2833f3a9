"""Quality classifier: how likely a text would be marked as good, from statistics of the whole text.

Random Fourier features approximate a Gaussian kernel over a dozen statistics
per document. Partition-summed normal equations fit a ridge score to the labels,
and an isotonic fit turns the score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.frames import documents, fold
from replenish.llm.ridge import fit_ridge
from replenish.llm.text_arrays import LOWER, NOT_SPACE, SpanHasher, byte_class, chunks, word_spans

FEATURES = 400
BINS = 1000
LETTER_CASES = byte_class((65, 90)), byte_class((97, 122))
DIGIT, BREAK = byte_class((48, 57)), byte_class((10, 10))
MARK = byte_class((33, 47), (58, 64), (91, 96), (123, 126))
USUAL_MARK = byte_class((39, 39), (44, 44), (46, 46), (34, 34), (40, 41), (45, 45))


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text: length, words and their repetition, and shares of kinds of characters."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    share = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets]) / size
    starts, ends, docs = word_spans(data, offsets, NOT_SPACE)
    words = np.maximum(np.bincount(docs, minlength=n), 1)
    hashes = SpanHasher(LOWER[data])(starts, ends)

    def distinct(values: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, its number of distinct values, and how often the commonest occurs."""
        order = np.lexsort((values, of))
        values, of = values[order], of[order]
        new = np.ones(len(values), dtype=bool)
        new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
        first = np.flatnonzero(new)
        most = np.zeros(n)
        np.maximum.at(most, of[first], np.diff(np.append(first, len(values))))
        return np.bincount(of[first], minlength=n), most

    kinds, most = distinct(hashes, docs)
    same = docs[1:] == docs[:-1]
    pairs, _ = distinct(hashes[1:] * np.uint64(3) + hashes[:-1], docs[1:])
    inner = np.bincount(docs[1:][same], minlength=n)
    marked = np.bincount(docs, weights=(MARK & ~USUAL_MARK)[data[ends - 1]], minlength=n) if len(ends) else np.zeros(n)
    return np.column_stack([
        np.log1p(np.diff(offsets)), np.log1p(words), np.log(size / words),
        kinds / np.sqrt(words), kinds / words, most / words, np.minimum(pairs / np.maximum(inner, 1), 1),
        share(LETTER_CASES[0]), share(LETTER_CASES[1]), share(DIGIT), share(MARK), share(MARK & ~USUAL_MARK),
        np.sqrt(share(BREAK)), marked / words,
    ])


@dataclass
class QualityModel:
    """Centre and scale of the statistics, the random features, their weights, and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray, seed: int = 7, width: float = 4.0) -> np.ndarray:
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(stats.shape[1], FEATURES)) / width
        shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((stats - self.centre) / self.scale, -8, 8)
        return np.hstack([np.cos(scaled @ directions + shifts) * np.sqrt(2 / FEATURES), np.full((len(stats), 1), 0.1)])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights[:, 0], -0.5, 1.5)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.chances)


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text, in one pass that moves no text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                stats = statistics(data, offsets)
                values = pa.ListArray.from_arrays(pa.array(np.arange(len(stats) + 1) * stats.shape[1], pa.int32()), pa.array(stats.ravel()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), values], names=["doc_id", "stats"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, stats array<double>")


def isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing means closest to `sums / counts` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for total, count in zip(sums, counts):
        blocks.append([total, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, count, width = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + count, blocks[-1][2] + width]
    return np.repeat([total / count for total, count, _ in blocks], [int(width) for *_, width in blocks])


def fit_quality(docs: DataFrame, labels: DataFrame, penalty: float = 1e-6) -> QualityModel:
    """Learns from the rows of `docs` that `labels` (doc_id, quality) marks 0 or 1, whatever their number.

    Without any such row every text scores 0.5.
    """
    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = document_statistics(docs).join(marked, "doc_id").select("stats", "quality").persist()
    try:
        size = len(statistics(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0])
        moments = rows.select(*(F.struct(F.avg(F.get("stats", F.lit(k))), F.stddev_pop(F.get("stats", F.lit(k)))) for k in range(size))).first()
        if moments[0][0] is None:
            return QualityModel(np.zeros(size), np.ones(size), np.zeros((FEATURES + 1, 1)), np.array([0.0]), np.array([0.5]))
        centre, scale = (np.array([m[k] for m in moments]) for k in (0, 1))
        model = QualityModel(centre, np.maximum(scale, 1e-6), np.zeros((FEATURES + 1, 1)), np.array([0.0]), np.array([0.5]))
        stack = lambda batch: np.stack(batch["stats"].to_list())
        model.weights = fit_ridge(
            rows, lambda batch: (model.features(stack(batch)), batch[["quality"]].to_numpy(float)), penalty, FEATURES + 1, 1
        )

        def curve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"bin": np.round(model.raw(stack(batch)) * BINS).astype(int), "quality": batch["quality"]})

        bins = rows.mapInPandas(curve, "bin int, quality int").groupBy("bin").agg(F.sum("quality").alias("good"), F.count("*").alias("n"))
        bins = bins.toPandas().sort_values("bin")
        model.steps = bins["bin"].to_numpy() / BINS
        model.chances = isotonic(bins["good"].to_numpy(float), bins["n"].to_numpy(float))
        return model
    finally:
        rows.unpersist()


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row of `docs`; null and empty texts are scored as texts without words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                scores = pa.array(model.score(statistics(data, offsets)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), scores], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of `docs`, with all their columns, that score `least` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                yield rows.filter(pa.array(model.score(statistics(data, offsets)) >= least))

    return docs.mapInArrow(keep, docs.schema)


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document with a model of the labels outside the held-out fold (remainder 1)."""
    docs = documents(spark, data_dir)
    model = fit_quality(docs.where(fold("doc_id") != 1), documents(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id") == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
