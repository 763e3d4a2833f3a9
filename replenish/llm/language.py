"""Language identification with error-correcting output codes.

Each language has a binary codeword. For each bit, a linear classifier over
hashed character n-grams predicts its value, and the language whose codeword
loses least, with every bit weighted by how well its classifier does, is
chosen. A close second marks the text as ambiguous.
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
from replenish.llm.text_arrays import LOWER, byte_class, chunks

BUCKETS = 1024
UNDETERMINED = "und"
#: Keeps ASCII letters in lower case and all bytes of other characters; the rest becomes a space.
FOLDED = np.where(byte_class((65, 90), (97, 122), (128, 255)), LOWER, 32).astype(np.uint8)


def ngram_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, the square roots of the shares of its hashed pairs and triples of bytes."""
    n = len(offsets) - 1
    text = FOLDED[data].astype(np.uint32)
    if len(text) > 1:  # upper case of accented Latin letters
        accented = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97)
        text[1:][accented] += 32
    doc = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.zeros((n, BUCKETS))
    for size in (2, 3):
        if len(text) >= size:
            last = len(text) - size + 1
            code = np.full(last, size, dtype=np.uint32)
            for k in range(size):
                code = (code << np.uint32(8)) | text[k : k + last]
            bucket = (code * np.uint32(2654435761)) >> np.uint32(22)
            whole = doc[:last] == doc[size - 1 :]
            counts += np.bincount(doc[:last][whole] * BUCKETS + bucket[whole], minlength=n * BUCKETS).reshape(n, BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def codewords(n: int, bits: int = 31, seed: int = 3) -> np.ndarray:
    """`n` words of +1 and -1 that differ in many places: the best of many draws, one after another."""
    rng = np.random.default_rng(seed)
    chosen = np.zeros((0, bits))
    for _ in range(n):
        draws = rng.choice([-1.0, 1.0], size=(2000, bits))
        worst = (draws @ chosen.T).max(axis=1) if len(chosen) else np.abs(draws.sum(axis=1))
        chosen = np.vstack([chosen, draws[worst.argmin()]])
    return chosen


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The chosen language of each text, its probability, and the lead over the second."""
        bits = np.clip(shares @ self.weights, -1.5, 1.5)
        loss = ((1 - bits[:, None, :] * self.codes[None]) ** 2 * self.trust).sum(axis=2) / self.trust.sum()
        chance = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        chance /= chance.sum(axis=1, keepdims=True)
        ranked = np.sort(chance, axis=1)
        return chance.argmax(axis=1), ranked[:, -1], ranked[:, -1] - (ranked[:, -2] if len(self.languages) > 1 else 0)


def fit_languages(docs: DataFrame, per_language: int = 3000, penalty: float = 1e-3) -> LanguageModel | None:
    """Learns from `text` and `lang`; None if no row has both.

    Of a language with more than `per_language` rows, about that many are used, picked by a hash of their id.
    """
    known = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    codes = codewords(len(languages))
    chance = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.where(draw < chance[F.col("lang")]).select("text", F.col("lang")).repartition(8).persist()
    place = {lang: k for k, lang in enumerate(languages)}

    def matrices(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        parts = [ngram_shares(data, offsets) for _, data, offsets in chunks(pa.RecordBatch.from_pandas(batch[["text"]]))]
        return np.vstack(parts or [np.zeros((0, BUCKETS))]), codes[[place[lang] for lang in batch["lang"]]]

    try:
        weights = fit_ridge(sample, matrices, penalty, BUCKETS, codes.shape[1])

        def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x, y = matrices(batch)
                yield pd.DataFrame({"bit": np.tile(np.arange(y.shape[1]), len(y)), "wrong": ((x @ weights) * y <= 0).ravel().astype(float)})

        wrong = sample.mapInPandas(errors, "bit int, wrong double").groupBy("bit").agg(F.avg("wrong").alias("wrong")).toPandas()
        rate = np.clip(wrong.sort_values("bit")["wrong"].to_numpy(), 1e-3, 0.499)
        return LanguageModel(languages, codes, weights, np.log((1 - rate) / rate))
    finally:
        sample.unpersist()


def has_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    ascii_letters = np.concatenate([[0], np.cumsum(byte_class((65, 90), (97, 122))[data])])
    found = np.diff(ascii_letters[offsets]) > 0
    for k in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[k] = any(c.isalpha() for c in data[offsets[k] : offsets[k + 1]].tobytes().decode("utf-8", "replace"))
    return found


def identify(docs: DataFrame, model: LanguageModel | None, least_lead: float = 0.2) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous for every row of `docs`, from its whole text alone.

    A text that is null or has no letters, or any text without a model, is `und` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                known = has_letters(data, offsets) & (model is not None)
                best, score, lead = (
                    model.decode(ngram_shares(data, offsets)) if model else (np.zeros(len(known), int), np.zeros(len(known)), np.zeros(len(known)))
                )
                names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)]
                columns = [rows.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(~known | (lead < least_lead))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")


def identify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts the language of every document with a model of the documents outside the held-out fold (remainder 1)."""
    docs = documents(spark, data_dir)
    found = identify(docs, fit_languages(docs.where(fold("doc_id") != 1)))
    return found.select("doc_id", (fold("doc_id") == 1).alias("held_out"), "lang_pred", "score", "ambiguous")
