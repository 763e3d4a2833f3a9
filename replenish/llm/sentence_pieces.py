"""SentencePiece encoding and decoding of whole documents."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from replenish.llm.frames import documents
from replenish.llm.pieces import Vocabulary
from replenish.llm.text_arrays import chunks

CHANGES = pa.list_(pa.struct([("first", pa.int32()), ("count", pa.int32()), ("token_ids", pa.list_(pa.int32()))]))
OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("changes", CHANGES)]))
ENCODED = (
    "doc_id long, token_ids array<int>, score double, decodes boolean, "
    "alternatives array<struct<score: double, changes: array<struct<first: int, count: int, token_ids: array<int>>>>>"
)


def read_pieces(name: str = "piece_bpe_32k.model", folder: str | None = None) -> list[tuple[str, float]]:
    """Pieces and scores of a model file; the folder defaults to the one that TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return [(model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())]


def encode(docs: DataFrame, pieces: list[tuple[str, float]], n_best: int = 3) -> DataFrame:
    """doc_id and the best segmentation of the whole text of every row of `docs` (doc_id, text).

    `score` is the sum of the scores of its pieces. `alternatives` are the next
    best ones, up to `n_best` in all, as changes: so many pieces from `first` on
    give way to others. `decodes` says that the pieces spell the text exactly.
    A null text is empty and has no pieces. No space is put before a text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                ids, ends, score, others = vocabulary.segment(data, offsets, n_best)
                back = vocabulary.decode(ids)
                wrong = np.concatenate([[0], np.cumsum(back != data)]) if len(back) == len(data) else offsets * 0 + np.arange(len(offsets))
                same = np.diff(wrong[offsets] if len(back) == len(data) else wrong) == 0
                changes = [
                    [{"score": s, "changes": [dict(zip(("first", "count", "token_ids"), c)) for c in changed]} for s, changed in found]
                    for found in others or [[]] * len(score)
                ]
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                columns = [rows.column("doc_id"), tokens, pa.array(score), pa.array(same), pa.array(changes, OTHERS)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "token_ids", "score", "decodes", "alternatives"])

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)


def decode(encoded: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """doc_id and the text that the pieces of every row of `encoded` (doc_id, token_ids) spell; null for null."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            texts = [None if x is None else vocabulary.decode(np.array(x, dtype=np.int64)).tobytes().decode() for x in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best segmentations of every document."""
    return encode(documents(spark, data_dir), read_pieces())
