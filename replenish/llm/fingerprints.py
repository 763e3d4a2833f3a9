"""Document fingerprints by I-Match over randomised lexicons.

Of each document's terms, only those of middling document frequency count: very
common ones say nothing, and very rare ones are mostly slips. Several random
subsets of this lexicon are each reduced to one hash of the document's distinct
terms in it. A small edit changes some of the hashes, and a different document
changes all of them.

A subset catches about one term of a document of any length: longer documents use
thinner subsets, in steps of two. Each fingerprint holds two neighbouring steps,
so that documents of slightly different length still have one in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.text_arrays import LOWER, SpanHasher, byte_class, chunks, mix, word_spans

#: Letters, digits, and every byte beyond ASCII.
IN_TERM = byte_class((48, 57), (65, 90), (97, 122), (128, 255))
#: A term counts if its share of all documents lies in this band: an inverse document frequency from 3 to 6.9.
#: The lexicon has at most 1000 times as many terms as a document has distinct ones on average.
LEAST_SHARE, MOST_SHARE = 1 / 1000, 1 / 20
#: A document with fewer terms in the band is told by all its terms.
FEW_TERMS = 8
SUBSETS = 24
#: One odd multiplier for each subset; the high bits of a term's product decide whether the term is in it.
MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 63, SUBSETS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
HEX = 8


def _distinct_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document number of each document's distinct terms, in order of document and hash."""
    starts, ends, docs = word_spans(data, offsets, IN_TERM)
    values = SpanHasher(LOWER[data])(starts, ends)
    order = np.lexsort((values, docs))
    values, docs = values[order], docs[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (docs[1:] != docs[:-1])
    return values[new], docs[new]


def fit_lexicon(docs: DataFrame) -> np.ndarray:
    """Hashes, in ascending order, of the terms that at least two documents and a middling share of all have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in chunks(batch):
                terms, n = np.unique(_distinct_terms(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], names=["term", "n"])

    total = docs.count()
    known = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    kept = known.where((F.col("n") >= max(2, LEAST_SHARE * total)) & (F.col("n") <= max(2, MOST_SHARE * total)))
    return np.sort(kept.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def fingerprint_texts(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> list[str]:
    """The fingerprint of each text: its step (two hex digits), then one hash per subset for this step and the next.

    A hash of zeros stands for a subset without any of the text's terms.
    """
    n = len(offsets) - 1
    terms, of = _distinct_terms(data, offsets)
    known = np.zeros(len(terms), dtype=bool)
    if len(lexicon):
        known = lexicon[np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)] == terms
    in_band = np.bincount(of[known], minlength=n)
    kept = known | (in_band < FEW_TERMS)[of]
    terms, of = terms[kept], of[kept]
    # A text without any term is told by all its bytes.
    bare = np.flatnonzero(np.bincount(of, minlength=n) == 0)
    terms = np.concatenate([terms, SpanHasher(data)(offsets[bare], offsets[bare + 1])])
    of = np.concatenate([of, bare])
    order = np.argsort(of, kind="stable")
    terms, of = mix(terms[order] + np.uint64(1)), of[order]
    step = np.floor(np.log2(np.bincount(of, minlength=n))).astype(np.int64)

    hashes = np.zeros((n, 2, SUBSETS), dtype=np.uint32)
    highest = np.uint64(0xFFFFFFFFFFFFFFFF)
    for subset, multiplier in enumerate(MULTIPLIERS):
        place = terms * multiplier
        for thinner in (0, 1):
            inside = np.flatnonzero(place <= (highest >> (step + thinner).astype(np.uint64))[of])
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(place[inside]), dtype=np.uint64)])
            ends = np.searchsorted(of[inside], np.arange(n + 1))
            found = np.maximum(mix(sums[ends[1:]] - sums[ends[:-1]]) >> np.uint64(32), 1)
            hashes[:, thinner, subset] = np.where(ends[1:] > ends[:-1], found, 0)
    digits = hashes.astype(">u4").tobytes().hex()
    width = 2 * SUBSETS * HEX
    return [f"{s:02x}{digits[k * width : (k + 1) * width]}" for k, s in enumerate(step.tolist())]


def add_fingerprints(docs: DataFrame, lexicon: np.ndarray, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The rows of `docs`, with all their columns, and the fingerprint of the column `text` in a column `name`.

    Equal texts have equal fingerprints, whatever their row; a null text counts as
    an empty one. A column that is called `name` already is replaced.
    """
    rows = docs.drop(name)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, text):
                prints = pa.array(fingerprint_texts(data, offsets, lexicon), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, prints], names=[*part.schema.names, name])

    return rows.mapInArrow(measure, rows.withColumn(name, F.lit("")).schema)


def alike(one: pd.Series, other: pd.Series) -> pd.Series:
    """The estimated share of terms that two documents have in common (0 to 1), from their fingerprints.

    It is 1 for equal fingerprints, and 0 where the numbers of terms differ by a factor of four or more.
    """
    if not len(one):
        return pd.Series([], dtype=float)
    parts = [np.array(s.to_list(), dtype=f"S{2 + 2 * SUBSETS * HEX}") for s in (one, other)]
    steps = [np.array([int(x[:2], 16) for x in s]) for s in (one, other)]
    hashes = [np.frombuffer(p.tobytes(), dtype=np.uint8).reshape(len(p), -1)[:, 2:].copy().view(f"S{HEX}").reshape(len(p), 2, SUBSETS) for p in parts]
    empty = np.bytes_(b"0" * HEX)
    same, filled = np.zeros(len(one)), np.zeros(len(one))
    for a in (0, 1):
        for b in (0, 1):
            shared = (steps[0] + a == steps[1] + b)[:, None]
            x, y = hashes[0][:, a], hashes[1][:, b]
            filled += (shared & ((x != empty) | (y != empty))).sum(axis=1)
            same += (shared & (x == y) & (x != empty)).sum(axis=1)
    share = same / np.maximum(filled, 1)
    return pd.Series(np.where(parts[0] == parts[1], 1.0, 2 * share / (1 + share)))


def likeness(one: str, other: str) -> Column:
    """`alike` for two columns of fingerprints."""
    return F.pandas_udf(alike, "double")(one, other)
