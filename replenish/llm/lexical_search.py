"""Ranked lexical search: the documents that score highest for each of a set of query texts.

A document is a vector of term impacts, and its score for a query is the sum of
the impacts of the query's terms. Vectors are stored by falling length, in
buckets. By the Cauchy-Schwarz inequality a bucket of short vectors can't reach
the scores found so far, and is not read. Inside a bucket, the coordinates of a
query's weightiest terms are summed first, and a bound on the others leaves few
documents, whose scores are then added up exactly in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replenish.llm.frames import documents, stored
from replenish.llm.text_arrays import LOWER, byte_class, chunks, word_spans

#: Letters, digits, and every byte beyond ASCII.
IN_TERM = byte_class((48, 57), (65, 90), (97, 122), (128, 255))
#: Queries are answered in blocks with so many terms in all, or of one longer query.
BLOCK_TERMS = 200_000
#: Documents in a bucket.
BUCKET = 4096
#: The share of documents, those with the longest vectors, that gives the first scores to beat.
FIRST_SHARE = 1 / 50
#: Added to bounds, as a share, against rounding in floating-point arithmetic.
SLACK = 1 + 1e-9


def terms_of(texts: pa.Array) -> list[list[str]]:
    """The distinct terms of each text: runs of letters, digits and other non-ASCII characters, with A to Z in lower case."""
    found = []
    for rows, data, offsets in chunks(pa.RecordBatch.from_arrays([texts], names=["text"])):
        starts, ends, docs = word_spans(data, offsets, IN_TERM)
        text = LOWER[data].tobytes()
        own: list[dict[str, None]] = [{} for _ in range(len(rows))]
        for start, end, doc in zip(starts.tolist(), ends.tolist(), docs.tolist()):
            own[doc][text[start:end].decode()] = None
        found += [list(x) for x in own]
    return found


def query_blocks(queries: DataFrame) -> Iterator[dict[int, list[str]]]:
    """The queries (item_id, text) in blocks of item_id and distinct terms; rows with the same id are one query."""
    merged = queries.where("item_id is not null").groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    block: dict[int, list[str]] = {}
    held = 0
    for row in merged.toLocalIterator():
        terms = terms_of(pa.array([row["text"]], pa.string()))[0]
        if held and held + len(terms) > BLOCK_TERMS:
            yield block
            block, held = {}, 0
        if terms:
            block[row["item_id"]] = terms
            held += len(terms)
    if block:
        yield block


def count_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """doc_id, n (all terms of the text, with repeats), and the places in `vocabulary` (terms) and numbers (counts) of those it lists."""
    values = pa.array(vocabulary, pa.string()).cast(pa.binary())
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                n = len(offsets) - 1
                starts, ends, docs_of = word_spans(data, offsets, IN_TERM)
                # Terms and what lies between them, alternately, so that the text needn't be copied.
                bounds = np.column_stack([starts, ends]).ravel().astype(np.int32)
                pieces = pa.Array.from_buffers(pa.binary(), max(len(bounds) - 1, 0), [None, pa.py_buffer(bounds), pa.py_buffer(LOWER[data])])
                places = pc.fill_null(pc.index_in(pieces, value_set=values), -1).to_numpy(zero_copy_only=False)[::2]
                known = places >= 0
                keys, counts = np.unique(docs_of[known] * size + places[known], return_counts=True)
                cuts = pa.array(np.searchsorted(keys, np.arange(n + 1) * size), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for x in (keys % max(size, 1), counts)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.bincount(docs_of, minlength=n)), *lists], names=["doc_id", "n", "terms", "counts"]
                )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def _flat(batch: pa.RecordBatch, *columns: str) -> tuple[np.ndarray, ...]:
    """The row numbers of a batch's list entries, and the entries of each of the columns."""
    sizes = pc.list_value_length(batch.column(columns[0])).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.repeat(np.arange(len(batch)), sizes), *(batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)


def impact_vectors(counted: DataFrame, vocabulary_size: int) -> DataFrame:
    """doc_id, length, terms and impacts of the documents that have any impact, by falling length.

    An impact is the term's weight, floor(1000 ln((2 N + 2) / (2 df + 1))), times
    its saturated count, 10^9 tf div (1000 tf + 8 m), where m grows with the
    document from 10 by 90 for each average length. N counts documents with terms.
    """
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    n_docs, n_terms = total["docs"], max(total["terms"], 1)
    weights = np.zeros(vocabulary_size, dtype=np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, terms, counts = _flat(batch, "terms", "counts")
            m = 10 + (90 * batch.column("n").to_numpy(zero_copy_only=False) * n_docs) // n_terms
            impacts = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * m[of]))
            length = np.sqrt(np.bincount(of, weights=impacts.astype(float) ** 2, minlength=len(batch)))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(batch) + 1)), pa.int32()), pa.array(impacts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(length), batch.column("terms"), lists], names=["doc_id", "length", "terms", "impacts"]
            )

    vectors = counted.where("doc_id is not null and size(terms) > 0").mapInArrow(weigh, "doc_id long, length double, terms array<int>, impacts array<long>")
    # The id keeps the many copies of one document, which are equally long, from meeting in one task.
    return vectors.where("length > 0").repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"), "doc_id")


class Bucket:
    """Impact vectors of similar length, by document and by term."""

    def __init__(self, rows: pa.RecordBatch, vocabulary_size: int):
        self.ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
        self.length = rows.column("length").to_numpy(zero_copy_only=False)
        self.of, self.terms, self.impacts = _flat(rows, "terms", "impacts")
        order = np.argsort(self.terms, kind="stable")
        self.docs_by_term, self.impacts_by_term = self.of[order], self.impacts[order].astype(float)
        self.begin = np.searchsorted(self.terms[order], np.arange(vocabulary_size + 1))
        self.most = np.zeros(vocabulary_size)
        np.maximum.at(self.most, self.terms, self.impacts)

    def scores(self, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the documents that score `least` or more for the terms in `query`, and of no others above it."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.ids) or self.length.max() * math.sqrt(len(query)) * SLACK < least:
            return none
        query = query[np.argsort(-self.most[query], kind="stable")]
        rest = np.append(np.cumsum(self.most[query][::-1])[::-1], 0.0)
        if rest[0] * SLACK < max(least, 1.0):
            return none
        # So many coordinates are summed that the others can't reach the score alone; each survivor has one of these.
        focus = int(np.argmax(rest * SLACK < max(least, 1.0)))
        spans = [slice(self.begin[t], self.begin[t + 1]) for t in query[:focus]]
        docs = np.concatenate([self.docs_by_term[s] for s in spans])
        values = np.concatenate([self.impacts_by_term[s] for s in spans])
        partial = np.bincount(docs, weights=values, minlength=len(self.ids))
        squares = np.bincount(docs, weights=values**2, minlength=len(self.ids))
        left = np.sqrt(np.maximum(self.length**2 * SLACK - squares, 0.0) * (len(query) - focus))
        near = (partial > 0) & ((partial + np.minimum(left, rest[focus])) * SLACK >= least)
        wanted = np.zeros(len(self.most), dtype=bool)
        wanted[query] = True
        inside = np.flatnonzero(near[self.of] & wanted[self.terms])
        sums = np.concatenate([[0], np.cumsum(self.impacts[inside])])
        ends = np.searchsorted(self.of[inside], np.arange(len(self.ids) + 1))
        exact = sums[ends[1:]] - sums[ends[:-1]]
        found = np.flatnonzero(near & (exact >= max(least, 1)))
        return self.ids[found], exact[found]


def _best(vectors: DataFrame, queries: dict[int, np.ndarray], least: dict[int, int], vocabulary_size: int, k: int) -> DataFrame:
    """item_id, rank, doc_id and score of each query's `k` best among `vectors` that score `least` or more."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = {item: (none, none) for item in queries}
        to_beat = dict(least)
        for batch in batches:
            for at in range(0, len(batch), BUCKET):
                bucket = Bucket(batch.slice(at, BUCKET), vocabulary_size)
                for item, query in queries.items():
                    found, scores = bucket.scores(query, to_beat.get(item, 0))
                    if len(found):
                        ids, scores = (np.concatenate(x) for x in zip(best[item], (found, scores)))
                        order = np.lexsort((ids, -scores))[:k]
                        best[item] = ids[order], scores[order]
                        if len(order) == k:
                            to_beat[item] = int(scores[order[-1]])
        for item, (ids, scores) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"])

    found = vectors.mapInArrow(search, "item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the `k` documents that score highest for each query, all if fewer.

    `docs` has doc_id and text, `queries` item_id and text. Only scores above 0
    count, and ties go to the smaller doc_id. A null text has no terms. Rows of
    `queries` with the same id are one query; each row of `docs` is a document of
    its own, but one without an id is never named. Every row counts towards the
    weights. Further columns are ignored.
    """
    results = []
    for block in query_blocks(queries):
        vocabulary = sorted({t for terms in block.values() for t in terms})
        number = {t: place for place, t in enumerate(vocabulary)}
        numbered = {item: np.array([number[t] for t in terms]) for item, terms in block.items()}
        counted = stored(count_terms(docs, vocabulary), "lexical-search")
        vectors = stored(impact_vectors(counted, len(vocabulary)), "lexical-search")
        cut = vectors.select(F.percentile_approx("length", 1 - FIRST_SHARE)).first()[0] or 0.0
        first = stored(_best(vectors.where(F.col("length") >= cut), numbered, {}, len(vocabulary), k), "lexical-search")
        least = {r["item_id"]: r["score"] for r in first.where(F.col("rank") == k).collect()}
        # No query can gain from a vector that is shorter than this; the scan skips the files' blocks below it.
        shortest = min(least.get(item, 0) / math.sqrt(len(terms)) for item, terms in numbered.items()) / SLACK**2
        others = _best(vectors.where((F.col("length") < cut) & (F.col("length") >= shortest)), numbered, least, len(vocabulary), k)
        place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
        results.append(first.union(others).withColumn("rank", place).where(F.col("rank") <= k))
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out


def search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return search(documents(spark, data_dir), documents(spark, data_dir, "benchmark"))
