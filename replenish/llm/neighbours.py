"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a bounded sample is cut into parts of equal size that
keep neighbours together. A small classifier learns the cut, files every vector
under its most probable part, and sends each query to the several most probable
ones, where the distances are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.frames import documents, stored

#: Vectors compared at once in one task: so many of a part, and so many queries.
BLOCK = 4000


def nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of the `k` nearest vectors of each query; ties go to the first."""
    k = min(k, len(vectors))
    places, distances = np.zeros((len(queries), k), dtype=np.int64), np.zeros((len(queries), k))
    for row, query in enumerate(queries):
        difference = vectors - query
        squares = np.einsum("ij,ij->i", difference, difference)
        within = np.flatnonzero(squares <= np.partition(squares, k - 1)[k - 1])
        places[row] = within[np.argsort(squares[within], kind="stable")[:k]]
        distances[row] = np.sqrt(squares[places[row]])
    return places, distances


def neighbour_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """For each vector the places of about its `degree` nearest others, by products of blocks."""
    squares = (vectors**2).sum(axis=1)
    rows = []
    for at in range(0, len(vectors), 1000):
        distances = squares - 2 * vectors[at : at + 1000] @ vectors.T
        distances[np.arange(len(distances)), at + np.arange(len(distances))] = np.inf
        rows.append(np.argpartition(distances, degree, axis=1)[:, :degree])
    return np.vstack(rows)


def cut_graph(neighbours: np.ndarray, levels: int, seed: int = 5) -> np.ndarray:
    """Halves the nodes `levels` times, each time at the median of a vector smoothed over the neighbours in the same part."""
    rng = np.random.default_rng(seed)
    part = np.zeros(len(neighbours), dtype=np.int64)
    for _ in range(levels):
        same = part[neighbours] == part[:, None]
        value = rng.normal(size=len(part))
        for _ in range(60):
            value = value + (value[neighbours] * same).sum(axis=1) / np.maximum(same.sum(axis=1), 1)
            value -= (np.bincount(part, value) / np.maximum(np.bincount(part), 1))[part]
            value /= np.abs(value).max() or 1
        order = np.lexsort((value, part))
        sizes = np.bincount(part)
        rank = np.empty(len(part), dtype=np.int64)
        rank[order] = np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = part * 2 + (rank >= sizes[part] // 2)
    return part


@dataclass
class Router:
    """A softmax classifier over parts; `probes` parts are searched for each query."""

    centre: np.ndarray
    weights: np.ndarray
    probes: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        return np.hstack([vectors - self.centre, np.ones((len(vectors), 1))]) @ self.weights

    def best(self, vectors: np.ndarray, n: int) -> np.ndarray:
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")[:, :n]


def fit_router(sample: np.ndarray, n_parts: int, graph_degree: int = 10, least_found: float = 0.97) -> Router:
    """Learns `n_parts` (a power of two) parts; searches so many per query that `least_found` of the sample's neighbour pairs meet."""
    sample = np.unique(sample, axis=0)
    centre = sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])
    levels = min(n_parts, max(len(sample) // (4 * graph_degree), 1)).bit_length() - 1
    router = Router(centre, np.zeros((sample.shape[1] + 1, 1 << levels)))
    if not levels:
        return router
    neighbours = neighbour_graph(sample, graph_degree)
    part = cut_graph(neighbours, levels)
    x = np.hstack([sample - centre, np.ones((len(sample), 1))])
    scale = np.sqrt((x[:, :-1] ** 2).sum(axis=1).mean()) or 1.0
    wanted = np.eye(1 << levels)[part]
    step, speed = 4.0 / scale**2, np.zeros_like(router.weights)
    for _ in range(200):
        score = x @ router.weights
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + x.T @ (wanted - chance) / len(x)
        router.weights += step * speed
    order = router.best(sample, 1 << levels)
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(1 << levels)[None].repeat(len(order), 0), axis=1)
    needed = np.sort(np.take_along_axis(rank, order[neighbours, 0], axis=1).ravel())
    router.probes = int(needed[int(least_found * (len(needed) - 1))]) + 1
    return router


def valid(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and vec (doubles) of the rows that can take part: not null or zero, and with finite components only."""
    vec = F.col(column).cast("array<double>")
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", vec.alias("vec")).where(F.col("vec_id").isNotNull() & finite & F.exists("vec", lambda x: x != 0))


def search(vectors: DataFrame, is_query: str, k: int = 10, sample_size: int = 8000, part_size: int = 1500, max_parts: int = 128) -> DataFrame:
    """query_id, rank (from 1), vec_id and Euclidean distance (score) of the `k` nearest rows found for each query.

    Queries are the rows of `vectors` (vec_id, embedding) that `is_query`, a
    condition in SQL, holds for; a row is never its own neighbour. Vectors that
    `valid` leaves out, or of another length than most, take no part. The router
    is fitted on about `sample_size` rows; every row is searched. Ties go to the
    smaller vec_id.
    """
    rows = valid(vectors)
    sizes = rows.groupBy(F.size("vec").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    width, total = (sizes[0]["size"], sizes[0]["count"]) if sizes else (1, 0)
    rows = rows.where(F.size("vec") == width)
    picked = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_size / max(total, 1)))
    sample = np.array([r[0] for r in picked.select("vec").toPandas().to_numpy()], dtype=float).reshape(-1, width)
    n_parts = 1 << max(0, min(max_parts, total // part_size).bit_length() - 1)
    router = fit_router(sample, n_parts)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(parts=list(router.best(np.stack(batch["vec"].to_list()), router.probes).astype(np.int32)))

    filed = stored(rows.mapInPandas(file, "vec_id long, vec array<double>, parts array<int>"), "neighbours")
    queries = filed.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vec").alias("query"), F.explode("parts").alias("part"))
    index = filed.select("vec_id", "vec", F.get("parts", F.lit(0)).alias("part"))
    # Large parts are compared block by block, so a group stays small however many vectors share a part.
    blocks = lambda df, name: df.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    plan = F.broadcast(blocks(index, "n_blocks").join(blocks(queries, "n_query_blocks"), "part"))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    of = lambda id_, n: F.pmod(F.xxhash64(id_), F.col(n)).cast("int")
    left = queries.join(plan, "part").select("part", spread("n_blocks").alias("block"), of("query_id", "n_query_blocks").alias("query_block"), "query_id", "query")
    right = index.join(plan, "part").select("part", of("vec_id", "n_blocks").alias("block"), spread("n_query_blocks").alias("query_block"), "vec_id", "vec")

    def compare(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(index):
            index = index.sort_values("vec_id")
            ids = index["vec_id"].to_numpy()
            places, distances = nearest(np.stack(queries["query"].to_list()), np.stack(index["vec"].to_list()), k + 1)
            for query, found, scores in zip(queries["query_id"], ids[places], distances):
                out += [(query, other, score) for other, score in zip(found, scores) if other != query]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": int, "vec_id": int, "score": float})

    keys = ["part", "block", "query_block"]
    pairs = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(compare, "query_id long, vec_id long, score double")
    best = pairs.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "x")).select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", "x.score")


def search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector, among all others."""
    return search(documents(spark, data_dir, "embeddings"), "vec_id % 100 = 0")
