"""Exact path-dependent Shapley attributions of a tree ensemble (Lundberg, Erion and Lee, 2018).

A set S of known inputs is valued by the expected prediction when inputs
outside S follow both branches in proportion to the training counts. That
value is a sum over leaves of leaf value x a product over the leaf's path
features: for a feature in S, whether the row satisfies the feature's
conditions on the path (0 or 1); for a feature outside S, the product of the
count ratios along the path. Each leaf therefore is a small product game over
the at most ``depth`` distinct features on its path, and the Shapley value of a
feature within it depends only on which of those conditions the row meets.

So every leaf gets a lookup table indexed by that pattern of met conditions
(at most 2 ** depth entries), computed once on the driver from the node table,
whose size is bounded by the model. Rows are then attributed in Arrow batches
on the executors with vectorised numpy: compare, index the tables, add up.
Repeated splits on one feature along a path merge into one interval.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from replenish.config import MODEL_INPUTS


def leaf_tables(node_rows: list, features: tuple[str, ...]) -> dict:
    """Per-leaf path intervals, pattern tables and the ensemble's base value.

    Returns arrays: ``feat`` (L x D feature index, -1 padding), ``lo``/``hi``
    (L x D interval, ``lo < x <= hi``), ``phi`` (L x 2**D x D attribution of each
    path feature for each pattern), ``value`` (L, weighted leaf value) and
    ``base`` (the expected prediction).
    """
    index = {f: i for i, f in enumerate(features)}
    trees: dict[int, dict[int, object]] = {}
    for r in node_rows:
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = r
    leaves = []
    for tid, nodes in trees.items():
        root = min(nodes)

        def walk(node_id, path):
            n = nodes[node_id]
            if n["feature"] is None or n["left_id"] is None or n["left_id"] < 0:
                leaves.append((n["tree_weight"] * n["value"], path))
                return
            total = float(n["count"])
            for child, go_left in ((n["left_id"], True), (n["right_id"], False)):
                ratio = nodes[child]["count"] / total if total > 0 else 0.5
                walk(child, path + [(index[n["feature"]], float(n["threshold"]), go_left, ratio)])

        walk(root, [])
    depth = max([len({p[0] for p in path}) for _, path in leaves] + [1])
    L = len(leaves)
    feat = np.full((L, depth), -1, dtype=np.int64)
    lo = np.full((L, depth), -np.inf)
    hi = np.full((L, depth), np.inf)
    ratio = np.ones((L, depth))
    kk = np.zeros(L, dtype=np.int64)
    value = np.zeros(L)
    phi = np.zeros((L, 2 ** depth, depth))
    base = 0.0
    for li, (v, path) in enumerate(leaves):
        merged: dict[int, list] = {}
        for fi, thr, go_left, r in path:
            m = merged.setdefault(fi, [-np.inf, np.inf, 1.0])
            if go_left:
                m[1] = min(m[1], thr)
            else:
                m[0] = max(m[0], thr)
            m[2] *= r
        k = len(merged)
        kk[li] = k
        value[li] = v
        for j, (fi, (a, b, r)) in enumerate(merged.items()):
            feat[li, j], lo[li, j], hi[li, j], ratio[li, j] = fi, a, b, r
        rs = ratio[li, :k]
        base += v * float(np.prod(rs))
        weights = [math.factorial(s) * math.factorial(k - 1 - s) / math.factorial(k) for s in range(k)]
        for pattern in range(2 ** k):
            bits = [(pattern >> j) & 1 for j in range(k)]
            for i in range(k):
                others = [j for j in range(k) if j != i]
                total = 0.0
                for size in range(len(others) + 1):
                    for subset in itertools.combinations(others, size):
                        prod = 1.0
                        for j in others:
                            prod *= bits[j] if j in subset else rs[j]
                        total += weights[size] * prod
                phi[li, pattern, i] = v * (bits[i] - rs[i]) * total
    return {"feat": feat, "lo": lo, "hi": hi, "k": kk, "phi": phi, "value": value, "base": base,
            "depth": depth}


def attribute_matrix(x: np.ndarray, tables: dict, n_features: int, chunk: int = 256):
    """(attributions n x M, predictions n) for a batch of input rows ``x`` (n x M)."""
    feat, lo, hi, kk, phi, value = (tables[k] for k in ("feat", "lo", "hi", "k", "phi", "value"))
    L, D = feat.shape
    valid = feat >= 0
    safe = np.where(valid, feat, 0)
    onehot = np.zeros((L, D, n_features))
    for j in range(D):
        onehot[np.arange(L)[valid[:, j]], j, feat[valid[:, j], j]] = 1.0
    powers = (1 << np.arange(D)).astype(np.int64)
    full = (1 << kk) - 1
    out = np.zeros((x.shape[0], n_features))
    pred = np.zeros(x.shape[0])
    for s in range(0, x.shape[0], chunk):
        xb = x[s:s + chunk]
        vals = xb[:, safe]
        met = (vals > lo) & (vals <= hi) & valid
        pattern = (met.astype(np.int64) * powers).sum(axis=2)
        contrib = phi[np.arange(L)[None, :], pattern]
        out[s:s + chunk] = np.tensordot(contrib, onehot, axes=([1, 2], [0, 1]))
        pred[s:s + chunk] = ((pattern == full[None, :]) * value[None, :]).sum(axis=1)
    return out, pred


def tree_attributions(rows: DataFrame, nodes: DataFrame, features: tuple[str, ...],
                      keys: tuple[str, ...] = ("category", "order_date")) -> DataFrame:
    """Long form: one row per (row key, input) with the input value, attribution and base value.

    Base value plus a row's attributions equals the ensemble's prediction for it.
    The lookup tables reach the executors as a broadcast variable, sent once per
    executor; their size is set by the model (leaves x 2 ** depth x depth), not
    by the data.
    """
    spark = rows.sparkSession
    tables_value = leaf_tables(nodes.collect(), features)
    shared = spark.sparkContext.broadcast(tables_value)
    key_fields = [rows.schema[k] for k in keys]
    out_schema = StructType(key_fields + [
        StructField("feature", StringType(), False),
        StructField("feature_value", DoubleType(), True),
        StructField("attribution", DoubleType(), False),
        StructField("base_value", DoubleType(), False),
    ])
    names = list(features)
    base = float(tables_value["base"])

    def attribute(batches):
        tables = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype=float)
            att, _ = attribute_matrix(x, tables, len(names))
            n = len(pdf)
            out = {k: np.repeat(pdf[k].to_numpy(), len(names)) for k in keys}
            out["feature"] = np.tile(np.array(names, dtype=object), n)
            out["feature_value"] = x.reshape(-1)
            out["attribution"] = att.reshape(-1)
            out["base_value"] = np.full(n * len(names), base)
            yield pd.DataFrame(out)

    selected = rows.select(*keys, *[F.col(f).cast("double").alias(f) for f in names])
    return selected.mapInPandas(attribute, out_schema)


def feature_importance(attributions: DataFrame, features: tuple[str, ...] = MODEL_INPUTS) -> DataFrame:
    """Mean absolute attribution per input; rank 1 = largest, ties by feature name.

    Every input gets a row; with no attributed rows its mean is NULL and ranks last.
    """
    from pyspark.sql import Window

    names = attributions.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    means = attributions.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    m = F.broadcast(names).join(means, "feature", "left")
    order = [F.col("mean_abs_attribution").desc_nulls_last(), F.col("feature")]
    return m.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "feature", "mean_abs_attribution",
    )
