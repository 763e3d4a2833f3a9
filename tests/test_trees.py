import datetime as dt
import itertools
import math

import numpy as np
import pytest

from replenish.models import attributions

FEATURES2 = ("x0", "x1")


def _brute_shapley(tree_nodes, x, features):
    """Shapley values by enumerating every coalition, valuing unknown splits by counts."""
    nodes = {n["node_id"]: n for n in tree_nodes}

    def value(node_id, known):
        n = nodes[node_id]
        if n["feature"] is None:
            return n["value"]
        left, right = nodes[n["left_id"]], nodes[n["right_id"]]
        if n["feature"] in known:
            return value(n["left_id"] if x[n["feature"]] <= n["threshold"] else n["right_id"], known)
        return (left["count"] * value(n["left_id"], known) + right["count"] * value(n["right_id"], known)) / n["count"]

    m = len(features)
    phi = {}
    for f in features:
        others = [g for g in features if g != f]
        total = 0.0
        for k in range(m):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                total += w * (value(0, set(s) | {f}) - value(0, set(s)))
        phi[f] = total
    return phi, value(0, set())


def _random_tree(rng, features, depth):
    nodes = []

    def grow(level, count):
        nid = len(nodes)
        nodes.append(None)
        if level == depth or count < 2:
            nodes[nid] = dict(node_id=nid, feature=None, threshold=None, left_id=None, right_id=None,
                              value=float(rng.normal(0, 10)), count=count)
            return nid
        left_count = int(rng.integers(1, count))
        f = features[int(rng.integers(0, len(features)))]
        thr = float(rng.integers(0, 4)) + 0.5
        left = grow(level + 1, left_count)
        right = grow(level + 1, count - left_count)
        nodes[nid] = dict(node_id=nid, feature=f, threshold=thr, left_id=left, right_id=right,
                          value=0.0, count=count)
        return nid

    grow(0, 1000)
    return nodes


def test_attributions_match_brute_force():
    rng = np.random.default_rng(7)
    features = ("a", "b", "c", "d")
    for _ in range(5):
        nodes = _random_tree(rng, features, depth=4)
        rows = [dict(tree_id=0, tree_weight=0.7, **n) for n in nodes]
        tables = attributions.leaf_tables(rows, features)
        xs = rng.integers(0, 5, size=(20, 4)).astype(float)
        att, pred = attributions.attribute_matrix(xs, tables, 4)
        for i, x in enumerate(xs):
            phi, base = _brute_shapley(nodes, dict(zip(features, x)), features)
            assert tables["base"] == pytest.approx(0.7 * base)
            for j, f in enumerate(features):
                assert att[i, j] == pytest.approx(0.7 * phi[f], abs=1e-9)
            assert tables["base"] + att[i].sum() == pytest.approx(pred[i], rel=1e-9, abs=1e-9)


def _planted(spark, n_days=400):
    rng = np.random.default_rng(1)
    rows = []
    for c, level in (("A", 50.0), ("B", 80.0)):
        for t in range(n_days):
            d = dt.date(2015, 1, 1) + dt.timedelta(days=t)
            dow = d.weekday()
            q = level + 10.0 * (dow >= 5) + 6.0 * math.sin(2 * math.pi * t / 7) + rng.normal(0, 1)
            rows.append((c, d, float(q), float(dow), float(dow >= 5), float(level == 80.0)))
    return spark.createDataFrame(rows, "category string, order_date date, quantity double, "
                                       "day_of_week double, is_weekend double, category_code double")
