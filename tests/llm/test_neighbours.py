import numpy as np

from replenish.llm import neighbours


def brute_force(rows, k=10):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 8}
    out = {}
    for q in (i for i in good if i % 100 == 0):
        out[q] = sorted((float(np.sqrt(((good[i] - good[q]) ** 2).sum())), i) for i in good if i != q)[:k]
    return out


def make(n, seed=1):
    """Made-up clusters of vectors, with copies and rows that cannot take part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, 8)) * 3
    rows = [(i, [float(x) for x in centres[rng.integers(30)] + rng.normal(size=8)]) for i in range(n)]
    rows = [(i, rows[7][1] if i % 3 == 0 else v) for i, v in rows]
    return rows + [(n, None), (n + 1, [0.0] * 8), (n + 2, [None] + [1.0] * 7), (n + 3, [float("nan")] * 8), (n + 4, [1.0]), (n + 5, [])]


def found(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = {}
    for r in neighbours.search(table, "vec_id % 100 = 0", **options).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    return out


def test_one_part_is_exact(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    rows = make(900)
    got, want = found(spark, rows), brute_force(rows)
    assert {q: [i for _, i in v] for q, v in got.items()} == {q: [i for _, i in v] for q, v in want.items()}
    assert np.allclose([s for q in want for s, _ in got[q]], [s for q in want for s, _ in want[q]])


def test_recall_over_parts(spark):
    rows = make(4000)
    got, want = found(spark, rows, part_size=250, sample_size=2000), brute_force(rows)
    scores = lambda pairs: {round(s, 9) for s, _ in pairs}
    hits = [len(scores(got[q]) & scores(want[q])) / len(scores(want[q])) for q in want]
    assert np.mean(hits) >= 0.9


def test_small_tables(spark):
    assert found(spark, []) == {}
    assert found(spark, [(0, [1.0, 2.0])]) == {}
    assert found(spark, [(0, [1.0, 2.0]), (1, [1.0, 3.0])]) == {0: [(1.0, 1)]}
