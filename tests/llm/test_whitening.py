import numpy as np
import pytest

from replenish.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten_embeddings


@pytest.mark.parametrize("size, rank", [(1, 1), (6, 6), (9, 4), (64, 64), (5, 0)])
def test_factor_gives_the_eigenvectors(size, rank):
    rng = np.random.default_rng(size)
    half = rng.normal(size=(size, rank)) * 10.0 ** -np.arange(rank).clip(0, 5)
    scatter = half @ half.T
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    assert columns.shape == (size, rank)
    values, vectors = np.linalg.eigh(scatter)
    lengths = (columns**2).sum(axis=0)
    assert np.allclose(lengths, values[::-1][:rank], rtol=1e-6, atol=1e-12 * max(values.max(), 1))
    assert np.allclose(columns @ columns.T, scatter, atol=1e-12 * max(values.max(), 1))
    crossed = columns.T @ columns - np.diag(lengths)
    assert np.abs(crossed / np.sqrt(np.outer(lengths, lengths))).max(initial=0) < 1e-14


def brute_force(rows):
    kept = [(k, v) for k, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    x = {k: np.floor(256 * np.array(v)).astype(int) for k, v in kept}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    cov = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1], vectors[:, ::-1]
    return n, {k: (int(((n * v - sums) ** 2).sum()), (v - sums / n) @ vectors / np.sqrt(values)) for k, v in x.items()}, values / np.trace(cov)


def test_matches_eigen_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) + 3
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000 + k, vectors[0].tolist()) for k in range(200)]
    rows += [(2000, None), (2001, [1.0] * 6 + [float("nan")]), (2002, [float("-inf")] + [1.0] * 6), (2003, [None] + [1.0] * 6)]
    n, want, explained = brute_force(rows)
    df = spark.createDataFrame([(k, v, "x", 1) for k, v in rows], "vec_id long, embedding array<double>, x string, n int").repartition(5)
    got = whiten_embeddings(df).collect()
    assert sorted((r["vec_id"], r["component"]) for r in got) == [(k, c) for k in sorted(want) for c in (1, 2, 3, 4)]
    sign = {r["component"]: np.sign(r["whitened"] * want[5][1][r["component"] - 1]) for r in got if r["vec_id"] == 5}
    for r in got:
        deviation, whitened = want[r["vec_id"]]
        k = r["component"] - 1
        assert (r["n"], int(r["deviation"])) == (n, deviation)
        assert abs(r["whitened"] - sign[k + 1] * whitened[k]) < 1e-9
        assert abs(r["explained"] - explained[k]) < 1e-12 and r["identity_error"] < 1e-9


def test_tables_without_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten_embeddings(spark.createDataFrame([], schema)).count() == 0
    assert whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], schema)).count() == 0
    line = whiten_embeddings(spark.createDataFrame([(k, [float(k), 2.0 * k]) for k in range(3)] + [(9, [1.0])], schema)).collect()
    assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 6)) for r in line) == [(0, 1, 1.224745), (1, 1, 0.0), (2, 1, 1.224745)]
