"""Components against numpy's own solver; whitened vectors against the plain formula."""

import numpy as np
import pytest

from ferry.llm.whitening import components_of, fit_whitening


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [7], [3, 3, 3], [9, 1, 1, 1], [4, 4, 1, 0, 0], [1e6, 5.001, 5.0, 1e-3], [0, 0], list(np.linspace(50, 52, 40))])
def test_components(values):
    r = np.random.default_rng(3)
    q = np.linalg.qr(r.standard_normal((len(values), len(values))))[0]
    v = (q * np.array(values, float)) @ q.T
    e, x = components_of((v + v.T) / 2)
    scale = max(1.0, max(values))
    assert np.abs(e - sorted(values, reverse=True)).max() < 1e-12 * scale
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-13
    assert np.abs(v @ x - x * e).max() < 1e-12 * scale


def test_whitened_rows(spark):
    r = np.random.default_rng(5)
    m = np.floor(r.standard_normal((700, 6)) @ r.standard_normal((6, 6)) * 40).astype(int) + 1_000_000
    m[:200] = m[0]
    rows = [(i, x.tolist()) for i, x in enumerate(m)] + [(1000, None), (1001, []), (1002, [1, 2])]
    df = spark.createDataFrame(rows, "id long, v array<bigint>").repartition(5)
    fit = fit_whitening(df, "v", 4)
    assert fit.count == 700 and fit.sums == m.sum(0).tolist()
    v = np.cov(m.T, bias=True)
    e, x = np.linalg.eigh(v)
    e, x = e[::-1][:4], x[:, ::-1][:, :4]
    want = (m - m.mean(0)) @ x / np.sqrt(e)
    got = {q.id: q.w for q in df.select("id", fit.apply(df, "v").alias("w")).collect()}
    assert got[1000] is got[1001] is got[1002] is None
    got = np.array([got[i] for i in range(700)])
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-9
    assert np.allclose(fit.explained(), e / np.trace(v), rtol=1e-10) and fit.identity_error(df, "v") < 1e-10
    again = fit_whitening(df.repartition(2), "v", 4)
    assert (again.project == fit.project).all()


def test_few_vectors(spark):
    df = spark.createDataFrame([([1.5, 2.0, 3.0],), ([1.5, 4.0, 3.0],)], "v array<double>")
    fit = fit_whitening(df, "v")
    got = np.array([q[0] for q in df.select(fit.apply(df, "v")).collect()])
    assert np.allclose(np.sort(got[:, 0]), [-1, 1]) and not got[:, 1:].any() and fit.identity_error(df, "v") < 1e-12
    none = df.where("false")
    assert fit_whitening(none, "v").count == 0
