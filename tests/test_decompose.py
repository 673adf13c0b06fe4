"""Scaling, PCA and SVD against hand-worked values and NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import decompose as D
from cadenza.operators.features import feature_moments
from cadenza.plans.models import track_model


def _moments(spark, rows):
    df = spark.createDataFrame([([float(x) for x in r],) for r in rows], "v array<double>")
    return feature_moments(df, "v", [f"f{i}" for i in range(len(rows[0]))])


def test_two_feature_case(spark):
    m = _moments(spark, [(1, 1), (2, 3), (3, 2), (4, 4)])
    assert m.sd == pytest.approx([np.sqrt(5 / 3)] * 2)
    pca = D.fit_pca(m, 0.95)
    assert pca.explained == pytest.approx([0.9, 0.1])
    assert (pca.k, pca.k_reference) == (2, 1)
    assert D.fit_pca(m, 0.85).k == 1
    svd = D.fit_svd(m, 0.95, 10)
    assert (svd.singular_values ** 2) == pytest.approx([35.4, 0.6])


def test_sign_rule():
    out = D.orient(np.array([[-0.6, -0.8], [0.8, -0.6]]))
    assert out.tolist() == [[-0.6, 0.8], [0.8, 0.6]]
    tie = D.orient(np.array([[-np.sqrt(0.5)], [np.sqrt(0.5)]]))
    assert tie[0, 0] > 0  # the earlier feature decides a tie


def test_pca_and_svd_agree_with_numpy(spark, sf01):
    model = track_model(spark, sf01)
    z = np.array([r["scaled"] for r in model.scaled().collect()])
    cov = np.cov(z, rowvar=False)
    vals = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert model.pca.explained == pytest.approx(vals / vals.sum(), abs=1e-10)
    s = np.linalg.svd(z, compute_uv=False)
    assert model.svd.singular_values == pytest.approx(s[: model.svd.singular_values.size], rel=1e-9)
    # scores are the uncentred projections on oriented eigenvectors
    scores = np.array([r["scores"] for r in model.scores().collect()])
    assert scores == pytest.approx(z @ model.pca.vectors[:, : model.pca.k], abs=1e-9)
    w = model.pca.vectors[:, : model.pca.k]
    assert w.T @ w == pytest.approx(np.eye(model.pca.k), abs=1e-10)
    u = np.array([r["u"] for r in model.svd_u().collect()])
    assert u.T @ u == pytest.approx(np.eye(model.svd.k), abs=1e-8)


def test_plans_have_no_python_row_udfs(spark, sf001):
    model = track_model(spark, sf001)
    plan = model.scores()._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert model.scores().select(F.size("scores")).first()[0] == model.pca.k


def test_centred_features_have_mean_zero(spark, sf001):
    model = track_model(spark, sf001)
    plain, centred = (np.array([r["scaled"] for r in model.scaled(center=c).collect()]) for c in (False, True))
    assert np.allclose(centred.mean(0), 0, atol=1e-9) and np.allclose(plain - plain.mean(0), centred)
    assert np.allclose(plain.std(0, ddof=1), 1)
