"""The lasso language model: planted weights, an independent solver, and
the holdout metrics."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from laborlens.operators import models as M
from laborlens.plans import wage_skills


def objective(X, y, w, b, reg=0.1):
    sy = y.std(ddof=1)
    sx = X.std(axis=0, ddof=1)
    r = y - b - X @ w
    return (r @ r) / (2 * len(y)) + reg * sy * np.sum(sx * np.abs(w))


def coordinate_descent(X, y, reg=0.1, iters=20000):
    """Exact lasso minimizer of the objective above, by cyclic coordinate descent."""
    n, p = X.shape
    sy = y.std(ddof=1)
    sx = X.std(axis=0, ddof=1)
    xm, ym = X.mean(axis=0), y.mean()
    Xc, yc = X - xm, y - ym
    w = np.zeros(p)
    col_sq = (Xc ** 2).sum(axis=0) / n
    for _ in range(iters):
        w_old = w.copy()
        for j in range(p):
            if sx[j] == 0:
                w[j] = 0.0
                continue
            r = yc - Xc @ w + Xc[:, j] * w[j]
            rho = Xc[:, j] @ r / n
            lam = reg * sy * sx[j]
            w[j] = np.sign(rho) * max(abs(rho) - lam, 0.0) / col_sq[j]
        if np.max(np.abs(w - w_old)) < 1e-12:
            break
    return w, ym - xm @ w


def test_planted_weights_are_recovered(spark):
    # Synthetic salaries for the test, with known weights.
    rng = np.random.default_rng(5)
    planted = np.array([0.0, 20000.0, 0.0, 15000.0, 0.0, -8000.0, 0.0, 0.0, 30000.0])
    X = rng.integers(0, 2, size=(2000, 9)).astype(float)
    y = 60000 + X @ planted + rng.normal(0, 500, size=2000)
    df = spark.createDataFrame([(X[i].tolist(), float(y[i])) for i in range(len(y))], "features ARRAY<DOUBLE>, salary DOUBLE")
    model = M.fit_lasso(df, reg=0.001)
    got = model.coefficients.toArray()
    assert got == pytest.approx(planted, abs=300)
    assert model.intercept == pytest.approx(60000, abs=300)


def test_lasso_reaches_the_minimum(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    split = wage_skills._split_rows(spark, root)
    train = split.where(F.col("side") == "train").collect()
    X = np.array([r.features for r in train])
    y = np.array([float(r.salary) for r in train])
    terms = {r.term: r.weight for r in wage_skills.language_importance(spark, root).collect()}
    labels = ["SQL", "C#", "Scala", "Go", "Javascript", "Java", "Python", "C++", "C"]
    w = np.array([terms[lab] for lab in labels])
    w_ref, b_ref = coordinate_descent(X, y)
    f_ref = objective(X, y, w_ref, b_ref)
    assert objective(X, y, w, terms["intercept"]) <= f_ref * (1 + 1e-4)
    assert w == pytest.approx(w_ref, abs=max(1.0, 1e-3 * np.abs(w_ref).max()))
    assert set(terms) == set(labels) | {"intercept"}


def test_holdout_metrics(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    row = wage_skills.language_importance_holdout(spark, root).first()
    split = wage_skills._split_rows(spark, root)
    terms = {r.term: r.weight for r in wage_skills.language_importance(spark, root).collect()}
    labels = ["SQL", "C#", "Scala", "Go", "Javascript", "Java", "Python", "C++", "C"]
    test = split.where(F.col("side") == "test").collect()
    pred = np.array([terms["intercept"] + sum(terms[lab] * f for lab, f in zip(labels, r.features)) for r in test])
    y = np.array([float(r.salary) for r in test])
    assert row.test_rows == len(test)
    assert row.train_rows == split.where(F.col("side") == "train").count()
    assert row.test_mse == pytest.approx(np.mean((y - pred) ** 2), rel=1e-9)
    assert row.accuracy == pytest.approx(np.mean(pred == y))
