"""Seasonal decomposition, spline features, changes and ridge models."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tierwise.operators import drivers


def _series(n=48, outlier=False):
    t = np.arange(n, dtype=float)
    cycle = 5.0 * np.sin(2 * np.pi * t / 12)
    y = 100.0 + 2.0 * t + cycle
    if outlier:
        y = y.copy()
        y[20] += 80.0
    return t, cycle, y


def _cox_de_boor(x, knots, i, k):
    if k == 0:
        return 1.0 if knots[i] <= x < knots[i + 1] else 0.0
    a = 0.0 if knots[i + k] == knots[i] else \
        (x - knots[i]) / (knots[i + k] - knots[i]) * _cox_de_boor(x, knots, i, k - 1)
    b = 0.0 if knots[i + k + 1] == knots[i + 1] else \
        (knots[i + k + 1] - x) / (knots[i + k + 1] - knots[i + 1]) * _cox_de_boor(x, knots, i + 1, k - 1)
    return a + b


def _brute_loo(X, y, a):
    errs = []
    for i in range(len(y)):
        m = np.ones(len(y), bool)
        m[i] = False
        Xm, ym = X[m], y[m]
        xm, yb = Xm.mean(0), ym.mean()
        A = (Xm - xm).T @ (Xm - xm) + a * np.eye(X.shape[1])
        coef = np.linalg.solve(A, (Xm - xm).T @ (ym - yb))
        errs.append((y[i] - (yb + (X[i] - xm) @ coef)) ** 2)
    return float(np.mean(errs))


def test_ridge_loo_equals_brute_force_refits():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(9, 4))
    X = np.hstack([X, X[:, [3]]])  # duplicated column, as lead and total cost
    y = X @ np.array([1.0, -2.0, 0.5, 0.3, 0.3]) + rng.normal(scale=0.5, size=9)
    alphas = [10.0 ** (-3 + k / 2) for k in range(13)]
    alpha, coef, r2 = drivers.ridge_loo(X, y, alphas)
    brute = [_brute_loo(X, y, a) for a in alphas]
    assert alpha == alphas[int(np.argmin(brute))]
    assert coef[3] == pytest.approx(coef[4])
    xm, ym = X.mean(0), y.mean()
    A = (X - xm).T @ (X - xm) + alpha * np.eye(5)
    np.testing.assert_allclose(coef, np.linalg.solve(A, (X - xm).T @ (y - ym)), atol=1e-9)
    assert 0 < r2 <= 1


def test_constant_target_r2():
    X = np.arange(12, dtype=float).reshape(6, 2)
    _, _, r2 = drivers.ridge_loo(X, np.full(6, 3.0), [1.0])
    assert r2 == 1.0


UNIT = ("tier string, month date, originations bigint, net_bad_debt_per_loan double, "
        "default_rate double, lead_cost_per_loan double, cost_per_loan double, "
        "net_margin_per_loan double")


def _unit_rows(origs):
    rng = np.random.default_rng(1)
    return [("A", dt.date(2024, 1 + i, 1), o, *[float(v) for v in rng.normal(size=5)])
            for i, o in enumerate(origs)]


def test_model_rows_skip_zero_volume_months(spark):
    unit = spark.createDataFrame(_unit_rows([3, 4, 5, 0, 6, 7, 8, 9]), UNIT)
    rows = drivers.model_rows(unit).orderBy("month").collect()
    assert [r["month"].month for r in rows] == [2, 3, 6, 7, 8]
    short = spark.createDataFrame(_unit_rows([3, 4, 5, 6, 7]), UNIT)
    assert drivers.model_rows(short).count() == 0


def test_aligned_design_pairs_from_the_end(spark):
    unit = spark.createDataFrame(_unit_rows([3, 4, 5, 0, 6, 7, 8, 9]), UNIT)
    rows = drivers.model_rows(unit)
    splines = spark.createDataFrame(
        [("A", dt.date(2024, 1 + i, 1), *([float(i)] * 6)) for i in range(8)],
        "tier string, month date, " + ", ".join(f"spline_{i} double" for i in range(6)))
    got = drivers.aligned_design(rows, splines).orderBy("month").collect()
    assert [(r["month"].month, r["spline_month"].month) for r in got] == [
        (2, 4), (3, 5), (6, 6), (7, 7), (8, 8)]
