"""Smooth curves and crude odds ratios against plain numpy."""

import math

import numpy as np
import pytest

from sparkglm.operators.smooth import local_quadratic
from sparkglm.plans import cohort_models, fit_checks
from sparkglm.sources import ingest


def smooth(x, y, points, span):
    """Every place by a weighted least-squares fit over all observations."""
    out = []
    for x0 in np.linspace(x.min(), x.max(), points):
        far = np.abs(x - x0)
        q = int(span * len(x))
        d = np.sort(far)[q - 1] if q else 0
        w = np.where(far < d, (1 - (far / (d or 1)) ** 3) ** 3, 0)
        if len(np.unique(x[w > 0])) < 3:
            out.append(None)
            continue
        root = np.sqrt(w)
        out.append(np.linalg.lstsq(np.vander(x - x0, 3) * root[:, None], y * root, rcond=None)[0][2])
    return out


def same(got, want, tolerance=1e-6):
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert (a is None) == (b is None) and (a is None or abs(a - b) < tolerance), (a, b)


def test_local_quadratic(spark):
    """Made-up curves: spread values, many ties, one value only and two values."""
    rng = np.random.default_rng(2)
    curves = {"spread": rng.normal(size=300), "ties": np.repeat([0.0, 1, 2, 3, 9], [120, 20, 20, 20, 20]), "one": np.ones(9), "two": np.array([1.0, 2, 2])}
    rows, values = [], {}
    for name, x in curves.items():
        values[name] = y = np.sin(x) + rng.normal(size=len(x))
        rows += [(name, float(v), int((x == v).sum()), float(y[x == v].sum())) for v in np.unique(x)]
    got = local_quadratic(spark.createDataFrame(rows, "curve string, x double, n long, y double").repartition(3), 12, 0.75)
    assert len(got) == 48
    for name, x in curves.items():
        mine = sorted(r for r in got if r[0] == name)
        np.testing.assert_allclose([r[2] for r in mine], np.linspace(x.min(), x.max(), 12))
        same([r[3] for r in mine], smooth(x, values[name], 12, 0.75))
    assert local_quadratic(spark.createDataFrame([], "curve string, x double, n long, y double"), 12, 0.75) == []


def logistic(X, y):
    b = np.zeros(X.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-X @ b))
        b = b + np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
    return b, np.sqrt(np.diag(np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))))


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_smoothed_fit_checks(spark, data_root, which):
    d = str(data_root / which)
    rows = ingest.clean_screenings(spark, d).select("chd", "height_in", "cigs").toPandas().dropna().astype(float)
    X, y = np.column_stack([np.ones(len(rows)), rows.height_in, rows.cigs]), rows.chd.to_numpy()
    eta = X @ logistic(X, y)[0]
    p = 1 / (1 + np.exp(-eta))
    r = np.where(y == 1, np.sqrt(-2 * np.log(p)), -np.sqrt(-2 * np.log(1 - p)))
    got = fit_checks.chd_smoothed_fit_checks(spark, d).collect()
    assert len(got) == 320
    for curve, x, v in (("residual_height_in", X[:, 1], r), ("residual_cigs", X[:, 2], r), ("residual_eta", eta, r), ("calibration", p, y)):
        same([g.fitted for g in sorted(got, key=lambda g: g.grid_i) if g.curve == curve], smooth(x, v, 80, 0.75), 1e-4)


def test_crude_and_adjusted_odds(spark, small_dir):
    got = {r.term: r for r in fit_checks.chd_crude_adjusted_odds(spark, small_dir).collect()}
    study = {r.term: r for r in cohort_models.chd_risk_study(spark, small_dir).collect() if r.term != "(intercept)"}
    assert set(got) == set(study)
    rows = cohort_models.chd_rows(spark, small_dir).toPandas()
    y = rows.chd.to_numpy(float)
    alone = {c: [(c, rows[c].to_numpy(float))] for c in cohort_models.CHD_NUMERIC}
    for factor in ("behaviour_type", "arcus"):
        alone[factor] = [(t, (rows[factor] == t.split("=")[1]).to_numpy(float)) for t in got if t.startswith(f"{factor}=")]
    for columns in alone.values():
        b, se = logistic(np.column_stack([np.ones(len(y))] + [x for _, x in columns]), y)
        for (term, _), estimate, error in zip(columns, b[1:], se[1:]):
            r = got[term]
            assert r.crude_odds_ratio == pytest.approx(math.exp(estimate), rel=1e-6)
            assert r.crude_high == pytest.approx(math.exp(estimate + 1.959964 * error), rel=1e-5)
            assert r.adjusted_odds_ratio == pytest.approx(study[term].odds_ratio, rel=1e-7) and r.adjusted_low == pytest.approx(study[term].conf_low, rel=1e-6)
            assert r.ratio == pytest.approx(r.adjusted_odds_ratio / r.crude_odds_ratio)
