"""Least-squares queries against numpy fits of the same visits."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from sparkglm.plans import linear
from sparkglm.sources import ingest


def fit(X, y):
    """Estimates, errors, (X'X)^-1, residuals and residual variance."""
    inverse = np.linalg.inv(X.T @ X)
    b = inverse @ X.T @ y
    residual = y - X @ b
    s2 = residual @ residual / (len(y) - X.shape[1])
    return b, np.sqrt(s2 * np.diag(inverse)), inverse, residual, s2


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def visits(spark, data_root, request):
    folder = str(data_root / request.param)
    return folder, ingest.clean_screenings(spark, folder).select("screening_id", "sbp", "age", "bmi", "sex", "behaviour_type", "chol").toPandas()


@pytest.fixture(scope="module")
def by_age_and_bmi(visits):
    folder, rows = visits
    rows = rows.dropna(subset=["sbp", "age", "bmi"])
    X = np.column_stack([np.ones(len(rows)), rows.age, rows.bmi]).astype(float)
    return folder, rows.screening_id.tolist(), X, rows.sbp.to_numpy(float)


def close(got, want):
    np.testing.assert_allclose(np.array(got, float), want, rtol=1e-6, atol=1e-7)


def test_multiple_fit(spark, visits):
    folder, rows = visits
    rows = rows.dropna(subset=["sbp", "age", "bmi", "sex", "behaviour_type"])
    got = {r.term: r for r in linear.ols_multiple_fit(spark, folder).collect()}
    column = {"(intercept)": np.ones(len(rows)), "age": rows.age, "bmi": rows.bmi} | {t: (rows[t.split("=")[0]] == t.split("=")[1]) for t in got if "=" in t}
    assert set(got) == {"(intercept)", "age", "bmi", "sex=M"} | {f"behaviour_type={v}" for v in set(rows.behaviour_type) - {"A1"}}
    b, se, *_ = fit(np.column_stack([column[t] for t in got]).astype(float), rows.sbp.to_numpy(float))
    close([r.estimate for r in got.values()], b)
    close([r.std_error for r in got.values()], se)
    for r in got.values():
        assert r.statistic == pytest.approx(r.estimate / r.std_error)
        # With hundreds of visits, Student's t is close to the normal distribution.
        assert r.p_value == pytest.approx(2 * NormalDist().cdf(-abs(r.statistic)), abs=0.01)
        assert (r.conf_high - r.estimate) / r.std_error == pytest.approx((r.estimate - r.conf_low) / r.std_error) == pytest.approx(1.96, abs=0.03)


def test_fit_summary(spark, by_age_and_bmi):
    folder, _, X, y = by_age_and_bmi
    *_, residual, s2 = fit(X, y)
    n, sse, sst = len(y), residual @ residual, ((y - y.mean()) ** 2).sum()
    r2 = 1 - sse / sst
    got = linear.ols_fit_summary(spark, folder).first()
    close(list(got)[:8], [n, sse, s2, math.sqrt(s2), math.sqrt(sse / n), r2, 1 - (1 - r2) * (n - 1) / (n - 3), (sst - sse) / 2 / s2])
    assert 0 <= got.f_p_value <= 1


def test_row_diagnostics_and_intervals(spark, by_age_and_bmi):
    folder, ids, X, y = by_age_and_bmi
    b, _, inverse, residual, s2 = fit(X, y)
    leverage = np.einsum("ij,jk,ik->i", X, inverse, X)
    got = {r.screening_id: r for r in linear.ols_row_diagnostics(spark, folder).collect()}
    assert len(got) == len(ids)
    close([[got[i].fitted, got[i].resid, got[i].leverage, got[i].std_resid] for i in ids], np.column_stack([X @ b, residual, leverage, residual / np.sqrt(s2 * (1 - leverage))]))
    mean = {r.screening_id: r for r in linear.ols_mean_intervals(spark, folder).collect()}
    close([mean[i].se_fit for i in ids], np.sqrt(s2 * leverage))
    new = np.column_stack([np.ones(71), np.arange(20, 91), np.full(71, 27.0)])
    ahead = linear.ols_prediction_intervals(spark, folder).orderBy("age").collect()
    close([[r.age, r.fitted, r.se_pred] for r in ahead], np.column_stack([new[:, 1], new @ b, np.sqrt(s2 * (1 + np.einsum("ij,jk,ik->i", new, inverse, new)))]))
    assert all((r.upper - r.fitted) / r.se_pred == pytest.approx(1.96, abs=0.03) for r in ahead)


def test_residual_quantiles(spark, by_age_and_bmi):
    folder, ids, X, y = by_age_and_bmi
    got = {r.screening_id: r for r in linear.residual_normal_quantiles(spark, folder).collect()}
    residual = np.array([got[i].resid for i in ids])
    close(residual, fit(X, y)[3])
    share = np.searchsorted(np.sort(residual), residual, "right") / len(ids)
    close([got[i].ecdf for i in ids], share)
    assert all(got[i].normal_q is None if p == 1 else abs(got[i].normal_q - NormalDist().inv_cdf(p)) < 1e-6 for i, p in zip(ids, share))


def test_candidate_grids(spark, visits):
    folder, rows = visits
    pairs = rows.dropna(subset=["sbp", "age"])
    lines = linear.sse_candidate_grid(spark, folder).collect()
    sse = [((pairs.sbp - (60 + 100 * r.i / 99) - 2 * r.j / 99 * pairs.age) ** 2).sum() for r in lines[::97]]
    close([r.sse for r in lines[::97]], sse)
    assert len(lines) == 10_000 and [r for r in lines if r.best] == [min(lines, key=lambda r: (r.sse, r.i, r.j))]
    chol = rows.chol.dropna().to_numpy(float)
    normals = linear.normal_loglik_grid(spark, folder).collect()
    want = [sum(np.log(1 / (s * math.sqrt(2 * math.pi))) - ((chol - m) / s) ** 2 / 2) for m, s in ((150 + 150 * r.i / 99, 20 + 60 * r.j / 99) for r in normals[::97])]
    close([r.loglik for r in normals[::97]], want)
    assert [r for r in normals if r.best] == [min(normals, key=lambda r: (-r.loglik, r.i, r.j))]
