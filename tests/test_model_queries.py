"""Model queries on the small study tables against numpy fits of the same rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkglm.plans import cohort_models, survey_models
from sparkglm.sources import ingest


def _newton(X, y, m, mean, dmean_deta, var, max_iter=200):
    """Generic Fisher scoring for binomial-logit or Poisson-log (canonical: observed = expected)."""
    b = np.zeros(X.shape[1])
    for _ in range(max_iter):
        eta = X @ b
        mu = mean(eta)
        w = m * dmean_deta(eta) ** 2 / var(mu)
        z = eta + (y - mu) / dmean_deta(eta)
        new = np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (w * z))
        if np.max(np.abs(new - b)) < 1e-12:
            b = new
            break
        b = new
    eta = X @ b
    mu = mean(eta)
    w = m * dmean_deta(eta) ** 2 / var(mu)
    return b, np.linalg.inv(X.T @ (X * w[:, None]))


def _logit(X, y, m=None):
    m = np.ones(len(y)) if m is None else m
    sig = lambda e: 1 / (1 + np.exp(-e))
    return _newton(X, y, m, sig, lambda e: sig(e) * (1 - sig(e)), lambda mu: mu * (1 - mu))


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_chd_risk_study_matches_numpy(spark, data_root, which):
    d = str(data_root / which)
    got = {r["term"]: r for r in cohort_models.chd_risk_study(spark, d).collect()}
    rows = cohort_models.chd_rows(spark, d).toPandas()
    num = ["age", "height_in", "weight_lb", "sbp", "dbp", "chol", "cigs"]
    cols, names = [np.ones(len(rows))], ["(intercept)"]
    for c in num:
        cols.append(rows[c].to_numpy(float))
        names.append(c)
    for lv in ["A2", "B3", "B4"]:
        if (rows["behaviour_type"] == lv).any():
            cols.append((rows["behaviour_type"] == lv).to_numpy(float))
            names.append(f"behaviour_type={lv}")
    if (rows["arcus"] == "present").any():
        cols.append((rows["arcus"] == "present").to_numpy(float))
        names.append("arcus=present")
    b, cov = _logit(np.column_stack(cols), rows["chd"].to_numpy(float))
    assert set(got) == set(names)
    for j, n in enumerate(names):
        assert got[n]["estimate"] == pytest.approx(b[j], rel=1e-6, abs=1e-8)
        assert got[n]["std_error"] == pytest.approx(np.sqrt(cov[j, j]), rel=1e-5)


def test_party_class_probabilities_mean_equals_shares(spark, small_dir):
    probs = survey_models.party_class_probabilities(spark, small_dir).toPandas()
    rows = survey_models.party_rows(spark, small_dir).toPandas()
    fitted = probs[probs["response_id"].isin(rows["response_id"])]
    for lv in ["left", "independent", "right"]:
        assert fitted[f"p_{lv}"].mean() == pytest.approx((rows["party3"] == lv).mean(), abs=1e-6)
    np.testing.assert_allclose(probs[["p_left", "p_independent", "p_right"]].sum(axis=1), 1.0, rtol=1e-12)


def test_party_ordinal_links(spark, small_dir, tmp_path):
    """The logit rows equal the proportional-odds study; swapped parties turn the slopes of symmetric links around."""
    got = {(r.link, r.term): r for r in survey_models.party_ordinal_links(spark, small_dir).collect()}
    assert len(got) == 15 and {r.link for r in got.values() if r.best} == {min(got.values(), key=lambda r: r.aic).link}
    for r in survey_models.party_ordinal_study(spark, small_dir).collect():
        assert got["logit", r.term].estimate == pytest.approx(r.estimate, rel=1e-5, abs=1e-7)
        assert got["logit", r.term].std_error == pytest.approx(r.std_error, rel=1e-5)
    survey = spark.read.parquet(f"{small_dir}/survey_responses.parquet")
    swapped = F.when(F.lower("party").contains("left"), F.regexp_replace(F.lower("party"), "left", "right")).otherwise(F.regexp_replace(F.lower("party"), "right", "left"))
    survey.withColumn("party", swapped).write.parquet(f"{tmp_path}/swapped/survey_responses.parquet")
    for r in survey_models.party_ordinal_links(spark, f"{tmp_path}/swapped").collect():
        if r.link != "cloglog" and "|" not in r.term:
            assert r.estimate == pytest.approx(-got[r.link, r.term].estimate, rel=1e-4, abs=1e-7)
    survey.limit(0).write.parquet(f"{tmp_path}/none/survey_responses.parquet")
    assert {(r.estimate, r.aic, r.best) for r in survey_models.party_ordinal_links(spark, f"{tmp_path}/none").collect()} == {(None, None, False)}
