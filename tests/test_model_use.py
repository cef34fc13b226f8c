"""Fitted models in use, matched sets and selections, against plain calculations on the same rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkglm.plans import cohort_models, event_times, model_use, survey_models
from sparkglm.sources import ingest


def test_new_visits_are_scored_without_a_refit(spark, data_root, tmp_path):
    d = str(data_root / "sf0.001")
    model_use.run_chd_score_new_visits(spark, d, str(tmp_path))
    base = f"{tmp_path}/chd_score_new_visits"
    model = model_use.load_model(spark, f"{base}/model")
    got = {r.screening_id: r for r in spark.read.parquet(f"{base}/visits").collect()}
    again = {r.screening_id: r for r in model_use.score_later_visits(spark, d, model).collect()}
    assert got.keys() == again.keys() and all(got[k].risk == again[k].risk for k in got)
    new = ingest.clean_screenings(spark, d).where("screened_at >= timestamp '2024-01-01 00:00:00Z'").toPandas().set_index("screening_id")
    assert set(new.index) == set(got)
    scored = 0
    for k, r in got.items():
        row = new.loc[k]
        x = np.array([1.0 if t == "(intercept)" else float(row[t.split("=")[0]] == t.split("=")[1]) if "=" in t else row[t] for t in model.terms], float)
        if np.isnan(x).any() or row["behaviour_type"] is None or row["arcus"] is None:
            assert r.eta is None and r.risk is None and r.lower is None and r.upper is None
            continue
        eta, half = x @ np.nan_to_num(model.beta), 1.959964 * math.sqrt(x @ model.cov @ x)
        assert r.eta == pytest.approx(eta) and r.lower == pytest.approx(1 / (1 + math.exp(half - eta))) and r.upper == pytest.approx(1 / (1 + math.exp(-eta - half)))
        scored += 1
    assert scored > 20


def test_unknown_factor_level_has_no_score(spark):
    model = model_use.LogisticModel(["(intercept)", "age", "arcus=present"], np.array([-1.0, 0.1, 0.5]), np.eye(3) / 100, {"arcus": ["absent", "present"]})
    rows = spark.createDataFrame([(10.0, "present"), (10.0, "absent"), (10.0, "unclear"), (None, "absent"), (10.0, None)], "age double, arcus string")
    assert [r.eta for r in model_use.predict(rows, model).collect()] == [pytest.approx(0.5), pytest.approx(0.0), None, None, None]


def test_selected_model_sweep(spark, data_root):
    d = str(data_root / "sf0.001")
    sweep = sorted(model_use.chd_selected_model_evaluation(spark, d).collect(), key=lambda r: r.threshold)
    rows = model_use.selected_model_risks(spark, d).toPandas()
    # A maximum-likelihood fit with an intercept reproduces the number of events.
    assert rows["risk"].sum() == pytest.approx(rows["chd"].sum(), rel=1e-6)
    for r in sweep:
        positive = rows["risk"] >= r.threshold
        assert (r.tp, r.fp) == ((positive & (rows["chd"] == 1)).sum(), (positive & (rows["chd"] == 0)).sum())
        assert r.tp + r.fp + r.tn + r.fn == len(rows)
    best = max(sweep, key=lambda r: (r.f1 or 0, -r.threshold))
    assert [r.threshold for r in sweep if r.best] == [best.threshold]


def test_matched_sets_and_their_odds(spark, data_root):
    d = str(data_root / "sf0.01")
    got = {r.term: r for r in event_times.matched_case_control_odds(spark, d).collect()}
    rows = ingest.clean_screenings(spark, d).select("screening_id", "site_code", "age", "chd", "cigs", "chol", "sbp").toPandas().dropna().sort_values("screening_id")
    rows["decade"] = rows["age"] // 10
    sets = []
    for _, g in rows.groupby(["site_code", "decade"]):
        cases, controls = (g.loc[g["chd"] == k, ["cigs", "chol", "sbp"]].to_numpy(float) for k in (1, 0))
        sets += [np.vstack([cases[i], controls[i :: len(cases)]]) for i in range(len(cases)) if i < len(controls)]
    assert got["cigs"].n_sets == len(sets)
    b = np.zeros(3)
    for _ in range(30):
        slope, info = np.zeros(3), np.zeros((3, 3))
        for x in sets:
            w = np.exp((x - x[0]) @ b)
            w /= w.sum()
            slope += x[0] - w @ x
            info += (x * w[:, None]).T @ x - np.outer(w @ x, w @ x)
        b += np.linalg.solve(info, slope)
    se = np.sqrt(np.diag(np.linalg.inv(info)))
    for j, term in enumerate(["cigs", "chol", "sbp"]):
        assert got[term].estimate == pytest.approx(b[j], rel=1e-5, abs=1e-9) and got[term].std_error == pytest.approx(se[j], rel=1e-5)


def test_ordinal_selection_lowers_aic(spark, data_root):
    steps = sorted(survey_models.party_ordinal_selection(spark, str(data_root / "sf0.001")).collect(), key=lambda r: r.step)
    assert steps[0].removed_term is None and steps[0].n_coefficients == 5
    assert all(b.aic < a.aic and b.n_coefficients == a.n_coefficients - 1 for a, b in zip(steps, steps[1:]))


def test_segment_fits_equal_separate_fits(spark, tmp_path):
    """Made-up line items: segment `even` mixes returns at every quantity, `cut` returns only large quantities."""
    items = [(i, "R" if (i * 7 % 10 < 4 + i % 3 if i % 2 else i % 50 >= 25) else "N", float(i % 50), (i * 3 % 11) / 100) for i in range(600)]
    spark.createDataFrame(items, "l_orderkey long, l_returnflag string, l_quantity double, l_discount double").write.parquet(f"{tmp_path}/lineitem.parquet")
    spark.range(600).select(F.col("id").alias("o_orderkey"), (F.col("id") % 2).alias("o_custkey")).write.parquet(f"{tmp_path}/orders.parquet")
    spark.createDataFrame([(0, "cut"), (1, "even"), (2, None)], "c_custkey long, c_mktsegment string").write.parquet(f"{tmp_path}/customer.parquet")
    got = {(r.segment, r.term): r for r in cohort_models.lineitem_return_odds_by_segment(spark, str(tmp_path)).collect()}
    assert len(got) == 6 and all(r.nobs == 300 for r in got.values())
    assert all(not r.converged and r.estimate is None for (s, _), r in got.items() if s == "cut")
    x = np.array([(1, q, disc) for k, _, q, disc in items if k % 2])
    y = np.array([f == "R" for k, f, _, _ in items if k % 2], float)
    b = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    assert [got["even", t].estimate for t in ("(intercept)", "l_quantity", "l_discount")] == [pytest.approx(v, rel=1e-5) for v in b]
