"""Fits whose rows are packed into matrices: same sums as numpy, and one packing for a whole selection."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkglm.operators import glm, selection
from sparkglm.operators.glm import INTERCEPT, Family, MatrixBlocks, model_frame
from sparkglm.operators.selection import TermGroup, backward_aic
from sparkglm.plans import cohort_models, model_use


def terms(kept="abc"):
    return [(INTERCEPT, F.lit(1.0))] + [(c, F.col(c)) for c in kept]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 3))
    y = (rng.random(600) < 1 / (1 + np.exp(0.4 - 1.5 * x[:, 0]))).astype(float)
    return spark.createDataFrame([tuple(map(float, (*r, v))) for r, v in zip(x, y)], "a double, b double, c double, y double").repartition(3).persist()


def test_sums_of_several_models(rows):
    with MatrixBlocks(model_frame(rows, "y", terms()), 4, Family("binomial")) as blocks:
        betas = np.array([[0.1, 0.5, 0.0, -0.2], [0.0, 0.0, 1.0, 0.0]])
        found = blocks.irls_sums(betas, np.zeros(4))
        assert blocks.stats["_n"] == 600
    data = rows.toPandas()
    x, y = np.column_stack([np.ones(600), data[["a", "b", "c"]]]), data["y"].to_numpy()
    for beta, sums in zip(betas, found):
        mu = 1 / (1 + np.exp(-x @ beta))
        assert sums["_g1"] == pytest.approx((mu * (1 - mu) * x[:, 1]).sum())
        assert sums["_dev"] == pytest.approx(-2 * np.where(y == 1, np.log(mu), np.log(1 - mu)).sum())


def test_selection_packs_rows_once(rows, monkeypatch):
    made = []
    monkeypatch.setattr(selection, "MatrixBlocks", lambda *a: made.append(MatrixBlocks(*a)) or made[-1])
    steps, kept, final = backward_aic(rows, "y", terms(), [TermGroup(t, [j]) for j, t in enumerate("abc", 1)])
    assert len(made) == 1 and "a" in kept
    alone = glm.fit_glm(rows, "y", terms(kept), "binomial", "logit").single()
    assert final.deviance == pytest.approx(alone.deviance, rel=1e-9)
    assert final.beta[np.isfinite(final.beta)] == pytest.approx(alone.beta, rel=1e-5)


def test_evaluation_cleans_visits_once(spark, small_dir, monkeypatch):
    cleaned = []
    clean = cohort_models.ingest.clean_screenings
    monkeypatch.setattr(cohort_models.ingest, "clean_screenings", lambda *a: cleaned.append(a) or clean(*a))
    assert set(model_use.selected_model_risks(spark, small_dir).columns) == {"chd", "risk"}
    assert len(cleaned) == 1


def test_removals_start_near_the_model_before(rows, monkeypatch):
    passes = []
    sums = MatrixBlocks.irls_sums
    monkeypatch.setattr(MatrixBlocks, "irls_sums", lambda self, betas, centre: passes.append(betas) or sums(self, betas, centre))
    backward_aic(rows, "y", terms(), [TermGroup(t, [j]) for j, t in enumerate("abc", 1)])
    # Only the full model starts without coefficients.
    assert sum(betas is None for betas in passes) == 1


def test_model_update_reads_kept_rows(spark, small_dir, monkeypatch):
    class Reached(Exception):
        pass

    def fit(rows, *_):
        assert not any("screenings.parquet" in f for f in rows.inputFiles())
        raise Reached

    monkeypatch.setattr(cohort_models, "fit_candidates", fit)
    with pytest.raises(Reached):
        cohort_models.chd_model_update(spark, small_dir)
