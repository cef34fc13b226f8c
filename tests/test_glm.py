"""IRLS fits against direct numpy Newton solutions on small made-up data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkglm.operators.glm import INTERCEPT, fit_glm
from sparkglm.operators.selection import fit_candidates


def _newton_logistic(X, y, m):
    b = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        W = m * p * (1 - p)
        g = X.T @ (m * (y - p))
        H = X.T @ (X * W[:, None])
        step = np.linalg.solve(H, g)
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-X @ b))
    return b, np.linalg.inv(X.T @ (X * (m * p * (1 - p))[:, None]))


@pytest.fixture(scope="module")
def binom(spark):
    rng = np.random.default_rng(3)
    n = 400
    x = rng.normal(size=n)
    g = rng.integers(0, 3, size=n)
    m = rng.integers(1, 12, size=n).astype(float)
    p = 1 / (1 + np.exp(-(-0.4 + 0.9 * x + 0.3 * (g == 1))))
    dead = rng.binomial(m.astype(int), p).astype(float)
    rows = [(int(i), float(x[i]), int(g[i]), float(m[i]), float(dead[i])) for i in range(n)]
    # Odd rows: a NULL covariate, a NaN covariate and a zero-trial batch must all be skipped.
    rows += [(n, None, 0, 5.0, 2.0), (n + 1, float("nan"), 1, 5.0, 1.0), (n + 2, 0.3, 2, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "id long, x double, g int, m double, dead double")
    return df.withColumn("p", F.when(F.col("m") > 0, F.col("dead") / F.col("m"))), (x, g, m, dead)


def test_logistic_matches_newton(binom):
    df, (x, g, m, dead) = binom
    terms = [(INTERCEPT, F.lit(1.0)), ("x", F.col("x")), ("g1", (F.col("g") == 1).cast("double"))]
    fit = fit_glm(df, "p", terms, "binomial", "logit", weight="m")
    X = np.column_stack([np.ones_like(x), x, (g == 1).astype(float)])
    b, cov = _newton_logistic(X, dead / m, m)
    gf = fit.single()
    assert gf.nobs == len(x)
    np.testing.assert_allclose(gf.beta, b, rtol=1e-7, atol=1e-9)
    np.testing.assert_allclose(np.sqrt(np.diag(gf.cov_unscaled)), np.sqrt(np.diag(cov)), rtol=1e-6)


def test_grouped_equals_ungrouped(spark, binom):
    df, _ = binom
    terms = [(INTERCEPT, F.lit(1.0)), ("g1", (F.col("g") == 1).cast("double"))]
    ungrouped = fit_glm(df.where(F.col("x").isNotNull() & ~F.isnan("x")), "p", terms, "binomial", "logit", weight="m")
    pooled = (
        df.where(F.col("x").isNotNull() & ~F.isnan("x") & (F.col("m") > 0))
        .groupBy("g").agg(F.sum("dead").alias("dead"), F.sum("m").alias("m"))
        .withColumn("p", F.col("dead") / F.col("m"))
    )
    grouped = fit_glm(pooled, "p", terms, "binomial", "logit", weight="m")
    np.testing.assert_allclose(grouped.single().beta, ungrouped.single().beta, rtol=1e-8)


def test_quasi_errors_scale_by_dispersion(binom):
    df, _ = binom
    terms = [(INTERCEPT, F.lit(1.0)), ("x", F.col("x"))]
    b = fit_glm(df, "p", terms, "binomial", "logit", weight="m")
    q = fit_glm(df, "p", terms, "quasibinomial", "logit", weight="m")
    gb, gq = b.single(), q.single()
    phi = gq.pearson / gq.df_residual
    np.testing.assert_allclose(q.std_errors(gq), b.std_errors(gb) * math.sqrt(phi), rtol=1e-8)


def test_group_fits_equal_separate_fits(binom):
    df, _ = binom
    terms = [(INTERCEPT, F.lit(1.0)), ("x", F.col("x"))]
    by = fit_glm(df, "p", terms, "binomial", "logit", weight="m", by=["g"])
    for gv in (0, 1, 2):
        one = fit_glm(df.where(F.col("g") == gv), "p", terms, "binomial", "logit", weight="m").single()
        np.testing.assert_allclose(by.group(gv).beta, one.beta, rtol=1e-8)


def test_aliased_column_gets_no_estimate(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=200)
    y = rng.poisson(np.exp(0.2 + 0.5 * x))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    terms = [(INTERCEPT, F.lit(1.0)), ("x", F.col("x")), ("x2", F.col("x") * 2.0 + 1.0)]
    g = fit_glm(df, "y", terms, "poisson", "log").single()
    assert list(g.aliased) == [False, False, True]
    assert g.df_residual == 198


def test_candidate_masks_match_separate_fits(binom):
    df, _ = binom
    terms = [(INTERCEPT, F.lit(1.0)), ("x", F.col("x")), ("g1", (F.col("g") == 1).cast("double")),
             ("g1_copy", (F.col("g") == 1).cast("double"))]
    masks = [[True, True, True, True], [True, False, True, True]]
    _, fits = fit_candidates(df, "p", terms, masks, "binomial", "logit", weight="m")
    full = fit_glm(df, "p", terms, "binomial", "logit", weight="m").single()
    assert fits[0].rank == full.rank == 3
    np.testing.assert_allclose(fits[0].deviance, full.deviance, rtol=1e-9)
    reduced = fit_glm(df.where(F.col("x").isNotNull() & ~F.isnan("x")), "p", [terms[0], terms[2]], "binomial", "logit", weight="m").single()
    np.testing.assert_allclose(fits[1].deviance, reduced.deviance, rtol=1e-8)
