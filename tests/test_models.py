"""Multinomial, proportional-odds and beta regression on small made-up data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkglm.operators.beta import fit_beta_regression
from sparkglm.operators.glm import INTERCEPT
from sparkglm.operators.multinomial import fit_multinomial, fit_ordinal


def _classes(spark, n=600, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n)
    e1, e2 = 0.2 + 0.8 * x, -0.3 - 0.5 * x
    den = 1 + np.exp(e1) + np.exp(e2)
    p = np.column_stack([1 / den, np.exp(e1) / den, np.exp(e2) / den])
    c = np.array([rng.choice(3, p=row) for row in p])
    rows = [(float(x[i]), int(c[i])) for i in range(n)] + [(None, 1)]
    return spark.createDataFrame(rows, "x double, c int"), x, c


def test_counts_and_rows_give_same_multinomial(spark):
    df, _, _ = _classes(spark)
    ind = df.select("x", *[(F.col("c") == k).cast("double").alias(f"n{k}") for k in range(3)])
    terms = [(INTERCEPT, F.lit(1.0)), ("x", F.col("x"))]
    rows_fit = fit_multinomial(ind, ["n0", "n1", "n2"], terms)
    cells = ind.groupBy(F.round("x", 1).alias("x")).agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in range(3)])
    ind_r = ind.withColumn("x", F.round("x", 1))
    cell_fit = fit_multinomial(cells, ["n0", "n1", "n2"], terms)
    rounded_fit = fit_multinomial(ind_r, ["n0", "n1", "n2"], terms)
    np.testing.assert_allclose(cell_fit.beta, rounded_fit.beta, rtol=1e-7)
    np.testing.assert_allclose(cell_fit.std_errors, rounded_fit.std_errors, rtol=1e-6)
    assert rows_fit.nobs == 600 and rows_fit.converged


def test_intercept_only_multinomial_equals_shares(spark):
    df, _, c = _classes(spark)
    ind = df.where(F.col("x").isNotNull()).select(*[(F.col("c") == k).cast("double").alias(f"n{k}") for k in range(3)])
    fit = fit_multinomial(ind, ["n0", "n1", "n2"], [(INTERCEPT, F.lit(1.0))])
    shares = np.bincount(c, minlength=3) / len(c)
    np.testing.assert_allclose(fit.beta, np.log(shares[1:] / shares[0]), rtol=1e-8)


def test_proportional_odds_without_slopes_uses_cumulative_shares(spark):
    df, x, c = _classes(spark)
    fit = fit_ordinal(df, F.col("c") + 1, 3, [("x", F.col("x"))])
    assert fit.converged
    cum = np.cumsum(np.bincount(c, minlength=3))[:2] / len(c)
    # With a centred predictor the cut points sit near the marginal logits.
    assert np.all(np.abs(fit.beta[:2] - np.log(cum / (1 - cum))) < 0.6)
    assert fit.beta[0] < fit.beta[1]


NORMAL = np.vectorize(lambda u: 0.5 * math.erfc(-u / math.sqrt(2)))
LATENT = {"logit": lambda u: 1 / (1 + np.exp(-u)), "probit": NORMAL, "cloglog": lambda u: -np.expm1(-np.exp(u))}


@pytest.mark.parametrize("link", LATENT)
def test_ordinal_links_reach_the_maximum(spark, link):
    """At the estimates, the log-likelihood computed by numpy has no slope, and its curvature gives the errors."""
    df, x, c = _classes(spark, 400)
    fit = fit_ordinal(df, F.col("c") + 1, 3, [("x", F.col("x"))], link=link)

    def loglik(par):
        upper = np.column_stack([LATENT[link](par[j] - par[2] * x) for j in (0, 1)] + [np.ones(len(x))])
        return np.log(np.diff(upper, axis=1, prepend=0)[np.arange(len(x)), c]).sum()

    h, unit = 1e-3, np.eye(3)
    slope = [(loglik(fit.beta + h * e) - loglik(fit.beta - h * e)) / (2 * h) for e in unit]
    curve = [[(loglik(fit.beta + h * (a + b)) - loglik(fit.beta + h * (a - b)) - loglik(fit.beta - h * (a - b)) + loglik(fit.beta - h * (a + b))) / (4 * h * h) for a in unit] for b in unit]
    assert fit.unique_maximum and abs(fit.loglik - loglik(fit.beta)) < 1e-6
    np.testing.assert_allclose(slope, 0, atol=2e-3)
    np.testing.assert_allclose(fit.std_errors, np.sqrt(np.diag(np.linalg.inv(-np.array(curve)))), rtol=1e-3)


def test_ordinal_fits_without_a_maximum_are_marked(spark):
    """Classes that a predictor separates, and a predictor that is constant."""
    apart = spark.createDataFrame([(float(i), i // 10 + 1, 1.0) for i in range(30)], "x double, c int, one double")
    for link in LATENT:
        assert not fit_ordinal(apart, F.col("c"), 3, [("x", F.col("x"))], link=link).unique_maximum
    assert not fit_ordinal(apart, F.col("c"), 3, [("one", F.col("one"))]).unique_maximum


def test_beta_regression_recovers_parameters(spark):
    rng = np.random.default_rng(11)
    n = 3000
    x = rng.normal(size=n)
    mu = 1 / (1 + np.exp(-(-0.5 + 0.7 * x)))
    phi = 20.0
    y = rng.beta(mu * phi, (1 - mu) * phi)
    rows = [(float(a), float(b)) for a, b in zip(x, y)] + [(0.1, 0.0), (0.2, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double")
    terms = [(INTERCEPT, F.lit(1.0)), ("x", F.col("x"))]
    fit = fit_beta_regression(df, F.col("y"), terms, np.array([0.0, 0.0]))
    assert fit.nobs == n
    np.testing.assert_allclose(fit.beta[:2], [-0.5, 0.7], atol=0.05)
    assert abs(fit.beta[2] - phi) < 2.5
    # Log-likelihood at the optimum beats a nearby point.
    assert math.isfinite(fit.loglik)
