"""Beta regression: a proportion in (0, 1) with a logit-linear mean and one precision.

y ~ Beta(mu * phi, (1 - mu) * phi), logit(mu) = x . b.  Fitted by Fisher
scoring; each step is one Spark aggregation of the per-row log-likelihood,
score and expected information, written with the Column digamma and
trigamma functions, so the rows never leave the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.special import digamma, inv_logit, lgamma, trigamma
from .multinomial import NewtonFit, newton_maximise


def fit_beta_regression(
    df: DataFrame,
    response: Column,
    terms: list[tuple[str, Column]],
    start_beta: np.ndarray,
    max_iter: int = 100,
    tol: float = 1e-11,
) -> NewtonFit:
    """Parameters are the mean coefficients followed by the precision phi.

    Rows need 0 < y < 1; `start_beta` is usually the quasi-binomial fit.
    """
    p = len(terms)
    q = p + 1
    cols = [response.cast("double").alias("_y")] + [c.cast("double").alias(f"_x{t}") for t, (_, c) in enumerate(terms)]
    mf = df.select(*cols)
    cond = (F.col("_y") > 0) & (F.col("_y") < 1)
    for t in range(p):
        cond = cond & F.col(f"_x{t}").isNotNull()
    mf = mf.where(cond).select(
        "*",
        F.log(F.col("_y") / (F.lit(1.0) - F.col("_y"))).alias("_ystar"),
        F.log(F.lit(1.0) - F.col("_y")).alias("_l1y"),
        F.log(F.col("_y")).alias("_ly"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    xs = [F.col(f"_x{t}") for t in range(p)]

    def mean_col(beta):
        eta = F.lit(0.0)
        for t in range(p):
            eta = eta + F.lit(beta[t]) * xs[t]
        return inv_logit(eta)

    try:
        # Precision start from the method of moments around the starting mean.
        mu0 = mean_col(start_beta)
        m = mf.select(mu0.alias("mu"), F.col("_y").alias("y")).agg(
            F.avg(F.col("mu") * (F.lit(1.0) - F.col("mu"))).alias("v_mu"),
            F.sum((F.col("y") - F.col("mu")) ** 2).alias("ss"),
            F.count(F.lit(1)).alias("n"),
        ).collect()[0]
        sigma2 = m["ss"] / max(m["n"] - p, 1)
        phi0 = max(m["v_mu"] / sigma2 - 1.0, 0.5) if sigma2 > 0 else 10.0

        def contributions(rows, theta):
            beta, ph = theta[:p], theta[p]
            rows = rows.withColumn("_mu", mean_col(beta))
            mu = F.col("_mu")
            rows = rows.withColumns({"_a": mu * ph, "_b": (F.lit(1.0) - mu) * ph, "_dmu": mu * (F.lit(1.0) - mu)})
            a, b, dmu = F.col("_a"), F.col("_b"), F.col("_dmu")
            rows = rows.withColumns({"_da": digamma(a), "_db": digamma(b), "_ta": trigamma(a), "_tb": trigamma(b)})
            ll = lgamma(ph) - lgamma(a) - lgamma(b) + (a - F.lit(1.0)) * F.col("_ly") + (b - F.lit(1.0)) * F.col("_l1y")
            mustar = F.col("_da") - F.col("_db")
            ta, tb = F.col("_ta"), F.col("_tb")
            score = [ph * (F.col("_ystar") - mustar) * dmu * x for x in xs]
            score.append(mu * (F.col("_ystar") - mustar) + F.col("_l1y") - F.col("_db") + digamma(ph))
            rows = rows.withColumns({"_w": ph * (ta + tb) * dmu * dmu, "_c": ph * (ta * mu - tb * (F.lit(1.0) - mu)) * dmu})
            w, c = F.col("_w"), F.col("_c")
            d = ta * mu * mu + tb * (F.lit(1.0) - mu) * (F.lit(1.0) - mu) - trigamma(ph)
            hess = {}
            for i in range(p):
                for j in range(i, p):
                    hess[(i, j)] = -ph * w * xs[i] * xs[j]
                hess[(i, p)] = -c * xs[i]
            hess[(p, p)] = -d
            # Outside phi > 0 the log-likelihood is NULL and the step is halved.
            ll = F.when(ph > 0, ll)
            return rows, ll, score, hess, F.lit(1.0)

        start = np.concatenate([np.asarray(start_beta, dtype=float), [phi0]])
        fit = newton_maximise(mf, q, contributions, start, max_iter, tol)
    finally:
        mf.unpersist()
    fit.names = [t for t, _ in terms] + ["(phi)"]
    return fit
