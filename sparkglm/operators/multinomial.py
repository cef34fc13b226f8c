"""Multinomial (baseline-category) logit and cumulative-link models of ordered classes.

Both are fitted by Newton-Raphson on the exact log-likelihood.  One Newton
step is one Spark aggregation: each row contributes its score vector and its
Hessian contribution as Column expressions, and the partial aggregation sums
them map-side, so only q and q(q+1)/2 numbers per step reach the driver
(q = number of parameters).  The small q x q solve happens there.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dist
from ..functions.special import inv_logit, norm_cdf, norm_pdf


@dataclass
class NewtonFit:
    names: list[str]
    beta: np.ndarray
    cov: np.ndarray
    loglik: float
    nobs: int
    total_weight: float
    converged: bool
    iterations: int
    #: Whether the parameters, and not only the log-likelihood, have stopped moving at a single maximum.
    unique_maximum: bool = False

    @property
    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.cov), 0.0, None))

    @property
    def aic(self) -> float:
        return -2.0 * self.loglik + 2.0 * len(self.beta)

    def rows(self) -> list[dict]:
        out = []
        for j, n in enumerate(self.names):
            est, se = float(self.beta[j]), float(self.std_errors[j])
            z = est / se if se > 0 else None
            out.append(dict(name=n, estimate=est, std_error=se, statistic=z,
                            p_value=dist.norm_two_sided(z) if z is not None else None))
        return out


def parameter_row(spark: SparkSession, values, prefix: str) -> DataFrame:
    """One row with the values in columns named by the prefix and their index."""
    return spark.createDataFrame([tuple(float(v) for v in values)], ", ".join(f"{prefix}{i} double" for i in range(len(values))))


def newton_maximise(frame: DataFrame, q: int, contributions, start: np.ndarray, max_iter: int, tol: float) -> NewtonFit:
    """Maximise sum of per-row log-likelihoods given (loglik, score, hessian) Column builders.

    `contributions(rows, beta)` gets the rows and the q parameters as Columns.  It
    returns the rows with the values that its expressions share as columns, so
    that each is computed once, then the ll Column, a list of q score Columns, a
    dict (i, j) -> Column for i <= j of the Hessian and the weight Column.
    Parameters reach the rows as one broadcast row, so the plan is the same at
    every step and Spark compiles it once.
    """
    beta = np.asarray(start, dtype=float)
    prev = None
    step = None
    it = 0
    converged = False
    tri = [(i, j) for i in range(q) for j in range(i, q)]
    for it in range(1, max_iter + 1):
        rows = frame.crossJoin(F.broadcast(parameter_row(frame.sparkSession, beta, "_par")))
        rows, ll, score, hess, wt = contributions(rows, [F.col(f"_par{i}") for i in range(q)])
        aggs = [F.sum(ll).alias("ll"), F.count(F.lit(1)).alias("n"), F.sum(wt).alias("w")]
        aggs += [F.sum(score[i]).alias(f"s{i}") for i in range(q)]
        aggs += [F.sum(hess[(i, j)]).alias(f"h{i}_{j}") for i, j in tri]
        r = rows.agg(*aggs).collect()[0]
        cur = r["ll"]
        if prev is not None and (cur is None or not math.isfinite(cur) or cur < prev["ll"] - 1e-10 * (abs(prev["ll"]) + 1)):
            # Step halving back toward the last accepted point.
            step = step / 2.0
            beta = prev["beta"] + step
            if np.max(np.abs(step)) < 1e-12:
                beta = prev["beta"]
                r, cur = prev["r"], prev["ll"]
            else:
                continue
        g = np.array([r[f"s{i}"] for i in range(q)], dtype=float)
        H = np.zeros((q, q))
        for i, j in tri:
            H[i, j] = H[j, i] = r[f"h{i}_{j}"]
        info = -H
        try:
            cov = np.linalg.inv(info)
        except np.linalg.LinAlgError:
            cov = np.linalg.pinv(info)
        done = prev is not None and abs(cur - prev["ll"]) < tol * (abs(cur) + 0.1)
        prev = dict(ll=cur, beta=beta.copy(), r=r)
        if done:
            converged = True
            break
        step = cov @ g
        beta = beta + step
    # Where the maximum lies at infinity, steps stay long; where it is a ridge, the scaled information is singular.
    scale = np.sqrt(np.diag(info))
    unique = converged and bool((scale > 0).all() and np.linalg.cond(info / np.outer(scale, scale)) < 1e12)
    unique = unique and bool(np.max(np.abs(cov @ g) / (1 + np.abs(beta))) < 1e-3)
    return NewtonFit([], prev["beta"], cov, prev["ll"], int(prev["r"]["n"]), float(prev["r"]["w"] or 0.0), converged, it, unique)


def fit_multinomial(
    df: DataFrame,
    count_cols: list[str],
    terms: list[tuple[str, Column]],
    max_iter: int = 50,
    tol: float = 1e-10,
) -> NewtonFit:
    """Baseline-category logit from per-row class counts.

    `count_cols` are the counts of each class, baseline first; an individual
    row has a single 1.  The linear predictor of class k > 0 is x . b_k.
    Parameters are ordered class by class, term by term.
    """
    K = len(count_cols) - 1
    p = len(terms)
    q = K * p
    cols = [F.col(c).cast("double").alias(f"_n{k}") for k, c in enumerate(count_cols)]
    cols += [c.cast("double").alias(f"_x{t}") for t, (_, c) in enumerate(terms)]
    mf = df.select(*cols)
    cond = None
    for c in mf.columns:
        k = F.col(c).isNotNull()
        cond = k if cond is None else cond & k
    tot = sum((F.col(f"_n{k}") for k in range(K + 1)), F.lit(0.0))
    mf = mf.where(cond).select("*", tot.alias("_N")).where(F.col("_N") > 0).persist(StorageLevel.MEMORY_AND_DISK)
    xs = [F.col(f"_x{t}") for t in range(p)]

    def contributions(rows, beta):
        rows = rows.withColumns({f"_eta{k}": sum((beta[k * p + t] * xs[t] for t in range(p)), F.lit(0.0)) for k in range(K)})
        etas = [F.col(f"_eta{k}") for k in range(K)]
        # Log-sum-exp with the baseline's 0, stabilised by the row maximum.
        mx = F.greatest(F.lit(0.0), *etas) if K > 1 else F.greatest(F.lit(0.0), etas[0])
        rows = rows.withColumn("_mx", mx)
        mx = F.col("_mx")
        rows = rows.withColumn("_lse", mx + F.log(F.exp(-mx) + sum((F.exp(e - mx) for e in etas), F.lit(0.0))))
        lse = F.col("_lse")
        rows = rows.withColumns({f"_p{k}": F.exp(e - lse) for k, e in enumerate(etas)})
        probs = [F.col(f"_p{k}") for k in range(K)]
        n = [F.col(f"_n{k}") for k in range(K + 1)]
        N = F.col("_N")
        ll = n[0] * (-lse)
        for k in range(K):
            ll = ll + n[k + 1] * (etas[k] - lse)
        score = [None] * q
        for k in range(K):
            r = n[k + 1] - N * probs[k]
            for t in range(p):
                score[k * p + t] = r * xs[t]
        hess = {}
        for a in range(q):
            ka, ta = divmod(a, p)
            for b in range(a, q):
                kb, tb = divmod(b, p)
                c = probs[ka] * ((F.lit(1.0) if ka == kb else F.lit(0.0)) - probs[kb])
                hess[(a, b)] = -N * c * xs[ta] * xs[tb]
        return rows, ll, score, hess, N

    try:
        fit = newton_maximise(mf, q, contributions, np.zeros(q), max_iter, tol)
    finally:
        mf.unpersist()
    fit.names = [f"{k}:{terms[t][0]}" for k in range(1, K + 1) for t in range(p)]
    return fit


def _logistic_pdf(u: Column) -> Column:
    e = F.exp(-F.abs(u))
    return e / ((F.lit(1.0) + e) * (F.lit(1.0) + e))


def _doubling(u: Column) -> Column:
    """exp(u), kept finite where the complementary log-log distribution has long reached 1."""
    return F.exp(F.least(u, F.lit(30.0)))


@dataclass(frozen=True)
class CumulativeLink:
    """A latent distribution: its function, density, the density's slope from (u, function, density), and its quantile."""

    cdf: Callable[[Column], Column]
    pdf: Callable[[Column], Column]
    slope: Callable[[Column, Column, Column], Column]
    quantile: Callable[[float], float]


CUMULATIVE_LINKS = {
    "logit": CumulativeLink(inv_logit, _logistic_pdf, lambda u, cdf, pdf: pdf * (1 - 2 * cdf), lambda p: math.log(p / (1 - p))),
    "probit": CumulativeLink(norm_cdf, norm_pdf, lambda u, cdf, pdf: -u * pdf, dist.norm_ppf),
    "cloglog": CumulativeLink(
        lambda u: -F.expm1(-_doubling(u)), lambda u: F.exp(u - _doubling(u)),
        lambda u, cdf, pdf: pdf * (1 - _doubling(u)), lambda p: math.log(-math.log1p(-p))),
}


def fit_ordinal(
    df: DataFrame,
    category: Column,
    n_categories: int,
    terms: list[tuple[str, Column]],
    max_iter: int = 50,
    tol: float = 1e-10,
    weight: Column | None = None,
    link: str = "logit",
) -> NewtonFit:
    """Cumulative-link model: link(P(Y <= j)) = theta_j - x . b, j = 1..J-1.

    `link` is one of `CUMULATIVE_LINKS`; the logit gives proportional odds.

    `category` is the 1-based ordered category of each row.  Parameters are
    the J-1 cut points followed by the slopes (no intercept in `terms`).
    `weight` is the number of equal observations that a row stands for.
    """
    latent = CUMULATIVE_LINKS[link]
    J = n_categories
    p = len(terms)
    q = (J - 1) + p
    count = F.lit(1.0) if weight is None else weight.cast("double")
    cols = [category.cast("int").alias("_c"), count.alias("_w")] + [c.cast("double").alias(f"_x{t}") for t, (_, c) in enumerate(terms)]
    mf = df.select(*cols)
    cond = None
    for c in mf.columns:
        k = F.col(c).isNotNull()
        cond = k if cond is None else cond & k
    mf = mf.where(cond & F.col("_c").between(1, J)).persist(StorageLevel.MEMORY_AND_DISK)
    xs = [F.col(f"_x{t}") for t in range(p)]
    c, w = F.col("_c"), F.col("_w")

    # Start: cut points from the marginal cumulative shares, slopes 0.
    counts = {r["_c"]: r["n"] for r in mf.groupBy("_c").agg(F.sum("_w").alias("n")).collect()}
    total = float(sum(counts.values()))
    cum = 0.0
    start = []
    for j in range(1, J):
        cum += counts.get(j, 0)
        share = min(max(cum / total, 1e-6), 1 - 1e-6)
        start.append(latent.quantile(share))
    start = np.array(start + [0.0] * p)

    def contributions(rows, phi):
        eta = F.lit(0.0)
        for t in range(p):
            eta = eta + phi[J - 1 + t] * xs[t]
        theta = phi[: J - 1]
        # a = theta_c - eta (upper), b = theta_{c-1} - eta (lower); infinite ends contribute 0.
        th_c = F.lit(None).cast("double")
        th_cm1 = F.lit(None).cast("double")
        for j in range(1, J):
            th_c = F.when(c == j, theta[j - 1]).otherwise(th_c)
            th_cm1 = F.when(c == j + 1, theta[j - 1]).otherwise(th_cm1)
        has_a, has_b = c < J, c > 1
        rows = rows.withColumns({"_a": th_c - eta, "_b": th_cm1 - eta})
        a, b = F.col("_a"), F.col("_b")
        rows = rows.withColumns({
            "_Fa": F.when(has_a, latent.cdf(a)).otherwise(F.lit(1.0)),
            "_Fb": F.when(has_b, latent.cdf(b)).otherwise(F.lit(0.0)),
            "_ga": F.when(has_a, latent.pdf(a)).otherwise(F.lit(0.0)),
            "_gb": F.when(has_b, latent.pdf(b)).otherwise(F.lit(0.0)),
        })
        Fa, Fb, ga, gb = (F.col(n) for n in ("_Fa", "_Fb", "_ga", "_gb"))
        rows = rows.withColumns({
            "_ha": F.when(has_a, latent.slope(a, Fa, ga)).otherwise(F.lit(0.0)),
            "_hb": F.when(has_b, latent.slope(b, Fb, gb)).otherwise(F.lit(0.0)),
            "_L": F.greatest(Fa - Fb, F.lit(1e-300)),
        })
        ha, hb, L = F.col("_ha"), F.col("_hb"), F.col("_L")
        # d a / d phi and d b / d phi.
        u = [F.when(c == j, F.lit(1.0)).otherwise(F.lit(0.0)) for j in range(1, J)] + [-x for x in xs]
        v = [F.when(c == j + 1, F.lit(1.0)).otherwise(F.lit(0.0)) for j in range(1, J)] + [-x for x in xs]
        rows = rows.withColumns({f"_s{i}": (ga * u[i] - gb * v[i]) / L for i in range(q)})
        s = [F.col(f"_s{i}") for i in range(q)]
        hess = {}
        for i in range(q):
            for k in range(i, q):
                hess[(i, k)] = w * ((ha * u[i] * u[k] - hb * v[i] * v[k]) / L - s[i] * s[k])
        return rows, w * F.log(L), [w * x for x in s], hess, w

    try:
        fit = newton_maximise(mf, q, contributions, start, max_iter, tol)
    finally:
        mf.unpersist()
    fit.names = [f"theta{j}" for j in range(1, J)] + [t for t, _ in terms]
    return fit
