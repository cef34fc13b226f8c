"""Generalized linear models fitted by IRLS as Spark aggregations.

One IRLS step is one Spark job: every row computes its working weight and
working response from the current coefficients, and a (grouped) aggregation
returns the weighted cross-products X'WX and X'Wz.  Only those p x p sums
reach the driver, where a small solve gives the next coefficients.  The
aggregation is partial on the map side, so a group holding a third of all
rows is summed by every task in parallel and never lands in one task.

Fits over all rows with a canonical link pack the rows into matrices first.
Each task then gets its cross-products by matrix products, for any number of
candidate models in one pass over the rows.

`by=` fits one model per key (per site, per compound, per candidate model of
a selection search) in the same jobs; the per-group coefficients travel back
to the rows as a broadcast join whose size is checked against the number of
groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import dist
from ..functions.special import (
    digamma,
    inv_logit,
    lgamma,
    norm_cdf,
    norm_pdf,
    norm_ppf,
    trigamma,
    xlogy,
)
from .multinomial import newton_maximise, parameter_row

INTERCEPT = "(intercept)"
EPS = 2.220446049250313e-16
# Above this many groups the coefficient table is joined with a shuffle
# instead of being broadcast to every task.
BROADCAST_GROUP_LIMIT = 200_000
#: Largest relative change of any coefficient in the last step of a converged fit.
STEP_TOLERANCE = 1e-3


# --------------------------------------------------------------------------
# Links and families as Column builders
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class Link:
    name: str

    def inverse(self, eta: Column) -> Column:
        n = self.name
        if n == "identity":
            return eta
        if n == "log":
            return F.exp(eta)
        if n == "logit":
            return inv_logit(eta)
        if n == "probit":
            return norm_cdf(eta)
        if n == "cloglog":
            return F.lit(1.0) - F.exp(-F.exp(eta))
        if n == "cauchit":
            return F.lit(0.5) + F.atan(eta) / math.pi
        raise ValueError(n)

    def mu_eta(self, eta: Column, mu: Column) -> Column:
        n = self.name
        if n == "identity":
            return F.lit(1.0)
        if n == "log":
            return mu
        if n == "logit":
            return mu * (F.lit(1.0) - mu)
        if n == "probit":
            return norm_pdf(eta)
        if n == "cloglog":
            return F.exp(eta - F.exp(eta))
        if n == "cauchit":
            return F.lit(1.0 / math.pi) / (F.lit(1.0) + eta * eta)
        raise ValueError(n)

    def link(self, mu: Column) -> Column:
        n = self.name
        if n == "identity":
            return mu
        if n == "log":
            return F.log(mu)
        if n == "logit":
            return F.log(mu / (F.lit(1.0) - mu))
        if n == "probit":
            return norm_ppf(mu)
        if n == "cloglog":
            return F.log(-F.log(F.lit(1.0) - mu))
        if n == "cauchit":
            return F.tan(F.lit(math.pi) * (mu - 0.5))
        raise ValueError(n)

    def inverse_py(self, eta: float) -> float:
        n = self.name
        if n == "identity":
            return eta
        if n == "log":
            return math.exp(eta)
        if n == "logit":
            return 1.0 / (1.0 + math.exp(-eta)) if eta >= 0 else math.exp(eta) / (1.0 + math.exp(eta))
        if n == "probit":
            return 0.5 * math.erfc(-eta / math.sqrt(2.0))
        if n == "cloglog":
            return -math.expm1(-math.exp(eta))
        if n == "cauchit":
            return 0.5 + math.atan(eta) / math.pi
        raise ValueError(n)


@dataclass(frozen=True)
class Family:
    """name is binomial, quasibinomial, poisson, quasipoisson, gaussian or negbin."""

    name: str
    theta: float | None = None  # negative binomial shape k

    @property
    def base(self) -> str:
        return {"quasibinomial": "binomial", "quasipoisson": "poisson"}.get(self.name, self.name)

    @property
    def fixed_dispersion(self) -> bool:
        return self.name in ("binomial", "poisson") or (self.name == "negbin")

    def variance(self, mu: Column) -> Column:
        b = self.base
        if b == "binomial":
            return mu * (F.lit(1.0) - mu)
        if b == "poisson":
            return mu
        if b == "gaussian":
            return F.lit(1.0)
        if b == "negbin":
            return mu + mu * mu / self.theta
        raise ValueError(b)

    def clamp(self, mu: Column) -> Column:
        b = self.base
        if b == "binomial":
            return F.least(F.greatest(mu, F.lit(EPS)), F.lit(1.0 - EPS))
        if b in ("poisson", "negbin"):
            return F.greatest(mu, F.lit(EPS))
        return mu

    def start_mu(self, y: Column, m: Column) -> Column:
        b = self.base
        if b == "binomial":
            return (m * y + 0.5) / (m + 1.0)
        if b == "poisson":
            return y + 0.1
        if b == "negbin":
            return F.when(y == 0, F.lit(1.0 / 6.0)).otherwise(y)
        return y

    def unit_deviance(self, y: Column, mu: Column, m: Column) -> Column:
        b = self.base
        one = F.lit(1.0)
        if b == "binomial":
            return F.lit(2.0) * m * (xlogy(y, y / mu) + xlogy(one - y, (one - y) / (one - mu)))
        if b == "poisson":
            return F.lit(2.0) * m * (xlogy(y, y / mu) - (y - mu))
        if b == "gaussian":
            return m * (y - mu) * (y - mu)
        if b == "negbin":
            th = F.lit(float(self.theta))
            return F.lit(2.0) * m * (xlogy(y, y / mu) - (y + th) * F.log((y + th) / (mu + th)))
        raise ValueError(b)

    def loglik_const(self, y: Column, m: Column) -> Column | None:
        """Row terms of the log-likelihood that do not depend on mu."""
        b = self.base
        if b == "binomial":
            s = m * y
            return lgamma(m + 1.0) - lgamma(s + 1.0) - lgamma(m - s + 1.0)
        if b == "poisson":
            return -m * lgamma(y + 1.0)
        if b == "negbin":
            th = float(self.theta)
            return m * (lgamma(y + th) - F.lit(math.lgamma(th)) - lgamma(y + 1.0) + F.lit(th * math.log(th)))
        return None

    def loglik_var(self, y: Column, mu: Column, m: Column) -> Column | None:
        b = self.base
        one = F.lit(1.0)
        if b == "binomial":
            return m * (xlogy(y, mu) + xlogy(one - y, one - mu))
        if b == "poisson":
            return m * (xlogy(y, mu) - mu)
        if b == "negbin":
            th = F.lit(float(self.theta))
            return m * (xlogy(y, mu) - (y + th) * F.log(mu + th))
        return None


LINKS = {n: Link(n) for n in ("identity", "log", "logit", "probit", "cloglog", "cauchit")}


# --------------------------------------------------------------------------
# Driver-side linear algebra on p x p systems
# --------------------------------------------------------------------------


def find_aliased(gram: np.ndarray, tol: float = 1e-7) -> np.ndarray:
    """Columns that are linear combinations of earlier ones, in term order.

    Sequential Cholesky on the unit-diagonal scaled matrix: a pivot that
    falls below `tol` marks the column as aliased and it is skipped.
    """
    p = gram.shape[0]
    d = np.sqrt(np.clip(np.diag(gram), 0.0, None))
    aliased = d <= 0
    safe = np.where(d > 0, d, 1.0)
    g = gram / np.outer(safe, safe)
    L = np.zeros((p, p))
    for j in range(p):
        if aliased[j]:
            continue
        v = g[j, j] - L[j, :j] @ L[j, :j]
        if v <= tol:
            aliased[j] = True
            continue
        L[j, j] = math.sqrt(v)
        for i in range(j + 1, p):
            if not aliased[i]:
                L[i, j] = (g[i, j] - L[i, :j] @ L[j, :j]) / L[j, j]
    return aliased


def solve_active(gram: np.ndarray, rhs: np.ndarray, active: np.ndarray):
    """Solve on the active columns; return (beta with zeros, inverse)."""
    p = gram.shape[0]
    idx = np.flatnonzero(active)
    beta = np.zeros(p)
    inv = np.full((p, p), np.nan)
    if idx.size == 0:
        return beta, inv
    sub = gram[np.ix_(idx, idx)]
    d = np.sqrt(np.diag(sub))
    d = np.where(d > 0, d, 1.0)
    scaled = sub / np.outer(d, d)
    sinv = np.linalg.pinv(scaled, rcond=1e-13, hermitian=True)
    subinv = sinv / np.outer(d, d)
    beta[idx] = subinv @ rhs[idx]
    inv[np.ix_(idx, idx)] = subinv
    return beta, inv


def _tri_index(p: int):
    return [(i, j) for i in range(p) for j in range(i, p)]


def _unpack_sym(vals, p: int) -> np.ndarray:
    g = np.zeros((p, p))
    for k, (i, j) in enumerate(_tri_index(p)):
        g[i, j] = g[j, i] = vals[k]
    return g


# --------------------------------------------------------------------------
# Fit result
# --------------------------------------------------------------------------


@dataclass
class GroupFit:
    key: tuple
    beta: np.ndarray  # original scale; NaN where aliased
    cov_unscaled: np.ndarray  # inverse Fisher information (phi = 1)
    aliased: np.ndarray
    nobs: int
    sum_weights: float
    deviance: float
    pearson: float
    loglik: float | None
    converged: bool
    iterations: int

    @property
    def rank(self) -> int:
        return int((~self.aliased).sum())

    @property
    def df_residual(self) -> int:
        return self.nobs - self.rank


@dataclass
class GlmFit:
    terms: list[str]
    family: Family
    link: Link
    by: list[str]
    groups: list[GroupFit]
    key_types: list = field(default_factory=list)

    def dispersion(self, g: GroupFit) -> float:
        if self.family.fixed_dispersion:
            return 1.0
        if self.family.base == "gaussian":
            return g.deviance / g.df_residual if g.df_residual > 0 else float("nan")
        return g.pearson / g.df_residual if g.df_residual > 0 else float("nan")

    def single(self) -> GroupFit:
        if len(self.groups) != 1:
            raise ValueError("expected one group")
        return self.groups[0]

    def group(self, key) -> GroupFit | None:
        key = key if isinstance(key, tuple) else (key,)
        for g in self.groups:
            if g.key == key:
                return g
        return None

    def std_errors(self, g: GroupFit, dispersion: float | None = None) -> np.ndarray:
        phi = self.dispersion(g) if dispersion is None else dispersion
        return np.sqrt(np.diag(g.cov_unscaled) * phi)

    def coefficient_rows(self, z_conf: float = 1.959964, exp: bool = False) -> list[dict]:
        """Rows of (keys..., term, estimate, std_error, statistic, p_value)."""
        rows = []
        for g in self.groups:
            phi = self.dispersion(g)
            se = np.sqrt(np.diag(g.cov_unscaled) * phi)
            use_t = not self.family.fixed_dispersion
            for j, term in enumerate(self.terms):
                if g.aliased[j]:
                    continue
                est = float(g.beta[j])
                s = float(se[j])
                stat = est / s if s > 0 else None
                if stat is None:
                    pv = None
                elif use_t:
                    pv = dist.t_two_sided(stat, g.df_residual)
                else:
                    pv = dist.norm_two_sided(stat)
                r = dict(zip(self.by, g.key))
                r.update(term=term, estimate=est, std_error=s, statistic=stat, p_value=pv)
                rows.append(r)
        return rows

    def beta_frame(self, spark: SparkSession, prefix: str = "b_") -> DataFrame:
        """(keys..., b_0..b_{p-1}) for joining back to rows; aliased as 0."""
        p = len(self.terms)
        fields = [T.StructField(k, t, True) for k, t in zip(self.by, self.key_types)]
        fields += [T.StructField(f"{prefix}{j}", T.DoubleType(), True) for j in range(p)]
        data = []
        for g in self.groups:
            b = [None if (g.aliased[j] or not np.isfinite(g.beta[j])) else float(g.beta[j]) for j in range(p)]
            data.append(tuple(g.key) + tuple(b))
        return spark.createDataFrame(data, T.StructType(fields))

    def eta_expr(self, xs: list[Column], offset: Column | None = None) -> Column:
        """Linear predictor for a single-group fit as a literal expression."""
        g = self.single()
        eta = offset if offset is not None else F.lit(0.0)
        for j, x in enumerate(xs):
            if not g.aliased[j]:
                eta = eta + F.lit(float(g.beta[j])) * x
        return eta


# --------------------------------------------------------------------------
# Rows packed into matrices
# --------------------------------------------------------------------------


def _log(v: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(v, 1e-300))


#: Families whose canonical link lets weights and residuals follow from the mean alone.
CANONICAL = {("binomial", "logit"), ("poisson", "log")}


class MatrixBlocks:
    """A model frame's rows as matrices: y, weight, offset, constant log-likelihood, then the design columns."""

    def __init__(self, mf: DataFrame, p: int, family: Family):
        const = family.loglik_const(F.col("_y"), F.col("_m"))
        names = [f"_x{j}" for j in range(p)]

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    block = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                    yield pa.record_batch({"block": pa.array([block.tobytes()], pa.binary())})

        self.p, self.binomial = p, family.base == "binomial"
        self.blocks = mf.select("_y", "_m", "_off", const.alias("_const"), *names).mapInArrow(pack, "block binary").persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> MatrixBlocks:
        return self

    def __exit__(self, *_) -> None:
        self.blocks.unpersist()

    def _sum(self, function: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        """Sum of an array of this shape over all blocks."""
        height = 4 + self.p

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            with np.errstate(all="ignore"):
                for batch in batches:
                    for block in batch.column(0):
                        total += function(np.frombuffer(block.as_buffer()).reshape(height, -1))
            yield pa.record_batch({"at": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})

        out = np.zeros(shape)
        for at, value in self.blocks.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
            out.flat[at] = value
        return out

    @cached_property
    def stats(self) -> Row:
        """Number of rows, sum of weights, constant log-likelihood and the means of the design columns."""
        sums = self._sum(lambda a: np.concatenate([[a.shape[1]], a.sum(1)]), (5 + self.p,))
        n = sums[0]
        return Row(_n=int(n), _sm=sums[2], _llc=sums[4], **{f"_mean{j}": v / n if n else None for j, v in enumerate(sums[5:])})

    def irls_sums(self, betas: np.ndarray | None, centre: np.ndarray) -> list[dict]:
        """Cross-products, deviance and further sums of one IRLS step for each row of `betas`; without, for the starting means."""
        p, binomial = self.p, self.binomial

        def loglik(y, mu):
            return y * _log(mu) + ((1 - y) * _log(1 - mu) if binomial else -mu)

        def step(a: np.ndarray) -> np.ndarray:
            y, m, off = a[:3]
            x = a[4:] - centre[:, None]
            if betas is None:
                mu = ((m * y + 0.5) / (m + 1) if binomial else y + 0.1)[None]
                eta = np.log(mu / (1 - mu) if binomial else mu) - off
            else:
                eta = betas @ x
                mu = np.clip(1 / (1 + np.exp(-(eta + off))), EPS, 1 - EPS) if binomial else np.maximum(np.exp(eta + off), EPS)
            variance = mu * (1 - mu) if binomial else mu
            w, rest = m * variance, y - mu
            varying = m * loglik(y, mu)
            gram = (x * w[:, None, :]) @ x.T
            sums = [(w * eta + m * rest) @ x.T, 2 * (m * loglik(y, y) - varying).sum(1)[:, None], (m * rest**2 / variance).sum(1)[:, None], varying.sum(1)[:, None]]
            return np.concatenate([gram.reshape(len(mu), p * p), *sums], 1)

        tri = [i * p + j for i, j in _tri_index(p)]
        names = [f"_g{q}" for q in range(len(tri))] + [f"_r{i}" for i in range(p)] + ["_dev", "_pear", "_llv"]
        sums = self._sum(step, (1 if betas is None else len(betas), p * p + p + 3))
        return [dict(zip(names, [*row[tri].tolist(), *row[p * p:].tolist()])) for row in sums]


# --------------------------------------------------------------------------
# The fit
# --------------------------------------------------------------------------


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def model_frame(
    df: DataFrame,
    response,
    terms: list[tuple[str, Column]],
    weight=None,
    offset=None,
    by: list[str] | tuple = (),
) -> DataFrame:
    """Project (keys, y, m, off, x_0..x_{p-1}) and drop rows with a missing or NaN value."""
    by = list(by)
    cols = [F.col(k) for k in by]
    cols.append(_as_col(response).cast("double").alias("_y"))
    cols.append((_as_col(weight).cast("double") if weight is not None else F.lit(1.0)).alias("_m"))
    cols.append((_as_col(offset).cast("double") if offset is not None else F.lit(0.0)).alias("_off"))
    cols += [_as_col(c).cast("double").alias(f"_x{j}") for j, (_, c) in enumerate(terms)]
    mf = df.select(*cols)
    names = ["_y", "_m", "_off"] + [f"_x{j}" for j in range(len(terms))]
    cond = None
    for n in names:
        c = F.col(n).isNotNull() & ~F.isnan(F.col(n))
        cond = c if cond is None else cond & c
    return mf.where(cond & (F.col("_m") > 0))


def fit_glm(
    df: DataFrame,
    response,
    terms: list[tuple[str, Column]],
    family: str | Family = "binomial",
    link: str = "logit",
    weight=None,
    offset=None,
    by: list[str] | tuple = (),
    max_iter: int = 25,
    tol: float = 1e-8,
    prepared: DataFrame | None = None,
    start: dict | None = None,
    fixed_active: dict | None = None,
) -> GlmFit:
    """Fit a GLM (per group of `by`) by iteratively reweighted least squares.

    `terms` is an ordered list of (name, Column); include
    ('(intercept)', lit(1.0)) for an intercept.  For binomial data `response`
    is the proportion of successes and `weight` the number of trials.
    `prepared` may pass a frame already built by `model_frame` (and persisted
    by the caller) so that several fits share one projection.
    `fixed_active` maps a group key to a boolean mask of the columns that
    model may use; the others are treated as absent (candidate models of a
    selection search share one frame this way).
    """
    fam = family if isinstance(family, Family) else Family(family)
    lk = LINKS[link]
    by = list(by)
    names = [t for t, _ in terms]
    p = len(terms)
    owns = prepared is None
    mf = model_frame(df, response, terms, weight, offset, by) if owns else prepared
    if not by and (fam.base, lk.name) in CANONICAL:
        with MatrixBlocks(mf, p, fam) as blocks:
            return _irls(blocks, names, fam, lk, by, p, max_iter, tol, start, fixed_active)
    if owns:
        mf = mf.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _irls(mf, names, fam, lk, by, p, max_iter, tol, start, fixed_active)
    finally:
        if owns:
            mf.unpersist()


def fit_masks(blocks: MatrixBlocks, names: list[str], masks: list[list[bool]], family: Family, link: str, name: str, near: np.ndarray | None = None) -> GlmFit:
    """One model per mask of the design columns, all in the same passes.

    `name` is the key column of their numbers; `near` are coefficients of a
    similar model, from which fewer passes are left to go.
    """
    active = {(i,): np.asarray(mask, dtype=bool) for i, mask in enumerate(masks)}
    start = None if near is None else dict.fromkeys(active, near)
    return _irls(blocks, names, family, LINKS[link], [name], blocks.p, 25, 1e-8, start, active)


def _irls(mf, names, fam, lk, by, p, max_iter, tol, start, fixed_active) -> GlmFit:
    packed = isinstance(mf, MatrixBlocks)
    y, m, off = F.col("_y"), F.col("_m"), F.col("_off")
    xs = [F.col(f"_x{j}") for j in range(p)]
    has_int = INTERCEPT in names
    int_idx = names.index(INTERCEPT) if has_int else -1

    # Pass 1: sizes, column means for centring, constant log-likelihood terms.
    if packed:
        common = mf.stats
        stats = dict.fromkeys(fixed_active if by else [()], common) if common["_n"] else {}
        key_types = [T.IntegerType() for _ in by]
    else:
        const = fam.loglik_const(y, m)
        stat_aggs = [F.count(F.lit(1)).alias("_n"), F.sum(m).alias("_sm")]
        stat_aggs += [F.avg(x).alias(f"_mean{j}") for j, x in enumerate(xs)]
        if const is not None:
            stat_aggs.append(F.sum(const).alias("_llc"))
        stats_rows = (mf.groupBy(*by).agg(*stat_aggs) if by else mf.agg(*stat_aggs)).collect()
        key_types = [mf.schema[k].dataType for k in by]
        stats = {tuple(r[k] for k in by): r for r in stats_rows if r["_n"]}
    keys = list(stats.keys())

    # Global centring constants (columns other than the intercept).
    centre = np.zeros(p)
    if has_int:
        tot = sum(stats[k]["_n"] for k in keys) or 1
        for j in range(p):
            if j != int_idx:
                centre[j] = sum((stats[k][f"_mean{j}"] or 0.0) * stats[k]["_n"] for k in keys) / tot
    xc = [xs[j] - F.lit(float(centre[j])) if centre[j] != 0.0 else xs[j] for j in range(p)]
    A = np.eye(p)
    if has_int:
        for j in range(p):
            if j != int_idx:
                A[int_idx, j] = -centre[j]

    # Coefficients are held on the centred scale during iterations.
    beta_c: dict[tuple, np.ndarray | None] = {k: None for k in keys}
    if start:
        Ainv = np.linalg.inv(A)
        for k in keys:
            if k in start and start[k] is not None:
                b0 = np.nan_to_num(np.asarray(start[k], dtype=float))
                beta_c[k] = Ainv @ b0
    active: dict[tuple, np.ndarray] = {}
    resolved: set = set()
    if fixed_active:
        for k in keys:
            if k in fixed_active:
                active[k] = np.asarray(fixed_active[k], dtype=bool)
                if beta_c[k] is not None:
                    beta_c[k] = np.where(active[k], beta_c[k], 0.0)

    exact_step = fam.base == "gaussian" and lk.name == "identity"
    tri = _tri_index(p)
    dev_old: dict[tuple, float] = {}
    conv: dict[tuple, bool] = {k: False for k in keys}
    last: dict[tuple, dict] = {}
    iters = 0

    for it in range(max_iter + 1):
        iters = it
        first = all(beta_c[k] is None for k in keys)
        if packed:
            # The starting means are the same for all models; converged models keep their sums.
            moving = [k for k in keys if not conv[k]]
            found = mf.irls_sums(None if first else np.array([beta_c[k] for k in moving]), centre)
            res = dict(zip(moving, found * len(moving) if first else found))
        else:
            res = _column_sums(mf, fam, lk, by, key_types, xc, None if first else beta_c)

        all_done = True
        for k in keys:
            r = res.get(k)
            if r is None:
                continue
            dev = r["_dev"]
            gram = _unpack_sym([r[f"_g{q}"] or 0.0 for q in range(len(tri))], p)
            rhs = np.array([r[f"_r{i}"] or 0.0 for i in range(p)])
            finite = dev is not None and math.isfinite(dev) and np.all(np.isfinite(gram))
            if not finite and beta_c[k] is not None and k in last:
                # Step halving towards the last good coefficients.
                beta_c[k] = 0.5 * (beta_c[k] + last[k]["beta_c"])
                all_done = False
                continue
            if k not in active:
                active[k] = ~find_aliased(gram)
            elif k not in resolved:
                # A candidate's own columns may still be collinear in its group.
                idx = np.flatnonzero(active[k])
                sub_aliased = find_aliased(gram[np.ix_(idx, idx)])
                active[k] = active[k].copy()
                active[k][idx[sub_aliased]] = False
            resolved.add(k)
            new_b, inv = solve_active(gram, rhs, active[k])
            if not first and k in dev_old and not conv[k]:
                # Without a finite maximum the deviance settles while coefficients go on growing.
                moved = np.abs(new_b - beta_c[k])[active[k]] / (np.abs(new_b[active[k]]) + 0.1)
                if abs(dev - dev_old[k]) / (abs(dev) + 0.1) < tol and np.all(moved < STEP_TOLERANCE):
                    conv[k] = True
            if not first and exact_step:
                # Least squares: the first solve is exact, this pass only measures it.
                conv[k] = True
            last[k] = dict(
                beta_c=beta_c[k] if beta_c[k] is not None else new_b,
                inv=inv, dev=dev, pear=r["_pear"], llv=r["_llv"] if "_llv" in r else None,
                next=new_b,
            )
            if not first:
                dev_old[k] = dev
            if not conv[k]:
                beta_c[k] = new_b
                all_done = False
        if all_done and not first:
            break

    groups = []
    for k in keys:
        st = stats[k]
        L = last.get(k)
        if L is None:
            continue
        b_c = L["next"]
        beta = A @ b_c
        aliased = ~active[k]
        inv_full = np.nan_to_num(L["inv"])
        cov = A @ inv_full @ A.T
        beta = np.where(aliased, np.nan, beta)
        cov[aliased, :] = np.nan
        cov[:, aliased] = np.nan
        ll = None
        if L["llv"] is not None:
            ll = L["llv"] + (st["_llc"] if "_llc" in st.asDict() and st["_llc"] is not None else 0.0)
        elif fam.base == "gaussian":
            n = st["_n"]
            ll = -0.5 * n * (math.log(2 * math.pi * L["dev"] / n) + 1.0) if L["dev"] > 0 else None
        groups.append(
            GroupFit(
                key=k, beta=beta, cov_unscaled=cov, aliased=aliased, nobs=int(st["_n"]),
                sum_weights=float(st["_sm"]), deviance=float(L["dev"]), pearson=float(L["pear"]),
                loglik=ll, converged=bool(conv[k]),
                iterations=iters,
            )
        )
    return GlmFit(terms=names, family=fam, link=lk, by=by, groups=groups, key_types=key_types)


def _column_sums(mf, fam, lk, by, key_types, xc, beta_c) -> dict:
    """Sums of one IRLS step by group, at the coefficients or, without, at the starting means."""
    spark = mf.sparkSession
    y, m, off = F.col("_y"), F.col("_m"), F.col("_off")
    p = len(xc)
    tri = _tri_index(p)
    first = beta_c is None
    if first:
        mu = fam.start_mu(y, m)
        eta_nooff = lk.link(mu) - off
        frame = mf
    else:
        if by:
            bfields = [T.StructField(kname, kt, True) for kname, kt in zip(by, key_types)]
            bfields += [T.StructField(f"_b{j}", T.DoubleType(), True) for j in range(p)]
            bdata = [tuple(k) + tuple(float(v) for v in beta_c[k]) for k in beta_c if beta_c[k] is not None]
            bdf = spark.createDataFrame(bdata, T.StructType(bfields))
            frame = mf.join(F.broadcast(bdf) if len(beta_c) <= BROADCAST_GROUP_LIMIT else bdf, on=by, how="inner")
            eta_nooff = F.lit(0.0)
            for j in range(p):
                eta_nooff = eta_nooff + F.col(f"_b{j}") * xc[j]
        else:
            # A broadcast row, not literals, so that every step runs the same compiled plan.
            frame = mf.crossJoin(F.broadcast(parameter_row(spark, beta_c[()], "_b")))
            eta_nooff = F.lit(0.0)
            for j in range(p):
                eta_nooff = eta_nooff + F.col(f"_b{j}") * xc[j]
        mu = fam.clamp(lk.inverse(eta_nooff + off))
    frame = frame.select(*by, "_y", "_m", "_off", *[f"_x{j}" for j in range(p)],
                         eta_nooff.alias("_eta0"))
    eta0 = F.col("_eta0")
    mu = fam.clamp(lk.inverse(eta0 + off)) if not first else fam.start_mu(y, m)
    frame = frame.select("*", mu.alias("_mu"))
    muc = F.col("_mu")
    dmu = F.greatest(lk.mu_eta(eta0 + off, muc), F.lit(EPS)) if lk.name != "identity" else F.lit(1.0)
    var = fam.variance(muc)
    frame = frame.select("*", dmu.alias("_dmu"), var.alias("_var"))
    dmuc, varc = F.col("_dmu"), F.col("_var")
    w = m * dmuc * dmuc / varc
    z = eta0 + (y - muc) / dmuc
    frame = frame.select("*", w.alias("_w"), z.alias("_z"))
    wc, zc = F.col("_w"), F.col("_z")
    aggs = [F.sum(wc * xc[i] * xc[j]).alias(f"_g{k}") for k, (i, j) in enumerate(tri)]
    aggs += [F.sum(wc * xc[i] * zc).alias(f"_r{i}") for i in range(p)]
    aggs.append(F.sum(fam.unit_deviance(y, muc, m)).alias("_dev"))
    aggs.append(F.sum(m * (y - muc) * (y - muc) / varc).alias("_pear"))
    llv = fam.loglik_var(y, muc, m)
    if llv is not None:
        aggs.append(F.sum(llv).alias("_llv"))
    rows = (frame.groupBy(*by).agg(*aggs) if by else frame.agg(*aggs)).collect()
    return {tuple(r[k] for k in by): r for r in rows}


def aic(fit: GlmFit, g: GroupFit, extra_params: int = 0) -> float | None:
    if g.loglik is None:
        return None
    k = g.rank + extra_params + (1 if fit.family.base == "gaussian" else 0)
    return -2.0 * g.loglik + 2.0 * k


# --------------------------------------------------------------------------
# Negative binomial with the shape estimated by maximum likelihood
# --------------------------------------------------------------------------


def fit_negbin_ml(
    df: DataFrame,
    response,
    terms: list[tuple[str, Column]],
    offset=None,
    max_iter: int = 50,
    tol: float = 1e-10,
) -> tuple[GlmFit, float, float]:
    """Negative binomial regression with the shape theta estimated by maximum likelihood.

    Starts from the Poisson fit and a moment estimate of theta, then takes
    joint Newton steps on (beta, theta) with the exact score and Hessian; each
    step is one aggregation.  A last IRLS pass at the final theta returns the
    usual fit object.  Returns (fit, theta, standard error of theta).
    """
    mf = model_frame(df, response, terms, None, offset).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pois = fit_glm(None, None, terms, "poisson", "log", prepared=mf)
        g = pois.single()
        active = np.flatnonzero(~g.aliased)
        xs = [F.col(f"_x{j}") for j in active]
        y, off = F.col("_y"), F.col("_off")
        k = len(active)

        def eta_of(beta):
            eta = off
            for b, x in zip(beta, xs):
                eta = eta + F.lit(b) * x
            return eta

        mu0 = F.exp(eta_of(g.beta[active]))
        r = mf.select((y / mu0 - 1.0).alias("_q")).agg(F.sum(F.col("_q") ** 2).alias("s"), F.count("*").alias("n")).collect()[0]
        theta0 = r["n"] / r["s"] if r["s"] else 1.0

        def contributions(rows, par):
            beta, th = par[:k], par[k]
            rows = rows.withColumn("_mean", F.exp(eta_of(beta)))
            mu = F.col("_mean")
            rows = rows.withColumn("_tm", th + mu)
            tm = F.col("_tm")
            ll = lgamma(y + th) - lgamma(th) - lgamma(y + 1.0) + th * F.log(th / tm) + xlogy(y, mu / tm)
            ll = F.when(th > 0, ll)
            rows = rows.withColumns({"_d_eta": th * (y - mu) / tm, "_h_eta": -th * mu * (th + y) / (tm * tm), "_h_eta_th": (y - mu) * mu / (tm * tm)})
            d_eta, h_eta, h_eta_th = F.col("_d_eta"), F.col("_h_eta"), F.col("_h_eta_th")
            score = [d_eta * x for x in xs]
            score.append(digamma(y + th) - digamma(th) + F.log(th / tm) + (mu - y) / tm)
            hess = {}
            for i in range(k):
                for j in range(i, k):
                    hess[(i, j)] = h_eta * xs[i] * xs[j]
                hess[(i, k)] = h_eta_th * xs[i]
            hess[(k, k)] = trigamma(y + th) - trigamma(th) + F.lit(1.0) / th - F.lit(1.0) / tm - (mu - y) / (tm * tm)
            return rows, ll, score, hess, F.lit(1.0)

        start = np.concatenate([g.beta[active], [theta0]])
        joint = newton_maximise(mf, k + 1, contributions, start, max_iter, tol)
        theta = float(joint.beta[k])
        th_se = float(math.sqrt(joint.cov[k, k])) if joint.cov[k, k] > 0 else float("nan")
        beta_full = np.zeros(len(terms))
        beta_full[active] = joint.beta[:k]
        fit = fit_glm(None, None, terms, Family("negbin", theta), "log", prepared=mf, start={(): beta_full})
        return fit, theta, th_se
    finally:
        mf.unpersist()
