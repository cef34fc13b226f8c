"""Least-squares fits, their inference, intervals and row diagnostics.

A fit is one pass for X'X and X'y plus one pass for the residual sum of
squares; the p x p inverse then travels back to the rows as literals, so
per-row intervals and leverages are projections without a shuffle.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dist
from ..functions.special import norm_ppf
from ..operators.glm import INTERCEPT, GlmFit, fit_glm
from ..operators.ranks import cumulative_sums
from ..sources import ingest
from .common import frame, grid_frame
from .features import indicator_terms


def ols(df: DataFrame, response, terms, by=()) -> GlmFit:
    return fit_glm(df, response, terms, "gaussian", "identity", by=by)


def quad_form(xs: list[Column], M: np.ndarray) -> Column:
    """x' M x as a Column, for a small literal matrix M."""
    p = len(xs)
    acc = F.lit(0.0)
    for i in range(p):
        for j in range(p):
            if M[i, j] != 0 and np.isfinite(M[i, j]):
                acc = acc + F.lit(float(M[i, j])) * xs[i] * xs[j]
    return acc


def linear_expr(xs: list[Column], beta: np.ndarray) -> Column:
    acc = F.lit(0.0)
    for x, b in zip(xs, beta):
        if np.isfinite(b):
            acc = acc + F.lit(float(b)) * x
    return acc


def _sbp_rows(spark, data_dir):
    s = ingest.clean_screenings(spark, data_dir)
    return s.where(F.col("sbp").isNotNull() & F.col("age").isNotNull() & F.col("bmi").isNotNull())


def sbp_terms() -> list:
    """Intercept, age and BMI: the terms of the systolic pressure model."""
    return [(INTERCEPT, F.lit(1.0)), ("age", F.col("age")), ("bmi", F.col("bmi"))]


# Least-squares line of systolic pressure on age from centred sums.
OLS_SIMPLE_FIT_SQL = f"""
WITH r AS (SELECT sbp, age FROM ({ingest.CLEAN_SCREENINGS_SQL}) WHERE sbp IS NOT NULL AND age IS NOT NULL),
m AS (SELECT count(*) AS n, avg(sbp) AS my, avg(age) AS mx FROM r),
s AS (SELECT sum((age - mx) * (sbp - my)) AS sxy, sum((age - mx) * (age - mx)) AS sxx FROM r, m)
SELECT n, my - (sxy / sxx) * mx AS intercept, sxy / sxx AS slope, my - (sxy / sxx) * mx + 50 * (sxy / sxx) AS fitted_at_50
FROM m, s
"""


def ols_simple_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir).where(F.col("sbp").isNotNull() & F.col("age").isNotNull())
    g = s.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.covar_pop("age", "sbp").alias("sxy"),
        F.var_pop("age").alias("sxx"),
        F.avg("age").alias("mx"),
        F.avg("sbp").alias("my"),
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    g = g.select("n", (F.col("my") - slope * F.col("mx")).alias("intercept"), slope.alias("slope"))
    return g.withColumn("fitted_at_50", F.col("intercept") + 50.0 * F.col("slope"))


def ols_multiple_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir).where(
        F.col("sbp").isNotNull() & F.col("age").isNotNull() & F.col("bmi").isNotNull()
        & F.col("sex").isNotNull() & F.col("behaviour_type").isNotNull()
    )
    terms = sbp_terms() + [("sex=M", (F.col("sex") == "M").cast("double"))]
    terms += indicator_terms(s, "behaviour_type", baseline="A1")
    fit = ols(s, "sbp", terms)
    g = fit.single()
    tq = dist.t_ppf(0.975, g.df_residual)
    rows = []
    for r in fit.coefficient_rows():
        r["conf_low"] = r["estimate"] - tq * r["std_error"]
        r["conf_high"] = r["estimate"] + tq * r["std_error"]
        rows.append(r)
    return frame(spark, rows, "term string, estimate double, std_error double, statistic double, p_value double, conf_low double, conf_high double")


def ols_rate_response(spark: SparkSession, data_dir: str) -> DataFrame:
    cc, _ = ingest.cell_counts_with_exposure(spark, data_dir)
    lr = F.log("dose_rate")
    terms = [(INTERCEPT, F.lit(1.0)), ("dose_gy", F.col("dose_gy")), ("log_rate", lr), ("dose_gy:log_rate", F.col("dose_gy") * lr)]
    fit = ols(cc, F.col("n_aberrations") / F.col("n_cells"), terms)
    return frame(spark, fit.coefficient_rows(), "term string, estimate double, std_error double")


def sbp_fit(spark: SparkSession, data_dir: str):
    rows = _sbp_rows(spark, data_dir)
    fit = ols(rows, "sbp", sbp_terms())
    return rows, fit, fit.single()


def ols_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, fit, g = sbp_fit(spark, data_dir)
    st = rows.agg(F.var_pop("sbp").alias("v"), F.count(F.lit(1)).alias("n")).collect()[0]
    n, p = g.nobs, g.rank
    sse = g.deviance
    sst = st["v"] * st["n"]
    mse = sse / (n - p)
    r2 = 1.0 - sse / sst
    f = ((sst - sse) / (p - 1)) / mse
    row = dict(
        nobs=n, sse=sse, mse=mse, sigma=math.sqrt(mse), sigma_ml=math.sqrt(sse / n), r2=r2,
        adj_r2=1.0 - (1.0 - r2) * (n - 1) / (n - p), f_statistic=f, f_p_value=dist.f_sf(f, p - 1, n - p),
    )
    return frame(spark, [row], "nobs long, sse double, mse double, sigma double, sigma_ml double, r2 double, adj_r2 double, f_statistic double, f_p_value double")


def _xs():
    return [F.lit(1.0), F.col("age"), F.col("bmi")]


def ols_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, fit, g = sbp_fit(spark, data_dir)
    V = g.cov_unscaled * fit.dispersion(g)
    tq = dist.t_ppf(0.975, g.df_residual)
    xs = _xs()
    out = rows.select("screening_id", linear_expr(xs, g.beta).alias("fitted"), F.sqrt(quad_form(xs, V)).alias("se_fit"))
    return out.withColumns({"lower": F.col("fitted") - tq * F.col("se_fit"), "upper": F.col("fitted") + tq * F.col("se_fit")})


def ols_prediction_intervals(spark: SparkSession, data_dir: str, m: int = 1, bmi: float = 27.0) -> DataFrame:
    rows, fit, g = sbp_fit(spark, data_dir)
    s2 = fit.dispersion(g)
    V = g.cov_unscaled * s2
    tq = dist.t_ppf(0.975, g.df_residual)
    grid = grid_frame(spark, 71, "i").select((F.col("i") + 20).cast("double").alias("age"), F.lit(bmi).alias("bmi"))
    xs = _xs()
    out = grid.select("age", "bmi", linear_expr(xs, g.beta).alias("fitted"), F.sqrt(F.lit(s2 / m) + quad_form(xs, V)).alias("se_pred"))
    return out.withColumns({"lower": F.col("fitted") - tq * F.col("se_pred"), "upper": F.col("fitted") + tq * F.col("se_pred")})


def ols_row_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, fit, g = sbp_fit(spark, data_dir)
    s = math.sqrt(fit.dispersion(g))
    xs = _xs()
    out = rows.select(
        "screening_id", "sbp", linear_expr(xs, g.beta).alias("fitted"), quad_form(xs, g.cov_unscaled).alias("leverage")
    )
    out = out.withColumn("resid", F.col("sbp") - F.col("fitted"))
    return out.select(
        "screening_id", "fitted", "resid", "leverage", (F.col("resid") / (F.lit(s) * F.sqrt(F.lit(1.0) - F.col("leverage")))).alias("std_resid")
    )


def _residuals(spark, data_dir):
    rows, fit, g = sbp_fit(spark, data_dir)
    fitted = linear_expr(_xs(), g.beta)
    return rows.select("screening_id", fitted.alias("fitted"), (F.col("sbp") - fitted).alias("resid"))


def residual_normal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ECDF of residuals: running counts over distinct residual values."""
    res = _residuals(spark, data_dir)
    per_value = res.groupBy("resid").agg(F.count(F.lit(1)).alias("c"))
    cum = cumulative_sums(per_value, "resid", ["c"])
    total = per_value.agg(F.sum("c").alias("_n"))
    ecdf = cum.crossJoin(F.broadcast(total)).select("resid", (F.col("cum_c") / F.col("_n")).alias("ecdf"))
    out = res.join(ecdf, "resid")
    return out.select("screening_id", "fitted", "resid", "ecdf", norm_ppf(F.col("ecdf")).alias("normal_q"))


def approx_residual_ecdf(spark: SparkSession, data_dir: str, buckets: int = 4000) -> DataFrame:
    """ECDF positions from bucket counts at approximate quantiles, without a global sort.

    Each residual gets the share of rows in its own and all lower buckets;
    with `buckets` slices the error is about 1 / buckets of the rows.
    """
    res = _residuals(spark, data_dir)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = res.agg(F.percentile_approx("resid", probs, 1_000_000).alias("b")).collect()[0]["b"]
    splits = [-float("inf")] + sorted(set(float(b) for b in bounds)) + [float("inf")]
    bz = Bucketizer(splits=splits, inputCol="resid", outputCol="_bk")
    with_b = bz.transform(res)
    counts = with_b.groupBy("_bk").agg(F.count(F.lit(1)).alias("c"))
    cum = cumulative_sums(counts, "_bk", ["c"])
    total = counts.agg(F.sum("c").alias("_n"))
    pos = cum.crossJoin(total).select("_bk", (F.col("cum_c") / F.col("_n")).alias("ecdf_approx"))
    out = with_b.join(F.broadcast(pos), "_bk")
    return out.select(
        "screening_id", "resid", "ecdf_approx", F.when(F.col("ecdf_approx") < 1.0, norm_ppf(F.col("ecdf_approx"))).alias("normal_q")
    )


def sse_candidate_grid(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """SSE of every candidate line from one pass of sufficient statistics.

    SSE(b0, b1) = Syy - 2 b1 Sxy + b1^2 Sxx + n (ybar - b0 - b1 xbar)^2 with
    centred sums, so the 10,000 candidates cost one scan, not 10,000.
    """
    s = ingest.clean_screenings(spark, data_dir).where(F.col("sbp").isNotNull() & F.col("age").isNotNull())
    st = s.agg(
        F.count(F.lit(1)).alias("n"), F.avg("age").alias("mx"), F.avg("sbp").alias("my"),
        F.var_pop("age").alias("vx"), F.var_pop("sbp").alias("vy"), F.covar_pop("age", "sbp").alias("cxy"),
    )
    g = grid_frame(spark, size, "i").crossJoin(grid_frame(spark, size, "j")).crossJoin(F.broadcast(st))
    b0 = F.lit(60.0) + F.lit(100.0) * F.col("i") / float(size - 1)
    b1 = F.lit(2.0) * F.col("j") / float(size - 1)
    g = g.select("i", "j", b0.alias("b0"), b1.alias("b1"), "n", "mx", "my", "vx", "vy", "cxy")
    d = F.col("my") - F.col("b0") - F.col("b1") * F.col("mx")
    sse = F.col("n") * (F.col("vy") - 2 * F.col("b1") * F.col("cxy") + F.col("b1") * F.col("b1") * F.col("vx") + d * d)
    g = g.select("i", "j", "b0", "b1", sse.alias("sse"))
    best = g.agg(F.min(F.struct("sse", "i", "j")).alias("_m"))
    return g.crossJoin(best).select(
        "i", "j", "b0", "b1", "sse", ((F.col("i") == F.col("_m.i")) & (F.col("j") == F.col("_m.j"))).alias("best")
    )


def normal_loglik_grid(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Normal log-likelihood of every (mean, sd) candidate from one pass of n, mean and variance."""
    s = ingest.clean_screenings(spark, data_dir).where(F.col("chol").isNotNull())
    st = s.agg(F.count(F.lit(1)).alias("n"), F.avg("chol").alias("mx"), F.var_pop("chol").alias("vx"))
    g = grid_frame(spark, size, "i").crossJoin(grid_frame(spark, size, "j")).crossJoin(F.broadcast(st))
    m = F.lit(150.0) + F.lit(150.0) * F.col("i") / float(size - 1)
    sd = F.lit(20.0) + F.lit(60.0) * F.col("j") / float(size - 1)
    g = g.select("i", "j", m.alias("mean"), sd.alias("sd"), "n", "mx", "vx")
    ss = F.col("n") * (F.col("vx") + (F.col("mx") - F.col("mean")) ** 2)
    ll = -F.col("n") * (F.lit(0.5 * math.log(2 * math.pi)) + F.log("sd")) - ss / (2 * F.col("sd") * F.col("sd"))
    g = g.select("i", "j", "mean", "sd", ll.alias("loglik"))
    best = g.agg(F.max(F.struct("loglik", (-F.col("i")).alias("ni"), (-F.col("j")).alias("nj"))).alias("_m"))
    is_best = (F.col("i") == -F.col("_m.ni")) & (F.col("j") == -F.col("_m.nj"))
    return g.crossJoin(best).select("i", "j", "mean", "sd", "loglik", is_best.alias("best"))
