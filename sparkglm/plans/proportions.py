"""Models of a proportion response: the REM share of total sleep."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.beta import fit_beta_regression
from ..operators.glm import INTERCEPT, fit_glm
from ..sources import ingest
from .common import frame


def rem_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir)
    ok = (F.col("sleep_total_h") > 0) & F.col("sleep_rem_h").isNotNull() & F.col("age").isNotNull() & F.col("bmi").isNotNull()
    return s.where(ok).withColumn("rem_share", F.col("sleep_rem_h") / F.col("sleep_total_h"))


def rem_terms():
    return [(INTERCEPT, F.lit(1.0)), ("age", F.col("age")), ("bmi", F.col("bmi"))]


def rem_share_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quasi-binomial and beta regression of the REM share on age and BMI."""
    rows = rem_rows(spark, data_dir).select("rem_share", "age", "bmi").cache()
    try:
        terms = rem_terms()
        quasi = fit_glm(rows, "rem_share", terms, "quasibinomial", "logit")
        g = quasi.single()
        disp = quasi.dispersion(g)
        se = np.sqrt(np.diag(g.cov_unscaled) * disp)
        out = [("quasibinomial", t, float(g.beta[j]), float(se[j]), disp, g.nobs) for j, (t, _) in enumerate(terms)]
        beta = fit_beta_regression(rows, F.col("rem_share"), terms, np.nan_to_num(g.beta))
    finally:
        rows.unpersist()
    phi = float(beta.beta[-1])
    bse = beta.std_errors
    out += [("beta", t, float(beta.beta[j]), float(bse[j]), phi, beta.nobs) for j, (t, _) in enumerate(terms)]
    out = [r if math.isfinite(r[2]) else (*r[:2], None, *r[3:]) for r in out]
    return frame(spark, out, "model string, term string, estimate double, std_error double, dispersion double, nobs long")
