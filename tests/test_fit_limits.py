"""Fits without a finite maximum, many factor levels, large-sample tails and rewritten tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkglm.functions import dist
from sparkglm.operators.glm import INTERCEPT, fit_glm
from sparkglm.plans import cohort_models
from sparkglm.sources.sinks import write_table


def terms():
    return [(INTERCEPT, F.lit(1.0)), ("x", F.col("x"))]


def test_separated_group_does_not_converge(spark):
    """Group a has events only where x is 1; group b has both outcomes at either value."""
    rows = [("a", float(i % 2), int(i % 2 and i % 4 == 1)) for i in range(80)]
    rows += [("b", float(i % 2), int(i % 5 < 2 + i % 2)) for i in range(80)]
    df = spark.createDataFrame(rows, "g string, x double, y int")
    fits = {g.key[0]: g for g in fit_glm(df, "y", terms(), "binomial", "logit", by=["g"]).groups}
    assert not fits["a"].converged and fits["b"].converged
    alone = fit_glm(df.where("g = 'b'"), "y", terms(), "binomial", "logit").single()
    assert np.allclose(fits["b"].beta, alone.beta)


def test_steep_cloglog_fit_is_kept(spark):
    """Deaths rise from none to all within two doses, with a mixed one between, so the maximum is finite."""
    rows = [(x, dead, 40 - dead) for x, dead in ((0.0, 0), (1.0, 1), (2.0, 30), (3.0, 40), (4.0, 40))]
    df = spark.createDataFrame(rows, "x double, dead int, alive int")
    share = F.col("dead") / (F.col("dead") + F.col("alive"))
    fit = fit_glm(df, share, terms(), "binomial", "cloglog", weight=F.col("dead") + F.col("alive")).single()
    assert fit.converged and fit.beta[1] > 2


def test_chi_square_tail_of_many_degrees():
    for df in (1e10, 1e12):
        assert abs(dist.chi2_sf(df, df) - 0.5) < 1e-4
        assert abs(dist.chi2_sf(df + 2 * math.sqrt(2 * df), df) - dist.norm_sf(2)) < 1e-4
    below, above = (dist.chi2_sf(x + 500, x) for x in (2 * dist.LARGE_SHAPE - 1, 2 * dist.LARGE_SHAPE + 1))
    assert abs(below - above) < 1e-5


def test_rewritten_table_keeps_no_old_partition(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([(1, 2019), (2, 2020)], "id int, year int"), path, ["year"])
    write_table(spark.createDataFrame([(1, 2020)], "id int, year int"), path, ["year"])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, 2020)]


def test_case_control_sample_recovers_the_cohort(spark, data_root):
    for r in cohort_models.case_control_risk_correction(spark, str(data_root / "sf0.01")).collect():
        assert abs(r.corrected_estimate - r.cohort_estimate) < 4 * r.std_error
        assert r.log_sampling_ratio > 0


@pytest.mark.parametrize("job, parts", [("chd_stepwise_selection", ["steps", "coefficients"]), ("diabetes_nested_test", ["models", "missingness"])])
def test_jobs_write_all_their_tables(spark, data_root, tmp_path, job, parts):
    getattr(cohort_models, f"run_{job}")(spark, str(data_root / "sf0.001"), str(tmp_path))
    assert all(spark.read.parquet(f"{tmp_path}/{job}/{part}").count() for part in parts)
