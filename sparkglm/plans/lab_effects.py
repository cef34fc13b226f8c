"""Differences between laboratories in the dose-response assays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.grouped import durable
from ..operators.mixed import fit_nested_intercepts
from ..sources import ingest

#: Standard deviations below this are reported as 0.
LEAST_SD = 0.01


def assay_random_lab_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each compound's dose-response curve with random intercepts of laboratories and of batches.

    lab_sd tells how far laboratories differ on the logit scale, batch_sd how far
    batches of one laboratory do.  A compound tested by a single laboratory or at
    a single dose, or without a unique finite maximum, has no estimates.
    """
    trials = ingest.valid_dose_trials(spark, data_dir)
    columns = ["compound", "lab_code", F.col("conc").alias("x"), F.col("n_dead").alias("y"), F.col("n_total").alias("m")]
    batches = durable(trials.select(*columns).groupBy("compound", "lab_code", "x", "y", "m").agg(F.count("*").alias("n")))
    sizes = batches.groupBy("compound").agg(F.count_distinct("lab_code").alias("n_labs"), F.sum("n").alias("n_batches"), F.count_distinct("x").alias("doses"))
    fits = fit_nested_intercepts(batches.join(sizes.where("n_labs > 1 and doses > 1").select("compound"), "compound"), ["compound"], "lab_code")
    known = lambda c: F.when(F.col("converged"), c)
    deviation = lambda c: known(F.when(F.abs(c) < LEAST_SD, 0.0).otherwise(F.abs(c)))
    return sizes.join(fits, "compound", "left").select(
        "compound", "n_labs", "n_batches", known(F.col("p0")).alias("beta0"), known(F.col("p1")).alias("beta1"),
        deviation("p2").alias("lab_sd"), deviation("p3").alias("batch_sd"), F.coalesce("converged", F.lit(False)).alias("converged"))
