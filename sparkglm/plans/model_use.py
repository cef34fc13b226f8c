"""Use of fitted coronary models: how well the selected model classifies, and scores of new visits."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.special import inv_logit
from ..operators.glm import INTERCEPT, fit_glm
from ..sources import ingest
from ..sources.sinks import write_small, write_table
from .cohort_models import chd_model_rows, chd_rows, chd_selection, chd_terms
from .common import Z975, frame
from .features import factor_levels
from .linear import linear_expr, quad_form
from .risk_score import calibration_of, confusion_of, flag_best, scores_of, threshold_sweep

#: Visits before this instant (2024-01-01 UTC, in seconds) train the model that scores later ones.
TRAINED_BEFORE = 1_704_067_200
FACTORS = ["behaviour_type", "arcus"]


@dataclass
class LogisticModel:
    """Coefficients by term name, with the factor levels that the fitting rows had.

    A term is '(intercept)', a column, or 'column=level' for an indicator.  A
    coefficient that could not be estimated is NaN and has no effect.
    """

    terms: list[str]
    beta: np.ndarray
    cov: np.ndarray
    levels: dict[str, list[str]]

    def columns(self) -> list[Column]:
        """Design columns, in the order of the terms."""
        made = []
        for term in self.terms:
            name, _, level = term.partition("=")
            made.append(F.lit(1.0) if term == INTERCEPT else (F.col(name) == level).cast("double") if level else F.col(name).cast("double"))
        return made

    def usable(self) -> Column:
        """Whether a row has every predictor, with factor levels that the model knows."""
        numeric = {t for t in self.terms if t != INTERCEPT and "=" not in t}
        return reduce(and_, [F.col(c).isNotNull() for c in sorted(numeric)] + [F.coalesce(F.col(c).isin(known), F.lit(False)) for c, known in self.levels.items()], F.lit(True))


def predict(rows: DataFrame, model: LogisticModel) -> DataFrame:
    """The rows with eta, risk and its 95 % limits lower and upper; NULL where the model can't be applied."""
    xs = model.columns()
    scored = rows.withColumn("eta", F.when(model.usable(), linear_expr(xs, model.beta)))
    half = F.when(F.col("eta").isNotNull(), Z975 * F.sqrt(quad_form(xs, np.nan_to_num(model.cov))))
    return scored.withColumns({"risk": inv_logit(F.col("eta")), "lower": inv_logit(F.col("eta") - half), "upper": inv_logit(F.col("eta") + half)})


def save_model(spark: SparkSession, model: LogisticModel, path: str) -> None:
    """Write a model so that `load_model` restores it."""
    rows = [(j, t, b, np.nan_to_num(c).tolist()) for j, (t, b, c) in enumerate(zip(model.terms, model.beta, model.cov))]
    write_small(frame(spark, rows, "position int, term string, estimate double, covariance array<double>"), f"{path}/coefficients")
    write_small(frame(spark, [(c, v) for c, known in model.levels.items() for v in known], "factor string, level string"), f"{path}/levels")


def load_model(spark: SparkSession, path: str) -> LogisticModel:
    rows = spark.read.parquet(f"{path}/coefficients").orderBy("position").collect()
    levels: dict[str, list[str]] = {}
    for r in spark.read.parquet(f"{path}/levels").orderBy("factor", "level").collect():
        levels.setdefault(r.factor, []).append(r.level)
    beta = np.array([np.nan if r.estimate is None else r.estimate for r in rows])
    return LogisticModel([r.term for r in rows], beta, np.array([r.covariance for r in rows]), levels)


def train_on_earlier_visits(spark: SparkSession, data_dir: str) -> LogisticModel:
    """The coronary model of all terms, fitted on the complete visits before `TRAINED_BEFORE`."""
    rows = chd_rows(spark, data_dir).where(F.col("screened_at") < F.timestamp_seconds(F.lit(TRAINED_BEFORE))).persist()
    try:
        terms, _ = chd_terms(rows)
        fit = fit_glm(rows, "chd", terms, "binomial", "logit").single()
        levels = {c: factor_levels(rows, c) for c in FACTORS}
    finally:
        rows.unpersist()
    return LogisticModel([t for t, _ in terms], fit.beta, fit.cov_unscaled, levels)


def score_later_visits(spark: SparkSession, data_dir: str, model: LogisticModel) -> DataFrame:
    new = ingest.clean_screenings(spark, data_dir).where(F.col("screened_at") >= F.timestamp_seconds(F.lit(TRAINED_BEFORE)))
    return predict(new, model).select("screening_id", "site_code", "screened_at", "chd", "eta", "risk", "lower", "upper")


def chd_score_new_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coronary risk of every visit since 2024, from a model of the visits before."""
    return score_later_visits(spark, data_dir, train_on_earlier_visits(spark, data_dir))


def run_chd_score_new_visits(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the fitted model, for scoring without a refit, and the scored visits."""
    model = train_on_earlier_visits(spark, data_dir)
    save_model(spark, model, f"{out_dir}/chd_score_new_visits/model")
    write_table(score_later_visits(spark, data_dir, model), f"{out_dir}/chd_score_new_visits/visits")


def selected_model_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """chd and fitted risk of the rows that backward selection used, under its final model."""
    rows = chd_model_rows(spark, data_dir)
    _, terms, final = chd_selection(rows)
    return rows.select("chd", inv_logit(linear_expr([c for _, c in terms], final.beta)).alias("risk"))


def chd_selected_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification by the selected coronary model at cutoffs 0.01 to 0.50; the one with best F1 is marked."""
    return flag_best(threshold_sweep(selected_model_risks(spark, data_dir)))


def run_chd_selected_model_evaluation(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the sweep, the confusion matrix at 0.5, the calibration in ten bins and the scores."""
    scored = selected_model_risks(spark, data_dir).persist()
    try:
        for name, table in (("sweep", flag_best(threshold_sweep(scored))), ("confusion", confusion_of(scored, 0.5)), ("calibration", calibration_of(scored)), ("scores", scores_of(scored))):
            write_small(table, f"{out_dir}/chd_selected_model_evaluation/{name}")
    finally:
        scored.unpersist()
