"""Checks of the coronary models: smooth residual curves, and odds ratios with and without the other predictors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.special import inv_logit
from ..operators.glm import INTERCEPT, GlmFit, fit_glm
from ..operators.smooth import local_quadratic
from ..sources import ingest
from .cohort_models import chd_rows, chd_terms
from .common import Z975, frame


def _single_maximum(fit: GlmFit) -> bool:
    return bool(fit.groups) and fit.single().converged and not fit.single().aliased.any()


def chd_smoothed_fit_checks(spark: SparkSession, data_dir: str, points: int = 80, span: float = 0.75) -> DataFrame:
    """Smooth curves that show where a model of coronary events on height and smoking goes wrong.

    Deviance residuals are smoothed against the linear predictor and each
    predictor; a good model has curves near 0.  Events are smoothed against the
    fitted probability, where a good model follows the diagonal.  Visits equal in
    height and smoking are counted once, so the work after that grows with the
    number of different pairs.  No rows if the model has no unique finite maximum.
    """
    known = ingest.clean_screenings(spark, data_dir).where("chd is not null and height_in is not null and cigs is not null")
    visits = known.groupBy("height_in", "cigs").agg(F.count("*").alias("n"), F.sum("chd").cast("double").alias("events")).persist()
    try:
        terms = [(INTERCEPT, F.lit(1.0)), ("height_in", F.col("height_in")), ("cigs", F.col("cigs"))]
        fit = fit_glm(visits, F.col("events") / F.col("n"), terms, "binomial", "logit", weight=F.col("n"))
        curves = []
        if _single_maximum(fit):
            eta = fit.eta_expr([c for _, c in terms])
            # log(1 + exp(x)) without overflow; the residual of an event is positive, of none negative.
            softplus = lambda x: F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))
            residuals = F.col("events") * F.sqrt(2 * softplus(-F.col("eta"))) - (F.col("n") - F.col("events")) * F.sqrt(2 * softplus(F.col("eta")))
            scored = visits.withColumn("eta", eta).withColumns({"residuals": residuals, "p": inv_logit(F.col("eta"))})
            pairs = [("residual_eta", "eta", "residuals"), ("residual_height_in", "height_in", "residuals"), ("residual_cigs", "cigs", "residuals"), ("calibration", "p", "events")]
            each = F.explode(F.array(*[F.struct(F.lit(name).alias("curve"), F.col(x).cast("double").alias("x"), F.col(y).alias("y")) for name, x, y in pairs]))
            places = scored.select("n", each.alias("c")).groupBy("c.curve", "c.x").agg(F.sum("n").alias("n"), F.sum("c.y").alias("y")).persist()
            try:
                curves = local_quadratic(places, points, span)
            finally:
                places.unpersist()
    finally:
        visits.unpersist()
    return frame(spark, curves, "curve string, grid_i int, x double, fitted double")


def _odds(fit: GlmFit) -> dict[str, tuple[float, float, float]]:
    """Odds ratio of each term with its 95 % limits; none without a unique finite maximum."""
    if not _single_maximum(fit):
        return {}
    rows = [(r["term"], r["estimate"], Z975 * r["std_error"]) for r in fit.coefficient_rows()]
    return {term: (math.exp(b), math.exp(b - half), math.exp(b + half)) for term, b, half in rows}


def chd_crude_adjusted_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of coronary events for each predictor alone and among all others.

    All models use the same complete visits.  A predictor's own model needs only
    the visits and events per value, so the visits are read once for each.
    Odds ratios are NULL where their model has no unique finite maximum.
    """
    visits = chd_rows(spark, data_dir).persist()
    try:
        terms, groups = chd_terms(visits)
        adjusted = _odds(fit_glm(visits, "chd", terms, "binomial", "logit"))
        crude = {}
        for group in groups:
            if group.columns:
                counted = visits.groupBy(group.name).agg(F.count("*").alias("n"), F.sum("chd").alias("events"))
                own = [terms[0]] + [terms[i] for i in group.columns]
                crude |= _odds(fit_glm(counted, F.col("events") / F.col("n"), own, "binomial", "logit", weight=F.col("n")))
    finally:
        visits.unpersist()
    none = (None, None, None)
    rows = []
    for term, _ in terms[1:]:
        alone, among = crude.get(term, none), adjusted.get(term, none)
        rows.append((term, *alone, *among, among[0] / alone[0] if alone[0] and among[0] else None))
    return frame(spark, rows, "term string, crude_odds_ratio double, crude_low double, crude_high double, adjusted_odds_ratio double, adjusted_low double, adjusted_high double, ratio double")
