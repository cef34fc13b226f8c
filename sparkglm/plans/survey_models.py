"""Models of three-way party choice in the opinion survey.

Party choice (left, independent, right) is modelled as a baseline-category
multinomial logit, as a proportional-odds cumulative logit and as two nested
binary logits.  All fits run as Spark aggregations; scoring is a Column
expression over the interviews.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dist
from ..functions.special import inv_logit
from ..operators.glm import INTERCEPT, fit_glm
from ..operators.multinomial import CUMULATIVE_LINKS, fit_multinomial, fit_ordinal
from ..sources import ingest
from ..sources.sinks import write_small
from .common import Z975, frame

PARTY3 = ["left", "independent", "right"]
PREDICTORS = ["income_k", "education_rank", "age"]
CUTS = ["left|independent", "independent|right"]
STEPS_DDL = "step int, removed_term string, aic double, n_coefficients int"


def party_rows(spark: SparkSession, data_dir: str, predictors: list[str] = PREDICTORS) -> DataFrame:
    s = ingest.clean_survey(spark, data_dir)
    cond = F.col("party3").isNotNull()
    for c in predictors:
        cond = cond & F.col(c).isNotNull()
    return s.where(cond)


def _indicators() -> list[str]:
    return [f"_is_{lv}" for lv in PARTY3]


def with_indicators(df: DataFrame) -> DataFrame:
    return df.select("*", *[(F.col("party3") == lv).cast("double").alias(f"_is_{lv}") for lv in PARTY3])


def _terms(predictors):
    return [(INTERCEPT, F.lit(1.0))] + [(c, F.col(c)) for c in predictors]


def fit_party(rows: DataFrame, predictors: list[str] = PREDICTORS):
    return fit_multinomial(with_indicators(rows), _indicators(), _terms(predictors))


def _coef_rows(fit, predictors, z: float = Z975):
    p = len(predictors) + 1
    names = [INTERCEPT] + list(predictors)
    se = fit.std_errors
    out = []
    for k, lv in enumerate(PARTY3[1:]):
        for t, name in enumerate(names):
            i = k * p + t
            est, s = float(fit.beta[i]), float(se[i])
            stat = est / s if s > 0 else None
            out.append(dict(level=lv, term=name, estimate=est, std_error=s, statistic=stat,
                            p_value=dist.norm_two_sided(stat) if stat is not None else None,
                            odds_ratio=math.exp(est)))
    return out


def party_choice_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logit of party choice, baseline 'left'."""
    fit = fit_party(party_rows(spark, data_dir))
    return frame(
        spark, _coef_rows(fit, PREDICTORS),
        "level string, term string, estimate double, std_error double, statistic double, p_value double, odds_ratio double",
    )


def run_party_choice_study(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the coefficient table and the fit statistics (rows, deviance, AIC)."""
    fit = fit_party(party_rows(spark, data_dir))
    coefs = frame(
        spark, _coef_rows(fit, PREDICTORS),
        "level string, term string, estimate double, std_error double, statistic double, p_value double, odds_ratio double",
    )
    stats = frame(spark, [(fit.nobs, -2.0 * fit.loglik, fit.aic, fit.converged)],
                  "nobs long, deviance double, aic double, converged boolean")
    write_small(coefs, f"{out_dir}/party_choice_study/coefficients")
    write_small(stats, f"{out_dir}/party_choice_study/fit_statistics")


def party_stepwise_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward AIC selection over whole predictors, both levels at once."""
    rows = with_indicators(party_rows(spark, data_dir)).select(*_indicators(), *PREDICTORS).cache()
    try:
        current = list(PREDICTORS)
        fit = fit_multinomial(rows, _indicators(), _terms(current))
        out = [(0, None, fit.aic, len(fit.beta))]
        step = 0
        while current:
            best = None
            for term in current:
                kept = [c for c in current if c != term]
                cand = fit_multinomial(rows, _indicators(), _terms(kept))
                if best is None or cand.aic < best[1].aic:
                    best = (term, cand)
            if best[1].aic >= fit.aic:
                break
            step += 1
            current = [c for c in current if c != best[0]]
            fit = best[1]
            out.append((step, best[0], fit.aic, len(fit.beta)))
    finally:
        rows.unpersist()
    return frame(spark, out, "step int, removed_term string, aic double, n_coefficients int")


def party_ordinal_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proportional-odds model of left < independent < right."""
    rows = party_rows(spark, data_dir)
    cat = F.when(F.col("party3") == "left", 1).when(F.col("party3") == "independent", 2).when(F.col("party3") == "right", 3)
    fit = fit_ordinal(rows, cat, 3, [(c, F.col(c)) for c in PREDICTORS])
    names = CUTS + PREDICTORS
    se = fit.std_errors
    out = [(n, float(fit.beta[i]), float(se[i])) for i, n in enumerate(names)]
    return frame(spark, out, "term string, estimate double, std_error double")


def _counted_answers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column]:
    """Interviews equal in party and predictors as one row with their number `n`, and the party's place in order."""
    answers = party_rows(spark, data_dir).groupBy("party3", *PREDICTORS).agg(F.count("*").alias("n"))
    return answers, F.array_position(F.array(*[F.lit(lv) for lv in PARTY3]), F.col("party3"))


def party_ordinal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordinal party model on three latent scales, and which of them fits best by AIC.

    Each link has its two cut points and three slopes.  Estimates, errors and AIC
    are NULL where the likelihood has no unique finite maximum, as without
    answers for one of the three parties.
    """
    answers, category = _counted_answers(spark, data_dir)
    answers.persist()
    try:
        fits = {}
        if answers.select("party3").distinct().count() == len(PARTY3):
            for link in CUMULATIVE_LINKS:
                fit = fit_ordinal(answers, category, 3, [(c, F.col(c)) for c in PREDICTORS], weight=F.col("n"), link=link)
                if fit.unique_maximum:
                    fits[link] = fit
    finally:
        answers.unpersist()
    best = min(fits, key=lambda link: fits[link].aic, default=None)
    rows = []
    for link in CUMULATIVE_LINKS:
        for i, term in enumerate(CUTS + PREDICTORS):
            fit = fits.get(link)
            numbers = (float(fit.beta[i]), float(fit.std_errors[i]), float(fit.aic)) if fit else (None, None, None)
            rows.append((link, term, *numbers, link == best))
    return frame(spark, rows, "link string, term string, estimate double, std_error double, aic double, best boolean")


def _ordinal_selection(spark: SparkSession, data_dir: str):
    """Rounds of the selection, and the predictors and fit that it ends with."""
    answers, category = _counted_answers(spark, data_dir)
    answers.persist()
    fit_on = lambda kept: fit_ordinal(answers, category, 3, [(c, F.col(c)) for c in kept], weight=F.col("n"))
    try:
        kept = ["age", "education_rank", "income_k"]
        fit = fit_on(kept)
        steps = [(0, None, fit.aic, len(fit.beta))]
        while kept:
            trials = [(fit_on([c for c in kept if c != term]), term) for term in kept]
            best, removed = min(trials, key=lambda t: t[0].aic)
            if not best.aic < fit.aic:
                break
            fit, kept = best, [c for c in kept if c != removed]
            steps.append((len(steps), removed, fit.aic, len(fit.beta)))
    finally:
        answers.unpersist()
    return steps, kept, fit


def party_ordinal_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward selection by AIC of the proportional-odds party model's terms."""
    return frame(spark, _ordinal_selection(spark, data_dir)[0], STEPS_DDL)


def run_party_ordinal_selection(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the rounds, and the cut points and slopes of the final model."""
    steps, kept, fit = _ordinal_selection(spark, data_dir)
    names = [*CUTS, *kept]
    write_small(frame(spark, steps, STEPS_DDL), f"{out_dir}/party_ordinal_selection/steps")
    write_small(frame(spark, list(zip(names, fit.beta, fit.std_errors)), "term string, estimate double, std_error double"), f"{out_dir}/party_ordinal_selection/coefficients")


def multinomial_probabilities(fit, predictors: list[str]) -> list:
    """Class probability Columns (left, independent, right) for a fitted party model."""
    p = len(predictors) + 1
    xs = [F.lit(1.0)] + [F.col(c) for c in predictors]
    etas = []
    for k in range(2):
        e = F.lit(0.0)
        for t in range(p):
            e = e + F.lit(float(fit.beta[k * p + t])) * xs[t]
        etas.append(e)
    mx = F.greatest(F.lit(0.0), *etas)
    den = F.exp(-mx) + F.exp(etas[0] - mx) + F.exp(etas[1] - mx)
    return [F.exp(-mx) / den, F.exp(etas[0] - mx) / den, F.exp(etas[1] - mx) / den]


def party_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three class probabilities and the most likely class of every interview."""
    s = ingest.clean_survey(spark, data_dir)
    fit = fit_party(party_rows(spark, data_dir))
    pl, pi, pr = multinomial_probabilities(fit, PREDICTORS)
    cond = None
    for c in PREDICTORS:
        k = F.col(c).isNotNull()
        cond = k if cond is None else cond & k
    scored = s.where(cond).select("response_id", pl.alias("p_left"), pi.alias("p_independent"), pr.alias("p_right"))
    a, b, c = F.col("p_left"), F.col("p_independent"), F.col("p_right")
    cls = F.when((a >= b) & (a >= c), "left").when(b >= c, "independent").otherwise("right")
    return scored.withColumn("predicted_class", cls)


def nested_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent versus declared, then right versus left among the declared."""
    rows = party_rows(spark, data_dir, ["income_k"])
    terms = [(INTERCEPT, F.lit(1.0)), ("income_k", F.col("income_k"))]
    declared = (F.col("party3") != "independent").cast("double")
    s1 = fit_glm(rows, declared, terms, "binomial", "logit").single()
    s2 = fit_glm(rows.where(F.col("party3") != "independent"), (F.col("party3") == "right").cast("double"),
                 terms, "binomial", "logit").single()
    brackets = rows.groupBy("income_bracket").agg(F.first("income_k").alias("income_k"))
    x = F.col("income_k")
    pd_ = inv_logit(F.lit(float(s1.beta[0])) + F.lit(float(s1.beta[1])) * x)
    pr_ = inv_logit(F.lit(float(s2.beta[0])) + F.lit(float(s2.beta[1])) * x)
    return brackets.select(
        "income_bracket", "income_k",
        (F.lit(1.0) - pd_).alias("p_independent"),
        (pd_ * (F.lit(1.0) - pr_)).alias("p_left"),
        (pd_ * pr_).alias("p_right"),
    )


def multinomial_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The party multinomial fitted from per-cell class counts."""
    rows = party_rows(spark, data_dir, ["income_k", "education_rank"])
    cells = with_indicators(rows).groupBy("income_k", "education_rank").agg(
        *[F.sum(f"_is_{lv}").alias(f"n_{lv}") for lv in PARTY3]
    )
    preds = ["income_k", "education_rank"]
    fit = fit_multinomial(cells, [f"n_{lv}" for lv in PARTY3], _terms(preds))
    out = [(r["level"], r["term"], r["estimate"], r["std_error"]) for r in _coef_rows(fit, preds)]
    return frame(spark, out, "level string, term string, estimate double, std_error double")


def multinomial_rebase_odds(spark: SparkSession, data_dir: str, z: float = Z975) -> DataFrame:
    """The party model against 'independent' as baseline, with odds ratios."""
    fit = fit_party(party_rows(spark, data_dir))
    p = len(PREDICTORS) + 1
    names = [INTERCEPT] + PREDICTORS
    V = fit.cov
    out = []
    for t, name in enumerate(names):
        i, r = t, p + t
        for lv, est, var in (
            ("left", -fit.beta[i], V[i, i]),
            ("right", fit.beta[r] - fit.beta[i], V[r, r] + V[i, i] - 2 * V[r, i]),
        ):
            se = math.sqrt(max(var, 0.0))
            out.append((lv, name, float(est), se, math.exp(est), math.exp(est - z * se), math.exp(est + z * se)))
    out.sort(key=lambda r: (r[0], names.index(r[1])))
    return frame(
        spark, out,
        "level string, term string, estimate double, std_error double, odds_ratio double, conf_low double, conf_high double",
    )
