"""Coronary-event and diabetes logistic models on the clean screening cohort."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dist
from ..functions.special import inv_logit
from ..operators.glm import INTERCEPT, fit_glm
from ..operators.grouped import durable
from ..operators.ranks import hash_uniform
from ..operators.selection import TermGroup, backward_aic, fit_candidates, term_mask
from ..sources import ingest
from ..sources.sinks import write_small
from .common import Z975, frame, grid_frame
from .features import CHD_MODEL_COLUMNS, indicator_terms
from .linear import linear_expr, quad_form

CHD_NUMERIC = ["age", "height_in", "weight_lb", "sbp", "dbp", "chol", "cigs"]
COEF_DDL = "term string, estimate double, std_error double, statistic double, p_value double, odds_ratio double, conf_low double, conf_high double"


def chd_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean screenings complete in every coronary-model column."""
    s = ingest.clean_screenings(spark, data_dir)
    cond = None
    for c in CHD_MODEL_COLUMNS:
        k = F.col(c).isNotNull()
        cond = k if cond is None else cond & k
    return s.where(cond)


def chd_terms(rows: DataFrame):
    """Design columns in order, and the whole-term groups they form."""
    terms = [(INTERCEPT, F.lit(1.0))] + [(c, F.col(c)) for c in CHD_NUMERIC]
    groups = [TermGroup(c, [i + 1]) for i, c in enumerate(CHD_NUMERIC)]
    bt = indicator_terms(rows, "behaviour_type", baseline="A1")
    groups.append(TermGroup("behaviour_type", list(range(len(terms), len(terms) + len(bt)))))
    terms += bt
    ar = indicator_terms(rows, "arcus", baseline="absent")
    groups.append(TermGroup("arcus", list(range(len(terms), len(terms) + len(ar)))))
    terms += ar
    return terms, groups


def odds_rows(fit, z: float = Z975) -> list[dict]:
    out = []
    for r in fit.coefficient_rows():
        e, s = r["estimate"], r["std_error"]
        r.update(odds_ratio=math.exp(e), conf_low=math.exp(e - z * s), conf_high=math.exp(e + z * s))
        out.append(r)
    return out


def chd_full_fit(spark, data_dir):
    rows = chd_rows(spark, data_dir)
    terms, groups = chd_terms(rows)
    fit = fit_glm(rows, "chd", terms, "binomial", "logit")
    return rows, terms, groups, fit


def chd_risk_study(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, fit = chd_full_fit(spark, data_dir)
    return frame(spark, odds_rows(fit), COEF_DDL)


def _fit_stats_row(fit, g, null_dev):
    n, p = g.nobs, g.rank
    return dict(
        nobs=n, df_null=n - 1, df_residual=n - p, null_deviance=null_dev, deviance=g.deviance,
        log_lik=-g.deviance / 2.0, aic=g.deviance + 2 * p, bic=g.deviance + p * math.log(n), converged=g.converged,
    )


def _null_deviance(rows: DataFrame, y: str) -> float:
    """Intercept-only binomial deviance of a 0/1 column, in closed form."""
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("e")).collect()[0]
    n, e = r["n"], r["e"] or 0
    p = e / n
    ll = (e * math.log(p) if e > 0 else 0.0) + ((n - e) * math.log(1 - p) if n > e else 0.0)
    return -2.0 * ll


FIT_STATS_DDL = "nobs long, df_null long, df_residual long, null_deviance double, deviance double, log_lik double, aic double, bic double, converged boolean"


def chd_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, _, fit = chd_full_fit(spark, data_dir)
    g = fit.single()
    return frame(spark, [_fit_stats_row(fit, g, _null_deviance(rows, "chd"))], FIT_STATS_DDL)


def run_chd_risk_study(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the coefficient table and fit statistics (with convergence) of the study."""
    rows, _, _, fit = chd_full_fit(spark, data_dir)
    g = fit.single()
    write_small(frame(spark, odds_rows(fit), COEF_DDL), f"{out_dir}/chd_risk_study/coefficients")
    stats = _fit_stats_row(fit, g, _null_deviance(rows, "chd"))
    write_small(frame(spark, [stats], FIT_STATS_DDL), f"{out_dir}/chd_risk_study/fit_statistics")


def chd_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of the coronary model, cleaned once and kept for several passes."""
    return durable(chd_rows(spark, data_dir).select(*CHD_MODEL_COLUMNS))


def chd_selection(rows: DataFrame):
    """Selection steps, terms and final fit over the rows of `chd_model_rows`."""
    terms, groups = chd_terms(rows)
    steps, _, final = backward_aic(rows, "chd", terms, groups)
    return frame(rows.sparkSession, steps, "step int, removed_term string, aic double, n_coefficients int"), terms, final


def chd_stepwise_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return chd_selection(chd_model_rows(spark, data_dir))[0]


def run_chd_stepwise_selection(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the selection steps and the coefficients of the final model."""
    steps, terms, final = chd_selection(chd_model_rows(spark, data_dir))
    se = np.sqrt(np.diag(final.cov_unscaled))
    kept = [(t, float(final.beta[j]), float(se[j])) for j, (t, _) in enumerate(terms) if np.isfinite(final.beta[j])]
    write_small(steps, f"{out_dir}/chd_stepwise_selection/steps")
    write_small(frame(spark, kept, "term string, estimate double, std_error double"), f"{out_dir}/chd_stepwise_selection/coefficients")


def sequential_deviance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms added in order; all ten nested models are fitted in the same jobs."""
    rows = chd_rows(spark, data_dir)
    terms, groups = chd_terms(rows)
    p = len(terms)
    masks = [term_mask(p, groups, [g.name for g in groups[:k]]) for k in range(len(groups) + 1)]
    _, fits = fit_candidates(rows, "chd", terms, masks)
    out = [dict(seq=0, term="NULL", df=None, deviance=None, resid_df=fits[0].df_residual, resid_dev=fits[0].deviance, p_value=None)]
    for k in range(1, len(fits)):
        d = fits[k - 1].deviance - fits[k].deviance
        df = fits[k].rank - fits[k - 1].rank
        out.append(
            dict(seq=k, term=groups[k - 1].name, df=df, deviance=d, resid_df=fits[k].df_residual,
                 resid_dev=fits[k].deviance, p_value=dist.chi2_sf(d, df) if df > 0 else None)
        )
    return frame(spark, out, "seq int, term string, df int, deviance double, resid_df long, resid_dev double, p_value double")


def aic_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = chd_rows(spark, data_dir)
    terms, groups = chd_terms(rows)
    p = len(terms)
    models = {
        "published_terms": ["height_in", "cigs"],
        "clinical": ["age", "chol", "sbp"],
        "full": [g.name for g in groups],
    }
    names = list(models)
    _, fits = fit_candidates(rows, "chd", terms, [term_mask(p, groups, models[n]) for n in names])
    recs = []
    for n, g in zip(names, fits):
        ll = -g.deviance / 2.0
        recs.append(dict(model=n, n_coefficients=g.rank, log_lik=ll, aic=-2 * ll + 2 * g.rank))
    order = sorted(recs, key=lambda r: (r["aic"], r["model"]))
    for i, r in enumerate(order, start=1):
        r["rank"] = i
    return frame(spark, recs, "model string, n_coefficients int, log_lik double, aic double, rank int")


def chd_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = chd_model_rows(spark, data_dir)
    terms, groups = chd_terms(rows)
    ext = terms + [("age_sq", F.col("age") * F.col("age")), ("chol:cigs", F.col("chol") * F.col("cigs"))]
    p = len(ext)
    base = [True] * len(terms) + [False, False]
    fit, (small, big) = fit_candidates(rows, "chd", ext, [base, [True] * p])
    lr = small.deviance - big.deviance
    pv = dist.chi2_sf(lr, 2)
    se = np.sqrt(np.diag(big.cov_unscaled))
    out = [
        dict(term=t, estimate=float(big.beta[j]), std_error=float(se[j]), lr_statistic=lr, lr_p_value=pv)
        for j, (t, _) in enumerate(ext)
        if not big.aliased[j]
    ]
    return frame(spark, out, "term string, estimate double, std_error double, lr_statistic double, lr_p_value double")


def glm_interval_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, terms, _, fit = chd_full_fit(spark, data_dir)
    g = fit.single()
    xs = [c for _, c in terms]
    V = np.nan_to_num(g.cov_unscaled)
    eta = linear_expr(xs, g.beta)
    out = rows.select("screening_id", eta.alias("eta"), F.sqrt(quad_form(xs, V)).alias("se_eta"))
    out = out.withColumn("risk", inv_logit(F.col("eta")))
    return out.select(
        "screening_id", "eta", "se_eta", "risk",
        inv_logit(F.col("eta") - Z975 * F.col("se_eta")).alias("lower"),
        inv_logit(F.col("eta") + Z975 * F.col("se_eta")).alias("upper"),
        (F.col("se_eta") * F.col("risk") * (F.lit(1.0) - F.col("risk"))).alias("se_risk"),
    )


def binned_residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, terms, _, fit = chd_full_fit(spark, data_dir)
    g = fit.single()
    fitted = inv_logit(linear_expr([c for _, c in terms], g.beta))
    s = rows.select((F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "chd", fitted.alias("f"))
    return s.groupBy("age_band").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("f").alias("mean_fitted"),
        F.avg("chd").alias("mean_observed"),
        F.avg(F.col("chd") - F.col("f")).alias("mean_resid"),
    )


def logistic_fit_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per site, all sites in the same IRLS jobs."""
    s = ingest.clean_screenings(spark, data_dir)
    terms = [(INTERCEPT, F.lit(1.0)), ("age", F.col("age")), ("chol", F.col("chol")), ("cigs", F.col("cigs"))]
    fit = fit_glm(s.where(F.col("chd").isNotNull()), "chd", terms, "binomial", "logit", by=["site_code"])
    out = []
    for g in fit.groups:
        se = np.sqrt(np.diag(g.cov_unscaled))
        ok = g.converged and not g.aliased.any()
        for j, (t, _) in enumerate(terms):
            out.append(
                dict(site_code=g.key[0], term=t, estimate=float(g.beta[j]) if ok else None,
                     std_error=float(se[j]) if ok else None, converged=ok)
            )
    return frame(spark, out, "site_code string, term string, estimate double, std_error double, converged boolean")


DIABETES_SMALL = ["glucose", "bmi", "pedigree", "age"]
DIABETES_LARGE = DIABETES_SMALL + ["insulin", "triceps"]


def diabetes_rows(spark, data_dir):
    s = ingest.clean_screenings(spark, data_dir)
    cond = F.col("diabetes_test").isNotNull()
    for c in DIABETES_LARGE:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return s.where(cond)


def _diabetes_fits(spark, data_dir):
    rows = diabetes_rows(spark, data_dir)
    terms = [(INTERCEPT, F.lit(1.0))] + [(c, F.col(c)) for c in DIABETES_LARGE]
    masks = [[True] * 5 + [False, False], [True] * 7]
    _, (small, large) = fit_candidates(rows, "diabetes_test", terms, masks)
    return rows, terms, small, large


def diabetes_nested_test(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, small, large = _diabetes_fits(spark, data_dir)
    lr = small.deviance - large.deviance
    out = [
        dict(model="small", nobs=small.nobs, n_coefficients=small.rank, deviance=small.deviance,
             aic=small.deviance + 2 * small.rank, lr_statistic=None, df=None, p_value=None),
        dict(model="large", nobs=large.nobs, n_coefficients=large.rank, deviance=large.deviance,
             aic=large.deviance + 2 * large.rank, lr_statistic=lr, df=2, p_value=dist.chi2_sf(lr, 2)),
    ]
    return frame(spark, out, "model string, nobs long, n_coefficients int, deviance double, aic double, lr_statistic double, df int, p_value double")


def diabetes_missingness_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the diabetes rate differ for visits lacking insulin or triceps?"""
    s = ingest.clean_screenings(spark, data_dir).where(F.col("diabetes_test").isNotNull())
    lack = F.col("insulin").isNull() | F.col("triceps").isNull()
    g = s.groupBy(lack.alias("lacking")).agg(F.count(F.lit(1)).alias("n"), F.sum("diabetes_test").alias("events")).collect()
    cells = {r["lacking"]: (r["n"], r["events"]) for r in g}
    (n1, e1), (n0, e0) = cells.get(True, (0, 0)), cells.get(False, (0, 0))
    est = se = pv = None
    if min(e1, n1 - e1, e0, n0 - e0) > 0:
        est = math.log(e1 / (n1 - e1)) - math.log(e0 / (n0 - e0))
        se = math.sqrt(1 / e1 + 1 / (n1 - e1) + 1 / e0 + 1 / (n0 - e0))
        pv = dist.norm_two_sided(est / se)
    row = dict(n_lacking=n1, events_lacking=e1, n_complete=n0, events_complete=e0, log_odds_ratio=est, std_error=se, p_value=pv)
    return frame(spark, [row], "n_lacking long, events_lacking long, n_complete long, events_complete long, log_odds_ratio double, std_error double, p_value double")


def run_diabetes_nested_test(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the nested model test and the test whether missing values go with the outcome."""
    write_small(diabetes_nested_test(spark, data_dir), f"{out_dir}/diabetes_nested_test/models")
    write_small(diabetes_missingness_test(spark, data_dir), f"{out_dir}/diabetes_nested_test/missingness")


def diabetes_odds_per_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, terms, _, large = _diabetes_fits(spark, data_dir)
    q = rows.agg(*[(F.percentile(c, 0.75) - F.percentile(c, 0.25)).alias(c) for c in DIABETES_LARGE]).collect()[0]
    se = np.sqrt(np.diag(large.cov_unscaled))
    out = []
    for j, (t, _) in enumerate(terms):
        if t == INTERCEPT:
            continue
        iqr, b, s = q[t], float(large.beta[j]), float(se[j])
        out.append(dict(term=t, iqr=iqr, odds_ratio=math.exp(b * iqr),
                        conf_low=math.exp((b - Z975 * s) * iqr), conf_high=math.exp((b + Z975 * s) * iqr)))
    return frame(spark, out, "term string, iqr double, odds_ratio double, conf_low double, conf_high double")


def lineitem_return_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How quantity and discount change the odds that a line item is returned."""
    li = spark.read.parquet(f"{data_dir.rstrip('/')}/lineitem.parquet").select("l_returnflag", "l_quantity", "l_discount")
    li = li.where(F.col("l_returnflag").isNotNull())
    terms = [(INTERCEPT, F.lit(1.0)), ("l_quantity", F.col("l_quantity")), ("l_discount", F.col("l_discount"))]
    fit = fit_glm(li, (F.col("l_returnflag") == "R").cast("double"), terms, "binomial", "logit")
    return frame(spark, odds_rows(fit), COEF_DDL)


def lineitem_return_odds_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The return-odds model of each customer market segment, all segments in the same jobs.

    A segment without a finite maximum keeps its rows, without estimates.
    """
    table = lambda name, *columns: spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns).dropna()
    items = table("lineitem", "l_orderkey", "l_returnflag", "l_quantity", "l_discount")
    buyers = table("orders", "o_orderkey", "o_custkey").join(table("customer", "c_custkey", F.col("c_mktsegment").alias("segment")), F.col("o_custkey") == F.col("c_custkey"))
    rows = items.join(buyers, F.col("l_orderkey") == F.col("o_orderkey"))
    names = [INTERCEPT, "l_quantity", "l_discount"]
    fit = fit_glm(rows, (F.col("l_returnflag") == "R").cast("double"), [(names[0], F.lit(1.0))] + [(c, F.col(c)) for c in names[1:]], "binomial", "logit", by=["segment"])
    out = []
    for g in fit.groups:
        se = np.sqrt(np.diag(g.cov_unscaled))
        ok = g.converged and not g.aliased.any()
        for j, term in enumerate(names):
            row = dict(segment=g.key[0], term=term, nobs=g.nobs, converged=ok)
            if ok:
                b, s = float(g.beta[j]), float(se[j])
                row.update(estimate=b, std_error=s, statistic=b / s, p_value=dist.norm_two_sided(b / s), odds_ratio=math.exp(b), conf_low=math.exp(b - Z975 * s), conf_high=math.exp(b + Z975 * s))
            out.append(row)
    return frame(spark, out, "segment string, term string, nobs long, converged boolean, estimate double, std_error double, statistic double, p_value double, odds_ratio double, conf_low double, conf_high double")


def case_control_risk_correction(spark: SparkSession, data_dir: str, controls_per_case: int = 2, seed: int = 11) -> DataFrame:
    """Logistic risk on a case-control sample, corrected to the population.

    The sample holds all cases and a random share of the controls, drawn without
    regard to any predictor.  Sampling cases at rate r1 and controls at rate r0
    then shifts only the intercept, by log(r1 / r0); subtracting it recovers the
    population intercept.  The cohort fit on all rows is reported beside it.
    """
    terms = [(INTERCEPT, F.lit(1.0)), ("age", F.col("age")), ("chol", F.col("chol")), ("cigs", F.col("cigs"))]
    known = [F.col(c).isNotNull() for c in ("chd", "age", "chol", "cigs")]
    s = ingest.clean_screenings(spark, data_dir).where(reduce(and_, known)).select("screening_id", "chd", "age", "chol", "cigs").persist()
    try:
        drawn = hash_uniform(seed, "screening_id", salt="controls")
        n = s.agg(F.sum("chd").alias("cases"), F.count(F.lit(1)).alias("all")).first()
        share = min(1.0, controls_per_case * (n["cases"] or 0) / max(1, n["all"] - (n["cases"] or 0)))
        sample = s.where((F.col("chd") == 1) | (drawn < share))
        controls = sample.where("chd = 0").count()
        cc = fit_glm(sample, "chd", terms, "binomial", "logit").single()
        cohort = fit_glm(s, "chd", terms, "binomial", "logit").single()
    finally:
        s.unpersist()
    shift = -math.log(controls / (n["all"] - n["cases"]))
    se = np.sqrt(np.diag(cc.cov_unscaled))
    out = []
    for j, (t, _) in enumerate(terms):
        est = float(cc.beta[j])
        out.append(dict(term=t, sample_estimate=est, std_error=float(se[j]),
                        corrected_estimate=est - shift if t == INTERCEPT else est,
                        cohort_estimate=float(cohort.beta[j]), log_sampling_ratio=shift))
    return frame(spark, out, "term string, sample_estimate double, std_error double, corrected_estimate double, cohort_estimate double, log_sampling_ratio double")


def chd_loess_trend(spark: SparkSession, data_dir: str, points: int = 80, span: float = 0.75) -> DataFrame:
    """Local quadratic fit of the event rate at each grid age, evaluated directly.

    Rows are first collapsed to one row per distinct age (count and events),
    so the per-grid-point work grows with the number of distinct ages, not
    with the rows.  The q-th nearest distance comes from running counts of
    the collapsed rows in distance order within each grid point.
    """
    from pyspark.sql.window import Window

    s = ingest.clean_screenings(spark, data_dir).where(F.col("chd").isNotNull() & F.col("age").isNotNull())
    ages = s.groupBy("age").agg(F.count(F.lit(1)).alias("c"), F.sum("chd").alias("e"))
    st = ages.agg(F.min("age").alias("lo"), F.max("age").alias("hi"), F.sum("c").alias("n"))
    grid = grid_frame(spark, points, "grid_i").crossJoin(st).select(
        "grid_i", (F.col("lo") + F.col("grid_i") * (F.col("hi") - F.col("lo")) / float(points - 1)).alias("x0"),
        F.floor(F.col("n") * span).alias("q"),
    )
    j = grid.crossJoin(ages).withColumn("dist", F.abs(F.col("age") - F.col("x0")))
    w = Window.partitionBy("grid_i").orderBy("dist").rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("cum", F.sum("c").over(w))
    d = j.where(F.col("cum") >= F.col("q")).groupBy("grid_i").agg(F.min("dist").alias("d"))
    j = j.join(d, "grid_i")
    u = F.col("dist") / F.col("d")
    wt = F.when(F.col("dist") < F.col("d"), F.pow(F.lit(1.0) - F.pow(u, 3), 3)).otherwise(0.0)
    j = j.withColumns({"w": wt * F.col("c"), "t": F.col("age") - F.col("x0"), "we": wt * F.col("e")})
    t = F.col("t")
    sums = j.groupBy("grid_i", "x0").agg(
        F.sum("w").alias("s0"), F.sum(F.col("w") * t).alias("s1"), F.sum(F.col("w") * t * t).alias("s2"),
        F.sum(F.col("w") * t * t * t).alias("s3"), F.sum(F.col("w") * t * t * t * t).alias("s4"),
        F.sum("we").alias("r0"), F.sum(F.col("we") * t).alias("r1"), F.sum(F.col("we") * t * t).alias("r2"),
    ).collect()
    out = []
    for r in sums:
        A = np.array([[r["s0"], r["s1"], r["s2"]], [r["s1"], r["s2"], r["s3"]], [r["s2"], r["s3"], r["s4"]]])
        b = np.array([r["r0"], r["r1"], r["r2"]])
        coef = np.linalg.lstsq(A, b, rcond=None)[0]
        out.append(dict(grid_i=r["grid_i"], age=r["x0"], fitted=float(coef[0])))
    return frame(spark, out, "grid_i int, age double, fitted double")

