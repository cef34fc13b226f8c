"""Descriptive tables: summaries, frequencies, cross-tabulations and trends.

All of them are aggregations with map-side partial sums, so a site holding a
large share of the rows is summed by every task rather than by one.  Exact
quartiles use Spark's `percentile`, whose buffer holds one count per distinct
value (clinical measurements have few distinct values); the approximate
variants bound memory for continuous measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources import ingest
from ..sources.tables import read_table
from .common import safe_div, safe_logit

NUMERIC_COLUMNS = [
    "age", "height_in", "weight_lb", "sbp", "dbp", "chol", "cigs", "glucose", "bmi", "insulin",
    "triceps", "pregnancies", "pedigree", "sleep_total_h", "sleep_rem_h",
]


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, mean, max and missing count of every numeric column, in one pass."""
    s = ingest.clean_screenings(spark, data_dir)
    aggs = []
    for i, c in enumerate(NUMERIC_COLUMNS):
        v = F.when(~F.isnan(c), F.col(c))
        aggs += [
            F.min(v).alias(f"mn{i}"),
            F.percentile(v, [0.25, 0.5, 0.75]).alias(f"q{i}"),
            F.avg(v).alias(f"av{i}"),
            F.max(v).alias(f"mx{i}"),
            F.count_if(F.col(c).isNull()).cast("long").alias(f"na{i}"),
        ]
    one = s.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"mn{i}").alias("min"),
            F.col(f"q{i}")[0].alias("q1"),
            F.col(f"q{i}")[1].alias("median"),
            F.col(f"av{i}").alias("mean"),
            F.col(f"q{i}")[2].alias("q3"),
            F.col(f"mx{i}").alias("max"),
            F.col(f"na{i}").alias("n_missing"),
        )
        for i, c in enumerate(NUMERIC_COLUMNS)
    ]
    return one.select(F.inline(F.array(*structs)))


def level_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir)
    cols = ["site_code", "sex", "behaviour_type", "arcus"]
    long = s.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols]))
    )
    return long.groupBy("column_name", "level").agg(F.count(F.lit(1)).cast("long").alias("n"))


def site_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir)
    return s.groupBy("site_code").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count("chol").cast("long").alias("n_chol"),
        F.avg("chol").alias("mean_chol"),
        F.stddev_samp("chol").alias("sd_chol"),
        F.var_samp("chol").alias("var_chol"),
        F.sum("chol").alias("sum_chol"),
    )


# Per-site cholesterol summary as SQL over the clean screenings.
SITE_GROUP_SUMMARY_SQL = f"""
SELECT site_code, count(*) AS n, count(chol) AS n_chol, avg(chol) AS mean_chol,
  stddev_samp(chol) AS sd_chol, var_samp(chol) AS var_chol, sum(chol) AS sum_chol
FROM ({ingest.CLEAN_SCREENINGS_SQL}) GROUP BY site_code
"""

# The three variance estimators of cholesterol per site, about a known mean of 220.
VARIANCE_ESTIMATORS_SQL = f"""
SELECT site_code, count(chol) AS n, var_pop(chol) AS var_n, var_samp(chol) AS var_n1,
  avg((chol - 220.0) * (chol - 220.0)) AS var_known
FROM ({ingest.CLEAN_SCREENINGS_SQL}) WHERE chol IS NOT NULL GROUP BY site_code
"""

# Deaths and survivals summed over every location x period cell of the valid batches.
CROSSTAB_SUMS_SQL = f"""
WITH v AS ({ingest.VALID_DOSE_TRIALS_SQL}),
cells AS (SELECT l.location, p.period FROM (SELECT DISTINCT location FROM v) l, (SELECT DISTINCT period FROM v) p)
SELECT c.location, c.period, coalesce(sum(v.n_dead), 0) AS n_dead, coalesce(sum(v.n_alive), 0) AS n_alive,
  coalesce(sum(v.n_total), 0) AS n_total,
  CASE WHEN coalesce(sum(v.n_total), 0) > 0 THEN sum(v.n_alive) / sum(v.n_total) END AS surv_share
FROM cells c LEFT JOIN v ON v.location = c.location AND v.period = c.period
GROUP BY c.location, c.period
"""


# Region x behaviour type x outcome counts with every cell present.
CROSSTAB_COUNTS_SQL = f"""
WITH s AS (SELECT c.*, st.region FROM ({ingest.CLEAN_SCREENINGS_SQL}) c JOIN sites st USING (site_code)
           WHERE c.behaviour_type IS NOT NULL AND c.chd IS NOT NULL),
cells AS (SELECT r.region, b.behaviour_type, o.chd
          FROM (SELECT DISTINCT region FROM sites) r, (SELECT DISTINCT behaviour_type FROM s) b,
               (SELECT 0 AS chd UNION ALL SELECT 1) o)
SELECT cells.region, cells.behaviour_type, cells.chd, count(s.screening_id) AS n
FROM cells LEFT JOIN s ON s.region = cells.region AND s.behaviour_type = cells.behaviour_type AND s.chd = cells.chd
GROUP BY cells.region, cells.behaviour_type, cells.chd
"""

# Cholesterol histogram per sex, bins of width 10 closed on the right.
CHOL_HISTOGRAM_SQL = f"""
SELECT sex, 10.0 * ceil(chol / 10.0) - 10.0 AS bin_lo, 10.0 * ceil(chol / 10.0) AS bin_hi, count(*) AS n
FROM ({ingest.CLEAN_SCREENINGS_SQL}) WHERE chol IS NOT NULL GROUP BY 1, 2, 3
"""

# Ten highest cholesterol visits per site.
TOP_CHOL_VISITS_SQL = f"""
SELECT * FROM (
  SELECT site_code, CAST(row_number() OVER (PARTITION BY site_code ORDER BY chol DESC, screening_id) AS INTEGER) AS rank_in_site,
         screening_id, chol
  FROM ({ingest.CLEAN_SCREENINGS_SQL}) WHERE chol IS NOT NULL
) WHERE rank_in_site <= 10
"""

# Interpolated cholesterol quartiles per site.
SITE_CHOL_QUANTILES_SQL = f"""
SELECT site_code, quantile_cont(chol, 0.25) AS q25, quantile_cont(chol, 0.75) AS q75,
       quantile_cont(chol, 0.75) - quantile_cont(chol, 0.25) AS iqr
FROM ({ingest.CLEAN_SCREENINGS_SQL}) WHERE chol IS NOT NULL GROUP BY site_code
"""


# Level counts of the categorical columns, NULL as its own level.
LEVEL_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, count(*) AS n FROM ({ingest.CLEAN_SCREENINGS_SQL}) GROUP BY {c}"
    for c in ["site_code", "sex", "behaviour_type", "arcus"]
)

# Per-site 2 x 2 table of arcus against coronary events and its log odds ratio.
ODDS_RATIO_BY_STRATUM_SQL = f"""
WITH t AS (
  SELECT site_code,
    sum(CASE WHEN arcus = 'present' AND chd = 1 THEN 1 ELSE 0 END) AS a,
    sum(CASE WHEN arcus = 'present' AND chd = 0 THEN 1 ELSE 0 END) AS b,
    sum(CASE WHEN arcus = 'absent' AND chd = 1 THEN 1 ELSE 0 END) AS c,
    sum(CASE WHEN arcus = 'absent' AND chd = 0 THEN 1 ELSE 0 END) AS d
  FROM ({ingest.CLEAN_SCREENINGS_SQL}) WHERE arcus IS NOT NULL AND chd IS NOT NULL GROUP BY site_code
)
SELECT site_code, a, b, c, d,
  CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN ln((a / b) / (c / d)) END AS log_or FROM t
"""


def site_chol_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir).where(F.col("chol").isNotNull())
    q = s.groupBy("site_code").agg(F.percentile("chol", [0.25, 0.75]).alias("q"))
    return q.select("site_code", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q75")).withColumn(
        "iqr", F.col("q75") - F.col("q25")
    )


def approx_site_chol_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles with rank error at most n / accuracy, in bounded memory per site."""
    s = ingest.clean_screenings(spark, data_dir).where(F.col("chol").isNotNull())
    q = s.groupBy("site_code").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("chol", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select("site_code", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def variance_estimators(spark: SparkSession, data_dir: str, known_mean: float = 220.0) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir).where(F.col("chol").isNotNull())
    d = F.col("chol") - F.lit(known_mean)
    return s.groupBy("site_code").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.var_pop("chol").alias("var_n"),
        F.var_samp("chol").alias("var_n1"),
        F.avg(d * d).alias("var_known"),
    )


def crosstab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by region x behaviour type x outcome with every cell present."""
    s = ingest.clean_screenings(spark, data_dir).where(F.col("behaviour_type").isNotNull() & F.col("chd").isNotNull())
    sites = read_table(spark, data_dir, "sites").select("site_code", "region")
    counts = s.join(F.broadcast(sites), "site_code").groupBy("region", "behaviour_type", "chd").agg(
        F.count(F.lit(1)).alias("n")
    )
    regions = sites.select("region").distinct()
    types = s.select("behaviour_type").distinct()
    outcomes = spark.createDataFrame([(0,), (1,)], "chd int")
    cells = regions.crossJoin(types).crossJoin(outcomes)
    return cells.join(counts, ["region", "behaviour_type", "chd"], "left").select(
        "region", "behaviour_type", F.col("chd").cast("int"), F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def crosstab_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ingest.valid_dose_trials(spark, data_dir)
    sums = d.groupBy("location", "period").agg(
        F.sum("n_dead").alias("n_dead"), F.sum("n_alive").alias("n_alive"), F.sum("n_total").alias("n_total")
    )
    cells = d.select("location").distinct().crossJoin(d.select("period").distinct())
    out = cells.join(sums, ["location", "period"], "left").select(
        "location",
        "period",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["n_dead", "n_alive", "n_total"]],
    )
    return out.withColumn("surv_share", safe_div(F.col("n_alive").cast("double"), F.col("n_total")))


def party_level_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    sv = ingest.clean_survey(spark, data_dir).where(F.col("party").isNotNull())
    g = sv.groupBy("party", "party_rank").agg(F.count(F.lit(1)).cast("long").alias("n"))
    return g.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def binomial_variance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ingest.valid_dose_trials(spark, data_dir)
    g = d.groupBy("compound", "conc").agg(
        F.count(F.lit(1)).cast("long").alias("n_batches"),
        F.var_samp(F.col("n_dead") / F.col("n_total")).alias("var_prop"),
        (F.sum("n_dead") / F.sum("n_total")).alias("p"),
        F.avg(F.lit(1.0) / F.col("n_total")).alias("_inv_m"),
    )
    g = g.withColumn("binom_var", F.col("p") * (F.lit(1.0) - F.col("p")) * F.col("_inv_m"))
    return g.select(
        "compound", "conc", "n_batches", "var_prop", "p", "binom_var",
        F.when(F.col("binom_var") != 0, F.col("var_prop") / F.col("binom_var")).alias("ratio"),
    )


def odds_ratio_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir).where(F.col("arcus").isNotNull() & F.col("chd").isNotNull())
    pres = F.col("arcus") == "present"
    g = s.groupBy("site_code").agg(
        F.count_if(pres & (F.col("chd") == 1)).cast("long").alias("a"),
        F.count_if(pres & (F.col("chd") == 0)).cast("long").alias("b"),
        F.count_if(~pres & (F.col("chd") == 1)).cast("long").alias("c"),
        F.count_if(~pres & (F.col("chd") == 0)).cast("long").alias("d"),
    )
    allpos = (F.col("a") > 0) & (F.col("b") > 0) & (F.col("c") > 0) & (F.col("d") > 0)
    lor = F.log("a") - F.log("b") - F.log("c") + F.log("d")
    return g.withColumn("log_or", F.when(allpos, lor))


def party_shares_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    sv = ingest.clean_survey(spark, data_dir).where(F.col("party3").isNotNull() & F.col("income_bracket").isNotNull())
    g = sv.groupBy("income_bracket", "income_k", "party3").agg(F.count(F.lit(1)).cast("long").alias("n"))
    return g.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("income_bracket")))


def cumulative_party_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    sv = ingest.clean_survey(spark, data_dir).where(F.col("party").isNotNull() & F.col("education").isNotNull())
    counts = sv.groupBy("education", "party").agg(F.count(F.lit(1)).alias("n"))
    levels = spark.createDataFrame(list(zip(ingest.PARTY_LEVELS, range(1, 8))), "party string, party_rank int")
    cells = sv.select("education").distinct().crossJoin(levels)
    full = cells.join(counts, ["education", "party"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    w = Window.partitionBy("education").orderBy("party_rank").rowsBetween(Window.unboundedPreceding, 0)
    full = full.withColumn("cum_n", F.sum("n").over(w).cast("long"))
    tot = F.sum("n").over(Window.partitionBy("education"))
    return full.select("education", "party", "party_rank", "n", "cum_n", (F.col("cum_n") / tot).alias("cum_share"))


def income_cut_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    sv = ingest.clean_survey(spark, data_dir).where(F.col("income_k").isNotNull())
    vals = sv.select("income_k").distinct()
    # A handful of distinct bracket scores: one small window.
    w = Window.orderBy("income_k")
    return vals.withColumn("prev_income_k", F.lag("income_k").over(w)).withColumn(
        "midpoint", (F.col("income_k") + F.col("prev_income_k")) / 2.0
    )


def top_chol_visits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k per site; the filter on row_number lets Spark keep k rows per task before the shuffle."""
    s = ingest.clean_screenings(spark, data_dir).where(F.col("chol").isNotNull())
    w = Window.partitionBy("site_code").orderBy(F.col("chol").desc(), F.col("screening_id").asc())
    return (
        s.select("site_code", "screening_id", "chol")
        .withColumn("rank_in_site", F.row_number().over(w))
        .where(F.col("rank_in_site") <= k)
        .select("site_code", F.col("rank_in_site").cast("int"), "screening_id", "chol")
    )


def chol_histogram(spark: SparkSession, data_dir: str, width: float = 10.0) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir).where(F.col("chol").isNotNull())
    hi = (F.ceil(F.col("chol") / width) * width).cast("double")
    g = s.groupBy("sex", hi.alias("bin_hi")).agg(F.count(F.lit(1)).cast("long").alias("n"))
    return g.select("sex", (F.col("bin_hi") - width).alias("bin_lo"), "bin_hi", "n")


def chol_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir).where(F.col("chol").isNotNull() & F.col("behaviour_type").isNotNull())
    q = s.groupBy("behaviour_type").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.percentile("chol", [0.25, 0.5, 0.75]).alias("q")
    ).select("behaviour_type", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumns(
        {
            "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    # One row per behaviour type: a few rows, broadcast to the scan.
    j = s.select("behaviour_type", "chol").join(F.broadcast(q.select("behaviour_type", "_lo", "_hi")), "behaviour_type")
    w = j.groupBy("behaviour_type").agg(
        F.min(F.when(F.col("chol") >= F.col("_lo"), F.col("chol"))).alias("lower_whisker"),
        F.max(F.when(F.col("chol") <= F.col("_hi"), F.col("chol"))).alias("upper_whisker"),
        F.count_if((F.col("chol") < F.col("_lo")) | (F.col("chol") > F.col("_hi"))).cast("long").alias("n_outliers"),
    )
    return q.drop("_lo", "_hi").join(w, "behaviour_type")


def site_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir).where(F.col("sbp").isNotNull() & F.col("age").isNotNull())
    g = s.groupBy("site_code").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.covar_pop("age", "sbp").alias("sxy"),
        F.var_pop("age").alias("sxx"),
        F.var_pop("sbp").alias("syy"),
        F.avg("age").alias("mx"),
        F.avg("sbp").alias("my"),
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    return g.select(
        "site_code",
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
    )


def admissions_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    fu = read_table(spark, data_dir, "followups")
    g = fu.groupBy("age_band", "smoker").agg(
        F.sum("n_admissions").cast("long").alias("admissions"), F.sum("person_years").alias("person_years")
    )
    return g.withColumn("rate", safe_div(F.col("admissions").cast("double"), F.col("person_years")))


def null_model_deviance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept-only logistic fit per site in closed form from the event counts."""
    s = ingest.clean_screenings(spark, data_dir).where(F.col("chd").isNotNull())
    g = s.groupBy("site_code").agg(F.count(F.lit(1)).cast("long").alias("n"), F.sum("chd").cast("long").alias("events"))
    p = F.col("events") / F.col("n")
    g = g.withColumn("p_hat", p)
    ph = F.col("p_hat")
    ll = F.when(F.col("events") > 0, F.col("events") * F.log(ph)).otherwise(0.0) + F.when(
        F.col("n") - F.col("events") > 0, (F.col("n") - F.col("events")) * F.log(F.lit(1.0) - ph)
    ).otherwise(0.0)
    return g.select("site_code", "n", "events", "p_hat", safe_logit(ph).alias("intercept"), (F.lit(-2.0) * ll).alias("null_deviance"))


def chol_missingness_test(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..functions.special import norm_sf

    s = ingest.clean_screenings(spark, data_dir).where(F.col("chd").isNotNull())
    miss = F.col("chol").isNull()
    g = s.agg(
        F.count_if(~miss).cast("long").alias("n_complete"),
        F.count_if(~miss & (F.col("chd") == 1)).cast("long").alias("events_complete"),
        F.count_if(miss).cast("long").alias("n_incomplete"),
        F.count_if(miss & (F.col("chd") == 1)).cast("long").alias("events_incomplete"),
    )
    a = F.col("events_incomplete")
    b = F.col("n_incomplete") - a
    c = F.col("events_complete")
    d = F.col("n_complete") - c
    ok = (a > 0) & (b > 0) & (c > 0) & (d > 0)
    est = F.when(ok, F.log(a) - F.log(b) - F.log(c) + F.log(d))
    se = F.when(ok, F.sqrt(F.lit(1.0) / a + F.lit(1.0) / b + F.lit(1.0) / c + F.lit(1.0) / d))
    g = g.withColumns({"estimate": est, "std_error": se})
    return g.withColumn("p_value", F.lit(2.0) * norm_sf(F.abs(F.col("estimate") / F.col("std_error"))))


def proportional_odds_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    sv = ingest.clean_survey(spark, data_dir).where(F.col("party3").isNotNull() & F.col("income_bracket").isNotNull())
    g = sv.groupBy("income_bracket", "income_k").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg((F.col("party3") == "left").cast("double")).alias("cum_left"),
        F.avg(F.col("party3").isin("left", "independent").cast("double")).alias("cum_independent"),
    )
    g = g.withColumns({"logit_1": safe_logit(F.col("cum_left")), "logit_2": safe_logit(F.col("cum_independent"))})
    return g.withColumn("gap", F.col("logit_1") - F.col("logit_2"))
