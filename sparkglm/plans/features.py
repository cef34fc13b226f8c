"""Feature preparation, reshaping, joins and sampling over the clean tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.special import norm_ppf
from ..functions.text import clean_label
from ..operators.ranks import hash_normal, hash_uniform, rank_rows
from ..sources import ingest
from ..sources.tables import read_table
from .common import frame, safe_div



# Derived measures of every clean visit; NULL inputs or zero denominators give NULL.
DERIVE_SCREENING_MEASURES_SQL = f"""
SELECT screening_id,
  CASE WHEN height_in <> 0 THEN 703.0 * weight_lb / (height_in * height_in) END AS bmi_calc,
  sbp - dbp AS pulse_pressure,
  CASE WHEN sleep_total_h <> 0 THEN sleep_rem_h / sleep_total_h END AS rem_share,
  cigs > 0 AS smoker
FROM ({ingest.CLEAN_SCREENINGS_SQL})
"""

# Missing count over the coronary model columns (NULL or NaN) for every clean visit.
COMPLETE_CASE_FLAGS_SQL = f"""
WITH m AS (
  SELECT screening_id, CAST(
    (chd IS NULL)::INT + (age IS NULL OR isnan(age))::INT + (height_in IS NULL OR isnan(height_in))::INT
    + (weight_lb IS NULL OR isnan(weight_lb))::INT + (sbp IS NULL OR isnan(sbp))::INT + (dbp IS NULL OR isnan(dbp))::INT
    + (chol IS NULL OR isnan(chol))::INT + (cigs IS NULL OR isnan(cigs))::INT + (behaviour_type IS NULL)::INT
    + (arcus IS NULL)::INT AS INTEGER) AS n_missing
  FROM ({ingest.CLEAN_SCREENINGS_SQL})
)
SELECT screening_id, n_missing, n_missing = 0 AS complete FROM m
"""

# Deaths and survivals pooled per compound and dose, with the empirical logit.
EMPIRICAL_LOGITS_SQL = f"""
SELECT compound, conc, count(*) AS n_batches, sum(n_dead) AS n_dead, sum(n_alive) AS n_alive,
  ln((sum(n_dead) + 0.5) / (sum(n_alive) + 0.5)) AS elogit
FROM ({ingest.VALID_DOSE_TRIALS_SQL}) GROUP BY compound, conc
"""

# Batches pooled per covariate pattern.
COLLAPSE_COVARIATE_PATTERNS_SQL = f"""
SELECT compound, conc, location, period, count(*) AS n_batches, sum(n_dead) AS n_dead, sum(n_alive) AS n_alive
FROM ({ingest.VALID_DOSE_TRIALS_SQL}) GROUP BY compound, conc, location, period
"""


def derive_screening_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir)
    return s.select(
        "screening_id",
        safe_div(F.lit(703.0) * F.col("weight_lb"), F.col("height_in") * F.col("height_in")).alias("bmi_calc"),
        (F.col("sbp") - F.col("dbp")).alias("pulse_pressure"),
        safe_div(F.col("sleep_rem_h"), F.col("sleep_total_h")).alias("rem_share"),
        (F.col("cigs") > 0).alias("smoker"),
    )


CHD_MODEL_COLUMNS = ["chd", "age", "height_in", "weight_lb", "sbp", "dbp", "chol", "cigs", "behaviour_type", "arcus"]


def missing_flag(df: DataFrame, c: str) -> F.Column:
    col = F.col(c)
    if dict(df.dtypes)[c] in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def complete_case_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir)
    n_missing = sum((missing_flag(s, c).cast("int") for c in CHD_MODEL_COLUMNS), F.lit(0))
    return s.select("screening_id", n_missing.cast("int").alias("n_missing")).withColumn(
        "complete", F.col("n_missing") == 0
    )


def center_scale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre on the mean and divide by the interquartile range (one pass for all three)."""
    s = ingest.clean_screenings(spark, data_dir)
    cols = ["chol", "sbp", "age"]
    aggs = []
    for c in cols:
        aggs += [
            F.avg(c).alias(f"_mean_{c}"),
            (F.percentile(c, 0.75) - F.percentile(c, 0.25)).alias(f"_iqr_{c}"),
        ]
    st = s.agg(*aggs)
    out = [F.col("screening_id")]
    for c in cols:
        out += [
            (F.col(c) - F.col(f"_mean_{c}")).alias(f"{c}_centered"),
            safe_div(F.col(c), F.col(f"_iqr_{c}")).alias(f"{c}_scaled"),
        ]
    return s.crossJoin(F.broadcast(st)).select(*out)


def empirical_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ingest.valid_dose_trials(spark, data_dir)
    g = d.groupBy("compound", "conc").agg(
        F.count(F.lit(1)).cast("long").alias("n_batches"),
        F.sum("n_dead").cast("long").alias("n_dead"),
        F.sum("n_alive").cast("long").alias("n_alive"),
    )
    return g.withColumn("elogit", F.log((F.col("n_dead") + 0.5) / (F.col("n_alive") + 0.5)))


def link_scale_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ingest.valid_dose_trials(spark, data_dir)
    p = (F.col("n_dead") / F.col("n_total")).cast("double")
    t = d.select("trial_id", p.alias("p"))
    inside = (F.col("p") > 0) & (F.col("p") < 1)
    pc = F.col("p")
    return t.select(
        "trial_id",
        "p",
        F.when(inside, F.log(pc / (F.lit(1.0) - pc))).alias("logit"),
        F.when(inside, norm_ppf(pc)).alias("probit"),
        F.when(inside, F.log(-F.log(F.lit(1.0) - pc))).alias("cloglog"),
        F.when(inside, F.tan(F.lit(np.pi) * (pc - 0.5))).alias("cauchit"),
    )


def factor_levels(df: DataFrame, col: str) -> list:
    """Sorted distinct non-NULL levels of a factor column."""
    vals = df.where(F.col(col).isNotNull()).select(col).distinct().collect()
    return sorted(r[0] for r in vals)


def indicator_terms(df: DataFrame, col: str, levels: list | None = None, baseline=None):
    """Treatment indicators ('col=level', Column) for all levels but the baseline."""
    levels = factor_levels(df, col) if levels is None else levels
    base = levels[0] if baseline is None else baseline
    return [(f"{col}={lv}", (F.col(col) == F.lit(lv)).cast("double")) for lv in levels if lv != base]


def dummy_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir)
    entries = []
    for c in ["behaviour_type", "arcus"]:
        for name, expr in indicator_terms(s, c):
            entries.append(F.struct(F.lit(name).alias("indicator"), expr.alias("value")))
    return s.select("screening_id", F.inline(F.array(*entries)))


def poly_contrasts(k: int) -> np.ndarray:
    """k x (k-1) orthonormal polynomial contrasts on scores 1..k."""
    x = np.arange(1, k + 1, dtype=float)
    x = x - x.mean()
    V = np.vander(x, k, increasing=True)
    Q, R = np.linalg.qr(V)
    Q = Q * np.sign(np.diag(R))
    C = Q[:, 1:]
    for d in range(C.shape[1]):
        if C[-1, d] < 0:
            C[:, d] = -C[:, d]
    return C


def ordered_polynomial_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    sv = ingest.clean_survey(spark, data_dir)
    lv = (
        sv.where(F.col("education_rank").isNotNull())
        .select("education", "education_rank")
        .distinct()
        .orderBy("education_rank")
        .collect()
    )
    k = len(lv)
    C = poly_contrasts(k) if k > 1 else np.zeros((k, 0))
    rows = [(r["education"], r["education_rank"], d + 1, float(C[i, d])) for i, r in enumerate(lv) for d in range(k - 1)]
    return frame(spark, rows, "education string, education_rank int, degree int, value double")


def model_term_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir)
    a = F.when(F.col("arcus") == "present", F.lit(1.0)).when(F.col("arcus") == "absent", F.lit(0.0))
    return s.select(
        "screening_id",
        (F.col("age") * F.col("age")).alias("age_sq"),
        F.when(F.col("insulin") > 0, F.log("insulin")).alias("log_insulin"),
        (F.col("age") * F.col("bmi")).alias("age_x_bmi"),
        (F.col("cigs") * a).alias("cigs_x_arcus"),
    )


def sample_screenings(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 20190101) -> DataFrame:
    """Exactly min(n, visits) visits, ordered by a keyed hash: each task keeps its best n."""
    s = ingest.clean_screenings(spark, data_dir)
    u = F.xxhash64(F.lit(int(seed)), F.col("screening_id"))
    return (
        s.select("screening_id", "subject_id", "site_code", "chol", "chd", u.alias("_u"))
        .orderBy("_u", "screening_id")
        .limit(n)
        .drop("_u")
    )


def random_control_column(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir)
    u = hash_uniform(seed, "screening_id", salt="group")
    grp = F.concat(F.lit("g"), (F.floor(u * 4) + 1).cast("int").cast("string"))
    return s.select("screening_id", grp.alias("noise_group"), hash_normal(seed, "screening_id").alias("noise_normal"))


def attach_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each follow-up year with its subject's screening count, latest cholesterol and site region."""
    s = ingest.clean_screenings(spark, data_dir)
    per_subject = s.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_screenings"),
        F.max_by("chol", F.struct("screened_at", "screening_id")).alias("latest_chol"),
    )
    fu = read_table(spark, data_dir, "followups").select("followup_id", "subject_id", "site_code")
    sites = read_table(spark, data_dir, "sites").select("site_code", "region")
    return (
        fu.join(per_subject, "subject_id", "left")
        .join(F.broadcast(sites), "site_code", "left")
        .select(
            "followup_id",
            "subject_id",
            F.coalesce("n_screenings", F.lit(0)).cast("long").alias("n_screenings"),
            "latest_chol",
            "region",
        )
    )


def stack_lab_records(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ingest.valid_dose_trials(spark, data_dir).select(
        F.lit("dose_trials").alias("source"),
        F.col("trial_id").alias("record_id"),
        "lab_code",
        F.col("conc").alias("dose"),
        F.col("n_dead").alias("n_events"),
        F.col("n_total").alias("n_units"),
        F.col("run_at").alias("observed_at"),
    )
    c = read_table(spark, data_dir, "cell_counts").select(
        F.lit("cell_counts").alias("source"),
        F.col("sample_id").alias("record_id"),
        clean_label("lab_code", "upper").alias("lab_code"),
        F.col("dose_gy").alias("dose"),
        F.col("n_aberrations").alias("n_events"),
        F.col("n_cells").alias("n_units"),
        F.col("scored_at").alias("observed_at"),
    )
    return d.unionByName(c)


MEASURES = ["sbp", "dbp", "chol", "glucose", "bmi", "insulin", "triceps"]


def pivot_longer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir)
    return s.select("screening_id", *MEASURES).unpivot(["screening_id"], MEASURES, "measure", "value")


def expand_binomial_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ingest.valid_dose_trials(spark, data_dir)
    return d.select(
        "trial_id", "compound", "conc", "n_dead", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_total"))).alias("organism_no")
    ).select(
        "trial_id",
        "organism_no",
        "compound",
        "conc",
        (F.col("organism_no") <= F.col("n_dead")).cast("int").alias("dead"),
    )


def collapse_covariate_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    d = ingest.valid_dose_trials(spark, data_dir)
    return d.groupBy("compound", "conc", "location", "period").agg(
        F.count(F.lit(1)).cast("long").alias("n_batches"),
        F.sum("n_dead").cast("long").alias("n_dead"),
        F.sum("n_alive").cast("long").alias("n_alive"),
    )


def case_control_matching(spark: SparkSession, data_dir: str, controls_per_case: int = 2, seed: int = 11) -> DataFrame:
    """Pair each case with up to k controls of its stratum, without replacement.

    Cases and controls are numbered in a keyed random order within each
    stratum (by `rank_rows`, so a large stratum is split across tasks).
    Control number r goes to case ((r - 1) mod c) + 1 for r <= k * c, which
    uses min(k c, controls) controls and balances matches per case.
    """
    s = ingest.clean_screenings(spark, data_dir).where(F.col("chd").isNotNull() & F.col("age").isNotNull())
    s = s.select(
        "screening_id",
        "site_code",
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"),
        "chd",
        hash_uniform(seed, "screening_id", salt="match").alias("_u"),
    )
    ranked = rank_rows(s, ["site_code", "age_band", "chd"], [F.col("_u"), F.col("screening_id")], "r", uniform=F.col("_u"))
    cases = ranked.where(F.col("chd") == 1)
    controls = ranked.where(F.col("chd") == 0)
    n_cases = cases.groupBy("site_code", "age_band").agg(F.count(F.lit(1)).alias("c"))
    ctl = controls.join(n_cases, ["site_code", "age_band"]).where(F.col("r") <= controls_per_case * F.col("c"))
    ctl = ctl.select(
        "site_code",
        "age_band",
        F.col("screening_id").alias("control_id"),
        ((F.col("r") - 1) % F.col("c") + 1).alias("case_r"),
    )
    return cases.select("site_code", "age_band", F.col("screening_id").alias("case_id"), F.col("r").alias("case_r")).join(
        ctl, ["site_code", "age_band", "case_r"]
    ).select("case_id", "control_id", "site_code", "age_band")
