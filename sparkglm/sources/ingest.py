"""Cleaning jobs that turn raw deliveries into modelling tables.

Each job returns (clean, quarantine): the clean rows and the rows set aside
with a reason, so nothing disappears silently.  Deduplication keeps one
version per business key with a single aggregation on that key (the keys are
nearly unique, so this shuffle has no hot key even when one site holds a
large share of rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_label
from .tables import read_table

# The seven ordered party self-placements, left to right.
PARTY_LEVELS = [
    "strong_left",
    "weak_left",
    "lean_left",
    "independent",
    "lean_right",
    "weak_right",
    "strong_right",
]
# Education levels from lowest to highest.
EDUCATION_LEVELS = [
    "primary",
    "some_secondary",
    "secondary",
    "some_college",
    "associate",
    "bachelor",
    "graduate",
]

SCREENING_COLUMNS = [
    "screening_id", "subject_id", "site_code", "screened_at", "recorded_at", "sex", "age",
    "height_in", "weight_lb", "sbp", "dbp", "chol", "cigs", "behaviour_type", "arcus",
    "glucose", "bmi", "insulin", "triceps", "pregnancies", "pedigree", "sleep_total_h",
    "sleep_rem_h", "chd", "diabetes_test",
]
# Columns in which a recorded 0 means "not measured".
ZERO_MEANS_MISSING = ["glucose", "bmi", "insulin", "triceps", "sbp"]


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per `key`: the row with the greatest `order` (exact repeats count once)."""
    cols = [c for c in df.columns if c != key]
    # Ordering by `order` first and then every other column makes the pick
    # deterministic even when two versions share the same `order` value.
    rest = [c for c in cols if c != order]
    picked = df.groupBy(key).agg(F.max(F.struct(order, *rest)).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*df.columns)


def normalise_screenings(df: DataFrame) -> DataFrame:
    """Label and missing-value normalisation of screening rows (no dedup, no site check)."""
    sex = clean_label("sex", "lower")
    chd = clean_label("chd", "lower")
    arcus = clean_label("arcus", "lower")
    repl = {
        "site_code": clean_label("site_code", "upper"),
        "behaviour_type": clean_label("behaviour_type", "upper"),
        "sex": F.when(sex.isin("f", "female"), F.lit("F")).when(sex.isin("m", "male"), F.lit("M")),
        "chd": F.when(chd == "yes", F.lit(1)).when(chd == "no", F.lit(0)).cast("int"),
        "arcus": F.when(arcus.isin("absent", "present"), arcus),
    }
    for c in ZERO_MEANS_MISSING:
        repl[c] = F.when(F.col(c) != 0, F.col(c))
    return df.withColumns(repl)


def ingest_screenings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Latest version per screening visit, normalised; unknown sites quarantined."""
    raw = read_table(spark, data_dir, "screenings").select(*SCREENING_COLUMNS)
    latest = latest_per_key(raw, "screening_id", "recorded_at")
    norm = normalise_screenings(latest)
    # sites is a fixed reference list of a few dozen rows.
    sites = read_table(spark, data_dir, "sites").select(F.col("site_code").alias("_site"))
    tagged = norm.join(F.broadcast(sites), norm.site_code == sites._site, "left")
    clean = tagged.where(F.col("_site").isNotNull()).select(*SCREENING_COLUMNS)
    quarantine = tagged.where(F.col("_site").isNull()).select(
        *SCREENING_COLUMNS, F.lit("unknown_site").alias("reason")
    )
    return clean, quarantine


def clean_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_screenings(spark, data_dir)[0]


def income_midpoint(bracket) -> F.Column:
    """Bracket midpoint in thousands: '$aK-$bK' -> (a + b) / 2, '$105K+' -> 120."""
    b = F.col(bracket) if isinstance(bracket, str) else bracket
    lo = F.regexp_extract(b, r"^\$(\d+)K-\$(\d+)K$", 1)
    hi = F.regexp_extract(b, r"^\$(\d+)K-\$(\d+)K$", 2)
    return (
        F.when(b == "$105K+", F.lit(120.0))
        .when(lo != "", (lo.cast("double") + hi.cast("double")) / 2.0)
        .cast("double")
    )


def _rank_of(col: F.Column, levels: list[str]) -> F.Column:
    expr = None
    for i, lv in enumerate(levels, start=1):
        expr = F.when(col == lv, F.lit(i)) if expr is None else expr.when(col == lv, F.lit(i))
    return expr.cast("int")


SURVEY_COLUMNS = [
    "response_id", "respondent_id", "wave", "region", "party", "party_rank", "party3",
    "income_bracket", "income_k", "education", "education_rank", "age", "submitted_at",
]


def clean_survey_responses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """One row per interview with ordered codes; unknown party answers quarantined."""
    raw = read_table(spark, data_dir, "survey_responses")
    once = raw.dropDuplicates(["response_id"])
    p = clean_label("party", "lower")
    known = p.isin(*PARTY_LEVELS)
    rank = _rank_of(p, PARTY_LEVELS)
    out = once.withColumns(
        {
            "_raw_party": F.col("party"),
            "party": F.when(known, p),
            "party_rank": F.when(known, rank),
        }
    ).withColumns(
        {
            "party3": F.when(F.col("party_rank") <= 3, F.lit("left"))
            .when(F.col("party_rank") == 4, F.lit("independent"))
            .when(F.col("party_rank") >= 5, F.lit("right")),
            "income_k": income_midpoint("income_bracket"),
            "education_rank": _rank_of(F.col("education"), EDUCATION_LEVELS),
        }
    )
    bad = F.col("_raw_party").isNotNull() & F.col("party").isNull()
    clean = out.where(~bad).select(*SURVEY_COLUMNS)
    quarantine = out.where(bad).select(
        "response_id", F.col("_raw_party").alias("party"), F.lit("unknown_party").alias("reason")
    )
    return clean, quarantine


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_survey_responses(spark, data_dir)[0]


DOSE_COLUMNS = [
    "trial_id", "lab_code", "compound", "conc", "temp_c", "location", "period",
    "n_dead", "n_alive", "n_total", "run_at",
]


def validate_dose_trials(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Drop re-uploads, normalise lab codes, quarantine batches that cannot be modelled."""
    raw = read_table(spark, data_dir, "dose_trials")
    once = raw.dropDuplicates(["trial_id"])
    t = once.withColumns(
        {
            "lab_code": clean_label("lab_code", "upper"),
            "n_total": F.col("n_dead") + F.col("n_alive"),
        }
    )
    reason = (
        F.when(F.col("conc").isNull(), F.lit("null_conc"))
        .when((F.col("n_dead") < 0) | (F.col("n_alive") < 0), F.lit("negative_count"))
        .when(F.col("n_total") < 1, F.lit("no_organisms"))
    )
    t = t.withColumn("_reason", reason)
    clean = t.where(F.col("_reason").isNull()).select(*DOSE_COLUMNS)
    quarantine = t.where(F.col("_reason").isNotNull()).select(*DOSE_COLUMNS, F.col("_reason").alias("reason"))
    return clean, quarantine


def valid_dose_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_dose_trials(spark, data_dir)[0]


def cell_counts_with_exposure(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cell samples with cells scored; zero-exposure samples quarantined."""
    cc = read_table(spark, data_dir, "cell_counts")
    ok = cc.where(F.col("n_cells") > 0)
    bad = cc.where(~F.coalesce(F.col("n_cells") > 0, F.lit(False))).withColumn("reason", F.lit("zero_cells"))
    return ok, bad


def followups_with_exposure(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Follow-up years with positive exposure; the others quarantined."""
    fu = read_table(spark, data_dir, "followups")
    ok = fu.where(F.col("person_years") > 0)
    bad = fu.where(~F.coalesce(F.col("person_years") > 0, F.lit(False))).withColumn("reason", F.lit("zero_exposure"))
    return ok, bad


def merge_fixes(clean: DataFrame, fixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert corrections into clean screenings.

    For each field separately the value of the latest fix (greatest fixed_at,
    then fix_id) that sets it wins.  The fix feed is reduced to one row per
    visit with one aggregation before it meets the screening table, and the
    result is deterministic whatever order the fixes arrive in, so applying
    the same fixes again gives the same rows.
    Returns (merged rows, fixes naming no clean visit).
    """
    chd_fix = clean_label("chd", "lower")
    f = fixes.select(
        "screening_id",
        "fix_id",
        "fixed_at",
        "chol",
        "sbp",
        F.when(chd_fix == "yes", F.lit(1)).when(chd_fix == "no", F.lit(0)).cast("int").alias("chd"),
    )
    order = F.struct("fixed_at", "fix_id")
    per_visit = f.groupBy("screening_id").agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.max("fixed_at").alias("last_fixed_at"),
        F.max_by("chol", F.when(F.col("chol").isNotNull(), order)).alias("fix_chol"),
        F.max_by("sbp", F.when(F.col("sbp").isNotNull(), order)).alias("fix_sbp"),
        F.max_by("chd", F.when(F.col("chd").isNotNull(), order)).alias("fix_chd"),
    )
    base = clean.select("screening_id", "chol", "sbp", "chd")
    merged = base.join(per_visit, "screening_id", "left").select(
        "screening_id",
        F.coalesce("fix_chol", "chol").alias("chol"),
        F.coalesce("fix_sbp", "sbp").alias("sbp"),
        F.coalesce("fix_chd", "chd").cast("int").alias("chd"),
        F.coalesce("n_fixes", F.lit(0)).cast("long").alias("n_fixes"),
        F.col("last_fixed_at"),
    )
    orphans = fixes.join(clean.select("screening_id"), "screening_id", "left_anti")
    return merged, orphans


# The cleaning rule of `ingest_screenings` written as plain SQL over the raw
# `screenings` and `sites` tables (DuckDB dialect): newest version per visit,
# labels trimmed of white space and U+00A0 and case-folded, 0 codes to NULL,
# unknown sites left out.
CLEAN_SCREENINGS_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY screening_id ORDER BY recorded_at DESC) AS rn FROM screenings
  ) WHERE rn = 1
), norm AS (
  SELECT
    screening_id, subject_id,
    upper(trim(site_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS site_code,
    screened_at, recorded_at,
    CASE lower(trim(sex, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))
      WHEN 'f' THEN 'F' WHEN 'female' THEN 'F' WHEN 'm' THEN 'M' WHEN 'male' THEN 'M' END AS sex,
    age, height_in, weight_lb, CASE WHEN sbp <> 0 THEN sbp END AS sbp, dbp, chol, cigs,
    upper(trim(behaviour_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS behaviour_type,
    CASE WHEN lower(trim(arcus, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) IN ('absent', 'present')
      THEN lower(trim(arcus, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) END AS arcus,
    CASE WHEN glucose <> 0 THEN glucose END AS glucose,
    CASE WHEN bmi <> 0 THEN bmi END AS bmi,
    CASE WHEN insulin <> 0 THEN insulin END AS insulin,
    CASE WHEN triceps <> 0 THEN triceps END AS triceps,
    pregnancies, pedigree, sleep_total_h, sleep_rem_h,
    CAST(CASE lower(trim(chd, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)))
      WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS chd,
    diabetes_test
  FROM latest
)
SELECT * FROM norm WHERE site_code IN (SELECT site_code FROM sites)
"""

# `validate_dose_trials` as SQL: one row per trial_id, lab codes trimmed and
# upper-cased, batches without a dose, with a negative count or without
# organisms left out.
VALID_DOSE_TRIALS_SQL = """
WITH once AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY run_at) AS rn FROM dose_trials
  ) WHERE rn = 1
)
SELECT trial_id,
  upper(trim(lab_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160))) AS lab_code,
  compound, conc, temp_c, location, period, n_dead, n_alive, n_dead + n_alive AS n_total, run_at
FROM once
WHERE conc IS NOT NULL AND n_dead >= 0 AND n_alive >= 0 AND n_dead + n_alive >= 1
"""
