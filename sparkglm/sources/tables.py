"""Declared schemas and readers for the study tables.

Reading with a declared schema means a feed whose files drift in type fails
at the scan instead of silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "sites": "site_code string, site_name string, region string, urban boolean, "
    "opened_on timestamp, beds int",
    "screenings": "screening_id long, subject_id long, site_code string, "
    "screened_at timestamp, recorded_at timestamp, sex string, age double, "
    "height_in double, weight_lb double, sbp double, dbp double, chol double, "
    "cigs double, behaviour_type string, arcus string, glucose double, bmi double, "
    "insulin double, triceps double, pregnancies double, pedigree double, "
    "sleep_total_h double, sleep_rem_h double, chd string, diabetes_test int, "
    "notes string",
    "followups": "followup_id long, subject_id long, site_code string, "
    "period_start timestamp, person_years double, n_admissions long, "
    "n_er_visits long, smoker boolean, sex string, age_band string, "
    "chronic_conditions long, insured boolean",
    "dose_trials": "trial_id long, lab_code string, compound string, conc double, "
    "temp_c double, location string, period string, n_dead long, n_alive long, "
    "run_at timestamp",
    "cell_counts": "sample_id long, lab_code string, dose_gy double, dose_rate double, "
    "n_cells long, n_aberrations long, scored_at timestamp",
    "survey_responses": "response_id long, respondent_id long, wave int, "
    "region string, party string, income_bracket string, education string, "
    "age double, submitted_at timestamp, received_at timestamp, comment string",
    "screening_fixes": "fix_id long, screening_id long, fixed_at timestamp, "
    "chol double, sbp double, chd string, reason string",
    "coronary_followups": "subject_id long, last_seen_at timestamp, event_at timestamp, event_type string",
    "trial_replicates": "replicate_id long, trial_id long, replicate_no int, n_dead long, n_alive long",
    "lineitem": "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, "
    "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
    "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
}

STUDY_TABLES = (
    "sites",
    "screenings",
    "followups",
    "dose_trials",
    "cell_counts",
    "survey_responses",
    "screening_fixes",
)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `<data_dir>/<name>.parquet` with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if name in SCHEMAS:
        return spark.read.schema(schema_of(name)).parquet(path)
    return spark.read.parquet(path)
