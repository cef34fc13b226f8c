"""Structured Streaming jobs over the study feeds.

Every job reads a feed with `readStream` and a declared schema and keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off.
Results are kept as change logs: each micro-batch writes its rows into the
log folder `batch_id=<n>` with overwrite, so a batch replayed after a
failure replaces its own earlier attempt instead of adding a second copy.
The current table is read from the log by the same rule the batch jobs use
(latest version per key), which makes the outcome independent of how the
feed was split into batches and of late, out-of-order arrivals.

The jobs run with `availableNow` by default: they consume everything present
and stop, which is how a scheduled incremental job runs.  Pass
`trigger={"processingTime": "1 minute"}` to run continuously instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.text import clean_label
from ..functions.special import inv_logit
from ..plans.common import risk_eta
from ..sources import ingest
from ..sources.sinks import write_table
from ..sources.storage import shared_folder
from ..sources.tables import SCHEMAS, read_table, schema_of

LATE_SCREENING_DAYS = 7
LATE_SURVEY_DAYS = 2


def _later_than(arrived: str, made: str, days: int):
    """Whether more than so many days of 24 hours passed, in any session time zone."""
    return F.unix_micros(arrived) - F.unix_micros(made) > F.lit(days * 86_400_000_000)


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the session's shared storage."""
    return f"{shared_folder(spark).rstrip('/')}/sparkglm-streams/{job}/{uuid.uuid4().hex}"


def utc_day(col: str):
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int"))


def _feed(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A table delivered as one file: watch its folder for that file name only.
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _run(stream: DataFrame, handle, checkpoint: str, trigger: dict | None, output_mode: str = "append") -> None:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _write_batch(df: DataFrame, log: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")


def read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All batches of a change log (empty with `schema` before the first batch)."""
    try:
        return spark.read.parquet(log)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch_id int")


# --------------------------------------------------------------------------
# Screenings: upsert of the newest version of each visit
# --------------------------------------------------------------------------


def _screening_versions(batch: DataFrame) -> DataFrame:
    # Within one batch only the newest version of a visit can matter.
    return ingest.latest_per_key(batch.select(*ingest.SCREENING_COLUMNS), "screening_id", "recorded_at")


def ingest_screenings_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Consume the screening feed into `<work_dir>/versions`; unknown sites go to `<work_dir>/quarantine`."""
    sites = read_table(spark, data_dir, "sites").select(F.col("site_code").alias("_site"))
    versions, quarantine = f"{work_dir}/versions", f"{work_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = _screening_versions(batch)
        _write_batch(latest, versions, batch_id)
        norm = ingest.normalise_screenings(latest)
        # sites is a fixed reference list of a few dozen rows.
        bad = norm.join(F.broadcast(sites), norm.site_code == sites._site, "left_anti")
        _write_batch(bad.withColumn("reason", F.lit("unknown_site")), quarantine, batch_id)

    _run(_feed(spark, data_dir, "screenings", max_files_per_trigger), handle, f"{work_dir}/checkpoint", trigger)


def current_screenings(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """The clean table as of the last consumed batch: newest version per visit, known sites only."""
    log = read_log(spark, f"{work_dir}/versions", SCHEMAS["screenings"]).drop("batch_id")
    latest = ingest.latest_per_key(log.select(*ingest.SCREENING_COLUMNS), "screening_id", "recorded_at")
    norm = ingest.normalise_screenings(latest)
    sites = read_table(spark, data_dir, "sites").select(F.col("site_code").alias("_site"))
    return norm.join(F.broadcast(sites), norm.site_code == sites._site, "left_semi")


def stream_ingest_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the screening feed into an upserted clean table and return that table."""
    work = work_folder(spark, "ingest_screenings")
    ingest_screenings_stream(spark, data_dir, work)
    return current_screenings(spark, data_dir, work).select(
        "screening_id", "subject_id", "site_code", "screened_at", "recorded_at", "chol", "sbp", "chd"
    )


def score_screenings_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Score each arriving version with the published risk model into `<work_dir>/scores`."""
    sites = read_table(spark, data_dir, "sites").select(F.col("site_code").alias("_site"))
    scores = f"{work_dir}/scores"

    def handle(batch: DataFrame, batch_id: int) -> None:
        norm = ingest.normalise_screenings(_screening_versions(batch))
        known = norm.join(F.broadcast(sites), norm.site_code == sites._site, "left_semi")
        eta = risk_eta(F.col("height_in"), F.col("cigs"))
        scored = known.withColumn("eta", eta).withColumn("risk", inv_logit(F.col("eta")))
        _write_batch(scored, scores, batch_id)

    _run(_feed(spark, data_dir, "screenings", max_files_per_trigger), handle, f"{work_dir}/checkpoint", trigger)


def current_scores(spark: SparkSession, work_dir: str) -> DataFrame:
    log = spark.read.parquet(f"{work_dir}/scores").drop("batch_id")
    latest = ingest.latest_per_key(log, "screening_id", "recorded_at")
    return latest.select("screening_id", "recorded_at", "eta", "risk")


def stream_score_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-score every screening version and return one current score per visit."""
    work = work_folder(spark, "score_screenings")
    score_screenings_stream(spark, data_dir, work)
    try:
        return current_scores(spark, work)
    except AnalysisException:
        return spark.createDataFrame([], "screening_id long, recorded_at timestamp, eta double, risk double")


# --------------------------------------------------------------------------
# Screening fixes applied as they arrive
# --------------------------------------------------------------------------


def apply_fixes_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Log arriving fixes in `<work_dir>/fixes`.

    Fixes and visits are matched when the tables are read, against the
    screenings delivered by then, since a visit may arrive after its fix.
    """
    fixes = f"{work_dir}/fixes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, fixes, batch_id)

    _run(_feed(spark, data_dir, "screening_fixes", max_files_per_trigger), handle, f"{work_dir}/checkpoint", trigger)
    write_table(unmatched_fixes(spark, data_dir, work_dir), f"{work_dir}/orphans")


def _logged_fixes(spark: SparkSession, work_dir: str) -> DataFrame:
    # A replayed batch overwrites its own folder, so every fix is logged once.
    return read_log(spark, f"{work_dir}/fixes", SCHEMAS["screening_fixes"]).drop("batch_id")


def unmatched_fixes(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Logged fixes that name no clean visit so far."""
    return _logged_fixes(spark, work_dir).join(ingest.clean_screenings(spark, data_dir).select("screening_id"), "screening_id", "left_anti")


def current_fixed_screenings(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Every clean visit delivered so far, with the logged fixes applied."""
    return ingest.merge_fixes(ingest.clean_screenings(spark, data_dir), _logged_fixes(spark, work_dir))[0]


def stream_apply_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fix feed as a stream and return the corrected fields of every clean visit."""
    work = work_folder(spark, "apply_fixes")
    apply_fixes_stream(spark, data_dir, work)
    return current_fixed_screenings(spark, data_dir, work)


# --------------------------------------------------------------------------
# Intake monitoring: stateful aggregates
# --------------------------------------------------------------------------


def site_daily_intake_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Running per-visit intake counts kept in the streaming state store.

    The state is keyed by (site, day, visit) so that distinct visits stay
    exact; each batch writes the keys it updated, with their running totals,
    to `<work_dir>/updates`.
    """
    feed = _feed(spark, data_dir, "screenings", max_files_per_trigger)
    late = _later_than("recorded_at", "screened_at", LATE_SCREENING_DAYS)
    keyed = feed.select(
        clean_label("site_code", "upper").alias("site_code"),
        utc_day("screened_at").alias("screening_day"),
        "screening_id",
        "recorded_at",
        late.cast("long").alias("_late"),
    )
    agg = keyed.groupBy("site_code", "screening_day", "screening_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("_late").alias("n_late"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
    )
    updates = f"{work_dir}/updates"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, updates, batch_id)

    _run(agg, handle, f"{work_dir}/checkpoint", trigger, output_mode="update")


def current_site_daily_intake(spark: SparkSession, work_dir: str) -> DataFrame:
    log = spark.read.parquet(f"{work_dir}/updates")
    # The newest update of a key carries its running totals.
    keys = ["site_code", "screening_day", "screening_id"]
    last = log.groupBy(*keys).agg(F.max_by(F.struct("n_rows", "n_late", "first_recorded_at", "last_recorded_at"), "batch_id").alias("s"))
    return last.groupBy("site_code", "screening_day").agg(
        F.sum("s.n_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_visits"),
        F.sum("s.n_late").cast("long").alias("n_late"),
        F.min("s.first_recorded_at").alias("first_recorded_at"),
        F.max("s.last_recorded_at").alias("last_recorded_at"),
    )


def stream_site_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake per site and screening day from the screening feed read as a stream."""
    work = work_folder(spark, "site_daily_intake")
    site_daily_intake_stream(spark, data_dir, work)
    return current_site_daily_intake(spark, work)


def survey_wave_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> None:
    """First delivery of each interview (streaming deduplication) into `<work_dir>/interviews`."""
    feed = _feed(spark, data_dir, "survey_responses", max_files_per_trigger)
    first = feed.select("response_id", "respondent_id", "wave", "region", "submitted_at", "received_at").dropDuplicates(
        ["response_id"]
    )
    interviews = f"{work_dir}/interviews"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, interviews, batch_id)

    _run(first, handle, f"{work_dir}/checkpoint", trigger)


def current_survey_wave_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    log = spark.read.parquet(f"{work_dir}/interviews")
    late = _later_than("received_at", "submitted_at", LATE_SURVEY_DAYS)
    # A batch replayed after a restart may log an interview twice.
    once = log.dropDuplicates(["response_id"])
    return once.groupBy("wave", "region").agg(
        F.count(F.lit(1)).alias("n_interviews"),
        F.countDistinct("respondent_id").alias("n_respondents"),
        F.sum(late.cast("long")).alias("n_late"),
        F.max("received_at").alias("last_received_at"),
    )


def stream_survey_wave_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interview and respondent counts per wave and region from the survey feed read as a stream."""
    work = work_folder(spark, "survey_wave_counts")
    survey_wave_stream(spark, data_dir, work)
    return current_survey_wave_counts(spark, work)
