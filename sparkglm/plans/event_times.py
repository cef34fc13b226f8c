"""How long subjects stay free of a coronary event, and what goes with events in matched sets."""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators.multinomial import newton_maximise
from ..operators.ranks import rank_rows
from ..sources import ingest
from ..sources.tables import read_table
from .common import Z975, frame

#: The survival curves in DuckDB's SQL.
CORONARY_EVENT_SURVIVAL_SQL = f"""
WITH f AS (
  SELECT subject_id, screened_at AS entry, behaviour_type FROM ({ingest.CLEAN_SCREENINGS_SQL})
  QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY screened_at, screening_id) = 1),
t AS (
  SELECT behaviour_type, event_at IS NOT NULL AS event,
    CAST((epoch_us(coalesce(event_at, last_seen_at)) - epoch_us(entry)) // 86400000000 AS INTEGER) AS day
  FROM coronary_followups JOIN f USING (subject_id) WHERE behaviour_type IS NOT NULL AND coalesce(event_at, last_seen_at) >= entry),
d AS (SELECT behaviour_type, day, count(*) AS n, count(*) FILTER (WHERE event) AS n_events FROM t GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY behaviour_type ORDER BY day DESC) AS n_risk FROM d),
e AS (
  SELECT *, product(1 - n_events / n_risk) OVER w AS survival,
    sum(CASE WHEN n_risk > n_events THEN n_events / (n_risk * (n_risk - n_events)) END) OVER w AS spread
  FROM r WHERE n_events > 0 WINDOW w AS (PARTITION BY behaviour_type ORDER BY day))
SELECT behaviour_type, day, n_risk, n_events, survival, CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error FROM e
"""


def coronary_event_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve of each behaviour type, from a subject's first screening to the first event.

    Subjects are counted by day first, so the windows run over days.
    """
    visit = F.min(F.struct("screened_at", "screening_id", "behaviour_type")).alias("visit")
    first = ingest.clean_screenings(spark, data_dir).groupBy("subject_id").agg(visit)
    ended = F.coalesce("event_at", "last_seen_at")
    seen = read_table(spark, data_dir, "coronary_followups").join(first, "subject_id").where(F.col("visit.behaviour_type").isNotNull() & (ended >= F.col("visit.screened_at")))
    day = F.floor((F.unix_micros(ended) - F.unix_micros("visit.screened_at")) / 86_400_000_000).cast("int")
    days = seen.groupBy(F.col("visit.behaviour_type").alias("behaviour_type"), day.alias("day")).agg(F.count("*").alias("n"), F.count("event_at").alias("n_events"))
    later = Window.partitionBy("behaviour_type").orderBy(F.desc("day"))
    so_far = Window.partitionBy("behaviour_type").orderBy("day")
    at_risk = days.withColumn("n_risk", F.sum("n").over(later)).where("n_events > 0")
    left = F.col("n_risk") - F.col("n_events")
    spread = F.sum(F.when(left > 0, F.col("n_events") / (F.col("n_risk") * left))).over(so_far)
    curve = at_risk.withColumns({"survival": F.product(left / F.col("n_risk")).over(so_far), "spread": spread})
    return curve.select("behaviour_type", "day", "n_risk", "n_events", "survival", F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("spread")).alias("std_error"))


MATCHED_TERMS = ["cigs", "chol", "sbp"]


def matched_sets(rows: DataFrame) -> DataFrame:
    """Each row with its set: one case and the controls dealt to it within site and age decade.

    `rows` has screening_id, site_code, age and chd.  Strata without cases and
    sets without controls drop out.
    """
    stratum = ["site_code", "decade"]
    placed = rows.withColumn("decade", (F.floor(F.col("age") / 10) * 10).cast("int"))
    cases = placed.where("chd = 1").groupBy(*stratum).agg(F.count("*").alias("n_cases"))
    ranked = rank_rows(placed, [*stratum, "chd"], [F.col("screening_id")], "turn").join(cases, stratum)
    dealt = ranked.withColumn("set", F.when(F.col("chd") == 1, F.col("turn")).otherwise((F.col("turn") - 1) % F.col("n_cases") + 1))
    filled = dealt.where("chd = 0").select(*stratum, "set").distinct()
    return dealt.join(filled, [*stratum, "set"]).drop("turn", "n_cases")


def matched_case_control_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional logistic regression of coronary events on smoking, cholesterol and blood pressure.

    Cases are compared with controls of the same site and age decade only, so
    neither confounds the odds ratios.
    """
    known = " and ".join(f"{c} is not null" for c in ["chd", "age", *MATCHED_TERMS])
    sets = matched_sets(ingest.clean_screenings(spark, data_dir).where(known).select("screening_id", "site_code", "age", "chd", *MATCHED_TERMS)).persist(StorageLevel.MEMORY_AND_DISK)
    key, q = ["site_code", "decade", "set"], len(MATCHED_TERMS)
    try:
        centre = sets.agg(F.count_if(F.col("chd") == 1).alias("n_sets"), *[f(c).alias(f"{n}_{c}") for c in MATCHED_TERMS for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
        if not centre["n_sets"]:
            return frame(spark, [dict(term=c, n_sets=0) for c in MATCHED_TERMS], MATCHED_DDL)
        scale = np.array([centre[f"sd_{c}"] or 1.0 for c in MATCHED_TERMS])

        def contributions(rows: DataFrame, beta):
            """Sums over each set, and from them the likelihood of its case among its members."""
            x = [(F.col(c) - centre[f"mean_{c}"]) / float(s) for c, s in zip(MATCHED_TERMS, scale)]
            rows = rows.withColumns({f"_x{i}": v for i, v in enumerate(x)})
            x = [F.col(f"_x{i}") for i in range(q)]
            rows = rows.withColumn("_eta", sum((b * v for b, v in zip(beta, x)), F.lit(0.0))).withColumn("_e", F.exp("_eta"))
            e, case = F.col("_e"), F.col("chd") == 1
            pairs = [(i, j) for i in range(q) for j in range(i, q)]
            rows = rows.groupBy(*key).agg(
                F.sum(e).alias("_all"), F.sum(F.when(case, F.col("_eta"))).alias("_case"),
                *[F.sum(e * x[i]).alias(f"_m{i}") for i in range(q)], *[F.sum(F.when(case, x[i])).alias(f"_c{i}") for i in range(q)],
                *[F.sum(e * x[i] * x[j]).alias(f"_v{i}_{j}") for i, j in pairs])
            mean = [F.col(f"_m{i}") / F.col("_all") for i in range(q)]
            hess = {(i, j): mean[i] * mean[j] - F.col(f"_v{i}_{j}") / F.col("_all") for i, j in pairs}
            return rows, F.col("_case") - F.log("_all"), [F.col(f"_c{i}") - mean[i] for i in range(q)], hess, F.lit(1.0)

        fit = newton_maximise(sets, q, contributions, np.zeros(q), 50, 1e-12)
    finally:
        sets.unpersist()
    out = []
    for term, b, se in zip(MATCHED_TERMS, fit.beta / scale, fit.std_errors / scale):
        out.append(dict(term=term, estimate=b, std_error=se, odds_ratio=math.exp(b), conf_low=math.exp(b - Z975 * se), conf_high=math.exp(b + Z975 * se), n_sets=centre["n_sets"]))
    return frame(spark, out, MATCHED_DDL)


MATCHED_DDL = "term string, estimate double, std_error double, odds_ratio double, conf_low double, conf_high double, n_sets long"
