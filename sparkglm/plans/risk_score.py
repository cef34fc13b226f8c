"""Scoring and classifier evaluation with the published coronary risk score.

Scoring is a projection (no shuffle).  Threshold sweeps bucket each row once
and add up a few hundred bucket counts, instead of one scan per cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.special import inv_logit
from ..operators.ranks import cumulative_sums
from ..sources import ingest
from ..sources.sinks import write_small, write_table
from ..sources.tables import read_table
from .common import grid_frame, risk_eta, risk_score, safe_div


_ETA_SQL = "(-4.50161397 + 0.02520779 * height_in + 0.02312740 * cigs)"

# Published risk score of every clean visit.
SCORE_SCREENINGS_BATCH_SQL = f"""
SELECT screening_id, site_code, height_in, cigs, chd, {_ETA_SQL} AS eta, 1.0 / (1.0 + exp(-{_ETA_SQL})) AS risk,
  CAST(CASE WHEN 1.0 / (1.0 + exp(-{_ETA_SQL})) > 0.5 THEN 1 WHEN 1.0 / (1.0 + exp(-{_ETA_SQL})) <= 0.5 THEN 0 END AS INTEGER) AS predicted
FROM ({ingest.CLEAN_SCREENINGS_SQL})
"""

_LABELLED_SQL = f"""
SELECT chd, 1.0 / (1.0 + exp(-{_ETA_SQL})) AS risk FROM ({ingest.CLEAN_SCREENINGS_SQL})
WHERE chd IS NOT NULL AND height_in IS NOT NULL AND cigs IS NOT NULL
"""

# Observed event rate against the score in ten equal-width bins.
CALIBRATION_BINS_SQL = f"""
SELECT CAST(least(floor(risk * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(risk) AS mean_risk, avg(chd) AS observed_rate
FROM ({_LABELLED_SQL}) GROUP BY 1
"""

# Brier and logarithmic scores.
PROBABILITY_SCORES_SQL = f"""
SELECT count(*) AS n, avg((risk - chd) * (risk - chd)) AS brier,
  sum(chd * ln(risk) + (1 - chd) * ln(1 - risk)) AS log_score
FROM ({_LABELLED_SQL})
"""

# Confusion matrix at cutoff 0.5, a tie counting as negative.
CONFUSION_AT_CUTOFF_SQL = f"""
WITH c AS (
  SELECT sum(CASE WHEN risk > 0.5 AND chd = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN risk > 0.5 AND chd = 0 THEN 1 ELSE 0 END) AS fp,
         sum(CASE WHEN risk <= 0.5 AND chd = 0 THEN 1 ELSE 0 END) AS tn,
         sum(CASE WHEN risk <= 0.5 AND chd = 1 THEN 1 ELSE 0 END) AS fn
  FROM ({_LABELLED_SQL})
)
SELECT tp, fp, tn, fn, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy, tp / nullif(tp + fn, 0) AS sensitivity,
  tn / nullif(tn + fp, 0) AS specificity, tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv
FROM c
"""


def score_screenings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir)
    eta = risk_eta(F.col("height_in"), F.col("cigs"))
    out = s.select("screening_id", "site_code", "height_in", "cigs", "chd", eta.alias("eta"))
    out = out.withColumn("risk", inv_logit(F.col("eta")))
    return out.withColumn("predicted", F.when(F.col("risk") > 0.5, F.lit(1)).when(F.col("risk") <= 0.5, F.lit(0)).cast("int"))


def run_score_screenings_batch(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_table(score_screenings_batch(spark, data_dir), f"{out_dir}/screening_scores", ["site_code"])


def scored_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir).where(
        F.col("chd").isNotNull() & F.col("height_in").isNotNull() & F.col("cigs").isNotNull()
    )
    return s.withColumn("risk", risk_score(F.col("height_in"), F.col("cigs")))


def scenario_grid_scoring(spark: SparkSession, data_dir: str, points: int = 20) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir)
    b = s.agg(F.min("height_in").alias("hlo"), F.max("height_in").alias("hhi"), F.max("cigs").alias("chi"))
    g = grid_frame(spark, points, "i").crossJoin(grid_frame(spark, points, "j")).crossJoin(b)
    h = F.col("hlo") + F.col("i") * (F.col("hhi") - F.col("hlo")) / float(points - 1)
    c = F.col("j") * F.col("chi") / float(points - 1)
    return g.select(h.alias("height_in"), c.alias("cigs")).withColumn("risk", risk_score(F.col("height_in"), F.col("cigs")))


def relative_risk_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir).where(F.col("height_in").isNotNull())
    g = s.groupBy("site_code").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(risk_score(F.col("height_in"), F.lit(20.0))).alias("risk_20"),
        F.avg(risk_score(F.col("height_in"), F.lit(0.0))).alias("risk_0"),
    )
    o20 = F.col("risk_20") / (F.lit(1.0) - F.col("risk_20"))
    o0 = F.col("risk_0") / (F.lit(1.0) - F.col("risk_0"))
    return g.withColumns({"relative_risk": F.col("risk_20") / F.col("risk_0"), "odds_ratio": o20 / o0})


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration_of(scored_labelled(spark, data_dir))


def calibration_of(s: DataFrame) -> DataFrame:
    """Observed event rate against predicted risk in ten bins of equal width."""
    b = F.least(F.floor(F.col("risk") * 10), F.lit(9))
    # Correct the floor where k / 10 in double arithmetic lands the other side.
    b = F.when(F.col("risk") < b / 10.0, b - 1).when((b < 9) & (F.col("risk") >= (b + 1) / 10.0), b + 1).otherwise(b)
    return s.groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("risk").alias("mean_risk"), F.avg("chd").alias("observed_rate")
    )


#: Calibration by site and risk decile in DuckDB's SQL.
CHD_CALIBRATION_BY_SITE_SQL = f"""
WITH s AS (
  SELECT site_code, chd, 1.0 / (1.0 + exp(-{_ETA_SQL})) AS risk FROM ({ingest.CLEAN_SCREENINGS_SQL})
  WHERE chd IS NOT NULL AND height_in IS NOT NULL AND cigs IS NOT NULL),
d AS (SELECT *, CAST(1 + (10 * (rank() OVER (ORDER BY risk) - 1)) // count(*) OVER () AS INTEGER) AS decile FROM s),
g AS (SELECT site_code, decile, count(*) AS n, sum(chd) AS events, sum(risk) AS expected, sum(risk * (1 - risk)) AS spread FROM d GROUP BY ALL)
SELECT site_code, decile, n, events, expected, events / n AS observed_rate, expected / n AS mean_risk, (events - expected) / sqrt(spread) AS z,
  sum((events - expected) ** 2 / spread) OVER (PARTITION BY site_code) AS site_chi_square
FROM g
"""


def chd_calibration_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against predicted events per site and decile of the published risk over all sites.

    Rows are counted by site and risk value first; equal risks share a decile.
    """
    cells = scored_labelled(spark, data_dir).groupBy("site_code", "risk").agg(F.count("*").alias("n"), F.sum("chd").alias("events")).persist()
    total = cells.agg(F.sum("n")).first()[0] or 0
    values = cumulative_sums(cells.groupBy("risk").agg(F.sum("n").alias("at")), "risk", ["at"])
    placed = cells.join(values.select("risk", (F.col("cum_at") - F.col("at")).alias("lower")), "risk")
    decile = (F.floor(F.col("lower") * 10 / F.lit(total)) + 1).cast("int")
    r, n = F.col("risk"), F.col("n")
    sums = placed.groupBy("site_code", decile.alias("decile")).agg(F.sum("n").alias("n"), F.sum("events").alias("events"), F.sum(n * r).alias("expected"), F.sum(n * r * (1 - r)).alias("spread"))
    excess = F.col("events") - F.col("expected")
    of_site = Window.partitionBy("site_code")
    return sums.select(
        "site_code", "decile", "n", "events", "expected", (F.col("events") / n).alias("observed_rate"), (F.col("expected") / n).alias("mean_risk"),
        safe_div(excess, F.sqrt("spread")).alias("z"), F.sum(safe_div(excess * excess, F.col("spread"))).over(of_site).alias("site_chi_square"))


def probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores_of(scored_labelled(spark, data_dir))


def scores_of(s: DataFrame) -> DataFrame:
    """Brier and logarithmic scores of predicted risks."""
    r, y = F.col("risk"), F.col("chd")
    return s.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg((r - y) * (r - y)).alias("brier"),
        F.sum(F.when(y == 1, F.log(r)).otherwise(F.log(F.lit(1.0) - r))).alias("log_score"),
    )


def _rates(tp, fp, tn, fn):
    return {
        "sensitivity": safe_div(tp, tp + fn),
        "specificity": safe_div(tn, tn + fp),
        "ppv": safe_div(tp, tp + fp),
        "npv": safe_div(tn, tn + fn),
    }


def confusion_at_cutoff(spark: SparkSession, data_dir: str, cutoff: float = 0.5) -> DataFrame:
    return confusion_of(scored_labelled(spark, data_dir), cutoff)


def confusion_of(s: DataFrame, cutoff: float) -> DataFrame:
    """Counts by outcome and prediction, positive above the cutoff, with the usual rates."""
    pos = F.col("risk") > cutoff
    y = F.col("chd") == 1
    g = s.agg(
        F.count_if(pos & y).cast("long").alias("tp"),
        F.count_if(pos & ~y).cast("long").alias("fp"),
        F.count_if(~pos & ~y).cast("long").alias("tn"),
        F.count_if(~pos & y).cast("long").alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ["tp", "fp", "tn", "fn"])
    cols = {"accuracy": safe_div(tp + tn, tp + fp + tn + fn)}
    cols.update(_rates(tp, fp, tn, fn))
    return g.withColumns(cols)


def threshold_sweep(scored: DataFrame, n_thresholds: int = 50, step: float = 0.01) -> DataFrame:
    """Confusion counts at t = i / (1 / step), i = 1..n, positive when risk >= t, in one scan.

    Each row gets k = the largest i with risk >= i * step (as compared in
    double arithmetic); a row is positive at threshold i exactly when k >= i.
    """
    spark = scored.sparkSession
    scale = float(round(1.0 / step))
    k = F.floor(F.col("risk") * scale)
    k = F.when(F.col("risk") < k / scale, k - 1).when(F.col("risk") >= (k + 1) / scale, k + 1).otherwise(k)
    k = F.least(F.greatest(k, F.lit(0)), F.lit(n_thresholds)).cast("int")
    counts = scored.groupBy(k.alias("k")).agg(
        F.count_if(F.col("chd") == 1).alias("pos"), F.count_if(F.col("chd") == 0).alias("neg")
    )
    th = spark.range(1, n_thresholds + 1).select(F.col("id").cast("int").alias("i"))
    # At most n + 1 bucket rows: the cross product is tiny.
    j = th.crossJoin(F.broadcast(counts))
    g = j.groupBy("i").agg(
        F.sum(F.when(F.col("k") >= F.col("i"), F.col("pos")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(F.col("k") >= F.col("i"), F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(F.col("k") < F.col("i"), F.col("neg")).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(F.col("k") < F.col("i"), F.col("pos")).otherwise(0)).cast("long").alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ["tp", "fp", "tn", "fn"])
    cols = _rates(tp, fp, tn, fn)
    cols["f1"] = safe_div(tp, tp + (fp + fn) / 2.0)
    return g.select((F.col("i") / scale).alias("threshold"), "tp", "fp", "tn", "fn").withColumns(cols)


def chd_classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_best(threshold_sweep(scored_labelled(spark, data_dir)))


def flag_best(sweep: DataFrame) -> DataFrame:
    """Mark the lowest threshold among those with the greatest F1."""
    best = sweep.where(F.col("f1").isNotNull()).agg(F.max_by("threshold", F.struct(F.col("f1"), -F.col("threshold"))).alias("_best"))
    return sweep.crossJoin(best).withColumn("best", F.coalesce(F.col("threshold") == F.col("_best"), F.lit(False))).drop("_best")


def run_chd_classifier_evaluation(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_small(confusion_at_cutoff(spark, data_dir), f"{out_dir}/chd_confusion_at_0_5")
    write_small(chd_classifier_evaluation(spark, data_dir), f"{out_dir}/chd_threshold_sweep")


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts at every distinct score value, from running totals over distinct scores."""
    s = scored_labelled(spark, data_dir)
    per_value = s.groupBy(F.col("risk").alias("threshold")).agg(
        F.count_if(F.col("chd") == 1).alias("pos"), F.count_if(F.col("chd") == 0).alias("neg")
    )
    tot = per_value.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # Rows strictly below t are negative: running totals in ascending order.
    cum = cumulative_sums(per_value, "threshold", ["pos", "neg"])
    j = cum.crossJoin(F.broadcast(tot))
    fn = F.col("cum_pos") - F.col("pos")
    tn = F.col("cum_neg") - F.col("neg")
    out = j.select(
        "threshold",
        (F.col("P") - fn).cast("long").alias("tp"),
        (F.col("N") - tn).cast("long").alias("fp"),
        tn.cast("long").alias("tn"),
        fn.cast("long").alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ["tp", "fp", "tn", "fn"])
    return out.withColumns(
        {
            "tpr": safe_div(tp, tp + fn),
            "fpr": safe_div(fp, fp + tn),
            "ppv": safe_div(tp, tp + fp),
            "one_minus_npv": safe_div(fn, fn + tn),
        }
    )


def site_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_labelled(spark, data_dir)
    sites = read_table(spark, data_dir, "sites").select("site_code", "region")
    r, y = F.col("risk"), F.col("chd")
    g = s.groupBy("site_code").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(r).alias("mean_risk"),
        F.avg(y).alias("observed_rate"),
        F.avg((r - y) * (r - y)).alias("brier"),
        F.avg((r >= 0.1).cast("double")).alias("high_risk_share"),
    )
    g = g.withColumn("ratio", safe_div(F.col("observed_rate"), F.col("mean_risk")))
    return g.join(F.broadcast(sites), "site_code", "left").select(
        "site_code", "region", "n", "mean_risk", "observed_rate", "brier", "high_risk_share", "ratio"
    )


def run_site_risk_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_small(site_risk_report(spark, data_dir), f"{out_dir}/site_risk_report")


# Published proportional-odds model of three-way party choice on income:
# slope on income_k and the two cut points.
ORDINAL_SLOPE = 0.013120
ORDINAL_CUTS = (0.209, 1.292)


def ordinal_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    sv = ingest.clean_survey(spark, data_dir).where(F.col("income_k").isNotNull())
    x = F.col("income_k")
    c1 = inv_logit(F.lit(ORDINAL_CUTS[0]) - F.lit(ORDINAL_SLOPE) * x)
    c2 = inv_logit(F.lit(ORDINAL_CUTS[1]) - F.lit(ORDINAL_SLOPE) * x)
    return sv.select("response_id", "income_k", c1.alias("p_left"), (c2 - c1).alias("p_independent"), (F.lit(1.0) - c2).alias("p_right"))
