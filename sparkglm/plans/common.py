"""Shared helpers for the query plans."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.special import inv_logit

Z975 = 1.959964

# Published two-term coronary risk model: intercept, height (inches) and
# cigarettes per day on the logit scale.
RISK_INTERCEPT = -4.50161397
RISK_HEIGHT = 0.02520779
RISK_CIGS = 0.02312740


def risk_eta(height: Column, cigs: Column) -> Column:
    return F.lit(RISK_INTERCEPT) + F.lit(RISK_HEIGHT) * height + F.lit(RISK_CIGS) * cigs


def risk_score(height: Column, cigs: Column) -> Column:
    return inv_logit(risk_eta(height, cigs))


def clean_float(v):
    if v is None:
        return None
    v = float(v)
    return v if math.isfinite(v) else None


def frame(spark: SparkSession, rows: list, ddl: str) -> DataFrame:
    """Small model-sized result (coefficients, fit statistics) as a DataFrame."""
    schema = T.StructType.fromDDL(ddl)
    out = []
    for r in rows:
        if isinstance(r, dict):
            r = tuple(r.get(f.name) for f in schema.fields)
        fixed = []
        for f, v in zip(schema.fields, r):
            if v is None:
                fixed.append(None)
            elif isinstance(f.dataType, T.DoubleType):
                fixed.append(clean_float(v))
            elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
                fixed.append(int(v))
            elif isinstance(f.dataType, T.BooleanType):
                fixed.append(bool(v))
            else:
                fixed.append(v)
        out.append(tuple(fixed))
    return spark.createDataFrame(out, schema)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.when(b != 0, a / b)


def safe_logit(p: Column) -> Column:
    return F.when((p > 0) & (p < 1), F.log(p / (F.lit(1.0) - p)))


def grid_frame(spark: SparkSession, n: int, name: str = "i") -> DataFrame:
    """0..n-1 as a small frame (parameter grids, never data)."""
    return spark.range(n).select(F.col("id").cast("int").alias(name))


def group_table(spark: SparkSession, fit, values, ddl: str) -> DataFrame:
    """One row per fitted group: its keys followed by `values(g)` (a tuple).

    The table has one row per group, so its size is the number of groups,
    never the number of data rows.
    """
    key_fields = ", ".join(f"{k} {t.simpleString()}" for k, t in zip(fit.by, fit.key_types))
    rows = [tuple(g.key) + tuple(values(g)) for g in fit.groups]
    return frame(spark, rows, f"{key_fields}, {ddl}")


def attach_groups(df: DataFrame, table: DataFrame, keys: list[str], n_groups: int, how: str = "inner") -> DataFrame:
    """Join per-group values back to the rows; broadcast only while the group count is small."""
    from ..operators.glm import BROADCAST_GROUP_LIMIT

    side = F.broadcast(table) if n_groups <= BROADCAST_GROUP_LIMIT else table
    return df.join(side, keys, how)


def group_spread(df: DataFrame, keys: list[str], col: str) -> dict:
    """Per group, whether `col` takes at least two distinct non-NULL values (min < max)."""
    rows = df.groupBy(*keys).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi")).collect()
    return {tuple(r[k] for k in keys): (r["_lo"] is not None and r["_lo"] < r["_hi"]) for r in rows}
