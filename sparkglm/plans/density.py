"""Gaussian kernel density of plasma glucose per diabetes test result.

The density at each of 512 grid points is a sum over all values.  Values are
first reduced on Spark to weighted points: the exact job keeps every
distinct value with its count, the approximate job pools values into bins of
a width chosen from the error bound and keeps each bin's count and mean.
Each partition of weighted points then adds its kernel contributions to the
grid with numpy inside `mapInPandas`, and one small aggregation sums the
partitions' grids, so no task ever holds a whole group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import ingest
from .common import frame

GRID_POINTS = 512
INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)
# Largest |phi''|: the second derivative of the standard normal density peaks at 0.
MAX_PHI2 = INV_SQRT_2PI


def glucose_values(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ingest.clean_screenings(spark, data_dir)
    return s.where(F.col("glucose").isNotNull() & F.col("diabetes_test").isNotNull()).select(
        "diabetes_test", F.col("glucose").cast("double").alias("v")
    )


def group_bandwidths(values: DataFrame) -> dict:
    """Per group: n, min, max and the rule-of-thumb bandwidth (sd, then 1, when the IQR rule gives 0)."""
    rows = values.groupBy("diabetes_test").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("v").alias("sd"),
        F.percentile("v", [0.25, 0.75]).alias("q"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
    ).collect()
    out = {}
    for r in rows:
        sd = r["sd"] if r["sd"] is not None and math.isfinite(r["sd"]) else 0.0
        iqr = r["q"][1] - r["q"][0]
        m = min(sd, iqr / 1.34)
        if m <= 0:
            m = sd if sd > 0 else 1.0
        h = 0.9 * m * r["n"] ** (-0.2)
        out[r["diabetes_test"]] = dict(n=r["n"], h=h, lo=r["lo"], hi=r["hi"])
    return out


def _grid(g: dict) -> np.ndarray:
    return np.linspace(g["lo"], g["hi"], GRID_POINTS)


def kernel_sums(points: DataFrame, groups: dict, chunk: int = 4096) -> DataFrame:
    """(diabetes_test, grid_i, s): sum over weighted points of w * phi((x - v) / h), partition by partition."""
    grids = {k: _grid(g) for k, g in groups.items()}
    hs = {k: g["h"] for k, g in groups.items()}

    def add(batches):
        for pdf in batches:
            for key, sub in pdf.groupby("diabetes_test"):
                key = int(key)
                x, h = grids[key], hs[key]
                acc = np.zeros(GRID_POINTS)
                v, w = sub["v"].to_numpy(), sub["w"].to_numpy()
                for s in range(0, len(v), chunk):
                    u = (x[None, :] - v[s:s + chunk, None]) / h
                    acc += (w[s:s + chunk, None] * np.exp(-0.5 * u * u)).sum(axis=0)
                yield pd.DataFrame({"diabetes_test": key, "grid_i": np.arange(GRID_POINTS, dtype=np.int32), "s": acc})

    partial = points.mapInPandas(add, "diabetes_test int, grid_i int, s double")
    return partial.groupBy("diabetes_test", "grid_i").agg(F.sum("s").alias("s"))


def _density_frame(spark: SparkSession, sums: DataFrame, groups: dict) -> DataFrame:
    meta = frame(
        spark,
        [(k, g["n"], g["h"], g["lo"], g["hi"]) for k, g in groups.items()],
        "diabetes_test int, _n long, bandwidth double, _lo double, _hi double",
    )
    # One row per group: a two-row table.
    j = sums.join(F.broadcast(meta), "diabetes_test")
    step = (F.col("_hi") - F.col("_lo")) / F.lit(GRID_POINTS - 1)
    x = F.when(F.col("grid_i") == GRID_POINTS - 1, F.col("_hi")).otherwise(F.col("_lo") + F.col("grid_i") * step)
    dens = F.col("s") * F.lit(INV_SQRT_2PI) / (F.col("_n") * F.col("bandwidth"))
    return j.select("diabetes_test", "grid_i", x.alias("x"), dens.alias("density"), "bandwidth")


def glucose_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact density: every distinct glucose value weighted by its count."""
    values = glucose_values(spark, data_dir)
    groups = group_bandwidths(values)
    points = values.groupBy("diabetes_test", "v").agg(F.count(F.lit(1)).cast("double").alias("w"))
    return _density_frame(spark, kernel_sums(points, groups), groups)


def approx_glucose_density(spark: SparkSession, data_dir: str, rel_error: float = 0.01) -> DataFrame:
    """Density from binned values, within `rel_error` of the group's peak exact density.

    Replacing the values of a bin of width d by their mean changes each
    kernel sum by at most n * max|phi''| * d^2 / (2 h^3) (the first-order
    terms cancel around the mean), so a width with that bound below
    `rel_error` times a lower bound of the peak density meets the target.
    The peak is at least 0.9 / (range + 6h): the kernel mass inside the
    widened range spread evenly over it.
    """
    values = glucose_values(spark, data_dir)
    groups = group_bandwidths(values)
    widths = {}
    for k, g in groups.items():
        h = g["h"]
        peak_low = 0.9 / ((g["hi"] - g["lo"]) + 6.0 * h)
        d = math.sqrt(2.0 * h ** 3 * rel_error * peak_low / MAX_PHI2) * 0.5
        widths[k] = d
    wcol = F.lit(None).cast("double")
    for k, d in widths.items():
        wcol = F.when(F.col("diabetes_test") == k, F.lit(d)).otherwise(wcol)
    binned = values.withColumn("_bin", F.floor(F.col("v") / wcol)).groupBy("diabetes_test", "_bin").agg(
        F.count(F.lit(1)).cast("double").alias("w"), F.avg("v").alias("v")
    )
    return _density_frame(spark, kernel_sums(binned.select("diabetes_test", "v", "w"), groups), groups)
