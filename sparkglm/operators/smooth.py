"""Local quadratic smoothing of several curves at once.

Each curve is evaluated directly at evenly spaced places.  A place uses the rows
nearest to it; the distance to the last of them is found by counting rows in ever
narrower ranges of distance, so no task ever sorts or holds the rows of a curve.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

#: Ranges of distance that are counted in one round.
RANGES = 256


def _reach(near: DataFrame, places: list[dict]) -> None:
    """Set `d` of each place: the `need`-th smallest distance, where rows count `n` times."""
    spark = near.sparkSession
    live = [p for p in places if p["need"] > 0 and p["high"] > 0]
    while live:
        limits = spark.createDataFrame([(p["curve"], p["grid_i"], p["low"], p["high"]) for p in live], "curve string, grid_i int, low double, high double")
        part = F.floor((F.col("dist") - F.col("low")) / (F.col("high") - F.col("low")) * RANGES)
        inside = near.join(F.broadcast(limits), ["curve", "grid_i"]).where("dist >= low and dist <= high")
        counts = inside.groupBy("curve", "grid_i", F.least(part, F.lit(RANGES - 1)).alias("part")).agg(
            F.sum("n").alias("n"), F.min("dist").alias("low"), F.max("dist").alias("high"))
        upto = F.sum("n").over(Window.partitionBy("curve", "grid_i").orderBy("part"))
        need = {(p["curve"], p["grid_i"]): p for p in live}
        wanted = spark.createDataFrame([(*key, p["need"]) for key, p in need.items()], "curve string, grid_i int, need long")
        hit = counts.withColumn("upto", upto).join(F.broadcast(wanted), ["curve", "grid_i"]).where("upto >= need and upto - n < need")
        for r in hit.collect():
            need[r.curve, r.grid_i].update(low=r.low, high=r.high, need=r.need - (r.upto - r.n), d=r.low)
        live = [p for p in live if p["low"] < p["high"]]


def local_quadratic(rows: DataFrame, points: int, span: float) -> list[tuple[str, int, float, float | None]]:
    """Smooth y against x in each curve, at `points` places from its smallest to its greatest x.

    `rows` has curve, x and, for all observations there, their number n and the sum
    y of their values; no two rows of a curve share x, and none has a NULL.  At a
    place x0 the nearest share `span` of the observations counts, the q-th nearest
    being d away.  Those nearer than d weigh (1 - (|x - x0| / d)^3)^3 in a quadratic
    whose value at x0 is the result.  Returns curve, number of the place, x0 and the
    value, which is None where fewer than three different x have weight.
    """
    spark = rows.sparkSession
    places = []
    for r in rows.groupBy("curve").agg(F.min("x").alias("low"), F.max("x").alias("high"), F.sum("n").alias("n")).collect():
        for i in range(points):
            # Rounding may put a row just beyond the range of x.
            places.append(dict(curve=r.curve, grid_i=i, x0=r.low + i * (r.high - r.low) / (points - 1), need=int(span * r.n), low=0.0, high=(r.high - r.low) * (1 + 1e-9), d=0.0))
    if not places:
        return []
    grid = spark.createDataFrame([(p["curve"], p["grid_i"], p["x0"]) for p in places], "curve string, grid_i int, x0 double")
    _reach(rows.join(F.broadcast(grid), "curve").withColumn("dist", F.abs(F.col("x") - F.col("x0"))), places)

    reach = spark.createDataFrame([(p["curve"], p["grid_i"], p["x0"], p["d"]) for p in places if p["d"] > 0], "curve string, grid_i int, x0 double, d double")
    near = rows.join(F.broadcast(reach), "curve").withColumn("t", (F.col("x") - F.col("x0")) / F.col("d")).where("abs(t) < 1")
    t = F.col("t")
    weight = F.pow(1 - F.pow(F.abs(t), 3), 3)
    sums = near.groupBy("curve", "grid_i").agg(
        F.count("*").alias("different"), *[F.sum(weight * F.col("n") * t**k).alias(f"x{k}") for k in range(5)], *[F.sum(weight * F.col("y") * t**k).alias(f"y{k}") for k in range(3)])
    values = {}
    for r in sums.where("different >= 3").collect():
        square = np.array([[r[f"x{i + j}"] for j in range(3)] for i in range(3)])
        values[r.curve, r.grid_i] = float(np.linalg.lstsq(square, np.array([r.y0, r.y1, r.y2]), rcond=None)[0][0])
    return [(p["curve"], p["grid_i"], p["x0"], values.get((p["curve"], p["grid_i"]))) for p in places]
