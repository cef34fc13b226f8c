"""Bucketed ranks and kernel sums against brute force."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sparkglm.operators import ranks
from sparkglm.operators.grouped import durable
from sparkglm.operators.ranks import rank_rows
from sparkglm.plans import density


def test_rank_rows_matches_sorted_order_across_buckets(spark):
    rng = np.random.default_rng(2)
    v = rng.integers(0, 50, size=500).astype(float)
    g = rng.integers(0, 2, size=500)
    df = spark.createDataFrame([(int(i), int(g[i]), float(v[i])) for i in range(500)], "id long, g int, v double")
    ranked = rank_rows(df, ["g"], [F.col("v"), F.col("id")], "r", rows_per_bucket=40).toPandas()
    exp = pd.DataFrame({"id": range(500), "g": g, "v": v}).sort_values(["g", "v", "id"])
    exp["r"] = exp.groupby("g").cumcount() + 1
    got = ranked.set_index("id")["r"].sort_index()
    np.testing.assert_array_equal(got.to_numpy(), exp.set_index("id")["r"].sort_index().to_numpy())


def test_rank_rows_spreads_ties(spark, monkeypatch):
    written = []
    monkeypatch.setattr(ranks, "durable", lambda df: written.append(durable(df)) or written[-1])
    # Nine rows in ten are equal in the whole sort key.
    df = spark.createDataFrame([(i, 1.0 if i % 10 else float(i)) for i in range(3000)], "id long, v double").repartition(6)
    rows = rank_rows(df, [], [F.col("v")], "r", rows_per_bucket=300).toPandas()
    assert sorted(rows.r) == list(range(1, 3001))
    assert (rows.sort_values("r").v.diff().dropna() >= 0).all()
    assert max(r["count"] for r in written[0].groupBy("_bucket").count().collect()) < 600


def test_kernel_sums_match_brute_force(spark):
    rng = np.random.default_rng(4)
    v = np.round(rng.normal(100, 20, size=300))
    pts = spark.createDataFrame([(0, float(a)) for a in v], "diabetes_test int, v double")
    groups = density.group_bandwidths(pts)
    weighted = pts.groupBy("diabetes_test", "v").agg(F.count(F.lit(1)).cast("double").alias("w"))
    got = density.kernel_sums(weighted, groups).orderBy("grid_i").toPandas()["s"].to_numpy()
    g = groups[0]
    x = np.linspace(g["lo"], g["hi"], density.GRID_POINTS)
    u = (x[None, :] - v[:, None]) / g["h"]
    np.testing.assert_allclose(got, np.exp(-0.5 * u * u).sum(axis=0), rtol=1e-10)
    sd = v.std(ddof=1)
    q1, q3 = np.percentile(v, [25, 75])
    np.testing.assert_allclose(g["h"], 0.9 * min(sd, (q3 - q1) / 1.34) * len(v) ** -0.2, rtol=1e-12)
