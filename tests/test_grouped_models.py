"""Models with a spread, extra zeros or random intercepts, against direct sums and integrals."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sparkglm.operators.mixed import OUTER, _at_nodes, batch_loglik, fit_nested_intercepts
from sparkglm.plans.lab_effects import assay_random_lab_effects


def derivatives(f, at, step=1e-4):
    """Central differences of the first and second order of f by its two arguments."""
    a, b = at
    first = [(f(a + step, b) - f(a - step, b)) / (2 * step), (f(a, b + step) - f(a, b - step)) / (2 * step)]
    mixed = (f(a + step, b + step) - f(a + step, b - step) - f(a - step, b + step) + f(a - step, b - step)) / (4 * step**2)
    second = [(f(a + step, b) - 2 * f(a, b) + f(a - step, b)) / step**2, mixed, (f(a, b + step) - 2 * f(a, b) + f(a, b - step)) / step**2]
    return first + second


def made_up_years(seed, n, theta, never, regions=("north", "south")):
    """Made-up follow-up years with known coefficients, in the shape of the followups table."""
    rng = np.random.default_rng(seed)
    t = pd.DataFrame({"followup_id": range(n), "subject_id": range(n), "smoker": rng.random(n) < 0.4, "sex": rng.choice(["F", "M"], n), "chronic_conditions": rng.integers(0, 4, n),
                      "age_band": rng.choice(["20-29", "30-39"], n), "person_years": rng.choice([0.5, 1.0, 2.0], n), "site_code": rng.choice([f"ST-{i}" for i in range(len(regions))], n)})
    mean = t.person_years * np.exp(0.2 + 0.5 * t.smoker - 0.3 * (t.sex == "M") + 0.2 * t.chronic_conditions + 0.4 * (t.age_band == "30-39"))
    t["n_admissions"] = rng.poisson(mean * (rng.gamma(theta, 1 / theta, n) if theta else 1)) * (rng.random(n) >= never)
    return t


def write_study(spark, folder, years, regions=("north", "south")):
    columns = "followup_id long, subject_id long, smoker boolean, sex string, chronic_conditions long, age_band string, person_years double, site_code string, n_admissions long"
    spark.createDataFrame(years, columns).select("*", F.lit(None).cast("timestamp").alias("period_start"), F.lit(0).cast("long").alias("n_er_visits"), F.lit(True).alias("insured")).write.parquet(f"{folder}/followups.parquet")
    sites = [(f"ST-{i}", r) for i, r in enumerate(regions)]
    spark.createDataFrame(sites, "site_code string, region string").select("*", F.lit("").alias("site_name"), F.lit(True).alias("urban"), F.lit(None).cast("timestamp").alias("opened_on"), F.lit(1).alias("beds")).write.parquet(f"{folder}/sites.parquet")


def test_batch_loglik():
    v = np.linspace(-12, 12, 40_001)

    def direct(eta, sd):
        t = eta + sd * v
        return math.log(np.sum(np.exp(y * t - m * np.logaddexp(0, t) - v**2 / 2)) * (v[1] - v[0]) / math.sqrt(2 * math.pi))

    for y, m, eta, sd in [(3, 10, -0.5, 0.7), (0, 40, -2.0, 1.5), (1, 1, 1.0, 0.2), (60, 120, 2.0, 0.4)]:
        got = [float(x[0]) for x in batch_loglik(*[np.array([float(a)]) for a in (y, m, eta, sd)])]
        assert got == pytest.approx([direct(eta, sd), *derivatives(direct, (eta, sd))], rel=3e-4, abs=1e-4)


def nested_loglik(rows, b0, b1, lab_sd, batch_sd):
    """Log-likelihood by sums over a fine grid of both random draws."""
    u, e = np.linspace(-6, 6, 121), np.linspace(-6, 6, 121)
    density = lambda z: np.exp(-(z**2) / 2) / np.exp(-(z**2) / 2).sum()
    total = 0.0
    for _, lab in rows.groupby("lab"):
        t = b0 + b1 * lab.x.to_numpy()[:, None, None] + lab_sd * u[None, :, None] + batch_sd * e[None, None, :]
        batch = np.exp(lab.y.to_numpy()[:, None, None] * t - lab.m.to_numpy()[:, None, None] * np.logaddexp(0, t)) @ density(e)
        total += math.log(np.exp(np.log(batch).sum(0)) @ density(u))
    return total


def test_nested_intercepts_reach_the_direct_maximum(spark):
    # Made-up assays of two compounds: laboratories differ for the first only.
    rng = np.random.default_rng(8)
    rows = []
    for compound, lab_sd in (("a", 1.0), ("b", 0.0)):
        for lab in range(8):
            u = lab_sd * rng.normal()
            for _ in range(12):
                x, m = rng.integers(0, 5), int(rng.integers(5, 30))
                rows.append((compound, f"L{lab}", float(x), int(rng.binomial(m, 1 / (1 + math.exp(2 - x - u - 0.5 * rng.normal())))), m, 1))
    rows += [("c", "L0", 1.0, 5, 5, 1), ("c", "L1", 2.0, 4, 4, 1)]
    table = pd.DataFrame(rows, columns=["compound", "lab", "x", "y", "m", "n"])
    fits = {r.compound: r for r in fit_nested_intercepts(spark.createDataFrame(table), ["compound"], "lab").collect()}
    assert not fits["c"].converged
    for compound in "ab":
        r, part = fits[compound], table[table.compound == compound]
        at = [r.p0, r.p1, abs(r.p2), abs(r.p3)]
        best = nested_loglik(part, *at)
        assert r.converged and r.loglik == pytest.approx(best, abs=1e-3)
        around = [nested_loglik(part, *(np.array(at) + np.array(d) * 0.05)) for d in itertools.product([-1, 0, 1], repeat=4) if any(d)]
        elsewhere = [nested_loglik(part, at[0], at[1], a, b) for a in (0, 0.4, 0.8, 1.6) for b in (0, 0.4, 0.8, 1.6)]
        assert max(around + elsewhere) <= best + 1e-6
    assert abs(fits["a"].p2) > 0.4


def test_laboratory_names_do_not_matter(spark, tmp_path):
    trials = [(i, f"LAB-{i % 3}", "CX-1", float(i % 4), 20.0, "1", "4", (i * 7) % 9 + i % 4 * 3, 20 - i % 4 * 3 - (i * 7) % 9 + 3) for i in range(36)]
    trials += [(100, "LAB-1", "CX-2", 1.0, 20.0, "1", "4", 3, 4), (101, "LAB-1", "CX-2", 2.0, 20.0, "1", "4", 3, 4)]
    kind = "trial_id long, lab_code string, compound string, conc double, temp_c double, location string, period string, n_dead long, n_alive long"
    frame = spark.createDataFrame(trials, kind).withColumn("run_at", F.lit(None).cast("timestamp"))
    frame.write.parquet(f"{tmp_path}/a/dose_trials.parquet")
    frame.withColumn("lab_code", F.translate("lab_code", "012", "201")).write.parquet(f"{tmp_path}/b/dose_trials.parquet")
    a, b = ({r.compound: r for r in assay_random_lab_effects(spark, f"{tmp_path}/{f}").collect()} for f in "ab")
    assert a["CX-2"].converged is False and a["CX-2"].beta0 is None and (a["CX-2"].n_labs, a["CX-2"].n_batches) == (1, 2)
    assert a["CX-1"].converged and list(a["CX-1"])[1:7] == pytest.approx(list(b["CX-1"])[1:7], abs=1e-5)


def test_sums_at_the_nodes_of_a_cluster():
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"lab": ["a", "b", "a", "b", "a"], "x": rng.random(5), "y": [1.0, 0, 3, 7, 2], "m": [4.0, 5, 3, 9, 8], "n": [1, 2, 1, 3, 1]})
    rows = rows.assign(centre=rows["lab"].map({"a": 0.2, "b": -0.5}), scale=0.7, p0=-0.3, p1=0.9, p2=0.4, p3=0.6)
    sums = pd.concat(_at_nodes(rows, ["lab"]))
    assert sums.groupby("lab").size().to_dict() == {"a": OUTER, "b": OUTER}
    for node in sums.itertuples():
        own = rows[rows["lab"] == node.lab]
        eta = (own["p0"] + own["p1"] * own["x"] + own["p2"] * node.u).to_numpy()
        loglik = batch_loglik(own["y"].to_numpy(), own["m"].to_numpy(), eta, own["p3"].to_numpy())[0]
        assert node.ll == pytest.approx((own["n"] * loglik).sum())
