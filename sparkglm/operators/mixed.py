"""Logistic curves with random intercepts at two levels, fitted by maximum likelihood.

A batch's log-odds are b0 + b1 * x + u + e, with one normal draw u per cluster
and one draw e per batch.  Both are integrated out by Gauss-Hermite quadrature
around the peak of each integrand.  For a cluster, Spark sums its batches'
log-likelihoods and their derivatives at every node of u, however many batches
it has; the sums of a few nodes then give the cluster's integral.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from .grouped import durable, names, newton_by_group, triangle

#: Nodes for the cluster's draw and for the batch's.
OUTER, INNER = 15, 21
#: Nodes are placed anew until no peak is further than this from their centre, in standard deviations.
OFF_CENTRE = 1.5
#: Batches evaluated at a time.
PIECE = 1024
OUTER_NODES, INNER_NODES = np.polynomial.hermite.hermgauss(OUTER), np.polynomial.hermite.hermgauss(INNER)
SUMS = ["ll", "e", "ex", "s", "ee", "eex", "eexx", "es", "esx", "ss"]


def batch_loglik(y: np.ndarray, m: np.ndarray, eta: np.ndarray, sd: np.ndarray) -> tuple[np.ndarray, ...]:
    """Log of the mean likelihood of y successes out of m over normal log-odds with mean eta.

    Without the binomial coefficient.  Followed by its derivatives by eta, sd,
    eta twice, eta and sd, and sd twice.
    """
    logistic = lambda t: 1 / (1 + np.exp(-np.clip(t, -700, 700)))
    mean = lambda values: np.einsum("ij,ij->i", part, values)
    share = (y + 0.5) / (m + 1)
    weight = m * share * (1 - share)
    v = sd * weight * (np.log(share / (1 - share)) - eta) / (1 + sd**2 * weight)
    for _ in range(8):
        p = logistic(eta + sd * v)
        v = v + np.clip((sd * (y - m * p) - v) / (1 + sd**2 * m * p * (1 - p)), -2, 2)
    p = logistic(eta + sd * v)
    width = np.sqrt(2 / (1 + sd**2 * m * p * (1 - p)))
    z, w = INNER_NODES
    v = v[:, None] + width[:, None] * z
    t = eta[:, None] + sd[:, None] * v
    small = np.exp(-np.abs(t))
    terms = y[:, None] * t - m[:, None] * (np.maximum(t, 0) + np.log(1 + small)) - v**2 / 2 + (z**2 + np.log(w))
    top = terms.max(1)
    part = np.exp(terms - top[:, None])
    total = part.sum(1)
    part /= total[:, None]
    p = np.where(t > 0, 1, small) / (1 + small)
    first = y[:, None] - m[:, None] * p
    second = first**2 - m[:, None] * p * (1 - p)
    e, s = mean(first), mean(first * v)
    turned = second * v
    return np.log(total) + top + np.log(width) - np.log(2 * np.pi) / 2, e, s, mean(second) - e**2, mean(turned) - e * s, mean(turned * v) - s**2


def _at_nodes(rows: pd.DataFrame, keys: list[str]) -> Iterator[pd.DataFrame]:
    """Sums of the clusters' batches among these rows at every node of u, one table for each node."""
    clusters = rows.groupby(keys, sort=False).ngroup().to_numpy()
    order = np.argsort(clusters, kind="stable")
    starts = np.flatnonzero(np.diff(clusters[order], prepend=-1))
    rows = rows.iloc[order]
    heads = rows.iloc[starts][[*keys, "centre", "scale", "p2"]]
    y, m, x, n, centre, scale, p0, p1, p2, p3 = (rows[c].to_numpy(float) for c in ["y", "m", "x", "n", "centre", "scale", "p0", "p1", "p2", "p3"])
    for z, w in zip(*OUTER_NODES):
        eta = p0 + p1 * x + p2 * (centre + 2**0.5 * scale * z)
        # Pieces that fit into the processor's cache.
        pieces = [batch_loglik(y[i:i + PIECE], m[i:i + PIECE], eta[i:i + PIECE], p3[i:i + PIECE]) for i in range(0, len(y), PIECE)]
        ll, e, s, ee, es, ss = map(np.concatenate, zip(*pieces))
        sums = np.add.reduceat(n[:, None] * np.stack([ll, e, e * x, s, ee, ee * x, ee * x**2, es, es * x, ss], 1), starts)
        nodes = heads.assign(u=heads["centre"] + 2**0.5 * heads["scale"] * z, w=np.log(w) + z * z)
        yield nodes.assign(**dict(zip(SUMS, sums.T)))


def _integrate(nodes: list, centre: float, scale: float, cluster_sd: float) -> list[float]:
    """A cluster's log-likelihood, score and information from its sums at the nodes, then the peak and width of its integrand."""
    table = np.array([[r["u"], r["w"], *[r[c] for c in SUMS]] for r in nodes])
    u, w = table[:, 0], table[:, 1]
    ll, e, ex, s, ee, eex, eexx, es, esx, ss = table[:, 2:].T
    height = ll - u**2 / 2
    at = int(np.argmax(height))
    bend = max(1 - cluster_sd**2 * ee[at], 1.0)
    peak, width = u[at] + (cluster_sd * e[at] - u[at]) / bend, 1 / np.sqrt(bend)
    terms = height + w
    part = np.exp(terms - terms.max())
    loglik = np.log(part.sum()) + terms.max() + np.log(scale) - np.log(np.pi) / 2
    part /= part.sum()
    score = np.stack([e, ex, u * e, s], 1)
    second = np.array([[ee, eex, u * ee, es], [eex, eexx, u * eex, esx], [u * ee, u * eex, u * u * ee, u * es], [es, esx, u * es, ss]]).transpose(2, 0, 1)
    mean = part @ score
    curve = np.tensordot(part, second + score[:, :, None] * score[:, None, :], 1) - np.outer(mean, mean)
    off = max(abs(peak - centre) / width, abs(np.log(width / scale)))
    placed = [peak, width, off] if np.isfinite(off) else [centre, scale, 0.0]
    return [loglik, *mean, *triangle(-curve), *placed]


def fit_nested_intercepts(batches: DataFrame, by: list[str], cluster: str) -> DataFrame:
    """One curve per group of `by`, with random intercepts of its clusters and batches.

    `batches` has the keys, the cluster, x, y successes out of m, and n, the
    number of equal batches.  Returns the keys with p0 and p1, the curve, p2 and
    p3, the standard deviations of clusters and batches, loglik and converged,
    which is false where there is no unique finite maximum.
    """
    keys = [*by, cluster]
    # The table is small for the work that each row takes, so Spark is told how many tasks to deal it to.
    tasks = 2 * batches.sparkSession.sparkContext.defaultParallelism
    batches = durable(batches)
    p, s, h = names(4)
    place = {"clusters": durable(batches.select(*keys).distinct().select("*", F.lit(0.0).alias("centre"), F.lit(1.0).alias("scale")))}
    found = ["loglik", *s, *h, "centre", "scale", "off"]
    kinds = ", ".join([f"`{k}` {batches.schema[k].dataType.simpleString()}" for k in keys] + [f"{c} double" for c in found])

    node = [*keys, "centre", "scale", "p2", "u", "w"]
    node_kinds = ", ".join([f"`{k}` {batches.schema[k].dataType.simpleString()}" for k in keys] + [f"{c} double" for c in [*node[len(keys):], *SUMS]])

    def at_nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                with np.errstate(all="ignore"):
                    yield pd.concat(_at_nodes(frame, keys))

    def integrate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            with np.errstate(all="ignore"):
                rows = [[r[k] for k in keys] + _integrate(r["nodes"], r["centre"], r["scale"], r["p2"]) for r in frame.to_dict("records")]
            yield pd.DataFrame(rows, columns=keys + found)

    def evaluate(points: DataFrame) -> DataFrame:
        while True:
            at = place["clusters"].join(points, by)
            # Sums at all nodes of a cluster come to one task, which needs no further shuffle.
            sums = batches.join(at, keys).repartition(tasks, *keys).mapInPandas(at_nodes, node_kinds).repartition(*keys).groupBy(*node).agg(*[F.sum(c).alias(c) for c in SUMS])
            listed = sums.groupBy(*keys, "centre", "scale", "p2").agg(F.collect_list(F.struct("u", "w", *SUMS)).alias("nodes"))
            whole = durable(listed.mapInPandas(integrate, kinds))
            # Groups whose search has ended need no places.
            place["clusters"] = whole.select(*keys, "centre", "scale")
            if whole.where(F.col("off") > OFF_CENTRE).isEmpty():
                return whole.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ["loglik", *s, *h]])

    odds = F.log((F.col("y") + 0.5) / (F.col("m") - F.col("y") + 0.5))
    curve = batches.select(*by, "x", odds.alias("odds")).groupBy(*by).agg(F.regr_intercept("odds", "x").alias("p0"), F.regr_slope("odds", "x").alias("p1"))
    start = curve.select("*", F.lit(0.3).alias("p2"), F.lit(0.5).alias("p3"), F.array(*[F.lit(True)] * 4).alias("used"))
    return newton_by_group(start, by, 4, evaluate)
