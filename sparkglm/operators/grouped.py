"""Newton searches for any number of groups, advancing together in the same Spark jobs.

Every round evaluates the log-likelihood of all unfinished groups in one job.
The systems of equations, one small one per group, are solved on the executors,
and parameters stay a DataFrame, so the number of groups has no limit.

A search ends in one of two ways.  Either its steps vanish, or it runs off to
infinity or along a flat direction because there is no unique finite maximum.
The second shows in the information, which vanishes along some direction.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..sources.storage import shared_folder

#: A search has converged once its last step promises less than this gain in log-likelihood.
GAIN = 1e-9
#: Information that falls to this part of what it was at the start, or of its scale, counts as vanished.
VANISHED = 1e-9


def names(q: int) -> tuple[list[str], list[str], list[str]]:
    """Columns of q parameters, of the score and of the upper triangle of the information."""
    return [f"p{i}" for i in range(q)], [f"s{i}" for i in range(q)], [f"h{i}_{j}" for i in range(q) for j in range(i, q)]


def durable(df: DataFrame) -> DataFrame:
    """Compute once and keep in shared storage, so that lost executors cost no rounds.

    A written table brings its size along, from which Spark chooses the join, and
    none of the conditions that its rows fulfil, which pile up over many rounds.
    """
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sum_by_group(rows: DataFrame, by: list[str], columns: list[str], function: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """Sums of per-row values by group.

    `function` turns a batch of rows into a matrix with one column for each of
    `columns`.  Batches are summed before they leave their task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = pd.DataFrame(function(batch), columns=columns)
                keys = [batch[k].to_numpy() for k in by]
                yield values.groupby(keys, sort=False).sum().rename_axis(by).reset_index()

    kinds = ", ".join([f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in by] + [f"{c} double" for c in columns])
    return rows.mapInPandas(run, kinds).groupBy(*by).agg(*[F.sum(c).alias(c) for c in columns])


def triangle(matrix: np.ndarray) -> np.ndarray:
    """Upper triangles of n symmetric q x q matrices, one row each."""
    i, j = np.triu_indices(matrix.shape[-1])
    return matrix[..., i, j]


def symmetric(values: np.ndarray, q: int) -> np.ndarray:
    """The symmetric matrix with this upper triangle."""
    matrix = np.zeros((q, q))
    matrix[np.triu_indices(q)] = values
    return np.triu(matrix) + np.triu(matrix, 1).T


def _positive(information: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scale, eigenvectors and absolute eigenvalues of the scaled information."""
    scale = np.sqrt(np.maximum(np.abs(np.diag(information)), 1e-300))
    values, vectors = np.linalg.eigh(information / np.outer(scale, scale))
    return scale, vectors, np.abs(values)


def _advance(state: dict, q: int) -> dict:
    """One group's next point from the sums at the point it tried last."""
    _, s, h = names(q)
    tried = np.array(state["point"])
    base, step = np.array(state["base"]), np.array(state["step"])
    used = np.flatnonzero(state["used"])
    score, information = np.array([state[c] for c in s]), symmetric(np.array([state[c] for c in h]), q)
    new = state["loglik"]
    finite = new is not None and np.isfinite(new) and np.isfinite(score).all() and np.isfinite(information).all()
    best = state["best"]
    if best is not None and not (finite and new >= best - 1e-13 * (abs(best) + 1)):
        # The parabola through the known slope and both heights has its top here.
        slope = state["slope"]
        part = min(max(slope / (2 * (best + slope - new)), 0.1), 0.5) if finite else 0.1
        step = step * part
        if np.abs(step).max() < 1e-12:
            return state | {"status": "done", "point": list(base)}
        return state | {"step": list(step), "point": list(base + step), "slope": slope * part}
    if not finite:
        return state | {"status": "none", "point": list(tried)}
    inner = information[np.ix_(used, used)]
    scale, vectors, values = _positive(inner)
    first = np.array(state["first"]) if best is not None else np.abs(np.diag(inner))
    if not len(used) or values.min() < VANISHED or (np.abs(np.diag(inner)) < VANISHED * first).any():
        return state | {"status": "none", "point": list(tried), "best": new, "first": list(first)}
    turned = vectors.T @ (score[used] / scale)
    step = np.zeros(q)
    step[used] = (vectors @ (turned / values)) / scale
    slope = float(turned @ (turned / values))
    return state | {"base": list(tried), "step": list(step), "point": list(tried + step), "best": new, "first": list(first),
                    "information": list(triangle(information)), "slope": slope, "status": "done" if slope < GAIN else "active"}


def newton_by_group(start: DataFrame, by: list[str], q: int, evaluate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Maximise one log-likelihood of q parameters per group.

    `start` has the columns of `by`, without NULLs, the starting point p0, p1, ...
    and used, an array that tells which parameters the group has; the others
    keep their values.  `evaluate` gets the groups' keys and points and returns
    loglik, the score s0, s1, ... and the negative second derivatives h0_0,
    h0_1, ... at these points.

    Returns the keys with p0, p1, ..., loglik, information (the upper triangle
    at the maximum), used and converged, which is false where there is no unique
    finite maximum.
    """
    p, _, _ = names(q)
    zeros = F.array_repeat(F.lit(0.0), q)
    state = durable(start.select(*by, F.array(*[F.col(c).cast("double") for c in p]).alias("point"), "used", zeros.alias("base"), zeros.alias("step"), F.lit(None).cast("double").alias("best"), F.lit(0.0).alias("slope"),
                                 F.array().cast("array<double>").alias("first"), F.array().cast("array<double>").alias("information"), F.lit("active").alias("status")))
    kinds = state.schema

    def advance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_advance(r | {"best": None if pd.isna(r["best"]) else r["best"]}, q) for r in batch.to_dict("records")]
            yield pd.DataFrame(rows, columns=kinds.names)

    finished = None
    while True:
        points = state.where("status = 'active'").select(*by, *[F.col("point")[i].alias(c) for i, c in enumerate(p)])
        sums = evaluate(points)
        state = durable(state.where("status = 'active'").join(sums, by, "left").mapInPandas(advance, kinds))
        done = state.where("status <> 'active'")
        finished = done if finished is None else finished.unionByName(done)
        if state.where("status = 'active'").isEmpty():
            break
    converged = F.col("status") == "done"
    return durable(finished).select(*by, *[F.col("point")[i].alias(c) for i, c in enumerate(p)], F.col("best").alias("loglik"), "information", "used", converged.alias("converged"))
