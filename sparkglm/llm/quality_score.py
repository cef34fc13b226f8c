"""Quality score of a text from its statistics: a kernel ridge fit with isotonic calibration.

Random cosine features stand in for a Gaussian kernel over the standardised
statistics.  Every partition sums its part of the normal equations, Spark adds
the parts, and only the sums reach the driver.  Ridge scores become
probabilities by an isotonic fit on labelled documents that the ridge fit did
not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sparkglm.llm.tables import durable
from sparkglm.llm.words import LINE_SEPARATORS, WordBatch, mix, sums, text_batches

#: Shares of a text's bytes that belong to these characters.
CHARACTERS = {
    "symbols": b"#*$%&|<>@{}[]\\^~_=+/",
    "exclamations": b"!?",
    "stops": b".,;:",
    "digits": b"0123456789",
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "accents": bytes(range(128, 256)),
    "breaks": b"\n",
}
STATISTICS = ["words", "word_bytes", "word_spread", "distinct", "echoes", "repeated_lines", *CHARACTERS]
#: Random features, and the width of the kernel in standard deviations of a statistic.
FEATURES, WIDTH = 256, 4.0
RIDGE = 1e-3
#: Bins of the ridge score, from 0 to 1, that calibration works on.
BINS = 1000
#: One labelled document of this many calibrates; the ridge fit uses the others.
CALIBRATION_PART = 4
MEASURED_BYTES = 1 << 19


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Statistics of each text of a batch; all are 0 for texts without words."""
    words, lines = WordBatch(data, offsets), WordBatch(data, offsets, separators=LINE_SEPARATORS)
    n, size = np.diff(words.first), np.diff(offsets)
    share = lambda count, of: np.where(n > 0, count / np.maximum(of, 1), 0.0)

    def distinct(batch: WordBatch) -> np.ndarray:
        keys = batch.hashes ^ mix(batch.text_of_word().astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        new = np.ones(len(keys), bool)
        new[order[1:]] = keys[order[1:]] != keys[order[:-1]]
        return sums(new, batch.first)

    length = (words.ends - words.starts).astype(float)
    mean = share(sums(words.ends - words.starts, words.first), n)
    square = np.bincount(words.text_of_word(), length**2, minlength=len(n))
    echo = np.zeros(len(words.hashes), bool)
    echo[1:] = words.hashes[1:] == words.hashes[:-1]
    echo[words.first[:-1][n > 0]] = False
    n_lines = np.diff(lines.first)
    found = {
        "words": np.log1p(n),
        "word_bytes": np.log1p(mean),
        "word_spread": np.log1p(np.sqrt(np.maximum(share(square, n) - mean**2, 0))),
        "distinct": share(distinct(words), n),
        "echoes": share(sums(echo, words.first), n),
        "repeated_lines": share(n_lines - distinct(lines), n_lines),
    }
    for name, characters in CHARACTERS.items():
        member = np.zeros(256, bool)
        member[list(characters)] = True
        # Square roots keep small shares apart.
        found[name] = np.sqrt(share(sums(member[data], offsets), size))
    return found


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each whole text; NULL counts as the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_batches(batch.column(1), MEASURED_BYTES):
                found = text_statistics(data, offsets)
                yield pa.record_batch([batch.column(0).slice(row, len(offsets) - 1), *[pa.array(found[s], pa.float64()) for s in STATISTICS]], names=["doc_id", *STATISTICS])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass
class QualityModel:
    """Standardisation, ridge weights of the random features and the calibration line."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random cosine features with a constant; their products approximate the kernel."""
        rng = np.random.default_rng(7)
        directions = rng.normal(0, 1 / WIDTH, (len(STATISTICS), FEATURES))
        phases = rng.uniform(0, 2 * np.pi, FEATURES)
        x = np.clip((statistics - self.mean) / self.scale, -8, 8)
        return np.concatenate([np.sqrt(2 / FEATURES) * np.cos(x @ directions + phases), np.ones((len(x), 1))], 1)

    def ridge_score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, 0, 1)

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge_score(statistics), self.knots, self.levels)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(s).to_numpy(zero_copy_only=False) for s in STATISTICS], 1)


def normal_equations(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Products of the features with each other and with the label y, summed over all rows."""
    size = FEATURES + 1

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = model.features(_matrix(batch))
            total += z.T @ np.concatenate([z, batch.column("y").to_numpy(zero_copy_only=False)[:, None]], 1)
        if total.any():
            yield pa.record_batch({"line": pa.array(np.arange(size)), "products": pa.array(list(total))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, products in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[line] = total.get(line, 0) + products.values.to_numpy()
        yield pa.record_batch({"line": pa.array(list(total), pa.int64()), "products": pa.array(list(total.values()), pa.list_(pa.float64()))})

    kind = "line long, products array<double>"
    summed = rows.mapInArrow(parts, kind).repartition("line").mapInArrow(add, kind).toArrow().sort_by("line")
    total = np.array(summed["products"].to_pylist()).reshape(-1, size + 1)
    return (total[:, :size], total[:, size]) if len(total) else (np.zeros((size, size)), np.zeros(size))


def isotonic(score: np.ndarray, count: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares rising fit of positive / count over ascending scores: centre and level of each block."""
    blocks: list[list[float]] = []
    for s, n, y in zip(score, count, positive):
        blocks.append([s * n, n, y])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    total = np.array(blocks).reshape(-1, 3)
    return total[:, 0] / total[:, 1], total[:, 2] / total[:, 1]


def train(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on documents with a label.

    `statistics` comes from `measure`; `labels` has doc_id and quality, 0 or 1.
    Rows with a NULL in either column and labels without a document are left
    out; repeated rows count as often as they come.  Without labelled documents
    every text gets 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("double").alias("y"))
    rows = durable(statistics.join(known, "doc_id").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_PART))))
    moments = rows.agg(*[F.avg(s).alias(f"mean_{s}") for s in STATISTICS], *[F.stddev_pop(s).alias(f"sd_{s}") for s in STATISTICS]).first()
    model = QualityModel(np.array([moments[f"mean_{s}"] or 0.0 for s in STATISTICS]), np.array([moments[f"sd_{s}"] or 1.0 for s in STATISTICS]), np.zeros(FEATURES + 1), np.array([0.5]), np.array([0.5]))
    gram, target = normal_equations(rows.where("part > 0"), model)
    n = gram[-1, -1]
    penalty = np.full(FEATURES + 1, RIDGE * max(n, 1.0) / FEATURES)
    penalty[-1] = 1e-6
    model.weights = np.linalg.solve(gram + np.diag(penalty), target)

    binned = rows.where("part = 0").withColumn("score", _scored(model.ridge_score)).groupBy(F.floor(F.col("score") * BINS).alias("bin"))
    bins = binned.agg(F.avg("score").alias("score"), F.count("*").alias("n"), F.sum("y").alias("y")).orderBy("bin").collect()
    if bins and n:
        # One made-up document of either label at both ends keeps probabilities off 0 and 1.
        known = np.array([[r["score"], r["n"], r["y"]] for r in bins])
        known[0] += [0, 1, 0]
        known[-1] += [0, 1, 1]
        model.knots, model.levels = isotonic(*known.T)
    return model


def _scored(score) -> Column:
    """A column of the statistics' scores by a function of their matrix."""

    @F.pandas_udf("double")
    def run(*columns: pd.Series) -> pd.Series:
        return pd.Series(score(np.stack(columns, 1)))

    return run(*STATISTICS)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of `measure` as doc_id and score, the probability of good quality."""
    return statistics.select("doc_id", _scored(model.probability).alias("score"))


def quality_score_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labels outside the held-out third."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    statistics = durable(measure(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    model = train(statistics, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out))
    return score_quality(statistics, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
