"""Quality filter: fixed text rules, then a classifier trained on labelled documents.

The classifier is a logistic regression on the presence of hashed words and
four-byte character grams.  It is fitted on a bounded sample of the labelled
rows: the grams that go most with a label are selected, weighted, and the scores
calibrated to probabilities on a quarter of the sample held out for that.  Grams
are counted on the executors; the driver gets a bit for each selected one.
Documents are scored in Arrow batches against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkglm.llm.tables import durable
from sparkglm.llm.words import LINE_SEPARATORS, WORD_SEPARATORS, WordBatch, list_rows, sums, text_batches

#: Labelled documents that a classifier is fitted on at most; those with the smallest hashes are taken.
TRAINING_ROWS = 4096
#: Grams a classifier uses.
FEATURES = 1024
#: A document stays with at least this probability of good quality and less than this of being toxic.
GOOD, TOXIC = 0.5, 0.5
#: Bytes of text scored at once, in whole texts, and bytes cut into grams at once.
SCORED_BYTES, GRAM_BYTES = 1 << 19, 1 << 17
#: Labelled documents whose features are numbers, not bits, at once.
FITTED_ROWS = 512
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_FILTER_BITS = 22


def _seen_before(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its text has it earlier, and whether it has it anywhere else."""
    order = np.lexsort((np.arange(len(hashes)), hashes, text))
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    before, anywhere = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    before[order] = same
    same[:-1] |= same[1:]
    anywhere[order] = same
    return before, anywhere


def text_measures(data: np.ndarray, offsets: np.ndarray, words: WordBatch) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and words in repeated five-word windows."""
    lines = WordBatch(data, offsets, separators=LINE_SEPARATORS)
    worded = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    before, _ = _seen_before(lines.text_of_word()[worded], lines.hashes[worded])
    copies = np.zeros(len(lines.hashes), bool)
    copies[worded] = before
    windows, at = words.windows(5)
    _, twice = _seen_before(np.searchsorted(words.first, at, "right") - 1, windows)
    change = np.zeros(len(words.hashes) + 1, np.int8)
    change[at[twice]] += 1
    change[at[twice] + 5] -= 1
    return {
        "n_words": np.diff(words.first).astype(np.int64),
        "word_chars": sums(~WORD_SEPARATORS[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": sums(_SYMBOL[data], offsets),
        "n_dup_lines": sums(copies, lines.first),
        "n_repeat_words": sums(np.cumsum(change, dtype=np.int8)[:-1] > 0, words.first),
    }


def feature_ids(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text, case-folded words and four-byte grams: ids and the text of each.

    `wanted` marks the leading bits of the ids to return; without it all are returned.
    """
    fold = WordBatch(data, offsets, fold_case=True)
    words = (fold.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    place = np.arange(len(words)) if wanted is None else np.flatnonzero(wanted[words >> np.uint32(32 - _FILTER_BITS)])
    ids, texts = [words[place]], [np.searchsorted(fold.first, place, "right") - 1]
    for at in range(0, max(0, len(data) - 3), GRAM_BYTES):
        wide = data[at : at + GRAM_BYTES + 3].astype(np.uint32)
        n = len(wide) - 3
        grams = (wide[:n] | wide[1 : n + 1] << 8 | wide[2 : n + 2] << 16 | wide[3 : n + 3] << 24) * np.uint32(2654435769)
        grams = (grams ^ grams >> np.uint32(15)) & np.uint32(0xFFFFFFFE)
        place = np.arange(n) if wanted is None else np.flatnonzero(wanted[grams >> np.uint32(32 - _FILTER_BITS)])
        owner = np.searchsorted(offsets, place + at, "right") - 1
        inside = offsets[owner + 1] >= place + at + 4
        ids.append(grams[place[inside]])
        texts.append(owner[inside])
    return np.concatenate(ids), np.concatenate(texts)


@dataclass
class Classifier:
    """Selected features with weights, and the line that turns scores into calibrated log-odds."""

    ids: np.ndarray
    weights: np.ndarray
    scale: float
    shift: float

    def probability(self, n: int, ids: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Probability of the label for texts 0 to n - 1 with these features."""
        place = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        hit = self.ids[place] == ids
        present = np.unique(texts[hit] * len(self.ids) + place[hit])
        score = np.bincount(present // len(self.ids), self.weights[present % len(self.ids)], minlength=n)
        return 1 / (1 + np.exp(-np.clip(self.scale * score + self.shift, -30, 30)))


def _newton(x: np.ndarray, y: np.ndarray, penalty: np.ndarray, steps: int = 25) -> np.ndarray:
    """Ridge logistic regression."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        slope, curve = penalty * w, np.diag(penalty)
        for at in range(0, len(x), FITTED_ROWS):
            part = x[at : at + FITTED_ROWS].astype(float)
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            slope += part.T @ (p - y[at : at + FITTED_ROWS])
            curve += (part * (p * (1 - p) + 1e-6)[:, None]).T @ part
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(known: np.ndarray, present: np.ndarray, labels: np.ndarray, held: np.ndarray) -> Classifier:
    """Fit on 0/1 labels of documents, where present[i, j] tells whether document i has the feature known[j].

    Documents in `held` only calibrate.  Without features the probability is constant.
    """
    if not len(known):
        n = len(labels)
        return Classifier(np.zeros(1, np.uint32), np.zeros(1), 0.0, float(np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5))))
    x = np.concatenate([present, np.ones((len(present), 1), present.dtype)], axis=1)
    penalty = np.full(x.shape[1], 1.0)
    penalty[-1] = 1e-3
    w = _newton(x[~held], labels[~held].astype(float), penalty)
    score = x[held, :-1] @ w[:-1] + w[-1]
    line = _newton(np.stack([score, np.ones(len(score))], 1), labels[held].astype(float), np.array([0.1, 0.01]))
    scale = max(float(line[0]), 0.1)
    return Classifier(known, w[:-1], scale, scale * float(w[-1]) + float(line[1]))


def _training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_batches(batch.column(1)):
            found, owner = feature_ids(data, offsets)
            pairs = np.unique(owner.astype(np.uint64) << np.uint64(32) | found)
            first = np.searchsorted(pairs >> np.uint64(32), np.arange(len(offsets), dtype=np.uint64))
            ids = list_rows((pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32), first)
            yield pa.record_batch([batch.column(c).slice(row, len(offsets) - 1) if c != 1 else ids for c in range(4)], names=["doc_id", "ids", "quality", "toxic"])


def _leading_features(rows: DataFrame, shares: dict[str, float]) -> dict[str, np.ndarray]:
    """The `FEATURES` features that go most with each label, sorted, from the label's share of `rows`."""
    counts = rows.select(F.explode("ids").alias("id"), *shares).groupBy("id").agg(F.count("*").alias("n"), *[F.count_if(F.col(c) == 1).alias(c) for c in shares])
    counts = counts.withColumn("id", F.col("id").cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))
    leading = []
    for label, share in shares.items():
        # Standardised excess of positive documents; the small constant keeps rare grams from leading.
        excess = (F.col(label) - F.col("n") * F.lit(share)) / F.sqrt(F.col("n") * F.lit(share) * F.lit(1 - share) + 1)
        leading.append(counts.orderBy(F.abs(excess).desc(), "id").limit(FEATURES).select(F.lit(label).alias("label"), "id"))
    got = reduce(DataFrame.unionByName, leading).toArrow()
    return {label: np.sort(got.filter(pc.field("label") == label)["id"].to_numpy()).astype(np.uint32) for label in shares}


def _present(known: np.ndarray):
    """For each row, a bit for each of the sorted features `known`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.list_flatten(batch.column(1)).to_numpy(zero_copy_only=False).view(np.uint32)
            place = np.minimum(np.searchsorted(known, ids), len(known) - 1)
            hit = known[place] == ids
            bits = np.zeros((batch.num_rows, len(known)), bool)
            bits[pc.list_parent_indices(batch.column(1)).to_numpy()[hit], place[hit]] = True
            yield pa.record_batch({"row": batch.column(0), "bits": pa.array([line.tobytes() for line in np.packbits(bits, axis=1)], pa.binary())})

    return run


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[Classifier, Classifier]:
    """Classifiers of good quality and of toxicity from labelled documents.

    `labels` has doc_id, quality and toxic (0 or 1).  At most `rows` labelled
    documents are used, chosen by a hash of doc_id, and only bits for the selected
    features reach the driver.  Rows with a NULL label or without a document are skipped.
    """
    sample = labels.where("doc_id is not null and quality is not null and toxic is not null").select("doc_id", F.col("quality").cast("int"), F.col("toxic").cast("int"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "toxic").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = durable(texts.select("doc_id", "text", "quality", "toxic").mapInArrow(_training_features, "doc_id long, ids array<int>, quality int, toxic int"))
    found = found.withColumn("row", F.monotonically_increasing_id())
    listed = found.select("doc_id", "row", "quality", "toxic").toArrow().sort_by([("doc_id", "ascending"), ("row", "ascending")])
    n, row = len(listed), listed["row"].to_numpy()
    held = np.arange(n) % 4 == 3
    marks = {c: listed[c].to_numpy() for c in ("quality", "toxic")}
    shares = {c: float(y[~held].mean()) for c, y in marks.items() if 2 <= y.sum() <= n - 2}
    known = dict.fromkeys(marks, np.zeros(0, np.uint32))
    if shares:
        apart = docs.sparkSession.createDataFrame(pa.table({"row": row[held]}))
        known |= _leading_features(found.join(F.broadcast(apart), "row", "left_anti"), shares)
    every = np.unique(np.concatenate(list(known.values())))
    bits = np.zeros((n, -(-len(every) // 8)), np.uint8)
    if len(every):
        got = found.select("row", "ids").mapInArrow(_present(every), "row long, bits binary").toArrow()
        order = np.argsort(row)
        bits[order[np.searchsorted(row[order], got["row"].to_numpy())]] = np.frombuffer(b"".join(got["bits"].to_pylist()), np.uint8).reshape(n, -1)
    present = np.unpackbits(bits, axis=1)
    good, toxic = (fit(known[c], present[:, np.searchsorted(every, known[c])], y, held) for c, y in marks.items())
    return good, toxic


def verdicts(texts: pa.Array, good: Classifier, toxic: Classifier) -> pa.RecordBatch:
    """Measures, probabilities and verdict of each text."""
    used = np.unique(np.concatenate([good.ids, toxic.ids])) >> np.uint32(32 - _FILTER_BITS)
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[used] = True
    parts = []
    for _, data, offsets in text_batches(texts, SCORED_BYTES):
        n = len(offsets) - 1
        measures = text_measures(data, offsets, WordBatch(data, offsets))
        ids, owners = feature_ids(data, offsets, maybe)
        failed = (measures["n_words"] < 10) | (100 * measures["n_repeat_words"] > 20 * measures["n_words"])
        p_good, p_toxic = good.probability(n, ids, owners), toxic.probability(n, ids, owners)
        kept = ~failed & (p_good >= GOOD) & (p_toxic < TOXIC)
        parts.append(pa.record_batch({**measures, "base_failed": failed, "kept": kept, "p_good": p_good, "p_toxic": p_toxic}))
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0] if parts else None


def judge_quality(docs: DataFrame, classifiers: tuple[Classifier, Classifier]) -> DataFrame:
    """Text measures, rule verdict, probabilities and final verdict of each document.

    `docs` has doc_id and text; other columns are ignored.  One row per input
    row: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (under ten words, or over a fifth of them in repeated five-word
    windows), kept, p_good and p_toxic.  NULL and empty texts fail.
    """
    kind = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, p_good double, p_toxic double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                judged = verdicts(batch.column(1), *classifiers)
                yield pa.record_batch([batch.column(0), *judged.columns], names=["doc_id", *judged.schema.names])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, kind)


def keep_good(docs: DataFrame, classifiers: tuple[Classifier, Classifier]) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text gets the verdict kept."""

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        return verdicts(texts, *classifiers)["kept"] if len(texts) else pa.array([], pa.bool_())

    return docs.where(good("text"))


def quality_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdict on every document, from classifiers trained on the labels beside them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge_quality(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
