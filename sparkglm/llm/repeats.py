"""Removal of long passages that repeat within or across documents.

Every run of `WINDOW` words is an edge of a De Bruijn graph over the corpus.
An edge that occurs more than once belongs to a repeated passage; its first
occurrence in reading order is the source and stays, the words of all others go.

Edges are too many to move one by one, so paths are compacted early:

1. In each window the five-word seed with the smallest hash is chosen.  Equal
   windows choose equal seeds, and neighbouring windows mostly share theirs, so
   about one word in eight is sent to find the seeds that occur twice.
2. Neighbouring windows with one repeated seed form a path.  A join finds the
   earliest occurrence of each path; the others repeat it whole.
3. Different paths with one seed may still share windows at their ends.  Only
   there, for the earliest occurrences, single edges are compared.
4. A passage and its source must agree in two independent hashes of their words,
   96 bits together, so that chance removes nothing even where 64 bits would collide.
5. Pieces that follow each other both in the copy and in the source are joined
   into one span with source coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkglm.llm.tables import durable
from sparkglm.llm.words import WordBatch, mix, pack_texts, unpack_texts, word_batches
from sparkglm.operators.ranks import rank_rows

#: Words of the shortest passage that counts as repeated.
WINDOW = 20
SEED = 5
#: Parts that a seed with more than one in `PARTS * 16` of all rows is dealt to.
PARTS = 64


def _chosen_seeds(words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window: its hash, first word and chosen seed's first word; and the seed hash by first word."""
    edges, at = words.windows(window)
    seed_hashes, seed_at = words.windows(SEED)
    by_word = np.full(len(words.hashes) + 1, np.iinfo(np.uint64).max, np.uint64)
    by_word[seed_at] = mix(seed_hashes)
    # Smallest seed of each window, by doubling the range covered; ties go to the left.
    span = window - SEED + 1
    best, index = by_word.copy(), np.arange(len(by_word))
    width = 1
    while width < span:
        step = min(width, span - width)
        other = best[step:] < best[:-step]
        best[:-step] = np.where(other, best[step:], best[:-step])
        index[:-step] = np.where(other, index[step:], index[:-step])
        width += step
    return edges, at, index[at], by_word


def _seed_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, words in word_batches(batch.column(1)):
                _, _, chosen, seeds = _chosen_seeds(words, window)
                chosen = np.unique(chosen)
                text = np.searchsorted(words.first, chosen, "right") - 1
                yield pa.record_batch({
                    "seed": seeds[chosen].view(np.int64),
                    "doc_id": ids[row + text],
                    "word": (chosen - words.first[text]).astype(np.int32),
                })

    return run


def _repeated(words: WordBatch, window: int, lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Windows whose chosen seed starts at one of the listed words: first words, texts, chosen seeds and seed hashes."""
    _, at, chosen, seeds = _chosen_seeds(words, window)
    owner = np.repeat(np.arange(len(words)), lists.value_lengths().to_numpy(zero_copy_only=False))
    listed = np.zeros(len(seeds), bool)
    listed[words.first[owner] + lists.flatten().to_numpy()] = True
    keep = listed[chosen]
    at, chosen = at[keep], chosen[keep]
    return at, np.searchsorted(words.first, at, "right") - 1, chosen, seeds


def _path_rows(window: int):
    """Paths of neighbouring windows that share a seed of column 2; `n` counts their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, words in word_batches(unpack_texts(batch.column(1))):
                at, text, chosen, seeds = _repeated(words, window, batch.column(2).slice(row, len(words)))
                opens = np.ones(len(at), bool)
                opens[1:] = (at[1:] != at[:-1] + 1) | (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
                opens = np.flatnonzero(opens)
                n = np.diff(np.append(opens, len(at)))
                start, text, chosen = at[opens], text[opens], chosen[opens]
                yield pa.record_batch({
                    "path": words.runs(start, start + n + window - 1).view(np.int64),
                    "check": words.runs(start, start + n + window - 1, second=True).astype(np.uint32).view(np.int32),
                    "seed": seeds[chosen].view(np.int64),
                    "doc_id": ids[row + text],
                    "word": (start - words.first[text]).astype(np.int32),
                    "seed_word": (chosen - words.first[text]).astype(np.int32),
                    "n": n.astype(np.int32),
                })

    return run


def _edge_rows(window: int):
    """Single windows whose chosen seed is among those of column 2."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, words in word_batches(unpack_texts(batch.column(1))):
                at, text, _, _ = _repeated(words, window, batch.column(2).slice(row, len(words)))
                yield pa.record_batch({
                    "edge": words.runs(at, at + window).view(np.int64),
                    "check": words.runs(at, at + window, second=True).astype(np.uint32).view(np.int32),
                    "doc_id": ids[row + text],
                    "word": (at - words.first[text]).astype(np.int32),
                })

    return run


def later_copies(docs: DataFrame) -> DataFrame:
    """The doc_id of each text that an earlier document holds word for word and byte for byte."""
    digests = docs.select("doc_id", F.md5("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    return digests.join(first, "digest").where("doc_id <> first_id").select("doc_id").distinct()


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Passages of at least `window` words that start earlier in the corpus.

    `docs` has doc_id (long, distinct, not NULL) and text; NULL counts as empty.
    Returns one row per compacted path: doc_id, first_word and n_words of the
    copy, source_id and source_word of the earliest occurrence.  Spans of one
    document may overlap.  Whole texts that repeat an earlier text exactly are
    left to `later_copies`, so that large groups of copies cost nothing here.
    """
    return _spans(docs, docs.select("doc_id", "text").mapInArrow(pack_texts, "doc_id long, packed binary"), window)


def _shared_seeds(seeds: DataFrame) -> DataFrame:
    """The rows of seeds that occur more than once.

    Frequent seeds are dealt to `PARTS` tasks each.  There are fewer than
    `PARTS * 16` of them, whatever the size of the corpus, so each task can hold their list.
    """
    counts = seeds.groupBy("seed").count().where("count > 1")
    total = counts.agg(F.sum("count").alias("total"))
    frequent = counts.crossJoin(F.broadcast(total)).where(F.col("count") * PARTS * 16 > F.col("total")).select("seed", F.lit(PARTS).alias("parts"))
    listed = counts.select("seed").join(F.broadcast(frequent), "seed", "left")
    listed = listed.select("seed", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
    dealt = seeds.join(F.broadcast(frequent), "seed", "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id", "word"), F.col("parts")), F.lit(0)).cast("int"))
    return dealt.join(listed, ["seed", "part"]).select("seed", "doc_id", "word")


def _spans(docs: DataFrame, packed: DataFrame, window: int) -> DataFrame:
    """All steps stay in one plan, so that the packed texts are shuffled once and read by every step."""
    # The filter that joins would put on some uses of the seeds; put on all, they share one shuffle of the counts.
    seeds = docs.select("doc_id", "text").mapInArrow(_seed_rows(window), "seed long, doc_id long, word int").where("seed is not null")
    places = _shared_seeds(seeds).groupBy("doc_id").agg(F.collect_list("word").alias("words"))
    places = places.join(later_copies(docs), "doc_id", "left_anti")
    paths = packed.join(places, "doc_id").select("doc_id", "packed", "words").mapInArrow(_path_rows(window), "path long, check int, seed long, doc_id long, word int, seed_word int, n int")

    # Equal paths have equal seeds, so grouping without them lets the next join use the same shuffle.
    earliest = paths.groupBy("path", "check").agg(F.min(F.struct("doc_id", "word", "seed_word")).alias("source"), F.min("seed").alias("seed"))
    shift = (F.col("word") - F.col("source.word")).alias("shift")
    later = "source.doc_id <> doc_id or source.word <> word"
    whole = paths.join(earliest.select("path", "check", "source"), ["path", "check"]).where(later).select("doc_id", "word", "n", F.col("source.doc_id").alias("source_id"), shift)

    forked = earliest.groupBy("seed").count().where("count > 1").select("seed")
    ends = earliest.join(forked, "seed").groupBy("source.doc_id").agg(F.collect_list("source.seed_word").alias("words"))
    edges = packed.join(ends, "doc_id").select("doc_id", "packed", "words").mapInArrow(_edge_rows(window), "edge long, check int, doc_id long, word int")
    sources = edges.groupBy("edge", "check").agg(F.min(F.struct("doc_id", "word")).alias("source"), F.count("*").alias("count")).where("count > 1")
    single = edges.join(sources, ["edge", "check"]).where(later).select("doc_id", "word", F.lit(1).alias("n"), F.col("source.doc_id").alias("source_id"), shift)

    order = Window.partitionBy("doc_id").orderBy("word", "n")
    follows = (F.lag(F.col("word") + F.col("n")).over(order) == F.col("word")) & (F.lag("source_id").over(order) == F.col("source_id")) & (F.lag("shift").over(order) == F.col("shift"))
    joined = whole.unionByName(single).select("*", F.when(follows, 0).otherwise(1).alias("opens")).select("*", F.sum("opens").over(order).alias("span"))
    return joined.groupBy("doc_id", "span").agg(
        F.min("word").alias("first_word"), (F.sum("n") + (window - 1)).cast("int").alias("n_words"),
        F.first("source_id").alias("source_id"), (F.min("word") - F.first("shift")).alias("source_word")).drop("span")


def _without_spans(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, words in word_batches(unpack_texts(batch.column(1))):
                change = np.zeros(len(words.hashes) + 1, np.int64)
                for name, sign in (("starts", 1), ("ends", -1)):
                    lists = batch.column(name).slice(row, len(words))
                    owner = np.repeat(np.arange(len(words)), lists.fill_null([]).value_lengths().to_numpy(zero_copy_only=False))
                    np.add.at(change, words.first[owner] + lists.flatten().to_numpy(), sign)
                gone = np.cumsum(change)[:-1] > 0
                whole = batch.column("copied").slice(row, len(words)).to_numpy(zero_copy_only=False) & (np.diff(words.first) >= window)
                gone |= np.repeat(whole, np.diff(words.first))
                texts, data = [], words.data.tobytes()
                for i in range(len(words)):
                    a, b = words.first[i], words.first[i + 1]
                    kept = np.flatnonzero(~gone[a:b]) + a
                    texts.append(b" ".join([data[s:e] for s, e in zip(words.starts[kept].tolist(), words.ends[kept].tolist())]))
                total = np.concatenate([[0], np.cumsum(gone)])
                yield pa.record_batch({
                    "doc_id": ids.slice(row, len(words)),
                    "n_words": np.diff(words.first).astype(np.int64),
                    "n_removed": (total[words.first[1:]] - total[words.first[:-1]]).astype(np.int64),
                    "text": pa.array(texts, pa.binary()).cast(pa.string()),
                })

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the words of passages that start earlier in the corpus.

    `docs` has doc_id (long) and text; other columns are ignored.  Windows are
    judged on the input, so a passage goes even where its source is itself cut.
    Returns doc_id, n_words and n_removed of the input text, and text, the words
    that stay joined by single spaces.  NULL and blank texts give zero words.
    Exact copies of a text are settled first: all but the one with the smallest
    doc_id lose every word if they have `window` words or more.  Each row is a
    text of its own: rows that share a doc_id are read in the order of their
    texts, and rows without one come last.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return _cut_repeats(docs, window)
    place = F.coalesce("doc_id", F.lit(2**63 - 1))
    numbered = durable(rank_rows(docs.withColumn("place", place), [], [F.col("place"), F.isnull("doc_id"), F.col("text")], "row"))
    kept = _cut_repeats(numbered.select(F.col("row").alias("doc_id"), "text"), window).withColumnRenamed("doc_id", "row")
    return kept.join(numbered.select("row", "doc_id"), "row").select("doc_id", "n_words", "n_removed", "text")


def _cut_repeats(docs: DataFrame, window: int) -> DataFrame:
    """`remove_repeats` of rows with distinct doc_ids and texts that are not NULL."""
    docs = docs.where("doc_id is not null")
    # The same filter that inner joins put here lets all joins read one shuffle of the texts.
    packed = docs.mapInArrow(pack_texts, "doc_id long, packed binary").where("doc_id is not null")
    spans = _spans(docs, packed, window)
    cuts = spans.groupBy("doc_id").agg(F.collect_list("first_word").alias("starts"), F.collect_list(F.col("first_word") + F.col("n_words")).alias("ends"))
    copied = later_copies(docs).withColumn("copied", F.lit(True))
    marked = packed.join(cuts, "doc_id", "left").join(copied, "doc_id", "left").select("doc_id", "packed", "starts", "ends", F.coalesce("copied", F.lit(False)).alias("copied"))
    return marked.mapInArrow(_without_spans(window), "doc_id long, n_words long, n_removed long, text string")


def remove_repeats_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from each document as repeats, with a digest of what stays."""
    kept = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
