"""Search for benchmark items in documents, tolerant of small edits.

A random walk reads a text word by word: at each step the word under it decides,
by a coin tossed per word and step, whether the walk moves on or stays.  Two texts
that differ by a few inserted, dropped or replaced words fall back into step with
each other, so that their walks mostly read the same word at the same step: edit
distance becomes Hamming distance.  A few sampled steps of a walk make a key, and
texts with an equal key in one of several walks are candidates.

The sampled steps are early ones, since late ones depend on more words and so on
more edits.  In exchange, walks start at every word of an item and of a document.
Longer items thus get more keys, and recall does not fall with their length.

At each candidate the item is aligned with the words around it; the alignment may
start and end anywhere, so a stretch with dropped or added words counts only
these, and a document may be shorter than the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sparkglm.llm.words import mix, run_hash, word_batches

#: Share of an item's words that may be inserted, deleted or replaced.
EDITS = 0.15
#: Sampled steps of each random walk, counted from 0: all ways to take three of the steps 1 to 7
#: in which neighbours are at most three steps apart, every second one.
WALKS = [(0, *steps) for steps in combinations(range(1, 8), 3) if max(np.diff((0, *steps))) <= 3][::2]
#: Words at different places that a key must hold.
PLACES = 3
#: Items searched in one pass over the documents.
BLOCK = 5_000
#: Cells of the alignments made at once.
CELLS = 1 << 19


def closest_stretches(text: np.ndarray, first: np.ndarray, last: np.ndarray, at: np.ndarray, words: np.ndarray, begin: np.ndarray, size: int, most: int) -> np.ndarray:
    """The stretch of `text` closest to each item, as rows of four: number of the item, first word, size and distance.

    Item r has the `size` words of `words` from begin[r] on and is compared with
    the words from first[r] to last[r].  One of its words is taken to stand where
    it would if the item started at at[r], which may lie outside of these.  Of
    equally close stretches the earliest and then the shortest counts; items with
    more than `most` edits are left out.
    """
    # An alignment is worth `edit` for each edit, plus its start, which never adds up to an edit.
    shift, edit = np.arange(2 * most + 1), 2 * most + 2
    far = (most + 1) * edit
    item, end = np.arange(len(at)), at[:, None] - most + shift
    worth = np.where((end >= first[:, None]) & (end <= last[:, None]), shift, far)
    for i in range(size):
        new = worth + edit * (text[np.clip(end, 0, len(text) - 1)] != words[begin[item] + i][:, None])
        new[:, :-1] = np.minimum(new[:, :-1], worth[:, 1:] + edit)
        new = np.minimum.accumulate(new - edit * shift, axis=1) + edit * shift
        end = end + 1
        worth = np.where((end >= first[item, None]) & (end <= last[item, None]), np.minimum(new, far), far)
        if i % 4 == 3 or i == size - 1:
            near = (worth < far).any(axis=1)
            item, end, worth = item[near], end[near], worth[near]
    best = worth.argmin(axis=1)[:, None]
    worth, end = np.take_along_axis(worth, best, 1)[:, 0], np.take_along_axis(end, best, 1)[:, 0]
    start = at[item] - most + worth % edit
    return np.stack([item, start, end - start, worth // edit])


def walk_keys(words: np.ndarray, first: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the walks from every word, and the words they start from.

    Text i has the words from first[i] to first[i + 1].  Walks that leave their
    text or hardly move before the last sampled step have no key.
    """
    steps = WALKS[walk]
    padded = np.concatenate([words, np.zeros(steps[-1] + 1, np.uint64)])
    coins = mix(padded + np.uint64(walk + 1)).astype(np.uint8)
    at = np.arange(len(words))
    key, places, read = np.zeros(len(words), np.uint64), np.zeros(len(words), np.int8), at - 1
    for step in range(steps[-1] + 1):
        if step in steps:
            key = mix(key + padded[at])
            places += at != read
            read = at
        at = at + (coins[at] >> step & 1)
    start = np.flatnonzero((places >= PLACES) & (read < np.repeat(first[1:], np.diff(first))))
    return key[start], start


class Items:
    """Benchmark items and what is looked up for them.

    Only their words travel to the executors; the keys are made there.
    """

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = np.array(ids, np.int64)
        parts, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, words in word_batches(pa.array(texts, pa.string()), fold_case=True):
            parts.append(words.hashes)
            sizes.append(np.diff(words.first))
        self.all_words, self.sizes = np.concatenate(parts), np.concatenate(sizes)
        self.edits = (self.sizes * EDITS).astype(np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes

    @cached_property
    def whole(self) -> dict[int, Lookup]:
        """Items that may have no edits, by size."""
        exact = {}
        for size in np.unique(self.sizes[(self.sizes > 0) & (self.edits == 0)]):
            items = np.flatnonzero(self.sizes == size)
            hashes = [run_hash(self.all_words[self.first[i] : self.first[i] + size]) for i in items]
            exact[int(size)] = Lookup(np.array(hashes, np.uint64), items, np.zeros_like(items))
        return exact

    @cached_property
    def walks(self) -> list[Lookup]:
        """Items that may have edits, by walk."""
        lookups, bounds = [], np.append(self.first, len(self.all_words))
        for walk in range(len(WALKS)):
            keys, start = walk_keys(self.all_words, bounds, walk)
            item = np.searchsorted(bounds, start, "right") - 1
            keep = self.edits[item] > 0
            lookups.append(Lookup(keys[keep], item[keep], (start - self.first[item])[keep]))
        return lookups


class Lookup:
    """Finds the items, and the words in them, that belong to hashes."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray, words: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.items, self.words = hashes[order], items[order], words[order]
        # Most hashes of a text are unknown; their upper bits tell that without a search.
        self.known = np.zeros(1 << 20, bool)
        self.known[hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, its word and the value of `at`, for each entry with one of the hashes."""
        maybe = np.flatnonzero(self.known[hashes >> np.uint64(44)])
        hashes, at = hashes[maybe], at[maybe]
        low = np.searchsorted(self.hashes, hashes)
        count = np.searchsorted(self.hashes, hashes, "right") - low
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return self.items[entry], self.words[entry], np.repeat(at, count)


def search(texts: pa.Array, items: Items) -> np.ndarray:
    """Matches as rows of five: text, item, first word, size and distance."""
    matches = [np.zeros((5, 0), np.int64)]
    longest = int(items.sizes.max(initial=0))
    for row, words in word_batches(texts, fold_case=True):
        places = [np.zeros(0, np.int64)]
        span = len(words.hashes) + longest
        found = [lookup.find(*words.windows(size)) for size, lookup in items.whole.items()]
        found += [lookup.find(*walk_keys(words.hashes, words.first, walk)) for walk, lookup in enumerate(items.walks)]
        for item, word, at in found:
            text = np.searchsorted(words.first, at, "right") - 1
            # Keys that stand in the text as in the item give one place.
            places.append(np.unique((item * len(words) + text) * span + at - word + longest))
        rest, at = np.divmod(np.unique(np.concatenate(places)), span)
        item, text = np.divmod(rest, len(words))
        at -= longest
        for size in np.unique(items.sizes[item]):
            same = np.flatnonzero(items.sizes[item] == size)
            most = int(items.edits[item[same[0]]])
            step = max(1, CELLS // (2 * most + 1))
            for part in (same[i : i + step] for i in range(0, len(same), step)):
                of = text[part]
                which, start, n_words, distance = closest_stretches(words.hashes, words.first[of], words.first[of + 1], at[part], items.all_words, items.first[item[part]], int(size), most)
                matches.append(np.stack([row + of[which], item[part][which], start - words.first[of[which]], n_words, distance]))
    return np.concatenate(matches, axis=1)


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of `BLOCK` items, so that what executors get stays bounded."""
    listed = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    n = listed.count()
    part = F.lit(0) if n <= BLOCK else F.floor((F.row_number().over(Window.orderBy("item_id", "text")) - 1) / BLOCK)
    listed = listed.withColumn("block", part)
    for block in range(max(1, -(-n // BLOCK))):
        rows = listed.where(F.col("block") == block).collect()
        yield Items([r.item_id for r in rows], [r.text for r in rows])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold, with at most `EDITS` of their words edited.

    `docs` has doc_id and text, `benchmark` has item_id and text; other columns
    are ignored and letters A to Z compare alike in either case.  Returns one row
    per document and item: doc_id, item_id, and of the closest stretch, the earliest
    if several are, first_word, n_words and distance in words.  Items under seven
    words must occur exactly.  NULL texts and items without words match nothing.
    The benchmark is searched in blocks of `BLOCK` items, each in one pass, so
    what is sent to the executors stays bounded.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def matches(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text, item, first_word, n_words, distance = search(batch.column(1), items)
                yield pa.record_batch({"doc_id": batch.column(0).take(pa.array(text)), "item_id": items.ids[item], "first_word": first_word, "n_words": n_words, "distance": distance})

        return run

    parts = [texts.mapInArrow(matches(items), "doc_id long, item_id long, first_word long, n_words long, distance long") for items in _blocks(benchmark)]
    found = reduce(DataFrame.unionByName, parts)
    best = F.min(F.struct("distance", "first_word", "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.first_word", "best.n_words", "best.distance")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, in which `contaminated` finds nothing."""
    at = docs.columns.index("text")

    def clean(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[search(batch.column(at), items)[0]] = False
                yield batch.filter(pa.array(keep))

        return run

    for items in _blocks(benchmark):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs


def decontamination_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
