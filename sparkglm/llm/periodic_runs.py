"""Stretches of text that repeat a phrase over and over, and texts without the repeats.

Positions of a text are named by the factor (word sequence) that starts there,
first for one word, then for two, four and so on; two names side by side give
the name of twice the length.  Where successive positions have the next
occurrence of their factor at the same distance, the text is periodic with that
distance.  Factors that occur once are left out of all longer lengths, so
ordinary prose is done after a few of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sparkglm.llm.words import WordBatch, mix, sums, text_batches

#: A stretch counts as a run with at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Bytes of text searched at once, in whole texts.
SEARCHED_BYTES = 1 << 20


def periodic_stretches(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs of several sequences: rows of (start, end, period), by start and then period.

    The values from `first[i]` to `first[i + 1]` form sequence i.  Each run has
    its smallest period and no neighbour continues it.

    A period p is sought among factors of length L, the least power of two not
    under p.  A run of four periods or more holds positions whose next
    occurrence lies p further on, since a nearer one would give a smaller
    period, and they end L + p before the run does.  So each run comes from one
    length only, with both ends.
    """
    n = len(names)
    place = np.arange(n)
    code = mix(names.astype(np.uint64) ^ mix(np.repeat(np.arange(1, len(first)), np.diff(first)).astype(np.uint64)))
    length, found = 1, []
    while len(place):
        order = np.argsort(code, kind="stable")
        same = code[order[1:]] == code[order[:-1]]
        at = place[order]
        ahead = np.zeros(n + 1, np.int64)
        ahead[at[:-1][same]] = (at[1:] - at[:-1])[same]
        ahead[(ahead <= length // 2) | (ahead > length)] = 0
        change = np.flatnonzero(np.diff(ahead, prepend=0))
        begin, stop = change[:-1], change[1:]
        period = ahead[begin]
        end = stop - 1 + length + period
        held = (period > 0) & (end - begin >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
        found.append(np.stack([begin, end, period], 1)[held])

        # Only factors that occur again can be part of longer ones that do.
        again = np.zeros(len(order), bool)
        again[1:] |= same
        again[:-1] |= same
        name = np.full(n + length, -1, np.int64)
        name[at[again]] = np.cumsum(np.concatenate([[0], ~same]))[again]
        place = np.flatnonzero((name[:n] >= 0) & (name[length:] >= 0))
        code = name[place] * n + name[place + length]
        length *= 2
    runs = np.concatenate(found or [np.zeros((0, 3), np.int64)])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without(words: WordBatch, dropped: np.ndarray) -> pa.Array:
    """The texts of a batch, their words joined by one space, without the dropped ones."""
    kept = np.flatnonzero(~dropped)
    owner = np.searchsorted(words.first, kept, "right") - 1
    followed = np.zeros(len(kept), bool)
    followed[:-1] = owner[1:] == owner[:-1]
    # A word's first following byte is a separator; it becomes the space to the next kept word.
    starts, ends = words.starts[kept], words.ends[kept]
    data = words.data.copy()
    data[ends[followed]] = 0x20
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends + followed] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    offsets = np.concatenate([[0], np.cumsum(sums(inside, words.offsets))])
    return pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def _search(texts: pa.Array) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in text_batches(texts, SEARCHED_BYTES):
        words = WordBatch(data, offsets)
        runs = periodic_stretches(words.hashes, words.first)
        cover = np.zeros(len(words.hashes) + 1, np.int32)
        # Runs that meet may share a first or a last word.
        np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
        np.add.at(cover, runs[:, 1], -1)
        text = np.searchsorted(words.first, runs[:, 0], "right") - 1
        fields = [pa.array(runs[:, 0] - words.first[text]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])]
        listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        yield pa.record_batch([listed, _without(words, np.cumsum(cover[:-1]) > 0).cast(pa.string())], names=["runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of each whole text, and the text with each run cut to its first period.

    `docs` has doc_id and text; other columns are ignored.  One row per input
    row: doc_id, runs (start and length in words, smallest period) by start and
    then period, and collapsed, the remaining words joined by one space.  A run
    is as long as it can be, with at least `LEAST_WORDS` words and
    `LEAST_PERIODS` periods.  NULL and empty texts have no runs and collapse to
    the empty text; repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for found in _search(batch.column(1)):
                yield pa.record_batch([batch.column(0).slice(row, found.num_rows), *found.columns], names=["doc_id", "runs", "collapsed"])
                row += found.num_rows

    kind = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, kind)


def describe_runs(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the collapsed text, for each document.

    The longest run is the first of the greatest length, the one of the smaller
    period where two start together; its columns are NULL without a run.
    exponent_milli is its length in thousandths of a period, rounded down.
    runs_sha256 is taken over a line `start,length,period` for each run.
    """
    found = find_runs(docs)
    rank = lambda r: F.struct(r["length"], -r["start"], -r["period"], r["start"].alias("at"), r["period"].alias("of"))
    best = F.array_max(F.transform("runs", rank))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
    return rows.select("doc_id", "n_runs", F.col("best.at").alias("start"), F.col("best.length").alias("length"), F.col("best.of").alias("period"),
                       F.floor(F.col("best.length") * 1000 / F.col("best.of")).cast("long").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
