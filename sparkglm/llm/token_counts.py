"""Token counts of documents by byte-pair merging.

Only the number of tokens is computed.  A word starts as one symbol per byte;
the adjacent pair of lowest rank merges until no known pair is left, and the
count is the number of initial symbols less the number of merges.  Pairs wait in
a heap and symbols form a linked list, so a word of n bytes takes n log n steps
however long it is.  Counts of recent words are remembered in each worker.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Words whose counts a worker remembers, and the longest of them in bytes.
REMEMBERED = 1 << 19
REMEMBERED_BYTES = 64
#: Unicode white space, spelt out because pattern libraries differ in it.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left when the lowest-ranked adjacent pair merges again and again."""
    n = left = len(symbols)
    symbols = list(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i) for i in range(n - 1) if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapify(heap)
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        if j >= n or symbols[i] is None or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two has merged with another neighbour since
        symbols[i] += symbols[j]
        symbols[j] = None
        after[i] = k = after[j]
        left -= 1
        if k < n:
            before[k] = i
            if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                heappush(heap, (rank, i))
        h = before[i]
        if h >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
            heappush(heap, (rank, h))
    return left


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordCounts(dict):
    """Tokens of a word, computed on first use."""

    def __init__(self, ranks: dict[tuple[str, str], int], word_end: str):
        self.ranks, self.word_end, self.letters = ranks, word_end, byte_letters()

    def __missing__(self, word: str) -> int:
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.word_end
        count = count_merged(symbols, self.ranks)
        if len(symbols) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count


class Counter:
    """Counts tokens as a vocabulary file of lower-cased words with end marks defines them."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
        split, letters = spec["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or letters["type"] != "ByteLevel" or spec["model"]["type"] != "BPE":
            raise ValueError("the vocabulary file describes another kind of tokenizer")
        self.words = regex.compile(split["pattern"]["Regex"].replace("[^\\s", f"[^{WHITE_SPACE}"))
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True)))
        merges = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"])
        self.counts = WordCounts({pair: rank for rank, pair in enumerate(merges)}, spec["model"]["end_of_word_suffix"] or "")

    def __call__(self, text: str) -> int:
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            # A capital sigma is lower-cased alike wherever it stands in a word.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(map(self.counts.__getitem__, self.words.findall(part)))
        return total


_counters: dict[int, Counter] = {}


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """UTF-8 bytes and tokens of each whole text.

    `docs` has doc_id and text; other columns are ignored.  `vocabulary` is the
    path of a tokenizer file that the driver can read; its content, of fixed
    size, is sent to the workers.  Returns doc_id, n_bytes and n_tokens, one row
    per input row.  NULL and empty texts have none of either.  Special strings
    inside a text count as one token each; none are added.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _counters:
            _counters[key] = Counter(definition.value)
        count = _counters[key]
        for batch in batches:
            counts = np.fromiter((count(t) if (t := text.as_py()) else 0 for text in batch.column(1)), np.int64, batch.num_rows)
            yield pa.record_batch({"doc_id": batch.column(0), "n_bytes": batch.column(2), "n_tokens": counts})

    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def token_counts_query(spark: SparkSession, sf_dir: str, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document and whether they exceed a context length."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
