"""Vectorised word splitting and hashing of Arrow text batches.

A word is a run of bytes other than the space and the control characters tab
to carriage return, so any non-ASCII character belongs to a word.  Word
hashes are 64-bit polynomials over a random byte table: equal words have equal
hashes, and different words collide with probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once.  Longer texts are cut between words, never inside one.
PIECE_BYTES = 1 << 18
#: Texts handled at once, so that a text's number fits 16 bits.
MOST_TEXTS = 1 << 15

WORD_SEPARATORS = np.zeros(256, bool)
WORD_SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LINE_SEPARATORS = np.zeros(256, bool)
LINE_SEPARATORS[0x0A] = True
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, without a running total as wide as the values."""
    sums = np.zeros(len(first) - 1, np.int64)
    filled = first[1:] > first[:-1]
    if filled.any():
        sums[filled] = np.add.reduceat(values[: first[-1]], first[:-1][filled], dtype=np.int64)
    return sums


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, PIECE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def run_hash(words: np.ndarray) -> np.uint64:
    """Hash of a sequence of word hashes, as `WordBatch.windows` gives it for a run of these words."""
    up, _ = _power_tables(len(words))
    return mix(np.array([np.sum(words * up[: len(words)], dtype=np.uint64)]))[0]


class WordBatch:
    """Words of several texts in order.

    `hashes` holds one value per word; the words of text i are those from
    `first[i]` to `first[i + 1]`.  `starts` and `ends` are byte positions in `data`.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, separators: np.ndarray = WORD_SEPARATORS):
        self.data, self.offsets = data, offsets
        starts, ends, hashes = [], [], []
        table = _BYTE_FOLDED if fold_case else _BYTE
        at, stop = 0, len(data)
        text_start = np.zeros(stop + 1, bool)
        text_start[offsets] = True
        while at < stop:
            cut = min(stop, at + PIECE_BYTES)
            while cut < stop and not (separators[data[cut]] or text_start[cut]):
                ahead = data[cut : cut + PIECE_BYTES]
                breaks = np.flatnonzero(separators[ahead] | text_start[cut : cut + len(ahead)])
                cut += int(breaks[0]) if len(breaks) else len(ahead)
            piece = data[at:cut]
            inside = ~separators[piece]
            opens = inside.copy()
            opens[1:] &= ~inside[:-1] | text_start[at + 1 : cut]
            closes = inside.copy()
            closes[:-1] &= ~inside[1:] | text_start[at + 1 : cut]
            begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            up, down = _power_tables(len(piece) + 1)
            total = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(table[piece] * up[: len(piece)], out=total[1:])
            hashes.append(mix((total[end] - total[begin]) * down[begin]))
            starts.append(begin + at)
            ends.append(end + at)
            at = cut
        none = np.zeros(0, np.int64)
        self.starts = np.concatenate(starts or [none])
        self.ends = np.concatenate(ends or [none])
        self.hashes = np.concatenate(hashes or [none.astype(np.uint64)])
        self.first = np.searchsorted(self.starts, offsets)
        self._totals: dict[bool, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of_word(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words within one text, and the index of each run's first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        left = np.repeat(self.first[1:], np.diff(self.first))[:n] - np.arange(n)
        at = np.flatnonzero(left >= size)
        return self.runs(at, at + size), at

    def runs(self, starts: np.ndarray, ends: np.ndarray, second: bool = False) -> np.ndarray:
        """Hashes of the word sequences from each start to each end, or a second, independent hash of each."""
        up, down = _power_tables(len(self.hashes) + 1)
        if second not in self._totals:
            words = mix(~self.hashes) if second else self.hashes
            self._totals[second] = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(words * up[: len(words)], out=self._totals[second][1:])
        total = self._totals[second]
        return mix((total[ends] - total[starts]) * down[starts])


def text_batches(texts: pa.Array, max_bytes: int = 4 * PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of limited size.

    Yields the first row, the UTF-8 bytes and the row offsets within them.
    NULL counts as the empty text; a text over the limit comes alone and whole.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        last = min(last, len(texts), row + MOST_TEXTS)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def word_batches(texts: pa.Array, fold_case: bool = False) -> Iterator[tuple[int, WordBatch]]:
    """`WordBatch`es of a string column with the row each one starts at."""
    for row, data, offsets in text_batches(texts):
        yield row, WordBatch(data, offsets, fold_case)


def list_rows(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One list per row holding its part of an array; row i has values from first[i] to first[i + 1]."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts of (doc_id, text) rows, to halve what a shuffle moves; NULL counts as empty."""
    codec = pa.Codec("zstd", 1)
    for batch in batches:
        raw = (text.as_buffer() or b"" for text in batch.column(1))
        packed = [len(text).to_bytes(8, "little") + codec.compress(text, asbytes=True) for text in raw]
        yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], names=["doc_id", "packed"])


def unpack_texts(packed: pa.Array) -> pa.Array:
    """The texts that `pack_texts` compressed."""
    codec = pa.Codec("zstd")
    values = (value.as_py() for value in packed)
    return pa.array([codec.decompress(v[8:], int.from_bytes(v[:8], "little"), asbytes=True) for v in values], pa.large_binary()).cast(pa.large_string())
