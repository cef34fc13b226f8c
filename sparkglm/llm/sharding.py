"""Uniform shuffle of a table into shards of exact size.

Rows lie in cells by a hash of their content.  A matrix with the number of rows
that each cell sends to each shard is drawn from the multivariate
hypergeometric distribution, which is the law of these numbers in a uniform
shuffle.  Rows are permuted within their cell, sent as the matrix says, and
permuted again within their shard.  No task ever holds more than a cell or a
range of a shard, and the driver handles one row of numbers per cell.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

#: Rows that a cell holds on average.
CELL_ROWS = 100_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Number of good items among those drawn without replacement, for populations of any size.

    Inverts the distribution function, built outwards from the mode; what lies
    40 standard deviations away has no weight in double precision.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    reach = 10 + math.ceil(40 * math.sqrt(drawn * (good / total) * (bad / total) * max(total - drawn, 1) / max(total - 1, 1)))
    low, high = max(low, mode - reach), min(high, mode + reach)
    x = np.arange(low, high, dtype=np.float64)
    ratio = np.log(good - x) + np.log(drawn - x) - np.log(x + 1) - np.log(bad - drawn + x + 1)
    weight = np.concatenate([[0.0], np.cumsum(ratio)])
    share = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(share, rng.random() * share[-1], "right"))


def communication_matrix(cells: list[int], shards: list[int], seed: int) -> np.ndarray:
    """How many rows each cell sends to each shard in a uniform shuffle with these totals."""
    rng = np.random.default_rng(seed)
    room = list(shards)
    matrix = np.zeros((len(cells), len(shards)), np.int64)
    for c, rows in enumerate(cells):
        for s in range(len(shards)):
            matrix[c, s] = n = hypergeometric(rng, room[s], sum(room[s + 1 :]), rows) if rows else 0
            rows -= n
        for s in range(len(shards)):
            room[s] -= int(matrix[c, s])
    return matrix


def shard_rows(rows: DataFrame, n_shards: int, seed: int = 1) -> DataFrame:
    """The same rows with shard, 0 to n_shards - 1, and slot, counted from 0 without gaps in each shard.

    Every arrangement of the rows is equally likely, and the sizes of two shards
    differ by one row at most.  The result depends on the rows' content and the
    seed, not on how Spark holds them, so a task that runs again sends the same
    rows to the same places; rows equal in all columns can stand for each other.
    Any column may hold NULL.  Existing columns named shard or slot are replaced.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    kept = F.struct(*[F.col(f"`{c}`") for c in columns])
    n = rows.count()
    n_cells = max(1, -(-n // CELL_ROWS))
    hashed = rows.select(kept.alias("row")).withColumn("content", F.xxhash64("row")).withColumn("cell", F.pmod(F.xxhash64("content", F.lit(seed)), F.lit(n_cells)).cast("int"))
    counts = dict(hashed.groupBy("cell").count().collect())
    sizes = [n // n_shards + (s < n % n_shards) for s in range(n_shards)]
    matrix = communication_matrix([counts.get(c, 0) for c in range(n_cells)], sizes, seed)
    ends = [(c, [int(e) for e in np.cumsum(line)]) for c, line in enumerate(matrix)]
    ends = rows.sparkSession.createDataFrame(ends, "cell int, ends array<long>")
    within = Window.partitionBy("cell").orderBy(F.xxhash64("content", F.lit(seed + 1)), "content")
    sent = hashed.withColumn("rank", F.row_number().over(within)).join(ends, "cell")
    sent = sent.withColumn("shard", F.size(F.filter("ends", lambda e: e < F.col("rank"))))
    # The second permutation sorts each shard by a new hash, in as many ranges as there are cells.
    sent = sent.select("row", "content", "shard", F.xxhash64("content", "rank", F.lit(seed + 2)).alias("order")).withColumn("range", F.pmod(F.shiftrightunsigned("order", 32), F.lit(n_cells)).cast("int"))
    filled = sent.groupBy("shard", "range").count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    filled = filled.select("shard", "range", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "range").orderBy("order", "content"))
    return sent.withColumn("place", place).join(filled, ["shard", "range"]).select("row.*", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))


def sharding_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document in 16 shuffled shards with equal numbers of rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    text = F.coalesce("text", F.lit("")).cast("binary")
    placed = shard_rows(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
