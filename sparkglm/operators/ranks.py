"""Ranks, hash-based uniforms and sampling without single-task windows.

A window with no (or a very coarse) partition key sorts a whole group in one
task.  `rank_rows` instead splits each group into buckets whose order is
known in advance, numbers rows inside each bucket and adds the bucket's
offset, so no task ever holds more than about `rows_per_bucket` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.special import norm_ppf
from .grouped import durable

_TWO53 = float(2**53)


def hash_uniform(seed: int, *cols, salt: str = "") -> Column:
    """Uniform on (0, 1) from a 64-bit hash of the seed and key columns.

    The same seed and key give the same draw whatever the partitioning.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") + 0.5) / _TWO53


def hash_normal(seed: int, *cols, salt: str = "normal") -> Column:
    """Standard normal draw from a hashed uniform (inverse distribution function)."""
    return norm_ppf(hash_uniform(seed, *cols, salt=salt))


def rank_rows(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    rank_col: str = "rank",
    uniform: Column | None = None,
    rows_per_bucket: int = 2_000_000,
) -> DataFrame:
    """1-based row number within `keys` by ascending `order`, computed bucket by bucket.

    If `uniform` is given it must be the first sort key and lie in (0, 1): a
    group of n rows is cut into ceil(n / rows_per_bucket) equal-width slices
    of it.  Otherwise buckets are ranges of the whole sort key, so rows that tie
    on its first columns, or on all of them, are still spread over tasks.
    """
    if uniform is not None:
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_gn")) if keys else df.agg(F.count(F.lit(1)).alias("_gn"))
        nb = F.greatest(F.lit(1), F.ceil(F.col("_gn") / float(rows_per_bucket))).cast("long")
        sized = counts.select(*keys, nb.alias("_nb"))
        withb = df.join(sized, keys) if keys else df.crossJoin(F.broadcast(sized))
        withb = withb.withColumn("_bucket", F.least(F.floor(uniform * F.col("_nb")), F.col("_nb") - 1).cast("long")).drop("_nb")
    else:
        total = df.count()
        if total <= rows_per_bucket:
            withb = df.withColumn("_bucket", F.lit(0).cast("long"))
        else:
            # Written, because ranges found again could differ and rows would change their bucket.
            ranges = df.withColumn("_tie", F.rand(1)).repartitionByRange(math.ceil(total / rows_per_bucket), *keys, *order, "_tie")
            withb = durable(ranges.drop("_tie").withColumn("_bucket", F.spark_partition_id().cast("long")))
    per_bucket = withb.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w_off = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_bucket", F.coalesce(F.sum("_bn").over(w_off), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    ranked = withb.withColumn("_rn", F.row_number().over(w))
    return ranked.join(offsets, [*keys, "_bucket"]).withColumn(rank_col, (F.col("_rn") + F.col("_off")).cast("long")).drop(
        "_rn", "_off", "_bucket"
    )


def cumulative_sums(
    df: DataFrame,
    order_col: str,
    sum_cols: list[str],
    prefix: str = "cum_",
    rows_per_bucket: int = 2_000_000,
) -> DataFrame:
    """Running totals of `sum_cols` over all rows with order_col <= this row's.

    Rows are cut into buckets at approximate quantiles of `order_col` (equal
    values share a bucket), each bucket gets the totals of the buckets before
    it, and a window sums within the bucket only; RANGE framing makes tied
    values share the inclusive total.
    """
    n = df.count()
    nb = max(1, -(-n // rows_per_bucket))
    if nb == 1:
        withb = df.withColumn("_bucket", F.lit(0).cast("long"))
    else:
        probs = [i / nb for i in range(1, nb)]
        bounds = df.agg(F.percentile_approx(order_col, probs, 10_000).alias("b")).collect()[0]["b"]
        arr = F.array(*[F.lit(float(b)) for b in bounds])
        withb = df.withColumn("_bucket", F.size(F.filter(arr, lambda b: b < F.col(order_col))).cast("long"))
    tot = withb.groupBy("_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_off = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: a tiny table even at full scale.
    offs = tot.select("_bucket", *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    w = Window.partitionBy("_bucket").orderBy(order_col).rangeBetween(Window.unboundedPreceding, 0)
    out = withb.join(F.broadcast(offs), "_bucket")
    for c in sum_cols:
        out = out.withColumn(f"{prefix}{c}", F.sum(c).over(w) + F.col(f"_o_{c}"))
    return out.drop("_bucket", *[f"_o_{c}" for c in sum_cols])
