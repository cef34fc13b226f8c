"""Mixing of sources to target weights by Pareto order sampling.

Each source gets a target in words.  Within a source long documents are worth
more copies than short ones, by a fixed power of their length.  The whole part
of a document's expected copies is certain; the rest is its probability to be
included once more.  Documents are ranked by their random odds over these odds
of inclusion, and the first ones whose words add up to what the target still
lacks are taken, which gives a sample of fixed size with unequal probabilities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sparkglm.llm.tables import durable

#: Most copies of a document, and so the largest target in sizes of the source.
MOST_COPIES = 3
#: Ranges of the sampling order that running sums of one source are cut into.
RANGES = 1024
#: A document of twice the length is worth 2 to this power as many copies.
LENGTH_POWER = 0.25
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Target of each source: all words shared out by weight, no more than `MOST_COPIES` times its size.

    `sizes` has one row per source with source and source_size; sources take the
    weights in turn, in code point order with NULL last.  What a source cannot
    take is shared among the others by weight.  The windows run over the list of
    sources, not over documents.
    """
    n = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    listed = sizes.select("*", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((n - 1) % len(weights) + 1).cast("int")).alias("weight"), (F.col("source_size") * MOST_COPIES).alias("most"))
    # Sources fill up in the order of most / weight; those before this one are full.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = lambda c: F.coalesce(F.sum(c).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) - before("most")) / (F.sum("weight").over(everything) - before("weight"))
    levels = listed.select("*", F.row_number().over(fill).alias("turn"), level.alias("level"))
    levels = levels.withColumn("open", F.col("level") * F.col("weight") <= F.col("most"))
    shared = F.min(F.when(F.col("open"), F.struct("turn", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least(F.col("most").cast("double"), F.coalesce(shared, F.lit(0.0)) * F.col("weight")).alias("target"))


def random_share(seed: int, *columns: str) -> Column:
    """A number between 0 and 1, exclusive, that depends on the row's values and the seed only."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _length_class(size: Column) -> Column:
    return F.floor(F.log2(F.greatest(size, F.lit(1)))).cast("int")


def _place(seed: int) -> Column:
    """Place of a document in the sampling order of its source, from 0 to 1."""
    drawn = random_share(seed, "doc_id", "size")
    odds = (drawn / (1 - drawn)) / (F.col("chance") / (1 - F.col("chance")))
    return F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(1.0)


def expected_copies(classes: DataFrame) -> DataFrame:
    """Add `expected` copies of a document to classes of equal length.

    `classes` has source, target, length (the class) and words, of all its
    documents.  Copies grow with length, stop at `MOST_COPIES`, and add up to the
    target.  There are few classes of a source, however many documents it has.
    """
    worth = F.pow(F.lit(2.0), F.col("length") * LENGTH_POWER)
    order = Window.partitionBy("source").orderBy(F.desc("length"))
    # The longest classes reach the most copies first; those before this one have them.
    full = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum(worth * F.col("words")).over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = classes.withColumn("level", F.when(left > 0, (F.col("target") - MOST_COPIES * full) / left)).withColumn("turn", F.row_number().over(order))
    free = F.when(F.col("level") * worth <= MOST_COPIES, F.struct("turn", "level"))
    shared = F.min(free).over(Window.partitionBy("source"))
    open_class = F.col("turn") >= F.col("shared.turn")
    expected = F.when(open_class, F.greatest(F.col("shared.level") * worth, F.lit(0.0))).when(F.col("target") > 0, float(MOST_COPIES)).otherwise(0.0)
    return levels.withColumn("shared", shared).withColumn("expected", expected).drop("level", "turn", "shared")


def plan_mix(docs: DataFrame, weights: list[float], seed: int = 1) -> DataFrame:
    """What to take from each source: one row per source and length class.

    Columns: source, length, source_size, target, whole (certain copies of a
    document), chance (of one more) and last, the place in the source's sampling
    order up to which documents are taken.  Words are summed by ranges of the
    order first, and only the range that holds the last document is sorted.
    """
    sized = durable(docs.select("doc_id", "source", _size().alias("size")).withColumn("length", _length_class(F.col("size"))))
    classes = sized.groupBy("source", "length").agg(F.sum("size").alias("words"))
    targets = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")), weights).withColumnRenamed("source", "of")
    plan = expected_copies(classes.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    plan = plan.withColumn("whole", F.floor(F.col("expected") + 1e-12).cast("int")).withColumn("chance", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0)))
    plan = durable(plan.withColumn("rest", F.sum(F.col("chance") * F.col("words")).over(Window.partitionBy("source"))))

    of = plan.select(F.col("source").alias("of"), F.col("length").alias("of_length"), "chance", "rest")
    rows = sized.where("size > 0").join(of, F.col("source").eqNullSafe(F.col("of")) & (F.col("length") == F.col("of_length"))).where("chance > 0").withColumn("place", _place(seed))
    rows = rows.withColumn("range", F.least(F.floor(F.col("place") * RANGES), F.lit(RANGES - 1)))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("words"), F.max("place").alias("end"), F.first("rest").alias("rest"))
    sums = sums.withColumn("earlier", F.coalesce(F.sum("words").over(earlier), F.lit(0))).withColumn("before", F.max("end").over(earlier))
    full = sums.where("earlier <= rest and rest < earlier + words").select(F.col("source").alias("in_source"), F.col("range").alias("in_range"), "earlier", "before")
    inner = rows.join(full, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("range") == F.col("in_range")))
    order = Window.partitionBy("source").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("earlier") + F.sum("size").over(order) - F.col("size") / 2
    last = inner.withColumn("taken", middle <= F.col("rest")).groupBy(F.col("source").alias("of")).agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("place"))), F.first("before"), F.lit(-1.0)).alias("last"))
    return plan.join(last, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "length", "source_size", "target", "whole", "chance", F.coalesce("last", F.lit(-1.0)).alias("last"))


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 1) -> DataFrame:
    """Each row of `docs` as `row`, with size in words, source_size, target and copies, the times that the mix takes it.

    The seed must be that of the plan.
    """
    plan = durable(plan.withColumnRenamed("source", "of").withColumnRenamed("length", "of_length"))
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", _size().alias("size"))
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (_length_class(F.col("size")) == F.col("of_length")))
    return rows.select("row", "size", "source_size", "target", (F.col("whole") + ((F.col("size") > 0) & (_place(seed) <= F.col("last"))).cast("int")).alias("copies"))


def mix_sources(docs: DataFrame, weights: list[float], seed: int = 1) -> DataFrame:
    """Copies of each document in a mix of all sources by weight.

    `docs` has doc_id, source and text.  Returns its rows and columns with size
    (words), source_size, target (words, of its source) and copies, 0 to
    `MOST_COPIES`; existing columns of these names are replaced.  The words taken
    from a source differ from its target by half a document at most.  NULL is a
    source of its own; texts without words have size 0 and come as often as is
    certain for one-word texts of their source.  Rows equal in doc_id and size
    are taken or left together.
    """
    added = ["size", "source_size", "target", "copies"]
    return with_copies(docs, plan_mix(docs, weights, seed), seed).select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)


def take_mix(docs: DataFrame, weights: list[float], seed: int = 1) -> DataFrame:
    """The mix itself: the rows of `docs`, unchanged, each as often as the mix takes it."""
    taken = with_copies(docs, plan_mix(docs, weights, seed), seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixing_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes from each document."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"), [1, 2, 3])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
