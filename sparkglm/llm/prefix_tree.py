"""Shared openings of conversations as a tree, with what a cache of them would save.

A node is a distinct sequence of first turns.  Spark's ROLLUP over positional
columns of turn ids groups conversations by all their prefixes at once.  A
conversation longer than the columns goes on in further rows, each keyed by the
digest of the turns before it, so its length has no limit and one ROLLUP
serves all rows.

Nodes are named by their smallest member and their depth.  The nodes of one
smallest member form a chain down to the end of that conversation, and every
chain but the first hangs on a node of another one.  Totals below a node are
then sums over its members' chains, less the part of its own chain above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from sparkglm.llm.tables import durable

#: Turns in one row of the ROLLUP.
BLOCK = 8
TURNS = [f"t{i}" for i in range(BLOCK)]
#: Parents with more than this share of all nodes as children are joined by broadcast; there are at most as many as its inverse.
CROWDED = 1e-5
#: Key of the root, which no turns come before.
ROOT = b""
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def _digest(data: Column) -> Column:
    return F.unhex(F.md5(data))


def _turn_id(role: Column, text: Column) -> Column:
    """Digest of a turn followed by the length of its text in code points, 20 bytes."""
    said = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(_digest(said.cast("binary")), F.unhex(F.lpad(F.hex(F.char_length(text)), 8, "0")))


def _text_length(turn_id: Column) -> Column:
    return F.coalesce(F.conv(F.hex(F.substring(turn_id, 17, 4)), 16, 10).cast("long"), F.lit(0))


def _joined(start: Column, turns: Column) -> Column:
    return F.aggregate(turns, start, lambda data, turn: F.concat(data, turn))


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and the ids of its turns in order; texts stay where they are."""
    none = F.lit(None).cast("binary")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), _turn_id(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("id"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast("long").alias("turn"), none.alias("id")))
    listed = F.sort_array(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("turn", "id"))))
    return rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.transform(listed, lambda t: t["id"]).alias("turns"))


def _blocks(sequences: DataFrame) -> DataFrame:
    """One row for every `BLOCK` turns of a sequence, at least one, with the digest of the turns before them."""
    part = lambda b: F.slice("turns", b * BLOCK + 1, F.lit(BLOCK))
    n = F.greatest(F.ceil(F.size("turns") / BLOCK).cast("int"), F.lit(1))
    before = F.aggregate(F.sequence(F.lit(0), n - 1), F.array(F.lit(ROOT)), lambda keys, b: F.concat(keys, F.array(_digest(_joined(F.element_at(keys, -1), part(b))))))
    rows = sequences.select("*", F.posexplode(F.slice(before, F.lit(1), n)).alias("block", "before"))
    return rows.select(*[c for c in sequences.columns if c != "turns"], "block", "before", *[F.get("turns", F.col("block") * BLOCK + i).alias(t) for i, t in enumerate(TURNS)])


def _prefixes(blocks: DataFrame, totals: dict[str, str]) -> DataFrame:
    """Every prefix of the sequences with its smallest member conv_id, its depth and sums over its members."""
    sums = ", ".join(f"{expression} AS {name}" for name, expression in totals.items())
    groups = blocks.sparkSession.sql(
        f"""SELECT block, before, {', '.join(TURNS)}, {BLOCK} - bit_count(grouping_id()) AS filled, min(first) AS conv_id, {sums}
        FROM {{blocks}} GROUP BY block, before, ROLLUP ({', '.join(TURNS)})""", blocks=blocks)
    # Rolled-up rows of later blocks repeat the node before them, and empty columns are no turns.
    groups = groups.withColumn("last", F.get(F.array(*TURNS), F.col("filled") - 1))
    return groups.where("last is not null or (block = 0 and filled = 0)").withColumn("depth", (F.col("block") * BLOCK + F.col("filled")).cast("long"))


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the conv_ids of equal keys that follow each other within a batch."""
    for batch in batches:
        if batch.num_rows:
            key = batch.column("key")
            change = np.flatnonzero(pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)) + 1
            start = np.concatenate([[0], change])
            lists = pa.ListArray.from_arrays(pa.array(np.append(start, batch.num_rows).astype(np.int32)), batch.column("conv_id").cast(pa.string()))
            yield pa.record_batch([key.take(pa.array(start)), batch.column("conv_id").take(pa.array(start)), pc.binary_join(lists, ",")], names=["key", "at", "ids"])


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined lists of each key, one piece at a time."""
    key, digest = None, None
    for batch in batches:
        done = []
        for new, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if new == key:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((key, digest.hexdigest()))
            key, digest = new, hashlib.sha256(ids.encode())
        yield pa.record_batch([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["key", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ascending conv_ids of each key, joined by commas.

    `ends` has key and conv_id.  Sorted ranges of all rows are joined into text
    first, so a key with very many rows is spread over tasks, and the digest
    then reads a few long pieces without holding them together.
    """
    pieces = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_id_lists, "key binary, at long, ids string")
    return pieces.repartition("key").sortWithinPartitions("key", "at").mapInArrow(_list_digests, "key binary, ends_sha256 string")


def _with_parents(tops: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """Add to the first node of each chain the smallest member of its parent."""
    counted = tops.groupBy("above").agg(F.count("*").alias("n"))
    parents = nodes.select(F.col("key").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    crowded = F.broadcast(counted.where(F.col("n") > total * CROWDED).join(parents, "above").select("above", "parent_conv_id"))
    return tops.join(crowded, "above").unionByName(tops.join(crowded, "above", "left_anti").join(parents, "above"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of shared openings of conversations, one row per node.

    `turns` has conv_id, turn, role and text; a NULL role or text counts as
    empty.  Turns are ordered by number, NULL first; turns with equal numbers
    come in an order that depends on their content only, and repeated rows are
    repeated turns.  Rows without conv_id belong to no conversation.
    `conversations` may name further conv_ids, which count even without turns.

    Columns: conv_id, the smallest member; depth; parent_conv_id, the parent's
    conv_id, NULL at the root; n_convs, conversations that begin with the node;
    n_children; n_leaves, childless nodes in its subtree, itself included;
    saved_tokens, the code points that need no second reading if every node of
    the subtree is read once; ends_sha256, a digest of the conversations that end here.
    Without conversations there is no node.
    """
    said = durable(turn_sequences(turns, conversations))
    sequences = said.groupBy("turns").agg(F.min("conv_id").alias("first"), F.count("*").alias("n"))
    blocks = durable(_blocks(sequences))

    start = F.when(F.col("filled") > 0, _digest(F.concat("before", *[F.coalesce(t, F.lit(ROOT)) for t in TURNS]))).otherwise(F.col("before"))
    above = [F.when(F.col("filled") > i + 1, F.col(t)).otherwise(F.lit(ROOT)) for i, t in enumerate(TURNS)]
    above = F.when(F.col("filled") > 1, _digest(F.concat("before", *above))).when(F.col("filled") == 1, F.col("before"))
    found = _prefixes(blocks, {"n_convs": "sum(n)"})
    nodes = durable(found.select("conv_id", "depth", "n_convs", start.alias("key"), above.alias("above"), ((F.col("n_convs") - 1) * _text_length(F.col("last"))).alias("saved")))

    chain = Window.partitionBy("conv_id").orderBy("depth")
    placed = nodes.select("*", F.coalesce(F.sum("saved").over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("saved_above"),
                          (F.row_number().over(chain) == 1).alias("top"), F.lead("depth").over(chain).isNotNull().cast("long").alias("goes_on"))
    hanging = placed.where("top and depth > 0")
    branches = hanging.groupBy(F.col("above").alias("key")).agg(F.count("*").alias("branches"))
    parents = _with_parents(hanging.select("above", F.col("conv_id").alias("chain")), nodes, nodes.count()).select("chain", "parent_conv_id")
    ends = end_digests(said.select("conv_id", _end_key().alias("key")))
    placed = placed.join(branches, "key", "left").join(ends, "key", "left").withColumn("n_children", F.col("goes_on") + F.coalesce("branches", F.lit(0)))
    placed = durable(placed.join(parents, F.col("conv_id") == F.col("chain"), "left"))

    chains = placed.groupBy(F.col("conv_id").alias("first")).agg(F.sum("saved").alias("chain_saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("chain_leaves"))
    below = _prefixes(blocks.join(chains, "first", "left"), {"saved_below": "coalesce(sum(chain_saved), 0)", "n_leaves": "coalesce(sum(chain_leaves), 0)"})
    whole = placed.join(below.select("conv_id", "depth", "saved_below", "n_leaves"), ["conv_id", "depth"])
    parent = F.when(F.col("depth") > 0, F.when(F.col("top"), F.col("parent_conv_id")).otherwise(F.col("conv_id")))
    return whole.select("conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", (F.col("saved_below") - F.col("saved_above")).alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))


def _end_key() -> Column:
    """Key of the node that a whole sequence of turns ends at."""
    n = F.size("turns")
    blocks = F.sequence(F.lit(0), F.greatest(F.ceil(n / BLOCK).cast("int"), F.lit(1)) - 1)
    return F.when(n > 0, F.aggregate(blocks, F.lit(ROOT), lambda key, b: _digest(_joined(key, F.slice("turns", b * BLOCK + 1, F.lit(BLOCK)))))).otherwise(F.lit(ROOT))
