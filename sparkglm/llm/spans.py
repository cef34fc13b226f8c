"""Positions of pattern matches in texts, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Characters of surrounding text kept with a match.
CONTEXT = 60


def find_spans(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Leftmost non-overlapping matches of each pattern in whole texts.

    `docs` has doc_id and text.  Returns doc_id, text_hash, kind, start and end
    in code points (end exclusive), value, and the text just before and after.
    Matches are told apart by doc_id and text, so equal rows give one set of
    spans.  A text is cut at its matches, and the lengths of the parts add up
    to positions; only texts with a match leave their task, without the parts.
    """
    tried = [F.when(F.col("text").rlike(p), F.struct(F.lit(k).alias("kind"), F.lit(p).alias("pattern"))) for k, p in patterns.items()]
    hits = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.explode(F.array_compact(F.array(*tried))).alias("hit"))
    cut = F.arrays_zip(F.split("text", F.col("hit.pattern"), -1).alias("part"), F.regexp_extract_all("text", F.col("hit.pattern"), F.lit(0)).alias("value"))
    rows = hits.select("doc_id", "text_hash", "hit.kind", F.posexplode(cut).alias("n", "cut"))
    rows = rows.select("doc_id", "text_hash", "kind", "n", "cut.value", F.char_length("cut.part").alias("gap"),
                       F.right("cut.part", F.lit(CONTEXT)).alias("before"), F.left("cut.part", F.lit(CONTEXT)).alias("after")).distinct()
    order = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("n")
    end = F.sum(F.col("gap") + F.coalesce(F.char_length("value"), F.lit(0))).over(order)
    placed = rows.select("doc_id", "text_hash", "kind", "value", end.cast("int").alias("end"), "before", F.lead("after").over(order).alias("after"))
    return placed.where("value is not null").withColumn("start", F.col("end") - F.char_length("value"))


def describe_spans(spans: DataFrame, docs: DataFrame, kinds: list[str], order: list[str], details: list[str] | None = None) -> DataFrame:
    """One row per document with the number of spans of each kind and the spans in text form.

    `kinds` lists the base kinds; `order` the fields of a span, start and rank of
    its kind, to sort by.  Columns: doc_id, n_<kind>, base_sha256 over the base
    spans and spans with all of them, written kind:start:end and joined by commas.
    Each column of `spans` named in `details` follows, joined in the same order.
    """
    details = details or []
    rank = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    ranked = spans.withColumn("rank", F.when(rank > 0, rank).otherwise(len(kinds) + 1))
    span = F.struct(*order, "end", F.concat_ws(":", "kind", "start", "end").alias("said"), (F.col("rank") <= len(kinds)).alias("base"), *details)
    found = ranked.groupBy("doc_id", "text_hash").agg(*[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in kinds], F.sort_array(F.collect_list(span)).alias("all"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: s["said"]), ",")
    found = found.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"), *[f"n_{k}" for k in kinds], joined(F.filter("all", lambda s: s["base"])).alias("base"), joined("all").alias("spans"),
                         *[F.array_join(F.col(f"all.{d}").cast("array<string>"), ",").alias(d) for d in details])
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    whole = keys.join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")), "left")
    text = lambda c: F.coalesce(c, F.lit(""))
    return whole.select("doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in kinds], F.sha2(text("base").cast("binary"), 256).alias("base_sha256"), text("spans").alias("spans"), *[text(d).alias(d) for d in details])


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")
