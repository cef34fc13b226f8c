"""Personal data in documents: fixed forms, and identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers have a form of
their own.  They also seed a search for identifiers without one: the words next
to known entities are patterns, patterns are scored by how often they stand next
to known ones and instances by their patterns.  Likely instances count for their
other patterns in turn, until the scores settle; those between trusted patterns
are taken as new identifiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sparkglm.llm.spans import describe_spans, digits_of, find_spans
from sparkglm.llm.tables import durable

#: Each pattern finds what a plain search of the form would, but never reads a
#: run of characters twice: a match may start where the last one ended (\G) or
#: where the run starts.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # 13 to 19 digits in a run with single separators, no digit before or after.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,18}+(?![\x20-]?[0-9])",
    # 9 to 15 digits up to the last digit that phone punctuation connects.
    "phone": r"\+(?=[0-9])(?:[\x20().-]*+[0-9]){9,15}+(?![\x20().-]*+[0-9])",
}
#: What joins two letters or digits of one group.
_JOINT = r"(?:[_-]|\.(?=[\p{Ll}0-9]))"
#: A group with a digit, or a few letters that are no word.
_GROUP = r"(?:(?:[A-Z]{2,4}|[A-Za-z])(?![\p{L}0-9_-])|(?:\p{L}{1,33}+-?+)?+[0-9](?:-?+[\p{L}0-9]){0,33}+(?![\p{L}0-9]))"
#: Possible identifiers, 6 to 34 letters and digits: one group that is no plain
#: word, or several with single spaces between, of which one has a digit.  A short
#: word in front may belong to them or not, so both are tried.
CANDIDATES = {
    "identifier": rf"(?<![\p{{L}}0-9@.+-])(?<![\p{{L}}0-9]_)(?!\p{{L}}[\p{{Ll}}\p{{Lo}}\p{{M}}]*+(?!{_JOINT}?[\p{{L}}0-9]))[\p{{L}}0-9](?:{_JOINT}?+[\p{{L}}0-9]){{5,33}}+(?![\p{{L}}0-9@-])",
    "grouped": rf"(?<![\p{{L}}0-9@.+_-])(?=(?:[A-Za-z]{{1,4}}\x20){{0,3}}+[\p{{L}}-]{{0,34}}+[0-9]){_GROUP}(?:\x20{_GROUP}){{1,11}}+(?![\p{{L}}0-9@-])",
    "led": rf"(?<![\p{{L}}0-9@.+_-])[A-Za-z][a-z]{{1,3}}(?=\x20(?:[A-Za-z]{{1,4}}\x20){{0,3}}+[\p{{L}}-]{{0,34}}+[0-9])(?:\x20{_GROUP}){{1,11}}+(?![\p{{L}}0-9@-])",
}
#: Least number of different instances that a pattern has seen; least score of an
#: instance that counts for its patterns, and of one that is taken.
SUPPORT, LIKELY, TRUST = 5, 0.4, 0.6
#: Scores have settled when none moves by more than this.
SETTLED = 0.005


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(numbers, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _known(spans: DataFrame) -> DataFrame:
    """Without IP addresses that have a part over 255, card numbers with a wrong check digit and groups of another length."""
    up_to_255 = "^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    parts_fit = F.forall(F.split("value", r"\."), lambda part: part.rlike(up_to_255))
    valid = F.when(F.col("kind") == "ip", parts_fit).when(F.col("kind") == "card", passes_luhn(digits_of(F.col("value"))))
    valid = valid.when(F.col("kind").isin("grouped", "led"), F.char_length(F.regexp_replace("value", r"[^\p{L}0-9]", "")).between(6, 34)).otherwise(True)
    return spans.where(valid)


def _patterns(spans: DataFrame, *columns: str) -> DataFrame:
    """The word before and the word after each span."""
    word = lambda c, p: F.lower(F.regexp_extract(c, p, 1))
    before, after = word("before", r"([\p{L}]+)[^\p{L}]*$"), word("after", r"^[^\p{L}]*([\p{L}]+)")
    both = F.array(F.concat(F.lit("<"), before), F.concat(F.lit(">"), after))
    return spans.select(*columns, F.explode(both).alias("pattern")).where("char_length(pattern) > 1")


def discover(known: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate values that stand in the contexts of known entities.

    Both tables have value, before and after.  Known values score 1.  A pattern
    scores the mean of its instances, counting one more that scores 0 and those
    under `LIKELY` as 0; an instance scores the mean of its patterns, without
    those that no likely instance has reached yet.  Returns the values that reach
    `TRUST`.  Values with the same patterns score alike and are handled as one.
    """
    mark = lambda df, seed: _patterns(df, "value").withColumn("seed", F.lit(seed))
    links = mark(known, 1).unionByName(mark(candidates, 0)).groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    counts = links.groupBy("pattern").agg(F.count("*").alias("n"), F.sum("seed").alias("known")).where(f"n >= {SUPPORT}")
    worth = durable(counts.withColumn("worth", F.when(F.col("known") > 0, F.col("known") / (F.col("n") + 1))))
    values = links.where("seed = 0").join(worth.select("pattern"), "pattern").groupBy("value").agg(F.sort_array(F.collect_set("pattern")).alias("patterns"))
    values = durable(values.select("value", "patterns", F.xxhash64("patterns").alias("alike")))
    groups = values.groupBy("alike").agg(F.first("patterns").alias("patterns"), F.count("*").alias("many"))
    groups = durable(groups.select("alike", "many", F.explode("patterns").alias("pattern")))
    while True:
        scores = groups.join(worth, "pattern").groupBy("alike").agg(F.avg("worth").alias("score"))
        likely = groups.join(scores.where(F.col("score") >= LIKELY), "alike").groupBy("pattern").agg(F.sum(F.col("score") * F.col("many")).alias("found"))
        now = F.when(F.coalesce("worth", "found").isNotNull(), (F.col("known") + F.coalesce("found", F.lit(0.0))) / (F.col("n") + 1))
        # A pattern reached for the first time always calls for another round.
        moved = F.abs(now - F.coalesce("worth", F.lit(-1.0)))
        worth = durable(worth.join(likely, "pattern", "left").select("pattern", "n", "known", now.alias("worth"), moved.alias("moved")))
        if (worth.agg(F.max("moved")).first()[0] or 0) <= SETTLED:
            break
    scores = groups.join(worth, "pattern").groupBy("alike").agg(F.avg("worth").alias("score"))
    return values.join(scores.where(F.col("score") >= TRUST), "alike").select("value")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in whole texts.

    `docs` has doc_id and text; other columns are ignored.  Returns doc_id,
    text_hash, kind (email, ip, card, phone, identifier), start and end in code
    points.  Identifiers never overlap each other or the other kinds.  Plain words
    are never taken as identifiers.
    """
    spans = durable(_known(find_spans(docs.select("doc_id", "text"), BASE | CANDIDATES)))
    base = F.col("kind").isin(*BASE)
    known = spans.where(base)
    # A span of the other kinds that starts earlier and ends later, or starts inside, overlaps.
    by_start = Window.partitionBy("doc_id", "text_hash").orderBy("start", ~base)
    reach = F.max(F.when(base, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    coming = F.min(F.when(base, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    alone = (F.coalesce("reach", F.lit(0)) <= F.col("start")) & (F.coalesce("coming", F.col("end")) >= F.col("end"))
    free = spans.withColumn("reach", reach).withColumn("coming", coming).where(~base & alone)
    found = free.join(discover(known, free), "value")
    # Of overlapping identifiers the first and longest stays.
    longest = Window.partitionBy("doc_id", "text_hash").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("taken", F.coalesce(F.max("end").over(longest), F.lit(0))).where("taken <= start").withColumn("kind", F.lit("identifier"))
    columns = ["doc_id", "text_hash", "kind", "start", "end"]
    return known.select(*columns).unionByName(found.select(*columns))


def personal_data_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return describe_spans(find_personal_data(docs), docs, list(BASE), ["rank", "start"])
