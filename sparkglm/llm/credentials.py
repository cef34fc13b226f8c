"""Secrets in documents, told apart by how many hold them.

Secrets are found by their form and counted over the whole corpus.  A credential
that several owners wrote down in different texts is a copied example; one that
a single owner holds looks live.  Copies of one text are counted once, since a
live key spreads with a document that is copied.  All secrets are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkglm.llm.spans import describe_spans, find_spans

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Forms that count as secrets wherever they stand.  Runs that are too short can
#: not match later either, so the least length is part of the last two patterns.
BASE = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"(?<![0-9a-f])[0-9a-f]{24,}"}
#: Forms of well-known services.
ISSUED = {
    "issued": r"(?<![A-Za-z0-9_])(?:gh[opsru]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{20,}|AIza[A-Za-z0-9_-]{35}|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,})",
}

#: A secret is an example from this many owners and different texts on.
EXAMPLE_OWNERS = 3


def find_credentials(docs: DataFrame) -> DataFrame:
    """Secrets of all documents with their spread over the corpus.

    `docs` has doc_id, text, owner and repository; other columns are ignored.
    Returns one row per span: doc_id, text_hash, kind, start, end, secret_sha256,
    n_owners, n_repositories, n_texts (different texts that hold the secret) and
    standing, which is example or live.  NULL owners count as one unknown owner.
    Secrets themselves are not returned.
    """
    spans = find_spans(docs.select("doc_id", "text"), BASE | ISSUED)
    secret = F.when(F.col("kind") == "assign", F.regexp_extract("value", ASSIGN, 1)).otherwise(F.col("value"))
    spans = spans.withColumn("secret", secret).where("kind <> 'assign' or char_length(secret) >= 6")
    spans = spans.select("doc_id", "text_hash", "kind", "start", "end", F.sha2(F.col("secret").cast("binary"), 256).alias("secret_sha256"))
    holders = docs.select(F.col("doc_id").alias("of"), F.xxhash64("text").alias("of_text"), F.coalesce("owner", F.lit("")).alias("owner"), F.coalesce("repository", F.lit("")).alias("repository"))
    held = spans.join(holders, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")))
    spread = held.groupBy("secret_sha256").agg(F.count_distinct("owner").alias("n_owners"), F.count_distinct("repository").alias("n_repositories"))
    # One owner stands for each text, so that copies of it elsewhere add none.
    writers = held.groupBy("secret_sha256", "text_hash").agg(F.min("owner").alias("writer")).groupBy("secret_sha256").agg(F.count("*").alias("n_texts"), F.count_distinct("writer").alias("n_writers"))
    standing = F.when(F.col("n_writers") >= EXAMPLE_OWNERS, "example").otherwise("live")
    return spans.join(spread, "secret_sha256").join(writers.withColumn("standing", standing).drop("n_writers"), "secret_sha256")


def credentials_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document, how many owners and repositories hold each, and whether it looks live.

    The documents name no repository, so a source counts as an owner and its
    documents of one language as a repository.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("source").alias("owner"), F.concat_ws("/", "source", "lang").alias("repository"))
    spans = find_credentials(docs)
    return describe_spans(spans, docs, list(BASE), ["start", "rank"], ["n_owners", "n_repositories", "standing"])
