"""From raw documents to shuffled shards of training text.

Each stage takes the documents that the one before it left, written as Parquet
and read again, and its decisions take effect on the rows.  Further columns pass
through unchanged, whatever their names.  An empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sparkglm.llm.decontamination import without_benchmark
from sparkglm.llm.mixing import take_mix
from sparkglm.llm.near_copies import near_copy_groups
from sparkglm.llm.quality import keep_good, train
from sparkglm.llm.sharding import shard_rows
from sparkglm.sources.storage import shared_folder

#: Weights that sources take in turn, and shards of the result.
SOURCE_WEIGHTS = [1, 2, 3]
SHARDS = 16


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or the classifiers; texts that are NULL or empty fail."""
    return keep_good(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest identifier of each group of near copies.

    Rows without an identifier stay, and rows that share one stay or go together.
    """
    groups = near_copy_groups(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; NULL texts hold none."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources have their target weights; NULL is a source too."""
    return take_mix(docs, SOURCE_WEIGHTS)


def shuffled_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its shard and its slot there, repeated rows too."""
    return shard_rows(docs, SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_copies),
    ("benchmark decontamination", benchmark_decontamination),
    ("mixing sources", source_mix),
    ("sharding", shuffled_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
