"""Every stage of the corpus pipeline on a few rows, odd ones among them."""

import random

import pytest

import corpus_pipeline

WORDS = "river stone garden winter letter market bridge candle forest harbour island kitchen ladder mirror needle orchard paper silver table window".split()
KIND = "doc_id long, text string, lang string, source string, n_chars long, size string, of string, component_id string"


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def row(doc_id, text, source="a"):
    return (doc_id, text, None, source, None, "kept", None, "x")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up labels and a benchmark; documents 100 to 299 are labelled, every second one is junk of symbols."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(100, 300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(-1, 30)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def run_stage(spark, name, rows, folder):
    docs = spark.createDataFrame(rows, KIND)
    got = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    if name != "sharding":
        assert got.columns == docs.columns
    found = got.collect()
    assert all(tuple(r)[5:8] == ("kept", None, "x") for r in found)
    assert dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), folder).count() == 0
    return sorted((r.doc_id for r in found), key=str)


def test_quality(spark, folder):
    rows = [row(i, prose(i) if i % 2 else " ".join(w + "$$#" for w in prose(i).split())) for i in range(90, 300)]
    kept = run_stage(spark, "quality rules", [*rows, row(1, None), row(2, ""), row(None, prose(3)), row(91, prose(91))], folder)
    assert kept == sorted([i for i in range(90, 300) if i % 2] + [91, None], key=str)


def test_near_copies(spark, folder):
    text = prose(1, 200)
    rows = [row(5, text), row(3, text), row(4, text + " more"), row(9, prose(2)), row(None, prose(4)), row(6, None), row(7, None), row(8, ""), row(9, prose(2))]
    assert run_stage(spark, "n-gram Jaccard join", rows, folder) == sorted([3, 9, 9, None, 6, 7, 8], key=str)


def test_benchmark(spark, folder):
    item = prose(-1, 30)
    rows = [row(1, f"{prose(5)} {item} {prose(6)}"), row(2, prose(7)), row(2, prose(7)), row(3, None), row(None, item), row(None, prose(8))]
    assert run_stage(spark, "benchmark decontamination", rows, folder) == sorted([2, 2, 3, None], key=str)


def test_mix(spark, folder):
    rows = [row(i, prose(i), source=[None, "a", "b"][i % 3]) for i in range(300)]
    got = run_stage(spark, "mixing sources", [*rows, row(None, None), row(None, "")], folder)
    counts = {s: sum(i is not None and i % 3 == s for i in got) for s in range(3)}
    # Sources a, b and NULL have weights 1, 2 and 3.
    assert abs(counts[1] - 50) <= 1 and abs(counts[2] - 100) <= 1 and abs(counts[0] - 150) <= 1


def test_shards(spark, folder):
    rows = [row(i % 40, None if i % 7 == 0 else prose(i, 3)) for i in range(80)]
    assert run_stage(spark, "sharding", rows, folder) == sorted([i % 40 for i in range(80)], key=str)


def test_whole_run(spark, folder):
    spark.createDataFrame([row(i, prose(i) if i % 2 else "$ # $ %") for i in range(100, 300)], KIND).write.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(spark, folder).collect()
    assert {r.shard for r in got} == set(range(16)) and {r.doc_id for r in got} <= set(range(101, 300, 2)) and len(got) > 90
