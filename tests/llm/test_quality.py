"""Quality rules against a direct count, and the classifier on held-out documents."""

import random
import re
from collections import Counter

import pytest

from sparkglm.llm.quality import judge_quality, train

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def direct(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in lines
            lines.add(line)
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(covered), failed


@pytest.fixture(scope="module")
def classifiers(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    return train(docs, labels.where("doc_id % 5 <> 0"), rows=2000)


def test_measures(spark, classifiers):
    rng = random.Random(2)
    # Made-up lines with repeats, symbols and accented letters.
    lines = ["a b c d e", "a b c d e f", "é & $5", "", "  ", "x|y\tz", "ü ü ü ü ü ü ü", "end.\r", "end."] + [" ".join(rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(12)) for _ in range(6)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(1, 9)))) for i in range(300)] + [(900, None), (901, ""), (901, "\n\n"), (None, "one")]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), classifiers).collect()
    key = lambda r: str(r)
    assert sorted([tuple(r)[:7] for r in got], key=key) == sorted([(i, *direct(t)) for i, t in rows], key=key)
    assert not any(r.kept and r.base_failed for r in got)
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, kept int"), classifiers).count() == 0


def test_held_out_accuracy(spark, data_root, classifiers):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    got = judge_quality(docs, classifiers).join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    clean = [r for r in got if r.quality and not r.toxic and not r.base_failed]
    assert sum(r.kept for r in clean) > 0.97 * len(clean) > 300
    junk = [r for r in got if not r.quality]
    assert sum(r.kept for r in junk) < 0.1 * len(junk)
    toxic = [r for r in got if r.toxic]
    assert sum(r.p_toxic >= 0.5 for r in toxic) > 0.8 * len(toxic)


def test_training_sends_little_to_the_driver(spark, monkeypatch):
    # Made-up words, a new one at nearly every place, so that texts have thousands of features each.
    rng = random.Random(5)
    rows = [(i, " ".join(["river stone garden winter letter market" if i % 2 else "$$$ ### buy now click here", *(f"{rng.randrange(1 << 40):x}" for _ in range(400))])) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sent, collect = [], type(docs).toArrow
    monkeypatch.setattr(type(docs), "toArrow", lambda self: sent.append(collect(self)) or sent[-1])
    classifiers = train(docs, spark.createDataFrame([(i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int"))
    # A few numbers and a bit for each selected feature, not the features of the texts.
    assert 0 < sum(t.nbytes for t in sent) < 200 * 400
    monkeypatch.undo()
    got = judge_quality(docs, classifiers).collect()
    assert all((r.p_good >= 0.5) == (r.doc_id % 2 == 1) for r in got)


def test_training_without_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    labels = spark.createDataFrame([(1, None, 0)], "doc_id long, quality int, toxic int")
    assert judge_quality(docs, train(docs, labels)).count() == docs.count()
