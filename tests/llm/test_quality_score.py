"""Quality scores: statistics against direct counts, calibration and held-out accuracy."""

import re

import numpy as np
import pytest

from sparkglm.llm.quality_score import isotonic, measure, quality_score_query, score_quality, train


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = quality_score_query(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert len(got) > 1000 and got.score.between(0, 1).all()
    right = got.predicted == got.quality
    assert right.mean() > 0.97
    assert right[got.quality == 0].mean() > 0.9
    # Probabilities are calibrated: their sum is near the number of good texts.
    assert abs(got.score.sum() - got.quality.sum()) < 0.02 * len(got)


def test_statistics(spark):
    # Made-up lines with repeats, symbols, capitals and accented letters.
    text = "A b b b éé\nA b b b éé\n\nx| #1"
    rows = measure(spark.createDataFrame([(1, text), (2, None), (None, "  "), (3, "one")], "doc_id long, text string").repartition(2)).collect()
    got = {r.doc_id: r for r in rows}
    words, size = text.split(), len(text.encode())
    r = got[1]
    assert r.words == pytest.approx(np.log1p(len(words)))
    assert r.distinct == pytest.approx(len(set(words)) / len(words))
    assert r.echoes == pytest.approx(4 / len(words))
    assert r.repeated_lines == pytest.approx(1 / 3)
    assert r.symbols == pytest.approx(np.sqrt(len(re.findall(r"[|#]", text)) / size))
    lengths = [len(w.encode()) for w in words]
    assert (r.word_bytes, r.word_spread) == pytest.approx((np.log1p(np.mean(lengths)), np.log1p(np.std(lengths))))
    assert all(v == 0 for v in got[2][1:]) and all(v == 0 for v in got[None][1:])


def test_isotonic_levels():
    centre, level = isotonic(np.arange(5.0), np.array([1, 2, 1, 1, 1]), np.array([1, 0, 0, 1, 1]))
    assert list(level) == [0.25, 1.0] and list(centre) == [1.0, 3.5]


def test_without_labels_or_rows(spark):
    docs = measure(spark.createDataFrame([(1, "a b c", "x"), (None, None, None)], "doc_id long, text string, quality string"))
    none = spark.createDataFrame([(1, None), (None, 1), (5, 1)], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, train(docs, none)).collect()] == [0.5, 0.5]
    one = spark.createDataFrame([(1, 1), (1, 1)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, train(docs, one)).collect())
    assert score_quality(docs.where("false"), train(docs, one)).count() == 0
