"""Periodic runs against a direct search."""

import random

from sparkglm.llm.periodic_runs import describe_runs, find_runs


def direct(words):
    """All maximal runs with their smallest period, by trying every period at every place."""
    n, runs = len(words), {}
    for q in range(1, n // 4 + 1):
        s = 0
        while s + q < n:
            e = s
            while e + q < n and words[e] == words[e + q]:
                e += 1
            if e > s and e + q - s >= max(6, 4 * q):
                runs.setdefault((s, e + q - s), q)
            s = max(e, s + 1) if e == s else e + 1
    return sorted((s, length, q) for (s, length), q in runs.items())


def collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + length for s, length, q in runs))


def made_up_texts(seed, n):
    """Made-up word sequences over tiny alphabets with planted repetition, some over accented words."""
    rng = random.Random(seed)
    for _ in range(n):
        words = []
        for _ in range(rng.randrange(1, 6)):
            phrase = [rng.choice(["a", "b", "é", "long-word"][: rng.randrange(1, 5)]) for _ in range(rng.randrange(1, 12))]
            words += (phrase * rng.randrange(1, 9))[: rng.randrange(1, 70)]
        yield words


def test_equals_direct_search(spark):
    rng = random.Random(3)
    texts = {i: words for i, words in enumerate(made_up_texts(1, 600))}
    rows = [(i, "".join(w + rng.choice([" ", "\n", "\t  "]) for w in words)) for i, words in texts.items()]
    got = find_runs(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        runs = direct(texts[r.doc_id])
        assert [tuple(x) for x in r.runs] == runs, texts[r.doc_id]
        assert r.collapsed == collapse(texts[r.doc_id], runs)


def test_long_text_and_long_period(spark):
    phrase = [f"w{i}" for i in range(30_000)]
    text = "x " * 7 + " ".join(phrase * 5) + " y"
    (r,) = find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(x) for x in r.runs] == [(0, 7, 1), (7, 150_000, 30_000)]
    assert r.collapsed == " ".join(["x", *phrase, "y"])


def test_odd_rows(spark):
    rows = [(1, None, 1), (1, "", 2), (None, "a a a a a a", 3), (2, " \n ", 4), (2, "a a a a a", 5), (2, "a a a a a", 5)]
    got = describe_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert sorted((r.doc_id or 0, r.n_runs, r.length, r.exponent_milli) for r in got if r.n_runs) == [(0, 1, 6, 6000)]
    assert len(got) == 6 and all(r.start is None and r.runs_sha256 and r.collapsed_sha256 for r in got if not r.n_runs)
    assert describe_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_longest_run_of_equal_ones_is_the_first(spark):
    (r,) = describe_runs(spark.createDataFrame([(1, "c d c d c d c d x a a a a a a a a")], "doc_id long, text string")).collect()
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (2, 0, 8, 2, 4000)
