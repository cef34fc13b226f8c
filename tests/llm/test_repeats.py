"""Repeated passages against a direct search of all windows."""

import random
import re

from sparkglm.llm.repeats import remove_repeats, repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone[i : i + window] = [True] * window
            seen.add(key)
        out[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


def made_up_texts():
    """Random word sequences with planted passages; all text is made up for the test."""
    rng = random.Random(7)
    word = lambda: rng.choice(["a", "bé", "c.", "D", "e f", "g", "hh", "ii"]) + str(rng.randrange(40))
    passages = [[word() for _ in range(n)] for n in (20, 21, 35, 60)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            parts += [word() for _ in range(rng.randrange(0, 30))]
            p = rng.choice(passages)
            cut = rng.randrange(0, 3)
            parts += p[cut:] if rng.random() < 0.7 else []
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    texts += [texts[3], texts[3], None, "", " \n", "x " * 45, "one two", "one two"]
    return list(enumerate(texts))


def test_same_as_direct_search(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(docs).collect()}
    assert got == brute_force(rows, 20)
    assert sum(r[1] for r in got.values()) > 500


def test_spans_name_their_source(spark):
    words = [f"w{i}" for i in range(50)]
    docs = spark.createDataFrame([(4, " ".join(words)), (9, "x y " + " ".join(words[10:45]) + " z")], "doc_id long, text string")
    assert [tuple(r) for r in repeated_spans(docs).collect()] == [(9, 2, 35, 4, 10)]


def test_empty_table_and_extra_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, words int, edge string")
    assert remove_repeats(docs).count() == 0
    docs = spark.createDataFrame([(1, "a b", 3, None)], "doc_id long, text string, words int, edge string")
    assert [tuple(r) for r in remove_repeats(docs).collect()] == [(1, 2, 0, "a b")]


def test_every_row_is_its_own_text(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(7, f"b {passage}"), (7, f"a {passage} end"), (7, "short"), (None, passage), (None, None), (3, "x"), (7, "short")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = [(7, 27, 0, f"a {passage} end"), (7, 26, 25, "b"), (7, 1, 0, "short"), (7, 1, 0, "short"), (None, 25, 25, ""), (None, 0, 0, ""), (3, 1, 0, "x")]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
