"""Benchmark items planted with edits, and the parts of the search."""

import random

import numpy as np

from sparkglm.llm.decontamination import EDITS, WALKS, closest_stretches, contaminated, walk_keys

UPPER = {ord(c): c.upper() for c in "abcde"}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_closest_stretches():
    """Every stretch of a text is tried for items that have a word in place."""
    rng = np.random.default_rng(0)
    for most in (0, 2, 3):
        for _ in range(60):
            text, item = rng.integers(0, 4, 14).astype(np.uint64), rng.integers(0, 4, 7).astype(np.uint64)
            first, last = sorted(rng.choice(15, 2, replace=False).tolist())
            at = int(rng.integers(first - 3, last))
            got = closest_stretches(text, np.array([first]), np.array([last]), np.array([at]), item, np.array([0]), 7, most).T.tolist()
            tried = [(distance(item.tolist(), text[a:b].tolist()), a, b - a) for a in range(first, last + 1) for b in range(a, last + 1)]
            near = [x for x in tried if x[0] <= most]
            # Stretches that are out of reach from the given place need not be found.
            anchored = [(d, a, n) for d, a, n in near if any(first <= at + i < last and item[i] == text[at + i] and a <= at + i < a + n
                        and distance(item[:i].tolist(), text[a : at + i].tolist()) + distance(item[i + 1 :].tolist(), text[at + i + 1 : a + n].tolist()) <= most for i in range(7))]
            assert not got or (got[0][3], got[0][1], got[0][2]) in near
            assert not anchored or (got[0][3], got[0][1], got[0][2]) <= min(anchored)


def test_walks_recall_edited_items():
    """Items of every size share a key with copies that have all their edits, spread evenly or at random."""
    rng = np.random.default_rng(6)
    keys = lambda words, walk: walk_keys(np.array(words, np.uint64), np.array([0, len(words)]), walk)[0]
    for size in (7, 8, 10, 13, 14, 20, 34, 60, 200):
        found = 0
        for trial in range(60):
            item = rng.integers(0, 2**62, size).tolist()
            copy, edits = [[w] for w in item], int(size * EDITS)
            for at in np.arange(1, edits + 1) * size // (edits + 1) if trial % 2 else rng.choice(size, edits, replace=False):
                new = int(rng.integers(2**62))
                copy[at] = [[new], [], [item[at], new]][0 if trial % 2 else rng.integers(3)]
            found += any(np.isin(keys(item, walk), keys(sum(copy, []), walk)).any() for walk in range(len(WALKS)))
        assert found >= 0.97 * 60, size


def test_walks_stay_in_their_text():
    """Keys of a text do not depend on the texts around it."""
    words = np.random.default_rng(7).integers(0, 2**62, 40).astype(np.uint64)
    for walk in range(len(WALKS)):
        keys, start = walk_keys(words, np.array([0, 10, 10, 25, 40]), walk)
        alone, at = walk_keys(words[10:25], np.array([0, 15]), walk)
        inside = (start >= 10) & (start < 25)
        assert keys[inside].tolist() == alone.tolist() and (start[inside] - 10).tolist() == at.tolist() and len(alone)


def test_planted_items_are_found(spark):
    """Items of 3 to 60 made-up words are planted whole or with replaced, dropped and added words."""
    rng = random.Random(4)
    word = lambda: rng.choice("abcdeé") + str(rng.randrange(3000))
    items = [[word() for _ in range(n)] for n in (3, 6, 14, 15, 22, 30, 40, 60) for _ in range(6)]
    docs, planted, edited = [], set(), set()
    for d in range(600):
        words = [word() for _ in range(rng.randrange(0, 150))]
        if d % 2:
            i = rng.randrange(len(items))
            copy, size = list(items[i]), len(items[i])
            for _ in range(rng.randrange(0, int(size * EDITS) + 1)):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[word()], [], [copy[at], word()]])
            (planted if copy == items[i] else edited).add((d, i))
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.translate(UPPER) for w in copy]
        docs.append((d, " ".join(words)))
    table = spark.createDataFrame(docs + [(700, None), (701, "")], "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame([(i, " \n".join(w), 0) for i, w in enumerate(items)] + [(900, None, 0), (901, " ", 0)], "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): r for r in contaminated(table, bench).collect()}
    assert planted <= set(got) and all(got[p].distance == 0 for p in planted)
    assert len(edited) > 60 and edited <= set(got)
    assert set(got) <= planted | edited
    assert contaminated(table, bench.limit(0)).count() == 0 and contaminated(table.limit(0), bench).count() == 0


def test_dropped_words_and_short_documents(spark):
    """Made-up items less the most words they may lose, within a text and as the whole of it."""
    items = [[f"w{n}x{i}" for i in range(n)] for n in (7, 20, 40)]
    cut = [[w for i, w in enumerate(item) if i % 7 != 3 or i // 7 >= int(len(item) * EDITS)] for item in items]
    lost = [len(a) - len(b) for a, b in zip(items, cut)]
    docs = [(i, " ".join(c)) for i, c in enumerate(cut)] + [(10 + i, " ".join(["before", *c, "after"])) for i, c in enumerate(cut)]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    want = [(10 * inside + i, i, inside, len(c), lost[i]) for inside in (0, 1) for i, c in enumerate(cut)]
    assert lost == [1, 3, 6] and sorted(map(tuple, found.collect())) == want


def test_long_items_with_all_edits(spark):
    """Made-up items of up to 1000 words are found with as many replaced, dropped and added words as they may have."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(5000)}"
    items = [[word() for _ in range(n)] for n, many in ((100, 20), (400, 20), (1000, 2)) for _ in range(many)]
    docs = []
    for i, item in enumerate(items):
        copy = [[w] for w in item]
        for at in rng.sample(range(len(item)), int(len(item) * EDITS)):
            copy[at] = rng.choice([[word()], [], [item[at], word()]])
        docs.append((i, " ".join([word() for _ in range(50)] + sum(copy, []) + [word() for _ in range(50)])))
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(len(items))]
