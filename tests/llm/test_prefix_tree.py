"""The tree of shared openings against a direct count over all prefixes."""

import hashlib
import random

from sparkglm.llm.prefix_tree import prefix_tree


def direct(conversations):
    """Nodes of {conv_id: [(role, text), ...]} by listing every prefix."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    below = lambda node: [p for p in members if p[: len(node)] == node]
    rows = []
    for node, convs in members.items():
        inner = below(node)
        children = [p for p in inner if len(p) == len(node) + 1]
        leaves = sum(not any(q != p and q[: len(p)] == p for q in inner) for p in inner)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in inner if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def check(spark, conversations, extra=()):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(3)
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_tree(turns, named).collect()), key=str) == direct(conversations)


def test_equals_direct_count(spark):
    # Made-up chats of few different turns, so that many share their openings; some have no turn.
    rng = random.Random(4)
    said = [("user", "é"), ("user", "ab"), ("bot", "ab"), ("", "userab"), ("", "")]
    check(spark, {rng.randrange(10**6): [rng.choice(said[: rng.choice([1, 2, 5])]) for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for _ in range(80)})


def test_long_conversations(spark):
    # Made-up chats longer than one block of columns, that part at and around its edges.
    turns = [("user", "t" * (i % 4)) for i in range(40)]
    check(spark, {i: turns[:n] + [("bot", b)] * m for i, (n, b, m) in enumerate([(40, "", 0), (40, "", 0), (16, "x", 3), (16, "y", 1), (15, "x", 9), (8, "x", 8), (7, "", 0), (8, "", 0), (24, "z", 1)])})


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, 0, "", ""), (2, 1, "user", "a"), (2, 1, "user", "a"), (None, 0, "user", "a")]
    got = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.n_children) for r in got) == [(0, 1, 2, 1), (1, 1, 2, 1), (2, 1, 2, 1), (3, 2, 1, 0)]
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
