"""The trie against plain dictionaries, and the queue that spills against a sorted list."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tallyline.llm.conversation_trie import SpillingQueue, conversation_trie
from tallyline.session import fresh_dir

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(rows, ids=()):
    turns = defaultdict(list, {c: [] for c in ids})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(own)) for conv, own in turns.items()}
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        children = sum(len(n) == len(node) + 1 for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in own if len(paths[c]) == len(node))
        out.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), children,
                 sum(n not in inner for n in below), saved, sha256(ends.encode()).hexdigest()))
    return out


# Invented chat turns.
def chats(conversations, seed):
    rng = random.Random(seed)
    return [(conv, turn, rng.choice(["user", None]), rng.choice(["hi", "héllo", "", None, "x" * 40]))
            for conv in range(conversations) for turn in range(rng.choice([1, 2, 3, 6]))]


@pytest.mark.parametrize("top_nodes", [1, 5, 10_000])
def test_every_split_gives_the_plain_trie(spark, top_nodes):
    copies = [(100 + c, t, "user", f"turn {t}") for c in range(60) for t in range(5)]  # one conversation, sixty times
    rows = chats(80, 1) + copies
    got = conversation_trie(spark.createDataFrame(rows, TURNS).repartition(4), top_nodes=top_nodes)
    assert {tuple(r) for r in got.collect()} == plain_trie(rows) and got.count() == len(plain_trie(rows))


def test_odd_rows(spark):
    rows = [(1, None, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 5, None, None), (3, 5, "", ""),
            (None, 1, "user", "lost"), (-7, 1, "user", "é" * 50_000)]
    turns = spark.createDataFrame([(*r, 1, "n") for r in rows], TURNS + ", depth int, node string")
    ids = spark.createDataFrame([(1,), (9,), (9,), (None,)], "conv_id long")
    assert {tuple(r) for r in conversation_trie(turns, ids.distinct()).collect()} == plain_trie(rows, [9])
    assert conversation_trie(turns.limit(0)).count() == 0


def test_a_long_conversation_needs_no_depth_limit(spark):
    rows = [(1, turn, "user", "x") for turn in range(5_000)]
    got = conversation_trie(spark.createDataFrame(rows, TURNS), top_nodes=10)
    assert got.count() == 5_001 and got.filter("n_leaves = 1 AND parent_conv_id = 1").count() == 5_000


def test_the_queue_spills_and_keeps_its_order(spark):
    rng = random.Random(2)
    queue = SpillingQueue(fresh_dir(spark, "queue-test"), held=7)
    held, out = [], []
    for _ in range(3_000):
        if held and rng.random() < 0.4:
            assert queue.least() == min(held)
            out.append(queue.pop())
            held.remove(out[-1])
        else:
            item = (rng.randrange(1_000), rng.randbytes(2))
            queue.push(item)
            held.append(item)
    assert [queue.pop() for _ in held] == sorted(held) and queue.least() is None and queue.written > 10
