"""The trie against one built by a plain loop."""

import hashlib
import random
from collections import defaultdict

from ledgerlake.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int"


def plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((t[0] or "", t[1] or "") if t else ("", "") for t in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    named = {node: min((i for i in ids if i is not None), default=None) for node, ids in members.items()}
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        inner = {other[:-1] for other in members if other}
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        own = ",".join(str(i) for i in sorted(i for i in ends[node] if i is not None))
        rows.append((
            named[node], len(node), named[node[:-1]] if node else None, len(ids), sum(other[:-1] == node for other in members if other),
            sum(other not in inner for other in below), saved, hashlib.sha256(own.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def check(spark, conversations):
    frame = spark.createDataFrame([(*c, 1) for c in conversations], SCHEMA)
    assert sorted(map(tuple, prefix_trie.conversation_trie(frame).collect()), key=str) == plain_trie(conversations)


def test_random_tries(spark, monkeypatch):
    # Made-up turns.
    rng = random.Random(11)
    turns = [("user", "hi"), ("user", "hé"), ("bot", "hi"), ("bot", ""), ("", "long " * 50)]
    conversations = [(i, [rng.choice(turns[: rng.randint(1, 5)]) for _ in range(rng.randint(0, 5))]) for i in range(300)]
    check(spark, conversations)
    monkeypatch.setattr(prefix_trie, "SHARD", 7)  # many splitters, and nodes over many shards
    check(spark, conversations)


def test_odd_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD", 2)
    same = [("user", "the same"), ("bot", "answer")]  # made up
    check(spark, [(i, same) for i in range(40)])
    check(spark, [(1, None), (2, []), (3, [None, ("a", None)]), (3, [("", "")]), (None, same), (None, None), (4, same * 300), (5, same * 300)])
    check(spark, [(7, same)])
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
