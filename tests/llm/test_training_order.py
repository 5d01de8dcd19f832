"""Slots are a permutation, and stored tokens give back every text."""

import base64

import numpy as np
import tiktoken

from ledgerlake.llm import training_order
from ledgerlake.session import work_dir


def test_permutation():
    for size in (1, 2, 3, 17, 1000, 4097):
        assert sorted(training_order.permuted(np.arange(size), size, 5)) == list(range(size))
    assert (training_order.permuted(np.arange(1000), 1000, 5) != training_order.permuted(np.arange(1000), 1000, 6)).any()


def test_shards_hold_every_text_at_its_offset(spark):
    texts = [None, "", "short", "größer\n\nals" * 40, "x" * 3000] + [f"text number {i} " * (i % 50 + 1) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    path, ranks = work_dir(spark, "test-shards"), training_order.read_ranks()
    places = training_order.write_training_order(docs, path, ranks, key=9, length=64, shard_slots=50).collect()
    assert sorted(r.slot for r in places) == list(range(len(places)))
    assert {i for r in places for i in r.doc_ids} == {i for i, t in enumerate(texts) if t}
    stored = {r.slot: bytes(r.tokens) for r in training_order.read_from(spark, path, 0, 64, 50).collect()}
    assert set(stored) == set(range(len(places))) and {len(t) for t in stored.values()} == {128}
    files = spark.read.format("binaryFile").load(path).collect()
    shards = {r.shard: bytes(r.content) for r in files}
    assert len(files) == -(-len(places) // 50)
    assert all(shards[r.shard][r.offset : r.offset + 128] == stored[r.slot] for r in places)
    assert training_order.read_from(spark, path, 120, 64, 50).count() == len(places) - 120
    end = np.frombuffer(b"".join(stored.values()), "<u2")
    assert (end == len(ranks.splitlines())).sum() >= 303


def test_stored_tokens_decode_to_the_texts(spark):
    texts = ["one", None, "größer\n\nals 3.5", "", "字 and кот " * 50, "one", "x" * 500]
    docs = spark.createDataFrame(list(zip([1, 2, None, 4, 5, 1, None], texts)), "doc_id long, text string").coalesce(1)
    path, ranks = work_dir(spark, "test-decoded"), training_order.read_ranks()
    places = training_order.write_training_order(docs, path, ranks, key=3, length=16, shard_slots=10).collect()
    assert {i for r in places for i in r.doc_ids} == {1, 5}
    stored = {r.slot: np.frombuffer(bytes(r.tokens), "<u2") for r in training_order.read_from(spark, path, 0, 16, 10).collect()}
    ids = np.concatenate([stored[slot] for slot in training_order.permuted(np.arange(len(places)), len(places), 3)])
    table = {base64.b64decode(line.split()[0]): int(line.split()[1]) for line in ranks.splitlines()}
    encoding = tiktoken.Encoding("ranks", pat_str=training_order.SPLIT, mergeable_ranks=table, special_tokens={})
    parts = np.split(ids, np.flatnonzero(ids == len(table)) + 1)
    assert [encoding.decode(p[:-1].tolist()) for p in parts if len(p) > 1] == [t for t in texts if t]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert training_order.write_training_order(docs, work_dir(spark, "test-none"), training_order.read_ranks(), key=3).count() == 0
