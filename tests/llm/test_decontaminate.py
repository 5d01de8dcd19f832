"""Benchmark passages against a plain search over word lists."""

import random
import re

import numpy as np
import pytest

from ledgerlake.llm import decontaminate
from ledgerlake.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, window=10):
    found = {}
    for doc_id, text in documents:
        own, hit, of = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            for at in range(max(1, len(item) - window + 1) if item else 0):
                phrase = item[at : at + window]
                for i in range(len(own) - len(phrase) + 1):
                    if own[i : i + len(phrase)] == phrase:
                        hit.update(range(i, i + len(phrase)))
                        of.add(str(item_id))
        found[doc_id] = (len(own), len(hit), sorted(of))
    return found


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "Über", "c4", "the", "日本"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "  "]) for _ in range(n))
    items = [(i, text(rng.randrange(11, 30))) for i in range(12)] + [(20, "only three Words"), (21, ""), (22, None), (23, "a")]
    items = items[:-1]
    documents = [(i, text(rng.randrange(0, 120))) for i in range(80)]
    documents += [(100 + i, text(5) + " xx " + (items[i][1] or "").upper() + "yy " + text(5)) for i in range(12)]
    documents += [(200, None), (201, ""), (202, "... !"), (203, "x only, THREE words x"), (204, items[0][1] * 50), (205, "a " * 3000)]
    documents += [(206, items[1][1]), (207, items[1][1])]
    return (
        documents,
        items,
        spark.createDataFrame(documents, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )


@pytest.mark.parametrize("block_bytes", [10**9, 200])
def test_passages_match_a_plain_search(tables, monkeypatch, block_bytes):
    documents, items, docs, benchmark = tables
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    got = {
        r.doc_id: (r.n_words, sum(s.end_word - s.first_word for s in r.spans), list(r.item_ids))
        for r in decontaminate.find_passages(docs, benchmark).collect()
    }
    assert got == plain_search(documents, items)


@pytest.mark.parametrize("block_bytes", [10**9, 200])
def test_cut_texts_hold_no_passage_and_clean_ones_stay(tables, monkeypatch, block_bytes):
    documents, items, docs, benchmark = tables
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    wide = docs.selectExpr("doc_id", "text", "1 AS spans", "'x' AS item_ids")
    cut = decontaminate.cut_passages(wide, benchmark)
    assert cut.schema == wide.schema
    texts = {r.doc_id: r.text for r in cut.collect()}
    before = plain_search(documents, items)
    assert set(texts) == set(before)
    for doc_id, text in documents:
        if before[doc_id][1] == 0:
            assert texts[doc_id] == text
        else:
            assert len(words(texts[doc_id])) == before[doc_id][0] - before[doc_id][1]
    assert texts[203] == "x  x"


@pytest.mark.parametrize("block_bytes", [10**9, 40])
def test_items_that_share_a_context_are_cut_whole(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    context = " ".join(f"c{i}" for i in range(12))
    items = spark.createDataFrame([(i, f"{context} who{i} did what{i}") for i in range(2)], "item_id long, text string")
    docs = items.selectExpr("item_id AS doc_id", "concat('x ', text, ' y') AS text")
    assert [r.text for r in decontaminate.cut_passages(docs, items.repartition(1)).collect()] == ["x  y"] * 2


@pytest.mark.parametrize("block_bytes", [10**9, 200])
def test_rows_that_repeat_an_id_stay_apart(tables, monkeypatch, block_bytes):
    _, items, docs, benchmark = tables
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    same = docs.where("doc_id IN (202, 203, 206)").selectExpr("1 AS doc_id", "text")
    found = decontaminate.find_passages(same, benchmark).collect()
    assert sorted(r.n_words for r in found) == sorted([0, 5, len(words(items[1][1]))])


def test_items_without_an_id_are_found_and_cut(spark):
    docs = spark.createDataFrame([(1, "x one two y"), (2, "x three four y")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "one two"), (None, "three four"), (7, "three four")], "item_id long, text string")
    found = {r.doc_id: (len(r.spans), r.item_ids) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert found == {1: (1, []), 2: (1, ["7"])}
    assert {r.text for r in decontaminate.cut_passages(docs, benchmark).collect()} == {"x  y"}


def test_empty_tables(tables):
    _, _, docs, benchmark = tables
    assert decontaminate.find_passages(docs.limit(0), benchmark).count() == 0
    assert {tuple(r.item_ids) for r in decontaminate.find_passages(docs, benchmark.limit(0)).collect()} == {()}
    assert decontaminate.cut_passages(docs, benchmark.limit(0)).count() == docs.count()


def test_index_counts_and_finds_every_phrase():
    rng = np.random.default_rng(5)
    text = rng.integers(0, 4, 3000)
    text[rng.integers(0, 3000, 40)] = 0
    text[-1] = 0
    index = FMIndex(text, 3)
    phrases = rng.integers(1, 4, (200, 6))
    lengths = rng.integers(1, 7, 200)
    low, high = index.search(phrases, lengths)
    for phrase, n, a, b in zip(phrases, lengths, low, high):
        expected = [i for i in range(len(text) - n + 1) if (text[i : i + n] == phrase[:n]).all()]
        assert sorted(index.locate(np.arange(a, b))) == expected
