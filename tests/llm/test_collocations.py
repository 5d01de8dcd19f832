"""Phrases against a plain count of all of them."""

import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import collocations


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    found = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(a, longer[p[i : i + size]])
        rated = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            if not (longer[p] and 100 * longer[p] >= 80 * a):
                rated.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rated)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("trie_phrases", [collocations.TRIE_PHRASES, 5])
def test_random_texts(spark, monkeypatch, trie_phrases):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", trie_phrases)
    rng = random.Random(8)
    words = ["Of", "the", "THE", "red", "fox", "É", "é", "a b", "x-y", "1", "new", "york"]
    ends = [" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "!"]
    texts = ["".join(rng.choice(words[: rng.randint(2, 12)]) + rng.choice(ends) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    rows = [(rng.choice(["en", "de", None, "und"]), t, 1) for t in texts] + [("en", None, 1), ("fr", "", 1), ("fr", "one word", 1)]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase int")
    for least, top in ((4, 2000), (9, 7)):
        got = sorted(map(tuple, collocations.collocations(docs, least=least, top=top).collect()))
        assert got == plain_collocations([r[:2] for r in rows], least, top)


def test_empty_and_very_long(spark):
    schema = "lang string, text string"
    assert collocations.collocations(spark.createDataFrame([], schema)).count() == 0
    rows = [("en", "ha " * 100_000), ("en", "word. " * 40)]
    got = sorted(map(tuple, collocations.collocations(spark.createDataFrame(rows, schema)).collect()))
    assert got == plain_collocations(rows, 30, 2000)


def test_a_trie_of_many_phrases_is_built_at_once():
    rng = np.random.default_rng(3)
    words = rng.integers(-(2**63), 2**63 - 1, 30_000)
    phrases = np.unique(words[(30_000 * rng.random((100_000, 3)) ** 3).astype(int)], axis=0)
    begun = time.process_time()
    trie = collocations.PhraseTrie(phrases)
    assert time.process_time() - begun < 2
    text = np.concatenate([phrases[:1000].ravel(), [7, *phrases[0, :2]]])
    joined = np.arange(len(text)) % 3 > 0
    assert trie.find(text, joined, 3)[::3].tolist() == [*range(1000), -1]


def test_the_memory_of_a_worker_stays_small():
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 4000, "text": ["one word after the other. " * 40] * 4000})
    tracemalloc.start()
    counted = sum(sum(out.column("a").to_pylist()) for out in collocations._words([batch]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 5 * 40 * 4000
    assert most < 100_000_000
