"""Near duplicates against comparing all pairs of texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import near_duplicates


def kmers(text):
    words = (text or "").split()
    found, seen = [], {}
    for i in range(max(1, len(words) - 4) if words else 0):
        kmer = tuple(words[i : i + 5])
        seen[kmer] = seen.get(kmer, 0) + 1
        found.append((kmer, seen[kmer]))
    return found


def similarity(a, b):
    """Longest common subsequence of the k-mers, as a share of all."""
    a, b = kmers(a), kmers(b)
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
    return row[-1] / max(1, len(a) + len(b) - row[-1])


def plain(text):
    return (text or "").lower().replace("!", "").replace(".", "").strip()


def components(rows, linked):
    """Smallest id of each text's group under ``linked``."""
    label = {i: i for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if j < i and label[i] != label[j] and linked(a, b):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(900)}" for _ in range(n)]
    edited = lambda words, n: " ".join(rng.choice(words) if i in set(rng.sample(range(len(words)), n)) else w for i, w in enumerate(words))
    bases = [text(rng.randrange(40, 150)) for _ in range(12)]
    found = [" ".join(b) for b in bases] + [edited(b, e) for b in bases for e in (1, 1, 2, 3, 5)]
    found += [edited(bases[0], 1) for _ in range(60)]  # a large group
    found += [" ".join(text(12) + bases[1][:30] + text(12)) for _ in range(20)]  # a shared passage
    half = len(bases[2]) // 2
    found += [" ".join(bases[2][half:] + bases[2][:half]), " ".join(bases[3]).upper() + "!", "same words", "Same words.", "same word", "x " * 200, "x " * 190]
    found += [None, None, "", "...", "...", " ".join(bases[4]), " ".join(bases[4])]
    return list(enumerate(found))


def test_alignment_equals_the_plain_one(rows):
    texts = [t for _, t in rows if t]
    rng = random.Random(1)
    pairs = [(rng.choice(texts), rng.choice(texts)) for _ in range(300)] + [(texts[0], t) for t in texts[12:100]]
    got = near_duplicates.aligned_similarity(*(pa.array([p[i] for p in pairs]) for i in (0, 1)))
    expected = np.array([similarity(plain(a), plain(b)) for a, b in pairs])
    assert ((got >= 0.8) == (expected >= 0.8)).all()
    assert np.allclose(got[expected >= 0.8], expected[expected >= 0.8])


def test_scattered_changes_count_by_every_kmer_they_touch():
    """Four changed words of a hundred leave 76 of 116 k-mers in common."""
    words = [f"w{i}" for i in range(100)]
    changed = ["new" + w if i in (19, 39, 59, 79) else w for i, w in enumerate(words)]
    assert near_duplicates.aligned_similarity(*(pa.array([" ".join(w)]) for w in (words, changed))) == pytest.approx([76 / 116])


def test_classes_equal_all_pairs(spark, rows):
    expected = components([(i, plain(t)) for i, t in rows], lambda a, b: a and b and similarity(a, b) >= 0.8)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS class_id", "1 AS size").repartition(4)
    found = near_duplicates.duplicate_classes(docs).collect()
    assert len(found) == len(rows)
    label = {r.doc_id: r.class_id for r in found}
    assert label == expected
    assert all(r.class_size == list(label.values()).count(r.class_id) for r in found)
    kept = near_duplicates.keep_first_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(set(label.values()))


def test_one_row_stays_of_those_that_repeat_an_id_or_have_none(spark):
    texts = {"a": "one text of some words", "b": "another one without any id", "c": "a third one with both"}
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "b"), (None, "b"), (None, "c"), (5, "c"), (4, "c"), (1, "b2"), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, texts.get(t, t)) for i, t in rows], "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in near_duplicates.keep_first_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, texts["a"]), (None, texts["b"]), (4, texts["c"]), (1, "b2"), (None, None), (None, None)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.duplicate_classes(docs).count() == 0


def test_agreeing_counts_equal_places_of_short_sketches(spark):
    rng = np.random.default_rng(5)
    left, right = rng.integers(0, 2**64, (2, 40, 48), dtype=np.uint64)
    right[:, ::3] = left[:, ::3]
    short = [near_duplicates.short_sketches(x).view(np.int64).tolist() for x in (left, right)]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(*short))], "i long, a array<long>, b array<long>")
    found = {r.i: r.n for r in rows.select("i", near_duplicates.agreeing(rows.a, rows.b).alias("n")).collect()}
    assert found == dict(enumerate(((left >> 60) == (right >> 60)).sum(axis=1).tolist()))


def near_copies(rng, n):
    """One text with up to 9 of its 120 words changed at random: far from all
    pairs of the copies are similar."""
    words = [f"w{i}" for i in range(120)]
    return [(i, " ".join(f"x{rng.random()}" if j in changed else w for j, w in enumerate(words)))
            for i in range(n) for changed in [set(rng.sample(range(120), rng.randrange(10)))]]


def test_a_large_group_keeps_its_links_without_all_pairs(spark, monkeypatch):
    compared, plain_pairs = [], near_duplicates.unsettled_pairs
    monkeypatch.setattr(near_duplicates, "unsettled_pairs", lambda *args: compared.append(plain_pairs(*args)) or compared[-1])
    counts = []
    for n in (150, 1200):
        rows = near_copies(random.Random(n), n)
        found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        counts.append(sum(pairs.count() for pairs in compared))
        compared.clear()
        if n == 150:
            i, j = np.triu_indices(n, 1)
            texts = np.array([t for _, t in rows], object)
            linked = near_duplicates.aligned_similarity(pa.array(texts[i]), pa.array(texts[j])) >= 0.8
            label = list(range(n))
            for a, b in zip(i[linked].tolist(), j[linked].tolist()):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
            together = np.array(label)[i] == np.array(label)[j]
            classes = np.array([r.class_id for r in sorted(found)])
            recalled = (classes[i] == classes[j])[together].mean()
            assert 0.05 < together.mean() < 0.5 and recalled >= 0.98 and not (classes[i] == classes[j])[~together].any()
    assert counts[1] <= 8 * 2 * counts[0]


def test_texts_far_from_the_speakers_of_a_large_bucket_keep_their_links(spark, monkeypatch):
    """Without any speakers, hubs alone would leave chains of near copies in parts."""
    monkeypatch.setattr(near_duplicates, "GROUPS", 0)
    monkeypatch.setattr(near_duplicates, "BLOCK", 8000)  # several blocks
    rows = near_copies(random.Random(150), 150)
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    i, j = np.triu_indices(len(rows), 1)
    texts = np.array([t for _, t in rows], object)
    linked = near_duplicates.aligned_similarity(pa.array(texts[i]), pa.array(texts[j])) >= 0.8
    label = np.arange(len(rows))
    for a, b in zip(i[linked], j[linked]):
        label[label == max(label[a], label[b])] = min(label[a], label[b])
    assert [r.class_id for r in sorted(found)] == label.tolist()


def test_rows_that_share_an_id_each_get_one_row(spark):
    rows = [(1, "a text of seven words or so"), (1, "quite another one that has more words"), (2, "quite another one that has more words"), (3, None), (None, "x")]
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 3, 1), (None, None, 1)]
