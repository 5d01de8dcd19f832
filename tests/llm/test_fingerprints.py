"""Fingerprints and their components against plain loops over all pairs."""

import random

import numpy as np
import xxhash

from ledgerlake.llm import fingerprints


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= 4 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def clustered(rng, groups, size):
    """Fingerprints in groups whose members differ from another one in 1 to 7 bits."""
    found = set()
    for _ in range(groups):
        group = [rng.getrandbits(64)]
        while len(group) < size:
            group.append(rng.choice(group) ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7))))
        found |= set(group)
    return sorted(found)


def test_every_pair_within_four_bits_shares_a_key():
    rng = random.Random(5)
    for _ in range(40):
        value = rng.getrandbits(64)
        others = [value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))) for _ in range(200)]
        kept, _ = fingerprints.keys_of(np.array(others, np.uint64))
        _, sought = fingerprints.keys_of(np.array([value], np.uint64))
        assert all(set(row[row >= 0]) & set(sought[0]) for row in kept)


def test_components_equal_those_of_all_pairs(spark):
    values = clustered(random.Random(3), 25, 12)
    expected = plain_components(values)
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "bits long")
    for full in (fingerprints.FULL, 3):  # also with crowded buckets
        links = fingerprints.links_within_distance(frame, full)
        labels = {r.node % 2**64: r.component for r in fingerprints.connected_components(links).collect()}
        found = [labels.get(v, v) for v in values]
        same = lambda groups: {tuple(v for v, g in zip(values, groups) if g == group) for group in groups}
        assert same(found) == same([expected[v] for v in values])


def test_larger_buckets_are_linked_like_all_pairs(spark):
    values = clustered(random.Random(4), 6, 40)
    expected = plain_components(values)
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "bits long")
    links = fingerprints.links_within_distance(frame, few=2)
    labels = {r.node % 2**64: r.component for r in fingerprints.connected_components(links).collect()}
    pairs = {(expected[v], labels.get(v, v)) for v in values}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_links_of_a_dense_group_grow_with_its_members(spark):
    rng = random.Random(6)
    values = {sum(1 << bit for bit in rng.sample(range(64), 2)) for _ in range(1500)}  # all within four bits
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "bits long")
    links = fingerprints.links_within_distance(frame)
    assert links.count() < 50 * len(values)
    labels = fingerprints.connected_components(links)
    assert labels.count() == len(values) and labels.select("component").distinct().count() == 1


def test_documents_with_odd_rows(spark):
    long_text = " ".join(f"word{i % 977}" for i in range(90_000))
    texts = [None, "", " \t\r\n", "One two THREE four five", "one  two three\tfour five", "a b", "a b", "É é", long_text, long_text + " end", "a b"]
    rows = [(i + 10, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "x"), (13, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted(map(tuple, fingerprints.fingerprint_components(docs).collect()), key=str)
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    label = plain_components(sorted(set(prints)))
    smallest = {}
    for (doc_id, *_), value in zip(rows, prints):
        if doc_id is not None:
            smallest[label[value]] = min(doc_id, smallest.get(label[value], doc_id))
    assert got == sorted([(r[0], f"{v:016x}", smallest[label[v]]) for r, v in zip(rows, prints)], key=str)
    assert fingerprints.fingerprint_components(docs.limit(0)).count() == 0
