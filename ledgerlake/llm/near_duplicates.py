"""Groups of near-duplicate documents by order-sensitive min-hashing.

Texts are compared as sequences of k-mers (five consecutive words), the n-th
occurrence of a k-mer being a k-mer of its own.  A sketch holds the smallest few
k-mers under one hash function in the order in which the text has them, so it
tells texts apart that hold the same words in another order.  Texts that agree
in a band of sketches are candidates, and a banded alignment decides: they are
linked if it matches at least 0.8 of all k-mers of both.

Copies with the same words are one text from the start.  Each text is first
aligned with the hub of its largest bucket of candidates, then with those of its
other buckets to which it isn't connected yet.  A bucket's hub is the text that
shares buckets with most others: in a group of near copies it lies in the middle,
and the others are more similar to it than to each other.  Then the texts of a small
bucket that are still apart are compared with each other, and those of a large one
with a text of each of its largest connected groups, until that links no more.
Pairs whose sketches agree too seldom for 0.8 of all k-mers in common aren't aligned
in these later rounds.

What is then still apart in a large bucket is compared in full, so no link is lost.
The texts of its main group, nearly all in most buckets, needn't meet each other.  The
others meet all texts, in blocks of bounded size: a matrix product counts the k-mers that
two texts have in common, and only pairs with enough of them are aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrow import ship_code, slices_by_bytes
from ledgerlake.llm.words import Words, mix, words_of
from ledgerlake.operators.graph import connected_components
from ledgerlake.operators.reshape import top_n_per_group
from ledgerlake.session import numbered, stored

#: Consecutive words of a k-mer, and the least share of k-mers in common.
K, SIMILAR = 5, 0.8
#: Smallest k-mers in a sketch, sketches in a band, and bands: texts with 0.8 of
#: all their k-mers in common share a band with probability 0.999.
MINIMA, ROWS, BANDS = 3, 2, 24
#: Of the 48 sketches, how many must agree in four bits before later rounds align
#: two texts.  With 0.8 of all k-mers in common about 26 do, and fewer than this
#: with a probability below 0.001.
AGREEING = 14
#: A text is first aligned with the hub of its largest bucket, then with those of
#: its next buckets, from and up to these places.
FURTHER_HUBS = ((1, 4), (4, BANDS))
#: Texts of a small bucket, and groups that first speak for a larger one.
SMALL, GROUPS = 32, 4
#: K-mers of a block of texts, about, those that a text counts for at least, and
#: k-mers that are looked up in all texts of two blocks at once.
BLOCK, LEAST_SIZE, COLUMNS = 200_000, 200, 2048
_MULTIPLIERS = np.random.default_rng(77).integers(2**62, 2**63, ROWS * BANDS, dtype=np.uint64) | np.uint64(1)
_NONE = np.uint64(2**64 - 1)


def labelled_kmers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k-mers, and where each text's begin (one more at the end).
    A shorter text that has words is one k-mer."""
    counts = np.diff(words.first)
    sizes = np.where(counts > 0, np.maximum(counts - K + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    start = np.arange(first[-1]) - first[owner] + words.first[owner]
    padded = np.concatenate([words.hashes, np.zeros(K, np.uint64)])
    kmers = np.zeros(len(start), np.uint64)
    for i in range(K):
        inside = start + i < words.first[owner + 1]
        kmers = kmers * np.uint64(0x9FB21C651E98DF25) + np.where(inside, padded[start + i], np.uint64(i + 1))
    kmers = mix(kmers)
    # Number the occurrences of a k-mer that its text repeats.
    in_text = kmers ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(in_text, kind="stable")
    same = np.concatenate([[False], in_text[order][1:] == in_text[order][:-1]])
    if same.any():
        place = np.arange(len(order))
        occurrence = place - np.maximum.accumulate(np.where(same, 0, place))
        repeated = order[same]
        kmers[repeated] = mix(kmers[repeated] + occurrence[same].astype(np.uint64))
    return kmers, first


def order_sketches(kmers: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of sketches for each text that has k-mers (from ``starts`` on)."""
    shift = np.uint64(max(20, int(len(kmers)).bit_length()))
    place_mask = (np.uint64(1) << shift) - np.uint64(1)
    places = np.arange(len(kmers), dtype=np.uint64)
    sketches = np.empty((len(starts), len(_MULTIPLIERS)), np.uint64)
    for j, multiplier in enumerate(_MULTIPLIERS):
        keys = kmers * multiplier
        keys &= ~place_mask
        keys |= places
        smallest = np.empty((len(starts), MINIMA), np.uint64)
        for i in range(MINIMA):
            low = np.minimum.reduceat(keys, starts)
            smallest[:, i] = np.where(low == _NONE, _NONE, low & place_mask)
            keys[smallest[low != _NONE, i].astype(np.int64)] = _NONE
        smallest.sort(axis=1)  # text order
        value = np.zeros(len(starts), np.uint64)
        for i in range(MINIMA):
            at = np.minimum(smallest[:, i], np.uint64(len(kmers) - 1)).astype(np.int64)
            value = mix(value + np.where(smallest[:, i] == _NONE, np.uint64(1), kmers[at]))
        sketches[:, j] = value
    return sketches


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One row of band keys for each row of sketches."""
    keys = np.zeros((len(sketches), BANDS), np.uint64)
    for row in range(ROWS):
        keys = mix(keys + sketches[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
    return keys


def short_sketches(sketches: np.ndarray) -> np.ndarray:
    """Four bits of every sketch, sixteen sketches to a number."""
    bits = (sketches >> np.uint64(60)).reshape(len(sketches), -1, 16)
    return np.bitwise_or.reduce(bits << (np.arange(16, dtype=np.uint64) * np.uint64(4)), axis=2)


def agreeing(short: Column, other: Column) -> Column:
    """In how many places two rows of short sketches agree."""
    places = ROWS * BANDS
    for i in range(ROWS * BANDS // 16):
        differ = short[i].bitwiseXOR(other[i])
        differ = differ.bitwiseOR(F.shiftrightunsigned(differ, 1))
        differ = differ.bitwiseOR(F.shiftrightunsigned(differ, 2))
        places = places - F.bit_count(differ.bitwiseAND(F.lit(0x1111111111111111)))
    return places


def _lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
    return pa.ListArray.from_arrays(ends, pa.array(rows.view(np.int64).ravel()))


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices_by_bytes(batches, "text", limit=1_000_000):
        words = words_of(batch.column("text"))
        kmers, first = labelled_kmers(words)
        filled = np.flatnonzero(np.diff(first))
        if not len(filled):
            continue
        starts = words.first[filled]
        place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.first[:-1], np.diff(words.first)).astype(np.uint64)
        content = [
            np.add.reduceat(mix(words.hashes + (place + np.uint64(1)) * np.uint64(odd)), starts).view(np.int64)
            for odd in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
        ]
        sketches = order_sketches(kmers, first[filled])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(filled)), *map(pa.array, content), pa.array(np.diff(first)[filled]), _lists(band_keys(sketches)), _lists(short_sketches(sketches))],
            names=["id", "content_a", "content_b", "size", "bands", "short"],
        )


def _longest_chain(places: np.ndarray) -> int:
    """Length of the longest increasing subsequence."""
    ends: list[int] = []
    for place in places.tolist():
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends)


def aligned_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """For each pair of texts the k-mers that an alignment matches, as a share
    of all k-mers of both.  The alignment keeps to the band of shifts that a
    similar pair can have; below ``SIMILAR`` the value may be too low."""
    (a, first_a), (b, first_b) = (labelled_kmers(words_of(column)) for column in (left, right))
    size_a, size_b = np.diff(first_a), np.diff(first_b)
    pair_a, pair_b = (np.repeat(np.arange(len(left), dtype=np.uint64), size) for size in (size_a, size_b))
    _, at_a, at_b = np.intersect1d(a ^ mix(pair_a + np.uint64(9)), b ^ mix(pair_b + np.uint64(9)), return_indices=True)
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    pair = pair_a[at_a].astype(np.int64)
    at_a, at_b = at_a - first_a[pair], at_b - first_b[pair]
    band = (size_a + size_b) * (1 - SIMILAR) / (1 + SIMILAR) + 1
    inside = np.abs(at_a - at_b) <= band[pair]
    pair, at_b = pair[inside], at_b[inside]
    matched = np.bincount(pair, minlength=len(left))
    turns_back = np.unique(pair[1:][(pair[1:] == pair[:-1]) & (at_b[1:] < at_b[:-1])])
    for p in turns_back:
        low, high = np.searchsorted(pair, [p, p + 1])
        matched[p] = _longest_chain(at_b[low:high])
    return matched / np.maximum(size_a + size_b - matched, 1)


def _aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices_by_bytes(batches, "text_a", limit=1_000_000):
        similar = aligned_similarity(batch.column("text_a"), batch.column("text_b")) >= SIMILAR
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(similar))


def unsettled_pairs(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts to compare next, of ``members`` (bucket, texts, id,
    size, short, shared) that ``labels`` (node, component) doesn't connect.

    In a bucket of at most ``SMALL`` texts these are all such pairs.  In a larger one
    every text meets one text, that with the greatest ``shared``, of each of the
    ``GROUPS`` groups with most members to which it doesn't belong.
    """
    labelled = members.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")
    speaker = F.max_by(F.struct("id", "size", "short"), F.struct("shared", "id")).alias("other")
    groups = labelled.groupBy("bucket", "texts", "label").agg(F.count("*").alias("members"), speaker)
    large = top_n_per_group(groups.where(F.col("texts") > SMALL), ["bucket"], [F.desc("members"), F.desc("other.id")], GROUPS)
    small = labelled.where(F.col("texts") <= SMALL).select("bucket", "label", F.struct("id", "size", "short").alias("other"))
    others = large.select("bucket", "label", "other").unionByName(small).withColumnRenamed("label", "other_label")
    alike = F.least("size", "other.size") >= SIMILAR * F.greatest("size", "other.size")
    apart = (F.col("label") != F.col("other_label")) & alike & (agreeing(F.col("short"), F.col("other.short")) >= AGREEING)
    return labelled.join(others, "bucket").where(apart).select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct()


def blocks_apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Every pair of texts in a large bucket that ``labels`` doesn't connect, as blocks:
    (bucket, one, other, id, label), in which texts with the same first three columns meet.

    A bucket's main group, that with most k-mers, has blocks of its own, which only meet
    those of the other texts.  A bucket with one group only has no rows.
    """
    labelled = members.where(F.col("texts") > SMALL).join(labels.withColumnRenamed("node", "id"), "id", "left")
    labelled = labelled.select("bucket", "id", F.greatest("size", F.lit(LEAST_SIZE)).alias("size"), F.coalesce("component", "id").alias("label"))
    groups = labelled.groupBy("bucket", "label").agg(F.sum("size").alias("size"))
    main = groups.groupBy("bucket").agg(F.max_by("label", F.struct("size", "label")).alias("main"), F.max("size").alias("most"), F.sum("size").alias("all"))
    blocks = main.where(F.col("all") > F.col("most")).select(
        "bucket", "main", F.ceil(F.col("most") / BLOCK).alias("of_main"), F.ceil((F.col("all") - F.col("most")) / BLOCK).alias("of_rest")
    )
    in_main, number = F.col("label") == F.col("main"), F.xxhash64("id")
    own = F.when(in_main, F.col("of_rest") + F.pmod(number, "of_main")).otherwise(F.pmod(number, "of_rest"))
    met = F.sequence(F.lit(0).cast("long"), F.col("of_rest") - 1 + F.when(in_main, 0).otherwise(F.col("of_main")))
    dealt = labelled.join(blocks, "bucket").select("bucket", "id", "label", own.alias("own"), F.explode(met).alias("met"))
    return dealt.select("bucket", F.least("own", "met").alias("one"), F.greatest("own", "met").alias("other"), "id", "label")


def _links_apart(block: pa.Table) -> pa.Table:
    """Links (a, b) that connect the texts of a block as all links between its groups do."""
    block = block.combine_chunks()
    ids, texts = (block.column(name).combine_chunks() for name in ("id", "text"))
    label = block.column("label").combine_chunks().dictionary_encode().indices.to_numpy().copy()
    kept_a, kept_b = [], []
    if len(label) and label.max() > 0:
        kmers, first = labelled_kmers(words_of(texts))
        size = np.diff(first)
        owner = np.repeat(np.arange(len(size)), size)
        _, column, count = np.unique(kmers, return_inverse=True, return_counts=True)
        order = np.argsort(column, kind="stable")
        order = order[count[column[order]] > 1]  # the others are in one text only
        owner, column = owner[order], (np.cumsum(count > 1) - 1)[column[order]]
        common = np.zeros((len(size), len(size)), np.float32)
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            low, high = np.searchsorted(column, [begin, begin + COLUMNS])
            holds = np.zeros((len(size), COLUMNS), np.float32)
            holds[owner[low:high], column[low:high] - begin] = 1
            common += holds @ holds.T
        # An alignment matches no more k-mers than both have in common.
        a, b = np.nonzero(common * (1 + SIMILAR) >= SIMILAR * np.add.outer(size, size).astype(np.float32) - 0.01)
        while True:
            open_pairs = (label[a] != label[b]) & (a < b)
            a, b = a[open_pairs], b[open_pairs]
            if not len(a):
                break
            some = max(1, min(500, BLOCK // int(size[a].max())))
            similar = aligned_similarity(texts.take(pa.array(a[:some])), texts.take(pa.array(b[:some]))) >= SIMILAR
            for x, y in zip(a[:some][similar].tolist(), b[:some][similar].tolist()):
                if label[x] != label[y]:
                    label[label == label[y]] = label[x]
                    kept_a.append(x)
                    kept_b.append(y)
            a, b = a[some:], b[some:]
    return pa.table({"a": ids.take(pa.array(kept_a, pa.int64())), "b": ids.take(pa.array(kept_b, pa.int64()))})


def duplicate_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, class_id, class_size) of every document.

    Documents are in one class if they are linked directly or in chains, a link
    being an aligned similarity of at least 0.8; ``class_id`` is the smallest id
    in the class.  Texts with the same words are always linked.  A null or
    wordless text is a class of its own.  Rows that share an id count as one
    document, which links their texts, but each get a row.  A null id has no class.
    """
    spark = documents.sparkSession
    ship_code(spark)
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sketches = stored(
        docs.mapInArrow(_sketched, f"id {id_type}, content_a long, content_b long, size long, bands array<long>, short array<long>"), "sketches"
    )
    content = ["content_a", "content_b"]
    texts = stored(
        sketches.groupBy(*content).agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("size", "bands", "short")]), "texts"
    )
    members = texts.select("id", "size", F.explode("bands").alias("bucket"))
    counted = stored(members.join(members.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1"), "bucket"), "counted")
    popular = counted.join(counted.groupBy("id").agg(F.sum("texts").alias("shared")), "id")
    hubs = popular.groupBy("bucket").agg(F.max_by("id", F.struct("shared", "id")).alias("hub"))
    shared = stored(popular.join(hubs, "bucket"), "buckets")
    # Stored by themselves, the ids are small enough to be sent to the texts.
    compared = stored(shared.select("id").distinct(), "compared")
    candidates = stored(docs.join(compared, "id").dropDuplicates(["id"]), "candidates")

    def links_among(pairs: DataFrame) -> DataFrame:
        """Of the pairs (a, b) those that an alignment confirms."""
        side = lambda name: candidates.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
        return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_aligned, f"a {id_type}, b {id_type}")

    def labels_from(links: DataFrame) -> DataFrame:
        """(node, component) of the linked texts."""
        return connected_components(links.select(F.col("a").alias("hub"), F.explode(F.array("a", "b")).alias("node")))

    # The hubs of every text's buckets, those of the largest buckets in front.
    by_size = F.array_sort(F.collect_set(F.struct((-F.col("texts")).alias("order"), "hub")))
    hubs = stored(shared.where("id != hub").groupBy(F.col("id").alias("b")).agg(F.array_distinct(by_size.getField("hub")).alias("hubs")), "hubs")
    # Different texts of one id.
    of_ids = sketches.where("id is not null").select(F.col("id").alias("row_id"), *content).distinct().join(texts.select("id", *content), content)
    repeated = of_ids.groupBy("row_id").agg(F.min("id").alias("a"), F.collect_set("id").alias("ids")).where(F.size("ids") > 1)
    links = stored(links_among(hubs.select(F.col("hubs")[0].alias("a"), "b")).unionByName(repeated.select("a", F.explode("ids").alias("b"))), "links")
    for begin, end in FURTHER_HUBS:
        label = lambda name: labels.select(F.col("node").alias(name), F.col("component").alias(f"label_{name}"))
        labels = labels_from(links)
        further = hubs.select(F.explode(F.slice("hubs", begin + 1, end - begin)).alias("a"), "b")
        apart = further.join(label("a"), "a", "left").join(label("b"), "b", "left")
        apart = apart.where(F.coalesce("label_a", "a") != F.coalesce("label_b", "b")).select("a", "b")
        links = links.unionByName(stored(links_among(apart), "links"))
    open_buckets = shared.join(texts.select("id", "short"), "id")
    while True:
        labels = labels_from(links)
        found = stored(links_among(unsettled_pairs(open_buckets, labels)), "links")
        if found.isEmpty():
            break
        links = links.unionByName(found)
        open_buckets = open_buckets.where(F.col("texts") > SMALL)  # the small ones are settled
    apart = stored(blocks_apart(shared, labels), "apart").join(candidates, "id")
    found = stored(apart.groupBy("bucket", "one", "other").applyInArrow(_links_apart, f"a {id_type}, b {id_type}"), "links")
    if not found.isEmpty():
        labels = labels_from(links.unionByName(found))

    classes = texts.join(labels.withColumnRenamed("node", "id"), "id", "left").select(*content, F.coalesce("component", "id").alias("class_id"))
    grouped = sketches.select("id", *content).distinct().join(classes, content).select("id", "class_id").distinct()
    sizes = grouped.groupBy("class_id").agg(F.count("*").alias("class_size"))
    found = docs.select("id").join(grouped.join(sizes, "class_id"), "id", "left")
    return found.select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def keep_first_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with one row of each class of near duplicates: one with the
    smallest id, also if rows repeat it or have none."""
    rows, row = numbered(documents)
    ids = rows.select(row, F.col(id_col).alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", row)).getField(row)
    kept = duplicate_classes(rows, row, text_col).join(ids, row).groupBy("class_id").agg(first.alias(row)).select(row)
    return rows.join(kept, row, "left_semi").select(documents.columns)


def document_classes(spark, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document of the corpus."""
    return duplicate_classes(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
