"""Near duplicates by 64-bit fingerprints that differ in at most four bits.

A fingerprint bit is 1 if it is set in over half of the hashes of a text's
4-word shingles, so similar texts get similar fingerprints.  To find all pairs
within four bits without comparing everything, a fingerprint is cut into three
segments.  The errors of a pair then fall in one of two ways:

* a segment has none, and both fingerprints hold it exactly; or
* they are spread 2, 1 and 1.  Then two segments have one error each, and of one
  of these two a half has none.  The other is read as a word of the binary Golay
  code: words one error apart share a codeword among those within four errors of
  either, which are at most six.

The keys made from this are joined, and the distance decides.  The method is
exact.  In a bucket of more than a few fingerprints these aren't joined in pairs:
one task finds the bucket's groups and gives a link for each member.  A bucket so
full that its pairs outnumber the fingerprints within two bits of its members is
linked through these instead: two fingerprints are within four bits exactly if one
lies within two bits of both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.arrow import list_array, ship_code
from ledgerlake.operators.graph import connected_components
from ledgerlake.session import stored

#: Words of a shingle, seed of its hash, and the bits by which linked fingerprints may differ.
SHINGLE, SEED, DISTANCE = 4, 42, 4
#: Bits of the three segments, lowest first.
SEGMENTS = (22, 21, 21)
#: Hashes whose bits are counted at once.
HASHES = 1 << 16
#: Members of a bucket that are joined in pairs.
FEW = 32
#: Members from which on a bucket is linked through their neighbours: twice the
#: 2,081 fingerprints within two bits of one.
FULL = 4162
#: Generator x^11+x^10+x^6+x^5+x^4+x^2+1 of the Golay code with 12 data and 11 check bits.
GENERATOR, LENGTH, CHECK = 0b110001110101, 23, 11


def fingerprint(text: str | None) -> int:
    """The fingerprint of a whole text.  A-Z count as a-z, words end at ASCII
    white space, and fewer than four words are one shingle.  A text without words
    has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(SHINGLE, len(words)) - 1
    spans = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist()))
    counts = np.zeros(64, np.int64)
    for first in range(0, len(spans), HASHES):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[first : first + HASHES]], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(spans), bitorder="little").view(np.uint64)[0])


def _fingerprinted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint(text.as_py()) for text in batch.column("text")), np.uint64, len(batch))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], names=["id", "bits"])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders by the generator: equal for words that differ by a codeword."""
    words = words.copy()
    for bit in range(LENGTH - 1, CHECK - 1, -1):
        words ^= ((words >> bit) & 1) * (GENERATOR << (bit - CHECK))
    return words


@cache
def _errors() -> np.ndarray:
    """For each syndrome the errors of up to four bits that have it: one of up to
    three bits, and where that has three, five of four bits (-1 where there are none)."""
    found = np.full((1 << CHECK, 6), -1, np.int64)
    used = np.zeros(1 << CHECK, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << bit for bit in bits) for bits in combinations(range(LENGTH), weight)], np.int64)
        for error, syndrome in zip(errors.tolist(), _syndromes(errors).tolist()):
            found[syndrome, used[syndrome]] = error
            used[syndrome] += 1
    return found


def keys_of(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices with a row of keys for each fingerprint, -1 being none.  For
    any two fingerprints within four bits, a key of one's first row is in the
    other's second row."""
    shifts = np.cumsum((0, *SEGMENTS[:-1]))
    segments = [((fingerprints >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64) for shift, width in zip(shifts, SEGMENTS)]
    kind = iter(range(16))
    stored_keys = [segment[:, None] | next(kind) << LENGTH for segment in segments]
    sought_keys = list(stored_keys)
    for i, segment in enumerate(segments):
        errors = _errors()[_syndromes(segment)]
        codewords = np.where(errors >= 0, (segment[:, None] ^ errors) >> CHECK, -1)
        other = segments[(i + 1) % 3]
        for half in (other & 0x7FF, other >> CHECK):
            keys = np.where(codewords >= 0, codewords << CHECK | half[:, None] | next(kind) << LENGTH, -1)
            stored_keys.append(keys[:, :1])
            sought_keys.append(keys)
    return np.hstack(stored_keys), np.hstack(sought_keys)


def _keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrices = keys_of(batch.column("bits").to_numpy().view(np.uint64))
        lists = [list_array((keys >= 0).sum(axis=1), pa.array(keys[keys >= 0])) for keys in matrices]
        yield pa.RecordBatch.from_arrays([batch.column("bits"), *lists], names=["bits", "stored", "sought"])


def _up_to_two_bits() -> list[int]:
    """All 64-bit numbers with at most two bits set, as signed integers."""
    numbers = [sum(1 << bit for bit in bits) for weight in range(3) for bits in combinations(range(64), weight)]
    return np.array(numbers, np.uint64).view(np.int64).tolist()


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _bucket_links(bucket: pa.Table) -> pa.Table:
    """Links (node, hub) that join the fingerprints of one bucket as all its pairs
    within ``DISTANCE`` would.  Each is linked to the first one found near it."""
    rest = np.unique(bucket.column("node").to_numpy().view(np.uint64))
    nodes, hubs, reached = [], [], []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        hub = reached.pop()
        near = np.bitwise_count(rest ^ hub) <= DISTANCE
        if near.any():
            found, rest = rest[near], rest[~near]
            reached.extend(found)
            nodes += [found, [hub]]
            hubs.append(np.full(len(found) + 1, hub))
    columns = [np.concatenate([np.array([], np.uint64), *parts]).astype(np.uint64).view(np.int64) for parts in (nodes, hubs)]
    return pa.table(columns, names=["node", "hub"])


def links_within_distance(fingerprints: DataFrame, full: int = FULL, few: int = FEW) -> DataFrame:
    """(node, hub) of ``fingerprints``, distinct values in column ``bits``: two of
    them share a hub, or are linked through others that do, exactly if steps of up
    to four bits lead from one to the other.  Buckets of more than ``few``
    fingerprints are each linked by one task, and those of more than ``full``
    through the neighbours of their members."""
    keyed = stored(fingerprints.mapInArrow(_keyed, "bits long, stored array<long>, sought array<long>"), "keys")
    kept = keyed.select(F.explode("stored").alias("key"), F.col("bits").alias("hub"))
    sought = keyed.select(F.explode("sought").alias("key"), F.col("bits").alias("node"))
    large = stored(kept.groupBy("key").count().where(F.col("count") > min(few, full)), "large")
    crowded = large.where(F.col("count") > full).select("key")
    near = (F.col("node") < F.col("hub")) & (_distance("node", "hub") <= DISTANCE)
    pairs = kept.join(large, "key", "left_anti").join(sought, "key").where(near).select("node", "hub").distinct()
    links = stored(pairs, "pairs").select(F.explode(F.array("node", "hub")).alias("node"), "hub")
    if large.isEmpty():
        return links
    within = sought.join(large.where(F.col("count") <= full), "key", "left_semi").groupBy("key")
    links = links.unionByName(stored(within.applyInArrow(_bucket_links, "node long, hub long").distinct(), "links"))
    if crowded.isEmpty():
        return links
    members = sought.join(crowded, "key", "left_semi").select("node").distinct()
    around = members.select("node", F.explode(F.lit(_up_to_two_bits())).alias("bits")).select("node", F.col("node").bitwiseXOR(F.col("bits")).alias("around"))
    # Members around one value are linked to the smallest of them.
    smallest = around.groupBy("around").agg(F.min("node").alias("hub"), F.count("*").alias("nodes")).where("nodes > 1")
    through = around.join(smallest, "around").select("node", "hub").distinct()
    return links.unionByName(through)


def fingerprint_components(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``documents``.

    ``fingerprint`` has 16 hex digits.  Fingerprints that differ in at most four
    bits are linked, and ``component_id`` is the smallest id that links lead to,
    the row's own included.  Null, empty and wordless texts have fingerprint 0 and
    are linked like all others.  Rows that repeat an id each get a row; a null id
    is never the smallest unless its component has no other.
    """
    ship_code(documents.sparkSession)
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    found = stored(docs.mapInArrow(_fingerprinted, f"id {id_type}, bits long"), "fingerprints")
    distinct = found.groupBy("bits").agg(F.min("id").alias("first"))
    links = links_within_distance(distinct.select("bits"))
    labels = connected_components(links).withColumnRenamed("node", "bits")
    of_bits = stored(distinct.join(labels, "bits", "left").withColumn("component", F.coalesce("component", "bits")), "labelled")
    smallest = of_bits.groupBy("component").agg(F.min("first").alias("component_id"))
    components = of_bits.join(smallest, "component").select("bits", "component_id")
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return found.join(components, "bits").select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document of the corpus."""
    return fingerprint_components(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
