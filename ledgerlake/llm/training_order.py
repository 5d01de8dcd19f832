"""Token sequences in a random order, stored for sequential reading.

Documents become token ids, packed into sequences of one length.  A keyed
permutation gives every sequence its slot in the training order: a Feistel
network over the next power of four, repeated for numbers beyond the last slot
(cycle-walking).  Each shard file holds a range of slots as records of one size,
so a reader finds any slot by arithmetic and resumes where it stopped.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.arrow import ship_code, slices_by_bytes
from ledgerlake.llm.words import mix
from ledgerlake.session import work_dir

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Two bytes close each record, as Spark's text writer needs an end of line.
RECORD_END = "\n\n"
#: Stands for the id of documents that have none.
NO_ID = -(2**63)


def read_ranks(path: str | None = None) -> bytes:
    """The bytes of a rank file, by default the multilingual one in the folder
    that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    values = numbers.astype(np.uint64)
    walking = np.arange(len(values))
    while len(walking):
        high, low = values[walking] >> half, values[walking] & mask
        for turn in range(4):
            high, low = low, high ^ (mix(low + np.uint64((key * 4 + turn) % 2**40 << 20)) & mask)
        values[walking] = high << half | low
        walking = walking[values[walking] >= size]
    return values.astype(np.int64)


def _sequences(batches: Iterable[pa.RecordBatch], ranks: bytes, length: int) -> Iterator[pa.RecordBatch]:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    end = len(table)  # the first free id closes each document
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    part, place = TaskContext.get().partitionId(), 0
    tokens, owners = np.zeros(0, np.uint16), np.zeros(0, np.int64)

    def packed(count: int) -> pa.RecordBatch:
        nonlocal place, tokens, owners
        cut = count * length
        filled = np.full(cut, end, np.uint16)
        filled[: len(tokens[:cut])] = tokens[:cut]
        rows = [
            (part, place + i, filled[i * length : (i + 1) * length].astype("<u2").tobytes(), [d for d in np.unique(owners[i * length : (i + 1) * length]).tolist() if d != NO_ID])
            for i in range(count)
        ]
        place, tokens, owners = place + count, tokens[cut:], owners[cut:]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["part", "place", "tokens", "doc_ids"])

    for batch in slices_by_bytes(batches, "text"):
        texts = [(i, t) for i, t in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()) if t]
        ids = [np.array([*encoding.encode_ordinary(t), end], np.uint16) for _, t in texts]
        tokens = np.concatenate([tokens, *ids])
        owners = np.concatenate([owners, np.repeat(np.array([NO_ID if i is None else i for i, _ in texts], np.int64), [len(x) for x in ids])])
        if len(tokens) >= length:
            yield packed(len(tokens) // length)
    if len(tokens):
        yield packed(1)


def write_training_order(
    documents: DataFrame, path: str, ranks: bytes, key: int, length: int = 1024, shard_slots: int = 8192, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write all texts as shards under ``path``; return where each sequence is.

    Rows (slot, shard, offset in bytes, doc_ids, n_tokens).  A record holds
    ``length`` ids as little-endian 16-bit numbers and two closing bytes.  The
    vocabulary's size closes each document and fills the last sequence of an
    input partition.  Null and empty texts give no tokens; no texts, no shards.
    Texts without an id are stored too, but ``doc_ids`` doesn't name them.
    """
    spark = documents.sparkSession
    ship_code(spark)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    stored = work_dir(spark, "sequences")
    found = texts.mapInArrow(partial(_sequences, ranks=ranks, length=length), "part long, place long, tokens binary, doc_ids array<long>")
    found.write.option("compression", "zstd").parquet(stored)
    sequences = spark.read.parquet(stored)
    parts = sequences.groupBy("part").agg(F.count("*").alias("rows"))  # one row for each input partition
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = parts.agg(F.sum("rows")).first()[0] or 0

    @F.pandas_udf("long")
    def slot_of(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, key))

    placed = sequences.join(F.broadcast(parts.select("part", before.alias("before"))), "part").withColumn("slot", slot_of(F.col("before") + F.col("place")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / shard_slots))
    shards = max(1, -(-total // shard_slots))
    records = placed.select("shard", "slot", F.col("tokens").cast("string").alias("value"))
    ordered = records.repartition(shards, "shard").sortWithinPartitions("shard", "slot").select("shard", "value")
    ordered.write.partitionBy("shard").option("lineSep", RECORD_END).text(path)
    return placed.select(
        "slot", "shard", (F.col("slot") % shard_slots * (2 * length + len(RECORD_END))).alias("offset"), "doc_ids", F.lit(length).alias("n_tokens")
    )


def read_from(spark: SparkSession, path: str, slot: int, length: int = 1024, shard_slots: int = 8192) -> DataFrame:
    """(slot, tokens) of all sequences from ``slot`` on; earlier shards aren't read."""
    files = spark.read.format("binaryFile").load(path).where(F.col("shard") >= slot // shard_slots)
    stride = 2 * length + len(RECORD_END)
    places = F.sequence(F.lit(0), (F.col("length") / stride).cast("int") - 1)
    rows = files.select("shard", "content", F.explode(places).alias("place"))
    found = rows.select((F.col("shard") * shard_slots + F.col("place")).alias("slot"), F.substring("content", F.col("place") * stride + 1, F.lit(2 * length)).alias("tokens"))
    return found.where(F.col("slot") >= slot)


def corpus_in_training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole corpus in training order; return each sequence's place."""
    documents = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return write_training_order(documents, work_dir(spark, "training-order"), read_ranks(), key=2024)
