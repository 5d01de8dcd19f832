"""Finding and cutting benchmark passages in training documents.

Every batch of documents is indexed with an FM-index over its words, and each
benchmark phrase (a window of consecutive words) is looked up in it.  The text
never leaves its task, so the work needs no shuffle; the benchmark goes to the
tasks in blocks of a fixed size, one pass for each block.

Before indexing, words that no benchmark item uses become gaps, and stretches
between gaps that are shorter than the shortest phrase are left out: no phrase
can lie there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrow import list_array, replace_column, ship_code, slices_by_bytes
from ledgerlake.llm.fm_index import FMIndex
from ledgerlake.llm.words import Words, words_of
from ledgerlake.session import numbered

#: Bytes of benchmark text that go to every task at once.
BLOCK_BYTES = 16_000_000
#: Words in an indexed segment; longer stretches are cut with an overlap.
SEGMENT_WORDS = 64

PASSAGES = "n_words long, spans array<struct<first_word: long, end_word: long>>, item_ids array<string>"


class Phrases(NamedTuple):
    """Distinct phrases of a benchmark block as numbers of its vocabulary,
    filled up with zeros, and the items that each one comes from."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    first_item: np.ndarray  # of phrase i: items[first_item[i]:first_item[i + 1]]
    items: np.ndarray
    item_ids: list[str]


def phrases_of(item_ids: list, texts: list[str | None], window: int) -> Phrases:
    """All windows of ``window`` words; a shorter text is one phrase.  Phrases
    of an item without an id count, but name no item."""
    words = words_of(pa.array(texts, pa.string()))
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    rows: dict[tuple, set[int]] = {}
    for item, (first, end) in enumerate(zip(words.first[:-1], words.first[1:])):
        own = (numbers[first:end] + 1).tolist()
        for at in range(max(1, len(own) - window + 1) if own else 0):
            rows.setdefault(tuple(own[at : at + window]), set()).update([] if item_ids[item] is None else [item])
    filled = np.zeros((len(rows), window), np.int64)
    for i, phrase in enumerate(rows):
        filled[i, : len(phrase)] = phrase
    sizes = [len(items) for items in rows.values()]
    return Phrases(
        vocabulary,
        filled,
        np.array([len(phrase) for phrase in rows], np.int64),
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
        np.array([item for items in rows.values() for item in sorted(items)], np.int64),
        [str(i) for i in item_ids],
    )


def _repeated_ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (sizes[0] numbers), then first[1], ..."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - sizes), sizes)


def _segments(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """The text to index, and each of its places as a word of the batch."""
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    numbers = np.where(phrases.vocabulary[at] == words.hashes, at + 1, 0)
    known = numbers > 0
    breaks = np.zeros(len(known) + 1, bool)
    breaks[words.first] = True
    start = np.flatnonzero(known & (breaks[:-1] | ~np.concatenate([[False], known[:-1]])))
    end = np.flatnonzero(known & (breaks[1:] | ~np.concatenate([known[1:], [False]]))) + 1
    long_enough = end - start >= phrases.lengths.min()
    start, end = start[long_enough], end[long_enough]
    overlap = phrases.words.shape[1] - 1
    step = max(SEGMENT_WORDS, 2 * overlap + 2) - overlap
    pieces = np.maximum(1, -(-(end - start - overlap) // step))
    first = _repeated_ranges(np.zeros(len(start), np.int64), pieces) * step + np.repeat(start, pieces)
    size = np.minimum(step + overlap, np.repeat(end, pieces) - first)
    places = _repeated_ranges(first, size + 1)  # one more for the closing 0
    text = numbers[np.minimum(places, len(numbers) - 1)]
    text[np.cumsum(size + 1) - 1] = 0
    return text, places


def _occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word and phrase number of every occurrence of a phrase."""
    none = np.zeros(0, np.int64)
    if not len(phrases.lengths) or not len(words.hashes):
        return none, none
    text, places = _segments(words, phrases)
    if not len(text):
        return none, none
    index = FMIndex(text, len(phrases.vocabulary))
    low, high = index.search(phrases.words, phrases.lengths)
    rows = _repeated_ranges(low, high - low)
    return places[index.locate(rows)], np.repeat(np.arange(len(low)), high - low)


def _spans(words: Words, found: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merged spans (text, first word, end word) of all occurrences."""
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(depth, found, 1)
    np.add.at(depth, found + lengths, -1)
    hit = np.cumsum(depth)[:-1] > 0
    breaks = np.zeros(len(hit) + 1, bool)
    breaks[words.first] = True
    first = np.flatnonzero(hit & (breaks[:-1] | ~np.concatenate([[False], hit[:-1]])))
    end = np.flatnonzero(hit & (breaks[1:] | ~np.concatenate([hit[1:], [False]]))) + 1
    return np.searchsorted(words.first, first, side="right") - 1, first, end


def _passages_in(batches: Iterable[pa.RecordBatch], id_col: str, text_col: str, block) -> Iterator[pa.RecordBatch]:
    phrases: Phrases = block.value
    for batch in slices_by_bytes(batches, text_col):
        words = words_of(batch.column(text_col))
        found, phrase = _occurrences(words, phrases)
        text, first, end = _spans(words, found, phrases.lengths[phrase])
        origin = words.first[text]
        spans = pa.StructArray.from_arrays([pa.array(first - origin), pa.array(end - origin)], ["first_word", "end_word"])
        sizes = phrases.first_item[phrase + 1] - phrases.first_item[phrase]
        items = phrases.items[_repeated_ranges(phrases.first_item[phrase], sizes)]
        in_text = np.repeat(np.searchsorted(words.first, found, side="right") - 1, sizes)
        pairs = np.unique(in_text * len(phrases.item_ids) + items)
        owner, item = np.divmod(pairs, max(1, len(phrases.item_ids)))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(id_col),
                pa.array(np.diff(words.first)),
                list_array(np.bincount(text, minlength=len(batch)), spans),
                list_array(np.bincount(owner, minlength=len(batch)), pa.array([phrases.item_ids[i] for i in item], pa.string())),
            ],
            names=[id_col, "n_words", "spans", "item_ids"],
        )


def _cut(column: pa.Array, words: Words, spans: Iterable[tuple[int, int, int]]) -> pa.Array:
    """The texts without the spans (text, first word, end word), given in order."""
    changed: dict[int, list[bytes]] = {}
    reached: dict[int, int] = {}
    base = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))])
    for text, first, end in spans:
        whole = column[int(text)].as_py().encode()
        kept = changed.setdefault(text, [])
        kept.append(whole[reached.get(text, 0) : int(words.start[first] - base[text])])
        reached[text] = int(words.end[end - 1] - base[text])
    texts = column.to_pylist()
    for text, kept in changed.items():
        texts[text] = b"".join([*kept, texts[text].encode()[reached[text] :]]).decode()
    return pa.array(texts, column.type)


def _without_passages(batches: Iterable[pa.RecordBatch], text_col: str, block) -> Iterator[pa.RecordBatch]:
    phrases: Phrases = block.value
    for batch in slices_by_bytes(batches, text_col):
        column = batch.column(text_col)
        words = words_of(column)
        found, phrase = _occurrences(words, phrases)
        if len(found):
            spans = zip(*_spans(words, found, phrases.lengths[phrase]))
            batch = replace_column(batch, text_col, _cut(column, words, spans))
        yield batch


def _without_spans(batches: Iterable[pa.RecordBatch], text_col: str, spans_col: str, columns: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices_by_bytes(batches, text_col):
        column, lists = batch.column(text_col), batch.column(spans_col).to_pylist()
        batch = batch.select(columns)
        if any(lists):
            words = words_of(column)
            spans = ((i, words.first[i] + s["first_word"], words.first[i] + s["end_word"]) for i, own in enumerate(lists) for s in own)
            batch = replace_column(batch, text_col, _cut(column, words, spans))
        yield batch


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> Iterator:
    """The benchmark's phrases as broadcast blocks of bounded size."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES) or 1
    for block in range(count):
        part = items if count == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block)
        rows = part.collect()
        phrases = phrases_of([r.item for r in rows], [r.text for r in rows], window)
        yield benchmark.sparkSession.sparkContext.broadcast(phrases)


def _passages(texts: DataFrame, key_col: str, text_col: str, block) -> DataFrame:
    """The passages of one block in each text."""
    key_type = texts.schema[key_col].dataType.simpleString()
    return texts.mapInArrow(partial(_passages_in, id_col=key_col, text_col=text_col, block=block), f"`{key_col}` {key_type}, {PASSAGES}")


def _passages_of_all(texts: DataFrame, key_col: str, text_col: str, blocks: list) -> DataFrame:
    """The passages of all blocks in each text; no two texts may share a key."""
    rows = reduce(DataFrame.unionByName, [_passages(texts.select(key_col, text_col), key_col, text_col, block) for block in blocks])
    # Ranges of several blocks can overlap: merge them in order.
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))),
        F.expr("CAST(array() AS array<struct<first_word: long, end_word: long>>)"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end_word"] >= span["first_word"]),
            F.concat(
                F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(
                    F.struct(
                        F.try_element_at(done, F.lit(-1))["first_word"].alias("first_word"),
                        F.greatest(F.try_element_at(done, F.lit(-1))["end_word"], span["end_word"]).alias("end_word"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(span))),
    )
    return rows.groupBy(key_col).agg(
        F.max("n_words").alias("n_words"),
        merged.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    )


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Where benchmark passages occur in each document.

    One row per document: its id, ``n_words``, ``spans`` (merged word ranges
    that lie inside any phrase) and ``item_ids`` (items with a phrase there, as
    text, in order).  A phrase is ``window`` consecutive words of an item, or
    all words of a shorter one.  A null or wordless text has no words and no
    spans; an item without words never occurs, one without an id has spans but no
    entry in ``item_ids``; an empty benchmark gives empty lists.  Repeated documents and items each keep their own entry.
    """
    ship_code(documents.sparkSession)
    texts = documents.select(id_col, text_col)
    blocks = list(_blocks(benchmark, item_col, item_text_col, window))
    if len(blocks) == 1:
        return _passages(texts, id_col, text_col, blocks[0]).withColumn("item_ids", F.array_sort(F.array_distinct("item_ids")))
    texts, row = numbered(texts)
    texts = texts.select(F.struct(F.col(row).alias("row"), F.col(id_col).alias("id")).alias("key"), F.col(text_col).alias("text"))
    return _passages_of_all(texts, "key", "text", blocks).select(F.col("key.id").alias(id_col), "n_words", "spans", "item_ids")


def cut_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """``documents`` with every benchmark passage cut out of its text.

    All rows, other columns and texts without a passage stay as they are; a
    text that is nothing but a passage keeps what stands around its words.
    """
    ship_code(documents.sparkSession)
    blocks = list(_blocks(benchmark, item_col, item_text_col, window))
    if len(blocks) == 1:
        return documents.mapInArrow(partial(_without_passages, text_col=text_col, block=blocks[0]), documents.schema)
    # Cut only once all blocks' passages are known: a cut hides and creates others.
    rows, row = numbered(documents)
    spans = f"{row}_spans"
    found = _passages_of_all(rows, row, text_col, blocks).select(row, F.col("spans").alias(spans))
    cut = partial(_without_spans, text_col=text_col, spans_col=spans, columns=documents.columns)
    return rows.join(found, row).mapInArrow(cut, documents.schema)


def benchmark_overlap(spark, tables_dir: str) -> DataFrame:
    """Per document of the corpus: its words, those inside a benchmark passage,
    and how many items (with a digest of their ids) the passages come from."""
    tables = tables_dir.rstrip("/")
    found = find_passages(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end_word"] - s["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
