"""Language of a text by a string kernel.

Two texts are as similar as the byte sequences of length 1 to 3 that both hold
(a blended spectrum of presences, scaled to 1 for a text with itself).  Kernel
ridge regression, one language against the rest, is fitted on a sample of
labelled texts through a few landmark texts (the Nyström method), so judging a
batch of texts takes two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrow import replace_column, ship_code, slices_by_bytes, utf8_bytes

UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[0x41:0x5B] += 32
_LETTER = np.zeros(256, bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True


class LanguageModel(NamedTuple):
    """languages; sequences known to the landmarks (sorted codes); landmarks as
    rows of scaled presences; weights from landmark similarities to languages."""

    languages: list[str]
    sequences: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


def _codes(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For lengths 1 to 3 the code of the sequence at each byte, 0 where it
    would reach into the next text."""
    code = np.zeros(len(data), np.uint32)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    for length in (1, 2, 3):
        code[: len(data) - length + 1] |= _LOWER[data[length - 1 :]] << np.uint32(8 * (length - 1))
        yield np.where(left >= length, code | np.uint32(length << 24), 0)


def _presences(column: pa.Array, column_of: np.ndarray, width: int) -> np.ndarray:
    """Texts as rows of 0 and 1: which known sequences each one holds, scaled
    to length 1."""
    data, offsets = utf8_bytes(column)
    held = np.zeros((len(column), width + 1), bool)  # the first column takes the unknown ones
    owner = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(offsets))
    for codes in _codes(data, offsets):
        held[owner, column_of[codes]] = True
    held = held[:, 1:].astype(np.float32)
    return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


def _column_table(sequences: np.ndarray) -> np.ndarray:
    """From a code to its number, from 1; 0 for a code that isn't listed.  Pages
    that stay 0 take no memory."""
    table = np.zeros(4 << 24, np.uint16 if len(sequences) < 2**16 else np.int32)
    table[sequences] = np.arange(1, len(sequences) + 1)
    return table


def fit(texts: list[str], languages: list[str], landmarks_each: int = 40, ridge: float = 1e-3) -> LanguageModel:
    """Fit on texts and their languages; the first ``landmarks_each`` texts of
    each language are the landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros(0, np.uint32), np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))
    label = np.array([names.index(language) for language in languages])
    chosen = np.concatenate([np.flatnonzero(label == i)[:landmarks_each] for i in range(len(names))])
    column = pa.array(texts, pa.string())
    sequences = np.unique(np.concatenate([np.unique(c) for c in _codes(*utf8_bytes(column.take(pa.array(chosen))))]))
    sequences = sequences[sequences > 0]
    table = _column_table(sequences)
    blocks = [_presences(column[i : i + 256], table, len(sequences)) for i in range(0, len(texts), 256)]
    landmarks = _presences(column.take(pa.array(chosen)), table, len(sequences))
    similar = np.concatenate([block @ landmarks.T for block in blocks]).astype(np.float64)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    useful = values > 1e-6 * max(values.max(), 1e-12)
    features = vectors[:, useful] / np.sqrt(values[useful])
    mapped = similar @ features
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    # Each language weighs the same, however many of its texts there are.
    weight = (1 / np.bincount(label))[label, None]
    gram = mapped.T @ (weight * mapped) + ridge * np.eye(mapped.shape[1])
    weights = features @ np.linalg.solve(gram, mapped.T @ (weight * target))
    return LanguageModel(names, sequences, landmarks, weights.astype(np.float32))


def _with_letter(column: pa.Array) -> np.ndarray:
    """Which texts hold a letter."""
    data, offsets = utf8_bytes(column)
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    known = letters[offsets[1:]] > letters[offsets[:-1]]
    for i in np.flatnonzero(~known & (offsets[1:] > offsets[:-1])):
        known[i] = any(c.isalpha() for c in column[int(i)].as_py())
    return known


def _judge(column: pa.Array, model: LanguageModel, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the likeliest language of each text (-1: unknown), and score."""
    known = _with_letter(column)
    if not model.languages:
        return np.full(len(column), -1), np.zeros(len(column))
    values = _presences(column, table, len(model.sequences)) @ model.landmarks.T @ model.weights
    best = values.argmax(axis=1)
    score = np.clip((values.max(axis=1) + 1) / 2, 0, 1).astype(np.float64)
    return np.where(known, best, -1), np.where(known, score, 0.0)


_tables: dict[int, np.ndarray] = {}


def _table_of(model: LanguageModel) -> np.ndarray:
    """The lookup table of the last model used by this Python worker."""
    key = hash(model.sequences.tobytes())
    if key not in _tables:
        _tables.clear()
        _tables[key] = _column_table(model.sequences)
    return _tables[key]


def _predicted(batches: Iterable[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    model = sent.value
    table = _table_of(model)
    for batch in slices_by_bytes(batches, "text", rows=1000):
        best, score = _judge(batch.column("text"), model, table)
        names = pa.array([*model.languages, UNKNOWN]).take(pa.array(best % (len(model.languages) + 1)))
        yield pa.RecordBatch.from_arrays([batch.column(0), names, pa.array(score)], names=["id", "lang_pred", "score"])


def _recognised(batches: Iterable[pa.RecordBatch], text_col: str, lang_col: str | None, sent) -> Iterator[pa.RecordBatch]:
    model = sent.value
    table = _table_of(model) if model.languages else None
    for batch in slices_by_bytes(batches, text_col, rows=1000):
        batch = batch.filter(pa.array(_with_letter(batch.column(text_col))))
        if not lang_col or not model.languages:
            yield batch
            continue
        unnamed = np.flatnonzero(batch.column(lang_col).is_null().to_numpy(zero_copy_only=False))
        if len(unnamed):
            best, _ = _judge(batch.column(text_col).take(pa.array(unnamed)), model, table)
            names = batch.column(lang_col).to_pylist()
            for i, language in zip(unnamed.tolist(), best.tolist()):
                names[i] = model.languages[language]
            batch = replace_column(batch, lang_col, pa.array(names, pa.string()))
        yield batch


def learning_rows(id_col: str = "doc_id") -> Column:
    """The two thirds of all documents to learn from; the rest is held out."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(3)) != 1


def fit_on_sample(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", texts_each: int = 500
) -> LanguageModel:
    """Fit on about ``texts_each`` labelled documents of each language, drawn by
    a hash of their ids from those to learn from.  Only this sample, whose size
    doesn't depend on the corpus, reaches the driver.  Null texts and languages
    are left out; without any label every text's language stays unknown."""
    rows = documents.where(learning_rows(id_col) & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    if not counts:
        return fit([], [])
    share = F.coalesce(*[F.when(F.col(lang_col) == name, F.lit(texts_each / n)) for name, n in counts.items()])
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = rows.where(draw < share).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    found = sorted(map(tuple, sample.collect()), key=lambda row: (str(row[0]), row[1], row[2]))
    return fit([text for _, _, text in found], [lang for _, lang, _ in found])


def predict(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score from 0 to 1) of each document's whole text.  A null
    text or one without a letter is ``und`` with score 0."""
    ship_code(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return texts.mapInArrow(partial(_predicted, sent=sent), schema).withColumnRenamed("id", id_col)


def keep_recognised(documents: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``documents`` without texts that are in no language: those that are null or
    hold no letter.  A document without a language gets the one that the model
    predicts, and stays without it if the model has learned none."""
    ship_code(documents.sparkSession)
    sent = documents.sparkSession.sparkContext.broadcast(model)
    named = lang_col if lang_col in documents.columns else None
    return documents.mapInArrow(partial(_recognised, text_col=text_col, lang_col=named, sent=sent), documents.schema)


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The predicted language of every document of the corpus, and whether the
    document was held out from learning."""
    documents = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    found = predict(documents, fit_on_sample(documents))
    return found.select("doc_id", (~learning_rows()).alias("held_out"), "lang_pred", "score")
