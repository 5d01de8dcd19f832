"""Encoding texts with a merge-type (BPE) SentencePiece model, and decoding.

A text's encoding is the only split into pieces in which every two neighbours,
merged again on their own, come out as the same two pieces.  The encoder walks
forward with the longest piece at each place, found with an Aho-Corasick
automaton, goes back when a piece doesn't fit its neighbour, and notes in a
bitfield the places from which no split leads on.  That takes time linear in
the text, however long a word is.

No merge crosses two characters that stand side by side in no piece, so texts
are cut there and the parts' encodings are kept for reuse.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from operator import add
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ledgerlake.llm.arrow import list_array, replace_column, ship_code, slices_by_bytes

SPACE = "▁"  # how the model writes a space
#: Parts whose encodings a Python worker keeps at a time, unless told otherwise.
KEPT_PARTS = 800_000
#: Pairs of pieces of which it keeps whether they fit.
KEPT_PAIRS = 200_000


class Part(NamedTuple):
    """The encoding of a part of a text: its ids, comma-separated; how many
    they are; and the text that they stand for."""

    ids: str
    count: int
    text: str


class PieceEncoder:
    """Encodes with the model in ``model`` (the bytes of a .model file that
    neither changes characters nor drops spaces, and has byte pieces)."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(library.get_piece_size())
        self.pieces = [library.id_to_piece(i) for i in numbers]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in numbers if library.is_byte(i)}
        if len(self.byte_ids) != 256 or library.encode("  é") != library.encode(SPACE + " é"):
            raise ValueError("the model must have byte pieces and keep texts as they are")
        self.byte_of = {i: byte for byte, i in self.byte_ids.items()}
        special = lambda i: library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i)
        self.ids = {self.pieces[i]: i for i in numbers if not special(i)}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.joined = {a + b for piece in self.ids for a, b in pairwise(piece)}
        self.characters = {c for piece in self.ids for c in piece}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merge(piece) == [piece]:  # others never come out of merging
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.kept_parts = KEPT_PARTS
        self.recent: dict[str, Part] = {}
        self.older: dict[str, Part] = {}
        # Where the model's pieces allow it, a part ends after letters, and
        # before the spaces that lead a word; else a text is one part.
        apart = all(a == SPACE if b == SPACE else b.isalpha() or not a.isalpha() for a, b in self.joined)
        self.parts = re.compile(rf"{SPACE}*(?:[^\w{SPACE}]|[\d_])*[^\W\d_]+|{SPACE}*(?:[^\w{SPACE}]|[\d_])+|{SPACE}+" if apart else "(?s).+")

    def merge(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until
        no two form a piece."""
        symbols = list(text)
        while True:
            best = max(
                ((self.scores[a + b], -i) for i, (a, b) in enumerate(pairwise(symbols)) if a + b in self.scores), default=None
            )
            if best is None:
                return symbols
            symbols[-best[1] : 2 - best[1]] = ["".join(symbols[-best[1] : 2 - best[1]])]

    def fit(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' characters gives these pieces again."""
        pair = self.ids[left] << 32 | self.ids[right]
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) >= KEPT_PAIRS:
                self.fits.clear()
            known = self.fits[pair] = self.merge(left + right) == [left, right]
        return known

    def split(self, text: str) -> list[str]:
        """The pieces of a text whose characters are all pieces."""
        lengths: list[list[int]] = [[] for _ in text]  # of the pieces from each place, short to long
        for last, length in self.automaton.iter(text):
            lengths[last - length + 1].append(length)
        open_places = bytearray(b"\x01") * (len(text) + 1)
        found: list[str] = []
        at, tried = 0, len(lengths[0])
        while at < len(text):
            left, step = found[-1] if found else None, 0
            while tried:
                tried -= 1
                end = at + lengths[at][tried]
                if open_places[end] and (left is None or self.fit(left, text[at:end])):
                    step = end - at
                    break
            if step:
                found.append(text[at : at + step])
                at += step
                tried = len(lengths[at]) if at < len(text) else 0
            else:
                open_places[at] = 0
                if not found:
                    raise ValueError(f"no pieces cover {text[:50]!r}")
                at -= len(found[-1])
                tried = lengths[at].index(len(found.pop()))
        return found

    def part(self, text: str) -> Part:
        """The encoding of a part, from those kept or anew."""
        known = self.recent.get(text)
        if known is None:
            known = self.older.get(text) or self._encode(text)
            if len(self.recent) >= self.kept_parts // 2:
                self.older, self.recent = self.recent, {}
            self.recent[text] = known
        return known

    def _encode(self, text: str) -> Part:
        joined = self.joined
        cuts = [i for i, pair in enumerate(map(add, text, text[1:]), 1) if pair not in joined]
        if cuts:
            parts = [self.part(text[a:b]) for a, b in pairwise([0, *cuts, len(text)])]
            whole = "".join(p.text for p in parts)
            return Part(",".join(p.ids for p in parts), sum(p.count for p in parts), text if whole == text else whole)
        if text in self.characters and text not in self.ids or text not in self.characters and len(text) == 1:
            ids = [self.byte_ids[byte] for byte in text.encode()]
        else:
            ids = [self.ids[piece] for piece in self.split(text)]
        decoded = self.decode_pieces(ids)
        return Part(",".join(map(str, ids)), len(ids), text if decoded == text else decoded)

    def decode_pieces(self, ids: Iterable[int]) -> str:
        """The pieces' text, with spaces as the model writes them; runs of byte
        pieces are read as UTF-8."""
        out: list[str] = []
        waiting = bytearray()
        for i in ids:
            if i in self.byte_of:
                waiting.append(self.byte_of[i])
                continue
            if waiting:
                out.append(waiting.decode(errors="replace"))
                waiting.clear()
            out.append(self.pieces[i])
        return "".join(out) + waiting.decode(errors="replace")

    def encode_text(self, text: str | None) -> Part:
        """The encoding of a whole text; a null or empty one has no ids."""
        if not text:
            return Part("", 0, "")
        kept = self.recent.get
        ids, counts, texts = zip(*[kept(p) or self.part(p) for p in self.parts.findall(SPACE + text.replace(" ", SPACE))])
        # The first space is the model's own.
        return Part(",".join(ids), sum(counts), "".join(texts)[1:].replace(SPACE, " "))

    def encode(self, text: str | None) -> list[int]:
        ids = self.encode_text(text).ids
        return [int(i) for i in ids.split(",")] if ids else []

    def decode(self, ids: Iterable[int]) -> str:
        text = self.decode_pieces(ids).replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text

    def forget(self) -> None:
        """Free what was kept of the texts encoded so far."""
        self.recent, self.older = {}, {}
        self.fits.clear()


_encoders: dict[str, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, kept between its tasks."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def _encoded(batches: Iterable[pa.RecordBatch], text_col: str, model: bytes, kept_parts: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model)
    encoder.kept_parts = kept_parts
    for batch in slices_by_bytes(batches, text_col):
        found = [encoder.encode_text(t) for t in batch.column(text_col).to_pylist()]
        numbers = np.fromstring(",".join([f.ids for f in found if f.ids]), dtype=np.int32, sep=",")
        ids = list_array(np.array([f.count for f in found]), pa.array(numbers))
        yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "piece_ids"])
    encoder.forget()


def _decoded(batches: Iterable[pa.RecordBatch], ids_col: str, model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model)
    for batch in batches:
        texts = [None if ids is None else encoder.decode(ids) for ids in batch.column(ids_col).to_pylist()]
        yield replace_column(batch, ids_col, pa.array(texts, pa.string()))


def _digests(batches: Iterable[pa.RecordBatch], id_col: str, text_col: str, model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for batch in slices_by_bytes(batches, text_col):
        counts, ids, texts = [], [], []
        for text in batch.column(text_col):
            encoded = encoder.encode_text(text.as_py())
            counts.append(encoded.count)
            ids.append(digest(encoded.ids))
            texts.append(digest(encoded.text))
        yield pa.RecordBatch.from_arrays(
            [batch.column(id_col), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
            names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def read_model(path: str | None = None) -> bytes:
    """The bytes of the model file at ``path``, by default the BPE model in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_pieces(documents: DataFrame, model: bytes, text_col: str = "text", kept_parts: int = KEPT_PARTS) -> DataFrame:
    """``documents`` with ``piece_ids``, the ids of each whole text, in place of
    any column of that name.  A null or empty text gets an empty list.  Fewer
    ``kept_parts`` take less memory and more time."""
    ship_code(documents.sparkSession)
    documents = documents.drop("piece_ids")
    schema = documents.limit(0).selectExpr("*", "CAST(NULL AS array<int>) AS piece_ids").schema
    return documents.mapInArrow(partial(_encoded, text_col=text_col, model=model, kept_parts=kept_parts), schema)


def decode_pieces(encoded: DataFrame, model: bytes, ids_col: str = "piece_ids") -> DataFrame:
    """``encoded`` with the ids in ``ids_col`` exchanged for their text; null
    stays null."""
    ship_code(encoded.sparkSession)
    schema = encoded.limit(0).withColumn(ids_col, encoded[ids_col].cast("string")).schema
    return encoded.mapInArrow(partial(_decoded, ids_col=ids_col, model=model), schema)


def encoding_digests(documents: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of ids of its text, and SHA-256 digests of the
    ids (decimal, comma-separated) and of the text decoded from them: enough to
    compare two encodings of a corpus without storing either."""
    ship_code(documents.sparkSession)
    texts = documents.select(id_col, text_col)
    schema = f"`{id_col}` {texts.schema[id_col].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return texts.mapInArrow(partial(_digests, id_col=id_col, text_col=text_col, model=model), schema)


def corpus_encoding_digests(spark, tables_dir: str) -> DataFrame:
    """Digests of the encoding of every document of the corpus."""
    documents = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    return encoding_digests(documents, read_model())
