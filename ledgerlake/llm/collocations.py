"""Phrases whose words keep company more often than their parts suggest.

Phrases of two to four words are counted level by level.  A phrase can only be
frequent if both phrases that lack its last or its first word are.  So the frequent
phrases of one level are sent to all tasks as a trie of sorted arrays, numpy moves all
positions of a batch through it at once, and where the phrase at a position and the
one at the next position are both in it, the two together are a candidate.  Tasks
add up the candidates that they meet; candidates that no text holds never arise,
though very common words would combine to millions of them.

Tries have a bounded size: more phrases go into several, by their first word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.arrow import ship_code, slices_by_bytes, utf8_bytes
from ledgerlake.llm.words import mix, words_of
from ledgerlake.session import stored

#: Words of the longest phrases, least number of occurrences, and phrases returned for a language.
LONGEST, LEAST, TOP = 4, 30, 2000
#: Phrases of one trie at most, about (some 50 bytes each).
TRIE_PHRASES = 1_000_000
#: A longer phrase replaces one that it holds if it has this percentage of its occurrences.
COVERED = 80
#: Bytes of text whose positions are moved through a trie at once.  Their arrays take
#: some 40 times as much of a worker's memory.
SLICE = 1_000_000

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[list(b" \t")] = False


class PhraseTrie:
    """A trie over distinct phrases of one length, given as rows of word keys.

    Each level is a sorted array of edges: node ``s`` has a child for word number ``w``
    if ``s * width + w`` is in it, and the place there is the child's number.  Sorting
    builds it, so the time to build it grows with the phrases and little else.
    """

    def __init__(self, phrases: np.ndarray):
        self.words = np.unique(phrases)
        self.width = len(self.words)
        self.levels = []
        node = np.zeros(len(phrases), np.int64)
        for column in np.searchsorted(self.words, phrases).T:
            edges, node = np.unique(node * self.width + column, return_inverse=True)
            self.levels.append(edges)
        self.phrase = np.empty(len(phrases), np.int64)
        self.phrase[node] = np.arange(len(phrases))

    def find(self, keys: np.ndarray, joined: np.ndarray, length: int) -> np.ndarray:
        """For each word of a text the row of the phrase that begins there, or -1.
        ``joined`` tells which words follow the one before in the same piece."""
        number = np.minimum(np.searchsorted(self.words, keys), self.width - 1)
        known = self.words[number] == keys
        follows = known & joined
        begins = np.flatnonzero(known[: max(0, len(keys) - length + 1)])
        for level in range(1, length):
            begins = begins[follows[begins + level]]
        node = np.zeros(len(begins), np.int64)
        for level, edges in enumerate(self.levels):
            edge = node * self.width + number[begins + level]
            node = np.minimum(np.searchsorted(edges, edge), len(edges) - 1)
            lives = edges[node] == edge
            begins, node = begins[lives], node[lives]
        found = np.full(len(keys), -1, np.int64)
        found[begins] = self.phrase[node]
        return found


def _keys(batch: pa.RecordBatch):
    """A key for every word of a batch that tells its language too, whether the
    word follows the one before in the same piece, its language, and the words."""
    words = words_of(batch.column("text"), _IN_WORD)
    data, _ = utf8_bytes(batch.column("text"))
    pieces = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data])])
    joined = np.zeros(len(words.hashes), bool)
    joined[1:] = pieces[words.start[1:]] == pieces[words.end[:-1]]
    joined[words.first[:-1][np.diff(words.first) > 0]] = False
    langs = batch.column("lang").dictionary_encode()
    lang = np.repeat(langs.indices.to_numpy(), np.diff(words.first))
    salts = np.array([xxhash.xxh64_intdigest(name) for name in langs.dictionary.to_pylist()], np.uint64)
    return mix(words.hashes + salts[lang]).view(np.int64), joined, langs.dictionary.take(pa.array(lang)), words, data


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices_by_bytes(batches, "text", SLICE):
        keys, _, langs, words, data = _keys(batch)
        found, first, counts = np.unique(keys, return_index=True, return_counts=True)
        text = data.tobytes().lower()
        names = [text[a:b].decode() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
        yield pa.RecordBatch.from_arrays([langs.take(pa.array(first)), pa.array(names, pa.string()), pa.array(found), pa.array(counts)], names=["lang", "phrase", "word", "a"])


def _longer_phrases(texts: DataFrame, phrases: DataFrame, words: DataFrame, length: int, least: int) -> DataFrame:
    """The frequent phrases of ``length + 1`` words, from those of ``length``."""
    context = texts.sparkSession.sparkContext
    tries = max(1, -(-phrases.count() // TRIE_PHRASES))
    counted = None
    for number in range(tries):
        table = phrases.where(F.pmod(F.col("keys")[0], F.lit(tries)) == number).select("keys", "id").toArrow()
        rows = table.column("keys").combine_chunks().flatten().to_numpy().reshape(-1, length)
        if not len(rows):
            continue
        sent = context.broadcast((PhraseTrie(rows), table.column("id").to_numpy()))

        def extended(batches: Iterable[pa.RecordBatch], sent=sent, number=number) -> Iterator[pa.RecordBatch]:
            trie, ids = sent.value
            for batch in slices_by_bytes(batches, "text", SLICE):
                keys, joined, *_ = _keys(batch)
                if len(keys) <= length:
                    continue
                at = trie.find(keys, joined, length)
                # A phrase of another trie isn't known here; that it is frequent shows in the sum.
                next_may_be = (at[1:] >= 0) | (keys[1:] % tries != number)
                begins = np.flatnonzero((at[:-length] >= 0) & joined[length:] & next_may_be[: len(keys) - length])
                prefix, word = ids[at[begins]], keys[begins + length]
                _, first, counts = np.unique(mix(prefix.view(np.uint64)) + word.view(np.uint64), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(prefix[first]), pa.array(word[first]), pa.array(counts)], names=["prefix", "word", "a"])

        part = texts.mapInArrow(extended, "prefix long, word long, a long")
        counted = part if counted is None else counted.unionByName(part)
    if counted is None:
        return phrases.limit(0)
    frequent = counted.groupBy("prefix", "word").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
    shorter = phrases.select(F.col("id").alias("prefix"), "lang", "phrase", "keys")
    named = frequent.join(shorter, "prefix").join(words.select("word", F.col("phrase").alias("last")), "word")
    keys = F.concat("keys", F.array("word"))
    longer = named.select("lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), keys.alias("keys"), F.xxhash64(keys).alias("id"), "a")
    return stored(longer, "phrases")


def collocations(
    documents: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, top: int = TOP
) -> DataFrame:
    """The strongest phrases of each language.

    Texts are split into pieces at ``.,;:!?`` and line ends, pieces into words at
    spaces and tabs; A-Z count as a-z.  A phrase of 2 to 4 words of one piece that
    occurs at least ``least`` times is rated by 2,000,000 * a / (l + r), rounded
    down: a is its number of occurrences, l and r those of the two parts of the cut
    that rates it lowest.  Phrases inside a longer one that has at least 80 % of
    their occurrences are left out.

    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and
    score, for the first ``top`` of each language by score, a and phrase.  A null
    language is ``und``; null texts have no words; repeated rows count each time.
    """
    ship_code(documents.sparkSession)
    texts = documents.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counted = texts.mapInArrow(_words, "lang string, phrase string, word long, a long")
    all_words = stored(counted.groupBy("lang", "phrase", "word").agg(F.sum("a").alias("a")), "words")
    words = all_words.where(F.col("a") >= least)
    keys = F.array("word")
    levels = [stored(words.select("lang", "phrase", keys.alias("keys"), F.xxhash64(keys).alias("id"), "a"), "phrases")]
    for length in range(1, LONGEST):
        levels.append(_longer_phrases(texts, levels[-1], words, length, least))
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    counts = counts.select("lang", "phrase", F.size("keys").alias("length"), "a")
    return _rated(counts, all_words.groupBy("lang").agg(F.sum("a").alias("n")), top)


def _rated(counts: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language from all frequent ones."""
    candidates = counts.where("length > 1")
    part = lambda first, length: F.array_join(F.slice(F.split("phrase", " "), first, length), " ")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.withColumn("left", part(F.lit(1), F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("length") - F.col("k")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    rated = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    inner = candidates.where("length > 2").select("*", F.explode(F.expr("sequence(2, length - 1)")).alias("size"))
    inner = inner.select("*", F.explode(F.expr("sequence(1, length - size + 1)")).alias("first"))
    inside = inner.groupBy("lang", part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    covered = F.expr(f"cast(longer as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {COVERED}")
    kept = rated.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered)

    # Ranked in parts first, so that no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parted = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    first = parted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the corpus."""
    return collocations(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
