"""Quality of documents from their text and from where they come.

A document's measures (repetition, symbols, capitals, ...) give evidence for or
against it, learned from labelled documents.  Its site and the section of the
site give the prior: each has a rate of good documents that is drawn towards the
level above, the more so the fewer labels it has, with a strength estimated from
how much the rates differ (empirical Bayes).  All counts are grouped
aggregations over every labelled document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrow import ship_code, slices_by_bytes, utf8_bytes
from ledgerlake.llm.words import words_of

MEASURES = ["distinct_words", "symbols", "capitals", "digits", "word_length", "words"]
LEVELS = 12
_CLASSES = np.zeros((3, 256), np.int64)
_CLASSES[0, [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 1
_CLASSES[1, 0x41:0x5B] = 1
_CLASSES[2, 0x30:0x3A] = 1


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each measure as a level from 0 to ``LEVELS`` - 1."""
    for batch in slices_by_bytes(batches, "text"):
        words = words_of(batch.column("text"))
        data, offsets = utf8_bytes(batch.column("text"))
        size, count = np.maximum(np.diff(offsets), 1), np.diff(words.first)
        owner = np.repeat(np.arange(len(batch)), count)
        pairs = np.unique(words.hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
        distinct = np.bincount(owner[pairs], minlength=len(batch)) / np.maximum(count, 1) * np.minimum(1, (np.maximum(count, 1) / 100) ** 0.3)
        sums = [np.concatenate([[0], np.cumsum(c[data])]) for c in _CLASSES]
        shares = [(s[offsets[1:]] - s[offsets[:-1]]) / size for s in sums]
        length = np.bincount(owner, weights=words.end - words.start, minlength=len(batch)) / np.maximum(count, 1)
        values = [distinct * LEVELS, *(np.sqrt(s) * LEVELS for s in shares), length, np.log2(count + 1)]
        levels = [pa.array(np.clip(v, 0, LEVELS - 1).astype(np.int32)) for v in values]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "site", "section")), *levels], names=["id", "site", "section", *MEASURES])


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _shrunk(groups: DataFrame, above: Column) -> DataFrame:
    """``groups`` (good, n) with ``rate`` drawn towards ``above``.  The strength,
    in labels, comes from the spread of the groups' rates beyond chance."""
    chance = above * (1 - above)
    spread = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - above, 2)) - F.sum(chance)
    excess = (spread / F.greatest(F.sum(F.col("n") * chance), F.lit(1e-9))).alias("excess")
    ratio = groups.agg(excess).first()[0] or 0.0
    strength = min(max((1 - ratio) / max(ratio, 1e-4), 1.0), 10_000.0)
    return groups.withColumn("rate", (F.col("good") + strength * above) / (F.col("n") + strength))


def quality_scores(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", section_col: str = "lang", label_col: str = "quality"
) -> DataFrame:
    """(id, score, keep): the probability that each document is good, and whether
    that is at least one half.

    ``labels`` has the id and a label of 1 (good) or 0; null labels are left out,
    and repeated ones count repeatedly.  A null text has the measures of an empty
    one; null sites and sections are groups of their own.  Without labels every
    score is 0.5.
    """
    ship_code(documents.sparkSession)
    docs = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
        F.coalesce(F.col(section_col).cast("string"), F.lit("")).alias("section"),
    )
    id_type = docs.schema["id"].dataType.simpleString()
    measured = docs.mapInArrow(_measured, f"id {id_type}, site string, section string, " + ", ".join(f"{m} int" for m in MEASURES))
    known = measured.join(labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("good")).where("good IS NOT NULL"), "id")
    levels = known.select("good", "site", "section", F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("level")) for m in MEASURES])).alias("m"))
    # A row for each site, section, measure and level: small, and all else comes from it.
    counts = levels.groupBy("site", "section", "m.measure", "m.level").agg(F.sum("good").alias("good"), F.count("*").alias("n")).checkpoint()
    sections = counts.where(F.col("measure") == MEASURES[0]).groupBy("site", "section").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    good, n = sections.agg(F.sum("good"), F.sum("n")).first()
    if not n:
        return docs.select(F.col("id").alias(id_col), F.lit(0.5).alias("score"), F.lit(True).alias("keep"))
    overall = (good + 1) / (n + 2)
    evidence = {
        (r.measure, r.level): float(np.log((r.good + 1) / (good + LEVELS)) - np.log((r.n - r.good + 1) / (n - good + LEVELS)))
        for r in counts.groupBy("measure", "level").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).collect()
    }
    sites = _shrunk(sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n")), F.lit(overall))
    within = _shrunk(sections.join(sites.select("site", F.col("rate").alias("site_rate")), "site"), F.col("site_rate"))
    weigh = lambda m: F.coalesce(F.get(F.array(*[F.lit(evidence.get((m, level), 0.0)) for level in range(LEVELS)]), F.col(m)), F.lit(0.0))
    prior = F.coalesce("section_rate", "site_rate", F.lit(overall))
    odds = _log_odds(prior) + sum((weigh(m) for m in MEASURES), F.lit(0.0))
    scored = (
        measured.join(sites.select("site", F.col("rate").alias("site_rate")), "site", "left")
        .join(within.select("site", "section", F.col("rate").alias("section_rate")), ["site", "section"], "left")
        .select(F.col("id").alias(id_col), (1 / (1 + F.exp(-odds))).alias("score"))
    )
    return scored.withColumn("keep", F.col("score") >= 0.5)


def document_quality(spark, tables_dir: str) -> DataFrame:
    """The quality of every document of the corpus, learned from ``labels``."""
    tables = tables_dir.rstrip("/")
    return quality_scores(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
