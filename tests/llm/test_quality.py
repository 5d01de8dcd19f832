"""Quality scores on labels that were held out, and odd inputs."""

import os

from pyspark.sql import functions as F

from ledgerlake.llm import quality


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = labels.where("doc_id % 3 = 0")
    found = quality.quality_scores(docs, labels.where("doc_id % 3 != 0"))
    assert found.count() == docs.count()
    rows = found.join(held, "doc_id").select("quality", "keep").collect()
    rate = lambda q: sum(r.keep for r in rows if r.quality == q) / sum(r.quality == q for r in rows)
    assert rate(1) > 0.95 and rate(0) < 0.35, (rate(1), rate(0))


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "a", "b"), (2, "", "a", "b"), (3, "w " * 50_000, "a", None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "doc_id long, quality int")
    wide = docs.withColumn("score", F.lit("x"))
    assert quality.quality_scores(wide, labels).where("score BETWEEN 0 AND 1").count() == 4
    assert {r.score for r in quality.quality_scores(wide, labels.limit(0)).collect()} == {0.5}
