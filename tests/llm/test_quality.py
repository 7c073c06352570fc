"""The classifier on labels that it has not seen."""

import random

from pyspark.sql import functions as F

from ferry.llm.quality import score_quality


def test_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").withColumn("score", F.lit("x"))
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    got = score_quality(docs, labels, learn)
    held = got.join(labels.where(~learn), "doc_id").toPandas()
    good, bad = held[held.quality == 1].score, held[held.quality == 0].score
    ranked = held.score.rank()
    area = (ranked[held.quality == 1].sum() - len(good) * (len(good) + 1) / 2) / (len(good) * len(bad))
    print("area", area, "good kept", (good >= 0.3).mean(), "bad kept", (bad >= 0.3).mean(), "mean", held.score.mean(), held.quality.mean())
    assert area > 0.95 and (good >= 0.3).mean() > 0.97 and abs(held.score.mean() - held.quality.mean()) < 0.05


def test_texts_that_differ_only_in_their_words(spark):
    """Made-up texts: all words are of six small letters, and each label has topics of its own."""
    r = random.Random(4)
    topics = [["".join(r.choice("abcdefghij") for _ in range(6)) for _ in range(40)] for _ in range(10)]
    docs = [(i, " ".join(r.choice(topics[i % 10]) for _ in range(60))) for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 10 < 5)) for i in range(1000)], "doc_id long, quality int")
    got = score_quality(spark.createDataFrame(docs, "doc_id long, text string"), labels, F.col("doc_id") < 800).where("doc_id >= 800").collect()
    assert sum((x.score > 0.5) == (x.doc_id % 10 < 5) for x in got) >= 0.95 * len(got) == 190


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert score_quality(spark.createDataFrame([], schema), labels, F.lit(True)).collect() == []
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "w " * 100_000)], schema)
    assert [r.score for r in score_quality(docs, labels, F.lit(True)).collect()] == [1.0] * 4
    assert {r.score for r in score_quality(docs, labels.limit(0), F.lit(True)).collect()} == {0.5}
