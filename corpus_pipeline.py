"""Turn a folder of raw documents into token files for training.

Each stage takes all documents that the one before it kept and returns the same
columns; the last one writes the token files and returns a check sum for each
document in them.  `run` keeps every stage's result in shared storage, so a
later stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import decontamination, jaccard_join, mixing, quality, queries
from ferry.llm.tables import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rejected = quality.score_quality(docs, labels, F.lit(True)).where("score < 0.3")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Rows that repeat an id are told apart by their texts; of rows that repeat
    both, one stays.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    found = jaccard_join.near_duplicates(docs.select(key.alias("key"), "text"), id_col="key")
    copies = found.where("key != component_id").select("key").distinct()
    kept = keyed.join(copies, "key", "left_anti")
    repeated = stored(found.where("key = component_id").groupBy("key").count().where("count > 1").select("key"), "repeated-rows")
    if repeated.isEmpty():
        return kept.select("row.*")
    once = kept.join(repeated, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return kept.join(repeated, "key", "left_anti").select("row.*").unionByName(once.select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixing.mixed(docs, [5, 2, 1], 1.5)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files; one row of check sums per document."""
    return queries.write_and_sum(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
