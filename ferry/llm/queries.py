"""Jobs over the tables of a corpus folder: `documents`, `benchmark`, `labels`, `conversations`.

Each takes the session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import (collocations, decontamination, interpolated_lm, jaccard_join, licenses, mixing, quality, repetition, sharding, token_counts,
                       token_files, whitening)
from ferry.plans.workspace import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The file of the word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = interpolated_lm.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are three quarters alike."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"), 75, 5)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or carries."""
    return licenses.license_scan(_table(spark, folder, "documents"))


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and the verdict for each document."""
    return repetition.repetition_rules(_table(spark, folder, "documents"))


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token counts, and which documents exceed 2,048 tokens."""
    return token_counts.token_counts(_table(spark, folder, "documents"), word_tokenizer(), 2048)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, exact or reworded."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of one and a half times the corpus with sources weighted 5, 2, 1 in turn."""
    return mixing.mixed_sizes(_table(spark, folder, "documents"), [5, 2, 1], 1.5)


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and check what they hold."""
    return write_and_sum(_table(spark, folder, "documents"))


def write_and_sum(docs: DataFrame) -> DataFrame:
    """Write token files to a fresh folder in shared storage; read them back as one row of sums per document."""
    path = run_dir(docs.sparkSession, "token-files")
    token_files.write_token_files(docs, word_tokenizer(), path, end_id=2)
    return token_files.token_file_sums(docs.sparkSession, path).withColumnRenamed("document", "doc_id")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest components of every embedding, whitened, and what the fit on all of them found.

    Entries count in steps of 1/64.  Rows whose vector is null or holds a null
    or an entry that is no finite number are left out.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = _table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & finite).select("vec_id", steps.alias("x"))
    fit = whitening.fit_whitening(vectors, "x", 32)
    sums, shares = F.lit(fit.sums).cast("array<bigint>"), F.lit(fit.explained()).cast("array<double>")
    square = lambda x: x * x
    apart = F.aggregate(F.zip_with("x", sums, lambda x, s: square(fit.count * x - s)), F.lit(0).cast("long"), lambda a, b: a + b)
    rows = vectors.where(F.size("x") == fit.dims).select("vec_id", apart.alias("deviation"), fit.apply(vectors, "x").alias("w")) \
        .select("vec_id", "deviation", F.posexplode("w").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
                       F.get(shares, "place").alias("explained"), F.lit(fit.identity_error(vectors, "x")).alias("identity_error"))


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words that hold together best in each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies among 16 shards, and where it would lie among 17."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    tree = sharding.even_tree(2, 2, 4)
    grown = sharding.shard_of(F.col("doc_id"), sharding.with_new_region(tree))
    return sharding.assign_shards(docs, tree).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))
