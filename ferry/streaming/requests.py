"""Streaming readers driven by arriving requests.

A stream of requests (rows naming files) is read with Structured Streaming;
each micro-batch reads the named files on executors and appends its lines to
a table partitioned by batch id.  A replayed batch overwrites its own
partition, so output is exactly once whatever the cuts and restarts, and the
checkpoint records which batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry import fs as ffs
from ferry.sources import files as rd


def append_batch(df: DataFrame, out_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch=<id>``, replacing an earlier
    attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch={batch_id}")


def read_requested_files(spark: SparkSession, requests_path: str, mounts: ffs.MountTable, job_dir: str, *,
                         path_col: str = "src", key_col: str = "req_id",
                         max_files_per_trigger: int = 1) -> DataFrame:
    """Read every file named by a stream of requests as lines; returns the
    stored output (``key``, ``path``, ``line_no``, ``line``) once the stream
    has drained what is available."""
    job = job_dir.rstrip("/")
    schema = spark.read.parquet(requests_path).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger) \
        .parquet(requests_path)
    out_path = job + "/lines"

    def batch(df: DataFrame, batch_id: int) -> None:
        req = df.select(key_col, F.col(path_col).alias("path"))
        lines = rd.read_lines(req, mounts, keep=[key_col])
        append_batch(lines.select(key_col, "path", "line_no", "line"), out_path, batch_id)

    q = stream.writeStream.foreachBatch(batch).option("checkpointLocation", job + "/checkpoint") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    if not _exists_any(spark, out_path):
        return spark.createDataFrame([], f"{key_col} bigint, path string, line_no bigint, line string")
    return spark.read.parquet(out_path).drop("batch")


def _exists_any(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
