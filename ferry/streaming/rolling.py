"""Rolling files written from a stream, whatever the micro-batch cuts.

Each micro-batch reads the number of rows delivered before it from the state
stored by the previous batch, numbers its own rows after that, and stages one
*segment* per output file it touches, recorded in a per-batch manifest.  A
replayed batch reads the same state and overwrites its own manifest, so it
changes nothing.  A file is published once closed: its segments are joined
in batch order into a staged file that is renamed into place.  The last file
is closed when the stream ends.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import fs as ffs
from ferry.operators import scan, writer
from ferry.session import ship_package


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _rows_before(spark: SparkSession, state: str, batch_id: int) -> int:
    if not _exists(spark, state):
        return 0
    got = spark.read.parquet(state).where(F.col("batch_id") < batch_id).agg(F.max_by("rows_after", "batch_id")) \
        .first()[0]
    return int(got or 0)


def _publish_files(spark: SparkSession, mounts: ffs.MountTable, out_dir: str, job: str, file_nos: DataFrame,
                   template: str) -> None:
    """Join the segments of the given files, in batch order, into final files."""
    segs = spark.read.parquet(job + "/segments").join(file_nos, "file_no", "left_semi")
    grouped = segs.groupBy("file_no").agg(F.sort_array(F.collect_list(F.struct("batch_id", "staged"))).alias("s"),
                                          F.sum("n_rows").alias("n_rows"))
    schema = T.StructType([T.StructField("file_no", T.LongType()), T.StructField("file_name", T.StringType()),
                           T.StructField("n_rows", T.LongType()), T.StructField("size", T.LongType()),
                           T.StructField("md5", T.StringType())])
    ship_package(spark)

    def run(batches):
        out = {f.name: [] for f in schema.fields}
        for b in batches:
            d = b.to_pydict()
            for i in range(b.num_rows):
                no = d["file_no"][i]
                name = template.replace("%FILENUM", str(no))
                final = f"{out_dir}/{name}"
                tmp = f"{out_dir}/{writer.STAGING_PREFIX}join-{no}"
                h, n = hashlib.md5(), 0
                with ffs.open_output(mounts, tmp) as o:
                    for seg in d["s"][i]:
                        with ffs.open_input(mounts, seg["staged"]) as inp:
                            while True:
                                chunk = inp.read(8 << 20)
                                if not chunk:
                                    break
                                o.write(chunk)
                                h.update(chunk)
                                n += len(chunk)
                ffs.move(mounts, tmp, final)
                for k, v in (("file_no", no), ("file_name", name), ("n_rows", d["n_rows"][i]), ("size", n),
                             ("md5", h.hexdigest())):
                    out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("file_no", pa.int64()), ("file_name", pa.string()),
                                                                ("n_rows", pa.int64()), ("size", pa.int64()),
                                                                ("md5", pa.string())]))

    done = grouped.repartition(max(1, spark.sparkContext.defaultParallelism), "file_no").mapInArrow(run, schema)
    done.write.mode("append").parquet(job + "/receipts")


def roll_stream_by_count(stream: DataFrame, mounts: ffs.MountTable, out_dir: str, job_dir: str, rows: int, *,
                         order: str = "seq", payload: str = "payload",
                         template: str = "part-%FILENUM.txt") -> DataFrame:
    """Run ``stream`` to the end of what is available, rolling files of
    ``rows`` rows in ``order``; returns the stored receipts of published files.
    Call again with the same ``job_dir`` after a stop: it resumes."""
    spark = stream.sparkSession
    job = job_dir.rstrip("/")
    out_dir = ffs.strip_one_slash(out_dir)
    state = job + "/state"

    def batch(df: DataFrame, batch_id: int) -> None:
        before = _rows_before(spark, state, batch_id)
        pos = scan.positions(df.select(order, payload), [], order, "_pos")
        assigned = pos.withColumn("file_no", F.expr(f"({before} + _pos) div {int(rows)}")) \
            .withColumn("file_name", F.lit(f"seg-{batch_id}"))
        staging = f"{out_dir}/{writer.STAGING_PREFIX}seg"
        man = writer.stage_files(assigned, mounts, staging, file_cols=["file_no"], name_col="file_name",
                                 order_col=order, payload_col=payload)
        seg_path = f"{job}/segments/batch_id={batch_id}"
        man.write.mode("overwrite").parquet(seg_path)
        n = spark.read.parquet(seg_path).agg(F.sum("n_rows")).first()[0] or 0
        after = before + int(n)
        spark.createDataFrame([(batch_id, after)], "batch_id long, rows_after long") \
            .write.mode("overwrite").parquet(f"{state}/b={batch_id}")
        # publish the files this batch closed
        closed = spark.read.parquet(seg_path).select("file_no").distinct() \
            .where(F.col("file_no") < F.lit(after // rows))
        if closed.limit(1).count():
            _publish_files(spark, mounts, out_dir, job, closed, template)

    q = stream.writeStream.foreachBatch(batch).option("checkpointLocation", job + "/checkpoint") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.parquet(job + "/receipts") if _exists(spark, job + "/receipts") else None


def close_stream(spark: SparkSession, mounts: ffs.MountTable, out_dir: str, job_dir: str, rows: int,
                 template: str = "part-%FILENUM.txt") -> DataFrame:
    """End of stream: publish the open (last) file and clean staging."""
    job = job_dir.rstrip("/")
    out_dir = ffs.strip_one_slash(out_dir)
    total = spark.read.parquet(job + "/state").agg(F.max_by("rows_after", "batch_id")).first()[0] or 0
    if total % rows:
        last = spark.createDataFrame([(total // rows,)], "file_no long")
        _publish_files(spark, mounts, out_dir, job, last, template)
    writer.cleanup_staging(mounts, f"{out_dir}/{writer.STAGING_PREFIX}seg")
    receipts = spark.read.parquet(job + "/receipts")
    return receipts.groupBy("file_no").agg(F.max_by(F.struct("file_name", "n_rows", "size", "md5"), "size")
                                           .alias("r")).select("file_no", "r.*")
