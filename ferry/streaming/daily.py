"""Keep one complete file per channel and event day up to date from a stream.

Each record is stored once, in a folder for its day.  A micro-batch that brings
records for a file merges them with those stored for the same channel and day,
drops redelivered ones and publishes the whole file again; other files are not
touched.  All tables have one folder per micro-batch, which a repeated batch
replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry import fs as ffs
from ferry.functions.templates import format_utc
from ferry.operators import writer

UNDATED = "undated"


def keep_daily_files(records: DataFrame, mounts: ffs.MountTable, out_dir: str, job_dir: str, *, by: str = "channel", order: str = "seq",
                     ts: str = "ts", payload: str = "payload") -> None:
    """Take up all records that a stream has available; call again with the same ``job_dir`` to go on.

    Files are named {by}/{yyyyMMdd}.csv by the UTC day of ``ts``, or
    {by}/undated.csv without one, and hold their records in ``order``, one line
    each.  Records that are equal in ``order`` are copies.  Those without a
    payload are left out.  :func:`daily_receipts` lists the files.
    """
    job = job_dir.rstrip("/")

    def batch(df: DataFrame, number: int) -> None:
        spark = df.sparkSession
        day = F.coalesce(format_utc(F.col(ts), "yyyyMMdd", spark.conf.get("spark.sql.session.timeZone")), F.lit(UNDATED))
        rows = df.where(F.col(payload).isNotNull()).select(F.col(by).alias("owner"), F.col(order).alias("at"), F.col(payload).alias("payload"), day.alias("day"))
        rows.dropDuplicates(["owner", "at"]).repartition("day", F.pmod(F.xxhash64("at"), F.lit(8))) \
            .write.mode("overwrite").partitionBy("day").parquet(f"{job}/records/batch={number}")
        stored = spark.read.schema("owner {}, at {}, payload string, batch int, day string".format(*(dict(rows.dtypes)[c] for c in ("owner", "at")))) \
            .parquet(f"{job}/records")
        touched = stored.where(F.col("batch") == number).select("owner", "day").distinct()
        whole = stored.where(F.col("batch") <= number).join(touched, ["owner", "day"]).dropDuplicates(["owner", "day", "at"]) \
            .withColumn("file_name", F.concat(F.col("owner").cast("string"), F.lit("/"), "day", F.lit(".csv")))
        done = writer.write_files(whole, mounts, out_dir, f"{job}/published/{number}", file_cols=["owner", "day"], name_col="file_name",
                                  order_col="at", payload_col="payload")
        done.write.mode("overwrite").parquet(f"{job}/receipts/batch={number}")

    records.writeStream.foreachBatch(batch).option("checkpointLocation", job + "/checkpoint").trigger(availableNow=True).start().awaitTermination()


def daily_receipts(spark, job_dir: str, *, by: str = "channel", order: str = "seq") -> DataFrame:
    """One row per file as it is now: ``by``, ``file_name``, ``day``, ``n_rows``, ``size``, ``first_``/``last_`` ``order`` and ``md5``."""
    got = spark.read.parquet(job_dir.rstrip("/") + "/receipts")
    last = got.groupBy("file_name").agg(F.max_by(F.struct(*(c for c in got.columns if c != "file_name")), "batch").alias("r")).select("file_name", "r.*")
    return last.select(F.col("owner").alias(by), "file_name", F.to_date(F.nullif("day", F.lit(UNDATED)), "yyyyMMdd").alias("day"), "n_rows", "size",
                       F.col("first_at").alias(f"first_{order}"), F.col("last_at").alias(f"last_{order}"), "md5")
