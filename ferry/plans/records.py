"""Delivery jobs over the ``out_records`` table: gateway records written out as
rolling files in arrival order (``seq``), one job per sink configuration.

Every job takes the session and the folder holding the tables, writes real
files under a fresh folder in the shared work root, stores its manifest and
returns the stored receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry import fs as ffs
from ferry.plans import export as ex
from ferry.plans.workspace import run_dir

ROLL_ROWS = 100_000
ROLL_ROWS_PER_CHANNEL = 10_000
ROLL_BYTES = 64 << 20
ROLL_BYTES_PER_CHANNEL = 1 << 20
ROLL_SECONDS = 3600
MARKER_ROWS = 1000
PART = "part-%FILENUM.txt"
CHANNEL_PART = "{channel}/part-%FILENUM.txt"

LOCAL = ffs.MountTable()


def records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows to write: every ``out_records`` row with a payload, copies included."""
    return spark.read.parquet(f"{sf_dir}/out_records.parquet").where(F.col("payload").isNotNull())


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_dir(spark, name)
    return base + "/out", base + "/job"


def _export(spark, sf_dir, name, policy, **kw) -> DataFrame:
    out, job = _dirs(spark, name)
    df = kw.pop("df", None)
    if df is None:
        df = records(spark, sf_dir)
    return ex.export(df, LOCAL, out, job, policy, **kw)


GLOBAL_COLS = ["file_no", "file_name", "n_rows", "size", "first_seq", "last_seq", "md5"]
CHANNEL_COLS = ["channel"] + GLOBAL_COLS


def roll_by_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files of exactly 100,000 rows over the whole table in arrival order."""
    return _export(spark, sf_dir, "roll_by_count", ex.Count(ROLL_ROWS), template=PART).select(*GLOBAL_COLS)


def roll_by_count_per_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each channel's rows in files of 10,000."""
    return _export(spark, sf_dir, "roll_by_count_per_channel", ex.Count(ROLL_ROWS_PER_CHANNEL),
                   by=["channel"], template=CHANNEL_PART).select(*CHANNEL_COLS)


def roll_by_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files that close once the room left under 64 MiB is below the row just written."""
    return _export(spark, sf_dir, "roll_by_bytes", ex.Bytes(ROLL_BYTES), template=PART).select(*GLOBAL_COLS)


def roll_by_bytes_per_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte rolling at 1 MiB, each channel its own series."""
    return _export(spark, sf_dir, "roll_by_bytes_per_channel", ex.Bytes(ROLL_BYTES_PER_CHANNEL),
                   by=["channel"], template=CHANNEL_PART).select(*CHANNEL_COLS)


def roll_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files covering one hour of event time from their first timed row."""
    return _export(spark, sf_dir, "roll_by_time", ex.Time("ts", ROLL_SECONDS),
                   template=PART).select(*GLOBAL_COLS, "open_ts")


def roll_by_time_per_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly event-time files per channel."""
    return _export(spark, sf_dir, "roll_by_time_per_channel", ex.Time("ts", ROLL_SECONDS), by=["channel"],
                   template=CHANNEL_PART).select(*CHANNEL_COLS, "open_ts")


def roll_on_marker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A file closes after every group-end marker."""
    return _export(spark, sf_dir, "roll_on_marker", ex.Marker("is_last"), template=PART).select(*GLOBAL_COLS)


def roll_marker_with_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Close on a marker or after 1,000 rows, whichever comes first."""
    return _export(spark, sf_dir, "roll_marker_with_count", ex.MarkerCount("is_last", MARKER_ROWS),
                   template=PART).select(*GLOBAL_COLS, "by_marker")


def roll_marker_with_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per channel: close on a marker or after an hour of event time, whichever comes first."""
    return _export(spark, sf_dir, "roll_marker_with_time", ex.Time("ts", ROLL_SECONDS, "is_last"), by=["channel"],
                   template=CHANNEL_PART).select(*CHANNEL_COLS, "open_ts", "by_marker")


def roll_marker_with_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per channel: close on a marker or when the room left under 1 MiB is too small."""
    return _export(spark, sf_dir, "roll_marker_with_bytes", ex.Bytes(ROLL_BYTES_PER_CHANNEL, "is_last"),
                   by=["channel"], template=CHANNEL_PART).select(*CHANNEL_COLS)


def roll_blocks_by_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Binary values back to back, rolling at 1 MiB per channel."""
    return _export(spark, sf_dir, "roll_blocks_by_bytes", ex.Bytes(ROLL_BYTES_PER_CHANNEL), by=["channel"],
                   template="{channel}/part-%FILENUM.bin", mode="blocks").select(*CHANNEL_COLS)


def roll_on_name_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """File boundaries where the raw target name changes (A, B, A is three
    files), summarised per file without expanding names."""
    from ferry.operators import rolling
    df = records(spark, sf_dir).where(F.col("file_name").isNotNull())
    assigned = rolling.assign_on_change(df, "file_name", order="seq")
    return assigned.groupBy("file_no").agg(
        F.min_by("file_name", "seq").alias("raw_name"), F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.octet_length("payload") + 1).alias("size"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def file_name_template(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record with its per-channel file number and expanded file name."""
    from ferry.operators import rolling
    df = records(spark, sf_dir).where(F.col("file_name").isNotNull()).withColumnRenamed("file_name", "template")
    assigned = rolling.assign_on_change(df, "template", by=["channel"], order="seq")
    named = ex.with_file_names(assigned, by=["channel"], order="seq", name_col="template", ts="ts",
                               channel="channel")
    return named.select("seq", "channel", "file_no", "file_name")


def dynamic_name_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per channel, a new file whenever the name column changes; names expand
    on each file's first row and a later file of the same name replaces an
    earlier one."""
    df = records(spark, sf_dir).where(F.col("file_name").isNotNull()).withColumnRenamed("file_name", "template")
    return _export(spark, sf_dir, "dynamic_name_export", ex.NameChange("template"), df=df, by=["channel"],
                   name_col="template", ts="ts").select("channel", "file_no", "file_name", "n_rows", "size", "md5")


def write_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One file per channel, {channel}.txt, payloads as lines in arrival order."""
    return _export(spark, sf_dir, "write_lines", ex.Single(), by=["channel"], template="{channel}.txt") \
        .select("channel", "file_name", "n_rows", "size", "md5")


def write_atomic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like write_lines; files appear under their final names only complete."""
    return _export(spark, sf_dir, "write_atomic", ex.Single(), by=["channel"], template="{channel}.txt") \
        .select("channel", "file_name", "n_rows", "size", "md5")


def write_lines_encoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One ISO-8859-1 file per channel; unencodable characters become '?'."""
    return _export(spark, sf_dir, "write_lines_encoded", ex.Single(), by=["channel"],
                   template="{channel}.latin1.txt", encoding="ISO-8859-1") \
        .select("channel", "file_name", "n_rows", "size", "md5")


def write_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payload bytes back to back, one {channel}.bin per channel."""
    return _export(spark, sf_dir, "write_blocks", ex.Single(), by=["channel"], template="{channel}.bin",
                   mode="blocks").select("channel", "file_name", "n_rows", "size", "md5")


def write_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Receipts (final name, size as reported) of a 100,000-row rolling write."""
    return _export(spark, sf_dir, "write_manifest", ex.Count(ROLL_ROWS), template=PART) \
        .select("file_name", "size")


def write_sharded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight writers by device_id mod 8, each writing file{i}of8.txt."""
    df = records(spark, sf_dir).withColumn("shard", F.pmod(F.col("device_id"), F.lit(8)))
    return _export(spark, sf_dir, "write_sharded", ex.Single(), df=df, by=["shard"],
                   template="file{shard}of8.txt").select("file_name", "n_rows", "size", "md5")


def sharded_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three parallel writers, file{i}of3.txt, rows routed by a hash of seq."""
    df = records(spark, sf_dir).withColumn("shard", F.pmod(F.xxhash64("seq"), F.lit(3)))
    return _export(spark, sf_dir, "sharded_export", ex.Single(), df=df, by=["shard"],
                   template="file{shard}of3.txt").select("file_name", "n_rows", "size")


def _read_back(spark: SparkSession, out_dir: str, subdir: str, pattern: str) -> DataFrame:
    """List ``out_dir``/``subdir`` again, keep names fully matching
    ``pattern`` and read the files back as lines."""
    from ferry.sources import files as rd
    from ferry.sources import listing
    dirs = spark.createDataFrame([(out_dir.rstrip("/") + ("/" + subdir if subdir else ""), pattern)],
                                 "dir_path string, pattern string")
    found = listing.list_files(dirs, LOCAL, keep=["pattern"]) \
        .where(listing.full_match(F.col("name"), F.col("pattern")))
    return rd.read_lines(found.select("path", "name"), LOCAL, keep=["name"])


def rolled_export_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write 10-row files out/output-%FILENUM.txt, list out/ by regex and read
    them back: rows written against lines read per file."""
    out, job = _dirs(spark, "rolled_export_roundtrip")
    receipts = ex.export(records(spark, sf_dir), LOCAL, out, job, ex.Count(10), template="out/output-%FILENUM.txt")
    back = _read_back(spark, out, "out", r"output-\d+\.txt").groupBy("name").agg(
        F.count(F.lit(1)).alias("n_lines"))
    return receipts.withColumn("name", F.substring_index("file_name", "/", -1)) \
        .join(back, "name", "left") \
        .select("file_no", "file_name", "n_rows", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "size")


def entry_rolled_metric_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write 100-row files part-%FILENUM.txt, find them again by regex, read
    them back and count lines per file and metric (the fourth CSV field)."""
    out, job = _dirs(spark, "entry_rolled_metric_counts")
    ex.export(records(spark, sf_dir), LOCAL, out, job, ex.Count(100), template=PART)
    back = _read_back(spark, out, "", r"part-\d+\.txt")
    metric = F.try_element_at(F.split(F.col("line"), ",", -1), F.lit(4))
    return back.select(F.col("name").alias("file_name"), metric.alias("metric")) \
        .groupBy("file_name", "metric").agg(F.count(F.lit(1)).alias("n_lines"))


def encoded_lines_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each channel's payloads as ISO-8859-1 lines and read them back
    with the same charset: what the encoding keeps."""
    from ferry.sources import files as rd
    out, job = _dirs(spark, "encoded_lines_roundtrip")
    receipts = ex.export(records(spark, sf_dir), LOCAL, out, job, ex.Single(), by=["channel"],
                         template="{channel}.latin1.txt", encoding="ISO-8859-1")
    files = receipts.select("channel", F.col("published").alias("path"))
    return rd.read_lines(files, LOCAL, keep=["channel"], encoding="ISO-8859-1", gunzip=False) \
        .select("channel", "line_no", "line")



# -- reference SQL (DuckDB over the same tables) ---------------------------------
# Each constant states what the job of the same name returns.

_RECORDS = "SELECT * FROM out_records WHERE payload IS NOT NULL"

ROLL_BY_COUNT_SQL = f"""
WITH o AS (SELECT seq, payload, row_number() OVER (ORDER BY seq) - 1 AS rn FROM ({_RECORDS})),
r AS (SELECT *, rn // 100000 AS f FROM o)
SELECT CAST(f AS BIGINT) AS file_no, 'part-' || CAST(f AS VARCHAR) || '.txt' AS file_name,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(octet_length(encode(payload)) + 1) AS BIGINT) AS size,
       min(seq) AS first_seq, max(seq) AS last_seq,
       md5(string_agg(payload || chr(10), '' ORDER BY rn)) AS md5
FROM r GROUP BY f
"""

ROLL_BY_COUNT_PER_CHANNEL_SQL = f"""
WITH o AS (SELECT channel, seq, payload,
                  row_number() OVER (PARTITION BY channel ORDER BY seq) - 1 AS rn FROM ({_RECORDS})),
r AS (SELECT *, rn // 10000 AS f FROM o)
SELECT channel, CAST(f AS BIGINT) AS file_no,
       channel || '/part-' || CAST(f AS VARCHAR) || '.txt' AS file_name,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(octet_length(encode(payload)) + 1) AS BIGINT) AS size,
       min(seq) AS first_seq, max(seq) AS last_seq,
       md5(string_agg(payload || chr(10), '' ORDER BY rn)) AS md5
FROM r GROUP BY channel, f
"""

ROLL_ON_MARKER_SQL = f"""
WITH o AS (SELECT seq, payload, is_last, row_number() OVER (ORDER BY seq) AS rn FROM ({_RECORDS})),
r AS (SELECT *, coalesce(sum(CASE WHEN is_last THEN 1 ELSE 0 END)
                 OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS f FROM o)
SELECT CAST(f AS BIGINT) AS file_no, 'part-' || CAST(f AS VARCHAR) || '.txt' AS file_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(octet_length(encode(payload)) + 1) AS BIGINT) AS size, min(seq) AS first_seq, max(seq) AS last_seq,
       md5(string_agg(payload || chr(10), '' ORDER BY rn)) AS md5
FROM r GROUP BY f
"""

WRITE_LINES_SQL = f"""
SELECT channel, channel || '.txt' AS file_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(octet_length(encode(payload)) + 1) AS BIGINT) AS size,
       md5(string_agg(payload || chr(10), '' ORDER BY seq)) AS md5
FROM ({_RECORDS}) GROUP BY channel
"""

WRITE_BLOCKS_SQL = f"""
SELECT channel, channel || '.bin' AS file_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(octet_length(encode(payload))) AS BIGINT) AS size,
       md5(string_agg(payload, '' ORDER BY seq)) AS md5
FROM ({_RECORDS}) GROUP BY channel
"""

WRITE_SHARDED_SQL = f"""
SELECT 'file' || CAST(device_id % 8 AS VARCHAR) || 'of8.txt' AS file_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(octet_length(encode(payload)) + 1) AS BIGINT) AS size,
       md5(string_agg(payload || chr(10), '' ORDER BY seq)) AS md5
FROM ({_RECORDS}) GROUP BY device_id % 8
"""

WRITE_MANIFEST_SQL = f"""
WITH r AS (SELECT payload, (row_number() OVER (ORDER BY seq) - 1) // 100000 AS f FROM ({_RECORDS}))
SELECT 'part-' || CAST(f AS VARCHAR) || '.txt' AS file_name,
       CAST(sum(octet_length(encode(payload)) + 1) AS BIGINT) AS size
FROM r GROUP BY f
"""

ROLL_ON_NAME_CHANGE_SQL = f"""
WITH o AS (SELECT seq, payload, file_name, row_number() OVER (ORDER BY seq) AS rn
           FROM ({_RECORDS}) WHERE file_name IS NOT NULL),
c AS (SELECT *, CASE WHEN lag(file_name) OVER (ORDER BY rn) IS DISTINCT FROM file_name THEN 1 ELSE 0 END AS chg
      FROM o),
r AS (SELECT *, sum(chg) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS f FROM c)
SELECT CAST(f AS BIGINT) AS file_no, min(file_name) AS raw_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(sum(octet_length(encode(payload)) + 1) AS BIGINT) AS size, min(seq) AS first_seq, max(seq) AS last_seq
FROM r GROUP BY f
"""

ENTRY_ROLLED_METRIC_COUNTS_SQL = f"""
WITH r AS (SELECT payload, row_number() OVER (ORDER BY seq) - 1 AS rn FROM ({_RECORDS})),
l AS (SELECT rn // 100 AS f, unnest(regexp_split_to_array(payload, '\\r\\n|\\r|\\n')) AS line FROM r)
SELECT 'part-' || CAST(f AS VARCHAR) || '.txt' AS file_name,
       CASE WHEN len(string_split(line, ',')) >= 4 THEN string_split(line, ',')[4] END AS metric,
       CAST(count(*) AS BIGINT) AS n_lines
FROM l GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "roll_by_count": ROLL_BY_COUNT_SQL,
    "roll_by_count_per_channel": ROLL_BY_COUNT_PER_CHANNEL_SQL,
    "roll_on_marker": ROLL_ON_MARKER_SQL,
    "write_lines": WRITE_LINES_SQL,
    "write_atomic": WRITE_LINES_SQL,
    "write_blocks": WRITE_BLOCKS_SQL,
    "write_sharded": WRITE_SHARDED_SQL,
    "write_manifest": WRITE_MANIFEST_SQL,
    "roll_on_name_change": ROLL_ON_NAME_CHANGE_SQL,
    "entry_rolled_metric_counts": ENTRY_ROLLED_METRIC_COUNTS_SQL,
}
