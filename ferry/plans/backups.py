"""Back up the state of many files again and again, storing each content once.

A backup is a table of paths that tells in which pack the bytes of each lie.
Contents that an earlier backup stored are only referred to, so a backup of
mostly unchanged files is small.  Equal size and md5 count as equal content.

Under the store's folder, `contents/ID` holds packs and their index, and
`backups/NAME` the table of one backup.  That table is written last, and a
backup without its success marker is not one, so readers never see half of it.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry import fs as ffs
from ferry.operators import writer
from ferry.plans import packs
from ferry.session import ship_package
from ferry.sources.files import default_partitions

CONTENT = "md5 string, size long, holder string, pack_no long, offset long"


def _complete(spark: SparkSession, mounts: ffs.MountTable, folder: str, table: str = "") -> list[str]:
    names = sorted(posixpath.basename(c.path.rstrip("/")) for c in ffs.list_children(mounts, folder))
    return [n for n in names if writer.is_stored(spark, f"{folder}/{n}{table}")]


def backups(spark: SparkSession, mounts: ffs.MountTable, store: str) -> list[str]:
    """Names of the complete backups, in order."""
    return _complete(spark, mounts, f"{store}/backups")


def _contents(spark: SparkSession, mounts: ffs.MountTable, store: str) -> DataFrame:
    """Where each stored content lies, those of a backup that stopped half-way included."""
    found = [spark.read.parquet(f"{store}/contents/{i}/index").select("md5", "size", F.lit(i).alias("holder"), "pack_no", "offset")
             for i in _complete(spark, mounts, f"{store}/contents", "/index")]
    every = reduce(DataFrame.unionByName, found, spark.createDataFrame([], CONTENT))
    return every.groupBy("md5", "size").agg(F.min(F.struct("holder", "pack_no", "offset")).alias("at")).select("md5", "size", "at.*")


def back_up(files: DataFrame, mounts: ffs.MountTable, store: str, name: str, pack_bytes: int = 16 << 20) -> DataFrame:
    """Back up `files` (path) as they are now; returns the backup's table (path, md5, size, holder, pack_no, offset).

    A complete backup is never changed: the same name again returns it as it
    is.  Null paths are left out and repeated ones count once.  A file that
    changes while it is backed up raises; the next try uses what was stored.
    """
    spark = files.sparkSession
    table = f"{store}/backups/{name}"
    if writer.is_stored(spark, table):
        return spark.read.parquet(table)
    ship_package(spark)
    job = f"{store}/contents/{name}-{uuid.uuid4().hex[:12]}"

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [ffs.digest(mounts, p) for p in b.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("path"), pa.array([n for n, _ in found], pa.int64()), pa.array([m for _, m in found], pa.string())],
                                             ["path", "size", "md5"])

    files.where("path is not null").select("path").distinct().repartition(default_partitions(files), "path") \
        .mapInArrow(digest, "path string, size long, md5 string").write.parquet(f"{job}/now")
    now = spark.read.parquet(f"{job}/now")
    new = now.join(_contents(spark, mounts, store), ["md5", "size"], "left_anti").groupBy("md5", "size").agg(F.min("path").alias("path"))
    packs.pack_files(new, mounts, f"{job}/packs", job, pack_bytes)
    placed = now.join(_contents(spark, mounts, store), ["md5", "size"], "left")
    changed = placed.where("holder is null").first()
    if changed:
        raise RuntimeError(f"{changed['path']} changed while it was backed up")
    placed.select("path", "md5", "size", "holder", "pack_no", "offset").write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def restore(spark: SparkSession, mounts: ffs.MountTable, store: str, name: str) -> DataFrame:
    """(path, content) of all files of a backup; filter by path to read only some."""
    if not writer.is_stored(spark, f"{store}/backups/{name}"):
        raise ValueError(f"there is no complete backup {name!r}")
    rows = spark.read.parquet(f"{store}/backups/{name}")
    rows = rows.repartition(default_partitions(rows), "holder", "pack_no")  # the table is small, what it refers to is not
    return packs.unpack_files(rows, mounts, F.concat(F.lit(f"{store}/contents/"), "holder", F.lit("/packs"))).select("path", "content")


def backup_changes(spark: SparkSession, mounts: ffs.MountTable, store: str) -> DataFrame:
    """Per backup and directory: name, dir_path, n_files, size, changed_files, new_bytes.

    A file has changed if the backup before lacks it or has other bytes there.
    new_bytes are those of contents that no earlier backup has, each counted at
    its least path.
    """
    names = backups(spark, mounts, store)
    rows = reduce(DataFrame.unionByName, [spark.read.parquet(f"{store}/backups/{n}").select(F.lit(i).alias("no"), F.lit(n).alias("name"), "path", "md5", "size")
                                          for i, n in enumerate(names)])
    before = rows.select((F.col("no") + 1).alias("no"), "path", "md5", "size", F.lit(True).alias("same"))
    first = rows.groupBy("md5", "size").agg(F.min(F.struct("no", "path")).alias("at")).select("md5", "size", "at.*", F.lit(True).alias("new"))
    key = ["no", "path", "md5", "size"]
    return rows.join(before, key, "left").join(first, key, "left") \
        .groupBy("name", F.regexp_replace("path", "/[^/]*$", "").alias("dir_path")) \
        .agg(F.count("*").alias("n_files"), F.sum("size").alias("size"), F.count(F.when(F.col("same").isNull(), 1)).alias("changed_files"),
             F.sum(F.when(F.col("new"), F.col("size")).otherwise(0)).alias("new_bytes"))
