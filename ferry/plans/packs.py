"""Pack many small files into few large ones, and read single files back.

File systems and object stores handle a few large files far better than many
small ones.  A pack holds whole files back to back; an index tells where each
one lies, so that any of them is read without the rest of its pack.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry import fs as ffs
from ferry.operators import scan, writer
from ferry.session import ship_package

CHUNK = 8 << 20
INDEX = "path string, pack_no long, offset long, size long, md5 string"


def pack_path(out_dir: str, pack_no: int) -> str:
    return f"{out_dir.rstrip('/')}/pack-{pack_no:08d}"


def _plan(files: DataFrame, job_dir: str, pack_bytes: int) -> tuple[DataFrame, int]:
    """(path, pack_no) and the number of packs.

    Files up to half a pack are laid end to end, and a pack takes those that
    begin within one stretch of half its size, so it never overflows.  Every
    larger file is a pack of its own.  Running sums give all places at once.
    """
    half = pack_bytes // 2
    rows = files.where("path is not null").groupBy("path").agg(F.max("size").cast("long").alias("size")) \
        .withColumn("place", F.shiftrightunsigned(F.xxhash64("path"), 8))
    small = F.col("size") <= half
    scan.prefix_sums(rows, [], "place", {"start": F.when(small, F.col("size")).otherwise(0), "large": F.when(small, 0).otherwise(1)}) \
        .write.mode("overwrite").parquet(f"{job_dir}/plan")
    rows = files.sparkSession.read.parquet(f"{job_dir}/plan")
    end = rows.agg(F.sum(F.when(small, F.col("size")))).first()[0] or 0
    stretch = F.least(F.expr(f"start div {half}"), F.lit(max(0, end - 1) // half))
    sums = rows.agg(F.max(F.when(small, stretch)).alias("last"), F.count(F.when(~small, 1)).alias("large")).first()
    first = 0 if sums["last"] is None else sums["last"] + 1
    return rows.select("path", F.when(small, stretch).otherwise(F.col("large") + first).cast("long").alias("pack_no")), first + sums["large"]


def pack_files(files: DataFrame, mounts: ffs.MountTable, out_dir: str, job_dir: str, pack_bytes: int = 16 << 20) -> DataFrame:
    """Pack `files` (path, size) and return the stored index: path, pack_no, offset, size, md5.

    Packs are numbered from 0 without gaps.  One exceeds `pack_bytes` only if it
    holds a single file, and there are at most twice as many as the bytes would
    fill, plus one.  A repeated path is packed once and a null one not at all;
    empty files have an index row.  A pack appears under its name only when it
    is complete.  A finished job is not done again: a rerun with its `job_dir`
    returns the index.
    """
    spark, job_dir = files.sparkSession, job_dir.rstrip("/")
    if writer.is_stored(spark, f"{job_dir}/index"):
        return spark.read.parquet(f"{job_dir}/index")
    ship_package(spark)
    plan, packs = _plan(files, job_dir, pack_bytes)
    staging = f"{out_dir.rstrip('/')}/{writer.STAGING_PREFIX}{uuid.uuid4().hex}"

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, out, part, at, rows = None, None, "", 0, []

        def publish() -> None:
            if out is not None:
                out.close()
                ffs.move(mounts, part, pack_path(out_dir, now))

        for b in batches:
            for path, no in zip(b.column("path").to_pylist(), b.column("pack_no").to_pylist()):
                if no != now:
                    publish()
                    now, at, part = no, 0, f"{staging}/{uuid.uuid4().hex}"
                    out = ffs.open_output(mounts, part)
                start, md5 = at, hashlib.md5()
                with ffs.open_input(mounts, path) as source:
                    while chunk := source.read(CHUNK):
                        out.write(chunk)
                        md5.update(chunk)
                        at += len(chunk)
                rows.append((path, no, start, at - start, md5.hexdigest()))
            yield _index_rows(rows)
            rows = []
        publish()

    plan.repartition(max(1, min(packs, 20_000)), "pack_no").sortWithinPartitions("pack_no", "path").mapInArrow(write, INDEX) \
        .write.mode("overwrite").parquet(f"{job_dir}/index")
    writer.cleanup_staging(mounts, staging)
    return spark.read.parquet(f"{job_dir}/index")


def _index_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["path", "pack_no", "offset", "size", "md5"])


def unpack_files(index: DataFrame, mounts: ffs.MountTable, out_dir: str | Column) -> DataFrame:
    """(path, pack_no, offset, size, content) for the given rows of an index; only their own bytes are read.

    `out_dir` is the folder of the packs, or a column of the index that tells it.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            first, held, content = 0, 0, []
            for i, (folder, no, offset, size) in enumerate(zip(*(b.column(c).to_pylist() for c in ("folder", "pack_no", "offset", "size")))):
                with ffs.open_file(mounts, pack_path(folder, no)) as pack:
                    content.append(pack.read_at(size, offset))
                if len(content[-1]) != size:
                    raise OSError(f"{pack_path(folder, no)} ends before the bytes that the index names")
                held += size
                if held >= CHUNK or i + 1 == b.num_rows:
                    yield pa.RecordBatch.from_arrays([*b.slice(first, len(content)).columns[1:], pa.array(content, pa.binary())], [*b.schema.names[1:], "content"])
                    first, held, content = i + 1, 0, []

    folder = F.lit(out_dir) if isinstance(out_dir, str) else out_dir
    return index.select(folder.alias("folder"), "path", "pack_no", "offset", "size").mapInArrow(read, "path string, pack_no long, offset long, size long, content binary")
