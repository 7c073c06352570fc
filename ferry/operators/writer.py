"""Write rows into named files, stage them, and publish them with a manifest.

A write has three steps, each safe under task retry and job rerun:

1. **Stage.** Rows are hash-partitioned by their file and sorted by arrival
   order inside each partition; a ``mapInArrow`` task streams each file to a
   unique name in a hidden staging folder and reports one manifest row per
   file (rows, bytes, md5, first and last order value).  The manifest is
   stored as Parquet under the job folder *before* anything is published, so
   Spark's commit protocol keeps exactly one attempt of every task.
2. **Publish.** A second job renames each staged file to its final name,
   replacing an older file, and records the size the file system reports.
   Renaming an already published file is a no-op, so publishing can be
   repeated after a failure.  When several files resolve to one name, the one
   with the highest precedence wins and the others are dropped.
3. **Clean.** The staging folder, made by this job, is removed.

Receipts are stored once; the returned DataFrame reads them back, so using it
never repeats the write.
"""

from __future__ import annotations

import hashlib
import logging
import posixpath
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ferry import fs as ffs
from ferry.functions import text as ftext
from ferry.session import ship_package
from ferry.sources.files import default_partitions

log = logging.getLogger("ferry.write")

STAGING_PREFIX = ".ferry-staging-"
#: The column that orders the pieces of a file.
PIECE = "_piece"


def _check_name(name: str) -> None:
    if name is None or name == "":
        raise ValueError("a file name is null or empty")
    if name.startswith("/") or ffs.has_scheme(name):
        raise ValueError(f"file name {name!r} must be relative to the output directory")
    if any(part in ("..", ".") for part in name.split("/")):
        raise ValueError(f"file name {name!r} escapes the output directory")


def _encoder(mode: str, encoding: str):
    enc = ftext.canonical_encoding(encoding)
    if mode == "lines":
        if enc == "utf-8":
            return lambda vals: ("\n".join(vals) + "\n").encode("utf-8")
        return lambda vals: ("\n".join(vals) + "\n").encode(enc, errors="replace")
    if mode == "blocks":
        def blocks(vals):
            return b"".join(v if isinstance(v, (bytes, bytearray)) else v.encode("utf-8") for v in vals)
        return blocks
    raise ValueError(f"unknown mode {mode!r}")


def stage_files(df: DataFrame, mounts: ffs.MountTable, staging_dir: str, *, file_cols: list[str],
                name_col: str, order_col: str, then_by: tuple[str, ...] = (), payload_col: str, mode: str = "lines",
                encoding: str = "UTF-8", first_cols: tuple[str, ...] = (),
                last_cols: tuple[str, ...] = (), empty_rows: bool = False,
                partitions: int | None = None, shared: bool = False) -> DataFrame:
    """Lazily stage one file per distinct ``file_cols`` value.  ``name_col`` is
    the final name, taken from the file's first row.  With ``empty_rows`` a
    null payload creates the file without adding a row, so that empty inputs
    still give an (empty) output file.  Output, one row per file:
    ``file_cols``, ``file_name``, ``staged``, ``n_rows``, ``size``, ``md5``,
    ``first_<order>``, ``last_<order>``, then ``first_cols`` and ``last_cols``
    as they are on the file's first and last row.

    With ``shared``, many tasks write pieces of a large file, each from its own
    range of rows, and one task copies them together; no task sorts a whole file."""
    spark = df.sparkSession
    ship_package(spark)
    enc = _encoder(mode, encoding)
    fields = [df.schema[c] for c in file_cols]
    fields += [T.StructField("file_name", T.StringType()), T.StructField("staged", T.StringType()),
               T.StructField("n_rows", T.LongType()), T.StructField("size", T.LongType()),
               T.StructField("md5", T.StringType()),
               T.StructField(f"first_{order_col}", df.schema[order_col].dataType),
               T.StructField(f"last_{order_col}", df.schema[order_col].dataType)]
    fields += [df.schema[c] for c in first_cols] + [df.schema[c] for c in last_cols]
    whole = T.StructType(fields)
    schema = T.StructType(fields + [T.StructField(PIECE, T.IntegerType())]) if shared else whole
    need = list(dict.fromkeys(file_cols + [name_col, order_col, *then_by, payload_col, *first_cols, *last_cols]))

    def run(batches):
        from pyspark import TaskContext
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow_schema = to_arrow_schema(schema)
        out = {f.name: [] for f in schema.fields}
        st = None

        def close(s):
            s["stream"].close()
            for c in file_cols:
                out[c].append(s["key"][file_cols.index(c)])
            out["file_name"].append(s["name"])
            out["staged"].append(s["staged"])
            out["n_rows"].append(s["n"])
            out["size"].append(s["size"])
            out["md5"].append(s["md5"].hexdigest())
            out[f"first_{order_col}"].append(s["first"])
            out[f"last_{order_col}"].append(s["last"])
            for c in first_cols:
                out[c].append(s["fc"][c])
            for c in last_cols:
                out[c].append(s["lc"][c])
            if shared:
                out[PIECE].append(TaskContext.get().partitionId())

        for batch in batches:
            d = batch.to_pydict()
            n = batch.num_rows
            keys = list(zip(*[d[c] for c in file_cols])) if file_cols else [()] * n
            i = 0
            while i < n:
                k = keys[i]
                j = i + 1
                while j < n and keys[j] == k:
                    j += 1
                if st is None or st["key"] != k:
                    if st is not None:
                        close(st)
                    name = d[name_col][i]
                    _check_name(name)
                    staged = f"{staging_dir}/{uuid.uuid4().hex}"
                    st = {"key": k, "name": name, "staged": staged,
                          "stream": ffs.open_output(mounts, staged), "md5": hashlib.md5(),
                          "n": 0, "size": 0, "first": d[order_col][i], "last": None,
                          "fc": {c: d[c][i] for c in first_cols}, "lc": {}}
                vals = d[payload_col][i:j]
                if any(v is None for v in vals):
                    if not empty_rows:
                        raise ValueError("a payload to write is null")
                    vals = [v for v in vals if v is not None]
                if vals:
                    data = enc(vals)
                    st["stream"].write(data)
                    st["md5"].update(data)
                    st["n"] += len(vals)
                    st["size"] += len(data)
                st["last"] = d[order_col][j - 1]
                st["lc"] = {c: d[c][j - 1] for c in last_cols}
                i = j
        if st is not None:
            close(st)
        if out["file_name"]:
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    n = partitions or default_partitions(df)
    prepared = df.select(*need)
    if shared:
        keys = [*file_cols, order_col, *then_by]
        pieces = prepared.repartitionByRange(2 * n, *keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
        return _put_together(pieces, mounts, staging_dir, whole, file_cols, (f"last_{order_col}", *last_cols), n)
    if file_cols:
        prepared = prepared.repartition(n, *file_cols)
    else:
        prepared = prepared.coalesce(1)
    return prepared.sortWithinPartitions(*file_cols, order_col, *then_by).mapInArrow(run, schema)


def _put_together(pieces: DataFrame, mounts: ffs.MountTable, staging_dir: str, schema: T.StructType, file_cols: list[str],
                  last_cols: tuple[str, ...], partitions: int) -> DataFrame:
    """One staged file and manifest row for the pieces of each file, in their order."""
    rest = [c for c in schema.names if c not in file_cols]
    files = pieces.repartition(partitions, *file_cols).groupBy(*file_cols).agg(F.collect_list(F.struct(PIECE, *rest)).alias("pieces"))

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                parts = sorted(r["pieces"], key=lambda p: p[PIECE])
                row = {c: r[c] for c in file_cols} | {c: parts[0][c] for c in rest} | {c: parts[-1][c] for c in last_cols}
                if len(parts) > 1:
                    row |= {"staged": f"{staging_dir}/{uuid.uuid4().hex}", "n_rows": sum(p["n_rows"] for p in parts), "size": sum(p["size"] for p in parts)}
                    md5 = hashlib.md5()
                    with ffs.open_output(mounts, row["staged"]) as out:
                        for p in parts:
                            with ffs.open_input(mounts, p["staged"]) as piece:
                                while chunk := piece.read(8 << 20):
                                    out.write(chunk)
                                    md5.update(chunk)
                    row["md5"] = md5.hexdigest()
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=to_arrow_schema(schema))

    return files.mapInArrow(run, schema)


def publish(manifest: DataFrame, mounts: ffs.MountTable, out_dir: str, *,
            precedence: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Rename staged files to ``out_dir``/``file_name`` (lazy).  Among files
    resolving to one name the row with the greatest ``precedence`` wins; the
    others' staged files are deleted and they get no receipt.  Adds
    ``published`` (the final path) and replaces ``size`` by the size the file
    system reports.  A file that is no longer staged must lie under its final
    name with the very bytes that were staged; anything else is an error."""
    ship_package(manifest.sparkSession)
    out_dir = ffs.strip_one_slash(out_dir)
    if precedence:
        w = Window.partitionBy("file_name").orderBy(*[F.col(c).desc() for c in precedence])
        ranked = manifest.withColumn("_win", F.row_number().over(w) == 1)
    else:
        ranked = manifest.withColumn("_win", F.lit(True))
    schema = T.StructType(list(ranked.schema.fields) + [T.StructField("published", T.StringType())])

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow_schema = to_arrow_schema(schema)
        for batch in batches:
            d = batch.to_pydict()
            d["published"] = []
            for i in range(batch.num_rows):
                staged = d["staged"][i]
                final = out_dir + "/" + d["file_name"][i]
                if not d["_win"][i]:
                    ffs.delete_file(mounts, staged)
                    d["published"].append(None)
                    continue
                if ffs.kind(mounts, staged) == "file":
                    ffs.move(mounts, staged, final)
                elif ffs.kind(mounts, final) != "file" or ffs.digest(mounts, final) != (d["size"][i], d["md5"][i]):
                    raise RuntimeError(f"the staged file for {final} is gone and was not published")
                info = ffs.file_info(mounts, final)
                d["size"][i] = info.size
                d["published"].append(final)
            yield pa.RecordBatch.from_pydict(d, schema=arrow_schema)

    n = partitions or default_partitions(manifest)
    done = ranked.repartition(n, "file_name").mapInArrow(run, schema)
    return done.where("_win").drop("_win")


def is_stored(spark: SparkSession, path: str) -> bool:
    """True once a table was written to ``path`` completely."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def _check_owners(staged: DataFrame, owner: list[str]) -> None:
    """Raise if files of two owners have one name: one would replace the other."""
    shared = staged.groupBy("file_name").agg(F.countDistinct(F.struct(*owner)).alias("n")).where("n > 1").first()
    if shared:
        raise ValueError(f"{shared['n']} groups of {', '.join(owner)} write to one name, {shared['file_name']!r}")


def commit(spark: SparkSession, mounts: ffs.MountTable, out_dir: str, job_dir: str,
           make_manifest, *, precedence: list[str] | None = None,
           partitions: int | None = None) -> DataFrame:
    """Run a write: ``make_manifest(staging_dir)`` returns the lazy staging
    job (see :func:`stage_files`); it is stored under ``job_dir``, published to
    ``out_dir`` and its receipts stored.  A rerun with the same ``job_dir``
    reuses a stored manifest instead of writing again and only finishes
    publishing; a finished job just returns its receipts.

    The last column of ``precedence`` orders the files of one writer and those
    before it tell writers apart.  Two writers with a name in common raise
    before anything is published."""
    out_dir = ffs.strip_one_slash(out_dir)
    job_id = posixpath.basename(job_dir.rstrip("/"))
    staging_dir = f"{out_dir}/{STAGING_PREFIX}{job_id}"
    staged_path = job_dir.rstrip("/") + "/staged"
    receipts_path = job_dir.rstrip("/") + "/receipts"
    if is_stored(spark, receipts_path):
        return spark.read.parquet(receipts_path)
    if not is_stored(spark, staged_path):
        make_manifest(staging_dir).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    if precedence and precedence[:-1]:
        _check_owners(staged, precedence[:-1])
    published = publish(staged, mounts, out_dir, precedence=precedence, partitions=partitions)
    published.drop("staged").write.mode("overwrite").parquet(receipts_path)
    cleanup_staging(mounts, staging_dir)
    return spark.read.parquet(receipts_path)


def write_files(df: DataFrame, mounts: ffs.MountTable, out_dir: str, job_dir: str, *,
                file_cols: list[str], name_col: str, order_col: str, payload_col: str,
                then_by: tuple[str, ...] = (),
                mode: str = "lines", encoding: str = "UTF-8", first_cols: tuple[str, ...] = (),
                last_cols: tuple[str, ...] = (), precedence: list[str] | None = None,
                empty_rows: bool = False, partitions: int | None = None, shared: bool = False) -> DataFrame:
    """Stage one file per distinct ``file_cols`` value and publish it under
    ``out_dir``/``name_col``.  ``job_dir`` is a folder all executors share,
    such as one under ``spark.checkpoint.dir``; see :func:`commit`."""

    def make(staging_dir):
        return stage_files(df, mounts, staging_dir, file_cols=file_cols, name_col=name_col,
                           order_col=order_col, then_by=then_by, payload_col=payload_col, mode=mode,
                           encoding=encoding, first_cols=first_cols, last_cols=last_cols,
                           empty_rows=empty_rows, partitions=partitions, shared=shared)

    return commit(df.sparkSession, mounts, out_dir, job_dir, make, precedence=precedence,
                  partitions=partitions)


def cleanup_staging(mounts: ffs.MountTable, staging_dir: str) -> None:
    """Remove this job's staging folder and whatever failed attempts left in it."""
    if posixpath.basename(staging_dir).startswith(STAGING_PREFIX):
        ffs.delete_dir(mounts, staging_dir)
