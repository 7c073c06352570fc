"""Directory discovery: list the direct children of configured directories.

Each task lists the directories of its partition through :mod:`ferry.fs`.
Unlike Spark's ``binaryFile`` source, hidden (``_``/``.``) and empty files are
listed, and subdirectories are reported but never descended into.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import fs as ffs
from ferry.sources.files import _BatchBuilder, _out_schema, _spread

log = logging.getLogger("ferry.scan")


def status_of(mounts: ffs.MountTable, directory) -> str:
    if directory is None or str(directory).strip() == "":
        return "empty_name"
    k = ffs.kind(mounts, ffs.strip_one_slash(directory))
    return {"dir": "ok", "file": "not_directory"}.get(k, "missing")


def check_directories(dirs: DataFrame, mounts: ffs.MountTable, dir_col: str = "dir_path", *,
                      keep: Iterable[str] = (), partitions: int | None = None) -> DataFrame:
    """Per directory row: ``status`` ('ok', 'empty_name', 'not_directory',
    'missing') and ``n_files``, the direct child files of an 'ok' directory."""
    keep = [c for c in keep if c != dir_col]
    schema = _out_schema(dirs, keep, [T.StructField(dir_col, T.StringType()),
                                      T.StructField("status", T.StringType()),
                                      T.StructField("n_files", T.LongType())])

    def run(batches):
        out = _BatchBuilder(schema)
        for batch in batches:
            data = batch.to_pydict()
            for i in range(batch.num_rows):
                d = data[dir_col][i]
                row = {c: data[c][i] for c in keep}
                row[dir_col] = d
                st = status_of(mounts, d)
                n = 0
                if st == "ok":
                    n = sum(1 for info in ffs.list_children(mounts, ffs.strip_one_slash(d))
                            if info.type == pafs.FileType.File)
                row["status"] = st
                row["n_files"] = n
                out.add(row)
        if out.rows:
            yield out.flush()

    return _spread(dirs, dir_col, partitions).mapInArrow(run, schema)


def list_files(dirs: DataFrame, mounts: ffs.MountTable, dir_col: str = "dir_path", *,
               keep: Iterable[str] = (), partitions: int | None = None) -> DataFrame:
    """One row per direct child *file* of each directory row.

    Output: ``keep`` columns, ``path`` (directory as displayed by
    :meth:`MountTable.display_dir`, then ``/`` and the name), ``name``,
    ``size`` bigint, ``mtime`` timestamp.  Rows whose directory is missing, a
    plain file or blank list nothing.
    """
    keep = [c for c in keep if c != dir_col]
    schema = _out_schema(dirs, keep, [T.StructField(dir_col, T.StringType()),
                                      T.StructField("path", T.StringType()),
                                      T.StructField("name", T.StringType()),
                                      T.StructField("size", T.LongType()),
                                      T.StructField("mtime", T.TimestampType())])

    def run(batches):
        import datetime as dt
        out = _BatchBuilder(schema)
        for batch in batches:
            data = batch.to_pydict()
            for i in range(batch.num_rows):
                d = data[dir_col][i]
                if status_of(mounts, d) != "ok":
                    continue
                shown = mounts.display_dir(d)
                base = {c: data[c][i] for c in keep}
                base[dir_col] = d
                for info in ffs.list_children(mounts, ffs.strip_one_slash(d)):
                    if info.type != pafs.FileType.File:
                        continue
                    row = dict(base)
                    row["name"] = info.base_name
                    row["path"] = shown + "/" + info.base_name
                    row["size"] = info.size
                    ms = info.mtime_ns // 1_000_000
                    row["mtime"] = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)
                    out.add(row)
                    if out.full():
                        yield out.flush()
        if out.rows:
            yield out.flush()

    return _spread(dirs, dir_col, partitions).mapInArrow(run, schema)


def full_match(name: Column, pattern: Column) -> Column:
    """True when the whole of ``name`` matches the Java regex ``pattern``;
    a null or empty pattern matches everything.  Plain ``rlike`` would accept a
    match of part of the name."""
    anchored = F.concat(F.lit("\\A(?:"), pattern, F.lit(")\\z"))
    return F.when(pattern.isNull() | (pattern == ""), F.lit(True)).otherwise(F.regexp(name, anchored))


def check_patterns(dirs: DataFrame, pattern_col: str = "pattern") -> None:
    """Raise ``ValueError`` if any pattern does not compile, before listing."""
    p = F.col(pattern_col)
    probe = dirs.where(p.isNotNull() & (p != "")).select(
        F.max(F.regexp(F.lit(""), F.concat(F.lit("\\A(?:"), p, F.lit(")\\z")))).alias("x"))
    try:
        probe.collect()
    except Exception as e:
        if "PatternSyntax" not in str(e) and "INVALID_PARAMETER_VALUE.PATTERN" not in str(e):
            raise  # the table itself could not be read
        raise ValueError(f"a pattern in '{pattern_col}' does not compile: {e}") from None


def rank_by_mtime(listing: DataFrame, by: list[str]) -> DataFrame:
    """Add ``rank``: 0-based position by (mtime, path) within ``by``."""
    from pyspark.sql.window import Window
    w = Window.partitionBy(*by).orderBy("mtime", "path")
    return listing.withColumn("rank", F.row_number().over(w) - 1)
