"""Ingestion jobs: scan configured directories, select files, read them.

A configuration DataFrame has one row per watched directory (``dir_path``,
``pattern`` and whatever else the caller keeps).  Listing, reading and
counting all run on executors; only per-directory status rows and counts ever
reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry import fs as ffs
from ferry.sources import files as rd
from ferry.sources import listing

log = logging.getLogger("ferry.ingest")


class ConfigError(ValueError):
    """Invalid directory configuration; ``report`` is the stored status report."""

    def __init__(self, msg: str, report: DataFrame | None = None):
        super().__init__(msg)
        self.report = report


def scan(dirs: DataFrame, mounts: ffs.MountTable, *, dir_col: str = "dir_path",
         pattern_col: str | None = "pattern", keep: Iterable[str] = ()) -> DataFrame:
    """Direct child files of every directory whose base name fully matches the
    row's pattern (null or empty: all).  Patterns are compiled first and a bad
    one raises before anything is listed."""
    keep = list(keep)
    cols = list(dict.fromkeys(keep + [dir_col] + ([pattern_col] if pattern_col else [])))
    if pattern_col:
        listing.check_patterns(dirs, pattern_col)
    found = listing.list_files(dirs.select(*cols), mounts, dir_col, keep=[c for c in cols if c != dir_col])
    if pattern_col:
        found = found.where(listing.full_match(F.col("name"), F.col(pattern_col)))
    return found


def report_invalid(dirs: DataFrame, mounts: ffs.MountTable, *, dir_col: str = "dir_path",
                   id_col: str = "dir_id") -> list:
    """Log one warning per configured directory that is missing or not a
    directory; returns those (id, path, status) rows (one per bad entry)."""
    st = listing.check_directories(dirs.select(id_col, dir_col), mounts, dir_col, keep=[id_col])
    bad = st.where(F.col("status") != "ok").select(id_col, dir_col, "status").collect()
    for r in bad:
        log.warning("directory %s (%s): %s", r[dir_col], r[id_col], r["status"])
    return bad


def scan_and_read(dirs: DataFrame, mounts: ffs.MountTable, *, dir_col: str = "dir_path",
                  pattern_col: str | None = "pattern", encoding_col: str | None = "encoding",
                  keep: Iterable[str] = (), with_mtime: bool = False, split_bytes: int | None = None) -> DataFrame:
    """Lines of every matching file: ``keep``, ``path``, (``mtime``),
    ``line_no``, ``line``.  Files are decoded with the row's encoding; those
    above ``split_bytes`` are read by many tasks."""
    keep = list(keep)
    extra = ([encoding_col] if encoding_col else [])
    found = scan(dirs, mounts, dir_col=dir_col, pattern_col=pattern_col, keep=keep + extra)
    carry = keep + (["mtime"] if with_mtime else []) + extra
    lines = rd.read_lines(found.select(*carry, "path"), mounts, "path", encoding_col=encoding_col,
                          keep=keep + (["mtime"] if with_mtime else []), split_bytes=split_bytes)
    return lines


def directory_status(dirs: DataFrame, mounts: ffs.MountTable, *, dir_col: str = "dir_path",
                     keep: Iterable[str] = ()) -> DataFrame:
    """Status of each configured directory: 'ok', 'empty_name', 'not_directory'
    or 'missing', with the number of direct child files of 'ok' ones."""
    return listing.check_directories(dirs, mounts, dir_col, keep=keep)


def enforce_strict(report: DataFrame, *, strict_col: str = "strict", dir_col: str = "dir_path") -> None:
    """Raise :class:`ConfigError` naming every strict entry whose status is not
    ok, and every lenient entry that is a plain file or has an empty name
    (a lenient missing directory just lists as empty)."""
    bad = report.where((F.col("status") != "ok") & (
        F.coalesce(F.col(strict_col), F.lit(False)) | F.col("status").isin("not_directory", "empty_name"))) \
        .select(dir_col, "status").collect()
    if bad:
        names = ", ".join(f"{r[dir_col]!r} ({r['status']})" for r in bad)
        raise ConfigError(f"invalid directory entries: {names}", report)


def file_counts(dirs: DataFrame, mounts: ffs.MountTable, *, id_col: str = "dir_id",
                dir_col: str = "dir_path", pattern_col: str = "pattern", encoding_col: str = "encoding",
                read_as_col: str = "read_as", block_size_col: str = "block_size",
                default_block: int = 4096) -> DataFrame:
    """Per directory row: files listed, files matching, their bytes, lines read
    (line directories) and blocks read (block directories).  Blocks are
    counted from sizes; lines are counted by reading."""
    cfg = dirs.select(id_col, dir_col, pattern_col, encoding_col, read_as_col, block_size_col)
    listed = listing.list_files(cfg, mounts, dir_col, keep=[id_col, pattern_col, encoding_col, read_as_col,
                                                            block_size_col])
    listed = listed.withColumn("_match", listing.full_match(F.col("name"), F.col(pattern_col)))
    listing.check_patterns(dirs, pattern_col)
    per_file = listed.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("files_listed"),
        F.count_if("_match").alias("files_matched"),
        F.coalesce(F.sum(F.when(F.col("_match"), F.col("size"))), F.lit(0)).alias("bytes_matched"),
        F.coalesce(F.sum(F.when(F.col("_match") & (F.col(read_as_col) == "block"),
                                F.expr(f"(size + coalesce({block_size_col}, {default_block}) - 1) "
                                       f"div coalesce({block_size_col}, {default_block})"))),
                   F.lit(0)).alias("blocks_read"))
    to_read = listed.where(F.col("_match") & (F.col(read_as_col) == "line")).select(id_col, encoding_col, "path")
    lines = rd.read_lines(to_read, mounts, "path", encoding_col=encoding_col, keep=[id_col]) \
        .groupBy(id_col).agg(F.count(F.lit(1)).alias("lines_read"))
    out = dirs.select(id_col).join(per_file, id_col, "left").join(lines, id_col, "left")
    return out.select(id_col, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                ("files_listed", "files_matched", "bytes_matched", "lines_read", "blocks_read")])
