"""Read files named in a DataFrame column, as lines or as fixed-size blocks.

The path DataFrame is hash-partitioned by path with an explicit partition count
(adaptive execution never folds it into one task), and each task opens its
files through :mod:`ferry.fs` inside ``mapInArrow``.  File content never passes
through the driver, and a file is streamed in chunks, so memory per task is
bounded by one Arrow batch plus one line or block.  Large files are read in
byte ranges by many tasks.

Names that are null, empty, missing or directories are skipped with a warning.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import fs as ffs
from ferry.functions import text as ftext
from ferry.session import ship_package

log = logging.getLogger("ferry.read")

BATCH_ROWS = 8192
BATCH_BYTES = 32 << 20


def default_partitions(df: DataFrame) -> int:
    sc = df.sparkSession.sparkContext
    return max(1, sc.defaultParallelism * 2)


def _spread(df: DataFrame, path_col: str, partitions: int | None, *more: str) -> DataFrame:
    ship_package(df.sparkSession)
    n = partitions or default_partitions(df)
    return df.repartition(n, path_col, *more)


def _out_schema(df: DataFrame, keep: Iterable[str], extra: list[T.StructField]) -> T.StructType:
    fields = [df.schema[c] for c in keep]
    return T.StructType(fields + extra)


class _BatchBuilder:
    def __init__(self, schema: T.StructType):
        self.names = [f.name for f in schema.fields]
        self.cols = {n: [] for n in self.names}
        self.rows = 0
        self.bytes = 0
        from pyspark.sql.pandas.types import to_arrow_schema
        self.arrow_schema = to_arrow_schema(schema)

    def add(self, values: dict, nbytes: int = 0):
        for n in self.names:
            self.cols[n].append(values.get(n))
        self.rows += 1
        self.bytes += nbytes

    def full(self) -> bool:
        return self.rows >= BATCH_ROWS or self.bytes >= BATCH_BYTES

    def flush(self) -> pa.RecordBatch:
        arrays = [pa.array(self.cols[n], type=self.arrow_schema.field(n).type) for n in self.names]
        self.cols = {n: [] for n in self.names}
        self.rows = 0
        self.bytes = 0
        return pa.RecordBatch.from_arrays(arrays, schema=self.arrow_schema)


def _openable(mounts: ffs.MountTable, path) -> bool:
    if path is None or path == "":
        log.warning("skipping an empty file name")
        return False
    k = ffs.kind(mounts, path)
    if k != "file":
        log.warning("skipping %s: %s", path, "a directory" if k == "dir" else "not found")
        return False
    return True


def read_lines(files: DataFrame, mounts: ffs.MountTable, path_col: str = "path", *,
               source_col: str | None = None, encoding: str | None = "UTF-8",
               encoding_col: str | None = None, keep: Iterable[str] = (),
               boundaries: bool = False, start_col: str | None = None,
               byte_offset_col: str | None = None, gunzip: bool = True,
               split_bytes: int | None = None, partitions: int | None = None) -> DataFrame:
    """One row per line of every file named in ``path_col``.

    ``source_col``  column holding the location to open when it differs from the
                    reported path (for example a saved version of a file).
    ``encoding`` / ``encoding_col``  charset, fixed or per row (null: UTF-8).
    ``boundaries``  add ``is_last``; a file with no lines gives one row with
                    null ``line_no`` and ``line`` and ``is_last`` true.
    ``start_col``   first line number to emit (resume after saved lines).
    ``byte_offset_col``  skip that many raw bytes first; lines are then
                    numbered from 0 at the offset.
    ``split_bytes`` read files above this size in ranges, many tasks to a file.
                    Their lines are counted first, so that each range knows its
                    line numbers.  Gzip and UTF-16 files stay whole.
    Output: ``keep`` columns, ``path_col``, ``line_no`` bigint, ``line`` string
    (and ``is_last`` boolean).
    """
    keep = [c for c in keep if c != path_col]
    extra = [T.StructField(path_col, T.StringType()),
             T.StructField("line_no", T.LongType()),
             T.StructField("line", T.StringType())]
    if boundaries:
        extra.append(T.StructField("is_last", T.BooleanType()))
    schema = _out_schema(files, keep, extra)
    src_col = source_col or path_col
    if split_bytes:
        if boundaries or start_col or byte_offset_col:
            raise ValueError("files that are split have no boundaries and no saved positions")
        files = _line_ranges(files, mounts, src_col, path_col if gunzip else None, encoding, encoding_col, split_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _BatchBuilder(schema)
        for batch in batches:
            data = batch.to_pydict()
            for i in range(batch.num_rows):
                path = data[path_col][i]
                src = data[src_col][i]
                if not _openable(mounts, src):
                    continue
                if split_bytes and data[HIGH][i] is not None:
                    base = {c: data[c][i] for c in keep} | {path_col: path}
                    with ffs.open_file(mounts, src) as f:
                        chunks = ftext.range_chunks(f, data[LOW][i], data[HIGH][i])
                        lines = ftext.iter_lines(chunks, (data[encoding_col][i] if encoding_col else encoding) or "utf-8", strip_bom=not data[LOW][i])
                        for n, line in enumerate(lines, data[FIRST][i]):
                            out.add(base | {"line_no": n, "line": line}, len(line))
                            if out.full():
                                yield out.flush()
                    continue
                enc = data[encoding_col][i] if encoding_col else encoding
                start = data[start_col][i] if start_col else 0
                offset = data[byte_offset_col][i] if byte_offset_col else 0
                base = {c: data[c][i] for c in keep}
                base[path_col] = path
                zipped = gunzip and str(path).endswith(".gz")
                with ffs.open_input(mounts, src, offset or 0) as stream:
                    lines = ftext.iter_lines(ftext.iter_chunks(stream, zipped), enc or "utf-8",
                                             strip_bom=not offset)
                    prev = None
                    n = -1
                    for n, line in enumerate(lines):
                        if n < (start or 0):
                            continue
                        if prev is not None:
                            out.add(prev, len(prev["line"]))
                            prev = None
                            if out.full():
                                yield out.flush()
                        row = dict(base)
                        row["line_no"] = n
                        row["line"] = line
                        if boundaries:
                            row["is_last"] = False
                        prev = row
                    if prev is not None:
                        if boundaries:
                            prev["is_last"] = True
                        out.add(prev, len(prev["line"]))
                    elif boundaries and n < 0:
                        row = dict(base)
                        row.update(line_no=None, line=None, is_last=True)
                        out.add(row)
                if out.full():
                    yield out.flush()
        if out.rows:
            yield out.flush()

    return _spread(files, src_col, partitions, *([LOW] if split_bytes else [])).mapInArrow(run, schema)


#: Columns of the ranges that large files are read in: first byte, last byte (exclusive), number of the first line or block.
LOW, HIGH, FIRST = "_low", "_high", "_first"


def _ranges(files: DataFrame, mounts: ffs.MountTable, src_col: str, step) -> DataFrame:
    """Repeat each row for every range of its file; a file up to ``step(row)`` bytes, or without a step, keeps one row without a range."""
    ship_package(files.sparkSession)
    schema = T.StructType([*files.schema.fields, T.StructField(LOW, T.LongType()), T.StructField(HIGH, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, low, high = [], [], []
            for i, r in enumerate(b.to_pylist()):
                size, width = (ffs.file_info(mounts, r[src_col]).size or 0) if r[src_col] else 0, step(r)
                starts = range(0, size, width) if width and size > width else [None]
                row += [i] * len(starts)
                low += starts
                high += [None if x is None else min(x + width, size) for x in starts]
            out = b.take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(low, pa.int64()), pa.array(high, pa.int64())], [*b.schema.names, LOW, HIGH])

    return files.mapInArrow(run, schema)


def _line_ranges(files: DataFrame, mounts: ffs.MountTable, src_col: str, zip_col: str | None, encoding: str | None, encoding_col: str | None, split: int) -> DataFrame:
    """Ranges of large files with the number of the first line in each."""
    def step(row: dict) -> int | None:
        wide = ftext.canonical_encoding(row[encoding_col] if encoding_col else encoding).startswith(("utf-16", "utf-32"))
        return None if wide or zip_col and str(row[zip_col]).endswith(".gz") else split

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n = []
            for r in b.to_pylist():
                with ffs.open_file(mounts, r[src_col]) as f:
                    n.append(ftext.count_lines(ftext.range_chunks(f, r[LOW], r[HIGH])))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(n, pa.int64())], [*b.schema.names, "n"])

    ranges = _ranges(files, mounts, src_col, step)
    parts = ranges.where(F.col(HIGH).isNotNull()).select(src_col, LOW, HIGH).distinct()
    counted = _spread(parts, src_col, None, LOW).mapInArrow(count, T.StructType([*parts.schema.fields, T.StructField("n", T.LongType())]))
    before = F.sum("n").over(Window.partitionBy(src_col).orderBy(LOW).rowsBetween(Window.unboundedPreceding, -1))
    return ranges.join(counted.select(src_col, LOW, F.coalesce(before, F.lit(0)).alias(FIRST)), [src_col, LOW], "left")


def read_blocks(files: DataFrame, mounts: ffs.MountTable, path_col: str = "path", *,
                source_col: str | None = None, block_size: int = 4096,
                block_size_col: str | None = None, keep: Iterable[str] = (),
                start_offset_col: str | None = None, split_bytes: int = 128 << 20,
                partitions: int | None = None) -> DataFrame:
    """One row per block of raw bytes (never decompressed).

    A file above ``split_bytes`` is read by many tasks, unless it starts at an
    offset.

    Every block has ``block_size`` bytes except possibly the last; an empty file
    gives no rows.  With ``start_offset_col`` reading starts at that byte and
    ``block_no`` counts from 0 there, while ``byte_offset`` stays absolute.
    Output: ``keep``, ``path_col``, ``block_no`` bigint, ``byte_offset`` bigint,
    ``data`` binary.
    """
    keep = [c for c in keep if c != path_col]
    schema = _out_schema(files, keep, [T.StructField(path_col, T.StringType()),
                                       T.StructField("block_no", T.LongType()),
                                       T.StructField("byte_offset", T.LongType()),
                                       T.StructField("data", T.BinaryType())])
    src_col = source_col or path_col
    if block_size <= 0:
        raise ValueError("block_size must be positive")

    def step(row: dict) -> int | None:
        size = (row[block_size_col] if block_size_col else None) or block_size
        return None if start_offset_col and row[start_offset_col] else max(1, split_bytes // size) * size

    files = _ranges(files, mounts, src_col, step)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _BatchBuilder(schema)
        for batch in batches:
            data = batch.to_pydict()
            for i in range(batch.num_rows):
                path = data[path_col][i]
                src = data[src_col][i]
                if not _openable(mounts, src):
                    continue
                size = (data[block_size_col][i] if block_size_col else None) or block_size
                start = (data[start_offset_col][i] if start_offset_col else 0) or 0
                base = {c: data[c][i] for c in keep}
                base[path_col] = path
                low, high = data[LOW][i], data[HIGH][i]
                start = start if low is None else low
                with ffs.open_input(mounts, src, start) as stream:
                    no, off = 0 if low is None else low // size, start
                    while high is None or off < high:
                        block = _read_exact(stream, size)
                        if not block:
                            break
                        row = dict(base)
                        row.update(block_no=no, byte_offset=off, data=block)
                        out.add(row, len(block))
                        no += 1
                        off += len(block)
                        if out.full():
                            yield out.flush()
                        if len(block) < size:
                            break
        if out.rows:
            yield out.flush()

    return _spread(files, src_col, partitions, LOW).mapInArrow(run, schema)


def _read_exact(stream, n: int) -> bytes:
    parts = []
    got = 0
    while got < n:
        b = stream.read(n - got)
        if not b:
            break
        parts.append(b)
        got += len(b)
    return b"".join(parts)


def file_digests(files: DataFrame, mounts: ffs.MountTable, path_col: str = "path", *,
                 keep: Iterable[str] = (), partitions: int | None = None, read: bool = True) -> DataFrame:
    """``exists``, ``is_dir``, ``size`` and ``md5`` (hex) of each named path,
    computed where the file lies.  Missing paths give ``exists`` false.  With
    ``read`` false no file is opened and ``md5`` is null."""
    import hashlib
    keep = [c for c in keep if c != path_col]
    schema = _out_schema(files, keep, [T.StructField(path_col, T.StringType()),
                                       T.StructField("exists", T.BooleanType()),
                                       T.StructField("is_dir", T.BooleanType()),
                                       T.StructField("size", T.LongType()),
                                       T.StructField("md5", T.StringType())])

    def run(batches):
        out = _BatchBuilder(schema)
        for batch in batches:
            data = batch.to_pydict()
            for i in range(batch.num_rows):
                path = data[path_col][i]
                row = {c: data[c][i] for c in keep}
                row[path_col] = path
                k = ffs.kind(mounts, path) if path else "missing"
                row["exists"] = k != "missing"
                row["is_dir"] = k == "dir"
                if k == "file" and not read:
                    row["size"] = ffs.file_info(mounts, path).size
                elif k == "file":
                    h = hashlib.md5()
                    n = 0
                    with ffs.open_input(mounts, path) as s:
                        for chunk in ftext.iter_chunks(s, False):
                            h.update(chunk)
                            n += len(chunk)
                    row["size"] = n
                    row["md5"] = h.hexdigest()
                out.add(row)
                if out.full():
                    yield out.flush()
        if out.rows:
            yield out.flush()

    return _spread(files, path_col, partitions).mapInArrow(run, schema)
