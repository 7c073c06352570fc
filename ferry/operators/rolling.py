"""Rolling policies: which output file each row goes to.

Closed-form policies are plain column logic over a distributed ordered scan
(:mod:`ferry.operators.scan`), so any number of rows spreads over any number of
tasks:

- count:   file = position div n
- marker:  file = markers strictly before the row
- change:  file = runs of equal consecutive names (A, B, A is three files)
- marker and count: marker segments cut into pieces of n rows

Byte-size and time policies are recurrences: each cut depends on where the
previous file opened.  A channel of moderate size is one ordered pass
(:func:`stage_sequential`), which assigns and writes at once, keeping only the
open file's counters in memory.  Larger ones are cut by many tasks
(:mod:`ferry.operators.chained`).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry import fs as ffs
from ferry.operators import chained, scan
from ferry.session import ship_package
from ferry.sources.files import default_partitions


def _check_limit(name: str, value) -> None:
    if value is None or value < 0:
        raise ValueError(f"{name} must be zero or positive")


def assign_by_count(df: DataFrame, n: int, *, by: list[str] = (), order: str = "seq",
                    out: str = "file_no") -> DataFrame:
    """file_no = position in ``order`` within ``by``, div ``n``."""
    _check_limit("tuples per file", n)
    pos = scan.positions(df, list(by), order, "_pos")
    if n == 0:
        return pos.withColumn(out, F.lit(0).cast("long")).drop("_pos")
    return pos.withColumn(out, F.expr(f"_pos div {int(n)}")).drop("_pos")


def assign_on_marker(df: DataFrame, marker: str, *, by: list[str] = (), order: str = "seq",
                     out: str = "file_no") -> DataFrame:
    """A file closes after every row whose ``marker`` is true (null is false),
    so repeated markers never make empty files."""
    m = F.when(F.col(marker), 1).otherwise(0).cast("long")
    return scan.prefix_sums(df, list(by), order, {out: m})


def assign_on_change(df: DataFrame, name: str, *, by: list[str] = (), order: str = "seq",
                     out: str = "file_no") -> DataFrame:
    """A new file starts whenever ``name`` differs from the previous row's raw
    value (case-sensitive, untrimmed).  Null names must be removed first."""
    return scan.change_numbers(df, list(by), order, name, out)


def assign_marker_count(df: DataFrame, marker: str, n: int, *, by: list[str] = (),
                        order: str = "seq", out: str = "file_no") -> DataFrame:
    """Close after a marker or after ``n`` rows, whichever comes first; a new
    file restarts the count.  Adds ``by_marker``: the file closed on a marker.

    Segments end at markers; within a segment files are pieces of ``n`` rows,
    and a segment of length L yields ceil(L / n) files.
    """
    _check_limit("tuples per file", n)
    if n == 0:
        r = assign_on_marker(df, marker, by=by, order=order, out=out)
        return r
    by = list(by)
    m = F.when(F.col(marker), 1).otherwise(0).cast("long")
    seg = scan.prefix_sums(df, by, order, {"_seg": m, "_pos": F.lit(1).cast("long")})
    # position inside the segment: rows since the segment's first row
    seg_start = seg.groupBy(*by, "_seg").agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_len"))
    files_per_seg = seg_start.withColumn("_nf", F.expr(f"(_len + {int(n) - 1}) div {int(n)}"))
    offsets = scan.prefix_sums(files_per_seg, by, "_seg", {"_foff": F.col("_nf")})
    joined = seg.join(offsets.select(*by, "_seg", "_start", "_foff"), on=by + ["_seg"], how="inner")
    return joined.withColumn(out, F.col("_foff") + F.expr(f"(_pos - _start) div {int(n)}")) \
        .drop("_seg", "_pos", "_start", "_foff")


def assign_sharded(df: DataFrame, width: int, key, out: str = "shard") -> DataFrame:
    """Route each row to writer ``pmod(key, width)``; ``key`` is an integer
    column or expression.  Use ``xxhash64`` of a non-integer key."""
    if width <= 0:
        raise ValueError("width must be positive")
    k = F.col(key) if isinstance(key, str) else key
    return df.withColumn(out, F.pmod(k, F.lit(width)).cast("long"))


# -- byte and time policies ----------------------------------------------------

#: The column that holds a row's encoded length when chunks are cut.
LENGTH = "_bytes"


def _marked(table: pa.Table, marker: str | None) -> np.ndarray:
    return np.flatnonzero(table.column(marker).fill_null(False).to_numpy()) if marker else np.zeros(0, np.int64)


class BytesRule:
    """Close once the room left under ``limit`` is smaller than the row just
    written: after a row of n bytes, size grows by n + ``overhead``; close if
    limit - size < n.  Optionally also close after a marker row."""

    def __init__(self, limit: int, overhead: int = 1, marker: str | None = None):
        _check_limit("bytes per file", limit)
        self.limit, self.overhead, self.marker = limit, overhead, marker

    #: For cutting in chunks: the state before any row, whether it is a time, and what of a file it counts.
    first, timed, measure = 0, False, "size"

    def columns(self) -> list[str]:
        return [self.marker] if self.marker else []

    def inputs(self) -> list[str]:
        return [LENGTH, *self.columns()]

    def chunk(self, table: pa.Table) -> chained.Chunk:
        n = table.column(LENGTH).to_numpy().astype(np.int64)
        end = np.cumsum(n + self.overhead)
        closes = _marked(table, self.marker)
        key = end + np.minimum(n, self.limit) if self.limit else np.full(len(n), chained.NONE)
        key[closes] = chained.NONE
        return chained.Chunk(key, end, self.limit, closes, end[closes], 1, int(end[-1]))

    def start(self):
        return {"size": 0}

    def before(self, state, row) -> bool:
        return False

    def after(self, state, row, nbytes) -> bool:
        state["size"] += nbytes + self.overhead
        if self.marker and row.get(self.marker):
            return True
        return self.limit > 0 and self.limit - state["size"] < nbytes


class CountRule:
    """Close after ``rows`` rows."""

    first, timed, marker, measure = 0, False, None, "n_rows"

    def __init__(self, rows: int):
        _check_limit("rows per file", rows)
        self.rows = rows

    def inputs(self) -> list[str]:
        return []

    def chunk(self, table: pa.Table) -> chained.Chunk:
        end = np.arange(1, table.num_rows + 1)
        none = np.zeros(0, np.int64)
        return chained.Chunk(end if self.rows else np.full(len(end), chained.NONE), end, self.rows - 1, none, none, 1, len(end))


class TimeRule:
    """Each file is anchored at its first row with a non-null ``ts``; a row
    whose ts is at least anchor + ``seconds`` opens the next file and becomes
    its anchor.  Rows with null or earlier ts stay in the open file.
    Optionally also close after a marker row; the next file has its own anchor."""

    first, timed = chained.NONE, True

    def __init__(self, ts: str, seconds: float, marker: str | None = None):
        _check_limit("time per file", seconds)
        self.ts, self.us, self.marker = ts, int(round(seconds * 1_000_000)), marker

    def columns(self) -> list[str]:
        return [self.ts, self.marker] if self.marker else [self.ts]

    inputs = columns

    def chunk(self, table: pa.Table) -> chained.Chunk:
        ts = table.column(self.ts).cast(pa.int64()).fill_null(chained.NONE).to_numpy()
        closes = _marked(table, self.marker)
        return chained.Chunk(ts, ts, self.us - 1 if self.us else 1 << 61, closes, np.full(len(closes), chained.NONE), 0, 0)

    def start(self):
        return {"anchor": None}

    def before(self, state, row) -> bool:
        t = row.get(self.ts)
        if t is None:
            return False
        t = _micros(t)
        if state["anchor"] is None:
            state["anchor"] = t
            return False
        if self.us > 0 and t >= state["anchor"] + self.us:
            state["anchor"] = t
            return True
        return False

    def after(self, state, row, nbytes) -> bool:
        return bool(self.marker and row.get(self.marker))


def _micros(t) -> int:
    import datetime as dt
    if isinstance(t, int):
        return t
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def stage_sequential(df: DataFrame, mounts: ffs.MountTable, staging_dir: str, rule, *,
                     by: list[str], order: str, payload: str, namer: Callable[[dict, int], str],
                     then_by: tuple[str, ...] = (),
                     mode: str = "lines", encoding: str = "UTF-8",
                     partitions: int | None = None) -> DataFrame:
    """One ordered pass per ``by`` group that both cuts and writes files.

    Output, one row per file: ``by`` columns, ``file_no`` (from 0 per group),
    ``file_name`` (from ``namer(group values, file_no)``), ``staged``,
    ``n_rows``, ``size``, ``md5``, ``first_<order>``, ``last_<order>``,
    ``open_ts`` (time rules) and ``by_marker`` (the file closed on a marker).
    """
    from ferry.operators.writer import _check_name, _encoder
    ship_package(df.sparkSession)
    enc = _encoder(mode, encoding)
    newline = 1 if mode == "lines" else 0
    is_time = isinstance(rule, TimeRule)
    fields = [df.schema[c] for c in by] + [
        T.StructField("file_no", T.LongType()), T.StructField("file_name", T.StringType()),
        T.StructField("staged", T.StringType()), T.StructField("n_rows", T.LongType()),
        T.StructField("size", T.LongType()), T.StructField("md5", T.StringType()),
        T.StructField(f"first_{order}", df.schema[order].dataType),
        T.StructField(f"last_{order}", df.schema[order].dataType),
        T.StructField("open_ts", T.TimestampType()), T.StructField("by_marker", T.BooleanType())]
    schema = T.StructType(fields)
    need = list(dict.fromkeys(list(by) + [order, *then_by, payload] + rule.columns()))
    single_byte = mode == "lines" and encoding.upper().replace("_", "-") not in ("UTF-8", "UTF8")

    def run(batches):
        import datetime as dt
        import hashlib
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow_schema = to_arrow_schema(schema)
        out = {f.name: [] for f in schema.fields}
        cur = None   # open file
        group = None
        state = None
        file_no = -1

        def byte_len(v):
            if isinstance(v, (bytes, bytearray)):
                return len(v)
            if single_byte:
                return len(v)  # one byte per code point
            return len(v.encode("utf-8"))

        def flush(f):
            if f["buf"]:
                data = enc(f["buf"])
                f["stream"].write(data)
                f["md5"].update(data)
                f["bytes"] += len(data)
                f["buf"] = []

        def close(f, marker_close):
            flush(f)
            f["stream"].close()
            for idx, c in enumerate(by):
                out[c].append(f["group"][idx])
            out["file_no"].append(f["no"])
            out["file_name"].append(f["name"])
            out["staged"].append(f["staged"])
            out["n_rows"].append(f["n"])
            out["size"].append(f["bytes"])
            out["md5"].append(f["md5"].hexdigest())
            out[f"first_{order}"].append(f["first"])
            out[f"last_{order}"].append(f["last"])
            ov = f.get("open")
            out["open_ts"].append(None if ov is None else
                                  dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=ov))
            out["by_marker"].append(marker_close)

        def open_file(g, no, first):
            name = namer(dict(zip(by, g)), no)
            _check_name(name)
            staged = f"{staging_dir}/{uuid.uuid4().hex}"
            return {"group": g, "no": no, "name": name, "staged": staged,
                    "stream": ffs.open_output(mounts, staged), "md5": hashlib.md5(), "n": 0,
                    "bytes": 0, "first": first, "last": None, "buf": [], "open": None}

        for batch in batches:
            d = batch.to_pydict()
            cols = {c: d[c] for c in need}
            for i in range(batch.num_rows):
                row = {c: cols[c][i] for c in need}
                g = tuple(row[c] for c in by)
                v = row[payload]
                if v is None:
                    raise ValueError("a payload to write is null")
                if g != group:
                    if cur is not None:
                        close(cur, False)
                    group, state, file_no, cur = g, rule.start(), -1, None
                cut = rule.before(state, row)
                if cur is not None and cut:
                    close(cur, False)
                    cur = None
                if cur is None:
                    file_no += 1
                    cur = open_file(g, file_no, row[order])
                if is_time:
                    cur["open"] = state["anchor"]
                cur["buf"].append(v)
                cur["n"] += 1
                cur["last"] = row[order]
                if len(cur["buf"]) >= 4096:
                    flush(cur)
                if rule.after(state, row, byte_len(v)):
                    marker_close = bool(getattr(rule, "marker", None) and row.get(rule.marker))
                    close(cur, marker_close)
                    cur = None
                    state = rule.start()
        if cur is not None:
            close(cur, False)
        if out["file_no"]:
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    n = partitions or default_partitions(df)
    prepared = df.select(*need)
    prepared = prepared.repartition(n, *by) if by else prepared.coalesce(1)
    return prepared.sortWithinPartitions(*by, order, *then_by).mapInArrow(run, schema)
