"""Cut an ordered table into files where each cut depends on the one before it, in parallel.

A byte or time limit starts at the row that opened the file, so a cut moves all
later ones.  Still no task has to see a whole table: the rows are taken in ordered
chunks, and a chunk is summed up as a *step function* from the state of the file
that is open when it begins to the state of the one open when it ends, together
with the number of files it starts.  Step functions of neighbours combine to one
of the same kind, so all chunks learn their first state in a few rounds, each of
which puts `FAN` neighbours together.  Then every chunk numbers its own rows.

The state is where the open file's limit counts from: a byte position, relative
to the chunk, or a time.  Row j ends the limit of state x if its `key` is above
x + width, and the state is then its `new`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ferry.operators import scan
from ferry.plans.workspace import run_dir
from ferry.session import ship_package
from ferry.sources.files import default_partitions

#: Rows of a chunk, and how many neighbours one task puts together.
CHUNK_ROWS, FAN = 200_000, 32
#: The state of a file that has no time yet; a bound above all states.
NONE, TOP = -(1 << 62), 1 << 62


@dataclass
class Steps:
    """For x below bounds[i], and not below the one before it: state new[i], files[i] more files.
    At or above the last bound x stays, `shift` lower, and no file starts."""

    bounds: np.ndarray
    new: np.ndarray
    files: np.ndarray
    shift: int

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.bounds, x, "right")
        inside = at < len(self.bounds)
        if not len(self.bounds):
            return np.where(x == NONE, x, x - self.shift), np.zeros(len(x), np.int64)
        at = np.minimum(at, len(self.bounds) - 1)
        return np.where(inside, self.new[at], np.where(x == NONE, x, x - self.shift)), np.where(inside, self.files[at], 0)

    def then(self, other: Steps) -> Steps:
        new, files = other(self.new)
        bounds = np.minimum(other.bounds + self.shift, TOP)
        more = bounds > (self.bounds[-1] if len(self.bounds) else NONE)
        return Steps(np.concatenate([self.bounds, bounds[more]]), np.concatenate([new, other.new[more]]),
                     np.concatenate([self.files + files, other.files[more]]), self.shift + other.shift).short()

    def short(self) -> Steps:
        """Neighbouring steps of one height become one step."""
        last = np.ones(len(self.bounds), bool)
        last[:-1] = (self.new[1:] != self.new[:-1]) | (self.files[1:] != self.files[:-1])
        return Steps(self.bounds[last], self.new[last], self.files[last], self.shift)


@dataclass
class Chunk:
    """The rows of a chunk in order, as a rule sees them."""

    key: np.ndarray    # NONE where a row never ends a limit
    new: np.ndarray
    width: int
    closes: np.ndarray  # rows after which a file closes in any case, sorted
    fresh: np.ndarray   # the state after each of them
    after: int          # 1 if a file that reaches its limit closes after the row, 0 if before
    shift: int

    def follow(self, x: int, first: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From state x before row `first`: rows that start a file, rows that set a new state, and those states."""
        starts, rows, states = [], [], []
        low = first
        for close, fresh in [*((c, f) for c, f in zip(self.closes.tolist(), self.fresh.tolist()) if c >= first), (len(self.key) - 1, None)]:
            highest = np.maximum.accumulate(self.key[low:close + 1])
            while (at := int(np.searchsorted(highest, x + self.width, "right"))) < len(highest):
                if x != NONE:
                    starts.append(low + at + self.after)
                x = int(self.new[low + at])
                rows.append(low + at + self.after)
                states.append(x)
            low = close + 1
            if fresh is not None:
                x = fresh
                starts.append(low)
                rows.append(low)
                states.append(x)
        return np.array(starts, np.int64), np.array(rows, np.int64), np.array(states, np.int64)

    def steps(self) -> Steps:
        end = int(self.closes[0]) + 1 if len(self.closes) else len(self.key)
        highest = np.maximum.accumulate(self.key[:end])
        record = np.flatnonzero(np.concatenate([highest[:1] > NONE, highest[1:] > highest[:-1]]))
        key, new = highest[record], self.new[record]
        # from each row that may end a limit, hop to the next one, twice as far each time
        then = np.searchsorted(key, new + self.width, "right")
        hop = np.where(then == len(key), np.arange(len(key)), then)
        files = (then < len(key)).astype(np.int64)
        while (hop[hop] != hop).any():
            files, hop = files + files[hop], hop[hop]
        bounds, new, files = key - self.width, new[hop], files + 1
        if len(bounds):  # a file without a time takes its first one and goes on
            bounds, new, files = np.concatenate([[NONE + 1], bounds]), np.concatenate([new[:1], new]), np.concatenate([files[:1] - 1, files])
        if len(self.closes):
            starts, _, states = self.follow(int(self.fresh[0]), end)
            bounds = np.append(bounds, TOP)
            new = np.full(len(bounds), (states[-1] if len(states) else self.fresh[0]))
            new = np.where(new == NONE, NONE, new - self.shift)
            return Steps(bounds, new, np.append(files, 0) + 1 + len(starts), self.shift).short()
        return Steps(bounds, np.where(new == NONE, NONE, new - self.shift), files, self.shift).short()


def _blob(a: np.ndarray) -> bytes:
    return np.ascontiguousarray(a, np.int64).tobytes()


def _steps(table: pa.Table) -> list[Steps]:
    """The step functions of a table's rows, in the order of their chunks."""
    rows = sorted(table.select(["at", "bounds", "new", "files", "shift"]).to_pylist(), key=lambda r: r["at"])
    return [Steps(*(np.frombuffer(r[c], np.int64) for c in ("bounds", "new", "files")), r["shift"]) for r in rows]


_FUNCTION = [T.StructField("at", T.LongType()), *(T.StructField(c, T.BinaryType()) for c in ("bounds", "new", "files")), T.StructField("shift", T.LongType())]
_STATE = [T.StructField("at", T.LongType()), T.StructField("state", T.LongType()), T.StructField("before", T.LongType())]


def _row(table: pa.Table, by: list[str], at: int, f: Steps) -> pa.Table:
    return pa.table({**{c: table.column(c)[:1] for c in by}, "at": [at], "bounds": pa.array([_blob(f.bounds)], pa.binary()), "new": pa.array([_blob(f.new)], pa.binary()),
                     "files": pa.array([_blob(f.files)], pa.binary()), "shift": [f.shift]})


def _first_states(functions: DataFrame, by: list[str], start: int, fan: int, earlier: DataFrame | None) -> DataFrame:
    """For each chunk the state that it begins with and the number of files started before it.

    ``earlier`` (``by``, ``state``, ``before``) holds groups that go on from another table.
    """
    spark = functions.sparkSession
    keys = [functions.schema[c] for c in by]
    functions = functions.withColumn("up", F.expr(f"at div {fan}"))

    def walk(table: pa.Table, above: pa.Table | None = None) -> pa.Table:
        state, before = (above.column(c)[0].as_py() for c in ("state", "before")) if above and above.num_rows else (start, 0)
        if not table.num_rows:  # a group without new rows
            return to_arrow_schema(T.StructType(keys + _STATE)).empty_table()
        at = sorted(table.column("at").to_pylist())
        states, files = [], []
        for f in _steps(table):
            states.append(state)
            files.append(before)
            (state,), (n,) = (a.tolist() for a in f(np.array([state], np.int64)))
            before += n
        return pa.table({**{c: table.column(c).take(pa.array([0] * len(at))) for c in by},
                         "at": pa.array(at, pa.int64()), "state": pa.array(states, pa.int64()), "before": pa.array(files, pa.int64())})

    if functions.agg(F.max("up")).first()[0] in (None, 0):
        if earlier is None:
            return functions.groupBy(*by, "up").applyInArrow(lambda t: walk(t), T.StructType(keys + _STATE))
        first = earlier.select(*by, F.lit(0).cast("long").alias("up"), "state", "before")
        return functions.groupBy(*by, "up").cogroup(first.groupBy(*by, "up")).applyInArrow(lambda t, e: walk(t, e), T.StructType(keys + _STATE))

    def combine(table: pa.Table) -> pa.Table:
        first, *rest = _steps(table)
        for f in rest:
            first = first.then(f)
        return _row(table, by, table.column("up")[0].as_py(), first)

    path = run_dir(spark, "chained")
    functions.groupBy(*by, "up").applyInArrow(combine, T.StructType(keys + _FUNCTION)).write.parquet(path)
    above = _first_states(spark.read.parquet(path), by, start, fan, earlier).withColumnRenamed("at", "up")
    return functions.groupBy(*by, "up").cogroup(above.groupBy(*by, "up")).applyInArrow(lambda t, a: walk(t, a), T.StructType(keys + _STATE))


def assign_by_rule(df: DataFrame, rule, *, by: list[str], order: str, chunks: int, fan: int = FAN,
                   earlier: DataFrame | None = None) -> DataFrame:
    """Add ``file_no``, from 0 in each group, ``open_ts``, the time that a file's limit counts from, and
    ``closed``, which is true on a last row that leaves no file open.

    The rows of each group are dealt to ``chunks`` ranges of ``order``.

    ``rule.chunk(table)`` turns the ordered rows of a chunk into a :class:`Chunk`;
    ``rule.inputs()`` names the columns that it reads.  Rows tied on ``order`` are
    taken to be copies of each other.  Groups in ``earlier`` (``by``, ``state``,
    ``before``) go on with a file that rows before these have left open.
    """
    spark = df.sparkSession
    ship_package(spark)
    by = list(by)
    rows = scan.add_buckets(df, order, buckets=chunks)
    keys = [*by, scan.BUCKET]
    # a task gets a few chunks, however many there are
    deal = (lambda t: t.repartition(max(2 * chunks, default_partitions(df)), *keys)) if chunks > 1 else lambda t: t
    key_fields = [df.schema[c] for c in by]

    def function(table: pa.Table) -> pa.Table:
        return _row(table, by, table.column(scan.BUCKET)[0].as_py(), rule.chunk(table.sort_by(order)).steps())

    path = run_dir(spark, "chained")
    narrow = rows.select(*dict.fromkeys([*keys, order, *rule.inputs()]))
    deal(narrow).groupBy(*keys).applyInArrow(function, T.StructType(key_fields + _FUNCTION)).write.parquet(path)
    first = _first_states(spark.read.parquet(path), by, rule.first, fan, earlier).withColumnRenamed("at", scan.BUCKET)

    schema = T.StructType([f for f in rows.schema.fields if f.name != scan.BUCKET]
                          + [T.StructField("file_no", T.LongType()), T.StructField("open_ts", T.TimestampType()), T.StructField("closed", T.BooleanType())])

    def number(table: pa.Table, state: pa.Table) -> pa.Table:
        if not table.num_rows:
            return to_arrow_schema(schema).empty_table()
        table = table.sort_by(order)
        x = state.column("state")[0].as_py()
        starts, at, states = rule.chunk(table).follow(x)
        place = np.arange(table.num_rows)
        no = np.searchsorted(starts, place, "right") + state.column("before")[0].as_py()
        now = np.concatenate([[x], states])[np.searchsorted(at, place, "right")]
        anchor = pa.array(now, pa.int64(), mask=now == NONE) if rule.timed else pa.nulls(len(now), pa.int64())
        return table.drop_columns([scan.BUCKET]).append_column("file_no", pa.array(no, pa.int64())) \
            .append_column("open_ts", anchor.cast(pa.timestamp("us", "UTC"))) \
            .append_column("closed", pa.array((place == len(place) - 1) & (len(starts) > 0 and starts[-1] == len(place))))

    return deal(rows).groupBy(*keys).cogroup(deal(first).groupBy(*keys)).applyInArrow(number, schema)
