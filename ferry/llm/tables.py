"""Small helpers that the text operators share: cut Arrow batches, keep results in shared storage."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.plans.workspace import run_dir


def release_memory() -> None:
    """Give freed memory back to the system.

    A Python worker stays for later tasks; what it keeps by then is missing to
    the executor's other processes.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def cut(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 8 << 20, most: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about `limit` bytes; one longer text is a piece of its own.

    No piece has more than `most` rows.  After the last one, the worker gives
    back the memory that it no longer uses.
    """
    batch = None
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(size.astype(np.int64)) - size) // limit + np.arange(batch.num_rows) // most * (1 << 40)
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)
    del batch
    release_memory()


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table to a fresh folder under the shared checkpoint folder and read it back.

    Later jobs start from those files, so they neither repeat the work nor
    depend on an executor that may be gone.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """`rows` with what `facts` holds for their `key`, or nulls; `facts` has one row per key.

    Keys that hold a thousandth of all rows or more, of which there are at most
    a thousand, take their facts by broadcast, so their rows stay spread.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("n"))
    least = max(1000, -(-rows.count() // 1000))
    hot = [r[key] for r in counts.where((F.col("n") >= least) & F.col(key).isNotNull()).select(key).collect()]
    if not hot:
        return rows.join(facts, key, "left")
    at = F.coalesce(F.col(key).isin(hot), F.lit(False))
    return rows.where(~at).join(facts.where(~at), key, "left").unionByName(rows.where(at).join(F.broadcast(facts.where(at)), key, "left"))


def summed(parts: DataFrame, size: int, block: int = 1 << 15) -> np.ndarray:
    """Add up arrays of `size` numbers that tasks computed, given as rows (at int, data binary of float64).

    `at` tells which block of the array a row holds.  Every block streams
    through one task, which keeps only the running sum.
    """
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for at, data in zip(b.column("at").to_pylist(), b.column("data").to_pylist()):
                one = np.frombuffer(data)
                total[at] = total[at] + one if at in total else one
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["at", "data"])

    out = np.zeros(size)
    for r in parts.repartition(max(1, min(64, -(-size // block))), "at").mapInArrow(add, "at int, data binary").collect():
        one = np.frombuffer(r["data"])
        out[r["at"] * block:r["at"] * block + len(one)] = one
    return out


def in_blocks(array: np.ndarray, block: int = 1 << 15) -> pa.RecordBatch:
    """An array as the rows that `summed` takes."""
    flat = np.ascontiguousarray(array, np.float64).reshape(-1)
    cuts = [flat[a:a + block].tobytes() for a in range(0, len(flat), block)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(cuts)), pa.int32()), pa.array(cuts, pa.binary())], ["at", "data"])
