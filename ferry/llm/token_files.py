"""Token ids of a corpus in compact binary files, in ascending order of document.

Ids are numbered anew by how often the corpus uses them, so common ids are
small.  Each number takes one to four bytes; how many is told by two bits in a
control stream of its own, four numbers to a byte, so a reader finds all
numbers of a document at once with a table instead of bit by bit.

A folder of token files holds three Parquet tables, which every store that
Spark writes to can keep and whose unfinished files Spark takes back:

- `tokens`: document, part, before (ids ahead of it in its part), n_tokens, control, data
- `parts`: part, first (ids ahead of the part)
- `ranks`: rank, token_id, uses
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.tables import cut, stored
from ferry.llm.tokens import encoder
from ferry.session import ship_package

#: Bytes of each of the four numbers that a control byte stands for.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_numbers(numbers: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control and data bytes of several lists of 32-bit numbers, each with its edges between the lists."""
    more = (numbers >= 1 << 8).astype(np.uint8) + (numbers >= 1 << 16) + (numbers >= 1 << 24)
    data = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    data_edges = np.concatenate([[0], np.cumsum(more + np.int64(1))])[edges]
    count = np.diff(edges)
    control_edges = np.concatenate([[0], np.cumsum((count + 3) // 4)])
    padded = np.zeros(control_edges[-1] * 4, np.uint8)
    padded[np.arange(len(numbers)) + np.repeat(control_edges[:-1] * 4 - edges[:-1], count)] = more
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control, control_edges, data, data_edges


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers of one list."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def _binary(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]) \
        .cast(pa.binary())


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                      part_tokens: int = 8_000_000) -> None:
    """Encode every text, append `end_id` to each and write the files to `path`, which must not exist.

    A null text is empty and has the end id alone.  Repeated ids stay
    neighbours; rows with a null id come first.  An empty table gives empty files.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("document"), F.col(text_col).cast("string").alias("text"))
    kind = dict(rows.dtypes)["document"]

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in cut(batches, limit=4 << 20):
            ids, edges = encoder(tokenizer).encode(b.column("text"))
            ids = np.insert(ids, edges[1:], end_id)
            edges = edges + np.arange(len(edges))
            wide = 2 if encoder(tokenizer).vocabulary <= 1 << 16 and end_id < 1 << 16 else 4
            yield pa.RecordBatch.from_arrays([b.column("document"), pa.array(np.diff(edges)), pa.array(np.full(b.num_rows, wide, np.int32)),
                                              _binary(ids.astype(f"<u{wide}").view(np.uint8), edges * wide)], ["document", "n_tokens", "wide", "ids"])

    plain = stored(rows.mapInArrow(tokenize, f"document {kind}, n_tokens long, wide int, ids binary"), "token-ids", "zstd")

    def ids_of(b: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(b.column("ids").to_pylist()), f"<u{b.column('wide')[0].as_py()}")

    def uses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for b in cut(batches, "ids"):
            one = np.bincount(ids_of(b))
            total, one = (total, one) if len(total) >= len(one) else (one, total)
            total[:len(one)] += one
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["token_id", "uses"])

    # one row for each id of the vocabulary at most
    found = plain.select("wide", "ids").mapInArrow(uses, "token_id int, uses long").groupBy("token_id").agg(F.sum("uses").alias("uses")).collect()
    found.sort(key=lambda r: (-r.uses, r.token_id))
    spark.createDataFrame([(k, r.token_id, r.uses) for k, r in enumerate(found)], "rank int, token_id int, uses long") \
        .coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(max((r.token_id for r in found), default=0) + 1, np.uint32)
    rank[[r.token_id for r in found]] = np.arange(len(found))
    parts = max(1, -(-sum(r.uses for r in found) // part_tokens))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in cut(batches, "ids"):
            edges = np.concatenate([[0], np.cumsum(b.column("n_tokens").to_numpy())])
            control, control_edges, data, data_edges = encode_numbers(rank[ids_of(b)], edges)
            yield pa.RecordBatch.from_arrays([b.column("document"), b.column("n_tokens"), _binary(control, control_edges), _binary(data, data_edges)],
                                             ["document", "n_tokens", "control", "data"])

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for b in batches:
            n = b.column("n_tokens").to_numpy()
            yield pa.RecordBatch.from_arrays([b.column("document"), pa.array(np.full(len(n), part, np.int32)), pa.array(before + np.cumsum(n) - n),
                                              b.column("n_tokens"), b.column("control"), b.column("data")],
                                             ["document", "part", "before", "n_tokens", "control", "data"])
            before += int(n.sum())

    coded = plain.mapInArrow(encode, f"document {kind}, n_tokens long, control binary, data binary")
    coded.repartitionByRange(parts, "document").sortWithinPartitions("document") \
        .mapInArrow(number, f"document {kind}, part int, before long, n_tokens long, control binary, data binary") \
        .write.option("compression", "zstd").parquet(f"{path}/tokens")
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("first")).write.parquet(f"{path}/parts")


def _read(spark: SparkSession, path: str, column: str, kind: str, value) -> DataFrame:
    """Each document with `start`, n_tokens and value(ids) as one more column."""
    ship_package(spark)
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()  # bounded by the vocabulary
    ids = np.array([r.token_id for r in ranks], "<u4")
    tokens = spark.read.parquet(f"{path}/tokens").join(spark.read.parquet(f"{path}/parts"), "part") \
        .select("document", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "control", "data")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in cut(batches, "data"):
            found = [value(ids[decode_numbers(c, d, n)]) for c, d, n in
                     zip(b.column("control").to_pylist(), b.column("data").to_pylist(), b.column("n_tokens").to_pylist())]
            yield pa.RecordBatch.from_arrays([b.column("document"), b.column("start"), b.column("n_tokens"),
                                              pa.array(found, pa.int64() if kind == "long" else pa.list_(pa.int32()))],
                                             ["document", "start", "n_tokens", column])

    return tokens.mapInArrow(decode, f"document {dict(tokens.dtypes)['document']}, start long, n_tokens long, {column} {kind}")


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """(document, start, n_tokens, token_ids) of a folder of token files; start counts all ids before the document."""
    return _read(spark, path, "token_ids", "array<int>", lambda ids: ids.astype(np.int32))


def token_file_sums(spark: SparkSession, path: str) -> DataFrame:
    """(document, start, n_tokens, ids_crc32): the sum is over the ids as little-endian 32-bit numbers."""
    return _read(spark, path, "ids_crc32", "long", lambda ids: zlib.crc32(ids.tobytes()))
