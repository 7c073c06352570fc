"""Count each text's tokens exactly, without building its token list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm import words as W
from ferry.llm.tables import cut
from ferry.llm.tokens import encoder
from ferry.session import ship_package


def token_counts(docs: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for each row of `docs`.

    `tokenizer` is a file of the `tokenizers` library that every executor can
    open.  Counts equal the library's for whole texts, without begin, end or
    other added tokens.  A null text is empty: 0 bytes and 0 tokens.  Repeated
    rows are counted one by one; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = [id_col, "n_bytes", "n_tokens", "over_limit"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in cut(batches):
            _, edges = W.buffers(b.column("text"))
            n = encoder(tokenizer).count(b.column("text")).astype(np.int64)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(np.diff(edges)), pa.array(n), pa.array(n > limit)], names)

    return rows.mapInArrow(run, f"`{id_col}` {dict(rows.dtypes)['id']}, n_bytes long, n_tokens long, over_limit boolean")
