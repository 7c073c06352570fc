"""Quality rules on repetition inside a text.

Repeated n-grams are found with rolling 64-bit hashes of several lengths, all
texts of a batch at once, and measured as the share of a text's characters
that lie inside them.  Texts never meet each other, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm import words as W
from ferry.llm.tables import cut
from ferry.session import ship_package

#: Largest share of a text's word characters that repeated n-grams of each length may cover.
MAX_REPEATED = {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
#: Largest share of a text's word characters on lines that repeat an earlier line.
MAX_REPEATED_LINES = 0.20
#: Largest number of symbols per word.
MAX_SYMBOLS_PER_WORD = 0.5
MIN_WORDS = 20
WINDOW = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_SALT = np.uint64(0x9E3779B97F4A7C15)


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of values between neighbouring edges; empty stretches give 0."""
    run = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return run[edges[1:]] - run[edges[:-1]]


def _covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of `total` words lie in a window of `length` words that begins at one of `starts`."""
    step = np.zeros(total + 1, np.int32)
    step[starts] += 1
    np.subtract.at(step, np.minimum(starts + length, total), 1)
    return np.cumsum(step[:-1]) > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """All counts of each text; see `repetition_rules` for what they mean."""
    w = W.words_of(texts)
    owner, n = w.owner(), len(w.hashes)
    letters = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80, dtype=np.int64)])
    chars = letters[w.ends] - letters[w.starts]
    word_chars = _sums(chars, w.first)
    out = {"n_words": w.counts.astype(np.int64), "word_chars": word_chars,
           "n_symbols": _sums(_SYMBOL[w.data], w.offsets)}

    # lines with a word, equal to an earlier line of the same text
    breaks = np.flatnonzero(w.data == 10)
    starts = np.unique(np.concatenate([w.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(w.data)]
    ends = np.concatenate([starts[1:], [len(w.data)]])[:len(starts)]
    ends = ends - (w.data[np.maximum(ends - 1, 0)] == 10) if len(starts) else ends
    words_in = np.searchsorted(w.starts, ends) - np.searchsorted(w.starts, starts)
    starts, ends = starts[words_in > 0], ends[words_in > 0]
    line_owner = np.searchsorted(w.offsets, starts, "right") - 1
    key = W.mix(W.hash_spans(w.data, starts, ends) + line_owner.astype(np.uint64) * _SALT)
    _, first = np.unique(key, return_index=True)
    again = np.ones(len(key), bool)
    again[first] = False
    out["n_dup_lines"] = np.bincount(line_owner[again], minlength=len(texts)).astype(np.int64)
    run = np.concatenate([[0], np.cumsum(chars)])
    line_chars = run[np.searchsorted(w.starts, ends)] - run[np.searchsorted(w.starts, starts)]
    dup_line_chars = np.bincount(line_owner[again], line_chars[again], minlength=len(texts))

    # windows of each length; a longer one can only repeat where its shorter starts do
    salt = owner.astype(np.uint64) * _SALT
    live, before = np.arange(n), 0
    share = np.maximum(word_chars, 1)
    for length in sorted({*MAX_REPEATED, WINDOW}):
        if before:
            ok = np.zeros(n + 1, bool)
            ok[live] = True
            live = live[ok[np.minimum(live + (length - before), n)]]
        live = live[live + length <= n]
        live = live[owner[live] == owner[live + length - 1]]
        h = np.zeros(len(live), np.uint64)
        for k in range(length):
            h = h * np.uint64(0xD6E8FEB86659FD93) + w.hashes[live + k]
        live = live[W.repeated(W.mix(h + salt[live]))]
        before = length
        inside = _covered(live, length, n)
        if length == WINDOW:
            out["n_repeat_words"] = _sums(inside, w.first)
        if length in MAX_REPEATED:
            out[f"repeated_{length}"] = _sums(np.where(inside, chars, 0), w.first) / share
    out["repeated_lines"] = dup_line_chars / share
    failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > 30 * out["n_words"])
    fine = (out["repeated_lines"] <= MAX_REPEATED_LINES) & (out["n_symbols"] <= MAX_SYMBOLS_PER_WORD * out["n_words"])
    for length, most in MAX_REPEATED.items():
        fine &= out[f"repeated_{length}"] <= most
    return out | {"base_failed": failed, "kept": fine & ~failed}


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = (*(f"repeated_{n}" for n in MAX_REPEATED), "repeated_lines")


def repetition_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs` with its counts, the shares of repeated text and the verdict.

    n_words; word_chars: code points in words; n_symbols: characters of
    ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words in 8-word windows that the text holds twice or more.
    repeated_5 to repeated_10 and repeated_lines are shares of word_chars.
    base_failed: fewer than 20 words, or over 30 % of words in repeated windows.
    kept: not base_failed, and every share and the symbols stay within limits.

    A null or empty text has no words: all counts 0, base_failed true.  Repeated
    rows are measured one by one; other columns of `docs` are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]
    schema = ", ".join([f"`{id_col}` {kind}", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in SHARES),
                        "base_failed boolean", "kept boolean"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in cut(batches):
            m = measure(b.column("text"))
            names = [*COUNTS, *SHARES, "base_failed", "kept"]
            yield pa.RecordBatch.from_arrays([b.column("id"), *(pa.array(m[c]) for c in names)], [id_col, *names])

    return rows.mapInArrow(run, schema)
