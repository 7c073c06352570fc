"""Find phrases whose words belong together, per language.

A first pass counts all phrases in a map of fixed size, where different phrases
may share a cell, so no frequent phrase is missed; a second pass counts exactly,
by their text, the phrases whose cell is full enough.  From there on the counts
are streams in two orders.  Sorted by how phrases begin, candidates run in
lockstep with the counts of their first words; sorted by how they end, with the
counts of their last words; and a phrase one word longer tells both of its
parts that it extends them.  Each is a merge join of sorted tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm import words as W
from ferry.llm.tables import cut, release_memory, stored
from ferry.session import ship_package

#: Cells of the largest map.  In a larger corpus cells fill up, and more phrases than need be are counted by text.
LARGEST_MAP = 1 << 30
#: Cells that a task gathers before it hands them on.
GATHERED = 1 << 21
#: Text that a worker splits at once.
BATCH_BYTES = 1 << 20
_FLAT = np.arange(256, dtype=np.uint8)
_FLAT[list(b".,;:!?\n\x0b\x0c\r")] = ord("\n")  # phrases end at these marks


class Phrases:
    """All phrases of up to `longest` words in a batch of texts."""

    def __init__(self, texts: pa.Array, langs: pa.Array, longest: int):
        data, offsets = W.buffers(texts)
        flat = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_FLAT[data])])
        self.words = w = W.words_of(flat, lower=True)
        owner = w.owner()
        piece = np.cumsum(w.data == ord("\n"), dtype=np.int32)[w.starts] if len(w.starts) else w.starts
        lang = langs.to_numpy(zero_copy_only=False).view(np.uint64)
        at, size, key = [], [], []
        for n in range(1, longest + 1):
            m = max(0, len(owner) - n + 1)
            one = np.flatnonzero((owner[:m] == owner[n - 1:]) & (piece[:m] == piece[n - 1:])) if m else np.zeros(0, np.int64)
            at.append(one)
            size.append(np.full(len(one), n))
            key.append(W.mix(W.ngrams(w.hashes, n)[one] + W.mix(lang[owner[one]] + np.uint64(n))))
        self.at, self.size, self.key = map(np.concatenate, (at, size, key))
        self.owner = owner

    def text(self, which: np.ndarray) -> pa.Array:
        """The given phrases, with one space between words."""
        w = self.words
        inside = np.zeros(len(w.data) + 1, np.int8)
        inside[w.starts] += 1
        inside[w.ends] -= 1
        end = np.cumsum(w.ends - w.starts + 1) - 1
        spaced = np.full(end[-1] + 1 if len(end) else 0, ord(" "), np.uint8)
        letter = np.ones(len(spaced), bool)
        letter[end] = False
        spaced[letter] = w.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
        first, last = self.at[which], self.at[which] + self.size[which] - 1
        start = (end - (w.ends - w.starts))[first]
        length = end[last] - start
        offsets = np.concatenate([[0], np.cumsum(length)])
        data = spaced[np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(which), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.string())


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, phrase, n) for all phrases of up to `longest` words that occur `least` times in a language.

    A row with a null phrase holds the number of all words of its language.
    Letters A-Z are folded.  Words are split at spaces and tabs, and no phrase
    crosses a line end or one of `.,;:!?`.  A null language is `und`, a null
    text is empty, and repeated rows count each time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text")) \
        .select("lang", F.xxhash64("lang").alias("key"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(LARGEST_MAP, max(1 << 16, 1 << (size // 8).bit_length())).bit_length() - 1
    ranges = 1 << max(0, bits - 20)
    width = (1 << bits) // ranges

    def cells(p: Phrases) -> np.ndarray:
        return (p.key >> np.uint64(64 - bits)).astype(np.uint32)

    def survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sums(seen: list[np.ndarray]) -> pa.RecordBatch:
            cell, times = np.unique(np.concatenate(seen), return_counts=True)
            edge = np.searchsorted(cell, np.arange(ranges + 1, dtype=np.uint64) * np.uint64(width))
            full = np.flatnonzero(np.diff(edge))
            return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)),
                                               pa.array([W.pack(np.diff(cell[edge[i]:edge[i + 1]], prepend=np.uint32(i * width))) for i in full], pa.binary()),
                                               pa.array([W.pack(np.minimum(times[edge[i]:edge[i + 1]], least)) for i in full], pa.binary())], ["range", "cells", "times"])

        seen, held = [], 0
        for b in cut(batches, limit=BATCH_BYTES):
            seen.append(cells(Phrases(b.column("text"), b.column("key"), longest)))
            held += len(seen[-1])
            if held > GATHERED:
                yield sums(seen)
                seen, held = [], 0
        if held:
            yield sums(seen)
        del seen
        release_memory()

    def full(table: pa.Table) -> pa.Table:
        total = np.zeros(width, np.int64)
        for c, t in zip(table.column("cells").to_pylist(), table.column("times").to_pylist()):
            total[np.cumsum(W.unpack(c)).astype(np.int64)] += W.unpack(t).astype(np.int64)
        return pa.table({"range": table.column("range")[:1], "marks": pa.array([np.packbits(total >= least, bitorder="little").tobytes()], pa.binary())})

    found = rows.mapInArrow(survey, "range int, cells binary, times binary").groupBy("range").applyInArrow(full, "range int, marks binary")
    marks = np.zeros((ranges, width // 8), np.uint8)
    for r in found.toLocalIterator():  # of fixed size, see LARGEST_MAP
        marks[r["range"]] = np.frombuffer(r["marks"], np.uint8)
    known = spark.sparkContext.broadcast(marks.reshape(-1))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in cut(batches, limit=BATCH_BYTES):
            p = Phrases(b.column("text"), b.column("key"), longest)
            cell = cells(p)
            often = np.flatnonzero(known.value[cell >> np.uint32(3)] >> (cell & np.uint32(7)).astype(np.uint8) & 1)
            _, first, times = np.unique(p.key[often], return_index=True, return_counts=True)
            which = often[first]
            yield pa.RecordBatch.from_arrays([b.column("lang").take(pa.array(p.owner[p.at[which]])), p.text(which), pa.array(times)], ["lang", "phrase", "n"])
            yield pa.RecordBatch.from_arrays([b.column("lang"), pa.nulls(b.num_rows, pa.string()), pa.array(p.words.counts)], ["lang", "phrase", "n"])
            del p, cell, often, first, times, which
        release_memory()

    counts = rows.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | F.col("phrase").isNull())


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of 2 to `longest` words that hold together best.

    Cut in two, a phrase that occurs `a` times has parts that occur `l` and `r`
    times; the score is a * a / (l * r) in whole millionths, at the cut where it
    is least, the first of several.  Phrases that occur less than `least` times
    are left out, and so are those that mostly occur inside a longer one (half
    of the time or more).  Each language gives its first `top` by score, then
    count, then phrase; `n` is its number of words.  See `count_phrases` for
    how texts are split.
    """
    counts = stored(count_phrases(docs, longest, least, text_col, lang_col), "phrase-counts")
    phrases = counts.where("phrase is not null")
    words = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) + 1
    long = phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where("words > 1")
    halves = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))) \
        .select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("begin"), F.expr("substring_index(phrase, ' ', k - words)").alias("end"))
    by_begin = phrases.select("lang", F.col("phrase").alias("begin"), F.col("n").alias("l")).hint("merge")
    by_end = phrases.select("lang", F.col("phrase").alias("end"), F.col("n").alias("r")).hint("merge")
    score = F.expr("cast(1000000 * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) as decimal(38,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    worst = halves.join(by_begin, ["lang", "begin"]).join(by_end, ["lang", "end"]) \
        .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = long.where("words > 2").select("lang", F.col("a").alias("inside"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))
    alone = worst.join(longer.hint("merge"), ["lang", "phrase"], "left").where("inside is null or 2 * inside < a")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    total = counts.where("phrase is null").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
