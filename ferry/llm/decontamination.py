"""Find passages of a benchmark in a corpus, also when they are reworded.

Benchmark passages become TF-IDF vectors; document frequencies come from all
documents.  A randomised SVD, whose products are summed over executors, gives
a small latent space.  Windows of every document that hold any benchmark term
are projected there and compared by cosine.  A window that comes near is checked on its words:
the longest common subsequence must cover most of the passage, or a good part of
it and its answer, the last sentence.  Very short passages are found as exact
word sequences.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm import words as W
from ferry.llm.tables import cut, in_blocks, stored, summed
from ferry.session import ship_package

#: Terms are hashed to so many; a document window and its step, in words.
TERMS, WINDOW, STEP = 1 << 17, 24, 8
RANK, POWER_STEPS = 96, 3
#: A term in more than one text of so many weighs next to nothing.
COMMON = 20
#: Least cosine of a candidate.
NEAR = 0.45
#: Least share of a passage's words, in order: alone, or together with its answer.
COPY, REWORDED, ANSWER = 0.75, 0.55, 0.6
#: Passages with fewer words have too few terms for a search by meaning; exact copies of them are found, down to SHORTEST words.
LEAST_WORDS, SHORTEST = 8, 3
#: Short passages that one search holds.
SHORT_SLICE = 1_000_000
#: Longer passages are searched in pieces of so many words.
PIECE = 48
#: Passages that one search holds; a larger benchmark takes several.
SLICE = 20_000
#: Places in a passage's table of words; two words in one place only cost time.
SLOTS = 1 << 12


def _terms(w: W.Words) -> np.ndarray:
    return (w.hashes % np.uint64(TERMS)).astype(np.int64)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two word sequences, one machine word of bits per step."""
    places: dict[int, int] = {}
    for k, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << k
    full = left = (1 << len(a)) - 1
    for x in b.tolist():
        hit = left & places.get(x, 0)
        left = (left + hit | left - hit) & full
    return len(a) - left.bit_count()


@dataclass
class Passages:
    """A slice of the benchmark: words, answers and latent vectors of its pieces."""

    item: list
    words: list[np.ndarray]
    answer: list[np.ndarray]
    latent: np.ndarray


def document_frequency(rows: DataFrame) -> np.ndarray:
    """In how many texts each hashed term occurs."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS)
        for b in cut(batches):
            w = W.words_of(b.column("text"), lower=True)
            key = np.sort(w.owner() * TERMS + _terms(w))
            total += np.bincount(key[np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]] % TERMS, minlength=TERMS)
        yield in_blocks(total)

    return summed(rows.select("text").mapInArrow(count, "at int, data binary"), TERMS)


def latent_space(pieces: DataFrame, idf: np.ndarray) -> np.ndarray:
    """Right singular vectors of the pieces' TF-IDF matrix: one row of RANK numbers per hashed term.

    Starts from random directions over the terms that occur and multiplies them
    by the matrix and its transpose; each executor does so for its own rows.
    """
    used = np.flatnonzero(summed(pieces.select(F.col("piece").alias("text")).mapInArrow(_occurs, "at int, data binary"), TERMS))
    place = np.zeros(TERMS, np.int64)
    place[used] = np.arange(len(used))
    rank = min(RANK, len(used))
    q = np.linalg.qr(np.random.default_rng(5).normal(size=(len(used), rank)))[0] if rank else np.zeros((0, 0))

    def product(q: np.ndarray):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(q)
            for b in cut(batches, "piece", 1 << 20):
                w = W.words_of(b.column("piece"), lower=True)
                term = _terms(w)
                x = q[place[term]] * idf[term, None]
                full = np.flatnonzero(w.counts)
                if len(full):
                    y = np.zeros((b.num_rows, rank))
                    y[full] = np.add.reduceat(x, w.first[full], axis=0)
                    np.add.at(total, place[term], y[w.owner()] * idf[term, None])
            yield in_blocks(total)
        return run

    for _ in range(POWER_STEPS if rank else 0):
        q = np.linalg.qr(summed(pieces.select("piece").mapInArrow(product(q), "at int, data binary"), q.size).reshape(q.shape))[0]
    out = np.zeros((TERMS, max(rank, 1)), np.float32)
    if rank:
        out[used] = q
    return out


def _occurs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(TERMS)
    for b in batches:
        total += np.bincount(_terms(W.words_of(b.column("text"), lower=True)), minlength=TERMS)
    yield in_blocks(total)


def _pieces(items: DataFrame) -> DataFrame:
    """(item, number, piece, answer): benchmark texts of enough words, long ones in pieces."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for i, (item, text) in enumerate(zip(b.column("item").to_pylist(), b.column("text").to_pylist())):
                w = [x for x in re.split(r"[\x20\x09-\x0D]+", text or "") if x]
                if len(w) < LEAST_WORDS:
                    continue
                stops = [k for k, x in enumerate(w[:-1]) if x[-1] in ".?!:"]
                answer = " ".join(w[stops[-1] + 1:] if stops and len(w) - stops[-1] > 3 else w[-5:])
                count = -(-len(w) // PIECE)
                cuts = np.linspace(0, len(w), count + 1).astype(int)
                out += [(i, k, " ".join(w[a:z]), answer if k == count - 1 else " ".join(w[a:z])) for k, (a, z) in enumerate(zip(cuts, cuts[1:]))]
            take = pa.array([o[0] for o in out], pa.int32())
            yield pa.RecordBatch.from_arrays([b.column("item").take(take), *(pa.array([o[k] for o in out], t) for k, t in ((1, pa.int32()), (2, pa.string()), (3, pa.string())))],
                                             ["item", "number", "piece", "answer"])

    return items.mapInArrow(run, f"item {dict(items.dtypes)['item']}, number int, piece string, answer string")


def _search(rows: DataFrame, p: Passages, vectors: np.ndarray, idf: np.ndarray, kind: str) -> DataFrame:
    known = np.flatnonzero(np.abs(vectors).sum(1) > 0)
    place = np.zeros(TERMS, np.int32)  # row of a known term in `weighted`; row 0 is for all others
    place[known] = np.arange(1, len(known) + 1)
    weighted = np.concatenate([np.zeros((1, vectors.shape[1]), np.float32), vectors[known] * idf[known, None]])
    latent = (p.latent / np.maximum(np.linalg.norm(p.latent, axis=1, keepdims=True), 1e-9)).T
    items = pa.array(p.item)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = np.array([len(x) for x in p.words], np.int64)
        holds = np.zeros((len(length), SLOTS), bool)
        holds[np.repeat(np.arange(len(length)), length), np.concatenate([np.zeros(0, np.uint64), *p.words]) % np.uint64(SLOTS)] = True
        reach = np.arange(WINDOW + 2 * length.max(initial=0))
        for b in cut(batches):
            w = W.words_of(b.column("text"), lower=True)
            each = np.maximum((w.counts - WINDOW + STEP - 1) // STEP, 0) + (w.counts > 0)
            text = np.repeat(np.arange(b.num_rows), each)
            turn = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
            start = w.first[text] + turn * STEP
            end = np.minimum(start + WINDOW, w.first[text + 1])
            # windows overlap, so each step of words is projected once and windows add up their steps
            steps = -(-w.counts // STEP)
            last = np.cumsum(steps)
            row = np.zeros((int(steps.sum()) + 1, STEP), np.int32)
            row.reshape(-1)[np.arange(len(w.hashes)) + np.repeat((last - steps) * STEP - w.first[:-1], w.counts)] = place[_terms(w)]
            part = np.concatenate([weighted[row[a:a + 1024]].sum(1) for a in range(0, len(row), 1024)])
            first = (last - steps)[text] + turn
            none = len(row) - 1
            slot = (w.hashes % np.uint64(SLOTS)).astype(np.int64)
            found: dict[tuple[int, int], tuple[float, int]] = {}
            for a in range(0, len(text), 4096):
                at = np.arange(a, min(a + 4096, len(text)))
                x = sum(part[np.where(first[at] + k < last[text[at]], first[at] + k, none)] for k in range(WINDOW // STEP))
                size = np.linalg.norm(x, axis=1)
                at, x = at[size > 0], x[size > 0] / size[size > 0, None]
                cosine = x @ latent
                window, piece = np.nonzero(cosine >= NEAR)
                window = at[window]
                low = np.maximum(start[window] - length[piece], w.first[text[window]])
                high = np.minimum(end[window] + length[piece], w.first[text[window] + 1])
                possible = [np.zeros(0, np.int64)]  # no subsequence is longer than the number of words that the passage has too
                for c in range(0, len(window), 1 << 13):
                    lo, hi, i = (x[c:c + (1 << 13), None] for x in (low, high, piece))
                    near = lo + reach
                    shared = (holds[i, slot[np.minimum(near, len(slot) - 1)]] & (near < hi)).sum(1)
                    possible.append(c + np.flatnonzero(shared / length[i[:, 0]] >= REWORDED))
                for c in np.concatenate(possible):
                    k, i = window[c], piece[c]
                    d, words, region = text[k], p.words[i], w.hashes[low[c]:high[c]]
                    if (words[:, None] == region).any(1).sum() / len(words) < REWORDED:
                        continue
                    share = common_subsequence(words, region) / len(words)
                    if share >= COPY or share >= REWORDED and common_subsequence(p.answer[i], region) >= ANSWER * len(p.answer[i]):
                        key = (int(d), int(i))
                        if share > found.get(key, (0.0, 0))[0]:
                            found[key] = (share, int(start[k] - w.first[d]))
            yield pa.RecordBatch.from_arrays([
                b.column("id").take(pa.array([d for d, _ in found], pa.int32())), items.take(pa.array([i for _, i in found], pa.int32())),
                pa.array([s for s, _ in found.values()], pa.float64()), pa.array([s for _, s in found.values()], pa.int64())], ["id", "item", "share", "word"])

    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, item {kind}, share double, word long")


def _short(items: DataFrame) -> DataFrame:
    """(item, size, key) of passages with SHORTEST to LEAST_WORDS - 1 words; equal word sequences have equal keys."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            w = W.words_of(b.column("text"), lower=True)
            at = np.flatnonzero((w.counts >= SHORTEST) & (w.counts < LEAST_WORDS))
            keys = np.array([W.ngrams(w.hashes[w.first[i]:w.first[i + 1]], w.counts[i])[0] for i in at], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("item").take(pa.array(at)), pa.array(w.counts[at]), pa.array(keys.view(np.int64))], ["item", "size", "key"])

    return items.mapInArrow(run, f"item {dict(items.dtypes)['item']}, size long, key long")


def _copies(rows: DataFrame, short: DataFrame) -> DataFrame:
    """(id, key, word): where texts hold the word sequence of a short passage, the first place of each."""
    known = {r["size"]: np.sort(np.array(r["keys"], np.int64).view(np.uint64)) for r in short.groupBy("size").agg(F.collect_set("key").alias("keys")).collect()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in cut(batches):
            w = W.words_of(b.column("text"), lower=True)
            owner, who, keys, place = w.owner(), [], [], []
            for n, own in known.items():
                grams = W.ngrams(w.hashes, n)
                at = np.flatnonzero((own[np.minimum(np.searchsorted(own, grams), len(own) - 1)] == grams) & (owner[:len(grams)] == owner[n - 1:][:len(grams)]))
                _, first = np.unique(W.mix(grams[at] + owner[at].astype(np.uint64)), return_index=True)
                who.append(owner[at[first]])
                keys.append(grams[at[first]])
                place.append(at[first] - w.first[owner[at[first]]])
            yield pa.RecordBatch.from_arrays([b.column("id").take(pa.array(np.concatenate(who))), pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(place))],
                                             ["id", "key", "word"])

    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, key long, word long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """(id, item, share, word): documents that hold a benchmark passage, exact or reworded.

    share: how much of the passage, in words and in order, stands near `word`,
    the document's word where the best window begins; for passages of over
    PIECE words, of the best piece.  Letter case A-Z is ignored.  Null and
    empty texts hold nothing.  Passages under LEAST_WORDS words are found where
    a text holds the same words in a row; those under SHORTEST words say
    nothing about where a text comes from and are not searched.  Repeated documents or passages are found each by itself, one
    row for a pair of ids.  An empty table on either side gives no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    kind = dict(items.dtypes)["item"]
    n = rows.count()
    idf = (np.log((n + 1) / (document_frequency(rows) + 1)) - np.log(COMMON)).clip(0.05).astype(np.float32)
    pieces = stored(_pieces(items), "benchmark-pieces")
    vectors = latent_space(pieces, idf)
    slices = max(1, -(-pieces.count() // SLICE))
    out = None
    for k in range(slices):  # each holds a bounded part of the benchmark
        part = pieces.where(F.pmod(F.xxhash64("item", "number"), F.lit(slices)) == k).orderBy("item", "number").toArrow()
        words, answers = (W.words_of(part.column(c), lower=True) for c in ("piece", "answer"))
        of = lambda w: [w.hashes[a:z] for a, z in zip(w.first, w.first[1:])]
        term = _terms(words)
        latent = np.add.reduceat(vectors[term] * idf[term, None], words.first[:-1], axis=0) if len(term) else np.zeros((0, vectors.shape[1]), np.float32)
        found = _search(rows, Passages(part.column("item").to_pylist(), of(words), of(answers), latent), vectors, idf, kind)
        out = found if out is None else out.unionByName(found)
    short = stored(_short(items), "short-passages")
    parts = -(-short.count() // SHORT_SLICE)
    for k in range(parts):
        part = short.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == k)
        copies = _copies(rows, part).join(part, "key").select("id", "item", F.lit(1.0).alias("share"), "word")
        out = copies if out is None else out.unionByName(copies)
    best = out.groupBy("id", "item").agg(F.max(F.struct("share", "word")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.share", "best.word")
