"""A text quality classifier on random-indexing word vectors.

Every word has a fixed random index vector with a few entries of plus or minus
one.  A word's own vector is the sum of its neighbours' index vectors over the
whole corpus, so words used alike have like vectors, and no vocabulary has to
be kept: rows are chosen by hash.  Besides itself a word has a form, such as
upper case or a trailing symbol, with a vector of its own.  Neighbouring words
and neighbouring forms are summed in separate halves of a vector, as the few
forms would drown the words in one sum.  A document is the mean of its words'
vectors; a small network with two layers, trained on labelled documents, turns
it into a probability, and one temperature brings the probabilities in line
with labels that training did not see.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm import words as W
from ferry.llm.tables import cut, in_blocks, stored, summed
from ferry.session import ship_package

#: Rows for words and for forms, and the length of an index vector; a row's vector has two such halves.
WORD_ROWS, FORM_ROWS, WIDTH = 1 << 13, 1 << 11, 32
#: Labelled documents that the network is fitted on at most; those with the least hash of their id.
MOST_LABELLED = 20_000

_CLASS = np.full(256, 1 << 16, np.uint64)  # counts per word: letters of lower case, upper case, digits, symbols
_CLASS[[*range(97, 123), *range(128, 256)]] = 1
_CLASS[65:91] = 1 << 32
_CLASS[48:58] = 1 << 48
_SIGN = np.array([1.0, -1.0])


def rows_of(w: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Vector rows of each word and of its form."""
    run = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CLASS[w.data], dtype=np.uint64)])
    seen = run[w.ends] - run[w.starts]
    has = sum(((seen >> np.uint64(16 * k) & np.uint64(0xFFFF)) > 0).astype(np.uint64) << np.uint64(k) for k in range(4))
    edge = lambda at: np.where(_CLASS[w.data[at]] == 1 << 16, w.data[at], 0).astype(np.uint64)
    form = W.mix(has | edge(w.starts) << np.uint64(8) | edge(w.ends - 1) << np.uint64(16) | np.uint64(1 << 40))
    return (w.hashes % np.uint64(WORD_ROWS)).astype(np.int64), WORD_ROWS + (form % np.uint64(FORM_ROWS)).astype(np.int64)


def _index(row: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Place and sign of entry k of each row's index vector."""
    h = W.mix(row.astype(np.uint64) * np.uint64(2 * k + 1) + np.uint64(77 + k))
    return (h % np.uint64(WIDTH)).astype(np.int64), _SIGN[(h >> np.uint64(40) & np.uint64(1)).astype(np.int64)]


def word_vectors(rows: DataFrame) -> np.ndarray:
    """Vectors of all rows, from the neighbours that words have in all texts."""
    size = WORD_ROWS + FORM_ROWS

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * 2 * WIDTH)
        places = [_index(np.arange(size), k) for k in range(2)]
        for b in cut(batches, limit=4 << 20):
            w = W.words_of(b.column("text"))
            word, form = rows_of(w)
            near = np.flatnonzero(np.diff(w.owner()) == 0)
            for left in (word, form):
                for half, right in enumerate((word, form)):
                    for a, c in ((left[near], right[near + 1]), (left[near + 1], right[near])):
                        for place, sign in places:
                            total += np.bincount((2 * a + half) * WIDTH + place[c], sign[c], len(total))
        yield in_blocks(total)

    v = summed(rows.select("text").mapInArrow(count, "at int, data binary"), size * 2 * WIDTH).reshape(size, 2, WIDTH)
    return (v / np.maximum(np.linalg.norm(v, axis=2, keepdims=True), 1e-9)).astype(np.float32).reshape(size, 2 * WIDTH)


def document_vectors(rows: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(id, vector): mean word vector, mean form vector and the length of each text."""
    def pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in cut(batches, limit=1 << 20):
            w = W.words_of(b.column("text"))
            out = np.zeros((b.num_rows, 4 * WIDTH + 1), np.float32)
            if len(w.hashes):
                word, form = rows_of(w)
                for i in np.flatnonzero(w.counts):
                    a, z = w.first[i], w.first[i + 1]
                    out[i, :2 * WIDTH] = vectors[word[a:z]].mean(0)
                    out[i, 2 * WIDTH:-1] = vectors[form[a:z]].mean(0)
            out[:, -1] = np.log1p(w.counts) / 10
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array([x.tobytes() for x in out], pa.binary())], ["id", "vector"])

    return rows.mapInArrow(pool, f"id {dict(rows.dtypes)['id']}, vector binary")


@dataclass
class Network:
    """Two layers and a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float = 1.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x)[:, 0] / self.temperature, -50, 50)))


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 40, rate: float = 0.005, seed: int = 3) -> Network:
    """Train on four fifths of the rows and set the temperature on the rest."""
    r = np.random.default_rng(seed)
    order = r.permutation(len(x))
    late, order = order[:len(x) // 5], order[len(x) // 5:]
    net = Network(x.mean(0), x.std(0) + 1e-3, r.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                  r.normal(0, hidden ** -0.5, (hidden, 1)), np.zeros(1))
    weights = [net.w1, net.b1, net.w2, net.b2]
    first, second, turn = [np.zeros_like(p) for p in weights], [np.zeros_like(p) for p in weights], 0
    for _ in range(epochs):
        for a in range(0, len(order), 256):
            at, turn = order[a:a + 256], turn + 1
            z = (x[at] - net.mean) / net.scale
            h = np.tanh(z @ net.w1 + net.b1)
            d = (1 / (1 + np.exp(-np.clip(h @ net.w2 + net.b2, -50, 50))) - y[at, None]) / len(at)
            g = d @ net.w2.T * (1 - h * h)
            for p, m, v, grad in zip(weights, first, second, (z.T @ g + 1e-4 * net.w1, g.sum(0), h.T @ d + 1e-4 * net.w2, d.sum(0))):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                p -= rate * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.999 ** turn)) + 1e-8)
    if len(late):
        raw, side = net.raw(x[late])[:, 0], np.where(y[late] > 0, 1, -1)
        net.temperature = float(min(np.geomspace(0.3, 10, 60), key=lambda t: np.logaddexp(0, -side * raw / t).mean()))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """(id, score) for each row of `docs`: how likely its label is 1.

    The network learns from labels of rows for which `learn`, a condition on
    the id, is true; from at most MOST_LABELLED of them, chosen by hash.  Word
    vectors come from all texts.  A null or empty text has no words and gets
    the score of an empty text.  Null labels are ignored; without both labels
    every score is the share of ones, or 0.5.  Repeated rows are scored alike.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    pooled = stored(document_vectors(rows, word_vectors(rows)), "document-vectors")
    marked = labels.where(learn & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    # ids below this hash hold the sample and a little more, so that tasks send no more than that
    share = min(1.0, 1.2 * MOST_LABELLED / max(1, marked.count()))
    below = F.xxhash64("id") <= F.lit(min((1 << 63) - 1, int((1 << 64) * share) - (1 << 63)))
    sample = pooled.join(marked.where(below), "id").orderBy(F.xxhash64("id"), "id", "label").limit(MOST_LABELLED).select("vector", "label").collect()
    y = np.array([r["label"] for r in sample])
    net = None
    if len(set(y.tolist())) > 1:
        net = fit(np.array([np.frombuffer(r["vector"], np.float32) for r in sample], np.float64), y)
    flat = float(y.mean()) if len(y) else 0.5

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.frombuffer(b"".join(b.column("vector").to_pylist()), np.float32).reshape(b.num_rows, -1)
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(net(x) if net else np.full(b.num_rows, flat), pa.float64())], [id_col, "score"])

    return pooled.mapInArrow(score, f"`{id_col}` {dict(rows.dtypes)['id']}, score double")
