"""Score texts with a word language model smoothed by deleted interpolation.

The probability of a word mixes three estimates: how often it follows its
neighbour, how often it occurs at all, and one equal share for every word.
The mixture depends on how well the neighbour is known: contexts are put in
buckets by frequency and each bucket has its own weights, learned by
expectation-maximisation on blocks of training text whose own counts are taken
out first.

Counts never meet in one place.  Texts are dealt to blocks of bounded size; a
block sums up its own words and pairs, sends each once to the task that counts
that range of hashes for the whole corpus, and gets the totals back.  A word
that fills a third of the corpus is thus one number per block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm import words as W
from ferry.llm.tables import stored
from ferry.session import ship_package

#: Context buckets: 0 for unseen contexts, then one per doubling of the frequency.
BUCKETS = 48
#: The weights are learned on one block in so many.
LEARN_EVERY = 8
#: Steps per doubling in which probabilities are kept for learning the weights.
FINE = 4
_ONE = np.uint64(1)
#: Words and pairs are told apart by this many bits; sorted, most of them need not be sent.
_BITS = 52
_DROP = np.uint64(64 - _BITS)


@dataclass
class Block:
    """The tokens of a block of texts: words, and one end after each text."""

    keys: np.ndarray      # different words (odd) and pairs (even) of the block, sorted
    word: np.ndarray      # for each token, the place of its word in keys
    pair: np.ndarray      # the place of (neighbour before, word)
    context: np.ndarray   # the place of the neighbour before; a text's first word follows an end
    edges: np.ndarray     # text i owns tokens edges[i] to edges[i + 1]
    own: np.ndarray       # how often the block's training texts hold each key

    @classmethod
    def of(cls, texts: pa.Array, training: np.ndarray) -> Block:
        w = W.words_of(texts, lower=True)
        edges = w.first + np.arange(len(w.first))
        tokens = np.full(edges[-1], W.END, np.uint64)
        tokens[np.arange(len(w.hashes)) + w.owner()] = w.hashes
        before = np.concatenate([[W.END], tokens[:-1]]).astype(np.uint64)
        pairs = W.mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens) >> _DROP & ~_ONE
        keys, place = np.unique(np.concatenate([tokens >> _DROP | _ONE, pairs, [W.END >> _DROP | _ONE]]), return_inverse=True)
        word, pair = place[:len(tokens)], place[len(tokens):-1]
        learn = np.repeat(training, np.diff(edges))
        own = np.bincount(word[learn], minlength=len(keys)) + np.bincount(pair[learn], minlength=len(keys))
        return cls(keys, word, pair, np.concatenate([place[-1:], word[:-1]]), edges, own)

    def estimates(self, count: np.ndarray, tokens: int, words: int) -> tuple[np.ndarray, np.ndarray]:
        """For each token its context bucket and the three estimates, from counts of the block's keys."""
        seen = count[self.context]
        after = np.where(seen > 0, count[self.pair] / np.maximum(seen, 1), 0.0)
        alone = count[self.word] / max(tokens, 1)
        bucket = np.where(seen > 0, np.minimum(np.log2(np.maximum(seen, 1)).astype(np.int64) + 1, BUCKETS - 1), 0)
        return bucket, np.stack([after, alone, np.full(len(after), 1 / (words + 1))], 1)


def learn_weights(bucket: np.ndarray, estimates: np.ndarray, times: np.ndarray, steps: int = 200) -> np.ndarray:
    """Mixture weights per bucket by expectation-maximisation.

    Buckets without evidence take the weights of all buckets together; every
    weight stays above zero, so that no word is impossible.
    """
    def fit(e: np.ndarray, n: np.ndarray) -> np.ndarray:
        x = np.full(e.shape[1], 1 / e.shape[1])
        for _ in range(steps):
            part = e * x
            new = (part / part.sum(1, keepdims=True) * n[:, None]).sum(0) / n.sum()
            done = np.abs(new - x).max() < 1e-7
            x = new
            if done:
                break
        x = np.maximum(x, 1e-6)
        return x / x.sum()

    whole = fit(estimates, times) if len(times) else np.full(3, 1 / 3)
    weights = np.tile(whole, (BUCKETS, 1))
    for b in np.unique(bucket):
        at = bucket == b
        if times[at].sum() >= 50:
            weights[b] = fit(estimates[at], times[at])
    weights[0, 0] = 0  # an unseen context says nothing about what follows
    return weights / weights.sum(1, keepdims=True)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8 << 20) -> DataFrame:
    """Score every text by a model of the rows for which `training` is true.

    Returns (id, training, n_tokens, n_known, train_tokens, base_score, score).
    Letters A-Z are folded; a text's tokens are its words and one end.  n_known
    tokens occur in the training texts, which have train_tokens in all.  score
    is the log10 probability of the text, base_score that of single words with
    0.1 added to each count.  A null or empty text is one end.  A null
    `training` is false.  Repeated rows count and are scored one by one.  With
    no training texts each token has the probability 1.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_col).cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = max(LEARN_EVERY, -(-size // block_bytes))
    ranges = blocks
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def block(table: pa.Table) -> Block:
        return Block.of(table.column("text"), table.column("training").to_numpy())

    def count(table: pa.Table) -> pa.Table:
        b = block(table)
        group = (b.keys >> np.uint64(_BITS - 32)) * np.uint64(ranges) >> np.uint64(32)
        edges = np.searchsorted(group, np.arange(ranges + 1))
        full = np.flatnonzero(np.diff(edges))
        cut = [slice(edges[k], edges[k + 1]) for k in full]
        return pa.table({"range": pa.array(full.astype(np.int32)), "block": pa.array(np.full(len(full), table.column("block")[0].as_py(), np.int32)),
                         "keys": pa.array([W.pack(np.diff(b.keys[c], prepend=np.uint64(0))) for c in cut], pa.binary()),
                         "own": pa.array([W.pack(b.own[c]) for c in cut], pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(W.unpack(k), dtype=np.uint64) for k in table.column("keys").to_pylist()]
        own = np.concatenate([W.unpack(k) for k in table.column("own").to_pylist()]).astype(np.int64)
        different, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.zeros(len(different), np.int64)
        np.add.at(sums, place, own)
        words = sums[(different & _ONE) == _ONE]
        edges = np.cumsum([0, *map(len, keys)])
        n = len(keys)
        return pa.table({"range": table.column("range"), "block": table.column("block"),
                         "counts": pa.array([W.pack(sums[place[a:b]]) for a, b in zip(edges, edges[1:])], pa.binary()),
                         "tokens": pa.array([int(words.sum())] + [0] * (n - 1)), "words": pa.array([int((words > 0).sum())] + [0] * (n - 1))})

    totals = stored(rows.groupBy("block").applyInArrow(count, "range int, block int, keys binary, own binary")
                    .groupBy("range").applyInArrow(total, "range int, block int, counts binary, tokens long, words long"), "word-counts")
    known = totals.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    tokens, words = known.tokens, known.words

    def counts_of(table: pa.Table) -> np.ndarray:
        order = np.argsort(table.column("range").to_numpy())
        blobs = table.column("counts").to_pylist()
        return np.concatenate([W.unpack(blobs[k]) for k in order]).astype(np.int64)

    def evidence(texts: pa.Table, counts: pa.Table) -> pa.Table:
        """How often the block's training tokens meet each bucket and estimates, without the block's own counts."""
        b = block(texts)
        rest = counts_of(counts) - b.own
        own_words = b.own[(b.keys & _ONE) == _ONE].sum()
        bucket, e = b.estimates(rest, tokens - int(own_words), words)
        learn = np.repeat(texts.column("training").to_numpy(), np.diff(b.edges))
        step = np.where(e[:, :2] > 0, np.round(-np.log2(np.maximum(e[:, :2], 1e-300)) * FINE), -1).astype(np.int64)
        cell, times = np.unique((bucket << 40 | (step[:, 0] + 1) << 20 | (step[:, 1] + 1))[learn], return_counts=True)
        return pa.table({"cell": pa.array(cell), "times": pa.array(times)})

    learn_from = lambda t: t.where(F.col("block") % LEARN_EVERY == 0)
    cells = learn_from(rows).groupBy("block").cogroup(learn_from(totals).groupBy("block")).applyInArrow(evidence, "cell long, times long") \
        .groupBy("cell").agg(F.sum("times").alias("times")).toPandas()  # bounded by buckets and steps
    cell = cells["cell"].to_numpy(np.int64)
    steps = np.stack([cell >> 20 & 0xFFFFF, cell & 0xFFFFF], 1) - 1
    e = np.column_stack([np.where(steps >= 0, 2.0 ** (-steps / FINE), 0.0), np.full(len(cell), 1 / (words + 1))])
    weights = learn_weights(cell >> 40, e, cells["times"].to_numpy(np.float64))

    names = [id_col, "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        b = block(texts)
        count = counts_of(counts)
        c = count[b.word]
        bucket, e = b.estimates(count, tokens, words)
        chance = (e * weights[bucket]).sum(1) if tokens else np.ones(len(c))
        base = np.log10((c + 0.1) / (tokens + 0.1 * (words + 1)))
        at = b.edges[:-1]
        n = len(at)
        return pa.Table.from_arrays([texts.column("id"), texts.column("training"), pa.array(np.diff(b.edges)),
                                     pa.array(np.add.reduceat((c > 0).astype(np.int64), at)), pa.array(np.full(n, tokens)),
                                     pa.array(np.add.reduceat(base, at)), pa.array(np.add.reduceat(np.log10(chance), at))], names)

    return rows.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        score, f"`{id_col}` {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
