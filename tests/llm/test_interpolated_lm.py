"""Counts and base scores against plain Python; the model must beat the base on texts it has not seen."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ferry.llm import interpolated_lm as lm


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_scores(spark):
    r = random.Random(2)
    follow = {f"w{i}": [f"w{(i * 7 + k) % 90}" for k in range(3)] for i in range(90)}  # made-up grammar

    def text():
        w = [f"w{r.randrange(90)}"]
        while r.random() < 0.97:
            w.append(r.choice(follow[w[-1]]))
        return " ".join(w)

    rows = [(i, text(), i % 10 != 0, 1.0) for i in range(400)]
    rows += [(1000, None, True, 1.0), (1001, "", False, 1.0), (1002, "never SEEN W1\tw8", False, 1.0), (1003, "É w1 " * 30_000, False, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score double").repartition(3)
    got = {x.doc_id: x for x in lm.score_texts(docs, F.col("learn"), block_bytes=4000).collect()}
    count = Counter(t for _, x, learn, _ in rows if learn for t in tokens(x))
    n, v = sum(count.values()), len(count)
    gain = []
    for i, x, learn, _ in rows:
        g, t = got[i], tokens(x)
        base = sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t)
        assert (g.training, g.n_tokens, g.n_known, g.train_tokens) == (learn, len(t), sum(count[w] > 0 for w in t), n)
        assert math.isclose(g.base_score, base, rel_tol=1e-9) and g.score < 0
        if not learn and i < 1000:
            gain.append(g.score - base)
    assert sum(gain) > 0 and np.mean(np.array(gain) > 0) > 0.9


def test_probabilities_add_up():
    """After any context, all known words and one unknown one share the probability 1."""
    import pyarrow as pa
    words = ["a", "b", "c", "d"]
    b = lm.Block.of(pa.array(["a b a c", "b d"] + [f"{x} {y}" for x in words for y in [*words, "new"]] + words), np.array([True] * 2 + [False] * 24))
    n = int(b.own[(b.keys & np.uint64(1)) == 1].sum())
    weights = np.random.default_rng(0).dirichlet([1, 1, 1], lm.BUCKETS)
    weights[0, 0] = 0
    weights /= weights.sum(1, keepdims=True)
    bucket, e = b.estimates(b.own, n, 5)
    p = (e * weights[bucket]).sum(1)
    for k in range(4):
        seconds = [p[b.edges[2 + 5 * k + j] + 1] for j in range(5)]
        assert math.isclose(sum(seconds) + p[b.edges[22 + k] + 1], 1, rel_tol=1e-9)


def test_empty_tables(spark):
    schema = "doc_id long, text string"
    assert lm.score_texts(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    only = lm.score_texts(spark.createDataFrame([(1, "a b")], schema), F.lit(None).cast("boolean")).collect()[0]
    assert (only.n_known, only.train_tokens, only.base_score, only.score) == (0, 0, 0.0, 0.0)
