"""Targets against the plain resharing loop; taken words against targets."""

import random
from collections import defaultdict

import numpy as np

from ferry.llm.mixing import SLACK, mixed, mixed_sizes


def plain_targets(size, weights, share, most):
    names = sorted(size, key=lambda s: (s is None, (s or "").encode()))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, target, free = share * sum(size.values()), {}, set(names)
    while free:
        left = total - sum(target.values())
        each = {s: left * w[s] / sum(w[x] for x in free) for s in free}
        over = {s for s in free if each[s] > most * size[s]}
        if not over:
            return target | each
        target |= {s: most * size[s] for s in over}
        free -= over
    return target


def test_sources_meet_their_targets(spark):
    r = random.Random(4)
    rows = []
    for i in range(6000):
        s = r.choice(["a"] * 9 + ["b", "Z", "é", "\U0001F600", "", None, "tiny"] * 2) if i % 50 else "small"
        n = int(r.lognormvariate(4, 1.2)) if s != "tiny" else 1
        rows.append((i, s, None if i % 97 == 0 else "w " * n, 5))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int").repartition(5)
    got = mixed_sizes(docs, [5, 2, 1], 1.5).collect()
    assert len(got) == len(rows)
    size, taken = defaultdict(int), defaultdict(int)
    source = {i: s for i, s, *_ in rows}
    for x in got:
        size[source[x.doc_id]] += x.size
        taken[source[x.doc_id]] += x.taken
        assert 0 <= x.taken <= 2 * x.size
    want = plain_targets(dict(size), [5, 2, 1], 1.5, 2)
    for x in got:
        s = source[x.doc_id]
        assert x.source_size == size[s] and abs(x.target - want[s]) < 1e-6 * max(1, want[s])
    for s in size:
        assert abs(taken[s] - want[s]) <= max(30, 0.003 * want[s]), (s, taken[s], want[s])
    assert sorted(mixed_sizes(docs.repartition(3), [5, 2, 1], 1.5).collect()) == sorted(got)
    rows_out = mixed(docs, [5, 2, 1], 1.5)
    assert rows_out.columns == docs.columns and rows_out.count() == sum(x.copies for x in got)


def test_empty_and_wordless(spark):
    schema = "doc_id long, source string, text string"
    assert mixed_sizes(spark.createDataFrame([], schema), [1], 1.0).collect() == []
    got = mixed_sizes(spark.createDataFrame([(1, None, None), (2, "a", "")], schema), [1], 1.5).collect()
    assert [(r.size, r.target, r.taken) for r in got] == [(0, 0.0, 0)] * 2


def plain_rates(rows, target, most):
    """Entropy balancing document by document: each multiplier in turn is found by halving, until none moves."""
    size = np.array([n for _, n in rows], float)
    band = np.array([next(k for k in range(16) if n < 4 ** (k + 1)) for _, n in rows])
    of = np.array([s for s, _ in rows])
    parts = [(of == s, t, 0.0) for s, t in target.items()]
    parts += [(band == b, t, SLACK * t) for b in set(band) for t in [size[band == b].sum() / size.sum() * sum(target.values())]]
    x = np.zeros(len(parts))
    while True:
        before = x.copy()
        for k, (rows_, goal, slack) in enumerate(parts):
            others = sum(x[j] * parts[j][0] for j in range(len(parts)) if j != k)[rows_]
            lo, hi = -20.0, 20.0
            for _ in range(50):
                x[k] = (lo + hi) / 2
                much = (size[rows_] * np.minimum(most, np.exp(others + x[k]))).sum() - goal + slack * x[k] > 0
                lo, hi = (lo, x[k]) if much else (x[k], hi)
        if np.abs(x - before).max() < 1e-8:
            return np.minimum(most, np.exp(sum(v * p[0] for v, p in zip(x, parts))))


def test_rates_balance_sources_and_lengths(spark):
    r = random.Random(8)
    rows = [(s, int(r.lognormvariate(m, 1)) + 1) for s, m in (("long", 5), ("mid", 4), ("short", 2)) for _ in range(40)]
    docs = spark.createDataFrame([(i, s, "w " * n) for i, (s, n) in enumerate(rows)], "doc_id long, source string, text string")
    got = sorted(mixed_sizes(docs, [1, 4, 2], 0.6).collect())
    whole = {rows[x.doc_id][0] for x in got if x.target == 2 * x.source_size}
    assert whole == {"short"} and all(x.rate == 2 for x in got if rows[x.doc_id][0] == "short")
    got = [x for x in got if rows[x.doc_id][0] != "short"]
    rows = rows[:len(got)]
    want = plain_rates(rows, {rows[x.doc_id][0]: x.target for x in got}, 2)
    assert len({round(x.rate, 6) for x in got if rows[x.doc_id][0] == "mid"}) > 1
    for x, rate in zip(got, want):
        assert abs(x.rate - rate) < 1e-5, (rows[x.doc_id], x, rate)


def test_columns_named_like_the_plan(spark):
    docs = spark.createDataFrame([(i, "a", "one two", i, i, "x") for i in range(9)],
                                 "doc_id long, source string, text string, copies int, size int, src string")
    got = mixed(docs, [1], 2.0)
    assert got.columns == docs.columns and sorted(got.collect()) == sorted(docs.collect() * 2)
