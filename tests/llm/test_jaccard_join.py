"""The Jaccard join against comparing all pairs."""

import random
import re

import pytest

from ferry.llm import jaccard_join as jj


def grams(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()


def plain(rows, percent, n):
    sets = {i: grams(t, n) for i, t in rows}
    up = {i: i for i in sets}

    def top(x):
        while up[x] != x:
            x = up[x]
        return x
    near = {i: set() for i in sets}
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                a0, b0 = top(a), top(b)
                up[max(a0, b0)] = min(a0, b0)
                if sets[a] != sets[b]:
                    near[a].add(frozenset(sets[b]))
                    near[b].add(frozenset(sets[a]))
    return {i: (len(sets[i]), top(i), len(near[i])) for i in sets}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: edited copies of a few originals, shared passages, short and empty texts."""
    r = random.Random(7)
    word = lambda: f"w{r.randrange(3000)}"
    out, shared = [], " ".join(word() for _ in range(40))
    for size in (3, 6, 9, 14, 25, 60, 150):
        original = [word() for _ in range(size)]
        for k in range(22):
            w = list(original)
            for _ in range(r.randrange(0, 2 + size // 25)):
                w[r.randrange(len(w))] = word()
            out.append(" ".join(w) + (f" {word()}" if k % 5 == 0 else ""))
    out += [shared + " " + " ".join(word() for _ in range(r.randrange(1, 60))) for _ in range(60)]
    out += [None, "", " \n", "one", "ONE", "one two", "Long " * 30_000, "long " * 29_000]
    ids = r.sample(range(10_000), len(out))
    return list(zip(ids, out))


@pytest.mark.parametrize("percent,n", [(75, 5), (60, 2)])
def test_equals_all_pairs(spark, rows, percent, n, monkeypatch):
    monkeypatch.setattr(jj, "BLOCK_TEXTS", 15)  # so that large gatherings are cut into blocks
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, size int, print string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jj.near_duplicates(docs, percent, n).collect()}
    assert got == plain(rows, percent, n)


def test_empty_table(spark):
    assert jj.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
