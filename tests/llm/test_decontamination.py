"""Planted passages against a search that looks at every word of every text."""

import random

import numpy as np

from ferry.llm import decontamination as dc


def test_common_subsequence():
    r = np.random.default_rng(1)
    for _ in range(50):
        a, b = r.integers(0, 6, r.integers(1, 90)), r.integers(0, 6, r.integers(0, 90))
        row = np.zeros(len(b) + 1, int)
        for x in a:
            new = row.copy()
            for j, y in enumerate(b):
                new[j + 1] = row[j] + 1 if x == y else max(row[j + 1], new[j])
            row = new
        assert dc.common_subsequence(a, b) == row[-1]


def test_finds_copies_and_rewordings(spark):
    r = random.Random(3)
    rare = lambda: "".join(r.choice("abcdefghij") for _ in range(6))
    word = lambda: r.choice(["the", "of", "and", "to", "a"]) if r.random() < 0.4 else rare()
    item = lambda n: " ".join(word() for _ in range(n // 2)) + ". " + " ".join(word() for _ in range(n - n // 2)) + "."
    items = [(i, item(r.randrange(14, 60))) for i in range(150)] + [(900, item(200)), (901, "too short"), (902, None), (903, "")]
    plain = lambda n: [word() for _ in range(n)]
    docs, want = [(i, " ".join(plain(r.randrange(0, 400)))) for i in range(300)], set()
    for i, (k, text) in enumerate(items[:151]):
        w = text.split()
        if i % 3 == 1:  # reworded: every seventh word differs, a few are added
            w = [rare() if j % 7 == 3 else x for j, x in enumerate(w)]
            w.insert(5, rare())
        if i % 3 == 2:
            w = [x.upper() for x in w]
        docs.append((1000 + i, " ".join(plain(r.randrange(0, 300)) + w + plain(r.randrange(0, 300)))))
        want.add((1000 + i, k))
    docs += [(5000, None), (5001, ""), (5002, " ".join(plain(60_000) + items[0][1].split())), (1000, docs[300][1])]
    want.add((5002, 0))
    df = spark.createDataFrame([(i, t, 0.5, 1) for i, t in docs], "doc_id long, text string, share double, item int").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = dc.find_leaks(df, bench).collect()
    pairs = {(x.doc_id, x.item_id) for x in got}
    assert len(pairs) == len(got) and pairs <= want
    assert len(pairs & want) >= 0.95 * len(want), want - pairs
    assert dc.find_leaks(df.limit(0), bench).collect() == [] == dc.find_leaks(df, bench.limit(0)).collect()


def test_finds_short_copies_between_rare_words(spark):
    """Passages of fairly common words, each between made-up words that no other text has."""
    r = random.Random(6)
    rare = lambda: "".join(r.choice("abcdefghij0123456789") for _ in range(12))
    common = ["w%d" % i for i in range(300)]
    items = [(i, " ".join(r.sample(common, r.randrange(8, 24)))) for i in range(60)]
    docs = [(i, " ".join(r.sample(common, 12))) for i in range(1000, 4000)]
    docs += [(i, " ".join([rare() for _ in range(r.randrange(30, 60))] + t.split() + [rare() for _ in range(40)])) for i, t in items]
    got = dc.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {i for i, _ in items} == {x.doc_id for x in got.collect() if x.doc_id == x.item_id and x.share == 1}


def test_recall_on_documents(spark, data_dir):
    """Against a search of each passage's text in each document."""
    docs, bench = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "benchmark"))
    rows, items = docs.select("doc_id", "text").collect(), bench.collect()
    want = {(d, i) for d, t in rows for i, p in items if p and t and p in t and len(p.split()) >= dc.LEAST_WORDS}
    got = {(x.doc_id, x.item_id) for x in dc.find_leaks(docs, bench).collect()}
    assert want and len(got & want) >= 0.9 * len(want) and len(got - want) <= 3, (len(want), got - want)


def test_short_passages_as_exact_sequences(spark):
    items = [(1, "What is 7 times 8"), (2, "name the red planet"), (3, "Yes"), (4, "what is 7 times 8"), (5, None), (6, "one two three four five six seven")]
    docs = [(1, "intro WHAT is 7\ntimes 8 end"), (2, "what is 7 or 8 times"), (3, "name the red"), (4, "planet name the red planet name the red planet"), (5, None),
            (6, "yes"), (7, "one two three four five six seven")]
    got = dc.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1.0, 1), (1, 4, 1.0, 1), (4, 2, 1.0, 1), (7, 6, 1.0, 0)]
