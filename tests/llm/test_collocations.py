"""Phrases against a plain count in Python."""

import random
import re
from collections import Counter, defaultdict

from ferry.llm.collocations import collocations


def plain(rows, longest, least, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            for k in range(1, longest + 1):
                f[lang].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, count in f.items():
        found = []
        often = [p for p, a in count.items() if len(p) > 1 and a >= least]
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        for p in often:
            a = count[p]
            if any(inside(p, q) and 100 * count[q] >= 50 * a for q in often):
                continue
            score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_equal_to_plain_counts(spark):
    r = random.Random(7)
    word = lambda: r.choice(["New", "york", "CITY", "a", "a", "the", "é", "don't", "#", " x", "ÀB", "\U0001F600", "of"])
    gap = lambda: r.choice([" "] * 12 + ["  ", "\t", ", ", "\n", "\r\n", ".", "\x0b", "! "])
    rows = [(r.choice(["en", "en", "en", "de", None, ""]), "".join(word() + gap() for _ in range(r.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), ("xx", ""), ("en", "new york city " * 500), ("de", "w" * 600_000 + " end")] + [rows[0]] * 40
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, phrase int").repartition(6)
    for longest, least, top in ((3, 10, 2000), (4, 3, 25), (2, 10, 5)):
        got = [tuple(x) for x in collocations(docs, longest, least, top).collect()]
        assert sorted(got) == plain(rows, longest, least, top)


def test_nothing_to_count(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert collocations(spark.createDataFrame([(None, None)], "lang string, text string")).collect() == []
