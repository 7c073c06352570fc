"""The counts of the repetition rules against plain Python."""

import re

from ferry.llm.repetition import repetition_rules

#: Made-up texts with odd white space, repeated lines and repeated windows.
TEXTS = [None, "", "   \n\t ", "one", "a b c d e f g h " * 5, "x\ny\nx\n\n x\nx", "é ü | # $$ <b>\xa0z", "same line here\r\n" * 3,
         " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i % 23}" for i in range(80)), "long" * 100_000 + " tail tail",
         " ".join(f"v{i}" for i in range(30)) + "\n" + " ".join(f"v{i}" for i in range(12))]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    at = {}
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i:i + 8]), []).append(i)
    inside = {i + k for v in at.values() if len(v) > 1 for i in v for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(inside),
            len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_counts_equal_plain_python(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int").repartition(2)
    got = repetition_rules(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        want = plain(TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want, r
    kept = {r.doc_id: r.kept for r in got}
    assert kept[8] and not kept[9] and not kept[0]


def test_empty_table(spark):
    assert repetition_rules(spark.createDataFrame([], "doc_id long, text string")).collect() == []
