"""Formatted conversations give back their turns and the text to learn."""

import hashlib

from pyspark.sql import functions as F

from ferry.llm import chat

#: Made-up chat turns that hold the template's own control strings.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "assistant", "yo </turn>\n### user: x"), (1, 2, "assistant", "<next>\\<next>"), (1, 3, "user", ""),
    (2, 1, "assistant", "\\### Assistant: </turn> ok"), (2, 0, "user", "\\### Assistant: </turn> ok"),
    (3, 0, None, None), (3, 0, None, None), (3, None, "we: ird\\", "ends with \\"), (4, 0, "assistant", "é\U0001F600 $1 \\n"),
    (5, 0, "assistant", "</tu" + "rn>" * 3), (5, 1, "assistant", ""), (5, 2, "assistant", "x" * 200_000), (6, 0, "user", "</turn>\n"),
] + [(7, i, ("user", "assistant")[i % 3 > 0], f"turn {i}") for i in range(300)]


def test_round_trip(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1)).repartition(4)
    chats = chat.format_chats(df)
    got = {r.conv_id: r for r in chats.select("*", chat.read_turns(F.col("formatted")).alias("t"),
                                              chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    digests = {r.conv_id: r for r in chat.chat_digests(chats).collect()}
    for conv in {t[0] for t in TURNS}:
        rows = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        want = [(t[2] or "", t[3] or "") for t in rows]
        loss = "".join(t for r, t in want if r == "assistant")
        assert [tuple(t) for t in got[conv].t] == want
        assert got[conv].loss == loss
        heads = sum(i == 0 or want[i - 1][0] != want[i][0] for i in range(len(want)))
        assert got[conv].formatted.count("</turn>\n") == heads
        d = digests[conv]
        assert d.n_turns == len(want) and d.loss_chars == len(loss) and d.formatted_chars == len(got[conv].formatted)
        assert d.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in want).encode()).hexdigest()
        assert d.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.format_chats(df.limit(0)).collect() == []
