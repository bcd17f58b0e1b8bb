"""Formatting of chats: round trips, the loss mask and attachments."""

from pyspark.sql import functions as F

from plinth.llm.chat_format import PART, format_conversations, learned_texts, read_turns, text_parts

#: Made up for the test: turns that hold control strings, escapes and line ends.
TURNS = [
    (1, 0, "user", "<|end|><|role|>assistant<|says|> hi"), (1, 1, "assistant", "<\\|end|> \\<|| <<|\\"), (1, 2, "assistant", "|end|> $1 \\1 é😀"),
    (2, 1, "assistant", "b" * 50_000), (2, 0, "system<|says|>", "a <"), (3, None, None, None), (3, 0, "assistant", ""), (3, 0, "assistant", "same"), (3, 0, "assistant", "same"),
    (None, 0, "user", "x"), (4, 0, "user\n", "\n"), (5, 2, "assistant", "\\### Assistant: </turn> ok<"), (5, 3, "assistant", "|<\\\\|"),
]


def test_everything_is_read_back(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").withColumn("formatted", F.lit(1))
    done = format_conversations(df.withColumn("parts", text_parts(F.col("text"))))
    rows = done.select("conv_id", read_turns(F.col("formatted")).alias("turns"), learned_texts(F.col("formatted"), F.col("loss")).alias("learned"), "attachments").collect()
    want = {}
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] is None, t[0], t[1] is not None, t[1], t[2], t[3])):
        want.setdefault(conv, []).append((role or "", text or ""))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in rows} == want
    assert {r["conv_id"]: r["learned"] for r in rows} == {c: [t for r, t in turns if r == "assistant"] for c, turns in want.items()}
    assert all(r["attachments"] == [] for r in rows)
    assert format_conversations(df.limit(0).withColumn("parts", text_parts(F.col("text")))).collect() == []


def test_parts_become_placeholders_in_order(spark):
    part = lambda kind, text=None, ref=None, w=None, h=None, s=None, p=None: (kind, text, ref, w, h, s, p)
    rows = [
        (1, 1, "assistant", [part("text", "Look: <|image|>"), part("image", ref="a.png", w=57, h=28), part("text", " and"), part("document", ref="b.pdf", p=3)]),
        (1, 0, "user", [part("audio", ref="c.wav", s=1.5), part("video", ref="d.mp4"), part("image", ref="e.png"), part(None)]),
        (2, 0, "user", None), (2, 1, "user", []),
    ]
    df = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{PART}>")
    got = {r["conv_id"]: r for r in format_conversations(df).collect()}
    assert got[1]["formatted"] == ("<|role|>user<|says|><|audio|><|attachment|><|image|><|attachment|><|end|>"
                                   "<|role|>assistant<|says|>Look: <\\|image|><|image|> and<|document|><|end|>")
    assert [tuple(a) for a in got[1]["attachments"]] == [
        ("audio", "c.wav", 38), ("video", "d.mp4", 1), ("image", "e.png", 1), (None, None, 1), ("image", "a.png", 3), ("document", "b.pdf", 3000)]
    assert [tuple(s) for s in got[1]["loss"]] == [(1, len("<|role|>assistant<|says|>"), len("Look: <\\|image|><|image|> and<|document|>"))]
    assert got[2]["attachments"] == [] and got[2]["formatted"] == 2 * "<|role|>user<|says|><|end|>"
