"""Snapshots of conversations collapse to the longest; compared with a plain search for beginnings."""

from collections import defaultdict

from millrace.llm import chat


def expected(rows):
    talks = defaultdict(set)
    for conv, turn, role, text in rows:
        if conv is not None:
            talks[conv].add((turn is not None, turn or 0, role or "unknown", text or ""))
    lines = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in talks.items()}
    kept = {}
    for conv, said in sorted(lines.items()):
        longer = any(len(other) > len(said) and other[:len(said)] == said for other in lines.values())
        if not longer and said not in kept.values():
            kept[conv] = said
    return {conv: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in said)
            for conv, said in kept.items()}


def whole(found):
    parts = defaultdict(list)
    for row in found.collect():
        parts[row.conv_id].append((row.part, row.chat))
    return {conv: "".join(text for _, text in sorted(pieces)) for conv, pieces in parts.items()}


# made-up turns: snapshots, equal copies, repeated rows, missing values, other numbering
TURNS = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 5, "user", "hi"),
         (3, 6, "assistant", "hello"), (3, 7, "user", "bye"), (4, 0, "user", "hi"), (4, 1, "assistant", "other"),
         (9, 0, "user", "hi"), (9, 1, "assistant", "other"), (4, 1, "assistant", "other"), (5, 0, None, None),
         (6, None, "user", "first"), (6, 0, "user", "then"), (7, 0, "user", "first"), (None, 0, "user", "lost")]


def test_collapse_and_render(spark):
    extra = [(*row, 1) for row in TURNS]
    rows = spark.createDataFrame(extra, "conv_id long, turn long, role string, text string, place int")
    assert whole(chat.format_chats(rows)) == expected(TURNS)
    assert chat.format_chats(rows.limit(0)).count() == 0


def test_long_conversations_come_in_parts(spark):
    talk = [(turn, "user", f"line {turn}") for turn in range(2500)]
    rows = [(1, *turn) for turn in talk] + [(2, *turn) for turn in talk[:2300]] + [(3, *turn) for turn in talk[1:40]]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert whole(found) == expected(rows)
    assert sorted((r.conv_id, r.n_turns) for r in found.collect()) == [(1, 500), (1, 1000), (1, 1000), (3, 39)]


def test_given_table(spark, data_root):
    path = f"{data_root}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/conversations.parquet")
            .select("conv_id", "turn", "role", "text").collect()]
    assert whole(chat.chat_corpus(spark, path)) == expected(rows)
