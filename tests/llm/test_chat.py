"""Round trips through the chat format.  All turns are made up for the tests."""

import random

from pyspark.sql import functions as F

from wardline.llm import chat
from wardline.sources.tables import scan_table

BITS = ["</s>[INST] ok [/INST]", "\\", "<|end|>", "<\\|", "é😀", " ", "\n", "plain words", "", "<s>", "[INST]", "\\\\<", "a" * 90]


def test_windows_read_back_and_fit(spark):
    rng = random.Random(5)
    rows = []
    for conv in range(60):
        first = "system" if conv % 3 == 0 else "user"
        rows += [(conv, t, first if t == 0 else ["user", "assistant"][t % 2], "".join(rng.choices(BITS, k=rng.randint(0, 5))))
                 for t in range(rng.randint(1, 25))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("clash"))
    budget = chat.Budget(tokens=160, history_tokens=40)
    windows = chat.chat_windows(df, budget)
    got = {r.conv_id: r for r in chat.read_windows(windows).collect()}
    for conv in range(60):
        turns = [(r[2], r[3]) for r in rows if r[0] == conv]
        assert [tuple(t) for t in got[conv].turns] == turns
        assert got[conv].trained == [t for role, t in turns if role == "assistant"]
    counted = windows.collect()
    assert max(r.window for r in counted) > 2
    for r in counted:
        assert r.formatted.count(chat.TURN) == r.formatted.count(chat.END)
        assert "[INST]" not in r.formatted and "</s>" not in r.formatted
        assert len(r.formatted.encode()) / 3 <= 2.2 * budget.tokens
    assert chat.chat_windows(df.limit(0)).count() == 0


def test_odd_rows_have_a_result(spark, odd):
    turns = scan_table(spark, odd, "conversations")
    read = chat.read_windows(chat.chat_windows(turns)).select(F.sum(F.size("turns"))).first()[0]
    assert read == turns.count()
