from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F
from schedina.llm.chat_format import conversation_digests, format_conversations, formatted, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, segments int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_reading_back_is_exact(spark):
    # made-up turns of control strings and pieces of them
    rnd = random.Random(8)
    bits = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "<", "|", "\\", "<\\|", "<\\\\|im_end|>", "im_end", ">", "\n", "é🎈", " ", "$1", "ok"]
    rows = []
    for conv in range(300):
        for turn in range(rnd.randint(1, 6)):
            text = rnd.choice([None, "", "".join(rnd.choices(bits, k=rnd.randint(1, 9)))])
            rows.append((conv, turn, rnd.choice(["user", "assistant", "assistant", None, "odd<|im_sep|>\nrole<"]), text, 1))
    # one long conversation
    rows += [(1000, i, ["user", "assistant"][i // 3 % 2], f"<|im_end|>{i} " * 30, 1) for i in range(3000)]
    want = {}
    for conv, _, role, text, _ in rows:
        want.setdefault(conv, []).append((role or "", text or ""))
    got = conversation_digests(spark.createDataFrame(rows[::-1], SCHEMA).repartition(4)).collect()
    assert len(got) == len(want)
    for r in got:
        turns = want[r.conv_id]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))


def test_adjacent_turns_of_a_role_share_a_block(spark):
    rows = [(1, 2, "assistant", "c", 0), (1, 0, "user", "a", 0), (1, 1, "user", "b", 0), (1, None, "assistant", "d", 0), (1, None, "assistant", "d", 0)]
    read = format_conversations(spark.createDataFrame(rows, SCHEMA)).select(formatted().alias("text"), "segments")
    row = read.withColumn("turns", read_turns(F.col("text"))).first()
    assert row.text == "<|im_start|>user<|im_sep|>a<|im_sep|>b<|im_end|><|im_start|>assistant<|im_sep|>c<|im_sep|>d<|im_sep|>d<|im_end|>"
    assert [s.text for s in row.segments if s.loss] == ["c", "d", "d"] and [t.text for t in row.turns] == list("abcdd")
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
