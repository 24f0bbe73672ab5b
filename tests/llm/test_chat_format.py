"""Round trips of conversations. The texts are made up for the tests."""

import hashlib
import random

from stillwater.llm import chat_format

PARTS = ["</s>", "[INST] ", " [/INST]", "<<SYS:", "<</SYS>>", "<\\/s>", "[\\\\INST]", "<", "[", "\\", ">>", "é ", "ok", "\n", "/s>", "<<"]


def test_every_conversation_reads_back(spark):
    rng = random.Random(1)
    rows = []
    for conv in range(300):
        for turn in range(rng.randrange(1, 6)):
            role = rng.choice(["user", "assistant", "system", "", "a>>b%<</SYS>> c"])
            rows.append((conv, turn, role, "".join(rng.choices(PARTS, k=rng.randrange(6)))))
    rows += [(900, 0, None, None), (900, None, "user", "first"), (None, 0, "user", "x"), (None, 0, "user", "x")]
    rows += [(901, 0, "assistant", "long text " * 50000), (902, 0, "user", "plain"), (902, 1, "assistant", "answer")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as turns")
    found = {r.conv_id: r for r in chat_format.format_digests(df).collect()}
    source = {}
    for conv, turn, role, text in rows:
        source.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    assert found.keys() == source.keys()
    for conv, turns in source.items():
        turns.sort()
        whole = "".join(f"{r}\n{t}\n" for _, r, t in turns)
        loss = "".join(t for _, r, t in turns if r == "assistant")
        got = found[conv]
        assert got.n_turns == len(turns), conv
        assert got.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest(), turns
        assert (got.loss_chars, got.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert not found[902].escaped and found[902].formatted_chars == len("[INST] plain [/INST]answer</s>")
    assert chat_format.format_digests(df.limit(0)).count() == 0


def test_no_python_in_plan(spark, capsys):
    df = spark.createDataFrame([(1, 1, "user", "x")], "conv_id long, turn long, role string, text string")
    chat_format.format_digests(df).explain()
    assert "Python" not in capsys.readouterr().out
