import hashlib

from ragline.llm.chat import chat_digest, format_chats

# Made-up turns: control strings in texts, repeated rows, adjacent turns of one role, nulls.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "a <|end|> b"), (1, 2, "user", "<\\|turn|> </s>"),
    (1, 3, "assistant", "ends with <"), (1, 4, "assistant", "\\|text|> [INST]"), (1, 5, "user", None),
    (2, 1, "assistant", ""), (2, 1, "assistant", ""), (2, None, None, "first"),
    (3, 0, "us<|text|>er", "é\n🙂"), (None, 0, "user", "no conversation"),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_loss_text_are_read_back(spark):
    turns = spark.createDataFrame([(*t, 5) for t in TURNS], "conv_id long, turn long, role string, text string, turns int")
    found = {r.conv_id: r for r in chat_digest(turns.repartition(4)).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv, r in found.items():
        rows = sorted(
            ((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv),
        )
        learned = "".join(text for *_, role, text in rows if role == "assistant")
        assert r.n_turns == len(rows)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for *_, role, text in rows))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_adjacent_turns_of_one_role_share_a_block(spark):
    turns = spark.createDataFrame([t for t in TURNS if t[0] == 1], "conv_id long, turn long, role string, text string")
    (chat,) = format_chats(turns).collect()
    assert chat.formatted.count("<|turn|>") == 4
    assert chat.formatted == "".join(s.text for s in chat.segments)
    assert format_chats(turns.limit(0)).count() == 0
