import random

import pytest

from tessera.llm.chat_format import INSTRUCT, START, Template, Turn, format_conversations, read_conversations
from tessera.llm.queries import formatted_conversation_digests

# All turns here are made up; some quote control strings, whole and in pieces.
PIECES = ["</s>", "<s>", "[INST]", "[/INST] ", "\\", "<", "[", "/s>", "INST]", "[TURN]", "[TEXT]", " ", "é", "\n", "ok", "<\\/s>", "[\\\\INST]"]


def made_up_texts(n):
    random.seed(3)
    return ["", *("".join(random.choices(PIECES, k=random.randint(1, 12))) for _ in range(n))]


def test_turns_are_read_back_from_one_text():
    random.seed(4)
    turns = [(random.choice(["user", "assistant", "system", "critic", "", "[TEXT]"]), text) for text in made_up_texts(2000)]
    formatted = "".join(part for turn in turns for part, _ in INSTRUCT.write(*turn))
    assert list(INSTRUCT.read(formatted)) == turns
    for text in made_up_texts(200):
        escaped = INSTRUCT.escape(text)
        assert INSTRUCT.unescape(escaped) == text
        assert not any(c in escaped for c in (*INSTRUCT.controls, "[TURN]", "[TEXT]", "[/TURN]"))


def test_written_form():
    assert INSTRUCT.write("user", "Hi </s>") == [("[INST] Hi <\\/s> [/INST]", False)]
    assert INSTRUCT.write("assistant", "Hello") == [("Hello", True), ("</s>", False)]


def test_order_of_turns():
    def allowed(*roles):
        state, found = START, []
        for role in roles:
            state, ok = INSTRUCT.step(state, role)
            found.append(ok)
        return found

    assert allowed("system", "user", "assistant", "user") == [True] * 4
    assert allowed("assistant", "user", "user") == [False, True, False]
    assert allowed("user", "critic", "assistant", "system") == [True, False, True, False]


def test_control_strings_that_overlap_are_refused():
    with pytest.raises(ValueError):
        Template({"user": Turn("<a<b>", "</a>", after=(START,))}, controls=("<a<b>",))


def test_conversations(spark):
    texts = made_up_texts(300)
    rows = [(i % 40, i // 40, "assistant" if i // 40 % 2 else "user", t, True) for i, t in enumerate(texts)]
    rows += [(None, None, None, None, True), (None, 1, "user", None, True), (99, 5, "user", "a", True), (99, 5, "user", "a", True)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss boolean").repartition(7)
    segments = format_conversations(table)
    got = read_conversations(segments, lambda turns: ([list(t) for found, _ in turns for t in found],), "turns array<array<string>>")
    expected = {}
    for name, _, role, text, _ in sorted(rows, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1])):
        expected.setdefault(name, []).append([role or "", text or ""])
    assert {r.conv_id: r.turns for r in got.collect()} == expected
    learned = {r.text for r in segments.where("loss").collect()}
    assert learned == {INSTRUCT.escape(t) for _, _, role, t, _ in rows if role == "assistant" and t}
    digests = {r.conv_id: r for r in formatted_conversation_digests(table).collect()}
    assert not digests[99].in_order and digests[0].in_order
    assert digests[99].n_turns == 2 and digests[99].loss_chars == 0


def test_a_conversation_of_many_turns_and_an_empty_table(spark):
    schema = "conv_id string, turn int, role string, text string"
    turns = spark.range(30_000).selectExpr("'x' conv_id", "int(id) turn", "if(id % 2 = 0, 'user', 'assistant') role", "string(id) text")
    (row,) = formatted_conversation_digests(turns).collect()
    assert row.n_turns == 30_000 and row.in_order
    assert formatted_conversation_digests(spark.createDataFrame([], schema)).count() == 0
