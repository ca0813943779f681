"""Chat records through the template and back.  All conversations here are made up for the tests."""

from __future__ import annotations

import json

from hypothesis import given
from hypothesis import strategies as st

from ledgerline.llm import chat

PIECES = st.sampled_from([*chat.CONTROL, *(c[1:] for c in chat.CONTROL), "<", "[", "\\", "\n", "n", "é"])
TEXTS = st.one_of(st.text(), st.lists(PIECES, max_size=8).map("".join))


@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=5))
def test_any_turns_come_back(turns):
    formatted, _ = chat.format_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert formatted.count(chat.TURN_START) == formatted.count(chat.TURN_END) == len(turns)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]), TEXTS), max_size=5))
def test_loss_covers_assistant_texts_only(turns):
    formatted, spans = chat.format_turns(turns)
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]


def test_layouts_give_the_same_turns(spark):
    asked = [("user", "hi </s>"), ("assistant", "hello")]
    same = [
        {"prompt": "hi </s>", "response": "hello"},
        {"id": 7, "prompt": "hi </s>", "completion": "hello"},
        {"instruction": "hi </s>", "input": "", "output": "hello"},
        {"messages": [{"role": "user", "content": "hi </s>"}, {"content": "hello", "role": "assistant"}]},
        {"messages": [{"role": "user", "content": [{"type": "text", "text": "hi "}, {"type": "text", "text": "</s>"}]}, {"role": "assistant", "content": "hello"}]},
        {"conversations": [{"from": "human", "value": "hi </s>"}, {"from": "gpt", "value": "hello"}]},
    ]
    rows = [(i, json.dumps(record), "clash") for i, record in enumerate(same)]
    chats = chat.format_chats(spark.createDataFrame(rows + rows[:1], "conv_id long, record string, layout string"))
    found = chat.read_chats(chats).collect()
    assert len(found) == len(same) + 1
    assert all([tuple(turn) for turn in row.turns] == asked and row.learned == "hello" for row in found)


def test_instruction_with_input_is_one_turn():
    record = {"system": None, "instruction": "add", "input": "1 2", "output": "3"}
    layout = chat.known_fingerprints(chat.LAYOUTS)[chat.schema_fingerprint(chat.field_paths(record))]
    assert chat.turns_of(record, layout) == [("system", ""), ("user", "add\n\n1 2"), ("assistant", "3")]


def test_odd_records(spark):
    odd = [None, "", "{", "[]", "3", '{"question": "a"}', '{"messages": ["a"]}', '{"messages": []}', '{"prompt": null, "response": "%s"}' % ("x" * 200_000)]
    records = spark.createDataFrame(list(enumerate(odd)), "conv_id long, record string")
    rows = {row.conv_id: row for row in chat.format_chats(records).collect()}
    assert [rows[i].fingerprint is None for i in range(len(odd))] == [True] * 5 + [False] * 4
    assert [rows[i].layout for i in range(5, len(odd))] == [None, None, "no messages", "prompt"]
    assert rows[7].formatted == "" and rows[7].loss == []
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.chat_digests(records).collect()} == {7: (0, 0), 8: (2, 200_000)}
    assert chat.chat_digests(records.limit(0)).count() == 0
