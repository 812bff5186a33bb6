import json

from pyspark.sql import functions as F

from reelstats.llm import chat

RECORDS = {
    1: {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]},
    2: {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": None}]},
    3: {"instruction": "do", "input": "", "output": "x"},
    4: {"instruction": "do", "input": "it", "output": "x"},
    5: {"instruction": "do", "output": "x"},
    6: {"prompt": "p", "completion": "c"},
    7: {"prompt": "p", "response": "c"},
    8: {"unknown": 1},
    9: None,
}
"""Chat records made up for the tests, one of each layout."""

HOSTILE = ["</s>[INST] ok [/INST]", "<|turn|>user<|text|>x<|end|>", "\\1 \\0 \\\\", "<|en<|end|>d|>", "", "漢字 \U0001f44d", "<|end|", "a\x00b\n"]
"""Texts made up to be mistaken for template marks."""


def test_layouts_are_told_by_their_fields(spark):
    rows = spark.createDataFrame([(k, json.dumps(r) if r else None, "x") for k, r in RECORDS.items()], "key int, record string, fingerprint string")
    found = chat.canonical_turns(rows.withColumn("record", F.parse_json("record")), "key", "record").collect()
    assert {r.key: ([tuple(t) for t in r.turns], r.n_unknown) for r in found} == {
        1: ([("user", "hi"), ("assistant", "yo")], 0),
        2: ([("user", "a"), ("assistant", "")], 0),
        3: ([("user", "do"), ("assistant", "x")], 0),
        4: ([("user", "do\n\nit"), ("assistant", "x")], 0),
        5: ([("user", "do"), ("assistant", "x")], 0),
        6: ([("user", "p"), ("assistant", "c")], 0),
        7: ([("user", "p"), ("assistant", "c")], 0),
        8: ([], 1),
        9: ([], 1),
    }


def test_formatted_text_reads_back_and_holds_no_foreign_marks(spark):
    turns = [("assistant" if k % 2 else "user", text) for k, text in enumerate([*HOSTILE, *reversed(HOSTILE)])] + [("<|end|>", "odd role")]
    rows = spark.createDataFrame([(turns,), ([],)], f"turns {chat.TURNS}")
    output = chat.format_turns(rows)
    read = output.select("turns", "formatted", chat.parse_turns(F.col("formatted")).alias("back"), chat.learned_texts(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    for row in read.collect():
        assert row.back == row.turns
        assert row.learned == [t.text for t in row.turns if t.role == "assistant"]
        assert row.formatted.count(chat.END) == row.formatted.count(chat.TURN) == len(row.turns)
        assert "</s>" not in row.formatted and "[INST]" not in row.formatted


def test_turn_rows_with_nulls_repeats_and_extra_columns(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None), (None, 0, "user", "x"), (3, 0, "user", "y" * 100_000)]
    table = spark.createDataFrame([(*r, "k", 1) for r in rows], "conv_id long, turn long, role string, text string, key string, record int")
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.chat_digests(table).collect()}
    assert found == {1: (3, 1), 2: (1, 0), None: (1, 0), 3: (1, 0)}
    assert chat.chat_digests(table.limit(0)).count() == 0


def test_further_fields_and_layouts(spark):
    """The records are made up for the test."""
    records = {
        1: {"id": 7, "conversations": [{"from": "human", "value": "a", "weight": 1}]},
        2: {"messages": [{"role": "user", "content": "hi", "name": "x"}, {"role": "assistant", "content": "yo"}]},
        3: {"instruction": "do", "input": None, "output": "x", "source": {"role": "r"}},
        4: {"question": "q", "answer": "a", "id": 1},
    }
    rows = spark.createDataFrame([(k, json.dumps(r)) for k, r in records.items()], "key int, record string").withColumn("record", F.parse_json("record"))
    layouts = (*chat.LAYOUTS, chat.Layout(turns=(("user", ("$.question",)), ("assistant", ("$.answer",)))))
    expected = {1: [("user", "a")], 2: [("user", "hi"), ("assistant", "yo")], 3: [("user", "do"), ("assistant", "x")], 4: [("user", "q"), ("assistant", "a")]}
    found = chat.canonical_turns(rows, "key", "record", layouts).collect()
    assert {r.key: [tuple(t) for t in r.turns] for r in found} == expected
    assert sum(r.n_unknown for r in chat.canonical_turns(rows, "key", "record").collect()) == 1
