"""Chat records outside the plain layouts; all conversations are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from creasekit.llm import chat


def test_more_fields_and_inputs_are_read(spark):
    rows = {
        1: {"id": 7, "prompt": "2 + 2?", "completion": "4"},
        2: {"instruction": "Add.", "input": "2, 2", "output": "4"},
        3: {"instruction": "Add 2, 2.", "input": "", "output": "4", "source": "made up"},
        4: {"messages": [{"role": "user", "content": "Hi", "time": 3}, {"role": "assistant", "content": None}], "lang": "en"},
        5: {"question": "2 + 2?"},
    }
    records = spark.createDataFrame([(i, json.dumps(r)) for i, r in rows.items()] + [(6, "no json"), (7, None)], "id long, record string")
    found = {r.id: r.turns and [tuple(t) for t in r.turns] for r in chat.turns_of(records).collect()}
    assert found == {
        1: [("user", "2 + 2?"), ("assistant", "4")], 2: [("user", "Add.\n\n2, 2"), ("assistant", "4")],
        3: [("user", "Add 2, 2."), ("assistant", "4")], 4: [("user", "Hi"), ("assistant", "")], 5: None, 6: None, 7: None}
    assert {tuple(r) for r in chat.unread_shapes(records).collect()} == {("OBJECT<question>", 1), (None, 2)}


def test_very_long_texts_are_kept(spark):
    length = 21_000_000
    text = F.repeat(F.lit("x"), length)
    record = F.to_json(F.struct(text.alias("prompt"), F.lit("ok").alias("completion")))
    read = chat.turns_of(spark.range(1).select("id", record.alias("record")))
    formatted = read.select(chat.format_text(chat.segments(F.col("turns"))).alias("f"))
    back = formatted.select(chat.read_turns(F.col("f")).alias("t")).select(F.length(F.col("t")[0]["text"]), F.col("t")[1]["text"])
    assert tuple(back.first()) == (length, "ok")
