"""Dialogues of several parts. All turns here are made up."""

from __future__ import annotations

from strongroom.llm.chat import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string"


def test_later_parts_begin_with_their_context(spark):
    turns = [(1, 0, "system", "Be kind.")] + [(1, i, ("bo", "ann")[i % 2], f"turn {i}") for i in range(1, 600)]
    rows = {row.part: row for row in rotate_perspectives(spark.createDataFrame(turns, SCHEMA)).where("assistant = 'ann'").collect()}
    assert {part: row.n_messages for part, row in rows.items()} == {0: 256, 1: 256, 2: 88}
    for part, row in rows.items():
        start = 256 * part
        shown = [message.split("\n", 1)[1] for message in row.text.split("<|im_end|>\n")[:-1]]
        assert shown == ["Be kind."] + [f"turn {i}" for i in range(max(1, start - 64), min(600, start + 256))]
        assert [row.text[a:b] for a, b in row.loss_spans] == [
            f"turn {i}<|im_end|>" for i in range(start, min(600, start + 256)) if i % 2]


def test_context_alone_makes_no_part(spark):
    turns = [(1, i, "ann", "x") for i in range(256)] + [(1, None, "system", "y")]
    rows = rotate_perspectives(spark.createDataFrame(turns, SCHEMA)).collect()
    assert sorted((row.n_messages, row.part) for row in rows) == [(1, None), (256, 0)]
