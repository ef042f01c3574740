"""Snapshots of a growing conversation collapse into the longest one."""

from slotlake.llm.conversations import render_conversations

# Chat turns made up for these tests.
SCHEMA = "conv_id long, turn int, role string, text string, n_turns string"


def said(conv, *texts):
    return [(conv, i, ("user", "assistant")[i % 2], t, "extra") for i, t in enumerate(texts)]


def test_only_maximal_conversations_remain(spark):
    rows = (said(1, "hi") + said(2, "hi", "hello") + said(3, "hi", "hello", "bye") + said(4, "hi", "hello", "bye")
            + said(5, "hi", "other") + said(6, "hello", "hi") + said(7, "hi", None) + said(8, "hi", "") + said(3, "hi"))
    got = {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in
           render_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got == {
        3: (3, 2, "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\nbye\n"),
        5: (2, 1, "<|user|>\nhi\n<|assistant|>\nother\n"), 6: (2, 1, "<|user|>\nhello\n<|assistant|>\nhi\n"),
        7: (2, 1, "<|user|>\nhi\n<|assistant|>\n\n"), 8: (2, 1, "<|user|>\nhi\n<|assistant|>\n\n")}


def test_missing_ids_numbers_and_rows(spark):
    rows = [(None, 0, "user", "x", None), (None, None, None, None, None), (4, None, "user", "y", None)]
    got = render_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.conv_id), r.n_turns, r.text) for r in got) == [
        ("4", 1, "<|user|>\ny\n"), ("None", 2, "<||>\n\n<|user|>\nx\n")]
    assert render_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
