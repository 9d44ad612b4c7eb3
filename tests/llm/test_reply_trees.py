"""Reply trees with odd ids. All turns are made up for the test."""

from __future__ import annotations

from faultline.llm.chat import format_conversations, parse_turns, reply_paths

SCHEMA = "tree long, message long, parent long, score double, role string, text string"


def test_null_and_repeated_ids(spark):
    rows = [(1, 1, None, None, "user", "hi"), (1, 2, 1, 1.0, "assistant", "yes"), (1, 3, 1, 2.0, "assistant", "no"),
            (None, 1, None, 0.0, "user", "who"), (None, 2, 1, 0.0, "assistant", None), (2, None, None, 0.0, "user", "alone")]
    for copies in (1, 3):
        made = format_conversations(spark.createDataFrame(rows * copies, SCHEMA))
        found = {r["tree"]: parse_turns(r["formatted"]) for r in made.collect()}
        assert found == {1: [("user", "hi"), ("assistant", "no")], None: [("user", "who"), ("assistant", "")], 2: [("user", "alone")]}
        assert made.count() == 3


def test_one_message_in_different_rows(spark):
    rows = [(1, 1, None, 0.0, "user", "b"), (1, 1, None, 0.0, "user", "a"), (1, 2, 1, 0.0, "assistant", "c")]
    made = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [parse_turns(r["formatted"]) for r in made] == [[("user", "a"), ("assistant", "c")]]


def test_paths_keep_plain_ids(spark):
    messages = spark.createDataFrame([(7, 1, None, 0.0), (7, 2, 1, 0.0), (None, 5, None, 0.0)], "tree long, message long, parent long, score double")
    assert sorted((tuple(r) for r in reply_paths(messages).collect()), key=str) == [(7, 1, 1, 0), (7, 1, 2, 1), (None, 1, 5, 0)]
