"""Turn reply trees into formatted conversations with a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.frames import stored

#: A turn is "### <role>", a new line, the text, a new line and "</turn>".
_START, _END = "### ", "\n</turn>\n"
_CONTROL = re.compile(r"(\\*)(### |</turn>)")
_ESCAPED = re.compile(r"(\\+)(### |</turn>)")
#: Longest path, as a power of two.
_DOUBLINGS = 24


def escape(text: str) -> str:
    """Put a backslash before each control string; backslashes already there are doubled, so it can be undone."""
    return _CONTROL.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def _line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def format_turns(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[int]]:
    """Format (role, text) turns. Also returns where the learned role's texts begin and end, in turn."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{_START}{_line(role)}\n", escape(text)
        if role == learned:
            spans += [at + len(head), at + len(head) + len(body)]
        out += [head, body, _END]
        at += len(head) + len(body) + len(_END)
    return "".join(out), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        line = formatted.index("\n", at)
        end = formatted.index(_END, line)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], formatted[at + len(_START):line])
        turns.append((role, unescape(formatted[line + 1:end])))
        at = end + len(_END)
    return turns


def _once(messages: DataFrame) -> DataFrame:
    """Each message once: of rows with equal ids the least. Ids are wrapped, so that a null id equals itself in joins."""
    values = F.struct("parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"),
                      *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text") if c in messages.columns])
    one = messages.groupBy(F.struct(F.col("tree").alias("id")).alias("tree"), F.struct(F.col("message").alias("id")).alias("message")).agg(F.min(values).alias("v"))
    return one.select("tree", "message", "v.*").withColumn("parent", F.when(F.col("parent").isNotNull(), F.struct(F.col("parent").alias("id"))))


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Choose each tree's best branches: (``tree``, ``branch``, ``message``, ``depth``), ``depth`` 0 at the root.

    ``messages`` has ``tree``, ``message``, ``parent`` (null at a root) and ``score``. Each leaf ends one path. Paths are
    found by joining the table of ancestors with itself, which doubles the steps it covers each time, so a thread
    of n messages takes log2(n) joins. Branches rank by the sum of their scores, then by the smaller leaf. Null
    scores count as 0; a parent that isn't in the tree makes its reply a root. Rows with a null ``tree`` form one tree, a null
    ``message`` is one message of its tree, and of several rows for one message only the least counts.
    """
    return _paths(_once(messages), branches).select(F.col("tree.id").alias("tree"), "branch", F.col("message.id").alias("message"), "depth")


def _paths(messages: DataFrame, branches: int) -> DataFrame:
    nodes = stored(messages.select("tree", "message", "parent", "score"), "replies")
    known = nodes.select("tree", F.col("message").alias("parent")).distinct()
    steps = stored(nodes.join(known, ["tree", "parent"]).select("tree", "message", F.col("parent").alias("above"), F.lit(1).cast("long").alias("up")), "steps")
    leaves = nodes.join(steps.select("tree", F.col("above").alias("message")).distinct(), ["tree", "message"], "left_anti")
    paths = stored(leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("up")), "paths")
    for _ in range(_DOUBLINGS):
        if steps.isEmpty():
            break
        onward = steps.select("tree", "message", "above", F.col("up").alias("more"))
        further = paths.join(onward, ["tree", "message"]).select("tree", "leaf", F.col("above").alias("message"), (F.col("up") + F.col("more")).alias("up"))
        paths = stored(paths.unionByName(further), "paths")
        next_steps = steps.join(onward.select("tree", F.col("message").alias("above"), F.col("above").alias("top"), "more"), ["tree", "above"])
        steps = stored(next_steps.select("tree", "message", F.col("top").alias("above"), (F.col("up") + F.col("more")).alias("up")), "steps")
    else:
        raise ValueError("some replies form a circle")
    ranked = (paths.join(nodes.select("tree", "message", "score"), ["tree", "message"])
              .groupBy("tree", "leaf").agg(F.sum("score").alias("total"), F.max("up").alias("length"))
              .withColumn("branch", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "leaf")))
              .where(F.col("branch") <= branches))
    return paths.join(ranked, ["tree", "leaf"]).select("tree", "branch", "message", (F.col("length") - F.col("up")).alias("depth"))


def format_conversations(messages: DataFrame, branches: int = 1, learned: str = "assistant") -> DataFrame:
    """Format each tree's best branches as conversations: ``tree``, ``branch``, ``formatted`` and ``loss_spans``.

    ``messages`` has ``tree``, ``message``, ``parent``, ``score``, ``role`` and ``text``. Control
    strings inside texts are escaped, so :func:`parse_turns` gives back every turn as it was. ``loss_spans`` holds
    the begin and end of each text of the ``learned`` role, in characters. Null roles and texts count as empty;
    null and repeated ids are treated as in :func:`reply_paths`; other columns are ignored; no messages give no conversations.
    """
    once = stored(_once(messages), "messages")
    turns = (_paths(once, branches).join(once.select("tree", "message", "role", "text"), ["tree", "message"]).groupBy("tree", "branch")
             .agg(F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns")).select("tree.id", "branch", "turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in row], learned) for row in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([x[0] for x in made], pa.string()),
                                              pa.array([x[1] for x in made], pa.list_(pa.int32()))], names=["tree", "branch", "formatted", "loss_spans"])

    kind = messages.schema["tree"].dataType.simpleString()
    return turns.mapInArrow(write, f"tree {kind}, branch int, formatted string, loss_spans array<int>")


def threads(turns: DataFrame, thread: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Plain threads as reply trees: each row answers the row before it, in the order of ``turn``.

    Null turns come first; rows with equal turns are ordered by role and text.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    return (turns.select(F.col(f"`{thread}`").alias("tree"), F.col(f"`{turn}`").alias("turn"), F.col(f"`{role}`").alias("role"),
                         F.col(f"`{text}`").alias("text"))
            .withColumn("message", F.row_number().over(order).cast("long"))
            .select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
                    F.lit(0.0).alias("score"), "role", "text"))
