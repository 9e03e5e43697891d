"""Chat examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only that reply is trained on.  A turn is written as
``[ROLE role]text[END]``; a backslash in front of ``[`` and of ``\\`` keeps control
strings inside texts from being read as marks, and is taken out again on reading.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
END = "[END]"
#: Characters of examples that a task holds before passing them on.
BATCH_CHARS = 1 << 22
_TURN = re.compile(r"\[ROLE ((?:[^\\\]]|\\.)*)\]((?:[^\\\[]|\\.)*)\[END\]", re.DOTALL)
_EXAMPLES = "conv_id long, example int, context string, target string"


def escape(text: str) -> str:
    return re.sub(r"([\\\[\]])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def chat_examples(turns: DataFrame) -> DataFrame:
    """conv_id, example (from 0), context and target for every assistant turn.

    ``context`` ends with the mark that opens the reply; ``target`` is the reply
    with its closing mark.  Turns after the last reply form a last example with
    a null target, so no turn is lost.  Turns are taken by number (null last),
    then role and text; repeated rows are repeated turns.  Null roles and texts
    count as empty; rows without conv_id form one conversation.

    Conversations are sorted by Spark and streamed: a task holds the text of one
    conversation and one batch of examples.  The rows of a conversation stay
    next to each other and in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        current, parts, number, trailing = object(), [], 0, False

        def flush() -> pa.RecordBatch:
            nonlocal rows, held
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.string())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            rows, held = [], 0
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "example", "context", "target"])

        for batch in batches:
            for conversation, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conversation != current:
                    if trailing:
                        rows.append((current, number, "".join(parts), None))
                    current, parts, number = conversation, [], 0
                opening, body = f"[ROLE {escape(role)}]", escape(text) + END
                parts.append(opening)
                trailing = role != TRAINED_ROLE
                if not trailing:
                    parts = ["".join(parts)]
                    rows.append((conversation, number, parts[0], body))
                    held += len(parts[0]) + len(body)
                    number += 1
                parts.append(body)
                if held > BATCH_CHARS:
                    yield flush()
        if trailing:
            rows.append((current, number, "".join(parts), None))
        if rows:
            yield flush()

    order = [F.col("conv_id"), F.col("turn").isNull(), F.col("turn"), F.col("role"), F.col("text")]
    return (
        turns.select(
            F.col("conv_id").cast("long"),
            "turn",
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions(*order)
        .select("conv_id", "role", "text")
        .mapInArrow(run, _EXAMPLES)
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation what its examples hold, with the marks taken out.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed per
    turn), loss_chars and loss_sha256 (all trained text in order) and
    formatted_chars.  Takes the rows as ``chat_examples`` returns them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        last, trained, loss_chars, formatted = None, hashlib.sha256(), 0, 0

        def summary() -> tuple:
            turns = parse_turns(last[1])
            told = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
            return last[0], len(turns), told, loss_chars, trained.hexdigest(), formatted

        for batch in batches:
            out = []
            for conversation, number, context, target in zip(*(c.to_pylist() for c in batch.columns)):
                if number == 0:
                    if last:
                        out.append(summary())
                    trained, loss_chars, formatted = hashlib.sha256(), 0, 0
                if target is not None:
                    reply = unescape(target.removesuffix(END))
                    trained.update(reply.encode())
                    loss_chars += len(reply)
                last = (conversation, context + (target or ""))
                formatted += len(last[1])
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(summary(), kinds)], names=names)

    return examples.mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
