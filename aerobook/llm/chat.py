"""Chat formatting: rebuild conversations from their event logs and render them for training.

A log holds one event per row. ``message`` begins or replaces a turn, ``delta`` adds to it, ``edit``
replaces its text, and ``regenerate`` discards a turn and all later ones so far. Every turn is
rendered as ``<s>role``, a line break, the text and ``</s>``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerobook.llm.common import arrow_schema

# Control strings of common chat templates. In a text, a backslash after the first character makes
# one harmless; one that already has backslashes gets one more, so that escaping can be undone.
CONTROL = r"([<\[])(\\*)(/?s>|/?INST\]|/?SYS>|\|)"


def escape(text):
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text):
    return F.regexp_replace(text, CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of each conversation from (conv_id, seq, turn, kind, role, text).

    Returns conv_id, turn, role and text. A null text adds nothing; a turn left without a message,
    edit or delta is absent; events with equal seq apply in the order of turn, kind and text. An
    unknown kind or a null seq, turn or kind takes no part.
    """
    later = Window.partitionBy("conv_id").orderBy(*(F.col(c).desc() for c in ("seq", "turn", "kind", "text")))
    own = Window.partitionBy("conv_id", "turn").orderBy("seq", "kind", "text")
    live = (events.where("seq IS NOT NULL AND turn IS NOT NULL AND kind IN ('message', 'delta', 'edit', 'regenerate')")
            .withColumn("cut", F.min(F.when(F.col("kind") == "regenerate", F.col("turn")))
                        .over(later.rowsBetween(Window.unboundedPreceding, 0)))
            .where("kind <> 'regenerate' AND (cut IS NULL OR turn < cut)")
            .withColumn("place", F.row_number().over(own)))
    part = F.struct("place", F.coalesce("text", F.lit("")).alias("text"), "kind")
    turns = live.groupBy("conv_id", "turn").agg(
        F.array_sort(F.collect_list(part)).alias("parts"), F.max_by("role", F.when(F.col("role").isNotNull(), F.col("place"))).alias("role"),
        F.coalesce(F.max(F.when(F.col("kind") != "delta", F.col("place"))), F.lit(0)).alias("base"))
    text = F.expr("concat_ws('', transform(filter(parts, x -> x.place >= base), x -> x.text))")
    return turns.select("conv_id", "turn", "role", text.alias("text"))


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One piece per message; a conversation's training text is its pieces in order of turn.

    ``loss_begin`` and ``loss_length`` (code points) tell which part of the piece a model learns to
    write: the text of ``learned_role``. A null text or role is an empty one; a role is one line.
    """
    head = F.concat(F.lit("<s>"), F.translate(F.coalesce(escape("role"), F.lit("")), "\r\n", "  "), F.lit("\n"))
    body = F.coalesce(escape("text"), F.lit(""))
    learned = F.coalesce(F.col("role") == learned_role, F.lit(False))
    return messages.select("conv_id", "turn", F.concat(head, body, F.lit("</s>")).alias("piece"),
                           F.length(head).alias("loss_begin"), F.when(learned, F.length(body)).otherwise(0).alias("loss_length"))


def parse(pieces: DataFrame) -> DataFrame:
    """Read messages back from rendered pieces, with the text under the loss mask."""
    inner = F.expr("substring(piece, 4, length(piece) - 7)")
    return pieces.select(
        "conv_id", "turn", F.length("piece").alias("n_chars"),
        unescape(F.substring_index(inner, "\n", 1)).alias("role"),
        unescape(F.expr("substring(piece, loss_begin + 1, length(piece) - loss_begin - 4)")).alias("text"),
        unescape(F.expr("substring(piece, loss_begin + 1, loss_length)")).alias("learned"))


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the learned text, read from rendered pieces.

    The pieces stream through sorted partitions, so a conversation of any length takes little memory.
    """
    kind = pieces.schema["conv_id"].dataType.simpleString()
    ddl = (f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")
    schema = arrow_schema(pieces.sparkSession, ddl)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None  # (conversation, turns, hash, learned characters, hash, characters)
        row = lambda x: [x[0], x[1], x[2].hexdigest(), x[3], x[4].hexdigest(), x[5]]
        for batch in batches:
            done = []
            for conv, role, text, learned, size in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current[0] != conv:
                    if current:
                        done.append(row(current))
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += size
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*done), schema)], schema=schema)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row(current), schema)], schema=schema)

    return (parse(pieces).repartition("conv_id").sortWithinPartitions("conv_id", "turn")
            .select("conv_id", "role", "text", "learned", "n_chars").mapInArrow(digest, ddl))


def messages_as_events(messages: DataFrame) -> DataFrame:
    """A table of finished messages (conv_id, turn, role, text) as an event log.

    Rows that repeat a turn stay messages of their own, in the order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (messages.withColumn("seq", F.row_number().over(order))
            .select("conv_id", "seq", F.col("seq").alias("turn"), F.lit("message").alias("kind"), "role", "text"))
