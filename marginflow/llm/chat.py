"""Rebuild chat messages from their event log and render them as training text.

Events of a message are folded in order of their sequence numbers: streamed
deltas extend it, an edit replaces it, a regeneration throws away what was
generated and starts anew.  A conversation is rendered as one segment per turn,
so that none, however long, has to fit in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Events that replace what the message held before; any other event adds its text to it.
RESETS = ("start", "edit", "regenerate")
OPEN, CLOSE = "<turn>", "</turn>"
#: The parts of a segment: the role, then the text; the loss covers the text of the roles in ``LEARNED``.
segment_parts = re.compile(r"<turn>([^\n]*)\n(.*)</turn>", re.DOTALL).fullmatch
LEARNED = ("assistant",)


def escaped(text: Column) -> Column:
    """Texts with a tilde more in everything that looks like a turn mark, so that none closes a turn."""
    return F.regexp_replace(text, "<(/?)(~*)turn>", "<$1~$2turn>")


def unescaped(text: str) -> str:
    return re.sub("<(/?)~(~*)turn>", r"<\1\2turn>", text)


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages (conv_id, turn, message, role, text) of ``events`` (those keys, seq, kind, role, text).

    ``message`` tells apart messages of one turn number.  Null texts are empty.  The role is that of the latest event that
    names one.  Events with equal sequence numbers are taken in order of kind, then text.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    folded = F.aggregate(
        F.sort_array(F.collect_list(event)), F.struct(F.lit("").alias("text"), F.lit(None).cast("string").alias("role")),
        lambda message, e: F.struct(
            F.when(e["kind"].isin(*RESETS), e["text"]).otherwise(F.concat(message["text"], e["text"])).alias("text"),
            F.coalesce(e["role"], message["role"]).alias("role")))
    return (events.groupBy("conv_id", "turn", "message").agg(folded.alias("final"))
            .select("conv_id", "turn", "message", F.coalesce("final.role", F.lit("")).alias("role"), F.col("final.text").alias("text")))


def render_turns(messages: DataFrame) -> DataFrame:
    """Each message as a ``segment`` of its conversation's text; segments follow each other by turn, then message."""
    role = F.url_encode(F.col("role"))
    segment = F.concat(F.lit(OPEN), role, F.lit("\n"), escaped(F.col("text")), F.lit(CLOSE))
    return messages.select("conv_id", "turn", "message", segment.alias("segment"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the rendered ``turns`` say when read back, per conversation: sizes and digests of all turns and of the loss text.

    Each task streams through its conversations in order and holds one turn at a time.  A null conv_id or turn is a value
    of its own and comes first.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def close() -> None:
            if current:
                done.append([*current[:2], current[2].hexdigest(), current[3], current[4].hexdigest(), current[5]])

        for batch in batches:
            for conv_id, segment in zip(batch.column("conv_id").to_pylist(), batch.column("segment").to_pylist(), strict=True):
                if not current or current[0] != conv_id:
                    close()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = segment_parts(segment).groups()
                role, text = unquote_plus(role), unescaped(text)
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                if role in LEARNED:
                    current[3] += len(text)
                    current[4].update(text.encode())
                current[5] += len(segment)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
                done = []
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)

    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "message")
    return ordered.select(F.col("conv_id").cast("long"), "segment").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
