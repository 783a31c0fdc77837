"""Multi-party chats seen by each participant.

One recorded dialogue teaches a model to play every part in it.  For each
participant the dialogue is rendered with that speaker's turns as the
assistant's and all others as named users', and only the assistant's words are
trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import same


def perspectives(turns: DataFrame, speaker: str = "role", narrator: str = "system") -> DataFrame:
    """Render each dialogue once for every participant.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the column ``speaker``.
    Turns of the ``narrator`` instruct all and belong to no participant.
    Returns a row for each turn of each rendering: ``conv_id, assistant`` (who
    plays the assistant), ``turn, role, name, segment`` (the rendered turn),
    ``start, end`` (its characters in the rendering) and ``trained_from``: the
    mask covers the characters from there to ``end``, and is null for turns
    that are only read.  The segments in order of ``start`` are the rendering,
    so a dialogue of any length is never held in one piece.

    A null text is empty.  Turns without a speaker belong to one participant
    named ``unknown``.  Repeated turns are all rendered; equal turn numbers are
    ordered by speaker and text, null ones come first.  Rows without a
    dialogue id form one dialogue."""
    said = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col(speaker).cast("string"), F.lit("unknown")).alias("name"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    parts = said.where(F.col("name") != narrator).select(F.col("conv_id").alias("c"), F.col("name").alias("assistant")).distinct()
    role = (
        F.when(F.col("name") == narrator, "system").when(F.col("name") == F.col("assistant"), "assistant").otherwise("user")
    )
    header = F.concat(
        F.lit("<|im_start|>"), "role", F.when(F.col("role") == "user", F.concat(F.lit(" name="), "name")).otherwise(""), F.lit("\n")
    )
    rows = (
        said.join(parts, same(F.col("conv_id"), F.col("c")))
        .withColumn("role", role)
        .withColumn("header", header)
        .withColumn("segment", F.concat("header", "text", F.lit("<|im_end|>\n")))
        .withColumn("size", F.length("segment").cast("long"))
    )
    order = Window.partitionBy("conv_id", "assistant").orderBy("turn", "name", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn("end", F.sum("size").over(order)).withColumn("start", F.col("end") - F.col("size"))
    return rows.select(
        "conv_id",
        "assistant",
        "turn",
        "role",
        "name",
        "segment",
        "start",
        "end",
        F.when(F.col("role") == "assistant", F.col("start") + F.length("header")).alias("trained_from"),
    )
