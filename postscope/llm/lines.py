"""Line deduplication: drop lines that many documents share.

Navigation bars, cookie notices and licence lines recur across a corpus.
Each document is exploded into normalised lines, the lines are hashed, and
documents are counted per hash; lines whose count reaches the threshold are
dropped everywhere, and each text is put together again from the positions
that stay.  Only hashes and positions are shuffled for the count, summed
inside each task first, so a line that every document holds stays cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import SPACES, same, written

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_docs`` documents.

    ``docs`` has ``doc_id`` and ``text``.  A line's key is the line without
    white space at its ends, A-Z lower-cased; keys of fewer than ``min_chars``
    characters never count.  Returns ``doc_id, text, n_lines, n_dropped``:
    the text of the lines that stay and the counts before and of the drop.

    A null text is one empty line.  Rows equal in id and text count as one
    document and all stay; rows that share an id but not the text, or have no
    id, are documents of their own."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    keys = docs.select(
        "doc_id",
        "version",
        F.posexplode(F.split(F.translate("text", _UPPER, _UPPER.lower()), "\n", -1)).alias("pos", "line"),
    ).withColumn("key", F.btrim("line", F.lit(SPACES)))
    # Two chained 64-bit hashes: no false match even among trillions of lines.
    lines = written(
        keys.where(F.length("key") >= max(min_chars, 1)).select(
            "doc_id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
        ),
        "lines",
    )
    shared = (
        lines.select("h1", "h2", "doc_id", "version")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
        .select("h1", "h2")
    )
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .groupBy(F.col("doc_id").alias("id"), F.col("version").alias("v"))
        .agg(F.collect_set("pos").alias("dropped"))
    )
    every = F.split("text", "\n", -1)
    return (
        docs.join(dropped, same(F.col("doc_id"), F.col("id")) & (F.col("version") == F.col("v")), "left")
        .select(
            "doc_id",
            "text",
            F.size(every).cast("long").alias("n_lines"),
            F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
            every.alias("lines"),
        )
        .select(
            "doc_id",
            F.when(F.size("dropped") == 0, F.col("text"))
            .otherwise(
                F.array_join(
                    F.transform(
                        F.array_except(F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), F.col("dropped")),
                        lambda i: F.get("lines", i),
                    ),
                    "\n",
                )
            )
            .alias("text"),
            "n_lines",
            F.size("dropped").cast("long").alias("n_dropped"),
        )
    )
