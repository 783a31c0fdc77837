"""Benchmark decontamination: find test items inside training documents.

Runs of four words that an item shares with a document are seeds.  Every seed,
however common, joins its documents to its items, and a Smith-Waterman
alignment of the words around the seeds scores the match.  The alignment
forgives changed, missing and added words, so edited and paraphrased copies are
found, and chance runs are not.  Pairs that share little more than a stock
phrase are told apart by a bound on their score, without an alignment.

Tasks look for seeds with a bit table of fixed size, whatever the number of
items; only runs that hit it are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written
from .hashing import rolling, word_hashes

SEED = 4
_TABLE_BITS = 24
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_PUNCTUATION = b".,;:!?\"'()"


def item_words(text: str | None) -> list[bytes]:
    """Words without case (A-Z) and punctuation, which copies often change."""
    return (text or "").encode().translate(_LOWER, _PUNCTUATION).split()


def _runs(batches: Iterator[pa.RecordBatch], table: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """``key, hash, pos, n_words`` of each run of words, or of those in the table."""
    for batch in batches:
        keys, hashes, places, sizes = [], [], [], []
        for row, text in enumerate(batch.column(1).to_pylist()):
            words = item_words(text)
            found = rolling(word_hashes(words), SEED)
            at = np.arange(len(found))
            if table is not None:
                slot = (found >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
                at = np.flatnonzero(table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
            if len(at):
                keys.append(np.full(len(at), row))
                hashes.append(found[at].view(np.int64))
                places.append(at)
                sizes.append(np.full(len(at), len(words)))
        if keys:
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.concatenate(keys))),
                    *[pa.array(np.concatenate(x).astype(np.int64)) for x in (hashes, places, sizes)],
                ],
                ["key", "hash", "pos", "n_words"],
            )


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """The best local alignment's score over the item's length: a matching
    word gives 1, a changed, missing or added one takes 1."""
    if not len(item) or not len(passage):
        return 0.0
    steps, best = np.arange(1, len(passage) + 1), 0
    row = np.zeros(len(passage) + 1, np.int64)
    for word in item:
        step = np.maximum(np.where(passage == word, 1, -1) + row[:-1], row[1:] - 1)
        step = np.maximum(step, 0)
        # Added words: the best of all cells to the left, less one for each step.
        row[1:] = np.maximum.accumulate(step + steps) - steps
        best = max(best, int(row.max()))
    return best / len(item)


def most_possible(item: np.ndarray, passage: np.ndarray) -> float:
    """A bound that ``alignment`` never exceeds, from shared pairs of words: each
    stretch of matches after the first takes a word's score for the edit before it."""
    return (1 + np.isin(rolling(item, 2), rolling(passage, 2)).sum()) / max(len(item), 1)


def _score(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        last, passage_words, scores = None, None, []
        for text, item, start, end in zip(*[batch.column(k).to_pylist() for k in range(2, 6)], strict=True):
            if text != last:
                last, passage_words = text, word_hashes(item_words(text))
            item_hashes, passage = word_hashes(item_words(item)), passage_words[max(start, 0) : max(end, 0)]
            scores.append(alignment(item_hashes, passage) if most_possible(item_hashes, passage) >= least else None)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores, pa.float64())], ["doc_id", "item_id", "score"])


def contaminated(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that hold a test item: ``doc_id, item_id, score``.

    ``docs`` has an integer ``doc_id`` and ``text``, ``items`` an integer
    ``item_id`` and ``text``.  ``score`` is 1 for an exact copy and must reach
    ``least``.  One row for each document and item that match, so clean
    documents do not appear.  Null texts and items of fewer than four words
    match nothing; rows without an id are skipped; rows that share an id count
    as one document."""
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    schema = "key long, hash long, pos long, n_words long"
    seeds = written(items.mapInArrow(lambda batches: _runs(batches, None), schema), "seeds")

    def to_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - _TABLE_BITS)
            yield pa.RecordBatch.from_arrays([pa.array((slot >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (slot & np.uint64(63))).view(np.int64))], ["word", "bits"])

    # At most 2^18 rows of 64 bits, however many items there are.
    rows = seeds.select("hash").mapInArrow(to_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits")).collect()
    words = np.zeros(1 << (_TABLE_BITS - 6), "<i8")
    for word, bits in rows:
        words[word] = bits
    table = spark.sparkContext.broadcast(words.view(np.uint8))
    runs = written(docs.mapInArrow(lambda batches: _runs(batches, table.value), schema), "runs")
    start = F.col("at") - F.col("pos")
    regions = (
        runs.select(F.col("key").alias("doc_id"), "hash", F.col("pos").alias("at"))
        .join(seeds, "hash")
        .groupBy("doc_id", F.col("key").alias("item_id"), F.floor(start / F.col("n_words")).alias("part"))
        .agg(
            F.min(start - F.col("n_words") / 2).cast("long").alias("start"),
            F.max(start + F.col("n_words") * 1.5).cast("long").alias("end"),
        )
    )
    regions = written(regions, "regions")
    texts = docs.join(regions.select("doc_id").distinct(), "doc_id", "left_semi")
    aligned = (
        regions.join(items.withColumnRenamed("text", "item"), "item_id")
        .join(texts, "doc_id")
        .select("doc_id", "item_id", "text", "item", "start", "end")
        .mapInArrow(lambda batches: _score(batches, least), "doc_id long, item_id long, score double")
    )
    return aligned.groupBy("doc_id", "item_id").agg(F.max("score").alias("score")).where(F.col("score") >= least)
