"""Substring deduplication: remove passages that occur earlier in the corpus.

Every window of words belongs to the run of words inside it with the smallest
hash, its anchor.  Equal windows have equal anchors, so sending passages to
shards by their anchors brings all copies together however the corpus is
split.  A passage that recurs unchanged keeps one representative; where
versions of a passage differ, the representatives form an FM-index for each
shard, and backward search finds the windows that an earlier one holds.

A phrase that stands in a large share of all documents, with other words around
it each time, has more versions than one shard can hold.  The windows of such
versions are grouped by their contents instead, which spreads them evenly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import briefly_written, same, written
from .fm_index import FMIndex
from .hashing import FACTOR, MIX, rolling, word_hashes

WINDOW = 20
#: Words of an anchor: shorter runs recur by chance, and more so in a larger corpus.
_RUN = 8
#: The most versions of a passage that one shard indexes.
_INDEXED = 1000
_CUTS = "doc_id long, version long, start int, end int"


def _segments(hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring windows with one anchor: the anchor's hash, a digest of all
    their words, the first window and the number of windows."""
    runs, windows = rolling(hashes, _RUN), rolling(hashes, WINDOW)
    at = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - _RUN + 1).argmin(axis=1) + np.arange(len(windows))
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    count = np.diff(np.append(first, len(windows)))
    # The first and the last window together cover every word in between.
    digest = ((windows[first] * FACTOR) ^ windows[first + count - 1]) * MIX + count.astype(np.uint64)
    return runs[at[first]].view(np.int64), digest.view(np.int64), first.astype(np.int32), count.astype(np.int32)


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(batch.column(2).to_pylist()):
            hashes = word_hashes((text or "").encode().split())
            if len(hashes) >= WINDOW:
                found.append(_segments(hashes))
                rows.append(np.full(len(found[-1][0]), row))
        if found:
            at = pa.array(np.concatenate(rows))
            columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), *columns],
                ["doc_id", "version", "anchor", "digest", "start", "count"],
            )


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, anchors, starts, words = [], [], [], []
        for row, (text, wanted) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)):
            hashes = word_hashes((text or "").encode().split())
            for segment in wanted:
                rows.append(row)
                anchors.append(segment["anchor"])
                starts.append(segment["start"])
                words.append(hashes[segment["start"] :][: segment["count"] + WINDOW - 1].tobytes())
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(at),
                batch.column(1).take(at),
                pa.array(anchors, pa.int64()),
                pa.array(starts, pa.int32()),
                pa.array(words, pa.binary()),
            ],
            ["doc_id", "version", "anchor", "start", "words"],
        )


def _read_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, anchors, starts, windows = [], [], [], []
        for row, (text, wanted) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)):
            found = rolling(word_hashes((text or "").encode().split()), WINDOW).view(np.int64)
            for segment in wanted:
                at = np.arange(segment["start"], segment["start"] + segment["count"], dtype=np.int32)
                rows.append(np.full(len(at), row))
                anchors.append(np.full(len(at), segment["anchor"]))
                starts.append(at)
                windows.append(found[at])
        if rows:
            at = pa.array(np.concatenate(rows))
            columns = [pa.array(np.concatenate(c)) for c in (anchors, starts, windows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), *columns],
                ["doc_id", "version", "anchor", "start", "window"],
            )


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index a shard's segments and report windows that an earlier one holds."""
    shard = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
    if shard is None:
        return
    # Rows equal in id and text bring the same segments: one of each is enough.
    keys = [shard.column(c).to_numpy() for c in ("anchor", "start", "version")]
    new = np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)])
    shard = shard.filter(pa.array(new))
    words = [np.frombuffer(w, np.uint64) for w in shard.column("words").to_pylist()]
    sizes = np.array([len(w) for w in words])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    symbols = np.unique(np.concatenate(words), return_inverse=True)[1] + 1
    text = np.zeros(int((sizes + 1).sum()), np.int64)  # 0 ends each segment
    inside = np.ones(len(text), bool)
    inside[begins + sizes] = False
    text[inside] = symbols
    counts = sizes - WINDOW + 1
    owner = np.repeat(np.arange(len(words)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = begins[owner] + offset
    _, earliest = FMIndex(text).matching(place + WINDOW, WINDOW)
    found = (earliest >= 0) & (earliest < place)
    owner, start = pa.array(owner[found]), offset[found].astype(np.int32)
    start = start + shard.column("start").take(owner).to_numpy().astype(np.int32)
    yield from pa.table(
        {
            "doc_id": shard.column("doc_id").take(owner),
            "version": shard.column("version").take(owner),
            "start": start,
            "end": start + np.int32(WINDOW),
        }
    ).to_batches()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_words, n_removed = [], [], []
        for text, cuts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            words = (text or "").encode().split()
            change = np.zeros(len(words) + 1, np.int64)
            if cuts:
                np.add.at(change, [c["start"] for c in cuts], 1)
                np.add.at(change, [c["end"] for c in cuts], -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            texts.append(b" ".join([words[k] for k in kept] if cuts else words).decode())
            n_words.append(len(words))
            n_removed.append(len(words) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            ["doc_id", "text", "n_words", "n_removed"],
        )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove all words inside a window of 20 words that also starts earlier.

    ``docs`` has an integer ``doc_id`` and ``text``; earlier means a smaller id
    or an earlier start in the same document.  Returns ``doc_id, text, n_words,
    n_removed``: the words that stay, joined by single spaces, and the counts
    before and of the removal.  Words are compared as they are.

    One row per input row.  Null, blank and short texts lose nothing.  Rows
    equal in id and text are one document; rows that share only the id are
    ordered by a hash of their texts; rows without an id come first."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"), "text"
    )
    found = docs.mapInArrow(_find_segments, "doc_id long, version long, anchor long, digest long, start int, count int")
    with briefly_written(found, "segments") as every:
        # An anchor that occurs once has no copies; most do.
        often = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
        segments = written(every.join(often, "anchor"), "repeated")
    place = F.struct("doc_id", "version", "start", "count")
    # One representative for each content, the earliest.
    first = written(
        segments.groupBy("anchor", "digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")), "first"
    )
    copies = (
        segments.join(first.where("n > 1").select("anchor", "digest", "first"), ["anchor", "digest"])
        .where(place != F.col("first"))
        .select("doc_id", "version", "start", (F.col("start") + F.col("count") + (WINDOW - 1)).alias("end"))
    )
    several = written(
        first.groupBy("anchor").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1"), "several"
    )
    here = same(F.col("doc_id"), F.col("d")) & (F.col("version") == F.col("v"))

    def wanted(anchors: DataFrame) -> DataFrame:
        return (
            first.join(anchors.select("anchor"), "anchor")
            .groupBy(F.col("first.doc_id").alias("d"), F.col("first.version").alias("v"))
            .agg(F.collect_list(F.struct("anchor", "first.start", "first.count")).alias("wanted"))
        )

    def texts(wanted: DataFrame) -> DataFrame:
        return docs.join(wanted, here).select("doc_id", "version", "text", "wanted")

    versions = texts(wanted(several.where(F.col("versions") <= _INDEXED))).mapInArrow(
        _read_words, "doc_id long, version long, anchor long, start int, words binary"
    )
    # Few anchors are crowded: written, their small size is known and saves shuffles.
    crowded = written(several.where(F.col("versions") > _INDEXED), "crowded")
    # Dealt out before their two uses, the windows are read once, and from the same
    # shuffled texts as the versions and the final cut.
    windows = (
        texts(written(wanted(crowded), "crowded-texts"))
        .mapInArrow(_read_windows, "doc_id long, version long, anchor long, start int, window long")
        .repartition(shards, "doc_id", "start")
    )
    spot = F.struct("doc_id", "version", "start")
    earliest = windows.groupBy("anchor", "window").agg(F.min(spot).alias("earliest"), F.count(F.lit(1)).alias("n"))
    recurring = (
        windows.join(earliest.where("n > 1"), ["anchor", "window"])
        .where(spot != F.col("earliest"))
        .select("doc_id", "version", "start", (F.col("start") + WINDOW).alias("end"))
    )
    overlaps = (
        versions.repartition(shards, "anchor").sortWithinPartitions("doc_id", "version", "start", "anchor").mapInArrow(_search, _CUTS)
    )
    cuts = (
        copies.unionByName(overlaps)
        .unionByName(recurring)
        .groupBy(F.col("doc_id").alias("d"), F.col("version").alias("v"))
        .agg(F.collect_set(F.struct("start", "end")).alias("cuts"))
    )
    return (
        docs.join(cuts, here, "left")
        .select("doc_id", "text", "cuts")
        .mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long")
    )
