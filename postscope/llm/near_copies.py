"""Near-duplicate detection with circulant MinHash.

A document is the set of its five-word shingles.  Two permutations make all
signature coordinates: the first scatters the shingles over a circle of 2^32
places, the second ranks the places after the circle is turned by one place a
coordinate.  Bands of the signature propose candidates, and the exact Jaccard
similarity of the full sets decides every link.

Groups of copies stay cheap at any size.  Documents with equal sets are one
node.  In a bucket, all are first compared with a few pivots and linked groups
are merged.  Documents of a bucket that are still in different groups are then
compared with each other, unless the shingles that occur in no other such
document are too many for any link or long sketches differ too much; a pair is
made only in the first bucket that it shares.  So no link is lost, and a family
of copies is not expanded into its pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .common import list_column, written
from .hashing import FACTOR, MIX, distinct, rolling, word_hashes

SHINGLE = 5
#: Bands and coordinates a band: a pair at 0.75 is missed once in 12,000.
BANDS, ROWS = 48, 6
#: Four bits of each of the first 256 coordinates are kept, as 16 integers.  A
#: pair at 0.75 differs in 60 of them on average; over 95 has odds of one in ten
#: million, and few pairs below 0.6 stay under it.
PLANES, WORDS, MOST_APART = 4, 4, 95
#: Documents that the pivots leave apart get one bit of each of 2,048 coordinates.
#: A pair at 0.75 differs in 256 on average and over 334 with the same odds of one
#: in ten million; few pairs below 0.67 stay under it.
LONG_WORDS, LONG_MOST_APART = 32, 334

#: Ranks computed at once: few enough to stay in a core's cache.
_BLOCK = 1 << 16
_PIVOTS = 4


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are separated by ASCII white space and A-Z lower-cased.  Fewer than
    five words are one shingle; a null or blank text has none."""
    words = (text or "").encode().lower().split()
    return distinct(rolling(word_hashes(words), min(SHINGLE, len(words))))


def signature(hashes: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The ``size`` coordinates of a set of shingles."""
    place = (hashes ^ (hashes >> np.uint64(32))).astype(np.uint32)[:, None]  # first permutation's circle
    turns = np.arange(size, dtype=np.uint32)
    # The second permutation: each step can be undone, so no two places tie.  It
    # begins with a product, taken here of places and turns before they are added.
    place, turns = place * np.uint32(0x85EBCA6B), turns * np.uint32(0x85EBCA6B)
    lowest = np.full(size, np.iinfo(np.uint32).max, np.uint32)
    step = _BLOCK // size
    for at in range(0, len(place), step):
        rank = place[at : at + step] + turns
        rank ^= rank >> np.uint32(15)
        rank *= np.uint32(0xC2B2AE35)
        rank ^= rank >> np.uint32(16)
        np.minimum(lowest, rank.min(axis=0), out=lowest)
    return lowest


def _band_keys(coordinates: np.ndarray) -> np.ndarray:
    """The bucket keys of signatures, one row each."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = (keys * FACTOR + coordinates[:, row::ROWS]) * MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _sketches(coordinates: np.ndarray) -> np.ndarray:
    planes = [coordinates[:, : 64 * WORDS] >> np.uint32(k) & np.uint32(1) for k in range(PLANES)]
    return np.hstack([np.packbits(plane.astype(bool), axis=1) for plane in planes]).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in batch.column(1).to_pylist():
            found = shingles(text)
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            if len(found):
                signatures.append(signature(found))
        coordinates = np.array(signatures, np.uint32).reshape(-1, BANDS * ROWS)
        some = np.array(sizes) > 0  # a document without words has no signature
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                list_column(_band_keys(coordinates).ravel(), BANDS * some),
                list_column(_sketches(coordinates).ravel(), PLANES * WORDS * some),
            ],
            ["doc_id", "n_shingles", "digest", "bands", "sketch"],
        )


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in enumerate(batch.column(1).to_pylist()):
            found = shingles(text).view(np.int64)
            ids = batch.column(0).take(pa.array(np.full(len(found), row)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found)], ["id", "shingle"])


def _long_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [signature(shingles(text), 64 * LONG_WORDS) & 1 for text in batch.column(1).to_pylist()]
        packed = [np.packbits(b.astype(bool)).view(np.int64) for b in bits]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.list_(pa.int64()))], ["id", "long_sketch"])


def _common_shingles(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """``nodes`` with ``n_common``: how many of a node's shingles another node has.

    All shingles of an id that several rows share count as common."""
    texts = docs.join(nodes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    repeated = texts.groupBy(F.col("doc_id").alias("id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    alone = (
        texts.mapInArrow(_list_shingles, "id long, shingle long")
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"))
        .where("n = 1")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("alone"))
        .join(repeated, "id", "left_anti")
    )
    return nodes.join(alone, "id", "left").withColumn("n_common", F.col("n_shingles") - F.coalesce("alone", F.lit(0))).drop("alone")


def _similar(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pivot = None, None
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if b != last:
                    last, pivot = b, shingles(b)
                other = shingles(a)
                shared = len(np.intersect1d(other, pivot, assume_unique=True))
                keep.append(100 * shared >= percent * (len(other) + len(pivot) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return verify


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose full shingle sets are similar enough."""
    first = texts.select(F.col("doc_id").alias("src"), F.col("text").alias("first"))
    second = texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("second"))
    both = pairs.join(first, "src").join(second, "dst").select("src", "dst", "first", "second")
    return both.mapInArrow(_similar(percent), "src long, dst long")


def _may_match(percent: int) -> Column:
    """Whether the sizes and sketches of a node and another allow a link."""
    a, b = F.col("n_shingles"), F.col("other_n_shingles")
    apart = F.lit(0)
    for word in range(WORDS):
        differ = F.lit(0).cast("long")
        for k in range(word, PLANES * WORDS, WORDS):
            differ = differ.bitwiseOR(F.get("sketch", F.lit(k)).bitwiseXOR(F.get("other_sketch", F.lit(k))))
        apart = apart + F.bit_count(differ)
    most = MOST_APART if percent >= 75 else 64 * WORDS  # the bound holds from 0.75 on
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (apart <= most)


def _may_link(percent: int) -> Column:
    """A closer look than ``_may_match``: two sets share at most what either has
    in common with any other, and their long sketches differ in few bits."""
    share = F.least("n_common", "other_n_common")
    apart = F.lit(0)
    for k in range(LONG_WORDS):
        apart = apart + F.bit_count(F.get("long_sketch", F.lit(k)).bitwiseXOR(F.get("other_long_sketch", F.lit(k))))
    most = LONG_MOST_APART if percent >= 75 else 64 * LONG_WORDS
    return ((100 + percent) * share >= percent * (F.col("n_shingles") + F.col("other_n_shingles"))) & (apart <= most)


def _short(key: Column) -> Column:
    """The upper half of a bucket's key."""
    return F.shiftright(key, 32).cast("int")


def _first_shared() -> Column:
    """Whether ``key`` is the first bucket that a node and another share."""
    return F.get(F.array_intersect("short_keys", "other_short_keys"), F.lit(0)) == _short(F.col("key"))


def _others(nodes: DataFrame) -> DataFrame:
    return nodes.select([F.col(c).alias(c if c == "key" else f"other_{c}") for c in nodes.columns])


def near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The group of near copies of each document.

    ``docs`` has an integer ``doc_id`` and ``text``.  Documents are linked if
    their sets' Jaccard similarity is at least ``percent`` hundredths; linked
    documents form groups.  Returns ``doc_id, n_shingles, component_id,
    kept``: the size of the set, the smallest id of the group, and whether the
    document is the one of its group to keep.

    One row per input row.  A document without words is linked to nothing and
    kept.  A row without an id is kept and has no group.  Rows that share an id
    are one document and are kept or dropped together."""
    described = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _describe, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
        ),
        "signatures",
    )
    usable = described.where("doc_id is not null and n_shingles > 0")
    classes = written(usable.groupBy("digest").agg(F.min("doc_id").alias("id")), "classes")
    # An id with several texts is a node with several sets, linked with whatever any
    # of them is a copy of.
    chosen = usable.join(classes, "digest").where("doc_id = id").dropDuplicates(["id", "digest"])
    nodes = chosen.select("id", "n_shingles", "sketch", "bands")
    node_ids = classes.select(F.col("id").alias("node")).distinct()
    several_texts = usable.groupBy("doc_id").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a < b")
    shared_ids = (
        usable.join(several_texts.select("doc_id"), "doc_id")
        .join(classes, "digest")
        .groupBy("doc_id")
        .agg(F.min("id").alias("dst"), F.collect_set("id").alias("src"))
        .select(F.explode("src").alias("src"), "dst")
        .where("src != dst")
    )
    buckets = written(chosen.select(F.explode("bands").alias("key"), "id"), "buckets")

    # Pivots of a bucket: the document that shares most buckets with others, as
    # the original of a family of copies does, and the smallest id after flipping
    # some of its bits, which differ between bands.
    flip = F.xxhash64(F.pmod("key", F.lit(_PIVOTS))).bitwiseAND(F.lit((1 << 40) - 1))
    several = (
        buckets.groupBy("key")
        .agg(F.min(F.col("id").bitwiseXOR(flip)).alias("any"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("key", F.col("any").bitwiseXOR(flip).alias("any"), "n")
    )
    shared = written(buckets.join(several, "key"), "shared")
    # Only documents that share a bucket are looked at again: their texts are picked
    # out once, and no later step moves the others.
    met = shared.select(F.col("id").alias("doc_id")).distinct()
    texts = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(met, "doc_id", "left_semi"), "texts")
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    central = (
        shared.join(company, "id").groupBy("key").agg(F.max(F.struct("company", "id")).alias("most"))
    ).select("key", F.col("most.id").alias("central"))
    pivots = shared.join(central, "key").select("id", F.explode(F.array("any", "central")).alias("other_id"))
    tried = written(
        pivots.where("id != other_id")
        .distinct()
        .join(nodes, "id")
        .join(_others(nodes), "other_id")
        .where(_may_match(percent))
        .select(F.greatest("id", "other_id").alias("src"), F.least("id", "other_id").alias("dst"))
        .distinct(),
        "tried",
    )
    candidates = tried.select(F.col("src").alias("doc_id")).union(tried.select("dst")).distinct()
    compared = texts.join(candidates, "doc_id", "left_semi")
    links = written(_links(tried, compared, percent).unionByName(shared_ids), "links")
    groups = written(connected_components(node_ids, links), "groups")

    # What the pivots left apart: pairs of a bucket that are in different groups.
    placed = shared.join(groups.withColumnRenamed("node", "id"), "id").select("key", "id", "component")
    mixed = placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    apart = written(placed.join(mixed.select("key"), "key"), "apart")
    linkable = written(
        _common_shingles(nodes.join(apart.select("id").distinct(), "id"), texts)
        .where(100 * F.col("n_common") >= percent * F.col("n_shingles"))
        .withColumn("short_keys", F.transform("bands", _short))
        .drop("sketch", "bands"),
        "linkable",
    )
    sketched = texts.join(linkable.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sketches = sketched.mapInArrow(_long_sketch, "id long, long_sketch array<long>")
    apart = written(apart.join(linkable.join(sketches, "id"), "id"), "apart")
    rest = written(
        apart.join(_others(apart), "key")
        .where((F.col("id") > F.col("other_id")) & (F.col("component") != F.col("other_component")))
        .where(_may_link(percent) & _first_shared())
        .select(F.col("id").alias("src"), F.col("other_id").alias("dst"))
        .distinct()
        .join(tried, ["src", "dst"], "left_anti"),
        "rest",
    )
    more = written(_links(rest, texts, percent), "links")
    if not more.isEmpty():
        merged = more.union(groups.select("node", "component"))
        groups = connected_components(node_ids, merged)
    member = classes.join(groups, F.col("id") == F.col("node")).select("digest", "component")
    return (
        described.join(member, "digest", "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )
