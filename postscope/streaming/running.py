"""Running reports over a stream of captured posts.

Posts arrive as an append-only stream (any streaming DataFrame with the posts
schema; ``posts_stream`` reads a folder of Parquet drops).  Each report is a
Structured Streaming aggregation whose state lives in the checkpoint, so a
restart resumes from the last committed micro-batch without double counting.

Results are kept as small snapshot tables, one per micro-batch, under
``<out>/batch_id=N``.  A micro-batch that is replayed after a failure
overwrites its own snapshot, so writes are idempotent; readers take the
newest snapshot.

Top-k reports are maintained incrementally.  Counts in an append-only stream
only grow, so a key that was outside the previous top k and did not change in
this micro-batch cannot enter it: the new top k is the top k of the previous
snapshot and of the keys this micro-batch updated.  Each micro-batch therefore
touches only the keys it updated plus k rows, never the whole state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions import dates
from ..functions.emoji import emoji_display, emoji_keys
from ..functions.text import mentions
from ..operators.ranking import leader, top_k
from ..sources.posts import POSTS_SCHEMA


def posts_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Posts arriving as Parquet files under ``path``, oldest file first."""
    return (
        spark.readStream.schema(POSTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


# Snapshot tables -------------------------------------------------------------

# Conditions Spark raises when a snapshot folder does not exist yet or holds
# no files.
_NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def write_snapshot(df: DataFrame, out: str, batch_id: int) -> None:
    """Write ``df`` as the snapshot of micro-batch ``batch_id`` (idempotent)."""
    df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")


def read_snapshot(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The newest snapshot under ``out`` (older than ``before`` if given), or
    None when there is none yet."""
    try:
        snaps = spark.read.parquet(out)
    except AnalysisException as err:
        if err.getCondition() in _NOTHING_WRITTEN:
            return None
        raise
    if before is not None:
        snaps = snaps.where(F.col("batch_id") < before)
    newest = snaps.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return snaps.where(F.col("batch_id") == newest).drop("batch_id")


def current(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The newest snapshot under ``out``; no rows when none holds any."""
    snap = read_snapshot(spark, out)
    return spark.createDataFrame([], schema) if snap is None else snap


class Snapshots:
    """The snapshot table of one running report.

    Remembers the last micro-batch it wrote, so the next micro-batch reads
    that snapshot directly; after a restart (or a replayed micro-batch) it
    falls back to finding the newest older snapshot in the folder."""

    def __init__(self, out: str):
        self.out = out
        self.last: int | None = None
        self.schema: StructType | None = None

    def previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if self.last is not None and self.last < batch_id:
            return spark.read.schema(self.schema).parquet(f"{self.out}/batch_id={self.last}")
        return read_snapshot(spark, self.out, before=batch_id)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        write_snapshot(df, self.out, batch_id)
        self.last, self.schema = batch_id, df.schema
        return df.sparkSession.read.schema(df.schema).parquet(f"{self.out}/batch_id={batch_id}")


def _latest(prev: DataFrame | None, updates: DataFrame, key: str, count: str) -> DataFrame:
    """The latest count of each key of ``prev`` and ``updates``: counts only grow, so
    it is the largest.

    ``updates`` is read once.  Spark doesn't find its stored rows where a plan reads
    it a second time, and would run the stateful stage again."""
    if prev is None:
        return updates
    return updates.unionByName(prev).groupBy(key).agg(F.max(count).alias(count))


def _start(
    agg: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None,
    name: str | None,
) -> StreamingQuery:
    def once(updates: DataFrame, batch_id: int) -> None:
        # The stateful stage runs once, however often a report reads its updates.
        updates = updates.persist()
        try:
            handle(updates, batch_id)
        finally:
            updates.unpersist()

    writer = agg.writeStream.outputMode("update").foreachBatch(once).option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# Running top-k ---------------------------------------------------------------

def _start_running_top_k(
    counts: DataFrame,
    key: str,
    count: str,
    out: str,
    checkpoint: str,
    k: int,
    trigger: dict | None,
    name: str | None,
) -> StreamingQuery:
    order = [F.desc(count), F.asc(key)]
    snapshots = Snapshots(out)

    def handle(updates: DataFrame, batch_id: int) -> None:
        prev = snapshots.previous(updates.sparkSession, batch_id)
        top = top_k(updates.select(key, count), k, order)
        if prev is not None:
            # An older count of an updated key is no more than its new one, which the
            # top of the updates holds or leaves behind k others.
            top = top_k(_latest(prev, top, key, count), k, order)
        snapshots.write(top, batch_id)

    return _start(counts, handle, checkpoint, trigger, name)


def start_top_mentions(
    posts: DataFrame, out: str, checkpoint: str, k: int = 10, trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keep the ``k`` most mentioned handles of the stream in ``out``."""
    counts = (
        posts.select(F.explode(mentions("content")).alias("username"))
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    return _start_running_top_k(counts, "username", "mentions", out, checkpoint, k, trigger, name)


def start_top_emojis(
    posts: DataFrame, out: str, checkpoint: str, k: int = 10, trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keep the ``k`` most used emoji keys of the stream in ``out``."""
    counts = (
        posts.select(F.explode(emoji_keys("content")).alias("emoji_key"))
        .groupBy("emoji_key")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return _start_running_top_k(
        counts, "emoji_key", "occurrences", out, checkpoint, k, trigger, name
    )


def read_top_mentions(spark: SparkSession, out: str) -> DataFrame:
    snap = current(spark, out, "username string, mentions bigint")
    return snap.orderBy(F.desc("mentions"), F.asc("username"))


def read_top_emojis(spark: SparkSession, out: str) -> DataFrame:
    snap = current(spark, out, "emoji_key string, occurrences bigint")
    ordered = snap.orderBy(F.desc("occurrences"), F.asc("emoji_key"))
    return ordered.select(emoji_display("emoji_key").alias("emoji"), "occurrences")


# Running posts per day -------------------------------------------------------

def start_posts_per_day(
    posts: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keep post counts per written posting day (null days left out)."""
    counts = (
        posts.select(dates.post_day("date").alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("posts"))
    )

    snapshots = Snapshots(out)

    def handle(updates: DataFrame, batch_id: int) -> None:
        prev = snapshots.previous(updates.sparkSession, batch_id)
        snapshots.write(_latest(prev, updates, "day", "posts"), batch_id)

    return _start(counts, handle, checkpoint, trigger, name)


def read_posts_per_day(spark: SparkSession, out: str) -> DataFrame:
    return current(spark, out, "day date, posts bigint")


# Running busiest days with their top authors ---------------------------------

def start_busiest_days_top_author(
    posts: DataFrame, out: str, checkpoint: str, k: int = 10, trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keep the ``k`` busiest days and their most active authors.

    One streaming aggregation, ``rollup(day, username)``, keeps both the
    per-(day, author) counts and the per-day totals in state.  Each
    micro-batch folds its updates into two small snapshots -- day totals and
    the current leader of every day -- and writes the top ``k`` days."""
    counts = (
        posts.select(dates.post_day("date").alias("day"), F.col("user.username").alias("username"))
        .where(F.col("day").isNotNull())
        .rollup("day", "username")
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("level"))
    )
    days_snaps, leader_snaps = Snapshots(f"{out}/days"), Snapshots(f"{out}/leaders")
    top_out = f"{out}/top"

    def handle(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        day_updates = updates.where(F.col("level") == 1).select("day", F.col("n").alias("day_posts"))
        pair_updates = updates.where(F.col("level") == 0).select(
            "day", "username", F.col("n").alias("user_posts")
        )
        day_totals = _latest(days_snaps.previous(spark, batch_id), day_updates, "day", "day_posts")
        prev_leaders = leader_snaps.previous(spark, batch_id)
        candidates = pair_updates if prev_leaders is None else pair_updates.unionByName(prev_leaders)
        leaders = candidates.groupBy("day").agg(leader("user_posts", "username").alias("b")).select(
            "day", F.col("b.key").alias("username"), F.col("b.count").alias("user_posts")
        )
        days = days_snaps.write(day_totals, batch_id)
        best = leader_snaps.write(leaders, batch_id)
        top = top_k(days, k, [F.desc("day_posts"), F.asc("day")])
        write_snapshot(
            best.join(F.broadcast(top), "day").select("day", "username", "day_posts", "user_posts"),
            top_out,
            batch_id,
        )

    return _start(counts, handle, checkpoint, trigger, name)


def read_busiest_days_top_author(spark: SparkSession, out: str) -> DataFrame:
    snap = current(spark, f"{out}/top", "day date, username string, day_posts bigint, user_posts bigint")
    return snap.orderBy(F.desc("day_posts"), F.asc("day"))
