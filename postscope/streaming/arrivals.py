"""Streams that pass posts on: first arrivals, watermarked day counts, drops.

* ``start_first_arrivals`` emits each post id once, from its first capture;
  within one micro-batch that is the one with the smallest ``scraped_at``.
* ``start_posts_per_utc_day`` counts posts per UTC posting day, closing each
  day once the watermark (latest posting time seen minus the lateness
  allowance) passes its end; captures for closed days are dropped.
* ``start_ingest_drops`` loads newly delivered JSON Lines files, one row per
  line with its file and line number, into a posts table and a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import dates
from ..plans.drops import POST_FIELDS
from ..sources.jsonl import parse_post_lines, quarantine_reason

FIRST_ARRIVAL_COLUMNS = "id bigint, scraped_at timestamp, username string, date string, content string, like_count bigint"


def first_captures(posts: DataFrame) -> DataFrame:
    """Each id's earliest capture; one without a time comes last."""
    capture = F.struct(
        F.col("scraped_at").isNull(), "scraped_at", F.col("user.username").alias("username"), "date", "content", "like_count"
    )
    return posts.groupBy("id").agg(F.min(capture).alias("first")).select(
        "id", "first.scraped_at", "first.username", "first.date", "first.content", "first.like_count"
    )


def start_first_arrivals(
    posts: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each post id's first capture to the table ``out``.

    Each micro-batch writes its own ``batch_id`` partition, replaced if it is
    replayed.  Ids that an earlier partition holds are left out: only the id
    column of the table is read for that, and it meets the micro-batch's ids
    before anything is shuffled when those are few."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = first_captures(batch).persist()
        new = first
        if batch_id > 0:
            ids = first.select(F.col("id").alias("arrived"))
            earlier = _written_arrivals(batch.sparkSession, out).where(F.col("batch_id") < batch_id)
            known = earlier.select(F.col("id").alias("known")).join(
                ids, F.col("known").eqNullSafe(F.col("arrived")), "left_semi"
            )
            new = first.join(known, F.col("id").eqNullSafe(F.col("known")), "left_anti")
        new.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        first.unpersist()

    return (
        posts.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _written_arrivals(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(f"{FIRST_ARRIVAL_COLUMNS}, batch_id bigint").parquet(out)


def read_first_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """Every post passed on so far."""
    return _written_arrivals(spark, out).drop("batch_id")


def posts_per_utc_day(posts: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Streaming counts per UTC posting day, closed after ``lateness``."""
    timed = posts.select(dates.post_instant("date").alias("posted_at")).where(
        F.col("posted_at").isNotNull()
    )
    return (
        timed.withWatermark("posted_at", lateness)
        .groupBy(F.window("posted_at", "1 day"))
        .agg(F.count(F.lit(1)).alias("posts"))
        .select(
            F.date_from_unix_date(
                F.floor(F.unix_seconds(F.col("window.start")) / F.lit(86400)).cast("int")
            ).alias("day"),
            "posts",
        )
    )


def start_posts_per_utc_day(
    posts: DataFrame, out: str, checkpoint: str, lateness: str = "2 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each closed UTC day with its post count to the Parquet table ``out``."""
    return (
        posts_per_utc_day(posts, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


# Delivered JSON Lines files ----------------------------------------------------

def drops_stream(
    spark: SparkSession, path: str, files_per_batch: int = 1, file_name: Column | None = None
) -> DataFrame:
    """Lines of newly delivered JSON Lines files with the block they come from.

    Lines end at '\\n', so a trailing '\\r' stays part of its line.  Large files
    are read in blocks by many tasks.  ``file_name`` derives the file's name from
    the ``_metadata`` column; by default it is the file name."""
    lines = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(path)
        .select("value", "_metadata")
    )
    return lines.select(
        (file_name if file_name is not None else F.col("_metadata.file_name")).alias("file"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``file, line_no, line`` of lines read block by block.

    A task reads the lines of a block one after another, so a line's place in its
    block is a difference of row numbers; the lines of a file's earlier blocks
    are added from a table of one row per block."""
    placed = lines.withColumn("at", F.monotonically_increasing_id())
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        placed.groupBy("path", "block")
        .agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))
        .select("path", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start") + 1).alias("shift"))
    )
    return placed.join(blocks, ["path", "block"]).select("file", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def start_ingest_drops(
    lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append parsed records to ``<out>/posts`` and bad lines to
    ``<out>/quarantine``.  Each micro-batch writes its own ``batch_id``
    partition, replaced if the micro-batch is replayed, and the file source's
    checkpoint hands every file to exactly one committed micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_post_lines(number_lines(batch)).where(F.col("line_kind") != "blank").persist()
        parsed.where(F.col("line_kind") == "object").select("file", "line_no", *POST_FIELDS).write.mode(
            "overwrite"
        ).parquet(f"{out}/posts/batch_id={batch_id}")
        parsed.select("file", "line_no", "line", quarantine_reason().alias("reason")).where(
            F.col("reason").isNotNull()
        ).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        parsed.unpersist()

    return (
        lines.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_ingested_stream(spark: SparkSession, out: str, table: str = "posts") -> DataFrame:
    return spark.read.parquet(f"{out}/{table}").drop("batch_id")
