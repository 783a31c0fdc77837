"""The nightly report: each day's volume and leaders from all sources.

Captured posts and delivered lines are merged, each post counting once, and the
day's posts, most active author, most used emoji and most mentioned handle are
published to a table.  Every run writes its days under a run number of its own,
and a day counts by its latest run: a rerun, or a run over a few late files,
replaces the days that it computed and leaves all others as they were."""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sqltext
from ..functions.dates import post_day
from ..functions.emoji import emoji_keys
from ..functions.text import mentions
from ..operators.ranking import group_leaders
from ..sources.jsonl import parse_post_lines, quarantine_reason

REPORT = "day date, posts bigint, top_author string, top_emoji string, top_mention string"


def _tokens(author: Column) -> Column:
    """What a post adds to its day's counts, as (kind, token) pairs."""

    def named(kind: str, tokens: Column) -> Column:
        return F.transform(F.coalesce(tokens, F.array().cast("array<string>")), lambda t: F.struct(F.lit(kind).alias("kind"), t.alias("token")))

    authors = F.when(author.isNotNull(), F.array(author))
    return F.concat(
        named("posts", F.array(F.lit(""))), named("author", authors), named("emoji", emoji_keys("content")), named("mention", mentions("content"))
    )


def merge_sources(posts: DataFrame, parsed: DataFrame) -> DataFrame:
    """``id, day, tokens`` of every post: its latest capture or, if it was never
    captured, its last delivered line.  Texts stay behind; only what the report
    counts is shuffled."""
    captured = posts.select(
        "id",
        F.struct(
            F.lit(True).alias("captured"),
            "scraped_at",
            F.lit(None).cast("string").alias("file"),
            F.lit(None).cast("bigint").alias("line_no"),
            post_day("date").alias("day"),
            _tokens(F.col("user.username")).alias("tokens"),
        ).alias("version"),
    )
    delivered = parsed.where("line_kind = 'object' and id is not null").select(
        "id",
        F.struct(
            F.lit(False).alias("captured"),
            F.lit(None).cast("timestamp").alias("scraped_at"),
            "file",
            "line_no",
            post_day("date").alias("day"),
            _tokens(F.col("username")).alias("tokens"),
        ).alias("version"),
    )
    latest = captured.unionByName(delivered).groupBy("id").agg(F.max("version").alias("version"))
    return latest.select("id", "version.day", "version.tokens")


def daily_report(merged: DataFrame) -> DataFrame:
    """One row per day: its posts and the leader of each kind, null if it has
    none.  Ties go to the smallest text."""
    counts = (
        merged.where("day is not null")
        .select("day", F.inline("tokens"))
        .groupBy("day", "kind", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    leaders = group_leaders(counts, ["day", "kind"], "n", "token")
    top = [F.max(F.when(F.col("kind") == k, F.col("token"))).alias(f"top_{k}") for k in ("author", "emoji", "mention")]
    return leaders.groupBy("day").agg(F.max(F.when(F.col("kind") == "posts", F.col("n"))).alias("posts"), *top)


def publish_daily_report(spark: SparkSession, posts: DataFrame, lines: DataFrame, out: str) -> None:
    """Write the report of ``posts`` and delivered ``lines`` to ``out/report``, and
    lines that hold no post with an id to ``out/unusable`` with the reason."""
    run = time.time_ns()
    parsed = parse_post_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    no_id = F.when((F.col("line_kind") == "object") & F.col("id").isNull(), "no_id")
    unusable = F.coalesce(no_id, F.when(F.col("line_kind") != "object", quarantine_reason()))
    bad = parsed.select("file", "line_no", "line", unusable.alias("reason")).where("reason is not null")
    bad.write.parquet(f"{out}/unusable/run={run}")
    daily_report(merge_sources(posts, parsed)).write.parquet(f"{out}/report/run={run}")
    parsed.unpersist()


def read_daily_report(spark: SparkSession, out: str) -> DataFrame:
    """The published report: each day by its latest run."""
    rows = spark.read.schema(f"{REPORT}, run bigint").parquet(f"{out}/report")
    return rows.groupBy("day").agg(F.max_by(F.struct("posts", "top_author", "top_emoji", "top_mention"), "run").alias("r")).select("day", "r.*")


# The report in DuckDB SQL over ``posts`` and ``post_lines``.
def _leader(name: str, tokens: str) -> str:
    return (
        f"{name} AS (SELECT day, token FROM (SELECT day, token, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, token) AS r "
        f"FROM (SELECT day, unnest({tokens}) AS token FROM merged) WHERE token IS NOT NULL GROUP BY day, token) WHERE r = 1)"
    )


DAILY_REPORT_SQL = (
    'WITH captured AS (SELECT id, date, content, "user".username AS username FROM posts '
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) = 1), "
    "delivered AS (SELECT id, date, content, username FROM (SELECT file, line_no, " + sqltext.POST_LINE_FIELDS_SQL
    + " FROM (" + sqltext.POST_LINE_RECORDS_SQL + ") WHERE obj IS NOT NULL) WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM posts) "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY file DESC, line_no DESC) = 1), "
    "merged AS (SELECT " + sqltext.day("date") + " AS day, content, username FROM "
    "(SELECT * FROM captured UNION ALL SELECT * FROM delivered) WHERE " + sqltext.day("date") + " IS NOT NULL), "
    + ", ".join([_leader("a", "[username]"), _leader("e", sqltext.emoji_keys("content")), _leader("m", sqltext.mentions("content"))])
    + " SELECT day, count(*) AS posts, any_value(a.token), any_value(e.token), any_value(m.token) "
    "FROM merged LEFT JOIN a USING (day) LEFT JOIN e USING (day) LEFT JOIN m USING (day) GROUP BY day"
)
