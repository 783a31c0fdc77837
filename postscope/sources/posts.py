"""The captured posts table and its companion tables.

``posts`` is one row per captured post record; the same post may be captured
more than once.  Reads are plain Parquet scans, so Catalyst prunes every
column a report does not use (nested ``user.username`` included) and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTS = "posts"
POST_LINES = "post_lines"
EMOJI_NAMES = "emoji_names"
TOPIC_POSTS = "topic_posts"


# The captured posts table as DDL, declared for stream sources (which never
# infer a schema).
POSTS_SCHEMA = (
    "id bigint, url string, date string, content string, "
    "user struct<username: string, display_name: string, id: bigint, verified: boolean, "
    "followers_count: bigint>, lang string, reply_count bigint, retweet_count bigint, "
    "like_count bigint, quote_count bigint, conversation_id bigint, in_reply_to_id bigint, "
    "mentioned_users array<struct<username: string, id: bigint>>, source_label string, "
    "scraped_at timestamp"
)
POST_LINES_SCHEMA = "file string, line_no bigint, line string"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POSTS)


def read_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POST_LINES)


def read_emoji_names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EMOJI_NAMES)



def read_topic_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOPIC_POSTS)
