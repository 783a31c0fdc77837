"""Delivered JSON Lines drops: file-based reports, scanning, quarantine, ingest.

File-based reports read JSON Lines files with a declared schema (no inference
pass) and return the ranked pairs to the caller, fetched all at once or one
partition at a time.  The plans are the same as on the posts table: the JSON
record keeps ``date``, ``content`` and ``user.username`` under the same names.

Line-based jobs start from a table of delivered lines (file, line_no, line),
parse each line into a VARIANT and take fields by their JSON type, so a
malformed line never fails a job: it becomes an all-null record for scans and
a quarantined row with its reason for ingest.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import sqltext
from ..sources.fetch import fetch_tuples
from ..sources.jsonl import (
    infer_posts_jsonl_schema,
    parse_post_lines,
    quarantine_reason,
    read_posts_jsonl,
    schema_fields,
)
from . import activity, emojis, mentions

POST_FIELDS = [
    "id",
    "url",
    "date",
    "content",
    "lang",
    "conversation_id",
    "like_count",
    "retweet_count",
    "username",
    "user_id",
]


# File-based reports --------------------------------------------------------

def busiest_days_top_author_file(
    spark: SparkSession,
    path: str | list[str],
    mode: str = "collect",
    k: int = 10,
) -> list[tuple]:
    """``(day, username)`` for the ``k`` busiest days in JSON Lines files."""
    report = activity.busiest_days_top_author(read_posts_jsonl(spark, path), k)
    return fetch_tuples(report, ["day", "username"], mode)


def top_emojis_file(
    spark: SparkSession,
    path: str | list[str],
    mode: str = "collect",
    k: int = 10,
) -> list[tuple]:
    """``(emoji, occurrences)`` for the ``k`` most used emoji in JSON Lines files."""
    report = emojis.top_emojis(read_posts_jsonl(spark, path), k)
    return fetch_tuples(report, ["emoji", "occurrences"], mode)


def top_mentions_file(
    spark: SparkSession,
    path: str | list[str],
    mode: str = "collect",
    k: int = 10,
) -> list[tuple]:
    """``(username, mentions)`` for the ``k`` most mentioned handles in JSON Lines files."""
    report = mentions.top_mentions(read_posts_jsonl(spark, path), k)
    return fetch_tuples(report, ["username", "mentions"], mode)


def ranked_frame(spark: SparkSession, pairs: list[tuple], schema: str) -> DataFrame:
    """Ranked pairs as a DataFrame with a leading 1-based ``rank``."""
    return spark.createDataFrame([(i + 1, *p) for i, p in enumerate(pairs)], "rank int, " + schema)


def jsonl_schema_rows(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The inferred nested schema of JSON Lines files, one row per field."""
    rows = schema_fields(infer_posts_jsonl_schema(spark, path))
    return spark.createDataFrame(rows, "field string, data_type string, nullable boolean")


# Line-based jobs ------------------------------------------------------------

def scan_post_lines(lines: DataFrame) -> DataFrame:
    """One record per non-blank line: file, line_no, id, date, content,
    username; all four fields null when the line is not one JSON object."""
    return (
        parse_post_lines(lines)
        .where(F.col("line_kind") != "blank")
        .select("file", "line_no", "id", "date", "content", "username")
    )


def quarantine_post_lines(lines: DataFrame) -> DataFrame:
    """Every line that cannot be read as a complete post record, with why."""
    return (
        parse_post_lines(lines)
        .select("file", "line_no", "line", quarantine_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def parsed_posts(lines: DataFrame) -> DataFrame:
    """One typed post row per line that is one complete JSON object."""
    return (
        parse_post_lines(lines)
        .where(F.col("line_kind") == "object")
        .select("file", "line_no", *POST_FIELDS)
    )


INGESTED_SCHEMAS = {
    "posts": "file string, line_no bigint, id bigint, url string, date string, content string, "
    "lang string, conversation_id bigint, like_count bigint, retweet_count bigint, "
    "username string, user_id bigint",
    "quarantine": "file string, line_no bigint, line string, reason string",
}


def ingest_post_lines(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Load delivered lines into the tables ``posts`` and ``quarantine`` of ``out``.

    Every call writes a load of its own and, last of all, lists the files it
    loaded in the small table ``loads``.  A file counts by its latest listed
    load, so a rerun after a stop or with a corrected file replaces all that
    earlier loads took from it, good lines and bad.

    Both tables come from one parse of each line, kept in executor memory and
    disk.  Its lineage is only the read and the parse, so a lost executor's
    share is simply parsed again; nothing needs to be checkpointed."""
    parsed = parse_post_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    load = time.time_ns()
    posts = parsed.where(F.col("line_kind") == "object").select("file", "line_no", *POST_FIELDS)
    posts.write.parquet(f"{out}/posts/load={load}")
    bad = parsed.select("file", "line_no", "line", quarantine_reason().alias("reason"))
    bad.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine/load={load}")
    files = parsed.select("file").distinct().withColumn("load", F.lit(load))
    files.write.mode("append").parquet(f"{out}/loads")
    parsed.unpersist()


def read_ingested(spark: SparkSession, out: str, table: str = "posts") -> DataFrame:
    """The ingested ``posts`` or ``quarantine``: each file's latest load."""
    latest = spark.read.schema("file string, load bigint").parquet(f"{out}/loads").groupBy("file").agg(
        F.max("load").alias("load")
    )
    rows = spark.read.schema(f"{INGESTED_SCHEMAS[table]}, load bigint").parquet(f"{out}/{table}")
    return rows.join(latest, ["file", "load"], "left_semi").drop("load")


# The line-based jobs above in DuckDB SQL over the table ``post_lines`` -------

_RECORDS = sqltext.POST_LINE_RECORDS_SQL

SCAN_POST_LINES_SQL = (
    "SELECT file, line_no, " + sqltext.POST_LINE_FIELDS_SQL + " FROM (" + _RECORDS + ")"
)

QUARANTINE_POST_LINES_SQL = (
    "SELECT file, line_no, line, reason FROM (SELECT file, line_no, line, coalesce(bad_kind, "
    "CASE WHEN coalesce(json_type(obj, '$.user') NOT IN ('OBJECT', 'NULL'), false) "
    "OR coalesce(json_type(obj, '$.date') NOT IN ('VARCHAR', 'NULL'), false) "
    "OR coalesce(json_type(obj, '$.content') NOT IN ('VARCHAR', 'NULL'), false) "
    "THEN 'bad_field' END) AS reason FROM (" + _RECORDS + ")) WHERE reason IS NOT NULL"
)

INGEST_POST_LINES_SQL = (
    "SELECT file, line_no, "
    + sqltext.json_field("obj", "$.id", "BIGINT") + " AS id, "
    + sqltext.json_field("obj", "$.url", "VARCHAR") + " AS url, "
    + sqltext.json_field("obj", "$.date", "VARCHAR") + " AS date, "
    + sqltext.json_field("obj", "$.content", "VARCHAR") + " AS content, "
    + sqltext.json_field("obj", "$.lang", "VARCHAR") + " AS lang, "
    + sqltext.json_field("obj", "$.conversationId", "BIGINT") + " AS conversation_id, "
    + sqltext.json_field("obj", "$.likeCount", "BIGINT") + " AS like_count, "
    + sqltext.json_field("obj", "$.retweetCount", "BIGINT") + " AS retweet_count, "
    + "(CASE WHEN json_type(obj, '$.user') = 'OBJECT' THEN "
    + sqltext.json_field("obj", "$.user.username", "VARCHAR") + " END) AS username, "
    + "(CASE WHEN json_type(obj, '$.user') = 'OBJECT' THEN "
    + sqltext.json_field("obj", "$.user.id", "BIGINT") + " END) AS user_id "
    + "FROM (" + _RECORDS + ") WHERE obj IS NOT NULL"
)
