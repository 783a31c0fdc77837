"""Posting activity: busy days, active authors and their counts.

The busiest-days report is built in two aggregation levels, which is what
makes it hold up under skew (one account writes a tenth of all posts, a few
campaign days carry three times the usual volume):

1. ``day_author_counts``: posts per (day, author).  Map-side partial
   aggregation collapses a hot author's rows inside each task before the
   shuffle, so no task ever receives one row per post of that author.
2. ``daily_leaders``: per day, the sum of those counts and the arg-max author.
   Its input is already small (one row per day and author) and partial
   aggregation again leaves at most one row per day per task.

The ten days are then chosen by ``TakeOrderedAndProject``.  The plan scans
the posts once and reads only ``date`` and ``user.username``; its one join, of
counts with each day's largest count, finds tied authors.

All reports take the day from ``functions.dates.post_day`` (the date as
written); the UTC variant takes ``post_day_utc_label``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates, sqltext
from ..operators.captures import latest_captures
from ..operators.ranking import group_leaders, positions_within, top_k

DayFn = Callable[[Column], Column]


def with_day(posts: DataFrame, day: DayFn = dates.post_day) -> DataFrame:
    """Posts reduced to ``day`` and ``username``."""
    return posts.select(day(F.col("date")).alias("day"), F.col("user.username").alias("username"))


def day_author_counts(posts: DataFrame, day: DayFn = dates.post_day) -> DataFrame:
    """Rows per (day, username) for posts with a day; null authors are one group."""
    return (
        with_day(posts, day)
        .where(F.col("day").isNotNull())
        .groupBy("day", "username")
        .agg(F.count(F.lit(1)).alias("user_posts"))
    )


def daily_leaders(counts: DataFrame) -> DataFrame:
    """Per day: the author with most posts (ties to the smallest name, null
    authors lose every tie), that author's posts and the day's posts."""
    return group_leaders(counts, ["day"], "user_posts", "username", total="day_posts").select(
        "day", "username", "user_posts", "day_posts"
    )


def busiest_days(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` days with most posts, ties to the earlier day, with leaders."""
    return top_k(daily_leaders(counts), k, [F.desc("day_posts"), F.asc("day")])


def busiest_days_top_author(posts: DataFrame, k: int = 10, day: DayFn = dates.post_day) -> DataFrame:
    """The ``k`` busiest posting days with the most active author of each."""
    return busiest_days(day_author_counts(posts, day), k).select(
        "day", "username", "day_posts", "user_posts"
    )


def busiest_days_top_author_utc(posts: DataFrame, k: int = 10) -> DataFrame:
    """The busiest days with days taken as UTC calendar dates."""
    return busiest_days_top_author(posts, k, dates.post_day_utc_label).select(
        F.col("day").alias("day_label"), "username", "day_posts", "user_posts"
    )


def busiest_days_distinct_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The busiest days counting each post once (its latest capture)."""
    latest = latest_captures(posts, ["date", "user.username"])
    counts = (
        latest.select(dates.post_day("date").alias("day"), "username")
        .where(F.col("day").isNotNull())
        .groupBy("day", "username")
        .agg(F.count(F.lit(1)).alias("user_posts"))
    )
    return busiest_days(counts, k).select("day", "username", "day_posts", "user_posts")


def top_author_per_day(posts: DataFrame) -> DataFrame:
    """Every posting day with its single most active author."""
    return daily_leaders(day_author_counts(posts)).select(
        "day", "username", "user_posts", "day_posts"
    )


def max_author_posts_per_day(posts: DataFrame) -> DataFrame:
    """Per day, the largest number of posts any one author (null included) made."""
    return (
        day_author_counts(posts)
        .groupBy("day")
        .agg(F.max("user_posts").alias("max_user_posts"))
    )


def posts_per_day(posts: DataFrame) -> DataFrame:
    """Posts per day, with one null-day row for posts without a valid day."""
    return (
        posts.select(dates.post_day("date").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def posts_per_day_author(posts: DataFrame) -> DataFrame:
    """Posts per (day, username); null day and null author are groups too."""
    return with_day(posts).groupBy("day", "username").agg(F.count(F.lit(1)).alias("posts"))


def distinct_authors_per_day(posts: DataFrame) -> DataFrame:
    """Per day: distinct non-null authors and all posts (exact)."""
    return (
        day_author_counts(posts)
        .groupBy("day")
        .agg(
            F.count("username").alias("authors"),
            F.sum("user_posts").alias("posts"),
        )
    )


def top_days_author_breakdown(posts: DataFrame, k: int = 10) -> DataFrame:
    """For the ``k`` busiest days, every author's posts on that day.

    The top days are at most ``k`` rows, so broadcasting them is safe; the
    per-author counts are never shuffled again."""
    counts = day_author_counts(posts)
    totals = counts.groupBy("day").agg(F.sum("user_posts").alias("day_posts"))
    days = top_k(totals, k, [F.desc("day_posts"), F.asc("day")])
    return counts.join(F.broadcast(days), "day").select(
        "day", "username", "user_posts", "day_posts"
    )


def author_day_rank(posts: DataFrame) -> DataFrame:
    """Every named author ranked within each day by posts that day.

    ``day_rank`` is 1 + the number of authors with strictly more posts (ties
    share a rank); ``row_rank`` is the position by posts descending, then
    username.

    No day is sorted in a single task: ``positions_within`` spreads a day's
    authors over range partitions.  Authors with equal posts share the first of
    their positions as ``day_rank``."""
    counts = day_author_counts(posts).where(F.col("username").isNotNull())
    positioned = positions_within(
        counts, ["day"], [F.desc("user_posts"), F.asc("username")], name="row_rank"
    )
    ranks = positioned.groupBy("day", "user_posts").agg(F.min("row_rank").alias("day_rank"))
    return positioned.join(ranks, ["day", "user_posts"]).select(
        "day", "username", "user_posts", "day_rank", "row_rank"
    )


def posts_per_utc_hour(posts: DataFrame) -> DataFrame:
    """The daily rhythm: posts per UTC hour of day (0-23) over the whole
    period, with the number of distinct UTC days that hour saw posts."""
    timed = posts.select(dates.post_instant("date").alias("t")).where(F.col("t").isNotNull())
    seconds = F.unix_seconds("t")
    return (
        timed.select(
            F.floor(F.pmod(seconds, F.lit(86400)) / F.lit(3600)).cast("int").alias("hour"),
            F.floor(seconds / F.lit(86400)).alias("utc_day"),
        )
        .groupBy("hour", "utc_day")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("hour")
        .agg(F.sum("n").alias("posts"), F.count(F.lit(1)).alias("days"))
    )


def top_conversations(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest threads: per ``conversation_id``, distinct posts
    (latest captures), distinct named authors and the first and last posting
    day; ties to the smaller conversation id.

    Posts are counted per (thread, author) first, so a thread one account
    floods reaches the per-thread step as one row per author."""
    latest = latest_captures(posts, ["conversation_id", "user.username", "date"])
    per_author = (
        latest.select("conversation_id", "username", dates.post_day("date").alias("day"))
        .groupBy("conversation_id", "username")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    threads = per_author.groupBy("conversation_id").agg(
        F.sum("n").alias("posts"),
        F.count("username").alias("authors"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return top_k(threads, k, [F.desc("posts"), F.asc("conversation_id")])


def top_authors(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` named authors with most posts, ties to the smaller name."""
    counts = (
        posts.select(F.col("user.username").alias("username"))
        .where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    return top_k(counts, k, [F.desc("posts"), F.asc("username")])


def posts_per_author(posts: DataFrame) -> DataFrame:
    """Posts per author (one null row for unnamed posts) with first/last day."""
    return (
        with_day(posts)
        .groupBy("username")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def post_days(posts: DataFrame) -> DataFrame:
    """One row per distinct capture (id, scraped_at) with its written day."""
    return posts.select("id", "scraped_at", dates.written_day("date").alias("day")).distinct()


def post_days_utc(posts: DataFrame) -> DataFrame:
    """One row per distinct capture with its UTC day label."""
    return posts.select(
        "id", "scraped_at", dates.post_day_utc_label("date").alias("day_label")
    ).distinct()


def invalid_post_dates(posts: DataFrame) -> DataFrame:
    """Date texts that give no day, with their rows and distinct post ids."""
    return (
        posts.select("date", "id")
        .where(~dates.is_valid_post_date("date"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("id").alias("distinct_ids"))
    )


def latest_post_versions(posts: DataFrame) -> DataFrame:
    """One current row per post: its latest capture and the capture count."""
    return latest_captures(
        posts,
        [
            "user.username",
            "date",
            "content",
            "like_count",
            "retweet_count",
            "reply_count",
            "quote_count",
        ],
        count_as="captures",
    )


# The reports above in DuckDB SQL over the table ``posts`` -------------------
# Independent statements used to check the plans; ranking is written with
# window functions rather than the arg-max aggregate used above.

_DAYS = "SELECT " + sqltext.day("date") + ' AS day, "user".username AS username FROM posts'
_COUNTS = (
    "SELECT day, username, count(*) AS user_posts FROM (" + _DAYS + ") "
    "WHERE day IS NOT NULL GROUP BY day, username"
)
_LEADERS = (
    "SELECT day, username, user_posts, CAST(sum(user_posts) OVER (PARTITION BY day) AS BIGINT) AS day_posts, "
    "row_number() OVER (PARTITION BY day ORDER BY user_posts DESC, username IS NULL, username) AS rn "
    "FROM (" + _COUNTS + ")"
)

BUSIEST_DAYS_TOP_AUTHOR_SQL = (
    "SELECT day, username, day_posts, user_posts FROM (" + _LEADERS + ") WHERE rn = 1 "
    "ORDER BY day_posts DESC, day LIMIT 10"
)

TOP_AUTHOR_PER_DAY_SQL = (
    "SELECT day, username, user_posts, day_posts FROM (" + _LEADERS + ") WHERE rn = 1"
)

MAX_AUTHOR_POSTS_PER_DAY_SQL = (
    "SELECT day, max(user_posts) AS max_user_posts FROM (" + _COUNTS + ") GROUP BY day"
)

POSTS_PER_DAY_SQL = "SELECT day, count(*) AS posts FROM (" + _DAYS + ") GROUP BY day"

POSTS_PER_DAY_AUTHOR_SQL = (
    "SELECT day, username, count(*) AS posts FROM (" + _DAYS + ") GROUP BY day, username"
)

DISTINCT_AUTHORS_PER_DAY_SQL = (
    "SELECT day, count(DISTINCT username) AS authors, count(*) AS posts FROM (" + _DAYS + ") "
    "WHERE day IS NOT NULL GROUP BY day"
)

TOP_DAYS_AUTHOR_BREAKDOWN_SQL = (
    "WITH l AS (" + _LEADERS + "), "
    "top AS (SELECT DISTINCT day, day_posts FROM l ORDER BY day_posts DESC, day LIMIT 10) "
    "SELECT l.day, l.username, l.user_posts, l.day_posts FROM l JOIN top USING (day)"
)

AUTHOR_DAY_RANK_SQL = (
    "SELECT day, username, user_posts, "
    "CAST(rank() OVER (PARTITION BY day ORDER BY user_posts DESC) AS INTEGER) AS day_rank, "
    "CAST(row_number() OVER (PARTITION BY day ORDER BY user_posts DESC, username) AS INTEGER) AS row_rank "
    "FROM (" + _COUNTS + ") WHERE username IS NOT NULL"
)

TOP_AUTHORS_SQL = (
    'SELECT "user".username AS username, count(*) AS posts FROM posts '
    'WHERE "user".username IS NOT NULL GROUP BY 1 ORDER BY posts DESC, username LIMIT 10'
)

POSTS_PER_AUTHOR_SQL = (
    "SELECT username, count(*) AS posts, min(day) AS first_day, max(day) AS last_day "
    "FROM (" + _DAYS + ") GROUP BY username"
)

POST_DAY_SQL = "SELECT DISTINCT id, timezone('UTC', scraped_at) AS scraped_at, " + sqltext.written_day("date") + " AS day FROM posts"

INVALID_POST_DATES_SQL = (
    "SELECT date, count(*) AS posts, count(DISTINCT id) AS distinct_ids FROM posts "
    "WHERE " + sqltext.day("date") + " IS NULL GROUP BY date"
)

POSTS_PER_UTC_HOUR_SQL = (
    "SELECT CAST(floor((e % 86400) / 3600) AS INTEGER) AS hour, count(*) AS posts, "
    "count(DISTINCT e // 86400) AS days FROM (SELECT CAST(floor(epoch(CAST(CASE WHEN "
    "regexp_matches(date, '(Z|[+-]\\d\\d:\\d\\d)$') THEN date ELSE date || 'Z' END AS TIMESTAMPTZ))) "
    "AS BIGINT) AS e FROM posts WHERE " + sqltext.day("date") + " IS NOT NULL) GROUP BY 1"
)

POST_DAY_UTC_SQL = (
    "SELECT DISTINCT id, timezone('UTC', scraped_at) AS scraped_at, "
    + sqltext.day_utc_label("date") + " AS day_label FROM posts"
)

BUSIEST_DAYS_TOP_AUTHOR_UTC_SQL = BUSIEST_DAYS_TOP_AUTHOR_SQL.replace(
    sqltext.day("date"), sqltext.day_utc_label("date")
).replace("SELECT day, username, day_posts", "SELECT day AS day_label, username, day_posts")

_LATEST = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) AS rn, "
    "count(*) OVER (PARTITION BY id) AS captures FROM posts) WHERE rn = 1"
)

LATEST_POST_VERSIONS_SQL = (
    "SELECT id, timezone('UTC', scraped_at) AS scraped_at, \"user\".username AS username, date, content, like_count, "
    "retweet_count, reply_count, quote_count, captures FROM (" + _LATEST + ")"
)

BUSIEST_DAYS_DISTINCT_POSTS_SQL = BUSIEST_DAYS_TOP_AUTHOR_SQL.replace(
    "FROM posts", "FROM (" + _LATEST + ")"
)

TOP_CONVERSATIONS_SQL = (
    "SELECT conversation_id, count(*) AS posts, count(DISTINCT \"user\".username) AS authors, "
    "min(" + sqltext.day("date") + ") AS first_day, max(" + sqltext.day("date") + ") AS last_day "
    "FROM (" + _LATEST + ") GROUP BY conversation_id ORDER BY posts DESC, conversation_id LIMIT 10"
)
