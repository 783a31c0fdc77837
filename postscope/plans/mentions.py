"""Mention reports: who is @-mentioned, how often, by whom and when.

Each report explodes ``regexp_extract_all`` inline, so the regex runs once per
post inside whole-stage code generation, and then aggregates with map-side
partial counts.  A handle that takes most mentions is therefore collapsed to
one row per task before the shuffle.  Distinct counts (authors per handle,
days per handle) are computed as two explicit aggregation levels keyed first
by (handle, other) and then by handle, so no single task ever sees one row
per mention of a hot handle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import dates, sqltext
from ..functions.text import casefold_handle, hashtags, mentions
from ..operators.captures import latest_captures
from ..operators.ranking import group_leaders, leader, top_k, top_n_per_group


def mention_rows(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per mention occurrence: ``keep`` columns and ``username``."""
    return posts.select(*keep, F.explode(mentions("content")).alias("username"))


def mention_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of every handle; case matters."""
    return mention_rows(posts).groupBy("username").agg(F.count(F.lit(1)).alias("mentions"))


def top_mentions(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned handles, ties to the smaller handle."""
    return top_k(mention_counts(posts), k, [F.desc("mentions"), F.asc("username")])


def top_mentions_distinct_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The most mentioned handles counting each post once (latest capture)."""
    latest = latest_captures(posts, derived={"handles": mentions("content")})
    counts = (
        latest.select(F.explode("handles").alias("username"))
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    return top_k(counts, k, [F.desc("mentions"), F.asc("username")])


def top_mentions_casefold(posts: DataFrame, k: int = 10) -> DataFrame:
    """The most mentioned handles with case folded to lower case."""
    counts = (
        posts.select(F.explode(mentions("content")).alias("h"))
        .groupBy(casefold_handle("h").alias("handle"))
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    return top_k(counts, k, [F.desc("mentions"), F.asc("handle")])


def top_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used #tags, ties to the smaller tag."""
    counts = (
        posts.select(F.explode(hashtags("content")).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return top_k(counts, k, [F.desc("occurrences"), F.asc("tag")])


def _authored_mentions(posts: DataFrame) -> DataFrame:
    return mention_rows(
        posts.where(F.col("user.username").isNotNull()).select(
            F.col("user.username").alias("author"), "content"
        ),
        "author",
    )


def mention_edges(posts: DataFrame) -> DataFrame:
    """The weighted who-mentions-whom table: (author, handle, occurrences)."""
    return (
        _authored_mentions(posts)
        .groupBy("author", "username")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def mention_reach(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` handles mentioned by most distinct authors."""
    reach = (
        mention_edges(posts)
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("authors"), F.sum("mentions").alias("mentions"))
    )
    return top_k(reach, k, [F.desc("authors"), F.desc("mentions"), F.asc("username")])


def _dated_mentions(posts: DataFrame) -> DataFrame:
    return mention_rows(
        posts.select(dates.post_day("date").alias("day"), "content").where(
            F.col("day").isNotNull()
        ),
        "day",
    )


def mention_counts_per_day(posts: DataFrame) -> DataFrame:
    """Mentions per (day, handle) for posts with a valid day."""
    return _dated_mentions(posts).groupBy("day", "username").agg(
        F.count(F.lit(1)).alias("mentions")
    )


def daily_top_mentions(posts: DataFrame, n: int = 3) -> DataFrame:
    """Per day, the ``n`` most mentioned handles with their rank."""
    return top_n_per_group(
        mention_counts_per_day(posts),
        ["day"],
        n,
        [F.desc("mentions"), F.asc("username")],
        rank_col="day_rank",
    )


def trending_mentions(posts: DataFrame, n: int = 10) -> DataFrame:
    """Per day, the ``n`` handles whose mentions rise most above their own daily
    average of the seven days ``before``; days without a full week before them
    are left out.

    The average looks back over one row per handle and day, so a handle that
    everybody mentions is no larger than the number of days."""
    week = Window.partitionBy("username").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    counts = mention_counts_per_day(posts).withColumn("before", F.coalesce(F.sum("mentions").over(week), F.lit(0)))
    first_day = posts.select(dates.post_day("date").alias("day")).agg(F.min("day")).scalar()
    rise = 7 * F.col("mentions") - F.col("before")  # in sevenths, so that ties are exact
    rising = counts.where((rise > 0) & (F.col("day") >= F.date_add(first_day, 7)))
    ranked = top_n_per_group(rising, ["day"], n, [rise.desc(), F.desc("mentions"), F.asc("username")])
    return ranked.select("day", "rank", "username", "mentions", "before")


def mention_activity_span(posts: DataFrame) -> DataFrame:
    """Per handle: first and last day mentioned, days with a mention, mentions."""
    return (
        mention_counts_per_day(posts)
        .groupBy("username")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("days"),
            F.sum("mentions").alias("mentions"),
        )
    )


def top_days_top_mention(posts: DataFrame, k: int = 10) -> DataFrame:
    """For each of the ``k`` busiest days, the handle mentioned most that day.

    The day totals need only the ``date`` column.  The ``k`` chosen days are
    broadcast (at most ``k`` rows) to filter the posts before any regex runs,
    so mentions are extracted only from posts on those days."""
    day_posts = (
        posts.select(dates.post_day("date").alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("day_posts"))
    )
    days = top_k(day_posts, k, [F.desc("day_posts"), F.asc("day")])
    on_days = posts.select(dates.post_day("date").alias("day"), "content").join(
        F.broadcast(days.select("day")), "day", "left_semi"
    )
    counts = (
        mention_rows(on_days, "day")
        .groupBy("day", "username")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    best = group_leaders(counts, ["day"], "mentions", "username")
    return days.join(F.broadcast(best), "day", "left").select(
        "day",
        "day_posts",
        "username",
        F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
    )


def hashtag_counts_per_day(posts: DataFrame) -> DataFrame:
    """Occurrences per (day, #tag) for posts with a valid day."""
    dated = posts.select(dates.post_day("date").alias("day"), "content").where(
        F.col("day").isNotNull()
    )
    return (
        dated.select("day", F.explode(hashtags("content")).alias("tag"))
        .groupBy("day", "tag")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def daily_top_hashtags(posts: DataFrame, n: int = 3) -> DataFrame:
    """Per posting day, the ``n`` most used #tags with their rank."""
    return top_n_per_group(
        hashtag_counts_per_day(posts),
        ["day"],
        n,
        [F.desc("occurrences"), F.asc("tag")],
        rank_col="day_rank",
    )


def mention_case_variants(posts: DataFrame) -> DataFrame:
    """Handles mentioned in more than one letter case: the folded handle, how
    many spellings occur, all their mentions and the most used spelling.

    Counts are taken per exact spelling first, so a popular handle reaches
    the folding step as a handful of rows, not one row per mention."""
    spellings = mention_counts(posts).select(
        casefold_handle("username").alias("handle"), "username", "mentions"
    )
    return (
        spellings.groupBy("handle")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("mentions").alias("mentions"),
            leader("mentions", "username", nulls_lose=False).alias("top"),
        )
        .where(F.col("variants") > 1)
        .select("handle", "variants", "mentions", F.col("top.key").alias("top_variant"))
    )


def top_mentions_platform(posts: DataFrame, k: int = 10) -> DataFrame:
    """The most mentioned accounts by the platform's own mention links.

    Links are first counted per (id, spelling) with a hash aggregate; the
    smallest spelling (a string minimum, which Spark aggregates by sorting) is
    then taken over those few rows per account instead of over every link."""
    counts = (
        posts.select(F.explode("mentioned_users").alias("m"))
        .where(F.col("m.id").isNotNull())
        .groupBy(F.col("m.id").alias("user_id"), F.col("m.username").alias("username"))
        .agg(F.count(F.lit(1)).alias("links"))
        .groupBy("user_id")
        .agg(F.min("username").alias("username"), F.sum("links").alias("mentions"))
    )
    return top_k(counts, k, [F.desc("mentions"), F.asc("user_id")])


def post_mentions(posts: DataFrame) -> DataFrame:
    """Every mention of every distinct capture, with its 1-based position.

    Mentions are extracted first and repeated captures collapsed afterwards,
    so the shuffle carries short token rows instead of whole post texts."""
    return (
        posts.select(
            "id", "scraped_at", F.posexplode(mentions("content")).alias("p", "username")
        )
        .select("id", "scraped_at", (F.col("p") + 1).alias("pos"), "username")
        .distinct()
    )


# The reports above in DuckDB SQL over the table ``posts`` -------------------

_MENTIONS = "SELECT unnest(" + sqltext.mentions("content") + ") AS username FROM posts"
_DATED_MENTIONS = (
    "SELECT day, unnest(" + sqltext.mentions("content") + ") AS username FROM "
    "(SELECT " + sqltext.day("date") + " AS day, content FROM posts) WHERE day IS NOT NULL"
)
_AUTHORED_MENTIONS = (
    'SELECT "user".username AS author, unnest(' + sqltext.mentions("content") + ") AS username "
    'FROM posts WHERE "user".username IS NOT NULL'
)

MENTION_COUNTS_SQL = "SELECT username, count(*) AS mentions FROM (" + _MENTIONS + ") GROUP BY username"

TOP_MENTIONS_SQL = MENTION_COUNTS_SQL + " ORDER BY mentions DESC, username LIMIT 10"

TOP_MENTIONS_DISTINCT_POSTS_SQL = TOP_MENTIONS_SQL.replace(
    "FROM posts",
    "FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) AS rn "
    "FROM posts) WHERE rn = 1)",
)

TOP_HASHTAGS_SQL = (
    "SELECT tag, count(*) AS occurrences FROM (SELECT unnest(" + sqltext.hashtags("content") + ") AS tag "
    "FROM posts) GROUP BY tag ORDER BY occurrences DESC, tag LIMIT 10"
)

MENTION_EDGES_SQL = (
    "SELECT author, username, count(*) AS mentions FROM (" + _AUTHORED_MENTIONS + ") GROUP BY author, username"
)

MENTION_REACH_SQL = (
    "SELECT username, count(DISTINCT author) AS authors, count(*) AS mentions FROM (" + _AUTHORED_MENTIONS + ") "
    "GROUP BY username ORDER BY authors DESC, mentions DESC, username LIMIT 10"
)

MENTION_COUNTS_PER_DAY_SQL = (
    "SELECT day, username, count(*) AS mentions FROM (" + _DATED_MENTIONS + ") GROUP BY day, username"
)

DAILY_TOP_MENTIONS_SQL = (
    "SELECT day, username, mentions, day_rank FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY day ORDER BY mentions DESC, username) AS INTEGER) AS day_rank FROM ("
    + MENTION_COUNTS_PER_DAY_SQL + ")) WHERE day_rank <= 3"
)

TRENDING_MENTIONS_SQL = (
    "WITH c AS (" + MENTION_COUNTS_PER_DAY_SQL + "), "
    "b AS (SELECT c.day, c.username, c.mentions, CAST(coalesce(sum(p.mentions), 0) AS BIGINT) AS before "
    "FROM c LEFT JOIN c AS p ON p.username = c.username AND p.day < c.day AND p.day >= c.day - 7 "
    "GROUP BY c.day, c.username, c.mentions), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day "
    "ORDER BY 7 * mentions - before DESC, mentions DESC, username) AS INTEGER) AS rank FROM b "
    "WHERE 7 * mentions > before AND day >= 7 + (SELECT min(" + sqltext.day("date") + ") FROM posts)) "
    "SELECT day, rank, username, mentions, before FROM r WHERE rank <= 10"
)

MENTION_ACTIVITY_SPAN_SQL = (
    "SELECT username, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days, "
    "count(*) AS mentions FROM (" + _DATED_MENTIONS + ") GROUP BY username"
)

TOP_DAYS_TOP_MENTION_SQL = (
    "WITH d AS (SELECT " + sqltext.day("date") + " AS day FROM posts), "
    "top AS (SELECT day, count(*) AS day_posts FROM d WHERE day IS NOT NULL GROUP BY day "
    "ORDER BY day_posts DESC, day LIMIT 10), "
    "m AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY mentions DESC, username) AS rn "
    "FROM (" + MENTION_COUNTS_PER_DAY_SQL + ")) "
    "SELECT top.day, top.day_posts, m.username, CAST(coalesce(m.mentions, 0) AS BIGINT) AS mentions "
    "FROM top LEFT JOIN m ON m.day = top.day AND m.rn = 1"
)

TOP_MENTIONS_PLATFORM_SQL = (
    "SELECT m.id AS user_id, min(m.username) AS username, count(*) AS mentions FROM "
    "(SELECT unnest(mentioned_users) AS m FROM posts) WHERE m.id IS NOT NULL "
    "GROUP BY m.id ORDER BY mentions DESC, user_id LIMIT 10"
)

POST_MENTIONS_SQL = (
    "SELECT DISTINCT id, scraped_at, pos, username FROM (SELECT id, scraped_at, "
    "unnest(generate_series(1, len(m))) :: INTEGER AS pos, unnest(m) AS username FROM "
    "(SELECT id, timezone('UTC', scraped_at) AS scraped_at, " + sqltext.mentions("content") + " AS m FROM posts))"
)

DAILY_TOP_HASHTAGS_SQL = (
    "SELECT day, tag, occurrences, day_rank FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY day ORDER BY occurrences DESC, tag) AS INTEGER) AS day_rank FROM "
    "(SELECT day, tag, count(*) AS occurrences FROM (SELECT day, unnest(" + sqltext.hashtags("content")
    + ") AS tag FROM (SELECT " + sqltext.day("date") + " AS day, content FROM posts) "
    "WHERE day IS NOT NULL) GROUP BY day, tag)) WHERE day_rank <= 3"
)

HASHTAG_COUNTS_PER_DAY_SQL = (
    "SELECT day, tag, count(*) AS occurrences FROM (SELECT day, unnest(" + sqltext.hashtags("content")
    + ") AS tag FROM (SELECT " + sqltext.day("date") + " AS day, content FROM posts) "
    "WHERE day IS NOT NULL) GROUP BY day, tag"
)

# DuckDB's lower() uses the simple case mapping; it agrees with the full
# mapping on every handle in the tables (no final sigma, no dotted capital I).
TOP_MENTIONS_CASEFOLD_SQL = (
    "SELECT lower(username) AS handle, count(*) AS mentions FROM (" + _MENTIONS + ") "
    "GROUP BY 1 ORDER BY mentions DESC, handle LIMIT 10"
)

MENTION_CASE_VARIANTS_SQL = (
    "SELECT lower(username) AS handle, count(*) AS variants, sum(mentions) :: BIGINT AS mentions, "
    "arg_min(username, (-mentions, username)) AS top_variant FROM (" + MENTION_COUNTS_SQL + ") "
    "GROUP BY lower(username) HAVING count(*) > 1"
)
