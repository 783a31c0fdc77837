"""Emoji reports: counts, rankings, co-occurrence, names and display forms.

Occurrences are grouped by canonical key (U+FE0F removed), so variants typed
with and without the presentation selector count together while skin tones,
flags and joined sequences stay distinct.  Display glyphs are rendered after
the limit, on at most ``k`` rows.

The emoji dictionary (``emoji_names``) is joined without a broadcast hint:
Spark broadcasts it when its measured size is under the broadcast threshold
and falls back to a shuffle join otherwise, so a larger dictionary still works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import dates, sqltext
from ..functions.emoji import (
    EMOJI_COMPONENT_CLASS_BODY,
    emoji_display,
    emoji_key,
    emoji_keys,
    emoji_tokens,
)
from ..functions.text import WHITESPACE_CLASS, colon_tokens
from ..operators.captures import latest_captures
from ..operators.ranking import top_k, top_n_per_group

# A typed shortcode when shortcodes are resolved together with emoji: emoji
# characters end a token, as white space does.
SHORTCODE_NO_EMOJI_PATTERN = ":[^:" + WHITESPACE_CLASS + EMOJI_COMPONENT_CLASS_BODY + "]+:"


def emoji_rows(posts: DataFrame, *keep: str) -> DataFrame:
    """One row per emoji occurrence: ``keep`` columns and ``emoji_key``.

    Tokens are exploded first and keyed one by one, which keeps the plan free
    of array lambdas."""
    tokens = posts.select(*keep, F.explode(emoji_tokens("content")).alias("token"))
    return tokens.select(*keep, emoji_key("token").alias("emoji_key"))


def _count_keys(rows: DataFrame, *group: str) -> DataFrame:
    return rows.groupBy(*group, "emoji_key").agg(F.count(F.lit(1)).alias("occurrences"))


def emoji_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of every distinct emoji key, with its display form."""
    return _count_keys(emoji_rows(posts)).select(
        "emoji_key", emoji_display("emoji_key").alias("emoji"), "occurrences"
    )


def _top_keys(counts: DataFrame, k: int) -> DataFrame:
    return top_k(counts, k, [F.desc("occurrences"), F.asc("emoji_key")])


def top_emojis(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used emoji (display form) with their occurrences."""
    return _top_keys(_count_keys(emoji_rows(posts)), k).select(
        emoji_display("emoji_key").alias("emoji"), "occurrences"
    )


def top_emojis_distinct_posts(posts: DataFrame, k: int = 10) -> DataFrame:
    """The most used emoji counting each post once (its latest capture)."""
    latest = latest_captures(posts, derived={"keys": emoji_keys("content")})
    counts = _count_keys(latest.select(F.explode("keys").alias("emoji_key")))
    return _top_keys(counts, k).select(emoji_display("emoji_key").alias("emoji"), "occurrences")


def emoji_counts_per_day(posts: DataFrame) -> DataFrame:
    """Occurrences per (day, emoji key) for posts with a valid day."""
    dated = posts.select(dates.post_day("date").alias("day"), "content").where(
        F.col("day").isNotNull()
    )
    return _count_keys(emoji_rows(dated, "day"), "day")


def daily_top_emojis(posts: DataFrame, n: int = 3) -> DataFrame:
    """Per day, the ``n`` most used emoji with their rank."""
    top = top_n_per_group(
        emoji_counts_per_day(posts),
        ["day"],
        n,
        [F.desc("occurrences"), F.asc("emoji_key")],
        rank_col="day_rank",
    )
    return top.select(
        "day", "emoji_key", emoji_display("emoji_key").alias("emoji"), "occurrences", "day_rank"
    )


def author_emoji_usage(posts: DataFrame) -> DataFrame:
    """Occurrences per (named author, emoji key)."""
    named = posts.where(F.col("user.username").isNotNull()).select(
        F.col("user.username").alias("username"), "content"
    )
    return _count_keys(emoji_rows(named, "username"), "username")


def _distinct_keys(c: str = "content"):
    return F.array_sort(F.array_distinct(emoji_keys(c)))


def emoji_pairs(posts: DataFrame) -> DataFrame:
    """Posts using both emoji, for every unordered pair of distinct keys.

    Each post contributes the pairs of its own distinct keys, generated with
    array functions inside the JVM; pairs are then counted with map-side
    partial aggregation."""
    keys = posts.select(_distinct_keys().alias("k")).where(F.size("k") >= 2)
    pairs = keys.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("k") - 1),
                    lambda i: F.transform(
                        F.slice("k", i + 1, F.size("k") - i),
                        lambda b: F.struct(F.element_at("k", i).alias("key_a"), b.alias("key_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy("p.key_a", "p.key_b").agg(F.count(F.lit(1)).alias("posts"))


def engagement_by_emoji(posts: DataFrame) -> DataFrame:
    """Per key: distinct posts using it and their mean likes, latest captures."""
    latest = latest_captures(
        posts, ["like_count"], derived={"keys": F.array_distinct(emoji_keys("content"))}
    )
    per_post = latest.select("like_count", F.explode("keys").alias("emoji_key"))
    return per_post.groupBy("emoji_key").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("like_count").cast("double").alias("mean_likes")
    )


def post_emojis(posts: DataFrame) -> DataFrame:
    """Every emoji token of every distinct capture, with position and key."""
    return (
        posts.select("id", "scraped_at", F.posexplode(emoji_tokens("content")).alias("p", "token"))
        .select(
            "id", "scraped_at", (F.col("p") + 1).alias("pos"), "token", emoji_key("token").alias("emoji_key")
        )
        .distinct()
    )


def render_emoji_keys(posts: DataFrame) -> DataFrame:
    """Every distinct key found in the posts with its display glyph."""
    return (
        emoji_rows(posts)
        .select("emoji_key")
        .distinct()
        .select("emoji_key", emoji_display("emoji_key").alias("display"))
    )


def dictionary_keys(names: DataFrame) -> DataFrame:
    """``emoji_names`` with each entry's emoji reduced to its key."""
    return names.select("shortcode", emoji_key("emoji").alias("emoji_key"))


def emoji_occurrence_names(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Every emoji occurrence of every distinct capture with a shortcode name:
    the smallest dictionary shortcode whose emoji has the same key."""
    occurrences = post_emojis(posts).select("id", "scraped_at", "pos", "emoji_key")
    named = dictionary_keys(names).groupBy("emoji_key").agg(F.min("shortcode").alias("shortcode"))
    return occurrences.join(named, "emoji_key", "left").select(
        "id", "scraped_at", "pos", "emoji_key", "shortcode"
    )


def top_colon_tokens(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw ``:name:`` tokens."""
    counts = (
        posts.select(F.explode(colon_tokens("content")).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return top_k(counts, k, [F.desc("occurrences"), F.asc("token")])


def post_shortcodes(posts: DataFrame) -> DataFrame:
    """Every raw ``:name:`` token of every distinct capture, with position."""
    return (
        posts.select("id", "scraped_at", F.posexplode(colon_tokens("content")).alias("p", "token"))
        .select("id", "scraped_at", (F.col("p") + 1).alias("pos"), "token")
        .distinct()
    )


def resolve_typed_shortcodes(posts: DataFrame, names: DataFrame) -> DataFrame:
    """Every distinct typed token with its occurrences and the emoji it names.

    Tokens are counted first, so the dictionary join sees one row per distinct
    token rather than one per occurrence."""
    counts = (
        posts.select(F.explode(colon_tokens("content")).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    return counts.join(
        dictionary_keys(names).withColumnRenamed("shortcode", "token"), "token", "left"
    ).select("token", "occurrences", emoji_display("emoji_key").alias("emoji"))


def top_emojis_with_shortcodes(posts: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """The most used emoji when typed shortcodes from the dictionary count as
    the emoji they name."""
    from_glyphs = _count_keys(emoji_rows(posts))
    typed = (
        posts.select(F.explode(colon_tokens("content", SHORTCODE_NO_EMOJI_PATTERN)).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    from_codes = typed.join(
        dictionary_keys(names).withColumnRenamed("shortcode", "token"), "token"
    ).select("emoji_key", "occurrences")
    merged = from_glyphs.unionByName(from_codes).groupBy("emoji_key").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return _top_keys(merged, k).select(emoji_display("emoji_key").alias("emoji"), "occurrences")


# The reports above in DuckDB SQL over ``posts`` and ``emoji_names`` ---------

_KEYS = "SELECT unnest(" + sqltext.emoji_keys("content") + ") AS emoji_key FROM posts"
_KEY_COUNTS = "SELECT emoji_key, count(*) AS occurrences FROM (" + _KEYS + ") GROUP BY emoji_key"
_LATEST_POSTS = (
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) AS rn "
    "FROM posts) WHERE rn = 1)"
)

EMOJI_COUNTS_SQL = (
    "SELECT emoji_key, " + sqltext.emoji_display("emoji_key") + " AS emoji, occurrences FROM (" + _KEY_COUNTS + ")"
)

TOP_EMOJIS_SQL = (
    "SELECT " + sqltext.emoji_display("emoji_key") + " AS emoji, occurrences FROM (" + _KEY_COUNTS + ") "
    "ORDER BY occurrences DESC, emoji_key LIMIT 10"
)

TOP_EMOJIS_DISTINCT_POSTS_SQL = TOP_EMOJIS_SQL.replace("FROM posts", "FROM " + _LATEST_POSTS)

EMOJI_COUNTS_PER_DAY_SQL = (
    "SELECT day, emoji_key, count(*) AS occurrences FROM (SELECT day, unnest("
    + sqltext.emoji_keys("content") + ") AS emoji_key FROM (SELECT " + sqltext.day("date")
    + " AS day, content FROM posts) WHERE day IS NOT NULL) GROUP BY day, emoji_key"
)

DAILY_TOP_EMOJIS_SQL = (
    "SELECT day, emoji_key, " + sqltext.emoji_display("emoji_key") + " AS emoji, occurrences, day_rank FROM "
    "(SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY occurrences DESC, emoji_key) AS INTEGER) "
    "AS day_rank FROM (" + EMOJI_COUNTS_PER_DAY_SQL + ")) WHERE day_rank <= 3"
)

AUTHOR_EMOJI_USAGE_SQL = (
    'SELECT username, emoji_key, count(*) AS occurrences FROM (SELECT "user".username AS username, '
    "unnest(" + sqltext.emoji_keys("content") + ') AS emoji_key FROM posts WHERE "user".username IS NOT NULL) '
    "GROUP BY username, emoji_key"
)

EMOJI_PAIRS_SQL = (
    "WITH k AS (SELECT row_number() OVER () AS post, unnest(list_distinct("
    + sqltext.emoji_keys("content") + ")) AS emoji_key FROM posts) "
    "SELECT a.emoji_key AS key_a, b.emoji_key AS key_b, count(*) AS posts FROM k a JOIN k b "
    "ON a.post = b.post AND a.emoji_key < b.emoji_key GROUP BY 1, 2"
)

ENGAGEMENT_BY_EMOJI_SQL = (
    "SELECT emoji_key, count(*) AS posts, avg(like_count) AS mean_likes FROM (SELECT like_count, "
    "unnest(list_distinct(" + sqltext.emoji_keys("content") + ")) AS emoji_key FROM " + _LATEST_POSTS + ") "
    "GROUP BY emoji_key"
)

POST_EMOJIS_SQL = (
    "SELECT DISTINCT id, scraped_at, pos, token, " + sqltext.emoji_key("token") + " AS emoji_key FROM "
    "(SELECT id, scraped_at, unnest(generate_series(1, len(t))) :: INTEGER AS pos, unnest(t) AS token FROM "
    "(SELECT id, timezone('UTC', scraped_at) AS scraped_at, " + sqltext.emoji_tokens("content") + " AS t FROM posts))"
)

RENDER_EMOJI_KEYS_SQL = (
    "SELECT emoji_key, " + sqltext.emoji_display("emoji_key") + " AS display FROM (SELECT DISTINCT emoji_key "
    "FROM (" + _KEYS + "))"
)

EMOJI_OCCURRENCE_NAMES_SQL = (
    "SELECT o.id, o.scraped_at, o.pos, o.emoji_key, n.shortcode FROM (" + POST_EMOJIS_SQL + ") o "
    "LEFT JOIN (SELECT " + sqltext.emoji_key("emoji") + " AS emoji_key, min(shortcode) AS shortcode "
    "FROM emoji_names GROUP BY 1) n ON n.emoji_key = o.emoji_key"
)

_COLON = "SELECT unnest(" + sqltext.colon_tokens("content") + ") AS token FROM posts"

TOP_COLON_TOKENS_SQL = (
    "SELECT token, count(*) AS occurrences FROM (" + _COLON + ") GROUP BY token "
    "ORDER BY occurrences DESC, token LIMIT 10"
)

POST_SHORTCODES_SQL = (
    "SELECT DISTINCT id, scraped_at, pos, token FROM (SELECT id, scraped_at, "
    "unnest(generate_series(1, len(t))) :: INTEGER AS pos, unnest(t) AS token FROM "
    "(SELECT id, timezone('UTC', scraped_at) AS scraped_at, " + sqltext.colon_tokens("content") + " AS t FROM posts))"
)

RESOLVE_TYPED_SHORTCODES_SQL = (
    "SELECT c.token, c.occurrences, " + sqltext.emoji_display(sqltext.emoji_key("n.emoji")) + " AS emoji "
    "FROM (SELECT token, count(*) AS occurrences FROM (" + _COLON + ") GROUP BY token) c "
    "LEFT JOIN emoji_names n ON n.shortcode = c.token"
)

TOP_EMOJIS_WITH_SHORTCODES_SQL = (
    "WITH typed AS (SELECT unnest(regexp_extract_all(content, '" + SHORTCODE_NO_EMOJI_PATTERN + "')) AS token "
    "FROM posts), "
    "coded AS (SELECT " + sqltext.emoji_key("n.emoji") + " AS emoji_key FROM typed "
    "JOIN emoji_names n ON n.shortcode = typed.token), "
    "allkeys AS (" + _KEYS + " UNION ALL SELECT emoji_key FROM coded) "
    "SELECT " + sqltext.emoji_display("emoji_key") + " AS emoji, count(*) AS occurrences FROM allkeys "
    "GROUP BY emoji_key ORDER BY occurrences DESC, emoji_key LIMIT 10"
)
