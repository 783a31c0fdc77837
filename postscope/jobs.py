"""Every report as a job of ``(spark, folder)``.

``folder`` holds the tables as ``<name>.parquet``.  Each job reads what it
needs and returns the report's DataFrame without running it; the caller
decides whether to collect, write or stream it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import activity, approximate, bursts, daily, discussions, drops, emojis, mentions, network, rules, sessions, suggest
from .session import work_dir
from .sources.posts import read_emoji_names, read_post_lines, read_posts, read_topic_posts


# Busiest days and authors
def busiest_days_top_author(spark: SparkSession, folder: str) -> DataFrame:
    return activity.busiest_days_top_author(read_posts(spark, folder))


def busiest_days_top_author_utc(spark: SparkSession, folder: str) -> DataFrame:
    return activity.busiest_days_top_author_utc(read_posts(spark, folder))


def busiest_days_distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.busiest_days_distinct_posts(read_posts(spark, folder))


def top_author_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return activity.top_author_per_day(read_posts(spark, folder))


def max_author_posts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return activity.max_author_posts_per_day(read_posts(spark, folder))


def posts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return activity.posts_per_day(read_posts(spark, folder))


def posts_per_day_author(spark: SparkSession, folder: str) -> DataFrame:
    return activity.posts_per_day_author(read_posts(spark, folder))


def distinct_authors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return activity.distinct_authors_per_day(read_posts(spark, folder))


def top_days_author_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return activity.top_days_author_breakdown(read_posts(spark, folder))


def author_day_rank(spark: SparkSession, folder: str) -> DataFrame:
    return activity.author_day_rank(read_posts(spark, folder))


def top_authors(spark: SparkSession, folder: str) -> DataFrame:
    return activity.top_authors(read_posts(spark, folder))


def posts_per_author(spark: SparkSession, folder: str) -> DataFrame:
    return activity.posts_per_author(read_posts(spark, folder))


def post_day(spark: SparkSession, folder: str) -> DataFrame:
    return activity.post_days(read_posts(spark, folder))


def post_day_utc(spark: SparkSession, folder: str) -> DataFrame:
    return activity.post_days_utc(read_posts(spark, folder))


def invalid_post_dates(spark: SparkSession, folder: str) -> DataFrame:
    return activity.invalid_post_dates(read_posts(spark, folder))


def latest_post_versions(spark: SparkSession, folder: str) -> DataFrame:
    return activity.latest_post_versions(read_posts(spark, folder))


# Mentions and tags
def top_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.top_mentions(read_posts(spark, folder))


def mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.mention_counts(read_posts(spark, folder))


def top_mentions_distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.top_mentions_distinct_posts(read_posts(spark, folder))


def top_mentions_casefold(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.top_mentions_casefold(read_posts(spark, folder))


def top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.top_hashtags(read_posts(spark, folder))


def mention_edges(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.mention_edges(read_posts(spark, folder))


def mention_reach(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.mention_reach(read_posts(spark, folder))


def mention_counts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.mention_counts_per_day(read_posts(spark, folder))


def daily_top_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.daily_top_mentions(read_posts(spark, folder))


def trending_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.trending_mentions(read_posts(spark, folder))


def mention_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.mention_activity_span(read_posts(spark, folder))


def top_days_top_mention(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.top_days_top_mention(read_posts(spark, folder))


def top_mentions_platform(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.top_mentions_platform(read_posts(spark, folder))


def post_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.post_mentions(read_posts(spark, folder))


# Emoji
def top_emojis(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.top_emojis(read_posts(spark, folder))


def emoji_counts(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.emoji_counts(read_posts(spark, folder))


def top_emojis_distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.top_emojis_distinct_posts(read_posts(spark, folder))


def emoji_counts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.emoji_counts_per_day(read_posts(spark, folder))


def daily_top_emojis(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.daily_top_emojis(read_posts(spark, folder))


def author_emoji_usage(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.author_emoji_usage(read_posts(spark, folder))


def emoji_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.emoji_pairs(read_posts(spark, folder))


def engagement_by_emoji(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.engagement_by_emoji(read_posts(spark, folder))


def post_emojis(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.post_emojis(read_posts(spark, folder))


def render_emoji_keys(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.render_emoji_keys(read_posts(spark, folder))


def emoji_occurrence_names(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.emoji_occurrence_names(read_posts(spark, folder), read_emoji_names(spark, folder))


def top_colon_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.top_colon_tokens(read_posts(spark, folder))


def post_shortcodes(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.post_shortcodes(read_posts(spark, folder))


def resolve_typed_shortcodes(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.resolve_typed_shortcodes(read_posts(spark, folder), read_emoji_names(spark, folder))


def top_emojis_with_shortcodes(spark: SparkSession, folder: str) -> DataFrame:
    return emojis.top_emojis_with_shortcodes(
        read_posts(spark, folder), read_emoji_names(spark, folder)
    )


# Delivered lines
def scan_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    return drops.scan_post_lines(read_post_lines(spark, folder))


def quarantine_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the quarantine to its own table under the shared folder and
    returns that table."""
    out = work_dir(spark, "quarantine")
    drops.quarantine_post_lines(read_post_lines(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def ingest_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the delivered lines into a posts table and a quarantine under the
    shared folder and returns the posts table."""
    out = work_dir(spark, "ingest")
    drops.ingest_post_lines(spark, read_post_lines(spark, folder), out)
    return drops.read_ingested(spark, out)


# Mention network
def mention_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return network.mention_pagerank(read_posts(spark, folder))


def mention_components(spark: SparkSession, folder: str) -> DataFrame:
    return network.mention_components(read_posts(spark, folder))


# Approximate reports
def approx_distinct_authors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_distinct_authors_per_day(read_posts(spark, folder))


def approx_distinct_handles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_distinct_handles(read_posts(spark, folder))


def approx_top_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_top_mentions(read_posts(spark, folder))


def approx_emoji_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_emoji_counts(read_posts(spark, folder))


def author_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.author_activity_quantiles(read_posts(spark, folder))


# Emoji suggestion
def emoji_suggestion_model(spark: SparkSession, folder: str) -> DataFrame:
    return suggest.emoji_suggestions(read_posts(spark, folder))


# Further reports
def daily_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.daily_top_hashtags(read_posts(spark, folder))


def mention_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.mention_case_variants(read_posts(spark, folder))


def hashtag_counts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.hashtag_counts_per_day(read_posts(spark, folder))


def posts_per_utc_hour(spark: SparkSession, folder: str) -> DataFrame:
    return activity.posts_per_utc_hour(read_posts(spark, folder))


def top_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return activity.top_conversations(read_posts(spark, folder))


def capture_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.capture_delay_quantiles(read_posts(spark, folder))


# Discussions, sessions and the nightly report
def reply_trees(spark: SparkSession, folder: str) -> DataFrame:
    return discussions.reply_trees(read_posts(spark, folder))


def likes_when_answered(spark: SparkSession, folder: str) -> DataFrame:
    return discussions.likes_when_answered(read_posts(spark, folder))


def author_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.author_sessions(read_posts(spark, folder))


def mention_triangles(spark: SparkSession, folder: str) -> DataFrame:
    return network.mention_triangles(read_posts(spark, folder))


def mention_cores(spark: SparkSession, folder: str) -> DataFrame:
    return network.mention_cores(read_posts(spark, folder))


def mention_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return bursts.mention_bursts(read_posts(spark, folder))


def topic_emoji_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rules.topic_emoji_rules(read_topic_posts(spark, folder))


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the nightly report to a new working folder and read it."""
    out = work_dir(spark, "daily")
    daily.publish_daily_report(spark, read_posts(spark, folder), read_post_lines(spark, folder), out)
    return daily.read_daily_report(spark, out)
