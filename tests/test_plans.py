"""Physical plan shape of the headline reports: one scan reading only the
columns used, map-side partial aggregation, a top-k operator, no Python."""

from __future__ import annotations

import os
import re

import pytest

from postscope.plans import activity, emojis, mentions
from postscope.sources.posts import read_posts


@pytest.fixture(scope="module")
def posts(spark):
    from table_folders import data_root

    return read_posts(spark, os.path.join(data_root(), "sf0.01"))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    """The adaptive plan as it ran (shared subplans show as reused exchanges)."""
    df.collect()
    text = plan(df)
    return text.split("== Final Plan ==")[-1].split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "report, columns",
    [
        (activity.busiest_days_top_author, {"date", "user"}),
        (emojis.top_emojis, {"content"}),
        (mentions.top_mentions, {"content"}),
        (mentions.mention_reach, {"content", "user"}),
        (emojis.daily_top_emojis, {"content", "date"}),
    ],
)
def test_single_pruned_scan_without_python(posts, report, columns):
    df = report(posts)
    text = final_plan(df)
    scans = re.findall(r"FileScan parquet[^\n]*", text)
    assert len(scans) == 1, text
    read = re.search(r"ReadSchema: struct<(.*)>", scans[0]).group(1)
    top_level = {f.split(":")[0] for f in re.split(r",(?![^<]*>)", read)}
    assert top_level == columns
    assert "username" in read or "user" not in columns
    assert "display_name" not in read
    assert "Python" not in text and "ArrowEval" not in text


@pytest.mark.parametrize(
    "report", [activity.busiest_days_top_author, emojis.top_emojis, mentions.top_mentions]
)
def test_top_k_and_partial_aggregation(posts, report):
    text = plan(report(posts))
    assert "TakeOrderedAndProject" in text
    assert "partial_count" in text


def test_daily_top_n_limits_before_the_shuffle(posts):
    df = mentions.daily_top_mentions(posts)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_top_days_top_mention_broadcasts_only_bounded_sides(posts):
    text = plan(mentions.top_days_top_mention(posts))
    assert "BroadcastExchange" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_busiest_days_sorts_only_tied_leaders(posts):
    text = final_plan(activity.busiest_days_top_author(posts))
    assert "ReusedExchange" in text
    # The only sort-based aggregate (partial and final) is the string minimum
    # over tied authors; the per-(day, author) counts are hash-aggregated.
    sort_aggs = [line for line in text.splitlines() if "SortAggregate" in line]
    assert sort_aggs and all("min(username" in line for line in sort_aggs)
