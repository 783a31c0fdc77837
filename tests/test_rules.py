"""Single-value cases of each rule, and a small hand-written set of posts.

All posts, handles and dates below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postscope.functions import dates
from postscope.functions.emoji import emoji_display, emoji_key, emoji_tokens
from postscope.functions.text import colon_tokens, hashtags, mentions
from postscope.plans import activity, emojis
from postscope.plans import mentions as mention_reports


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, day, utc",
    [
        ("2021-02-24T23:30:00-05:00", dt.date(2021, 2, 24), "2021-02-25"),
        ("2022-09-12T08:00:00+05:30", dt.date(2022, 9, 12), "2022-09-12"),
        ("2022-09-12T01:00:00+05:30", dt.date(2022, 9, 12), "2022-09-11"),
        ("2022-09-12T08:00:00Z", dt.date(2022, 9, 12), "2022-09-12"),
        ("2022-09-12T08:00:00.123+00:00", dt.date(2022, 9, 12), "2022-09-12"),
        ("2022-09-12 08:00", dt.date(2022, 9, 12), "2022-09-12"),
        ("2022-09-12T08:00:00", dt.date(2022, 9, 12), "2022-09-12"),
        ("nope", None, None),
        ("", None, None),
        ("   ", None, None),
        (None, None, None),
        ("31/09/2022 10:00", None, None),
        ("2022-09-31T10:00:00+00:00", None, None),
        ("2022-13-01T00:00:00+00:00", None, None),
        ("2022-02-29T00:00:00Z", None, None),
        ("2024-02-29T00:00:00Z", dt.date(2024, 2, 29), "2024-02-29"),
        ("2022-09-12T25:00:00Z", None, None),
        ("2022-09-12T10:61:00Z", None, None),
        ("Sep 12, 2022", None, None),
        ("2022-09-12", None, None),
        ("2022-09-12T08:00:00Z\n", None, None),
        ("2022-09-12T08:00:00+19:00", dt.date(2022, 9, 12), "2022-09-11"),
        ("2022-09-12T08:00:00-23:59", dt.date(2022, 9, 12), "2022-09-13"),
    ],
)
def test_posting_days(spark, text, day, utc):
    assert one(spark, dates.post_day, text) == day
    assert one(spark, dates.post_day_utc_label, text) == utc
    assert one(spark, dates.is_valid_post_date, text) is (day is not None)


def test_written_day_takes_a_bare_date(spark):
    assert one(spark, dates.written_day, "2022-09-12") == dt.date(2022, 9, 12)
    assert one(spark, dates.written_day, "2022-09-12\n") is None
    assert one(spark, dates.written_day, "2022-09-31") is None


def test_emoji_newer_than_unicode_15_1_are_no_tokens(spark):
    assert one(spark, emoji_tokens, "\U0001fae9 \U0001fae8") == ["\U0001fae8"]


@pytest.mark.parametrize(
    "text, want",
    [
        ("@ana @Ana @ana", ["ana", "Ana", "ana"]),
        ("x@mail.com", ["mail"]),
        ("@josé @किसान @a²", ["josé", "क", "a²"]),
        ("@@bo @ @_ @a-b @a@b", ["bo", "_", "a", "a", "b"]),
        ("@café", ["cafe"]),
        ("＠fullwidth @x's @y:", ["x", "y"]),
        (None, None),
    ],
)
def test_mentions(spark, text, want):
    assert one(spark, mentions, text) == want


def test_hashtags(spark):
    assert one(spark, hashtags, "#a #B_2 # #⃣ x#y ##z") == ["a", "B_2", "y", "z"]


@pytest.mark.parametrize(
    "text, want",
    [
        ("10:30:45 :tractor: :a b:", [":30:", ":tractor:"]),
        (":a:b:c:", [":a:", ":c:"]),
        (":Fire: :x y:", [":Fire:"]),
    ],
)
def test_colon_tokens(spark, text, want):
    assert one(spark, colon_tokens, text) == want


@pytest.mark.parametrize(
    "text, want",
    [
        ("🙏🙏 🚜", ["🙏", "🙏", "🚜"]),
        ("🙏🏽🙏", ["🙏🏽", "🙏"]),
        ("🚜🏽", ["🚜", "🏽"]),
        ("🇮🇳🇺🇸", ["🇮🇳", "🇺🇸"]),
        ("👨‍👩‍👧‍👦", ["👨‍👩‍👧‍👦"]),
        ("1️⃣ 1 # #⃣", ["1️⃣", "#⃣"]),
        ("©", ["©"]),
        ("10:30:45 :tractor:", []),
        ("https://t.co/x🙏", ["🙏"]),
        ("❤ ❤️", ["❤", "❤️"]),
        ("🏴\U000e0067\U000e0062\U000e0065\U000e006e\U000e0067\U000e007f", ["🏴\U000e0067\U000e0062\U000e0065\U000e006e\U000e0067\U000e007f"]),
        ("☝️🏽 ok", ["☝️🏽"]),
        ("word😂word😂", ["😂", "😂"]),
    ],
)
def test_emoji_tokens(spark, text, want):
    assert one(spark, emoji_tokens, text) == want


@pytest.mark.parametrize(
    "token, key, display",
    [
        ("❤", "❤", "❤️"),
        ("❤️", "❤", "❤️"),
        ("1️⃣", "1⃣", "1️⃣"),
        ("🙏🏽", "🙏🏽", "🙏🏽"),
        ("☝️🏽", "☝🏽", "☝🏽"),
        ("👁️‍🗨️", "👁‍🗨", "👁️‍🗨️"),
        ("🇮🇳", "🇮🇳", "🇮🇳"),
    ],
)
def test_emoji_key_and_display(spark, token, key, display):
    assert one(spark, emoji_key, token) == key
    assert one(spark, emoji_display, key) == display
    assert display.replace("️", "") == key


# A made-up drop: two days, a late-evening post with a negative offset, a
# null text, a post without author and a malformed date.
HAND_POSTS = [
    ("2021-02-12T08:00:00+00:00", "ana", "@zoe 🙏🙏"),
    ("2021-02-12T09:00:00+00:00", "zoe", "@ana @ana 🚜"),
    ("2021-02-12T23:30:00-05:00", "zoe", "at 10:30:45"),
    ("2021-02-13T01:00:00+00:00", "cy", None),
    ("2021-02-13T02:00:00+00:00", "bo", "x@mail.com ❤"),
    ("2021-02-13T03:00:00+00:00", None, "❤️ 🙏"),
    ("nope", "ana", "@Ana"),
]


@pytest.fixture()
def hand_posts(spark):
    return spark.createDataFrame(
        [(d, None if u is None else (u,), c) for d, u, c in HAND_POSTS],
        "date string, user struct<username: string>, content string",
    )


def test_hand_written_busiest_days(hand_posts):
    got = [tuple(r) for r in activity.busiest_days_top_author(hand_posts).collect()]
    assert got == [(dt.date(2021, 2, 12), "zoe", 3, 2), (dt.date(2021, 2, 13), "bo", 3, 1)]


def test_hand_written_top_emojis(hand_posts):
    got = [tuple(r) for r in emojis.top_emojis(hand_posts).collect()]
    assert got == [("🙏", 3), ("❤️", 2), ("🚜", 1)]


def test_hand_written_top_mentions(hand_posts):
    got = [tuple(r) for r in mention_reports.top_mentions(hand_posts).collect()]
    assert got == [("ana", 2), ("Ana", 1), ("mail", 1), ("zoe", 1)]


def test_empty_input_gives_empty_results(spark):
    empty = spark.createDataFrame([], "date string, user struct<username: string>, content string")
    assert activity.busiest_days_top_author(empty).count() == 0
    assert emojis.top_emojis(empty).count() == 0
    assert mention_reports.top_mentions(empty).count() == 0


def test_null_author_loses_ties_but_can_lead(spark):
    rows = [("2021-02-12T08:00:00Z", None)] * 2 + [("2021-02-12T09:00:00Z", ("b",))] * 2
    rows += [("2021-02-13T08:00:00Z", None)] * 3 + [("2021-02-13T09:00:00Z", ("c",))]
    posts = spark.createDataFrame(
        [(d, u, "") for d, u in rows], "date string, user struct<username: string>, content string"
    )
    got = {r["day"]: (r["username"], r["user_posts"]) for r in activity.top_author_per_day(posts).collect()}
    assert got == {dt.date(2021, 2, 12): ("b", 2), dt.date(2021, 2, 13): (None, 3)}
