"""The three headline reports on posts derived from the ``events`` table, a
second data set with known answers.

Each event becomes a made-up post: the event time as ISO-8601 text, a
username from the user id, and a text mixing a mention, one emoji repeated
one to three times, and one of a few tricky tails (a repeated accented
handle, a capitalised handle, an e-mail address, a clock time, a typed
shortcode).  Every 97th post has no text.  The expected rows were worked out
independently for the sf0.01 events."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from postscope.plans import activity, emojis, mentions

EMOJI_CHOICES = (
    "\U0001f602|\U0001f525|\U0001f44d|\U0001f49a|\U0001f621|✊|\U0001f33e|1\ufe0f\u20e3|"
    "\U0001f468\u200d\U0001f33e|\U0001f1ee\U0001f1f3|❤|❤\ufe0f|\U0001f64f\U0001f3fd|"
    "\U0001f69c|\U0001f64f"
)

DERIVE = f"""
SELECT event_id AS id,
       replace(substr(CAST(ts AS STRING), 1, 19), ' ', 'T') || '+00:00' AS date,
       'user_' || CAST(user_id AS STRING) AS username,
       CASE WHEN event_id % 97 = 0 THEN NULL
            WHEN event_id % 11 = 0 THEN event_type
            ELSE event_type
              || ' @user_' || CAST(CAST(floor(sqrt((event_id * 31 + user_id) % 400)) AS INT) AS STRING)
              || ' ' || repeat(
                   split_part('{EMOJI_CHOICES}', '|',
                              1 + CAST(floor(sqrt((event_id * 7 + user_id) % 225)) AS INT)),
                   1 + CAST(event_id % 3 AS INT))
              || CASE event_id % 13 WHEN 0 THEN ' @josé @josé' WHEN 1 THEN ' @User_19'
                      WHEN 2 THEN ' x@mail.example' WHEN 3 THEN ' at 10:30:45'
                      WHEN 4 THEN ' :tractor:' ELSE '' END
       END AS content
FROM events
"""


@pytest.fixture(scope="module")
def event_posts(spark):
    from table_folders import data_root

    spark.read.parquet(os.path.join(data_root(), "sf0.01", "events.parquet")).createOrReplaceTempView("events")
    derived = spark.sql(DERIVE)
    return derived.select("id", "date", F.struct("username").alias("user"), "content")


def test_busiest_days(event_posts):
    got = [tuple(r) for r in activity.busiest_days_top_author(event_posts).collect()]
    want = [
        ("2024-01-01", "user_143", 364, 6),
        ("2024-01-18", "user_10", 356, 6),
        ("2024-01-12", "user_47", 354, 7),
        ("2024-01-20", "user_131", 354, 6),
        ("2024-01-05", "user_128", 353, 8),
        ("2024-01-25", "user_116", 345, 9),
        ("2024-01-29", "user_8", 345, 7),
        ("2024-01-27", "user_81", 341, 6),
        ("2024-01-11", "user_47", 340, 7),
        ("2024-01-02", "user_49", 339, 8),
    ]
    assert got == [(dt.date.fromisoformat(d), u, n, m) for d, u, n, m in want]


def test_top_emojis(event_posts):
    got = [tuple(r) for r in emojis.top_emojis(event_posts).collect()]
    assert got == [
        ("❤\ufe0f", 3420),
        ("\U0001f64f", 2284),
        ("\U0001f69c", 2187),
        ("\U0001f64f\U0001f3fd", 2075),
        ("\U0001f1ee\U0001f1f3", 1410),
        ("\U0001f468\u200d\U0001f33e", 1398),
        ("1\ufe0f\u20e3", 1144),
        ("\U0001f33e", 1073),
        ("✊", 913),
        ("\U0001f621", 755),
    ]


def test_top_mentions(event_posts):
    got = [tuple(r) for r in mentions.top_mentions(event_posts).collect()]
    assert got == [
        ("josé", 1386),
        ("user_19", 877),
        ("user_18", 794),
        ("user_17", 785),
        ("user_16", 711),
        ("user_15", 706),
        ("User_19", 693),
        ("mail", 693),
        ("user_14", 667),
        ("user_13", 582),
    ]
