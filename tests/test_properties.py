"""Properties: extraction agrees with the plain-Python rules on random texts
built from tricky fragments, and reports do not depend on partitioning.

The texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postscope.functions.emoji import emoji_key, emoji_tokens
from postscope.functions.text import colon_tokens, hashtags, mentions
from postscope.plans import activity, emojis
from postscope.plans import mentions as mention_reports
from postscope.sources.posts import read_posts

FRAGMENTS = [
    "a", "Z", "\u00e9", "e\u0301", "\u0915", "\u093f", "\u00b2", "_", "1", "#", "*", " ", "\n",
    ":", "@", "\uff20", "x@y",
    "\ufe0f", "\u200d", "\u20e3", "\ufe0e",
    "\U0001f64f", "\U0001f3fd", "\U0001f69c", "\U0001f44d", "\u2764", "\u00a9", "\u261d",
    "\U0001f468", "\U0001f33e", "\U0001f525",
    "\U0001f1ee", "\U0001f1f3", "\U0001f1fa", "\U0001f1f8", "\U0001f3f4", "\U000e0067",
    "\U000e0062", "\U000e007f",
    "10:30:45", ":fire:", "https://t.co/x", "#tag", "@ana",
]

texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), min_size=0, max_size=12).map("".join),
    min_size=50,
    max_size=50,
)


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(texts)
def test_extractors_agree_with_python_rules(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {
        r["i"]: (r["m"], r["h"], r["c"], r["e"], r["k"])
        for r in df.select(
            "i",
            mentions("t").alias("m"),
            hashtags("t").alias("h"),
            colon_tokens("t").alias("c"),
            emoji_tokens("t").alias("e"),
            F.transform(emoji_tokens("t"), lambda x: emoji_key(x)).alias("k"),
        ).collect()
    }
    for i, t in enumerate(batch):
        want = (
            brute.mentions(t),
            brute.hashtags(t),
            brute.colon_tokens(t),
            brute.emoji_tokens(t),
            [brute.key(x) for x in brute.emoji_tokens(t)],
        )
        assert got[i] == want, repr(t)


date_texts = st.lists(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y}-{mo}-{d}{sep}{h}:{mi}{s}{frac}{zone}",
        st.sampled_from(["2022", "2024", "1999", "22"]),
        st.sampled_from(["01", "02", "09", "12", "13", "00", "9"]),
        st.sampled_from(["01", "28", "29", "30", "31", "32", "00"]),
        st.sampled_from(["T", " ", "t", "_"]),
        st.sampled_from(["00", "09", "23", "24", "7"]),
        st.sampled_from(["00", "30", "59", "60"]),
        st.sampled_from(["", ":00", ":59", ":60", ":5"]),
        st.sampled_from(["", ".1", ".123456", "."]),
        st.sampled_from(["", "Z", "+00:00", "-05:00", "+09:30", "+24:00", "+0530", "z"]),
    ),
    min_size=60,
    max_size=60,
)


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(date_texts)
def test_posting_days_agree_with_python_rules(spark, batch):
    from postscope.functions import dates

    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {
        r["i"]: (r["d"], r["u"])
        for r in df.select("i", dates.post_day("t").alias("d"), dates.post_day_utc_label("t").alias("u")).collect()
    }
    for i, t in enumerate(batch):
        assert got[i] == (brute.day(t), brute.utc_label(t)), t


def test_reports_do_not_depend_on_partitioning(spark):
    from table_folders import data_root

    posts = read_posts(spark, os.path.join(data_root(), "sf0.001"))
    for report in (activity.busiest_days_top_author, emojis.top_emojis, mention_reports.top_mentions):
        base = [tuple(r) for r in report(posts).collect()]
        for parts in (1, 3, 17):
            shuffled = posts.repartition(parts, F.rand(7))
            assert [tuple(r) for r in report(shuffled).collect()] == base


def test_two_fetch_modes_agree(spark):
    from postscope.sources.fetch import fetch_tuples

    df = spark.createDataFrame(
        [(dt.date(2022, 9, i), f"u{i}") for i in range(1, 25)], "day date, username string"
    ).repartition(5).orderBy("day")
    assert fetch_tuples(df, ["day", "username"], "collect") == fetch_tuples(df, ["day", "username"], "iterate")


json_values = st.sampled_from(
    ['"2022-09-12T08:00:00Z"', '"text @ana 🙏"', '"\\ud83d\\ude4f \\u00e9"', "12", "-3", "1.5", "1e3",
     "true", "null", "[]", "{}", '{"username": "bo"}', '{"username": 7}', '"x"', "99999999999999999999"]
)
json_lines = st.lists(
    st.one_of(
        st.builds(
            lambda i, d, c, u, extra: "{" + ", ".join(
                f'"{k}": {v}' for k, v in (("id", i), ("date", d), ("content", c), ("user", u), ("lang", extra)) if v is not None
            ) + "}",
            json_values, st.one_of(st.none(), json_values), st.one_of(st.none(), json_values),
            st.one_of(st.none(), json_values), st.one_of(st.none(), json_values),
        ),
        json_values,
        st.sampled_from(["", "   ", "\r", "\t", '{"date": "2022-', "[1, 2", "{,}", "nul", '{"a":1} x']),
    ).map(lambda s: s + ("\r" if len(s) % 3 == 0 else "")),
    min_size=40,
    max_size=40,
)


@settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(json_lines)
def test_line_parsing_agrees_with_python_json(spark, lines):
    from test_drops import _python_record

    from postscope.plans import drops

    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file string, line_no bigint, line string")
    scanned = {r["line_no"]: tuple(r)[2:] for r in drops.scan_post_lines(df).collect()}
    reasons = {r["line_no"]: r["reason"] for r in drops.quarantine_post_lines(df).collect()}
    for i, line in enumerate(lines):
        kind, fields = _python_record(line)
        if kind == "blank":
            assert i not in scanned and i not in reasons, repr(line)
            continue
        assert scanned[i] == (fields if fields is not None else (None,) * 4), repr(line)
        assert reasons.get(i) == (kind if kind != "object" else None), repr(line)
