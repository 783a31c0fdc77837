"""Reports on the real tables against the plain-Python statement of each rule.

Runs on the sf0.01 tables and on the small table with nulls, repeated rows
and repeated keys.  Row order is asserted for ranked reports."""

from __future__ import annotations

import collections
import os

import brute
import pytest

from postscope.plans import activity, emojis, mentions
from postscope.sources.posts import read_emoji_names, read_posts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from table_folders import data_root

    root = data_root()
    return os.path.join(root, request.param)


@pytest.fixture(scope="module")
def posts_py(folder):
    return brute.load(folder, "posts")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_busiest_days_top_author(spark, folder, posts_py):
    got = rows(activity.busiest_days_top_author(read_posts(spark, folder)))
    assert got == brute.busiest_days(posts_py)
    assert len(got) == 10


def test_busiest_days_top_author_utc(spark, folder, posts_py):
    got = rows(activity.busiest_days_top_author_utc(read_posts(spark, folder)))
    assert got == brute.busiest_days(posts_py, day_fn=brute.utc_label)


def test_busiest_days_distinct_posts(spark, folder, posts_py):
    got = rows(activity.busiest_days_distinct_posts(read_posts(spark, folder)))
    assert got == brute.busiest_days(brute.latest(posts_py))


def test_top_emojis(spark, folder, posts_py):
    got = rows(emojis.top_emojis(read_posts(spark, folder)))
    counts = collections.Counter()
    for p in posts_py:
        counts.update(brute.key(t) for t in brute.emoji_tokens(p["content"]))
    want = [(brute.display(k), n) for k, n in brute.top(counts, 10)]
    assert got == want


def test_emoji_counts_cover_every_key(spark, folder, posts_py):
    got = {r[0]: (r[1], r[2]) for r in rows(emojis.emoji_counts(read_posts(spark, folder)))}
    counts = collections.Counter()
    for p in posts_py:
        counts.update(brute.key(t) for t in brute.emoji_tokens(p["content"]))
    assert got == {k: (brute.display(k), n) for k, n in counts.items()}


def test_top_mentions(spark, folder, posts_py):
    got = rows(mentions.top_mentions(read_posts(spark, folder)))
    assert got == brute.top(brute.count_tokens(posts_py, brute.mentions), 10)


def test_mention_counts(spark, folder, posts_py):
    got = dict(rows(mentions.mention_counts(read_posts(spark, folder))))
    assert got == dict(brute.count_tokens(posts_py, brute.mentions))


def test_top_hashtags(spark, folder, posts_py):
    got = rows(mentions.top_hashtags(read_posts(spark, folder)))
    assert got == brute.top(brute.count_tokens(posts_py, brute.hashtags), 10)


def test_top_colon_tokens(spark, folder, posts_py):
    got = rows(emojis.top_colon_tokens(read_posts(spark, folder)))
    assert got == brute.top(brute.count_tokens(posts_py, brute.colon_tokens), 10)


def test_top_mentions_casefold(spark, folder, posts_py):
    got = rows(mentions.top_mentions_casefold(read_posts(spark, folder)))
    c = collections.Counter()
    for p in posts_py:
        c.update(h.lower() for h in brute.mentions(p["content"]))
    assert got == brute.top(c, 10)


def test_post_day_and_utc(spark, folder, posts_py):
    got = {(r[0], r[1]): r[2] for r in rows(activity.post_days(read_posts(spark, folder)))}
    want = {(p["id"], p["scraped_at"].replace(tzinfo=None)): brute.day(p["date"]) for p in posts_py}
    got = {(k[0], k[1].replace(tzinfo=None)): v for k, v in got.items()}
    assert got == want
    got_utc = {
        (r[0], r[1].replace(tzinfo=None)): r[2]
        for r in rows(activity.post_days_utc(read_posts(spark, folder)))
    }
    want_utc = {
        (p["id"], p["scraped_at"].replace(tzinfo=None)): brute.utc_label(p["date"]) for p in posts_py
    }
    assert got_utc == want_utc


def test_emoji_pairs(spark, folder, posts_py):
    got = {(a, b): n for a, b, n in rows(emojis.emoji_pairs(read_posts(spark, folder)))}
    want = collections.Counter()
    for p in posts_py:
        ks = sorted({brute.key(t) for t in brute.emoji_tokens(p["content"])})
        for i in range(len(ks)):
            for j in range(i + 1, len(ks)):
                want[(ks[i], ks[j])] += 1
    assert got == dict(want)


def test_top_emojis_with_shortcodes(spark, folder, posts_py):
    names = brute.load(folder, "emoji_names")
    by_code = {n["shortcode"]: brute.key(n["emoji"]) for n in names}
    got = rows(
        emojis.top_emojis_with_shortcodes(read_posts(spark, folder), read_emoji_names(spark, folder))
    )
    counts = collections.Counter()
    emoji_chars = brute.regex.compile(
        r"(?V1)[[\p{Emoji}--[\x00-\x7F]]\U0001F1E6-\U0001F1FF\uFE0F\u200D\u20E3\U000E0020-\U000E007F]"
    )
    for p in posts_py:
        text = p["content"]
        counts.update(brute.key(t) for t in brute.emoji_tokens(text))
        if text is None:
            continue
        masked = emoji_chars.sub(" ", text)
        for tok in brute.colon_tokens(masked):
            if tok in by_code:
                counts[by_code[tok]] += 1
    want = [(brute.display(k), n) for k, n in brute.top(counts, 10)]
    assert got == want
