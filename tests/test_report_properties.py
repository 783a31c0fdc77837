"""Reports on random small sets of made-up posts, where ties are common,
against the plain-Python statement of each rule."""

from __future__ import annotations

import collections

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from postscope.plans import activity, emojis, mentions

DATES = ["2022-09-01T10:00:00Z", "2022-09-01T23:30:00-05:00", "2022-09-02T01:00:00+09:00",
         "2022-09-03T12:00:00+00:00", "nope", None, "2022-09-31T10:00:00Z"]
AUTHORS = ["ana", "Ana", "bo", "zoe", None]
TEXTS = ["@ana", "@bo 🙏", "🙏🏽 @Ana", "❤ ❤️", "@zoe @zoe", "🇮🇳", None, "", "x@mail.com 1️⃣", "#tag 🚜"]

posts_strategy = st.lists(
    st.tuples(st.sampled_from(DATES), st.sampled_from(AUTHORS), st.sampled_from(TEXTS)),
    min_size=0,
    max_size=40,
)


def frame(spark, rows):
    return spark.createDataFrame(
        [(i, d, None if a is None else (a,), t) for i, (d, a, t) in enumerate(rows)],
        "id bigint, date string, user struct<username: string>, content string",
    )


def as_posts(rows):
    return [{"id": i, "date": d, "user": None if a is None else {"username": a}, "content": t} for i, (d, a, t) in enumerate(rows)]


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(posts_strategy)
def test_headline_reports(spark, rows):
    df, py = frame(spark, rows), as_posts(rows)
    assert [tuple(r) for r in activity.busiest_days_top_author(df, k=2).collect()] == brute.busiest_days(py, k=2)
    counts = collections.Counter()
    for p in py:
        counts.update(brute.key(t) for t in brute.emoji_tokens(p["content"]))
    assert [tuple(r) for r in emojis.top_emojis(df, k=3).collect()] == [
        (brute.display(k), n) for k, n in brute.top(counts, 3)
    ]
    assert [tuple(r) for r in mentions.top_mentions(df, k=3).collect()] == brute.top(
        brute.count_tokens(py, brute.mentions), 3
    )


@settings(max_examples=10, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(posts_strategy)
def test_day_reports(spark, rows):
    df, py = frame(spark, rows), as_posts(rows)
    per_day = collections.defaultdict(collections.Counter)
    for p in py:
        d = brute.day(p["date"])
        if d is not None:
            per_day[d][brute.username(p)] += 1
    got = {r["day"]: (r["username"], r["user_posts"], r["day_posts"]) for r in activity.top_author_per_day(df).collect()}
    want = {d: brute.leader(c) + (sum(c.values()),) for d, c in per_day.items()}
    assert got == want
    ranks = {(r["day"], r["username"]): (r["day_rank"], r["row_rank"]) for r in activity.author_day_rank(df).collect()}
    want_ranks = {}
    for d, c in per_day.items():
        named = sorted(((n, u) for u, n in c.items() if u is not None), key=lambda x: (-x[0], x[1]))
        for pos, (n, u) in enumerate(named, start=1):
            want_ranks[(d, u)] = (1 + sum(1 for m, _ in named if m > n), pos)
    assert ranks == want_ranks
    top = {r["day"]: (r["day_posts"], r["username"], r["mentions"]) for r in mentions.top_days_top_mention(df, k=2).collect()}
    busiest = sorted(((d, sum(c.values())) for d, c in per_day.items()), key=lambda x: (-x[1], x[0]))[:2]
    want_top = {}
    for d, n in busiest:
        mc = collections.Counter()
        for p in py:
            if brute.day(p["date"]) == d:
                mc.update(brute.mentions(p["content"]))
        best = brute.top(mc, 1)
        want_top[d] = (n, best[0][0], best[0][1]) if best else (n, None, 0)
    assert top == want_top


def test_empty_days_and_dates(spark):
    df = frame(spark, [("nope", "ana", "@bo"), (None, None, None)])
    assert activity.busiest_days_top_author(df).count() == 0
    assert [tuple(r) for r in activity.posts_per_day(df).collect()] == [(None, 2)]
    assert activity.top_author_per_day(df).count() == 0
