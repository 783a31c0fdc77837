"""Streams stop and resume from their checkpoints without double counting,
and end at the batch reports' results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from postscope.plans import activity, emojis, mentions
from postscope.sources.posts import read_posts
from postscope.streaming import arrivals, running


@pytest.fixture(scope="module")
def posts(spark):
    from table_folders import data_root

    return read_posts(spark, os.path.join(data_root(), "sf0.01"))


def _write_chunks(posts, root: str, parts: int) -> list[str]:
    """Split posts into ``parts`` capture-time ranges, one folder each."""
    cuts = posts.select(
        F.percentile_approx(F.unix_micros("scraped_at"), [i / parts for i in range(1, parts)], 10000)
    ).first()[0]
    bounds = [None, *cuts, None]
    paths = []
    for i in range(parts):
        part = posts
        if bounds[i] is not None:
            part = part.where(F.unix_micros("scraped_at") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.unix_micros("scraped_at") <= bounds[i + 1])
        path = f"{root}/staged/chunk{i:02d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _deliver(spark, staged: str, inbox: str, name: str) -> None:
    """Deliver one staged chunk to the stream's inbox (a copy, made with Spark)."""
    spark.read.parquet(staged).coalesce(1).write.parquet(f"{inbox}/{name}")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_running_reports_resume_without_double_counting(spark, posts, tmp_path):
    root = str(tmp_path)
    staged = _write_chunks(posts, root, 3)
    inbox = f"{root}/inbox"
    outs = {n: (f"{root}/{n}", f"{root}/{n}-ck") for n in ("days", "mentions", "emojis", "busiest")}

    def run_all():
        stream = running.posts_stream(spark, inbox + "/*/*.parquet")
        _run(running.start_posts_per_day(stream, *outs["days"]))
        _run(running.start_top_mentions(stream, *outs["mentions"]))
        _run(running.start_top_emojis(stream, *outs["emojis"]))
        _run(running.start_busiest_days_top_author(stream, *outs["busiest"]))

    _deliver(spark, staged[0], inbox, "c0")
    run_all()
    _deliver(spark, staged[1], inbox, "c1")
    _deliver(spark, staged[2], inbox, "c2")
    run_all()

    want_days = activity.posts_per_day(posts).where(F.col("day").isNotNull())
    assert rows(running.read_posts_per_day(spark, outs["days"][0])) == rows(want_days)
    assert [tuple(r) for r in running.read_top_mentions(spark, outs["mentions"][0]).collect()] == [
        tuple(r) for r in mentions.top_mentions(posts).collect()
    ]
    assert [tuple(r) for r in running.read_top_emojis(spark, outs["emojis"][0]).collect()] == [
        tuple(r) for r in emojis.top_emojis(posts).collect()
    ]
    assert [tuple(r) for r in running.read_busiest_days_top_author(spark, outs["busiest"][0]).collect()] == [
        tuple(r) for r in activity.busiest_days_top_author(posts).collect()
    ]
    # One snapshot per micro-batch: each delivered chunk was its own batch.
    batches = spark.read.parquet(outs["days"][0]).select("batch_id").distinct().count()
    assert batches == 3


def test_first_arrivals_emit_each_post_once(spark, posts, tmp_path):
    root = str(tmp_path)
    staged = _write_chunks(posts, root, 3)
    inbox, out, ck = f"{root}/inbox", f"{root}/first", f"{root}/first-ck"
    for i, path in enumerate(staged):
        _deliver(spark, path, inbox, f"c{i}")
        stream = running.posts_stream(spark, inbox + "/*/*.parquet")
        _run(arrivals.start_first_arrivals(stream, out, ck))
    got = arrivals.read_first_arrivals(spark, out)
    assert got.count() == got.select("id").distinct().count()
    first = (
        posts.groupBy("id")
        .agg(F.min(F.struct("scraped_at", F.col("user.username").alias("u"), "date", "content", "like_count")).alias("f"))
        .select("id", "f.scraped_at", F.col("f.u").alias("username"), "f.date", "f.content", "f.like_count")
    )
    assert rows(got) == rows(first)


def test_watermarked_days_close_and_drop_late_posts(spark, tmp_path):
    # Made-up posting days of three deliveries; each ends with a post that moves
    # the watermark to two days before it.
    deliveries = [[1, 1, 2, 10], [2, 9, 20], [10, 19, 30]]
    inbox, out, ck = f"{tmp_path}/inbox", f"{tmp_path}/days", f"{tmp_path}/days-ck"
    for i, days in enumerate(deliveries):
        made = spark.createDataFrame([(f"2022-09-{d:02d}T12:00:00Z",) for d in days], "date string")
        made.coalesce(1).write.parquet(f"{inbox}/c{i}")
        stream = running.posts_stream(spark, inbox + "/*/*.parquet")
        _run(arrivals.start_posts_per_utc_day(stream, out, ck, lateness="2 days"))
    got = {r["day"].day: r["posts"] for r in spark.read.schema("day date, posts bigint").parquet(out).collect()}
    # Days 2 and 10 were closed when their second posts came; day 30 is open.
    assert got == {1: 2, 2: 1, 9: 1, 10: 1, 19: 1, 20: 1}


def test_reports_without_rows_are_empty(spark, posts, tmp_path):
    inbox = f"{tmp_path}/inbox"
    posts.limit(0).coalesce(1).write.parquet(f"{inbox}/none")
    stream = running.posts_stream(spark, inbox + "/*/*.parquet")
    _run(running.start_top_emojis(stream, f"{tmp_path}/e", f"{tmp_path}/e-ck"))
    assert running.read_top_emojis(spark, f"{tmp_path}/e").collect() == []


def test_running_top_k_with_many_ties(spark, tmp_path):
    import random

    # Made-up posts over a handful of handles and emoji, so counts tie often
    # and the top three change from one micro-batch to the next.
    rng = random.Random(7)
    handles = ["@a", "@b", "@c", "@d", "@e"]
    glyphs = ["\U0001f64f", "\U0001f69c", "\u2764", "\u2764\ufe0f", "\U0001f525"]
    root = str(tmp_path)
    posts = []
    for batch in range(5):
        rows = [
            (batch * 100 + i, "2022-09-01T10:00:00Z", " ".join(rng.sample(handles, 2) + rng.sample(glyphs, 2)))
            for i in range(rng.randint(1, 6))
        ]
        posts.extend(rows)
        df = spark.createDataFrame(rows, "id bigint, date string, content string").select(
            "id",
            F.lit(None).cast("string").alias("url"),
            "date",
            "content",
            F.struct(F.lit("u").alias("username")).alias("user"),
            F.current_timestamp().alias("scraped_at"),
        )
        df.coalesce(1).write.parquet(f"{root}/inbox/b{batch}")
    stream = running.posts_stream(spark, f"{root}/inbox/*/*.parquet")
    _run(running.start_top_mentions(stream, f"{root}/m", f"{root}/m-ck", k=3))
    _run(running.start_top_emojis(stream, f"{root}/e", f"{root}/e-ck", k=3))
    batch_posts = spark.createDataFrame(posts, "id bigint, date string, content string")
    assert [tuple(r) for r in running.read_top_mentions(spark, f"{root}/m").collect()] == [
        tuple(r) for r in mentions.top_mentions(batch_posts, k=3).collect()
    ]
    assert [tuple(r) for r in running.read_top_emojis(spark, f"{root}/e").collect()] == [
        tuple(r) for r in emojis.top_emojis(batch_posts, k=3).collect()
    ]


def test_each_micro_batch_updates_its_state_once(spark, tmp_path):
    # Made-up posts: every delivery mentions the same two handles, with one emoji, on one day.
    inbox = f"{tmp_path}/inbox"
    for batch in range(3):
        rows = [(k, "2022-09-01T10:00:00Z", "@a @b \U0001f64f") for k in range(batch + 1)]
        spark.createDataFrame(rows, "id bigint, date string, content string").coalesce(1).write.parquet(f"{inbox}/b{batch}")
    stream = running.posts_stream(spark, f"{inbox}/*/*.parquet")
    reports = [(running.start_top_mentions, 2), (running.start_top_emojis, 1), (running.start_posts_per_day, 1)]
    for start, keys in reports:
        query = start(stream, f"{tmp_path}/{start.__name__}", f"{tmp_path}/{start.__name__}-ck")
        _run(query)
        assert [p.stateOperators[0].numRowsUpdated for p in query.recentProgress if p.numInputRows] == [keys] * 3
    assert [tuple(r) for r in running.read_top_mentions(spark, f"{tmp_path}/start_top_mentions").collect()] == [("a", 6), ("b", 6)]
