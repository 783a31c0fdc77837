"""Reply trees with loops and long chains, sessions at their limits, captures
before an answer, mutual triangles and reruns of the nightly report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postscope.plans import daily, discussions, network
from postscope.sources.jsonl import read_posts_jsonl

POST = (
    "id bigint, in_reply_to_id bigint, user struct<username: string>, date string, content string, "
    "scraped_at timestamp, like_count bigint"
)


def _post(id, parent=None, name="ann", date="2022-09-01T10:00:00Z", content="", captured="2022-09-02 00:00:00", likes=0):
    return (id, parent, (name,), date, content, dt.datetime.fromisoformat(captured), likes)


def test_loops_have_no_root_and_long_chains_end(spark):
    chain = [(k, k - 1 if k else None) for k in range(300)]
    loops = [(1000, 1001), (1001, 1000), (1002, 1000), (1003, 1003)]
    nodes = spark.createDataFrame([*chain, *loops, (2000, 5), (3000, 99_999)], "id bigint, parent bigint")
    got = {r["id"]: (r["root"], r["depth"]) for r in discussions.tree_roots(nodes).collect()}
    assert got == {k: (0, k) for k in range(300)} | {2000: (0, 6), 3000: (3000, 0)}
    assert discussions.tree_roots(nodes.where("false")).count() == 0


def test_trees_count_replies_and_named_authors(spark):
    rows = [_post(1), _post(2, 1, "bob"), _post(3, 2, None), _post(4, 1, "ann"), _post(5), _post(6, 6)]
    got = [tuple(r) for r in discussions.reply_trees(spark.createDataFrame(rows, POST)).collect()]
    assert got == [(1, "ann", 3, 2, 2)]


def test_only_earlier_captures_count(spark):
    rows = [
        _post(1, captured="2022-09-01 10:00:00", likes=5),
        _post(1, captured="2022-09-01 11:00:00", likes=9),
        _post(2, 1, date="2022-09-01T13:00:00+02:00"),  # the instant of the second capture
        _post(3, 1, date="2022-09-01T11:00:01Z"),
        _post(4, 1, date="2022-09-01T09:00:00Z"),
        _post(5, 1, date="soon"),
    ]
    got = discussions.likes_when_answered(spark.createDataFrame(rows, POST)).collect()
    assert {r["answer_id"]: r["likes"] for r in got} == {2: 5, 3: 9, 4: None}


def test_triangles_need_all_six_directions(spark):
    said = {"ann": "@bob @bob @cat @dan @ann", "bob": "@ann @cat @dan", "cat": "@ann @bob", "dan": "@ann"}
    rows = [_post(k, name=n, content=t) for k, (n, t) in enumerate(said.items())]
    got = network.mention_triangles(spark.createDataFrame(rows, POST)).collect()
    assert [tuple(r) for r in got] == [("ann", "bob", "cat", 7)]


def test_reruns_replace_only_their_days(spark, tmp_path):
    out, line = str(tmp_path / "daily"), '{"id": %d, "date": "2022-09-0%dT08:00:00Z", "user": {"username": "eve"}, "content": "@x 🔥"}'
    posts = spark.createDataFrame([_post(1, content="@y"), _post(2, name=None)], POST)
    lines = [("a", 1, line % (1, 2)), ("a", 2, line % (7, 2)), ("a", 3, "{"), ("a", 4, '{"id": "7"}'), ("a", 5, "")]
    table = spark.createDataFrame(lines, "file string, line_no bigint, line string")
    for _ in range(2):
        daily.publish_daily_report(spark, posts, table, out)
    day = [dt.date(2022, 9, k) for k in (1, 2)]
    first, second = (day[0], 2, "ann", None, "y"), (day[1], 1, "eve", "🔥", "x")
    assert [tuple(r) for r in daily.read_daily_report(spark, out).orderBy("day").collect()] == [first, second]
    late = spark.createDataFrame([("b", 1, line % (8, 2)), ("b", 2, line % (9, 2))], table.schema)
    daily.publish_daily_report(spark, posts.where("false"), late.union(table.where("line_no = 2")), out)
    assert [tuple(r) for r in daily.read_daily_report(spark, out).orderBy("day").collect()] == [first, (day[1], 3, *second[2:])]
    bad = spark.read.parquet(f"{out}/unusable").select("line_no", "reason").distinct()
    assert {tuple(r) for r in bad.collect()} == {(3, "not_json"), (4, "no_id")}


def test_a_carriage_return_between_fields_is_white_space(spark, tmp_path):
    path = tmp_path / "drop.jsonl"
    path.write_bytes(b'{"id": 1,\r"content": "hi"}\r\n{"id": 2}\n{"id": 3}, {"id": 4}\n{"id": 5}] {}\n')
    got = read_posts_jsonl(spark, str(path)).select("id", "content").orderBy(F.asc_nulls_last("id")).collect()
    assert [tuple(r) for r in got] == [(1, "hi"), (2, None), (None, None), (None, None)]
