"""Delivered lines: strict parsing against Python's json module, quarantine
reasons, and ingestion that a rerun leaves unchanged."""

from __future__ import annotations

import collections
import json
import os

import pytest
from pyspark.sql import functions as F

from postscope.plans import drops
from postscope.sources.posts import read_post_lines
from postscope.streaming import arrivals


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from table_folders import data_root

    return os.path.join(data_root(), request.param)


def _python_record(line: str):
    """(kind, fields) of one line by Python's json module."""
    if line.strip(" \t\n\r\f\v") == "":
        return "blank", None
    try:
        v = json.loads(line)
    except ValueError:
        return "not_json", None
    if not isinstance(v, dict):
        return "not_object", None

    def typed(x, t):
        return x if isinstance(x, t) and not isinstance(x, bool) else None

    user = v.get("user")
    username = typed(user.get("username"), str) if isinstance(user, dict) else None
    ident = typed(v.get("id"), int)
    if ident is not None and not -(2**63) <= ident < 2**63:
        ident = None
    bad = not (user is None or isinstance(user, dict)) or any(
        v.get(k) is not None and not isinstance(v.get(k), str) for k in ("date", "content")
    )
    return ("bad_field" if bad else "object"), (ident, typed(v.get("date"), str), typed(v.get("content"), str), username)


def test_scan_matches_python_json(spark, folder):
    lines = read_post_lines(spark, folder)
    got = {(r["file"], r["line_no"]): tuple(r)[2:] for r in drops.scan_post_lines(lines).collect()}
    want = {}
    for r in lines.collect():
        kind, fields = _python_record(r["line"])
        if kind == "blank":
            continue
        want[(r["file"], r["line_no"])] = fields if fields is not None else (None, None, None, None)
    assert got == want


def test_quarantine_reasons_match_python_json(spark, folder):
    lines = read_post_lines(spark, folder)
    got = {(r["file"], r["line_no"]): r["reason"] for r in drops.quarantine_post_lines(lines).collect()}
    want = {}
    for r in lines.collect():
        kind, _ = _python_record(r["line"])
        if kind in ("not_json", "not_object", "bad_field"):
            want[(r["file"], r["line_no"])] = kind
    assert got == want
    assert collections.Counter(got.values())["not_json"] > 0


def test_ingest_rerun_loads_each_file_once(spark, folder, tmp_path):
    lines = read_post_lines(spark, folder)
    out = str(tmp_path / "ingest")
    drops.ingest_post_lines(spark, lines, out)
    first = sorted(tuple(r) for r in drops.read_ingested(spark, out).collect())
    drops.ingest_post_lines(spark, lines, out)
    second = sorted(tuple(r) for r in drops.read_ingested(spark, out).collect())
    assert first == second
    assert len(first) == drops.parsed_posts(lines).count()
    assert drops.read_ingested(spark, out, "quarantine").count() == drops.quarantine_post_lines(lines).count()


def test_a_corrected_file_replaces_its_rows_and_clears_its_bad_lines(spark, tmp_path):
    out = str(tmp_path / "ingest")
    schema = "file string, line_no bigint, line string"
    # Made-up deliveries: file a is cut off at first and delivered again.
    drops.ingest_post_lines(
        spark, spark.createDataFrame([("a", 1, '{"id": 1}'), ("a", 2, '{"id": 2'), ("b", 1, '{"id": 3}')], schema), out
    )
    assert [r["file"] for r in drops.read_ingested(spark, out, "quarantine").collect()] == ["a"]
    drops.ingest_post_lines(spark, spark.createDataFrame([("a", 1, '{"id": 1}'), ("a", 2, '{"id": 2}')], schema), out)
    assert drops.read_ingested(spark, out, "quarantine").count() == 0
    got = sorted((r["file"], r["line_no"], r["id"]) for r in drops.read_ingested(spark, out).collect())
    assert got == [("a", 1, 1), ("a", 2, 2), ("b", 1, 3)]


def test_lines_of_a_file_read_in_blocks_are_numbered_through(spark, tmp_path):
    name = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(name)
    # Made-up lines, some blank, in a file of many blocks.
    want = [f"line {i}" * (i % 4) for i in range(500)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "drop.jsonl").write_bytes("\n".join(want).encode() + b"\n")
    seen = []

    def keep(batch, _):
        seen.extend((r["line_no"], r["line"]) for r in arrivals.number_lines(batch).collect())

    spark.conf.set(name, "512")
    try:
        stream = arrivals.drops_stream(spark, str(tmp_path / "in"))
        query = stream.writeStream.foreachBatch(keep).option("checkpointLocation", str(tmp_path / "ck"))
        query.trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(name, usual)
    assert sorted(seen) == list(enumerate(want, 1))


def test_stream_ingest_matches_batch_ingest_across_restarts(spark, folder, tmp_path):
    lines = read_post_lines(spark, folder)
    root = str(tmp_path)
    files = sorted(r["file"] for r in lines.select("file").distinct().collect())
    half = files[: len(files) // 2]
    inbox = f"{root}/inbox"

    def deliver(names):
        (
            lines.where(F.col("file").isin(names))
            .repartition("file")
            .sortWithinPartitions("file", "line_no")
            .select("file", "line")
            .write.mode("append")
            .partitionBy("file")
            .text(inbox)
        )

    name = F.url_decode(F.regexp_extract(F.col("_metadata.file_path"), r"file=([^/]+)/[^/]+$", 1))
    out, ck = f"{root}/out", f"{root}/ck"
    for batch in (half, [f for f in files if f not in half]):
        deliver(batch)
        stream = arrivals.drops_stream(spark, inbox, files_per_batch=5, file_name=name)
        query = arrivals.start_ingest_drops(stream, out, ck)
        query.awaitTermination()
        assert query.exception() is None
    got = sorted(tuple(r) for r in arrivals.read_ingested_stream(spark, out).collect())
    want = sorted(tuple(r) for r in drops.parsed_posts(lines).collect())
    assert got == want
