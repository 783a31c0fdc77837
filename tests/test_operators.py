"""Building blocks on made-up rows: positions in large groups, arg-max
leaders with null keys, latest captures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from postscope.operators.ranking import leader, positions_within, top_k, top_n_per_group


def test_positions_within_spreads_one_large_group(spark):
    rows = [("big", i % 13, f"u{i:04d}") for i in range(1000)] + [("small", 1, "a"), ("small", 1, "b")]
    df = spark.createDataFrame(rows, "g string, n int, name string")
    got = positions_within(df, ["g"], [F.desc("n"), F.asc("name")], name="pos", partitions=7)
    by_group = {}
    for r in got.collect():
        by_group.setdefault(r["g"], []).append((r["pos"], -r["n"], r["name"]))
    for members in by_group.values():
        members.sort()
        assert [m[0] for m in members] == list(range(1, len(members) + 1))
        assert [m[1:] for m in members] == sorted(m[1:] for m in members)


def test_leader_breaks_ties_and_null_loses(spark):
    df = spark.createDataFrame(
        [("a", None, 3), ("a", "zed", 3), ("a", "amy", 3), ("b", None, 4), ("b", "x", 2)],
        "g string, k string, n int",
    )
    got = {r["g"]: (r["b"]["key"], r["b"]["count"]) for r in df.groupBy("g").agg(leader("n", "k").alias("b")).collect()}
    assert got == {"a": ("amy", 3), "b": (None, 4)}


def test_top_k_and_top_n_per_group_are_deterministic(spark):
    df = spark.createDataFrame([(g, f"k{i}", i % 3) for g in "xy" for i in range(9)], "g string, k string, n int")
    for parts in (1, 5):
        shuffled = df.repartition(parts)
        one_group = shuffled.where(F.col("g") == "x")
        assert [r["k"] for r in top_k(one_group, 4, [F.desc("n"), F.asc("k")]).collect()] == ["k2", "k5", "k8", "k1"]
        top = top_n_per_group(shuffled, ["g"], 2, [F.desc("n"), F.asc("k")], rank_col="r")
        assert sorted((r["g"], r["k"], r["r"]) for r in top.collect()) == [
            ("x", "k2", 1), ("x", "k5", 2), ("y", "k2", 1), ("y", "k5", 2)
        ]
