"""Core numbers against peeling, bursts against all labellings of a few days."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from postscope.operators import graph
from postscope.operators.graph import core_numbers
from postscope.plans import bursts, network

POST = "user struct<username: string>, date string, content string"


def _peeled(links: set[tuple[str, str]]) -> dict[str, int]:
    near: dict[str, set[str]] = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    cores, k = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        k = cores[node] = max(k, len(near[node]))
        for other in near.pop(node):
            near[other].discard(node)
    return cores


def test_cores_equal_peeling(spark):
    rng = random.Random(4)
    links = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(180)}
    links |= {(0, k) for k in range(100, 160)}  # a hub
    links |= {(k, k + 1) for k in range(200, 212)}  # a chain
    links |= set(itertools.combinations(range(300, 307), 2))  # a clique
    got = {r["node"]: r["core"] for r in core_numbers(spark.createDataFrame(sorted(links), "a long, b long")).collect()}
    assert got == _peeled(links)


def test_cores_send_no_table_through_the_driver(spark, monkeypatch):
    plans, write = [], graph.written

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(graph, "written", noted)
    cores = core_numbers(spark.createDataFrame([(1, 2), (2, 3), (1, 3), (3, 4)], "a long, b long"))
    plans.append(cores._jdf.queryExecution().executedPlan().toString())
    assert {tuple(r) for r in cores.collect()} == {(1, 2, 2), (2, 2, 2), (3, 3, 2), (4, 1, 1)}
    assert sum("Join" in p for p in plans) > 1 and not any("Broadcast" in p for p in plans)


def test_accounts_are_linked_once_and_not_with_themselves(spark):
    # Made-up posts.
    said = [("ann", "@bob @bob @ann"), ("bob", "@ann @cat"), ("cat", "@ann"), ("hub", "@ann"), (None, "@dan"), ("eve", "@eve"), ("fay", None)]
    posts = spark.createDataFrame([((n,), None, t) for n, t in said], POST)
    got = {tuple(r) for r in network.mention_cores(posts).collect()}
    assert got == {("ann", 3, 2), ("bob", 2, 2), ("cat", 2, 2), ("hub", 1, 1)}
    assert network.mention_cores(posts.where("false")).count() == 0


def _cheapest(r: list[int], d: list[int]) -> tuple[int, ...]:
    p, n = sum(r) / sum(d), len(d)
    if 2 * p >= 1:
        return (0,) * n

    def cost(labels):
        total = 0.0
        for k, on in enumerate(labels):
            q = 2 * p if on else p
            total -= r[k] * math.log(q) + (d[k] - r[k]) * math.log(1 - q)
            total += math.log(n) if on and not (k and labels[k - 1]) else 0
        return round(total, 9), sum(labels)

    return min(itertools.product((0, 1), repeat=n), key=cost)


@pytest.mark.parametrize("seed", range(3))
def test_bursts_are_the_cheapest_labelling(spark, seed):
    # Made-up posts on nine days, some without any.
    rng = random.Random(seed)
    days = [dt.date(2022, 12, 28) + dt.timedelta(k) for k in range(9)]
    total = [rng.choice([0, 8, 15, 30]) if 0 < k < 8 else 10 for k in range(9)]
    rows, want = [], set()
    counts = {f"h{h}": [min(d, rng.choice([0, 0, 1, 2, 9, 14])) for d in total] for h in range(12)} | {"all": total}
    for k, day in enumerate(days):
        for post in range(total[k]):
            said = " ".join(f"@{h} @{h}" for h, r in counts.items() if post < r[k])
            rows.append((("ann",), f"{day}T23:30:00-05:00", said))
    rows += [(("ann",), "soon", "@h0"), (("ann",), None, "@h1")]
    for h, r in counts.items():
        if sum(r):
            labels = _cheapest(r, total)
            for on, run in itertools.groupby(range(9), key=labels.__getitem__):
                run = list(run)
                if on:
                    want.add((h, days[run[0]], days[run[-1]], sum(r[k] for k in run)))
    posts = spark.createDataFrame(rows, POST)
    assert {tuple(r) for r in bursts.mention_bursts(posts).collect()} == want and want
    assert bursts.mention_bursts(posts.where("false")).count() == 0
