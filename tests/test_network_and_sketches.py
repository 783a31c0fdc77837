"""Mention network, approximate reports and emoji suggestions against
brute-force statements and their stated error bounds."""

from __future__ import annotations

import collections
import os

import brute
import numpy as np
import pytest
from pyspark.sql import functions as F

from postscope.plans import approximate, network, suggest
from postscope.sources.posts import read_posts


@pytest.fixture(scope="module")
def folder():
    from table_folders import data_root

    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def posts_py(folder):
    return brute.load(folder, "posts")


def _graph(posts_py):
    nodes, edges = set(), collections.Counter()
    for p in posts_py:
        author = brute.username(p)
        handles = brute.mentions(p["content"])
        nodes.update(handles)
        if author is not None:
            nodes.add(author)
            for h in handles:
                edges[(author, h)] += 1
    return sorted(nodes), edges


def test_pagerank_matches_power_iteration(spark, folder, posts_py):
    nodes, edges = _graph(posts_py)
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (a, _), w in edges.items():
        out[index[a]] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for (a, b), w in edges.items():
            nxt[index[b]] += 0.85 * r[index[a]] * w / out[index[a]]
        done = np.max(np.abs(nxt - r) / nxt) < 1e-13
        r = nxt
        if done:
            break
    got = {row["node"]: (row["rank"], row["in_mentions"]) for row in network.mention_pagerank(read_posts(spark, folder)).collect()}
    assert set(got) == set(nodes)
    inbound = collections.Counter()
    for (_, b), w in edges.items():
        inbound[b] += w
    for node, i in index.items():
        rank, in_mentions = got[node]
        assert abs(rank - r[i]) <= 1e-4 * r[i], node
        assert in_mentions == inbound[node]
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-6


def test_components_match_union_find(spark, folder, posts_py):
    nodes, edges = _graph(posts_py)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {}
    for group in members.values():
        label = min(group)
        for n in group:
            want[n] = (label, len(group))
    got = {r["node"]: (r["component"], r["size"]) for r in network.mention_components(read_posts(spark, folder)).collect()}
    assert got == want


def test_approx_distinct_within_bounds(spark, folder, posts_py):
    per_day = collections.defaultdict(set)
    for p in posts_py:
        d = brute.day(p["date"])
        if d is not None:
            per_day[d].add(brute.username(p))
    got = {r["day"]: r["authors"] for r in approximate.approx_distinct_authors_per_day(read_posts(spark, folder)).collect()}
    assert set(got) == set(per_day)
    for d, users in per_day.items():
        exact = len(users - {None})
        assert abs(got[d] - exact) <= 0.05 * exact
    handles = {h for p in posts_py for h in brute.mentions(p["content"])}
    est = approximate.approx_distinct_handles(read_posts(spark, folder)).first()["handles"]
    assert abs(est - len(handles)) <= 0.02 * len(handles)


@pytest.mark.parametrize("report", ["approx_top_mentions", "approx_top_mentions_summary"])
def test_approx_top_mentions_within_bounds(spark, folder, posts_py, report):
    counts = brute.count_tokens(posts_py, brute.mentions)
    total = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    rows = getattr(approximate, report)(read_posts(spark, folder)).collect()
    got = {r["username"]: r["mentions"] for r in rows}
    assert len(got) == 10
    for h, est in got.items():
        assert abs(est - counts[h]) <= 0.001 * total
        assert counts[h] >= tenth - 0.002 * total
    for h, c in counts.items():
        if c > tenth + 0.002 * total:
            assert h in got


def test_heavy_hitters_bound_with_tiny_capacity(spark):
    from postscope.operators.sketches import heavy_hitters

    values = [f"h{i % 7}" for i in range(700)] + [f"rare{i}" for i in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(3)
    got = {r["v"]: r["count"] for r in heavy_hitters(df, "v", capacity=9).collect()}
    exact = collections.Counter(values)
    for v, c in exact.items():
        assert 0 <= c - got.get(v, 0) <= len(values) / 10


def test_approx_emoji_counts_within_bounds(spark, folder, posts_py):
    counts = collections.Counter()
    for p in posts_py:
        counts.update(brute.key(t) for t in brute.emoji_tokens(p["content"]))
    total = sum(counts.values())
    got = {r["emoji_key"]: r["occurrences"] for r in approximate.approx_emoji_counts(read_posts(spark, folder)).collect()}
    assert set(got) == set(counts)
    for k, c in counts.items():
        assert c <= got[k] <= c + 0.001 * total


def test_activity_quantiles_rank_error(spark, folder, posts_py):
    per_author = collections.Counter(brute.username(p) for p in posts_py if brute.username(p) is not None)
    values = sorted(per_author.values())
    a = len(values)
    got = {r["q"]: r["posts"] for r in approximate.author_activity_quantiles(read_posts(spark, folder)).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        assert sum(1 for x in values if x < v) <= (q + 0.01) * a
        assert sum(1 for x in values if x <= v) >= (q - 0.01) * a


def test_suggestions_do_no_worse_than_the_most_frequent_emoji_on_held_out_posts(spark, folder):
    examples = suggest.training_posts(read_posts(spark, folder))
    fold = F.pmod(F.xxhash64("id"), F.lit(5))
    train, test = examples.where(fold != 0), examples.where(fold == 0)
    model = suggest.train(train)
    fallback = model.emojis[model.prior.argmax()]
    held_out = suggest.accuracy(suggest.suggest(test, model))
    baseline = suggest.accuracy(test.withColumn("emoji_key", F.lit(fallback)))
    print(f"held-out hit rate {held_out:.3f}, most frequent emoji {baseline:.3f}")
    assert held_out >= baseline


def test_suggestions_learn_word_associations(spark):
    # Made-up posts: most carry a heart; farm words go with a tractor and
    # fire words with a flame.
    texts = []
    for i in range(300):
        if i % 5 == 0:
            texts.append(f"tractor field harvest day{i % 7} 🚜")
        elif i % 5 == 1:
            texts.append(f"fire smoke alarm night{i % 7} 🔥")
        else:
            texts.append(f"hello friends news{i % 11} ❤️")
    posts = spark.createDataFrame(
        [(i, "2022-09-01T00:00:00Z", t) for i, t in enumerate(texts)],
        "id bigint, date string, content string",
    ).withColumn("scraped_at", F.current_timestamp())
    examples = suggest.training_posts(posts)
    fold = F.col("id") % 4
    train, test = examples.where(fold != 0), examples.where(fold == 0)
    model = suggest.train(train)
    fallback = model.emojis[model.prior.argmax()]
    held_out = suggest.accuracy(suggest.suggest(test, model))
    baseline = suggest.accuracy(test.withColumn("emoji_key", F.lit(fallback)))
    assert fallback == "❤"
    assert held_out > 0.95 > baseline


def test_suggestion_scores_follow_their_formula(spark):
    # Made-up examples; their five words fall into different buckets.
    rows = [(1, ["ab", "cd"], ["x"]), (2, ["ab"], ["y"]), (3, ["cd", "ef"], ["x", "y"]), (4, ["gh"], ["z"]), (5, ["ab", "new"], [])]
    examples = spark.createDataFrame(rows, "id bigint, words array<string>, keys array<string>")
    tagged = [r for r in rows if r[2]]
    prior = {e: sum(e in r[2] for r in tagged) / len(tagged) for e in "xyz"}

    def score(words, e):
        def share(w):
            posts = [r for r in tagged if w in r[1]]
            return (sum(e in r[2] for r in posts) + 2 * prior[e]) / (len(posts) + 2)

        return sum(map(share, words)) / len(words)

    got = suggest.suggest(examples, suggest.train(examples, shrinkage=2.0)).collect()
    for row in got:
        best = min("xyz", key=lambda e: (-round(score(row["words"], e), 9), e))
        assert row["emoji_key"] == best
        assert row["score"] == pytest.approx(score(row["words"], best))


def test_capture_delay_quantiles_rank_error(spark, folder, posts_py):
    delays = []
    for p in posts_py:
        if brute.day(p["date"]) is None:
            continue
        t = p["date"] if brute.re.search(r"(Z|[+-]\d\d:\d\d)$", p["date"]) else p["date"] + "Z"
        posted = brute.dt.datetime.fromisoformat(t.replace(" ", "T", 1).replace("Z", "+00:00"))
        delays.append((p["scraped_at"] - posted).total_seconds() / 60)
    delays.sort()
    n = len(delays)
    got = {r["q"]: r["delay_minutes"] for r in approximate.capture_delay_quantiles(read_posts(spark, folder)).collect()}
    assert sorted(got) == [0.5, 0.9, 0.97, 0.99]
    for q, v in got.items():
        assert sum(1 for x in delays if x < v - 1e-6) <= (q + 0.01) * n
        assert sum(1 for x in delays if x <= v + 1e-6) >= (q - 0.01) * n


def test_a_chain_of_two_thousand_nodes_is_one_component(spark):
    from postscope.operators.graph import connected_components

    nodes = spark.range(2001).withColumnRenamed("id", "node")
    edges = spark.range(2000).selectExpr("id as src", "id + 1 as dst")
    assert {r["component"] for r in connected_components(nodes, edges).collect()} == {0}
