"""Each text operator on odd rows against a plain statement of its rule, and on
an empty table."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postscope.llm import lines, mixing, near_copies, passages, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture
def counted(spark):
    """Makes documents that count how many of their rows are read.  No table is
    small enough for a broadcast, as in a large corpus."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield lambda rows: spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(count, "doc_id long, text string"), read
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shared_lines(spark, docs, no_docs):
    few = spark.createDataFrame(
        [(1, "Home \nown"), (2, " home\n\nHOME"), (3, None), (4, "")], "doc_id long, text string"
    )
    got = {r["doc_id"]: tuple(r)[1:] for r in lines.drop_shared_lines(few, min_docs=2).collect()}
    assert got == {1: ("own", 2, 1), 2: ("", 3, 2), 3: ("", 1, 0), 4: ("", 1, 0)}
    assert lines.drop_shared_lines(docs).count() == docs.count()
    assert lines.drop_shared_lines(no_docs).count() == 0


def test_quality_ledger(docs, odd_rows, no_docs):
    got = Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_repeat_words"]) for r in quality.ledger(docs).collect())
    want = Counter()
    for doc_id, text, *_ in odd_rows:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {k + d for k, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for d in range(3)}
        want[doc_id, len(words), sum(map(len, words)), len(covered)] += 1
    assert got == want
    assert quality.ledger(no_docs).count() == 0
    costs = {r["rule"]: (r["failed"], r["alone"]) for r in quality.ablation(quality.ledger(docs), "base").collect()}
    assert costs == {"few_words": (7, 6), "repeated_words": (2, 1)}


def test_mix_reaches_targets(spark, docs, no_docs):
    many = spark.range(3000).selectExpr(
        "id as doc_id", "concat('s', id % 3) as source", "repeat('w ', 1 + cast(id * 37 % 200 as int)) as text"
    )
    mixed = mixing.mix(many).cache()
    taken = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target"))
    for row in taken.collect():
        assert abs(row["taken"] - row["target"]) <= 200
    assert mixed.agg(F.max("copies")).first()[0] <= 2
    again = mixing.mix(many.repartition(7))
    assert mixed.exceptAll(again).isEmpty()
    assert mixing.mix(docs).count() == docs.count()
    assert mixing.mix(no_docs).count() == 0


def test_near_copies_of_odd_rows(docs, no_docs):
    got = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_copies.near_copies(docs).collect()}
    alone = {(i, i, True) for i in (1, 4, 5, 6, 7, 9, 10)}
    assert got == alone | {(2, 1, False), (3, 1, False), (None, None, True)}
    assert near_copies.near_copies(no_docs).count() == 0


def test_signature_of_a_long_text_is_exact_and_made_in_small_pieces():
    hashes = np.random.default_rng(7).integers(0, 1 << 64, 20_000, np.uint64)
    tracemalloc.start()
    got = near_copies.signature(hashes)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2_000_000
    places = [(h ^ h >> 32) % (1 << 32) for h in hashes.tolist()]
    for turn in (0, 1, 287):
        ranks = [(p + turn) * 0x85EBCA6B % (1 << 32) for p in places]
        ranks = [(r ^ r >> 15) * 0xC2B2AE35 % (1 << 32) for r in ranks]
        assert got[turn] == min(r ^ r >> 16 for r in ranks)


def test_texts_without_words_have_no_buckets_beside_others():
    texts = [None, "one two", "", " \t\n", "One  TWO", "a b c d e f a b c d e"]
    batch = pa.RecordBatch.from_arrays([pa.array([1, None, 3, 4, 5, 6]), pa.array(texts)], ["doc_id", "text"])
    described = next(near_copies._describe(iter([batch]))).to_pydict()
    assert described["doc_id"] == [1, None, 3, 4, 5, 6] and described["n_shingles"] == [0, 1, 0, 0, 1, 6]
    assert [len(b) for b in described["bands"]] == [0, 48, 0, 0, 48, 48]
    assert [len(s) for s in described["sketch"]] == [0, 16, 0, 0, 16, 16]
    for column in ("digest", "bands", "sketch"):
        assert described[column][1] == described[column][4] != described[column][5]


def test_near_copies_equal_all_pairs_compared(spark):
    # A made-up family: versions of one text with more and more own words, exact
    # copies of some, and an id that two versions and a stranger share.
    rng = random.Random(7)
    base = [f"w{k}" for k in range(120)]
    texts = {}
    for k in range(150):
        own = set(rng.sample(range(120), rng.randint(0, 7)))
        texts[k + 1] = [" ".join(f"x{k}v{i}" if i in own else w for i, w in enumerate(base))]
    texts |= {1000 + k: list(texts[k]) for k in range(1, 150, 9)}
    lone = [" ".join(f"{p}{k}" for k in range(60)) for p in ("p", "q")]
    texts |= {2000: [lone[0], lone[1]], 2001: [lone[1]], 2002: [lone[0]]}
    sets = {i: [set(near_copies.shingles(t).tolist()) for t in ts] for i, ts in texts.items()}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and any(4 * len(x & y) >= 3 * len(x | y) for x in sets[a] for y in sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if v == old else v for i, v in label.items()}
    rows = [(i, t) for i, ts in texts.items() for t in ts]
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["component_id"]) for r in got} == set(label.items())
    assert len(got) == len(rows) and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_near_copies_read_all_texts_twice(counted):
    # Made-up documents: groups of three that share most of their words.
    docs, read = counted
    rows = [(k, " ".join(f"w{k // 3}x{i}" for i in range(80)) + f" own{k}" * (k % 3)) for k in range(90)]
    got = near_copies.near_copies(docs(rows)).collect()
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(k, k - k % 3) for k in range(90)}
    assert read.value == 2 * len(rows)


def test_repeated_passages(docs, odd_rows, no_docs):
    got = Counter((r["doc_id"], r["text"], r["n_removed"]) for r in passages.drop_repeated_passages(docs).collect())
    seen, want, done = set(), Counter(), {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in odd_rows}, key=lambda r: (r[0] is not None, r)):
        words, covered = WORD.findall(text), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                covered.update(range(k, k + 20))
            seen.add(window)
        done[doc_id, text] = (" ".join(w for k, w in enumerate(words) if k not in covered), len(covered))
    for doc_id, text, *_ in odd_rows:
        want[doc_id, *done[doc_id, text or ""]] += 1
    assert got == want
    assert passages.drop_repeated_passages(no_docs).count() == 0


def test_a_phrase_in_very_many_documents_is_not_indexed_in_one_task(spark, monkeypatch):
    # Made-up notices: 24 words that never change between a number and a name.
    notice = " ".join(f"n{k}" for k in range(24))
    rows = [(k, f"a{k} b{k} {notice} c{k % 1100} d{k % 1100}") for k in range(1200)]
    search = passages._search

    def limited(batches):
        batches = list(batches)
        anchors = Counter(a for b in batches for a in b.column("anchor").to_pylist())
        assert max(anchors.values(), default=0) <= 1000
        yield from search(iter(batches))

    monkeypatch.setattr(passages, "_search", limited)
    got = passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    # The first document keeps all; the last hundred also repeat an earlier ending.
    want = {k: f"a{k} b{k}" + ("" if k >= 1100 else f" c{k} d{k}") for k in range(1, 1200)} | {0: rows[0][1]}
    assert {r["doc_id"]: r["text"] for r in got} == want


def test_repeated_passages_read_all_texts_twice(counted, monkeypatch):
    # Made-up notices with a number before and a name behind, some of them repeated.
    docs, read = counted
    monkeypatch.setattr(passages, "_INDEXED", 10)
    rows = [(k, f"a{k} b{k} " + " ".join(f"n{k % 2 * k // 9}x{i}" for i in range(24)) + f" c{k} d{k}") for k in range(90)]
    got = passages.drop_repeated_passages(docs(rows)).collect()
    assert sum(r["n_removed"] for r in got) == 24 * (90 - len({k % 2 * k // 9 for k in range(90)}))
    assert read.value == 2 * len(rows)
