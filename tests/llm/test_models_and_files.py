"""Round trips through the file formats, and the trained and aligned results."""

from __future__ import annotations

import gzip
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from postscope.llm import archives, chat, decontamination, tokens, toxicity
from postscope.llm.fm_index import FMIndex
from postscope.llm.key_index import KeyIndex


def test_key_index_is_minimal_and_perfect():
    keys = np.concatenate([np.arange(-500, 5000), [2**63 - 1, -(2**63)]])
    index = KeyIndex.build(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (index.find(np.arange(10_000, 20_000)) >= 0).mean() < 0.01
    assert list(KeyIndex.build(keys[:0]).find(keys[:3])) == [-1, -1, -1]


def test_fm_index_finds_first_occurrences():
    text = np.append(np.random.default_rng(1).integers(1, 4, 600), 0)
    ends = np.arange(5, 601)
    count, first = FMIndex(text).matching(ends, 5)
    for end, n, at in zip(ends, count, first, strict=True):
        places = [k for k in range(596) if (text[k : k + 5] == text[end - 5 : end]).all()]
        assert at == (places[0] if len(places) > 1 else -1) and (n == 5) == (len(places) > 1)


def test_token_shards_round_trip(spark, docs, odd_rows, tmp_path):
    path, file = str(tmp_path / "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    named = "see <|endoftext|> here, a  b \u3000c "  # made up: a special token's name and loose spaces
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(70, named)], "doc_id long, text string"))
    odd_rows = [*odd_rows, (70, named)]
    tokens.write_tokens(docs, path, file, end_id=2)
    tokenizer = Tokenizer.from_file(file)
    want = sorted(((r[0], [*tokenizer.encode(r[1] or "").ids, 2]) for r in odd_rows), key=lambda r: (r[0] is not None, r))
    got = tokens.read_tokens(spark, path).orderBy("start").collect()
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got] == want
    store = tokens.TokenStore(path)
    assert [x.tolist() for x in store[7]] == [ids for i, ids in want if i == 7]
    assert store[8] == [] and store[10**12] == []


def test_archives_of_both_versions(spark, tmp_path):
    body = b"HTTP/1.0 200 OK\r\n\r\nsame\n\npage"  # made-up captures
    old = b"filedesc://old 0.0.0.0 20010203040506 text/plain 7\n1 0 me\n\n"
    old += b"http://a.example/x y 192.0.2.1 20010203040506 text/html %d\n" % len(body) + body + b"\n"
    old += b"http://a.example/cut 192.0.2.1 0 text/html 99\nshort"
    new = b"filedesc://new 0.0.0.0 20010203040506 text/plain 7\n2 0 me\n\n"
    new += b"http://b.example/ 192.0.2.1 20020203040506 text/html 200 - - 0 new.arc %d\n" % len(body) + body
    rows = [("a", old), ("b", gzip.compress(new)), ("c", None), ("d", b""), ("e", b"not an archive")]
    source = spark.createDataFrame(rows, "archive string, content binary")
    path = str(tmp_path / "warc")
    got = {r["url"]: r for r in archives.read_warc(archives.convert(source, path), path).collect() if r["url"]}
    assert {u: (r["record_type"], r["date"], r["payload_bytes"]) for u, r in got.items()} == {
        "http://a.example/x y": ("revisit", "2001-02-03T04:05:06Z", 10),
        "http://a.example/cut": ("resource", "1970-01-01T00:00:00Z", 5),
        "http://b.example/": ("response", "2002-02-03T04:05:06Z", 10),
    }
    assert got["http://a.example/x y"]["refers_to"] == got["http://b.example/"]["record_id"]


@pytest.mark.parametrize("edits", [0, 3])
def test_leaks_are_found_and_clean_documents_left_alone(spark, docs, no_docs, edits):
    item = [f"word{k}" for k in range(40)]
    leaked = [("changed" if k in (9, 19, 29)[:edits] else w) for k, w in enumerate(item)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "two words")], "item_id long, text string")
    leak = spark.createDataFrame([(100, "before. " + " ".join(leaked).upper() + ", after")], "doc_id long, text string")
    found = decontamination.contaminated(docs.select("doc_id", "text").union(leak), items).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(100, 1)]
    assert decontamination.contaminated(no_docs, items).count() == 0


def test_edited_copies_are_found_however_many_there_are(spark):
    # A made-up item: one exact copy, 30 copies with every seventh word changed,
    # 30 that keep a single run of four words, and 30 that share only that run.
    item = [f"w{k}" for k in range(59)]
    edited = [w if k % 7 else "changed" for k, w in enumerate(item)]
    sparse = [w if k < 4 or k % 4 else "changed" for k, w in enumerate(item)]
    texts = [item, *[edited] * 30, *[sparse] * 30, *[[*item[:4], *["other"] * 60]] * 30]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontamination.contaminated(docs, items).collect()) == list(range(61))


def test_bound_on_alignments_holds():
    random = np.random.default_rng(3)
    for _ in range(500):
        item, passage = (random.integers(0, 4, random.integers(1, 30)).astype(np.uint64) for _ in range(2))
        assert decontamination.alignment(item, passage) <= decontamination.most_possible(item, passage)


def test_toxic_sentences_are_located(spark, docs, no_docs):
    # Made-up sentences; "blorp" stands for an insult.
    texts = [f"Fine day {k % 7}. " + ("You blorp! " if k % 4 == 0 else "") + f"See you {k % 5}." for k in range(200)]
    model = toxicity.fit(texts, np.array([k % 4 == 0 for k in range(200)], int))
    rows = spark.createDataFrame([(1, "Hello there. You are a blorp! Bye."), (2, "Hello there.")], "doc_id long, text string")
    first, second = toxicity.score(rows, model).orderBy("doc_id").collect()
    assert first["score"] > 0.5 > second["score"] and [s.strip() for s in first["offending"]] == ["You are a blorp!"]
    assert toxicity.score(docs, model).count() == docs.count()
    assert toxicity.score(no_docs, toxicity.fit([], np.zeros(0, int))).count() == 0


def test_every_participant_plays_the_assistant(spark):
    # A made-up dialogue.
    turns = [(1, 0, "ann", "hi"), (1, 1, "bob", None), (1, 2, None, "hey"), (None, 0, "ann", "alone"), (1, None, "system", "be kind")]
    rows = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r["conv_id"], r["assistant"]) for r in rows} == {(1, "ann"), (1, "bob"), (1, "unknown"), (None, "ann")}
    for who in ("ann", "bob", "unknown"):
        seen = sorted((r for r in rows if r["assistant"] == who and r["conv_id"]), key=lambda r: r["start"])
        text = "".join(r["segment"] for r in seen)
        trained = [text[r["trained_from"] : r["end"]] for r in seen if r["trained_from"] is not None]
        assert trained == [{"ann": "hi", "bob": "", "unknown": "hey"}[who] + "<|im_end|>\n"]
