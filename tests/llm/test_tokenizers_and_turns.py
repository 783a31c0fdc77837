"""Byte pairs against the tokenizer library, and token alignment and turn repair
against plain statements of their rules."""

from __future__ import annotations

import hashlib
import heapq
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postscope.llm import byte_pairs, turns
from postscope.llm.token_alignment import Alignment, align


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(_file("byte_bpe_50k.json"))


def test_ids_equal_the_librarys(library):
    with open(_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        own = byte_pairs.BytePairs(file.read())
    rng = np.random.default_rng(0)
    letters = [c for c in range(1, 0x3000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(map(chr, rng.choice(letters, 40))) for _ in range(300)]
    texts += ["", " ", "aaaaaaa", "aaa  aaa", "see <|endoftext|> here", "a" * 5000 + "bc" * 3000, "日本語" * 900, "\n\n x\t ", "'tis we'll 👍🏽"]
    for text, ids, want in zip(texts, own.encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, np.int32).tolist() == want.ids, text
        assert own.decode(want.ids) == library.decode(want.ids, skip_special_tokens=False) == text


def test_round_trip_of_odd_rows(docs, odd_rows, no_docs, library):
    file = _file("byte_bpe_50k.json")
    got = byte_pairs.decode(byte_pairs.encode(docs, file), file).collect()
    want = Counter((r[0], tuple(library.encode(r[1] or "").ids), r[1] or "") for r in odd_rows)
    assert Counter((r["doc_id"], tuple(r["ids"]), r["text"]) for r in got) == want
    assert byte_pairs.encode(no_docs, file).count() == 0


def test_links_are_the_overlaps_however_the_merge_is_cut():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n = int(rng.integers(1, 200))
        a, b = (np.unique(np.append(rng.integers(1, n + 1, rng.integers(0, 60)), n)) for _ in range(2))
        links = align(a, b, piece=int(rng.integers(1, 9)))
        begin_a, begin_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        overlap = np.maximum.outer(begin_a, begin_b) < np.minimum.outer(a, b)
        assert list(zip(links.a, links.b, strict=True)) == list(map(tuple, np.argwhere(overlap)))
        assert a[links.last_a].tolist() == b[links.last_b].tolist() == np.intersect1d(a, b).tolist()


@pytest.mark.parametrize("frequent", [0, 20, 10_000])
def test_alignment_of_odd_rows(spark, docs, odd_rows, no_docs, library, frequent):
    # Made-up texts: one that the pieces change, one with a special token's name.
    extra = [(20, "a▁b"), (21, "<|endoftext|> </s> <0x41>"), (22, "  two  spaces \t\x00")]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, letters = SentencePieceProcessor(model_file=_file("piece_bpe_32k.model")), byte_pairs.byte_letters()

    def size_b(k: int) -> int:
        return 1 if pieces.is_byte(k) else len(pieces.id_to_piece(k).replace("▁", " ").encode())

    rows, counts = [], Counter()
    for doc_id, text in [(r[0], r[1]) for r in odd_rows] + extra:
        links, groups = [], []
        if text and "▁" not in text:
            a, b = tokenizer.encode(" " + text).ids, pieces.encode(text)
            ends_a = np.cumsum([len([letters[c] for c in tokenizer.id_to_token(k)]) for k in a]).tolist()
            ends_b = np.cumsum([size_b(k) for k in b]).tolist()
            i = j = from_a = from_b = 0
            while i < len(a):
                links.append((a[i], b[j]))
                step = (ends_a[i] <= ends_b[j], ends_b[j] <= ends_a[i])
                i, j = i + step[0], j + step[1]
                if all(step):
                    groups.append(",".join(map(str, a[from_a:i])) + "|" + ",".join(map(str, b[from_b:j])))
                    from_a, from_b = i, j
        counts.update(set(links))
        rows.append((doc_id, len(groups), links, ";".join(groups)))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    want = Counter(
        (i, n, len(k), g, sum(counts[p] == best[p[0]] for p in k), sum(counts[p] for p in k)) for i, n, k, g in rows
    )
    aligned = Alignment(both, _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model"))
    got = aligned.groups().join(aligned.link_scores(frequent), "row").select("doc_id", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert Counter(map(tuple, got.collect())) == want
    if not frequent:
        empty = Alignment(no_docs, _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model"))
        assert empty.groups().count() == empty.link_scores().count() == 0


def cheapest(letters: str) -> tuple[int, str]:
    """The first repair in order of cost and audit, by a search over all."""
    best, queue = {}, [(0, "", 0, "")]
    while True:
        cost, audit, at, last = heapq.heappop(queue)
        if at == len(letters) and last in ("", "a"):
            return cost, audit
        if best.setdefault((at, last), cost) < cost:
            continue
        wanted = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", at, wanted))
        if at < len(letters):
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last))
            role, cut = letters[at].lower(), 5 * letters[at].isupper()
            if role == wanted or (role == "s" and not last):
                heapq.heappush(queue, (cost + cut, audit + "K", at + 1, role))
            if role not in (wanted, "d"):
                heapq.heappush(queue, (cost + cut + 1, audit + "R", at + 1, wanted))


@pytest.mark.parametrize("stretch", [1, 3, 16])
def test_repairs_are_the_cheapest(monkeypatch, stretch):
    monkeypatch.setattr(turns, "_STRETCH", stretch)
    turns._stretch.cache_clear()
    rng = random.Random(5)
    for _ in range(400):
        letters = "".join(rng.choices("suaxuauaUAdSX", k=rng.randint(0, 9)))
        assert turns.repair_audit(letters) == cheapest(letters), letters
    turns._stretch.cache_clear()


def test_conversations_are_repaired(spark):
    # Made-up chats with each kind of fault, and one of 10,000 turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "user", "Hello!"), (1, 5, "user", "cut"),
        (1, 6, "assistant", None), (2, None, None, "Well?"), (2, None, "assistant", "Yes."), (3, 7, "user", " \t"), (None, 1, "user", "Ok."),
    ]
    rows += [(9, k, "user" if k % 2 == 0 else "assistant", f"{k}.") for k in range(10_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("cost", F.lit("x"))
    found = turns.Conversations(table.repartition(5))
    got = {r["conv_id"]: tuple(r)[1:] for r in found.report().collect()}
    assert got.pop(9) == (0, 0, 0, 0, 0, 0, "K" * 10_000)
    first = got.pop(1)
    assert got == {
        2: (0, 0, 0, 0, 1, 1, "RK"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    assert first[:5] == (2, 1, 1, 1, 3) and first[5:] == cheapest("suduUd")
    said = {}
    for r in found.repaired().orderBy("conv_id", "place").collect():
        said.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert said[1] == ["system:Be kind.", "user:Hi.", "assistant:Hello!"] and said[2] == ["user:Well?", "assistant:Yes."]
    digests = {r["conv_id"]: r["digest"] for r in found.digests().collect()}
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in said.items()}
    assert turns.Conversations(table.where("false")).report().count() == 0
