"""Aligning two tokenizers' tokens of the same texts.

Both tokenizers cut the same bytes, each at its own places.  Merging the two
sorted lists of token ends gives everything: each end in the merged list closes a
stretch of bytes that one token of either side covers, which links the two, and
an end that both lists hold closes a group of tokens that stand for the same
bytes.

The merge is divided by merge paths.  A binary search on evenly spaced diagonals
finds how far each list has come when so many ends are merged, which cuts the
work into equal pieces that need nothing from each other, however long a text is
and however differently the two sides cut it.  The pieces emit their links; a
group that is open at the end of a piece goes on in the next one.

How often two ids are linked across the corpus tells regular translations from
chance.  The most frequent pairs, a fixed number, are known to every task; the
others are joined, so no frequent pair is ever one task's work."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .byte_pairs import BytePairs
from .common import row_ranges, written

_PIECE = 1 << 16
#: The most id pairs whose counts are sent to every task, 17 bytes each.
FREQUENT = 1 << 19
_ID_BYTES = 1 << 19  # of one side's ids, aligned at a time
_LOOSE = re.compile(r" (?=\s|\Z)|\A ")


class Links(NamedTuple):
    """Overlapping tokens, and the last tokens of each group."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


def diagonal(a: np.ndarray, b: np.ndarray, merged: np.ndarray) -> np.ndarray:
    """How many items of ``a`` are among the first ``merged`` of both sorted
    lists, for each such number; an item of ``a`` goes before its equal in ``b``."""
    low, high = np.maximum(merged - len(b), 0), np.minimum(merged, len(a))
    while (seek := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(merged), bool)
        first[seek] = a[middle[seek]] <= b[(merged - middle - 1)[seek]]
        low, high = np.where(seek & first, middle + 1, low), np.where(seek & ~first, middle, high)
    return low


def _merge_piece(a: np.ndarray, b: np.ndarray, a_from: int, a_to: int, b_from: int, b_to: int) -> Links:
    ends = np.concatenate([a[a_from:a_to], b[b_from:b_to]])
    order = np.argsort(ends, kind="stable")  # two sorted runs: one merge
    from_a = order < a_to - a_from
    seen_a = a_from + np.cumsum(from_a)
    token_a = seen_a - from_a  # the token of a that covers the bytes before this end
    token_b = b_from + np.arange(len(order)) - (token_a - a_from)
    # An end of b that a has too closes a group; its link was emitted by a's end.
    # Where the two fall into neighbouring pieces, the later piece closes the group.
    both = ~from_a & (token_a > 0) & (a[token_a - 1] == ends[order])
    return Links(token_a[~both], token_b[~both], token_a[both] - 1, token_b[both])


def align(a: np.ndarray, b: np.ndarray, piece: int = _PIECE) -> Links:
    """Link tokens by their sorted ends ``a`` and ``b``, which close together."""
    cuts = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    at = diagonal(a, b, cuts)
    pieces = [
        _merge_piece(a, b, at[k], at[k + 1], cuts[k] - at[k], cuts[k + 1] - at[k + 1]) for k in range(len(cuts) - 1)
    ]
    none = np.zeros(0, np.int64)
    return Links(*map(np.concatenate, zip(*pieces, strict=True))) if pieces else Links(none, none, none, none)


class Tokenizers:
    """A byte-level tokenizer (a) and a sentence-piece model (b)."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.a, self.b = BytePairs(byte_level), SentencePieceProcessor(model_proto=pieces)
        names = self.b.id_to_piece(list(range(self.b.vocab_size())))
        coded = [re.fullmatch("<0x([0-9A-F]{2})>", n) if self.b.is_byte(k) else None for k, n in enumerate(names)]
        self.b_bytes = [
            bytes.fromhex(c[1]) if c else n.replace("▁", " ").encode() for c, n in zip(coded, names, strict=True)
        ]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t]) for t in (self.a.bytes, self.b_bytes))
        n_a, n_b = len(self.a_sizes), len(self.b_sizes)
        self.names = [f"{k}{c}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for c in marks for k in range(n)]

        self.dtype = np.dtype("<u2" if max(n_a, n_b) <= 1 << 16 else "<u4")
        # Both sides treat a word and the space before it alike wherever it stands.
        self.by_word = not any("▁" in n.lstrip("▁") for n in names)

    def _encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        a = self.a.encode([" " + t for t in texts], special=False)
        found = self.b.encode(texts, num_threads=1)
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        stops = np.cumsum([0, *map(len, found)])
        data, at = ids.tobytes(), (4 * stops).tolist()
        b = [data[x:y] for x, y in zip(at, at[1:], strict=False)]
        # Side a gives every text back; side b may not.
        given = b"".join(map(self.b_bytes.__getitem__, ids.tolist()))
        ends = np.append(0, np.cumsum(self.b_sizes[ids]))[stops].tolist()
        plain = [b" " + t.encode() for t in texts]
        if given != b"".join(plain) or np.diff(ends).tolist() != list(map(len, plain)):
            for k, text in enumerate(plain):
                if given[ends[k] : ends[k + 1]] != text:
                    a[k] = b[k] = b""
        return a, b

    def encode(self, texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        """Both sides' ids of each text, as 32-bit integers; none where a side
        doesn't give the bytes of the text after a space.

        Each different word is encoded once; texts with spaces in a row, at either
        end or before other white space are encoded whole."""
        split = [t.split(" ") if t and self.by_word and not _LOOSE.search(t) else [] for t in texts]
        words = list(set().union(*split))
        known = [dict(zip(words, ids, strict=True)) for ids in self._encode(words)]
        changed = {w for w, ids in known[0].items() if not ids}  # words that a side doesn't give back
        sides = tuple([b"".join(map(k.__getitem__, words)) for words in split] for k in known)
        whole = [k for k, t in enumerate(texts) if t and not split[k]]
        for side, ids in zip(sides, self._encode([texts[k] for k in whole]), strict=True):
            for k, found in zip(whole, ids, strict=True):
                side[k] = found
        for k, words in enumerate(split):
            if changed and not changed.isdisjoint(words):
                sides[0][k] = sides[1][k] = b""
        return sides


def _id_column(ids: list[bytes], dtype: np.dtype) -> pa.Array:
    """Lists of 32-bit ids as binary values of ``dtype``."""
    ends = np.cumsum([0, *map(len, ids)]) // 4 * dtype.itemsize
    data = np.frombuffer(b"".join(ids), np.int32).astype(dtype)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def _read_ids(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a column, one row's after another's, and where each row begins."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    ids = np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]].view(dtype).astype(np.int32)
    return ids, (at - at[0]) // dtype.itemsize


class Aligned:
    """The links of a range of documents, from their ids."""

    def __init__(self, tokenizers: Tokenizers, rows: pa.RecordBatch) -> None:
        (self.a, self.a_at), (self.b, self.b_at) = (_read_ids(rows.column(k), tokenizers.dtype) for k in (2, 3))
        ends = np.cumsum(tokenizers.a_sizes[self.a]), np.cumsum(tokenizers.b_sizes[self.b])
        self.links = align(*ends)
        self.at = np.searchsorted(self.links.a, self.a_at)  # each document's first link
        self.n_pairs = np.int64(len(tokenizers.a_sizes) * len(tokenizers.b_sizes))  # times the rows below 2^63
        self.pairs = self.a[self.links.a] * np.int64(len(tokenizers.b_sizes)) + self.b[self.links.b]

    def per_document(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Sums of ``values`` between each document's offsets."""
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[at])

    def document_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each document's distinct pairs: its row, the pair and its links."""
        row = np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))
        found, n = np.unique(row * self.n_pairs + self.pairs, return_counts=True)
        return *np.divmod(found, self.n_pairs), n

    def groups(self, tokenizers: Tokenizers) -> tuple[list[str], np.ndarray]:
        """Each document's groups as text, and their number."""
        n_a, n_b, last_a, last_b = len(tokenizers.a_sizes), len(tokenizers.b_sizes), *self.links[2:]
        ends_a, ends_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        ends_a[last_a], ends_b[last_b] = 1, 1
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        # A group's tokens of a stand before those of b.
        names = np.zeros(len(self.a) + len(self.b), np.int64)
        names[np.arange(len(self.a)) + np.append(0, last_b + 1)[group_a]] = self.a + n_a * ends_a
        names[np.arange(len(self.b)) + (last_a + 1)[group_b]] = self.b + n_b * ends_b + 2 * n_a
        at, name = (self.a_at + self.b_at).tolist(), tokenizers.names.__getitem__
        texts = ["".join(map(name, names[x:y].tolist()))[:-1] for x, y in zip(at, at[1:], strict=False)]
        return texts, self.per_document(ends_a, self.a_at)


@lru_cache(maxsize=2)
def _tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


class Alignment:
    """The aligned tokens of a corpus.

    ``docs`` has an integer ``doc_id`` and ``text``.  Side a is the text after a
    space by the byte-level tokenizer in the JSON file ``byte_level``; side b is
    the text by the sentence-piece model in the file ``pieces``, which adds that
    space itself.  Names of special tokens are ordinary text.

    Every method returns one row per document, told apart by ``row``, so rows
    that share an id or have none are kept apart.  Null and empty texts, and texts
    that a side changes (the character U+2581 becomes a space in b), have no
    tokens."""

    def __init__(self, docs: DataFrame, byte_level: str, pieces: str) -> None:
        with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
            self.stated = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))  # a few MB
        stated = self.stated

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizers = _tokenizers(*stated.value)
            for batch in batches:
                for start, end in row_ranges(batch.column(2)):
                    rows = batch.slice(start, end - start)
                    sides = tokenizers.encode(rows.column(2).to_pylist())
                    columns = [_id_column(ids, tokenizers.dtype) for ids in sides]
                    yield pa.RecordBatch.from_arrays([*rows.columns[:2], *columns], ["row", "doc_id", "a", "b"])
                pa.default_memory_pool().release_unused()

        #: ``row, doc_id, a, b``: the ids of both sides, as little-endian integers of
        #: 16 bits if both vocabularies allow, else 32.
        self.tokens = written(
            docs.select(
                F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"
            ).mapInArrow(run, "row long, doc_id long, a binary, b binary"),
            "tokens",
        )

    def _each(self, emit, schema: str) -> DataFrame:
        stated = self.stated

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizers = _tokenizers(*stated.value)
            tokenizers.a.forget()  # texts are encoded by now
            for batch in batches:
                for start, end in row_ranges(batch.column(2), _ID_BYTES):
                    rows = batch.slice(start, end - start)
                    yield from emit(tokenizers, rows, Aligned(tokenizers, rows))
                pa.default_memory_pool().release_unused()

        return self.tokens.mapInArrow(run, schema)

    def groups(self) -> DataFrame:
        """``row, doc_id, n_a, n_b, n_groups, n_links, groups``: the numbers of
        tokens, groups and links, and the groups as ``a1,a2|b1;a3|b2,b3``."""

        def emit(tokenizers: Tokenizers, rows: pa.RecordBatch, found: Aligned) -> Iterator[pa.RecordBatch]:
            texts, n_groups = found.groups(tokenizers)
            numbers = [np.diff(found.a_at), np.diff(found.b_at), n_groups, np.diff(found.at)]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:2], *map(pa.array, numbers), pa.array(texts, pa.string())],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"],
            )

        return self._each(
            emit, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
        )

    def pair_counts(self) -> DataFrame:
        """``pair, a, docs, best``: how many documents link an id of a with one of
        b, and whether no other id of b is linked with that id of a in more."""

        def emit(tokenizers: Tokenizers, rows: pa.RecordBatch, found: Aligned) -> Iterator[pa.RecordBatch]:
            pairs, docs = np.unique(found.document_pairs()[1], return_counts=True)
            ids = pairs // len(tokenizers.b_sizes)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(ids), pa.array(docs)], ["pair", "a", "docs"])

        counts = written(
            self._each(emit, "pair long, a long, docs long").groupBy("pair", "a").agg(F.sum("docs").alias("docs")),
            "pair-counts",
        )
        most = F.broadcast(counts.groupBy("a").agg(F.max("docs").alias("most")))  # one row an id of a
        return counts.join(most, "a").select("pair", "a", "docs", (F.col("docs") == F.col("most")).alias("best"))

    def link_scores(self, frequent: int = FREQUENT) -> DataFrame:
        """``row, n_best, count_sum``: a document's links whose pair is the best for
        its id of a, and the sum of all its links' counts; none without tokens.

        The ``frequent`` most frequent pairs at most are sent to the tasks."""
        counts = written(self.pair_counts(), "pair-counts")
        steps = F.floor(F.log2("docs")).alias("step")
        least, total = 64, 0
        for step, n in sorted(counts.groupBy(steps).count().collect(), reverse=True):  # at most 64 rows
            total += n
            if total > frequent:
                break
            least = step
        known = counts.where(F.floor(F.log2("docs")) >= least).select("pair", "docs", "best").toArrow().sort_by("pair")
        pairs, docs, best = (known.column(k).to_numpy() for k in range(3))
        table = self.tokens.sparkSession.sparkContext.broadcast(
            (np.append(pairs, -1), np.append(docs, 0), np.append(best, False).astype(bool))
        )

        def emit(tokenizers: Tokenizers, rows: pa.RecordBatch, found: Aligned) -> Iterator[pa.RecordBatch]:
            pairs, docs, best = table.value
            row, pair, n = found.document_pairs()
            at = np.searchsorted(pairs[:-1], pair)
            common = pairs[at] == pair
            starts = np.searchsorted(row, np.arange(len(rows) + 1))
            sums = [found.per_document(np.where(common, n * x[at], 0), starts) for x in (best, docs)]
            names = ["row", "pair", "links", "n_best", "count_sum"]
            none = pa.nulls(len(rows), pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column(0), none, none, *map(pa.array, sums)], names)
            rare = np.flatnonzero(~common)
            none = pa.nulls(len(rare), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(row[rare])), pa.array(pair[rare]), pa.array(n[rare]), none, none], names
            )

        found = written(self._each(emit, "row long, pair long, links long, n_best long, count_sum long"), "link-scores")
        rare = found.where("pair is not null").select("row", "pair", "links").join(counts, "pair")
        return (
            found.where("pair is null")
            .select("row", "n_best", "count_sum")
            .unionByName(
                rare.select(
                    "row",
                    F.when(F.col("best"), F.col("links")).otherwise(0).alias("n_best"),
                    (F.col("links") * F.col("docs")).alias("count_sum"),
                )
            )
            .groupBy("row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        )
