"""Byte-pair encoding and decoding by rank arrays.

A text is cut into words by the tokenizer's pattern.  Each new word starts as
its bytes: the boundaries between its parts and the rank of every adjacent pair
stand side by side in an array.  The array is scanned for the lowest rank, that
pair's boundary is deleted, and the ranks on both sides of the new part are
looked up again, until no pair of the word is in the vocabulary.

The arrays of all new words of a batch lie one behind the other, so each scan
serves them all.  A pair that occurs several times in a word is merged in one
scan, which is the same: a merge never makes a pair of lower rank, since the
vocabulary lists a part before the pairs that hold it.  Very long words, such as
text without spaces, therefore take few scans."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import list_column, row_ranges

#: How byte-level tokenizers cut texts into words.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NONE, _END = np.int32(2**31 - 2), np.int32(2**31 - 1)  # no such pair; end of a word
_REMEMBERED = 250_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary with its merges, from a tokenizer's JSON file."""

    def __init__(self, definition: str) -> None:
        stated = json.loads(definition)
        vocab, letters = stated["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in stated["model"]["merges"]]
        special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self.special = {text: np.int32(i).tobytes() for text, i in special.items()}
        self.bytes = [b""] * (1 + max(*vocab.values(), *special.values(), 0))
        for text, i in vocab.items():
            self.bytes[i] = bytes(letters[c] for c in text) if text not in special else text.encode()
        for text, i in special.items():
            self.bytes[i] = text.encode()
        self.of_byte = np.array([vocab[c] for c in sorted(letters, key=letters.get)], np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        pairs = np.array([vocab[a] * len(self.bytes) + vocab[b] for a, b in merges] or [-1], np.int64)
        self.rank = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.rank]
        names = sorted(map(regex.escape, special), key=len, reverse=True)
        self.cut = regex.compile(f"({'|'.join(names)})") if names else None
        self.words = regex.compile(PATTERN)
        self.known = dict(self.special)

    def forget(self) -> None:
        """Give back the memory of the words seen so far."""
        self.known = dict(self.special)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of parts."""
        pair = left * np.int64(len(self.bytes)) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[at], _NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as 32-bit integers; no word is empty."""
        if not words:
            return []
        part = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.cumsum([len(w) for w in words])
        result, place = part.copy(), np.arange(len(part))
        rank = np.append(self.ranks(part[:-1], part[1:]), _END).astype(np.int32)
        rank[ends - 1] = _END
        starts = np.append(0, ends[:-1])
        while len(starts):
            sizes = np.diff(np.append(starts, len(rank)))
            least = np.minimum.reduceat(rank, starts)
            open_words = least < _NONE
            found = np.flatnonzero((rank == np.repeat(least, sizes)) & (rank < _NONE))
            # Of pairs that share a part, as in "aaa", take the first, third, ...
            turn = np.arange(len(found))
            run = np.maximum.accumulate(np.where(np.diff(found, prepend=-2) != 1, turn, 0))
            found = found[(turn - run) % 2 == 0]
            part[found] = self.merged[rank[found]]
            result[place[found]], result[place[found + 1]] = part[found], -1
            rank[found] = rank[found + 1]  # the end of a word moves along
            stay = np.repeat(open_words, sizes)
            stay[found + 1] = False
            moved = np.cumsum(stay) - 1
            starts, found = moved[starts[open_words]], moved[found]
            part, place, rank = part[stay], place[stay], rank[stay]
            for at in (found[rank[found] != _END], found[found > 0] - 1):
                at = at[rank[at] != _END]
                rank[at] = self.ranks(part[at], part[at + 1])
        kept = result >= 0
        sizes = np.add.reduceat(kept, np.append(0, ends[:-1]), dtype=np.int64) * 4
        data, stops = result[kept].tobytes(), np.cumsum(sizes).tolist()
        return [data[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def encode(self, texts: list[str], special: bool = True) -> list[bytes]:
        """The ids of each text, as 32-bit integers.  Names of special tokens in a
        text are these tokens, or ordinary text if not ``special``."""
        cut, find = self.cut if special else None, self.words.findall
        split = [
            find(t) if not cut or not cut.search(t)
            else [w for k, piece in enumerate(cut.split(t)) for w in ([piece] if k % 2 else find(piece))]
            for t in texts
        ]
        if len(self.known) > _REMEMBERED:
            self.forget()
        new = list(set().union(*split) - self.known.keys())
        self.known.update(zip(new, self.merge([w.encode() for w in new]), strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> BytePairs:
    return BytePairs(definition)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` as ``doc_id, ids``: each text's token ids.

    ``docs`` has an integer ``doc_id`` and ``text``; ``tokenizer`` is the JSON
    file of a byte-level tokenizer.  Its special tokens are kept whole where a
    text holds their names, and none are added.  One row per input row; a null or
    empty text has no ids."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition.value)
        for batch in batches:
            for start, end in row_ranges(batch.column(1)):
                rows = batch.slice(start, end - start)
                ids = vocabulary.encode([t or "" for t in rows.column(1).to_pylist()])
                column = list_column(np.frombuffer(b"".join(ids), np.int32), [len(x) // 4 for x in ids])
                yield pa.RecordBatch.from_arrays([rows.column(0), column], ["doc_id", "ids"])
            pa.default_memory_pool().release_unused()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with ``text``: the text that the ids stand for.

    Special tokens appear by name.  Null ids are an empty text."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition.value)
        for batch in batches:
            for start, end in row_ranges(batch.column(1), 1 << 20):
                rows = batch.slice(start, end - start)
                texts = [vocabulary.decode(ids or []) for ids in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
