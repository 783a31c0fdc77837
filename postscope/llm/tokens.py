"""Token ids as raw binary shards with constant-time access by document.

Documents are encoded in the order of their ids and written as shards of a
range of ids each:

* ``<shard>.ids``: the ids of all its documents, one after another, as
  little-endian unsigned integers of 16 bits if the vocabulary allows, else 32;
* ``<shard>.idx``: the documents' ids and offsets, and a minimal perfect hash
  from document id to place (NumPy arrays);
* ``manifest``: one row a shard with its range and size (Parquet).

``write_tokens`` writes them, ``read_tokens`` reads all documents back as a
DataFrame, and ``TokenStore`` fetches single documents."""

from __future__ import annotations

import io
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .byte_pairs import PATTERN
from .common import row_ranges
from .files import new_file, read_file, store
from .key_index import KeyIndex

_CHUNK = 12 << 20
#: A space before other white space or at the end.  All other spaces belong to the
#: word after them, whatever stands before.
_LOOSE = r" (?:[\s\x0B\x1C-\x1F\x{85}\p{Z}]|\z)"
_REMEMBERED = 800_000


class Encoder:
    """Encodes texts by the tokenizer library, each different word once a batch.

    Words are told apart by Arrow, and the ids of a batch are put together by
    NumPy.  Words are cut by the byte-level pattern, and only pieces not seen
    lately go to the library.  Texts with loose spaces are cut by the pattern as a
    whole; texts that name a special token go to the library as they are."""

    def __init__(self, definition: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        largest = max(self.tokenizer.get_vocab_size(), end_id + 1)
        self.dtype = np.dtype("<u2" if largest <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.dtype).tobytes()
        (self.line_break,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.cut = regex.compile(PATTERN).findall
        self.pieces: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype) for x in found]

    def _join(self, split: list[list[str]]) -> list[bytes]:
        """The ids of texts that are cut into pieces."""
        if len(self.pieces) > _REMEMBERED:
            self.pieces.clear()
        new = set().union(*split) - self.pieces.keys()
        blank = [p for p in new if p.isspace()]
        self.pieces.update(zip(blank, [x.tobytes() for x in self._library(blank)], strict=True))
        # Many pieces in one call, told apart by the line breaks between them.
        visible, size = list(new.difference(blank)), self.dtype.itemsize
        groups = [visible[k : k + 256] for k in range(0, len(visible), 256)]
        for group, ids in zip(groups, self._library(["\n".join(g) for g in groups]), strict=True):
            data, breaks = ids.tobytes(), (np.flatnonzero(ids == self.line_break) * size).tolist()
            self.pieces.update(
                zip(group, [data[x + size : y] for x, y in zip([-size, *breaks], [*breaks, len(data)], strict=True)], strict=True)
            )
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in split]

    def _spaced(self, texts: pa.Array) -> list[bytes]:
        """The ids of texts whose spaces all begin a word."""
        split = pc.split_pattern(texts, " ")
        found = split.flatten().dictionary_encode()
        words, heads = found.dictionary.to_pylist(), pc.list_element(split, 0).to_pylist()
        ids = self._join([*[self.cut(" " + w) for w in words], *map(self.cut, heads)])
        # A text's first word has no space before it.
        at = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
        word = found.indices.to_numpy().astype(np.int64)
        word[at[:-1]] = np.arange(len(words), len(ids))
        pool = np.frombuffer(b"".join(ids), self.dtype)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
        starts, counts = (np.cumsum(sizes) - sizes)[word], sizes[word]
        ends = np.cumsum(counts)
        data = pool[np.repeat(starts - (ends - counts), counts) + np.arange(counts.sum())].tobytes()
        cuts = (np.append(0, ends)[at] * self.dtype.itemsize).tolist()
        return [data[x:y] for x, y in zip(cuts, cuts[1:], strict=False)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text and the end id, as bytes; no text is null."""
        loose = pc.match_substring_regex(texts, _LOOSE)
        spaced = iter(self._spaced(texts.filter(pc.invert(loose))) if pc.any(pc.invert(loose)).as_py() else [])
        whole = texts.filter(loose).to_pylist()
        cut = iter(self._join([self.cut(t) for t in whole]))
        ids = [next(cut if x else spaced) for x in loose.to_pylist()]
        named = [k for k, t in enumerate(texts.to_pylist()) if self.special.search(t)]
        for k, found in zip(named, self._library(texts.take(pa.array(named, pa.int64())).to_pylist()), strict=True):
            ids[k] = found.tobytes()
        return [x + self.end for x in ids]


@lru_cache(maxsize=2)
def _encoder(definition: str, end_id: int) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    return Encoder(definition, end_id)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, shards: int | None = None) -> None:
    """Encode ``doc_id, text`` to token shards in the new folder ``path``.

    ``tokenizer`` is the file of a byte-level tokenizer; ``end_id`` is appended
    to every document.  ``shards`` defaults to the session's shuffle
    partitions; a task holds the ids and offsets of its documents in memory,
    never their texts.

    Every row is written.  A null text is empty; a null id comes first and can
    only be read in order; rows that share an id follow one another."""
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # a few MB

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(definition.value, end_id), TaskContext.get().partitionId()
        name, keys, sizes, n_null = f"{shard:06d}", [], [], 0
        with new_file(path, f"{name}.ids") as out:
            for batch in batches:
                ids = batch.column(0)
                n_null += ids.null_count
                keys.append(ids.fill_null(0).to_numpy(zero_copy_only=False))
                for start, end in row_ranges(batch.column(1), _CHUNK):
                    encoded = encoder.encode(batch.column(1).slice(start, end - start))
                    sizes.extend(len(x) // encoder.dtype.itemsize for x in encoded)
                    out.write(b"".join(encoded))
        if not sizes:
            return
        keys, starts = np.concatenate(keys).astype(np.int64), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        distinct, rows = np.unique(keys[n_null:], return_index=True)
        index = KeyIndex.build(distinct)
        row_of = np.zeros(len(distinct), np.int64)
        row_of[index.find(distinct)] = rows + n_null
        buffer = io.BytesIO()
        np.savez(
            buffer, keys=keys, starts=starts, n_null=n_null, rows=row_of, levels=index.levels, words=index.words,
            fingerprints=index.fingerprints, id_bytes=encoder.dtype.itemsize,
        )
        with new_file(path, f"{name}.idx") as out:
            out.write(buffer.getvalue())
        ends = [int(distinct[0]), int(distinct[-1])] if len(distinct) else [None, None]
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "first": ends[0], "last": ends[1], "n_docs": len(sizes), "n_ids": int(starts[-1])}],
            pa.schema([(c, pa.int64()) for c in ("shard", "first", "last", "n_docs", "n_ids")]),
        )

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(write, "shard long, first long, last long, n_docs long, n_ids long").write.parquet(
        f"{path}/manifest"
    )


class Shard:
    """One shard: the place of each document and its ids."""

    def __init__(self, path: str, shard: int) -> None:
        with read_file(path, f"{shard:06d}.idx") as file:
            arrays = dict(np.load(io.BytesIO(file.read())))
        self.keys, self.starts, self.n_null, self.rows = (arrays[k] for k in ("keys", "starts", "n_null", "rows"))
        self.index = KeyIndex(arrays["levels"], arrays["words"], arrays["fingerprints"])
        self.dtype = np.dtype(f"<u{int(arrays['id_bytes'])}")
        self.file = read_file(path, f"{shard:06d}.ids")

    def ids(self, row: int, end: int) -> np.ndarray:
        """The ids of the rows from ``row`` to before ``end``."""
        a, b = (int(self.starts[x]) * self.dtype.itemsize for x in (row, end))
        return np.frombuffer(self.file.read_at(b - a, a), self.dtype)

    def places(self) -> np.ndarray:
        """Where the index finds each document, in order of their ids."""
        known = self.keys[self.n_null :]
        repeats = np.arange(len(known)) - np.searchsorted(known, known)
        return np.concatenate([np.arange(self.n_null), self.rows[self.index.find(known)] + repeats])

    def find(self, doc_id: int) -> list[np.ndarray]:
        """The ids of each row with this document id."""
        slot = int(self.index.find(np.array([doc_id]))[0])
        row, found = (int(self.rows[slot]) if slot >= 0 else len(self.keys)), []
        while row < len(self.keys) and self.keys[row] == doc_id:
            found.append(self.ids(row, row + 1))
            row += 1
        return found


class TokenStore:
    """Keyed access to written shards: ``TokenStore(path)[doc_id]``."""

    def __init__(self, path: str) -> None:
        files, inside = store(path)
        manifest = ds.dataset(f"{inside}/manifest", filesystem=files, format="parquet").to_table().to_pylist()
        self.path, self.shards = path, sorted((m for m in manifest if m["last"] is not None), key=lambda m: m["last"])
        self.last = np.array([m["last"] for m in self.shards], np.int64)
        self.shard = lru_cache(maxsize=64)(lambda shard: Shard(path, shard))

    def __getitem__(self, doc_id: int) -> list[np.ndarray]:
        """The ids of each row written under ``doc_id``; none if there is none."""
        at = int(np.searchsorted(self.last, doc_id))
        return self.shard(self.shards[at]["shard"]).find(doc_id) if at < len(self.shards) else []


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """All written documents: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids`` (binary, little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()  # its pieces have served; give back their memory
        for batch in batches:
            for at in batch.to_pylist():
                shard = Shard(path, at["shard"])
                keys, starts = shard.keys, shard.starts
                places = shard.places()
                row = 0
                while row < len(keys):
                    end = int(np.searchsorted(starts, starts[row] + _CHUNK // 4, "right")) - 1
                    end = min(max(end, row + 1), len(keys))
                    begins = starts[places[row:end]]
                    offsets = ((np.append(begins, starts[end]) - starts[row]) * 4).astype(np.int32)
                    ids = shard.ids(row, end).astype("<u4")
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys[row:end], mask=np.arange(row, end) < shard.n_null),
                            pa.array(begins + at["base"]),
                            pa.Array.from_buffers(pa.binary(), end - row, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                        ],
                        ["doc_id", "start", "ids"],
                    )
                    row = end

    manifest = spark.read.schema("shard long, n_ids long").parquet(f"{path}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    placed = manifest.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    return placed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(
        read, "doc_id long, start long, ids binary"
    )
