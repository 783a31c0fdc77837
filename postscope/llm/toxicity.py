"""Toxicity by multiple-instance learning.

Labels say which documents are toxic, not where.  The model scores sentences
and combines them by noisy-or: a document is clean only if every sentence is.
Trained on document labels alone, it learns what makes single sentences
offensive, so it can also point them out."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = re.compile(r"(?<=[.!?\n])")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_PUNCTUATION = b".,;:!?\"'()*"
_BUCKETS = 1 << 22


def _sentences(text: str | None) -> list[str]:
    """The sentences of a text; one empty sentence if there is none."""
    return [part for part in _END.split(text or "") if part.strip()] or [""]


def _words(sentence: str) -> list[bytes]:
    return sentence.encode().translate(_LOWER, _PUNCTUATION).split()


def _features(word: bytes) -> list[int]:
    """Hashes of a word and its beginnings, which forms of an insult share."""
    text = word.decode(errors="replace")
    parts = [text, *[f"{text[:n]}-" for n in range(4, min(len(text), 10) + 1)]]
    return [xxhash.xxh32_intdigest(part) % _BUCKETS for part in parts]


class _Odds(dict):
    """What each word adds to a sentence's log-odds, computed once for each."""

    def __init__(self, weights: dict[int, float]) -> None:
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = sum(self.weights.get(f, 0.0) for f in _features(word))
        return value


@dataclass
class ToxicityModel:
    """Weights of words and beginnings of words, and the bias of a sentence."""

    weights: dict[int, float]
    bias: float

    def sentences(self, text: str | None, known: _Odds | None = None) -> tuple[list[str], np.ndarray]:
        """The sentences of a text and their log-odds of being toxic."""
        known = _Odds(self.weights) if known is None else known
        parts = _sentences(text)
        odds = [self.bias + sum(map(known.__getitem__, sorted(set(_words(p))))) for p in parts]
        return parts, np.array(odds)


def fit(texts: list[str | None], toxic: np.ndarray, vocabulary: int = 300, rounds: int = 400) -> ToxicityModel:
    """Train on whole documents and their labels (0 or 1).

    The ``vocabulary`` words and beginnings whose documents' labels differ most from the
    others', measured in standard errors, get weights; each needs three
    documents."""
    labels = toxic.astype(bool)
    counts, bad = np.zeros(_BUCKETS, np.int32), np.zeros(_BUCKETS, np.int32)
    for text, label in zip(texts, labels, strict=True):
        held = np.array(sorted({f for w in set(_words(text or "")) for f in _features(w)}), np.int64)
        counts[held] += 1
        bad[held] += label
    rate = min(max(labels.mean() if len(labels) else 0.0, 1e-3), 1 - 1e-3)
    common = np.flatnonzero(counts >= 3)
    expected = counts[common] * rate
    score = np.abs(bad[common] - expected) / np.sqrt(expected * (1 - rate))
    chosen = {int(f): k for k, f in enumerate(common[np.argsort(-score, kind="stable")][:vocabulary])}
    if not chosen or labels.all() or not labels.any():
        return ToxicityModel({}, float(np.log(rate / (1 - rate))))
    # One entry for each known word of each sentence.
    sentence_of, word_of, document_of = [], [], []
    for row, text in enumerate(texts):
        for sentence in _sentences(text):
            found = [chosen[f] for w in sorted(set(_words(sentence))) for f in _features(w) if f in chosen]
            word_of += found
            sentence_of += [len(document_of)] * len(found)
            document_of.append(row)
    sentence_of, word_of, document_of = (np.array(x, np.int64) for x in (sentence_of, word_of, document_of))
    weights, moment, speed = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    weights[-1] = -5.0
    balance = np.where(labels, 0.5 / rate, 0.5 / (1 - rate))  # both labels weigh the same
    for step in range(1, rounds + 1):
        odds = np.bincount(sentence_of, weights[word_of], len(document_of)) + weights[-1]
        # The log of a document's chance to be clean is minus the sum of these.
        dirt = np.bincount(document_of, np.logaddexp(0, odds), len(labels))
        slope = np.where(labels, -1 / np.expm1(np.clip(dirt, 1e-6, 50)), 1.0)
        slope = np.clip(slope, -50, 1)[document_of] / (1 + np.exp(-odds))
        slope *= balance[document_of]
        gradient = np.append(np.bincount(word_of, slope[sentence_of], len(chosen)), slope.sum()) / len(labels)
        gradient[:-1] += 2e-4 * weights[:-1]
        moment = 0.9 * moment + 0.1 * gradient
        speed = 0.99 * speed + 0.01 * gradient**2
        weights -= 0.1 * moment / (1 - 0.9**step) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel({f: float(weights[k]) for f, k in chosen.items()}, float(weights[-1]))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that is never trained on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many other labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null).  The sample is
    chosen by hash among documents that are not held out."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    order = F.xxhash64("doc_id")
    samples = [usable.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(per_class) for k in (0, 1)]
    chosen = samples[0].union(samples[1]).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").collect()
    return fit([r["text"] for r in rows], np.array([r["toxic"] for r in rows], np.int64))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, offending`` for every document.

    ``score`` is the chance that any sentence is toxic; ``offending`` lists the
    sentences that are more likely toxic than not.  A null or empty text is
    one empty sentence.  One row per input row, whatever its id."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending, known = [], [], _Odds(shared.value.weights)
            for text in batch.column(1).to_pylist():
                sentences, odds = shared.value.sentences(text, known)
                scores.append(-np.expm1(-np.logaddexp(0, odds).sum()))
                offending.append([s for s, o in zip(sentences, odds, strict=True) if o > 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(offending, pa.list_(pa.string()))],
                ["doc_id", "score", "offending"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, score double, offending array<string>")
