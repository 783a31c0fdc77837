"""The corpus operators as jobs of ``(spark, folder)``.

Each job reads the tables it needs from ``<folder>/<name>.parquet``, runs one
operator over all rows, and returns its result with digests in place of
texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from . import byte_pairs, chat, decontamination, lines, mixing, near_copies, passages, quality, tokens, toxicity
from .token_alignment import Alignment


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that ten or more documents hold."""
    kept = lines.drop_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measurements, failure bits and verdict."""
    entries = quality.ledger(_table(spark, folder, "documents"))
    return entries.withColumns({"base_failed": ~quality.passes("base"), "kept": quality.passes("v1")})


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum in the written token shards."""
    return encoded(_table(spark, folder, "documents"))


def encoded(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to new token shards and read them back as digests."""
    path = work_dir(docs.sparkSession, "tokens")
    tokens.write_tokens(docs, path, _tokenizer(), end_id=2)
    return tokens.read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def _tokenizer(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to."""
    ids = byte_pairs.encode(_table(spark, folder, "documents"), _tokenizer())
    return byte_pairs.decode(ids, _tokenizer()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens of each document correspond, and how usual
    their links are in the corpus."""
    aligned = Alignment(_table(spark, folder, "documents"), _tokenizer(), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    groups = aligned.groups().select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest)
    return groups.join(aligned.link_scores(), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies and whether it is the one to keep."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by a model trained on the labelled ones."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity.train(docs, _table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered for each of its participants."""
    return chat.perspectives(_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, exactly or edited."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that occur earlier."""
    kept = passages.drop_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
