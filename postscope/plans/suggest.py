"""Emoji suggestion: learn which emoji authors attach to which words.

Words are hashed into a fixed number of buckets.  Over the N training posts
that carry emoji, n(e) have emoji e, n(b) have a word of bucket b and n(b, e)
have both.  Each bucket's estimate is shrunk towards the overall frequency
P(e) = n(e) / N,

    P(e | b) = (n(b, e) + m * P(e)) / (n(b) + m),

and an emoji's score for a post is the average of P(e | b) over the post's
buckets; a bucket without training posts contributes P(e).  Averaging keeps
many weakly informative words from outvoting the overall frequency.  Ties go to
the smaller key.

The model is a matrix of buckets by emoji, so its size is set by two parameters
and not by the data.  It is counted by Spark with map-side partial counts, sent
to every executor once, and scores each post where it lies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.emoji import EMOJI_TOKEN_PATTERN, emoji_display, emoji_keys
from ..operators.captures import latest_captures
from ..operators.ranking import top_k
from ..session import checkpoint_root

_NOISE = r"@[\p{L}\p{N}_]+|https?://\S+"
_WORD = r"\p{L}[\p{L}\p{N}_]+"


def post_words(text: F.Column) -> F.Column:
    """Distinct lower-case words of a text, without emoji, mentions or links."""
    cleaned = F.regexp_replace(F.regexp_replace(text, F.lit(EMOJI_TOKEN_PATTERN), " "), F.lit(_NOISE), " ")
    return F.array_distinct(F.regexp_extract_all(F.lower(cleaned), F.lit(_WORD), 0))


def training_posts(posts: DataFrame) -> DataFrame:
    """One row per post (latest capture): ``id``, ``words``, ``keys``."""
    latest = latest_captures(
        posts,
        derived={
            "has_text": F.col("content").isNotNull(),
            "words": post_words(F.col("content")),
            "keys": F.array_distinct(emoji_keys("content")),
        },
    )
    return latest.where("has_text").select("id", "words", "keys")


@dataclass(frozen=True)
class Model:
    """``emojis`` in key order, their overall frequency ``prior``, and for each
    bucket of words how far it moves each frequency (``raised``)."""

    emojis: list[str]
    prior: np.ndarray
    raised: np.ndarray


def word_buckets(n: int) -> F.Column:
    """The distinct buckets, of ``n``, that a post's ``words`` fall into."""
    return F.array_distinct(F.transform("words", lambda w: F.pmod(F.xxhash64(w), F.lit(n)).cast("int")))


def train(examples: DataFrame, buckets: int = 4096, most: int = 512, shrinkage: float = 20.0) -> Model:
    """The model of training examples ``(id, words, keys)``.

    It suggests the ``most`` most used emoji.  At most ``buckets * most`` counts
    reach the driver."""
    tagged = examples.where(F.size("keys") > 0)
    n_posts = tagged.count()
    used = tagged.select(F.explode("keys").alias("emoji_key")).groupBy("emoji_key").agg(F.count(F.lit(1)).alias("n"))
    top = sorted(tuple(r) for r in top_k(used, most, [F.desc("n"), F.asc("emoji_key")]).collect())
    emojis, prior = [key for key, _ in top], np.array([n / n_posts for _, n in top])
    if not emojis:
        return Model(emojis, prior, np.zeros((buckets, 0)))
    labels = examples.sparkSession.createDataFrame(list(enumerate(emojis)), "label int, emoji_key string")

    placed = tagged.select(F.explode(word_buckets(buckets)).alias("bucket"), "keys")
    posts_of = np.zeros((buckets, 1))
    seen = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).toArrow()
    posts_of[seen["bucket"].to_numpy(), 0] = seen["n"].to_numpy()
    both = np.zeros((buckets, len(emojis)))
    pairs = (
        placed.select("bucket", F.explode("keys").alias("emoji_key"))
        .join(F.broadcast(labels), "emoji_key")
        .groupBy("bucket", "label")
        .agg(F.count(F.lit(1)).alias("n"))
        .toArrow()
    )
    both[pairs["bucket"].to_numpy(), pairs["label"].to_numpy()] = pairs["n"].to_numpy()
    return Model(emojis, prior, (both + shrinkage * prior) / (posts_of + shrinkage) - prior)


def suggest(examples: DataFrame, model: Model) -> DataFrame:
    """``examples`` with the suggested ``emoji_key`` and its ``score``; a null
    key when the model was trained on no emoji."""
    if not model.emojis:
        return examples.withColumns({"emoji_key": F.lit(None).cast("string"), "score": F.lit(0.0)})
    shared = examples.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("emoji_key string, score double")
    def best(buckets: pd.Series) -> pd.DataFrame:
        known, rows = shared.value, []
        for found in buckets:
            scores = known.prior + known.raised[found].mean(axis=0) if len(found) else known.prior
            at = int(scores.argmax())
            rows.append((known.emojis[at], float(scores[at])))
        return pd.DataFrame(rows, columns=["emoji_key", "score"])

    scored = examples.withColumn("_best", best(word_buckets(len(model.raised))))
    return scored.select(*examples.columns, "_best.emoji_key", "_best.score")


def emoji_suggestions(posts: DataFrame) -> DataFrame:
    """Train on every post and suggest an emoji for every post with text:
    ``id``, ``emoji`` (display), ``emoji_key``, ``score`` and ``hit`` (whether
    the post itself carries the suggested emoji; null for emoji-free posts)."""
    checkpoint_root(posts.sparkSession)
    examples = training_posts(posts).checkpoint()
    return suggest(examples, train(examples)).select(
        "id",
        emoji_display("emoji_key").alias("emoji"),
        "emoji_key",
        "score",
        F.when(F.size("keys") > 0, F.array_contains("keys", F.col("emoji_key"))).alias("hit"),
    )


def accuracy(suggestions: DataFrame) -> float:
    """Share of emoji-carrying posts whose suggestion is among their emoji."""
    hit = F.array_contains("keys", F.col("emoji_key")).cast("double")
    return float(suggestions.where(F.size("keys") > 0).agg(F.avg(hit)).first()[0] or 0.0)
