"""Which words call for which emoji, as rules that people can read.

A rule is one word or two, and an emoji that at least half of the posts with these
words use.  Two words can only be frequent together with an emoji if each of them
is, so pairs are made only of words that are: rare words, which are most of a
vocabulary, never meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sqltext
from ..functions.emoji import EMOJI_TOKEN_PATTERN, EMOJI_TOKEN_PATTERN_PORTABLE, emoji_keys
from ..session import written

_WORD = r"\p{L}[\p{L}\p{M}]*"
#: A symbol that U+FE0E turns into plain text.
_AS_TEXT = r"\p{S}\x{FE0E}"


def _pairs(rows: DataFrame, *group: str) -> DataFrame:
    """``group, a, b``: every two different words of a post, in order."""
    together = rows.groupBy("id", *group).agg(F.collect_set("word").alias("words"))
    first = together.select("id", *group, F.explode("words").alias("a"), "words")
    return first.select(*group, "a", F.explode("words").alias("b")).where("a < b")


def topic_emoji_rules(posts: DataFrame, least_posts: int = 3, per_thousand: int = 1) -> DataFrame:
    """The rules that hold: ``words, emoji_key, posts, confidence``.

    ``posts`` has ``id`` and ``content``; each id counts once.  ``posts`` of a rule
    are those with all its words and its emoji, ``confidence`` is their share of the
    posts with the words.  A rule needs ``least_posts`` posts, ``per_thousand`` of all
    and a confidence of a half.  Words are letters with their marks, in lower case;
    the two words of a rule are in order, with a space between."""
    content = F.regexp_replace("content", _AS_TEXT, " ")
    plain = F.lower(F.regexp_replace(content, EMOJI_TOKEN_PATTERN, " "))
    once = written(
        posts.dropDuplicates(["id"]).select(
            "id",
            F.array_distinct(F.regexp_extract_all(plain, F.lit(_WORD), 0)).alias("words"),
            F.array_distinct(emoji_keys(content)).alias("keys"),
        ),
        "topic-words",
    )
    least = max(least_posts, -(-once.count() * per_thousand // 1000))
    count = F.count(F.lit(1))

    def frequent(rows: DataFrame, *group: str) -> DataFrame:
        return rows.groupBy(*group).agg(count.alias("posts")).where(F.col("posts") >= least)

    words = once.select("id", F.explode("words").alias("word"), "keys")
    uses = words.select("id", "word", F.explode("keys").alias("emoji_key"))
    # Both are small beside the posts; written, Spark knows their size and joins accordingly.
    single = written(frequent(uses, "word", "emoji_key"), "word-rules")
    double = written(
        frequent(_pairs(uses.join(single, ["word", "emoji_key"]), "emoji_key"), "a", "b", "emoji_key"), "pair-rules"
    )

    with_word = words.join(single.select("word").distinct(), "word").groupBy("word").agg(count.alias("all_posts"))
    partners = double.select(F.explode(F.array("a", "b")).alias("word")).distinct()
    with_pair = (
        _pairs(words.join(partners, "word")).join(double.select("a", "b").distinct(), ["a", "b"]).groupBy("a", "b").agg(count.alias("all_posts"))
    )
    rules = (
        single.join(with_word, "word")
        .withColumnRenamed("word", "words")
        .unionByName(double.join(with_pair, ["a", "b"]).withColumn("words", F.concat_ws(" ", "a", "b")).drop("a", "b"))
    )
    return rules.where(2 * F.col("posts") >= F.col("all_posts")).select(
        "words", "emoji_key", "posts", (F.col("posts") / F.col("all_posts")).alias("confidence")
    )


# The rules in DuckDB SQL over ``topic_posts``: every word and pair is counted.
TOPIC_EMOJI_RULES_SQL = (
    "WITH once AS (SELECT id, regexp_replace(min(content), '" + _AS_TEXT + "', ' ', 'g') AS content FROM topic_posts GROUP BY id), "
    "w AS (SELECT id, unnest(list_distinct(regexp_extract_all(lower(regexp_replace(content, '"
    + EMOJI_TOKEN_PATTERN_PORTABLE + "', ' ', 'g')), '" + _WORD + "'))) AS word FROM once), "
    "k AS (SELECT id, unnest(list_distinct(" + sqltext.emoji_keys("content") + ")) AS emoji_key FROM once), "
    "s AS (SELECT id, word AS words FROM w UNION ALL "
    "SELECT a.id, a.word || ' ' || b.word FROM w a JOIN w b ON a.id = b.id AND a.word < b.word), "
    "n AS (SELECT words, count(*) AS all_posts FROM s GROUP BY words), "
    "r AS (SELECT words, emoji_key, count(*) AS posts FROM s JOIN k USING (id) GROUP BY words, emoji_key) "
    "SELECT words, emoji_key, posts, posts / all_posts AS confidence FROM r JOIN n USING (words) "
    "WHERE posts >= 3 AND 1000 * posts >= (SELECT count(*) FROM once) AND 2 * posts >= all_posts"
)
