"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document; the ledger keeps the measurements
and one failure bit per rule.  Policies are versioned lists of rules and are
applied to the ledger, not to the texts: trying another policy, or asking what
each rule of a policy costs, is bit arithmetic over a narrow table.

Everything runs in Spark expressions on one row at a time, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACES, words

#: Each rule with the condition under which a document fails it.  A rule's
#: place in this list is its bit: add new rules at the end, never reorder.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "n_dup_lines > 2 and 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "2 * n_capitals > word_chars",
}

#: Policies by version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "duplicate_lines", "word_length", "shouting"),
}

_SYMBOLS = "#*$%&|<>"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _without(text: str, characters: str) -> Column:
    return F.length(F.translate(text, characters, "")).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements the rules read, all bigint:

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``;
    ``n_capitals`` (A-Z); ``n_lines`` (lines with a word); ``n_dup_lines``
    (those equal to an earlier one); ``n_repeat_words`` (words inside a
    three-word window that occurs at least twice in the text)."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words(F.col("text")))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    # Hash and place of every window, sorted: equal windows become neighbours.
    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.struct(
            F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("start")
        ),
    )
    rows = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _without("text", SPACES).alias("word_chars"),
        (F.length("text") - _without("text", _SYMBOLS)).alias("n_symbols"),
        (F.length("text") - _without("text", _CAPITALS)).alias("n_capitals"),
        lines.alias("lines"),
        F.when(F.size("words") > 3, F.sort_array(windows)).alias("windows"),
    )
    equal = F.zip_with(
        "windows",
        _from_second("windows"),
        lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["start"], b["start"])),
    )
    rows = rows.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(F.filter(equal, F.isnotnull)))))
    covered = F.zip_with("starts", _from_second("starts"), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda n, c: n + c), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _from_second(array: str) -> Column:
    return F.slice(array, F.lit(2), F.greatest(F.size(array), F.lit(0)))


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of ``measured`` with ``failed``: bit k is set if rule
    k fails.  Takes ``doc_id`` and ``text``; one output row per input row.  A
    null or blank text has no words and fails ``few_words`` alone."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total + bit
    return measured(docs).withColumn("failed", total.cast("long"))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: ``rule``, the documents that
    ``failed`` it, and those that it ``alone`` rejects, which dropping the
    rule would bring back.  Rules that no document fails have zeros.

    The ledger is first counted by failure bits, at most one row for each
    combination of rules, so the size of the corpus does not matter."""
    rules = POLICIES[policy]
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(rules))).alias("bits")).agg(
        F.count(F.lit(1)).alias("n")
    )
    bit = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in rules]))
    has = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    only = F.col("bits") == F.col("r.bit")
    totals = patterns.select("bits", "n", bit.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(has, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(only, F.col("n")).otherwise(0)).alias("alone"),
    )
    return totals
