"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words, a share of the mix that respects how often
a document may repeat.  A target above the source's size first takes whole
copies of everything.  What is left is a sample of fixed size with unequal
probabilities: a document's inclusion probability is proportional to its
length, documents are ranked by random odds divided by inclusion odds, and the
first ones are taken until the words add up.  Long documents thus rank early
and the cut falls among shorter ones, which keeps every source near its target.

Only Spark expressions are used.  No source is ever sorted as a whole: the cut
of each source is found by summing words per digit of the rank, and only the
few documents that share the digits of the cut are put in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import positions_within
from .common import same, words, written

#: A rank is the logarithm of the odds ratio in 40 binary digits, which are
#: resolved in steps of these shifts.
_DIGITS = (28, 16, 4)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code-point order, null last, take the ``weights`` in turn.
    Together the targets are ``share`` times all sizes, divided by weight;
    none exceeds ``most_copies`` times its source, and what such a source
    cannot take is shared among the others by weight.  If even
    ``most_copies`` of everything is less than the share, targets are that."""
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = positions_within(
        per_source.withColumns({"everything": F.lit(0), "last": F.col("source").isNull()}),
        ["everything"],
        ["last", "source"],
    )
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = written(
        numbered.select(
            "source",
            "source_size",
            F.get(cycle, (F.col("position") - 1) % len(weights)).alias("weight"),
            (F.col("source_size") * F.lit(float(most_copies))).alias("most"),
        ),
        "sources",
    )
    rest = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    per_weight = 0.0  # words per unit of weight for sources below their limit
    while True:
        full = F.col("most") <= F.col("weight") * per_weight
        taken, open_weight = sources.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        again = (rest - taken) / open_weight if open_weight else per_weight
        if again <= per_weight * (1 + 1e-12):
            break
        per_weight = again
    return sources.select(
        "source", "source_size", F.least("most", F.col("weight") * F.lit(per_weight)).alias("target")
    )


def _rank(chance: Column, seed: int) -> Column:
    """Log of random odds over inclusion odds as 40 digits, smallest first."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "version"), 11)
    draw = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    odds = F.log(draw / (1 - draw)) - F.log(chance / (1 - chance))
    return (F.least(F.greatest(odds + 64, F.lit(0.0)), F.lit(127.999)) * F.lit(float(1 << 33))).cast("long")


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_copies: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source`` and ``text``; a document's ``size`` is
    its number of words.  Returns ``doc_id, source, size, source_size, target,
    copies, version``: every input row once, with the words its source holds and
    should give, how many copies the mix takes (possibly none), and a hash of its
    text.

    The draw depends only on ``seed``, id and text, so reruns agree.  Rows
    equal in id and text are drawn alike.  A null source is a source; null and
    blank texts have size 0 and take part only in whole copies."""
    sizes = written(
        docs.select(
            "doc_id",
            "source",
            F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"),
            F.size(words(F.col("text"))).cast("long").alias("size"),
        ),
        "sizes",
    )
    targets = source_targets(sizes, weights, share, most_copies)
    squares = sizes.groupBy(F.col("source").alias("s")).agg(F.sum(F.col("size").cast("double") ** 2).alias("squares"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = written(
        targets.join(squares, same(F.col("source"), F.col("s")))
        .withColumn("whole", whole.cast("long"))
        .select(
            F.col("source").alias("s"),
            "source_size",
            "target",
            "whole",
            "squares",
            (F.col("target") - F.col("whole") * F.col("source_size")).alias("left"),
        ),
        "plan",
    )
    # Probabilities proportional to length whose expected words are what is left.
    chance = F.least(F.col("size") * F.col("left") / F.col("squares"), F.lit(1 - 1e-9))
    ranked = written(
        sizes.join(plan, same(F.col("source"), F.col("s")))
        .withColumn("rank", F.when((F.col("size") > 0) & (F.col("left") > 0), _rank(chance, seed)))
        .drop("s", "squares", "left"),
        "ranked",
    )
    cut = _cuts(ranked.where("rank is not null"), plan.where("left > 0").select("s", "left"))
    drawn = F.struct("rank", "doc_id", "version") <= F.col("cut")
    return ranked.join(cut, same(F.col("source"), F.col("s")), "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("whole") + F.when(drawn, 1).otherwise(0)).alias("copies"),
        "version",
    )


def take_copies(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed``, the result of ``mix`` on
    them, takes it.  Rows that share an id are told apart by text and source."""
    copies = mixed.where("copies > 0").select(
        F.col("doc_id").alias("i"), F.col("source").alias("s"), F.col("version").alias("v"), F.col("copies").cast("int").alias("n")
    )
    version = F.xxhash64(F.coalesce("text", F.lit("")))
    here = same(F.col("doc_id"), F.col("i")) & same(F.col("source"), F.col("s")) & (version == F.col("v"))
    taken = docs.join(copies.distinct(), here)
    return taken.select(*[F.col(c) for c in docs.columns], F.explode(F.sequence(F.lit(1), "n")).alias("_copy")).drop("_copy")


def _cuts(ranked: DataFrame, left: DataFrame) -> DataFrame:
    """Per source, the last document to draw as ``(rank, doc_id, version)``."""
    bound = left.withColumn("digits", F.lit(0).cast("long"))
    above = 40
    for shift in _DIGITS:
        near = ranked.join(
            bound, same(F.col("source"), F.col("s")) & (F.shiftright("rank", above) == F.col("digits"))
        )
        sums = near.groupBy("s", "left", F.shiftright("rank", shift).alias("digits")).agg(F.sum("size").alias("size"))
        before = Window.partitionBy("s").orderBy("digits").rowsBetween(Window.unboundedPreceding, -1)
        bound = written(
            sums.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .where("before < left")
            .groupBy("s")
            .agg(F.max(F.struct("digits", (F.col("left") - F.col("before")).alias("left"))).alias("b"))
            .select("s", "b.left", "b.digits"),
            "bound",
        )
        above = shift
    near = ranked.join(bound, same(F.col("source"), F.col("s")) & (F.shiftright("rank", above) == F.col("digits")))
    order = Window.partitionBy("s").orderBy("rank", "doc_id", "version")
    # Stop where the sum is closest to what was left; the first digits hold
    # everything that ranks earlier.
    picked = near.withColumn("sum", F.sum("size").over(order)).withColumn(
        "in", F.col("sum") - F.col("size") / 2 < F.col("left")
    )
    return written(
        picked.groupBy("s").agg(
            F.coalesce(
                F.max(F.when(F.col("in"), F.struct("rank", "doc_id", "version"))),
                F.struct(
                    (F.min("rank") - 1).alias("rank"), F.max("doc_id").alias("doc_id"), F.max("version").alias("version")
                ),
            ).alias("cut")
        ),
        "cuts",
    )
