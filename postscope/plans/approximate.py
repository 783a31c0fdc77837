"""Approximate reports that trade a small, bounded error for fixed memory.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, the
  DataSketches implementation): a compact binary buffer of ``2^lg_k``
  registers whatever the data size, exact while a sketch is small, and a
  relative standard error of about ``1.04 / sqrt(2^lg_k)`` beyond that -- well
  inside each report's allowance.  Spark's ``approx_count_distinct`` at the
  same precision keeps every register word as a separate buffer field, which
  is many times slower.
* Top mentions use Spark's frequent-items sketch (``approx_top_k``), one
  pass in the JVM; Misra-Gries summaries (``operators.sketches``) are the
  alternative that also bounds every handle left out.
* Emoji counts use a count-min sketch of fixed size; the set of keys is exact.
* Quantiles come from a histogram of whole posts or minutes, which holds few
  different values however many authors or captures there are.

Sketches over all posts are merged in two steps, so that no task receives one
from every input task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.emoji import emoji_keys
from ..functions.text import mentions
from ..operators.ranking import top_k
from ..operators.sketches import count_min, count_min_estimates, heavy_hitters
from ..session import checkpoint_root

QUANTILES = (0.5, 0.9, 0.99)

#: Groups of input tasks whose sketches are merged first.
_GROUPS = 64


def _by_task_group(posts: DataFrame, values: Column, name: str) -> GroupedData:
    """The exploded ``values``, grouped by the task that reads them."""
    group = F.pmod(F.spark_partition_id(), F.lit(_GROUPS)).alias("task_group")
    return posts.select(group, F.explode(values).alias(name)).groupBy("task_group")


def _quantiles(values: DataFrame, column: str, quantiles: Sequence[float]) -> DataFrame:
    """``q, value``: quantiles of an integer column with few different values."""
    histogram = values.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    points = F.array(*map(F.lit, quantiles))
    found = histogram.agg(F.percentile(column, points, F.col("n")).alias("v"))
    return found.select(F.explode(F.arrays_zip(points.alias("q"), F.col("v").alias("value"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.value").alias("value")
    )


def approx_distinct_authors_per_day(posts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct named authors per posting day (error about 0.8%)."""
    return (
        posts.select(dates.post_day("date").alias("day"), F.col("user.username").alias("username"))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("username", lg_k)).cast("double").alias("authors"))
    )


def approx_distinct_handles(posts: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct mentioned handles (error about 0.4%)."""
    sketches = _by_task_group(posts, mentions("content"), "h").agg(F.hll_sketch_agg("h", lg_k).alias("sketch"))
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("handles"))


def approx_top_mentions(posts: DataFrame, k: int = 10, tracked: int = 10000) -> DataFrame:
    """The ``k`` most mentioned handles from a frequent-items sketch.

    A sketch keeps at most ``tracked`` counters; each estimate is off by at
    most about ``3.5 / tracked`` of all mentions."""
    sketches = _by_task_group(posts, mentions("content"), "username").agg(
        F.expr(f"approx_top_k_accumulate(username, {int(tracked)})").alias("sketch")
    )
    merged = f"approx_top_k_combine(sketch, {int(tracked)})"
    top = sketches.agg(F.expr(merged).alias("sketch")).select(
        F.expr(f"approx_top_k_estimate(sketch, {int(k)})").alias("top")
    )
    estimates = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("username"), F.col("t.count").cast("bigint").alias("mentions")
    )
    return estimates.orderBy(F.desc("mentions"), F.asc("username"))


def approx_top_mentions_summary(posts: DataFrame, k: int = 10, capacity: int = 5000) -> DataFrame:
    """The ``k`` most mentioned handles from Misra-Gries summaries, which also
    bound every handle left out (at most ``total / (capacity + 1)``)."""
    handles = posts.select(F.explode(mentions("content")).alias("username"))
    estimates = heavy_hitters(handles, "username", capacity).withColumnRenamed("count", "mentions")
    return top_k(estimates, k, [F.desc("mentions"), F.asc("username")])


def approx_emoji_counts(posts: DataFrame, depth: int = 5, width: int = 8192) -> DataFrame:
    """Every emoji key found, with a count-min estimate of its occurrences."""
    checkpoint_root(posts.sparkSession)
    keys = posts.select(F.explode(emoji_keys("content")).alias("emoji_key"))
    found = keys.groupBy("emoji_key").agg(F.count(F.lit(1)).alias("n")).checkpoint()  # the posts are read once
    sketch = count_min(found, "emoji_key", "n", depth, width)
    return count_min_estimates(sketch, found, "emoji_key", depth, width).select(
        "emoji_key", F.col("estimate").alias("occurrences")
    )


def capture_delay_quantiles(posts: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.97, 0.99)) -> DataFrame:
    """How late posts are captured: quantiles of the whole minutes between the
    posting instant and each capture, over captures with a valid posting time.
    The tail tells a stream how long to keep a day open."""
    delay = F.unix_micros("scraped_at") - F.unix_micros(dates.post_instant("date"))
    delays = posts.select(F.round(delay / F.lit(60e6)).cast("long").alias("minutes")).where("minutes is not null")
    return _quantiles(delays, "minutes", quantiles).withColumnRenamed("value", "delay_minutes")


def author_activity_quantiles(posts: DataFrame) -> DataFrame:
    """The 0.5, 0.9 and 0.99 quantiles of posts per named author."""
    per_author = (
        posts.select(F.col("user.username").alias("username"))
        .where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    return _quantiles(per_author, "posts", QUANTILES).select("q", F.col("value").cast("bigint").alias("posts"))
