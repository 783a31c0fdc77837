"""Deterministic ranking: top-k, per-group top-n and arg-max leaders.

Every ranking breaks ties explicitly so results do not depend on partitioning
or row order: counts descending, then the key ascending in binary order, which
for UTF-8 strings is code-point order.

* ``top_k`` keeps ``orderBy`` next to ``limit`` so Spark plans a
  ``TakeOrderedAndProject``: each task keeps its own k best rows and only
  those travel to the final merge.
* ``top_n_per_group`` uses ``row_number`` with a filter, which Spark turns
  into a partial ``WindowGroupLimit`` before the shuffle, so a group sends at
  most n rows per map task however large it is.
* ``leader`` is an aggregate expression that picks the arg-max of a count
  with the tie-break folded into one struct, so it merges map-side like any
  other aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def _cols(order: Order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, k: int, order: Order) -> DataFrame:
    """The first ``k`` rows in ``order`` (ties must be broken by ``order``)."""
    return df.orderBy(*_cols(order)).limit(k)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], n: int, order: Order, rank_col: str = "rank"
) -> DataFrame:
    """Within each group, the first ``n`` rows in ``order`` with their rank."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def leader(count: Column | str, key: Column | str, nulls_lose: bool = True) -> Column:
    """Aggregate: the row with the largest ``count``; ties go to the smallest
    ``key``, and a null key loses every tie when ``nulls_lose``.

    Returns a struct with fields ``count`` and ``key``."""
    count = F.col(count) if isinstance(count, str) else count
    key = F.col(key) if isinstance(key, str) else key
    fields = [(-count).alias("neg")]
    if nulls_lose:
        fields.append(key.isNull().alias("null_key"))
    fields.append(key.alias("key"))
    best = F.min(F.struct(*fields))
    return F.struct((-best["neg"]).alias("count"), best["key"].alias("key"))


def group_leaders(
    df: DataFrame,
    group: Sequence[str],
    count: str,
    key: str,
    total: str | None = None,
) -> DataFrame:
    """Per group, the row with the largest ``count``; ties go to the smallest
    ``key`` and a null key loses every tie.  Returns ``group``, ``key``,
    ``count`` and, if asked, the group's ``total``.

    Same result as aggregating ``leader`` per group, planned with hash
    aggregates only: the largest count per group (and the total) is a
    fixed-width aggregate, and only the rows that reach it -- the ties --
    meet the string minimum, which Spark evaluates by sorting.  The group
    table joins back without a hint, so Spark broadcasts it when its measured
    size allows and shuffles otherwise.  ``count`` must be exact (an integer
    count): ties are found by equality with the group's maximum."""
    per_group = df.groupBy(*group).agg(
        F.max(count).alias("_best"), F.sum(count).alias("_total")
    )
    ties = df.join(per_group, list(group)).where(F.col(count) == F.col("_best"))
    # min() skips nulls: a named key wins any tie, null only when alone.  The
    # best count and the total are constant per group and ride along.
    winners = ties.groupBy(*group).agg(
        F.min(key).alias(key), F.max("_best").alias(count), F.max("_total").alias("_total")
    )
    return winners.select(*group, key, count, *([F.col("_total").alias(total)] if total else []))


def positions_within(
    df: DataFrame, group: Sequence[str], order: Order, name: str = "position", partitions: int | None = None
) -> DataFrame:
    """1-based position of each row within its ``group`` in ``order``, for
    groups of any size.

    A window partitioned by ``group`` sorts a whole group in one task.  Here
    the rows are range-partitioned on (group, order) instead, so a large group
    spreads over many balanced tasks.  Each task numbers its own rows; the
    number of rows of the same group in earlier partitions -- a small table of
    one row per (partition, group) -- is added as an offset.  ``order`` must
    make rows unique within a group.  The range-partitioned rows are
    checkpointed so both uses see one partition assignment."""
    from ..session import checkpoint_root

    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *[F.col(g) for g in group], *_cols(order))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *group).orderBy(*_cols(order)))
    )
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part", *group)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", *group, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        local.join(offsets, ["_part", *group])
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_part", "_local", "_offset")
    )
