"""Iterative graph algorithms on DataFrames: PageRank, connected components and
core numbers.

All run as a loop of joins and aggregations on the cluster; the driver only
holds a few scalars per iteration (the dangling mass, the largest change).
Each iteration's result is checkpointed to the shared checkpoint folder,
which cuts the lineage (the plan does not grow with the number of
iterations) and lets a lost executor's work be recomputed from the last
iteration instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, work_dir, written


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """PageRank of weighted directed edges ``(src, dst, weight)``.

    ``nodes`` has one row per node in column ``node``.  Each node's rank is
    the fixed point of ``r(v) = (1-d)/N + d * (sum over in-edges u->v of
    r(u) * w(u,v) / W(u) + (sum of ranks of nodes without out-edges) / N)``;
    ranks sum to 1.  Iterates until no rank changes by more than
    ``tolerance`` relative to itself.  Returns ``(node, rank)``."""
    checkpoint_root(nodes.sparkSession)
    nodes = nodes.select("node").checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    transitions = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
        .checkpoint()
    )
    ranks = (
        nodes.join(out_weight.select(F.col("src").alias("node")), "node", "left_anti")
        .select("node", F.lit(True).alias("dangling"))
        .unionByName(
            nodes.join(out_weight.select(F.col("src").alias("node")), "node", "left_semi").select(
                "node", F.lit(False).alias("dangling")
            )
        )
        .withColumn("rank", F.lit(1.0 / n))
        .checkpoint()
    )
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    base = (1.0 - damping) / n
    while True:
        contributions = (
            transitions.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        )
        new = (
            ranks.join(contributions.withColumnRenamed("dst", "node"), "node", "left")
            .select(
                "node",
                "dangling",
                (
                    F.lit(base)
                    + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling_mass / n))
                ).alias("rank"),
                F.col("rank").alias("previous"),
            )
            .checkpoint()
        )
        stats = new.agg(
            F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank")).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling_mass"),
        ).first()
        ranks = new.drop("previous")
        dangling_mass = stats["dangling_mass"] or 0.0
        if stats["change"] <= tolerance:
            break
    return ranks.select("node", "rank")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``edges`` are ``(src, dst)`` pairs of integers or strings; direction is
    ignored and pairs with a null are skipped.  Returns ``(node, component)``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller neighbours and
    itself.  Each component ends as a star around its smallest node after a
    number of rounds that grows with the logarithm of its size, not with its
    width.  A hub's edges are never gathered: minima are summed inside tasks
    and joined back, and adaptive execution splits a skewed join."""
    spark = nodes.sparkSession

    def step(links: DataFrame) -> DataFrame:
        path = work_dir(spark, "components")
        links.distinct().write.parquet(path)
        return spark.read.schema(links.schema).parquet(path)

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least"))

    # Each link once, from its larger end a to its smaller end b.
    links = step(
        edges.where(F.col("src") != F.col("dst")).select(
            F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
        )
    )
    before = None
    while True:
        state = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(smallest(both), "a")
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        )
        large = step(large)
        joined = large.join(smallest(large), "a")
        links = step(
            joined.select("a", F.col("least").alias("b")).unionByName(
                joined.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
            )
        )
    return nodes.join(links.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


def core_numbers(links: DataFrame) -> DataFrame:
    """How deep in the graph's dense core each node lies: ``node, links, core``.

    ``links`` has each pair ``(a, b)`` of different linked nodes once.  ``core`` is
    the greatest k for which a group of nodes with at least k links each among
    themselves holds the node.

    Every node starts with its number of links and then takes, in each round, the
    greatest k for which k neighbours have at least k, until nothing changes.  A
    hub's neighbours are counted by value inside tasks, never gathered.

    The links are dealt out by neighbour once; a round moves only the nodes' values
    and the counts, as numbers, and sends no table through the driver."""
    spark = links.sparkSession
    checkpoint_root(spark)
    links = written(links.select("a", "b"), "links")
    ends = links.select(F.explode(F.array("a", "b")).alias("node"))
    nodes = written(
        ends.groupBy("node").agg(F.count(F.lit(1)).alias("links")).withColumn("id", F.monotonically_increasing_id()), "nodes"
    )
    first, second = nodes.select(F.col("node").alias("a"), F.col("id").alias("i")), nodes.select(F.col("node").alias("b"), F.col("id").alias("j"))
    numbered = links.join(first.hint("merge"), "a").join(second.hint("merge"), "b")
    both = (
        numbered.select(F.explode(F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j")))).alias("link"))
        .select("link.i", "link.j")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "j")
        .sortWithinPartitions("j")
        .checkpoint()
    )
    state, before = nodes.select("id", F.col("links").alias("core")), None
    while (total := state.agg(F.sum("core")).first()[0]) != before:
        before = total
        near = both.join(state.withColumnRenamed("id", "j").hint("merge"), "j")
        levels = near.groupBy("i", "core").agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("i").orderBy(F.desc("core")))
        reached = levels.withColumn("core", F.least("core", at_least))
        state = written(reached.groupBy(F.col("i").alias("id")).agg(F.max("core").alias("core")), "cores")
    return nodes.join(state.hint("merge"), "id").select("node", "links", F.col("core").cast("int").alias("core"))
