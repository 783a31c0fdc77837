"""The who-mentions-whom network: influence ranking and communities.

Nodes are every named author and every mentioned handle (exact text, case
kept).  Each mention in a post with a named author adds weight 1 to the edge
from the author to the handle; self-mentions are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sqltext
from ..operators.graph import connected_components, core_numbers, pagerank
from ..session import checkpoint_root, written
from .mentions import mention_edges, mention_rows


def mention_network(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: nodes ``(node)``, edges ``(src, dst, weight)``."""
    edges = mention_edges(posts).select(
        F.col("author").alias("src"), F.col("username").alias("dst"), F.col("mentions").alias("weight")
    )
    authors = posts.select(F.col("user.username").alias("node")).where(F.col("node").isNotNull())
    handles = mention_rows(posts).select(F.col("username").alias("node"))
    nodes = authors.unionByName(handles).distinct()
    return nodes, edges


def mention_pagerank(posts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Every node with its PageRank and the total mention weight into it."""
    checkpoint_root(posts.sparkSession)
    nodes, edges = mention_network(posts)
    edges = edges.checkpoint()
    ranks = pagerank(nodes, edges, damping=damping)
    inbound = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("weight").alias("in_mentions"))
    return ranks.join(inbound, "node", "left").select(
        "node", "rank", F.coalesce("in_mentions", F.lit(0)).cast("bigint").alias("in_mentions")
    )


def mention_components(posts: DataFrame) -> DataFrame:
    """Every node with its community (the smallest node name in its
    connected component, direction ignored) and the community's size."""
    nodes, edges = mention_network(posts)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def mention_triangles(posts: DataFrame) -> DataFrame:
    """Every three accounts that all mention each other, with the mentions among
    them: ``username_a, username_b, username_c, mentions``, names in order.

    Each link belongs to its end with fewer links.  Pairs of links are formed only
    at that end, so an account that half the network is linked with adds no more
    pairs than its partners have links of their own."""
    sent = mention_edges(posts).where("author is not null and author != username")
    pair = [F.least("author", "username").alias("a"), F.greatest("author", "username").alias("b")]
    links = written(
        sent.groupBy(*pair).agg(F.count(F.lit(1)).alias("ways"), F.sum("mentions").alias("n")).where("ways = 2").drop("ways"), "mutual-links"
    )
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    ranked = links.join(ends.select(F.col("node").alias("a"), F.col("links").alias("links_a")), "a").join(
        ends.select(F.col("node").alias("b"), F.col("links").alias("links_b")), "b"
    )
    first = F.struct("links_a", "a") < F.struct(F.col("links_b").alias("links_a"), F.col("b").alias("a"))
    owned = written(
        ranked.select(F.when(first, F.col("a")).otherwise(F.col("b")).alias("owner"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("other"), "n"),
        "owned-links",
    )
    wedges = (
        owned.join(owned.select("owner", F.col("other").alias("third"), F.col("n").alias("m")), "owner")
        .where("other < third")
        .select("owner", "other", "third", (F.col("n") + F.col("m")).alias("two"))
    )
    closed = wedges.join(links, (F.col("other") == F.col("a")) & (F.col("third") == F.col("b")))
    names = F.array_sort(F.array("owner", "other", "third"))
    return closed.select(*[names[k].alias(f"username_{c}") for k, c in enumerate("abc")], (F.col("two") + F.col("n")).alias("mentions"))


def mention_cores(posts: DataFrame) -> DataFrame:
    """Every account that mentions another or is mentioned by one, with the number
    of accounts it is linked with and its depth in the core of the network:
    ``username, links, core``."""
    sent = mention_edges(posts).where("author is not null and author != username")
    links = sent.select(F.least("author", "username").alias("a"), F.greatest("author", "username").alias("b")).distinct()
    return core_numbers(links).withColumnRenamed("node", "username")


# The triangles in DuckDB SQL over ``posts``.
MENTION_TRIANGLES_SQL = (
    'WITH m AS (SELECT "user".username AS s, unnest(' + sqltext.mentions("content") + ") AS t FROM posts), "
    "sent AS (SELECT s, t, count(*) AS n FROM m WHERE s IS NOT NULL AND s <> t GROUP BY s, t), "
    "links AS (SELECT x.s AS a, x.t AS b, x.n + y.n AS n FROM sent x JOIN sent y ON x.s = y.t AND x.t = y.s WHERE x.s < x.t) "
    "SELECT x.a, x.b, y.b, x.n + y.n + z.n FROM links x JOIN links y ON x.b = y.a JOIN links z ON z.a = x.a AND z.b = y.b"
)


# The communities in DuckDB SQL over ``posts``: every node reaches the nodes
# of its component through the undirected edges, and takes the smallest.
_MENTIONED = sqltext.mentions("content")
MENTION_COMPONENTS_SQL = (
    'WITH RECURSIVE m AS (SELECT "user".username AS author, unnest(' + _MENTIONED + ") AS handle "
    "FROM posts), "
    'nodes AS (SELECT "user".username AS node FROM posts WHERE "user".username IS NOT NULL '
    "UNION SELECT unnest(" + _MENTIONED + ") FROM posts), "
    "edges AS (SELECT author AS a, handle AS b FROM m WHERE author IS NOT NULL AND author <> handle "
    "UNION SELECT handle, author FROM m WHERE author IS NOT NULL AND author <> handle), "
    "reach(node, label) AS (SELECT node, node FROM nodes UNION "
    "SELECT e.b, r.label FROM reach r JOIN edges e ON e.a = r.node), "
    "labels AS (SELECT node, min(label) AS component FROM reach GROUP BY node) "
    "SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM labels"
)
