"""Discussions: the trees that answers form, and how posts stood when answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import sqltext
from ..functions.dates import post_instant
from ..operators.captures import latest_captures
from ..session import written


def tree_roots(nodes: DataFrame) -> DataFrame:
    """``id, root, depth`` of every node that hangs on a root.

    ``nodes`` has a unique ``id`` and its ``parent``.  A node whose parent is null
    or no node is a root.  Nodes on a loop, or below one, have no root and are left
    out.

    Every round doubles the distance that each node looks up, so a chain of a
    million answers takes 20 rounds.  Nodes that have found their root take no
    further part.  A round in which no node does shows that the rest are loops: a
    node twice as deep always has an ancestor that would have been found."""
    parents = nodes.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    linked = nodes.select("id", "parent").join(parents, "parent", "left")
    start = F.col("known").isNull()
    state = written(
        linked.select(
            "id", F.when(start, F.col("id")).otherwise(F.col("parent")).alias("up"), (~start).cast("int").alias("steps"), start.alias("found")
        ),
        "tree-nodes",
    )
    found, seeking = [state.where("found")], state.where("not found")
    left = seeking.count()
    while left:
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("found").alias("done"))
        step = written(
            seeking.join(above, "up").select("id", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), F.col("done").alias("found")),
            "tree-nodes",
        )
        found.append(step.where("found"))
        seeking = step.where("not found")
        before, left = left, seeking.count()
        if left == before:
            break
        # Those found earlier are still looked up by others.
        state = seeking
        for part in found:
            state = state.unionByName(part)
    roots = found[0]
    for part in found[1:]:
        roots = roots.unionByName(part)
    return roots.select("id", F.col("up").alias("root"), F.col("steps").alias("depth"))


def reply_trees(posts: DataFrame) -> DataFrame:
    """For every post that started a discussion: ``root_id, username``, its
    ``replies``, the ``authors`` who took part and the ``depth`` of the longest
    chain of answers."""
    latest = written(latest_captures(posts, ["in_reply_to_id", "user.username"]), "posts")
    trees = tree_roots(latest.select("id", F.col("in_reply_to_id").alias("parent")))
    sizes = (
        trees.join(latest.select("id", "username"), "id")
        .groupBy(F.col("root").alias("root_id"))
        .agg((F.count(F.lit(1)) - 1).alias("replies"), F.countDistinct("username").alias("authors"), F.max("depth").alias("depth"))
        .where("replies > 0")
    )
    return sizes.join(latest.select(F.col("id").alias("root_id"), "username"), "root_id").select(
        "root_id", "username", "replies", "authors", "depth"
    )


def likes_when_answered(posts: DataFrame) -> DataFrame:
    """For every answer, the likes of the answered post at its last capture before
    the answer was written; null if there was none.

    A post's few captures travel as one sorted list, so each answer meets one row
    however often the post was captured or answered."""
    answers = latest_captures(posts, ["in_reply_to_id"], derived={"answered_at": post_instant("date")}).where("answered_at is not null")
    captures = posts.groupBy(F.col("id").alias("post_id")).agg(
        F.collect_set(F.struct(F.col("scraped_at").alias("captured_at"), F.col("like_count").alias("likes"))).alias("captures")
    )
    before = F.array_max(F.filter("captures", lambda c: c["captured_at"] < F.col("answered_at")))
    return (
        answers.select(F.col("id").alias("answer_id"), F.col("in_reply_to_id").alias("post_id"), "answered_at")
        .join(captures, "post_id")
        .select("answer_id", "post_id", "answered_at", before.alias("last"))
        .select("answer_id", "post_id", "answered_at", "last.captured_at", "last.likes")
    )


# The same in DuckDB SQL over ``posts``.
_LATEST = (
    'latest AS (SELECT id, in_reply_to_id, date, "user".username AS username FROM posts '
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC) = 1)"
)

REPLY_TREES_SQL = (
    "WITH RECURSIVE " + _LATEST + ", "
    "tree(root, id, depth) AS (SELECT id, id, 0 FROM latest WHERE in_reply_to_id IS NULL OR in_reply_to_id NOT IN (SELECT id FROM latest) "
    "UNION ALL SELECT t.root, l.id, t.depth + 1 FROM tree t JOIN latest l ON l.in_reply_to_id = t.id) "
    "SELECT root, any_value(r.username), count(*) - 1, count(DISTINCT l.username), max(depth) "
    "FROM tree t JOIN latest l USING (id) JOIN latest r ON r.id = t.root GROUP BY root HAVING count(*) > 1"
)

LIKES_WHEN_ANSWERED_SQL = (
    "WITH " + _LATEST + ", answers AS (SELECT id, in_reply_to_id AS post_id, " + sqltext.instant("date") + " AS answered_at FROM latest "
    "WHERE in_reply_to_id IN (SELECT id FROM posts) AND " + sqltext.instant("date") + " IS NOT NULL) "
    "SELECT a.id, a.post_id, a.answered_at, max(p.scraped_at), arg_max(p.like_count, p.scraped_at) "
    "FROM answers a LEFT JOIN posts p ON p.id = a.post_id AND p.scraped_at < a.answered_at GROUP BY ALL"
)
