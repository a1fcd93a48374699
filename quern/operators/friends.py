"""Friend-of-friend suggestions over one-sided friend lists.

Lists are used as written: a friendship listed by either side suppresses a
suggestion, but mutual counts only come from the lists that name both people.
The pair generation is quadratic in list length; it runs as a salted self-join
so a very long list is spread over several tasks, and pairs are counted with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.operators.components import components
from quern.operators.ranking import top_k_per_group
from quern.operators.skew import DEFAULT_ROWS_PER_TASK, salted_join


def adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """Distinct directed edges (src, dst), one per listed neighbour."""
    return adjacency.select(
        F.col("node").alias("src"), F.explode("neighbors").alias("dst")
    ).distinct()


def direct_pairs(edges: DataFrame) -> DataFrame:
    """Existing friendships as order-free pairs (a <= b), listed in either direction."""
    return edges.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()


def friend_pairs(edges: DataFrame, rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Every pair a < b of different names in one user's list, with that user: (via, a, b)."""
    left = edges.select(F.col("src").alias("via"), F.col("dst").alias("a"))
    right = edges.select(F.col("src").alias("via"), F.col("dst").alias("b"))
    pairs = salted_join(left, right, ["via"], rows_per_task)
    return pairs.where(F.col("a") < F.col("b")).select("via", "a", "b")


def mutual_friend_counts(edges: DataFrame, rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Pairs of non-friends and the number of lists naming both: (a, b, mutual)."""
    counted = friend_pairs(edges, rows_per_task).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("mutual")
    )
    return counted.join(direct_pairs(edges), ["a", "b"], "left_anti")


def both_directions(mutual: DataFrame) -> DataFrame:
    """Each pair as two suggestions: (user, candidate, mutual) for a->b and b->a."""
    return mutual.select(
        F.inline(
            F.array(
                F.struct(F.col("a").alias("user"), F.col("b").alias("candidate"), "mutual"),
                F.struct(F.col("b").alias("user"), F.col("a").alias("candidate"), "mutual"),
            )
        )
    )


def suggestion_lists(mutual: DataFrame) -> DataFrame:
    """Each user's candidates by mutual count, then name, in one row: (user, candidates).

    ``candidates`` are pairs (candidate, mutual).
    """
    # Arrays sort upwards, so the counts are negative while they do.
    entry = F.struct((-F.col("mutual")).alias("less"), "candidate")
    lists = both_directions(mutual).groupBy("user").agg(F.array_sort(F.collect_list(entry)).alias("l"))
    return lists.select("user", F.transform("l", lambda e: F.struct(e["candidate"].alias("candidate"), (-e["less"]).alias("mutual"))).alias("candidates"))


def listed_suggestions(lists: DataFrame) -> DataFrame:
    """The rows of ``suggestion_lists``: (user, pos, candidate, mutual)."""
    return lists.select("user", F.posexplode("candidates").alias("p", "c")).select("user", (F.col("p") + 1).alias("pos"), "c.candidate", "c.mutual")


def ranked_suggestions(mutual: DataFrame, k: int | None = None) -> DataFrame:
    """Candidates of each user by mutual count, then name: (user, pos, candidate, mutual).

    All of them, or with ``k`` the first ``k`` of each user.
    """
    if k is None:
        return listed_suggestions(suggestion_lists(mutual))
    ranked = top_k_per_group(both_directions(mutual), ["user"], [F.col("mutual").desc(), F.col("candidate").asc()], k)
    return ranked.select("user", F.col("pos").cast("int"), "candidate", "mutual")


def friend_circles(adjacency: DataFrame) -> DataFrame:
    """Users joined by chains of mutual friendships: (user, circle, size).

    Two users are mutual friends if each lists the other. ``circle`` is the
    smallest name in the circle; a user without mutual friends is one alone.
    """
    edges = adjacency_edges(adjacency)
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = edges.where("src < dst").join(back, ["src", "dst"], "left_semi")
    roots = components(mutual.toDF("a", "b")).withColumnRenamed("node", "user")
    users = adjacency.select(F.col("node").alias("user")).distinct()
    placed = users.join(roots, "user", "left").select("user", F.coalesce("root", "user").alias("circle"))
    sizes = placed.groupBy("circle").agg(F.count(F.lit(1)).alias("size"))
    return salted_join(placed, sizes, ["circle"], left_rows=sizes).select("user", "circle", "size")
