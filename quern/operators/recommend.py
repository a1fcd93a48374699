"""Item-based recommendation from a co-occurrence matrix.

``score(u, j) = sum over u's ratings (i, pref) of pref * n(i, j)`` where
``n(i, j) = sum over users of c_u(i) * c_u(j)`` and ``c_u(i)`` counts u's
rating rows for item i. Ratings are pre-aggregated per (user, item) before the
quadratic self-join, so repeated ratings do not multiply the join's rows, and
that join is salted against users who hold a large share of rows.

A score has a product for each of the user's ratings. Moving the products would
take many times the room of both tables, so users are dealt to parts, those with the
same most connected item together where they fit. Each part gets the co-occurrence lists
that its users need once, and multiplies and adds up where they arrive. The products of a user with too many
for one part are spread by item instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quern.operators.ranking import NEAR_EQUAL, near_equal_runs, top_k_per_group
from quern.operators.skew import DEFAULT_ROWS_PER_TASK, salted_join
from quern.workspace import new_job_folder, stage

#: Products of a preference and a count that one task adds up, about.
PRODUCTS_PER_PART = 3_000_000
#: Entries of a co-occurrence list that stay in one row.
LIST_ENTRIES = 10_000


def user_vectors(ratings: DataFrame) -> DataFrame:
    """Each user's ratings, repeats included, sorted by item then pref: (user_id, prefs)."""
    return ratings.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("item_id", "pref"))).alias("prefs")
    )


def item_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings keyed by item, one row per rating: (item_id, user_id, pref)."""
    return ratings.select("item_id", "user_id", "pref")


def item_pairs(ratings: DataFrame, rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """All ordered pairs of one user's rating rows, each row with itself included."""
    left = ratings.select("user_id", F.col("item_id").alias("item_a"), F.col("line_id").alias("_la"))
    right = ratings.select("user_id", F.col("item_id").alias("item_b"))
    return salted_join(left, right, ["user_id"], rows_per_task).select("user_id", "item_a", "item_b")


def user_item_counts(ratings: DataFrame) -> DataFrame:
    """Rows per (user, item) and the sum of their preferences: (user_id, item_id, c, p)."""
    return ratings.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("pref").alias("p")
    )


def item_cooccurrence(ratings: DataFrame, rows_per_task: int | None = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Symmetric co-occurrence counts, diagonal included: (item_a, item_b, n)."""
    counts = user_item_counts(ratings)
    left = counts.select("user_id", F.col("item_id").alias("item_a"), F.col("c").alias("ca"))
    right = counts.select("user_id", F.col("item_id").alias("item_b"), F.col("c").alias("cb"))
    pairs = salted_join(left, right, ["user_id"], rows_per_task)
    return pairs.groupBy("item_a", "item_b").agg(
        F.sum(F.col("ca") * F.col("cb")).alias("n")
    )


def _cooccurrence_lists(cooccurrence: DataFrame) -> DataFrame:
    """``item_a, items, counts``: what is rated with each item, long lists in several rows."""
    place = F.row_number().over(Window.partitionBy("item_a").orderBy("item_b"))
    numbered = cooccurrence.withColumn("_row", F.floor((place - 1) / LIST_ENTRIES))
    lists = numbered.groupBy("item_a", "_row").agg(F.array_sort(F.collect_list(F.struct("item_b", "n"))).alias("l"))
    return lists.select("item_a", F.col("l.item_b").alias("items"), F.col("l.n").alias("counts"))


def _dealt_ratings(prefs: DataFrame, lists: DataFrame, products_per_part: int, folder: str) -> tuple[DataFrame, int, bool]:
    """``prefs`` with ``part`` (null for users with too many products for one), the number of parts, and whether there are such users."""
    sizes = lists.groupBy("item_a").agg(F.sum(F.size("items")).alias("_k"))
    by_user = Window.partitionBy("user_id")
    rated = prefs.join(sizes, "item_a").withColumns(
        {"_work": F.sum("_k").over(by_user), "_top": F.max(F.struct("_k", "item_a")).over(by_user)["item_a"]}
    )
    rated = stage(rated, f"{folder}/rated")
    total, most = rated.agg(F.coalesce(F.sum("_k"), F.lit(0)), F.coalesce(F.max("_work"), F.lit(0))).first()
    parts = max(1, -(-total // products_per_part))
    # Users who share their most connected item go together, a quarter of a part at a time.
    tops = rated.groupBy("_top").agg(F.ceil(F.sum("_k") * 4 / products_per_part).alias("_pieces"))
    piece = F.pmod(F.xxhash64("user_id"), F.col("_pieces"))
    part = F.when(F.col("_work") <= products_per_part, F.pmod(F.xxhash64("_top", piece), F.lit(parts)).cast("int"))
    dealt = rated.join(tops, "_top").withColumn("part", part)
    return dealt.select(*prefs.columns, "part"), parts, most > products_per_part


def item_scores(
    ratings: DataFrame, cooccurrence: DataFrame, rows_per_task: int | None = DEFAULT_ROWS_PER_TASK,
    aims: DataFrame | None = None, placed: bool = False,
) -> DataFrame:
    """Each user's score for every item reachable through co-occurrence: (user_id, item_id, score).

    ``placed`` adds what lets ``top_unseen`` and ``places`` work where the scores
    are: ``part``, the same for all rows of a user, ``rated``, whether the user rated the
    item, and ``aim``, the user's item in ``aims`` (user_id, item_id), if that is given.
    ``rows_per_task`` limits the products that one task adds up.
    """
    folder = new_job_folder(ratings.sparkSession, "item-scores")
    lists = stage(_cooccurrence_lists(cooccurrence), f"{folder}/lists")
    prefs = user_item_counts(ratings).select("user_id", F.col("item_id").alias("item_a"), "p")
    if aims is None:
        prefs = prefs.withColumn("aim", F.lit(None).cast("bigint"))
    else:
        prefs = prefs.join(aims.select("user_id", F.col("item_id").alias("aim")), "user_id", "left")
    dealt, parts, large = _dealt_ratings(prefs, lists, rows_per_task or PRODUCTS_PER_PART, folder)
    dealt = stage(dealt, f"{folder}/dealt")

    # An item is always counted with itself, so a rated item has a product of its own.
    own = F.max(F.col("item_a") == F.col("item_id")).alias("rated")
    sums = [F.sum(F.col("p") * F.col("n")).alias("score"), own, F.first("aim").alias("aim")]
    raters = dealt.where("part is not null").groupBy("part", "item_a").agg(F.collect_list(F.struct("user_id", "p", "aim")).alias("users"))
    needed = lists.join(raters, "item_a").repartitionById(parts, F.col("part"))
    products = needed.select("part", "item_a", "items", "counts", F.inline("users")).select(
        "part", "item_a", "user_id", "p", "aim", F.inline(F.arrays_zip(F.col("items").alias("item_id"), F.col("counts").alias("n")))
    )
    scores = products.groupBy("part", "user_id", "item_id").agg(*sums)
    if large:
        plain = lists.select("item_a", F.inline(F.arrays_zip(F.col("items").alias("item_id"), F.col("counts").alias("n"))))
        spread = salted_join(dealt.where("part is null"), plain, ["item_a"], rows_per_task)
        scores = scores.unionByName(spread.groupBy("part", "user_id", "item_id").agg(*sums))
    return scores if placed else scores.select("user_id", "item_id", "score")


def latest_items(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id``: the item of the last row of each user who rated two items or more."""
    users = ratings.groupBy("user_id").agg(
        F.max(F.struct("line_id", "item_id"))["item_id"].alias("item_id"), F.min("item_id").alias("_least"), F.max("item_id").alias("_most")
    )
    return users.where("_least < _most").select("user_id", "item_id")


def places(scores: DataFrame, items: DataFrame) -> DataFrame:
    """``user_id, item_id, pos``: where each user's item in ``items`` comes among those the user has not rated.

    ``scores`` are placed, with ``items`` as their aims. The place is one more
    than the number of better items, so no list is sorted. Of nearly equal scores the smaller
    ``item_id`` is better. ``pos`` is null for items without a score.
    """
    aimed = F.max(F.when(F.col("item_id") == F.col("aim"), F.col("score"))).over(Window.partitionBy("part", "user_id"))
    both = scores.where("aim is not null").withColumn("_score", aimed)
    apart = F.col("score") - F.col("_score")
    room = F.greatest(F.abs("score"), F.abs("_score")) * NEAR_EQUAL
    ahead = ~F.col("rated") & ((apart > room) | (F.abs(apart) <= room) & (F.col("item_id") < F.col("aim")))
    found = both.where("_score is not null").groupBy("part", "user_id").agg((F.count_if(ahead) + 1).alias("pos"))
    return items.join(found, "user_id", "left").select("user_id", "item_id", "pos")


def top_unseen(scores: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` best items among those not rated: (user_id, pos, item_id, score).

    Placed scores say themselves what is rated, and stay where they are.
    """
    if "rated" in scores.columns:
        unseen, user = scores.where(~F.col("rated")), ["part", "user_id"]
    else:
        rated = ratings.select("user_id", "item_id").distinct()
        unseen, user = scores.join(rated, ["user_id", "item_id"], "left_anti"), ["user_id"]
    ranked = top_k_per_group(near_equal_runs(unseen, "score", user), user, [F.col("run"), F.col("item_id")], k)
    return ranked.select("user_id", F.col("pos").cast("int"), "item_id", "score")


def cooccurrence_top_k(cooccurrence: DataFrame, k: int = 20) -> DataFrame:
    """For each item, the ``k`` other items most often co-rated: (item_a, pos, item_b, n)."""
    others = cooccurrence.where(F.col("item_a") != F.col("item_b"))
    ranked = top_k_per_group(others, ["item_a"], [F.col("n").desc(), F.col("item_b").asc()], k)
    return ranked.select("item_a", F.col("pos").cast("int"), "item_b", "n")
