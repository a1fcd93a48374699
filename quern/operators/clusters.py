"""Divide the documents of a sparse matrix into clusters around their means.

Each round measures every document against all centres, takes the nearest, and
moves each centre to the mean of its documents. Only numbers per cluster reach
Spark's driver. A cluster left without documents takes over the one that lies farthest
from its own centre. Rounds are saved in the shared working folder.

Documents are scaled to length 1 first, and those with equal scaled weights are
handled as one, so they always end up together.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quern.operators.similar import unit_vectors, vector_key
from quern.operators.skew import salted_join
from quern.workspace import new_job_folder, stage

#: The clusters stand when no more than this share of documents lies nearer to another centre.
MOST_MISPLACED = 0.005


def _means(entries: DataFrame, placed: DataFrame, k: int, path: str) -> tuple[DataFrame, list[float]]:
    """``idx, centre`` (one number per cluster) of the clusters in ``placed``, and each centre's squared length."""
    sizes = {r["cluster"]: r["n"] for r in placed.groupBy("cluster").agg(F.sum("n").alias("n")).collect()}
    member = entries.join(placed.select("key", "n", "cluster"), "key", "left")  # centres have every feature, if only with 0
    sums = [F.sum(F.when(F.col("cluster") == c, F.col("n") * F.col("x")).otherwise(0.0)) / sizes.get(c, 1) for c in range(k)]
    centres = stage(member.groupBy("idx").agg(F.array(*sums).alias("centre")), path)
    lengths = centres.agg(*(F.coalesce(F.sum(F.pow(F.col("centre")[c], 2)), F.lit(0.0)) for c in range(k))).first()
    return centres, list(lengths)


def _measured(entries: DataFrame, spread: DataFrame, centres: DataFrame, lengths: list[float], placed: DataFrame) -> DataFrame:
    """``key, n, cluster, distance, nearest, least``: squared distances to the own and the nearest centre."""
    products = salted_join(entries, centres, ["idx"], left_rows=spread).groupBy("key").agg(
        F.array(*(F.sum(F.col("x") * F.col("centre")[c]) for c in range(len(lengths)))).alias("products")
    )

    def squared(product: Column, length: Column) -> Column:
        far = 1 - 2 * product + length
        return F.when(far < 1e-14, 0.0).otherwise(far)

    far = F.zip_with("products", F.array(*map(F.lit, lengths)), squared)
    best = F.array_min(F.transform("far", lambda d, c: F.struct(d.alias("d"), (c != F.col("cluster")).alias("other"), c.alias("c"))))
    return placed.select("key", "n", "cluster").join(products.select("key", far.alias("far")), "key").select(
        "key", "n", "cluster", F.get("far", F.col("cluster")).alias("distance"), best["c"].alias("nearest"), best["d"].alias("least")
    )


def _filled(measured: DataFrame, k: int) -> tuple[DataFrame, bool]:
    """``key, n, cluster`` by the nearest centre, with documents moved to clusters without any; and whether all have some then."""
    farthest = measured.groupBy("nearest").agg(F.max(F.struct("least", "key")).alias("far")).collect()
    empty = sorted(set(range(k)) - {r["nearest"] for r in farthest})
    # One from each cluster at most, and none from a centre's own place, so that no cluster loses all it has.
    moved = sorted((r["far"]["least"], r["far"]["key"]) for r in farthest if r["far"]["least"] > 0)[::-1][: len(empty)]
    cluster = F.col("nearest")
    for to, (_, key) in zip(empty, moved, strict=False):
        cluster = F.when(F.col("key") == key, to).otherwise(cluster)
    return measured.select("key", "n", cluster.alias("cluster")), len(moved) == len(empty)


def cluster_documents(matrix: DataFrame, k: int = 20, max_rounds: int = 100) -> tuple[DataFrame, DataFrame]:
    """``doc_id, cluster, distance`` of every document with weights, and ``cluster, features`` of the centres.

    ``matrix`` has ``doc_id`` and ``features`` (idx, weight). With fewer than
    ``k`` different documents, each is a cluster.
    """
    folder = new_job_folder(matrix.sparkSession, "document-clusters")
    docs = stage(unit_vectors(matrix).withColumn("key", vector_key("vector")), f"{folder}/documents")
    vectors = stage(docs.groupBy("key").agg(F.any_value("vector").alias("vector"), F.count(F.lit(1)).alias("n")), f"{folder}/vectors")
    total, entries = docs.count(), stage(vectors.select("key", F.inline("vector")), f"{folder}/entries")
    spread = entries.groupBy("idx").agg(F.count(F.lit(1)).alias("c"))

    # Keys are hashes, so the first ones are a random choice. Each starts a cluster, and the first takes in all others.
    first = vectors.select("key").orderBy("key").limit(k).withColumn("start", F.row_number().over(Window.orderBy("key")) - 1)
    k = max(1, min(k, first.count()))
    seeds = vectors.join(first, "key").select(F.lit(1).alias("n"), "key", F.col("start").alias("cluster"))
    placed = vectors.join(first, "key", "left").select("key", "n", F.coalesce("start", F.lit(0)).alias("cluster"))
    centres, lengths = _means(entries, seeds, k, f"{folder}/centres-0")
    whole = False
    for number in range(1, max_rounds + 1):
        measured = stage(_measured(entries, spread, centres, lengths, placed), f"{folder}/round-{number}")
        misplaced = measured.where("least < distance").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        if whole and misplaced <= MOST_MISPLACED * total or not total:
            break
        placed, whole = _filled(measured, k)
        centres, lengths = _means(entries, placed, k, f"{folder}/centres-{number}")
    else:
        measured = stage(_measured(entries, spread, centres, lengths, placed), f"{folder}/last")
        warnings.warn(f"documents still change clusters after {max_rounds} rounds", RuntimeWarning, stacklevel=2)

    own = measured.select("key", "cluster", F.sqrt("distance").alias("distance"))
    found = salted_join(docs.select("doc_id", "key"), own, ["key"], left_rows=vectors.select("key", "n"))
    parts = centres.select("idx", F.posexplode("centre").alias("cluster", "weight")).where("weight <> 0")
    lists = parts.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("idx", "weight"))).alias("features"))
    return found.select("doc_id", F.col("cluster").cast("int").alias("cluster"), "distance"), lists
