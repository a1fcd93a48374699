"""Connected components of a graph given as a table of links.

Each round points every node at the smallest node it knows of, from both
sides of its links (the "large star" and "small star" steps), so chains
shorten quickly and a hub's links stay one row each. Rounds are saved in the
shared working folder; only two numbers per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.workspace import new_job_folder, stage


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links (columns ``a, b``); ``root`` is the smallest node of its component.

    Nulls and links from a node to itself are left out.
    """
    folder = new_job_folder(links.sparkSession, "components")
    now = stage(links.where("a <> b").select("a", "b").distinct(), f"{folder}/0")
    seen, round_no = None, 0
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            break
        seen, round_no = state, round_no + 1
        now = stage(_small_star(_large_star(now)), f"{folder}/{round_no}")
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.withColumn("root", F.col("node")))
