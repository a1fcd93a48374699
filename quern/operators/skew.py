"""Equi-joins that stay balanced when one key produces a large share of the output.

A plain shuffle join sends every row of a key to one task, so that task
produces ``left_rows(key) * right_rows(key)`` joined rows. When one user,
item or friend list is hot, that product dwarfs every other task (for a
self-join it is the square of the key's rows). ``salted_join`` counts the rows
of each key on both sides first; a key whose product exceeds
``rows_per_task`` has its left rows spread over several salt values, and its
right rows copied to each of them, so each task produces about
``rows_per_task`` joined rows. The result equals the plain join.

By default ``rows_per_task`` follows the data: the total number of joined
rows (known from the key counts, inside the plan) divided by four times the
shuffle partitions, and never below ``MIN_ROWS_PER_TASK``. So no key's work
exceeds a fair share of one task however the data grows.

The table of hot keys is broadcast. Its size is bounded: every hot key
contributes more than ``rows_per_task`` rows to the output, so there are at
most ``output_rows / rows_per_task`` of them (at most four per shuffle
partition with the default).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_TASK = None
MIN_ROWS_PER_TASK = 50_000
TASKS_PER_PARTITION = 4


def key_sizes(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``left`` (``_l``) and joined rows (``_p``) of each key."""
    lc = left.groupBy(*on).agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy(*on).agg(F.count(F.lit(1)).alias("_r"))
    return lc.join(rc, list(on)).select(
        *on, "_l", (F.col("_l").cast("double") * F.col("_r").cast("double")).alias("_p")
    )


def hot_keys(sizes: DataFrame, on: Sequence[str], rows_per_task: int | None) -> DataFrame:
    """Keys whose joined rows exceed the per-task share, with the number of splits each needs."""
    if rows_per_task is None:
        tasks = TASKS_PER_PARTITION * int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        share = sizes.agg(
            F.greatest(F.coalesce(F.sum("_p"), F.lit(0.0)) / F.lit(float(tasks)), F.lit(float(MIN_ROWS_PER_TASK)))
            .alias("_share")
        )
        sizes = sizes.crossJoin(F.broadcast(share))
    else:
        sizes = sizes.withColumn("_share", F.lit(float(rows_per_task)))
    return sizes.where(F.col("_p") > F.col("_share")).select(
        *on, F.least(F.ceil(F.col("_p") / F.col("_share")), F.col("_l")).cast("int").alias("_splits")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_task: int | None = DEFAULT_ROWS_PER_TASK,
    left_rows: DataFrame | None = None,
) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on the columns ``on``, salting hot keys.

    Where ``right`` has one row per key and the rows of each key in ``left`` are
    known already, pass them as ``left_rows`` (``on`` and the count) to save counting.
    Salts are derived from a hash of each left row, so a re-run of a lost task
    assigns the same salts.
    """
    on = list(on)
    if left_rows is None:
        sizes = key_sizes(left, right, on)
    else:
        sizes = left_rows.toDF(*on, "_l").withColumn("_p", F.col("_l").cast("double"))
    hot = F.broadcast(hot_keys(sizes, on, rows_per_task))
    left_cols = list(left.columns)
    salted_left = left.join(hot, on, "left").withColumn(
        "_salt",
        F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in left_cols]), F.col("_splits")).cast("int")
        ),
    ).drop("_splits")
    copied_right = right.join(hot, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1))
    ).drop("_splits")
    return salted_left.join(copied_right, on + ["_salt"]).drop("_salt")
