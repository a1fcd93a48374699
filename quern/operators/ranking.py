"""Top-k per group and the monthly top readings workload.

``top_k_per_group`` is ``row_number() <= k`` over a window; Spark plans it with
a group limit before the shuffle, so each task forwards at most k rows per
group even when one group (a dense month, a popular item) is very large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quern.workspace import new_job_folder, stage

#: Values that differ by no more than this share of themselves rank as equal.
NEAR_EQUAL = 1e-9


def sort_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Sort by the keys and, inside each group, by ``order`` (a secondary sort).

    Partitions hold consecutive ranges of the whole order, so a large group is
    spread over several of them and files written from them are in order by name.
    """
    return df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)


def in_ranges(df: DataFrame, order: Sequence[Column | str], ranges: int | None = None) -> DataFrame:
    """The rows with ``_range``, the number of the range of ``order`` that they fall into.

    Saved, so that everything computed from it sees the same ranges.
    """
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    return stage(dealt, new_job_folder(spark, "numbering"))


def number_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], pos_col: str = "pos", ranges: int | None = None
) -> DataFrame:
    """Number all rows of each group from 1 by ``order``; the keys must not be null.

    Rows are numbered within ranges of the whole order, so no task holds more
    than a range, however large a group is.
    """
    keys = list(keys)
    dealt = in_ranges(df, [*keys, *order], ranges)
    sizes = dealt.groupBy("_range", *keys).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only a group that the start of a range cuts has rows in earlier ones: at most one row per range.
    before = sizes.withColumn("_before", F.sum("_size").over(earlier)).where("_before > 0").drop("_size")
    place = F.row_number().over(Window.partitionBy("_range", *keys).orderBy(*order))
    numbered = dealt.withColumn("_place", place).join(F.broadcast(before), ["_range", *keys], "left")
    return numbered.withColumn(pos_col, F.col("_place") + F.coalesce("_before", F.lit(0))).select(*df.columns, pos_col)


def _falls(earlier: Column, value: Column) -> Column:
    """1 where a value is lower than the one before it by more than rounding explains."""
    apart = earlier - value > F.greatest(F.abs(earlier), F.abs(value)) * NEAR_EQUAL
    return F.coalesce(apart, F.lit(False)).cast("bigint")


def near_equal_runs(df: DataFrame, value: str, keys: Sequence[str], run_col: str = "run") -> DataFrame:
    """Number the runs of equal values in each group from 0, highest first.

    Neighbours in sorted order belong to one run if they differ by at most one
    part in a billion, as sums that are equal in exact arithmetic may do.
    """
    by_value = Window.partitionBy(*keys).orderBy(F.desc(value))
    fall = df.withColumn("_fall", _falls(F.lag(value).over(by_value), F.col(value)))
    return fall.withColumn(run_col, F.sum("_fall").over(by_value)).drop("_fall")


def near_equal_runs_overall(df: DataFrame, value: str, run_col: str = "run", ranges: int | None = None) -> DataFrame:
    """``near_equal_runs`` over the whole table, which is cut into ranges of values to spread the work."""
    dealt = in_ranges(df, [F.desc(value)], ranges)
    by_value = Window.partitionBy("_range").orderBy(F.desc(value))
    # One row per range: where it ends, for the next one, and how many runs end inside it.
    lowest = F.lag("_lowest").over(Window.orderBy("_range"))
    ends = dealt.groupBy("_range").agg(F.min(value).alias("_lowest")).select("_range", lowest.alias("_above"))
    earlier = F.coalesce(F.lag(value).over(by_value), "_above")
    falls = dealt.join(F.broadcast(ends), "_range").withColumn("_fall", _falls(earlier, F.col(value))).drop("_above")
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sums = falls.groupBy("_range").agg(F.sum("_fall").alias("_n")).select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    return falls.join(F.broadcast(sums), "_range").withColumn(run_col, F.sum("_fall").over(by_value) + F.col("_before")).drop("_range", "_fall", "_before")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    pos_col: str = "pos",
) -> DataFrame:
    """Number the rows of each group by ``order`` from 1 and keep the first ``k``.

    Equal values each take a place (row numbers, not ranks).
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(pos_col, F.row_number().over(window)).where(F.col(pos_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """The first ``k`` rows of the whole table by ``order``, numbered from 1.

    Each partition keeps its own first ``k`` rows before a single small merge.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(
        pos_col, F.row_number().over(Window.orderBy(*order))
    )


def year_month(readings: DataFrame, month_base: int = 0) -> DataFrame:
    """Calendar keys of timestamped readings: month 0-11 by default, 1-12 with ``month_base=1``."""
    return readings.select(
        F.year("ts").alias("year"),
        (F.month("ts") - 1 + month_base).alias("month"),
        "value",
    )


def sorted_readings(readings: DataFrame) -> DataFrame:
    """All readings numbered within each year and zero-based month, highest first: (year, month, pos, ts, value)."""
    keyed = readings.select(F.year("ts").alias("year"), (F.month("ts") - 1).alias("month"), "ts", "value")
    numbered = number_groups(keyed, ["year", "month"], [F.col("value").desc(), F.col("ts")])
    return numbered.select("year", "month", F.col("pos").cast("bigint").alias("pos"), "ts", "value")


def monthly_anomalies(readings: DataFrame) -> DataFrame:
    """How far each month's mean lies from the usual one: (year, month, n, mean, normal, anomaly).

    ``normal`` is the mean over the years of that calendar month's means, each
    year weighing the same. Results within 1e-9 of zero are 0.
    """

    def clean(c: Column) -> Column:
        return F.when(F.abs(c) <= 1e-9, 0.0).otherwise(c)

    months = year_month(readings).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))
    usual = F.avg("mean").over(Window.partitionBy("month"))
    return months.withColumn("normal", usual).select(
        "year", "month", "n", clean(F.col("mean")).alias("mean"), clean(F.col("normal")).alias("normal"),
        clean(F.col("mean") - F.col("normal")).alias("anomaly"),
    )


def monthly_top_readings(readings: DataFrame, k: int = 3, month_base: int = 0) -> DataFrame:
    """The ``k`` highest readings of each year and month: (year, month, pos, value)."""
    keyed = year_month(readings, month_base)
    top = top_k_per_group(keyed, ["year", "month"], [F.col("value").desc()], k)
    return top.select("year", "month", F.col("pos").cast("int").alias("pos"), "value")


def year_bucket(year: Column, buckets: int = 3, base_year: int = 1949) -> Column:
    """Output bucket of a year: ``(year - base_year) mod buckets``, never negative."""
    return F.pmod(year - F.lit(base_year), F.lit(buckets)).cast("int")
