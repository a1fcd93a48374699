"""Document-term matrices with integer feature ids.

Feature ids follow the order in which terms first appear in the corpus
(line_id, then place in the line). Numbering a whole table in order is done
without pulling it into one partition: the first occurrences are
range-partitioned, each range is numbered locally, and a small table of range
sizes gives each range its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quern.operators.ranking import in_ranges
from quern.operators.skew import salted_join


def number_in_order(df: DataFrame, order: Sequence[Column], col: str = "idx", ranges: int | None = None) -> DataFrame:
    """Add ``col``: the 0-based place of each row in ``order`` (which must be a total order)."""
    bucketed = in_ranges(df, order, ranges)
    sizes = bucketed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    )
    # ``offsets`` has one row per range, a number fixed by the caller.
    return local.join(F.broadcast(offsets), "_range").withColumn(
        col, (F.col("_offset") + F.col("_local")).cast("int")
    ).drop("_range", "_local", "_offset")


def vocabulary(terms: DataFrame, df: DataFrame) -> DataFrame:
    """Term ids in order of first appearance, with document frequency: (term, idx, df).

    ``terms`` has (line_id, pos, term); ``df`` has (term, df).
    """
    first = terms.groupBy("term").agg(F.min(F.struct("line_id", "pos")).alias("first"))
    numbered = number_in_order(
        first.select("term", F.col("first.line_id").alias("fl"), F.col("first.pos").alias("fp")),
        [F.col("fl"), F.col("fp")],
    )
    return numbered.join(df, "term").select("term", "idx", "df")


def sparse_rows(weights: DataFrame, vocab: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """One row per document with its (idx, weight) entries sorted by idx: (doc_id, features).

    Documents in ``doc_ids`` without weights get an empty array.
    """
    placed = salted_join(weights, vocab.select("term", "idx"), ["term"], left_rows=vocab.select("term", "df"))
    entries = placed.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", "weight"))).alias("features")
    )
    empty = F.array().cast("array<struct<idx:int,weight:double>>")
    return doc_ids.join(entries, "doc_id", "left").select(
        "doc_id", F.coalesce("features", empty).alias("features")
    )


def matrix_line(doc_id: Column, features: Column) -> Column:
    """``doc_id idx:weight idx:weight...`` with five decimals; an id alone when empty."""
    body = F.array_join(
        F.transform(features, lambda f: F.format_string("%d:%.5f", f["idx"], f["weight"])), " "
    )
    return F.when(F.size(features) > 0, F.concat_ws(" ", doc_id, body)).otherwise(doc_id)
