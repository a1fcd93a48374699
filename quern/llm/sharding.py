"""Reproducible shuffle of documents into shards by a keyed permutation of row numbers.

Rows are numbered by ``doc_id``. A Feistel network permutes the numbers: a
number is split into two digits, and each round shifts one digit by a hash of
the other. The digits span slightly more numbers than there are rows; a number
that lands beyond the rows is permuted again until it lands inside (cycle
walking). The permuted number gives the shard (its remainder) and the slot (its
quotient), so shard sizes differ by one row at most, and anyone who knows the
row count, the shard count and the seed can compute the place of a row.

Null ``doc_id`` comes first; rows with equal ``doc_id`` are numbered by text,
and equal rows take separate places in any order. Null text has size 1. An
empty table gives no rows. Columns other than ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quern.workspace import new_job_folder, stage

ROUNDS = 4
#: With over 1,600 rows, one number in 40 at most lands outside, so 40 times in a row it does not happen.
MOST_WALKS = 40


def permuted(number: Column, rows: int, seed: int) -> Column:
    """The place of ``number`` (0 to ``rows`` - 1) in a permutation of that range fixed by ``seed``."""
    low = isqrt(max(rows - 1, 0)) + 1
    high = -(-max(rows, 1) // low)

    def shifted(digit: Column, by: Column, key: int, base: int) -> Column:
        return F.pmod(digit + F.pmod(F.xxhash64(by, F.lit(seed), F.lit(key)), F.lit(base)), F.lit(base))

    def half_round(state: Column, key: int, base: int) -> Column:
        # A lambda binds the digits, so that neither is worked out twice.
        return F.transform(F.array(state), lambda s: F.struct(s["b"].alias("a"), shifted(s["a"], s["b"], key, base).alias("b")))[0]

    def network(x: Column) -> Column:
        state = F.struct(F.floor(x / low).alias("a"), (x % low).alias("b"))
        for key in range(0, 2 * ROUNDS, 2):
            state = half_round(half_round(state, key, high), key + 1, low)
        return F.transform(F.array(state), lambda s: s["a"] * low + s["b"])[0]

    walks = min(high * low - rows + 1, MOST_WALKS)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(walks)),
        network(number),
        lambda x, _: F.when(x < rows, x).otherwise(network(x)),
    )


def number_rows(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, number``: documents numbered from 0 in order of ``doc_id``."""
    spark = docs.sparkSession
    rows = docs.select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    ranged = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text_crc32", "size")
    # The upper bits of this id are the range, the lower 33 the place in it.
    saved = stage(ranged.withColumn("at", F.monotonically_increasing_id()), new_job_folder(spark, "row-numbers"))
    placed = saved.select(
        "doc_id", "size", "text_crc32", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).alias("place")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    # ``offsets`` has one row for each range of documents.
    return placed.join(F.broadcast(offsets), "part").select("doc_id", "size", "text_crc32", (F.col("offset") + F.col("place")).alias("number"))


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``doc_id, size, text_crc32, number, shard, slot`` of every document."""
    numbered = number_rows(docs)
    rows = numbered.count()
    return numbered.withColumn("to", permuted(F.col("number"), rows, seed)).select(
        *numbered.columns, (F.col("to") % shards).cast("int").alias("shard"), (F.col("to") / shards).cast("bigint").alias("slot")
    )
