"""Structured Streaming versions of the counting jobs.

Each ``start_*`` function takes a streaming line table (``line_id``, ``file``,
``line`` and, for timed tables, ``arrived_at``), starts one or more streaming
queries with their own checkpoint folders, and returns them. Results are
kept under an output folder as change logs (or, for the small top-readings
table, as versioned snapshots), written per micro-batch under the batch id so
a replayed batch overwrites its own output: a stopped run restarted on the
same checkpoint neither loses nor double-counts lines.
Each ``current_*`` function reads the latest result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quern.operators.ranking import top_k_per_group, year_bucket
from quern.operators.recommend import user_item_counts
from quern.operators.skew import salted_join
from quern.operators.text import segment_terms, split_words
from quern.sources import parsers
from quern.streaming.changes import ChangeLog
from quern.workspace import list_folders, path_exists

LINE_SCHEMA = "line_id bigint, file string, line string"
TIMED_LINE_SCHEMA = "line_id bigint, file string, line string, arrived_at timestamp_ntz"


def read_line_stream(spark: SparkSession, path: str, schema: str = LINE_SCHEMA, files_per_batch: int | None = None) -> DataFrame:
    """A streaming line table over Parquet files arriving in a folder (or matching a glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "update", once: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _largest(key: str, value: str):
    """Merge rows of a count that only grows: the latest is the largest."""
    return lambda t: t.groupBy(key).agg(F.max(value).alias(value))


def _summed(keys: list[str], value: str):
    return lambda t: t.groupBy(*keys).agg(F.sum(value).alias(value))


def _quarantine(parsed: DataFrame, out: str, checkpoint: str, once: bool) -> StreamingQuery:
    writer = (
        parsers.rejected(parsed).writeStream.format("parquet")
        .option("path", f"{out}/rejected").option("checkpointLocation", f"{checkpoint}/rejected")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- word count


def _word_counts(out: str) -> ChangeLog:
    return ChangeLog(f"{out}/counts", "word string, n bigint", _largest("word", "n"))


def start_word_count(lines: DataFrame, out: str, checkpoint: str, once: bool = True) -> list[StreamingQuery]:
    """Token counts kept in the streaming state store; changed counts go to ``<out>/counts``."""
    counts = split_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return [_start(counts, _word_counts(out).save, f"{checkpoint}/counts", once=once)]


def current_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """The latest count of every token: (word, n)."""
    return _word_counts(out).table(spark)


# ------------------------------------------------------ document frequency


def _document_frequencies(out: str) -> ChangeLog:
    return ChangeLog(f"{out}/df", "term string, df bigint", _largest("term", "df"))


def _corpus_sizes(out: str) -> ChangeLog:
    return ChangeLog(f"{out}/n", "n bigint", lambda t: t.agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n")))


def start_document_frequency(lines: DataFrame, out: str, checkpoint: str, once: bool = True) -> list[StreamingQuery]:
    """Document frequency per term and the corpus size N, kept current.

    (doc_id, term) pairs are de-duplicated in the state store, so a document
    seen again later never counts twice for a term.
    """
    docs = parsers.accepted(parsers.parse_documents(lines))
    pairs = segment_terms(docs).select("doc_id", "term").dropDuplicates(["doc_id", "term"])
    df = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n = docs.groupBy().agg(F.count(F.lit(1)).alias("n"))
    return [
        _start(df, _document_frequencies(out).save, f"{checkpoint}/df", once=once),
        _start(n, _corpus_sizes(out).save, f"{checkpoint}/n", once=once),
    ]


def current_document_frequency(spark: SparkSession, out: str) -> DataFrame:
    """The latest document frequency of every term: (term, df)."""
    return _document_frequencies(out).table(spark)


def current_corpus_size(spark: SparkSession, out: str) -> DataFrame:
    """The latest N: one row ``n``."""
    return _corpus_sizes(out).table(spark)


# ------------------------------------------------------ monthly top readings


def _latest_version(spark: SparkSession, folder: str, before: int) -> str | None:
    versions = [
        name for name in list_folders(spark, folder)
        if name.startswith("version=") and int(name.split("=")[1]) < before
        and path_exists(spark, f"{folder}/{name}/_SUCCESS")
    ]
    return f"{folder}/{max(versions)}" if versions else None


def start_monthly_top_readings(lines: DataFrame, out: str, checkpoint: str, k: int = 3, once: bool = True) -> list[StreamingQuery]:
    """Top ``k`` readings per year and zero-based month, late lines included.

    Each micro-batch keeps its own top ``k`` per month, merges them with the
    previous snapshot (at most ``k`` rows per month) and writes the next
    snapshot as ``<out>/top/version=<batch id>``; rejected lines go to
    ``<out>/rejected/batch=<batch id>``.
    """
    top_folder = f"{out}/top"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parsers.parse_readings(batch)
        parsers.rejected(parsed).write.mode("overwrite").parquet(f"{out}/rejected/batch={batch_id:012d}")
        fresh = parsers.accepted(parsed).select(
            F.year("ts").alias("year"), (F.month("ts") - 1).alias("month"), "value"
        )
        fresh = top_k_per_group(fresh, ["year", "month"], [F.col("value").desc()], k).drop("pos")
        previous = _latest_version(spark, top_folder, batch_id)
        if previous is not None:
            fresh = fresh.unionByName(spark.read.parquet(previous).select("year", "month", "value"))
        merged = top_k_per_group(fresh, ["year", "month"], [F.col("value").desc()], k)
        merged.select("year", "month", F.col("pos").cast("int"), "value").repartition(1).write.mode(
            "overwrite"
        ).parquet(f"{top_folder}/version={batch_id:012d}")

    return [_start(lines, merge, f"{checkpoint}/top", mode="append", once=once)]


def current_monthly_top_readings(spark: SparkSession, out: str) -> DataFrame:
    """The latest snapshot with buckets: (year, month, pos, value, bucket)."""
    latest = _latest_version(spark, f"{out}/top", 1 << 62)
    if latest is None:
        return spark.createDataFrame([], "year int, month int, pos int, value double, bucket int")
    top = spark.read.parquet(latest)
    return top.select("year", "month", "pos", "value", year_bucket(F.col("year")).alias("bucket"))


# ---------------------------------------------------------- co-occurrence


def _user_counts(out: str) -> ChangeLog:
    return ChangeLog(f"{out}/user_counts", "user_id bigint, item_id bigint, c bigint", _summed(["user_id", "item_id"], "c"))


def _pair_counts(out: str) -> ChangeLog:
    """Counts of pairs with ``item_a <= item_b``; the other half mirrors them."""
    return ChangeLog(f"{out}/pairs", "item_a bigint, item_b bigint, n bigint", _summed(["item_a", "item_b"], "n"))


def start_item_cooccurrence(
    lines: DataFrame, out: str, checkpoint: str, once: bool = True, rows_per_task: int | None = None
) -> list[StreamingQuery]:
    """Item co-occurrence counts kept current as ratings arrive.

    ``<out>/user_counts`` holds how often each user rated each item. New
    ratings d of a micro-batch, on counts c before and a after it, add
    ``a_i a_j - c_i c_j`` to the count of items i and j. The batch's ratings
    are joined with their users' counts for this, users with many ratings
    spread over tasks (``rows_per_task`` as in ``salted_join``). The sums go to
    ``<out>/pairs``, rejected lines to ``<out>/rejected``.
    """
    parsed = parsers.parse_ratings(lines)
    users, pairs = _user_counts(out), _pair_counts(out)

    def add(batch: DataFrame, batch_id: int) -> None:
        fresh = users.save(user_item_counts(batch).select("user_id", "item_id", "c"), batch_id)
        before = users.table(batch.sparkSession, batch_id).withColumn("d", F.lit(0))
        known = before.unionByName(fresh.select("user_id", "item_id", F.lit(0).alias("c"), F.col("c").alias("d"))).groupBy("user_id", "item_id").agg(
            F.sum("c").alias("before"), F.sum(F.col("c") + F.col("d")).alias("after")
        )
        joined = salted_join(fresh.toDF("user_id", "new", "d"), known.withColumnRenamed("item_id", "item"), ["user_id"], rows_per_task)
        # Two new items meet twice: once with the count after the batch, once with the one before it.
        other = F.when(F.col("new") < F.col("item"), F.col("after")).when(F.col("new") > F.col("item"), F.col("before"))
        added = joined.select(
            F.least("new", "item").alias("item_a"), F.greatest("new", "item").alias("item_b"),
            (F.col("d") * F.coalesce(other, F.col("before") + F.col("after"))).alias("n"),
        )
        pairs.save(pairs.merge(added.where("n > 0")), batch_id)

    ratings = parsers.accepted(parsed).select("user_id", "item_id", "pref")
    return [
        _start(ratings, add, f"{checkpoint}/pairs", mode="append", once=once),
        _quarantine(parsed, out, checkpoint, once),
    ]


def current_item_cooccurrence(spark: SparkSession, out: str) -> DataFrame:
    """Co-occurrence counts so far: (item_a, item_b, n)."""
    half = _pair_counts(out).table(spark)
    return half.unionByName(half.where("item_a < item_b").select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "n"))


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait until each query has processed everything available."""
    for q in queries:
        q.awaitTermination()
