"""Longest-match dictionary segmentation of Han text.

Han runs are cut left to right: at each place the longest dictionary word
starting there is taken, else a single character. The dictionary may have any
size: the two characters at each place of a run are joined with the beginnings
of its words, and then only the substrings that are as long as such a word with
the words themselves. A run is cut by going through its matches in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.functions.text import HAN_RUN_OR_WORD_PATTERN
from quern.operators.skew import salted_join
from quern.workspace import new_job_folder, stage

_HAN_WORD = r"^\p{IsHan}{2,}\z"
_MATCHES = "array<struct<at:int,n:int>>"


def _cut(run: Column, matches: Column) -> Column:
    """Terms of a run, from the longest match (place from 0, length) at each place that has one."""

    def take(state: Column, match: Column) -> Column:
        between = F.substring(run, state["next"] + 1, match["at"] - state["next"])
        terms = F.concat(
            state["terms"],
            F.regexp_extract_all(between, F.lit(r"\p{IsHan}"), 0),
            F.array(F.substring(run, match["at"] + 1, match["n"])),
        )
        taken = F.struct((match["at"] + match["n"]).alias("next"), terms.alias("terms"))
        return F.when(match["at"] >= state["next"], taken).otherwise(state)

    # An empty match at the end brings in the characters after the last word.
    end = F.array(F.struct(F.length(run).alias("at"), F.lit(0).alias("n")))
    start = F.struct(F.lit(0).alias("next"), F.array().cast("array<string>").alias("terms"))
    ordered = F.concat(F.array_sort(F.coalesce(matches, F.array().cast(_MATCHES))), end)
    return F.filter(F.aggregate(ordered, start, take, lambda s: s["terms"]), lambda t: t != "")


def cut_runs(runs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``id, terms`` of distinct Han runs (``id, run``) of at least two characters."""
    words = lexicon.select(F.lower("term").alias("word")).where(F.col("word").rlike(_HAN_WORD)).distinct()
    # Only the lengths of the words that begin with the two characters at a place are looked up there.
    begin = words.groupBy(F.substring("word", 1, 2).alias("begin")).agg(F.collect_set(F.length("word")).alias("lengths"))
    run = F.col("run")
    pairs = F.transform(F.sequence(F.lit(1), F.length(run) - 1), lambda i: F.substring(run, i, F.lit(2)))
    # Both lookups bring at most one row to each on the left, so Spark may send a small dictionary to all tasks, or split a common key.
    places = runs.select("id", F.posexplode(pairs).alias("at", "begin")).join(begin, "begin")
    by_run = places.groupBy("id").agg(F.collect_list(F.struct("at", "lengths")).alias("places"))  # no longer than the run
    likely = runs.join(by_run, "id").select("id", "run", F.explode("places").alias("p")).select("id", "run", "p.at", F.explode("p.lengths").alias("n"))
    candidates = likely.where(F.col("at") + F.col("n") <= F.length(run)).select("id", "at", F.substring(run, F.col("at") + 1, F.col("n")).alias("word"))
    found = candidates.join(words, "word").groupBy("id", "at").agg(F.max(F.length("word")).alias("n"))
    matches = found.groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("matches"))
    return runs.join(matches, "id", "left").select("id", _cut(run, F.col("matches")).alias("terms"))


def segment_with_dictionary(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Terms of each document, Han runs cut by the dictionary: (line_id, doc_id, term).

    Text is lower-cased; runs of other letters and digits are one term each.
    """
    spark = docs.sparkSession
    folder = new_job_folder(spark, "segmentation")
    found = docs.select(
        "line_id",
        "doc_id",
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(HAN_RUN_OR_WORD_PATTERN), 0)).alias("run"),
    )
    found = stage(found, f"{folder}/found")  # read several times below
    to_cut = F.col("run").rlike(_HAN_WORD)
    han = found.where(to_cut).withColumn("id", F.sha2("run", 256))
    # Each run is cut once. They are few bytes but much work, so they are dealt to all tasks before it.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = stage(han.select("id", "run").distinct().repartition(tasks, "id"), f"{folder}/runs")
    cuts = cut_runs(runs, lexicon)
    cut = salted_join(han.select("line_id", "doc_id", "id"), cuts, ["id"]).select("line_id", "doc_id", F.explode("terms").alias("term"))
    return cut.unionByName(found.where(~to_cut).withColumnRenamed("run", "term"))
