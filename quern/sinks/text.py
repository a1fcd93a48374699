"""Text writers and the line layouts of saved stages and exports.

Each ``*_line`` function builds the text of one output line as a column, so
formatting runs in the JVM next to the write. Numbers are formatted only
here; tables keep full doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.functions.text import double_text, grouped_decimal
from quern.operators.ranking import sort_within_groups


def write_lines(
    lines: DataFrame, path: str, mode: str = "overwrite", line_sep: str | None = None, compression: str = "none"
) -> None:
    """Write the ``line`` column as text files; ``mode='error'`` refuses existing output.

    Spark and ``read_lines`` read files with ``compression`` like others.
    """
    writer = lines.select("line").write.mode(mode).option("compression", compression)
    if line_sep is not None:
        writer = writer.option("lineSep", line_sep)
    writer.text(path)


def write_key_value(df: DataFrame, columns: list[str], path: str, mode: str = "overwrite") -> None:
    """Write the given columns as tab-separated text lines."""
    write_lines(df.select(tab_line(*columns).alias("line")), path, mode=mode)


def tab_line(*cols: Column | str) -> Column:
    """Fields joined by tabs."""
    return F.concat_ws("\t", *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols])


def word_count_line() -> Column:
    """``word<TAB>n``."""
    return tab_line("word", "n")


def term_count_line() -> Column:
    """``term_docid<TAB>tf``."""
    return F.concat(F.col("term"), F.lit("_"), F.col("doc_id"), F.lit("\t"), F.col("tf").cast("string"))


def corpus_size_line() -> Column:
    """``count<TAB>N``."""
    return F.concat(F.lit("count\t"), F.col("n").cast("string"))


def doc_frequency_line() -> Column:
    """``term<TAB>df``."""
    return tab_line("term", "df")


def doc_vector_line(doc_id: Column, weights: Column) -> Column:
    """``doc_id<TAB>term:w<TAB>term:w<TAB>`` with weights like ``1,234.5``."""
    entries = F.transform(
        weights, lambda e: F.concat(e["term"], F.lit(":"), grouped_decimal(e["weight"]), F.lit("\t"))
    )
    return F.concat(doc_id, F.lit("\t"), F.array_join(entries, ""))


def top_reading_line() -> Column:
    """``year<TAB>month<TAB>value`` with the value printed like ``37.0``."""
    return tab_line("year", "month", double_text(F.col("value")))


def mutual_count_line() -> Column:
    """``a<TAB>b<TAB>mutual``."""
    return tab_line("a", "b", "mutual")


def friend_list_line(user: Column, candidates: Column) -> Column:
    """``user<TAB>name:n,name:n,`` from an array of (candidate, mutual) in rank order."""
    entries = F.transform(
        candidates, lambda e: F.concat(e["candidate"], F.lit(":"), e["mutual"].cast("string"), F.lit(","))
    )
    return F.concat(user, F.lit("\t"), F.array_join(entries, ""))


def rank_state_line(node: Column, rank: Column, links: Column) -> Column:
    """``node<TAB>rank<TAB>link<TAB>link...`` with the rank printed exactly."""
    return F.concat_ws("\t", node, double_text(rank), links)


def user_vector_line(user_id: Column, prefs: Column) -> Column:
    """``user<TAB>item:pref,item:pref``."""
    entries = F.transform(
        prefs, lambda e: F.concat(e["item_id"].cast("string"), F.lit(":"), double_text(e["pref"]))
    )
    return F.concat(user_id.cast("string"), F.lit("\t"), F.array_join(entries, ","))


def cooccurrence_line() -> Column:
    """``item_a:item_b<TAB>n``."""
    return F.concat(
        F.col("item_a").cast("string"), F.lit(":"), F.col("item_b").cast("string"),
        F.lit("\t"), F.col("n").cast("string"),
    )


def item_rating_line() -> Column:
    """``item<TAB>user:pref``."""
    return F.concat(
        F.col("item_id").cast("string"), F.lit("\t"), F.col("user_id").cast("string"),
        F.lit(":"), double_text(F.col("pref")),
    )


def item_score_line() -> Column:
    """``user<TAB>item,score``."""
    return F.concat(
        F.col("user_id").cast("string"), F.lit("\t"), F.col("item_id").cast("string"),
        F.lit(","), double_text(F.col("score")),
    )


def write_year_buckets(readings: DataFrame, path: str) -> None:
    """Write readings into one output folder per bucket, sorted by year, month, value desc.

    ``readings`` has (year, month, value, bucket). A bucket's files are in order by name.
    """
    ordered = sort_within_groups(readings, ["bucket", "year", "month"], [F.col("value").desc()])
    ordered.select("bucket", top_reading_line().alias("line")).write.mode("overwrite").partitionBy(
        "bucket"
    ).text(path)
