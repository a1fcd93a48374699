"""Word counts and TF-IDF over line and document tables.

The TF-IDF plan is one lazy DataFrame plan: term counts feed both the
document frequencies and the final weight join. The corpus size N is a
one-row aggregate joined by broadcast (its size is fixed at one row); the
document-frequency table grows with the vocabulary and is joined by a salted
shuffle join, so that nothing unbounded is broadcast and no common term fills a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.functions.text import TERM_PATTERN
from quern.operators.ranking import near_equal_runs, top_k, top_k_per_group
from quern.operators.skew import DEFAULT_ROWS_PER_TASK, salted_join

IDF_VARIANTS = ("floor_ln", "ln", "log2")


def split_words(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per token between single spaces, case and punctuation kept.

    Leading or repeated spaces give empty tokens, trailing spaces give none, an
    empty line gives one empty token and a line of only spaces gives none.
    """
    return _tokens(lines, [], keep_empty)


def _tokens(lines: DataFrame, beside: list[str], keep_empty: bool) -> DataFrame:
    kept = lines.where(~F.col("line").rlike(r"^ +\z"))
    words = kept.select(
        *beside, F.explode(F.split(F.regexp_replace("line", r" +\z", ""), " ", -1)).alias("word")
    )
    return words if keep_empty else words.where(F.col("word") != "")


def word_count(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Occurrences of every token: (word, n). Partial counts are combined before the shuffle."""
    return split_words(lines, keep_empty).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by_file(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Occurrences of every token per source file: (file, word, n).

    Tokens as in ``split_words``. Shows which files carry unusual tokens, such
    as the empty token of blank or badly spaced lines.
    """
    return _tokens(lines, ["file"], keep_empty).groupBy("file", "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words by count, then word: (pos, word, n)."""
    ranked = top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("pos").cast("int"), "word", "n")


def segment_terms(docs: DataFrame, pattern: str = TERM_PATTERN) -> DataFrame:
    """Terms of each document with their place: (line_id, doc_id, pos, term).

    Text is lower-cased; by default each Han character is a term and each run of
    other letters and digits is a term, everything else separates.
    """
    return docs.select(
        "line_id",
        "doc_id",
        F.posexplode(F.regexp_extract_all(F.lower("text"), F.lit(pattern), 0)).alias("pos", "term"),
    )


def term_frequency(terms: DataFrame) -> DataFrame:
    """Raw term counts per document, lines of one doc_id merged: (doc_id, term, tf)."""
    return terms.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def document_count(docs: DataFrame) -> DataFrame:
    """One row ``n``: the number of accepted document lines, empty ones included."""
    return docs.agg(F.count(F.lit(1)).alias("n"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """Number of distinct documents containing each term: (term, df)."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf_weight(tf, df, n, idf: str = "floor_ln"):
    """The weight expression for one IDF variant.

    ``floor_ln`` is ``tf * ln(N div df)`` with integer division, so a term in
    more than half of the documents weighs 0; ``ln`` and ``log2`` use real division.
    """
    if idf == "floor_ln":
        return tf * F.ln(F.floor(n / df))
    if idf == "ln":
        return tf * F.ln(n / df)
    if idf == "log2":
        return tf * F.log2(n / df)
    raise ValueError(f"idf must be one of {IDF_VARIANTS}, not {idf!r}")


def tfidf_weights(
    tf: DataFrame, df: DataFrame, n: DataFrame, idf: str = "floor_ln", rows_per_task: int | None = DEFAULT_ROWS_PER_TASK
) -> DataFrame:
    """Weight of each term in each document: (doc_id, term, weight).

    ``n`` is a one-row DataFrame with column ``n``. A term's document frequency
    is also its number of rows in ``tf``, so terms that most documents have are
    spread over several tasks without counting them again.
    """
    joined = salted_join(tf, df, ["term"], rows_per_task, left_rows=df.select("term", "df")).crossJoin(F.broadcast(n.select(F.col("n").alias("_n"))))
    return joined.select(
        "doc_id",
        "term",
        idf_weight(F.col("tf"), F.col("df"), F.col("_n"), idf).alias("weight"),
    )


def document_vectors(weights: DataFrame) -> DataFrame:
    """Each document's (term, weight) list sorted by term: (doc_id, weights)."""
    return weights.groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("weights")
    )


def top_terms(weights: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-weighted terms of each document: (doc_id, pos, term, weight)."""
    ranked = top_k_per_group(near_equal_runs(weights, "weight", ["doc_id"]), ["doc_id"], [F.col("run"), F.col("term")], k)
    return ranked.select("doc_id", F.col("pos").cast("int"), "term", "weight")
