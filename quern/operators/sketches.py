"""Approximate counts with bounded memory.

* Frequent words: a one-pass frequent-items summary (bounded by 1/support
  counters per task) proposes candidates; a second pass counts only those
  candidates, joined by broadcast (at most ~1/support rows), so the reported
  counts are exact for every word the summary keeps.
* Distinct terms: a HyperLogLog sketch with a relative standard error well
  under the 2% target.
* Common-term document frequency: partial counts per term, then the terms
  above the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The smallest share that Spark's frequent-items summary takes.
LEAST_SUPPORT = 1e-4


def frequent_words(words: DataFrame, min_share: float = 0.001, slack: float = 0.5) -> DataFrame:
    """Words occurring in at least ``min_share`` of all tokens: (word, n_est).

    Words between ``slack * min_share`` and ``min_share`` may also appear;
    nothing below ``slack * min_share`` does. That lower share must be at least
    ``LEAST_SUPPORT``; rarer words need an exact count (``word_count``).
    """
    support = min_share * slack
    if support < LEAST_SUPPORT:
        raise ValueError(f"min_share * slack is {support}, below {LEAST_SUPPORT}: count the words exactly instead")
    total = words.count()
    candidates_row = words.freqItems(["word"], support=support).first()
    candidates = [w for w in candidates_row[0] if w is not None]
    if not candidates:
        return words.sparkSession.createDataFrame([], "word string, n_est bigint")
    cand_df = words.sparkSession.createDataFrame([(w,) for w in candidates], "word string")
    counts = words.join(F.broadcast(cand_df), "word").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_est")
    )
    threshold = min_share * (1.0 + slack) / 2.0 * total
    return counts.where(F.col("n_est") >= F.lit(threshold))


def distinct_estimate(terms: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One row ``n_terms_est``: a HyperLogLog sketch estimate of distinct terms.

    With ``2**16`` buckets the relative standard error is about 0.4%, so the
    estimate is within 2% with very high probability. Each task keeps one
    compact sketch, and the sketches are merged.
    """
    sketch = F.hll_sketch_agg("term", lg_config_k)
    return terms.agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("n_terms_est"))


def common_document_frequency(df: DataFrame, n: DataFrame, min_share: float = 0.001, slack: float = 0.5) -> DataFrame:
    """Terms whose document frequency reaches ``min_share`` of N: (term, df_est)."""
    threshold = F.col("_n") * F.lit(min_share * (1.0 + slack) / 2.0)
    return (
        df.crossJoin(F.broadcast(n.select(F.col("n").alias("_n"))))
        .where(F.col("df") >= threshold)
        .select("term", F.col("df").alias("df_est"))
    )
