"""From raw documents to training tokens, in five stages.

``run`` applies the stages in order; each one's result is saved in the shared
working folder and read again by the next, so a lost executor costs no more
than the stage at hand. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm import queries
from quern.llm.bpe_automaton import BpeCodec
from quern.llm.decontamination import drop_contaminated
from quern.llm.line_dedup import remove_repeated_lines
from quern.llm.shingle_join import similar_groups
from quern.workspace import new_job_folder, stage

#: Near-duplicates share four fifths of their five-word shingles.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not mark."""
    model = queries.fitted_toxicity(spark, data_dir, docs)
    return docs.where(model.score("text") < 0.5)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that occur earlier in the corpus; those with nothing left go."""
    cut = remove_repeated_lines(docs)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", n_chars).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = similar_groups(docs, NEAR_WORDS, NEAR_PERCENT)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` (packed little-endian unsigned 32-bit numbers) of each document."""
    encoded = docs.select("doc_id", BpeCodec(spark, queries.tokenizer_file()).encode("text").alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_job_folder(spark, "corpus-pipeline")
    for number, (_, step) in enumerate(STAGES):
        docs = stage(step(spark, docs, data_dir), f"{folder}/{number}")
    return docs
