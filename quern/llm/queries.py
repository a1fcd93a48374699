"""Each operator applied to its whole table, with production parameters.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet
table per name. Texts are used whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.llm import (
    decontamination,
    filter_audit,
    license_scan,
    line_dedup,
    line_quality,
    secret_scan,
    sharding,
    shingle_join,
    source_audit,
    token_files,
    toxicity,
)
from quern.llm.bpe_automaton import BpeCodec
from quern.workspace import new_job_folder

#: The id that marks the end of a document in token files.
END_ID = 1
SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and list each document's place, size and checksum."""
    path = new_job_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents", "doc_id", "text"), path, tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the merge automaton, decode it again, and give digests of both."""
    codec = BpeCodec(spark, tokenizer_file())
    encoded = _table(spark, data_dir, "documents", "doc_id", "text").select("doc_id", codec.encode("text").alias("ids"))
    return encoded.select("doc_id", "ids", codec.decode("ids").alias("decoded")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.contamination(
        _table(spark, data_dir, "documents", "doc_id", "text"), _table(spark, data_dir, "benchmark", "item_id", "text")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into eight shards of equal row counts, in a reproducible random order."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents", "doc_id", "text"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def lines_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents", "doc_id", "text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether it survives line-by-line cleaning."""
    judged = _table(spark, data_dir, "documents", "doc_id", "text").select("doc_id", line_quality.line_quality("text").alias("q"))
    return judged.select("doc_id", "q.*").drop("cleaned")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with weak parts only where complementary ones are near."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.select(
        "doc_id",
        *(secret_scan.count_kind("strong", k).alias(f"n_{k}") for k in secret_scan.STRONG),
        F.sha2(secret_scan.span_list("strong").cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_list("spans").alias("spans"),
    )


def _held_out(doc_id: str) -> Column:
    """One document in five is kept from fitting, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fitted_toxicity(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.Model:
    """A toxicity model of ``docs``, fitted on the labels that are not held out."""
    return toxicity.fit(docs.select("doc_id", "text"), _table(spark, data_dir, "labels", "doc_id", "toxic").where(~_held_out("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    scored = docs.select("doc_id", fitted_toxicity(spark, data_dir, docs).score("text").alias("score"))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of four-word shingles are at least 85% similar."""
    return shingle_join.similar_groups(_table(spark, data_dir, "documents", "doc_id", "text"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the words of every source with those of the other sources in its language."""
    return source_audit.audit_sources(_table(spark, data_dir, "documents", "lang", "source", "text"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order in which they can be applied."""
    docs = _table(spark, data_dir, "documents", "doc_id", "source", "text")
    return filter_audit.audit_filters(filter_audit.judged_documents(docs, _table(spark, data_dir, "labels", "doc_id", "quality", "toxic"), "source"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts in every document."""
    found = _table(spark, data_dir, "documents", "doc_id", "text").select("doc_id", license_scan.LicenseScanner().column("text").alias("f"))
    return found.select(
        "doc_id", *(f"f.{c}" for c in ("n_words", "n_base", "first_word", "last_word")),
        *(F.array_join(f"f.{c}", ",").alias(c) for c in ("base_labels", "labels")), "f.score",
    )
