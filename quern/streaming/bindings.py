"""Streaming runs over a folder of line tables.

Each function streams one Parquet line table (matched by a glob, since a
stream source reads a folder), runs the streaming job until everything
available has been processed, and returns the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quern.streaming import jobs as st
from quern.workspace import new_job_folder


def _table_glob(data_dir: str, name: str) -> str:
    # The bracket makes a pattern that matches exactly this one file.
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of post lines kept by a streaming query: (word, n)."""
    run = new_job_folder(spark, "streaming_word_count")
    lines = st.read_line_stream(spark, _table_glob(data_dir, "post_lines"), st.TIMED_LINE_SCHEMA)
    st.run_to_end(st.start_word_count(lines, f"{run}/out", f"{run}/checkpoint"))
    return st.current_word_counts(spark, f"{run}/out")


def streaming_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency per term kept by a streaming query: (term, df)."""
    run = new_job_folder(spark, "streaming_document_frequency")
    lines = st.read_line_stream(spark, _table_glob(data_dir, "post_lines"), st.TIMED_LINE_SCHEMA)
    st.run_to_end(st.start_document_frequency(lines, f"{run}/out", f"{run}/checkpoint"))
    return st.current_document_frequency(spark, f"{run}/out")


def streaming_monthly_top_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three readings per year and month kept by a streaming query."""
    run = new_job_folder(spark, "streaming_monthly_top_readings")
    lines = st.read_line_stream(spark, _table_glob(data_dir, "reading_lines"), st.TIMED_LINE_SCHEMA)
    st.run_to_end(st.start_monthly_top_readings(lines, f"{run}/out", f"{run}/checkpoint"))
    return st.current_monthly_top_readings(spark, f"{run}/out")


def streaming_item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item co-occurrence counts kept by a streaming query: (item_a, item_b, n)."""
    run = new_job_folder(spark, "streaming_item_cooccurrence")
    lines = st.read_line_stream(spark, _table_glob(data_dir, "rating_lines"))
    st.run_to_end(st.start_item_cooccurrence(lines, f"{run}/out", f"{run}/checkpoint"))
    return st.current_item_cooccurrence(spark, f"{run}/out")
