"""Line sources: the raw input of every job is a table of text lines.

A line table has the columns ``line_id bigint`` (orders lines within a file),
``file string`` (the source path) and ``line string``. It is read either from a
Parquet table that already has that shape or from plain text files, where the
file comes from Spark's file metadata column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.functions.text import after_first, before_first

LINE_COLUMNS = ("line_id", "file", "line")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table, keeping only the line columns (pruned at the scan)."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Scan text files or folders into a line table.

    ``line_id`` is a unique, increasing id within one scan; it follows the
    order of files and of lines within a file split.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("value").alias("line"),
    )


def read_key_value(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Split each line at its first separator into key and value.

    Without a separator the whole line is the key and the value is empty.
    Nothing is trimmed.
    """
    return lines.select(
        "line_id",
        before_first(F.col("line"), sep).alias("key"),
        after_first(F.col("line"), sep).alias("value"),
    )


def union_inputs(named: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of several line tables, tagging each row with its source name."""
    parts = [
        df.select(F.lit(name).alias("source"), "line_id", "line")
        for name, df in named.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def exclude_files(lines: DataFrame, name_contains: str) -> DataFrame:
    """Drop the lines whose source file name contains the given text (case-sensitive).

    A line without a file name does not contain the text and is kept. The
    condition is pushed down to Parquet scans.
    """
    return lines.where(F.col("file").isNull() | ~F.col("file").contains(name_contains))
