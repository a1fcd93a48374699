"""Typed readers for the text layouts of the batch jobs.

Each ``parse_*`` function maps a line table to typed columns plus a ``reason``
column that is null for an accepted line and names the cause otherwise. The
accepted rows and the rejected rows come from the same expression, so the two
always partition the input: ``accepted(parsed)`` feeds the jobs and
``rejected(parsed)`` is the quarantine a job writes instead of failing or
silently dropping lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.functions.text import (
    DECIMAL_PATTERN,
    after_first,
    before_first,
    before_last,
    split_fields,
    strip_controls,
    to_decimal,
    to_long,
)

# yyyy-M-d H:m:s with a four-digit year and one or two digits elsewhere.
READING_KEY_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# One sparse-matrix entry: index digits, a colon and a decimal weight.
MATRIX_ENTRY_PATTERN = "^[0-9]+:" + DECIMAL_PATTERN[1:]

MAX_INT = 2**31 - 1


def accepted(parsed: DataFrame) -> DataFrame:
    """The lines a parser accepts, without the ``reason`` column."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """The lines a parser rejects: ``line_id``, the unchanged ``line`` and ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def _reason(*checks: tuple[Column, str]) -> Column:
    """The first failing check's message, or null when every check passes.

    A check that cannot be decided (null, as for a missing line) fails.
    """
    expr = None
    for ok, message in reversed(checks):
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(message)).otherwise(expr if expr is not None else F.lit(None))
    return expr.cast("string")


def parse_readings(lines: DataFrame) -> DataFrame:
    """Temperature readings ``yyyy-M-d H:m:s<TAB><number>c``.

    The key must be a real calendar date and time (no roll-over of 30 February,
    hour 0-23); the value is the text before its last lowercase ``c``, which must
    be a plain decimal number once surrounding blanks are removed. Text after
    that ``c`` is ignored.
    """
    # Each step is its own projection so no sub-expression is evaluated twice.
    split = lines.select(
        "line_id", "line",
        before_first(F.col("line"), "\t").alias("_key"),
        after_first(F.col("line"), "\t").alias("_value"),
    )
    fields = F.split("_key", "[- :]", -1)
    parts = [F.get(fields, i).try_cast("int") for i in range(6)]
    typed = split.select(
        "line_id", "line",
        F.col("_key").rlike(READING_KEY_PATTERN).alias("_shaped"),
        F.when(
            F.col("_key").rlike(READING_KEY_PATTERN) & (parts[5] < 60),
            F.try_make_timestamp_ntz(*parts),
        ).alias("ts"),
        (F.instr("_value", "c") > 0).alias("_has_c"),
        strip_controls(before_last(F.col("_value"), "c")).alias("_number"),
    ).select(
        "line_id", "line", "ts", "_shaped", "_has_c",
        F.col("_number").try_cast("double").alias("_parsed"),
        F.col("_number").rlike(DECIMAL_PATTERN).alias("_decimal"),
    )
    number_ok = F.coalesce(
        F.col("_has_c") & F.col("_decimal") & (F.abs("_parsed") != F.lit(float("inf"))), F.lit(False)
    )
    return typed.select(
        "line_id",
        "line",
        "ts",
        F.when(number_ok, F.col("_parsed")).alias("value"),
        _reason(
            (F.col("_shaped"), "timestamp is not yyyy-M-d H:m:s"),
            (F.col("ts").isNotNull(), "impossible date or time"),
            (F.col("_has_c"), "value has no lowercase c"),
            (number_ok, "value is not a number"),
        ).alias("reason"),
    )


def parse_documents(lines: DataFrame) -> DataFrame:
    """Corpus lines ``doc_id<TAB>text``.

    The line is stripped of U+0000..U+0020 at both ends and split at tabs; a line
    with fewer than two fields is rejected. ``doc_id`` and ``text`` are the first
    two fields, stripped the same way; later fields are ignored.
    """
    stripped = lines.select("line_id", "line", strip_controls(F.col("line")).alias("_s"))
    fields = split_fields(F.col("_s"), "\t")
    return stripped.select(
        "line_id",
        "line",
        strip_controls(fields.getItem(0)).alias("doc_id"),
        strip_controls(F.get(fields, 1)).alias("text"),
        _reason((F.instr("_s", "\t") > 0, "fewer than two tab-separated fields")).alias("reason"),
    )


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Adjacency lines ``node<TAB>neighbor<TAB>neighbor...``.

    ``node`` is the text before the first tab (the whole line without one);
    ``neighbors`` keeps the later fields in order, repeats included, empty fields
    dropped. Nothing is trimmed. Every line is accepted.
    """
    fields = split_fields(F.col("line"), "\t")
    rest = F.slice(fields, 2, F.size(fields) - 1)
    return lines.select(
        "line_id",
        fields.getItem(0).alias("node"),
        F.filter(rest, lambda x: x != "").alias("neighbors"),
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Rating lines ``user,item,pref``; tabs and commas both separate, even mixed.

    The first three fields must be a 64-bit user id, a 64-bit item id and a
    decimal preference; later fields are ignored.
    """
    fields = F.split(F.col("line"), "[\t,]", -1)
    typed = lines.select(
        "line_id", "line", F.size(fields).alias("_n"),
        to_long(F.get(fields, 0)).alias("user_id"),
        to_long(F.get(fields, 1)).alias("item_id"),
        to_decimal(F.get(fields, 2)).alias("pref"),
    )
    return typed.select(
        "line_id", "line", "user_id", "item_id", "pref",
        _reason(
            (F.col("_n") >= 3, "fewer than three fields"),
            (F.col("user_id").isNotNull(), "user id is not an integer"),
            (F.col("item_id").isNotNull(), "item id is not an integer"),
            (F.col("pref").isNotNull(), "preference is not a number"),
        ).alias("reason"),
    )


def parse_rank_state(lines: DataFrame) -> DataFrame:
    """Saved ranking rounds ``node<TAB>rank<TAB>link<TAB>link...``.

    The rank must be a finite decimal; empty link fields are dropped and repeats kept.
    """
    fields = split_fields(F.col("line"), "\t")
    typed = lines.select(
        "line_id",
        "line",
        fields.getItem(0).alias("node"),
        to_decimal(F.get(fields, 1)).alias("rank"),
        F.filter(F.slice(fields, 3, F.greatest(F.size(fields) - 2, F.lit(0))), lambda x: x != "")
        .alias("neighbors"),
    )
    return typed.withColumn(
        "reason", _reason((F.col("rank").isNotNull(), "rank missing or not a finite number"))
    )


def matrix_body(line: Column) -> Column:
    """A sparse-matrix line without one trailing CR and without spaces at both ends."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), r"^ +| +\z", "")


def parse_sparse_matrix(lines: DataFrame) -> DataFrame:
    """Sparse matrix lines ``doc_id idx:weight idx:weight...`` (CRLF endings).

    Empty lines are skipped (neither accepted nor rejected). A line with any
    malformed entry is rejected whole; an id without entries gives an empty array.
    """
    body = matrix_body(F.col("line"))
    fields = F.split(body, " ", -1)
    entries = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    well_formed = F.forall(
        entries,
        lambda e: e.rlike(MATRIX_ENTRY_PATTERN)
        & F.coalesce(F.substring_index(e, ":", 1).try_cast("bigint") <= MAX_INT, F.lit(False)),
    )
    features = F.transform(
        entries,
        lambda e: F.struct(
            F.substring_index(e, ":", 1).try_cast("int").alias("idx"),
            F.substring_index(e, ":", -1).try_cast("double").alias("weight"),
        ),
    )
    typed = lines.where(body != "").select(
        "line_id", "line", fields.getItem(0).alias("doc_id"),
        well_formed.alias("_ok"), features.alias("_features"),
    )
    return typed.select(
        "line_id", "line", "doc_id",
        F.when(F.col("_ok"), F.col("_features")).alias("features"),
        _reason((F.col("_ok"), "malformed idx:weight entry")).alias("reason"),
    )
