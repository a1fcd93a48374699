"""Column expressions shared by the readers, operators and writers.

Everything here builds a ``pyspark.sql.Column`` and stays inside the JVM, so
the expressions take part in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. NaN, infinities and hex forms do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An optionally signed run of decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Default terms: each Han character alone, or a run of other letters and digits.
TERM_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# Han runs kept whole (for dictionary segmentation) or runs of other letters and digits.
HAN_RUN_OR_WORD_PATTERN = r"\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# Characters U+0000 to U+0020, which a Java-style trim removes at both ends.
CONTROL_CHARS = "".join(chr(i) for i in range(0x21))


def strip_controls(c: Column) -> Column:
    """Remove characters U+0000..U+0020 from both ends (Spark's trim keeps tabs)."""
    return F.btrim(c, F.lit(CONTROL_CHARS))


def before_last(c: Column, sep: str) -> Column:
    """Text before the last ``sep``; null if there is none."""
    pos = F.length(c) - F.instr(F.reverse(c), sep[::-1]) - len(sep) + 1
    return F.when(F.instr(c, sep) > 0, F.substring(c, F.lit(1), pos))


def is_decimal(c: Column) -> Column:
    """True where the text is a plain decimal number that parses to a finite double."""
    value = c.try_cast("double")
    return F.coalesce(
        c.rlike(DECIMAL_PATTERN) & value.isNotNull()
        & (F.abs(value) != F.lit(float("inf"))),
        F.lit(False),
    )


def to_decimal(c: Column) -> Column:
    """The double value of a plain decimal number, or null."""
    return F.when(is_decimal(c), c.try_cast("double"))


def to_long(c: Column) -> Column:
    """The 64-bit integer value of a digit string, or null (also on overflow)."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def split_fields(c: Column, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep``, keeping empty fields."""
    return F.split(c, _quote(sep), -1)


def before_first(c: Column, sep: str) -> Column:
    """Text before the first ``sep``; the whole text if there is none."""
    return F.substring_index(c, sep, 1)


def after_first(c: Column, sep: str) -> Column:
    """Text after the first ``sep``; empty if there is none."""
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substring(c, pos + F.lit(len(sep)), F.lit(1 << 30))).otherwise(F.lit(""))


def double_text(c: Column) -> Column:
    """A double written the way Java prints it: ``37.0``, ``-3.5``, ``1.0E-5``."""
    return c.cast("string")


def grouped_decimal(c: Column) -> Column:
    """At most five decimals, half-even, no trailing zeros, US digit grouping: ``1,234.5``."""
    return F.call_function("format_number", c, F.lit("#,##0.#####"))


def _quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in sep)
