"""Join many rows with a table of their groups when one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that the rows of one group go to.
SALTS = 32


def spread_join(rows: DataFrame, groups: DataFrame, on: list[str], salts: int = SALTS, how: str = "inner") -> DataFrame:
    """Inner (or left) join of ``rows`` with ``groups``, which has one row per key and is copied to each salt.

    Meant for ``groups`` that list repeated keys only, so that the copies stay few.
    Both sides are shuffled: Spark judges a table by its size before it is copied,
    so it would send ``salts`` times what it takes for small through the driver.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).hint("merge")
    return dealt.join(copies, [*on, "_salt"], how).drop("_salt")
