"""Row-set comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

LINE_TABLES = (
    "post_lines", "reading_lines", "friend_lines", "link_lines",
    "rank_state_lines", "rating_lines", "matrix_lines", "lexicon",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in LINE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def same_rows(left: list[tuple], right: list[tuple], digits: int = 9) -> tuple[bool, str]:
    """Multiset equality after rounding doubles to ``digits`` significant digits."""
    a = Counter(_norm(tuple(r), digits) for r in left)
    b = Counter(_norm(tuple(r), digits) for r in right)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"{len(left)} vs {len(right)} rows; only in first: {only_a}; only in second: {only_b}"
