"""Find credentials in texts, and link weak parts to the parts that complete them.

Strong spans stand alone: an assignment to a password, secret, token or API
key, an access identifier, or a long hexadecimal string. Two weak kinds are
common in clean text and count only near what completes them:

* ``key``: a string of 20 to 100 letters, digits and signs with both cases and
  a digit; it needs an access identifier within ``REACH`` characters
* ``endpoint``: a web address; it needs an access identifier and a secret
  (assignment, hexadecimal string or ``key``) within ``REACH`` characters

Spans count in code points from 0, the end exclusive. Null and empty texts
have no spans. Repeated rows get equal results. Columns other than ``doc_id``
and ``text`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.workspace import new_job_folder, stage

REACH = 500
#: Strong kinds: pattern, the group whose length counts, and the least length.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = {"assign": (ASSIGN, 2, 8), "access": ("AKIA[A-Z0-9]{12,}", 0, 16), "hex": ("[0-9a-f]{32,}", 0, 32)}
KEY = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,100}(?![A-Za-z0-9+/_=-])"
ENDPOINT = r"""https?://[^\s"'<>]+"""
KINDS = ["assign", "access", "hex", "key", "endpoint"]
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0, where: Column | None = None) -> Column:
    """Spans of all matches, left to right; the lengths of matches and of the gaps between them give the places."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(matches.alias("m"), gaps.alias("g"), counted.alias("c"))
    placed = F.aggregate(
        F.filter(parts, lambda x: x["m"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {_SPANS})").alias("found")),
        lambda s, x: F.struct(
            (s["at"] + F.length(x["g"]) + F.length(x["m"])).alias("at"),
            F.when(F.length(x["c"]) < least, s["found"]).otherwise(F.array_append(s["found"], F.struct(
                (s["at"] + F.length(x["g"])).alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                (s["at"] + F.length(x["g"]) + F.length(x["m"])).alias("end"),
            ))).cast(_SPANS).alias("found"),
        ),
    )["found"]
    # Most texts hold none, and one search tells.
    return F.when(text.rlike(pattern) if where is None else where & text.rlike(pattern), placed).otherwise(F.expr(f"cast(array() as {_SPANS})"))


def _near(parts: DataFrame, others: DataFrame) -> DataFrame:
    """The parts with one of ``others`` within reach in the same row: an interval join by stretches of ``REACH`` characters."""
    mine = parts.withColumn("bin", F.explode(F.sequence(F.floor((F.col("start") - REACH) / REACH), F.floor((F.col("end") + REACH) / REACH))))
    theirs = others.select(F.col("row").alias("_row"), F.col("start").alias("_start"), F.col("end").alias("_end")).withColumn(
        "_bin", F.explode(F.sequence(F.floor(F.col("_start") / REACH), F.floor(F.col("_end") / REACH)))
    )
    meets = (F.col("row") == F.col("_row")) & (F.col("bin") == F.col("_bin")) & (F.col("_start") <= F.col("end") + REACH) & (F.col("_end") >= F.col("start") - REACH)
    return mine.join(theirs, meets, "left_semi").drop("bin").distinct()


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, strong, spans``: arrays of ``start, kind, end`` in order; ``kind`` is a place in ``KINDS``."""
    text = F.coalesce("text", F.lit(""))
    searched = docs.select("doc_id", text.alias("text"), *(_spans(text, k, *v).alias(k) for k, v in STRONG.items()))
    access, body = F.size("access") > 0, F.col("text")
    found = searched.select(
        "doc_id", F.concat(*STRONG).alias("strong"), _spans(body, "key", KEY, where=access).alias("keys"),
        _spans(body, "endpoint", ENDPOINT, where=access).alias("endpoints"),
        F.monotonically_increasing_id().alias("row"), F.when(access, body).alias("text"),
    )
    mixed = F.filter("keys", lambda s: F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"]).rlike("(?=.*[a-z])(?=.*[A-Z])") & ~F.exists("strong", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    saved = stage(found.select("row", "doc_id", F.array_sort("strong").alias("strong"), F.concat(mixed, "endpoints").alias("weak")), new_job_folder(docs.sparkSession, "secrets"))

    strong = saved.select("row", F.inline("strong"))
    weak = saved.select("row", F.inline("weak"))
    access_ids = strong.where(F.col("kind") == KINDS.index("access"))
    keys = _near(weak.where(F.col("kind") == KINDS.index("key")), access_ids)
    secrets = strong.where(F.col("kind") != KINDS.index("access")).unionByName(keys)
    endpoints = _near(_near(weak.where(F.col("kind") == KINDS.index("endpoint")), access_ids), secrets)
    linked = keys.unionByName(endpoints).groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    return saved.join(linked, "row", "left").select(
        "doc_id", "strong", F.array_sort(F.concat("strong", F.coalesce("linked", F.expr(f"cast(array() as {_SPANS})")))).alias("spans")
    )


def span_list(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")
