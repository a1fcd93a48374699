"""Readers for the text layouts the jobs save, back into typed rows.

Each reader takes a line table (``line_id``, ``line``) and returns the typed
rows plus a ``reason`` column (null when the line fits), like the readers in
``quern.sources.parsers``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.functions.text import after_first, before_first, split_fields, to_decimal, to_long
from quern.sources.parsers import _reason


def parse_word_counts(lines: DataFrame) -> DataFrame:
    """``word<TAB>n``; words may contain tabs, so the count follows the last tab."""
    n = to_long(F.substring_index("line", "\t", -1))
    has_tab = F.instr("line", "\t") > 0
    word = F.expr("substring(line, 1, length(line) - length(substring_index(line, '\t', -1)) - 1)")
    return lines.select(
        "line_id", "line", word.alias("word"), n.alias("n"),
        _reason((has_tab & n.isNotNull(), "not word<TAB>count")).alias("reason"),
    )


def parse_term_counts(lines: DataFrame) -> DataFrame:
    """``term_docid<TAB>tf``: the key splits at its first underscore."""
    key = before_first(F.col("line"), "\t")
    tf = to_long(after_first(F.col("line"), "\t"))
    ok = (F.instr("line", "\t") > 0) & (F.instr(key, "_") > 0) & tf.isNotNull()
    return lines.select(
        "line_id", "line",
        after_first(key, "_").alias("doc_id"),
        before_first(key, "_").alias("term"),
        tf.alias("tf"),
        _reason((ok, "not term_docid<TAB>count")).alias("reason"),
    )


def parse_doc_frequencies(lines: DataFrame) -> DataFrame:
    """``term<TAB>df``."""
    df = to_long(after_first(F.col("line"), "\t"))
    return lines.select(
        "line_id", "line", before_first(F.col("line"), "\t").alias("term"), df.alias("df"),
        _reason(((F.instr("line", "\t") > 0) & df.isNotNull(), "not term<TAB>df")).alias("reason"),
    )


def parse_mutual_counts(lines: DataFrame) -> DataFrame:
    """``a<TAB>b<TAB>mutual``."""
    f = split_fields(F.col("line"), "\t")
    mutual = to_long(F.get(f, 2))
    return lines.select(
        "line_id", "line", f.getItem(0).alias("a"), F.get(f, 1).alias("b"), mutual.alias("mutual"),
        _reason(((F.size(f) == 3) & mutual.isNotNull(), "not a<TAB>b<TAB>count")).alias("reason"),
    )


def _entries_or_reason(entries: Column, fits: Column, value: str, why: str) -> Column:
    """``entries`` with a null ``reason`` each, or a single empty one with the reason why the line does not fit.

    The line fits if ``fits`` and if all entries are ``ok`` and have a ``value``. The reason is part of the
    entries, so that a filter on it works on them and does not parse the line once more.
    """
    good = F.lit(None).cast("string")

    def judged(all_entries: Column) -> Column:
        whole = fits & F.forall(all_entries, lambda e: e["ok"] & e[value].isNotNull())
        return F.when(whole, F.transform(all_entries, lambda e: F.struct(e.alias("e"), good.alias("reason")))).otherwise(
            F.array(F.struct(F.get(F.slice(all_entries, 1, 0), F.lit(0)).alias("e"), F.lit(why).alias("reason")))
        )

    return F.transform(F.array(entries), judged)[0]


def parse_friend_lists(lines: DataFrame) -> DataFrame:
    """``user<TAB>name:n,name:n,`` into ranked rows (user, pos, candidate, mutual).

    One output row per list entry; a line that does not fit gives a single row
    with a reason.
    """
    entries = F.filter(F.split(after_first(F.col("line"), "\t"), ",", -1), lambda e: e != "")
    parsed = F.transform(
        entries,
        lambda e: F.struct(
            F.regexp_extract(e, r"^([\s\S]*):[^:]*\z", 1).alias("candidate"),
            to_long(F.substring_index(e, ":", -1)).alias("mutual"),
            (F.instr(e, ":") > 0).alias("ok"),
        ),
    )
    found = _entries_or_reason(parsed, F.instr("line", "\t") > 0, "mutual", "not user<TAB>name:count,...")
    named = lines.select("line_id", "line", before_first(F.col("line"), "\t").alias("user"))
    rows = named.select("*", F.posexplode(found).alias("at", "x"))
    return rows.select(
        "line_id", "line", "user", F.when(F.col("x.reason").isNull(), F.col("at") + 1).cast("int").alias("pos"),
        F.col("x.e.candidate").alias("candidate"), F.col("x.e.mutual").alias("mutual"), F.col("x.reason").alias("reason"),
    )


def parse_cooccurrence(lines: DataFrame) -> DataFrame:
    """``item_a:item_b<TAB>n``."""
    key = before_first(F.col("line"), "\t")
    a = to_long(before_first(key, ":"))
    b = to_long(after_first(key, ":"))
    n = to_long(after_first(F.col("line"), "\t"))
    ok = (F.instr("line", "\t") > 0) & (F.instr(key, ":") > 0) & a.isNotNull() & b.isNotNull() & n.isNotNull()
    return lines.select(
        "line_id", "line", a.alias("item_a"), b.alias("item_b"), n.alias("n"),
        _reason((ok, "not item:item<TAB>count")).alias("reason"),
    )


def parse_doc_vectors(lines: DataFrame) -> DataFrame:
    """``doc_id<TAB>term:w<TAB>...`` into (doc_id, term, weight) rows; weights may have comma grouping."""
    fields = F.filter(split_fields(F.col("line"), "\t"), lambda x: x != "")
    # The digits are cut out first, as reading a number looks at them several times.
    cut = F.transform(
        F.slice(fields, 2, 1 << 30),
        lambda e: F.struct(
            F.regexp_extract(e, r"^([\s\S]*):[^:]*\z", 1).alias("term"),
            F.replace(F.substring_index(e, ":", -1), F.lit(","), F.lit("")).alias("digits"),
            (F.instr(e, ":") > 0).alias("ok"),
        ),
    )
    parsed = F.transform(cut, lambda e: F.struct(e["term"].alias("term"), to_decimal(e["digits"]).alias("weight"), e["ok"].alias("ok")))
    doc_id = before_first(F.ltrim("line", F.lit("\t")), "\t")
    found = _entries_or_reason(parsed, doc_id != "", "weight", "not doc_id<TAB>term:weight...")
    named = lines.select("line_id", "line", F.nullif(doc_id, F.lit("")).alias("doc_id"))
    rows = named.select("*", F.explode(found).alias("x"))
    return rows.select("line_id", "line", "doc_id", F.col("x.e.term").alias("term"), F.col("x.e.weight").alias("weight"), F.col("x.reason").alias("reason"))


def parse_top_readings(lines: DataFrame) -> DataFrame:
    """``year<TAB>month<TAB>value``."""
    f = split_fields(F.col("line"), "\t")
    year = to_long(F.get(f, 0))
    month = to_long(F.get(f, 1))
    value = to_decimal(F.get(f, 2))
    ok = (F.size(f) == 3) & year.isNotNull() & month.isNotNull() & value.isNotNull()
    return lines.select(
        "line_id", "line", year.cast("int").alias("year"), month.cast("int").alias("month"), value.alias("value"),
        _reason((ok, "not year<TAB>month<TAB>value")).alias("reason"),
    )


def parse_user_vectors(lines: DataFrame) -> DataFrame:
    """``user<TAB>item:pref,item:pref`` into one row per entry (user_id, item_id, pref)."""
    user = to_long(before_first(F.col("line"), "\t"))
    entries = F.filter(F.split(after_first(F.col("line"), "\t"), ",", -1), lambda e: e != "")
    parsed = F.transform(
        entries,
        lambda e: F.struct(
            to_long(before_first(e, ":")).alias("item_id"),
            to_decimal(after_first(e, ":")).alias("pref"),
        ),
    )
    ok = (F.instr("line", "\t") > 0) & user.isNotNull() & F.forall(
        parsed, lambda p: p["item_id"].isNotNull() & p["pref"].isNotNull()
    )
    staged = lines.select("line_id", "line", user.alias("user_id"), parsed.alias("entries"),
                          _reason((ok, "not user<TAB>item:pref,...")).alias("reason"))
    good = staged.where(F.col("reason").isNull()).select(
        "line_id", "line", "user_id", F.explode("entries").alias("e"), "reason"
    ).select("line_id", "line", "user_id", "e.item_id", "e.pref", "reason")
    bad = staged.where(F.col("reason").isNotNull()).select(
        "line_id", "line", "user_id", F.lit(None).cast("bigint").alias("item_id"),
        F.lit(None).cast("double").alias("pref"), "reason",
    )
    return good.unionByName(bad)


def parse_item_ratings(lines: DataFrame) -> DataFrame:
    """``item<TAB>user:pref``."""
    item = to_long(before_first(F.col("line"), "\t"))
    rest = after_first(F.col("line"), "\t")
    user = to_long(before_first(rest, ":"))
    pref = to_decimal(after_first(rest, ":"))
    ok = (F.instr("line", "\t") > 0) & item.isNotNull() & user.isNotNull() & pref.isNotNull()
    return lines.select(
        "line_id", "line", item.alias("item_id"), user.alias("user_id"), pref.alias("pref"),
        _reason((ok, "not item<TAB>user:pref")).alias("reason"),
    )


def parse_item_scores(lines: DataFrame) -> DataFrame:
    """``user<TAB>item,score``."""
    user = to_long(before_first(F.col("line"), "\t"))
    rest = after_first(F.col("line"), "\t")
    item = to_long(before_first(rest, ","))
    score = to_decimal(after_first(rest, ","))
    ok = (F.instr("line", "\t") > 0) & user.isNotNull() & item.isNotNull() & score.isNotNull()
    return lines.select(
        "line_id", "line", user.alias("user_id"), item.alias("item_id"), score.alias("score"),
        _reason((ok, "not user<TAB>item,score")).alias("reason"),
    )
