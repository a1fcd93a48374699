"""Remove lines, and pieces of long lines, that repeat earlier ones of the corpus, word for word or but for one word.

Lines are compared in lower case by the words between blanks. A line goes when
an earlier line (by ``doc_id``, then place in the text) has the same words, or
when both have at least ``near_words`` words and one word inserted, deleted or
replaced turns one into the other. Lines of fewer than ``min_words`` words are
not compared: they go if the longer lines next to them, before and after, went.

A long line is cut into pieces of at least ``near_words`` words, which are
compared in its place, with each other and with lines. So a copied line may
differ in more words the longer it is, and a copied passage need not fill its
line. Pieces end where a sentence ends, or in long sentences after a long word;
both depend on the text nearby only, so copies are cut alike.

One-word edits are found by their deletion neighbourhood: each piece gives one
hashed key for the whole and one for every way to leave out a word; pieces that
are one edit apart share a key. Of two such pieces, either the first
words or the last ones are the same in both, so pieces that share neither end with any other
are left out before the keys are made. Matches are verified on the words.

Null and empty texts have no lines to remove. Of documents with equal
``doc_id`` and text, all lose the same lines. A document that loses all lines
of ``min_words`` or more is dropped; those without any to begin with stay, and so do
documents without ``doc_id``, which lose nothing. Input columns stay, but for one
named ``n_removed``, which is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.operators.skew import salted_join
from quern.workspace import new_job_folder, stage

MIN_WORDS = 3
NEAR_WORDS = 10
#: A piece ends with a sentence that ends up to so many words beyond the least; otherwise after a word of seven
#: characters or more, or after ``MOST_MORE`` words beyond the least.
SENTENCE_MORE, MOST_MORE = 10, 30


def _words(line: Column) -> Column:
    return F.split(F.btrim(F.lower(line)), r"\s+")


def _pieces(line: Column, near_words: int) -> Column:
    """The pieces of a line, which together are the line; each has ``near_words`` words at least, unless it is the only one."""
    ends = r"""[.!?]["')\]]{0,2}"""
    first = rf"\s*+(?:\S++\s++){{{near_words - 1}}}"
    enough = rf"\s++(?=(?:\S++\s++){{{near_words - 1}}}\S)"
    sentence = rf"(?:\S++(?<!{ends})\s++){{0,{SENTENCE_MORE}}}+\S++(?<={ends})(?:{enough}|[\s\S]*+)"
    long_word = rf"(?:\S{{1,6}}+\s++){{0,{MOST_MORE}}}+\S++{enough}"
    return F.regexp_extract_all(line, F.lit(rf"{first}(?:{sentence}|{long_word})|[\s\S]++"), F.lit(0))


def _ends(w: Column, near_words: int) -> Column:
    """Keys of the first and the last words, as many as two pieces one edit apart have in common at one end at least.

    The number of words doubles with the length of the piece; the shortest
    pieces of a length also have the keys of the next shorter ones.
    """

    def keys(h: Column) -> list[Column]:
        return [F.xxhash64(F.slice(w, 1, h), h, F.lit(0)), F.xxhash64(F.slice(w, F.size(w) - h + 1, h), h, F.lit(1))]

    doublings = F.length(F.bin(F.floor(F.size(w) / near_words))) - 1
    length = F.call_function("shiftleft", F.lit(near_words // 2), doublings)
    least = (doublings > 0) & (F.size(w) == F.call_function("shiftleft", F.lit(near_words), doublings))
    return F.when(least, F.array(*keys(length), *keys(F.floor(length / 2).cast("int")))).otherwise(F.array(*keys(length)))


def _lines(docs: DataFrame, min_words: int, near_words: int) -> DataFrame:
    """``line`` (hash of the words), ``at`` (document, place and piece) and, for long ones, ``ends`` of every piece that is compared."""
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "text"))
    every = lines.select("doc_id", "pos", F.posexplode(_pieces(F.col("text"), near_words)).alias("part", "text"))
    # One transform for all keys, so that words are cut once.
    keys = F.transform(F.array(_words(F.col("text"))), lambda w: F.when(F.size(w) >= min_words, F.struct(
        F.xxhash64(w).alias("line"), F.when(F.size(w) >= near_words, _ends(w, near_words)).alias("ends")
    )))[0]
    found = every.select(F.struct("doc_id", "pos", "part").alias("at"), keys.alias("k"))
    return found.where("k is not null").select("at", "k.*")


def _candidates(docs: DataFrame, pieces: DataFrame, near_words: int, folder: str) -> DataFrame:
    """``line, at, w``: the distinct pieces that share an end with another one, with their first place and their words."""
    ends = pieces.select("line", "at", F.explode("ends").alias("end"))
    by_end = ends.groupBy("end").agg(F.min("line").alias("least"), F.max("line").alias("most"), F.count(F.lit(1)).alias("c"))
    several = stage(by_end.where("least < most").select("end", "c"), f"{folder}/ends")
    found = salted_join(ends, several.select("end"), ["end"], left_rows=several).groupBy("line").agg(F.min("at").alias("at"))
    by_line = found.groupBy("at.doc_id", "at.pos").agg(F.collect_list(F.struct("at.part", "line")).alias("parts"))
    by_doc = by_line.groupBy("doc_id").agg(F.collect_list(F.struct("pos", "parts")).alias("wanted"))
    lines = docs.select("doc_id", "text").join(by_doc, "doc_id").select("doc_id", F.split("text", "\n").alias("lines"), F.explode("wanted").alias("x"))
    cut = lines.select("doc_id", "x.*", _pieces(F.get("lines", F.col("x.pos")), near_words).alias("pieces"))
    pieces = cut.select("doc_id", "pos", "pieces", F.explode("parts").alias("p"))
    words = pieces.select("p.line", F.struct("doc_id", "pos", "p.part").alias("at"), _words(F.get("pieces", F.col("p.part"))).alias("w"))
    return words.where(F.xxhash64("w") == F.col("line"))  # documents may share a doc_id


def _without(w: Column, i: Column) -> Column:
    return F.concat(F.slice(w, 1, i), F.slice(w, i + 2, F.size(w)))


def _near_repeats(docs: DataFrame, pieces: DataFrame, near_words: int, folder: str) -> DataFrame:
    """``line``: the distinct pieces that are one word away from an earlier one."""
    lines = stage(_candidates(docs, pieces, near_words, folder), f"{folder}/candidates")
    # Pieces are short, so each variant is hashed by itself.
    variants = F.transform(F.sequence(F.lit(0), F.size("w") - 1), lambda i: F.xxhash64(_without(F.col("w"), i)))
    shorter = lines.select("line", "at", F.posexplode(variants).alias("i", "key"))
    earliest = F.min(F.struct("at", "line", "i"))

    # One word replaced: the same remainder, left by the same place.
    alike = shorter.groupBy("key", "i").agg(earliest.alias("other"), F.count(F.lit(1)).alias("c")).where("c > 1")
    alike = stage(alike.select("key", "i", F.col("other.line").alias("other"), "c"), f"{folder}/replaced")
    # Places stay behind and are compared at the end, as every variant moves in these joins.
    variants = shorter.select("line", "i", "key")
    replaced = salted_join(variants, alike.drop("c"), ["key", "i"], left_rows=alike.select("key", "i", "c"))
    pairs = replaced.where("other <> line").select("line", "i", "other", F.col("i").alias("j"))
    # One word more: the remainder of one piece is the whole of another.
    whole = lines.select(F.xxhash64("w").alias("key"), F.struct("at", "line", F.lit(-1).alias("i")).alias("short"))
    inserted = stage(shorter.groupBy("key").agg(earliest.alias("long"), F.count(F.lit(1)).alias("c")).join(whole, "key"), f"{folder}/inserted")
    shorts = inserted.select("key", F.col("short.line").alias("other"), F.col("short.i").alias("j"))
    longer = salted_join(variants, shorts, ["key"], left_rows=inserted.select("key", "c")).select("line", "i", "other", "j")
    later = inserted.where("long.at < short.at").select("short.line", "short.i", "long.line", "long.i")
    every = pairs.unionByName(longer).unionByName(later.toDF("line", "i", "other", "j"))

    def rest(w: str, i: str) -> Column:
        return F.when(F.col(i) < 0, F.col(w)).otherwise(_without(F.col(w), F.col(i)))

    others = lines.select(F.col("line").alias("other"), F.col("w").alias("v"), F.col("at").alias("before"))
    checked = every.join(lines.select("line", "w", "at"), "line").join(others, "other").where("before < at")
    return checked.where(rest("w", "i") == rest("v", "j")).select("line").distinct()


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, near_words: int = NEAR_WORDS) -> DataFrame:
    """``doc_id, removed``: what to remove from each document that has any such lines.

    ``removed`` maps the places of lines to the places of their pieces that go, all from 0.
    """
    folder = new_job_folder(docs.sparkSession, "line-dedup")
    lines = stage(_lines(docs, min_words, near_words), f"{folder}/lines")
    near = stage(_near_repeats(docs, lines.where("ends is not null"), near_words, folder), f"{folder}/near")
    groups = lines.groupBy("line").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("c"))
    several = stage(groups.where("c > 1"), f"{folder}/several")
    again = several.select("line", "first").join(near, "line", "left_anti")
    gone = again.unionByName(near.withColumn("first", F.lit(None).cast(again.schema["first"].dataType)))
    removed = salted_join(lines.select("line", "at"), gone, ["line"], left_rows=several.select("line", "c")).where(~F.col("at").eqNullSafe(F.col("first")))
    by_line = removed.groupBy("at.doc_id", "at.pos").agg(F.collect_set("at.part").alias("parts"))
    return by_line.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("pos", "parts"))).alias("removed"))


def _without_stranded(lines: Column, min_words: int) -> Column:
    """``lines``, null where removed, without the blank and short ones between removed lines or between one and an end of the text."""
    kinds = F.transform(lines, lambda x: F.when(x.isNull(), "-").when(x.rlike(r"\S") & (F.size(_words(x)) >= min_words), "L").otherwise("s"))
    # A match starts where the text or the last match does, or after a removed line.
    left = F.regexp_replace(F.array_join(kinds, ""), r"(?:\G|(?<=-))s(?=s*+(?!L))", "-")
    return F.zip_with(lines, F.regexp_extract_all(left, F.lit("."), F.lit(0)), lambda x, kind: F.when(kind != "-", x))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, near_words: int = NEAR_WORDS) -> DataFrame:
    """The documents with their remaining lines as ``text``, and ``n_removed``, the lines that went or lost pieces."""
    removed = repeated_lines(docs.select("doc_id", "text"), min_words, near_words)
    kept = [c for c in docs.columns if c != "n_removed"]
    packed = docs.select("doc_id", F.struct(*kept).alias("doc"))  # keeps names of input columns apart

    def rest(line: Column, parts: Column) -> Column:
        """What stays of a line; null if nothing does."""
        pieces = F.filter(_pieces(line, near_words), lambda _, k: ~F.array_contains(parts, k))
        return F.when(parts.isNull(), line).otherwise(F.nullif(F.rtrim(F.array_join(pieces, "")), F.lit("")))

    def changed(before: Column, after: Column) -> Column:
        return before.rlike(r"\S") & ~before.eqNullSafe(after)

    lines, any_gone = F.split("doc.text", "\n"), F.col("removed").isNotNull()
    joined = packed.join(removed, "doc_id", "left")
    cut = joined.withColumn("rest", F.when(any_gone, F.transform(lines, lambda line, i: rest(line, F.try_element_at("removed", i)))))
    cut = cut.withColumn("rest", F.when(any_gone, _without_stranded(F.col("rest"), min_words)))
    n_removed = F.when(any_gone, F.size(F.filter(F.zip_with(lines, "rest", changed), lambda x: x))).otherwise(0)
    # array_join leaves out nulls.
    text = F.when(any_gone, F.array_join("rest", "\n")).otherwise(F.col("doc.text"))
    left = cut.select("doc", n_removed.alias("n_removed"), text.alias("text")).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.select(*(F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in kept), "n_removed")
