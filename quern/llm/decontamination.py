"""Find benchmark passages in training documents, and cut them or drop the documents.

Texts are compared by words: A-Z is lower-cased, and a word is a run of digits,
letters and characters beyond ASCII. A benchmark item gives a window for each
ten consecutive words; an item with fewer words is one window. The set of all
windows goes to every task, and each document's windows are looked up in it.
For a large benchmark the set holds 64-bit hashes, and hits are verified on the
words.

Null or empty texts have no words and match nothing. Repeated items count once
per ``item_id``; items with a null id still mark words but are not listed.
Rows of documents may repeat. Input columns stay, but for those named like a
result, which are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.workspace import new_job_folder, stage

WINDOW = 10
#: Windows that go to every task as words (about 10 MB); of more, only hashes do.
MOST_IN_SET = 50_000
#: Hashes that go to every task (about 100 MB with their table); more are joined by shuffle.
MOST_HASHES = 4_000_000
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HITS = "array<struct<at:int,size:int,gram:string>>"


def words(text: str) -> Column:
    """The words of a text column; null and wordless texts give an empty array."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), WORD_BREAKS + "+"), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, gram, size``: the distinct windows of each item, words joined by blanks."""
    items = benchmark.select("item_id", words("text").alias("w")).where(F.size("w") > 0).withColumn("size", F.least(F.size("w"), F.lit(window)))
    grams = F.transform(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1), lambda i: F.array_join(F.slice("w", i, F.col("size")), " "))
    return items.select("item_id", F.explode(grams).alias("gram"), "size").distinct()


def _none(kind: str) -> Column:
    return F.expr(f"cast(array() as {kind})")


def _places(w: Column, size: int) -> Column:
    """The first word, from 1, of every window of ``size`` words."""
    return F.when(F.size(w) >= size, F.sequence(F.lit(1), F.size(w) - size + 1)).otherwise(_none("array<int>"))


def _hits(w: Column, size: int, grams: list[str]) -> Column:
    """The windows of ``size`` words that are among ``grams``."""

    def gram(i: Column) -> Column:
        return F.array_join(F.slice(w, i, size), " ")

    places = F.filter(_places(w, size), lambda i: gram(i).isin(grams))
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.lit(size).alias("size"), gram(i).alias("gram")))


def _find_by_hash(docs: DataFrame, windows: DataFrame, sizes: list[int], most_hashes: int) -> DataFrame:
    """``_row, hits`` of the rows of ``docs`` (``_row, text``) that hold any of the windows."""
    grams = windows.select("gram").distinct()
    # A gram's words are hashed one after the other, as those of a text are.
    hashes = grams.select(F.xxhash64(F.split("gram", " ")).alias("hash")).distinct()
    if hashes.count() <= most_hashes:
        hashes = F.broadcast(hashes)

    def of_size(w: Column, n: int) -> Column:
        return F.transform(_places(w, n), lambda i: F.struct(i.alias("at"), F.lit(n).alias("size"), F.xxhash64(F.slice(w, i, n)).alias("hash")))

    def hashed(w: Column) -> Column:
        return F.concat(*(of_size(w, n) for n in sizes))

    every = docs.select("_row", F.explode(F.transform(F.array(words("text")), hashed)[0]).alias("x")).select("_row", "x.*")
    likely = every.join(hashes, "hash", "left_semi").groupBy("_row").agg(F.collect_list(F.struct("at", "size")).alias("places"))

    def with_words(w: Column) -> Column:
        return F.transform("places", lambda p: F.struct(p["at"].alias("at"), p["size"].alias("size"), F.array_join(F.slice(w, p["at"], p["size"]), " ").alias("gram")))

    hits = docs.join(likely, "_row").select("_row", F.explode(F.transform(F.array(words("text")), with_words)[0]).alias("hit"))
    found = hits.join(grams, F.col("hit.gram") == F.col("gram"), "left_semi")
    return found.groupBy("_row").agg(F.sort_array(F.collect_list("hit")).alias("hits"))  # no longer than the text


def find_windows(docs: DataFrame, windows: DataFrame, most_in_set: int = MOST_IN_SET, most_hashes: int = MOST_HASHES) -> DataFrame:
    """Add ``n_words`` and ``hits``: every benchmark window in each text (``at``: its first word, from 1)."""
    kept = [c for c in docs.columns if c not in ("n_words", "hits")]
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())  # WINDOW values at most
    grams = [r[0] for r in windows.select("gram").distinct().limit(most_in_set + 1).collect()]

    if len(grams) <= most_in_set:
        # The lambda binds the words: a filter on the result then splits a text once, not once a window.
        search = F.transform(F.array(words("text")), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"), F.concat(_none(_HITS), *(_hits(w, n, grams) for n in sizes)).alias("hits")
        ))[0]
        return docs.select(*kept, search.alias("_found")).select(*kept, "_found.n_words", "_found.hits")
    folder = new_job_folder(docs.sparkSession, "decontamination")
    saved = stage(docs.select(*kept, F.monotonically_increasing_id().alias("_row")), f"{folder}/rows")
    by_row = _find_by_hash(saved.select("_row", "text"), stage(windows, f"{folder}/windows"), sizes, most_hashes)
    return saved.join(by_row, "_row", "left").select(
        *kept, F.size(words("text")).cast("bigint").alias("n_words"), F.coalesce("hits", _none(_HITS)).alias("hits")
    )


def hit_words() -> Column:
    """The places of all words inside any hit, from 1."""
    return F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1))))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_in_set: int = MOST_IN_SET) -> DataFrame:
    """One row per ``doc_id``: ``n_words, n_hit`` (words inside hits) and ``items`` (sorted ids of the items found).

    Rows with equal ``doc_id`` give one row with their largest counts and all their items.
    """
    windows = benchmark_windows(benchmark, window)
    found = find_windows(docs.select("doc_id", "text"), windows, most_in_set).select(
        "doc_id", "n_words", F.size(hit_words()).cast("bigint").alias("n_hit"), F.explode_outer(F.array_distinct("hits.gram")).alias("gram")
    )
    items = windows.groupBy("gram").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    # Documents without hits get a key each that no gram has, so that they are not all sent to one task.
    keyed = found.withColumn("gram", F.coalesce("gram", F.concat(F.lit(" "), F.xxhash64("doc_id", "n_words").cast("string"))))
    return keyed.join(items, "gram", "left").groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.max("n_hit").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_in_set: int = MOST_IN_SET) -> DataFrame:
    """The documents without any benchmark window."""
    found = find_windows(docs.withColumn("_kept", F.struct(*docs.columns)), benchmark_windows(benchmark, window), most_in_set)
    return found.where(F.size("hits") == 0).select("_kept.*")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_in_set: int = MOST_IN_SET) -> DataFrame:
    """All documents; words inside hits are cut from the text, each with what follows it up to the next word."""
    found = find_windows(docs.withColumn("_kept", F.struct(*docs.columns)), benchmark_windows(benchmark, window), most_in_set)
    gap = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    pieces = F.regexp_extract_all("text", F.lit(gap.replace("[", "[^", 1) + "+" + gap + "*"), F.lit(0))
    left = F.filter(pieces, lambda _, i: ~F.array_contains(F.col("_cut"), i + 1))
    text = F.when(F.size("hits") == 0, F.col("text")).otherwise(F.concat(F.regexp_extract("text", f"^{gap}*", 0), F.array_join(left, "")))
    return found.withColumn("_cut", hit_words()).withColumn("_text", text).select(
        *(F.col("_text").alias(c) if c == "text" else F.col("_kept")[c].alias(c) for c in docs.columns)
    )
