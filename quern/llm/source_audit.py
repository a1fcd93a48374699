"""How the words of each source differ from those of the other sources in its language.

Texts are cut at white space into chunks, which are counted per document,
without the signs and digits around their letters. Each
chunk that occurs anywhere is then split into its terms once, and the terms are
joined back to the counts. Terms are runs of letters (A-Z in lower case) and
characters beyond ASCII; a language keeps those in at least three of its
documents.

Shares are whole numbers of billionths, smoothed by one occurrence per kept
term, and a divergence is ``floor((p - q)^2 / q)``: all results are exact.

Two reports come out. ``pair`` gives for each source all others of its
language, by the divergence from them summed over all kept terms. ``term``
gives the ``top`` terms that a source uses more than its language does.

Null texts, languages and sources are empty strings. Each row is a document,
also if its text or id repeats. Sources without terms take part with counts of
0; a language without kept terms gives divergences of 0 and no terms. An empty
table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quern.workspace import new_job_folder, stage

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Fewest documents of a kept term. Chunks in fewer are traced to all their documents by the first and last one.
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
BILLION = 1_000_000_000
#: Chunks of one task that are counted together before they are passed on.
HELD_CHUNKS = 600_000
#: What may stand before and after the terms of a chunk; chunks that differ in nothing else are one.
EDGES = bytes(c for c in range(128) if not chr(c).isalpha())
CHUNKS = "lang string, source string, chunk string, n bigint, documents bigint, first bigint, last bigint"
CHUNK_NAMES = [c.split()[0] for c in CHUNKS.split(", ")]


def _chunk_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each chunk, with the smallest and largest number of those documents."""
    held: dict[tuple, dict[bytes, list[int]]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), chunks in held.items():
            if not chunks:
                continue
            columns = [pa.array(c, pa.int64()) for c in zip(*chunks.values(), strict=True)]
            group = [pa.array([x] * len(chunks), pa.string()) for x in (lang, source)]
            yield pa.RecordBatch.from_arrays([*group, pa.array(chunks, pa.binary()).cast(pa.string()), *columns], CHUNK_NAMES)
        held.clear()

    for batch in batches:
        for number, lang, source, text in zip(*(batch[c] for c in ("number", "lang", "source", "text")), strict=True):
            at, chunks = number.as_py(), held.setdefault((lang.as_py(), source.as_py()), {})
            size -= len(chunks)
            cut = [chunk.strip(EDGES) for chunk in text.as_py().lower().split()]
            for chunk, n in Counter(cut).items():
                if (seen := chunks.get(chunk)) is None:
                    chunks[chunk] = [n, 1, at, at]
                else:
                    seen[0] += n
                    seen[1] += 1
                    seen[3] = at
            size += len(chunks)
            if size > HELD_CHUNKS:
                yield from flush()
                size = 0
    yield from flush()


def chunk_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, chunk`` with its occurrences ``n``, the number of its ``documents``, and the ``first`` and ``last`` of them."""
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), "lang", "source", F.col("text").cast("binary").alias("text"))
    return numbered.mapInArrow(_chunk_counts, CHUNKS).groupBy("lang", "source", "chunk").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.min("first").alias("first"), F.max("last").alias("last")
    )


def kept_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term`` of every kept term, with its occurrences in the source, ``n``, and in the language, ``n_lang``.

    ``named`` is true in one row of each term of a language.
    """
    folder = new_job_folder(docs.sparkSession, "source-audit")
    chunks = stage(chunk_counts(docs), f"{folder}/chunks")
    split = chunks.select("chunk").distinct().select("chunk", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term"))
    # A document may hold several chunks with the same term, so documents of rare chunks are told apart by number.
    number = F.when(F.col("documents") >= LEAST_DOCUMENTS, F.array(F.lit(None).cast("bigint"))).otherwise(F.array_distinct(F.array("first", "last")))
    traced = chunks.join(split, "chunk").select("lang", "source", "term", "n", "documents", F.posexplode(number).alias("copy", "number"))
    terms = traced.groupBy("lang", "source", "term").agg(
        F.sum(F.when(F.col("copy") == 0, F.col("n")).otherwise(0)).alias("n"),
        F.greatest(F.max("documents"), F.count_distinct("number")).alias("documents"),
    )
    same = Window.partitionBy("lang", "term")
    everywhere = terms.select(
        "lang", "source", "term", "n", F.sum("n").over(same).alias("n_lang"), F.sum("documents").over(same).alias("documents"),
        (F.min("source").over(same) == F.col("source")).alias("named"),
    )
    return stage(everywhere.where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), f"{folder}/terms")


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences, in whole billionths from 1; null without terms."""
    return 1 + F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)"), F.nullif(total + terms, F.lit(0)).cast("decimal(20,0)"))


def divergence(p: Column, q: Column) -> Column:
    """How far share ``p`` is from ``q``; under 2^63 also when summed over all terms, as the shares add up to about a billion."""
    return F.call_function("div", (p - q) * (p - q), q)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the divergence of each source from each other one of its language.

    Most terms are missing from one source or both, and then have its share of no
    occurrence, ``p0`` or ``q0``. So the sum starts as if all terms were missing
    from both, and is corrected for those of either, one share at a time, and
    once more for those of both.
    """
    mine = groups.select("lang", "source", "terms", "p0")
    pairs = mine.join(mine.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0")), "lang").where("source <> item")
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "p0", "q0"))
    alike = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("c"))
    of_source = alike.join(pairs, ["lang", "source"])
    of_item = alike.select("lang", F.col("source").alias("item"), p.alias("q"), "c").join(pairs, ["lang", "item"])
    of_both = shares.join(shares.select("lang", "term", F.col("source").alias("item"), p.alias("q"), p0.alias("q0")), ["lang", "term"]).where("source <> item")
    changes = (
        (pairs, F.coalesce(F.col("terms") * divergence(p0, q0), F.lit(0))),
        (of_source, F.col("c") * (divergence(p, q0) - divergence(p0, q0))),
        (of_item, F.col("c") * (divergence(p0, q) - divergence(p0, q0))),
        (of_both, divergence(p, q) - divergence(p, q0) - divergence(p0, q) + divergence(p0, q0)),
    )
    every = [rows.select("lang", "source", "item", value.alias("value")) for rows, value in changes]
    return reduce(DataFrame.unionByName, every).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` of both reports, from documents with ``lang``, ``source`` and ``text``."""
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = kept_terms(docs)
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = terms.where("named").groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n_lang").alias("size_lang"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("size", "terms", "size_lang"))
    ).withColumn("p0", share(F.lit(0), F.col("size"), F.col("terms")))
    groups = stage(groups, f"{new_job_folder(docs.sparkSession, 'source-audit')}/groups")
    shares = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "p0", share(F.col("n"), F.col("size"), F.col("terms")).alias("p"),
        share(F.col("n_lang"), F.col("size_lang"), F.col("terms")).alias("q"),
    )
    marked = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    return _ranked(_pairs(shares.drop("q"), groups), "pair").unionByName(_ranked(marked, "term").where(F.col("rank") <= top))
