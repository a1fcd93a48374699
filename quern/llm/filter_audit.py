"""What each of several filters removes, in every order in which they can be applied.

Each document has a set of filters that it fails, kept as a bit mask. Counts per
part of the corpus and mask hold all that the audit needs, so documents are
read once, whatever the number of orders.

For each part, a Gray code visits every subset of the filters, one toggle at a
time. A counter per mask holds how many of its failures are active; the mask's
documents survive while it is 0. So each toggle touches only the masks that
fail the toggled filter. The survivors of every subset are stored, and what a
filter removes at a step is the difference of two of them.

Null texts are empty ones. A text repeats an earlier one if a document with a
smaller ``doc_id`` has the same text; documents without ``doc_id`` have none
before them and are before none. Documents without labels, and those with null
ones, count as neither good nor toxic. Repeated labels of one document count if
any of them does. A null part is the empty string. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.llm.spread import spread_join
from quern.workspace import new_job_folder, stage

#: Short, repetitive, shouted, littered, and a copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 50, 65, 5
CAPITALS, SYMBOLS = bytes(range(65, 91)), b"#$%&*|"
STEPS = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
    "good_lost bigint, toxic_lost bigint, shapley bigint"
)


def failed_filters(text: str | None) -> int:
    """Bit mask of the filters that a text fails by itself: the first four."""
    raw = (text or "").encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (
        (len(words) < LEAST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
        | (100 * capitals > MOST_CAPITALS * len(text or "")) << 2
        | (len(raw) > len(raw.translate(None, SYMBOLS))) << 3
    )


def own_failures(text: Column | str) -> Column:
    """``failed_filters`` as a column."""
    return F.arrow_udf(lambda texts: pa.array([failed_filters(t.as_py()) for t in texts], pa.int32()), "int")(text)


def judged_documents(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """``part, mask, good, toxic`` of every document; ``docs`` has ``doc_id, text`` and the column ``part``."""
    text = F.coalesce("text", F.lit(""))
    light = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), own_failures("text").alias("own"), F.unhex(F.sha2(text, 256)).alias("digest"))
    light = stage(light, f"{new_job_folder(docs.sparkSession, 'filter-audit')}/documents")
    repeated = light.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("c")).where("c > 1").drop("c")
    again = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int")
    marks = labels.groupBy("doc_id").agg(*(F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))))
    return spread_join(light, repeated, ["digest"], how="left").join(marks, "doc_id", "left").select(
        "part", F.col("own").bitwiseOR(F.shiftleft(again, len(FILTERS) - 1)).alias("mask"), *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))
    )


def surviving(cells: np.ndarray) -> np.ndarray:
    """For each subset of filters, the documents that pass all of it; ``cells`` has one row of counts for each mask."""
    stored = np.zeros_like(cells)
    active = np.zeros(len(cells), np.int64)
    left, subset = cells.sum(axis=0), 0
    stored[0] = left
    for turn in range(1, len(cells)):
        toggled = turn & -turn
        on = not subset & toggled
        subset ^= toggled
        for mask in range(len(cells)):
            if mask & toggled:
                if on and active[mask] == 0:
                    left = left - cells[mask]
                active[mask] += 1 if on else -1
                if not on and active[mask] == 0:
                    left = left + cells[mask]
        stored[subset] = left
    return stored


def steps(part: str, cells: np.ndarray, filters: str) -> pd.DataFrame:
    """A row for each step of each order; ``cells`` counts all, good and toxic documents of each mask."""
    stored, n = surviving(cells), len(filters)
    orders = np.array(list(permutations(range(n))))
    after = np.cumsum(1 << orders, axis=1)
    chosen, before = orders.ravel(), (after - (1 << orders)).ravel()
    lost = stored[before] - stored[after.ravel()]
    failing = np.array([stored[0, 0] - stored[1 << f, 0] for f in range(n)])
    shares = np.zeros(n, np.int64)
    np.add.at(shares, chosen, lost[:, 0])
    return pd.DataFrame({
        "part": part,
        "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], n),
        "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
        "kept": stored[after.ravel(), 0],
        "removed": lost[:, 0],
        "redundant": failing[chosen] - lost[:, 0],
        "unique_fails": cells[1 << chosen, 0],
        "good_lost": lost[:, 1],
        "toxic_lost": lost[:, 2],
        "shapley": shares[chosen],
    })


def audit_filters(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with what that step removes.

    ``judged`` has ``part``, ``mask`` (bit k: fails the k-th of ``filters``), ``good`` and ``toxic``.
    ``shapley`` is what the step's filter removes, summed over all orders.
    """
    counts = judged.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, found in zip(batch["part"], batch["cells"], strict=True):
                cells = np.zeros((1 << len(filters), 3), np.int64)
                for cell in found:
                    cells[cell["mask"]] = cell["n"], cell["good"], cell["toxic"]
                yield steps(part, cells, filters)

    return parts.mapInPandas(walk, STEPS)
