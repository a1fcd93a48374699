"""The most similar documents of each document of a sparse matrix, by cosine.

Documents are dealt into blocks, and every block is compared with every other
in a task of its own. A task sends on only the best of each document, so no
table of pairs is ever made. Within a task, an inverted index lists the
documents of each feature. Two steps avoid reading most of it and still find
the exact result:

* Each document is first compared with the documents that carry most weight in
  its own heaviest features. The k-th best similarity found there is a floor: nothing
  below it can be in the result.
* Features are put in order, rare ones first. Two documents meet at the first
  feature that they share, and their similarity is at most the length of what
  one has from there on times that of the other. The lists are sorted by that
  length, and a document only reads them as far as the product can reach its floor.

Documents with equal scaled weights are compared as one. Groups of equal
documents with many rows are spread over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quern.operators.matrix import number_in_order
from quern.operators.ranking import near_equal_runs
from quern.operators.skew import salted_join
from quern.workspace import new_job_folder, stage

#: Heaviest features of a document, and heaviest documents of each of those, that give its floor.
SEEDS, CHAMPIONS = 6, 20
#: Entries of a block, unless more blocks are needed to keep all cores busy.
BLOCK_ENTRIES = 3_000_000
LEAST = 1e-9
#: Room for rounding in comparisons of bounds.
SLACK = 1e-8
#: Similarities that differ by no more than this part of themselves are equal.
SAME = 1e-9


def unit_vectors(matrix: DataFrame) -> DataFrame:
    """``doc_id, vector``: entries (idx, x) of Euclidean length 1, by idx; rows of one document add up.

    Documents without a weight other than 0 are left out.
    """
    entries = matrix.select("doc_id", F.explode("features").alias("f")).groupBy("doc_id", "f.idx").agg(F.sum("f.weight").alias("weight"))
    vectors = entries.where("weight <> 0").groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("idx", "weight"))).alias("vector"), F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")
    )
    return vectors.select("doc_id", F.transform("vector", lambda e: F.struct(e["idx"].alias("idx"), (e["weight"] / F.col("length")).alias("x"))).alias("vector"))


def vector_key(vector: Column | str) -> Column:
    """A 128-bit key that equal vectors share."""
    return F.md5(F.to_json(vector))


def _sizes(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


class _Rows:
    """Vectors of one block: ``ids``, and the entries ``idx, x`` of row ``i`` from ``ends[i]`` to ``ends[i + 1]``."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        self.ids = table["id"].to_numpy()
        self.ends = np.concatenate([[0], np.cumsum(pc.list_value_length(table["idx"]).to_numpy())]).astype(np.int64)
        self.idx, self.x = (pc.list_flatten(table[name]).to_numpy() for name in ("idx", "x"))

    def only(self, kept: np.ndarray) -> None:
        """Drop the other entries."""
        self.ends = np.concatenate([[0], np.cumsum(kept)])[self.ends]
        self.idx, self.x = self.idx[kept], self.x[kept]

    def row(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.ids)), np.diff(self.ends))

    def onwards(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entries of each row by ``place``, and the length of what the row has from each of them on, or slightly more."""
        row = self.row()
        order = np.lexsort((place, row))
        square = self.x[order] ** 2
        sums = np.concatenate([[0.0], np.cumsum(square)])
        rounding = np.finfo(float).eps * (len(self.ids) + 1) * np.diff(self.ends)
        return order, np.sqrt(np.maximum(sums[self.ends[1:]][row] - sums[:-1], square) + rounding[row])


class _Index:
    """Documents by feature. Features are numbered, rare ones first."""

    def __init__(self, rows: _Rows):
        self.rows = rows
        self.features, at, n = np.unique(rows.idx, return_inverse=True, return_counts=True)
        self.place = np.empty(len(n), np.int64)
        self.place[np.argsort(n, kind="stable")] = np.arange(len(n))
        self.feature = self.place[at]
        self.starts = np.concatenate([[0], np.cumsum(np.sort(n))])
        self.weights = np.zeros(len(n))
        self.seen = np.zeros(len(rows.ids), np.int64)
        row = rows.row()
        self.heaviest = row[np.lexsort((-np.abs(rows.x), self.feature))]
        order, rest = rows.onwards(self.feature)
        by_rest = np.lexsort((-rest, self.feature[order]))
        self.longest, self.rest = row[order][by_rest], -rest[by_rest]

    def similarities(self, lists: list[np.ndarray], own: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct rows in ``lists`` but for the document ``own``, and their products with ``weights``.

        Products are added up in the order of ``idx``, so that both directions give the same.
        """
        found = np.concatenate(lists)
        at = np.arange(len(found))
        self.seen[found] = at
        found = found[(self.seen[found] == at) & (self.rows.ids[found] != own)]
        first = self.rows.ends[found]
        n = self.rows.ends[found + 1] - first
        ends = np.cumsum(n)
        entry = np.arange(ends[-1] if len(n) else 0) + np.repeat(first - ends + n, n)
        sums = np.bincount(np.repeat(np.arange(len(n)), n), self.weights[self.feature[entry]] * self.rows.x[entry], len(n))
        return found, np.minimum(sums, 1.0)

    def best(self, own: int, feature: np.ndarray, x: np.ndarray, rest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and similarities of the ``k`` best documents for one with these entries, by ``feature``, and of those about as good."""
        self.weights[feature] = x
        heavy = feature[np.argsort(-np.abs(x), kind="stable")[:SEEDS]]
        _, some = self.similarities([self.heaviest[self.starts[f] : min(self.starts[f] + CHAMPIONS, self.starts[f + 1])] for f in heavy], own)
        needed = max(LEAST, np.partition(some, -k)[-k] if len(some) >= k else 0.0) * (1 - SLACK)
        lists = []
        for f, length in zip(feature.tolist(), rest.tolist(), strict=True):
            start, end = self.starts[f], self.starts[f + 1]
            lists.append(self.longest[start : start + np.searchsorted(self.rest[start:end], -needed / length * (1 - SLACK), "right")])
        found, similarity = self.similarities(lists, own)
        self.weights[feature] = 0.0
        good = similarity > max(LEAST, needed)
        return _best(self.rows.ids[found[good]], similarity[good], k)


def _best(ids: np.ndarray, similarity: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best, and those as good as the last but for rounding; of many equal ones, only the first ``k`` ids and both ends."""
    if len(ids) <= k:
        return ids, similarity
    last = np.partition(similarity, -k)[-k]
    better = similarity > last * (1 + SLACK)
    equal = np.flatnonzero((similarity >= last * (1 - SLACK)) & ~better)
    values = similarity[equal]
    if len(equal) > k + 2 and values.max() - values.min() <= values.max() * SAME:
        equal = equal[np.unique(np.concatenate([np.argpartition(ids[equal], k)[:k], [values.argmin(), values.argmax()]]))]
    kept = np.concatenate([np.flatnonzero(better), equal])
    return ids[kept], similarity[kept]


def _best_of_blocks(vectors: DataFrame, k: int) -> DataFrame:
    """``id, other, similarity``: for each of the ``vectors`` (id, idx, x), its best ones of each block."""
    entries = vectors.agg(F.coalesce(F.sum(F.size("idx")), F.lit(0))).first()[0]
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(math.sqrt(4 * cores)), -(-entries // BLOCK_ENTRIES))

    def compare(asking: pa.Table, listed: pa.Table) -> pa.Table:
        index, rows = _Index(_Rows(listed)), _Rows(asking)
        at = np.minimum(np.searchsorted(index.features, rows.idx), max(len(index.features) - 1, 0))
        known = index.features[at] == rows.idx if len(index.features) else np.zeros(len(at), bool)
        rows.only(known)
        feature = index.place[at[known]]
        order, rest = rows.onwards(feature)
        feature, x = feature[order], rows.x[order]
        ids, others, similarities = [np.empty(0, np.int32)], [np.empty(0, np.int32)], [np.empty(0)]
        for own, start, end in zip(rows.ids.tolist(), rows.ends[:-1].tolist(), rows.ends[1:].tolist(), strict=True):
            if start < end:
                other, similarity = index.best(own, feature[start:end], x[start:end], rest[start:end], k)
                ids.append(np.full(len(other), own, np.int32))
                others.append(other)
                similarities.append(similarity)
        return pa.table({"id": np.concatenate(ids), "other": np.concatenate(others), "similarity": np.concatenate(similarities)})

    block, every = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asking = vectors.select("*", block.alias("mine"), every.alias("theirs")).repartition(blocks * blocks, "mine", "theirs")
    listed = vectors.select("*", block.alias("theirs"), every.alias("mine")).repartition(blocks * blocks, "mine", "theirs")
    pairs = asking.groupBy("mine", "theirs").cogroup(listed.groupBy("mine", "theirs"))
    return pairs.applyInArrow(compare, "id int, other int, similarity double")


def related_documents(matrix: DataFrame, k: int = 10) -> DataFrame:
    """``doc_id, pos, other_id, similarity``: the ``k`` documents most similar to each one, best first.

    ``matrix`` has ``doc_id`` and ``features`` (idx, weight). Similarities within
    one part in a billion count as equal; the smaller id comes first then.
    """
    folder = new_job_folder(matrix.sparkSession, "related-documents")
    docs = stage(unit_vectors(matrix).withColumn("key", vector_key("vector")), f"{folder}/documents")
    # Numbered by their first document, so that of equally similar ones the smaller numbers come first.
    different = docs.groupBy("key").agg(F.any_value("vector").alias("vector"), F.min("doc_id").alias("first"))
    vectors = stage(number_in_order(different, [F.col("first")], "id").select("id", "key", "vector.idx", "vector.x"), f"{folder}/vectors")
    docs = stage(salted_join(docs.select("key", "doc_id"), vectors.select("key", "id"), ["key"], left_rows=_sizes(docs, "key")).drop("key"), f"{folder}/numbered")
    others = stage(_best_of_blocks(vectors.select("id", "idx", "x"), k), f"{folder}/similarities")
    best = Window.partitionBy("id").orderBy(F.desc("similarity"))
    last = F.max(F.when(F.col("r") == k, F.col("similarity"))).over(Window.partitionBy("id"))
    others = others.withColumn("r", F.row_number().over(best)).withColumn("last", F.coalesce(last, F.lit(0.0)))
    others = others.where(F.col("similarity") >= F.col("last") * (1 - SLACK)).select("id", "other", "similarity")

    # A document's list needs k ids besides its own, so k + 1 of each group of equal documents are enough.
    by_id = Window.partitionBy("id").orderBy("doc_id")
    first = docs.withColumn("r", F.row_number().over(by_id)).where(F.col("r") <= k + 1).drop("r")
    named = salted_join(others, first.select(F.col("id").alias("other"), F.col("doc_id").alias("other_id")), ["other"]).drop("other")
    named = named.unionByName(first.select("id", F.col("doc_id").alias("other_id"), F.lit(1.0).alias("similarity")))
    order = Window.partitionBy("id").orderBy("run", "other_id")
    listed = near_equal_runs(named, "similarity", ["id"]).withColumn("r", F.row_number().over(order)).where(F.col("r") <= k + 1)
    lists = listed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("r", "other_id", "similarity"))).alias("list"))
    found = salted_join(docs, lists, ["id"], left_rows=_sizes(docs, "id"))
    own = F.slice(F.filter("list", lambda e: e["other_id"] != F.col("doc_id")), 1, k)
    return found.select("doc_id", F.posexplode(own).alias("p", "e")).select("doc_id", (F.col("p") + 1).alias("pos"), "e.other_id", "e.similarity")
