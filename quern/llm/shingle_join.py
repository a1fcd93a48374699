"""Link texts whose sets of word shingles are similar, and group what is linked.

Two texts link when their sets of distinct shingles have a Jaccard similarity
of at least ``percent`` / 100. The join finds every such link's group:

1. Equal sets are one node. Each gets keys such that similar sets share one
   (``shingles.shared_keys``), and a point: the counts of its members by group.
2. Within each key, every node is compared with the key's smallest one.
   Verified links join nodes into first components.
3. Keys with the same smallest node are taken together. An R-tree over the
   points of their nodes finds those that may be similar to a node of another
   component. The members that two sets have in common are no more than the
   sum of the smaller counts, which prunes boxes of points, then pairs.
4. What is left gets its full sets. The same search yields pairs, which are
   verified on the sets; those that join two components are kept, so links
   grow with the nodes of a group and not with its pairs.

A group of thousands of copies is settled by steps 1 and 2, one row each. A
large key is dealt into tiles, and pairs of tiles go to tasks of their own.

Texts with fewer words than a shingle are one shingle; null, empty and
wordless texts link with nothing. Rows may repeat. Columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.llm.shingles import GROUPS, counts, shared_keys, shingle_set
from quern.operators.components import components
from quern.workspace import new_job_folder, stage

SHINGLE_WORDS = 4
PERCENT = 85
#: Rows of ids that may be broadcast (some 60 MB in a task's memory); beyond it they are joined by shuffle.
MOST_BROADCAST = 2_000_000
#: Rows of count vectors, and members of full sets, that a task searches at once (twice as many for a pair of tiles).
TILE = 4096
TILE_MEMBERS = 4_000_000
LEAF = 32
SETS = "struct<n:int,node:bigint,point:binary,keys:array<bigint>>"


class CountTree:
    """A packed R-tree of count vectors; boxes keep their largest counts and smallest size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points.argmax(axis=1), sizes))
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > LEAF:
            high, low = self.levels[-1]
            starts = np.arange(0, len(low), LEAF)
            self.levels.append((np.maximum.reduceat(high, starts), np.minimum.reduceat(low, starts)))

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Places of the points that may belong to a set similar to this one."""
        high, low = self.levels[-1]
        at = np.arange(len(low))
        for depth in range(len(self.levels) - 1, -1, -1):
            high, low = self.levels[depth]
            # Similar sets have percent * (size + other) <= (100 + percent) * common.
            at = at[(100 + percent) * np.minimum(high[at], point).sum(axis=1) >= percent * (size + low[at])]
            if depth:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(self.levels[depth - 1][1])]
        return self.order[at]


def shingle_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n, node, point, keys`` of every document; equal sets have equal ``node``."""

    def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            n, node, point, keys = [], [], [], []
            for text in column:
                members = shingle_set(text.as_py(), words)
                n.append(len(members))
                node.append(int(np.bitwise_xor.reduce(members * np.uint64(2 * len(members) + 1)).view(np.int64)))
                point.append(counts(members).astype("<u4").tobytes())
                keys.append(shared_keys(members, percent).view(np.int64))
            offsets = np.cumsum([0, *map(len, keys)])
            flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int32()), pa.array(node, pa.int64()), pa.array(point, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))],
                ["n", "node", "point", "keys"],
            )

    return docs.select("doc_id", F.arrow_udf(describe, SETS)("text").alias("s")).select("doc_id", "s.*")


def _small(df: DataFrame) -> DataFrame:
    """A saved table, marked for broadcast if it is small."""
    return F.broadcast(df) if df.count() <= MOST_BROADCAST else df


def _texts(nodes: DataFrame, sets: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """``node, text``: one text for each of the distinct nodes."""
    ids = stage(sets.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")), f"{folder}/ids")
    return docs.select("doc_id", "text").join(_small(ids), "doc_id").dropDuplicates(["node"]).select("node", "text")


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """The pairs ``a, b`` of nodes that are similar, checked on their texts."""

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right, strict=True):
            a, b = shingle_set(x.as_py(), words), shingle_set(y.as_py(), words)
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    pairs = stage(pairs.distinct(), f"{folder}/pairs")
    texts = stage(_texts(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), sets, docs, folder), f"{folder}/texts")
    both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    return stage(both.where(F.arrow_udf(similar, "boolean")("left", "right")).select("a", "b"), f"{folder}/links")


def _map_groups(rows: DataFrame, tiles: Column, find: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], schema: str) -> DataFrame:
    """Apply ``find`` to the rows of each key; a key of several tiles is dealt into one group per pair of tiles.

    ``find`` gets the columns of ``rows`` with the row's ``tile`` and the pair ``i, j``, and returns two columns of numbers.
    """
    names = [x.split()[0] for x in schema.split(", ")]
    dealt = rows.withColumn("tiles", tiles.cast("int")).withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        *rows.columns, "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def cuts(table: pa.Table | pa.RecordBatch) -> np.ndarray:
            changed = [np.diff(table[c].to_numpy()) != 0 for c in ("key", "i", "j")]
            return np.flatnonzero(np.logical_or.reduce(changed)) + 1

        def close(table: pa.Table) -> Iterator[pa.RecordBatch]:
            at = cuts(table)
            for a, b in zip([0, *at], [*at, len(table)], strict=True):
                x, y = find(table.slice(a, b - a))
                if len(x):
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64())], names=names)

        for batch in batches:
            if not batch.num_rows:
                continue
            # The last group may go on in the next batch: hold back its rows.
            if held and any(held[-1][c][-1] != batch[c][0] for c in ("key", "i", "j")):
                yield from close(pa.Table.from_batches(held))
                held = []
            at = cuts(batch)
            if len(at):
                yield from close(pa.Table.from_batches([*held, batch.slice(0, at[-1])]))
                held = []
            held.append(batch.slice(at[-1] if len(at) else 0))
        if held:
            yield from close(pa.Table.from_batches(held))

    return paired.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(search, schema)


def _sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The places of the rows of both tiles, which are the same if the group has only one."""
    tile = group["tile"].to_numpy()
    return np.flatnonzero(tile == group["i"][0].as_py()), np.flatnonzero(tile == group["j"][0].as_py())


def _near_nodes(rows: DataFrame, percent: int) -> DataFrame:
    """``key, node``: the nodes that, by the R-tree, may be similar to one of their key in another component.

    ``rows``: ``key, c`` (rows of the key), ``node, root, n, point``.
    """

    def find(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        mine, theirs = _sides(group)
        n, root, node = (group[c].to_numpy() for c in ("n", "root", "node"))
        near = np.zeros(len(node), bool)
        if len(theirs):
            points = np.frombuffer(b"".join(group["point"].to_pylist()), "<u4").reshape(-1, GROUPS).astype(np.int32)
            tree = CountTree(points[theirs], n[theirs])
            for k in mine:
                found = theirs[tree.search(points[k], n[k], percent)]
                found = found[root[found] != root[k]]
                near[found] = True
                near[k] |= len(found) > 0
        return group["key"].to_numpy()[near], node[near]

    return _map_groups(rows, F.ceil(F.col("c") / TILE), find, "key bigint, node bigint").distinct()


def _bridges(rows: DataFrame, percent: int) -> DataFrame:
    """``a, b``: similar nodes of each key that join all its components that similar nodes can join.

    ``rows``: ``key, size`` (members of all sets of the key), ``node, root, members`` (the packed set).
    Pairs found by the R-tree are verified on their sets. Each link joins two
    components, so that a group has fewer links than nodes.
    """

    def find(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        mine, theirs = _sides(group)
        node, root = group["node"].to_numpy(), group["root"].to_numpy().copy()
        members = [np.frombuffer(x, "<u8") for x in group["members"].to_pylist()]
        n, points = np.array([len(x) for x in members]), np.array([counts(x) for x in members], np.int32)
        links: list[tuple[int, int]] = []
        if len(theirs):
            tree = CountTree(points[theirs], n[theirs])
            for k in mine:
                found = theirs[tree.search(points[k], n[k], percent)]
                for other in found[root[found] != root[k]]:
                    if root[other] != root[k]:  # not joined by the links just found
                        common = len(np.intersect1d(members[k], members[other], assume_unique=True))
                        if 100 * common >= percent * (n[k] + n[other] - common):
                            links.append((node[k], node[other]))
                            root[root == root[other]] = root[k]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return a, b

    return _map_groups(rows, F.ceil(F.col("size") / TILE_MEMBERS), find, "a bigint, b bigint").distinct()


def similar_groups(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document; ``component_id`` is the smallest ``doc_id`` linked with it."""
    folder = new_job_folder(docs.sparkSession, "shingle-join")
    saved = stage(shingle_sets(docs, words, percent), f"{folder}/sets")
    sets = saved.where("n > 0")

    keyed = sets.select(F.explode("keys").alias("key"), "node")
    shared = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last").select("key", "first")
    shared = stage(shared, f"{folder}/shared")
    members = stage(keyed.join(_small(shared), "key").distinct(), f"{folder}/members")

    points = stage(sets.join(members.select("node").distinct(), "node").groupBy("node").agg(F.first("n").alias("n"), F.first("point").alias("point")), f"{folder}/points")
    stars = members.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    sized = stars.join(points.select(F.col("node").alias("a"), F.col("n").alias("n_a")), "a").join(points.select(F.col("node").alias("b"), F.col("n").alias("n_b")), "b")
    stars = sized.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b")
    links = _verified(stars, sets, docs, words, percent, f"{folder}/stars")
    roots = stage(components(links), f"{folder}/roots")

    # Keys with the same smallest node mostly hold the same group: searched as one, each pair comes up once.
    placed = members.select(F.col("first").alias("key"), "node").distinct().join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    split = placed.groupBy("key").agg(F.count(F.lit(1)).alias("c"), F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("key", "c")
    rows = placed.join(_small(stage(split, f"{folder}/split")), "key").join(points, "node")
    near = stage(_near_nodes(rows, percent), f"{folder}/near")
    packed_set = F.arrow_udf(lambda texts: pa.array([shingle_set(x.as_py(), words).tobytes() for x in texts], pa.binary()), "binary")
    texts = _texts(near.select("node").distinct(), sets, docs, folder)
    full = stage(texts.select("node", packed_set("text").alias("members")), f"{folder}/full")
    sizes = near.join(points, "node").groupBy("key").agg(F.sum("n").alias("size"))
    apart = near.join(sizes, "key").join(placed, ["key", "node"]).join(full, "node")
    more = stage(_bridges(apart, percent), f"{folder}/bridges")
    roots = components(links.unionByName(more)) if more.head(1) else roots

    firsts = sets.groupBy("node").agg(F.min("doc_id").alias("first")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = stage(firsts, f"{folder}/firsts")
    groups = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    by_node = stage(firsts.join(groups, "root").select("node", "component_id"), f"{folder}/groups")
    linked = sets.select("doc_id", "n", "node").join(by_node, "node").select("doc_id", "n", "component_id")
    alone = saved.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone).select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), "component_id")
