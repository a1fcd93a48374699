"""Damped link ranking (PageRank) as a loop of DataFrame rounds.

A round maps rank ``r`` to ``(1 - d)/N + d * (sum over links u->v of
r(u)/outdeg(u) + D/N)``, where ``D`` is the total rank of pages without
out-links, spread evenly so no rank is lost. Links keep their multiplicity.

Pages are numbered once, so that rounds move numbers and no names. The link
table is hash-partitioned by source once and checkpointed with that
partitioning; the per-round state is partitioned the same way. Only the
contributions (combined per target before the shuffle) move each round. Each
round's state is checkpointed to cut lineage; only scalars (the change between
rounds) reach the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.operators.skew import salted_join
from quern.workspace import new_job_folder, shared_root, stage

#: Links that one partition holds before more partitions are made than there are cores.
LINKS_PER_PARTITION = 4_000_000
#: Rounds after which a search for the fixed point leaps ahead.
LEAPS = (8, 16, 24)


@dataclass
class LinkGraph:
    """Links (src, dst) between numbered nodes with multiplicity, and every node with its out-degree."""

    edges: DataFrame
    nodes: DataFrame  # id, node, deg (0 for pages without out-links)
    n: int
    partitions: int


@dataclass
class RankResult:
    """Final ranks (node, rank), the number of rounds run and each round's change."""

    ranks: DataFrame
    rounds: int
    deltas: list[float] = field(default_factory=list)
    exact_deltas: list[float] = field(default_factory=list)


@contextmanager
def kept_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Tables that are cached inside keep the partitions that their last shuffle gives them, and Spark knows them.

    Adaptive plans may change them while they run, so tables checkpointed from those are shuffled again before each join.
    """
    names = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def pin(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition ``df`` by ``key`` and checkpoint it to the shared folder.

    The checkpoint keeps the partitioning, so joins on ``key`` against other
    tables partitioned the same way need no shuffle. The rows are cached only
    while the checkpoint is written, so the plan is computed once.
    """
    with kept_partitions(df.sparkSession, partitions):
        cached = df.repartition(partitions, key).persist(StorageLevel.MEMORY_AND_DISK)
        pinned = cached.checkpoint(eager=True)
    cached.unpersist()
    return pinned


def link_graph(
    adjacency: DataFrame, partitions: int | None = None, extra_nodes: DataFrame | None = None
) -> LinkGraph:
    """Build the graph from (node, neighbors) rows: nodes are all pages and all targets.

    The links, the state and the gathered ranks all share one partitioning. By
    default it has no more partitions than the links need, at most
    ``spark.sql.shuffle.partitions``: contributions to a page are combined
    within a partition, so fewer of them move. ``extra_nodes`` (a ``node`` column) adds
    pages that have no line of their own.
    """
    spark = adjacency.sparkSession
    shared_root(spark)
    folder = new_job_folder(spark, "link-graph")
    links = adjacency.select(F.col("node").alias("src"), F.explode("neighbors").alias("dst"))
    # Each page with the links to and from it.
    none, one = F.lit(0).alias("into"), F.lit(1).alias("into")
    names = adjacency.select("node", none, F.greatest(F.size("neighbors"), F.lit(0)).alias("deg"))
    names = names.unionByName(links.select(F.col("dst").alias("node"), one, F.lit(0).alias("deg")))
    if extra_nodes is not None:
        # Declared pages that appear on no line still take part, as pages without links.
        names = names.unionByName(extra_nodes.select("node", none, F.lit(0).alias("deg")))
    names = names.groupBy("node").agg(F.sum("into").alias("into"), F.sum("deg").alias("deg"))
    # Saved, so that everything computed from it sees the same numbers.
    names = stage(names.withColumn("id", F.monotonically_increasing_id()), f"{folder}/names")
    total = names.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("into"), F.lit(0)).alias("links")).first()
    if partitions is None:
        needed = max(spark.sparkContext.defaultParallelism, -(-total["links"] // LINKS_PER_PARTITION))
        partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), needed)
    numbered = adjacency.join(names.select("node", F.col("id").alias("src")), "node").select("src", F.explode("neighbors").alias("node"))
    targets = names.where("into > 0").select("node", F.col("id").alias("dst"))
    edges = salted_join(numbered, targets, ["node"], left_rows=names.where("into > 0").select("node", "into"))
    edges = pin(edges.select("src", "dst"), "src", partitions)
    nodes = pin(names.select("id", "node", "deg"), "id", partitions)
    return LinkGraph(edges=edges, nodes=nodes, n=total["n"], partitions=partitions)


def initial_state(graph: LinkGraph, init: float | str = 1.0, start: DataFrame | None = None) -> DataFrame:
    """Starting ranks (id, deg, rank): a constant, ``'uniform'`` (1/N), or saved ranks with a default for the rest.

    Of a page saved more than once, the highest rank counts.
    """
    base = F.lit(1.0 / graph.n) if init == "uniform" else F.lit(float(init))
    if start is None:
        return graph.nodes.select("id", "deg", base.alias("rank"))
    saved = start.groupBy("node").agg(F.max("rank").alias("_saved"))
    return graph.nodes.join(saved, "node", "left").select(
        "id", "deg", F.coalesce("_saved", base).alias("rank")
    )


def changed_state(graph: LinkGraph, before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Two saved rounds side by side, as ``rank_step`` returns them: (id, deg, old_rank, rank)."""
    old = initial_state(graph, start=before).select("id", F.col("rank").alias("old_rank"))
    return initial_state(graph, start=after).join(old, "id").select("id", "deg", "old_rank", "rank")


def named(graph: LinkGraph, state: DataFrame) -> DataFrame:
    """The ranks of a state with the names of the pages: (id, node, rank)."""
    return graph.nodes.select("id", "node").join(state.select("id", "rank"), "id")


def dangling_mass(state: DataFrame) -> float:
    """Total rank of the pages without out-links."""
    return float(state.where(F.col("deg") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0])


def rank_step(
    graph: LinkGraph, state: DataFrame, damping: float = 0.85, dangling: float | None = None,
    num_nodes: int | None = None,
) -> DataFrame:
    """One round: (id, deg, old_rank, rank).

    ``dangling`` is the rank held by pages without out-links in ``state``; the
    loop passes the value it already computed with the previous round's change.
    ``num_nodes`` replaces the counted N in the formula (a fixed N of 4
    reproduces a four-page hand calculation on any graph).
    """
    n = num_nodes or graph.n
    if dangling is None:
        dangling = dangling_mass(state)
    # Links are streamed past a table of the shares, as sorting them in every round would spill.
    shares = state.where(F.col("deg") > 0).select(
        F.col("id").alias("src"), (F.col("rank") / F.col("deg")).alias("share")
    )
    gathered = (
        graph.edges.join(shares.hint("shuffle_hash"), "src")
        .groupBy("dst")
        .agg(F.sum("share").alias("gathered"))
    )
    new_rank = F.lit((1.0 - damping) / n) + F.lit(damping) * (
        F.coalesce(F.col("gathered"), F.lit(0.0)) + F.lit(dangling / n)
    )
    return state.join(gathered.hint("shuffle_hash"), state["id"] == gathered["dst"], "left").select(
        "id", "deg", F.col("rank").alias("old_rank"), new_rank.alias("rank")
    )


def rank_change(stepped: DataFrame, n: int, scale: int | None = 1000) -> DataFrame:
    """One row: ``delta`` (each change truncated to 1/scale, summed, over N) and ``exact_delta``."""
    diff = F.abs(F.col("rank") - F.col("old_rank"))
    truncated = F.floor(diff * scale) / F.lit(float(scale)) if scale else diff
    return stepped.agg(
        (F.sum(truncated) / F.lit(float(n))).alias("delta"),
        (F.sum(diff) / F.lit(float(n))).alias("exact_delta"),
        F.max(diff / F.abs("rank")).alias("max_relative"),
        F.coalesce(F.sum(F.when(F.col("deg") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling"),
    )


def pagerank(
    graph: LinkGraph,
    damping: float = 0.85,
    init: float | str = 1.0,
    tol: float | None = 0.001,
    scale: int | None = 1000,
    max_iter: int = 100,
    start: DataFrame | None = None,
    relative_tol: float | None = None,
    on_round: Callable[[int, DataFrame], None] | None = None,
    first_round: int = 1,
    num_nodes: int | None = None,
) -> RankResult:
    """Repeat rounds until the change drops below ``tol`` (strictly), or ``max_iter`` rounds.

    ``tol=None`` runs exactly ``max_iter`` rounds. ``relative_tol`` stops instead
    when no rank moves by more than that fraction of itself. On the way there, unless
    rounds are saved, a few rounds are followed by a leap to where the change would
    end if it shrank by ``damping`` each round, as the slowest part of it does. ``on_round(i, state)``
    is called with each round's checkpointed ranks (id, rank), to save them; tables pinned by id join them
    without a shuffle. ``num_nodes``
    overrides the counted N in the round and in the change.
    """
    n = num_nodes or graph.n
    spark = graph.nodes.sparkSession
    state = pin(initial_state(graph, init, start), "id", graph.partitions)
    dangling = dangling_mass(state)
    deltas: list[float] = []
    exact_deltas: list[float] = []
    rounds = 0
    met = tol is None and relative_tol is None
    for i in range(first_round, first_round + max_iter):
        with kept_partitions(spark, graph.partitions):
            # Partitioned by id already: the links, the state and the gathered ranks.
            stepped = rank_step(graph, state, damping, dangling, n).persist(StorageLevel.MEMORY_AND_DISK)
            change = rank_change(stepped, n, scale).first()
            rounds += 1
            near = relative_tol is None or change["max_relative"] < relative_tol
            leap = not near and on_round is None and rounds in LEAPS and rounds < max_iter
            rank, before, dangling = F.col("rank"), dangling, float(change["dangling"])
            if leap:
                rank, dangling = (rank - damping * F.col("old_rank")) / (1 - damping), (dangling - damping * before) / (1 - damping)
            state = stepped.select("id", "deg", rank.alias("rank")).checkpoint(eager=True)
            if on_round is not None:
                on_round(i, state.select("id", "rank"))
        stepped.unpersist()
        deltas.append(float(change["delta"]))
        exact_deltas.append(float(change["exact_delta"]))
        if tol is not None and change["delta"] < tol and not leap:
            met = True
            break
        if relative_tol is not None and near:
            met = True
            break
    if not met:
        warnings.warn(
            f"link ranking stopped after {max_iter} rounds without meeting the threshold",
            RuntimeWarning,
            stacklevel=2,
        )
    return RankResult(
        ranks=named(graph, state).select("node", "rank"), rounds=rounds, deltas=deltas, exact_deltas=exact_deltas
    )
