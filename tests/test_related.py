"""Similar documents, clusters and hidden items against brute force; ties; reruns with other links."""

import random
from collections import defaultdict

import numpy as np
import pytest
from conftest import line_table

from quern.operators import ranking, recommend, similar
from quern.operators.clusters import cluster_documents
from quern.operators.similar import related_documents
from quern.plans import jobs


@pytest.fixture(scope="module")
def vectors():
    """Rows of a made-up matrix: common and rare features, copies, multiples, empty and zero documents."""
    pick, rows = random.Random(11), []
    for k in range(70):
        weights = {int(pick.paretovariate(0.5)) % 60: round(pick.uniform(-1, 9), 3) for _ in range(pick.randrange(1, 9))}
        rows.append((f"d{k:02}", sorted(weights.items())))
    rows += [(f"copy{k}", rows[3][1]) for k in range(15)] + [(f"twice{k}", [(i, 2 * w) for i, w in rows[4][1]]) for k in range(3)]
    return [*rows, ("none", []), ("zero", [(1, 0.0)]), ("split", [(1, 2.0)]), ("split", [(1, 1.0), (7, 4.0)]), ("alone", [(999, 1.0)])]


@pytest.fixture(scope="module")
def matrix(spark, vectors):
    return spark.createDataFrame(vectors, "doc_id string, features array<struct<idx:int,weight:double>>").repartition(3)


def scaled(vectors):
    sums = defaultdict(lambda: np.zeros(1000))
    for doc, features in vectors:
        for idx, weight in features:
            sums[doc][idx] += weight
    return {doc: x / np.linalg.norm(x) for doc, x in sums.items() if x.any()}


def test_related_documents_equal_brute_force(matrix, vectors):
    found, units = defaultdict(list), scaled(vectors)
    for r in related_documents(matrix, 10).orderBy("doc_id", "pos").collect():
        found[r["doc_id"]].append((r["other_id"], r["similarity"]))
    for doc, x in units.items():
        ranked = sorted((-round(float(x @ y), 10), other) for other, y in units.items() if other != doc and x @ y > 1e-9)[:10]
        assert [o for o, _ in found[doc]] == [o for _, o in ranked]
        assert np.allclose([s for _, s in found[doc]], [-s for s, _ in ranked])
    assert set(found) <= set(units) and related_documents(matrix.where("false")).count() == 0


def test_equally_similar_documents_are_not_saved_in_pairs(spark, monkeypatch):
    """All documents share one feature only, so every pair is equally similar."""
    docs = [(f"d{i:03}", [(0, 1.0), (i + 1, 1.0)]) for i in range(300)]
    saved, stage = [], similar.stage

    def counted(df, path):
        table = stage(df, path)
        saved.append(table.count())
        return table

    monkeypatch.setattr(similar, "stage", counted)
    found = defaultdict(list)
    for r in related_documents(spark.createDataFrame(docs, "doc_id string, features array<struct<idx:int,weight:double>>"), 3).orderBy("doc_id", "pos").collect():
        found[r["doc_id"]].append(r["other_id"])
    assert found == {doc: [other for other, _ in docs[:4] if other != doc][:3] for doc, _ in docs}
    assert max(saved) < 300 * 299 / 2


@pytest.mark.parametrize("k", [6, 200])
def test_clusters_are_whole_and_documents_near_their_centre(matrix, vectors, k):
    placed, centres = cluster_documents(matrix, k)
    found, units = {r["doc_id"]: (r["cluster"], r["distance"]) for r in placed.collect()}, scaled(vectors)
    different = {tuple(np.round(x, 12)) for x in units.values()}
    assert set(found) == set(units) and {c for c, _ in found.values()} == set(range(min(k, len(different))))
    means = {c: np.mean([units[d] for d in found if found[d][0] == c], axis=0) for c, _ in found.values()}
    assert all(abs(np.linalg.norm(units[d] - means[c]) - far) < 1e-7 for d, (c, far) in found.items())
    misplaced = sum(min(np.linalg.norm(units[d] - m) for m in means.values()) < far - 1e-7 for d, (_, far) in found.items())
    assert misplaced <= 0.01 * len(found) and len({found[f"copy{n}"] for n in range(15)}) == 1
    saved = {r["cluster"]: dict(r["features"]) for r in centres.collect()}
    assert all(abs(saved[c].get(i, 0) - m[i]) < 1e-9 for c, m in means.items() for i in range(1000))


def test_no_documents_give_no_clusters(matrix):
    placed, centres = cluster_documents(matrix.where("false"), 5)
    assert placed.count() == centres.count() == 0


def test_hidden_item_is_placed_among_unrated_ones(spark, scratch):
    pick = random.Random(2)
    rows = [(pick.randrange(12), pick.randrange(9), pick.randrange(2, 11) / 2) for _ in range(60)] + [(50, 1, 3.0), (50, 1, 4.0), (51, 77, 1.0), (51, 78, 1.0)]
    line_table(spark, [f"{u},{i},{p}" for u, i, p in rows] + ["no rating"]).write.parquet(f"{scratch}/in")
    found = {r["user_id"]: tuple(r)[1:] for r in jobs.recommender_holdout_job(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    hidden = {u: i for u, i, _ in rows if len({b for a, b, _ in rows if a == u}) > 1}
    left = [r for r in rows if hidden.get(r[0]) != r[1]]
    together = defaultdict(int)
    for u, i, _ in left:
        for v, j, _ in left:
            together[i, j] += u == v
    expected = {}
    for user, item in hidden.items():
        mine = {i for u, i, _ in left if u == user}
        scores = {j: sum(p * together[i, j] for u, i, p in left if u == user) for j in range(100) if any(together[i, j] for i in mine)}
        ranked = sorted((j for j in scores if j not in mine), key=lambda j: (-scores[j], j))
        pos = ranked.index(item) + 1 if item in ranked else None
        expected[user] = (item, pos, pos is not None and pos <= 10)
    assert found == expected


@pytest.mark.parametrize("ranges", [1, 7])
def test_values_apart_by_rounding_only_are_equal(spark, ranges):
    values = [3.0, 2.0, 2.0 * (1 - 5e-10), 2.0 * (1 - 1e-9), 2.0 * (1 - 4e-9), 0.0, 0.0, -1.0, -1.0 - 2e-9]
    table = spark.createDataFrame([(v, "g") for v in values], "value double, g string").repartition(4)
    expected = sorted(zip(values, [0, 1, 1, 1, 2, 3, 3, 4, 5], strict=True))
    assert sorted(map(tuple, ranking.near_equal_runs_overall(table, "value", ranges=ranges).select("value", "run").collect())) == expected
    assert sorted(map(tuple, ranking.near_equal_runs(table, "value", ["g"]).select("value", "run").collect())) == expected


def test_nearly_equal_scores_rank_by_item(spark):
    scores = spark.createDataFrame([(1, 9, 1.0), (1, 8, 1.0 - 5e-10), (1, 7, 1.0 - 4e-9)], "user_id int, item_id int, score double")
    ratings = spark.createDataFrame([(1, 5)], "user_id int, item_id int")
    assert [r["item_id"] for r in recommend.top_unseen(scores, ratings).orderBy("pos").collect()] == [8, 9, 7]


def test_other_links_start_the_ranking_afresh(spark, scratch):
    first, second = ["a\tb", "b\tc", "c\ta", "d\ta"], ["a\te", "b\te", "c\te", "d\te"]
    ranks = {}
    for name, lines, out in (("old", first, "used"), ("new", second, "used"), ("fresh", second, "other"), ("again", second, "used")):
        result = jobs.rank_links(line_table(spark, lines), f"{scratch}/{out}", resume=name != "again")
        ranks[name] = {r["node"]: r["rank"] for r in result.ranks.collect()}
    assert ranks["new"] == ranks["fresh"] == ranks["again"] and max(ranks["new"], key=ranks["new"].get) == "e"
    saved = [spark.read.text(f"{scratch}/{out}/rounds").groupBy("input", "round").count().collect() for out in ("used", "other")]
    assert sorted(saved[0]) == sorted(saved[1])  # nothing of the first ranking is left
