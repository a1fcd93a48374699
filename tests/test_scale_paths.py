"""Skew handling, plan shape and brute-force checks of the operators without SQL."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import line_table
from quern.operators import friends, pagerank as pr, recommend, sketches, text
from quern.operators.dictionary import segment_with_dictionary
from quern.operators.matrix import number_in_order
from quern.operators.ranking import number_groups
from quern.operators.skew import hot_keys, salted_join
from quern.plans import bindings as b
from quern.plans import jobs
from quern.sources import parsers


def test_salted_join_equals_plain_join(spark):
    # One hot key holding most rows, plus a few ordinary keys and a repeated row.
    left = spark.createDataFrame(
        [(1, i % 7) for i in range(60)] + [(2, 1), (3, 2), (3, 2)], "k int, a int"
    )
    right = spark.createDataFrame([(1, 10), (1, 11), (2, 12), (4, 13)], "k int, b int")
    plain = sorted(tuple(r) for r in left.join(right, "k").collect())
    salted = sorted(tuple(r) for r in salted_join(left, right, ["k"], rows_per_task=5).select("k", "a", "b").collect())
    assert salted == plain


def test_pairs_do_not_depend_on_salting(spark, data_root):
    edges = jobs.friend_edges(spark, f"{data_root}/sf0.001/friend_lines.parquet")
    fine = sorted(tuple(r) for r in friends.mutual_friend_counts(edges, rows_per_task=3).collect())
    coarse = sorted(tuple(r) for r in friends.mutual_friend_counts(edges).collect())
    assert fine == coarse
    ratings = jobs.read_ratings(spark, f"{data_root}/sf0.001/rating_lines.parquet")
    a = sorted(tuple(r) for r in recommend.item_cooccurrence(ratings, rows_per_task=2).collect())
    c = sorted(tuple(r) for r in recommend.item_cooccurrence(ratings).collect())
    assert a == c


@pytest.mark.parametrize("products", [None, 40, 3])
def test_scores_are_added_up_where_the_lists_arrive(spark, monkeypatch, products):
    monkeypatch.setattr(recommend, "LIST_ENTRIES", 3)
    rng = np.random.default_rng(5)
    rows = [(n, int(u), int(i), float(p)) for n, (u, i, p) in enumerate(zip(rng.integers(0, 12, 70), rng.integers(0, 9, 70), rng.integers(1, 6, 70), strict=True))]
    rows += [(100 + i, 99, i, 2.0) for i in range(9)]
    ratings = spark.createDataFrame(rows, "line_id bigint, user_id bigint, item_id bigint, pref double")
    counts, prefs = np.zeros((100, 9)), np.zeros((100, 9))
    for _, u, i, p in rows:
        counts[u, i] += 1
        prefs[u, i] += p
    want = prefs @ (counts.T @ counts)
    found = recommend.item_scores(ratings, recommend.item_cooccurrence(ratings), products, placed=True)
    got = {(r["user_id"], r["item_id"]): (r["score"], r["rated"]) for r in found.collect()}
    assert got == {(u, i): (want[u, i], counts[u, i] > 0) for u, i in zip(*np.nonzero(want), strict=True)}
    # The products do not move: the scores come from the shuffle of the lists.
    if products is None:
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.index("HashAggregate") < plan.index("Generate") < plan.index("Exchange")


def test_suggestions_are_gathered_once(spark, scratch):
    # Made-up friend lists; "hub" is listed by everyone.
    line_table(spark, ["u1\ta\tb\thub", "u2\tb\ta\thub", "u3\tc\ta\thub", "u4\thub\tc"]).write.parquet(f"{scratch}/in")
    found = jobs.friend_suggestion_job(spark, f"{scratch}/in", f"{scratch}/out")
    lists = {"a": ["hub:3", "b:2", "c:1"], "b": ["a:2", "hub:2"], "c": ["hub:2", "a:1"], "hub": ["a:3", "b:2", "c:2"]}
    want = sorted((user, pos, *entry.split(":")) for user, entries in lists.items() for pos, entry in enumerate(entries, 1))
    assert sorted((r["user"], r["pos"], r["candidate"], str(r["mutual"])) for r in found.collect()) == want
    lines = {r["value"] for r in spark.read.text(f"{scratch}/out/friend_lists").collect()}
    assert lines == {f"{user}\t{','.join(entries)}," for user, entries in lists.items()}
    for saved in ("friend_lists", "mutual_counts"):
        assert all(f.endswith(".txt.gz") for f in spark.read.text(f"{scratch}/out/{saved}").inputFiles())
    ranked = friends.ranked_suggestions(spark.createDataFrame([("a", "b", 1)], "a string, b string, mutual bigint"))
    assert ranked._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_scores_are_written_compressed(spark, scratch):
    line_table(spark, ["1,10,4.0", "1,11,2", "2,10,3"]).write.parquet(f"{scratch}/ratings")
    scores = jobs.recommend_items_job(spark, f"{scratch}/ratings", f"{scratch}/out")
    want = {f"{r['user_id']}\t{r['item_id']},{r['score']}" for r in scores.collect()}
    lines = spark.read.text(f"{scratch}/out/scores")
    assert {r["value"] for r in lines.collect()} == want and len(want) == 4
    assert all(f.endswith(".txt.gz") for f in lines.inputFiles())


def test_saved_rounds_are_compressed_and_taken_up(spark, scratch):
    links = line_table(spark, ["a\tb", "b\tc", "c\ta", "d\ta"])
    first, again = (sorted(map(tuple, jobs.rank_links(links, f"{scratch}/out", max_iter=2).ranks.collect())) for _ in range(2))
    assert first == again
    assert all(f.endswith(".txt.gz") for f in spark.read.text(f"{scratch}/out/rounds").inputFiles())


def test_cooccurrence_is_symmetric_and_matches_pairs(spark, data_root):
    ratings = jobs.read_ratings(spark, f"{data_root}/sf0.001/rating_lines.parquet")
    cooc = recommend.item_cooccurrence(ratings)
    mirrored = cooc.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "n")
    assert cooc.exceptAll(mirrored).count() == 0
    counted = recommend.item_pairs(ratings).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n"))
    assert cooc.exceptAll(counted).count() == 0 and counted.exceptAll(cooc).count() == 0


def test_plans_have_no_python_udf_or_cartesian_product(spark, data_root):
    d = f"{data_root}/sf0.001"
    for query in (b.tfidf_ln, b.friend_suggestions_top_k, b.recommend_top_unseen, b.nonempty_word_counts):
        plan = query(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_top_k_uses_group_limit(spark, data_root):
    plan = b.friend_suggestions_top_k(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_number_in_order_is_dense(spark):
    df = spark.createDataFrame([(i * 37 % 101, f"t{i}") for i in range(101)], "k int, t string")
    numbered = number_in_order(df, [F.col("k")], ranges=4).orderBy("k").collect()
    assert [r["idx"] for r in numbered] == list(range(101))


def _numpy_ranks(edges, nodes, rounds, init):
    index = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(index)
    deg = np.zeros(n)
    for s, _ in edges:
        deg[index[s]] += 1
    r = np.full(n, init if init != "uniform" else 1.0 / n)
    for _ in range(rounds):
        new = np.zeros(n)
        for s, t in edges:
            new[index[t]] += r[index[s]] / deg[index[s]]
        dangling = r[deg == 0].sum()
        r = 0.15 / n + 0.85 * (new + dangling / n)
    return {k: r[i] for k, i in index.items()}


def test_pagerank_matches_brute_force(spark, data_root):
    adjacency = jobs.link_adjacency(spark, f"{data_root}/sf0.001/link_lines.parquet").select("node", "neighbors")
    rows = adjacency.collect()
    edges = [(r["node"], t) for r in rows for t in r["neighbors"]]
    nodes = {r["node"] for r in rows} | {t for _, t in edges}
    want = _numpy_ranks(edges, nodes, 20, 1.0)
    got = {r["node"]: r["rank"] for r in pr.pagerank(pr.link_graph(adjacency), tol=None, max_iter=20).ranks.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)


def test_rounds_move_contributions_only(spark):
    adjacency = spark.createDataFrame([(f"p{i}", [f"p{i * 7 % 50}", f"p{i + 1}"]) for i in range(50)], "node string, neighbors array<string>")
    graph = pr.link_graph(adjacency, partitions=3)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        state = pr.pagerank(graph, tol=None, max_iter=1).ranks
        with pr.kept_partitions(spark, graph.partitions):
            step = pr.rank_step(graph, pr.initial_state(graph), dangling=0.0)
            plan = step._jdf.queryExecution().executedPlan().toString()
            step.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert state.count() == graph.n == 51
    assert plan.count("Exchange") == 1 and "string" not in dict(graph.edges.dtypes).values()
    assert "Sort" not in plan


def test_saving_a_round_takes_one_job(spark, scratch):
    line_table(spark, ["a\tb\tc", "b\ta", "d"]).write.parquet(f"{scratch}/in")
    sc, counts = spark.sparkContext, []
    for rounds in (2, 3):
        sc.setJobGroup(f"rounds-{rounds}", "")
        with pytest.warns(RuntimeWarning):
            ranked = jobs.pagerank_job(spark, f"{scratch}/in", f"{scratch}/out-{rounds}", max_iter=rounds)
        counts.append(len(sc.statusTracker().getJobIdsForGroup(f"rounds-{rounds}")))
    sc._jsc.clearJobGroup()
    assert ranked.ranks.count() == 4
    # A round is computed and checked, checkpointed, and saved.
    assert counts[1] - counts[0] <= 4


def test_fixed_point_takes_few_rounds(spark):
    # Two closed groups of pages: by plain rounds their shares come into balance slowly.
    lists = [(f"a{i}", [f"a{(i + k) % 9}" for k in (1, 2, 4)]) for i in range(9)] + [(f"b{i}", [f"b{(i + k) % 5}" for k in (1, 2, 3)]) for i in range(5)]
    lists += [(f"c{i}", ["a0", "a3"]) for i in range(4)]
    adjacency = spark.createDataFrame(lists, "node string, neighbors array<string>")
    found = pr.pagerank(pr.link_graph(adjacency), init="uniform", tol=None, relative_tol=1e-8, max_iter=500)
    want = _numpy_ranks([(s, t) for s, targets in lists for t in targets], {s for s, _ in lists}, 300, "uniform")
    assert {r["node"]: r["rank"] for r in found.ranks.collect()} == pytest.approx(want, rel=1e-7)
    assert found.rounds < 60


def test_uniform_ranks_reach_the_fixed_point(spark, data_root):
    ranks = b.pagerank_uniform(spark, f"{data_root}/sf0.001")
    got = {r["node"]: r["rank"] for r in ranks.collect()}
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    adjacency = jobs.link_adjacency(spark, f"{data_root}/sf0.001/link_lines.parquet").select("node", "neighbors")
    rows = adjacency.collect()
    edges = [(r["node"], t) for r in rows for t in r["neighbors"]]
    nodes = {r["node"] for r in rows} | {t for _, t in edges}
    want = _numpy_ranks(edges, nodes, 300, "uniform")
    assert max(abs(got[k] - want[k]) / want[k] for k in want) < 1e-6


def _brute_cut(run, words):
    out, i = [], 0
    while i < len(run):
        best = run[i]
        for j in range(len(run), i + 1, -1):
            if run[i:j] in words:
                best = run[i:j]
                break
        out.append(best)
        i += len(best)
    return out


def test_longest_match_against_brute_force(spark):
    # Made-up dictionary and text for the test.
    words = {"中国", "中国人", "国人", "人民", "民", "民中中国"}
    rng = np.random.default_rng(1)
    runs = ["中国人民", "国人民中", "人", "中中国国人民民", ""]
    runs += ["".join(rng.choice(list("中国人民"), rng.integers(1, 12))) for _ in range(200)]
    docs = spark.createDataFrame([(i, str(i), r) for i, r in enumerate(runs)], "line_id bigint, doc_id string, text string")
    lexicon = spark.createDataFrame([(w, "word") for w in words], "term string, kind string")
    got = sorted((r["line_id"], r["term"]) for r in segment_with_dictionary(docs, lexicon).collect())
    assert got == sorted((i, t) for i, r in enumerate(runs) for t in _brute_cut(r, words))
    bare = segment_with_dictionary(docs, lexicon.limit(0))
    assert sorted((r["line_id"], r["term"]) for r in bare.collect()) == sorted((i, c) for i, r in enumerate(runs) for c in r)


def test_group_numbers_do_not_depend_on_ranges(spark):
    rows = [("hub", i % 50, i) for i in range(400)] + [("b", 1, 1), ("z", 2, 2), ("z", 3, 3)]
    df = spark.createDataFrame(rows, "k string, a int, b int")
    numbered = number_groups(df, ["k"], [F.col("a").desc(), F.col("b")], ranges=7).collect()
    for key in ("hub", "b", "z"):
        want = sorted((r for r in rows if r[0] == key), key=lambda r: (-r[1], r[2]))
        assert [tuple(r)[:3] for r in sorted((r for r in numbered if r["k"] == key), key=lambda r: r["pos"])] == want
        assert sorted(r["pos"] for r in numbered if r["k"] == key) == list(range(1, len(want) + 1))


def test_common_terms_are_spread_without_changing_weights(spark):
    tf = spark.createDataFrame([(str(i), t, 1 + i % 3) for i in range(60) for t in ("all", f"t{i % 9}")], "doc_id string, term string, tf bigint")
    df, n = text.document_frequency(tf), spark.createDataFrame([(60,)], "n bigint")
    plain = sorted(tuple(r) for r in text.tfidf_weights(tf, df, n, "ln").collect())
    assert sorted(tuple(r) for r in text.tfidf_weights(tf, df, n, "ln", rows_per_task=5).collect()) == plain
    split = hot_keys(df.select("term", F.col("df").alias("_l"), F.col("df").alias("_p")), ["term"], 5).where("term = 'all'").first()
    assert split["_splits"] == 12


def test_friend_circles(spark):
    # Made-up friend lists: a-b-c is a chain, d lists a without being listed, e stands alone.
    lists = parsers.parse_adjacency(line_table(spark, ["c\tb", "b\tc\ta\tb", "a\tb", "a\tb\tb", "d\ta", "e", "A\ta"]))
    got = {tuple(r) for r in friends.friend_circles(lists).collect()}
    assert got == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1), ("A", "A", 1)}


def test_words_rarer_than_the_summary_allows_are_refused(spark):
    words = spark.createDataFrame([("a",)], "word string")
    with pytest.raises(ValueError, match="count the words exactly"):
        sketches.frequent_words(words, min_share=0.0001)


def test_dictionary_segmentation_of_mixed_text(spark):
    # Made-up posts mixing Han text, Latin words and punctuation.
    docs = parsers.accepted(parsers.parse_documents(line_table(spark, [
        "p1\t中国人民 Hello 中国,world2", "p2\t人民人", "p3\t!!!",
    ])))
    lexicon = spark.createDataFrame([("中国人", "word"), ("人民", "word"), ("hello", "name")], "term string, kind string")
    got = sorted((r["doc_id"], r["term"]) for r in segment_with_dictionary(docs, lexicon).collect())
    assert got == sorted([
        ("p1", "中国人"), ("p1", "民"), ("p1", "hello"), ("p1", "中"), ("p1", "国"), ("p1", "world2"),
        ("p2", "人民"), ("p2", "人"),
    ])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_term_estimate_within_two_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    estimate = b.approx_distinct_terms(spark, d).first()["n_terms_est"]
    exact = b.df_count_job(spark, d).count()
    assert abs(estimate - exact) <= 0.02 * exact


def test_convergence_trace_agrees_with_rank_delta(spark, data_root):
    d = f"{data_root}/sf0.001"
    trace = b.pagerank_convergence_trace(spark, d).orderBy("round").collect()
    assert all(r["delta"] >= 0.001 for r in trace[:-1]) and trace[-1]["delta"] < 0.001
    second = b.rank_delta(spark, d).first()
    assert trace[1]["delta"] == pytest.approx(second["delta"], rel=1e-12)
    assert trace[1]["exact_delta"] == pytest.approx(second["exact_delta"], rel=1e-12)
    ranks = b.pagerank_job(spark, d).first()
    assert ranks["rounds"] == len(trace)


def test_restart_matches_brute_force(spark, data_root):
    d = f"{data_root}/sf0.001"
    parsed = parsers.parse_rank_state(spark.read.parquet(f"{d}/rank_state_lines.parquet"))
    rows = parsers.accepted(parsed).collect()
    edges = [(r["node"], t) for r in rows for t in r["neighbors"]]
    nodes = sorted({r["node"] for r in rows} | {t for _, t in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    deg = np.zeros(n)
    for s, _ in edges:
        deg[index[s]] += 1
    r = np.ones(n)
    for row in rows:
        r[index[row["node"]]] = row["rank"]
    rounds = 0
    while True:
        new = np.zeros(n)
        for s, t in edges:
            new[index[t]] += r[index[s]] / deg[index[s]]
        new = 0.15 / n + 0.85 * (new + r[deg == 0].sum() / n)
        rounds += 1
        delta = np.floor(np.abs(new - r) * 1000).sum() / (1000 * n)
        r = new
        if delta < 0.001 or rounds == 100:
            break
    got = b.pagerank_restart_job(spark, d).collect()
    assert {row["rounds"] for row in got} == {rounds}
    ranks = {row["node"]: row["rank"] for row in got}
    assert ranks.keys() == set(nodes)
    for k, i in index.items():
        assert ranks[k] == pytest.approx(r[i], rel=1e-9)


def test_dictionary_takes_the_longest_of_words_with_one_beginning(spark):
    # Made-up words: many begin alike, one is far longer than the others.
    words = ["天地", "天地人", "天地人和天地人和天地人和", "人和", "地人和天", "和天地"]
    texts = ["天地人和天地人和天地人和天", "地人和天地人", "天地天地人和", "和和天地" * 50, "天"]

    def cut(text):
        terms, at = [], 0
        while at < len(text):
            term = max((w for w in words if text.startswith(w, at)), key=len, default=text[at])
            terms.append(term)
            at += len(term)
        return terms

    docs = spark.createDataFrame([(n, str(n), t) for n, t in enumerate(texts)], "line_id bigint, doc_id string, text string")
    lexicon = spark.createDataFrame([(w,) for w in words], "term string")
    got = sorted((r["line_id"], r["term"]) for r in segment_with_dictionary(docs, lexicon).collect())
    assert got == sorted((n, term) for n, t in enumerate(texts) for term in cut(t))
