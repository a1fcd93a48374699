"""Small worked examples with hand-computed results; every input here is made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import line_table
from quern.operators import friends, pagerank as pr, recommend, text
from quern.operators.ranking import monthly_top_readings, year_bucket
from quern.sinks import text as sink
from quern.sources import parsers


def test_word_count_tokens(spark):
    lines = line_table(spark, ["a b a", "b  c ", "", "  ", "A a\tb"])
    got = {r["word"]: r["n"] for r in text.word_count(lines).collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "A": 1, "a\tb": 1, "": 2}
    nonempty = {r["word"] for r in text.word_count(lines, keep_empty=False).collect()}
    assert "" not in nonempty


def test_word_count_sum_is_token_count(spark):
    lines = line_table(spark, [" x", "x  y", "y   ", "   ", "", "z"])
    counts = text.word_count(lines).agg(F.sum("n")).first()[0]
    # " x" -> 2, "x  y" -> 3, "y   " -> 1, "   " -> 0, "" -> 1, "z" -> 1
    assert counts == 8


def test_monthly_top_readings(spark):
    raw = [
        "1949-10-01 08:00:00\t31c",
        "1949-10-01 14:00:00\t37c",
        "1949-10-02 14:00:00\t37c",
        "1949-10-03 14:00:00\t33.5c",
        "1950-01-05 06:00:00\t-3.5c",
        "1948-07-01 12:00:00\t29c",
        "1950-02-30 00:00:00\t5c",
        "1950-03-01 00:00:00\t34C",
        "not a date\t10c",
    ]
    parsed = parsers.parse_readings(line_table(spark, raw))
    top = monthly_top_readings(parsers.accepted(parsed)).withColumn("bucket", year_bucket(F.col("year")))
    got = sorted(tuple(r) for r in top.collect())
    assert got == [
        (1948, 6, 1, 29.0, 2),
        (1949, 9, 1, 37.0, 0),
        (1949, 9, 2, 37.0, 0),
        (1949, 9, 3, 33.5, 0),
        (1950, 0, 1, -3.5, 1),
    ]
    rejected = sorted(r["line"] for r in parsers.rejected(parsed).collect())
    assert rejected == sorted(raw[-3:])


@pytest.mark.parametrize(
    "line, ok",
    [
        ("1957-3-7 8:05:00\t21c", True),
        (" 1957-03-07 08:05:00\t21c", False),
        ("1957-03-07 08:05:00 \t21c", False),
        ("1957-13-07 08:05:00\t21c", False),
        ("1957-03-07 24:00:00\t21c", False),
        ("1957-03-07 23:59:60\t21c", False),
        ("1957-03-07 08:05:00\t21cc", False),
        ("1957-03-07 08:05:00\t21", False),
        ("1957-03-07 08:05:00\tn/ac", False),
        ("1957-03-07 08:05:00\t 2.5e1c \t", True),
        ("1957-03-07 08:05:00\t21c\textra", True),
        ("1957-03-07 08:05:00", False),
        ("", False),
    ],
)
def test_reading_parser_edges(spark, line, ok):
    parsed = parsers.parse_readings(line_table(spark, [line]))
    assert parsers.accepted(parsed).count() == (1 if ok else 0)
    assert parsers.rejected(parsed).count() == (0 if ok else 1)


FRIEND_LINES = ["a\tb\tc", "b\ta\tc\td", "c\ta\tb\td", "d\tb\tc\te", "e\td"]


def _suggest(spark, lines):
    edges = friends.adjacency_edges(parsers.parse_adjacency(line_table(spark, lines)))
    return friends.mutual_friend_counts(edges, rows_per_task=2)


def test_friend_suggestions(spark):
    mutual = sorted(tuple(r) for r in _suggest(spark, FRIEND_LINES).collect())
    assert mutual == [("a", "d", 2), ("b", "e", 1), ("c", "e", 1)]
    ranked = friends.ranked_suggestions(_suggest(spark, FRIEND_LINES))
    from quern.plans.jobs import friend_list_lines

    lines = sorted(r["line"] for r in friend_list_lines(ranked).collect())
    assert lines == ["a\td:2,", "b\te:1,", "c\te:1,", "d\ta:2,", "e\tb:1,c:1,"]


def test_one_sided_lists(spark):
    assert sorted(tuple(r) for r in _suggest(spark, ["x\ty\tz"]).collect()) == [("y", "z", 1)]
    assert _suggest(spark, ["x\ty\tz", "z\ty"]).count() == 0
    assert _suggest(spark, ["y\tx", "z\tx"]).count() == 0


LINKS = ["A\tB\tD", "B\tC", "C\tA\tB", "D\tB\tC"]


def _graph(spark, lines):
    adjacency = parsers.parse_adjacency(line_table(spark, lines)).select("node", "neighbors")
    return pr.link_graph(adjacency)


def test_pagerank_rounds(spark):
    graph = _graph(spark, LINKS)
    one = {r["node"]: r["rank"] for r in pr.pagerank(graph, tol=None, max_iter=1).ranks.collect()}
    assert one == pytest.approx({"A": 0.4625, "B": 1.3125, "C": 1.3125, "D": 0.4625}, abs=1e-9)
    run = pr.pagerank(graph)
    assert run.rounds == 29
    final = {r["node"]: r["rank"] for r in run.ranks.collect()}
    assert final == pytest.approx({"A": 0.197344, "B": 0.333539, "C": 0.374293, "D": 0.121756}, abs=1e-6)
    assert sum(final.values()) == pytest.approx(1.026932, abs=1e-6)


def test_pagerank_uniform_and_dangling(spark):
    graph = _graph(spark, LINKS)
    run = pr.pagerank(graph, init="uniform", scale=None)
    assert run.rounds == 7
    fixed = pr.pagerank(graph, init="uniform", tol=None, relative_tol=1e-12, max_iter=400).ranks
    got = {r["node"]: r["rank"] for r in fixed.collect()}
    assert got == pytest.approx({"A": 0.192214, "B": 0.324561, "C": 0.364033, "D": 0.119191}, abs=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    dangling = pr.pagerank(_graph(spark, ["A\tB"]), init="uniform", tol=None, max_iter=1).ranks
    assert {r["node"]: r["rank"] for r in dangling.collect()} == pytest.approx({"A": 0.2875, "B": 0.7125})


TFIDF_LINES = ["d1\tred red fox", "d2\tred owl", "d3\tfox elk", "d4\tfox yak yak yak", "d5\t!!!", "no tab here"]


@pytest.mark.parametrize(
    "idf, expected",
    [
        ("floor_ln", {("d1", "red"): 1.38629, ("d2", "red"): 0.69315, ("d2", "owl"): 1.60944, ("d4", "yak"): 4.82831, ("d1", "fox"): 0.0}),
        ("ln", {("d1", "red"): 1.83258, ("d2", "red"): 0.91629, ("d1", "fox"): 0.51083, ("d4", "yak"): 4.82831}),
        ("log2", {("d1", "red"): 2.64386, ("d3", "fox"): 0.73697, ("d3", "elk"): 2.32193, ("d4", "yak"): 6.96578}),
    ],
)
def test_tfidf_variants(spark, idf, expected):
    docs = parsers.accepted(parsers.parse_documents(line_table(spark, TFIDF_LINES)))
    tf = text.term_frequency(text.segment_terms(docs))
    n = text.document_count(docs)
    assert n.first()["n"] == 5
    weights = {(r["doc_id"], r["term"]): r["weight"] for r in text.tfidf_weights(tf, text.document_frequency(tf), n, idf).collect()}
    for key, value in expected.items():
        assert weights[key] == pytest.approx(value, abs=5e-6)
    assert not any(doc == "d5" for doc, _ in weights)


def test_doc_vector_line_format(spark):
    df = spark.createDataFrame([("d1", [("fox", 0.0), ("red", 1.3862943611198906)])],
                               "doc_id string, weights array<struct<term:string,weight:double>>")
    line = df.select(sink.doc_vector_line(F.col("doc_id"), F.col("weights"))).first()[0]
    assert line == "d1\tfox:0\tred:1.38629\t"
    nums = spark.createDataFrame([(34 * math.log(1056 // 5),), (1234.5,)], "x double")
    from quern.functions.text import grouped_decimal

    assert [r[0] for r in nums.select(grouped_decimal(F.col("x"))).collect()] == ["181.96318", "1,234.5"]


RATINGS = ["1,101,5.0", "1,102,3.0", "2,101,2.0", "2\t103,4.0", "3,102,1.0", "3,101,4.0", "3,104,2.5"]


def test_recommender(spark):
    ratings = parsers.accepted(parsers.parse_ratings(line_table(spark, RATINGS)))
    cooc = recommend.item_cooccurrence(ratings, rows_per_task=1)
    got = {(r["item_a"], r["item_b"]): r["n"] for r in cooc.collect()}
    assert got[(101, 101)] == 3 and got[(101, 102)] == 2 and got[(102, 102)] == 2
    assert got[(101, 103)] == 1 and (102, 103) not in got and got[(104, 102)] == 1
    scores = {(r["user_id"], r["item_id"]): r["score"] for r in recommend.item_scores(ratings, cooc, rows_per_task=1).collect()}
    assert scores == pytest.approx({
        (1, 101): 21.0, (1, 102): 16.0, (1, 103): 5.0, (1, 104): 8.0,
        (2, 101): 10.0, (2, 102): 4.0, (2, 103): 6.0, (2, 104): 2.0,
        (3, 101): 16.5, (3, 102): 12.5, (3, 103): 4.0, (3, 104): 7.5,
    })


def test_sparse_matrix_reader(spark):
    lines = line_table(spark, ["\r", "7 0:1.50000 3:2.00000\r", "8\r", "9 7:\r", "10 x:2.0 \r"])
    parsed = parsers.parse_sparse_matrix(lines)
    good = {r["doc_id"]: [tuple(f) for f in r["features"]] for r in parsers.accepted(parsed).collect()}
    assert good == {"7": [(0, 1.5), (3, 2.0)], "8": []}
    assert sorted(r["line_id"] for r in parsers.rejected(parsed).collect()) == [4, 5]


def test_missing_lines_are_rejected_not_accepted(spark):
    lines = spark.createDataFrame([(1, "f", None), (2, "f", "d1\tok")], "line_id bigint, file string, line string")
    docs = parsers.parse_documents(lines)
    assert [r["line_id"] for r in parsers.accepted(docs).collect()] == [2]
    assert [r["line_id"] for r in parsers.rejected(docs).collect()] == [1]
    for parse in (parsers.parse_readings, parsers.parse_ratings, parsers.parse_rank_state):
        assert parsers.accepted(parse(lines.where("line_id = 1"))).count() == 0
