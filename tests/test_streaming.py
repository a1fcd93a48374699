"""Streaming jobs fed in several arrivals and restarted between them.

The tests split a small line table into arrival batches (by ``arrived_at``
where the table has it), feed the first part, stop, then add the rest and
restart on the same checkpoint. The final result must equal the batch job's.
"""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import same_rows
from quern.operators import recommend, text
from quern.operators.ranking import monthly_top_readings, year_bucket
from quern.plans import jobs
from quern.sources import parsers
from quern.streaming import jobs as st
from quern.streaming.changes import ChangeLog


def _arrivals(spark, table, folder, parts, order):
    """Write ``table`` as ``parts`` Parquet files in arrival order; return their folders."""
    ranked = table.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    out = []
    for p in range(1, parts + 1):
        path = f"{folder}/part{p}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _feed(spark, parts, incoming, schema, start, out, checkpoint):
    """Move arrival files into ``incoming`` one at a time, restarting the stream each time."""
    for path in parts:
        files = [f for f in spark.read.parquet(path).inputFiles()]
        for f in files:
            spark.read.parquet(f).write.mode("append").parquet(incoming)
        stream = st.read_line_stream(spark, incoming, schema)
        st.run_to_end(start(stream, out, checkpoint))


@pytest.fixture()
def posts(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/post_lines.parquet")


def test_word_count_resumes(spark, posts, scratch):
    parts = _arrivals(spark, posts, f"{scratch}/parts", 3, ["arrived_at", "line_id"])
    _feed(spark, parts, f"{scratch}/in", st.TIMED_LINE_SCHEMA, st.start_word_count, f"{scratch}/out", f"{scratch}/cp")
    got = [tuple(r) for r in st.current_word_counts(spark, f"{scratch}/out").collect()]
    want = [tuple(r) for r in text.word_count(posts.select("line_id", "file", "line")).collect()]
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_document_frequency_resumes(spark, posts, scratch):
    parts = _arrivals(spark, posts, f"{scratch}/parts", 3, ["arrived_at", "line_id"])
    _feed(spark, parts, f"{scratch}/in", st.TIMED_LINE_SCHEMA, st.start_document_frequency, f"{scratch}/out", f"{scratch}/cp")
    docs = parsers.accepted(parsers.parse_documents(posts.select("line_id", "file", "line")))
    want = [tuple(r) for r in text.document_frequency(text.term_frequency(text.segment_terms(docs))).collect()]
    got = [tuple(r) for r in st.current_document_frequency(spark, f"{scratch}/out").collect()]
    ok, msg = same_rows(got, want)
    assert ok, msg
    assert st.current_corpus_size(spark, f"{scratch}/out").first()["n"] == docs.count()


def test_monthly_top_readings_resume_with_late_lines(spark, data_root, scratch):
    readings = spark.read.parquet(f"{data_root}/sf0.001/reading_lines.parquet")
    parts = _arrivals(spark, readings, f"{scratch}/parts", 3, ["arrived_at", "line_id"])
    _feed(spark, parts, f"{scratch}/in", st.TIMED_LINE_SCHEMA, st.start_monthly_top_readings, f"{scratch}/out", f"{scratch}/cp")
    parsed = parsers.accepted(parsers.parse_readings(readings.select("line_id", "file", "line")))
    want = [tuple(r) for r in monthly_top_readings(parsed).withColumn("bucket", year_bucket(F.col("year"))).collect()]
    got = [tuple(r) for r in st.current_monthly_top_readings(spark, f"{scratch}/out").collect()]
    ok, msg = same_rows(got, want)
    assert ok, msg
    rejected = spark.read.parquet(f"{scratch}/out/rejected").count()
    assert rejected == readings.count() - parsed.count()


def test_item_cooccurrence_resumes(spark, data_root, scratch):
    ratings = spark.read.parquet(f"{data_root}/sf0.001/rating_lines.parquet")
    parts = _arrivals(spark, ratings, f"{scratch}/parts", 3, ["line_id"])
    _feed(spark, parts, f"{scratch}/in", st.LINE_SCHEMA, st.start_item_cooccurrence, f"{scratch}/out", f"{scratch}/cp")
    accepted = jobs.read_ratings(spark, f"{data_root}/sf0.001/rating_lines.parquet")
    want = [tuple(r) for r in recommend.item_cooccurrence(accepted).collect()]
    got = [tuple(r) for r in st.current_item_cooccurrence(spark, f"{scratch}/out").collect()]
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_cooccurrence_of_one_busy_user(spark, scratch):
    # Made-up ratings: user 1 has most of them, some twice and some in both parts.
    rows = [(1, i % 40) for i in range(60)] + [(2, 3), (2, 5), (3, 5)] + [(1, i) for i in range(30, 50)] + [(2, 3), (4, 1)]
    table = spark.createDataFrame([(n, "part-0", f"{u},{i},1.0") for n, (u, i) in enumerate(rows)], st.LINE_SCHEMA)
    parts = _arrivals(spark, table, f"{scratch}/parts", 2, ["line_id"])
    spread = partial(st.start_item_cooccurrence, rows_per_task=50)
    _feed(spark, parts, f"{scratch}/in", st.LINE_SCHEMA, spread, f"{scratch}/out", f"{scratch}/cp")
    want = Counter((i, j) for u, i in rows for v, j in rows if u == v)
    assert {(r["item_a"], r["item_b"]): r["n"] for r in st.current_item_cooccurrence(spark, f"{scratch}/out").collect()} == want


def test_change_log_reads_few_batches(spark, scratch):
    log = ChangeLog(f"{scratch}/log", "k string, n bigint", lambda t: t.groupBy("k").agg(F.sum("n").alias("n")), whole_every=3)
    assert log.table(spark).count() == 0
    for batch in [0, 1, 2, 2, 3, 4, 5, 5, 6]:  # batches 2 and 5 are replayed
        saved = log.save(spark.createDataFrame([("all", 1), (f"k{batch}", batch)], log.schema), batch)
        assert saved.count() == 2
        assert len(log._folders(spark, None)) <= 3
    now = dict(map(tuple, log.table(spark).collect()))
    assert now == {"all": 7} | {f"k{b}": b for b in range(7)}
    assert dict(map(tuple, log.table(spark, before=4).collect())) == {"all": 4} | {f"k{b}": b for b in range(4)}


def test_rank_job_resumes_from_saved_round(spark, data_root, scratch):
    links = f"{data_root}/sf0.001/link_lines.parquet"
    full = jobs.pagerank_job(spark, links, f"{scratch}/full")
    # A first run stopped after three rounds, then a rerun on the same folder.
    jobs.pagerank_job(spark, links, f"{scratch}/resumed", max_iter=3)
    resumed = jobs.pagerank_job(spark, links, f"{scratch}/resumed")
    assert resumed.rounds == full.rounds
    a = {r["node"]: r["rank"] for r in full.ranks.collect()}
    b = {r["node"]: r["rank"] for r in resumed.ranks.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-12 * max(1.0, abs(a[k])) for k in a)
    # The stop rule is met, so one more run changes nothing.
    again = jobs.pagerank_job(spark, links, f"{scratch}/resumed")
    assert again.rounds == full.rounds and {r["node"]: r["rank"] for r in again.ranks.collect()} == b
