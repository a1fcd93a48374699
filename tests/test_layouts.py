"""Every saved text stage reads back into the rows it was written from."""

from compare import same_rows
from quern.operators import recommend
from quern.plans import jobs
from quern.sources import layouts, parsers
from quern.sources.lines import read_line_table, read_lines


def _back(spark, parse, folder, cols):
    parsed = parse(read_lines(spark, folder))
    assert parsers.rejected(parsed).count() == 0
    return [tuple(r) for r in parsers.accepted(parsed).select(*cols).collect()]


def test_recommender_stages_round_trip(spark, data_root, scratch):
    scores = jobs.recommend_items_job(spark, f"{data_root}/sf0.001/rating_lines.parquet", scratch)
    ratings = parsers.accepted(parsers.parse_ratings(read_line_table(spark, f"{data_root}/sf0.001/rating_lines.parquet")))
    cooc = recommend.item_cooccurrence(ratings)
    checks = [
        (layouts.parse_item_scores, "scores", ["user_id", "item_id", "score"], scores),
        (layouts.parse_cooccurrence, "cooccurrence", ["item_a", "item_b", "n"], cooc),
        (layouts.parse_item_ratings, "item_ratings", ["item_id", "user_id", "pref"], ratings),
        (layouts.parse_user_vectors, "user_vectors", ["user_id", "item_id", "pref"], ratings),
    ]
    for parse, folder, cols, typed in checks:
        got = _back(spark, parse, f"{scratch}/{folder}", cols)
        ok, msg = same_rows(got, [tuple(r) for r in typed.select(*cols).collect()], digits=15)
        assert ok, (folder, msg)


def test_year_buckets_round_trip(spark, data_root, scratch):
    top = jobs.monthly_top_readings_job(spark, f"{data_root}/sf0.001/reading_lines.parquet", scratch)
    got = _back(spark, layouts.parse_top_readings, f"{scratch}/buckets", ["year", "month", "value"])
    ok, msg = same_rows(got, [tuple(r) for r in top.select("year", "month", "value").collect()], digits=15)
    assert ok, msg
    for bucket in range(3):
        years = {r["year"] for r in spark.read.text(f"{scratch}/buckets/bucket={bucket}")
                 .selectExpr("cast(split(value, '\\t')[0] as int) as year").collect()}
        assert all((y - 1949) % 3 == bucket for y in years)


def test_word_counts_round_trip(spark, data_root, scratch):
    counts = jobs.word_count_job(spark, f"{data_root}/sf0.001/post_lines.parquet", scratch)
    got = _back(spark, layouts.parse_word_counts, f"{scratch}/word_counts", ["word", "n"])
    ok, msg = same_rows(got, [tuple(r) for r in counts.collect()])
    assert ok, msg


def test_saved_lists_are_parsed_once(spark):
    """Lines that do not fit give one row with the reason; the filter on it does not read the lines again."""
    checks = [
        (layouts.parse_doc_vectors, ["d\ta:1,234.5\tb:c:0\t", "d\ta:x\tb:1", "\t", "d"], [("d", "a", 1234.5), ("d", "b:c", 0.0)], ["doc_id", "term", "weight"]),
        (layouts.parse_friend_lists, ["u\ta:1,b:c:2,", "u\ta:1.5,b:1,", "u", "u\t"], [("u", "a", 1), ("u", "b:c", 2)], ["user", "candidate", "mutual"]),
    ]
    for parse, lines, rows, cols in checks:
        parsed = parse(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"))
        assert [tuple(r) for r in parsers.accepted(parsed).select(*cols).collect()] == rows
        assert [r["line_id"] for r in parsers.rejected(parsed).orderBy("line_id").collect()] == [1, 2]
        assert "Union" not in parsed._jdf.queryExecution().optimizedPlan().toString()
