"""Ready-made runs of every job and operator over a folder of line tables.

Each function takes a session and a folder holding the Parquet line tables
(``post_lines``, ``reading_lines``, ``friend_lines``, ``link_lines``,
``rank_state_lines``, ``rating_lines``, ``matrix_lines``, ``lexicon``) and
returns a DataFrame. Jobs that write files put them in a fresh run folder
under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quern.operators import friends, pagerank as pr, recommend, sketches, text
from quern.operators.dictionary import segment_with_dictionary
from quern.operators.matrix import vocabulary
from quern.operators.ranking import monthly_top_readings, near_equal_runs_overall, top_k
from quern.plans import jobs
from quern.sinks import text as sink
from quern.sources import layouts, parsers
from quern.sources.lines import exclude_files, read_key_value, read_line_table, read_lines, union_inputs
from quern.workspace import new_job_folder, stage


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_line_table(spark, _table(data_dir, name))


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsers.accepted(parsers.parse_documents(_lines(spark, data_dir, "post_lines")))


def _tf_n(spark: SparkSession, data_dir: str):
    docs = _docs(spark, data_dir)
    # Term counts feed both the document frequencies and the weight join: save them once.
    tf = stage(text.term_frequency(text.segment_terms(docs)), f"{new_job_folder(spark, 'term_counts')}/tf")
    return tf, text.document_frequency(tf), text.document_count(docs)


def _weights(spark: SparkSession, data_dir: str, idf: str) -> DataFrame:
    tf, df, n = _tf_n(spark, data_dir)
    return text.tfidf_weights(tf, df, n, idf)


# ------------------------------------------------------------- line sources


def read_key_value_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link lines split at their first tab: (line_id, key, value)."""
    return read_key_value(_lines(spark, data_dir, "link_lines"))


def union_link_and_rank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link lines and saved rank-state lines as one input: (source, line_id, line)."""
    return union_inputs({
        "link_lines": _lines(spark, data_dir, "link_lines"),
        "rank_state_lines": _lines(spark, data_dir, "rank_state_lines"),
    })


def post_lines_without_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post lines whose source file is not a drafts file: (line_id, file, line)."""
    return exclude_files(_lines(spark, data_dir, "post_lines"), "_drafts")


# ---------------------------------------------------------------- word count


def word_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every post line, written as ``word<TAB>n``: (word, n)."""
    return jobs.word_count_job(spark, _table(data_dir, "post_lines"), new_job_folder(spark, "word_count"))


def word_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the post lines per source file: (file, word, n)."""
    return text.word_count_by_file(_lines(spark, data_dir, "post_lines"))


def nonempty_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts without the empty token: (word, n)."""
    return text.word_count(_lines(spark, data_dir, "post_lines"), keep_empty=False)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent non-empty tokens: (pos, word, n)."""
    return text.top_words(text.word_count(_lines(spark, data_dir, "post_lines"), keep_empty=False), 100)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with at least 0.1% of all non-empty tokens, from a bounded summary: (word, n_est)."""
    return sketches.frequent_words(text.split_words(_lines(spark, data_dir, "post_lines"), keep_empty=False))


# ---------------------------------------------------------- monthly top 3


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed temperature readings: (line_id, ts, value)."""
    return parsers.accepted(parsers.parse_readings(_lines(spark, data_dir, "reading_lines"))).select(
        "line_id", "ts", "value"
    )


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading lines the reader rejects: (line_id, line, reason)."""
    return parsers.rejected(parsers.parse_readings(_lines(spark, data_dir, "reading_lines")))


def monthly_top_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three readings per year and zero-based month, in three year buckets."""
    return jobs.monthly_top_readings_job(
        spark, _table(data_dir, "reading_lines"), new_job_folder(spark, "monthly_top_readings")
    ).select("year", "month", "pos", "value", "bucket")


def monthly_top_readings_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three readings per year and calendar month 1-12: (year, month, pos, value)."""
    return monthly_top_readings(read_readings(spark, data_dir), k=3, month_base=1)


def year_bucket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucket files of the monthly top readings, read back in order: (bucket, seq, line)."""
    out = new_job_folder(spark, "monthly_top_readings")
    jobs.monthly_top_readings_job(spark, _table(data_dir, "reading_lines"), out)
    written = spark.read.text(f"{out}/buckets")
    # Files were written sorted; number lines by file and position within each bucket.
    numbered = written.select(
        F.col("bucket").cast("int").alias("bucket"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_f"),
        F.monotonically_increasing_id().alias("_i"),
    )
    return numbered.select(
        "bucket",
        F.row_number().over(Window.partitionBy("bucket").orderBy("_f", "_i")).cast("int").alias("seq"),
        "line",
    )


def sorted_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings by year and month, highest first: (year, month, pos, ts, value)."""
    return jobs.sorted_readings_job(spark, _table(data_dir, "reading_lines"), new_job_folder(spark, "sorted_readings"))


def monthly_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm and cold months against the usual: (year, month, n, mean, normal, anomaly)."""
    return jobs.monthly_anomaly_job(spark, _table(data_dir, "reading_lines"), new_job_folder(spark, "monthly_anomalies"))


# ------------------------------------------------------------------ friends


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    # Saved once: the pair generation reads the edges several times.
    edges = jobs.friend_edges(spark, _table(data_dir, "friend_lines"))
    return stage(edges, f"{new_job_folder(spark, 'friend_edges')}/edges")


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend list lines as (line_id, node, neighbors)."""
    return parsers.parse_adjacency(_lines(spark, data_dir, "friend_lines"))


def direct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing friendships as order-free pairs: (a, b)."""
    return friends.direct_pairs(_edges(spark, data_dir))


def friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different names in one user's list: (via, a, b)."""
    return friends.friend_pairs(_edges(spark, data_dir))


def friend_mutual_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual friend counts of non-friends, written as text: (a, b, mutual)."""
    return jobs.friend_mutual_count_job(
        spark, _table(data_dir, "friend_lines"), new_job_folder(spark, "friend_mutual_counts")
    ).select("a", "b", "mutual")


def friend_suggestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked friend suggestions of every user: (user, pos, candidate, mutual)."""
    return jobs.friend_suggestion_job(
        spark, _table(data_dir, "friend_lines"), new_job_folder(spark, "friend_suggestions")
    )


def friend_suggestions_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten best suggestions: (user, pos, candidate, mutual)."""
    return friends.ranked_suggestions(friends.mutual_friend_counts(_edges(spark, data_dir)), k=10)


def export_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported suggestion list lines, read back from the written files: (line)."""
    out = new_job_folder(spark, "friend_suggestions")
    jobs.friend_suggestion_job(spark, _table(data_dir, "friend_lines"), out)
    return spark.read.text(f"{out}/friend_lists").select(F.col("value").alias("line"))


def read_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written suggestion lists parsed back: (user, pos, candidate, mutual)."""
    out = new_job_folder(spark, "friend_suggestions")
    jobs.friend_suggestion_job(spark, _table(data_dir, "friend_lines"), out)
    parsed = layouts.parse_friend_lists(read_lines(spark, f"{out}/friend_lists"))
    return parsers.accepted(parsed).select("user", "pos", "candidate", "mutual")


def read_mutual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written mutual counts parsed back: (a, b, mutual)."""
    out = new_job_folder(spark, "friend_mutual_counts")
    jobs.friend_mutual_count_job(spark, _table(data_dir, "friend_lines"), out)
    parsed = layouts.parse_mutual_counts(read_lines(spark, f"{out}/mutual_counts"))
    return parsers.accepted(parsed).select("a", "b", "mutual")


def friend_circles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circles of users joined by mutual friendships: (user, circle, size)."""
    return friends.friend_circles(parsers.parse_adjacency(_lines(spark, data_dir, "friend_lines")))


# ----------------------------------------------------------------- pagerank


def _graph(spark: SparkSession, data_dir: str) -> pr.LinkGraph:
    return pr.link_graph(jobs.link_adjacency(_lines(spark, data_dir, "link_lines")).select("node", "neighbors"))


def pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link ranks from 1.0 until the truncated mean change is below 0.001: (node, rank, rounds)."""
    return jobs.pagerank_job(spark, _table(data_dir, "link_lines"), new_job_folder(spark, "pagerank")).ranks


def pagerank_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page ranks before and after the newest file of links: (node, old_rank, rank)."""
    return jobs.pagerank_refresh_job(spark, _table(data_dir, "link_lines"), new_job_folder(spark, "pagerank_refresh"))


def pagerank_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link ranks resumed from the saved round in rank_state_lines: (node, rank, rounds)."""
    return jobs.pagerank_restart_job(
        spark, _table(data_dir, "rank_state_lines"), new_job_folder(spark, "pagerank_restart")
    ).ranks


def pagerank_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-point link ranks summing to one: (node, rank)."""
    result = pr.pagerank(_graph(spark, data_dir), init="uniform", tol=None, relative_tol=1e-8, max_iter=500)
    return result.ranks


def pagerank_fixed_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link ranks after exactly twenty rounds from 1.0: (node, rank)."""
    return pr.pagerank(_graph(spark, data_dir), tol=None, max_iter=20).ranks


def pagerank_one_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link ranks after one round from 1.0: (node, rank)."""
    return pr.pagerank(_graph(spark, data_dir), tol=None, max_iter=1).ranks


def rank_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated and exact mean rank change between rounds 1 and 2: (delta, exact_delta)."""
    graph = _graph(spark, data_dir)
    first = pr.pagerank(graph, tol=None, max_iter=1)
    state = pr.initial_state(graph, start=first.ranks)
    second = pr.rank_step(graph, state)
    return pr.rank_change(second, graph.n).select("delta", "exact_delta")


def pagerank_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every round of the default link-ranking run: (round, delta, exact_delta).

    Shows how fast the stop rule is met and how far the truncated change is
    from the exact one; the rows are the per-round aggregates the loop
    already computes.
    """
    result = pr.pagerank(_graph(spark, data_dir))
    rows = [(i + 1, d, e) for i, (d, e) in enumerate(zip(result.deltas, result.exact_deltas))]
    return spark.createDataFrame(rows, "round int, delta double, exact_delta double")


def read_rank_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved ranking round parsed: (line_id, node, rank, neighbors)."""
    return parsers.accepted(parsers.parse_rank_state(_lines(spark, data_dir, "rank_state_lines"))).select(
        "line_id", "node", "rank", "neighbors"
    )


def pagerank_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred highest-ranked pages of the default run: (pos, node, rank)."""
    ranks = pr.pagerank(_graph(spark, data_dir)).ranks
    ranked = top_k(near_equal_runs_overall(ranks, "rank"), [F.col("run"), F.col("node")], 100)
    return ranked.select(F.col("pos").cast("int"), "node", "rank")


# ------------------------------------------------------------------- TF-IDF


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted post lines as documents: (line_id, doc_id, text)."""
    return _docs(spark, data_dir).select("line_id", "doc_id", "text")


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post lines the document reader rejects: (line_id, line, reason)."""
    return parsers.rejected(parsers.parse_documents(_lines(spark, data_dir, "post_lines")))


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row n: the number of accepted post lines."""
    return text.document_count(_docs(spark, data_dir))


def tf_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-document term counts, written with N: (doc_id, term, tf)."""
    return jobs.tf_count_job(spark, _table(data_dir, "post_lines"), new_job_folder(spark, "tf_count"))


def df_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency of each term, from the saved term counts: (term, df)."""
    out = new_job_folder(spark, "tfidf")
    jobs.tf_count_job(spark, _table(data_dir, "post_lines"), f"{out}/tf")
    return jobs.df_count_job(spark, f"{out}/tf/term_counts", f"{out}/df")


def tfidf_weight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf * ln(N div df) per document and term, via the three saved stages: (doc_id, term, weight)."""
    return jobs.tfidf_jobs(spark, _table(data_dir, "post_lines"), new_job_folder(spark, "tfidf"))


def tfidf_ln(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf * ln(N / df): (doc_id, term, weight)."""
    return _weights(spark, data_dir, "ln")


def tfidf_log2(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf * log2(N / df): (doc_id, term, weight)."""
    return _weights(spark, data_dir, "log2")


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default weights of each document as a term-sorted list: (doc_id, weights)."""
    return text.document_vectors(_weights(spark, data_dir, "floor_ln"))


def tfidf_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-weighted terms of each document: (doc_id, pos, term, weight)."""
    return text.top_terms(_weights(spark, data_dir, "floor_ln"), 5)


def export_doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written document-vector lines, read back: (line)."""
    out = new_job_folder(spark, "tfidf")
    jobs.tfidf_jobs(spark, _table(data_dir, "post_lines"), out)
    return spark.read.text(f"{out}/weights/doc_vectors").select(F.col("value").alias("line"))


def read_doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written document vectors parsed back: (doc_id, term, weight)."""
    out = new_job_folder(spark, "tfidf")
    jobs.tfidf_jobs(spark, _table(data_dir, "post_lines"), out)
    parsed = layouts.parse_doc_vectors(read_lines(spark, f"{out}/weights/doc_vectors"))
    return parsers.accepted(parsed).select("doc_id", "term", "weight")


def read_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written term counts parsed back: (doc_id, term, tf)."""
    out = new_job_folder(spark, "tf_count")
    jobs.tf_count_job(spark, _table(data_dir, "post_lines"), out)
    return jobs.read_saved_term_counts(spark, f"{out}/term_counts")


def matrix_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature ids in order of first appearance, with df: (term, idx, df)."""
    terms = text.segment_terms(_docs(spark, data_dir))
    return vocabulary(terms, text.document_frequency(text.term_frequency(terms)))


def tfidf_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document-term matrix with log2 weights, written in the sparse layout: (doc_id, features)."""
    return jobs.tfidf_matrix_job(spark, _table(data_dir, "post_lines"), new_job_folder(spark, "tfidf_matrix"))


def dictionary_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts with Han text cut by longest dictionary match: (doc_id, term, tf)."""
    lexicon = spark.read.parquet(_table(data_dir, "lexicon"))
    return text.term_frequency(segment_with_dictionary(_docs(spark, data_dir), lexicon))


def tfidf_dictionary_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default weights over dictionary-segmented terms: (doc_id, term, weight)."""
    tf = stage(dictionary_segmentation(spark, data_dir), f"{new_job_folder(spark, 'term_counts')}/tf")
    return text.tfidf_weights(tf, text.document_frequency(tf), corpus_size(spark, data_dir))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct terms: (n_terms_est)."""
    return sketches.distinct_estimate(text.segment_terms(_docs(spark, data_dir)))


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in at least 0.1% of documents with their frequency: (term, df_est)."""
    tf, df, n = _tf_n(spark, data_dir)
    return sketches.common_document_frequency(df, n)


# ---------------------------------------------------------------- sparse matrix


def read_sparse_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse matrix lines parsed: (line_id, doc_id, features)."""
    return parsers.accepted(parsers.parse_sparse_matrix(_lines(spark, data_dir, "matrix_lines"))).select(
        "line_id", "doc_id", "features"
    )


def rejected_matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse matrix lines with a malformed entry: (line_id, line, reason)."""
    return parsers.rejected(parsers.parse_sparse_matrix(_lines(spark, data_dir, "matrix_lines")))


def related_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most similar to each one of the sparse matrix: (doc_id, pos, other_id, similarity)."""
    return jobs.related_documents_job(spark, _table(data_dir, "matrix_lines"), new_job_folder(spark, "related"))


def document_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the sparse matrix in twenty clusters: (doc_id, cluster, distance)."""
    return jobs.document_clusters_job(spark, _table(data_dir, "matrix_lines"), new_job_folder(spark, "clusters"))


# -------------------------------------------------------------- recommender


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    # Saved once as typed rows: the recommender reads the ratings several times.
    ratings = jobs.read_ratings(spark, _table(data_dir, "rating_lines"))
    return stage(ratings, f"{new_job_folder(spark, 'ratings')}/ratings")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted ratings: (line_id, user_id, item_id, pref)."""
    return _ratings(spark, data_dir)


def rejected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that do not parse: (line_id, line, reason)."""
    return parsers.rejected(parsers.parse_ratings(_lines(spark, data_dir, "rating_lines")))


def user_vector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ratings as one vector, written as text: (user_id, prefs)."""
    return jobs.user_vector_job(spark, _table(data_dir, "rating_lines"), new_job_folder(spark, "user_vectors"))


def export_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user vector lines: (line)."""
    vectors = recommend.user_vectors(_ratings(spark, data_dir))
    return vectors.select(sink.user_vector_line(F.col("user_id"), F.col("prefs")).alias("line"))


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered pairs of one user's rating rows: (user_id, item_a, item_b)."""
    return recommend.item_pairs(_ratings(spark, data_dir))


def cooccurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item co-occurrence counts, written as text: (item_a, item_b, n)."""
    return jobs.cooccurrence_job(spark, _table(data_dir, "rating_lines"), new_job_folder(spark, "cooccurrence"))


def item_rating_transpose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings keyed by item, written as text: (item_id, user_id, pref)."""
    return jobs.item_rating_transpose_job(
        spark, _table(data_dir, "rating_lines"), new_job_folder(spark, "item_ratings")
    )


def recommend_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's score for every reachable item: (user_id, item_id, score)."""
    return jobs.recommend_items_job(spark, _table(data_dir, "rating_lines"), new_job_folder(spark, "recommend"))


def recommend_top_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten best unrated items: (user_id, pos, item_id, score)."""
    ratings = _ratings(spark, data_dir)
    scores = recommend.item_scores(ratings, recommend.item_cooccurrence(ratings), placed=True)
    return recommend.top_unseen(scores, ratings, 10)


def recommender_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each user's hidden latest item comes among the recommendations: (user_id, item_id, pos, hit)."""
    return jobs.recommender_holdout_job(spark, _table(data_dir, "rating_lines"), new_job_folder(spark, "holdout"))


def item_cooccurrence_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, the twenty items most often co-rated: (item_a, pos, item_b, n)."""
    return recommend.cooccurrence_top_k(recommend.item_cooccurrence(_ratings(spark, data_dir)), 20)


def read_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written co-occurrence lines parsed back: (item_a, item_b, n)."""
    out = new_job_folder(spark, "cooccurrence")
    jobs.cooccurrence_job(spark, _table(data_dir, "rating_lines"), out)
    parsed = layouts.parse_cooccurrence(read_lines(spark, f"{out}/cooccurrence"))
    return parsers.accepted(parsed).select("item_a", "item_b", "n")
