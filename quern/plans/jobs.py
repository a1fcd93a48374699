"""End-to-end batch jobs: read line tables, compute, write text outputs.

Every job takes its input path(s) and an output folder, writes its text
outputs (and a quarantine of rejected lines where its reader rejects any)
under that folder, and returns the typed result. The typed result is first
written as Parquet in a folder of the run's own and read back, so the text writes
and the caller's actions all start from the saved rows instead of
recomputing the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quern.operators import friends, pagerank as pr, recommend, text
from quern.operators.clusters import cluster_documents
from quern.operators.matrix import matrix_line, sparse_rows, vocabulary
from quern.operators.ranking import monthly_anomalies, monthly_top_readings, sorted_readings, year_bucket
from quern.operators.similar import related_documents
from quern.sinks import text as sink
from quern.sources import layouts, parsers
from quern.sources.lines import exclude_files, read_line_table, read_lines
from quern.workspace import list_folders, new_job_folder, path_exists, stage

CORPUS_SIZE_FOLDER = "_corpus_size"


def _typed(df: DataFrame, name: str) -> DataFrame:
    return stage(df, f"{new_job_folder(df.sparkSession, 'typed')}/{name}")


def _quarantine(parsed: DataFrame, out: str) -> None:
    parsers.rejected(parsed).write.mode("overwrite").parquet(f"{out}/rejected")


def _parse_once(parsed: DataFrame, out: str, name: str) -> DataFrame:
    """Save compact parsed rows once, write the quarantine from them, return the accepted rows.

    The line text is kept only for rejected lines, so the saved table is small
    next to the input, and the input is scanned and parsed a single time.
    """
    slim = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    saved = _typed(slim, name)
    _quarantine(saved, out)
    return parsers.accepted(saved).drop("line")


# ---------------------------------------------------------------- word count


def word_count_job(spark: SparkSession, lines_path: str, out: str, keep_empty: bool = True) -> DataFrame:
    """Count space-separated tokens of every line; write ``word<TAB>n`` to ``<out>/word_counts``."""
    counts = _typed(text.word_count(read_line_table(spark, lines_path), keep_empty), "word_counts")
    sink.write_lines(counts.select(sink.word_count_line().alias("line")), f"{out}/word_counts")
    return counts


# ------------------------------------------------------------ monthly top 3


def monthly_top_readings_job(spark: SparkSession, readings_path: str, out: str, k: int = 3) -> DataFrame:
    """Top ``k`` readings per year and zero-based month, written in three year buckets.

    Writes ``<out>/rejected`` (quarantined lines) and ``<out>/buckets/bucket=B``.
    """
    readings = _parse_once(parsers.parse_readings(read_line_table(spark, readings_path)), out, "readings")
    top = monthly_top_readings(readings, k=k, month_base=0)
    typed = _typed(top.withColumn("bucket", year_bucket(F.col("year"))), "top_readings")
    sink.write_year_buckets(typed, f"{out}/buckets")
    return typed


def sorted_readings_job(spark: SparkSession, readings_path: str, out: str) -> DataFrame:
    """Every reading, by year and month with the highest first, written in three year buckets.

    Writes ``<out>/rejected`` and ``<out>/buckets/bucket=B``.
    """
    readings = _parse_once(parsers.parse_readings(read_line_table(spark, readings_path)), out, "readings")
    typed = _typed(sorted_readings(readings), "sorted_readings")
    sink.write_year_buckets(typed.withColumn("bucket", year_bucket(F.col("year"))), f"{out}/buckets")
    return typed


def monthly_anomaly_job(spark: SparkSession, readings_path: str, out: str) -> DataFrame:
    """Each month's mean reading against the usual one of that calendar month; writes ``<out>/rejected``."""
    readings = _parse_once(parsers.parse_readings(read_line_table(spark, readings_path)), out, "readings")
    return monthly_anomalies(readings)


# ------------------------------------------------------------------ friends


def friend_edges(spark: SparkSession, friends_path: str) -> DataFrame:
    """Distinct (src, dst) edges of the friend lists."""
    return friends.adjacency_edges(parsers.parse_adjacency(read_line_table(spark, friends_path)))


def friend_mutual_count_job(spark: SparkSession, friends_path: str, out: str) -> DataFrame:
    """Mutual friend counts of non-friends; writes ``a<TAB>b<TAB>mutual`` to ``<out>/mutual_counts``."""
    edges = _typed(friend_edges(spark, friends_path), "edges")
    mutual = _typed(friends.mutual_friend_counts(edges), "mutual_counts")
    sink.write_lines(mutual.select(sink.mutual_count_line().alias("line")), f"{out}/mutual_counts", compression="gzip")
    return mutual


def friend_suggestion_job(spark: SparkSession, friends_path: str, out: str) -> DataFrame:
    """Both friend jobs: mutual counts, then ranked suggestions per user.

    The suggestion lists are written as ``user<TAB>name:n,name:n,`` to ``<out>/friend_lists``.
    """
    mutual = friend_mutual_count_job(spark, friends_path, out)
    # A user's list is one line anyway; saved as lists, names are neither repeated nor gathered again.
    lists = _typed(friends.suggestion_lists(mutual), "suggestions")
    sink.write_lines(lists.select(sink.friend_list_line(F.col("user"), F.col("candidates")).alias("line")), f"{out}/friend_lists", compression="gzip")
    return friends.listed_suggestions(lists)


def friend_list_lines(ranked: DataFrame) -> DataFrame:
    """One ``line`` per user with candidates in rank order."""
    lists = ranked.groupBy("user").agg(
        F.array_sort(F.collect_list(F.struct("pos", "candidate", "mutual"))).alias("c")
    )
    return lists.select(sink.friend_list_line(F.col("user"), F.col("c")).alias("line"))


# ----------------------------------------------------------------- pagerank


def link_adjacency(lines: DataFrame | SparkSession, links_path: str | None = None) -> DataFrame:
    """Adjacency rows of link lines, repeated identical lines counted once.

    Takes the lines, or a session and the path of their table.
    """
    if links_path is not None:
        lines = read_line_table(lines, links_path)
    return parsers.parse_adjacency(lines.dropDuplicates(["line"]))


class _SavedRounds:
    """Rounds of one ranking, as ``node<TAB>rank<TAB>link...`` under ``<out>/rounds/input=<digest>/round=<number>``.

    The digest tells what was ranked, so rounds of other links are never taken
    up. The first round replaces all that ``<out>/rounds`` holds. The files are gzipped: each round repeats all links.
    """

    def __init__(self, spark: SparkSession, out: str, ranked: DataFrame):
        row = F.xxhash64(*ranked.columns)
        same = ranked.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(row), F.lit(0)), F.coalesce(F.sum(row.cast("decimal(38,0)")), F.lit(0))).first()
        self.spark, self.root = spark, f"{out}/rounds"
        self.digest = "-".join(str(part) for part in same)

    def folder(self, number: int) -> str:
        return f"{self.root}/input={self.digest}/round={number}"

    def last(self) -> int:
        """The last round that was saved whole, or 0."""
        names = list_folders(self.spark, f"{self.root}/input={self.digest}")
        # The first round is written from the top, so the mark of its end is there.
        ends = {int(n.split("=")[1]): self.root if n == "round=1" else f"{self.root}/input={self.digest}/{n}" for n in names}
        return max((n for n, folder in ends.items() if path_exists(self.spark, f"{folder}/_SUCCESS")), default=0)

    def ranks(self, number: int) -> DataFrame:
        saved = parsers.parse_rank_state(read_lines(self.spark, self.folder(number)))
        return parsers.accepted(saved).select("node", "rank")

    def save(self, number: int, state: DataFrame, links: DataFrame) -> None:
        """Write the ranks (id, rank) of a round with the names and links (id, node, links) of all pages."""
        lines = links.join(state.hint("shuffle_hash"), "id").select(sink.rank_state_line(F.col("node"), F.col("rank"), F.col("links")).alias("line"))
        if number == 1:
            placed = lines.withColumns({"input": F.lit(self.digest), "round": F.lit(1)})
            # Replaces other rounds even where the session overwrites single partitions.
            placed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("input", "round").text(self.root, compression="gzip")
        else:
            lines.write.mode("overwrite").text(self.folder(number), compression="gzip")


@dataclass
class RankJobResult:
    ranks: DataFrame  # node, rank, rounds
    rounds: int
    deltas: list[float]


def _run_rank_job(
    adjacency: DataFrame, out: str, start: DataFrame | None, tol: float, max_iter: int, resume: bool = True
) -> RankJobResult:
    spark = adjacency.sparkSession
    graph = pr.link_graph(adjacency.select("node", "neighbors"))
    # Each page's name and links, built once and partitioned like the rank state, for the per-round text.
    lists = adjacency.groupBy("node").agg(F.flatten(F.collect_list("neighbors")).alias("links"))
    targets = F.coalesce("links", F.array().cast("array<string>")).alias("links")
    links = pr.pin(graph.nodes.join(lists, "node", "left").select("id", "node", targets), "id", graph.partitions)
    saved = _SavedRounds(spark, out, adjacency)
    done = saved.last() if resume else 0
    result = None
    if done:
        # Ranks are saved with their exact decimal form, so resuming loses nothing.
        before, start = saved.ranks(done - 1) if done > 1 else start, saved.ranks(done)
        change = pr.rank_change(pr.changed_state(graph, before, start), graph.n).first()["delta"]
        if change < tol:
            result = pr.RankResult(ranks=start, rounds=0)
    if result is None:
        result = pr.pagerank(
            graph, tol=tol, max_iter=max_iter - done, start=start,
            on_round=lambda number, state: saved.save(number, state, links), first_round=done + 1,
        )
    rounds = done + result.rounds
    ranks = _typed(result.ranks.withColumn("rounds", F.lit(rounds).cast("int")), f"ranks-round-{rounds:04d}")
    return RankJobResult(ranks=ranks, rounds=rounds, deltas=result.deltas)


def rank_links(lines: DataFrame, out: str, tol: float = 0.001, max_iter: int = 100, resume: bool = True) -> RankJobResult:
    """Link ranking from rank 1.0 until the truncated mean change drops below ``tol``.

    Each round's state is saved under ``<out>/rounds``. A rerun on the same ``out``
    and links resumes after the last saved round, or returns its ranks if that
    round met the stop rule; with other links, or without ``resume``, it starts
    afresh and replaces the saved rounds.
    """
    adjacency = _typed(link_adjacency(lines).select("node", "neighbors"), "adjacency")
    return _run_rank_job(adjacency, out, None, tol, max_iter, resume)


def pagerank_job(
    spark: SparkSession, links_path: str, out: str, tol: float = 0.001, max_iter: int = 100, resume: bool = True
) -> RankJobResult:
    """``rank_links`` for the line table at ``links_path``."""
    return rank_links(read_line_table(spark, links_path), out, tol, max_iter, resume)


def pagerank_refresh_job(spark: SparkSession, links_path: str, out: str) -> DataFrame:
    """Rank the links before the newest file arrived, then all of them: (node, old_rank, rank).

    Both rankings use the same folder; the second starts from rank 1.0 and
    leaves only its own rounds. ``old_rank`` is null for pages that only the
    newest file names, so for all if there is no other file.
    """
    lines = read_line_table(spark, links_path)
    newest = lines.agg(F.max("file")).first()[0]
    earlier = lines.where(F.col("file") < newest) if newest is not None else lines
    old = lines.select(F.lit(None).cast("string").alias("node"), F.lit(None).cast("double").alias("old_rank")).where("false")
    if not earlier.isEmpty():
        old = rank_links(earlier, out, resume=False).ranks.select("node", F.col("rank").alias("old_rank"))
    return rank_links(lines, out, resume=False).ranks.join(old, "node", "left").select("node", "old_rank", "rank")


def pagerank_restart_job(spark: SparkSession, rank_state_path: str, out: str, tol: float = 0.001, max_iter: int = 100) -> RankJobResult:
    """Resume link ranking from a saved round; lines without a finite rank are quarantined."""
    good = _parse_once(parsers.parse_rank_state(read_line_table(spark, rank_state_path)), out, "rank_state")
    return _run_rank_job(good.select("node", "neighbors", "rank"), out, good.select("node", "rank"), tol, max_iter)


# ------------------------------------------------------------------- TF-IDF


def _documents_once(spark: SparkSession, posts_path: str, out: str) -> DataFrame:
    return _parse_once(parsers.parse_documents(read_line_table(spark, posts_path)), out, "documents")


def tf_count_job(spark: SparkSession, posts_path: str, out: str) -> DataFrame:
    """Per-document term counts and the corpus size N.

    Writes ``<out>/rejected``, ``<out>/term_counts`` (``term_docid<TAB>tf``) and,
    in a folder of its own, ``<out>/term_counts/_corpus_size`` (``count<TAB>N``).
    """
    docs = _documents_once(spark, posts_path, out)
    tf = _typed(text.term_frequency(text.segment_terms(docs)), "term_counts")
    sink.write_lines(tf.select(sink.term_count_line().alias("line")), f"{out}/term_counts")
    sink.write_lines(
        text.document_count(docs).select(sink.corpus_size_line().alias("line")).coalesce(1),
        f"{out}/term_counts/{CORPUS_SIZE_FOLDER}",
    )
    return tf


def read_saved_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Saved term counts (doc_id, term, tf), skipping the file that holds N."""
    lines = exclude_files(read_lines(spark, folder), CORPUS_SIZE_FOLDER)
    return parsers.accepted(layouts.parse_term_counts(lines)).select("doc_id", "term", "tf")


def read_saved_corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row N saved by ``tf_count_job``."""
    lines = read_lines(spark, f"{folder}/{CORPUS_SIZE_FOLDER}")
    return lines.select(F.substring_index("line", "\t", -1).cast("bigint").alias("n"))


def df_count_job(spark: SparkSession, term_counts_folder: str, out_path: str, replace: bool = False) -> DataFrame:
    """Document frequency of each term from saved term counts; fails if ``out_path`` exists, unless told to ``replace`` it."""
    df = text.document_frequency(read_saved_term_counts(spark, term_counts_folder))
    sink.write_lines(df.select(sink.doc_frequency_line().alias("line")), out_path, mode="overwrite" if replace else "error")
    return parsers.accepted(layouts.parse_doc_frequencies(read_lines(spark, out_path))).select("term", "df")


def tfidf_weight_job(
    spark: SparkSession, term_counts_folder: str, df_path: str, out: str, idf: str = "floor_ln"
) -> DataFrame:
    """TF-IDF weights from saved term counts, N and df; writes ``<out>/doc_vectors``."""
    tf = read_saved_term_counts(spark, term_counts_folder)
    n = read_saved_corpus_size(spark, term_counts_folder)
    df = parsers.accepted(layouts.parse_doc_frequencies(read_lines(spark, df_path))).select("term", "df")
    weights = _typed(text.tfidf_weights(tf, df, n, idf), "weights")
    vectors = text.document_vectors(weights)
    sink.write_lines(
        vectors.select(sink.doc_vector_line(F.col("doc_id"), F.col("weights")).alias("line")),
        f"{out}/doc_vectors",
    )
    return weights


def tfidf_jobs(spark: SparkSession, posts_path: str, out: str, idf: str = "floor_ln", replace: bool = False) -> DataFrame:
    """The three TF-IDF jobs in order, each reading the previous one's saved output; ``replace`` allows a rerun."""
    tf_count_job(spark, posts_path, f"{out}/tf")
    df_count_job(spark, f"{out}/tf/term_counts", f"{out}/df", replace)
    return tfidf_weight_job(spark, f"{out}/tf/term_counts", f"{out}/df", f"{out}/weights", idf)


def tfidf_matrix_job(spark: SparkSession, posts_path: str, out: str) -> DataFrame:
    """Document-term matrix with log2 TF-IDF weights and first-appearance feature ids.

    Writes ``<out>/matrix`` (``doc_id idx:weight ...`` lines, CRLF endings) and
    ``<out>/vocabulary`` (``term<TAB>idx``).
    """
    docs = _documents_once(spark, posts_path, out)
    terms = _typed(text.segment_terms(docs), "terms")
    tf = text.term_frequency(terms)
    df = text.document_frequency(tf)
    vocab = _typed(vocabulary(terms, df), "vocabulary")
    weights = text.tfidf_weights(tf, df, text.document_count(docs), idf="log2")
    rows = _typed(sparse_rows(weights, vocab, docs.select("doc_id").distinct()), "matrix")
    sink.write_lines(
        rows.select(matrix_line(F.col("doc_id"), F.col("features")).alias("line")),
        f"{out}/matrix", line_sep="\r\n",
    )
    sink.write_lines(vocab.select(sink.tab_line("term", "idx").alias("line")), f"{out}/vocabulary")
    return rows


# -------------------------------------------------------------- recommender


def read_ratings(spark: SparkSession, ratings_path: str, out: str | None = None) -> DataFrame:
    """Accepted ratings (line_id, user_id, item_id, pref); quarantines the rest under ``out``."""
    parsed = parsers.parse_ratings(read_line_table(spark, ratings_path))
    if out is not None:
        return _parse_once(parsed, out, "parsed_ratings").select("line_id", "user_id", "item_id", "pref")
    return parsers.accepted(parsed).select("line_id", "user_id", "item_id", "pref")


def user_vector_job(spark: SparkSession, ratings_path: str, out: str) -> DataFrame:
    """Each user's ratings in one vector; writes ``user<TAB>item:pref,...`` to ``<out>/user_vectors``.

    Vectors and rejected lines of an earlier run are replaced.
    """
    vectors = _typed(recommend.user_vectors(read_ratings(spark, ratings_path, out)), "user_vectors")
    sink.write_lines(
        vectors.select(sink.user_vector_line(F.col("user_id"), F.col("prefs")).alias("line")),
        f"{out}/user_vectors",
    )
    return vectors


def cooccurrence_job(spark: SparkSession, ratings_path: str, out: str) -> DataFrame:
    """Item co-occurrence counts; writes ``item_a:item_b<TAB>n`` to ``<out>/cooccurrence``."""
    ratings = read_ratings(spark, ratings_path, out)
    cooc = _typed(recommend.item_cooccurrence(ratings), "cooccurrence")
    sink.write_lines(cooc.select(sink.cooccurrence_line().alias("line")), f"{out}/cooccurrence")
    return cooc


def item_rating_transpose_job(spark: SparkSession, ratings_path: str, out: str) -> DataFrame:
    """Ratings keyed by item; writes ``item<TAB>user:pref`` to ``<out>/item_ratings``."""
    rows = _typed(recommend.item_ratings(read_ratings(spark, ratings_path, out)), "item_ratings")
    sink.write_lines(rows.select(sink.item_rating_line().alias("line")), f"{out}/item_ratings")
    return rows


def recommend_items_job(spark: SparkSession, ratings_path: str, out: str) -> DataFrame:
    """The whole recommender, steps in order: user vectors, co-occurrence, item ratings, scores.

    Writes each stage under ``out`` and the scores as ``user<TAB>item,score``
    to ``<out>/scores``, in gzip files, as they are many times the input.
    """
    ratings = read_ratings(spark, ratings_path, out)
    vectors = recommend.user_vectors(ratings)
    sink.write_lines(
        vectors.select(sink.user_vector_line(F.col("user_id"), F.col("prefs")).alias("line")),
        f"{out}/user_vectors",
    )
    cooc = _typed(recommend.item_cooccurrence(ratings), "cooccurrence")
    sink.write_lines(cooc.select(sink.cooccurrence_line().alias("line")), f"{out}/cooccurrence")
    sink.write_lines(
        recommend.item_ratings(ratings).select(sink.item_rating_line().alias("line")), f"{out}/item_ratings"
    )
    scores = _typed(recommend.item_scores(ratings, cooc), "scores")
    sink.write_lines(scores.select(sink.item_score_line().alias("line")), f"{out}/scores", compression="gzip")
    return scores


# ------------------------------------------------------------- all programs


def nightly_run(spark: SparkSession, posts: str, readings: str, friend_lists: str, links: str, ratings: str, out: str) -> DataFrame:
    """Run the six programs, each into its own folder under ``out``, and report on them.

    Replaces what an earlier run left there; nothing is resumed. The report has a
    row per program: (job, lines_in, rejected, records, total), where ``total``
    adds up the counts, values, ranks, weights or scores of its records.
    """
    runs = (
        ("word_count_job", posts, None, "n", lambda to: word_count_job(spark, posts, to)),
        ("monthly_top_readings_job", readings, "rejected", "value", lambda to: monthly_top_readings_job(spark, readings, to)),
        ("friend_suggestion_job", friend_lists, None, "mutual", lambda to: friend_suggestion_job(spark, friend_lists, to)),
        ("pagerank_job", links, None, "rank", lambda to: pagerank_job(spark, links, to, resume=False).ranks),
        ("tfidf_weight_job", posts, "tf/rejected", "weight", lambda to: tfidf_jobs(spark, posts, to, replace=True)),
        ("recommend_items_job", ratings, "rejected", "score", lambda to: recommend_items_job(spark, ratings, to)),
    )
    report = []
    for job, lines, rejected, value, run in runs:
        folder = f"{out}/{job}"
        records, total = run(folder).agg(F.count(F.lit(1)), F.coalesce(F.sum(value), F.lit(0)).cast("double")).first()
        skipped = spark.read.parquet(f"{folder}/{rejected}").count() if rejected else 0
        report.append((job, read_line_table(spark, lines).count(), skipped, records, total))
    return spark.createDataFrame(report, "job string, lines_in bigint, rejected bigint, records bigint, total double")


# --------------------------------------------------------- sparse documents


def _matrix_once(spark: SparkSession, matrix_path: str, out: str) -> DataFrame:
    return _parse_once(parsers.parse_sparse_matrix(read_line_table(spark, matrix_path)), out, "matrix")


def related_documents_job(spark: SparkSession, matrix_path: str, out: str, k: int = 10) -> DataFrame:
    """The ``k`` most similar documents of each one in a sparse matrix; writes ``<out>/rejected``."""
    return related_documents(_matrix_once(spark, matrix_path, out), k)


def document_clusters_job(spark: SparkSession, matrix_path: str, out: str, k: int = 20) -> DataFrame:
    """Documents of a sparse matrix in ``k`` clusters: (doc_id, cluster, distance).

    Writes ``<out>/rejected`` and, as ``cluster idx:weight ...`` lines, the centres to ``<out>/centres``.
    """
    found, centres = cluster_documents(_matrix_once(spark, matrix_path, out), k)
    lines = centres.select(matrix_line(F.col("cluster").cast("string"), F.col("features")).alias("line"))
    sink.write_lines(lines, f"{out}/centres", line_sep="\r\n")
    return found


def recommender_holdout_job(spark: SparkSession, ratings_path: str, out: str, hits: int = 10) -> DataFrame:
    """Hide each user's latest item, recommend from the other ratings, and find the item's place.

    Returns (user_id, item_id, pos, hit) of users with two items or more; writes ``<out>/rejected``.
    """
    ratings = read_ratings(spark, ratings_path, out)
    hidden = _typed(recommend.latest_items(ratings), "hidden")
    left = _typed(ratings.join(hidden, ["user_id", "item_id"], "left_anti"), "left")
    cooccurrence = _typed(recommend.item_cooccurrence(left), "cooccurrence")
    scores = recommend.item_scores(left, cooccurrence, aims=hidden, placed=True)
    return recommend.places(scores, hidden).select("user_id", "item_id", "pos", (F.coalesce("pos", F.lit(hits + 1)) <= hits).alias("hit"))
