"""Every operator against brute force or an exact round trip, on small made-up rows with odd ones among them."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quern.llm import decontamination, huffman, line_dedup, line_quality, secret_scan, sharding, shingle_join, token_files, toxicity
from quern.llm.bpe_automaton import BpeCodec
from quern.llm.spread import spread_join

WORDS = "the cat sat on a mat while some dog ran past in a hurry to meet old friends near that quiet river".split()


def sentence(start: int, n: int) -> str:
    pick = random.Random(start)
    return " ".join(pick.choice(WORDS) + pick.choice("abcdefgh") * pick.randrange(3) for _ in range(n))


# All texts are made up for the tests.
TEXTS = [
    None, "", "  \n ", "One", "One", sentence(1, 60), sentence(1, 60), sentence(1, 60) + " more", sentence(2, 400),
    "Ünïcode 漢字 x\x1cy <|endoftext|> don't I'VE ΣΑΣ 12½", "a" * 3000, sentence(3, 12) + "\n" + sentence(4, 12) + "\n" + sentence(3, 12),
    "BELEDİYESİ, İSTANBUL. İ, Işık. ŞİŞLİ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_words string, hits int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_automaton_equals_the_library(spark, docs, tokenizer_file):
    codec, library = BpeCodec(spark, tokenizer_file), Tokenizer.from_file(tokenizer_file)
    for text, ids, decoded in docs.select("text", codec.encode("text").alias("ids")).select("text", "ids", codec.decode("ids")).collect():
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_token_files_round_trip(spark, docs, empty, tokenizer_file, scratch):
    library, start = Tokenizer.from_file(tokenizer_file), 0
    token_files.write_token_files(docs, f"{scratch}/a", tokenizer_file, end_id=1)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/a").collect())
    assert len(found) == len(TEXTS)
    for text, row in zip(TEXTS, found, strict=True):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(expected), expected)
        start += len(expected)
    token_files.write_token_files(empty, f"{scratch}/b", tokenizer_file, end_id=1)
    assert token_files.read_token_files(spark, f"{scratch}/b").count() == 0


@pytest.mark.parametrize("n", [1, 2, 300, 5000])
def test_huffman_round_trip_within_the_limit(n):
    symbols = (np.random.default_rng(n).pareto(0.7, 3000).astype(np.int64)) % n
    lengths = huffman.code_lengths(np.bincount(symbols), 13)
    assert lengths.max() <= 13 and (0.5 ** lengths[lengths > 0]).sum() <= 1
    stream, checkpoints = huffman.encode(symbols, lengths, huffman.code_words(lengths))
    assert (huffman.Decoder(lengths).decode(stream, checkpoints, len(symbols)) == symbols).all()


def test_similar_groups_equal_brute_force(docs, empty):
    sets = []
    for text in TEXTS:
        w = (text or "").lower().encode().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = min(root[i], root[j])
    expected = [(i, len(s), root[i]) for i, s in enumerate(sets)]
    assert sorted(map(tuple, shingle_join.similar_groups(docs).collect())) == expected
    assert shingle_join.similar_groups(empty).count() == 0


def test_benchmark_passages_are_found_dropped_and_cut(spark, docs, empty):
    passage = " ".join(sentence(2, 400).split()[50:75])
    benchmark = spark.createDataFrame([(1, passage), (2, "ONE"), (3, None), (4, ""), (1, passage)], "item_id int, text string")
    found = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontamination.contamination(docs, benchmark).collect()}
    assert {k: v for k, v in found.items() if v[0]} == {3: (1, ["2"]), 4: (1, ["2"]), 8: (25, ["1"])}
    for most in (0, 1000):  # as hashes, and as words
        left = decontamination.drop_contaminated(docs, benchmark, most_in_set=most)
        assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == set(range(len(TEXTS))) - {3, 4, 8}
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_contaminated(docs, benchmark).collect()}
    assert cut[8] == sentence(2, 400).replace(passage + " ", "") and cut[3] == "" and cut[5] == TEXTS[5] and cut[0] is None
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.where("false")).count() == len(TEXTS)


@pytest.mark.parametrize("rows", [1, 2, 7, 100, 4097])
def test_permutation_hits_every_number_once(spark, rows):
    found = [r[0] for r in spark.range(rows).select(sharding.permuted(F.col("id"), rows, 3)).collect()]
    assert sorted(found) == list(range(rows)) and (rows < 100 or found != sorted(found))


def test_shards_are_even_and_slots_gapless(docs, empty):
    found = sharding.assign_shards(docs, 5).collect()
    sizes = Counter(r["shard"] for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in found} == {(s, k) for s, n in sizes.items() for k in range(n)}
    assert sharding.assign_shards(empty, 5).count() == 0


def test_few_repeated_lines_are_not_copied_to_many_tasks(spark):
    docs = spark.createDataFrame([(1, "one line of words"), (2, "one line of words"), (3, "another line here")], "doc_id long, text string")
    found = line_dedup.repeated_lines(docs)
    assert "explode([0,1,2" not in found._jdf.queryExecution().optimizedPlan().toString().replace(" ", "")
    assert [(r["doc_id"], r["removed"]) for r in found.collect()] == [(2, {0: [0]})]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_copied_groups_are_not_broadcast(spark, scratch, how):
    spark.range(100).write.parquet(f"{scratch}/groups")
    joined = spread_join(spark.range(1000), spark.read.parquet(f"{scratch}/groups").withColumn("found", F.lit(True)), ["id"], how=how)
    assert joined.where("found").count() == 100
    joined.collect()
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_lines_go_when_one_word_away_from_an_earlier_one(spark, empty):
    line = sentence(5, 14).split()
    edits = [line, line[:4] + line[5:], line[:9] + ["new"] + line[9:], line[:2] + ["new"] + line[3:], line[:2] + ["new", "new"] + line[4:], line]
    rows = [(k, " ".join(e) + f"\nLine number {k} stays") for k, e in enumerate(edits)] + [(8, None), (9, ""), (10, " ".join(line))]
    kept = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {k for k, e in enumerate(edits) if kept[k].startswith(" ".join(e))} == {0}
    assert all(kept[k].endswith(f"Line number {k} stays") for k in range(6))
    assert 10 not in kept and kept[8] is None and kept[9] == ""
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def within_one_word(a: list[str], b: list[str]) -> bool:
    short, long = sorted((a, b), key=len)
    k = next((k for k, w in enumerate(short) if w != long[k]), len(short))
    return short[k:] == long[k + 1 :] if len(long) > len(short) else short[k + 1 :] == long[k + 1 :]


def test_lines_that_go_equal_brute_force(spark):
    pick, lines = random.Random(9), []
    for _ in range(150):
        line = list(pick.choice(lines)) if lines and pick.random() < 0.7 else [pick.choice(WORDS) for _ in range(pick.choice([3, 9, 10, 11, 15, 18, 19]))]
        for _ in range(pick.randrange(3)):
            at = pick.randrange(len(line))
            line[at : at + pick.randrange(2)] = [pick.choice(WORDS)] * pick.randrange(2)
        lines.append(line if 3 <= len(line) < 20 else WORDS[:5])
    gone = {k for k, a in enumerate(lines) if any(a == b or min(len(a), len(b)) >= 10 and abs(len(a) - len(b)) < 2 and within_one_word(a, b) for b in lines[:k])}
    # Columns named like those that the operator works with stay.
    table = spark.createDataFrame([(k, " ".join(x), k, "r", "t") for k, x in enumerate(lines)] + [(None, "a b c d", 0, "r", "t")] * 2, "doc_id int, text string, _id int, removed string, rest string")
    found = line_dedup.remove_repeated_lines(table.repartition(3))
    assert found.columns == [*table.columns, "n_removed"]
    rows = found.collect()
    assert {r["doc_id"] for r in rows} == set(range(150)) - gone | {None} and len(rows) == 150 - len(gone) + 2
    assert all((r["_id"], r["removed"], r["rest"]) == (r["doc_id"] or 0, "r", "t") for r in rows)


def test_pieces_of_long_lines_go_when_they_repeat(spark):
    sentences = [sentence(k, 14).capitalize() + "." for k in range(20, 28)]
    changed = [s.replace(s.split()[5], "new", 1) if k % 3 == 0 else s for k, s in enumerate(sentences)]
    own, unmarked = sentence(30, 15) + ".", sentence(31, 400).split()
    edited = ["new" if k % 100 == 50 else w for k, w in enumerate(unmarked)]
    rows = [(0, " ".join(sentences)), (1, " ".join(changed)), (2, " ".join([*sentences[2:5], own, *changed[5:]])), (3, " ".join(unmarked)), (4, " ".join(edited) + "\n" + own)]
    kept = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert kept[0] == rows[0][1] and 1 not in kept and kept[2] == own and kept[3] == rows[3][1]
    assert len(kept.get(4, "").split()) < 100


def test_short_lines_go_with_the_lines_beside_them(spark):
    a, b, c = (sentence(k, 8) for k in (40, 41, 42))
    rows = [(0, f"Title\n{a}\n\nNote\n{b}\nEnd"), (1, f"Title\n{a}\n\nNote\n{b}\nEnd"), (2, f"Top\n{a}\nMid\n{b}\nLow\n{c}\nEnd"), (3, "Title\nEnd")]
    kept = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert kept == {0: (rows[0][1], 0), 2: (f"Low\n{c}\nEnd", 4), 3: ("Title\nEnd", 0)}


def test_quality_rules():
    prose = (sentence(6, 30) + ".\n") * 1 + sentence(7, 30) + "."
    menu = "Home | News | Sport | About | Contact | Help\n"
    assert line_quality.measure(prose)[6] and line_quality.measure(menu + prose)[6:] == (True, prose)
    assert not line_quality.measure(menu * 9 + prose)[6] and not line_quality.measure(prose.upper())[6]
    assert line_quality.measure(None) == line_quality.measure("") == (0, 0, 0, 0, 0, True, False, "")
    words = ("a b c d e f g h " * 2 + "x").split()
    assert line_quality.repeated_words([w.encode() for w in words]) == 16


def test_weak_credentials_count_only_near_complementary_parts(spark, empty):
    # These credentials are made up for the test.
    access, key, site = "AKIA" + "Z9" * 8, "aB3" * 12, "https://store.example.test/x"
    far = " word" * 300
    rows = [(0, f"é {access} then {key} at {site}"), (1, f"{key} {site}"), (2, access + far + key), (3, None), (4, "token: token: abcdefgh12")]
    found = {r["doc_id"]: r["s"] for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).select("doc_id", secret_scan.span_list("spans").alias("s")).collect()}
    assert found == {0: "access:2:22,key:28:64,endpoint:68:96", 1: "", 2: "access:0:20", 3: "", 4: ""}
    assert secret_scan.find_secrets(empty).count() == 0


def test_toxicity_finds_disguised_words(spark, empty):
    # Made-up texts; "grobble" and "snark" stand for insults.
    rows = [(i, sentence(i, 20) + (" grobble" if i % 4 == 0 else " snark!" if i % 4 == 1 else ""), i % 4 < 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic boolean").withColumn("toxic", F.col("toxic").cast("double"))
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    odd = ["you gr0bble", "s n a r k you", "grobbbble", "a calm day", None, ""]
    scores = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "i int, t string").coalesce(1).select(model.score("t")).collect()]
    assert [s >= 0.5 for s in scores] == [True, True, True, False, False, False]
    untaught = toxicity.fit(empty, table.where("false"))
    assert {r[0] for r in table.select(untaught.score("text")).collect()} == {toxicity.LOWEST}


def test_marks_of_texts_do_not_reach_the_driver(spark, monkeypatch):
    rows = [(i, sentence(i, 20) + (" grobble" if i % 4 == 0 else ""), float(i % 4 == 0)) for i in range(40)]  # made-up texts
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic double")
    fetched = []
    for name in ("collect", "toArrow"):
        real = getattr(type(table), name)
        monkeypatch.setattr(type(table), name, lambda df, real=real: fetched.append(dict(df.dtypes)) or real(df))
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert model.weights is not None and fetched
    assert not any(kind in ("binary", "string") for columns in fetched for kind in columns.values())


def test_several_weak_marks_make_a_text_toxic(spark):
    # Made-up texts; these six stand for insults, each of which is in six toxic texts only.
    rude = ["zorbik", "quaddle", "fimpo", "vexnar", "juprot", "wyglim"]
    rows = [(i, sentence(i, 20) + (" " + " ".join(rude[(i + k) % 6] for k in range(3)) if i < 12 else ""), float(i < 12)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic double")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    new = [(0, sentence(500, 20) + " fimpo zorbik"), (1, sentence(501, 20))]
    assert [r[0] >= 0.5 for r in spark.createDataFrame(new, "i int, t string").coalesce(1).select(model.score("t")).collect()] == [True, False]



@pytest.mark.parametrize(("most_in_set", "most_hashes"), [(50_000, 0), (0, 50_000), (0, 0)])
def test_windows_equal_brute_force(spark, data_root, most_in_set, most_hashes):
    tables = [spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("documents", "benchmark")]
    short = spark.createDataFrame([("short", "The"), ("none", None), ("signs", "?!")], "item_id string, text string")
    items = tables[1].select(F.col("item_id").cast("string"), "text").unionByName(short)
    docs = tables[0].select("doc_id", "text").unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-2, "the the")], "doc_id bigint, text string"))

    def cut(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    def grams(w, n):
        return [(i + 1, n, " ".join(w[i : i + n])) for i in range(len(w) - n + 1)]

    known = {g for _, text in items.collect() for w in [cut(text)] if w for g in grams(w, min(len(w), 10))}
    known = {(n, gram) for _, n, gram in known}
    want = []
    for doc_id, text in docs.collect():
        w = cut(text)
        want.append((doc_id, len(w), sorted(g for n in {n for n, _ in known} for g in grams(w, n) if g[1:] in known)))
    windows = decontamination.benchmark_windows(items)
    found = decontamination.find_windows(docs, windows, most_in_set, most_hashes).select("doc_id", "n_words", "hits").collect()
    assert sorted((d, n, sorted(map(tuple, hits))) for d, n, hits in found) == sorted(want)
    assert any(hits for *_, hits in want)


def test_restored_words_are_the_likeliest():
    # Made-up tokens and a made-up letter model; every reading of a token is tried.
    rng = np.random.default_rng(7)
    triples = np.log(rng.dirichlet(np.ones(toxicity.CLASSES), (toxicity.CLASSES, toxicity.CLASSES)))

    def readings(token, before=""):
        """Every word that a token may stand for, with what it costs to leave signs out."""
        if not token:
            yield "", 0.0
            return
        choices = toxicity.LOOKALIKES.get(token[0]) or (token[0] if token[0].isalpha() else "")
        for rest, cost in readings(token[1:], token[0]):
            for c in choices:
                yield c + rest, cost
            if token[0] == before or not choices:
                yield rest, cost - 1.0

    def likelihood(word, cost):
        x = [toxicity.EDGE, toxicity.EDGE, *map(toxicity.letter_class, word), toxicity.EDGE]
        return cost + sum(triples[x[i], x[i + 1], x[i + 2]] for i in range(len(x) - 2))

    for token in ["1d10t", "gr0bbbble", "$11ly!", "a-b-c", "6666", "x", "öö1"]:
        best = max(readings(token), key=lambda r: likelihood(*r))
        got = toxicity.Restorer(triples).restore(token)
        assert max(likelihood(*r) for r in readings(token) if r[0] == got) == pytest.approx(likelihood(*best))
