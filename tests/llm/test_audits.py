"""The licence scan and the corpus audits against brute force, on small made-up rows with odd ones among them."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from quern.llm import filter_audit, source_audit
from quern.llm.license_scan import LONG, LicenseScanner, SuffixAutomaton, words_of
from quern.llm.license_texts import TEMPLATES

# All texts are made up for the tests.
WORDS = ["the", "Cat,", "cat", "sat-on", "mat.", "über", "漢字", "x1y", "don't", "AND", "and", "#5", "dog run"]


def made_up_text(pick: random.Random) -> str | None:
    n = pick.choice([0, 1, 5, 30, 60, 200])
    return pick.choice([None, "", " \n "]) if not n else pick.choice([" ", "\n", "\x0b"]).join(pick.choices(WORDS, range(1, 14), k=n))


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(7)
    rows = [(k, made_up_text(pick), pick.choice(["a", "a", "a", "b", None, ""]), pick.choice(["x", "x", "y", "z", None, "w"])) for k in range(120)]
    return rows + [(None, "same words", "a", "x"), (None, "same words", "a", "x"), rows[3], (500, None, "only", "here"), (501, "twice twice", "c", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns named like results of the audits must not get in the way.
    named = spark.createDataFrame([(*r, "n") for r in rows], "doc_id bigint, text string, lang string, source string, n string")
    return named.withColumns({"part": named["n"], "number": named["n"], "term": named["n"]}).repartition(3)


def test_divergence_of_sources_equals_brute_force(docs, rows):
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    documents, groups = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(small))
        documents[lang or ""].update(set(terms))
        groups[lang or "", source or ""].update(terms)
    expected = []
    for lang, seen in documents.items():
        kept = {t for t, c in seen.items() if c >= 3}
        sources = {s: c for (of, s), c in groups.items() if of == lang}

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        q = shares(sum(sources.values(), Counter()))
        for source, counts in sources.items():
            p = shares(counts)
            others = {o: shares(c) for o, c in sources.items() if o != source}
            pairs = [(sum((p[t] - r[t]) ** 2 // r[t] for t in kept), o) for o, r in others.items()]
            terms = [((p[t] - q[t]) ** 2 // q[t], t) for t in kept if counts[t] and p[t] > q[t]]
            for part, values, top in (("pair", pairs, None), ("term", terms, 4)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:top]
                expected += [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)]
    assert Counter(map(tuple, source_audit.audit_sources(docs, top=4).collect())) == Counter(expected)
    assert source_audit.audit_sources(docs.where("false")).count() == 0


def test_chunks_are_counted_alike_however_many_are_held(docs, monkeypatch):
    whole = Counter(map(tuple, source_audit.audit_sources(docs).collect()))
    monkeypatch.setattr(source_audit, "HELD_CHUNKS", 3)
    assert Counter(map(tuple, source_audit.audit_sources(docs).collect())) == whole


def fails(row, rows):
    """The filters that a document fails, from their definitions."""
    doc_id, text = row[0], row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(None not in (doc_id, r[0]) and r[0] < doc_id and (r[1] or "") == text for r in rows),
    }
    return {k for k, failed in found.items() if failed}


def test_filter_steps_equal_filtering_in_every_order(spark, docs, rows):
    labels = [(k, k % 3 % 2, int(k % 7 == 0)) for k in range(0, 100, 2)] + [(2, 1, 1), (None, 1, 1), (4, None, None)]
    table = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    judged = [(r[3] or "", fails(r, rows), *(any(m[0] == r[0] is not None and m[c] == 1 for m in labels) for c in (1, 2))) for r in rows]
    expected = []
    for part in {r[3] or "" for r in rows}:
        mine = [j for j in judged if j[0] == part]
        removed, steps = Counter(), []
        for order in permutations("ABCDE"):
            left = mine
            for k, name in enumerate(order):
                gone, left = [j for j in left if name in j[1]], [j for j in left if name not in j[1]]
                removed[name] += len(gone)
                earlier = sum(name in j[1] for j in mine) - len(gone)
                steps.append((name, (part, "".join(order), k + 1, len(left), len(gone), earlier, sum(j[1] == {name} for j in mine), sum(j[2] for j in gone), sum(j[3] for j in gone))))
        expected += [(*step, removed[name]) for name, step in steps]
    found = filter_audit.audit_filters(filter_audit.judged_documents(docs, table, "source"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert filter_audit.audit_filters(filter_audit.judged_documents(docs.where("false"), table, "source")).count() == 0


def test_automaton_knows_every_run_and_where_it_ends():
    pick = random.Random(3)
    for _ in range(60):
        sequences = [[pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randrange(1, 12))] for _ in range(3)]
        automaton = SuffixAutomaton(sequences)
        for number, sequence in enumerate(sequences):
            for i in range(len(sequence)):
                for j in range(i + 1, len(sequence) + 1):
                    run = sequence[i:j]
                    ends = {(m, e) for m, s in enumerate(sequences) for e in range(len(s)) if s[: e + 1][-len(run) :] == run}
                    assert (number, j - 1) in ends and sorted(automaton.ends[automaton.state_of(run)]) == sorted(ends)


def test_runs_are_the_longest_ones_shared_with_templates():
    pick = random.Random(5)
    templates = {"t": [" ".join(pick.choices("abc", k=20)), " ".join(pick.choices("abcd", k=15))]}
    phrases = {"a b": "ab", "b a b": "bab", "b": "b"}
    scanner = LicenseScanner(templates, phrases)
    texts = [f" {' '.join(t.split())} " for t in [*templates["t"], *phrases]]
    for _ in range(50):
        words = pick.choices(["a", "b", "c", "d", "e"], k=60)
        longest = [max((n for n in range(k + 2) if any(f" {' '.join(words[k + 1 - n : k + 1])} " in t for t in texts) or not n)) for k in range(60)]
        breaks = [(k, n) for k, n in enumerate(longest) if n >= LONG and (k == 59 or longest[k + 1] <= n)]
        runs, places = scanner.runs([w.encode() for w in words])
        assert [r[:2] for r in runs] == breaks
        assert sorted(places) == sorted((k, label) for p, label in phrases.items() for k in range(60) if words[k : k + len(p.split())] == p.split())


def test_license_texts_are_found_when_edited(spark):
    scanner, grant = LicenseScanner(), TEMPLATES["mit"][2].split()
    edited = grant[:20] + ["newly", "added"] + grant[20:50] + grant[53:90] + ["other"] + grant[91:]
    before = ["Some", "words", "first."]
    found = scanner.scan(" ".join([*before, *edited]))
    assert found["labels"] == ["mit"] and found["n_base"] == 0 and 0.9 < found["score"] < 1
    assert [(s["first"], s["last"]) for s in found["spans"]] == [(3, len(words_of(" ".join(edited))) + 2)]
    assert not scanner.scan(" ".join(grant[:30]))["labels"] and not scanner.scan(" ".join(reversed(grant)))["labels"]
    for label, texts in TEMPLATES.items():
        for text in texts:
            assert label in scanner.scan(text.upper())["labels"]
    many = scanner.scan(" and ".join([" ".join(grant)] * 50))
    assert len(many["spans"]) == 50 and many["labels"] == ["mit"]
    rows = [(0, None), (1, ""), (2, "Photos: CC-BY; text: all rights reserved. CC BY!"), (3, "a" * 100_000)]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r["doc_id"]: r["f"] for r in table.select("doc_id", scanner.column("text").alias("f")).collect()}
    assert (got[2]["n_words"], got[2]["n_base"], got[2]["first_word"], got[2]["last_word"], got[2]["labels"]) == (9, 3, 1, 7, ["cc-by", "reserved"])
    assert all((got[k]["n_base"], got[k]["first_word"], got[k]["labels"], got[k]["score"]) == (0, None, [], 0.0) for k in (0, 1, 3))
    assert table.where("false").select(scanner.column("text")).count() == 0
