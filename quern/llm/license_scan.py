"""Find licence texts and notices in documents, also when words were changed, added or left out.

All templates together form one suffix automaton over their words. A document is
streamed through it; at each word the automaton knows the longest run up to there
that occurs in any template, and where it does. Runs of at least ``LONG``
words are chained while they keep their order in document and template, with at
most ``GAP`` words between them in either. A chain that covers at
least ``ENOUGH`` of its template is a span with the template's label.

Short phrases that stand for a licence wherever they occur are part of the same
automaton: each of its states knows the phrases that end there.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower
case. Null and empty texts have no words, labels or spans, and score 0. Texts of
any length are scanned whole, in one pass; the search for a run to go on from
looks back no further than a template's length. Equal texts get equal results.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quern.llm.license_texts import PHRASES, TEMPLATES

LONG, GAP, ENOUGH = 4, 8, 0.75
#: Other characters become blanks, and capitals small.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
FOUND = (
    "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:array<string>,labels:array<string>,"
    "score:double,spans:array<struct<label:string,first:bigint,last:bigint,covered:double>>>"
)
KIND = pa.struct([
    *((n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")),
    *((n, pa.list_(pa.string())) for n in ("base_labels", "labels")),
    ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("covered", pa.float64())]))),
])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


class SuffixAutomaton:
    """All runs of words of several sequences; a state stands for runs that end at the same places."""

    def __init__(self, sequences: Iterable[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        #: (sequence, place of the last word) of every occurrence of a state's runs.
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].append((number, at))
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__, reverse=True):
            if self.link[state]:
                self.ends[self.link[state]].extend(self.ends[state])

    def _add(self, longest: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.longest.append(longest)
        self.ends.append([])
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of the longest run of ``state`` followed by ``word``, taken out of a state of longer runs if need be."""
        target = self.next[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        part = self._add(self.longest[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.longest[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def state_of(self, sequence: list[bytes]) -> int:
        state = 0
        for word in sequence:
            state = self.next[state][word]
        return state


class LicenseScanner:
    """Scans texts for ``templates`` (label: wordings) and ``phrases`` (wording: label)."""

    def __init__(self, templates: dict[str, list[str]] = TEMPLATES, phrases: dict[str, str] = PHRASES):
        named = [(label, words_of(text)) for label, texts in templates.items() for text in texts]
        short = [(label, words_of(text)) for text, label in phrases.items()]
        self.labels, self.sizes = [label for label, _ in named], [len(words) for _, words in named]
        self.automaton = SuffixAutomaton([words for _, words in [*named, *short]])
        ending = {self.automaton.state_of(words): (len(words), label) for label, words in short}
        self.phrases: list[list[tuple[int, str]]] = []
        for state in range(len(self.automaton.link)):
            self.phrases.append([])
            while state > 0:
                if state in ending:
                    self.phrases[-1].append(ending[state])
                state = self.automaton.link[state]

    def runs(self, words: list[bytes]) -> tuple[list[tuple[int, int, int]], list[tuple[int, str]]]:
        """Longest runs shared with templates, as (last word, length, state), and the (first word, label) of phrases."""
        following, link, longest, phrases = self.automaton.next, self.automaton.link, self.automaton.longest, self.phrases
        found, places, state, length = [], [], 0, 0
        for at, word in enumerate(words):
            to = following[state].get(word)
            if to is None:
                if not state:
                    continue
                if length >= LONG:
                    found.append((at - 1, length, state))
                while to is None and state:
                    state = link[state]
                    to = following[state].get(word)
                length = longest[state]
                if to is None:
                    continue
            state, length = to, length + 1
            for size, label in phrases[state]:
                if length >= size:
                    places.append((at - size + 1, label))
        if length >= LONG:
            found.append((len(words) - 1, length, state))
        return found, places

    def chains(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """(label, first word, last word, covered share of the template) of the best chain from each run that starts one."""
        by_template: dict[int, list[tuple[int, int, int]]] = {}
        for last, length, state in runs:
            for template, end in self.automaton.ends[state]:
                if template < len(self.sizes):
                    by_template.setdefault(template, []).append((last, end, length))
        best: dict[tuple[int, int, int], tuple[int, int]] = {}
        for template, matches in by_template.items():
            chained: list[tuple[int, int]] = []  # words covered, and the match that starts the chain
            for k, (last, end, length) in enumerate(matches):
                covered, start = length, k
                for j in range(k - 1, -1, -1):
                    last_before, end_before, _ = matches[j]
                    if last_before < last - length - GAP:
                        break
                    if last_before < last and end_before < end and end - length - end_before <= GAP:
                        new = min(length, last - last_before, end - end_before)
                        if chained[j][0] + new > covered:
                            covered, start = chained[j][0] + new, chained[j][1]
                chained.append((covered, start))
                first = matches[start][0] - matches[start][2] + 1
                best[template, first, start] = max(best.get((template, first, start), (0, 0)), (covered, last))
        return sorted((self.labels[t], first, last, min(1.0, covered / self.sizes[t])) for (t, first, _), (covered, last) in best.items())

    def scan(self, text: str | None) -> dict:
        """What a text holds, in the form of ``FOUND``."""
        words = words_of(text)
        runs, places = self.runs(words)
        chains = self.chains(runs)
        spans: list[tuple[str, int, int, float]] = []
        for chain in chains:
            if chain[3] >= ENOUGH:
                # Of overlapping spans with one label, the one that covers more stays.
                if spans and spans[-1][0] == chain[0] and chain[1] <= spans[-1][2]:
                    spans[-1] = max(spans[-1], chain, key=lambda s: (s[3], s[2] - s[1]))
                else:
                    spans.append(chain)
        base = {label for _, label in places}
        starts = [at for at, _ in places]
        return {
            "n_words": len(words), "n_base": len(places), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": sorted(base), "labels": sorted(base | {s[0] for s in spans}),
            "score": 1.0 if places else max((c[3] for c in chains), default=0.0),
            "spans": [dict(zip(("label", "first", "last", "covered"), s, strict=True)) for s in spans],
        }

    def column(self, text: Column | str) -> Column:
        """``scan`` as a column."""
        return F.arrow_udf(lambda texts: pa.array([self.scan(t.as_py()) for t in texts], KIND), FOUND)(text)
