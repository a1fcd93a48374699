"""Score texts for toxicity after undoing character tricks.

Writers hide words by look-alike signs (``1d10t``), spacing (``i d i o t``) and
repetition (``idiooot``). Such a token is taken as a word sent through a noisy
channel: each sign may stand for several letters, and a repeated letter may
stand for one. A Viterbi search over this lattice finds the likeliest word
under a model of letter triples, counted over the whole corpus.

The classifier knows the words and word beginnings of the labelled texts. Each
has a weight, however rare it is: its smoothed log-odds of being in a toxic
text, raised to a power so that telling marks outweigh the chance leanings of
the many others. The weights of a text add up, so several weaker marks decide
together. A logistic curve turns sums into scores. The curve, the power and the
amount of smoothing are chosen by leave-one-out cross-validation on the fitted
texts, for the fewest wrong verdicts: each text is judged by weights for which
its own label was not counted. Marks
are numbered by a hash, which bounds the size of the model. At most
``FIT_ROWS`` labelled texts are used.

Null and empty texts, and texts without words, get the lowest score. Equal
texts get equal scores. Every score is the lowest without toxic or clean labels,
or if the marks of labelled texts tell nothing about each other.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quern.llm.columns import packed
from quern.workspace import new_job_folder, stage

#: Labelled texts that a fit uses at most, in a fixed random order.
FIT_ROWS = 20_000
#: Numbers that marks are hashed to.
WEIGHTS = 1 << 20
#: To choose from: texts of the average kind that each mark is taken to be in besides those counted, and powers of its log-odds.
PRIOR_TEXTS, POWERS = (1, 3, 10), (1, 2, 3, 4)
LOWEST = 0.01
BEGINNINGS = (4, 5, 6)
#: Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e",
}
EDGE, OTHER, CLASSES = 0, 27, 28
SPACED = re.compile(r"(?<![^\s])(?:[^\W_]|[@$!|+€])(?:[ .*_-](?:[^\W_]|[@$!|+€])){3,}(?![^\s.,;:!?])")
TRIPLED = re.compile(r"([^\W\d_])\1\1")
PUNCTUATION = ".,;:!?\"'()[]{}*_-"


def letter_class(c: str) -> int:
    """1 to 26 for a to z, 27 for other letters."""
    return ord(c) - 96 if "a" <= c <= "z" else OTHER


def _byte_classes() -> np.ndarray:
    table = np.zeros(256, np.uint16)
    for b in range(256):
        c = chr(b).lower()
        table[b] = letter_class(c) if b < 128 and c.isalpha() else OTHER if b >= 128 else EDGE
    return table


def letter_triples(docs: DataFrame) -> np.ndarray:
    """Logarithms of the chance of a letter after two others, from all texts; at most 28^3 counts reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, total = _byte_classes(), np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                data, _ = packed(batch["text"].slice(at, 1000), "u1")
                x = np.concatenate([[0, 0], table[data], [0, 0]]).astype(np.uint16)
                total += np.bincount(x[:-2] * np.uint16(CLASSES**2) + x[1:-1] * np.uint16(CLASSES) + x[2:], minlength=CLASSES**3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["triple", "n"])

    counts = np.full(CLASSES**3, 0.1)
    for triple, n in docs.select("text").mapInArrow(count, "triple int, n bigint").groupBy("triple").agg(F.sum("n")).collect():
        counts[triple] += n
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


@dataclass
class Restorer:
    """Finds the likeliest word behind a disguised token."""

    triples: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    def restore(self, token: str) -> str:
        """The word behind ``token``, in lower case."""
        word = self.known.get(token)
        if word is None:
            if len(self.known) > 200_000:
                self.known.clear()
            word = self.known[token] = self._search(token)
        return word

    def _search(self, token: str) -> str:
        # Best score and path to each state: the classes of the last two letters.
        paths: dict[tuple[int, int], tuple[float, list]] = {(EDGE, EDGE): (0.0, [])}
        before = ""
        for sign in token:
            choices = LOOKALIKES.get(sign) or (sign if sign.isalpha() else "")
            new: dict[tuple[int, int], tuple[float, list]] = {}
            for (a, b), (score, path) in paths.items():
                steps = [((b, letter_class(c)), score + self.triples[a, b, letter_class(c)], [path, c]) for c in choices]
                if sign == before or not choices:
                    steps.append(((a, b), score - 1.0, path))  # one more of the same letter, or a sign that stands for none
                for state, s, p in steps:
                    if state not in new or s > new[state][0]:
                        new[state] = s, p
            paths, before = new, sign
        _, path = max(((s + self.triples[a, b, EDGE], p) for (a, b), (s, p) in paths.items()), key=lambda x: x[0])
        letters = []
        while path:
            path, c = path
            letters.append(c)
        return "".join(reversed(letters))

    def words(self, text: str) -> set[str]:
        """The different words of a text in lower case, disguised ones restored."""
        text = text.lower()
        chunks = set(text.split())
        chunks.update(re.sub(r"[ .*_-]", "", m[0]) for m in SPACED.finditer(text))
        words = set()
        for chunk in chunks:
            word = chunk.strip(PUNCTUATION)
            if word.isalpha():
                words.add(word)
                if TRIPLED.search(word):
                    words.add(self.restore(word))
            elif 3 < len(word) < 40 and any(map(str.isalpha, word)):
                words.add(self.restore(chunk.strip(".,;:?\"'()[]{}*_-")))
        return words


def marks(word: str) -> list[int]:
    """The numbers of a word and of its beginnings."""
    names = [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]
    return [zlib.crc32(x.encode("utf-8", "replace")) % WEIGHTS for x in names]


@dataclass
class Marker:
    """Lists the marks of texts."""

    restorer: Restorer
    known: dict[str, list[int]] = field(default_factory=dict)

    def of(self, text: str | None) -> np.ndarray:
        """The different marks of a text, in order."""
        found: set[int] = set()
        if len(self.known) > 200_000:
            self.known.clear()
        for word in self.restorer.words(text or ""):
            numbers = self.known.get(word)
            if numbers is None:
                numbers = self.known[word] = marks(word)
            found.update(numbers)
        return np.sort(np.fromiter(found, np.int32, len(found)))


def _log_odds(toxic: np.ndarray, clean: np.ndarray, share: float, prior: int) -> np.ndarray:
    """Log-odds of marks by the toxic and clean texts that hold them; ``share`` of all texts is toxic."""
    return np.log((toxic + prior * share) / (clean + prior * (1 - share)) * (1 - share) / share)


def _raised(odds: np.ndarray, power: int) -> np.ndarray:
    return odds * np.abs(odds) ** (power - 1)


def _curve(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Slope and constant of a logistic curve for which toxic and clean texts count the same in all, and its mean loss."""
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    scale = sums.std() or 1.0
    x, b = np.column_stack([sums / scale, np.ones(len(sums))]), np.zeros(2)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), x.T @ (share * (p - toxic)) + 1e-4 * b)
    loss = share @ np.logaddexp(0, np.where(toxic, -1, 1) * (x @ b))
    return float(b[0] / scale), float(b[1]), float(loss)


@dataclass
class MarkCounts:
    """How many toxic and clean texts hold each number of a mark, and the share of toxic texts."""

    toxic: np.ndarray
    clean: np.ndarray
    share: float

    def sums_without(self, held: np.ndarray, toxic: bool) -> list[float]:
        """Summed weights of a counted text under each setting, as if it had not been counted."""
        bad, clean = self.toxic[held] - toxic, self.clean[held] - (not toxic)
        return [float(_raised(_log_odds(bad, clean, self.share, prior), power).sum()) for prior in PRIOR_TEXTS for power in POWERS]


def count_marks(texts: DataFrame) -> MarkCounts:
    """Count the marks of texts (``marks, toxic``); at most one row for each number reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, WEIGHTS), np.int64)
        for batch in batches:
            for held, toxic in zip(batch["marks"], batch["toxic"].to_pylist(), strict=True):
                totals[int(toxic), np.frombuffer(held.as_buffer(), np.int32)] += 1  # marks of a text are different ones
        used = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(totals[1, used]), pa.array(totals[0, used])], names=["mark", "toxic", "clean"])

    found = texts.mapInArrow(count, "mark int, toxic bigint, clean bigint").groupBy("mark")
    table = found.agg(F.sum("toxic").cast("int").alias("toxic"), F.sum("clean").cast("int").alias("clean")).toArrow()
    counts = np.zeros((2, WEIGHTS), np.int32)
    for row, name in zip(counts, ("toxic", "clean"), strict=True):
        row[table["mark"].to_numpy()] = table[name].to_numpy()
    return MarkCounts(*counts, share=texts.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0)


def weigh(texts: DataFrame) -> tuple[np.ndarray | None, float]:
    """A weight for each number of a mark, and the constant to add to their sum; no weights if ``texts`` teach nothing.

    The texts (``marks, toxic``) stay with the executors; the driver gets their sums under each setting.
    """
    counts = count_marks(texts)
    if not 0 < counts.share < 1:
        return None, 0.0

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [counts.sums_without(np.frombuffer(held.as_buffer(), np.int32), toxic) for held, toxic in zip(batch["marks"], batch["toxic"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.list_(pa.float64())), batch["toxic"]], names=["sums", "toxic"])

    judged = texts.mapInArrow(judge, "sums array<double>, toxic boolean").toArrow()
    toxic = judged["toxic"].to_numpy()
    sums = judged["sums"].combine_chunks().flatten().to_numpy().reshape(len(toxic), -1)
    order = np.lexsort((*sums.T, toxic))  # rows come in any order, which would show in the last digits
    toxic, sums, tried = toxic[order], sums[order], []
    for (prior, power), column in zip(product(PRIOR_TEXTS, POWERS), sums.T, strict=True):
        slope, constant, loss = _curve(column, toxic)
        if slope > 0:
            wrong = int(((column * slope + constant >= 0) != toxic).sum())
            tried.append((wrong, loss, prior, power, slope, constant))
    if not tried:
        return None, 0.0
    *_, prior, power, slope, constant = min(tried)
    return _raised(_log_odds(counts.toxic, counts.clean, counts.share, prior), power) * slope, constant


@dataclass
class Model:
    """Letter model and weights of a fitted classifier; no weights if the labels teach nothing."""

    triples: np.ndarray
    weights: np.ndarray | None = None
    constant: float = 0.0

    def score(self, text: Column | str) -> Column:
        """Scores from 0 to 1 for a text column."""
        shared = self

        def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            marker = Marker(Restorer(shared.triples))
            for column in texts:
                out = []
                for text in column:
                    held = marker.of(text.as_py()) if shared.weights is not None else ()
                    total = float(shared.weights[held].sum()) + shared.constant if len(held) else -50.0
                    out.append(max(LOWEST, 1 / (1 + float(np.exp(-np.clip(total, -50, 50))))))
                yield pa.array(out, pa.float64())

        return F.arrow_udf(scores, "double")(text)


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Fit on the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) covers.

    Rows with a null label are ignored. The letter model uses all texts.
    """
    triples = letter_triples(docs)
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", (F.col("toxic") >= 0.5).alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    # At most ``fit_rows`` pairs of an id and a label; equal texts count once.
    texts = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic").dropDuplicates(["text", "toxic"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marker = Marker(Restorer(triples))
        for batch in batches:
            held = [marker.of(text.as_py()).tobytes() for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()), batch["toxic"]], names=["marks", "toxic"])

    marked = texts.mapInArrow(describe, "marks binary, toxic boolean").where(F.octet_length("marks") > 0)
    # Saved, as finding the marks takes long and they are read more than once.
    return Model(triples, *weigh(stage(marked, new_job_folder(docs.sparkSession, "toxicity"))))
