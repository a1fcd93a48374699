"""Byte-pair encoding by a deterministic automaton over token labels.

The automaton starts with one state and an arc for every byte. Each merge
``a + b -> ab``, taken in order, adds a gadget: the state that label ``a``
enters is replaced by a copy without the arc ``b``, and every state from which
``a`` and then ``b`` could be read gets an arc ``ab`` that enters the state of
``b``. After the last merge, the only label sequence that the automaton accepts
for a word is its encoding.

Written out, the table of arcs has vocabulary x vocabulary cells. Only what
each gadget changes is stored: one arc removed, one arc added. A cell of the
table is worked out when a word first needs it and is kept from then on.

Words are split as the tokenizer file says. Encoding a word steps through its positions: the last
label of each prefix is the one label that ends there and has an arc from the
state of the prefix before it. Decoding emits the labels of the ids, joined
by blanks.

Null text: no ids. Empty text: no ids. Texts of any length are encoded whole.
The strings of special tokens inside a text become their ids, as the
tokenizers library does by default.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quern.llm.columns import joined, packed, release_unused, slices

#: White space of Unicode; ``str.split`` also cuts at the four separators U+001C to U+001F.
SPACES = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
#: Words, and chunks of text, kept by a worker; beyond it the memory starts afresh, which changes speed only.
KEPT_WORDS = 400_000
KEPT_CHUNKS = 200_000
LAST_LATIN = "\u024f"
NO_LABEL = -2  # the start of a word; no merge removes arcs there
NEVER = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else the next free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(free)) for b in range(256)]


def chunks(text: str) -> list[str]:
    """The runs between white space."""
    if SEPARATORS.search(text):
        return [x for x in SPACES.split(text) if x]
    return text.split()


class MergeAutomaton:
    """Labels, arcs and word encoder of one tokenizer file."""

    def __init__(self, labels: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        inner = {x: i for x, i in labels.items() if not suffix or not x.endswith(suffix)}
        self.ends = {x.removesuffix(suffix): i for x, i in labels.items() if x.endswith(suffix)}
        # Labels inside a word, and with -1 their beginnings, so that a search stops where no label goes on.
        self.steps = {x[:n]: -1 for x in inner for n in range(1, len(x))} | inner
        self.born: dict[int, int] = {}
        self.first: dict[int, int] = {}
        self.enters: dict[int, int] = {}
        self.removed: dict[tuple[int, int], int] = {}
        for step, (a, b) in enumerate(merges):
            self._add_gadget(step, labels[a], labels[b], labels[a + b])
        self.arcs: dict[tuple[int, int], bool] = {}

    def _add_gadget(self, step: int, a: int, b: int, ab: int) -> None:
        self.removed[a, b] = step  # the state that a enters is copied without this arc
        self.born[ab], self.first[ab], self.enters[ab] = step, a, b

    def has_arc(self, state: int, label: int) -> bool:
        """Whether ``label`` can follow ``state``, the state that a label enters.

        The state was copied from that of the label's last part, and the arc
        grew out of the arc of its first part; the arc is missing if any of
        them was removed while both were in use.
        """
        known = self.arcs.get((state, label))
        if known is None:
            known = self.arcs[state, label] = self._resolve(state, label)
        return known

    def _resolve(self, state: int, label: int) -> bool:
        s, s_until = state, NEVER
        while s is not None:
            t, t_until = label, NEVER
            while t is not None:
                step = self.removed.get((s, t), NEVER)
                if step < s_until and step <= t_until and step != NEVER:
                    return False
                t_until, t = self.born.get(t, -1), self.first.get(t)
            s_until, s = self.born.get(s, -1), self.enters.get(s)
        return True

    def encode(self, word: str) -> list[int]:
        """The labels of one word, written in byte letters."""
        n, steps, arcs, ends = len(word), self.steps, self.arcs, self.ends
        whole = ends.get(word)
        if whole is not None:
            return [whole]
        last = [-1] * (n + 1)  # the last label of each prefix: only one has an arc from the state before it
        begin = [0] * (n + 1)
        last[0] = NO_LABEL
        for at in range(n):
            state = last[at]
            if state == -1:
                continue
            for end in range(at + 1, n):
                label = steps.get(word[at:end])
                if label is None:
                    break
                if label >= 0 and last[end] == -1:
                    known = arcs.get((state, label))
                    if self.has_arc(state, label) if known is None else known:
                        last[end], begin[end] = label, at
            label = ends.get(word[at:])
            if label is not None and self.has_arc(state, label):
                last[n], begin[n] = label, at
                break
        out = []
        while n > 0:
            if last[n] == -1:
                raise ValueError(f"no label covers {word[:n]!r}")
            out.append(last[n])
            n = begin[n]
        return out[::-1]


class TextEncoder(dict):
    """Packed ids by chunk of text, worked out when first asked for."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        labels = {x: i for x, i in model["vocab"].items() if x not in special}
        self.automaton = MergeAutomaton(labels, merges, model["end_of_word_suffix"] or "")
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.letters = byte_letters()
        self.rules = Tokenizer.from_str(tokenizer_json)
        self.words: dict[str, bytes] = {}

    def _split(self, part: str) -> list[str]:
        """The words of a chunk, in byte letters.

        Latin letters need no composing. Which other characters are letters
        depends on the Unicode version, so those chunks go through the
        tokenizer's own normaliser and splitter.
        """
        if part and max(part) > LAST_LATIN:
            return [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(part))]
        words = self.split.findall(part.lower())
        return words if part.isascii() and part.isprintable() else ["".join([self.letters[b] for b in w.encode()]) for w in words]

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) >= KEPT_WORDS:
                self.words.clear()
            ids = self.words[word] = np.array(self.automaton.encode(word), "<u4").tobytes()
        return ids

    def __missing__(self, chunk: str) -> bytes:
        if self.special_split and "<" in chunk:
            parts = self.special_split.split(chunk)
        else:
            parts = [chunk]
        out = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                out += map(self._word, self._split(part))
        ids = b"".join(out)
        if len(chunk) < 40:
            if len(self) >= KEPT_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.__getitem__, chunks(text))) if text else b""


def decode_ids(ids: pa.Array, names: pa.Array) -> pa.Array:
    """The labels of each row's packed ids, joined by blanks."""
    numbers, starts = packed(ids, "<u4")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), names.take(pa.array(numbers))), " ")


@lru_cache(maxsize=2)
def label_names(tokenizer_json: str) -> pa.Array:
    """All labels in order of their ids."""
    spec = json.loads(tokenizer_json)
    names = spec["model"]["vocab"] | {x["content"]: x["id"] for x in spec["added_tokens"]}
    return pa.array(sorted(names, key=names.get))


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept by each worker between tasks."""
    return TextEncoder(tokenizer_json)


class BpeCodec:
    """Column functions that encode and decode with one tokenizer file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = spark.sparkContext.broadcast(f.read())  # as large as the vocabulary, whatever the data

        @F.arrow_udf("binary")
        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = text_encoder(spec.value)
            for column in texts:
                yield joined([pa.array(map(encoder.ids, x.to_pylist()), pa.binary()) for x in slices(column)], pa.binary())
                release_unused()

        @F.arrow_udf("string")
        def decode(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
            names = label_names(spec.value)
            for column in ids:
                yield joined([decode_ids(x, names) for x in slices(column)], pa.string())
                release_unused()

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Packed ids (little-endian unsigned 32-bit) of a text column."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Text of a column of packed ids: their labels, joined by blanks."""
        return self._decode(ids)
