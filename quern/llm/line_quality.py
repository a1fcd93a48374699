"""Clean texts line by line, then reject documents that lose too much.

A line fails when it is

* navigation: three or more separators, or a bar after every other word
* shouted: five words or more, most of them in capitals
* littered: as many symbols as words
* stuck: ten words or more, with fewer than a third of them different
* boilerplate: notices about cookies, rights, scripts or log-ins
* a fragment: under five words and no closing punctuation

Failing lines are cut. A document is kept if the base rules pass (at least 20
words, at most 30% of them in repeated passages of eight words) and at least
half of its word characters remain.

Null and empty texts have no words and are not kept. Texts of any length are
judged whole. Repeated rows get equal results.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
PASSAGE = 8
SEPARATORS = re.compile(r"[|»›·•]|(?<=\s)[>/-](?=\s)")
LITTER = re.compile(r"[#*$%&<>]")
CLOSED = re.compile(r"[.!?…:;。！？][\"'”’»)\]]*\s*$")
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|enable javascript|accept cookies"
    r"|log in to|sign up (?:for|to)|subscribe to our|click here|lorem ipsum",
    re.I,
)
MEASURES = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
    "base_failed:boolean,kept:boolean,cleaned:string>"
)


def repeated_words(words: list[bytes]) -> int:
    """Words inside passages of eight words that occur twice or more."""
    n = len(words) - PASSAGE + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    passage = np.zeros(n, np.uint64)
    for k in range(PASSAGE):
        passage = passage * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
        passage ^= passage >> np.uint64(29)
    order = np.argsort(passage)
    same = np.diff(passage[order]) == 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[PASSAGE : PASSAGE + n] -= again
    return int((np.cumsum(edges) > 0).sum())


def line_passes(line: str) -> bool:
    """Whether a line with words is text worth keeping."""
    words = line.split()
    n = len(words)
    bars = len(SEPARATORS.findall(line))
    if bars >= 3 or 2 * bars >= n > 1:
        return False
    if n >= 5 and 2 * sum(map(str.isupper, words)) > n:
        return False
    if len(LITTER.findall(line)) >= max(n, 3) or n >= 10 and 3 * len(set(words)) < n:
        return False
    return not (n < 5 and not CLOSED.search(line) or len(line) < 400 and BOILERPLATE.search(line))


def measure(text: str | None) -> tuple:
    """The measures of one text, in the order of ``MEASURES``."""
    text = text or ""
    words = text.encode().split()
    word_chars = len(text) - sum(map(text.count, BLANKS))
    symbols = sum(map(text.count, SYMBOLS))
    repeats, again, seen, left = repeated_words(words), 0, set(), []
    for line in text.split("\n"):
        if not line.strip(BLANKS):
            left.append(line)
            continue
        again += line in seen
        seen.add(line)
        if line_passes(line):
            left.append(line)
    failed = len(words) < 20 or 100 * repeats > 30 * len(words)
    cleaned = "\n".join(left)
    kept = not failed and 2 * (len(cleaned) - sum(map(cleaned.count, BLANKS))) >= word_chars
    return len(words), word_chars, symbols, again, repeats, failed, kept, cleaned


def _quality(texts: pa.Array) -> pa.Array:
    columns = list(zip(*map(measure, texts.to_pylist()), strict=True)) or [()] * 8
    kinds = [*[pa.int64()] * 5, pa.bool_(), pa.bool_(), pa.string()]
    names = [x.split(":")[0] for x in MEASURES[7:-1].split(",")]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def line_quality(text: Column | str) -> Column:
    """A struct with the measures of a text, the verdict ``kept``, and the ``cleaned`` text."""
    return F.arrow_udf(_quality, MEASURES)(text)
