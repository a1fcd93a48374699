"""Sets of hashed word shingles, and keys that near-equal sets share."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Coordinates of a count vector.
GROUPS = 256


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambled unsigned 64-bit numbers; different inputs give different outputs."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text of fewer words is one shingle, one without words none.

    A-Z is lower-cased; words lie between blanks, tabs and line ends.
    """
    cut = (text or "").encode().lower().split()
    if not cut:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, cut), np.uint64, len(cut))
    size = min(words, len(cut))
    out = np.full(len(cut) - size + 1, size, np.uint64)
    for k in range(size):
        out = mixed(out) + hashes[k : k + len(out)]
    return np.unique(mixed(out))


def counts(hashes: np.ndarray) -> np.ndarray:
    """How many members fall into each of ``GROUPS`` groups."""
    return np.bincount((hashes >> np.uint64(56)).astype(np.int64), minlength=GROUPS)


def most_different(n: int, percent: int) -> int:
    """The most members that are in only one of a set of ``n`` and a set at least ``percent`` similar and no smaller."""
    return n * (100 - percent) // percent


def level(n: int) -> int:
    """Sets of similar size share a level; each spans sizes up to twice its least."""
    return 0 if n < 12 else 1 if n < 64 else n.bit_length() - 5


def _groups_of(at: int) -> int:
    return (256, 40)[at] if at < 2 else max(40, (1 << (at + 5)) * 5 // 16)


def _least(at: int) -> int:
    return (0, 12, 64)[at] if at < 3 else 1 << (at + 4)


def shared_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set; two sets at least ``percent`` similar have one in common.

    Members are dealt into groups by hash, and a key stands for the members of
    one group. Similar sets differ in at most ``most_different`` members, which
    spoil as many groups, so one more group with members is enough. (A set
    with members in fewer groups than that has odds under one in 10^11.)
    """
    n = len(hashes)
    if not n:
        return hashes
    out = []
    for at in {level(n), level(-(-n * percent // 100))}:  # also the level of smaller partners
        groups = _groups_of(at)
        group = hashes % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        first = np.flatnonzero(np.diff(group[order], prepend=np.uint64(groups)))
        members = np.add.reduceat(mixed(hashes[order] + np.uint64(at)), first)
        keys = mixed(members + group[order][first] * np.uint64(0x9E3779B97F4A7C15))
        out.append(keys[: most_different(n, percent) + 1])
    return np.concatenate(out)
