"""Canonical, length-limited Huffman codes over packed numbers.

A code is known by the bit length of each symbol. Bits are written in one
stream; every ``CHECKPOINT`` symbols its bit offset is noted, so a reader can
start at any checkpoint. ``decode`` reads all stretches between checkpoints
side by side: one table look-up yields the next symbol of each of them.
"""

from __future__ import annotations

import numpy as np

CHECKPOINT = 256
#: Code words with seven bits of shift must fit a 32-bit window.
LONGEST = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Bits per symbol of the best code with no word over ``max_bits`` (package-merge); 0 for unused symbols.

    A lone symbol gets one bit. ``max_bits`` must leave room for all used symbols.
    """
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) > 1 << max_bits or max_bits > LONGEST:
        raise ValueError(f"{len(used)} symbols need words of another length than {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    packages, single = np.empty(0), []
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        by = np.argsort(items, kind="stable")
        single.append(by < len(weights))
        items = items[by]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(order) - 2
    for level in reversed(single):
        symbols = int(level[:taken].sum())
        lengths[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


def code_words(lengths: np.ndarray) -> np.ndarray:
    """Canonical code words: in order of length, then symbol, each the next free word."""
    words = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        longest = int(lengths.max())
        room = np.int64(1) << (longest - lengths[order])
        starts = np.cumsum(room) - room
        words[order] = (starts >> (longest - lengths[order])).astype(np.uint64)
    return words


def encode(symbols: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit stream of the symbols, and the bit offset of every ``CHECKPOINT``-th one."""
    if not len(symbols):
        return b"", np.empty(0, np.int64)
    bits = lengths[symbols]
    ends = np.cumsum(bits)
    starts = ends - bits
    cell, shift = starts >> 6, (starts & 63).astype(np.uint64)
    high = words[symbols] << (64 - bits).astype(np.uint64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    out = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
    out[cell[first]] = np.bitwise_or.reduceat(high >> shift, first)
    over = np.flatnonzero((ends - 1) >> 6 > cell)
    out[cell[over] + 1] |= high[over] << (np.uint64(64) - shift[over])
    return out.astype(">u8").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::CHECKPOINT]


class Decoder:
    """Table of every window of the longest word's length: its first symbol and that symbol's bits."""

    def __init__(self, lengths: np.ndarray):
        self.window = max(1, int(lengths.max(initial=0)))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        room = 1 << (self.window - lengths[order])
        self.symbol = np.zeros(1 << self.window, np.uint32)
        self.symbol[: room.sum()] = np.repeat(order, room)
        self.bits = np.zeros(1 << self.window, np.int64)
        self.bits[: room.sum()] = np.repeat(lengths[order], room)

    def decode(self, stream: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` symbols of a stream, as unsigned 32-bit numbers."""
        b = np.zeros(len(stream) + 8, np.uint32)
        b[: len(stream)] = np.frombuffer(stream, np.uint8)
        windows = b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]
        at, last, mask = checkpoints.astype(np.int64), len(windows) - 1, (1 << self.window) - 1
        out = np.empty((min(n, CHECKPOINT), len(at)), np.uint32)
        for row in out:
            # The final stretch may be short; what it reads beyond its end is cut off below.
            found = windows[np.minimum(at >> 3, last)] >> (32 - self.window - (at & 7)).astype(np.uint32) & mask
            row[:] = self.symbol[found]
            at = at + self.bits[found]
        return out.T.ravel()[:n]
