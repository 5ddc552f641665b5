"""Burrows-Wheeler transforms of many short strings, merged without sorting again.

A collection is sorted by its rotations, each string closed by a terminator below every other
symbol. Sorted collections are merged by refining their interleave (Holt and McMillan,
"Merging of multi-string BWTs with applications", Bioinformatics 2014): start with the
collections one after another, then repeatedly reorder the interleave by the symbols that
precede each rotation. Each round sorts it by ``STEP`` more leading symbols, while the order
within each collection never changes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Symbols that one refinement round looks back; their codes fill 64 bits.
STEP = 8


@dataclass
class Collection:
    """Strings one after another as symbols, each with its terminator 0; string i is
    ``symbols[bounds[i]:bounds[i + 1]]``. UTF-8 never holds byte 255, so symbols fit a byte."""

    symbols: np.ndarray
    bounds: np.ndarray

    def ahead(self, by: int) -> np.ndarray:
        """For each position, the one ``by`` steps ahead on the ring of its own string."""
        n = np.diff(self.bounds)
        at = np.arange(self.bounds[-1]) + np.repeat(by % n, n)
        past = at >= np.repeat(self.bounds[1:], n)
        at[past] -= np.repeat(n, n)[past]
        return at

    def codes(self) -> np.ndarray:
        """The ``STEP`` symbols from each position on, as one order-preserving number."""
        code = self.symbols.astype(np.uint64)
        for by in (1, 2, 4):
            code = (code << np.uint64(8 * by)) | code[self.ahead(by)]
        return code


@dataclass
class Transform:
    """Rotations of a collection in order: where each starts, and the symbols before it."""

    start: np.ndarray
    before: np.ndarray


def join_strings(strings: list[bytes]) -> Collection:
    bounds = np.concatenate([[0], np.cumsum([len(s) + 1 for s in strings])])
    symbols = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)
    return Collection(symbols, bounds)


def transform(part: Collection) -> Transform:
    """Sorts the rotations of distinct strings by doubling the compared length."""
    codes = part.codes()
    rank, by, longest = codes, STEP, int(np.diff(part.bounds).max())
    while True:
        order = np.argsort(rank)
        ordered = rank[order]
        fresh = ordered[1:] != ordered[:-1]
        if by >= longest or fresh.all():
            break
        dense = np.zeros(len(rank), np.uint64)
        dense[order[1:]] = np.cumsum(fresh)
        rank = (dense << np.uint64(32)) | dense[part.ahead(by)]
        by *= 2
    return Transform(order, codes[part.ahead(-STEP)][order])


def _stable_order(codes: np.ndarray) -> np.ndarray:
    """Stable order of 32-bit codes from two passes over 16 bits."""
    order = np.argsort(codes.astype(np.uint16), kind="stable")
    high = (codes >> np.uint32(16)).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


def merge(shards: list[Transform], offsets: list[int], depth: int) -> np.ndarray:
    """Starts of all rotations in the joined collection, ordered by ``depth`` leading symbols
    or more. ``offsets`` say where each shard begins there. Only the shards' transforms and
    their interleave are read, never the strings."""
    start = np.concatenate([t.start + at for t, at in zip(shards, offsets)])
    if len(shards) == 1:
        return start
    codes = np.concatenate([t.before for t in shards])
    order = np.argsort(codes)
    before = np.zeros(len(codes), np.uint32)
    before[order[1:]] = np.cumsum(codes[order[1:]] != codes[order[:-1]])
    firsts = np.cumsum([0] + [len(t.start) for t in shards])
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), np.diff(firsts))
    entry = np.arange(len(start), dtype=np.int32)
    for _ in range(-(-depth // STEP)):
        moved = source[_stable_order(before[entry])]
        if np.array_equal(moved, source):
            break
        source = moved
        for k in range(len(shards)):
            entry[source == k] = np.arange(firsts[k], firsts[k + 1])
    return start[entry]
