"""Words and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

A task turns a block of texts into one byte array and finds words, word hashes and shingles
with array operations, so no Python loop runs over characters or words. Working memory is
about 60 bytes per byte of a block; a block holds at least one whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_ALL = np.arange(256)
# Byte classes: anything but ASCII white space; letters, digits and all non-ASCII bytes.
NOT_SPACE = ~np.isin(_ALL, [9, 10, 11, 12, 13, 32])
ALNUM = (_ALL >= 128) | np.isin(_ALL, np.frombuffer(b"0123456789", np.uint8)) | np.isin(_ALL | 32, np.arange(97, 123))
UPPER = (_ALL >= 65) & (_ALL <= 90)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all bits depend on all input bits (splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(256, dtype=np.uint64))
LOWER_CODES = BYTE_CODES[np.where(UPPER, _ALL | 32, _ALL)]


@dataclass
class Block:
    """Texts ``first`` to ``first + len(bounds) - 2`` of a batch; text i of the block is
    ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Splits a text column into blocks of about ``limit`` bytes; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + limit, "right")) - 1)
        yield Block(a, raw[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
        a = b


@dataclass
class Words:
    """Words of a block in order: text index, byte range and hash of the lower-cased bytes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def words(block: Block, members: np.ndarray = NOT_SPACE, codes: np.ndarray = LOWER_CODES) -> Words:
    """Maximal runs of ``members`` bytes inside each text. Only A-Z are lower-cased."""
    n = len(block.data)
    inside = members[block.data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = block.bounds[1:-1]
    cuts = cuts[cuts < n]
    opens[cuts] = inside[cuts]
    start = np.flatnonzero(opens)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    length = np.add.reduceat(inside, start, dtype=np.int64)
    at = np.arange(n) - start[np.maximum(np.cumsum(opens) - 1, 0)]
    power = np.cumprod(np.full(int(length.max()) + 1, 0x2545F4914F6CDD1D, np.uint64))
    part = codes[block.data] * power[np.where(inside, at, 0)]
    part[~inside] = 0
    text = np.searchsorted(block.bounds, start, "right") - 1
    return Words(text, start, start + length, mix(np.add.reduceat(part, start) + length.astype(np.uint64)))


def runs_of(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of ``size`` words inside one text."""
    n = len(w.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = w.hash[:n].copy()
    for k in range(1, size):
        h = h * np.uint64(0x9E3779B97F4A7C15 | 1) + w.hash[k : k + n]
    first = np.flatnonzero(w.text[:n] == w.text[size - 1 :])
    return first, mix(h[first])


def shingle_sets(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(values, bounds): the distinct shingles of text i are ``values[bounds[i]:bounds[i+1]]``
    in ascending order. A text of fewer than ``size`` words has one shingle, its whole word
    sequence; a text without words has none."""
    w = words(block)
    n_texts = len(block.bounds) - 1
    n_words = np.bincount(w.text, minlength=n_texts)
    first, h = runs_of(w, size)
    text = w.text[first]
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    if len(short):
        begins = np.cumsum(n_words) - n_words
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = n_words[short] > k
            whole[more] = whole[more] * np.uint64(0x9E3779B97F4A7C15 | 1) + w.hash[begins[short[more]] + k]
        text = np.concatenate([text, short])
        h = np.concatenate([h, mix(whole ^ mix(n_words[short].astype(np.uint64)))])
        order = np.argsort(text, kind="stable")
        text, h = text[order], h[order]
    bounds = np.searchsorted(text, np.arange(n_texts + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        h[a:b].sort()
    fresh = np.ones(len(h), bool)
    fresh[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return h[fresh], np.searchsorted(text[fresh], np.arange(n_texts + 1))
