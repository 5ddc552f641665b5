"""Windows of bytes routed by content, so that equal windows meet in one task.

Every window of ``WINDOW`` bytes has an anchor: the smallest hash among its ``GRAM``-byte
strings. Equal windows have equal anchors wherever they stand. Neighbouring windows mostly
have their anchor at the same place and travel together as one segment.
"""

from __future__ import annotations

import numpy as np

from tidemark.llm.bytewords import BYTE_CODES, Block, mix

WINDOW = 100
GRAM = 32
# Low bits that hold a position while minima are taken; a text has less than 2^31 bytes.
_PLACE = np.uint64((1 << 31) - 1)

_P = 0x9E3779B97F4A7C15 | 1


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    h = BYTE_CODES[data]
    by, factor = 1, _P
    while by < GRAM:
        longer = h[: len(h) - by] * np.uint64(factor)
        longer += h[by:]
        h, by, factor = longer, 2 * by, factor * factor % 2**64
    return mix(h)


def _lowest(h: np.ndarray, width: int) -> np.ndarray:
    """Minimum over every run of ``width`` neighbours."""
    by, low = 1, h
    while 2 * by <= width:
        low, by = np.minimum(low[:-by], low[by:]), 2 * by
    return np.minimum(low[: len(low) - (width - by)], low[width - by :]) if width > by else low


def segments(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, windows, anchor) of each segment: ``windows`` consecutive windows with one
    anchor at one place, the first window at byte ``start`` of the text. Of equal anchors in a
    window the leftmost counts, so no two windows of a segment are equal."""
    begins, ends = block.bounds[:-1], block.bounds[1:]
    long = np.flatnonzero(ends - begins >= WINDOW)
    if not len(long):
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64)
    grams = _gram_hashes(block.data)
    keyed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    at = (_lowest(keyed, WINDOW - GRAM + 1) & _PLACE).astype(np.int64)
    n = len(at)
    opens = np.ones(n, bool)
    opens[1:] = at[1:] != at[:-1]
    opens[begins[long]] = True
    first = np.flatnonzero(opens)
    text = np.searchsorted(begins, first, "right") - 1
    stop = np.minimum(np.append(first[1:], n), ends[text] - WINDOW + 1)
    whole = stop > first
    first, text, stop = first[whole], text[whole], stop[whole]
    return text, first - begins[text], stop - first, grams[at[first]]
