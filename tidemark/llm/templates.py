"""Benchmark questions that documents repeat, also with other numbers, names or units.

Texts are canonicalised: numbers, capitalised names and units become typed placeholders. The
capitalised word that opens a sentence is read both ways, as a name and as it is written. An
item is split into windows of canonical words, and documents are searched for equal windows.
A place that holds enough of an item's windows is checked for consistency: a value of the item
must always stand for the same value there, so that a re-parameterised question is caught and
text that merely shares a sentence pattern is not. Each occurrence is checked by itself, so
several variants of a question in one document do not hide each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bytewords import ALNUM, UPPER, Block, Words, blocks, mix, runs_of, words

# Words in a window.
WINDOW = 5
# Share of an item that a document must hold, and of slots that must be consistent.
COVERAGE = 0.8
CONSISTENT = 0.8
# Words that a place must share with an item of which it lacks some, and words in a row, equal as
# written, that give an item away however long it is.
PART_WORDS = 8
QUOTED_WORDS = 13
# Words by which parts of one occurrence may be displaced, besides an eighth of the item's length.
SLACK = 4
# Windows of items that a task holds at a time (12 bytes each); more items take more passes.
WINDOWS_AT_ONCE = 1 << 22

UNITS = (
    "mm cm m km g kg mg lb lbs oz l ml s min h hr hrs ms gb mb kb inch inches foot feet yard yards mile miles "
    "meter meters metre metres kilometer kilometers kilometre kilometres gram grams kilogram kilograms pound pounds "
    "ounce ounces liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years dollar dollars cent cents euro euros percent degree degrees"
).split()

_NUMBER, _NAME, _UNIT = (mix(np.array([k], np.uint64))[0] for k in (1, 2, 3))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_SENTENCE_END = np.isin(np.arange(256), np.frombuffer(b".!?:;\n\"", np.uint8))


def canonical(block: Block) -> tuple[Words, np.ndarray, np.ndarray]:
    """(words with placeholders for hashes, hashes of the words as written, whether each word may
    also be a name).

    A word with a digit is a number. A capitalised word inside a sentence is a name; one that opens
    a sentence may be. Words are runs of letters, digits and non-ASCII characters.
    """
    w = words(block, ALNUM)
    if not len(w.hash):
        return w, w.hash, np.zeros(0, bool)
    units = words(next(blocks(pa.array([" ".join(UNITS)]))), ALNUM).hash
    digits = np.concatenate([[0], np.cumsum(_DIGIT[block.data])])
    ends = np.concatenate([[0], np.cumsum(_SENTENCE_END[block.data])])
    before = np.concatenate([[0], w.end[:-1]])
    opening = np.ones(len(w.hash), bool)
    opening[1:] = (w.text[1:] != w.text[:-1]) | (ends[w.start[1:]] > ends[before[1:]])
    capital = UPPER[block.data[w.start]]
    shape = np.where(np.isin(w.hash, units), _UNIT, w.hash)
    shape = np.where(capital & ~opening, _NAME, shape)
    shape = np.where(digits[w.end] > digits[w.start], _NUMBER, shape)
    return Words(w.text, w.start, w.end, shape), w.hash, capital & opening & (shape != _NUMBER)


def _windows(w: Words, either: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of ``size`` words inside one text, once for
    each way to read its ``either`` words: as they are or as names."""
    n = max(0, len(w.hash) - size + 1)
    first = np.flatnonzero(w.text[:n] == w.text[size - 1 :][:n])
    weight = np.cumprod(np.full(size, 0x9E3779B97F4A7C15, np.uint64))
    h = np.zeros(len(first), np.uint64)
    for k in range(size):
        h += w.hash[first + k] * weight[k]
    for k in range(size):
        also = either[first + k]
        named = h[also] + (_NAME - w.hash[first[also] + k]) * weight[k]
        first, h = np.append(first, first[also]), np.append(h, named)
    return first, mix(h)


def _slots(shape: np.ndarray, written: np.ndarray, either: np.ndarray) -> np.ndarray:
    """Whether each word of an item is a placeholder, or opens a sentence with a name of the item."""
    return np.isin(shape, np.array([_NUMBER, _NAME, _UNIT])) | (either & np.isin(written, written[shape == _NAME]))


def _equal(h: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, k) with ``h[i] == key[k]``; ``key`` is sorted."""
    lo, hi = np.searchsorted(key, h, "left"), np.searchsorted(key, h, "right")
    wide = hi - lo
    return np.repeat(np.arange(len(h)), wide), np.repeat(hi - np.cumsum(wide), wide) + np.arange(int(wide.sum()))


class Items:
    """Benchmark items of one pass: their windows, sorted for lookup, and slot values."""

    def __init__(self, ids: list, texts: list[str], window: int):
        self.ids, self.window = ids, window
        keys, item, at = [], [], []
        self.values: list[np.ndarray] = []
        self.slots: list[np.ndarray] = []
        for block in blocks(pa.array(texts, pa.string())):
            w, written, either = canonical(block)
            first, h = _windows(w, either, window)
            cuts = np.searchsorted(w.text, np.arange(len(block.bounds)))
            keys.append(h)
            item.append(w.text[first] + block.first)
            at.append(first - cuts[w.text[first]])
            self.values += [written[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            self.slots += [_slots(w.hash[a:b], written[a:b], either[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        empty = [np.zeros(0, np.int64)]
        key, item, at = (np.concatenate(x or empty) for x in (keys, item, at))
        order = np.argsort(key, kind="stable")
        self.key, self.item, self.at = key[order].astype(np.uint64), item[order], at[order]
        n_words = np.array([len(v) for v in self.values], np.int64)
        self.total = np.maximum(n_words - window + 1, 1)
        self.need = np.minimum(n_words, np.maximum(np.ceil(COVERAGE * n_words), PART_WORDS))
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in set(n_words[(n_words > 0) & (n_words < window)].tolist()):
            which = np.flatnonzero(n_words == size)
            whole = np.concatenate([self.values[i] for i in which])
            _, h = runs_of(Words(np.repeat(which, size), whole, whole, whole), size)
            order = np.argsort(h, kind="stable")
            self.short[size] = h[order], which[order]

    def find(self, block: Block) -> Iterator[tuple[int, int, int, int, float]]:
        """(text, item, windows found, windows of the item, consistency) of each pair of a text
        and an item that it gives away."""
        w, written, either = canonical(block)
        for size, (key, which) in self.short.items():
            first, h = runs_of(Words(w.text, w.start, w.end, written), size)
            place, spot = _equal(h, key)
            for text, i in np.unique(np.column_stack([w.text[first[place]], which[spot]]), axis=0).tolist():
                yield text, i, 1, 1, 1.0
        first, h = _windows(w, either, self.window)
        place, spot = _equal(h, self.key)
        here, item, at = first[place], self.item[spot], self.at[spot]
        if not len(here):
            return
        order = np.lexsort((at, here - at, item, w.text[here]))
        here, item, at = here[order], item[order], at[order]
        # Two windows may be equal in more than one reading.
        fresh = np.append(True, (here[1:] != here[:-1]) | (item[1:] != item[:-1]) | (at[1:] != at[:-1]))
        here, item, at = here[fresh], item[fresh], at[fresh]
        text, shift = w.text[here], here - at
        edge = np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]))
        pair = np.cumsum(edge) - 1
        enough = self._may_suffice(pair, item[edge], at)
        least = np.minimum(self.need, QUOTED_WORDS)
        # Windows of one occurrence have nearly the same shift. Pairs lie too far apart to mix.
        slack = SLACK + self.total[item] // 8
        key = pair * (np.ptp(shift) + slack.max() + 1) + shift - shift.min()
        near, far = np.searchsorted(key, key - slack, "left"), np.searchsorted(key, key + slack, "right")
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]) & enough[pair] & ((far - near) * self.window >= least[item]))
        size = np.searchsorted(key, key[heads], "right") - heads
        heads = heads[np.lexsort((-size, pair[heads]))]
        cuts = np.append(np.flatnonzero(edge), len(text))
        for k in np.flatnonzero(enough):
            a, b = cuts[k], cuts[k + 1]
            i = int(item[a])
            for c in heads[np.searchsorted(pair[heads], k) : np.searchsorted(pair[heads], k, "right")]:
                part = slice(near[c], far[c])
                closest = np.lexsort((np.abs(shift[part] - shift[c]), at[part]))
                closest = closest[np.unique(at[part][closest], return_index=True)[1]] + near[c]
                found = self._judged(i, at[closest], here[closest], written)
                if found:
                    break
            else:
                # Parts of an item that stand far apart count together if all of them agree.
                found = len(np.unique(at[a:b])) >= COVERAGE * self.total[i] and self._agreed(i, at[a:b], here[a:b], written)
            if found:
                yield int(text[a]), i, found[0], int(self.total[i]), found[1]

    def _may_suffice(self, pair: np.ndarray, item: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether all words that a pair shares, wherever they stand, could give its item away."""
        stride = int(at.max()) + 1 + self.window
        shared = np.unique(pair * stride + at)
        n_words = np.bincount(shared // stride, np.minimum(np.diff(shared, append=shared[-1] + self.window), self.window))
        return n_words >= np.minimum(self.need[item], QUOTED_WORDS)

    def _judged(self, i: int, at: np.ndarray, here: np.ndarray, written: np.ndarray) -> tuple[int, float] | None:
        """(windows found, consistency) if one occurrence gives item i away: the whole of it, or a
        quoted part. Its windows ``at``, in order and each once, stand at ``here``."""
        if np.minimum(np.diff(at, append=at[-1] + self.window), self.window).sum() >= self.need[i]:
            found = self._agreed(i, at, here, written)
            if found:
                return found
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(here) != 1)) + 1
        for a, b in zip([0, *breaks], [*breaks, len(at)]):
            n = b - a + self.window - 1
            if n >= QUOTED_WORDS and (self.values[i][at[a] : at[a] + n] == written[here[a] : here[a] + n]).sum() >= QUOTED_WORDS:
                found = self._agreed(i, at[a:b], here[a:b], written)
                if found:
                    return found
        return None

    def _agreed(self, i: int, at: np.ndarray, here: np.ndarray, written: np.ndarray) -> tuple[int, float] | None:
        """(windows found, consistency) if the slots of windows ``at`` of item i agree with the text."""
        reach = np.arange(self.window)
        mine, theirs = (at[:, None] + reach).ravel(), (here[:, None] + reach).ravel()
        # Unequal words that match are names, also where they open a sentence.
        slot = self.slots[i][mine] | (self.values[i][mine] != written[theirs])
        pairs = np.unique(np.column_stack([mine[slot], theirs[slot]]), axis=0)
        agree = _consistency(self.values[i][pairs[:, 0]], written[pairs[:, 1]])
        return (len(np.unique(at)), agree) if agree >= CONSISTENT else None


def _consistency(mine: np.ndarray, theirs: np.ndarray) -> float:
    """Share of slots whose value in the item stands for its usual counterpart in the text."""
    if not len(mine):
        return 1.0
    both, n = np.unique(np.column_stack([mine, theirs]), axis=0, return_counts=True)
    usual = {}
    for (value, _), k in zip(both.tolist(), n.tolist()):
        usual[value] = max(usual.get(value, 0), k)
    return sum(usual.values()) / int(n.sum())


def leaked_items(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, item_id, n_windows, item_windows, consistency) of every document and item where
    the document gives the item away: it holds at least ``COVERAGE`` of the item's words, or
    ``QUOTED_WORDS`` of them in a row, with consistent slots.

    An item with fewer than ``window`` words is one window and must stand as it is written, since
    with placeholders it would match nearly anything. Empty and null items match nothing; repeated
    items each count. Items are searched in passes of bounded size, every pass over all documents. A null
    text holds nothing. Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    listed = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    size = listed.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = 1 + size // (4 * WINDOWS_AT_ONCE)
    schema = "doc_id long, item_id long, n_windows long, item_windows long, consistency double"

    def search(rows: list) -> DataFrame:
        held = spark.sparkContext.broadcast([(r["item_id"], r["text"]) for r in rows])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items([i for i, _ in held.value], [t for _, t in held.value], window)
            for batch in batches:
                ids = batch.column(0)
                found = [
                    (ids[b.first + text].as_py(), known.ids[item], n, total, agree)
                    for b in blocks(batch.column(1))
                    for text, item, n, total, agree in known.find(b)
                ]
                columns = list(zip(*found)) or [[]] * 5
                types = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in schema.split(", ")])

        return docs.mapInArrow(run, schema)

    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    result = search(listed.where(part == 0).collect())
    for k in range(1, passes):
        result = result.unionByName(search(listed.where(part == k).collect()))
    return result


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair of a row of ``documents`` and a ``benchmark`` item that it gives away."""
    return leaked_items(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
