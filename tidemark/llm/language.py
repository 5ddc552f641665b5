"""Language of a text by cross-parsing: which language's sample explains it in fewest phrases.

For each language a suffix automaton of labelled text recognises every string that occurs in
that text. A new text is parsed greedily into the longest phrases that the automaton knows; the
number of phrases estimates the cross-entropy between the text and the language (Ziv and Merhav,
1993). The language with the fewest phrases, weighed by the length of its sample, wins.

The automaton is laid out as one table from (state, letter) to the next state, in which a phrase
that ends leads straight to the state of the letter that starts the next one. Thousands of text
pieces then advance together, one letter at a time, by array lookups.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Labelled documents and letters that one language is learned from.
SAMPLE_DOCUMENTS = 40
SAMPLE_LETTERS = 40_000
# Places, spread over a long document, that its share of the letters comes from.
EXCERPTS = 4
# Letters parsed in one go; a phrase ends where a piece does.
PIECE = 512
PIECES_TOGETHER = 4096
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Lower-case code point of every letter; 0 for all that is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for c in range(sys.maxunicode + 1):
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0])
    return table


def letters(text: str) -> np.ndarray:
    """Lower-case letters as code points, with a single 0 between words."""
    codes = _folded()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)
    return codes[keep]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring, state 0 first."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = link[new] = twin
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = twin
                    p = link[p]
        last = new
    return step


class Languages:
    """Parsing tables of all languages. Symbol 0 is the gap between words, symbol 1 a letter that
    no sample holds."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in samples]
        texts = [letters(text) for _, text in samples]
        alphabet = np.unique(np.concatenate(texts))
        self.alphabet = alphabet[alphabet > 0]
        width = len(self.alphabet) + 2
        self.tables, self.bits = [], np.array([np.log2(max(2, len(t))) for t in texts])
        for text in texts:
            step = suffix_automaton(self.symbols(text).tolist())
            table = np.full((len(step), width), -1, np.int32)
            for state, to in enumerate(step):
                for c, target in to.items():
                    table[state, c] = target
            # A phrase that cannot go on ends; the letter starts the next phrase. The sign bit
            # marks the end, and a letter unknown to the sample is a phrase by itself.
            restart = np.where(table[0] >= 0, table[0], 0)
            table = np.where(table >= 0, table, ~restart)
            self.tables.append(np.ascontiguousarray(table).ravel())
        self.width = width

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.alphabet):
            return np.where(codes > 0, 1, 0)
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(codes == 0, 0, np.where(self.alphabet[at] == codes, at + 2, 1))

    def phrases(self, pieces: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Phrases of each piece (column of ``pieces``) in each language. Pieces are ordered by
        falling length."""
        total = np.empty((len(self.tables), pieces.shape[1]))
        active = np.searchsorted(-length, -np.arange(pieces.shape[0]), "left")
        for k, table in enumerate(self.tables):
            state, ends = np.zeros(pieces.shape[1], np.int32), np.ones(pieces.shape[1], np.int32)
            for row, n in zip(pieces, active):
                now = table[state[:n] * self.width + row[:n]]
                ended = now >> 31
                ends[:n] -= ended
                state[:n] = now ^ ended
            total[k] = ends
        return total

    def bits_per_text(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(bits to describe each text in each language, number of letters)."""
        parts = [self.symbols(letters(t or "")) for t in texts]
        size = np.array([len(p) for p in parts], np.int64)
        bits = np.zeros((len(texts), len(self.names)))
        owner = np.repeat(np.arange(len(parts)), -(-size // PIECE))
        pieces = [p[a : a + PIECE] for p in parts for a in range(0, len(p), PIECE)]
        order = np.argsort([-len(p) for p in pieces], kind="stable")
        for at in range(0, len(order), PIECES_TOGETHER):
            chosen = order[at : at + PIECES_TOGETHER]
            length = np.array([len(pieces[i]) for i in chosen])
            grid = np.zeros((int(length[0]), len(chosen)), np.int32)
            for column, i in enumerate(chosen):
                grid[: length[column], column] = pieces[i]
            np.add.at(bits, owner[chosen], (self.phrases(grid, length) * self.bits[:, None]).T)
        return bits, np.array([int((p > 0).sum()) for p in parts])


@lru_cache(maxsize=2)
def learned(samples: tuple[tuple[str, str], ...]) -> Languages:
    """One worker process serves many tasks with the same samples."""
    return Languages(samples)


def excerpts(text: Column, size: Column) -> Column:
    """``size`` characters from places spread evenly over ``text``, or all of a shorter one."""
    part = F.floor(size / EXCERPTS).cast("int")
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(EXCERPTS - 1)), lambda i: (1 + F.floor(i * (F.length(text) - part) / (EXCERPTS - 1))).cast("int")
    )
    return F.when(F.length(text) <= size, text).otherwise(F.array_join(F.transform(starts, lambda at: F.substr(text, at, part)), "\n"))


def language_samples(documents: DataFrame, training: Column) -> tuple[tuple[str, str], ...]:
    """(language, text) from up to ``SAMPLE_DOCUMENTS`` documents each, chosen by hash. All have an
    equal share in the letters, so that no long or mislabelled one makes up the sample."""
    known = documents.where(training & F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "lang", "text")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCUMENTS)
    chosen = chosen.withColumn("share", SAMPLE_LETTERS / F.count(F.lit(1)).over(Window.partitionBy("lang")))
    rows = known.join(F.broadcast(chosen), ["doc_id", "lang"]).groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("rank", excerpts(F.col("text"), F.col("share")).alias("text")))).alias("texts")
    )
    return tuple((r["lang"], "\n".join(t["text"] for t in r["texts"])) for r in rows.orderBy("lang").collect())


def predicted_languages(documents: DataFrame, training: Column) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``documents`` (doc_id, text, lang).

    Samples come from rows for which ``training`` holds and lang is known. ``lang_pred`` is "und"
    with score 0 where the text is null or has no letter, or nothing could be learned. ``score``
    is the share of probability that the shortest description gives the language; ties go to the
    first in alphabetical order. Other columns are ignored.
    """
    samples = language_samples(documents, training)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = learned(samples) if samples else None
        for batch in batches:
            names, scores = [], []
            for at in range(0, batch.num_rows, 500):
                texts = batch.column(1).slice(at, 500).to_pylist()
                if languages is None:
                    names += [UNKNOWN] * len(texts)
                    scores += [0.0] * len(texts)
                    continue
                bits, n = languages.bits_per_text(texts)
                best = bits.argmin(axis=1)
                share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                names += [languages.names[b] if k else UNKNOWN for b, k in zip(best.tolist(), n.tolist())]
                scores += np.where(n > 0, share, 0.0).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every row of ``documents``; ``held_out`` rows took no part in learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return predicted_languages(documents, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
