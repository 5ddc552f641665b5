"""Removal of repeated passages: every byte that an equal, earlier window covers goes.

All windows of 100 bytes of all texts are compared, whatever their position. The first place
of each window is kept: the smallest doc_id, then the smallest offset.

1. Windows travel in segments to the task of their anchor (see ``passages``). Segments whose
   anchor stands nowhere else hold nothing repeated and are dropped before their text is read.
2. Copies of a whole segment need no sorting: all but the first are repeated throughout.
3. Where one anchor stands in different segments, sorting decides. Each task sorts its
   segments shard by shard into Burrows-Wheeler transforms, merges those by refining their
   interleave (see ``bwt``), and reads intervals of rotations with a common prefix of a window
   or more. Every window of an interval but the first is repeated.
4. An anchor with more segments than a task should sort, such as a short line that stands in many
   texts with different surroundings, is spread by the hashes of its single windows.

Copies within one batch of rows are taken out before the shuffle, so a text that fills a third
of the corpus does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.llm.bwt import Collection, join_strings, merge, transform
from tidemark.llm.bytewords import blocks
from tidemark.llm.passages import GRAM, WINDOW, segments
from tidemark.llm.staging import staged

# Bytes of segments that one task sorts and merges at a time, and bytes of one shard.
GROUP_BYTES = 1 << 20
SHARD_BYTES = 1 << 19
# Bytes of the longest segment, and segments whose windows are hashed at a time.
SEGMENT_BYTES = 2 * WINDOW - GRAM
SEGMENTS_AT_ONCE = 4096

_SEGMENT = "anchor long, segment long, doc_id long, start int, windows int, twin boolean"


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        found = []
        for block in blocks(batch.column(1)):
            text, start, windows, anchor = segments(block)
            at = (block.bounds[text] + start).tolist()
            raw = block.data.tobytes()
            digest = xxhash.xxh3_64_intdigest
            content = [digest(raw[a : a + n + WINDOW - 1]) for a, n in zip(at, windows.tolist())]
            found.append((anchor, np.array(content, np.uint64), ids[block.first + text], start, windows))
        anchor, content, doc, start, windows = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 5
        order = np.lexsort((start, doc, content, anchor))
        anchor, content, doc, start, windows = (x[order] for x in (anchor, content, doc, start, windows))
        same = np.zeros(len(anchor), bool)
        same[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
        leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
        again = (doc == doc[leader]) & (start == start[leader])
        keep = ~same | ~again
        twin = same & ~again
        # A twin needs no partner any more; its own place spreads it over all tasks.
        anchor = np.where(twin, content ^ (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ start.astype(np.uint64), anchor)
        columns = [anchor.astype(np.uint64).view(np.int64), content.astype(np.uint64).view(np.int64), doc, start.astype(np.int32), windows.astype(np.int32), twin]
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in columns], ["anchor", "segment", "doc_id", "start", "windows", "twin"])


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, doc_id, start, windows, content) of the wanted segments of each text."""
    for batch in batches:
        columns: list[list] = [[], [], [], [], []]
        for doc, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            raw = text.encode()
            for x in wanted:
                row = x["anchor"], doc, x["start"], x["windows"], raw[x["start"] : x["start"] + x["windows"] + WINDOW - 1]
                for column, value in zip(columns, row):
                    column.append(value)
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "doc_id", "start", "windows", "content"]
        )


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, content, doc_id, start) of every window of the wanted segments, content as a hash."""
    for batch in _cut_segments(batches):
        for at in range(0, batch.num_rows, SEGMENTS_AT_ONCE):
            part = batch.slice(at, SEGMENTS_AT_ONCE)
            anchor, doc, start, windows = (part.column(k).to_numpy() for k in range(4))
            digest = xxhash.xxh3_64_intdigest
            content = [digest(raw[k : k + WINDOW]) for raw, n in zip(part.column(4).to_pylist(), windows.tolist()) for k in range(n)]
            offset = np.arange(len(content)) - np.repeat(np.cumsum(windows) - windows, windows)
            columns = [np.repeat(anchor, windows), np.array(content, np.uint64).view(np.int64), np.repeat(doc, windows), np.repeat(start, windows) + offset]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype()), t) for c, t in zip(columns, types)], ["anchor", "content", "doc_id", "start"])


def repeated_windows(strings: list[bytes], windows: np.ndarray, place: np.ndarray, shard_bytes: int = SHARD_BYTES):
    """(string, first, last) runs of windows that also stand at an earlier place.

    Window k of string i stands at ``place[i] + k``.
    """
    whole = join_strings(strings)
    n = np.diff(whole.bounds)
    cuts = np.flatnonzero(np.diff(whole.bounds[:-1] // shard_bytes, prepend=-1))
    shards, offsets = [], []
    for a, b in zip(cuts, np.append(cuts[1:], len(strings))):
        lo, hi = whole.bounds[a], whole.bounds[b]
        shards.append(transform(Collection(whole.symbols[lo:hi], whole.bounds[a : b + 1] - lo)))
        offsets.append(lo)
    ordered = merge(shards, offsets, WINDOW)
    string = np.repeat(np.arange(len(strings)), n)
    offset = np.arange(len(string)) - whole.bounds[string]
    ordered = ordered[(offset < windows[string])[ordered]]
    codes = whole.codes()
    opens = np.zeros(len(ordered), bool)
    opens[:1] = True
    for by in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        code = codes[ordered + by]
        opens[1:] |= code[1:] != code[:-1]
    at = place[string[ordered]] + offset[ordered]
    first = np.minimum.reduceat(at, np.flatnonzero(opens))
    repeated = np.zeros(len(string) + 1, np.int8)
    repeated[ordered[at > first[np.cumsum(opens) - 1]]] = 1
    edge = np.diff(repeated, prepend=0)
    lo, hi = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return string[lo], offset[lo], offset[hi - 1]


def _merge_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates("content", ignore_index=True)
    start = rows["start"].to_numpy(np.int64)
    doc = rows["doc_id"].to_numpy()
    place = (np.unique(doc, return_inverse=True)[1].astype(np.int64) << 32) + start
    which, first, last = repeated_windows(rows["content"].tolist(), rows["windows"].to_numpy(), place)
    return pd.DataFrame({"doc_id": doc[which], "span": ((start[which] + first) << 32) + start[which] + last + WINDOW})


def merged(span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the ranges that packed spans cover together, in order."""
    span = np.sort(span)
    lo, hi = span >> 32, np.maximum.accumulate(span & 0xFFFFFFFF)
    opens = np.append(True, lo[1:] > hi[:-1])
    return lo[opens], hi[np.append(opens[1:], True)]


def without_spans(text: str, span: np.ndarray) -> bytes:
    lo, hi = merged(span)
    raw = text.encode()
    return b"".join(raw[a:b] for a, b in zip([0, *hi.tolist()], [*lo.tolist(), len(raw)]))


@F.pandas_udf(StringType())
def cut_text(text: pd.Series, span: pd.Series) -> pd.Series:
    """Texts without their spans; a character that a span cuts through goes as a whole."""
    return pd.Series(
        [t if s is None or t is None else without_spans(t, np.asarray(s, np.int64)).decode("utf-8", "ignore") for t, s in zip(text, span)],
        dtype=object,
    )


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch.column(1), batch.column(2)):
            text = text.as_py() or ""
            span = found.values.to_numpy(zero_copy_only=False) if found.is_valid else np.zeros(0, np.int64)
            kept.append(without_spans(text, span) if len(span) else text.encode())
            lo, hi = merged(span) if len(span) else (span, span)
            spans.append([{"start": a, "end": b} for a, b in zip(lo.tolist(), hi.tolist())])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, pair)], ["doc_id", "kept", "spans"])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, span array<long>): where each text repeats an earlier window, as byte ranges
    ``start * 2^32 + end`` that may overlap; documents that repeat nothing have no row.

    Rows repeating a doc_id are one place: they do not repeat each other. Rows without doc_id or
    text match nothing. Other columns are ignored.
    """
    known = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    place = F.struct("doc_id", "start")
    found = staged(
        known.where(F.octet_length("text") >= WINDOW)
        .mapInArrow(_find_segments, _SEGMENT)
        .selectExpr(
            "*",
            "count(*) over (partition by anchor) as n",
            "min(segment) over (partition by anchor) <> max(segment) over (partition by anchor) as mixed",
            "min(struct(doc_id, start)) over (partition by anchor, segment) as first",
        )
        .where("twin or n > 1"),
        "segments",
    )
    later = F.col("twin") | (place != F.col("first"))
    copies = found.where(later).select(
        "doc_id", (F.shiftleft(F.col("start").cast("long"), 32) + F.col("start") + F.col("windows") + (WINDOW - 1)).alias("span")
    )
    compared = found.where(~later & F.col("mixed"))
    crowded = F.col("n") > GROUP_BYTES // SEGMENT_BYTES
    total, crowds = compared.agg(F.sum(F.when(~crowded, F.col("windows") + WINDOW)), F.max(crowded)).first()

    def texts_with(rows: DataFrame) -> DataFrame:
        wanted = rows.groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "start", "windows")).alias("wanted"))
        return known.join(wanted, "doc_id").select("doc_id", "text", "wanted")

    intervals = (
        texts_with(compared.where(~crowded))
        .mapInArrow(_cut_segments, "anchor long, doc_id long, start int, windows int, content binary")
        .withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(1 + (total or 0) // GROUP_BYTES)))
        .groupBy("group")
        .applyInPandas(_merge_group, "doc_id long, span long")
    )
    if crowds:
        single = texts_with(compared.where(crowded)).mapInArrow(_hash_windows, "anchor long, content long, doc_id long, start int")
        ends = single.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        # Read back, so that a window found in very many texts can be split over tasks in the join.
        shared = staged(ends.where("first <> last").drop("last"), "shared_windows")
        again = single.join(shared, ["anchor", "content"]).where(place != F.col("first"))
        intervals = intervals.unionByName(again.select("doc_id", (F.shiftleft(F.col("start").cast("long"), 32) + F.col("start") + WINDOW).alias("span")))
    return copies.unionByName(intervals).groupBy("doc_id").agg(F.collect_list("span").alias("span"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, kept binary, spans array<struct<start, end>>) for every row of ``documents``.

    ``kept`` holds the UTF-8 bytes that remain, ``spans`` the byte ranges removed, in order and
    never touching. A null text is empty. See ``repeated_spans`` for repeated and missing ids.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.join(repeated_spans(docs), "doc_id", "left").select("doc_id", "text", "span").mapInArrow(
        _cut_spans, "doc_id long, kept binary, spans array<struct<start: long, end: long>>"
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What the removal of repeated 100-byte passages takes from each row of ``documents``."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return without_repeats(documents).select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
