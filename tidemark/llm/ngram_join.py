"""Documents whose word n-gram sets are nearly equal, by a token-group matrix.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
Similar documents are put into groups; a matrix holds, for each group, the union of its
members' shingles, so that a document is compared only with groups whose union can hold
enough of its shingles, and all other groups stay closed (Li et al., "LES3: Learning-based
Exact Set Similarity Search", VLDB 2021).

How the exact join stays small on a cluster:

- Documents with equal sets are one class, represented by the smallest id.
- The matrix holds only each document's *rarest* shingles. Sets that reach the threshold
  share at least k of the first ``n - ceil(t * n) + k`` shingles in any common order, so
  nothing is lost by dropping documents that share fewer with all others together, and ordering
  by corpus frequency keeps passages that many documents quote out of the matrix. The order comes from the most frequent shingles, counted over all
  documents; their number is fixed, so the list that each task gets has a fixed size.
- Groups are keyed by the shingle that most candidates share and by size class, and a group
  is split into blocks of bounded size. Only pairs of blocks with a common matrix entry and
  neighbouring size classes are opened, each in a task of its own.
- An opened pair of blocks returns links that connect what belongs together, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bytewords import blocks, shingle_sets
from tidemark.llm.staging import discard, staged
from tidemark.operators.identity import connected_components

# Shingles whose frequency is known to every task (16 bytes each).
FREQUENT = 1 << 17
# Shingles counted together before a task reports repeated ones.
COUNTED_TOGETHER = 1 << 22
# Rare shingles that linked documents share at least, if they have so many.
SHARED = 8
# Most shingles and documents in a block of a group.
BLOCK_SHINGLES = 1 << 20
BLOCK_DOCUMENTS = 1024
# Linkable documents, and pairs of opened blocks, up to which their ids go to every task (about 40
# bytes each); beyond, the texts are joined with them by a shuffle.
SENT_IDS = 1 << 20


def _profiles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digest = [], []
            for block in blocks(batch.column(1)):
                values, at = shingle_sets(block, size)
                n.extend(np.diff(at).tolist())
                raw = values.tobytes()
                digest.extend(
                    hashlib.blake2b(raw[8 * a : 8 * b], digest_size=16).digest() if b > a else None
                    for a, b in zip(at[:-1].tolist(), at[1:].tolist())
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(digest, pa.binary())], ["doc_id", "n", "digest"]
            )

    return run


def _repeated(size: int, together: int):
    def report(parts: list[np.ndarray]) -> pa.RecordBatch:
        values, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(values[n > 1].view(np.int64)), pa.array(n[n > 1], pa.int64())], ["shingle", "n"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                parts.append(shingle_sets(block, size)[0])
                held += len(parts[-1])
                if held >= together:
                    yield report(parts)
                    parts, held = [], 0
        if parts:
            yield report(parts)

    return run


def _rarest(size: int, percent: int, frequent, counts):
    """Each document's rarest shingles, as many as the threshold needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, often = np.frombuffer(frequent.value, np.uint64), np.frombuffer(counts.value, np.int64)
        seen: set[bytes] = set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in blocks(batch.column(1)):
                values, at = shingle_sets(block, size)
                rank = np.zeros(len(values), np.int64)
                if len(common):
                    spot = np.minimum(np.searchsorted(common, values), len(common) - 1)
                    rank = np.where(common[spot] == values, often[spot], 0)
                shingle, doc = [], []
                for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                    if b == a:
                        continue
                    # Copies of a document read before by this task add nothing.
                    key = hashlib.blake2b(values[a:b].tobytes(), digest_size=16).digest()
                    if key in seen:
                        continue
                    seen.add(key)
                    take = (b - a) - -(-percent * (b - a) // 100) + SHARED
                    rare = values[a:b]
                    if take < b - a:
                        rare = rare[np.argsort(rank[a:b], kind="stable")[:take]]
                    shingle.append(rare)
                    doc.append(np.full(len(rare), ids[block.first + i], np.int64))
                if shingle:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(shingle).view(np.int64)), pa.array(np.concatenate(doc))], ["shingle", "doc_id"]
                    )

    return run


def _member_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: list[bytes] = []
            for block in blocks(batch.column(1)):
                values, at = shingle_sets(block, size)
                raw = values.tobytes()
                sets.extend(raw[8 * a : 8 * b] for a, b in zip(at[:-1].tolist(), at[1:].tolist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sets, pa.binary())], ["doc_id", "block", "shingles"]
            )

    return run


def _open_blocks(percent: int):
    """Compares the documents of two blocks (or of one with itself) through the lists of
    documents that hold each shingle; returns links that span each connected set."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        ids = rows["doc_id"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        n = np.array([len(s) for s in sets])
        tokens, holder = np.concatenate(sets), np.repeat(np.arange(len(sets)), n)
        order = np.argsort(tokens, kind="stable")
        tokens, holder = tokens[order], holder[order]
        root = np.arange(len(sets))
        left = rows["side"].to_numpy() == 0
        one = rows["a"].iat[0] == rows["b"].iat[0]
        for q in np.flatnonzero(left):
            lo, hi = np.searchsorted(tokens, sets[q], "left"), np.searchsorted(tokens, sets[q], "right")
            wide = hi - lo
            # The union of the other members bounds every overlap; below it the group stays closed.
            if 100 * np.count_nonzero(wide > 1) < percent * n[q]:
                continue
            at = np.repeat(hi - np.cumsum(wide), wide) + np.arange(int(wide.sum()))
            both = np.bincount(holder[at], minlength=len(sets))
            linked = 100 * both >= percent * (n[q] + n - both)
            linked &= root != root[q]
            if not one:
                linked &= ~left
            old = np.unique(np.append(root[linked], root[q]))
            if len(old) > 1:
                root[np.isin(root, old)] = old[0]
        moved = root != np.arange(len(sets))
        return pd.DataFrame({"src": ids[moved], "dst": ids[root[moved]]})

    return run


def frequent_shingles(documents: DataFrame, size: int, keep: int = FREQUENT) -> list:
    """The most frequent shingles with their counts; each task reports those that it met more
    than once. They only order shingles, so counts need not be exact."""
    return (
        documents.select("text")
        .mapInArrow(_repeated(size, COUNTED_TOGETHER), "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle")
        .limit(keep)
        .collect()
    )


def near_duplicates(documents: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    component_id is the smallest doc_id that links reach from the row's document. Words are
    what stands between ASCII white space, with A-Z lower-cased. A text of fewer than ``size``
    words has one shingle, all its words; a null text or one without words has none and links
    with nothing. Rows repeating a doc_id count as one document. Other columns are ignored.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = staged(docs.mapInArrow(_profiles(size), "doc_id long, n long, digest binary"), "profiles")
    copied = (
        profiles.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
        .select("digest", "first")
    )
    # The hint gives the aggregated side a shuffle of its own, so that adaptive execution can
    # split a text with very many copies.
    leader = F.when(F.col("digest").isNotNull(), F.coalesce("first", "doc_id")).alias("leader")
    members = staged(profiles.join(copied.hint("rebalance"), "digest", "left").select("doc_id", "n", leader), "members")
    leaders = members.where("leader is not null").distinct()

    common = sorted(((r["shingle"] & (2**64 - 1), r["n"]) for r in frequent_shingles(docs, size)))
    frequent = spark.sparkContext.broadcast(np.array([x for x, _ in common], np.uint64).tobytes())
    counts = spark.sparkContext.broadcast(np.array([n for _, n in common], np.int64).tobytes())

    rarest = staged(
        docs.where("doc_id is not null").mapInArrow(_rarest(size, percent, frequent, counts), "shingle long, doc_id long"),
        "entries",
    )
    # Counting and joining read the same shuffle; that takes the same filters on both ways.
    dealt = rarest.where("shingle is not null and doc_id is not null").repartition("shingle")
    shared = dealt.groupBy("shingle").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    entries = (
        dealt.join(shared.select("shingle"), "shingle")
        .join(leaders, "doc_id")
        .groupBy("shingle", F.col("leader").alias("doc_id"))
        .agg(F.max("n").alias("n"))
    )
    entries = staged(entries, "shared")
    discard(rarest, profiles)
    need = F.least(F.lit(SHARED), F.ceil(F.col("n") * percent / 100))
    for _ in range(2):
        spread = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("spread")).where("spread > 1")
        linkable = entries.join(spread, "shingle").groupBy("doc_id").agg(F.max("n").alias("n"), F.count(F.lit(1)).alias("k"))
        entries, wider = staged(entries.join(linkable.where(F.col("k") >= need).select("doc_id"), "doc_id"), "linkable"), entries
        discard(wider)
    spread = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("spread")).where("spread > 1")

    # A factor just over 1 / threshold: sets of linked documents lie in neighbouring classes.
    width = math.log(100.0 / percent) * 1.001
    label = F.max(F.struct("spread", "shingle"))["shingle"]
    grouped = (
        entries.join(spread, "shingle")
        .groupBy("doc_id")
        .agg(F.max("n").alias("n"), label.alias("label"))
        .withColumn("size", F.floor(F.log("n") / width))
    )
    sizes = grouped.groupBy("label", "size").agg(
        F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS)).alias("parts")
    )
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    grouped = staged(
        grouped.join(sizes, ["label", "size"]).select("doc_id", "size", F.xxhash64("label", "size", part).alias("block")),
        "groups",
    )

    matrix = entries.join(spread, "shingle").join(grouped, "doc_id").groupBy("shingle", "block", "size").agg(
        F.count(F.lit(1)).alias("k"), F.min("n").alias("n")
    )
    other = matrix.select("shingle", F.col("block").alias("b"), F.col("size").alias("size_b"), F.col("n").alias("n_b"))
    opened = (
        matrix.withColumnRenamed("block", "a")
        .join(other, "shingle")
        .where("a < b and abs(size - size_b) <= 1 or a = b and k > 1")
        .groupBy("a", "b")
        .agg(F.least(F.min("n"), F.min("n_b")).alias("n"), F.count(F.lit(1)).alias("common"))
        .where(F.col("common") >= need)
        .select("a", "b")
    )
    opened = staged(opened, "opened")
    left = opened.select("a", "b", F.lit(0).alias("side"), F.col("a").alias("block"))
    sides = left.unionByName(opened.where("a < b").select("a", "b", F.lit(1).alias("side"), F.col("b").alias("block")))
    chosen = grouped.join(sides.select("block").distinct(), "block", "left_semi").select("doc_id", "block")
    if chosen.count() <= SENT_IDS:
        chosen = F.broadcast(chosen)
    if opened.count() <= SENT_IDS:
        sides = F.broadcast(sides)
    sets = docs.join(chosen, "doc_id").select("doc_id", "text", "block")
    sets = sets.mapInArrow(_member_sets(size), "doc_id long, block long, shingles binary")
    links = (
        sets.join(sides, "block")
        .select("a", "b", "side", "doc_id", "shingles")
        .groupBy("a", "b")
        .applyInPandas(_open_blocks(percent), "src long, dst long")
    )
    links = staged(links, "links")
    discard(opened, entries, grouped)
    roots = connected_components(links).select(F.col("node").alias("leader"), "root")
    return members.join(roots, "leader", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "leader", "doc_id").alias("component_id")
    )


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table: 4-word shingles, 85 % alike."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), size=4, percent=85)
