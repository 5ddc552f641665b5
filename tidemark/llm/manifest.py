"""Merkle manifest of a dataset: one hash vouches for every row, a short proof for each single row.

Rows are the leaves of one hash tree per group (such as a source); the groups' roots are the leaves
of a last tree, whose root names the whole dataset. Sixteen consecutive nodes have one parent.

The trees are stored in blocks of up to 4,096 neighbouring leaves with all parents above them. A
block is one binary value in van Emde Boas order: the upper half of its levels first, then each
subtree of the lower half as a whole, both arranged the same way again. A path from leaf to root so
touches few stretches of memory, whatever the size of a cache line. ``address`` computes the place
of a node; building a block and finding a node's siblings both use it. The roots of the blocks are
the leaves of the next layer of blocks, until one block holds the rest of a tree.

Digests are lowercase hex SHA-256; a parent hashes the hex text of its children, left to right.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import staged
from tidemark.operators.ordering import with_row_numbers

FANOUT = 16
# Levels of a block: one node, its 16 children, their 256, and 4,096 leaves.
LEVELS = 4
SPAN = FANOUT ** (LEVELS - 1)
# Columns of documents that a leaf covers.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")

BLOCKS = "tree string, block long, n long, nodes binary, top binary"
PATHS = "tree string, at long, before array<string>, after array<string>"


def nodes_in(levels: int) -> int:
    """Number of nodes of a full tree."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(level: int, at: np.ndarray, levels: int) -> np.ndarray:
    """Places of the nodes ``at`` (from the left) of a level (0: root) in a stored tree."""
    if levels == 1:
        return np.zeros_like(at)
    upper = levels // 2
    if level < upper:
        return address(level, at, upper)
    lower = levels - upper
    width = FANOUT ** (level - upper)
    return nodes_in(upper) + at // width * nodes_in(lower) + address(level - upper, at % width, lower)


def levels_of(n: int) -> int:
    """Levels of the blocks that hold ``n`` leaves of one tree."""
    levels = 1
    while levels < LEVELS and FANOUT ** (levels - 1) < n:
        levels += 1
    return levels


def _widths(n: int, block: int) -> list[int]:
    """Nodes on each level of a block, from the root to the leaves."""
    widths = [min(SPAN, n - block * SPAN)]
    for _ in range(levels_of(n) - 1):
        widths.append(-(-widths[-1] // FANOUT))
    return widths[::-1]


def _hash(text: str) -> bytes:
    return sha256(text.encode()).digest()


def _build(key: tuple, leaves: pd.DataFrame) -> pd.DataFrame:
    n, block = int(leaves["n"].iloc[0]), int(key[1])
    widths = _widths(n, block)
    levels = len(widths)
    nodes = np.zeros((nodes_in(levels), 32), np.uint8)
    children = b"".join(leaves.sort_values("at")["digest"])
    for level in range(levels - 1, -1, -1):
        nodes[address(level, np.arange(widths[level]), levels)] = np.frombuffer(children, np.uint8).reshape(-1, 32)
        if level:
            run = 32 * FANOUT
            children = b"".join(_hash(children[i : i + run].hex()) for i in range(0, len(children), run))
    return pd.DataFrame({"tree": [key[0]], "block": [block], "n": [n], "nodes": [nodes.tobytes()], "top": [children]})


def build_layers(leaves: DataFrame) -> list[DataFrame]:
    """Stores the trees of ``leaves`` (tree, at, n, digest: the leaf's tree, its place there from
    0, the tree's number of leaves) as layers of blocks, leaves first. A tree ends in the first
    layer where one block (``n`` up to ``SPAN``) holds all of it."""
    layers = []
    while True:
        grouped = leaves.groupBy("tree", F.floor(F.col("at") / SPAN).cast("long").alias("block"))
        layers.append(staged(grouped.applyInPandas(_build, BLOCKS), "manifest"))
        open_blocks = layers[-1].where(F.col("n") > SPAN)
        if open_blocks.isEmpty():
            return layers
        leaves = open_blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / SPAN).cast("long").alias("n"), F.col("top").alias("digest"))


def tree_roots(layers: list[DataFrame]) -> DataFrame:
    """(tree, top) of every tree."""
    roots = [blocks.where(F.col("n") <= SPAN).select("tree", "top") for blocks in layers]
    whole = roots[0]
    for more in roots[1:]:
        whole = whole.unionByName(more)
    return whole


class Block:
    """A stored block with the siblings that stand beside the path from its root upwards."""

    def __init__(self, row):
        widths = _widths(int(row.n), int(row.block))
        nodes = np.frombuffer(row.nodes, np.uint8).reshape(-1, 32)
        levels = len(widths)
        self.levels = [(nodes[address(i, np.arange(w), levels)].tobytes().hex(), w) for i, w in enumerate(widths)][:0:-1]
        self.before, self.after = list(row.before), list(row.after)
        self.leaves, self.first = widths[-1], int(row.block) * SPAN

    def path(self, at: int) -> tuple[list[str], list[str]]:
        """Hex digests left and right of the path from leaf ``at`` up to the last root, per level."""
        before, after = [], []
        for text, width in self.levels:
            start = at - at % FANOUT
            before.append(text[64 * start : 64 * at])
            after.append(text[64 * at + 64 : 64 * min(start + FANOUT, width)])
            at //= FANOUT
        return before + self.before, after + self.after


def _leaf_paths(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in blocks:
        for row in batch.itertuples():
            block = Block(row)
            paths = [block.path(i) for i in range(block.leaves)]
            yield pd.DataFrame(
                {"tree": row.tree, "at": np.arange(block.leaves) + block.first, "before": [p[0] for p in paths], "after": [p[1] for p in paths]}
            )


def open_blocks(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The blocks of the first layer with the siblings on their way up. ``above`` (tree, before,
    after) leads on from each tree's root."""
    inner = None
    for blocks in reversed(layers):
        opened = blocks.where(F.col("n") <= SPAN).join(above, "tree")
        if inner is not None:
            opened = opened.unionByName(blocks.where(F.col("n") > SPAN).join(inner, ["tree", "block"]))
        inner = opened.mapInPandas(_leaf_paths, PATHS).withColumnRenamed("at", "block")
    return opened


def _check(key: tuple, rows: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    top = next(blocks.itertuples())
    block, siblings, folded = Block(top), [], []
    for at, digest in zip(rows["at"], rows["claimed"]):
        before, after = block.path(int(at) - block.first)
        siblings.append(_hash("".join(map("".join, zip(before, after)))))
        text = digest.hex()
        for left, right in zip(before, after):
            text = sha256((left + text + right).encode()).hexdigest()
        folded.append(bytes.fromhex(text))
    return rows[["id", "digest"]].assign(subroot=top.subroot, siblings=siblings, folded=folded)


def leaf_digest(columns: list[Column]) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, ':' and its text; '-' if null."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def _placed(leaves: DataFrame) -> DataFrame:
    """Adds to leaves (tree, id, digest) their place ``at`` in their tree, by id, and its size ``n``."""
    order = [F.col("tree").asc(), F.col("id").asc_nulls_first(), F.col("digest").asc()]
    numbered = with_row_numbers(leaves, order, "_no")
    trees = numbered.groupBy("tree").agg(F.min("_no").alias("_first"), F.count(F.lit(1)).alias("n"))
    placed = numbered.join(trees.hint("rebalance"), "tree").withColumn("at", F.col("_no") - F.col("_first"))
    return staged(placed.drop("_no", "_first"), "leaves")


def check_rows(leaves: DataFrame) -> DataFrame:
    """Builds the manifest of ``leaves`` and checks every row's claimed digest against it.

    ``leaves`` holds tree (string), id (long), digest and claimed (binary): the digest that the row
    had when the manifest was made, and the one it has now. Leaves of a tree are ordered by id,
    nulls first, then by digest; trees by name. Returns id, digest, subroot (of its tree),
    siblings (hash of the proof: the hex digests beside the row's path, from its own level to the
    last root), root, and folded: the root that follows from the claimed digest and the proof.
    It equals ``root`` if the row is unchanged. Repeated rows are leaves of their own.
    """
    rows = _placed(staged(leaves.select("tree", "id", "digest", "claimed"), "digests"))
    layers = build_layers(rows.select("tree", "at", "n", "digest"))
    subroots = tree_roots(layers)
    trees = _placed(subroots.select(F.lit("").alias("tree"), F.lit(None).cast("long").alias("id"), F.col("tree").alias("digest"), F.col("top")))
    upper = build_layers(trees.select("tree", "at", "n", F.col("top").alias("digest")))
    root = tree_roots(upper).first()
    no_siblings = F.array().cast("array<string>")
    last = trees.select("tree").distinct().select("tree", no_siblings.alias("before"), no_siblings.alias("after"))
    ways = open_blocks(upper, last).mapInPandas(_leaf_paths, PATHS).drop("tree")
    above = ways.join(trees.drop("tree"), "at").select(F.col("digest").alias("tree"), "before", "after")
    opened = open_blocks(layers, above).join(subroots.withColumnRenamed("top", "subroot"), "tree")
    block = F.floor(F.col("at") / SPAN).cast("long").alias("block")
    checked = rows.groupBy("tree", block).cogroup(opened.groupBy("tree", "block")).applyInPandas(
        _check, "id long, digest binary, subroot binary, siblings binary, folded binary"
    )
    return checked.withColumn("root", F.lit(bytes(root["top"]) if root else None).cast("binary"))


def audited_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Manifest of all ``documents``, a tree per source (null first, then by UTF-8 bytes), checked
    against rows of which every fifth, by checksum of its id, lost the capitals A-Z of its text.

    Null values are leaves' text '-'; an empty table gives no rows.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet").select(*COVERED)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    covered = [F.col(c) for c in COVERED]
    claimed = leaf_digest([*covered[:-1], F.when(altered, lower).otherwise(F.col("text"))])
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = documents.select(tree.alias("tree"), F.col("doc_id").alias("id"), leaf_digest(covered).alias("digest"), claimed.alias("claimed"))
    text = lambda c: F.lower(F.hex(c))
    return check_rows(leaves).select(
        F.col("id").alias("doc_id"),
        text("digest").alias("leaf"),
        text("subroot").alias("subroot"),
        text("root").alias("root"),
        text("siblings").alias("proof_sha256"),
        text("folded").alias("folded_root"),
        (F.col("folded") == F.col("root")).alias("verified"),
    )
