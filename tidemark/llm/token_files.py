"""Token ids of a corpus as compact binary files, in the order of the documents.

A file holds blocks. Each block lists its distinct ids by falling frequency and stores, for every
token, the rank of its id in that list: in one byte for the 256 most frequent ids, in two to four
for others. The byte counts stand apart from the ranks, four to a control byte, so that a reader
finds all of them by table lookup and decodes a block with array operations only.

The files are Parquet with binary columns: Spark writes each one whole or not at all, on any
storage, and reads blocks in parallel.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tidemark.session import scratch_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
# Token ids in a block; it holds whole documents.
BLOCK_TOKENS = 1 << 20
# Bytes that a task spends on remembering the ids of words and of strings between white space, and
# what Python needs for one of them besides its characters and ids.
KNOWN_BYTES, ENTRY_BYTES = 96 << 20, 200

# Ids below this are ranked by direct lookup.
LARGEST_TABLE = 1 << 22

BLOCK_SCHEMA = "part int, block int, n_tokens long, doc_ids binary, lengths binary, alphabet binary, control binary, ranks binary"


def _class(kinds: str) -> str:
    return "".join(re.escape(chr(c)) for c in range(0x21, 0x250) if unicodedata.category(chr(c))[0] in kinds)


# Latin text that lower-casing and composition change letter by letter; others go to the tokenizer
# as a whole, and so do texts that may hold the name of a special token.
_PLAIN = re.compile(r"[\t\n\r\x20-\x7e\xa0-įı-ɏ–—‘-„…€]*")
# The vocabulary's own rule for words: contractions, runs of letters, single digits, runs of signs.
_WORD = re.compile(rf"[{_class('L')}]+|'s|'t|'re|'ve|'m|'ll|'d|[{_class('N')}]|[^\s{_class('LN')}]+")


class WordIds(dict):
    """Ids of words and of strings without white space, found when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.bytes = 0
        self.whole = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.merged = tokenizer.model.tokenize

    def __missing__(self, string: str) -> bytes:
        words = _WORD.findall(string)
        if len(words) > 1:
            ids = b"".join([self[w] for w in words])
        elif string.isascii():
            # ASCII words stand for their own bytes, so the merges apply without preparation.
            found = self.merged(string)
            ids = struct.pack(f"<{len(found)}I", *[t.id for t in found])
        else:
            found = self.whole(string)
            ids = struct.pack(f"<{len(found)}I", *found)
        self[string] = ids
        self.bytes += len(string) + len(ids) + ENTRY_BYTES
        return ids

    def forget(self) -> None:
        self.clear()
        self.bytes = 0


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words, which repeat a lot.

    Gives what ``Tokenizer.encode(text, add_special_tokens=False)`` gives, for byte-level
    vocabularies that lower-case texts and split them by the rule of ``_WORD``.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.known = WordIds(tokenizer)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        if "<|" in text or not _PLAIN.fullmatch(text):
            return np.array(self.known.whole(text), "<u4").tobytes()
        if self.known.bytes > KNOWN_BYTES:
            self.known.forget()
        return b"".join(map(self.known.__getitem__, text.lower().split()))


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One worker process serves many tasks with the same vocabulary."""
    return WordEncoder(path)


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(alphabet, control, ranks) of a block of ids below 2^32."""
    if len(ids) and ids.max() < LARGEST_TABLE:
        n = np.bincount(ids)
        alphabet = np.flatnonzero(n)
        alphabet = alphabet[np.argsort(-n[alphabet], kind="stable")]
        rank = np.empty(len(n), "<u4")
        rank[alphabet] = np.arange(len(alphabet))
        ranks = rank[ids]
    else:
        alphabet, at, n = np.unique(ids, return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")
        alphabet, ranks = alphabet[order], np.argsort(order)[at].astype("<u4")
    width = 1 + (ranks >= 1 << 8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = width - 1
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    kept = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < width[:, None]]
    return alphabet.astype("<u4").tobytes(), np.bitwise_or.reduce(control, axis=1).astype(np.uint8).tobytes(), kept.tobytes()


# Bytes of the four ranks that each control byte describes.
_WIDTHS = 1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)


def unpack_ids(n: int, alphabet: bytes, control: bytes, ranks: bytes) -> np.ndarray:
    width = _WIDTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    data = np.frombuffer(ranks + b"\0\0\0", np.uint8)
    at = np.cumsum(width) - width
    rank = data[at].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(width > k)
        rank[more] |= data[at[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(alphabet, "<u4")[rank]


def _encode_blocks(path: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        docs, texts, held = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            lengths = np.array([len(t) // 4 for t in texts], "<i8")
            known = np.array([-1 if d is None else d for d in docs], "<i8")
            row = [part, number, len(ids), known.tobytes(), lengths.tobytes(), *pack_ids(ids)]
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, [pa.int32(), pa.int32(), pa.int64()] + [pa.binary()] * 5)],
                [c.split()[0] for c in BLOCK_SCHEMA.split(", ")],
            )

        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                docs.append(doc.as_py())
                texts.append(encoder(path).encode(text.as_py() or "") + end)
                held += len(texts[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield block()
                    docs, texts, held, number = [], [], 0, number + 1
        if docs:
            yield block()
        # The process may wait long for its next task.
        encoder(path).known.forget()

    return run


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Writes the ids of ``documents`` (doc_id, text) to ``path``, each text closed by ``end_id``.

    Documents are in ascending doc_id order over all blocks; rows repeating a doc_id stand next to
    each other, and those without one come first, as id -1. A null text is empty. ``vocabulary``
    is a tokenizer file that every executor can open.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    ordered.mapInArrow(_encode_blocks(vocabulary, end_id), BLOCK_SCHEMA).write.parquet(path)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            docs, lengths = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["lengths"], "<i8")
            raw = unpack_ids(row["n_tokens"], row["alphabet"], row["control"], row["ranks"]).astype("<u4").tobytes()
            ends = np.cumsum(lengths)
            cuts = (4 * np.concatenate([[0], ends])).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs), pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids binary) per document; ``ids`` are little-endian 32-bit
    integers, ``start`` counts the ids of all documents before."""
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "block", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = lambda n, w: F.sum(n).over(w) - F.col(n)
    parts = parts.select("part", before("n", Window.orderBy("part")).alias("base"))
    starts = sizes.withColumn("inside", before("n_tokens", Window.partitionBy("part").orderBy("block"))).join(parts, "part")
    starts = starts.select("part", "block", (F.col("base") + F.col("inside")).alias("start"))
    return blocks.join(starts, ["part", "block"]).mapInArrow(_decode_blocks, "doc_id long, start long, n_tokens long, ids binary")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = pa.array([zlib.crc32(x.as_buffer()) for x in batch.column(3)], pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the token ids of all ``documents`` to files in the shared checkpoint folder and
    returns place, number and checksum of each document's ids as read back. The folder of the
    environment variable TOKENIZER_DIR holds the vocabulary."""
    path = scratch_path(spark, "token-ids")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_token_files(spark, path).mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
