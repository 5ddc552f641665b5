"""The Merkle manifest against plain trees, on rows made up for these tests."""

import hashlib
import zlib

import numpy as np
import pytest

from tidemark.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, at long, digest string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def way(levels, at):
    for level in levels[:-1]:
        start = at - at % 16
        yield level[start:at], level[at + 1 : start + 16]
        at //= 16


def audited_by_hand(rows):
    sources = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        sources.setdefault(row[1], []).append(row)
    trees = [tree([leaf(r) for r in group]) for group in sources.values()]
    top = tree([t[-1][0] for t in trees])
    out = []
    for i, (group, levels) in enumerate(zip(sources.values(), trees)):
        for j, row in enumerate(group):
            path = [*way(levels, j), *way(top, i)]
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf((*row[:4], text))
            for before, after in path:
                folded = digest(*before, folded, *after)
            proof = digest(*[d for before, after in path for d in before + after])
            root = top[-1][0]
            out.append((row[0], levels[0][j], levels[-1][0], root, proof, folded, folded == root))
    return sorted(out)


@pytest.mark.parametrize(
    "rows",
    [
        [(i, None if i % 3 == 0 else "a" if i % 3 == 1 else "Ä", "en", i, f"Text {i}") for i in range(60)]
        + [(100, "lone", None, None, None), (101, "", "", 0, ""), (102, "Z", "de", 1, "ÄÖ Groß")],
        # More than one block, the last one of a single leaf; one source only.
        [(i, "web", "en", 1, "T") for i in range(manifest.SPAN + 1)],
        [(1, None, "en", 1, "T"), (1, None, "en", 1, "T"), (2, None, "en", 1, "T")],
        [(7, "web", "en", 1, "T")],
        [],
    ],
)
def test_audit_equals_plain_trees(spark, tmp_path, rows):
    table = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    found = manifest.audited_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == audited_by_hand(rows)


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_addresses_fill_the_tree_and_keep_subtrees_together(levels):
    places = [manifest.address(i, np.arange(manifest.FANOUT**i), levels) for i in range(levels)]
    assert sorted(np.concatenate(places)) == list(range(manifest.nodes_in(levels)))
    if levels == 4:
        below = np.concatenate([places[2][:1], places[3][:16]])
        assert sorted(below) == list(range(below.min(), below.min() + 17))
