"""The manifest equals one built by plain loops over sorted rows."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from salesmart.llm import manifest
from salesmart.llm.manifest import prove_rows, proven_root, record_digest
from salesmart.llm.queries import dataset_manifest
from tests.conftest import sample

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def steps_of(levels, at):
    """Per level the node's place in its run, and the run."""
    steps = []
    for level in levels[:-1]:
        steps.append((at % 16, level[at - at % 16 : at - at % 16 + 16]))
        at //= 16
    return steps


def brute_force(rows):
    """Expected results for rows of (doc_id, source, lang, n_chars, text)."""
    trees = {}
    for row in sorted(rows, key=lambda row: row[0]):
        trees.setdefault(row[1], []).append(row)
    order = sorted(trees, key=lambda source: (source is not None, (source or "").encode()))
    levels = {source: levels_of([leaf_of(row) for row in trees[source]]) for source in order}
    top = levels_of([levels[source][-1][0] for source in order])
    out = []
    for place, source in enumerate(order):
        for at, row in enumerate(trees[source]):
            steps = steps_of(levels[source], at) + steps_of(top, place)
            siblings = [node for i, run in steps for k, node in enumerate(run) if k != i]
            changed = row[4] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
            node = leaf_of((*row[:4], row[4].translate(UPPER) if changed else row[4]))
            for i, run in steps:
                node = digest([*run[:i], node, *run[i + 1 :]])
            root = top[-1][0]
            out.append((row[0], leaf_of(row), levels[source][-1][0], root, digest(siblings), node, node == root))
    return sorted(out)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_manifest_of_a_sample(spark, name):
    rows = spark.read.parquet(f"{sample(name)}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text")
    found = sorted(map(tuple, dataset_manifest(spark, sample(name)).collect()))
    assert found == brute_force(rows.collect())
    assert {row[-1] for row in found} == {True, False}


# Sizes around those of a run, a stored subtree and the next level.
@pytest.mark.parametrize("sizes", [[1], [1, 1, 1], [17], [4096, 4097, 1], [70_000, 16]])
def test_trees_of_many_heights(spark, tmp_path, sizes):
    rows = [(n * 100_000 + i, f"s{n}", None, i, "Ab") for n, size in enumerate(sizes) for i in range(size)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, dataset_manifest(spark, str(tmp_path)).collect())) == brute_force(rows)


def test_repeated_and_empty_rows(spark):
    rows = [(1, None, "b"), (1, None, "a"), (1, None, "a"), (None, "", None), (2, "", "a" * 3_000_000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, node string")
    leaf = record_digest(*[frame[c] for c in frame.columns])
    found = prove_rows(frame, leaf, carry=["node"])
    again = prove_rows(frame.orderBy("node"), leaf)
    assert {row.root for row in found.collect()} == {row.root for row in again.collect()}
    assert all(a == b for a, b in found.select(proven_root(found.leaf, "proof"), "root").collect())
    assert sorted(row.rest.node or "" for row in found.collect()) == sorted(row[2] or "" for row in rows)
    assert prove_rows(frame.limit(0), leaf).count() == 0
    assert manifest.SUBTREE == 4096
