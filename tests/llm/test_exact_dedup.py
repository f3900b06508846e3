"""Exact duplicates equal a plain grouping of the texts, also when hashes collide."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from salesmart.llm.exact_dedup import content_hash, exact_duplicates
from salesmart.llm.queries import exact_dedup
from tests.conftest import sample

SPACES = {ord(c): None for c in " \t\n\v\f\r"}


def brute_force(docs):
    """(doc_id, keep_id, group_size, kept, digest) of each (doc_id, text), with unique doc_ids."""
    groups = {}
    for doc, text in docs:
        groups.setdefault((text or "").translate(SPACES), []).append((-len(text or ""), doc))
    return sorted(
        (doc, min(group)[1], len(group), doc == min(group)[1], hashlib.sha256(bare.encode()).hexdigest())
        for bare, group in groups.items()
        for _, doc in group
    )


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_groups_of_a_sample(spark, name):
    docs = spark.read.parquet(f"{sample(name)}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, exact_dedup(spark, sample(name)).collect())) == brute_force(docs)


# A hash of one bit makes different texts collide.
@pytest.mark.parametrize("hashed", [content_hash, lambda text: F.crc32(text.cast("binary")) % 2])
def test_odd_texts(spark, hashed):
    long = "word " * 300_000
    docs = [(1, "a b"), (2, "ab"), (3, " a\tb\n"), (4, None), (5, ""), (6, " "), (7, "a b"), (8, long), (9, long.strip())]
    frame = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, hash string")
    found = exact_duplicates(frame, carry=["hash"], hashed=hashed).collect()
    assert sorted(tuple(row)[:4] for row in found) == [row[:4] for row in brute_force(docs)]
    assert {row.rest.hash for row in found} == {"x"}


def test_one_of_repeated_rows_stays(spark):
    frame = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = exact_duplicates(frame).collect()
    assert sorted((row.keep_id or 0, row.group_size, row.kept) for row in found) == [
        (0, 1, True),
        (1, 3, False),
        (1, 3, False),
        (1, 3, True),
    ]
    assert exact_duplicates(frame.limit(0)).count() == 0
