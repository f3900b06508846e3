"""Byte-level BPE against the tiktoken library on pieces that are hard to merge right."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import tiktoken

from salesmart.llm import byte_bpe


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_path())
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def check(spark, library, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.ids for row in byte_bpe.encode(rows).collect()}
    for at, text in enumerate(texts):
        assert found[at] == library.encode_ordinary(text), text[:80]


def test_every_token_and_repeated_letters(spark, library):
    chance = random.Random(3)
    # Every token that is whole text, runs of one sign, and made-up words of few letters, where pairs overlap.
    tokens = [library.decode_single_token_bytes(at).decode(errors="replace") for at in range(library.n_vocab)]
    runs = [sign * length for sign in "a-= .0é\n" for length in (2, 3, 5, 7, 31, 130, 600)]
    words = ["".join(chance.choice(letters) for _ in range(chance.randrange(2, 40))) for letters in ("ab", "ehrt", "aeéö", "-=_", "😀é日")
             for _ in range(800)]
    check(spark, library, [*tokens, *runs, *words])


def test_very_long_words(spark, library):
    chance = random.Random(6)
    # Made-up words without a space.
    check(spark, library, ["".join(chance.choice("etaoinshrdlu") for _ in range(100_000)), "e" * 100_000, "é" * 30_000])


def test_texts_over_several_groups(spark, library, monkeypatch):
    chance = random.Random(7)
    vocabulary = ["".join(chance.choice("etaoin") for _ in range(7)) for _ in range(50)]
    texts = [" ".join(chance.choices(vocabulary, k=30)) for _ in range(40)]
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_path())
    monkeypatch.setattr(byte_bpe, "BATCH_BYTES", 500)
    batch = pa.record_batch({"doc_id": pa.array(range(40)), "text": texts})
    groups = list(byte_bpe._split(ranks)([batch]))
    assert len(groups) > 5 and sum(len(group["ids"][0]) for group in groups) == 40
    check(spark, library, texts)
