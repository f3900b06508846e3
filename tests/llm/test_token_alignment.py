"""Aligned tokens equal those of whole texts, aligned by comparing all common ends."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from salesmart.llm.queries import token_alignment
from salesmart.llm.token_alignment import align_tokenizers, common_ends
from tests.conftest import sample

COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def brute_force(docs):
    """The expected rows of (doc_id, text) pairs."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.decoder = decoders.ByteLevel()
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [i for i in range(256) if i not in printable]
    byte = {chr(i): i for i in printable} | {chr(256 + i): other for i, other in enumerate(others)}
    linked, rows = [], []
    for _, text in docs:
        ids, other = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        ours = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids]
        theirs = [b.id_to_piece(i) for i in other]
        theirs = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(other, theirs)]
        if not text or {b"".join(ours), b"".join(theirs)} != {f" {text}".encode()}:
            ids, other, ours, theirs = [], [], [], []
        ends, other_ends = list(accumulate(map(len, ours))), list(accumulate(map(len, theirs)))
        groups, pairs, at, to = [], [], 0, 0
        place, other_place = ({end: i for i, end in enumerate(x, 1)} for x in (ends, other_ends))
        for end in sorted(place.keys() & other_place.keys()):
            i, j = place[end], other_place[end]
            groups.append(f"{','.join(map(str, ids[at:i]))}|{','.join(map(str, other[to:j]))}")
            pairs.append((ids[i - 1], other[j - 1]))
            at, to = i, j
        linked.append(pairs)
        rows.append((len(ids), len(other), len(groups), len(pairs), ";".join(groups)))
    counts = Counter(pair for pairs in linked for pair in pairs)
    best = Counter()
    for (_, other), n in counts.items():
        best[other] = max(best[other], n)
    return sorted(
        (doc, *row[:4], sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs), row[4])
        for (doc, _), row, pairs in zip(docs, rows, linked)
    )


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_alignment_of_a_sample(spark, name):
    docs = spark.read.parquet(f"{sample(name)}/documents.parquet").select("doc_id", "text").collect()
    expected = [(*row[:-1], sha256(row[-1].encode()).hexdigest() if row[-1] else "") for row in brute_force(docs)]
    assert sorted(map(tuple, token_alignment(spark, sample(name)).collect())) == expected


def test_odd_texts(spark):
    texts = [None, "", " ", "  ", "a  b ", "\n  x", "x\n y", "a▁b", "<|endoftext|> </s> <0x41>", "é😀中文", "x\x1c y\x85z"]
    texts += ["ab" * 50_000, "same same", "same same", "don't\r\n\r\n  stop"]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, groups string").coalesce(1)
    assert sorted(tuple(row[c] for c in COLUMNS) for row in align_tokenizers(frame).collect()) == brute_force(docs)
    assert align_tokenizers(frame.limit(0)).count() == 0


@given(st.lists(st.tuples(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60))), max_size=4))
def test_common_ends_are_all_found(words):
    """Words of 61 bytes each, with tokens that end anywhere."""
    words = [[sorted(ends | {61}) for ends in word] for word in words]
    ends = [[61 * at + end for at, word in enumerate(words) for end in word[side]] for side in (0, 1)]
    starts = [np.cumsum([0] + [len(word[side]) for word in words]) for side in (0, 1)]
    found = common_ends(*[np.array(x, np.int64) for x in ends], *starts)
    shared = sorted(set(ends[0]) & set(ends[1]))
    assert [x.tolist() for x in found] == [[side.index(end) + 1 for end in shared] for side in ends]
