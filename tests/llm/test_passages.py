"""Repeated passages across many blocks of documents, and texts that share an id."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm import passages
from salesmart.llm.blocks import flat_text
from salesmart.llm.relative_lz import remove_repeated_words
from salesmart.llm.suffix_dedup import in_smaller_document, remove_repeated_bytes


def made_up_text(chance, n):
    return " ".join(f"w{chance.randrange(10_000)}" for _ in range(n))


def kept(texts, split, length=50):
    """What is left of each (doc_id, text), by looking every window up."""
    first = {}
    for doc, text in texts:
        symbols = split(text)
        for i in range(len(symbols) - length + 1):
            window = symbols[i : i + length]
            first[window] = min(doc, first.get(window, doc))
    out = []
    for doc, text in texts:
        symbols = split(text)
        gone = {i + k for i in range(len(symbols) - length + 1) if first[symbols[i : i + length]] < doc for k in range(length)}
        out.append((doc, [s for i, s in enumerate(symbols) if i not in gone]))
    return out


@pytest.mark.parametrize("blocks", [1, 40])
def test_removal_across_blocks(spark, monkeypatch, blocks):
    chance = random.Random(3)
    copied, unique, shared = (made_up_text(chance, n) for n in (90, 80, 70))
    # Document 2 comes twice: once as a copy of document 1, once with a text of its own.
    texts = [(1, copied), (2, copied), (2, unique)]
    texts += [(n, f"{made_up_text(chance, 20)} {shared} {made_up_text(chance, 60)}") for n in range(3, 60)]
    monkeypatch.setattr(passages, "block_count", lambda docs: blocks)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    words = [(doc, " ".join(left)) for doc, left in kept(texts, lambda t: tuple(re.findall(r"\S+", t)))]
    assert (2, unique) in words
    assert sorted((r.doc_id, r.kept) for r in remove_repeated_words(docs).collect()) == sorted(words)
    raw = [(doc, bytes(left)) for doc, left in kept(texts, str.encode)]
    assert sorted((r.doc_id, bytes(r.kept)) for r in remove_repeated_bytes(docs).collect()) == sorted(raw)


def test_messages_between_blocks_are_small():
    """A key takes four bytes, and snippets less than their text."""
    chance = random.Random(5)
    texts = [made_up_text(chance, 300) for _ in range(20)]
    table = pa.table({"doc_id": list(range(40)), "text": texts + texts})
    block = passages._Block(table, lambda rows: flat_text(rows["text"]), 20, 50, 1)
    assert len(block.packed_keys()[0]) == 4 * len(block.keys()[0])
    _, leader, sizes, _, _ = block.snippets()
    packed = block.packed_snippets()[0]
    assert len(packed) < sizes[leader].sum() * 0.8
    ids, lengths, content = passages._unpacked(pa.py_buffer(packed))
    assert ids.tolist() == block.ids[block.doc[leader]].tolist()
    assert lengths.tolist() == sizes[leader].tolist() and len(content) == sizes[leader].sum()


def test_only_keys_with_very_many_runs_are_cut_up():
    """A passage in many blocks is sent as it is; one with ever different neighbours is not."""
    chance = random.Random(7)
    shared = made_up_text(chance, 30)

    def states(documents, blocks):
        texts = [f"{made_up_text(chance, 20)} {shared} {made_up_text(chance, 20)}" for _ in range(documents)]
        table = pa.table({"doc_id": list(range(documents)), "text": texts})
        sent = passages._Block(table, lambda rows: flat_text(rows["text"]), 20, 50, 1).packed_keys()[0]
        mail = pa.table({"block": range(blocks), "bucket": [0] * blocks, "payload": [sent] * blocks})
        return {state for reply in passages._shared_keys(mail)["payload"].to_pylist() for state in reply}

    assert states(2, 300) == {1}
    assert states(300, 300) == {1, 2}


def test_comparing_snippets_takes_little_memory():
    chance = np.random.default_rng(1)
    snippets = chance.integers(97, 122, 400_000).astype(np.uint8)
    tracemalloc.start()
    try:
        found = in_smaller_document(snippets, np.arange(0, 400_001, 80), np.arange(5000), 50)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert not found.any()
    assert peak < 70 * len(snippets)
