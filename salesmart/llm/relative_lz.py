"""Removal of word sequences that an earlier document already holds.

Every word inside a window of ``length`` words that also starts in a document with a
smaller id is removed.  Candidate snippets are parsed relative to the indexed
reference snippets of their bucket: from each position the longest stretch that a
smaller document holds becomes one factor and the parse goes on behind it.  A factor
of at least ``length`` words is a repeated stretch; windows that cross the end of a
factor are looked up on their own, since two neighbouring factors may hide one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.blocks import flat_text, word_hashes
from salesmart.llm.passages import covered, repeated_windows
from salesmart.llm.suffixes import dense, suffix_order

LENGTH = 50
GRAM = 20


def _shared_with_next(order: np.ndarray, ranks: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Codes that each suffix has in common with the one before it in suffix order."""
    common = np.zeros(len(order), np.int64)
    left, right = order[:-1].copy(), order[1:].copy()
    for width, rank in reversed(ranks):
        inside = (left < len(order)) & (right < len(order))
        same = np.zeros(len(left), bool)
        same[inside] = rank[left[inside]] == rank[right[inside]]
        common[1:] += width * same
        left += width * same
        right += width * same
    return common


def _match_with_smaller(common: np.ndarray, holder: np.ndarray, least: int) -> np.ndarray:
    """Longest common prefix with an earlier suffix that a smaller document holds.

    All arrays are in suffix order; matches under ``least`` count as none.  Each suffix
    walks back over the suffixes it has at least ``least`` codes in common with,
    skipping stretches that others have found to hold no smaller document.
    """
    size = len(common)
    target = np.arange(size) - 1
    shared = common.copy()
    active = np.flatnonzero(shared >= least)
    shared[shared < least] = 0
    while len(active):
        to = target[active]
        active = active[holder[to] >= holder[active]]
        to = target[active]
        new_shared, new_target = np.minimum(shared[active], shared[to]), target[to]
        shared[active] = np.where(new_shared >= least, new_shared, 0)
        target[active] = new_target
        active = active[(new_shared >= least) & (new_target >= 0)]
    return shared


def longest_earlier(codes: np.ndarray, holder: np.ndarray, depth: int) -> np.ndarray:
    """For each position, the longest stretch from it (up to about ``depth``) in a smaller document.

    Stretches under half of ``depth`` count as none: no window of ``depth`` needs them.
    """
    order, ranks = suffix_order(codes, depth)
    common = _shared_with_next(order, ranks)
    ids = holder[order]
    before = _match_with_smaller(common, ids, depth // 2)
    back = np.append(common[1:], 0)[::-1]
    after = _match_with_smaller(back, ids[::-1], depth // 2)[::-1]
    out = np.empty(len(codes), np.int64)
    out[order] = np.maximum(before, after)
    return out


def in_smaller_document(symbols: np.ndarray, starts: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For each word, whether the window from there is in a snippet of a smaller document."""
    codes, place = dense(symbols, starts)
    sizes = np.diff(starts)
    holder = np.repeat(ids, sizes + 1)
    factor = longest_earlier(codes, holder, length)[place]
    # A stretch may not run over the end of its snippet.
    factor = np.minimum(factor, np.repeat(starts[1:], sizes) - np.arange(len(symbols)))
    inside = np.zeros(len(symbols) + 1, np.int64)
    border = np.zeros(len(symbols) + 1, np.int64)
    at, end = starts[:-1].copy(), starts[1:]
    while len(at):
        size = np.maximum(factor[at], 1)
        past = at + size
        long = size >= length
        np.add.at(inside, at[long], 1)
        np.add.at(inside, past[long] - length + 1, -1)
        np.add.at(border, np.maximum(at, past - length + 1), 1)
        np.add.at(border, past, -1)
        at, end = past[past < end], end[past < end]
    return (np.cumsum(inside)[:-1] > 0) | ((np.cumsum(border)[:-1] > 0) & (factor >= length))


def _words_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes, starts, _ = word_hashes(*flat_text(table["text"]))
    return hashes, starts


def _finish(length: int):
    def finish(table: pa.Table, mask: np.ndarray, offsets: np.ndarray, copies: np.ndarray) -> pa.Table:
        data, _ = flat_text(table["text"])
        _, starts, (first, past) = word_hashes(*flat_text(table["text"]))
        sizes = np.diff(starts)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        keep = ~(covered(mask, length) | np.repeat(copies & (sizes >= length), sizes))
        # Kept words with one space behind each, except at a document's end.
        lengths = (past - first)[keep] + 1
        before = np.cumsum(lengths) - lengths
        within = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
        source = np.repeat(first[keep], lengths) + within
        out = np.append(data, np.uint8(32))[np.minimum(source, len(data))]
        out[before + lengths - 1] = 32
        kept = np.bincount(doc[keep], minlength=len(sizes))
        bytes_of = np.bincount(doc[keep], lengths, len(sizes)).astype(np.int64)
        ends = np.cumsum(bytes_of)
        stay = np.ones(len(out), bool)
        stay[ends[kept > 0] - 1] = False
        limits = np.append(0, np.cumsum(bytes_of - (kept > 0)))
        text = pa.Array.from_buffers(
            pa.large_string(), len(sizes), [None, pa.py_buffer(limits), pa.py_buffer(out[stay])]
        )
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "kept": text.cast(pa.string()),
                "n_words": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(sizes - kept, pa.int64()),
            }
        )

    return finish


def remove_repeated_words(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove from each text the runs of words that a smaller document already holds.

    Words are runs of characters other than ASCII white space, compared unchanged.
    Returns one row per row of ``docs`` (doc_id, text): ``doc_id``, ``kept`` (the
    remaining words joined by one space), ``n_words`` and ``n_removed``.

    Texts are judged as they came, not on what is left.  Null, empty and blank texts
    have no words; texts under ``length`` words are never touched; rows that share a
    doc_id do not count as smaller than each other; rows without a doc_id count as the
    last.  An empty table gives an empty result; other columns are ignored.
    """
    schema = "doc_id long, kept string, n_words long, n_removed long"
    return repeated_windows(
        docs, _words_of, np.uint64, in_smaller_document, _finish(length), schema, length, GRAM
    )
