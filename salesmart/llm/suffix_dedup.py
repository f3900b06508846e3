"""Removal of byte strings that an earlier document already holds.

Every byte covered by a string of ``length`` bytes that also starts in a document
with a smaller id is removed.  The strings are found on a Burrows-Wheeler transform
of the candidate snippets: starting from the empty string, the intervals of common
prefixes are extended backwards by the same few symbols at a time, breadth first,
which yields the borders of longer and longer common prefixes in order; the expansion
stops at ``length``, where the intervals are the groups of equal strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import flat_text
from salesmart.llm.passages import ABSENT, covered, repeated_windows
from salesmart.llm.suffixes import dense, suffix_order

LENGTH = 50
GRAM = 20


def equal_prefix_intervals(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of ``codes`` and the borders between different prefixes of ``length``.

    ``borders[i]`` tells whether the i-th suffix differs from the one before within
    its first ``length`` codes.
    """
    step = next(n for n in (5, 4, 3, 2, 1) if length % n == 0)
    order, _ = suffix_order(codes, length, packed=True)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    # Where each suffix moves when the symbols before it are put in front of it.
    back = place[order - step]
    added_border = np.zeros(len(order), bool)
    added_border[0] = True
    for ahead in range(step):
        code = np.append(codes[ahead:], np.zeros(ahead, codes.dtype))[order]
        added_border[1:] |= code[1:] != code[:-1]
    borders = np.zeros(len(order), bool)
    borders[0] = True
    moved, interval = np.empty(len(order), np.int32), np.empty(len(order), np.int32)
    for _ in range(length // step):
        moved[back] = np.cumsum(borders.view(np.int8), dtype=np.int32, out=interval)
        np.not_equal(moved[1:], moved[:-1], out=borders[1:])
        borders |= added_border
    return order, borders


def in_smaller_document(symbols: np.ndarray, starts: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For each byte, whether the string of ``length`` from there is in a snippet of a smaller document."""
    codes, place = dense(symbols, starts)
    order, borders = equal_prefix_intervals(codes, length)
    sizes = np.diff(starts)
    del codes
    left = np.repeat(starts[1:].astype(np.int32), sizes)
    left -= np.arange(len(symbols), dtype=np.int32)
    holder = np.full(len(order), ABSENT)
    holder[place] = np.where(left >= length, np.repeat(ids, sizes), ABSENT)
    del left
    least = np.minimum.reduceat(holder[order], np.flatnonzero(borders))
    smallest = holder
    smallest[order] = least[np.cumsum(borders, dtype=np.int32) - 1]
    return smallest[place] < np.repeat(ids, sizes)


def _bytes_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return flat_text(table["text"])


def _finish(length: int, whole_characters: bool):
    def finish(table: pa.Table, mask: np.ndarray, offsets: np.ndarray, copies: np.ndarray) -> pa.Table:
        data, _ = flat_text(table["text"])
        sizes = np.diff(offsets)
        gone = covered(mask, length) | np.repeat(copies & (sizes >= length), sizes)
        if whole_characters:
            # A character goes only if all its bytes do.
            later = (data & 0xC0) == 0x80
            several = np.flatnonzero(later | np.append(later[1:], False)) if len(later) else np.zeros(0, np.int64)
            character = np.cumsum(~later[several])
            gone[several] = (np.bincount(character, ~gone[several], len(several) + 1) == 0)[character]
        left = np.append(0, np.cumsum(~gone, dtype=np.int32))[offsets].astype(np.int64)
        kept = pa.Array.from_buffers(
            pa.large_binary(), len(sizes), [None, pa.py_buffer(left), pa.py_buffer(np.ascontiguousarray(data[~gone]))]
        )
        edge = np.zeros(len(gone) + 1, bool)
        edge[offsets[:-1]] = True
        begins = gone & (edge[:-1] | ~np.append(False, gone[:-1]))
        ends = gone & (np.append(edge[1:-1], True) | ~np.append(gone[1:], False)) if len(gone) else gone
        first, past = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        of = np.searchsorted(offsets, first, side="right") - 1
        spans = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(of, np.arange(len(sizes) + 1)), pa.int32()),
            pa.StructArray.from_arrays(
                [pa.array(first - offsets[of], pa.int64()), pa.array(past - offsets[of], pa.int64())], ["start", "end"]
            ),
        )
        columns = {"doc_id": table["doc_id"], "kept": kept.cast(pa.binary()), "removed": spans}
        if "rest" in table.column_names:
            columns["rest"] = table["rest"]
        return pa.table(columns)

    return finish


def remove_repeated_bytes(
    docs: DataFrame, length: int = LENGTH, carry: bool = False, whole_characters: bool = False
) -> DataFrame:
    """Remove from each text the strings that a smaller document already holds.

    Returns one row per row of ``docs`` (doc_id, text): ``doc_id``, ``kept`` (the
    remaining bytes, UTF-8 but for cuts inside a character) and ``removed`` (maximal
    removed runs as byte positions, end exclusive).  With ``carry`` the other columns
    of ``docs`` follow as the struct ``rest``; with ``whole_characters`` a character of
    which some bytes would stay stays whole, so that ``kept`` is text.

    Texts are judged as they came, not on what is left.  Null and empty texts keep
    nothing and lose nothing; texts under ``length`` bytes are never touched; rows
    that share a doc_id do not count as smaller than each other; rows without a
    doc_id count as the last.  An empty table gives an empty result.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    schema = "doc_id long, kept binary, removed array<struct<start: long, end: long>>"
    columns: tuple[str, ...] = ()
    if carry and rest:
        docs = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"))
        schema += f", rest {docs.schema['rest'].dataType.simpleString()}"
        columns = ("rest",)
    return repeated_windows(
        docs, _bytes_of, np.uint8, in_smaller_document, _finish(length, whole_characters), schema, length, GRAM, columns
    )
