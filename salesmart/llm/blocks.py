"""Blocks of documents, and the exchange that lets blocks compare what they hold.

Many corpus operators must know which small things (word counts, k-grams,
passages) occur elsewhere in the corpus.  A row per thing would dwarf the text, so
documents are dealt into blocks of bounded size by their id, each block packs what
it wants compared into one binary payload per bucket, the buckets compare, and the
answers go back to the blocks.  Every step is a Spark grouping; a task holds one
block or one bucket at a time, and something that fills the corpus reaches a bucket
once per block, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
MESSAGE_SCHEMA = "block int, bucket int, payload binary"
_MESSAGE_ARROW = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("payload", pa.binary())])


def block_count(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks of about ``block_bytes`` of text ``docs`` needs."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, ceil(total / block_bytes))


def in_blocks(docs: DataFrame, count: int, *columns: str) -> DataFrame:
    """``docs`` with its ``block`` (by doc_id), doc_id, text and the named columns."""
    block = F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("block")
    return docs.select(block, F.col("doc_id").cast("long").alias("doc_id"), "text", *columns)


def flat_text(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offset where each begins (and the last ends).

    A null text counts as empty.
    """
    whole = pc.fill_null(column, "").cast(pa.binary()).cast(pa.large_binary()).combine_chunks()
    if isinstance(whole, pa.ChunkedArray):
        whole = pa.concat_arrays(whole.chunks) if whole.num_chunks else pa.array([], pa.large_binary())
    if not len(whole):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = whole.buffers()
    offsets = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def doc_ids(table: pa.Table) -> np.ndarray:
    """The ids as int64; rows without an id count as the last of all."""
    return pc.fill_null(table["doc_id"], np.iinfo(np.int64).max).to_numpy()


def messages(block: int, payloads: dict[int, bytes]) -> pa.Table:
    """Rows of ``MESSAGE_SCHEMA`` from one block to each bucket."""
    return pa.table(
        [
            pa.array([block] * len(payloads), pa.int32()),
            pa.array(list(payloads), pa.int32()),
            pa.array(list(payloads.values()), pa.binary()),
        ],
        schema=_MESSAGE_ARROW,
    )


def replies(table: pa.Table, payloads: list[bytes]) -> pa.Table:
    """An answer to each message of one bucket, in the order of ``table``."""
    return table.select(["block", "bucket"]).append_column("payload", pa.array(payloads, pa.binary()))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each well-spread uint64 key; it grows with the key."""
    return (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def bucket_slices(ordered: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """The buckets that ordered keys fall into, each with its part of the keys."""
    present, first = np.unique(bucket_of(ordered, buckets), return_index=True)
    limits = np.append(first, len(ordered)).tolist()
    return [(b, slice(x, y)) for b, x, y in zip(present.tolist(), limits[:-1], limits[1:])]


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each uint64 value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pieces(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of documents with about ``size`` symbols each, so that work arrays stay small."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, to
        at = to


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of flat text (runs of bytes other than ASCII white space).

    Returns a 64-bit hash of each word, the offset of each document's first word
    (and the end), and the first and past-the-end byte of each word as two rows.
    """
    hashes, starts, spans, words = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], [np.zeros((2, 0), np.int64)], 0
    for at, to in pieces(offsets, 1 << 19):
        base = offsets[at]
        found = _word_hashes(data[base : offsets[to]], offsets[at : to + 1] - base)
        hashes.append(found[0])
        starts.append(found[1][1:] + words)
        spans.append(found[2] + base)
        words += len(found[0])
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(spans, axis=1)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    ends[last] = inside[last]
    first, past = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    spans = np.stack([first, past])
    starts = np.searchsorted(first, offsets)
    if not len(first):
        return np.zeros(0, np.uint64), starts, spans
    place = np.flatnonzero(inside)
    lengths = past - first
    within = np.arange(len(place)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    factors = mixed(np.arange(1, lengths.max() + 1, dtype=np.uint64)) | np.uint64(1)
    terms = (data[place].astype(np.uint64) + np.uint64(1)) * factors[within]
    sums = np.add.reduceat(terms, np.cumsum(lengths) - lengths)
    return mixed(sums + lengths.astype(np.uint64)), starts, spans
