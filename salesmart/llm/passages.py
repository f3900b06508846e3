"""Windows of fixed length that also start in a document with a smaller id.

The frame shared by the word-level and the byte-level removal of repeated passages.
A text is a sequence of symbols (bytes, or hashes of words).  Each window of
``length`` symbols is keyed by the smallest hash among its k-grams, so equal windows
have equal keys wherever they stand:

1. blocks of documents send their distinct keys to buckets, which answer which keys
   occur in more than one document;
2. for those, blocks send the distinct snippets (runs of windows with one key) to the
   key's bucket, where an index over the snippets decides for each window whether a
   smaller document holds it;
3. blocks turn the answers into repeated windows of each document.

A key with very many snippets (a passage found everywhere, between ever different
neighbours) would fill one bucket; its windows are dealt by their own hash instead.
That takes several times the space, so it is left to keys that need it.  Exact copies of
a text take no part: the first copy stands for them.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import (
    MESSAGE_SCHEMA,
    block_count,
    bucket_of,
    bucket_slices,
    doc_ids,
    in_blocks,
    messages,
    mixed,
    pieces,
    replies,
)

# Symbols hashed at a time, so that work arrays stay small.
PIECE = 1 << 17
# A key with this many runs of windows has them dealt one by one.
CROWDED_RUNS = 1 << 16
# The low bits of a key in a message: how many runs have it, and whether two documents do.
COUNT_BITS = 5
ABSENT = np.iinfo(np.int64).max

Symbols = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
# (symbols, start of each snippet and the end, smallest document of each snippet, length)
# -> for each symbol, whether the window starting there is in a smaller document.
Matcher = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]
# (rows of one block, repeated window starts as a mask over its symbols, copies) -> result rows
Finisher = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def _runs(symbols: np.ndarray, offsets: np.ndarray, gram: int, length: int):
    """Key, first window, number of windows and document of each run of equally keyed windows."""
    found = []
    for at, to in pieces(offsets, PIECE):
        base, piece = offsets[at], symbols[offsets[at] : offsets[to]]
        if len(piece) < length:
            continue
        power, width, parts, done = piece.astype(np.uint64) + np.uint64(1), 1, None, 0
        factor = np.uint64(0xD6E8FEB86659FD93)
        while width <= gram:
            if gram & width:
                shifted = power[done : done + len(piece) - gram + 1]
                parts = shifted.copy() if parts is None else parts * factor + shifted
                done += width
            if 2 * width <= gram:
                power = power[:-width] * factor + power[width:]
            width *= 2
            factor = np.uint64(int(factor) ** 2 % (1 << 64))
        least, span = mixed(parts), 1
        want = length - gram + 1
        while 2 * span <= want:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < want:
            least = np.minimum(least[: len(piece) - length + 1], least[want - span :])
        bounds = offsets[at : to + 1] - base
        counts = np.maximum(np.diff(bounds) - length + 1, 0)
        valid = np.zeros(len(least) + 1, np.int8)
        held = counts > 0
        np.add.at(valid, bounds[:-1][held], 1)
        np.add.at(valid, bounds[:-1][held] + counts[held], -1)
        valid = np.cumsum(valid[:-1]) > 0
        begins = valid.copy()
        begins[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
        begins[bounds[:-1][held]] = True
        first = np.flatnonzero(begins)
        doc = np.searchsorted(bounds, first, side="right") - 1
        stop = np.minimum(np.append(first[1:], len(least)), bounds[doc + 1] - length + 1)
        found.append((mixed(least[first]), first + base, stop - first, doc + at))
    if not found:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(part) for part in zip(*found))


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of the symbols of many stretches, one stretch after another.

    A block or bucket has under two billion symbols, so half the space of a long will do.
    """
    before = np.cumsum(sizes) - sizes
    places = np.repeat((starts - before).astype(np.int32), sizes)
    places += np.arange(len(places), dtype=np.int32)
    return places


def _content_hash(symbols: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of symbols."""
    out = np.zeros(len(first), np.uint64)
    if not len(first):
        return out
    factors = mixed(np.arange(1, sizes.max() + 1, dtype=np.uint64)) | np.uint64(1)
    step = max(1, PIECE // int(sizes.mean()))
    for at in range(0, len(first), step):
        part = slice(at, at + step)
        content, within = symbols[_places(first[part], sizes[part])], _places(np.zeros_like(sizes[part]), sizes[part])
        before = np.cumsum(sizes[part]) - sizes[part]
        out[part] = np.add.reduceat(mixed(content.astype(np.uint64) + np.uint64(1)) * factors[within], before)
    return mixed(out + sizes.astype(np.uint64))


def _packed(ids: np.ndarray, sizes: np.ndarray, content: np.ndarray) -> bytes:
    """Snippets as compressed bytes, which ``_unpacked`` reads.

    Equal bytes of the numbers lie together, as most are the same.
    """
    numbers = [x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes() for x in (ids, sizes.astype(np.int32))]
    raw = b"".join([*numbers, content.tobytes()])
    return np.array([len(ids), len(raw)], np.int64).tobytes() + pa.compress(raw, "zstd", asbytes=True)


def _unpacked(payload: pa.Buffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, sizes and content (as bytes) of the snippets in one message."""
    n, size = np.frombuffer(payload, np.int64, 2).tolist()
    raw = np.frombuffer(pa.decompress(payload.slice(16), size, "zstd"), np.uint8)
    ids = np.ascontiguousarray(raw[: 8 * n].reshape(8, n).T).view(np.int64).ravel()
    sizes = np.ascontiguousarray(raw[8 * n : 12 * n].reshape(4, n).T).view(np.int32).ravel()
    return ids, sizes, raw[12 * n :]


class _Block:
    """What one block compares; the same each time it is computed."""

    def __init__(self, table: pa.Table, symbols_of: Symbols, gram: int, length: int, buckets: int):
        self.ids = doc_ids(table)
        self.symbols, self.offsets = symbols_of(table)
        self.length, self.buckets = length, buckets
        self.key, self.first, self.windows, self.doc = _runs(self.symbols, self.offsets, gram, length)

    def leave_out(self, copies: np.ndarray) -> None:
        stay = ~copies[self.doc]
        self.key, self.first, self.windows, self.doc = (
            x[stay] for x in (self.key, self.first, self.windows, self.doc)
        )

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys in order, whether two documents of the block hold each, and in how many runs."""
        order = np.argsort(self.key)
        ordered = self.key[order]
        new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
        if not len(new):
            return ordered, np.zeros(0, bool), new
        ids = self.ids[self.doc[order]]
        several = np.minimum.reduceat(ids, new) < np.maximum.reduceat(ids, new)
        return ordered[new], several, np.diff(np.append(new, len(order)))

    def packed_keys(self) -> dict[int, bytes]:
        """Keys for each bucket, the low bits telling whether two documents hold it and in how many runs.

        The upper bits of a key's lower half tell it from the others of its bucket.  Two that agree
        there count as shared, which only means that their snippets are compared in vain.
        """
        distinct, several, runs = self.keys()
        # The number of runs as a power of two, rounded down.
        size = np.minimum(np.log2(np.maximum(runs, 1)), 15).astype(np.uint32)
        low = (size << np.uint32(1)) | several.astype(np.uint32)
        marked = (distinct.astype(np.uint32) >> np.uint32(COUNT_BITS) << np.uint32(COUNT_BITS)) | low
        return {b: marked[part].tobytes() for b, part in bucket_slices(distinct, self.buckets)}

    def keep_shared(self, flags: dict[int, bytes]) -> None:
        """Leave the runs whose key is shared; cut those with crowded keys into single windows."""
        order = np.argsort(self.key)
        ordered = self.key[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        buckets = bucket_slices(ordered[new], self.buckets)
        state = np.frombuffer(b"".join(flags[b] for b, _ in buckets), np.uint8)
        of_run = np.empty(len(order), np.uint8)
        of_run[order] = state[np.cumsum(new) - 1]
        plain, crowded = of_run == 1, of_run == 2
        first = _places(self.first[crowded], self.windows[crowded]).astype(np.int64)
        docs = np.repeat(self.doc[crowded], self.windows[crowded])
        keys = _content_hash(self.symbols, first, np.full(len(first), self.length))
        self.key = np.concatenate([self.key[plain], keys])
        self.first = np.concatenate([self.first[plain], first])
        self.windows = np.concatenate([self.windows[plain], np.ones(len(first), np.int64)])
        self.doc = np.concatenate([self.doc[plain], docs])

    def snippets(self):
        """Each run's place among the distinct snippets, which are ordered by bucket."""
        sizes = self.windows + self.length - 1
        content = _content_hash(self.symbols, self.first, sizes)
        bucket = bucket_of(self.key, self.buckets)
        ids = self.ids[self.doc]
        order = np.lexsort((ids, content, bucket))
        new = np.ones(len(order), bool)
        new[1:] = (content[order][1:] != content[order][:-1]) | (bucket[order][1:] != bucket[order][:-1])
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        leader = order[new]
        present, low = np.unique(bucket[leader], return_index=True)
        return place, leader, sizes, present, np.append(low, len(leader))

    def packed_snippets(self) -> dict[int, bytes]:
        _, leader, sizes, present, limits = self.snippets()
        out = {}
        for bucket, low, high in zip(present, limits[:-1], limits[1:]):
            part = leader[low:high]
            content = self.symbols[_places(self.first[part], sizes[part])]
            out[int(bucket)] = _packed(self.ids[self.doc[part]], sizes[part], content)
        return out

    def repeated(self, answers: dict[int, bytes]) -> np.ndarray:
        """Mask over the symbols of the windows that start in a smaller document."""
        out = np.zeros(len(self.symbols), bool)
        place, leader, _, present, limits = self.snippets()
        windows = self.windows[leader]
        before = np.cumsum(windows) - windows
        bits = np.zeros(int(windows.sum()), bool)
        for bucket, low, high in zip(present, limits[:-1], limits[1:]):
            count = int(windows[low:high].sum())
            packed = np.frombuffer(answers[int(bucket)], np.uint8)
            bits[before[low] : before[low] + count] = np.unpackbits(packed, count=count)
        found = bits[_places(before[place], self.windows)]
        later = self.ids[self.doc] > self.ids[self.doc[leader]][place]
        found |= np.repeat(later, self.windows)
        out[_places(self.first, self.windows)] = found
        return out


def _shared_keys(table: pa.Table) -> pa.Table:
    """For each key of each block: 0 in one document only, 1 shared, 2 shared and crowded."""
    held = [np.frombuffer(x.as_py(), np.uint32) for x in table["payload"]]
    keys = np.concatenate(held)
    distinct, where, count = np.unique(keys >> np.uint32(COUNT_BITS), return_inverse=True, return_counts=True)
    shared = (count > 1) | (np.bincount(where, keys & np.uint32(1), len(distinct)) > 0)
    runs = np.bincount(where, np.exp2(keys >> np.uint32(1) & np.uint32(15)), len(distinct))
    state = shared.astype(np.uint8) + (shared & (runs >= CROWDED_RUNS))
    limits = np.cumsum([0] + [len(x) for x in held])
    return replies(table, [state[where[a:b]].tobytes() for a, b in zip(limits[:-1], limits[1:])])


def _answers(matcher: Matcher, dtype: np.dtype, length: int) -> Callable[[pa.Table], pa.Table]:
    def answer(table: pa.Table) -> pa.Table:
        ids, sizes, parts = zip(*[_unpacked(cell.as_buffer()) for cell in table["payload"]])
        counts = [len(x) for x in ids]
        symbols = np.concatenate(parts).view(dtype)
        holder, size = np.concatenate(ids), np.concatenate(sizes).astype(np.int64)
        begins = np.cumsum(size) - size
        content = _content_hash(symbols, begins, size)
        # Snippets that several blocks sent are indexed once, for the smallest holder;
        # every other holder has all their windows from it.
        order = np.lexsort((holder, content))
        new = np.ones(len(order), bool)
        new[1:] = content[order][1:] != content[order][:-1]
        leader = order[new]
        of = np.empty(len(order), np.int64)
        of[order] = np.cumsum(new) - 1
        indexed = symbols[_places(begins[leader], size[leader])]
        found = matcher(indexed, np.append(0, np.cumsum(size[leader])), holder[leader], length)
        windows = size - length + 1
        before = np.cumsum(size[leader]) - size[leader]
        bits = found[_places(before[of], windows)]
        bits |= np.repeat(holder > holder[leader][of], windows)
        limits = np.append(0, np.cumsum(windows))[np.cumsum([0] + counts)]
        return replies(table, [np.packbits(bits[a:b]).tobytes() for a, b in zip(limits[:-1], limits[1:])])

    return answer


def _first_copies(docs: DataFrame, count: int) -> DataFrame:
    """Documents whose whole text is also that of a smaller document, listed by block.

    Each is named by its doc_id and the text's digest, because ids may repeat.
    """
    texts = in_blocks(docs, count).select("block", "doc_id", F.md5("text").alias("digest"))
    firsts = (
        texts.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
        .select("digest", "first")
    )
    copies = texts.join(firsts, "digest").where("doc_id > first")
    name = F.concat_ws(" ", "doc_id", "digest").cast("binary")
    return copies.select("block", F.lit(-1).alias("bucket"), name.alias("payload"))


def _copied(table: pa.Table, ids: np.ndarray, copies: set[bytes]) -> np.ndarray:
    """Which rows of a block are among ``copies``.

    All rows of an id are in one block, so texts are only looked at where an id repeats.
    """
    found = np.isin(ids, np.array([int(name.split()[0]) for name in copies], np.int64))
    values, counts = np.unique(ids, return_counts=True)
    for row in np.flatnonzero(found & np.isin(ids, values[counts > 1])).tolist():
        digest = md5((table["text"][row].as_py() or "").encode(), usedforsecurity=False).hexdigest()
        found[row] = f"{ids[row]} {digest}".encode() in copies
    return found


def repeated_windows(
    docs: DataFrame,
    symbols_of: Symbols,
    dtype: type,
    matcher: Matcher,
    finish: Finisher,
    schema: str,
    length: int,
    gram: int,
    columns: tuple[str, ...] = (),
) -> DataFrame:
    """Apply ``finish`` to every block of ``docs`` with its repeated windows marked.

    ``finish`` gets the block's rows, a mask over its symbols (a window starting there
    also starts in a document with a smaller id), the symbol offsets of its documents,
    and which documents are exact copies of a smaller one.
    """
    count = block_count(docs)
    buckets = 2 * count
    blocks = in_blocks(docs, count, *columns)
    dtype = np.dtype(dtype)

    def send_keys(table: pa.Table) -> pa.Table:
        block = _Block(table, symbols_of, gram, length, buckets)
        return messages(table["block"][0].as_py(), block.packed_keys())

    def split(mail: pa.Table) -> tuple[set[bytes], dict[int, bytes], dict[int, bytes]]:
        copies, flags, answers = set(), {}, {}
        for bucket, payload in zip(mail["bucket"].to_pylist(), mail["payload"].to_pylist()):
            if bucket == -1:
                copies.add(payload)
            elif bucket >= 0:
                flags[bucket] = payload
            else:
                answers[-2 - bucket] = payload
        return copies, flags, answers

    def compared(table: pa.Table, copies: set[bytes], flags: dict[int, bytes]) -> tuple[_Block, np.ndarray]:
        block = _Block(table, symbols_of, gram, length, buckets)
        copied = _copied(table, block.ids, copies)
        if len(block.key):
            block.keep_shared(flags)
            block.leave_out(copied)
        return block, copied

    def send_snippets(table: pa.Table, mail: pa.Table) -> pa.Table:
        if not table.num_rows:
            return messages(0, {})
        copies, flags, _ = split(mail)
        block, _ = compared(table, copies, flags)
        return messages(table["block"][0].as_py(), block.packed_snippets() if len(block.key) else {})

    def complete(table: pa.Table, mail: pa.Table) -> pa.Table:
        copies, flags, answers = split(mail)
        block, copied = compared(table, copies, flags)
        mask = block.repeated(answers) if len(block.key) else np.zeros(len(block.symbols), bool)
        return finish(table, mask, block.offsets, copied)

    keys = blocks.groupBy("block").applyInArrow(send_keys, MESSAGE_SCHEMA)
    flags = keys.groupBy("bucket").applyInArrow(_shared_keys, MESSAGE_SCHEMA).unionByName(_first_copies(docs, count))
    snippets = (
        blocks.groupBy("block").cogroup(flags.groupBy("block")).applyInArrow(send_snippets, MESSAGE_SCHEMA)
    )
    answers = snippets.groupBy("bucket").applyInArrow(_answers(matcher, dtype, length), MESSAGE_SCHEMA)
    mail = flags.unionByName(answers.withColumn("bucket", -2 - F.col("bucket")))
    return blocks.groupBy("block").cogroup(mail.groupBy("block")).applyInArrow(complete, schema)


def covered(mask: np.ndarray, length: int) -> np.ndarray:
    """Symbols inside any window of ``length`` that starts where ``mask`` is set."""
    change = np.zeros(len(mask) + length + 1, np.int32)
    starts = np.flatnonzero(mask)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change, out=change)[: len(mask)] > 0
