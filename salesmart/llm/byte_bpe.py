"""Byte-level BPE encoding and decoding by a table of ranks.

Texts are split by the vocabulary's pattern and each distinct piece of a batch is
encoded once.  Spark's higher-order functions do the merging: a piece starts with a
character for each byte, and the ranked merges are folded over it, each replacing its
pair of characters by the one that stands for the merged token.  What a merge joins is a
literal in the plan, looked up by its rank.  Most merges cannot apply to a piece; those
whose token doesn't occur in it are left out beforehand.  Decoding puts the tokens' bytes
behind each other.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import pieces

# The split pattern of the vocabulary in byte_bpe_50k.tiktoken.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A table of 2 ** FILTER_BITS hashes tells most strings from tokens.
FILTER_BITS = 22
# Bytes of text whose distinct pieces are encoded together.
BATCH_BYTES = 8 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def ranks_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _mark(rank: int) -> str:
    """The character that stands for a token of several bytes; 0 to 255 are the single bytes."""
    code = 256 + rank
    return chr(code if code < 0xD800 else code + 0x800)


def _halves(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The parts of a token just before the merge that makes it."""
    parts = [token[at : at + 1] for at in range(len(token))]
    while len(parts) > 2:
        found, at = min((ranks.get(a + b, len(ranks)), at) for at, (a, b) in enumerate(zip(parts, parts[1:])))
        if found >= ranks[token]:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def _merges(ranks: dict[bytes, int]) -> Column:
    """The merges as a literal: at each rank, the two characters it joins and the one that stands for both."""
    merges = [{"pair": "", "mark": ""} for _ in range(max(ranks.values()) + 1)]
    one = {token: token.decode("latin-1") if len(token) == 1 else _mark(rank) for token, rank in ranks.items()}
    for token, rank in ranks.items():
        halves = _halves(token, ranks)
        if len(halves) == 2:
            merges[rank] = {"pair": one[halves[0]] + one[halves[1]], "mark": one[token]}
    return F.from_json(F.lit(json.dumps(merges)), "array<struct<pair string, mark string>>")


def _with(value: Column, use) -> Column:
    """``use`` applied to a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _merged(piece: Column, ranks: Column, merges: Column) -> Column:
    """One piece with a character for each of its tokens.

    The merges of the given ranks are folded over the piece from the lowest rank up; each
    joins its pair wherever it stands, from left to right.  A merge never makes room for
    one of a lower rank, so one pass is enough.
    """

    def join(state: Column, rank: Column) -> Column:
        return F.replace(state, F.get(merges, rank)["pair"], F.get(merges, rank)["mark"])

    return F.aggregate(ranks, piece, join)


class _Vocabulary:
    """Finds the merges that can apply to a piece: those whose token occurs in it.

    Tokens are found by hash.  A merge that is listed by mistake joins nothing, as its pair
    doesn't stand in the piece.
    """

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [token for token in ranks if len(token) > 1]
        self.longest = max(map(len, tokens), default=1)
        hashes = np.zeros(len(tokens), np.uint64)
        sizes = np.array([len(token) for token in tokens])
        letters = np.frombuffer(b"".join(token.ljust(self.longest, b"\0") for token in tokens), np.uint8)
        for at, column in enumerate(letters.reshape(len(tokens), self.longest).T):
            hashes = np.where(at < sizes, self._longer(hashes, column), hashes)
        order = np.argsort(hashes)
        self.hashes, self.ranks = hashes[order], np.array([ranks[token] for token in tokens], np.int64)[order]
        if (self.hashes[1:] == self.hashes[:-1]).any():
            raise ValueError("two tokens have the same hash")
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[self._short(hashes)] = True

    @staticmethod
    def _longer(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        return (hashes + letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

    @staticmethod
    def _short(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - FILTER_BITS)

    def merges_of(self, known: list[bytes]) -> pa.ListArray:
        """The ranks of each piece's merges, in ascending order."""
        offsets = np.append(0, np.cumsum([len(piece) for piece in known], dtype=np.int64))
        found, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for at, to in pieces(offsets, 1 << 18):
            letters = np.frombuffer(b"".join(known[at:to]), np.uint8)
            bounds = offsets[at : to + 1] - offsets[at]
            owner = np.repeat(np.arange(to - at), np.diff(bounds))
            place, end = np.arange(len(letters)), bounds[1:][owner]
            hashes, hits = self._longer(np.zeros(len(letters), np.uint64), letters), [np.zeros(0, np.int64)]
            for length in range(2, self.longest + 1):
                inside = place + length <= end
                place, end, hashes = place[inside], end[inside], hashes[inside]
                if not len(place):
                    break
                hashes = self._longer(hashes, letters[place + length - 1])
                likely = np.flatnonzero(self.present[self._short(hashes)])
                entry = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
                same = self.hashes[entry] == hashes[likely]
                hits.append(owner[place[likely[same]]] << 32 | self.ranks[entry[same]])
            hit = np.sort(np.concatenate(hits))
            hit = hit[np.append(True, hit[1:] != hit[:-1])[: len(hit)]]
            found.append((hit & 0xFFFFFFFF).astype(np.int32))
            counts.append(np.bincount(hit >> 32, minlength=to - at))
        ends = pa.array(np.cumsum(np.concatenate(counts)), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found), pa.int32()))


def _split(ranks: dict[bytes, int]):
    """One row per group of documents: their distinct pieces with their merges, and which piece stands where."""

    def group(ids: list, sizes: list, places: list, known: Iterable[str], vocabulary: _Vocabulary) -> pa.RecordBatch:
        encoded = [piece.encode() for piece in known]
        letters = pa.array([piece.decode("latin-1") for piece in encoded], pa.string())
        merges = vocabulary.merges_of(encoded)
        return pa.record_batch(
            {
                "ids": pa.array([ids], pa.list_(pa.int64())),
                "sizes": pa.array([np.array(sizes, np.int32).tobytes()], pa.binary()),
                "places": pa.array([np.concatenate([np.zeros(0, np.int32), *places]).tobytes()], pa.binary()),
                "pieces": pa.ListArray.from_arrays(pa.array([0, len(letters)], pa.int32()), letters),
                "merges": pa.ListArray.from_arrays(pa.array([0, len(merges)], pa.int32()), merges),
            }
        )

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern, vocabulary = regex.compile(PATTERN), _Vocabulary(ranks)
        ids, sizes, places, known, held = [], [], [], {}, 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found = pattern.findall(text or "")
                places.append(np.array([known.setdefault(piece, len(known)) for piece in found], np.int32))
                ids.append(doc)
                sizes.append(len(found))
                held += len(text or "")
                if held >= BATCH_BYTES:
                    yield group(ids, sizes, places, known, vocabulary)
                    ids, sizes, places, known, held = [], [], [], {}, 0
        if ids:
            yield group(ids, sizes, places, known, vocabulary)

    return split


def _assembled(ranks: dict[bytes, int]):
    """The tokens of each document, from the characters that stand for those of its pieces."""
    single = np.array([ranks[bytes([value])] for value in range(256)], np.int32)

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tokens = batch["tokens"].slice(row, 1).flatten()
                codes = np.frombuffer("".join(tokens.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int32)
                flat = np.where(codes < 256, single[np.minimum(codes, 255)], codes - 256 - 0x800 * (codes >= 0xD800))
                length = pc.utf8_length(tokens).to_numpy().astype(np.int64)
                before = np.cumsum(length) - length
                places = np.frombuffer(batch["places"][row].as_py(), np.int32)
                limits = np.cumsum(np.frombuffer(batch["sizes"][row].as_py(), np.int32), dtype=np.int64)
                ids = batch["ids"].slice(row, 1).flatten()
                for at in range(0, len(ids), 500):
                    ends = limits[at : at + 500]
                    low = limits[at - 1] if at else 0
                    part = places[low : ends[-1]]
                    size = length[part]
                    past = np.append(0, np.cumsum(size))
                    source = np.repeat(before[part] - past[:-1], size) + np.arange(past[-1])
                    offsets = np.append(0, past[ends - low])
                    found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat[source], pa.int32()))
                    yield pa.record_batch({"doc_id": ids.slice(at, 500), "ids": found})

    return assemble


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token ids of each text, as ``doc_id`` and ``ids``.

    ``path`` is a file of ranks, by default ``byte_bpe_50k.tiktoken`` in the folder that
    the environment variable TOKENIZER_DIR names.  Special tokens in a text are ordinary
    text.  Null and empty texts have no ids; every row of ``docs`` is encoded on its own,
    whatever its doc_id; other columns are ignored.  The work on one piece (a word, or a
    run of signs) grows with its length times the number of different tokens in it.
    """
    ranks = read_ranks(ranks_path(path))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "ids array<long>, sizes binary, places binary, pieces array<string>, merges array<array<int>>"
    split = docs.mapInArrow(_split(ranks), schema)
    # Bound to a lambda's argument, the merges are in the plan once.
    tokens = _with(_merges(ranks), lambda m: F.zip_with("pieces", "merges", lambda piece, own: _merged(piece, own, m)))
    merged = split.select("ids", "sizes", "places", tokens.alias("tokens"))
    return merged.mapInArrow(_assembled(ranks), "doc_id long, ids array<int>")


def decode(ids: str, path: str | None = None) -> Column:
    """The bytes of the column of token ids named ``ids``."""
    ranks = read_ranks(ranks_path(path))
    tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token.hex()
    literal = F.from_json(F.lit(json.dumps(tokens)), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(literal, i)), ""))
