"""Packing of tokenised documents into context windows of several lengths.

Documents are routed to tiers of context lengths.  What fills the longest window
becomes one; each remainder opens a window of the shortest tier that holds it, whose
gap is filled from documents of the shorter tiers, whole ones first and the last cut
to fit.  What is left when no filler remains is cut into windows of shorter tiers.  So
windows are full and only the last of a group is padded.  Windows of one length that make up equally many tokens
form a step group, so that steps cost the same.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from salesmart.llm.blocks import flat_text, word_hashes

TIERS = (2048, 1024, 512, 256)
END_ID = 1
STEP_TOKENS = 1 << 16
# Bytes of text that are encoded and packed together; a task holds one such group.
GROUP_BYTES = 32 << 20
# Letters of one word, and punctuation behind them that makes a word of its own.
PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+([!-&(-/:-@\[-`{-~]+)?")


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows (tier, [(document, start, length), ...]) that hold all documents.

    ``tiers`` are context lengths, each half of the one before.
    """
    windows = []
    waiting: dict[int, list[tuple[int, int, int]]] = {tier: [] for tier in tiers}

    def route(document: int, start: int, length: int) -> None:
        if length:
            waiting[min(t for t in tiers if t >= length)].append((document, start, length))

    def fill(size: int, sources: list[int]) -> list[tuple[int, int, int]]:
        held = []
        while size and (ready := [t for t in sources if waiting[t]]):
            document, start, length = waiting[next((t for t in ready if t <= size), ready[-1])].pop()
            taken = min(size, length)
            held.append((document, start, taken))
            route(document, start + taken, length - taken)
            size -= taken
        return held

    for document, length in enumerate(lengths):
        full = length // tiers[0] * tiers[0]
        windows += [(tiers[0], [(document, at, tiers[0])]) for at in range(0, full, tiers[0])]
        route(document, full, length - full)
    for place, tier in enumerate(tiers):
        shorter = list(tiers[place + 1 :])
        left = sum(length for t in (tier, *shorter) for _, _, length in waiting[t])
        while waiting[tier] and (left >= tier or not shorter):
            opened = waiting[tier].pop()
            windows.append((tier, [opened, *fill(tier - opened[2], [*shorter, tier])]))
            left -= tier
        for document, start, length in waiting[tier]:
            # Too little is left for a window of this tier.
            waiting[tier] = []
            windows.append((shorter[0], [(document, start, shorter[0])]))
            route(document, start + shorter[0], length - shorter[0])
    return windows


class _Encoder:
    """Token ids of many texts at once, encoding each distinct word once.

    Plain words (letters, then perhaps punctuation) are encoded many at a time; tokens
    that end a word tell them apart again.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32) for x in encoded]

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, and where each word's begin and how many they are."""
        found = [PLAIN.fullmatch(word) for word in words]
        plain = [i for i, match in enumerate(found) if match]
        other = [i for i, match in enumerate(found) if not match]
        closings = np.cumsum([1 + (found[i][1] is not None) for i in plain], dtype=np.int64)
        ids = [np.zeros(0, np.uint32)]
        for at in range(0, len(plain), 20_000):
            part = plain[at : at + 20_000]
            ids += self._encode([" ".join(words[i] for i in part[k : k + 1000]) for k in range(0, len(part), 1000)])
        ids = np.concatenate(ids)
        past = np.flatnonzero(self.closes[ids])[closings - 1] + 1
        singles = self._encode([words[i] for i in other])
        lengths = np.array([len(x) for x in singles], np.int64)
        sizes, begins = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(past, prepend=0)
        begins[plain] = past - sizes[plain]
        sizes[other] = lengths
        begins[other] = len(ids) + np.cumsum(lengths) - lengths
        return np.concatenate([ids, *singles]), begins, sizes

    def texts(self, column: pa.ChunkedArray) -> list[np.ndarray]:
        """The ids of each text, the closing id behind them."""
        data, offsets = flat_text(column)
        hashes, starts, (first, past) = word_hashes(data, offsets)
        order = np.argsort(hashes)
        new = np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        leader, raw = order[new], data.tobytes()
        distinct = [raw[a:b].decode() for a, b in zip(first[leader].tolist(), past[leader].tolist())]
        ids, begins, sizes = self.words(distinct)
        out = []
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            of_text = place[a:b]
            size = sizes[of_text]
            shift = begins[of_text] - (np.cumsum(size) - size)
            at = np.repeat(shift, size) + np.arange(int(size.sum()))
            out.append(np.append(ids[at], np.uint32(END_ID)).astype("<u4"))
        return out


def pack_documents(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Tokenise ``text`` and pack all documents into windows.

    ``tokenizer`` is the path of a tokenizer file that drops white space and marks word
    ends, by default ``word_bpe_49k.json`` in
    the folder that the environment variable TOKENIZER_DIR names; executors read it too.

    Returns a row per piece of a document: ``doc_id``, ``start`` (ids before it in its
    document), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``
    (place in the sequence), ``context`` (the window's length), ``step_group`` and, with
    ``with_ids``, ``ids``.  Each document ends with id 1; a null or empty text is that
    id alone.  Rows that share a doc_id, or have none, are packed each on their own.
    Partitions are packed where they lie, without a shuffle.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
        + [("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
        + [("context", pa.int32()), ("step_group", pa.int64())]
        + ([("ids", pa.list_(pa.int32()))] if with_ids else [])
    )

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        first = TaskContext.get().partitionId() << 40
        encoder, made = _Encoder(path), {tier: 0 for tier in TIERS}

        def group(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            ids, tokens = table["doc_id"].to_pylist(), encoder.texts(table["text"])
            rows = []
            for tier, held in pack([len(t) for t in tokens]):
                sequence = first + sum(made.values())
                step = first + made[tier] // (STEP_TOKENS // tier) * len(TIERS) + TIERS.index(tier)
                made[tier] += 1
                offset = 0
                for document, start, length in held:
                    part = tokens[document][start : start + length]
                    row = (ids[document], start, length, zlib.crc32(part), len(tokens[document]), sequence, offset, tier, step)
                    rows.append((*row, part.astype(np.int32)) if with_ids else row)
                    offset += length
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(part.nbytes for part in held) >= GROUP_BYTES:
                yield group(held)
                held = []
        if any(part.num_rows for part in held):
            yield group(held)

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(packed, from_arrow_schema(schema))
