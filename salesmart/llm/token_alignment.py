"""Alignment of the tokens that two tokenizers cut the same texts into.

Tokens of both sides that end at the same byte are linked, and these common ends cut a text
into groups of tokens with the same bytes.  Common ends are found by divide and conquer: one
near the middle is looked up by bisection, then both halves are searched in the same way; an
interval without any is a group.

Both tokenizers always begin a token at a space behind a word.  Texts are therefore cut there
first, and each distinct word of some megabytes of text is encoded and aligned once.  How
often two ids are linked is added up over the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesmart.llm.blocks import flat_text
from salesmart.session import work_dir

# A space behind a word.
WORD_START = re.compile(r" (?<=\S )")
# Bytes of text whose distinct words are encoded together; a task holds one such group.
GROUP_BYTES = 4 << 20
WORDS_AT_ONCE = 20_000

WORDS_SCHEMA = (
    "ids array<long>, sizes binary, places binary, groups binary, group_ends binary,"
    " counts binary, links binary, pairs array<struct<pair: long, n: long>>"
)
WORDS_COLUMNS = ["ids", "sizes", "places", "groups", "group_ends", "counts", "links", "pairs"]
ALIGNED_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
)


def common_ends(
    a: np.ndarray, b: np.ndarray, a_words: np.ndarray, b_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens of both sides end together, as numbers of tokens up to there.

    ``a`` and ``b`` hold the byte at which each token ends; ``a_words`` and ``b_words`` how
    many tokens come before each word, and how many there are.  Words end alike on both
    sides, or have no tokens.  All intervals are divided side by side, beginning with the words.
    """
    some = np.diff(a_words) > 0
    low, high, first, last = (x[some] for x in (a_words[:-1], a_words[1:], b_words[:-1], b_words[1:]))
    step = np.zeros(len(low), np.int64)
    found = [(low[:0], first[:0])]
    while len(low):
        # An interval is a group once all ends in it have been looked up.
        whole = (step == high - low) | (last - first == 1)
        found.append((high[whole], last[whole]))
        low, high, first, last, step = (x[~whole] for x in (low, high, first, last, step))
        # From the middle outwards, on either side in turn.
        at = (low + high - 1) // 2 + (step + 1) // 2 * np.where(step % 2, 1, -1)
        other = np.searchsorted(b, a[at])
        cut = (at < high - 1) & (b[other] == a[at])
        left = (low[cut], at[cut] + 1, first[cut], other[cut] + 1)
        right = (at[cut] + 1, high[cut], other[cut] + 1, last[cut])
        rest = (low[~cut], high[~cut], first[~cut], last[~cut])
        low, high, first, last = map(np.concatenate, zip(left, right, rest))
        step = np.append(np.zeros(2 * len(left[0]), np.int64), step[~cut] + 1)
    i, j = map(np.concatenate, zip(*found))
    return np.sort(i), np.sort(j)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of each range behind each other."""
    return np.repeat(first - _offsets(size)[:-1], size) + np.arange(size.sum())


class _Tokens:
    """Tokens of many words, and the bytes that each id of the vocabulary stands for."""

    def __init__(self, vocabulary: dict[int, bytes]):
        texts = [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]
        self.length = np.array([len(text) for text in texts], np.int64)
        self.first, self.data = _offsets(self.length)[:-1], np.frombuffer(b"".join(texts), np.uint8)

    def spell(self, ids: np.ndarray, words: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which words, whose first tokens are at ``words``, have the bytes between ``offsets`` in ``data``."""
        spelled = self.data[_ranges(self.first[ids], self.length[ids])]
        starts, length = _offsets(self.length[ids])[words], np.diff(offsets)
        same = np.diff(starts) == length
        length = length[same]
        wrong = spelled[_ranges(starts[:-1][same], length)] != data[_ranges(offsets[:-1][same], length)]
        same[same] = np.diff(_offsets(wrong)[_offsets(length)]) == 0
        return same


def _joined(texts: pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), texts), separator)


class _Tokenizers:
    """A byte-level tokenizer (a) and a piece tokenizer (b)."""

    def __init__(self, byte_level: str, pieces: str):
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        # Byte-level entries write each byte as a character: printable ones as themselves,
        # the others as those from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(byte): byte for byte in plain}
        byte_of |= {chr(256 + i): byte for i, byte in enumerate(sorted(set(range(256)) - set(plain)))}
        a = {i: bytes(byte_of.get(c, 0) for c in token) for token, i in self.a.get_vocab().items()}
        b = {i: self.b.id_to_piece(i) for i in range(self.b.vocab_size())}
        b = {i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in b.items()}
        self.sides = [_Tokens(a), _Tokens(b)]
        self.space = self.b.piece_to_id("▁")

    def align(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Align the tokens of each word behind a space.

        Returns which words' tokens have the words' own bytes; of each word the numbers of
        tokens on both sides and of groups; all links, a's id times 2**32 plus b's; and each
        word's groups as text.
        """
        spaced = [f" {word}" for word in words]
        ours = [x.ids for x in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        theirs = [x if word else [self.space] for x, word in zip(self.b.encode(words, num_threads=1), words)]
        ids = [np.fromiter(chain.from_iterable(tokens), np.int64) for tokens in (ours, theirs)]
        sizes = [np.fromiter(map(len, tokens), np.int64, len(words)) for tokens in (ours, theirs)]
        data, offsets = flat_text(pa.chunked_array([spaced], pa.string()))
        spelled = [side.spell(i, _offsets(size), data, offsets) for side, i, size in zip(self.sides, ids, sizes)]
        readable = spelled[0] & spelled[1]
        ids = [i[np.repeat(readable, size)] for i, size in zip(ids, sizes)]
        starts = [_offsets(size * readable) for size in sizes]
        cuts = common_ends(*[np.cumsum(side.length[i]) for i, side in zip(ids, self.sides)], *starts)
        of_word = np.searchsorted(cuts[0], starts[0], side="right")
        texts = [_joined(pa.array(i).cast(pa.string()), np.append(0, cut), ",") for i, cut in zip(ids, cuts)]
        groups = _joined(pc.binary_join_element_wise(*texts, "|"), of_word, ";")
        counts = np.stack([*map(np.diff, starts), np.diff(of_word)], axis=1).astype(np.int32)
        return readable, counts, ids[0][cuts[0] - 1] << 32 | ids[1][cuts[1] - 1], groups


_tokenizers = lru_cache(1)(_Tokenizers)


def _words(batches: Iterable[pa.RecordBatch], byte_level: str, pieces: str) -> Iterator[pa.RecordBatch]:
    """A row per group of documents: their distinct words, aligned, and which word stands where."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizers = _tokenizers(byte_level, pieces)

    def group(ids: list[int], places: list[np.ndarray], known: dict[str, int]) -> pa.RecordBatch:
        words = list(known)
        aligned = [tokenizers.align(words[at : at + WORDS_AT_ONCE]) for at in range(0, max(len(words), 1), WORDS_AT_ONCE)]
        readable, counts, links = (np.concatenate([part[i] for part in aligned]) for i in range(3))
        # A text with a word whose bytes the tokenizers change has no tokens.
        places = [of_text if readable[of_text].all() else of_text[:0] for of_text in places]
        flat = np.concatenate([np.zeros(0, np.int32), *places])
        uses = np.repeat(np.bincount(flat, minlength=len(readable)), counts[:, 2])
        pairs, place = np.unique(links, return_inverse=True)
        linked = np.zeros(len(pairs), np.int64)
        np.add.at(linked, place, uses)
        lists = {
            "ids": pa.array(ids, pa.int64()),
            "pairs": pa.StructArray.from_arrays([pairs[linked > 0], linked[linked > 0]], ["pair", "n"]),
        }
        columns = {name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for name, x in lists.items()}
        groups, ends = flat_text(pa.chunked_array([part[3] for part in aligned], pa.string()))
        arrays = {
            "groups": groups,
            "group_ends": ends.astype(np.int32),
            "sizes": np.array([len(p) for p in places], np.int32),
            "places": flat,
            "counts": counts,
            "links": links,
        }
        columns |= {name: pa.array([x.tobytes()], pa.binary()) for name, x in arrays.items()}
        return pa.record_batch(columns).select(WORDS_COLUMNS)

    ids, places, known, held = [], [], {}, 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            words = WORD_START.split(text) if text else []
            places.append(np.array([known.setdefault(word, len(known)) for word in words], np.int32))
            ids.append(doc)
            held += len(text or "")
            if held >= GROUP_BYTES:
                yield group(ids, places, known)
                ids, places, known, held = [], [], {}, 0
    if ids:
        yield group(ids, places, known)


def _documents(batches: Iterable[pa.RecordBatch], pairs: np.ndarray, linked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents put together from their words, with the corpus-wide counts of their links."""
    best = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(best, pairs & 0xFFFFFFFF, linked)
    # Links of texts without tokens may be missing from the counts; they count 0.
    pairs, linked = np.append(pairs, np.iinfo(np.int64).max), np.append(linked, 0)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    for batch in batches:
        for row in range(batch.num_rows):
            sizes, places, counts, links = (
                np.frombuffer(batch[name][row].as_buffer(), kind)
                for name, kind in (("sizes", np.int32), ("places", np.int32), ("counts", np.int32), ("links", np.int64))
            )
            counts = counts.reshape(-1, 3).astype(np.int64)
            at = np.searchsorted(pairs, links)
            count = np.where(pairs[at] == links, linked[at], 0)
            is_best = count == best[np.minimum(links & 0xFFFFFFFF, len(best) - 1)]
            of_word, of_text = _offsets(counts[:, 2]), _offsets(sizes)
            per_word = [*counts.T, counts[:, 2], *(np.diff(_offsets(x)[of_word]) for x in (is_best, count))]
            per_text = [np.diff(_offsets(x[places])[of_text]) for x in per_word]
            ids = batch["ids"].slice(row, 1).flatten()
            buffers = [batch[name][row].as_buffer() for name in ("group_ends", "groups")]
            groups = pa.StringArray.from_buffers(len(counts), *buffers)
            for low in range(0, len(ids), 200):
                limits = of_text[low : low + 201]
                texts = _joined(groups.take(pa.array(places[limits[0] : limits[-1]])), limits - limits[0], ";")
                arrays = [ids.slice(low, 200), *(pa.array(x[low : low + 200]) for x in per_text), texts]
                yield pa.RecordBatch.from_arrays(arrays, names)


def align_tokenizers(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Align the tokens that a byte-level (a) and a piece tokenizer (b) cut each text into.

    ``byte_level`` and ``pieces`` are paths that executors read too, by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names.  Both encode a space and the text, without special tokens.

    Returns a row per document: ``doc_id``; its tokens ``n_a`` and ``n_b``; ``n_groups``;
    ``n_links``, pairs of tokens that end together; ``n_best``, links whose two ids are
    linked as often as b's id is with any other in the corpus; ``count_sum``, the corpus-wide
    counts of its links added up; and ``groups``, ids by group as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those whose tokens don't give their bytes back, have no tokens:
    zeros and an empty text.  Rows that share a doc_id, or have none, are aligned each on
    its own; other columns are ignored; an empty table gives no rows.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_level = byte_level or os.path.join(folder, "byte_bpe_50k.json")
    pieces = pieces or os.path.join(folder, "piece_bpe_32k.model")
    spark, stored = docs.sparkSession, work_dir(docs.sparkSession, "token-alignment")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.mapInArrow(lambda batches: _words(batches, byte_level, pieces), WORDS_SCHEMA)
    # Rows are large: few to a file keep those small that a task writes or reads at once.
    found.write.option("maxRecordsPerFile", 2).parquet(stored)
    words = spark.read.schema(WORDS_SCHEMA).parquet(stored)
    # Of two tokens that end together one ends with the other, so the vocabularies bound the
    # pairs: to fewer than their tokens have letters.
    counted = words.select(F.inline("pairs")).groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair")
    pairs, linked = counted["pair"].to_numpy(), counted["n"].to_numpy()
    return words.drop("pairs").mapInArrow(lambda batches: _documents(batches, pairs, linked), ALIGNED_SCHEMA)
