"""Scores of whole texts under language models of the corpus itself.

The main model predicts each byte from the three before it by partial matching: a trie of
byte contexts holds what followed each context in the training texts; a byte not seen in
the longest context escapes to the next shorter one, where bytes that the longer context
would have predicted are excluded.  Escapes are estimated by the number of different
bytes seen (method C).  A word-frequency score with a small constant added to each count
is the baseline.

Counts come from all training texts.  Blocks of documents send their distinct words and
byte strings with their counts to buckets, which add them up and answer with totals and
code lengths; only the counts of single bytes and pairs, 65,536 at most, go to the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.blocks import (
    MESSAGE_SCHEMA,
    block_count,
    bucket_of,
    bucket_slices,
    flat_text,
    in_blocks,
    messages,
    mixed,
    replies,
    word_hashes,
)
from salesmart.session import checkpoint_root

ADDED = 0.1
# The end of a text, as a word.
END = np.uint64(0)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts with an end behind each; and where texts start."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    hashes, starts, _ = word_hashes(lower, offsets)
    return np.insert(hashes, starts[1:], END), starts + np.arange(len(starts))


def _strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the three before it, a zero byte closing each text; and where texts start."""
    starts = offsets + np.arange(len(offsets))
    closed = np.insert(data, offsets[1:], 0).astype(np.uint32)
    codes = closed.copy()
    for back in (1, 2, 3):
        before = np.append(np.zeros(back, np.uint32), closed)[: len(closed)]
        for ahead in range(back):
            # Nothing stands before a text.
            before[(starts[:-1] + ahead)[starts[:-1] + ahead < starts[1:]]] = 0
        codes |= before << np.uint32(8 * back)
    return codes, starts


def _counted(values: np.ndarray, starts: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, and how often each is in the texts to learn from."""
    distinct = np.unique(values)
    seen, times = np.unique(values[np.repeat(learned, np.diff(starts))], return_counts=True)
    counts = np.zeros(len(distinct), np.uint32)
    counts[np.searchsorted(distinct, seen)] = times
    return distinct, counts


def _by_context(codes: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """Order of distinct codes by the bucket of their two nearest context bytes, and the buckets' parts."""
    bucket = bucket_of(mixed(((codes >> 8) & 0xFFFF).astype(np.uint64) + np.uint64(1)), buckets)
    order = np.argsort(bucket, kind="stable")
    present, first = np.unique(bucket[order], return_index=True)
    limits = np.append(first, len(order)).tolist()
    return order, [(b, slice(x, y)) for b, x, y in zip(present.tolist(), limits[:-1], limits[1:])]


def _unpacked(table: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values of all messages, their total counts, each entry's value, and the messages' limits."""
    size = np.dtype(dtype).itemsize
    cells = [cell.as_py() for cell in table["payload"]]
    entries = [len(cell) // (size + 4) for cell in cells]
    values = np.concatenate([np.frombuffer(c, dtype, n) for c, n in zip(cells, entries)])
    counts = np.concatenate([np.frombuffer(c, np.uint32, n, size * n) for c, n in zip(cells, entries)])
    distinct, place = np.unique(values, return_inverse=True)
    total = np.bincount(place, counts, len(distinct)).astype(np.int64)
    return distinct, total, place, np.cumsum([0, *entries])


def _word_totals(table: pa.Table) -> pa.Table:
    """Each message's words with their count over all blocks, and once the bucket's sums."""
    distinct, total, place, limits = _unpacked(table, np.uint64)
    out = replies(table, [total[place[a:b]].tobytes() for a, b in zip(limits[:-1], limits[1:])])
    sums = np.zeros((2, len(out)), np.int64)
    sums[:, 0] = total.sum(), (total > 0).sum()
    return out.append_column("tokens", pa.array(sums[0])).append_column("words", pa.array(sums[1]))


def _pair_counts(table: pa.Table) -> pa.Table:
    """Counts of each byte behind each one byte, from the bucket's longer strings."""
    distinct, total, _, _ = _unpacked(table, np.uint32)
    pairs = np.bincount(distinct & 0xFFFF, total, 1 << 16).astype(np.int64)
    held = np.flatnonzero(pairs)
    return pa.table({"pair": pa.array(held, pa.int32()), "count": pairs[held]})


def _escape(total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Probability of a byte that the context has not shown; 1 where nothing is left to show."""
    return np.where(kinds > 0, kinds / np.maximum(total + kinds, 1), 1.0)


def code_probabilities(codes: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Probability of the last byte of each four-byte code after the first three.

    ``codes`` are distinct and ``counts`` their occurrences; all that share two middle
    bytes are present.  ``pairs`` are the counts of each byte (column) behind each (row).
    """
    last = (codes & 0xFF).astype(np.int64)
    near = ((codes >> 8) & 0xFF).astype(np.int64)
    _, long = np.unique(codes >> 8, return_inverse=True)
    _, middle = np.unique((codes >> 8) & 0xFFFF, return_inverse=True)
    _, short = np.unique(codes & 0xFFFFFF, return_inverse=True)
    seen = counts > 0
    of_short = np.bincount(short, counts)
    first_of_short = np.zeros(len(codes), bool)
    first_of_short[np.unique(short, return_index=True)[1]] = True
    shown = first_of_short & (of_short[short] > 0)

    total3, kinds3 = np.bincount(long, counts)[long], np.bincount(long, seen)[long]
    # Two bytes of context, without what three bytes have shown.
    total2 = np.bincount(middle, counts)[middle] - np.bincount(long, of_short[short] * seen)[long]
    all2 = np.bincount(middle, shown)[middle]
    kinds2 = all2 - kinds3
    # One byte, without what two bytes have shown.
    of_pair = pairs[near, last]
    total1 = pairs.sum(axis=1)[near] - np.bincount(middle, of_pair * shown)[middle]
    all1 = (pairs > 0).sum(axis=1)
    kinds1 = all1[near] - all2
    # No context, without what one byte has shown.
    single = pairs.sum(axis=0)
    total0 = single.sum() - ((pairs > 0) @ single)[near]
    all0 = int((single > 0).sum())
    kinds0 = all0 - all1[near]

    levels = ((counts, total3, kinds3), (of_short[short], total2, kinds2), (of_pair, total1, kinds1), (single[last], total0, kinds0))
    result, left = np.zeros(len(codes)), np.ones(len(codes))
    for count, total, kinds in levels:
        hit = (result == 0) & (count > 0)
        result[hit] = (left * count / np.maximum(total + kinds, 1))[hit]
        left = left * _escape(total, kinds)
    return np.where(result > 0, result, left / max(1, 256 - all0))


def score_texts(docs: DataFrame, held_out: str) -> DataFrame:
    """Score every text, learning from those for which the column ``held_out`` is false.

    Returns a row per row of ``docs`` (doc_id, text and ``held_out``): ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by word counts) and ``score``
    (log10 probability by partial matching).

    Null and empty texts consist of their end; rows that are neither held out nor not
    (null) are held out.  Without training texts all bytes are equally likely.  An empty
    table gives an empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    count = block_count(docs)
    buckets = count
    flag = F.coalesce(F.col(held_out), F.lit(True))
    blocks = in_blocks(docs.select("doc_id", "text", flag.alias("held_out")), count, "held_out")

    def send(table: pa.Table) -> pa.Table:
        data, offsets = flat_text(table["text"])
        learned = ~table["held_out"].to_numpy()
        words, times = _counted(*_words(data, offsets), learned)
        out = {b: words[p].tobytes() + times[p].tobytes() for b, p in bucket_slices(words, buckets)}
        codes, times = _counted(*_strings(data, offsets), learned)
        order, parts = _by_context(codes, buckets)
        codes, times = codes[order], times[order]
        out |= {-1 - b: codes[p].tobytes() + times[p].tobytes() for b, p in parts}
        return messages(table["block"][0].as_py(), out)

    sent = blocks.groupBy("block").applyInArrow(send, MESSAGE_SCHEMA).checkpoint()
    words = sent.where("bucket >= 0").groupBy("bucket")
    totals = words.applyInArrow(_word_totals, MESSAGE_SCHEMA + ", tokens long, words long").checkpoint()
    strings = sent.where("bucket < 0").groupBy("bucket")
    counted = strings.applyInArrow(_pair_counts, "pair int, count long").groupBy("pair").agg(F.sum("count"))
    pairs = np.zeros(1 << 16, np.int64)
    for pair, times in counted.collect():
        pairs[pair] = times
    pairs = pairs.reshape(256, 256)
    tokens, distinct = totals.agg(F.sum("tokens"), F.sum("words")).first()
    tokens, distinct = tokens or 0, distinct or 0

    def lengths(table: pa.Table) -> pa.Table:
        codes, total, place, limits = _unpacked(table, np.uint32)
        code = np.log10(code_probabilities(codes, total, pairs)).astype(np.float32)
        return replies(table, [code[place[a:b]].tobytes() for a, b in zip(limits[:-1], limits[1:])])

    def score(table: pa.Table, mail: pa.Table) -> pa.Table:
        answers = dict(zip(mail["bucket"].to_pylist(), mail["payload"].to_pylist()))
        data, offsets = flat_text(table["text"])
        words, starts = _words(data, offsets)
        known = np.unique(words)
        times = np.frombuffer(b"".join(answers[b] for b, _ in bucket_slices(known, buckets)), np.int64)
        times = times[np.searchsorted(known, words)]
        base = np.add.reduceat(np.log10(times + ADDED), starts[:-1])
        seen = np.add.reduceat((times > 0).astype(np.int64), starts[:-1])
        sizes = np.diff(starts)
        codes, starts = _strings(data, offsets)
        held = np.unique(codes)
        order, parts = _by_context(held, buckets)
        length = np.empty(len(held), np.float32)
        length[order] = np.frombuffer(b"".join(answers[-1 - b] for b, _ in parts), np.float32)
        scores = np.empty(len(starts) - 1)
        for at in range(0, len(scores), 200):
            part = codes[starts[at] : starts[min(at + 200, len(scores))]]
            found = length[np.searchsorted(held, part)].astype(np.float64)
            scores[at : at + 200] = np.add.reduceat(found, starts[at : min(at + 200, len(scores))] - starts[at])
        columns = {"doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": pa.array(sizes, pa.int64())}
        return pa.table(columns | {"n_known": seen, "base": base, "score": scores})

    mail = totals.select("block", "bucket", "payload").union(strings.applyInArrow(lengths, MESSAGE_SCHEMA))
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"
    scored = blocks.groupBy("block").cogroup(mail.groupBy("block")).applyInArrow(score, schema)
    weight = float(np.log10(tokens + ADDED * (distinct + 1)))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * weight).alias("base_score"),
        "score",
    )
