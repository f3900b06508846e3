"""Suffix order of a bounded batch of snippets, in vectorised numpy."""

from __future__ import annotations

import numpy as np


def dense(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols as small integers from 1, a 0 after each snippet; and the place of each symbol."""
    if symbols.dtype == np.uint8:
        codes = symbols.astype(np.int64) + 1
    else:
        codes = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    place = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
    place += np.arange(len(symbols), dtype=np.int32)
    out = np.zeros(len(symbols) + len(starts) - 1, np.int64)
    out[place] = codes
    return out, place


def ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, and the rank of each among the distinct ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.zeros(len(keys), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    del ordered
    rank = np.empty(len(keys), np.int32)
    rank[order] = np.cumsum(new, dtype=np.int32)
    return order, rank


def suffix_order(codes: np.ndarray, depth: int, packed: bool = False) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffixes ordered by at least their first ``depth`` codes (prefix doubling).

    Also returns, for each width that was reached, the rank of the prefix of that
    width at every position.  ``packed`` starts with seven codes (of under 512) at once and
    returns the ranks of the last width only.
    """
    width, keys = 1, codes
    if packed:
        padded = np.append(codes, np.zeros(7, np.int64))
        keys = np.zeros(len(codes), np.int64)
        for at in range(7):
            keys <<= 9
            keys |= padded[at : at + len(codes)]
        width = 7
        del padded
    order, rank = ranked(keys)
    ranks = [(width, rank)]
    while width < depth:
        del order
        keys = rank.astype(np.int64)
        keys <<= 32
        keys[:-width] |= rank[width:] + 1
        if packed:
            ranks.clear()
        order, rank = ranked(keys)
        width *= 2
        ranks.append((width, rank))
    return order, ranks
