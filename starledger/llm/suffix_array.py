"""Suffix arrays by induced sorting, and permuted common prefixes."""

from __future__ import annotations

import numpy as np

from starledger.llm.words import BASE, INVERSE, mixed, powers


def _suffix_types(symbols: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; equal symbols take the type of what follows them."""
    n = len(symbols)
    differs = np.append(symbols[:-1] != symbols[1:], True)
    smaller = np.append(symbols[:-1] < symbols[1:], True)
    decided_at = np.minimum.accumulate(np.where(differs, np.arange(n), n)[::-1])[::-1]
    return smaller[decided_at]


def _induced(symbols: list[int], smaller: np.ndarray, counts: np.ndarray, seeds: np.ndarray,
             seed_symbols: np.ndarray) -> list[int]:
    """All suffixes in order, from the leftmost-smaller ones (``seeds``, in order within each symbol)."""
    ends = np.cumsum(counts)
    by_symbol = np.argsort(seed_symbols, kind="stable")
    ordered = seed_symbols[by_symbol]
    # The seeds of a symbol fill the end of its bucket.
    last_of_symbol = np.searchsorted(ordered, ordered, side="right")
    array = np.full(len(symbols), -1, np.int64)
    array[ends[ordered] - last_of_symbol + np.arange(len(ordered))] = seeds[by_symbol]
    out = array.tolist()
    is_smaller = smaller.tolist()
    heads = (ends - counts).tolist()
    for at in out:
        if at > 0 and not is_smaller[at - 1]:
            symbol = symbols[at - 1]
            out[heads[symbol]] = at - 1
            heads[symbol] += 1
    tails = ends.tolist()
    for k in range(len(out) - 1, -1, -1):
        at = out[k]
        if at > 0 and is_smaller[at - 1]:
            symbol = symbols[at - 1]
            tails[symbol] -= 1
            out[tails[symbol]] = at - 1
    return out


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order. The last symbol must be 0 and occur only there."""
    n = len(symbols)
    if n < 3:
        return np.argsort(symbols, kind="stable")
    smaller = _suffix_types(symbols)
    counts = np.bincount(symbols)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    values = symbols.tolist()
    first = np.array(_induced(values, smaller, counts, leftmost, symbols[leftmost]), np.int64)
    # Substrings from one leftmost-smaller position to the next, now in order; equal ones get one name.
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = first[is_leftmost[first]]
    until = np.full(n, n, np.int64)
    until[leftmost[:-1]] = leftmost[1:] + 1
    sums = np.append(np.uint64(0), np.cumsum(mixed(symbols.astype(np.uint64) + np.uint64(1)) * powers(BASE, n)))
    content = (sums[until[order]] - sums[order]) * powers(INVERSE, n)[order]
    length = until[order] - order
    new_name = np.append(False, (content[1:] != content[:-1]) | (length[1:] != length[:-1]))
    names = np.cumsum(new_name)
    if names[-1] + 1 < len(order):
        name_at = np.zeros(n, np.int64)
        name_at[order] = names
        order = leftmost[suffix_array(name_at[leftmost])]
    return np.array(_induced(values, smaller, counts, order, symbols[order]), np.int64)


def common_prefixes(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each position: how many symbols its suffix shares with the one before it in order (0 for the first).

    In text order the number falls by at most one per step, so all of them take linear time.
    """
    before = np.full(len(symbols), -1, np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    values, out, shared = symbols.tolist(), [0] * len(symbols), 0
    for at, other in enumerate(before.tolist()):
        if other < 0:
            shared = 0
            continue
        while values[at + shared] == values[other + shared]:
            shared += 1
        out[at] = shared
        if shared:
            shared -= 1
    return np.array(out, np.int64)
