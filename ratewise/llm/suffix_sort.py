"""Suffix arrays by induced sorting, on whole arrays at a time.

A suffix is smaller (S) or larger (L) than the one that follows it. The leftmost
S suffix of each run starts a substring that reaches to the next such start.
Once these starts are in order, one pass over the buckets from the smallest
symbol up places every L suffix, and one pass down every S suffix: each placed
suffix puts the one before it next in its bucket. A bucket is handled as one
array, so the work is linear and has no loop over suffixes.

The order of the starts is found the same way: a first induction sorts their
substrings, equal substrings get equal names, and runs of 2, 4, 8 ... names are
ranked until no two starts are equal or the runs are as long as needed.
"""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True for S suffixes. Equal symbols take the type of what follows them."""
    differs = np.flatnonzero(np.concatenate((text[1:] != text[:-1], [True])))
    rises = np.concatenate((text[:-1] < text[1:], [True]))
    return np.repeat(rises[differs], np.diff(differs, prepend=-1))


class _Buckets:
    """Suffixes that wait in their symbol's bucket, in the order they came."""

    def __init__(self, symbols: int):
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(symbols)]

    def put(self, suffixes: np.ndarray, first_symbol: np.ndarray) -> None:
        if not len(suffixes):
            return
        order = np.argsort(first_symbol, kind="stable")
        counts = np.bincount(first_symbol)
        ends = np.cumsum(counts)
        suffixes = suffixes[order]
        for symbol in np.flatnonzero(counts).tolist():
            self.waiting[symbol].append(suffixes[ends[symbol] - counts[symbol] : ends[symbol]])

    def take(self, symbol: int) -> np.ndarray:
        waiting = self.waiting[symbol]
        return np.concatenate(waiting) if waiting else np.zeros(0, dtype=np.int64)


def induce(text: np.ndarray, is_s: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the substring starts in order.

    The last symbol must be smaller than all others.
    """
    symbols = int(text.max()) + 1
    given, larger, smaller = _Buckets(symbols), _Buckets(symbols), _Buckets(symbols)
    given.put(starts, text[starts])

    def spread(placed: np.ndarray, symbol: int, want_s: bool, into: _Buckets) -> np.ndarray:
        """Put the suffixes before ``placed`` in their buckets; returns those of this bucket."""
        before = placed[placed > 0] - 1
        before = before[is_s[before] == want_s]
        first = text[before]
        here = first == symbol
        into.put(before[~here], first[~here])
        return before[here]

    def complete(symbol: int, want_s: bool, into: _Buckets) -> np.ndarray:
        """The bucket's suffixes of one type, those that it places itself included."""
        found = [into.take(symbol)]
        while len(found[-1]):
            before = found[-1][found[-1] > 0] - 1
            found.append(before[(is_s[before] == want_s) & (text[before] == symbol)])
        whole = np.concatenate(found)
        spread(whole, symbol, want_s, into)
        return whole

    of_l: list[np.ndarray] = []
    for symbol in range(symbols):
        of_l.append(complete(symbol, False, larger))
        spread(given.take(symbol), symbol, False, larger)
    out: list[np.ndarray] = []
    for symbol in range(symbols - 1, -1, -1):
        if symbol == 0:
            out.append(np.array([len(text) - 1]))
            break
        out.append(complete(symbol, True, smaller))
        down = of_l[symbol][::-1]
        spread(down, symbol, True, smaller)
        out.append(down)
    return np.concatenate(out)[::-1]


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``symbols`` in the order of their first ``depth`` symbols at least."""
    text = np.concatenate((symbols.astype(np.uint16) + np.uint16(1), [np.uint16(0)]))
    is_s = smaller_than_next(text)
    starts = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    if len(starts) > 1:
        starts = starts[_order_of_starts(text, is_s, starts, depth)]
    return induce(text, is_s, starts)[1:]


def _order_of_starts(text: np.ndarray, is_s: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    number = np.full(len(text), -1, dtype=np.int64)
    number[starts] = np.arange(len(starts))
    order = number[induce(text, is_s, starts)]
    order = order[order >= 0]
    # Adjacent substrings are equal if they have one length and no differing symbol.
    length = np.diff(starts, append=len(text) - 1) + 1
    one, other = order[:-1], order[1:]
    new = length[one] != length[other]
    alike = np.flatnonzero(~new)
    for step in range(int(length.max())):
        alike = alike[length[one[alike]] > step]
        if not len(alike):
            break
        differ = text[starts[one[alike]] + step] != text[starts[other[alike]] + step]
        new[alike[differ]] = True
        alike = alike[~differ]
    rank = np.empty(len(starts), dtype=np.int64)
    rank[order] = np.concatenate(([0], np.cumsum(new)))
    # A run of names covers at least as many symbols as names.
    run = 1
    while run < depth and rank.max() + 1 < len(rank):
        following = np.concatenate((rank[run:] + 1, np.zeros(min(run, len(rank)), dtype=np.int64)))
        pair = rank * (len(rank) + 1) + following
        order = np.argsort(pair, kind="stable")
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(pair[order]) != 0)))
        run *= 2
    return np.argsort(rank, kind="stable")


def common_prefixes(symbols: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each position the symbols its suffix shares with the next smaller one.

    Counted up to ``limit``. Where the symbols in front of both suffixes agree,
    the count is one less than at the position before; only the other positions
    are compared symbol by symbol.
    """
    size = len(symbols)
    ahead = np.full(size, -1, dtype=np.int64)
    ahead[order[1:]] = order[:-1]
    here = np.arange(size)
    follows = (ahead > 0) & (here > 0)
    follows &= symbols[here - 1] == symbols[np.maximum(ahead, 1) - 1]
    padded = np.concatenate((symbols.astype(np.int32), [-1]))
    end = here.copy()
    pending, count = np.flatnonzero(~follows & (ahead >= 0)), 0
    while len(pending):
        # The later of two suffixes meets the end mark first, so it never runs past it.
        pending = pending[padded[pending + count] == padded[ahead[pending] + count]]
        count += 1
        end[pending] += 1
    source = np.maximum.accumulate(np.where(follows, 0, here))
    return np.minimum(end[source] - here, limit)
