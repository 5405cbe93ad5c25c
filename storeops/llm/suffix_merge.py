"""Merge Burrows-Wheeler transforms of many short strings and read off repeated windows.

The strings are byte segments of a multiple of ``WORD`` bytes; a symbol is one word of
them.  Each shard of strings is sorted on its own, which gives its transform.  Merging
needs no further sort of suffixes: an interleave (for each place in the merged order, the
shard it comes from) is refined round by round.  Sorting the merged transform stably by
symbol takes an interleave that is right for h symbols to one that is right for h + 1.
Places where neighbours differ stay put once found; the round that finds one is the length
of the common prefix there, and the places between them are the repeated intervals.
"""

from __future__ import annotations

import numpy as np

WORD = 8
#: Symbols in a shard.
SHARD_SYMBOLS = 1 << 16


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Places of the small non-negative ``keys`` in stable sorted order (16-bit radix sort)."""
    order = np.argsort((keys & 0xFFFF).astype(np.uint16), kind="stable")
    if len(keys) and keys.max() > 0xFFFF:
        order = order[np.argsort((keys[order] >> 16).astype(np.uint16), kind="stable")]
    return order


def shard_transform(symbols: np.ndarray, following: np.ndarray, preceding: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of one shard's cyclic strings and its transform, by prefix doubling."""
    ranks, jump, depth = symbols, following, 1
    while depth < longest:
        keys = ranks * (ranks.max() + 1) + ranks[jump]
        order = np.argsort(keys)
        keys = keys[order]
        ranks = np.empty_like(ranks)
        ranks[order] = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))
        if ranks[order[-1]] == len(ranks) - 1:
            break
        jump, depth = jump[jump], depth * 2
    order = np.argsort(ranks, kind="stable")
    return order, symbols[preceding[order]]


def merged_intervals(words: np.ndarray, lengths: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of all strings in an order that is right for ``depth`` symbols.

    ``words`` holds the strings one after another, ``lengths`` their numbers of words.  The
    last word of each only marks its end, which comes before any other symbol.
    Returns the suffixes' places in ``words``, the number of the repeated interval each is
    in, and for each place the length of the prefix it shares with the one before (up to
    ``depth``).  Strings are cyclic; a caller ignores suffixes shorter than ``depth``.
    """
    symbols = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    ends = np.cumsum(lengths)
    starts = ends - lengths
    symbols[ends - 1] = 0
    following, preceding = np.arange(1, len(words) + 1), np.arange(-1, len(words) - 1)
    following[ends - 1], preceding[starts] = starts, ends - 1
    shard_of = starts // SHARD_SYMBOLS
    firsts = np.flatnonzero(np.concatenate([[True], shard_of[1:] != shard_of[:-1]]))
    suffixes, transforms, sizes = [], [], []
    for first, last in zip(firsts, [*firsts[1:], len(lengths)]):
        low, high = starts[first], ends[last - 1]
        order, transform = shard_transform(symbols[low:high], following[low:high] - low, preceding[low:high] - low,
                                           int(lengths[first:last].max()))
        suffixes.append(order + low)
        transforms.append(transform)
        sizes.append(high - low)
    suffixes, transform, sizes = np.concatenate(suffixes), np.concatenate(transforms), np.array(sizes)
    begins = np.cumsum(sizes) - sizes
    interleave = np.repeat(np.arange(len(sizes)), sizes)
    block = np.zeros(len(words), dtype=np.int64)
    common = np.full(len(words), depth, dtype=np.int16)
    rows = np.arange(len(words))
    for h in range(depth):
        if h:
            rows = shard_rows(interleave, begins)
        merged = transform[rows]
        order = stable_order(merged)
        interleave = interleave[order]
        merged, before = merged[order], block[order]
        edge = np.concatenate([[True], (merged[1:] != merged[:-1]) | (before[1:] != before[:-1])])
        common[edge & (common == depth)] = h
        block = np.cumsum(edge) - 1
    return suffixes[shard_rows(interleave, begins)], block, common


def shard_rows(interleave: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each place of the merged order the row of its shard's transform."""
    rows = np.empty(len(interleave), dtype=np.int64)
    rows[stable_order(interleave)] = np.arange(len(interleave))
    return rows


def repeated_windows(segments: list[bytes], leads: np.ndarray, windows: np.ndarray, weights: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(segment, start) of every ``size``-byte window that occurs twice or more.

    ``segments`` are padded to whole words; the first window of a segment starts after
    ``leads`` padding bytes, and it has ``windows`` of them.  A segment counts ``weights``
    times.  Equal windows must start at equal distances from the words' edges, as they do
    in segments cut around a common anchor.
    """
    if size % WORD or size < 2 * WORD:
        raise ValueError(f"size must be a multiple of {WORD} and at least {2 * WORD}")
    depth = size // WORD - 1
    lengths = np.array([len(s) // WORD + 1 for s in segments])
    words = np.frombuffer(b"".join([part for s in segments for part in (s, bytes(WORD))]), dtype="<u8")
    suffixes, block, _ = merged_intervals(words, lengths, depth)
    owner = np.repeat(np.arange(len(segments)), lengths)
    origin = (np.cumsum(lengths) - lengths)
    group = owner[suffixes]
    counts = np.bincount(block, weights=weights[group])
    members = counts[block] >= 2
    suffixes, block, group = suffixes[members], block[members], group[members]
    inside = (suffixes - origin[group]) * WORD
    found_segments, found_starts = [], []
    for ahead in range(WORD):
        # A window that starts ``ahead`` bytes before the suffix: its edges make one more word.
        start = inside - ahead - leads[group]
        valid = (start >= 0) & (start < windows[group])
        at, of, seg = suffixes[valid], block[valid], group[valid]
        if not len(at):
            continue
        upper = np.uint64(0) if not ahead else np.uint64((1 << 64) - (1 << 8 * (WORD - ahead)))
        edges = (words[at - 1] & upper) | (words[np.minimum(at + depth, len(words) - 1)] & ~upper)
        order = np.lexsort((edges, of))
        e, o = edges[order], of[order]
        same = np.cumsum(np.concatenate([[True], (e[1:] != e[:-1]) | (o[1:] != o[:-1])])) - 1
        repeated = order[np.bincount(same, weights=weights[seg[order]])[same] >= 2]
        found_segments.append(seg[repeated])
        found_starts.append(start[valid][repeated])
    if not found_segments:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate(found_segments), np.concatenate(found_starts)
