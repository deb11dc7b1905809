"""Suffix arrays by induced sorting, in whole-array steps.

Suffixes are smaller (S) or larger (L) than their right neighbour. The leftmost S suffixes are
sorted first; all others follow from them in one pass over the character buckets for L and one
back for S. Each bucket is handled at once with array operations.
"""

from __future__ import annotations

import numpy as np

from docsync.llm import text_arrays as ta


def _dealt(pending: list[list[np.ndarray]], suffixes: np.ndarray, chars: np.ndarray) -> None:
    """Append suffixes to the buckets of their first characters, keeping their order."""
    order = np.argsort(chars, kind="stable")
    counts = np.bincount(chars)
    ends = np.cumsum(counts)
    suffixes = suffixes[order]
    for c in np.flatnonzero(counts):
        pending[c].append(suffixes[ends[c] - counts[c]:ends[c]])


def _bucket(pending: list[list[np.ndarray]], c: int, text: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """A bucket's suffixes in order, after dealing out the left neighbours they induce."""
    rounds = [np.concatenate(pending[c])] if pending[c] else []
    for suffixes in rounds:  # grows while neighbours fall into the same bucket
        left = suffixes[suffixes > 0] - 1
        left = left[wanted[left]]
        same = text[left] == c
        if same.any():
            rounds.append(left[same])
        _dealt(pending, left[~same], text[left[~same]])
    return np.concatenate(rounds) if rounds else np.zeros(0, np.int64)


def _induced(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost S suffixes in order."""
    chars = int(text.max()) + 1
    seeds: list[list[np.ndarray]] = [[] for _ in range(chars)]
    _dealt(seeds, leftmost, text[leftmost])
    pending: list[list[np.ndarray]] = [[] for _ in range(chars)]
    larger = []
    for c in range(chars):
        larger.append(_bucket(pending, c, text, ~smaller))
        for suffixes in seeds[c]:
            left = suffixes[suffixes > 0] - 1
            _dealt(pending, left, text[left])
    pending = [[] for _ in range(chars)]
    pending[0].append(np.array([len(text) - 1]))
    parts = []
    for c in range(chars - 1, -1, -1):
        parts.append(_bucket(pending, c, text, smaller))
        suffixes = larger[c][::-1]
        parts.append(suffixes)
        left = suffixes[suffixes > 0] - 1
        left = left[smaller[left]]
        _dealt(pending, left, text[left])
    return np.concatenate(parts)[::-1]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in the order of at least their first ``depth`` characters.

    ``text`` holds small whole numbers and ends with its only 0.
    """
    text = text.astype(np.int16)
    n = len(text)
    change = np.append(text[1:] != text[:-1], True)
    until = np.minimum.accumulate(np.where(change, np.arange(n), n)[::-1])[::-1]
    smaller = np.append(text[1:] > text[:-1], True)[until]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induced(text, smaller, leftmost)
    # Equal stretches between leftmost S suffixes get equal names, in order.
    order = _induced(text, smaller, leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = np.searchsorted(leftmost, order[is_leftmost[order]])
    ends = np.append(leftmost[1:] + 1, n)
    stretch = ta.stretch_hashes(ta.running_sums(ta.BYTE_VALUES[text & 255]), leftmost, ends)
    names = np.empty(len(leftmost), np.int64)
    names[order] = np.cumsum(np.append(False, stretch[order[1:]] != stretch[order[:-1]]))
    # Sort suffixes of the names by their first 1, 2, 4, ... names; each covers 2 characters or more.
    covered = 1
    while names.max() + 1 < len(names) and 2 * covered < depth:
        behind = np.append(names[covered:] + 1, np.zeros(min(covered, len(names)), np.int64))[:len(names)]
        keys = names * (len(names) + 1) + behind
        order = np.argsort(keys, kind="stable")
        names[order] = np.cumsum(np.append(False, keys[order[1:]] != keys[order[:-1]]))
        covered *= 2
    return _induced(text, smaller, leftmost[np.argsort(names, kind="stable")])


def repeated_starts(pieces: list[bytes], length: int) -> np.ndarray:
    """Which positions of the joined pieces start ``length`` bytes that also start elsewhere.

    Strings never cross pieces. Common prefixes of neighbours in the suffix array are tested up
    to ``length`` and kept by text position.
    """
    sizes = np.array([len(p) for p in pieces])
    joined = np.frombuffer(b"".join(pieces), np.uint8)
    at = np.arange(len(joined)) + np.repeat(np.arange(len(pieces)), sizes)
    text = np.ones(len(joined) + len(pieces), np.int16)  # 1 ends a piece, 0 the whole
    text[at] = joined.astype(np.int16) + 2
    text[-1] = 0
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(joined))
    whole = np.zeros(len(text), bool)
    whole[at[left >= length]] = True
    order = suffix_array(text, length)
    order = order[whole[order]]
    window = ta.stretch_hashes(ta.running_sums(ta.BYTE_VALUES[text & 255]), order, order + length)
    same = window[1:] == window[:-1]
    repeated = np.zeros(len(text), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated[at]
