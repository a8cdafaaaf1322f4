"""Content-defined anchors: positions that copies of a passage agree on.

The anchor of a window of text is the smallest hash among the grams that start in its first
``SPREAD`` bytes. It depends on nothing outside the window, so two equal windows have their anchors
at the same offset, wherever they stand.
"""

from __future__ import annotations

import numpy as np
import xxhash

SPREAD = 128  # starts of a window among which its anchor is chosen
GRAM_DOUBLINGS = 5  # grams of 2 ** 5 bytes order the positions


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes from each position; each doubling joins the hashes of two halves."""
    h = _mixed((data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    for k in range(GRAM_DOUBLINGS):
        half = 1 << k
        if len(h) <= half:
            return h[:0]
        h = _mixed(h[:-half] * np.uint64(0xD6E8FEB86659FD93) + h[half:])
    return h


def window_runs(data: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring window starts that share an anchor: (first, last, anchor).

    ``data`` holds texts one after another and ``ends`` where each of them ends; no window crosses
    an end. ``window`` must be at least SPREAD + 31 bytes.
    """
    lengths = np.diff(ends, prepend=0)
    starts_per_text = np.maximum(lengths - window + 1, 0)
    total = int(starts_per_text.sum())
    if not total:
        return (np.zeros(0, np.int64),) * 3
    skipped = np.cumsum(starts_per_text) - starts_per_text
    starts = np.arange(total) + np.repeat(ends - lengths - skipped, starts_per_text)
    hashes = gram_hashes(data)
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < SPREAD:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    anchors = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], total) - 1
    return starts[first], starts[last], anchors[first]


def names(data: memoryview, begins, ends) -> np.ndarray:
    """64-bit name of each slice of ``data``, as signed integers."""
    digest = xxhash.xxh3_64_intdigest
    out = np.fromiter((digest(data[i:j]) for i, j in zip(begins, ends)), np.uint64, len(begins))
    return out.view(np.int64)
