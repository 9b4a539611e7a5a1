"""Content-chosen anchors that bring equal windows of different documents together.

Comparing every window of a corpus with every other by its hash would move
one row per token. Each window is instead filed under its anchor, the
smallest hash among the shorter grams inside it. Equal windows have equal
anchors, and neighbouring windows mostly share one, so a run of windows
moves as a single row, a *segment*, with one hash of all its tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from berthline.llm.rolling import Rolling


@dataclass
class Segments:
    """Runs of window starts ``starts[i]`` to ``lasts[i]`` that share an anchor.

    ``contexts`` hash all tokens of a run. ``doubled`` marks runs that hold
    their anchor more than once; only those can have equal windows inside.
    """

    starts: np.ndarray
    lasts: np.ndarray
    anchors: np.ndarray
    contexts: np.ndarray
    doubled: np.ndarray


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def window_starts(bounds: np.ndarray, window: int, size: int) -> np.ndarray:
    """Marks each of ``size`` token positions from which a whole window lies in one document."""
    inside = np.ones(size, dtype=bool)
    lengths = np.diff(bounds)
    tails = np.minimum(lengths, window - 1)
    at = np.repeat(bounds[1:] - np.cumsum(tails), tails) + np.arange(tails.sum())
    inside[at] = False
    return inside


def segments(codes: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> Segments:
    """The segments of documents ``codes[bounds[i]:bounds[i + 1]]``; shorter documents than a window have none."""
    if len(codes) < window:
        none = np.zeros(0, dtype=np.int64)
        return Segments(none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool))
    rolling = Rolling(codes)
    inside = window_starts(bounds, window, len(codes))[: len(codes) - window + 1]
    width = window - gram + 1
    grams = rolling.windows(gram)
    low = sliding_min(grams, width)
    change = low[1:] != low[:-1]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= change | ~inside[:-1]
    ends[:-1] &= change | ~inside[1:]
    starts, lasts = np.flatnonzero(begins), np.flatnonzero(ends)

    edge = np.full(width - 1, np.iinfo(np.uint64).max, dtype=np.uint64)
    chosen = np.flatnonzero(grams == ~sliding_min(np.concatenate([edge, ~low, edge]), width))
    twice = np.flatnonzero(grams[chosen[1:]] == grams[chosen[:-1]])
    next_pair = np.searchsorted(chosen[twice], starts)
    ends = np.append(chosen[twice + 1], len(codes) + window)[next_pair]
    return Segments(starts, lasts, low[starts], rolling.spans(starts, lasts + window), ends < lasts + width)
