"""Minimizer anchors for grouping identical byte windows regardless of their position.

A window's anchor is its minimizer: the minimum hash over its substrings of `gram_size` bytes. Identical windows have
the same anchor, and adjacent windows usually share one. See Schleimer et al., "Winnowing" (SIGMOD 2003).
"""

from collections.abc import Iterator

import numpy as np

from cuadre.llm.arrays import run_start_mask

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_BITS = 24
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def _doubling_steps(window_size: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 item to `window_size` items, at most doubling it each time."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        yield step
        covered += step


def anchor_runs(data: bytes, length: int, gram_size: int) -> Iterator[np.ndarray]:
    """Yield runs of consecutive windows that share an anchor, as matrices with one column per run.

    The rows are the anchor, start offset, window count and number of distinct anchor positions. If a run has one anchor
    position, all its windows are distinct. It has more only in periodic text, where a run still has fewer than
    2 x `length` windows.
    """
    for offset in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        runs = _compute_runs(
            np.frombuffer(data, np.uint8)[
                offset : offset + _WINDOW_BATCH_SIZE + length - 1
            ],
            length,
            gram_size,
        )
        runs[1] += offset
        yield runs


def _compute_runs(data: np.ndarray, length: int, gram_size: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(gram_size)):
        hashes = (
            hashes[:-step] * np.uint64(pow(_ODD_MULTIPLIER, 1 << level, 1 << 64))
            + hashes[step:]
        )
    hashes *= np.uint64(_ODD_MULTIPLIER)
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(length - gram_size + 1):
        minima = np.minimum(minima[:-step], minima[step:])
    starts = np.flatnonzero(run_start_mask(minima))
    anchors = hashes[minima[starts] & (1 << _POSITION_BITS) - 1].view(np.int64)
    offsets = np.flatnonzero(run_start_mask(anchors) | run_start_mask(starts // length))
    runs = np.empty((4, len(offsets)), np.int64)
    runs[0], runs[1] = anchors[offsets], starts[offsets]
    runs[2], runs[3] = (
        np.append(runs[1, 1:], len(minima)) - runs[1],
        np.append(offsets[1:], len(starts)) - offsets,
    )
    return runs
