"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

Suffixes are sorted only within a shard, and the merge reads only the shards' last columns. The interleave maps each row
of the merged BWT to a shard row. If it is correct for the first h symbols of all suffixes, a stable sort of the rows by
their preceding symbol makes it correct for h + 1 (Holt and McMillan, "Merging of multi-string BWTs with applications",
2014). The pass in which two adjacent rows first differ gives their longest common prefix (LCP) length, and blocks of
rows that cannot change are skipped (Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap
algorithm", 2017).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cuadre.llm.arrays import run_start_mask, lengths_to_offsets

_END = 0
# A symbol is a byte value plus 1, or the end marker. The initial sort key packs as many as fit in a 64-bit integer.
_SYMBOL_BITS = 9
_LEADING_SYMBOLS = 7


class BwtShard(NamedTuple):
    """One shard's BWT: the byte preceding each sorted suffix. `whole_rows` indexes suffixes that are full strings."""

    last_column: bytes
    whole_rows: np.ndarray
    lengths: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return the last column as symbols, with end markers restored at `whole_rows`."""
        symbols = np.frombuffer(self.last_column, np.uint8) + np.uint16(1)
        symbols[self.whole_rows] = _END
        return symbols


class MergedRows(NamedTuple):
    """The rows of a merged BWT.

    `interleave` holds each row's index in the concatenated shard rows. `common_prefixes` is the LCP array: the number
    of leading bytes each suffix shares with the previous one. `positions` holds each suffix's offset in the
    concatenated strings, each terminated by its end marker.
    """

    interleave: np.ndarray
    common_prefixes: np.ndarray
    positions: np.ndarray


def transform(strings: Sequence[bytes]) -> BwtShard:
    """Compute the BWT of one shard. Each string has its own end marker, which sorts before all bytes."""
    lengths = np.array([len(string) for string in strings])
    text = np.insert(
        np.frombuffer(b"".join(strings), np.uint8) + np.uint16(1),
        np.cumsum(lengths),
        _END,
    )
    last_column = np.empty_like(text)
    last_column[_compute_suffix_ranks(text)] = np.roll(text, 1)
    return BwtShard(
        (last_column - 1).astype(np.uint8).tobytes(),
        np.flatnonzero(last_column == _END),
        lengths,
    )


def merge(shards: Sequence[BwtShard], depth: int) -> MergedRows:
    """Merge shards, ordering suffixes by their first `depth` bytes. LCP values are capped at `depth`."""
    columns = [shard.symbols() for shard in shards]
    offsets = lengths_to_offsets(list(map(len, columns)))
    last_column = np.concatenate(columns)
    lf_map = np.concatenate(
        [_last_to_first(column) + offset for column, offset in zip(columns, offsets)]
    )
    end_rows = np.concatenate(
        [
            np.arange(len(shard.lengths)) + offset
            for shard, offset in zip(shards, offsets)
        ]
    )
    end_positions = (
        np.cumsum(np.concatenate([shard.lengths for shard in shards]) + 1) - 1
    )
    positions = _locate(last_column, lf_map, end_rows, end_positions)
    interleave, lcp = _refine_interleave(last_column, lf_map, depth)
    return MergedRows(interleave, lcp, positions[interleave])


def _last_to_first(last_column: np.ndarray) -> np.ndarray:
    """Compute a shard's LF mapping, from each row to the row of the suffix that starts one symbol earlier."""
    lf_map = np.empty(len(last_column), np.int64)
    lf_map[np.argsort(last_column, kind="stable")] = np.arange(len(last_column))
    return lf_map


def _locate(
    last_column: np.ndarray, lf_map: np.ndarray, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each row's text position by following the LF mapping from each end marker's row and offset."""
    positions = np.empty_like(lf_map)
    while len(rows):
        positions[rows] = offsets
        has_previous = last_column[rows] != _END
        rows = lf_map[rows[has_previous]]
        offsets = offsets[has_previous] - 1
    return positions


def _refine_interleave(
    last_column: np.ndarray, lf_map: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the interleave and LCP array. A block is a run of rows tied so far, identified by its first rank.

    The block for prefix cW can only split one pass after the block for W. Each pass therefore sorts only the rows of
    blocks split in the previous pass, and a long repeat costs nothing between the positions where its copies differ.
    """
    symbol_order = np.argsort(last_column, kind="stable")
    interleave = lf_map[symbol_order]
    first_column = last_column[symbol_order]
    is_start = run_start_mask(first_column) | (first_column == _END)
    lcp = np.where(is_start, 0, depth)
    block_ids = np.empty(len(lf_map), np.int32)
    rows = interleave
    ranks = np.arange(len(lf_map), dtype=np.int32)
    for prefix_length in range(1, depth):
        if not len(rows):
            break
        block_ids[rows] = source_blocks = np.maximum.accumulate(ranks * is_start)
        symbols = last_column[rows]
        order = np.argsort(symbols, kind="stable")[np.count_nonzero(symbols == _END) :]
        rows = lf_map[rows[order]]
        split_indices, ranks, is_start, is_new_start = _split_blocks(
            block_ids[rows], source_blocks[order]
        )
        interleave[ranks] = rows = rows[split_indices]
        lcp[ranks[is_new_start]] = prefix_length
    return interleave, lcp


def _split_blocks(
    target_blocks: np.ndarray, source_blocks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split the target blocks that receive rows from multiple source blocks. Rows must be ordered by target block.

    Returns the affected row indices, their new ranks, a mask of all block starts and a mask of new block starts.
    """
    starts = np.flatnonzero(run_start_mask(target_blocks))
    sizes = np.diff(starts, append=len(target_blocks))
    needs_split = source_blocks[starts] != source_blocks[starts + sizes - 1]
    starts = starts[needs_split]
    sizes = sizes[needs_split]
    offsets = np.arange(sizes.sum()) - np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    indices = np.repeat(starts, sizes) + offsets
    was_start = offsets == 0
    new_source = run_start_mask(source_blocks[indices])
    return (
        indices,
        (target_blocks[indices] + offsets).astype(np.int32),
        was_start | new_source,
        new_source & ~was_start,
    )


def _compute_suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank a shard's suffixes by prefix doubling: ties on h symbols are broken by the rank h positions ahead."""
    prefix_length, (ranks, tied) = _LEADING_SYMBOLS, _compute_initial_ranks(text)
    while len(tied):
        keys = ranks[tied].astype(np.int64) << 32 | ranks[prefix_length:][tied]
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        starts = np.flatnonzero(run_start_mask(keys))
        sizes = np.diff(starts, append=len(keys))
        old_ranks = keys[starts] >> 32
        ranks[tied] = np.repeat(
            old_ranks
            + starts
            - np.maximum.accumulate(starts * run_start_mask(old_ranks)),
            sizes,
        )
        prefix_length = 2 * prefix_length
        tied = tied[np.repeat(sizes > 1, sizes)]
    return ranks


def _compute_initial_ranks(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank suffixes by their leading symbols, returning the ranks and the positions of tied suffixes."""
    padded = np.pad(text, (0, _LEADING_SYMBOLS))
    symbols = text
    keys = text.astype(np.int64)
    for offset in range(1, _LEADING_SYMBOLS):
        symbols = padded[offset : offset + len(text)] * (symbols != _END)
        keys <<= _SYMBOL_BITS
        keys |= symbols
    order = np.argsort(keys)
    # Suffixes that end within the sort key never tie, because their end markers sort in input string order.
    is_terminated = symbols[order] == _END
    short_suffixes = np.sort(order[is_terminated])
    order[is_terminated] = short_suffixes[
        np.argsort(keys[short_suffixes], kind="stable")
    ]
    is_start = np.append(run_start_mask(keys[order]) | is_terminated, True)
    ranks = np.empty(len(text), np.int32)
    ranks[order] = np.maximum.accumulate(
        np.arange(len(text), dtype=np.int32) * is_start[:-1]
    )
    return ranks, order[~(is_start[:-1] & is_start[1:])]
