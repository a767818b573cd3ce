"""Burrows-Wheeler transforms (BWT) of string collections, merged by interleave refinement.

Suffixes are only sorted within one small shard at a time. Shards are merged by refining an
*interleave*, the merged order of their rows, over increasingly long prefixes (Holt and McMillan,
2014). The iteration that first separates two adjacent rows bounds their longest common prefix, or
LCP (Egidi and Manzini, 2017). This implementation doubles the prefix length in each iteration
instead of adding one symbol.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ticketlens.llm.batches import lengths_to_offsets

# End-of-string symbol. Byte b is encoded as b + 1, which is safe because UTF-8 never uses 255.
TERMINATOR = 0
_KEY_BITS = 64


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The BWT symbols (``before``) and suffix array (``starts``), one row per sorted suffix."""

    before: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class MergeResult:
    """The merged row order of several BWTs, with rows numbered consecutively across shards.

    ``common[i]`` is the longest tested prefix length at which row ``interleave[i]`` matches the
    previous row. Strings are compared as if padded with infinitely many equal terminators.
    """

    interleave: np.ndarray
    common: np.ndarray

    def intervals(self, prefix_length: int) -> np.ndarray:
        """Return the boundaries of row ranges that share their first ``prefix_length`` symbols."""
        return np.append(np.flatnonzero(self.common < prefix_length), len(self.common))


def append_terminators(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a terminator to each UTF-8 string and return the symbols and updated offsets."""
    return np.insert(data + 1, offsets[1:], TERMINATOR), offsets + np.arange(
        len(offsets)
    )


def transform(symbols: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of terminated strings. Equal suffixes keep their input order.

    Suffixes are ranked by generalised prefix doubling: each iteration extends the prefix by
    packing as many ranks as fit into a 64-bit sort key alongside the suffix position.
    """
    size = len(symbols)
    bits = max(size - 1, 1).bit_length()
    if 3 * bits > _KEY_BITS:
        raise ValueError("A shard holds at most 2**21 symbols.")
    positions = np.arange(size, dtype=np.uint64)

    depth = (_KEY_BITS - bits) // 8
    keys = np.zeros(size, np.uint64)
    is_active = np.ones(size, bool)
    for shift in range(min(depth, size)):
        next_symbols = symbols[shift:] * is_active[: size - shift]
        keys <<= np.uint64(8)
        keys[: size - shift] |= next_symbols
        is_active[: size - shift] = next_symbols != TERMINATOR

    ranks = np.empty(size, np.uint64)
    rank_increments = np.zeros(size, np.uint64)
    is_terminated = ~is_active
    while True:
        keys <<= np.uint64(bits)
        keys |= positions
        keys.sort()
        suffix_array = (keys & np.uint64(2**bits - 1)).view(np.int64)
        keys >>= np.uint64(bits)
        is_boundary = (keys[1:] != keys[:-1]) | is_terminated.take(suffix_array[1:])
        if is_boundary.all():
            return BurrowsWheelerTransform(symbols.take(suffix_array - 1), suffix_array)
        rank_increments[1:] = is_boundary
        ranks[suffix_array] = np.cumsum(rank_increments)
        keys = ranks.copy()
        ranks_per_key = _KEY_BITS // bits - 1
        for shift in range(depth, min(ranks_per_key * depth, size), depth):
            keys <<= np.uint64(bits)
            keys[: size - shift] |= ranks[shift:]
        depth *= ranks_per_key


def merge(shards: Sequence[np.ndarray], prefix_length: int) -> MergeResult:
    """Merge BWTs by their first ``prefix_length`` symbols, using only their ``before`` arrays.

    Each row's prefix gets an order-preserving label. The BWT's successor links lead to the row
    that continues the prefix, and concatenating the two labels gives the label of a prefix twice
    as long. Labels are always sorted within a shard, so refining the interleave only merges
    sorted runs.
    """
    bwt_symbols = np.concatenate(shards)
    offsets = lengths_to_offsets([len(shard) for shard in shards])
    # Inverse LF mapping: the k-th row starting with a symbol maps to that symbol's k-th occurrence.
    successor = np.concatenate(
        [
            np.argsort(shard, kind="stable") + offset
            for shard, offset in zip(shards, offsets)
        ]
    )
    labels = bwt_symbols.take(successor).astype(np.uint64)
    terminator_rows = np.flatnonzero(labels == TERMINATOR)
    successor[terminator_rows] = terminator_rows

    lcp = np.zeros(len(bwt_symbols), np.int32)
    rank_increments = np.zeros(len(bwt_symbols), np.uint64)
    end_rows = np.arange(len(bwt_symbols))
    depth = 1
    bits = 8
    for next_depth in _get_doubling_lengths(prefix_length):
        # ``end_rows`` points to each prefix's last symbol, where odd-length halves overlap.
        next_rows = successor.take(end_rows) if next_depth == 2 * depth else end_rows
        labels = labels << np.uint64(bits) | labels.take(next_rows)
        end_rows = end_rows.take(next_rows)
        depth = next_depth
        bits = 2 * bits
        if 2 * bits > _KEY_BITS or depth == prefix_length:
            interleave = np.argsort(labels, kind="stable")
            sorted_labels = labels.take(interleave)
            rank_increments[1:] = is_boundary = sorted_labels[1:] != sorted_labels[:-1]
            np.maximum(lcp[1:], ~is_boundary * np.int32(depth), out=lcp[1:])
            labels[interleave] = np.cumsum(rank_increments)
            bits = len(bwt_symbols).bit_length()
    return MergeResult(interleave, lcp)


def _get_doubling_lengths(prefix_length: int) -> list[int]:
    """Return lengths ending at ``prefix_length``, where n is followed by 2n or 2n - 1."""
    lengths = [prefix_length]
    while lengths[-1] > 2:
        lengths.append((lengths[-1] + 1) // 2)
    return lengths[::-1]
