"""Split texts into segments so that identical byte windows always share a key.

A window's *anchor* is the minimum hash of its k-grams (winnowing; Schleimer et al., 2003), so it
depends only on the window's content. Adjacent windows usually have the same anchor, and a run of
such windows forms a *segment*.
"""

from dataclasses import dataclass

import numpy as np

from ticketlens.llm.batches import GOLDEN_GAMMA, concat_ranges, find_run_offsets

_WINDOWS_PER_CHUNK = 2**15


@dataclass(frozen=True)
class AnchoredSegments:
    """Parallel arrays of each segment's text index, offset in that text, window count and anchor.

    A segment can contain duplicate windows only if its anchor repeats, as flagged by ``recurs``.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray

    @property
    def number(self) -> np.ndarray:
        """The zero-based index of each segment within its text."""
        return concat_ranges(0, np.diff(find_run_offsets(self.text)))


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> AnchoredSegments:
    """Split texts into ordered segments covering each ``window_size``-byte window exactly once."""
    anchors = np.empty(max(len(data) - window_size + 1, 0), np.uint64)
    ends_with_anchor = np.empty(len(anchors), bool)
    for chunk_start in range(0, len(anchors), _WINDOWS_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _WINDOWS_PER_CHUNK)
        anchors[chunk], ends_with_anchor[chunk] = _compute_window_anchors(
            data[chunk_start : chunk.stop + window_size - 1], window_size
        )

    window_start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : max(len(anchors), 1)] = anchors[1:] != anchors[:-1]
    is_boundary[offsets] = is_boundary[window_start_limits] = True
    run_offsets = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, run_offsets[:-1], "right") - 1
    # Drop runs that cross a text boundary, and split long runs (periodic text) into several segments.
    segment_counts = np.where(
        run_offsets[:-1] < window_start_limits[text_indices],
        -(-np.diff(run_offsets) // window_size),
        0,
    )
    run_indices = np.repeat(np.arange(len(segment_counts)), segment_counts)
    starts = run_offsets[run_indices] + concat_ranges(0, segment_counts) * window_size
    window_counts = np.minimum(run_offsets[run_indices + 1] - starts, window_size)
    repeat_positions = np.flatnonzero(ends_with_anchor & ~is_boundary[: len(anchors)])
    has_repeated_anchor = np.searchsorted(
        repeat_positions, starts + window_counts
    ) > np.searchsorted(repeat_positions, starts)
    text_indices = text_indices[run_indices]
    segment_anchors = anchors[starts].view(np.int64)
    return AnchoredSegments(
        text_indices,
        starts - offsets[text_indices],
        window_counts,
        segment_anchors,
        has_repeated_anchor,
    )


def _compute_window_anchors(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it equals the hash of the window's last k-gram."""
    hashes, kgram_size = data.astype(np.uint64), 1
    while 4 * kgram_size <= window_size:
        hashes = hashes[:-kgram_size] * GOLDEN_GAMMA + hashes[kgram_size:]
        hashes ^= hashes >> np.uint64(29)
        kgram_size *= 2
    hashes *= GOLDEN_GAMMA
    min_hashes = hashes
    kgrams_per_window = window_size - kgram_size + 1
    kgrams_covered = 1
    while kgrams_covered < kgrams_per_window:
        shift = min(kgrams_covered, kgrams_per_window - kgrams_covered)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        kgrams_covered += shift
    return min_hashes, min_hashes == hashes[kgrams_per_window - 1 :]
