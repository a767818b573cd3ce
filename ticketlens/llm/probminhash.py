"""Weighted word shingles, their ProbMinHash signatures (Ertl, 2020) and their exact similarity."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketlens.llm.batches import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_sum,
    mix64,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    to_unit_interval,
)
from ticketlens.llm.words import hash_strings, split_words


@dataclass(frozen=True)
class Shingles:
    """Distinct shingle hashes for a batch of texts, sorted per text and weighted by count."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build shingles of ``width`` lower-cased words. A shorter text yields a single shingle."""
        words = split_words(texts)
        lengths = np.diff(words.bounds)
        padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes = hash_strings(pc.utf8_lower(words.distinct))
        padded[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes.take(
            words.codes
        )
        rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]

        counts = np.diff(padded_offsets) - width + 1
        hashes = rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        runs = find_run_offsets(get_parent_indices(offsets), hashes)
        return cls(hashes[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets))

    def fingerprints(self) -> np.ndarray:
        """Return a 16-byte fingerprint per text, equal for identical shingles and weights."""
        entries = mix64(mix64(self.hashes) + self.weights.view(np.uint64))
        halves = [
            segment_sum(part, self.bounds, np.uint64)
            for part in (entries, mix64(entries))
        ]
        return np.column_stack(halves).view(np.uint8)

    def signatures(self, num_registers: int, seed: int) -> np.ndarray:
        """Compute a ProbMinHash signature per text, with one byte per register.

        The fraction of matching registers estimates the similarity of two texts.

        Each shingle drives a Poisson process with its weight as the rate, seeded by its hash. Each
        arrival is assigned to a random register, which retains the earliest one. A shingle stops
        once its arrival time exceeds those of all its text's registers; most stop immediately.
        """
        num_texts = len(self.bounds) - 1
        min_times = np.full(num_texts * num_registers, np.inf)
        register_values = np.zeros(num_texts * num_registers, np.uint64)
        seeds, rates, text_idx = (
            mix64(self.hashes + np.uint64(seed)),
            self.weights,
            get_parent_indices(self.bounds),
        )
        elapsed, num_draws = np.zeros(len(seeds)), 0
        while len(seeds):
            # Draw in growing batches, as the few shingles of a short text need many arrivals.
            draw_idx = np.arange(
                num_draws, num_draws + 1 + num_draws // 4, dtype=np.uint64
            )
            bits = mix64(seeds + GOLDEN_GAMMA * draw_idx[:, None])
            times = np.log(to_unit_interval(bits)) / -rates
            for arrival in times:
                arrival += elapsed
                elapsed = arrival
            register_idx = (bits & np.uint64(2**24 - 1)).view(
                np.int64
            ) * num_registers >> 24
            slots = (text_idx * num_registers + register_idx).ravel()
            times = times.ravel()
            np.minimum.at(min_times, slots, times)
            min_idx = np.flatnonzero(times == min_times[slots])
            register_values[slots[min_idx]] = bits.ravel()[min_idx]

            active = np.flatnonzero(
                elapsed
                < min_times.reshape(num_texts, num_registers).max(axis=1)[text_idx]
            )
            seeds, rates, text_idx, elapsed = (
                array[active] for array in (seeds, rates, text_idx, elapsed)
            )
            num_draws += len(draw_idx)
        return mix64(register_values).astype(np.uint8).reshape(num_texts, num_registers)

    def similarity(self, left: int, right: int) -> float:
        """Return the probability Jaccard index of two texts (Moulton and Jiang, 2018).

        It is the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``, which
        is the ordinary Jaccard index if no shingle repeats.
        """
        (x_hashes, x), (y_hashes, y) = self._text(left), self._text(right)
        positions = np.minimum(np.searchsorted(y_hashes, x_hashes), len(y_hashes) - 1)
        is_shared = y_hashes[positions] == x_hashes
        total_x = x.sum()
        total_y = y.sum()
        x = x[is_shared]
        y = y[positions[is_shared]]
        # When sorted by x / y, the maximum is the y term up to shingle i and the x term after it.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        only_y = total_y - y.sum()
        return float(
            np.sum(1 / ((total_x - x.cumsum()) / x + (only_y + y.cumsum()) / y))
        )

    def _text(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.bounds[index], self.bounds[index + 1])
        return self.hashes[text_slice], self.weights[text_slice]
