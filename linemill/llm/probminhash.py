"""Probability Jaccard similarity of weighted shingles, exact or via ProbMinHash (Ertl, 2020).

Shingles are weighted by frequency. The similarity of two texts is the maximum probability that both
sample the same shingle when each samples according to its own weights (Moulton and Jiang, 2018).
If no shingle repeats, this equals the ordinary Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from linemill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    segment_sums,
    mix64,
)
from linemill.llm.words import WordBatch

_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Shingles:
    """Shingle ``hashes`` and ``weights`` for a batch of texts, sorted per text and concatenated."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: WordBatch, size: int) -> Shingles:
        """Build all shingles of ``size`` words. A shorter or empty text is a single shingle."""
        counts = np.maximum(words.lengths - size + 1, 1)
        starts = concat_ranges(words.offsets[:-1], counts)
        offsets = lengths_to_offsets(counts)
        stops = starts + np.repeat(np.minimum(words.lengths, size), counts)
        hashes = words.span_hasher()(starts, stops)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_run_start = mark_run_starts(hashes)
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = np.diff(run_starts, append=len(hashes))
        return cls(hashes[run_starts], weights, np.searchsorted(run_starts, offsets))

    def similarity(self, left: int, right: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at two indices."""
        (left_hashes, left_weights), (right_hashes, right_weights) = self._text(
            left
        ), self._text(right)
        indices = np.searchsorted(right_hashes, left_hashes)
        is_shared = right_hashes.take(indices, mode="clip") == left_hashes
        x = left_weights[is_shared]
        y = right_weights[indices[is_shared]]
        # Shingle d adds 1 / sum(max(x / x[d], y / y[d])). When sorted by x / y, the second term is
        # larger up to d and the first is larger after it, so cumulative sums give all denominators.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        denominators = (left_weights.sum() - x.cumsum()) / x + (
            right_weights.sum() - y.sum() + y.cumsum()
        ) / y
        return float((1 / denominators).sum())

    def shared_mass(self, texts: slice) -> np.ndarray:
        """Return each text's fraction of weight on shingles shared with another text in the slice.

        Texts with fractions ``a`` and ``b`` have a similarity of at most ``ab / (a + b - ab)``.
        """
        offsets = self.offsets[texts.start : texts.stop + 1]
        span = slice(offsets[0], offsets[-1])
        _, inverse, doc_freqs = np.unique(
            self.hashes[span], return_inverse=True, return_counts=True
        )
        weights = self.weights[span]
        bounds = offsets - offsets[0]
        return segment_sums(weights * (doc_freqs[inverse] > 1), bounds) / segment_sums(
            weights, bounds
        )

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute each text's signature: one byte per register, from its earliest-arriving shingle.

        Each shingle seeds a Poisson process whose rate is its weight, and every arrival goes to a
        random register. Two texts share a register's first arrival with probability equal to their
        similarity. A process stops once it can no longer update any of its text's registers, so a
        text costs ``n_shingles + n_registers * log(n_registers)`` rather than their product.
        """
        n_texts = len(self.offsets) - 1
        min_times = np.full(n_texts * n_registers, np.inf)
        signatures = np.zeros(n_texts * n_registers, np.uint8)
        seeds = self.hashes
        rates = self.weights
        last_elapsed = np.zeros(len(self.hashes))
        rows = np.repeat(np.arange(n_texts), np.diff(self.offsets))
        n_draws = 0
        while len(seeds):
            draw_indices = np.arange(
                n_draws + 1, n_draws + 2 + n_draws // 4, dtype=np.uint64
            )
            wait_times, register_ids, fingerprints = sample_arrivals(
                seeds, draw_indices[:, None], n_registers
            )
            wait_times[0] += last_elapsed
            elapsed = np.cumsum(wait_times, axis=0, out=wait_times)
            times = (elapsed / rates).ravel()
            flat_indices = (rows * n_registers + register_ids).ravel()
            np.minimum.at(min_times, flat_indices, times)
            first_arrivals = np.flatnonzero(min_times[flat_indices] == times)
            signatures[flat_indices[first_arrivals]] = fingerprints.ravel()[
                first_arrivals
            ]

            stop_times = min_times.reshape(n_texts, n_registers).max(axis=1)
            active = np.flatnonzero(times[-len(seeds) :] < stop_times[rows])
            seeds = seeds[active]
            rates = rates[active]
            last_elapsed = elapsed[-1, active]
            rows = rows[active]
            n_draws += len(draw_indices)
        return signatures.reshape(n_texts, n_registers)

    def _text(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.offsets[index], self.offsets[index + 1])
        return self.hashes[span], self.weights[span]


def sample_arrivals(
    seeds: np.ndarray, draw_indices: np.ndarray, n_registers: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unit-rate wait time, register and fingerprint byte for each seed and draw."""
    bits = mix64(seeds + draw_indices * _STREAM_STEP).view(np.int64)
    wait_times = -np.log((bits >> 32) * 2.0**-32 + (0.5 + 2.0**-33))
    return wait_times, (bits & 0xFFFFFF00) * n_registers >> 32, bits.astype(np.uint8)
