"""Word-level suffix arrays and longest common prefixes (LCP), vectorized over a batch of texts."""

from __future__ import annotations

import numpy as np

from linemill.llm.arrays import mark_run_starts
from linemill.llm.words import WordBatch


def compute_repeat_lengths(words: WordBatch) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that repeats within its text.

    Suffixes with a common prefix are contiguous in the suffix array, so a suffix's longest match
    is with one of its two neighbours.
    """
    row_indices = words.rows
    positions = np.arange(len(row_indices)) + row_indices
    # Each text has a disjoint alphabet and a unique end sentinel, so matches never cross texts.
    symbols = -1 - np.arange(len(row_indices) + len(words.lengths))
    symbols[positions] = row_indices * len(words.vocabulary) + words.ids

    suffix_array = build_suffix_array(symbols)
    lcp = compute_lcp_lengths(symbols, suffix_array)
    repeat_lengths = lcp.copy()
    repeat_lengths[suffix_array[:-1]] = np.maximum(
        lcp[suffix_array[:-1]], lcp[suffix_array[1:]]
    )
    return repeat_lengths[positions]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be unique.

    Uses prefix doubling. Each pass sorts only the suffixes that are still tied; in natural-language
    text, very few ties remain after the third pass.
    """
    suffix_array = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys = symbols
    prefix_length = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][sort_order]
        is_run_start = mark_run_starts(keys[sort_order])
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_run_start, tied, 0)
        )
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = (
            rank[suffix_array[tied]] * len(symbols)
            + rank[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def compute_lcp_lengths(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, by start position.

    Only maximal repeats, the pairs that cannot be extended to the left, are compared directly. Any
    other pair's match ends at the same position as that of the pair starting one symbol earlier.
    """
    current, previous = suffix_array[1:], suffix_array[:-1]
    is_maximal = (symbols[current] == symbols[previous]) & (
        symbols[current - 1] != symbols[previous - 1]
    )
    current, previous = current[is_maximal], previous[is_maximal]

    starts = np.arange(len(symbols))
    ends, n_compared = starts.copy(), 0
    while len(current):
        offsets = np.arange(n_compared, 2 * n_compared + 2)
        current_block, previous_block = (
            symbols.take(pos[:, None] + offsets, mode="clip")
            for pos in (current, previous)
        )
        mismatches = current_block != previous_block
        has_mismatch = mismatches.any(axis=1)
        ends[current[has_mismatch]] += n_compared + mismatches[has_mismatch].argmax(
            axis=1
        )
        current, previous, n_compared = (
            current[~has_mismatch],
            previous[~has_mismatch],
            2 * n_compared + 2,
        )
    return np.maximum.accumulate(ends) - starts
