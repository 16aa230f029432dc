"""A single inverted index shard, with exact BM25 top-k search using block-max WAND.

WAND (Broder et al., 2003) skips some posting lists as long as the sum of their score upper bounds
stays below the *threshold*, the k-th best score so far. Only a document in one of the other lists
can then be a *pivot*. Block maxima (Ding and Suel, 2011) give a tighter bound on what the skipped
(lagging) lists could add to a pivot, and only pivots that pass this check are looked up in them.

Each step is vectorised with NumPy over a batch of documents, which is what makes it fast. The
threshold is updated after every batch of pivots and carries over to the next shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linemill.llm.arrays import lengths_to_offsets, concat_ranges
from linemill.llm.words import WordBatch

# Scores are summed as integer multiples of this, so identical documents tie exactly across shards.
SCORE_UNIT = 2.0**-30

BLOCK_DOCUMENTS = 64

# Fraction of the threshold that lagging lists may cover. At 1, nearly every pivot needs a lookup.
_LAGGING_SHARE = 0.5
_PIVOTS_PER_BATCH = 32


@dataclass(frozen=True)
class IndexShard:
    """Posting lists for a set of documents, indexed in ascending order of length.

    ``holders[t]`` is the document frequency of ``terms[t]``. ``postings`` holds the document
    indices, sorted within each term, and ``counts`` holds the corresponding term frequencies.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    holders: np.ndarray
    postings: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, texts: pa.Array) -> IndexShard:
        """Build a shard. Texts of similar length share a block, which keeps its bounds tight."""
        terms = WordBatch.of(texts).terms()
        order = np.argsort(terms.lengths, kind="stable")
        doc_indices = np.repeat(np.argsort(order), terms.lengths)
        keys = terms.ids.astype(np.int64) * len(order) + doc_indices
        keys, term_freqs = np.unique(keys, return_counts=True)
        doc_freqs = np.bincount(keys // len(order), minlength=len(terms.vocabulary))
        arrays = (
            array.astype(np.int32)
            for array in (doc_freqs, keys % len(order), term_freqs)
        )
        return cls(doc_ids[order], terms.lengths[order], terms.vocabulary, *arrays)


class TopHits:
    """Collects the top ``k`` documents for one query, breaking ties by lowest id.

    The initial ``threshold`` is a score that ``k`` documents elsewhere are known to reach, if any.
    """

    def __init__(self, k: int, threshold: float = 0.0):
        self._k, self.threshold = k, threshold
        self.scores = np.zeros(0)
        self.doc_ids = np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge candidates that meet the threshold into the top k, then update the threshold."""
        meets_threshold = scores >= self.threshold
        if meets_threshold.any():
            scores = np.concatenate([self.scores, scores[meets_threshold]])
            doc_ids = np.concatenate([self.doc_ids, doc_ids[meets_threshold]])
            top_k = np.lexsort((doc_ids, -scores))[: self._k]
            self.scores, self.doc_ids = scores[top_k], doc_ids[top_k]
            if len(top_k) == self._k:
                self.threshold = self.scores[-1]


class ShardSearcher:
    """Searches a shard's posting lists for ``vocabulary`` terms, using corpus-wide statistics.

    ``postings_read`` counts the postings scanned or looked up across all searches.
    """

    def __init__(
        self,
        shard: IndexShard,
        vocabulary: pa.Array,
        mean_length: float,
        k1: float,
        b: float,
    ):
        shard_term_ids = pc.index_in(vocabulary, shard.terms).fill_null(-1).to_numpy()
        self._sizes = np.append(shard.holders, 0)[shard_term_ids]
        self._starts = lengths_to_offsets(self._sizes)
        self._doc_ids = shard.doc_ids
        indices = concat_ranges(
            lengths_to_offsets(shard.holders)[shard_term_ids], self._sizes
        )
        self._postings = shard.postings[indices].astype(np.int64)
        term_freqs = shard.counts[indices]
        length_norms = k1 * (1 - b + b * shard.lengths / mean_length)
        self._impacts = (
            term_freqs * (k1 + 1) / (term_freqs + length_norms[self._postings])
        )
        terms = np.repeat(np.arange(len(shard_term_ids)), self._sizes)
        self._keys = terms * len(shard.doc_ids) + self._postings

        # A list is only worth skipping if it has more postings than there are blocks.
        n_blocks = -(-len(shard.doc_ids) // BLOCK_DOCUMENTS)
        self._is_long = self._sizes > n_blocks
        self._row, in_long_list = np.cumsum(self._is_long) - 1, self._is_long[terms]
        flat_indices = (
            self._row[terms[in_long_list]] * n_blocks
            + self._postings[in_long_list] // BLOCK_DOCUMENTS
        )
        maxima = np.zeros(self._is_long.sum() * n_blocks)
        np.maximum.at(maxima, flat_indices, self._impacts[in_long_list])
        self._block_max = maxima.reshape(-1, n_blocks)
        self._list_max = self._block_max.max(axis=1)
        self.postings_read = 0

    def search(self, terms: np.ndarray, weights: np.ndarray, hits: TopHits) -> None:
        """Update ``hits`` with every top-k candidate. ``weights`` are in ``SCORE_UNIT``."""
        lagging = self._lagging(terms, weights, hits.threshold)
        sizes = self._sizes[terms]
        sizes[lagging] = 0
        indices = concat_ranges(self._starts[terms], sizes)
        term_scores = np.ceil(np.repeat(weights, sizes) * self._impacts[indices])
        partial_scores = np.bincount(
            self._postings[indices], term_scores, len(self._doc_ids)
        )
        self.postings_read += len(indices)

        terms = terms[lagging, None]
        weights = weights[lagging, None]
        block_bounds = np.ceil(weights * self._block_max[self._row[terms[:, 0]]]).sum(
            axis=0
        )
        upper_bounds = (
            partial_scores
            + np.repeat(block_bounds, BLOCK_DOCUMENTS)[: len(partial_scores)]
        )
        pivots = np.flatnonzero(upper_bounds >= max(hits.threshold, 1))
        pivots = pivots[np.argsort(-upper_bounds[pivots])]
        batch_size = _PIVOTS_PER_BATCH
        while len(pivots):
            batch = np.sort(pivots[:batch_size])
            scores = partial_scores[batch] + np.ceil(
                weights * self._look_up(terms, batch)
            ).sum(axis=0)
            hits.offer(scores, self._doc_ids[batch])
            pivots = pivots[batch_size:]
            batch_size = 2 * batch_size
            pivots = pivots[upper_bounds[pivots] >= hits.threshold]

    def _lagging(
        self, terms: np.ndarray, weights: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Select the posting lists to skip: those with the lowest upper bound per posting."""
        long_lists = np.flatnonzero(self._is_long[terms])
        upper_bounds = np.ceil(
            weights[long_lists] * self._list_max[self._row[terms[long_lists]]]
        )
        order = np.argsort(upper_bounds / self._sizes[terms[long_lists]])
        return long_lists[
            order[upper_bounds[order].cumsum() < _LAGGING_SHARE * threshold]
        ]

    def _look_up(self, terms: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Return the impact matrix for a column vector of terms and a row vector of documents."""
        keys = terms * len(self._doc_ids) + doc_indices
        indices = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        self.postings_read += keys.size
        return np.where(self._keys[indices] == keys, self._impacts[indices], 0)
