"""Tokenised batches of texts as flat arrays, for vectorised processing inside tasks.

A *word* is a run of characters other than the space and the ASCII controls from tab to carriage
return. A *term* is a lower-cased run of letters and digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from linemill.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    segment_sums,
    mix64,
)
from linemill.session import enable_pickle_by_value

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process about this much text at a time, or a single text if it is longer.
CHUNK_BYTES = 1 << 20

# Per-row overhead added to a chunk's size, so that a chunk of tiny texts is bounded too.
_ROW_BYTES = 256
_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class WordBatch:
    """The words of several texts, flattened and dictionary-encoded as ``ids`` into ``vocabulary``.

    The vocabulary is local to the batch. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
    """

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts into words. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts)
        empty_as_null = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        return cls.from_lists(pc.ascii_split_whitespace(empty_as_null))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> WordBatch:
        """Build a batch from texts that are already tokenised."""
        encoded = word_lists.flatten().dictionary_encode()
        lengths = word_lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            encoded.indices.to_numpy(), lengths_to_offsets(lengths), encoded.dictionary
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def total(self, vocab_values: pa.Array) -> np.ndarray:
        """Sum ``vocab_values``, a count or flag per vocabulary entry, over each text's words."""
        return segment_sums(
            vocab_values.to_numpy(zero_copy_only=False)[self.ids], self.offsets
        )

    def expand(
        self, parts: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace word ``v`` with ``parts[bounds[v]:bounds[v + 1]]``; return values and offsets."""
        counts = np.diff(bounds)[self.ids]
        return (
            parts[concat_ranges(bounds[self.ids], counts)],
            lengths_to_offsets(counts)[self.offsets],
        )

    def terms(self) -> WordBatch:
        """Tokenise the same texts into terms, splitting each distinct word only once."""
        split = pc.split_pattern_regex(
            pc.utf8_lower(self.vocabulary), _TERM_SEPARATOR_PATTERN
        )
        parts = WordBatch.of(
            pc.binary_join(split, pa.scalar(" ", self.vocabulary.type))
        )
        return WordBatch(*self.expand(parts.ids, parts.offsets), parts.vocabulary)

    def distinct(self) -> WordBatch:
        """Deduplicate the words of each text. Order is not preserved."""
        vocab_size = max(len(self.vocabulary), 1)
        pairs, _ = np.unique(self.rows * vocab_size + self.ids, return_counts=True)
        offsets = np.searchsorted(pairs, np.arange(len(self.offsets)) * vocab_size)
        return WordBatch(pairs % vocab_size, offsets, self.vocabulary)

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return, per text, the ``start`` and ``stop`` of each run of words where ``mask`` is set."""
        rows = self.rows
        bounds = np.append(np.flatnonzero(mark_run_starts(rows, mask)), len(rows))
        is_selected = mask[bounds[:-1]]
        starts = bounds[:-1][is_selected]
        stops = bounds[1:][is_selected]
        text_offsets = self.offsets[rows[starts]]
        spans = to_struct_array(start=starts - text_offsets, stop=stops - text_offsets)
        return to_list_array(spans, np.searchsorted(starts, self.offsets))

    def as_arrow(self) -> pa.ListArray:
        """Return each text as a list of its words."""
        return to_list_array(self.vocabulary.take(self.ids), self.offsets)

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        return pc.binary_join(self.as_arrow(), pa.scalar(" ", self.vocabulary.type))

    def as_python(self) -> Iterator[list[bytes]]:
        """Yield each text as a list of UTF-8 encoded words. Equal words share one object."""
        vocab_bytes = self._entries()
        for start, stop in zip(self.offsets, self.offsets[1:]):
            yield vocab_bytes[self.ids[start:stop]].tolist()

    def span_hasher(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that maps span starts and stops to 64-bit hashes of their words.

        The polynomial rolling hash takes constant time per span and is consistent across batches.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._entries()), np.uint64
        )
        powers, inverses = (
            np.cumprod(np.full(len(self.ids) + 1, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        prefix_sums = np.zeros(len(self.ids) + 1, np.uint64)
        np.cumsum(word_hashes[self.ids] * powers[:-1], out=prefix_sums[1:])
        return lambda starts, stops: mix64(
            (prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]
        )

    def _entries(self) -> np.ndarray:
        return self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def chunks(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of similar size, each at most ``n_bytes`` plus one text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES)
    if len(ends):
        byte_bounds = np.linspace(0, ends[-1], -(-ends[-1] // n_bytes) + 1)
        row_bounds = np.unique(
            np.searchsorted(ends, byte_bounds, side="right")
        ).tolist()
        yield from map(slice, row_bounds, row_bounds[1:])


def make_text_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function of Arrow arrays, the first of which holds texts.

    The function is called on ``chunks``, so memory use does not depend on the session's batch size.
    """
    enable_pickle_by_value()

    def process_batch(*columns: pa.Array) -> pa.Array:
        slices = chunks(columns[0])
        return pa.concat_arrays(
            [function(*(column[chunk] for column in columns)) for chunk in slices]
        )

    return F.arrow_udf(process_batch, DataType.fromDDL(return_type))


def distinct_terms(text: Column | str) -> Column:
    """Return the distinct terms of a text as an array."""

    def extract_terms(texts: pa.Array) -> pa.ListArray:
        return WordBatch.of(texts).terms().distinct().as_arrow()

    return make_text_udf(extract_terms, "array<string>")(text)
