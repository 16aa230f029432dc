"""Find candidate positions where a window of words may occur more than once in a corpus.

Shuffling a fingerprint for every window would move several times the corpus size. Instead, each
window selects an *anchor* (minimizer): its short n-gram with the smallest hash. Identical windows
select the same anchor, and a *run* of about a dozen consecutive windows shares one, so only runs
are shuffled. A run with a unique anchor is unique. If all runs with an anchor have the same content,
they are duplicates in full. Only the rest, mostly at repeat boundaries, are compared per window.

There are no false negatives. Counts are partially aggregated before each shuffle and adaptive query
execution can split skewed joins, so a passage in a third of all documents does not overload one task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from linemill.llm.tables import save
from linemill.llm.words import WordBatch, make_text_udf
from linemill.operators.skew import bitmap_prefilter

# Each run covers the windows whose start positions lie in the half-open range [first, beyond).
_ANCHOR_RUNS_SCHEMA = (
    "array<struct<anchor bigint, content bigint, first int, beyond int>>"
)

_ANCHOR_SHARE = 0.25
_SECTION_WORDS = 16_384
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the windows with duplicate fingerprints, given rows of ``key`` and ``text``.

    Each output row has the ``key`` and a range of window starts from ``first`` to ``beyond``. Texts
    are logically split into *sections* of bounded length, each identified by a hash. A window's
    ``owner`` is the smallest hash among the sections that contain it, and ``is_reference`` marks
    the occurrence in that section.
    """
    anchor_runs_udf = make_text_udf(
        partial(_find_anchor_runs, window), _ANCHOR_RUNS_SCHEMA
    )
    coarse_df = _filter_repeated_anchors(
        texts.select("key", anchor_runs_udf("text").alias("found"))
    )

    starts = F.collect_set(F.struct("first", "beyond")).alias("starts")
    ambiguous_df = join_texts(
        coarse_df.filter("NOT alike").groupBy("key").agg(starts), texts
    )
    fingerprint_udf = make_text_udf(
        partial(_fingerprint_windows, window), _ANCHOR_RUNS_SCHEMA
    )
    fine_df = _filter_repeated_anchors(
        ambiguous_df.select("key", fingerprint_udf("text", "starts").alias("found"))
    )
    repeated_df = coarse_df.filter("alike").union(fine_df).drop("alike")
    return repeated_df.withColumn("is_reference", F.col("owner") == _section_key())


def join_texts(keys_df: DataFrame, texts: DataFrame, once: bool = False) -> DataFrame:
    """Join on ``key``, prefiltering ``texts`` to reduce the shuffle and deduplicating it if ``once``."""
    keys_df = save(keys_df, "wanted")
    candidates_df = bitmap_prefilter(texts, keys_df, "key")
    return (candidates_df.dropDuplicates(["key"]) if once else candidates_df).join(
        keys_df.hint("merge"), "key"
    )


def _filter_repeated_anchors(nested_runs_df: DataFrame) -> DataFrame:
    """Return runs with a repeated anchor; ``alike`` is true if all its runs have the same content."""
    runs_df = save(nested_runs_df, "stretches").select("key", F.inline("found"))
    anchor_stats_df = runs_df.groupBy("anchor").agg(
        F.count("*").alias("count"),
        (F.min("content") == F.max("content")).alias("alike"),
        F.min(_section_key()).alias("owner"),
    )
    repeated_anchors_df = save(
        anchor_stats_df.filter("count > 1").drop("count"), "anchors"
    )
    repeated_runs_df = runs_df.join(repeated_anchors_df.hint("merge"), "anchor")
    return save(
        repeated_runs_df.select("key", "first", "beyond", "owner", "alike"), "shared"
    )


def _section_key() -> Column:
    return F.hash("key", F.floor(F.col("first") / _SECTION_WORDS))


def _find_anchor_runs(window: int, texts: pa.Array) -> pa.ListArray:
    """Return each text's runs of consecutive windows that share an anchor position."""
    words = WordBatch.of(texts)
    hash_spans = words.span_hasher()
    ngram_size = max(round(window * _ANCHOR_SHARE), 1)
    positions = np.arange(max(len(words.ids) - ngram_size + 1, 0))
    # Pack the position into the low bits so the minimum identifies the leftmost lowest-hash n-gram.
    packed_hashes = hash_spans(
        positions, positions + ngram_size
    ) & ~_LOW_32_BITS_MASK | positions.astype(np.uint64)
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.lengths - window + 1, 0)
    )
    anchor_pos = (
        _sliding_min(packed_hashes, window - ngram_size + 1)[starts] & _LOW_32_BITS_MASK
    ).astype(np.int64)

    run_offsets = np.flatnonzero(mark_run_starts(anchor_pos))
    run_starts = starts[run_offsets]
    anchors = hash_spans(anchor_pos[run_offsets], anchor_pos[run_offsets] + ngram_size)
    run_stops = run_starts + np.diff(run_offsets, append=len(starts))
    return _group_runs_by_text(
        words,
        anchors,
        hash_spans(run_starts, run_stops + window - 1),
        run_starts,
        run_stops,
    )


def _fingerprint_windows(
    window: int, texts: pa.Array, starts: pa.ListArray
) -> pa.ListArray:
    """Return each window in the given ranges as a single-window run, with its fingerprint as anchor."""
    words = WordBatch.of(texts)
    ranges = starts.flatten()
    range_starts, range_stops = (
        ranges.field(name).to_numpy() for name in ("first", "beyond")
    )
    text_offsets = np.repeat(words.offsets[:-1], starts.value_lengths().to_numpy())
    window_starts = np.sort(
        concat_ranges(text_offsets + range_starts, range_stops - range_starts)
    )
    anchors = words.span_hasher()(window_starts, window_starts + window)
    return _group_runs_by_text(
        words, anchors, np.zeros_like(anchors), window_starts, window_starts + 1
    )


def _group_runs_by_text(
    words: WordBatch,
    anchors: np.ndarray,
    content_hashes: np.ndarray,
    run_starts: np.ndarray,
    run_stops: np.ndarray,
) -> pa.ListArray:
    counts = np.diff(np.searchsorted(run_starts, words.offsets))
    text_offsets = np.repeat(words.offsets[:-1], counts)
    runs = to_struct_array(
        anchor=anchors.view(np.int64),
        content=content_hashes.view(np.int64),
        first=(run_starts - text_offsets).astype(np.int32),
        beyond=(run_stops - text_offsets).astype(np.int32),
    )
    return to_list_array(runs, lengths_to_offsets(counts))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
