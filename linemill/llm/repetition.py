"""Quality filters that reject very short or repetitive documents.

Repeats of any length are detected exactly, using a word-level suffix array of each text. Documents
are evaluated independently, so no shuffle is needed and duplicate rows get identical results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from linemill.llm.arrays import to_struct_array, segment_sums
from linemill.llm.suffix_array import compute_repeat_lengths
from linemill.llm.words import WordBatch, make_text_udf

SYMBOL_PATTERN = r"[#*$%&|<>]"

_PROFILE_SCHEMA = """struct<
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, covered_fraction double, longest_repeat bigint,
    repeats array<struct<start bigint, stop bigint>>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a document must meet.

    The base rules require at least ``min_words`` words, with at most ``max_phrase_percent`` of them
    in repeated n-grams of ``phrase_words`` words. Repeats of ``min_repeat_words`` or more, which are
    too long to be coincidental, may cover at most ``max_covered_fraction`` of the word characters.
    No repeat may be longer than ``max_repeat_words``.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    min_repeat_words: int = 10
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def repetition_report(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and the fields of ``repetition_profile``.

    Duplicate rows and null ids are preserved, and empty input returns no rows. Texts are never
    truncated, thresholds are inclusive, and other columns are ignored.
    """
    profiled_df = documents.select(
        "doc_id", repetition_profile("text", rules).alias("profile")
    )
    return profiled_df.select("doc_id", "profile.*")


def drop_repetitive(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the documents that pass the rules, with all columns. Null and empty texts fail."""
    return documents.filter(repetition_profile("text", rules)["kept"])


def repetition_profile(
    text: Column | str, rules: RepetitionRules = RepetitionRules()
) -> Column:
    """Return a struct of repetition metrics and rule results. All metrics are 0 for a null text.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and markup symbols.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a repeated n-gram, including its first occurrence.
    - ``repeats``: the union of the long repeats, as zero-based word spans with exclusive stops.
    - ``covered_fraction``: the fraction of ``word_chars`` inside those spans.
    - ``longest_repeat``: the length of the longest repeated word sequence; occurrences may overlap.
    - ``base_failed`` and ``kept``: whether the text fails a base rule, and whether it passes all rules.
    """
    return make_text_udf(partial(_compute_profile, rules), _PROFILE_SCHEMA)(text)


def mark_repeated_words(repeat_lengths: np.ndarray, min_words: int) -> np.ndarray:
    """Mark words in repeats of at least ``min_words``, given the output of ``compute_repeat_lengths``."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            np.where(repeat_lengths >= min_words, positions + repeat_lengths, 0)
        )
        > positions
    )


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of those duplicate an earlier line."""
    lines = WordBatch.from_lists(pc.split_pattern(texts, "\n"))
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.vocabulary), "")
    n_lines = lines.total(is_non_blank)
    return n_lines, n_lines - lines.distinct().total(is_non_blank)


def _compute_profile(rules: RepetitionRules, texts: pa.Array) -> pa.StructArray:
    words = WordBatch.of(texts)
    repeat_lengths = compute_repeat_lengths(words)
    n_words = words.lengths
    n_repeat_words = segment_sums(
        mark_repeated_words(repeat_lengths, rules.phrase_words), words.offsets
    )
    exceeds_phrase_limit = 100 * n_repeat_words > rules.max_phrase_percent * n_words
    base_failed = (n_words < rules.min_words) | exceeds_phrase_limit

    char_counts = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    word_chars = segment_sums(char_counts, words.offsets)
    is_covered = mark_repeated_words(repeat_lengths, rules.min_repeat_words)
    covered_fraction = segment_sums(
        char_counts * is_covered, words.offsets
    ) / np.maximum(word_chars, 1)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.rows, repeat_lengths)
    within_limits = (covered_fraction <= rules.max_covered_fraction) & (
        longest_repeat <= rules.max_repeat_words
    )

    return to_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=words.total(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        n_dup_lines=line_counts(texts)[1],
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & within_limits,
        covered_fraction=covered_fraction,
        longest_repeat=longest_repeat,
        repeats=words.spans(is_covered),
    )
