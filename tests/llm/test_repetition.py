"""Tests for the repetition rules against naive reference implementations."""

from __future__ import annotations

from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from linemill.llm.repetition import drop_repetitive, repetition_report
from linemill.llm.suffix_array import compute_repeat_lengths, build_suffix_array
from linemill.llm.words import WordBatch, chunks
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words

TEXTS = {
    "clean": generate_text(1, 400),
    "one sentence twice": f"{generate_text(2, 200)} {generate_text(3, 15)} x {generate_text(3, 15)}",
    "too short": generate_text(4, 49),
    "just long enough": generate_text(4, 50),
    "one word": "spam " * 300_000,
    "two fifths covered": f"{generate_text(5, 60)} y {generate_text(6, 178)} z {generate_text(5, 60)}",
    "one long repeat": f"{generate_text(7, 201)} y {generate_text(8, 3_000)} z {generate_text(7, 201)}",
    "symbols": "a|b <i>#1</i> 100% R&D $5 *\n" * 2,
}


def base_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(covered),
        len(words) < 50 or 100 * len(covered) > 50 * len(words),
    )


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_sort(values):
    symbols = [*values, -1]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@given(st.lists(st.text("ab", max_size=30), min_size=1, max_size=4))
def test_repeat_lengths_match_brute_force(texts):
    expected = [
        max(
            len(commonprefix([text[i:], text[j:]]))
            for j in range(len(text) + 1)
            if j != i
        )
        for text in texts
        for i in range(len(text))
    ]
    assert (
        compute_repeat_lengths(WordBatch.of(pa.array(map(" ".join, texts)))).tolist()
        == expected
    )


@given(st.lists(st.none() | st.text(max_size=900)), st.integers(1, 2_000))
def test_chunks_cover_each_row_exactly_once(texts, n_bytes):
    slices = list(chunks(pa.array(texts, pa.string()), n_bytes))
    assert [text for chunk in slices for text in texts[chunk]] == texts
    assert all(texts[chunk] for chunk in slices)


def test_base_metrics_match_reference(spark):
    texts = [*TEXTS.values(), *EDGE_CASE_TEXTS]
    report = repetition_report(documents(spark, enumerate(texts))).collect()
    assert {row.doc_id: row[1:7] for row in report} == dict(
        enumerate(map(base_measures, texts))
    )


def test_rejects_long_repeats_even_when_base_rules_pass(spark):
    report = repetition_report(documents(spark, enumerate(TEXTS.values()))).collect()
    by_name = {list(TEXTS)[row.doc_id]: row for row in report}
    accepted_names = {name for name, row in by_name.items() if row.kept}
    assert accepted_names == {"clean", "one sentence twice", "just long enough"}

    high_coverage = by_name["two fifths covered"]
    long_repeat = by_name["one long repeat"]
    assert not high_coverage.base_failed and high_coverage.repeats == [
        (0, 60),
        (240, 300),
    ]
    assert (
        not long_repeat.base_failed
        and long_repeat.longest_repeat == 201
        and long_repeat.covered_fraction < 0.3
    )


def test_filter_preserves_columns_and_duplicate_rows(spark):
    clean = TEXTS["clean"]
    docs_df = documents(
        spark, [(1, clean), (1, clean), (None, clean), (2, None), (3, "a " * 99)]
    )
    filtered_df = drop_repetitive(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {1: 2, None: 1}


def test_handles_empty_input(spark):
    assert repetition_report(documents(spark, [])).collect() == []
