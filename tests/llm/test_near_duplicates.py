"""Test near-duplicate clustering against brute-force pairwise similarity."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from linemill.llm.probminhash import Shingles, sample_arrivals
from linemill.llm.words import WordBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edit_words,
    generate_text,
    split_words,
)


def shingles(text: str | None, size: int = 5) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(n * max(a / x_weight, b / y_weight) for (a, b), n in weight_pairs.items())
        for (x_weight, y_weight), count in weight_pairs.items()
        if x_weight and y_weight
    )


def brute_force_classes(texts: list) -> list[int]:
    shingle_counts, cluster_ids = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and probability_jaccard(shingle_counts[i], shingle_counts[j]) >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def build_shingles(texts: list, size: int = 5) -> Shingles:
    return Shingles.of(WordBatch.of(pa.array(texts, pa.string())), size)


@given(st.lists(st.text("abc", max_size=25).map(" ".join), min_size=2, max_size=2))
def test_similarity_matches_reference_and_respects_upper_bound(texts):
    pair = build_shingles(texts, 2)
    expected = probability_jaccard(*(shingles(t, 2) for t in texts))
    assert pair.similarity(0, 1) == pytest.approx(expected)
    a, b = pair.shared_mass(slice(0, 2))
    assert a * b >= expected * (a + b - a * b) - 1e-12


def test_early_stopping_does_not_change_signatures():
    batch = build_shingles(
        [generate_text(1, 200), "a b c d e " * 9 + generate_text(2, 9), "short", None]
    )
    for doc_index, signature in enumerate(batch.signatures(16)):
        doc_slice = slice(*batch.offsets[doc_index : doc_index + 2])
        draws = np.arange(1, 500, dtype=np.uint64)[:, None]
        gaps, registers, marks = sample_arrivals(batch.hashes[doc_slice], draws, 16)
        arrival_times = gaps.cumsum(axis=0) / batch.weights[doc_slice]
        expected = [
            marks[registers == n][arrival_times[registers == n].argmin()]
            for n in range(16)
        ]
        assert signature.tolist() == expected


@pytest.mark.parametrize(
    "other",
    [edit_words(generate_text(1, 100), 30, 60), "a b " * 40 + generate_text(1, 100)],
)
def test_signatures_estimate_weighted_similarity(other):
    pair = build_shingles([generate_text(1, 100), other])
    match_rate = np.equal(*pair.signatures(8_192)).mean()
    assert match_rate == pytest.approx(pair.similarity(0, 1), abs=0.02)


def test_clusters_match_brute_force_when_buckets_span_multiple_blocks(
    spark, as_if_large
):
    chain = [
        edit_words(generate_text(1, 120), *range(5, 5 + 10 * n, 10))
        for n in range(0, 11, 2)
    ]
    large_cluster = [
        edit_words(generate_text(2, 150), 3 * n, mark=f"c{n}") for n in range(40)
    ]
    # These share a template, but only pairs with the same suffix seed reach the threshold.
    templated = [
        f"{generate_text(3, 100)} {generate_text(100 + n // 2, 18)} t{n}"
        for n in range(50)
    ]
    at_threshold = [
        generate_text(4, 104),
        generate_text(4, 84),
        generate_text(5, 104),
        generate_text(5, 83),
    ]
    weighted = [generate_text(6, 100), "a b " * 60 + generate_text(6, 100)]
    weighted += ["a b " * 500 + generate_text(7, 9), "a b " * 300]
    texts = [
        *chain,
        *large_cluster,
        *templated,
        *at_threshold,
        *weighted,
        *[generate_text(8, 30)] * 60,
        *EDGE_CASE_TEXTS,
    ]

    cluster_ids = brute_force_classes(texts)
    clusters_df = find_near_duplicate_clusters(
        documents(spark, enumerate(texts)), SimilarityConfig(block_size=4)
    )
    expected = [
        (n, cluster_id, cluster_ids.count(cluster_id))
        for n, cluster_id in enumerate(cluster_ids)
    ]
    assert sorted(clusters_df.collect()) == expected


def test_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 200_000)
    short_text = generate_text(2, 80)
    rows = [
        (5, long_text),
        (3, edit_words(long_text, 7)),
        (None, short_text),
        *[(9, short_text)] * 2,
        (9, "same id"),
    ]
    df = documents(
        spark, [*rows, (None, "alone"), (None, "alone"), (11, None), (12, " ")]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [rows[1], (9, short_text), (9, "same id"), (None, "alone"), (11, None)]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).collect() == []
