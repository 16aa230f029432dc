"""Tests for substring deduplication against brute-force n-gram counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linemill.llm.substrings import (
    ShardingConfig,
    remove_reference_passages,
    remove_repeated_passages,
)
from linemill.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edit_words,
    generate_text,
    split_words,
)

SHARDING_CONFIGS = {
    "broadcast": ShardingConfig(shard_bytes=20_000),
    "routed": ShardingConfig(300, broadcast_bytes=-1),
}


def brute_force(rows: list[tuple], ngram_size: int) -> Counter:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return list(zip(*(words[offset:] for offset in range(ngram_size))))

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    results = Counter()
    for doc_id, text in rows:
        words = split_words(text)
        starts = (
            i for i, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        )
        removed_indices = {i + offset for i in starts for offset in range(ngram_size)}
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc_id, len(words), len(removed_indices), deduped_text] += 1
    return results


@given(
    st.lists(st.text("abc", max_size=20), max_size=3),
    st.text("abcd", max_size=20),
    st.integers(1, 4),
)
def test_suffix_automaton_finds_exactly_the_maximal_matches(passages, text, min_length):
    def is_match(start: int, stop: int) -> bool:
        return (
            start >= 0
            and stop <= len(text)
            and any(text[start:stop] in passage for passage in passages)
        )

    expected = [
        (start, stop)
        for start in range(len(text))
        for stop in range(start + min_length, len(text) + 1)
        if is_match(start, stop)
        and not is_match(start - 1, stop)
        and not is_match(start, stop + 1)
    ]
    assert list(SuffixAutomaton.of(passages).matches(text, min_length)) == expected


@pytest.mark.parametrize("sharding", SHARDING_CONFIGS)
def test_substring_dedup_matches_brute_force(spark, as_if_large, sharding):
    rng = random.Random(0)
    passage = split_words(generate_text(1, 90))
    excerpts = (passage[rng.randrange(40) :][: rng.randint(30, 50)] for _ in range(60))
    texts = [
        *(
            f"{generate_text(100 + n, n)} {' '.join(excerpt)}\n{generate_text(200 + n, 9)}"
            for n, excerpt in enumerate(excerpts)
        ),
        *(
            f"{boundary} {generate_text(size, size)} {boundary}"
            for size in (34, 35)
            for boundary in "xy"
        ),
        *(" ".join(rng.choices("ab", (30, 1), k=70)) for _ in range(20)),
        *(
            "z " * 35,
            "q " * 36,
            f"{generate_text(2, 40)} between {generate_text(2, 40)}",
        ),
        *(
            generate_text(3, 30_000),
            edit_words(generate_text(3, 17_000), 20, 100, 136, 171),
            *EDGE_CASE_TEXTS,
        ),
    ]
    rows = [
        *enumerate(texts),
        *[(-1, generate_text(4, 50))] * 2,
        (-1, generate_text(5, 50)),
        (None, generate_text(2, 60)),
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), 35, SHARDING_CONFIGS[sharding]
    )
    assert Counter(map(tuple, deduped_df.drop("removed").collect())) == brute_force(
        rows, 35
    )


def test_matches_do_not_span_reference_documents(spark):
    reference_df = documents(spark, [(1, "a b c"), (2, "d e f g"), (3, None)])
    docs_df = documents(spark, [(1, "x a b\nc y b c d e z e f g"), (2, None)])
    assert sorted(
        remove_reference_passages(docs_df, reference_df, min_words=3).collect()
    ) == [
        (1, 13, 6, [(1, 4), (10, 13)], "x y b c d e z"),
        (2, 0, 0, [], ""),
    ]
    with pytest.raises(ValueError, match="broadcast_bytes"):
        remove_reference_passages(
            docs_df, reference_df, sharding=ShardingConfig(broadcast_bytes=5)
        )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
