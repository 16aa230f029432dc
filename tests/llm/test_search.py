"""Tests for sharded search with pruning against brute-force BM25."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from linemill.llm.inverted_index import SCORE_UNIT, IndexShard, ShardSearcher, TopHits
from linemill.llm.search import build_index, search
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def count_terms(text: str | None) -> Counter:
    return Counter(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", "".join(map(str.lower, text or "")))
    )


class BruteForceBM25:
    def __init__(self, rows: list[tuple]):
        self.counts = [(doc_id, count_terms(text)) for doc_id, text in rows]
        self.holders = Counter(term for _, tf in self.counts for term in tf)
        self.mean_length = sum(tf.total() for _, tf in self.counts) / len(rows)

    def weight(self, term: str) -> float:
        doc_freq = self.holders[term]
        return math.log(1 + (len(self.counts) - doc_freq + 0.5) / (doc_freq + 0.5))

    def top(self, query: str | None, k: int) -> list[tuple]:
        query_terms = sorted(count_terms(query))
        scored = []
        for doc_id, tf in self.counts:
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / self.mean_length)
            matched_terms = (term for term in query_terms if term in tf)
            score = sum(
                self.weight(t) * tf[t] * 2.2 / (tf[t] + length_norm)
                for t in matched_terms
            )
            scored.append((-score, doc_id))
        return [
            (doc_id, pytest.approx(-score))
            for score, doc_id in sorted(scored)[:k]
            if score
        ]


def test_pruning_skips_most_postings_without_changing_results():
    rows = [(n, generate_text(n, 20 + n % 90)) for n in range(4_000)]
    reference, (ids, texts) = BruteForceBM25(rows), zip(*rows)
    shard = IndexShard.of(np.array(ids), pa.array(texts))
    postings_read = 0
    total_postings = 0
    for query in (generate_text(9_000 + n, 3 + 2 * n) for n in range(15)):
        terms, expected = list(count_terms(query)), reference.top(query, 5)
        searcher = ShardSearcher(
            shard, pa.array(terms), reference.mean_length, k1=1.2, b=0.75
        )
        hits = TopHits(5, threshold=0.9 * expected[-1][1].expected / SCORE_UNIT)
        weights = np.array([*map(reference.weight, terms)]) / SCORE_UNIT
        searcher.search(np.arange(len(terms)), weights, hits)
        assert list(zip(hits.doc_ids, hits.scores * SCORE_UNIT)) == expected
        postings_read = postings_read + searcher.postings_read
        total_postings = total_postings + sum(reference.holders[t] for t in terms)
    assert postings_read < total_postings / 2


def test_search_matches_brute_force_across_shards_and_query_blocks(spark):
    texts = [
        *(generate_text(n % 700, 10 + n % 70) for n in range(900)),
        *[generate_text(1, 30)] * 400,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (-1, generate_text(0, 100_000))]
    index = build_index(documents(spark, [*rows, (None, texts[0])]), shard_bytes=40_000)
    queries = [*texts[:1_000:50], texts[3], "unheard", *EDGE_CASE_TEXTS]
    queries_df = documents(spark, enumerate(queries)).withColumnRenamed(
        "doc_id", "query_id"
    )
    hits = sorted(search(index, queries_df, k=7, block_terms=400).collect())

    reference = BruteForceBM25(rows)
    assert index.n_shards > 10
    assert list(map(tuple, hits)) == [
        (query_id, rank, *hit)
        for query_id, query in enumerate(queries)
        for rank, hit in enumerate(reference.top(query, 7), 1)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_terms_returns_no_hits(spark, rows):
    queries_df = documents(spark, [(1, "word")]).withColumnRenamed("doc_id", "query_id")
    assert search(build_index(documents(spark, rows)), queries_df).collect() == []
