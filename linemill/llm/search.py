"""Exact BM25 search over a sharded inverted index.

Each task indexes the documents it reads, so no text is shuffled. Only term counts are aggregated
across shards. Every shard scores with those global statistics, so merging the per-shard top hits
gives the exact top hits for the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.arrays import to_list_array
from linemill.llm.inverted_index import SCORE_UNIT, IndexShard, ShardSearcher, TopHits
from linemill.llm.tables import save
from linemill.llm.words import chunks, distinct_terms
from linemill.scratch import materialize
from linemill.session import enable_pickle_by_value

# The two large arrays are stored as binary, which Spark transfers much faster.
_SHARD_SCHEMA = """doc_ids array<bigint>, lengths array<bigint>, terms array<string>,
    holders array<int>, postings binary, counts binary"""
_PACKED = ("postings", "counts")
_PACKED_TYPE = np.dtype("<i4")
_HIT_SCHEMA = "query_id bigint, doc_id bigint, score double"

_WAVE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class SearchIndex:
    """Persisted ``shards``, each ``term``'s document frequency (``holders``), and corpus totals."""

    shards: DataFrame
    terms: DataFrame
    n_shards: int
    n_documents: int
    n_terms: int


class _QueryBlock(NamedTuple):
    """Ascending query ``ids``, each with its ``terms`` (``vocabulary`` indices) and IDF ``weights``."""

    ids: np.ndarray
    vocabulary: pa.Array
    terms: list[np.ndarray]
    weights: list[np.ndarray]


def build_index(documents: DataFrame, shard_bytes: int = 32 << 20) -> SearchIndex:
    """Build an inverted index over each document's lowercased alphanumeric terms.

    A shard covers at most about ``shard_bytes`` of text. A null or empty text counts as a document
    of length 0, and duplicate rows count as separate documents. Rows with a null id cannot be hits
    and are dropped. Other columns are ignored, and an index built from empty input returns no hits.
    """
    enable_pickle_by_value()
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text").dropna(
        subset="doc_id"
    )
    indexed_df = texts.mapInArrow(partial(_index, shard_bytes), _SHARD_SCHEMA)
    sample_key = F.pmod(F.xxhash64("doc_ids"), F.lit(2**40)) / 2**40
    shards_df = save(indexed_df.withColumn("lot", sample_key), "shards")
    shard_terms_df = shards_df.select(F.inline(F.arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    terms_df = save(
        shard_terms_df.groupBy("term").agg(F.sum("holders").alias("holders")), "terms"
    )
    shard_term_count = F.expr(
        "aggregate(lengths, 0L, (total, length) -> total + length)"
    )
    totals = shards_df.agg(
        F.count("*"), F.sum(F.size("lengths")), F.sum(shard_term_count)
    ).first()
    return SearchIndex(shards_df, terms_df, *(total or 0 for total in totals))


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 1_000_000,
) -> DataFrame:
    """Return the top ``k`` hits (``rank``, ``doc_id``, ``score``) for each ``query_id`` and ``text``.

    Each distinct query term counts once, with IDF weight ``ln(1 + (N - n + 0.5) / (n + 0.5))``,
    where ``n`` of the ``N`` documents contain it. A hit must share a term with its query, so null
    or empty queries return no hits. Ties are broken by ``doc_id``. Rows with the same ``query_id``
    form one query, and rows with a null ``query_id`` are dropped.

    Queries are broadcast in blocks of about ``block_terms`` terms, regardless of the query count.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    terms = distinct_terms("text")
    query_terms_df = queries.select(
        F.col("query_id").cast("long"), F.explode(terms).alias("term")
    )
    matched_terms_df = (
        query_terms_df.dropna().distinct().join(index.terms.hint("merge"), "term")
    )
    idf = F.log1p(
        (index.n_documents - F.col("holders") + 0.5) / (F.col("holders") + 0.5)
    )
    weighted_terms = materialize(
        matched_terms_df.select("query_id", "term", idf.alias("weight"))
    )

    n_blocks = math.ceil(weighted_terms.count / block_terms)
    hit_dfs = [queries.sparkSession.createDataFrame([], f"{_HIT_SCHEMA}, rank int")]
    for block_id in range(n_blocks):
        block = _collect_query_block(
            weighted_terms.rows.filter(
                F.pmod(F.xxhash64("query_id"), n_blocks) == block_id
            )
        )
        hit_dfs.append(_search_block(index, block, k, k1, b))
    return reduce(DataFrame.union, hit_dfs[1:] or hit_dfs).select(
        "query_id", "rank", "doc_id", "score"
    )


def _collect_query_block(weighted_terms_df: DataFrame) -> _QueryBlock:
    table = weighted_terms_df.toArrow().sort_by("query_id")
    query_ids, starts = np.unique(table["query_id"].to_numpy(), return_index=True)
    terms = table["term"].combine_chunks().dictionary_encode()
    columns = (
        terms.indices.to_numpy().astype(np.int64),
        table["weight"].to_numpy() / SCORE_UNIT,
    )
    return _QueryBlock(
        query_ids,
        terms.dictionary,
        *(np.split(column, starts[1:]) for column in columns),
    )


def _search_block(
    index: SearchIndex, block: _QueryBlock, k: int, k1: float, b: float
) -> DataFrame:
    """Search the shards in progressively larger waves, carrying score thresholds forward.

    This lets later shards prune more candidates and return few hits, regardless of the shard count.
    """
    sc = index.shards.sparkSession.sparkContext
    open_shard = partial(
        ShardSearcher, mean_length=index.n_terms / index.n_documents, k1=k1, b=b
    )
    block_bc = sc.broadcast(tuple(block))
    thresholds = np.zeros(len(block.ids))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    )
    top_k_df = None
    lower_bound = 0.0
    upper_bound = sc.defaultParallelism / index.n_shards
    while lower_bound < 1:
        wave_df = index.shards.filter(
            (F.col("lot") >= lower_bound) & (F.col("lot") < upper_bound)
        ).drop("lot")
        hits_df = wave_df.mapInArrow(
            partial(_search_shards, open_shard, block_bc, thresholds, k), _HIT_SCHEMA
        )
        merged_df = (
            hits_df if top_k_df is None else hits_df.union(top_k_df.drop("rank"))
        )
        top_k_df = materialize(
            merged_df.withColumn("rank", rank).filter(F.col("rank") <= k)
        ).rows
        kth_hits = top_k_df.filter(F.col("rank") == k).toArrow()
        query_indices = np.searchsorted(block.ids, kth_hits["query_id"].to_numpy())
        thresholds[query_indices] = kth_hits["score"].to_numpy() / SCORE_UNIT
        lower_bound = upper_bound
        upper_bound = upper_bound * _WAVE_GROWTH_FACTOR
    block_bc.unpersist()
    return top_k_df


def _index(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"], shard_bytes):
            shard = IndexShard.of(
                batch["doc_id"][chunk].to_numpy(), batch["text"][chunk]
            )
            yield pa.record_batch(
                {
                    name: _serialize_shard_field(name, values)
                    for name, values in vars(shard).items()
                }
            )


def _serialize_shard_field(name: str, values: np.ndarray | pa.Array) -> pa.Array:
    if name in _PACKED:
        return pa.array([values.astype(_PACKED_TYPE).tobytes()])
    return to_list_array(values, np.array([0, len(values)]))


def _deserialize_shard_field(name: str, scalar: pa.Scalar) -> np.ndarray | pa.Array:
    if name in _PACKED:
        return np.frombuffer(scalar.as_buffer(), _PACKED_TYPE)
    return scalar.values if name == "terms" else scalar.values.to_numpy()


def _search_shards(
    open_shard: partial,
    shared: Broadcast,
    thresholds: np.ndarray,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    query_ids, vocabulary, terms, weights = shared.value
    hits_by_query = [TopHits(k, threshold) for threshold in thresholds]
    for batch in batches:
        for row in range(len(batch)):
            shard = IndexShard(
                **{
                    name: _deserialize_shard_field(name, batch[name][row])
                    for name in batch.column_names
                }
            )
            searcher = open_shard(shard, vocabulary)
            for query in zip(terms, weights, hits_by_query):
                searcher.search(*query)
    if hits_by_query:
        yield pa.record_batch(
            {
                "query_id": np.repeat(
                    query_ids, [len(hits.scores) for hits in hits_by_query]
                ),
                "doc_id": np.concatenate([hits.doc_ids for hits in hits_by_query]),
                "score": np.concatenate([hits.scores for hits in hits_by_query])
                * SCORE_UNIT,
            }
        )
