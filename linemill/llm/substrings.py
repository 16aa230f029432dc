"""Substring deduplication: remove long passages that repeat in a corpus or appear in a reference.

The reference is split into shards of bounded size, and a suffix automaton is built for each on the
executors. Documents are streamed through the automata, whose matching statistics give every maximal
span of at least ``min_words`` words that appears in the reference. Those spans are removed.

Both operators return one row per document: ``doc_id``, ``n_words``, ``n_removed``, the ``removed``
spans as zero-based word positions with exclusive stops, and ``kept_text``, the remaining words
joined by single spaces. A null or empty text has no words. Spans are matched on the original input
only. Null ids are preserved, other columns are ignored, and empty input returns no rows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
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
    segment_sums,
)
from linemill.llm.repeat_candidates import find_repeated_windows, join_texts
from linemill.llm.suffix_automaton import SuffixAutomaton
from linemill.llm.tables import document_key, save
from linemill.llm.words import WordBatch, chunks, make_text_udf
from linemill.scratch import materialize
from linemill.session import enable_pickle_by_value

_SPANS_SCHEMA = "array<struct<start bigint, stop bigint>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_EXCERPTS_SCHEMA = (
    "array<struct<owner int, is_reference boolean, start bigint, text string>>"
)
_RESULT_SCHEMA = f"struct<n_words bigint, n_removed bigint, removed {_SPANS_SCHEMA}, kept_text string>"

# Target amount of probe text per task, as a multiple of the shard size.
_PROBES_PER_TASK = 8


@dataclass(frozen=True)
class ShardingConfig:
    """Approximate reference text size per automaton, and the maximum size to broadcast.

    An automaton uses about twenty times the memory of its text. Neither setting affects results.
    """

    shard_bytes: int = 1 << 20
    broadcast_bytes: int = 4 << 20


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 35,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including those within a single document and in duplicate rows.

    The reference holds one copy of each passage whose 64-bit fingerprints repeat. If it is small
    enough, its automata are broadcast and matched against whole documents. Otherwise, candidate
    excerpts are shuffled to the shard whose automaton may match them.
    """
    texts = documents.select(document_key(), "text")
    windows_df = find_repeated_windows(texts, min_words)
    starts = F.sort_array(
        F.collect_set(F.struct("owner", "is_reference", "first", "beyond"))
    )
    candidates_df = join_texts(
        windows_df.groupBy("key").agg(starts.alias("starts")), texts, once=True
    )
    excerpts_udf = make_text_udf(
        partial(_extract_excerpts, min_words), _EXCERPTS_SCHEMA
    )
    excerpts_df = save(
        candidates_df.select("key", F.inline(excerpts_udf("text", "starts"))),
        "excerpts",
    )

    n_bytes = _sum_text_bytes(excerpts_df.filter("is_reference"))
    excerpts_df = excerpts_df.withColumn(
        "shard", _shard_id(F.xxhash64("owner"), n_bytes, sharding)
    )
    reference = excerpts_df.filter("is_reference").select("shard", "text")
    if n_bytes <= sharding.broadcast_bytes:
        return _remove_by_broadcast(documents, reference, min_words)
    matches_df = _match_by_shard(excerpts_df, reference, min_words, sharding)
    spans_df = matches_df.groupBy("key").agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )
    joined_df = texts.join(materialize(spans_df).for_join, "key", "left")
    return _flatten_results(
        joined_df,
        "key.doc_id",
        make_text_udf(_remove_spans, _RESULT_SCHEMA)("text", "spans"),
    )


def remove_reference_passages(
    documents: DataFrame,
    reference: DataFrame,
    min_words: int = 35,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that appears in any ``text`` of ``reference``.

    Useful for benchmark decontamination and boilerplate removal. Makes one pass over the documents
    without shuffling them, and raises ``ValueError`` if the reference is too large to broadcast.
    """
    n_bytes = _sum_text_bytes(reference)
    if n_bytes > sharding.broadcast_bytes:
        raise ValueError(
            f"the reference has {n_bytes} bytes, more than broadcast_bytes allows"
        )
    shard = _shard_id(F.hash("text"), n_bytes, sharding).alias("shard")
    return _remove_by_broadcast(documents, reference.select(shard, "text"), min_words)


def _remove_by_broadcast(
    documents: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    def build_serialized_automaton(shard: pa.Table) -> pa.Table:
        return pa.table({"tables": [pickle.dumps(tuple(_build_automaton(shard)))]})

    enable_pickle_by_value()
    automaton_rows = (
        reference.groupBy("shard")
        .applyInArrow(build_serialized_automaton, "tables binary")
        .collect()
    )
    automaton_tables = [pickle.loads(row.tables) for row in automaton_rows]
    automata_bc = documents.sparkSession.sparkContext.broadcast(automaton_tables)

    def remove_matches(texts: pa.Array) -> pa.StructArray:
        automata = [SuffixAutomaton(*tables) for tables in automata_bc.value]
        spans = [
            [
                span
                for automaton in automata
                for span in automaton.matches(words, min_words)
            ]
            for words in WordBatch.of(texts).as_python()
        ]
        return _remove_spans(texts, pa.array(spans, _SPANS_ARROW_TYPE))

    return _flatten_results(
        documents, "doc_id", make_text_udf(remove_matches, _RESULT_SCHEMA)("text")
    )


def _match_by_shard(
    excerpts_df: DataFrame,
    reference: DataFrame,
    min_words: int,
    sharding: ShardingConfig,
) -> DataFrame:
    """Return the ``key`` and matching ``spans`` of each excerpt.

    Shards are salted to handle skew, such as a passage that appears in a third of all documents.
    A hot shard is replicated once per salt value (``lane``), and its excerpts are split among them.
    """
    load = F.sum(F.octet_length("text")) / (_PROBES_PER_TASK * sharding.shard_bytes)
    salt_counts_df = materialize(
        excerpts_df.groupBy("shard").agg(F.ceil(load).alias("lanes"))
    ).for_join
    salt = F.pmod(F.xxhash64("key"), "lanes").alias("lane")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    probes_df = excerpts_df.join(salt_counts_df, "shard").select(
        "shard", salt, "key", "start", "text"
    )
    replicas_df = reference.join(salt_counts_df, "shard").select(
        "shard", all_salts, "text"
    )
    # Rename the columns to avoid ambiguous references, as both sides derive from the same table.
    replicas_df = replicas_df.toDF("copy_shard", "copy_lane", "text")

    def match_excerpts(probes: pa.Table, shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard)
        spans = [
            [
                (offset + start, offset + stop)
                for start, stop in automaton.matches(words, min_words)
            ]
            for offset, words in zip(
                probes["start"].to_pylist(), _iter_passages(probes)
            )
        ]
        return pa.table(
            {"key": probes["key"], "spans": pa.array(spans, _SPANS_ARROW_TYPE)}
        )

    schema = probes_df.select(
        "key", F.lit(None).cast(_SPANS_SCHEMA).alias("spans")
    ).schema
    cogrouped = probes_df.groupBy("shard", "lane").cogroup(
        replicas_df.groupBy("copy_shard", "copy_lane")
    )
    return cogrouped.applyInArrow(match_excerpts, schema)


def _flatten_results(df: DataFrame, doc_id_col: str, result: Column) -> DataFrame:
    return df.select(doc_id_col, result.alias("result")).select("doc_id", "result.*")


def _sum_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _shard_id(hash_col: Column, n_bytes: int, sharding: ShardingConfig) -> Column:
    return F.pmod(hash_col, F.lit(max(math.ceil(n_bytes / sharding.shard_bytes), 1)))


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton.of(_iter_passages(shard))


def _iter_passages(table: pa.Table) -> Iterator[list[bytes]]:
    for texts in table["text"].chunks:
        for chunk in chunks(texts):
            yield from WordBatch.of(texts[chunk]).as_python()


def _extract_excerpts(
    window: int, texts: pa.Array, starts: pa.ListArray
) -> pa.ListArray:
    """Extract the words covered by each text's sorted window ranges.

    Adjacent ranges with the same ``owner`` and ``is_reference`` are merged.
    """
    words = WordBatch.of(texts)
    owner, is_reference, range_starts, range_stops = (
        field.to_numpy(zero_copy_only=False) for field in starts.flatten().flatten()
    )
    row_indices = np.repeat(np.arange(len(texts)), starts.value_lengths().to_numpy())
    is_run_start = mark_run_starts(row_indices, owner, is_reference)
    is_run_start[1:] |= range_starts[1:] != range_stops[:-1]
    run_offsets = np.flatnonzero(is_run_start)

    lengths = (
        segment_sums(
            range_stops - range_starts, np.append(run_offsets, len(row_indices))
        )
        + window
        - 1
    )
    positions = concat_ranges(
        words.offsets[row_indices[run_offsets]] + range_starts[run_offsets], lengths
    )
    excerpts = to_struct_array(
        owner=owner[run_offsets],
        is_reference=is_reference[run_offsets],
        start=range_starts[run_offsets].astype(np.int64),
        text=WordBatch(
            words.ids[positions], lengths_to_offsets(lengths), words.vocabulary
        ).joined(),
    )
    return to_list_array(
        excerpts, np.searchsorted(row_indices[run_offsets], np.arange(len(texts) + 1))
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove the union of each text's spans, returning the remaining text and removal statistics."""
    words = WordBatch.of(texts)
    text_offsets = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (
        text_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    max_stops = np.zeros(len(words.ids), np.int64)
    np.maximum.at(max_stops, starts, stops)
    is_removed = np.maximum.accumulate(max_stops) > np.arange(len(max_stops))

    n_removed = segment_sums(is_removed, words.offsets)
    remaining_words = WordBatch(
        words.ids[~is_removed],
        lengths_to_offsets(words.lengths - n_removed),
        words.vocabulary,
    )
    return to_struct_array(
        n_words=words.lengths,
        n_removed=n_removed,
        removed=words.spans(is_removed),
        kept_text=remaining_words.joined(),
    )
