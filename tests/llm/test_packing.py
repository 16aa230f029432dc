"""Test sequence packing with the reference tokenizer, exhaustive search and an exact round trip."""

from __future__ import annotations

import itertools
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linemill.llm.cutting_stock import (
    find_best_patterns,
    plan_cutting,
    solve_relaxation,
)
from linemill.llm.packing import pack_documents
from linemill.llm.tokenizing import WordEncoder, get_encoder, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

WORDWISE = "word_bpe_49k.json"
BYTEWISE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aZÉÿß×İΣ'.,!<|>_19 \n\x0b\x1c\xa0́😀",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
]


@cache
def loaded(name: str) -> tuple:
    path = get_tokenizer_path(name)
    return Tokenizer.from_file(path), get_encoder(Path(path).read_text("utf-8"))


def encode_token_ids(text: str | None, name: str = WORDWISE) -> list[int]:
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORDWISE, BYTEWISE])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_encoders_match_reference_tokenizer(name, texts):
    encode = loaded(name)[1]
    ids, offsets = encode(pa.array(texts))
    assert isinstance(encode, WordEncoder) == (name == WORDWISE)
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [encode_token_ids(text, name) for text in texts]


@given(st.dictionaries(st.integers(3, 20), st.floats(-1, 1), min_size=1, max_size=4))
def test_pricing_finds_optimal_pattern(price_by_width):
    widths = np.array(list(price_by_width))
    prices = np.array(list(price_by_width.values()))
    all_patterns = np.array(
        list(itertools.product(*(range(20 // width + 1) for width in widths)))
    )[1:]
    best_patterns = find_best_patterns(widths, prices, 20)
    assert (best_patterns @ widths <= 20).all()
    feasible = all_patterns[all_patterns @ widths <= 20]
    assert (best_patterns @ prices).max() == pytest.approx(
        (feasible @ prices).max(), abs=1e-7
    )


def test_lp_relaxation_matches_textbook_solution():
    # Chvátal, Linear Programming, chapter 13.
    widths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert solve_relaxation(widths, demand, 100)[1].sum() == pytest.approx(
        452.25, rel=1e-3
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**10), min_size=1),
    st.integers(1, 40),
)
def test_plan_has_exactly_one_slot_per_piece(counts, max_widths):
    histogram = np.array([counts.get(length, 0) for length in range(41)])
    plan = plan_cutting(histogram, 40, max_widths)
    assert (plan.patterns @ plan.widths <= 40).all()
    assert (plan.uses @ plan.patterns).cumsum().tolist() == histogram.cumsum()[
        plan.widths
    ].tolist()


def test_documents_round_trip_through_packed_sequences(spark, as_if_large):
    texts = [
        *(generate_text(n, n % 40) for n in range(150)),
        generate_text(0, 3_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]
    packing = pack_documents(
        documents(spark, rows), get_tokenizer_path(WORDWISE), capacity=96
    )
    sequences = {row.sequence_id: row.ids for row in packing.sequences().collect()}
    pieces = packing.pieces.collect()

    reconstructed = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        token_ids = reconstructed[piece.doc_id, piece.doc_tokens, piece.row_id]
        assert (piece.start, piece.ids_crc32) == (len(token_ids), zlib.crc32(ids))
        token_ids += np.frombuffer(ids, "<u4").tolist()
    expected = Counter(
        (doc_id, len(encode_token_ids(text)) + 1, *encode_token_ids(text), 1)
        for doc_id, text in rows
    )
    assert Counter((*key[:2], *ids) for key, ids in reconstructed.items()) == expected

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(
        range(len(sequence_lengths))
    ) and sequence_lengths.total() >= 0.97 * 96 * len(sequence_lengths)
    for sequence_id, length in sequence_lengths.items():
        assert len(sequences[sequence_id]) == 4 * (
            length if length.bit_count() == 1 else 96
        )


def test_splits_document_tails_to_avoid_half_empty_sequences(spark):
    df = documents(spark, [(n, "the " * 35) for n in range(160)])
    pieces = pack_documents(
        df, get_tokenizer_path(WORDWISE), capacity=64
    ).pieces.collect()
    assert {(piece.start, piece.length) for piece in pieces} == {(0, 32), (32, 4)}
    assert len({piece.sequence_id for piece in pieces}) == 160 * 36 / 64


def test_empty_input(spark):
    packing = pack_documents(documents(spark, []), get_tokenizer_path(WORDWISE))
    assert packing.sequences().collect() == []
