"""Encode texts as token ids using any tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from linemill.llm.arrays import to_list_array, lengths_to_offsets
from linemill.llm.words import WordBatch, chunks
from linemill.session import enable_pickle_by_value

ID_TYPE = np.dtype("<u4")

# Larger chunks contain a higher share of duplicate words.
_CHUNK_BYTES = 2 << 20
_MAX_CACHED_WORDS = 500_000

# Config of a tokenizer that lowercases, drops whitespace and splits letters from punctuation.
_WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_LATIN1_LETTERS = "".join(
    letter for letter in map(chr, range(0xC0, 0x100)) if letter.isalpha()
)
_LATIN1_LETTERS += string.ascii_letters
_PUNCTUATION = string.punctuation.replace("'", "")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize(documents: DataFrame, tokenizer_path: str, eos_token_id: int) -> DataFrame:
    """Return each ``doc_id`` and its ``ids``: little-endian 32-bit token ids ending in ``eos_token_id``.

    No other special tokens are added. A null text yields only ``eos_token_id``. The tokenizer file
    is broadcast, so executors do not need a local copy.
    """
    enable_pickle_by_value()
    sc = documents.sparkSession.sparkContext
    tokenizer_json_bc = sc.broadcast(Path(tokenizer_path).read_text("utf-8"))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_encoder(tokenizer_json_bc.value)
        for batch in batches:
            for chunk in chunks(batch["text"], _CHUNK_BYTES):
                ids, offsets = encode(batch["text"][chunk])
                ids_with_eos = _to_binary_array(
                    np.insert(ids, offsets[1:], eos_token_id), np.diff(offsets) + 1
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "ids": ids_with_eos}
                )

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(tokenize_batches, "doc_id bigint, ids binary")


def get_encoder(tokenizer_json: str) -> TextEncoder:
    """Return the fastest encoder that produces exactly the same ids as the given tokenizer."""
    config = json.loads(tokenizer_json)
    can_encode_by_word = (
        all(config[step] == expected for step, expected in _WORD_LEVEL_CONFIG.items())
        and not config["model"].get("dropout")
        and all(_is_bracketed(token["content"]) for token in config["added_tokens"])
    )
    return (WordEncoder if can_encode_by_word else TextEncoder)(
        Tokenizer.from_str(tokenizer_json)
    )


class TextEncoder:
    """Encode texts as a flat array of token ids with per-text offsets."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _concat_token_ids(
            [self._encode(text or "") for text in texts.to_pylist()]
        )

    def _encode(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


class WordEncoder(TextEncoder):
    """A much faster ``TextEncoder`` for tokenizers whose tokens never span whitespace.

    Each distinct word is encoded once and cached. A *simple* word (Latin-1 letters followed by
    punctuation) is split and lowercased here, so its variants share a cache entry and go directly
    to the tokenizer model.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LATIN1_LETTERS
        }
        self._merge = tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.of(texts)
        pieces = _pieces(words.vocabulary)
        return words.expand(
            *pieces.expand(*_concat_token_ids(self._look_up(pieces.vocabulary)))
        )

    def _look_up(self, vocabulary: pa.Array) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        pieces = vocabulary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, pieces))
        remainder_lengths = (
            pc.binary_length(pc.utf8_ltrim(vocabulary, _LATIN1_LETTERS.lower()))
            .to_numpy()
            .tolist()
        )
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            encode = self._encode if remainder_lengths[i] else self._encode_letters
            encoded[i] = self._known[pieces[i]] = encode(pieces[i])
        return encoded

    def _encode_letters(self, letters: str) -> bytes:
        byte_level_text = (
            letters if letters.isascii() else letters.translate(self._spelling)
        )
        return array(
            "I", [token.id for token in self._merge(byte_level_text)]
        ).tobytes()


def _pieces(words: pa.Array) -> WordBatch:
    """Split simple words into lowercase letters and punctuation; pair others with an empty string."""
    letters = pc.ascii_rtrim(words, _PUNCTUATION)
    punctuation = pc.utf8_ltrim(words, _LATIN1_LETTERS)
    byte_length = pc.binary_length
    is_simple = pc.equal(
        pc.add(byte_length(letters), byte_length(punctuation)), byte_length(words)
    )
    piece_arrays = [
        pc.if_else(is_simple, pc.utf8_lower(letters), words),
        pc.if_else(is_simple, punctuation, ""),
    ]
    interleaved = pa.concat_arrays(piece_arrays).take(
        np.arange(2 * len(words)).reshape(2, -1).T.ravel()
    )
    return WordBatch.from_lists(
        to_list_array(interleaved, np.arange(0, len(interleaved) + 1, 2))
    )


def _is_bracketed(token: str) -> bool:
    """Check whether a special token is bracketed, so it cannot span words or occur in a simple word."""
    return token[:1] in ("<", "[") and token[1:].strip(_PUNCTUATION).isalpha()


def _concat_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, encoded), np.int64) // ID_TYPE.itemsize
    return np.frombuffer(b"".join(encoded), np.uint32), lengths_to_offsets(lengths)


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets_buffer = pa.array(
        lengths_to_offsets(lengths) * ID_TYPE.itemsize, pa.int32()
    ).buffers()[1]
    data_buffer = pa.py_buffer(ids.astype(ID_TYPE, copy=False))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets_buffer, data_buffer]
    )
