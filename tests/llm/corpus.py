"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "﻿mark \x00nul no break wide\x1cfile\x85next",
    "😀 漢字 é ÉCOLE Straße ΟΔΟΣ, it's 12.5%",
    "line\n\nline\n \n \nline\r\nline",
    "x" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "spans",
    "size",
    "position",
    "digest",
    "identity",
    "start",
    "ids",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate random text with skewed word frequencies and no long repeated n-grams."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        str(n).translate(str.maketrans("0123456789", "etaonirshl")) for n in word_ids
    )


def edit_words(text: str, *positions: int, mark: str = "edit") -> str:
    words = split_words(text)
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_cols = (F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).repartition(partitions).select("*", *extra_cols)
