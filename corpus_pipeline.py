"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared
storage and read back as the next stage's ``docs``, so losing an executor never recomputes an
earlier stage. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.credentials import MASK, redact_credentials
from linemill.llm.curriculum import mix_documents
from linemill.llm.near_duplicates import drop_near_duplicates
from linemill.llm.packing import pack_documents
from linemill.llm.queries import ANNEALED_MIX, TOKENIZER
from linemill.llm.repetition import drop_repetitive
from linemill.llm.tables import save
from linemill.llm.tokenizing import get_tokenizer_path
from linemill.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty) or too repetitive."""
    return drop_repetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for redacted texts. No rows are dropped."""
    redacted_df = redact_credentials(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    n_chars = F.when(F.col("text").contains(MASK), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times according to its source weight, in curriculum order.

    A null source is treated as its own source. Documents with no words are never sampled.
    """
    return mix_documents(docs, ANNEALED_MIX)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and empty texts, into sequences.

    Returns one row per document piece. ``row_id`` distinguishes copies of the same document.
    """
    return pack_documents(docs, get_tokenizer_path(TOKENIZER)).pieces


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
