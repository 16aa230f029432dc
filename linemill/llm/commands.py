"""CLI commands that each read a directory, run one training-data operator and write the result."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from linemill.cli.arguments import (
    NEW_FOLDER_HELP,
    CommandRegistry,
    KeyValueAction,
    positive,
)
from linemill.llm import substrings, warc
from linemill.llm.credentials import redact_credentials
from linemill.llm.curriculum import Curriculum, mix_documents
from linemill.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from linemill.llm.packing import pack_documents
from linemill.llm.quality import fit_quality_model, quality_score
from linemill.llm.repetition import RepetitionRules, drop_repetitive
from linemill.llm.search import build_index, search
from linemill.llm.toxicity import fit_toxicity_model, toxicity_score
from linemill.sources import filesystem
from linemill.sources.columnar import write_columnar

_FOLDERS = {
    "source": "Parquet files with a doc_id and a text",
    "target": NEW_FOLDER_HELP,
}


def add_commands(registry: CommandRegistry) -> None:
    """Register a subcommand for each operator."""
    command = registry.add("drop-repetitive", _drop_repetitive, **_FOLDERS)
    command.add_argument("--min-words", type=positive)
    command.add_argument("--max-covered-fraction", type=float)
    command.add_argument("--max-repeat-words", type=positive)

    command = registry.add("drop-near-duplicates", _drop_near_duplicates, **_FOLDERS)
    command.add_argument("--threshold", type=float)
    command.add_argument("--bands", type=positive)

    command = registry.add("remove-passages", _remove_passages, **_FOLDERS)
    command.add_argument("--min-words", type=positive)
    command.add_argument(
        "--reference", help="Parquet files with a text, such as a benchmark"
    )

    registry.add("mask-credentials", _mask_credentials, **_FOLDERS)
    registry.add(
        "score-quality",
        _score_quality,
        **_FOLDERS,
        labels="Parquet of doc_id and label",
    )

    command = registry.add("score-toxicity", _score_toxicity, **_FOLDERS)
    command.add_argument(
        "confirmed", help="Parquet files with the doc_id of toxic documents"
    )
    command.add_argument(
        "--prior", type=float, required=True, help="the corpus's toxic share"
    )

    command = registry.add(
        "search", _search_documents, **_FOLDERS, queries="Parquet of query_id and text"
    )
    command.add_argument("-k", type=positive)

    command = registry.add("mix", _mix_documents, **_FOLDERS)
    command.add_argument(
        "schedules",
        nargs="+",
        action=KeyValueAction,
        const=_parse_weights,
        metavar="SOURCE=W,W",
    )
    command.add_argument(
        "--budget", type=float, help="the mix's size, as a multiple of the corpus"
    )
    command.add_argument("--max-epochs", type=positive)

    command = registry.add(
        "pack", _pack_documents, **_FOLDERS, tokenizer_path="a tokenizer's JSON file"
    )
    command.add_argument("--capacity", type=positive)
    command.add_argument("--end-id", type=int)

    registry.add(
        "normalise-warc",
        _normalise_archives,
        source="a folder of gzipped WARC",
        target=NEW_FOLDER_HELP,
    )


def _drop_repetitive(spark: SparkSession, source: str, target: str, **rules) -> None:
    """Filter out short or repetitive documents."""
    write_columnar(
        drop_repetitive(
            _check_target_and_read_documents(spark, source, target),
            RepetitionRules(**rules),
        ),
        target,
    )


def _drop_near_duplicates(
    spark: SparkSession, source: str, target: str, **similarity
) -> None:
    """Deduplicate documents, keeping one per cluster of exact and near duplicates."""
    write_columnar(
        drop_near_duplicates(
            _check_target_and_read_documents(spark, source, target),
            SimilarityConfig(**similarity),
        ),
        target,
    )


def _remove_passages(
    spark: SparkSession,
    source: str,
    target: str,
    reference: str | None = None,
    **options,
) -> None:
    """Remove passages found in a reference dataset, or repeated passages if none is given."""
    documents = _check_target_and_read_documents(spark, source, target)
    if reference is None:
        write_columnar(
            substrings.remove_repeated_passages(documents, **options), target
        )
    else:
        reference_df = spark.read.parquet(reference)
        write_columnar(
            substrings.remove_reference_passages(documents, reference_df, **options),
            target,
        )


def _mask_credentials(spark: SparkSession, source: str, target: str) -> None:
    """Redact secrets and their associated account identifiers from documents."""
    write_columnar(
        redact_credentials(_check_target_and_read_documents(spark, source, target)),
        target,
    )


def _score_quality(spark: SparkSession, source: str, target: str, labels: str) -> None:
    """Train a quality model on binary labels and write each document's probability of label 1."""
    documents = _check_target_and_read_documents(spark, source, target)
    model = fit_quality_model(documents, spark.read.parquet(labels))
    write_columnar(
        documents.select("doc_id", quality_score("text", model).alias("score")), target
    )


def _score_toxicity(
    spark: SparkSession, source: str, target: str, confirmed: str, prior: float
) -> None:
    """Train a toxicity model using only positive labels and write each document's score."""
    documents = _check_target_and_read_documents(spark, source, target)
    model = fit_toxicity_model(documents, spark.read.parquet(confirmed), prior)
    write_columnar(
        documents.select("doc_id", toxicity_score("text", model).alias("score")), target
    )


def _search_documents(
    spark: SparkSession, source: str, target: str, queries: str, **options
) -> None:
    """Write the top-k documents for each query, ranked by BM25."""
    index = build_index(_check_target_and_read_documents(spark, source, target))
    write_columnar(search(index, spark.read.parquet(queries), **options), target)


def _mix_documents(
    spark: SparkSession,
    source: str,
    target: str,
    schedules: Mapping[str, Sequence],
    **options,
) -> None:
    """Write documents in training order. Sources without a schedule have a constant weight of 1."""
    curriculum = Curriculum(by_source=schedules, **options)
    write_columnar(
        mix_documents(
            _check_target_and_read_documents(spark, source, target), curriculum
        ),
        target,
    )


def _pack_documents(spark: SparkSession, source: str, target: str, **options) -> None:
    """Tokenize documents and pack them into fixed-length sequences."""
    write_columnar(
        pack_documents(
            _check_target_and_read_documents(spark, source, target), **options
        ).sequences(),
        target,
    )


def _normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite WARC files to be splittable, and print the file and record counts."""
    file_stats = warc.normalise_archives(spark, source, target)
    totals = file_stats.selectExpr(
        "count(*) AS files", "zeroifnull(sum(n_records)) AS records"
    )
    print(json.dumps(totals.first().asDict()))


def _check_target_and_read_documents(
    spark: SparkSession, source: str, target: str
) -> DataFrame:
    """Read the input documents, failing fast if the target path already exists."""
    filesystem.require_absent(spark, target)
    return spark.read.parquet(source)


def _parse_weights(text: str) -> list[float]:
    return [float(weight) for weight in text.split(",")]
