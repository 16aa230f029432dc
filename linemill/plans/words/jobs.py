"""Jobs that count and index the words in text files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.aggregates import explode_words, word_count
from linemill.operators.sharding import hash_shard, route_by_dictionary
from linemill.operators.skew import lookup_join
from linemill.scratch import materialize
from linemill.sources import filesystem
from linemill.sources.columnar import write_columnar
from linemill.sources.tables import read_lines
from linemill.sources.text import write_sorted_shards, scan_text

# Default mapping of words to dedicated output shards.
DEFAULT_ROUTES = {"Dear": 0, "Bear": 1, "River": 2, "Car": 3}


def count_words(
    spark: SparkSession, source: str, target: str, separator: str = "#", shards: int = 3
) -> None:
    """Write 'word TAB count' lines to sorted hash shards, overwriting any existing output."""
    counts_df = hash_shard(
        word_count(scan_text(spark, source), separator), "word", shards
    )
    write_sorted_shards(counts_df, target, ["word", "n"], ["word"], replace=True)


def route_words(
    spark: SparkSession,
    source: str,
    target: str,
    routes: Mapping[str, int] = DEFAULT_ROUTES,
    default_shard: int | None = None,
) -> None:
    """Count space-separated words and write each count to the shard assigned by ``routes``.

    Without a ``default_shard``, an unmapped word fails the job.
    """
    counts_df = word_count(scan_text(spark, source), " ")
    routed_df = route_by_dictionary(counts_df, "word", routes, default_shard)
    write_sorted_shards(routed_df, target, ["word", "n"], ["word"])


def index_words(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write a line table's inverted index, sorted to enable data skipping on lookups."""
    filesystem.require_absent(spark, target)
    return write_columnar(
        build_inverted_index(read_lines(spark, source)),
        target,
        order=["word", "file_name"],
    )


def build_inverted_index(lines_df: DataFrame) -> DataFrame:
    """Compute the term frequency, first line ID and document frequency for each word and file."""
    postings = materialize(
        explode_words(lines_df, " ")
        .filter(F.col("word") != "")
        .groupBy("word", "file_name")
        .agg(F.count("*").alias("n"), F.min("line_id").alias("first_line_id"))
    )
    doc_frequency_df = postings.rows.groupBy("word").agg(F.count("*").alias("n_files"))
    return lookup_join(postings, doc_frequency_df, ["word"])


def numbered_tags(record: tuple) -> Iterator[tuple[int, int, str]]:
    """Yield ``(line_id, position, word)`` for each '#'-separated word in a record."""
    line_id, line = record
    if line == "":
        yield line_id, 1, ""
    elif line and (stripped := line.rstrip("#")):
        for position, word in enumerate(stripped.split("#"), start=1):
            yield line_id, position, word
