"""Word queries over the line tables ``tag_lines`` and ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import user_code
from linemill.operators.aggregates import explode_words
from linemill.operators.sketches import frequent_items
from linemill.plans.words import jobs
from linemill.scratch import create_scratch_dir
from linemill.sources.archive import restore_lines
from linemill.sources.tables import read_table, table_path
from linemill.sources.text import read_counts


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write counts of '#'-separated tags to three sorted hash shards and read them back.

    Returns each ``word`` with its count ``n`` and the ``shard`` assigned by its UTF-8 hash. Empty
    lines and non-trailing empty tokens are counted as the empty string.
    """
    scratch_dir = create_scratch_dir(spark, "word-count")
    source = restore_lines(
        read_table(spark, data_dir, "tag_lines"), f"{scratch_dir}/tags"
    )
    jobs.count_words(spark, source, f"{scratch_dir}/counts")
    return read_counts(spark, f"{scratch_dir}/counts", "word")


def routed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words and shard them by dictionary lookup, with a default shard for unmapped words.

    Lines are split on spaces only. Returns each ``word`` with its count ``n`` and its ``shard``:
    0 to 3 for the words in ``DEFAULT_ROUTES`` and 4 for the rest.
    """
    scratch_dir = create_scratch_dir(spark, "routed-word-count")
    source = restore_lines(
        read_table(spark, data_dir, "text_lines"), f"{scratch_dir}/text"
    )
    jobs.route_words(
        spark, source, f"{scratch_dir}/counts", default_shard=len(jobs.DEFAULT_ROUTES)
    )
    return read_counts(spark, f"{scratch_dir}/counts", "word")


def map_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tag lines into numbered words with a Python record function.

    Returns ``line_id``, a 1-based ``position`` and ``word``, tokenized as in ``word_count``. This
    demonstrates how to plug in logic that Spark's built-in functions cannot express.
    """
    lines_df = read_table(spark, data_dir, "tag_lines").select("line_id", "line")
    schema = "line_id bigint, position int, word string"
    return user_code.map_records(lines_df, jobs.numbered_tags, schema)


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index, sorted to enable data skipping on lookups.

    For each non-empty ``word`` and ``file_name``, the index stores the term frequency (``n``), the
    first occurrence (``first_line_id``) and the number of files containing the word (``n_files``).
    """
    target = f"{create_scratch_dir(spark, 'index')}/words"
    return jobs.index_words(spark, table_path(data_dir, "text_lines"), target)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags with at least 0.2% of all occurrences, without shuffling the vocabulary.

    These heavy hitters would cause shard skew. For each ``word``, the error in ``n_estimate`` is
    less than 0.1% of the exact ``n_total``. Tags between 0.1% and 0.2% may also be returned.
    """
    words_df = explode_words(read_table(spark, data_dir, "tag_lines")).filter(
        F.col("word") != ""
    )
    return frequent_items(words_df, "word", share=0.002, tolerance=0.001)
