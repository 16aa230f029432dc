"""Queries over the raw line table ``rating_json``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.operators import aggregates, sharding
from linemill.operators.json_records import json_extract, json_keys
from linemill.operators.user_code import register_scalar_udf, register_table_udf
from linemill.plans.ratings import records, tastes, warehouse
from linemill.scratch import materialize, create_scratch_dir
from linemill.sources import text
from linemill.sources.archive import split_into_file_batches
from linemill.sources.catalog import get_bucket_stats, create_scratch_database
from linemill.sources.columnar import write_columnar
from linemill.sources.tables import read_table

_JSON_FIELD_SQL = """
SELECT line_id,
       json_field(line, 'movie') AS movie,
       json_field(line, 'rate') AS rate,
       json_field(line, 'timeStamp') AS time_stamp,
       json_field(line, 'uid') AS uid
FROM {ratings}
"""

_RATING_TAGS_SQL = (
    "SELECT line_id, position, tag FROM {ratings}, LATERAL rating_tags(line)"
)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_json")


def _read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.get_valid_ratings(_lines(spark, data_dir))


def _read_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.current_ratings(_read_valid_ratings(spark, data_dir))


def _build_yearly_table(spark: SparkSession, data_dir: str) -> str:
    table = f"{create_scratch_database(spark, 'movies')}.ratings_by_year"
    warehouse.insert_by_year(
        _lines(spark, data_dir), table, create_scratch_dir(spark, "ratings-by-year")
    )
    return table


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each rating line into a typed row, with nulls for unparseable values.

    ``movie``, ``rate`` and ``time_stamp`` may be quoted or unquoted integers. ``rated_at``
    interprets the timestamp as epoch milliseconds. A line that is not a single complete JSON object
    keeps only its ``line_id``. Other queries treat a rating as valid if it has all three integers
    and a ``uid``, and its ``rate`` is between 1 and 5.
    """
    parsed = records.parse_rating_lines(_lines(spark, data_dir))
    return parsed.select("line_id", "movie", "rate", "time_stamp", "rated_at", "uid")


def json_path_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract top-level, nested and array values from the raw lines by JSON path.

    All values are strings, or null if missing. Keys are case-sensitive, so ``lower_stamp``
    identifies producers that misspell ``timeStamp``.
    """
    paths = {
        "uid": "$.uid",
        "client_os": "$.client.os",
        "client_build": "$.client.build",
        "first_tag": "$.tags[0]",
        "lower_stamp": "$.timestamp",
    }
    lines = _lines(spark, data_dir).filter("line IS NOT NULL")
    return json_extract(lines, paths, records.EXPECTED_KEYS).select("line_id", *paths)


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level JSON keys to detect new or misspelled fields.

    Returns each ``key``, the number of lines containing it (``n_lines``) and an example
    (``first_line_id``).
    """
    key_counts = aggregates.distinct_rows(
        json_keys(_lines(spark, data_dir)), ["key"], "line_id"
    )
    return key_counts.withColumnRenamed("copies", "n_lines")


def ratings_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw fields of each line with a Python UDF called from SQL.

    Returns ``movie``, ``rate``, ``time_stamp`` and ``uid`` as strings for every ``line_id``,
    including null lines. JSON values other than strings and integers become null.
    """
    register_scalar_udf(spark, "json_field", records.JsonField(), "string")
    return spark.sql(_JSON_FIELD_SQL, ratings=_lines(spark, data_dir))


def sql_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line's tags into rows with a Python UDTF called from SQL.

    Returns ``line_id``, the 1-based ``position`` and the ``tag`` for each string in the ``tags``
    array. Non-string elements produce no row but still count towards the position.
    """
    register_table_udf(
        spark,
        "rating_tags",
        records.rating_tags,
        "line string",
        "position int, tag string",
    )
    return spark.sql(_RATING_TAGS_SQL, ratings=_lines(spark, data_dir))


def export_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the parsed ratings as comma-delimited text and return the exported lines.

    Each ``line`` contains the movie, rate, timestamp and user, unquoted. Fractional seconds are
    written without trailing zeros.
    """
    path = f"{create_scratch_dir(spark, 'rating-export')}/export"
    parsed = records.parse_rating_lines(_lines(spark, data_dir))
    text.export_directory(parsed.select(*warehouse.EXPORT_LAYOUT.fields), path)
    return text.scan_text(spark, path)


def ratings_json_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON lines through the landing, staging and export steps into a bucketed table.

    The table has ``movie``, ``rate``, ``rated_at`` and ``uid`` as in ``parse_ratings``. All rows go
    to the ``year`` partition 1970, where epoch seconds fall when interpreted as milliseconds.
    """
    database = create_scratch_database(spark, "movies")
    export_path = f"{create_scratch_dir(spark, 'ratings')}/export"
    return warehouse.load_json(_lines(spark, data_dir), database, export_path)


def dynamic_partition_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all ratings into an external bucketed table, dynamically partitioned by year.

    Here ``rated_at`` interprets the timestamp as epoch seconds. Lines without a valid timestamp
    are kept with a null ``year``.
    """
    return spark.table(_build_yearly_table(spark, data_dir))


def ratings_bucket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and users per partition and bucket of the stored table to check for skew.

    Returns ``n_rows`` and ``n_keys`` (distinct users) for each ``year`` and ``bucket``.
    """
    return get_bucket_stats(spark, _build_yearly_table(spark, data_dir))


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating files in three batches into a table of each user's current ratings.

    For each ``uid`` and ``movie``, keeps the ``rate`` with the latest ``time_stamp``, regardless of
    batch order. Ties are broken by the highest ``line_id``.
    """
    table = warehouse.current_ratings_table(
        spark, create_scratch_dir(spark, "current-ratings")
    )
    warehouse.upsert_batches(table, split_into_file_batches(_lines(spark, data_dir), 3))
    table.compact()
    return table.read()


def merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store partial aggregates per file and movie, then merge them into overall totals and means.

    Returns the ``total``, count ``n`` and ``mean`` of the valid ratings for each ``movie``,
    combined from ``n_partials`` partial aggregates without rescanning the ratings.
    """
    partials = aggregates.partial_totals(
        _read_valid_ratings(spark, data_dir), ["file_name", "movie"], "rate"
    )
    stored_partials = write_columnar(
        partials, f"{create_scratch_dir(spark, 'rating-totals')}/by-file"
    )
    return aggregates.merge_partials(stored_partials, ["movie"])


def bucket_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample valid ratings deterministically by user, taking the first of three hash buckets.

    The bucket depends only on the UTF-16 hash of ``uid``, so a user stays in or out of the sample
    as new data arrives.
    """
    sample = sharding.bucket_sample(
        _read_valid_ratings(spark, data_dir), "uid", bucket=0, buckets=3
    )
    return sample.select("line_id", *records.RATING_COLUMNS)


def bucketed_rating_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's deviation from its user's mean using two tables bucketed by user.

    Returns each valid rating with the user's rating count (``user_ratings``), the ``user_mean`` and
    its ``deviation`` from that mean. The count and mean include the rating itself.
    """
    return warehouse.compute_rating_deviations(
        _read_valid_ratings(spark, data_dir), create_scratch_database(spark, "movies")
    )


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each movie's current ratings.

    Only a user's latest rating of a ``movie`` counts towards ``n_ratings``, ``mean_rate``, the
    sample standard deviation ``stddev_rate`` and the ``histogram`` of ratings from 1 to 5.
    """
    return tastes.summarize_movie_ratings(_read_current_ratings(spark, data_dir))


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest 20% of each user's ratings with a model trained on the earlier ones.

    Returns the actual ``rate`` and the ``predicted`` rating, between 1 and 5, for each held-out
    ``uid`` and ``movie``. Saves the model and logs its RMSE.
    """
    model_path = f"{create_scratch_dir(spark, 'tastes')}/model"
    predictions, _ = tastes.backtest(_read_current_ratings(spark, data_dir), model_path)
    return predictions


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten unrated movies with the highest predicted rating for each user.

    Returns ``uid``, ``place``, ``movie`` and ``predicted``. The results are identical to
    brute-force scoring of every user-movie pair.
    """
    ratings = materialize(
        _read_current_ratings(spark, data_dir).select("uid", "movie", "rate")
    ).rows
    model_path = f"{create_scratch_dir(spark, 'tastes')}/model"
    tastes.train_and_save_model(ratings, model_path)
    return tastes.recommend_movies(ratings, model_path)
