"""Warehouse tables of ratings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.formats import escape_field, unescape_field
from linemill.functions.numbers import to_int
from linemill.functions.times import to_time, year_label
from linemill.operators.records import RecordLayout
from linemill.operators.skew import lookup_join
from linemill.plans.ratings.records import (
    current_ratings,
    parse_rating_lines,
    get_valid_ratings,
)
from linemill.sources import catalog, filesystem
from linemill.sources.archive import restore_lines
from linemill.sources.merge_table import MergeTable
from linemill.sources.text import export_directory, read_export

USER_BUCKETS = 3

_SEPARATOR = ","
_SCHEMA = "movie int, rate int, rated_at timestamp_ntz, uid string"
_YEARLY_SCHEMA = f"{_SCHEMA}, year string"

EXPORT_LAYOUT = RecordLayout(
    {
        "movie": to_int,
        "rate": to_int,
        "rated_at": to_time,
        "uid": lambda text: unescape_field(text, _SEPARATOR),
    },
    _SEPARATOR,
)


def load_json(
    lines: DataFrame,
    database: str,
    export: str,
    year: str = "1970",
    stamp_unit: str = "ms",
    buckets: int = USER_BUCKETS,
) -> DataFrame:
    """Load JSON ratings into one year partition of a bucketed table and return that table.

    Writes the raw lines to a new landing directory in the database, exposed as the external table
    ``ratings_json``. The parsed values overwrite the comma-delimited staging table
    ``ratings_typed``. Its contents overwrite the text directory ``export``, which is then appended
    to the table ``ratings``.

    Commas, quotes, backslashes and line breaks in ``uid`` are escaped in the delimited stages, so
    every value round-trips unchanged.
    """
    spark = lines.sparkSession
    raw_table, staging_table, target_table = (
        f"{database}.{name}" for name in ("ratings_json", "ratings_typed", "ratings")
    )
    filesystem.require_not_input(lines, export)
    catalog.create_database(spark, database)

    landing_path = f"{catalog.get_database_location(spark, database)}/landing/{catalog.generate_unique_name('json')}"
    restore_lines(lines, landing_path)
    catalog.create_external_table(
        spark, raw_table, "line string", landing_path, catalog.TEXT_LINES, relocate=True
    )

    catalog.create_managed_table(
        spark,
        staging_table,
        _SCHEMA,
        catalog.delimited_text_storage(_SEPARATOR, quote='"'),
    )
    ratings = parse_rating_lines(spark.table(raw_table), stamp_unit).select(
        *EXPORT_LAYOUT.fields
    )
    escaped = ratings.withColumn("uid", escape_field(F.col("uid"), _SEPARATOR))
    catalog.insert_overwrite(escaped, staging_table)

    export_directory(spark.table(staging_table), export, _SEPARATOR)

    catalog.create_managed_table(
        spark, target_table, _YEARLY_SCHEMA, _yearly_storage(buckets)
    )
    catalog.append_to_partition(
        read_export(spark, export, EXPORT_LAYOUT), target_table, {"year": year}
    )
    return spark.table(target_table)


def insert_by_year(
    lines: DataFrame, table: str, location: str, buckets: int = USER_BUCKETS
) -> DataFrame:
    """Append ratings to an external bucketed table, dynamically partitioned by year.

    Timestamps are read as epoch seconds. Ratings without a valid one go to the null partition.
    """
    spark = lines.sparkSession
    catalog.create_external_table(
        spark, table, _YEARLY_SCHEMA, location, _yearly_storage(buckets)
    )
    ratings = parse_rating_lines(lines, "s").select(
        *EXPORT_LAYOUT.fields, year_label(F.col("rated_at"))
    )
    catalog.dynamic_partition_insert(ratings, table)
    return spark.table(table)


def current_ratings_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the merge table that stores the latest rating for each user and movie."""
    schema = "uid string, movie int, rate int, time_stamp bigint, line_id bigint"
    return MergeTable(spark, path, schema, current_ratings)


def upsert_batches(table: MergeTable, batches: Iterable[DataFrame]) -> None:
    """Upsert batches of rating lines. The merge is idempotent and independent of batch order."""
    for batch in batches:
        table.merge(current_ratings(get_valid_ratings(batch)))


def compute_rating_deviations(
    ratings: DataFrame, database: str, buckets: int = USER_BUCKETS
) -> DataFrame:
    """Save co-bucketed rating and user profile tables, and compute deviations from user means."""
    ratings = ratings.select("line_id", "uid", "movie", "rate")
    bucketed_ratings = catalog.save_bucketed_table(
        ratings, f"{database}.user_ratings", "uid", buckets
    )
    user_stats = bucketed_ratings.groupBy("uid").agg(
        F.count("*").alias("user_ratings"), F.avg("rate").alias("user_mean")
    )
    profiles = catalog.save_bucketed_table(
        user_stats, f"{database}.user_profiles", "uid", buckets
    )
    deviation = (F.col("rate") - F.col("user_mean")).alias("deviation")
    # A bucketed join would limit parallelism to the few buckets and put any hot key in one task.
    joined = lookup_join(bucketed_ratings, profiles, ["uid"])
    return joined.select(*ratings.columns, "user_ratings", "user_mean", deviation)


def _yearly_storage(buckets: int) -> catalog.StorageSpec:
    return catalog.StorageSpec(
        partition_by=["year"], buckets=catalog.BucketSpec("uid", buckets)
    )
