"""Commands that load, restate and export warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from linemill.cli.arguments import (
    CATALOG_TABLE_HELP,
    LINE_TABLE_HELP,
    NEW_FOLDER_HELP,
    OVERWRITE_FOLDER_HELP,
    TEXT_FOLDER_HELP,
    CommandRegistry,
    KeyValueAction,
    positive,
)
from linemill.plans.orders import warehouse as orders
from linemill.plans.orders.records import (
    ORDER_LAYOUT,
    get_rejected_orders,
    parse_order_lines,
)
from linemill.plans.ratings import warehouse as ratings
from linemill.plans.scores.records import register_scores
from linemill.sources import catalog
from linemill.sources.archive import scan_files
from linemill.sources.columnar import convert_format, write_columnar
from linemill.sources.jdbc import jdbc_scan
from linemill.sources.raw_layer import land_sources
from linemill.sources.tables import read_lines
from linemill.sources.text import export_directory, scan_text

_TO_DATABASE = {
    "source": TEXT_FOLDER_HELP,
    "database": "a catalog database, created if need be",
}
_TO_TABLE = {"source": TEXT_FOLDER_HELP, "table": CATALOG_TABLE_HELP}


def add_commands(commands: CommandRegistry) -> None:
    """Register the order, rating and general-purpose table commands."""
    _add_general_commands(commands)
    _add_order_commands(commands)
    _add_rating_commands(commands)


def _add_general_commands(commands: CommandRegistry) -> None:
    command = commands.add(
        "raw-ingest", land_sources, raw_layer="the folder of the raw layer"
    )
    command.add_argument(
        "sources", nargs="+", action=KeyValueAction, const=str, metavar="NAME=FOLDER"
    )

    location_help = "the folder that holds the exam_month=... folders"
    commands.add(
        "register-scores",
        register_scores,
        table=CATALOG_TABLE_HELP,
        location=location_help,
    )

    command = commands.add(
        "import-table",
        _import_table,
        url="a JDBC URL",
        table="the table, as the database writes it",
        split_column="a numeric column with evenly spread values",
        target=NEW_FOLDER_HELP,
    )
    command.add_argument("--ranges", type=positive, help="connections to read with")
    command.add_argument("--bounds", type=int, nargs=2, metavar=("LOW", "HIGH"))
    command.add_argument(
        "--option",
        dest="options",
        action=KeyValueAction,
        const=str,
        metavar="KEY=VALUE",
    )

    sql_file_help = "a local file with one query"
    command = commands.add(
        "export-sql", _export_sql, sql_file=sql_file_help, target=OVERWRITE_FOLDER_HELP
    )
    command.add_argument(
        "--set", dest="values", action=KeyValueAction, const=str, metavar="NAME=VALUE"
    )
    command.add_argument(
        "--view", dest="views", action=KeyValueAction, const=str, metavar="NAME=FOLDER"
    )
    command.add_argument("--separator", help="between the exported fields")


def _add_order_commands(commands: CommandRegistry) -> None:
    commands.add("order-layers", _build_order_layers, **_TO_DATABASE)
    commands.add("quarantine-orders", _quarantine_orders, **_TO_TABLE)
    commands.add("load-orders", _load_orders, **_TO_TABLE)

    command = commands.add("restate-orders", _restate_orders, **_TO_TABLE)
    command.add_argument(
        "--months", type=positive, help="how many of the latest months"
    )

    command = commands.add(
        "convert-orders",
        _convert_orders,
        source=TEXT_FOLDER_HELP,
        target=NEW_FOLDER_HELP,
    )
    command.add_argument(
        "--format", dest="formats", action="append", help="may be repeated"
    )
    command.add_argument("--codec")


def _add_rating_commands(commands: CommandRegistry) -> None:
    command = commands.add(
        "load-ratings", _load_ratings, **_TO_DATABASE, export=OVERWRITE_FOLDER_HELP
    )
    command.add_argument("--year", help="the partition to append to")
    command.add_argument("--stamp-unit", choices=["ms", "s"])
    command.add_argument("--buckets", type=positive)

    location_help = "the folder of the table's files"
    command = commands.add(
        "insert-ratings", _insert_ratings, **_TO_TABLE, location=location_help
    )
    command.add_argument("--buckets", type=positive)

    commands.add(
        "upsert-ratings",
        _upsert_ratings,
        source=LINE_TABLE_HELP,
        location=location_help,
    )


def _import_table(spark: SparkSession, target: str, **connection) -> None:
    """Import a database table into a new Parquet folder using a range-partitioned JDBC read."""
    write_columnar(jdbc_scan(spark, **connection), target)


def _export_sql(
    spark: SparkSession,
    sql_file: str,
    target: str,
    values: Mapping[str, str] | None = None,
    views: Mapping[str, str] | None = None,
    **layout,
) -> None:
    """Run a saved SQL query and export the result as delimited text, overwriting the target folder.

    The query can reference catalog tables and any Parquet folder registered with --view. Values
    passed with --set are bound as strings to its :name parameter markers.
    """
    for name, folder in (views or {}).items():
        spark.read.parquet(folder).createOrReplaceTempView(name)
    sql = Path(sql_file).read_text(encoding="utf-8")
    export_directory(
        catalog.run_parameterized_query(spark, sql, **(values or {})), target, **layout
    )


def _build_order_layers(spark: SparkSession, source: str, database: str) -> None:
    """Rebuild the source, cleaned detail and daily report tables from raw order files."""
    orders.build_layers(scan_files(spark, source), database)


def _quarantine_orders(spark: SparkSession, source: str, table: str) -> None:
    """Overwrite a table with the order lines other jobs reject, plus source file and reason."""
    catalog.save_table(get_rejected_orders(scan_files(spark, source)), table)


def _load_orders(spark: SparkSession, source: str, table: str) -> None:
    """Load valid orders into a table partitioned by month."""
    orders.load_by_month(parse_order_lines(scan_text(spark, source)), table)


def _restate_orders(spark: SparkSession, source: str, table: str, **extent) -> None:
    """Overwrite an existing table's latest months with deduplicated orders; print those months."""
    corrected_df = parse_order_lines(scan_text(spark, source))
    print(*orders.restate_latest_months(corrected_df, table, **extent))


def _convert_orders(spark: SparkSession, source: str, target: str, **storage) -> None:
    """Convert raw order files to compressed columnar files, with one subfolder per format."""
    orders_df = parse_order_lines(scan_text(spark, source))
    convert_format(orders_df.select(*ORDER_LAYOUT.fields), target, **storage)


def _load_ratings(spark: SparkSession, source: str, **destination) -> None:
    """Load a folder of JSON ratings into a single year partition of a bucketed table."""
    ratings.load_json(scan_text(spark, source), **destination)


def _insert_ratings(spark: SparkSession, source: str, **destination) -> None:
    """Append JSON ratings to an external bucketed table, dynamically partitioned by year."""
    ratings.insert_by_year(scan_text(spark, source), **destination)


def _upsert_ratings(spark: SparkSession, source: str, location: str) -> None:
    """Upsert rating lines into the current ratings table, keyed by user and movie."""
    table = ratings.current_ratings_table(spark, location)
    ratings.upsert_batches(table, [read_lines(spark, source)])
