"""Commands for wide-column tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from linemill.cli.arguments import (
    NEW_FOLDER_HELP,
    TEXT_FOLDER_HELP,
    CommandRegistry,
    KeyValueAction,
    positive,
)
from linemill.operators import cells
from linemill.operators.sketches import split_points
from linemill.plans.carts.jobs import export_carts, store_in_regions
from linemill.sources.cell_table import CellTable, scan_cells
from linemill.sources.columnar import write_columnar
from linemill.sources.tables import CELL_SCHEMA, MARKER_SCHEMA, REQUEST_SCHEMA
from linemill.sources.text import scan_text

_TABLE = "the folder of a table made by create-cells"
_ANY_CELLS = f"{_TABLE}, or Parquet files of writes"


def add_commands(commands: CommandRegistry) -> None:
    """Register the commands that create, load, read and repartition wide-column tables."""
    command = commands.add(
        "create-cells", _create_table, table="the folder of the new table"
    )
    command.add_argument(
        "families",
        nargs="+",
        action=KeyValueAction,
        const=int,
        metavar="FAMILY=VERSIONS",
    )
    command.add_argument(
        "--at", nargs="+", metavar="ROW_KEY", help="the keys that open a region"
    )

    commands.add(
        "put-cells",
        _put_cells,
        source=f"Parquet files of ({CELL_SCHEMA})",
        table=_TABLE,
    )

    markers_help = f"Parquet files of ({MARKER_SCHEMA})"
    commands.add("delete-cells", _delete_cells, source=markers_help, table=_TABLE)

    command = commands.add("scan-cells", _scan, table=_TABLE, target=NEW_FOLDER_HELP)
    command.add_argument("--start", metavar="ROW_KEY", help="the first key to take")
    command.add_argument("--stop", metavar="ROW_KEY", help="the first key to leave out")

    command = commands.add(
        "load-cells", _load_cells, source=TEXT_FOLDER_HELP, table=_TABLE
    )
    command.add_argument("columns", nargs="+", metavar="FAMILY:QUALIFIER")
    command.add_argument(
        "--ts", type=int, required=True, help="the version of all loaded values"
    )
    command.add_argument("--separator", help="between the fields of a line")

    command = commands.add("copy-cells", _copy_cells, source=_ANY_CELLS, table=_TABLE)
    command.add_argument("columns", nargs="+", metavar="FAMILY:QUALIFIER")

    commands.add(
        "diff-cells",
        _diff_tables,
        old=_ANY_CELLS,
        new=_ANY_CELLS,
        target=NEW_FOLDER_HELP,
    )

    requests_help = f"Parquet files of ({REQUEST_SCHEMA})"
    commands.add(
        "get-cells",
        _get_cells,
        table=_TABLE,
        requests=requests_help,
        target=NEW_FOLDER_HELP,
    )

    command = commands.add(
        "export-cells", export_carts, table=_ANY_CELLS, target=NEW_FOLDER_HELP
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on a row that lacks a column"
    )

    command = commands.add(
        "split-cells", _split_regions, table=_ANY_CELLS, target=NEW_FOLDER_HELP
    )
    split_group = command.add_mutually_exclusive_group(required=True)
    split_group.add_argument(
        "--regions", type=positive, help="of about equally many rows"
    )
    split_group.add_argument(
        "--at", nargs="+", metavar="ROW_KEY", help="the keys that open a region"
    )


def _create_table(
    spark: SparkSession, table: str, families: Mapping[str, int], at: Sequence[str] = ()
) -> None:
    """Create an empty wide-column table."""
    CellTable.create(spark, table, families, at)


def _delete_cells(spark: SparkSession, source: str, table: str) -> None:
    """Apply a folder of delete markers and print the number rejected as invalid."""
    markers_df = spark.read.schema(MARKER_SCHEMA).parquet(source)
    print(json.dumps({"rejected": CellTable(spark, table).delete(markers_df)}))


def _scan(spark: SparkSession, table: str, target: str, **key_range: str) -> None:
    """Scan a row key range and write the retained cell versions as Parquet."""
    write_columnar(CellTable(spark, table).scan(**key_range), target)


def _put_cells(spark: SparkSession, source: str, table: str) -> None:
    """Apply a folder of puts and print the number rejected as invalid."""
    _put_and_report(spark.read.schema(CELL_SCHEMA).parquet(source), table)


def _load_cells(spark: SparkSession, source: str, table: str, **mapping) -> None:
    """Load delimited lines (a row key followed by one value per column) into a table."""
    lines_df = scan_text(spark, source, with_ids=True)
    _put_and_report(cells.lines_to_cells(lines_df, **mapping), table)


def _copy_cells(
    spark: SparkSession, source: str, table: str, columns: Sequence[str]
) -> None:
    """Copy the current values of the selected columns from one table to another."""
    _put_and_report(
        cells.select_current_cells(scan_cells(spark, source), columns), table
    )


def _diff_tables(spark: SparkSession, old: str, new: str, target: str) -> None:
    """Write the cells whose current values differ between two tables, e.g. to verify a copy."""
    write_columnar(
        cells.diff_cells(scan_cells(spark, old), scan_cells(spark, new)), target
    )


def _get_cells(spark: SparkSession, table: str, requests: str, target: str) -> None:
    """Run a folder of get requests and write the results as Parquet."""
    write_columnar(
        CellTable(spark, table).get(
            spark.read.schema(REQUEST_SCHEMA).parquet(requests)
        ),
        target,
    )


def _split_regions(
    spark: SparkSession,
    table: str,
    target: str,
    regions: int = 1,
    at: Sequence[str] = (),
) -> None:
    """Range-partition cells by row key into sorted regions and print the split points as JSON."""
    cells_df = scan_cells(spark, table)
    if not at:
        at = sorted(
            {
                row.split_key
                for row in split_points(cells_df, "row_key", regions).collect()
            }
        )
    store_in_regions(cells_df, at, target)
    print(json.dumps(at))


def _put_and_report(puts_df: DataFrame, table: str) -> None:
    print(json.dumps({"rejected": CellTable(puts_df.sparkSession, table).put(puts_df)}))
