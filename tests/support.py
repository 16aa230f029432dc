"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from linemill.sources.tables import LINE_SCHEMA


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_line_table(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark, [(i, "input.txt", line) for i, line in enumerate(lines, 1)], LINE_SCHEMA
    )


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in data_dir.glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, data_dir: Path, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    types = [
        from_arrow_type(field.type, True).simpleString() for field in expected.schema
    ]
    assert actual.dtypes == list(zip(expected.column_names, types)), (
        actual.dtypes,
        types,
    )
    assert_same_rows(actual, collect_tuples(expected))


def write_text_files(directory: Path, files: Mapping[str, str]) -> str:
    """Write files with exactly the given contents, preserving line endings."""
    for name, contents in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(contents.encode())
    return str(directory)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in ``output_dir``, in filename order."""
    text = "".join(
        part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))
    )
    return text.split("\n")[:-1]


def read_output_shards(output_dir: Path) -> dict[int, list[str]]:
    return {
        int(shard.name.split("=")[1]): read_output_lines(shard)
        for shard in output_dir.glob("shard=*")
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
