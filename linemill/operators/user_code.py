"""User-defined Python functions, for logic that cannot be written as column expressions.

Records are transferred in Arrow batches and passed to the function as named tuples. The function
yields plain tuples whose fields follow the order of its output schema.
"""

from __future__ import annotations

import pickle
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from linemill.operators.ordering import Order, sort_columns
from linemill.operators.windows import Measure, Scan, slice_groups
from linemill.session import enable_pickle_by_value

RecordFunction = Callable[[tuple], Iterable[tuple]]
GroupFunction = Callable[[Iterator[tuple]], Iterable[tuple]]

_BATCH_ROWS = 10_000


class Aggregate(NamedTuple):
    """A UDAF: ``of_row`` builds a row's state, ``merge`` combines two, ``finish`` finalizes one."""

    of_row: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]


def map_records(df: DataFrame, function: RecordFunction, schema: str) -> DataFrame:
    """Flat-map each record to the zero or more records that ``function`` yields."""
    output_schema = StructType.fromDDL(schema)
    return _map_partitions(
        df, lambda records: chain.from_iterable(map(function, records)), output_schema
    )


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    function: GroupFunction,
    schema: str,
    combiner: GroupFunction | None = None,
    carry: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Apply ``function`` to each group and return the records it yields.

    Each group is streamed as an iterator sorted by ``order``, so it is never held in memory.

    A single task still processes the whole group. There are two ways to mitigate skew.

    A ``combiner`` runs map-side, before the shuffle, on each task's sorted portion of a group. It
    must yield fewer records with the input schema, without changing the result of ``function``.

    With ``carry``, a hot group is split into consecutive slices and ``function`` runs on each.
    Records get a field for each named measure, such as ``running_max``, holding its value over the
    preceding slices, or None in the first slice. In this case ``order`` must have no ties.
    """

    def apply_per_group(
        input_df: DataFrame,
        group_cols: Sequence[str],
        group_func: GroupFunction,
        output_schema: StructType,
    ) -> DataFrame:
        get_key = itemgetter(*map(input_df.columns.index, group_cols))

        def process_partition(sorted_records: Iterator[tuple]) -> Iterator[tuple]:
            for _, group in groupby(sorted_records, get_key):
                yield from group_func(group)

        sorted_df = input_df.sortWithinPartitions(*sort_columns([*group_cols, *order]))
        return _map_partitions(sorted_df, process_partition, output_schema)

    if combiner is not None:
        df = apply_per_group(df, keys, combiner, df.schema)
    if not carry:
        return apply_per_group(
            df.repartition(*keys), keys, function, StructType.fromDDL(schema)
        )
    with_carry_df = slice_groups(df, keys, Scan(order, **carry))
    slices_df = with_carry_df.select(*df.columns, "slice", "carried.*")
    return apply_per_group(
        slices_df, [*keys, "slice"], function, StructType.fromDDL(schema)
    )


def register_scalar_udf(
    spark: SparkSession, name: str, function: Callable, return_type: str
) -> None:
    """Register a Python function of one or more arguments as the scalar SQL UDF ``name``."""
    enable_pickle_by_value()
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(map(function, *map(_to_python_values, columns)), arrow_type)

    spark.udf.register(name, F.arrow_udf(evaluate_batch, data_type))


def register_table_udf(
    spark: SparkSession, name: str, function: Callable, parameters: str, schema: str
) -> None:
    """Register a Python function that yields rows of ``schema`` as a SQL table function.

    ``parameters`` declares its arguments in DDL, e.g. ``"line string"``. Call it with ``LATERAL``.
    Output is returned as one array per input row, so Arrow can transfer whole batches.
    """
    if not name.isidentifier():
        raise ValueError(f"{name!r} cannot be the name of a function")
    array_type = f"array<{StructType.fromDDL(schema).simpleString()}>"
    register_scalar_udf(
        spark, f"{name}_rows", lambda *values: list(function(*values)), array_type
    )
    arguments = ", ".join(
        f"`{param}`" for param in StructType.fromDDL(parameters).names
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE ({schema}) "
        f"RETURN SELECT inline({name}_rows({arguments}))"
    )


def register_aggregate_udf(
    spark: SparkSession, name: str, aggregate: Aggregate, return_type: str
) -> None:
    """Register an ``Aggregate`` as the SQL UDAF ``name``, which processes each group in one task.

    For large groups, aggregate in two phases: call ``name_partial`` on subsets of the group, then
    ``name_merge`` on the partial states. The result is the same.
    """
    enable_pickle_by_value()

    def compute_state(columns: Sequence[pa.Array]) -> Any:
        return reduce(
            aggregate.merge, map(aggregate.of_row, *map(_to_python_values, columns))
        )

    def aggregate_group(*columns: pa.Array) -> Any:
        return aggregate.finish(compute_state(columns))

    def aggregate_partial(*columns: pa.Array) -> bytes:
        return pickle.dumps(compute_state(columns))

    def merge_partials(states: pa.Array) -> Any:
        return aggregate.finish(
            reduce(aggregate.merge, map(pickle.loads, states.to_pylist()))
        )

    spark.udf.register(name, F.arrow_udf(aggregate_group, return_type))
    spark.udf.register(f"{name}_partial", F.arrow_udf(aggregate_partial, "binary"))
    spark.udf.register(f"{name}_merge", F.arrow_udf(merge_partials, return_type))


def _map_partitions(
    df: DataFrame, transform: GroupFunction, schema: StructType
) -> DataFrame:
    """Stream each partition's records through ``transform``."""
    enable_pickle_by_value()
    column_names = df.columns
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", column_names, rename=True)
        records = chain.from_iterable(
            map(record_type, *map(_to_python_values, batch.columns))
            for batch in batches
        )
        results = iter(transform(records))
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy path when it is lossless."""
    arrow_type = column.type
    is_string_or_binary = pa.types.is_string(arrow_type) or pa.types.is_binary(
        arrow_type
    )
    is_numpy_native = (
        pa.types.is_integer(arrow_type)
        or pa.types.is_floating(arrow_type)
        or arrow_type == pa.timestamp("us")
    )
    if is_string_or_binary or (is_numpy_native and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
