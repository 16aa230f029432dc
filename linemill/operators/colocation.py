"""Co-partitioning for repeated joins: partition the large side once and move only the lookup rows.

Tables with an integer ``shard`` column are partitioned identically. A join, aggregation or window
whose keys include that column then runs within each partition, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.skew import (
    find_hot_keys,
    null_safe_broadcast_join,
    prepare_lookup_join,
    max_rows_per_slice,
)
from linemill.scratch import MaterializedResult, cached, materialize
from linemill.session import get_conf_bytes, session_settings

_COLOCATED_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Whole-stage codegen can fuse a long chain of joins into a method too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": 8000,
}
_MIN_PARALLELISM = 8
_MAX_HASH_JOIN_BYTES = 64 * 1024 * 1024


class ShardLayout:
    """A partitioning into ``count`` shards, numbered from 0. Create one with ``shards_for``."""

    def __init__(self, count: int, exit_stack: ExitStack):
        self.count = count
        self._held = exit_stack

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` using ``shard`` as the partition id."""
        return df.repartitionById(self.count, "shard")

    def pin(self, df: DataFrame, *sort_cols: str) -> DataFrame:
        """Repartition by ``shard``, sort each partition by ``sort_cols`` and cache the result."""
        sorted_df = self.place(df).sortWithinPartitions("shard", *sort_cols)
        cached_df = self._held.enter_context(cached(sorted_df))
        # Spark does not know the partitioning until the cache is populated, so a join would
        # shuffle it again.
        cached_df.count()
        return cached_df

    def deal(self, table: MaterializedResult, key: str) -> DataFrame:
        """Hash-partition ``table`` by ``key`` and cache it, salting hot keys across shards."""
        df, salt = table.rows, F.lit(0)
        if (hot_keys := find_hot_keys(table, [key])) is not None:
            with_row_hash = df.withColumn(
                "_number", F.xxhash64(F.monotonically_increasing_id())
            )
            df = null_safe_broadcast_join(with_row_hash, hot_keys, [key], "left")
            salt = F.zeroifnull(F.pmod("_number", "_slices"))
        shard = F.pmod(F.hash(key) + salt, F.lit(self.count)).cast("int")
        return self.pin(df.select(*table.rows.columns, shard.alias("shard")), key)

    def lookup(
        self, sharded_df: DataFrame, key: str
    ) -> Callable[[MaterializedResult], DataFrame]:
        """Return a reusable inner-join function that never reshuffles the cached ``sharded_df``.

        If a lookup table is too large to broadcast, each of its rows is replicated to the shards
        that contain its join key.
        """
        shards_by_key = sharded_df.groupBy(key).agg(
            F.collect_set("shard").alias("shard")
        )
        get_shard_lookup = cache(
            lambda: prepare_lookup_join(materialize(shards_by_key), [key])
        )

        def join(table: MaterializedResult) -> DataFrame:
            if table.fits_broadcast:
                return sharded_df.join(table.for_join, key)
            replicated = self.place(
                get_shard_lookup()(table).withColumn("shard", F.explode("shard"))
            )
            return sharded_df.join(
                replicated.hint(choose_join_hint(table.n_bytes)), ["shard", key]
            )

        return join


@contextmanager
def shards_for(table: MaterializedResult, least: int = 1) -> Iterator[ShardLayout]:
    """Yield a shard layout sized for ``table``. Materialize results inside the ``with`` block.

    Each additional shard needs its own copy of the lookup rows, so the count is capped at one per
    core until shards exceed ``spark.sql.files.maxPartitionBytes``. ``least`` sets a minimum count.
    """
    spark = table.rows.sparkSession
    parallelism = max(spark.sparkContext.defaultParallelism, _MIN_PARALLELISM)
    shards_by_rows = min(
        math.ceil(table.count / max_rows_per_slice(table)), parallelism
    )
    shards_by_bytes = math.ceil(
        table.n_bytes / get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )
    with session_settings(spark, _COLOCATED_JOIN_CONF), ExitStack() as exit_stack:
        yield ShardLayout(max(shards_by_rows, shards_by_bytes, least, 1), exit_stack)


def choose_join_hint(max_shard_bytes: float) -> str:
    """Choose a join hint from a table's maximum shard size. Only a sort-merge join can spill."""
    return "shuffle_hash" if max_shard_bytes <= _MAX_HASH_JOIN_BYTES else "merge"
