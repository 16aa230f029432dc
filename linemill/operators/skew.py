"""Hot key detection and salted joins for skewed data.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle.
That excludes the most common case, joining rows to their own per-key aggregates, so these joins
salt hot keys explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.scratch import MaterializedResult, cached, materialize
from linemill.session import get_broadcast_threshold, get_shuffle_partitions

# A table is logically divided into equal slices, and a key is hot if its rows exceed one slice. The
# slice count therefore bounds both the number of hot keys and the sample size used to detect them.
SLICES_PER_TASK = 4
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32

MIN_SLICE_ROWS_SETTING = "spark.linemill.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 2_000

# Each bitmap row holds a header, a word index and a 64-bit word.
_BITMAP_ROW_BYTES = 24


def max_rows_per_slice(table: MaterializedResult) -> int:
    """Return the maximum number of rows a task should process for one key."""
    spark = table.rows.sparkSession
    n_slices = min(SLICES_PER_TASK * get_shuffle_partitions(spark), MAX_SLICES)
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    return max(math.ceil(table.count / n_slices), min_rows, SAMPLES_PER_SLICE)


def sample_for_planning(table: MaterializedResult) -> DataFrame:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice. Affects partitioning, never results."""
    return table.rows.sample(SAMPLES_PER_SLICE / max_rows_per_slice(table), seed=0)


def find_hot_keys(table: MaterializedResult, keys: Sequence[str]) -> DataFrame | None:
    """Return keys spanning multiple slices with their ``_slices`` count, or None if none do."""
    if table.count <= max_rows_per_slice(table):
        return None
    n_slices = F.ceil(F.count("*") / SAMPLES_PER_SLICE).alias("_slices")
    hot_keys = materialize(
        sample_for_planning(table).groupBy(*keys).agg(n_slices).filter("_slices > 1")
    )
    return hot_keys.rows if hot_keys.count else None


def null_safe_broadcast_join(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast-join a table with at most one row per slice, using null-safe key equality."""
    key_aliases = {key: f"_bounded_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined_df = rows.join(
        F.broadcast(small_df.withColumnsRenamed(key_aliases)), join_conditions, how
    )
    return joined_df.drop(*key_aliases.values())


class SaltedRows:
    """Rows with salted hot keys, reusable across multiple joins."""

    def __init__(self, rows: DataFrame | MaterializedResult, keys: Sequence[str]):
        table = materialize(rows)
        self._keys = list(keys)
        self._hot = find_hot_keys(table, keys)
        self._rows, self._tasks = table.rows, table.tasks
        self._join_keys = list(keys) if self._hot is None else [*keys, "_salt"]
        if self._hot is not None:
            # Row IDs distribute even exact duplicates, and materializing makes them deterministic.
            hashed_df = table.rows.withColumn(
                "_salt", F.xxhash64(F.monotonically_increasing_id())
            )
            salt = F.pmod("_salt", "_slices")
            self._rows = (
                self._with_slices(hashed_df).withColumn("_salt", salt).drop("_slices")
            )

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner or any left join with ``other``, replicating its hot keys for each salt."""
        if how != "inner" and not how.startswith("left"):
            raise ValueError(f"a {how} join cannot be salted")
        if self._hot is not None:
            salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
            other = self._with_slices(other).withColumn("_salt", salts).drop("_slices")
        # The hint prevents an auto-broadcast based on Spark's size estimate, which can be far too low.
        return self._rows.join(other.hint("merge"), self._join_keys, how).drop("_salt")

    @contextmanager
    def pinned(self) -> Iterator[SaltedRows]:
        """Cache the rows, partitioned and sorted by join key, within a ``with`` block."""
        original_df, keys = self._rows, self._join_keys
        with cached(
            original_df.repartition(self._tasks, *keys).sortWithinPartitions(*keys)
        ) as cached_df:
            self._rows = cached_df
            try:
                yield self
            finally:
                self._rows = original_df

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        return null_safe_broadcast_join(rows, self._hot, self._keys, "left").fillna(
            {"_slices": 1}
        )


def lookup_join(
    rows: DataFrame | MaterializedResult,
    lookup: DataFrame | MaterializedResult,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``rows`` to ``lookup``, broadcasting if its measured size fits, else salting."""
    lookup_table = materialize(lookup)
    if lookup_table.fits_broadcast:
        df = rows.rows if isinstance(rows, MaterializedResult) else rows
        return df.join(F.broadcast(lookup_table.rows), list(keys), how)
    return SaltedRows(rows, keys).join(lookup_table.rows, how)


def prepare_lookup_join(
    rows: MaterializedResult, keys: Sequence[str]
) -> Callable[[MaterializedResult], DataFrame]:
    """Return a reusable inner ``lookup_join`` function that salts ``rows`` at most once."""
    get_salted_rows = cache(lambda: SaltedRows(rows, keys))

    def join(lookup: MaterializedResult) -> DataFrame:
        if lookup.fits_broadcast:
            return rows.rows.join(lookup.for_join, list(keys))
        return get_salted_rows().join(lookup.rows)

    return join


def bitmap_prefilter(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to those whose ``key`` may be in ``lookup_df``, without shuffling ``rows``.

    Use this to shrink a large table before a join. Each lookup key sets one bit in a bitmap (a
    single-hash Bloom filter) capped at the broadcast threshold. There are no false negatives; more
    keys only increase the false positive rate.
    """
    n_words = get_broadcast_threshold(rows.sparkSession) // _BITMAP_ROW_BYTES
    if n_words < 1:
        return rows
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(n_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(key).bitwiseAND(63)
    )
    # Cast first, because equal numbers of different types hash differently.
    keys_df = lookup_df.select(F.col(key).try_cast(dict(rows.dtypes)[key]).alias(key))
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(F.broadcast(bitmap_df), is_set, "left_semi")
