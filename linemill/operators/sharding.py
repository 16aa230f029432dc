"""Assigning rows to numbered output shards.

A shard is a promise to readers about where a key is found. It says nothing about which task does
the work: the writers spread each shard over as many tasks as its size needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.hashing import HashKind, key_hash, shard_number
from linemill.functions.text import lookup_int
from linemill.scratch import materialize

SHARD = "shard"


def hash_shard(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` from the hash of the key's UTF-8 bytes."""
    return rows.withColumn(SHARD, shard_number(F.col(key), shards))


def shard_by_subkey(rows: DataFrame, subkey: str, shards: int) -> DataFrame:
    """Add ``key_hash`` and ``shard`` from the UTF-16 hash of one part of a composite key.

    All rows that agree in that part share a shard, whatever the rest of their key.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    hashed = rows.withColumn("key_hash", key_hash(F.col(subkey), "utf16"))
    return hashed.withColumn(SHARD, (F.col("key_hash") % shards).cast("int"))


def route_by_dictionary(
    rows: DataFrame, key: str, routes: Mapping[str, int], default: int | None = None
) -> DataFrame:
    """Add the ``shard`` that ``routes`` names. Other keys go to ``default``, or fail the job."""
    listed = lookup_int(F.col(key), routes)
    error = F.raise_error(F.format_string("no shard is listed for the key '%s'", key))
    return rows.withColumn(
        SHARD, F.coalesce(listed, error if default is None else F.lit(default))
    )


def range_shard(rows: DataFrame, key: str, split_points: Sequence[str]) -> DataFrame:
    """Add ``shard``, the number of split points at or below the key by UTF-8 bytes."""
    points = sorted(split_points)

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        below = F.col(key) < points[middle]
        return F.when(below, search(low, middle)).otherwise(search(middle + 1, high))

    return rows.withColumn(SHARD, F.when(F.isnotnull(key), search(0, len(points))))


def bucket_sample(
    rows: DataFrame, key: str, bucket: int, buckets: int, kind: HashKind = "utf16"
) -> DataFrame:
    """A repeatable sample of whole keys: the rows in one hash bucket, counted from 0."""
    if not 0 <= bucket < buckets:
        raise ValueError(f"there is no bucket {bucket} among {buckets}")
    return rows.filter(shard_number(F.col(key), buckets, kind) == bucket)


def salt_keys(
    rows: DataFrame, key: str, by: str, salts: int = 16, hot_one_in: int = 100
) -> DataFrame:
    """Add a ``salt`` that spreads each hot key by the hash of ``by``, and the ``salted_key``.

    A key is hot if it has at least one in ``hot_one_in`` of all rows; others get salt 0. There can
    be no more than ``hot_one_in`` hot keys, which is why they can be broadcast.
    """
    table = materialize(rows)
    hot = (
        table.rows.groupBy(key)
        .agg((F.count("*") * hot_one_in >= table.count).alias("_hot"))
        .filter("_hot")
    )
    salt = F.when(F.col("_hot"), shard_number(F.col(by), salts)).otherwise(0)
    prefix = F.lpad(F.col("salt").cast("string"), len(str(salts - 1)), "0")
    return (
        table.rows.join(F.broadcast(hot), key, "left")
        .select(*rows.columns, salt.alias("salt"))
        .withColumn("salted_key", F.concat(prefix, F.lit("|"), F.col(key)))
    )
