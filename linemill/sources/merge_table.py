"""A merge-on-read Parquet table that is updated incrementally in batches."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemill.operators.ordering import Order, sort_columns
from linemill.sources import filesystem

CombineFn = Callable[[DataFrame], DataFrame]

# Segments are compacted once their total size reaches this multiple of the largest one. A row is
# therefore rewritten only as often as the table grows by this factor.
GROWTH_FACTOR = 4

_SEGMENT_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-[0-9a-f]+(?:-streamed-(\d+))?")


class _Segment(NamedTuple):
    """A directory holding the combined rows of batches ``first`` through ``last``.

    ``streamed`` is the table's cumulative count of streaming batches as of batch ``last``.
    """

    first: int
    last: int
    streamed: int
    path: str

    @property
    def precedence(self) -> tuple[int, int]:
        """Sort key that puts a table's segments in write order."""
        return self.last, -self.first


class MergeTable:
    """A table holding the result of ``combine`` over all batches merged so far.

    Each batch is a partial result with the table's schema, such as word counts. ``combine`` reduces
    the rows of several batches to one result, and must be associative and commutative: a sum by
    key, the latest row by key, a top-n and so on.

    Segments are immutable. Each write creates a new segment directory, named for its batch range,
    and is committed only once Spark writes the success marker. An interrupted merge therefore
    leaves the table unchanged. A batch is visible immediately, because segments are merged on read.
    Compaction is size-tiered: it runs only when several segments of similar size have accumulated,
    so the cost of a merge scales with batch size rather than table size.

    With ``order``, each segment is sorted across files within each partition.

    Supports one writer at a time, either streaming or batch, and any number of readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: CombineFn,
        partition_by: Sequence[str] = (),
        order: Order = (),
    ):
        self.spark, self.path = spark, path
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._partition_by = list(partition_by)
        self._order = list(order)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the table's current rows.

        ``predicate`` is pushed down to the scans, so it must match all or none of the rows in each
        group that ``combine`` merges.
        """
        segments = self._current_folders()
        df = (
            self._scan(segments)
            if predicate is None
            else self._scan(segments).filter(predicate)
        )
        return (
            df if len(segments) <= 1 else self._combine(df).select(*self._schema.names)
        )

    def unstreamed_batches(self) -> int:
        """Return the number of non-streaming batches merged so far."""
        n_batches, n_streamed = self._progress()
        return n_batches - n_streamed

    def merge(self, rows: DataFrame, stream_batch_id: int | None = None) -> None:
        """Merge a batch into the table.

        A streaming writer passes its own batch ID, so that replayed batches are skipped. Other
        batches may be merged while the stream is stopped, and it can be resumed afterwards.
        """
        batch_id, n_streamed = self._progress()
        if stream_batch_id is not None:
            if stream_batch_id < n_streamed:
                return
            n_streamed = stream_batch_id + 1
        self._write(rows, batch_id, batch_id, n_streamed)
        self._rewrite(self._folders_due())

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``, which may be derived from the table."""
        self._write(rows, 0, *self._progress())

    def compact(self) -> None:
        """Compact all active segments into one, so that reads need no merge step."""
        self._rewrite(self._current_folders())

    def obsolete_folders(self) -> list[str]:
        """Return superseded and orphaned segment paths, deletable once in-flight reads finish.

        Safe to call during a merge: an in-progress segment either ends at a later batch than the
        latest committed segment, or ends at the same batch and starts earlier.
        """
        segments = self._all_folders()
        active = self._complete_cover(segments)
        if not active:
            return []
        candidates = (
            segment
            for segment in segments
            if segment.precedence <= active[0].precedence
        )
        return [segment.path for segment in candidates if segment not in active]

    def _progress(self) -> tuple[int, int]:
        """Return the total number of merged batches and the number of streaming batches."""
        segments = self._current_folders()
        return (segments[0].last + 1, segments[0].streamed) if segments else (0, 0)

    def _all_folders(self) -> list[_Segment]:
        matches = map(
            _SEGMENT_NAME_PATTERN.fullmatch, filesystem.list_dir(self.spark, self.path)
        )
        return [
            _Segment(*map(int, m.groups(0)), f"{self.path}/{m[0]}")
            for m in matches
            if m
        ]

    def _current_folders(self) -> list[_Segment]:
        return self._complete_cover(self._all_folders())

    def _complete_cover(self, segments: Sequence[_Segment]) -> list[_Segment]:
        """Return the widest committed segments that cover each batch exactly once, newest first."""
        active: list[_Segment] = []
        for segment in sorted(
            segments, key=lambda segment: segment.precedence, reverse=True
        ):
            is_covered = active and segment.last >= active[-1].first
            if not is_covered and filesystem.is_complete(self.spark, segment.path):
                active.append(segment)
        return active

    def _folders_due(self) -> list[_Segment]:
        """Return the segments due for compaction.

        This is the longest run of newest segments whose total size is at least ``GROWTH_FACTOR``
        times that of the largest among them.
        """
        segments = self._current_folders()
        if len(segments) < GROWTH_FACTOR:
            return []
        sizes = [
            filesystem.get_total_bytes(self.spark, segment.path) for segment in segments
        ]
        while sizes and sum(sizes) < GROWTH_FACTOR * max(sizes):
            sizes.pop()
        return segments[: len(sizes)]

    def _rewrite(self, segments: Sequence[_Segment]) -> None:
        if len(segments) > 1:
            combined_df = self._combine(self._scan(segments))
            latest = segments[0]
            self._write(combined_df, segments[-1].first, latest.last, latest.streamed)

    def _write(
        self, rows: DataFrame, first_batch: int, last_batch: int, n_streamed: int
    ) -> None:
        path = f"{self.path}/batches-{first_batch:08d}-{last_batch:08d}-{uuid.uuid4().hex[:8]}"
        if n_streamed:
            path += f"-streamed-{n_streamed}"
        if self._order:
            rows = rows.orderBy(*sort_columns([*self._partition_by, *self._order]))
        rows.select(*self._schema.names).write.partitionBy(*self._partition_by).parquet(
            path
        )
        if not filesystem.is_complete(self.spark, path):
            raise RuntimeError(
                "merge tables need success markers, which this session turns off"
            )

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return self.spark.range(0).select(*null_cols)
        dfs = (
            self.spark.read.schema(self._schema).parquet(segment.path)
            for segment in segments
        )
        return reduce(DataFrame.unionByName, dfs).select(*self._schema.names)
