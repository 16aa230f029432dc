"""A persistent wide-column table that validates writes and enforces version limits."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linemill.operators import cell_deletes, cells
from linemill.operators.cells import CELL_KEY, WRITE_COLUMNS, Families
from linemill.operators.ordering import Descending
from linemill.operators.sharding import SHARD, range_shard
from linemill.sources import filesystem
from linemill.sources.columnar import write_columnar
from linemill.sources.merge_table import MergeTable
from linemill.sources.tables import CELL_SCHEMA, MARKER_SCHEMA

REGION_COLUMN = "region"

_SETTINGS_FILE = "table.json"


class CellTable:
    """A handle to the existing wide-column table at ``path``.

    A table with split points is partitioned by *region* and sorted by row key. A row's region is
    the number of split points less than or equal to its key. Other tables are partitioned by family.

    When two writes target the same cell version, the later ``load`` or ``put`` wins; within one
    call, the higher ``seq`` wins. All writes streamed between two such calls are treated as a
    single ``put``, so micro-batch boundaries do not affect the result.
    """

    def __init__(self, spark: SparkSession, path: str):
        settings = filesystem.read_json(spark, f"{path}/{_SETTINGS_FILE}")
        self.path = path
        self.families: dict[str, int] = settings["families"]
        self.split_points: list[str] = settings["split_points"]

        def open_quarantine_table(name: str, schema: str) -> MergeTable:
            quarantine_schema = f"{schema}, reason string"
            return MergeTable(
                spark, f"{path}/{name}", quarantine_schema, lambda df: df.distinct()
            )

        layout = (
            ([REGION_COLUMN], [*CELL_KEY, Descending("ts")])
            if self.split_points
            else (["family"], [])
        )
        schema = f"{CELL_SCHEMA}, generation int, {REGION_COLUMN} int"
        self._cells = MergeTable(spark, f"{path}/cells", schema, self._keep, *layout)
        self._rejected = open_quarantine_table("rejected", CELL_SCHEMA)
        self._rejected_markers = open_quarantine_table(
            "rejected-markers", MARKER_SCHEMA
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        families: Families,
        split_points: Sequence[str] = (),
    ) -> CellTable:
        """Create an empty table. ``families`` maps each column family to its version limit."""
        if not all(name and versions >= 1 for name, versions in families.items()):
            raise ValueError(
                "every family needs a name and must keep at least one version"
            )
        settings = {
            "families": dict(families),
            "split_points": sorted(set(split_points)),
        }
        filesystem.write_json(spark, f"{path}/{_SETTINGS_FILE}", settings)
        return cls(spark, path)

    def load(self, writes: DataFrame) -> None:
        """Merge writes that are known to be valid."""
        # Batch loads use odd generations, reserving the even ones in between for streaming writes.
        self._cells.merge(
            self._as_batch(writes, 2 * self._cells.unstreamed_batches() + 1)
        )

    def put(self, puts: DataFrame) -> int:
        """Merge valid puts, quarantine the rest, and return the number of distinct rejected puts."""
        valid_df, rejected_df = cells.validate_puts(puts, self.families)
        n_rejected = _merge_distinct(self._rejected, rejected_df)
        self.load(valid_df)
        return n_rejected

    def put_stream_batch(self, puts: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch like ``put``. Idempotent if the batch is replayed after a restart."""
        valid_df, rejected_df = cells.validate_puts(puts, self.families)
        self._rejected.merge(rejected_df.distinct(), batch_id)
        self._cells.merge(
            self._as_batch(valid_df, 2 * self._cells.unstreamed_batches()), batch_id
        )

    def delete(self, markers: DataFrame) -> int:
        """Apply valid delete markers and return the number of distinct rejected markers.

        This rewrites the table. Markers do not affect later puts, and never restore a version that
        exceeded its family's limit.
        """
        valid_df, rejected_df = cell_deletes.validate_markers(markers, self.families)
        n_rejected = _merge_distinct(self._rejected_markers, rejected_df)
        self._cells.replace(cell_deletes.cells_delete(self._cells.read(), valid_df))
        return n_rejected

    def read(self) -> DataFrame:
        """Return all retained cell versions."""
        return self._cells.read().select(*WRITE_COLUMNS)

    def scan(self, start: str | None = None, stop: str | None = None) -> DataFrame:
        """Return the retained versions, with their ``region``, for row keys in ``[start, stop)``.

        Either bound may be omitted. Regions outside the key range are pruned.
        """
        key = F.col("row_key")
        region = F.col(REGION_COLUMN)
        predicate = F.lit(True)
        if start is not None:
            predicate &= (key >= start) & (
                region >= bisect_right(self.split_points, start)
            )
        if stop is not None:
            predicate &= (key < stop) & (region <= bisect_left(self.split_points, stop))
        return self._cells.read(predicate).select(REGION_COLUMN, *WRITE_COLUMNS)

    def get(self, requests: DataFrame) -> DataFrame:
        """Look up cells with ``cells_get``, reading only the regions of the requested row keys."""
        regions = (
            self._in_regions(requests)
            .select(REGION_COLUMN)
            .dropna()
            .distinct()
            .collect()
        )
        cells_df = self._cells.read(
            F.col(REGION_COLUMN).isin([region for (region,) in regions])
        )
        return cells.cells_get(cells_df.select(*WRITE_COLUMNS), requests, self.families)

    def newest(self, columns: Sequence[str], versions: int = 1) -> DataFrame:
        """Return up to ``versions`` latest versions of ``columns`` per row, ranked in ``version``."""
        limits = {
            family: min(versions, max_versions)
            for family, max_versions in self.families.items()
        }
        return cells.get_latest_versions(
            self.read().filter(cells.in_columns(columns)), limits
        )

    def rejected(self) -> DataFrame:
        """Return the distinct rejected puts, each with its ``reason``."""
        return self._rejected.read()

    def rejected_markers(self) -> DataFrame:
        """Return the distinct rejected delete markers, each with its ``reason``."""
        return self._rejected_markers.read()

    def compact(self) -> None:
        """Rewrite the table without superseded versions, so that reads need no merge step."""
        for table in self._parts():
            table.compact()

    def obsolete_folders(self) -> list[str]:
        """Return the directories that can be deleted once in-flight reads have finished."""
        return [path for table in self._parts() for path in table.obsolete_folders()]

    def _parts(self) -> list[MergeTable]:
        return [self._cells, self._rejected, self._rejected_markers]

    def _in_regions(self, df: DataFrame) -> DataFrame:
        return range_shard(df, "row_key", self.split_points).withColumnRenamed(
            SHARD, REGION_COLUMN
        )

    def _as_batch(self, writes: DataFrame, generation: int) -> DataFrame:
        retained_df = cells.get_retained_versions(
            writes.select(*WRITE_COLUMNS), self.families
        )
        return self._in_regions(retained_df).withColumn("generation", F.lit(generation))

    def _keep(self, batches_df: DataFrame) -> DataFrame:
        return cells.merge_retained_versions(
            batches_df, self.families, ["generation", "seq"]
        )


def store_cells(writes: DataFrame, path: str) -> DataFrame:
    """Write cells to a new plain Parquet directory, partitioned by family, and read them back."""
    # An empty partition value is read back as null. A family is never null, so restore "".
    return write_columnar(
        writes.select(*WRITE_COLUMNS), path, folders=["family"]
    ).fillna({"family": ""})


def scan_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read the cell writes at ``path``, which holds either a ``CellTable`` or plain Parquet."""
    if filesystem.exists(spark, f"{path}/{_SETTINGS_FILE}"):
        return CellTable(spark, path).read()
    return spark.read.schema(CELL_SCHEMA).parquet(path).select(*WRITE_COLUMNS)


def _merge_distinct(table: MergeTable, df: DataFrame) -> int:
    observation = Observation()
    table.merge(df.distinct().observe(observation, F.count("*").alias("n")))
    return observation.get["n"]
