"""Applying delete markers to versioned wide-column data.

A marker of ``kind`` *version* deletes the one version of a cell at its ``ts``. A *cell*, *family*
or *row* marker deletes every version up to its ``ts`` in a cell, in a row's column family or in a
row. Fields that a kind does not require are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.cells import VERSION_KEY, Families, deduplicate_versions
from linemill.operators.skew import bitmap_prefilter, lookup_join
from linemill.scratch import materialize

# The fields that define the scope of each kind of marker.
REQUIRED_FIELDS_BY_KIND = {
    "row": VERSION_KEY[:1],
    "family": VERSION_KEY[:2],
    "cell": VERSION_KEY[:3],
    "version": VERSION_KEY,
}

_RANGE_KINDS = ["row", "family", "cell"]


def validate_markers(
    markers: DataFrame, families: Families
) -> tuple[DataFrame, DataFrame]:
    """Split markers into valid and rejected ones, adding a ``reason`` to the rejected."""
    kind = F.col("kind")
    is_declared = F.col("family").isin(*families).eqNullSafe(True)
    reason = (
        F.when(~kind.isin(*REQUIRED_FIELDS_BY_KIND).eqNullSafe(True), "unknown_kind")
        .when(F.isnull("ts"), "no_ts")
        .when(F.coalesce("row_key", F.lit("")) == "", "no_row_key")
        .when((kind != "row") & ~is_declared, "undeclared_family")
        .when(kind.isin("cell", "version") & F.isnull("qualifier"), "no_qualifier")
    )
    checked = markers.withColumn("reason", reason)
    return checked.filter(F.isnull("reason")).drop("reason"), checked.filter(
        F.isnotnull("reason")
    )


def cells_delete(writes: DataFrame, valid_markers: DataFrame) -> DataFrame:
    """Apply ``valid_markers`` and return one write for each remaining version.

    Every covered version gets a tombstone, which overrides its writes. Version markers are used as
    tombstones directly; the others are joined on keys alone, so values are shuffled only once.
    """
    is_version_marker = F.col("kind") == "version"
    point_deletes = valid_markers.filter(is_version_marker).select(*VERSION_KEY)
    range_deletes = _find_covered_versions(
        writes.select(*VERSION_KEY), valid_markers.filter(~is_version_marker)
    )

    tombstones = point_deletes.union(range_deletes).withColumn("_deleted", F.lit(True))
    mutations = writes.unionByName(tombstones, allowMissingColumns=True)
    return (
        deduplicate_versions(mutations, ["_deleted", "seq"])
        .filter(F.isnull("_deleted"))
        .drop("_deleted")
    )


def _find_covered_versions(versions: DataFrame, markers: DataFrame) -> DataFrame:
    """Find the ``versions`` covered by row, family or cell ``markers``, possibly with duplicates.

    Markers are first reduced to the latest per scope, so a version matches at most three, however
    many target its row.
    """
    scope = {
        "_family": _scope_join_key("family"),
        "_qualifier": _scope_join_key("qualifier"),
    }
    join_keys = ["row_key", "kind", *scope]
    latest = (
        markers.withColumns(scope).groupBy(*join_keys).agg(F.max("ts").alias("horizon"))
    )
    cutoffs = materialize(latest)
    candidates = bitmap_prefilter(versions, cutoffs.rows, "row_key")
    if cutoffs.fits_broadcast:
        by_kind = candidates.withColumn("kind", F.explode(F.lit(_RANGE_KINDS)))
    else:
        # Larger batches let more false positives through the prefilter. Drop them before exploding
        # by kind, since every copy would be materialised and shuffled.
        by_kind = _find_delete_candidates(candidates, cutoffs.rows)
    matched = lookup_join(by_kind.withColumns(scope), cutoffs, join_keys)
    return matched.filter("ts <= horizon").select(*VERSION_KEY)


def _find_delete_candidates(versions: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Pair each version with every marker ``kind`` in its row with a cutoff at or after its ``ts``."""

    def max_cutoff(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("horizon"))).alias(
            f"{kind}_reach"
        )

    def kind_if_within_cutoff(kind: str) -> Column:
        return F.when(F.col("ts") <= F.col(f"{kind}_reach"), kind)

    row_cutoffs = cutoffs.groupBy("row_key").agg(*map(max_cutoff, _RANGE_KINDS))
    matched = lookup_join(versions, row_cutoffs, ["row_key"])
    # Versions covered by a row marker need no family or cell lookup.
    narrower_kinds = F.array(
        kind_if_within_cutoff("family"), kind_if_within_cutoff("cell")
    )
    kinds = F.when(F.col("ts") <= F.col("row_reach"), F.array(F.lit("row"))).otherwise(
        narrower_kinds
    )
    return matched.select(*VERSION_KEY, F.explode(kinds).alias("kind")).filter(
        F.isnotnull("kind")
    )


def _scope_join_key(field: str) -> Column:
    """Return ``field`` as a join key, or an empty string where the ``kind`` does not require it."""
    kinds = [
        kind for kind, required in REQUIRED_FIELDS_BY_KIND.items() if field in required
    ]
    return F.when(F.col("kind").isin(kinds), F.col(field)).otherwise("")
