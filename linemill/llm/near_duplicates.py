"""Near-duplicate clustering: connected components of documents with similar shingles.

1. Each distinct text is a *node* with a ProbMinHash signature; exact duplicates add no extra work.
2. Nodes whose signatures match on an entire band share an LSH *bucket*.
3. Buckets are split into blocks of bounded size, each forming a unit of work called a *tile*.
   Signatures select a tile's candidates, and only their texts are fetched and compared exactly.
   A tile returns a spanning forest rather than all matching pairs.
4. This resolves every single-block bucket and connects large near-duplicate groups in linear time.
   If a larger bucket still spans several clusters, the nodes outside its largest cluster are
   compared with all of its blocks in additional tiles, so no candidate is ever dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.arrays import to_list_array, mark_run_starts
from linemill.llm.probminhash import Shingles
from linemill.llm.tables import save
from linemill.llm.words import WordBatch, chunks, make_text_udf
from linemill.operators.graphs import connected_components
from linemill.operators.skew import bitmap_prefilter
from linemill.scratch import MaterializedResult, materialize

# Each register is one byte, so a band fits in one 64-bit integer.
BAND_REGISTERS = 8

# A candidate is verified unless its estimate is this many standard errors below the threshold.
_SCREEN_STANDARD_ERRORS = 4.5
_ROUNDING_TOLERANCE = 1e-9

# A task processes this many edges in well under a second.
_MIN_EDGES_PER_TASK = 100_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** 8) ** bands``: by
    default 1 in 7,000 at 0.8, and 1 in 4 million at 0.85. A lower threshold needs more bands.
    ``block_size`` only affects how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    block_size: int = 128

    @property
    def registers(self) -> int:
        """The length of a signature."""
        return self.bands * BAND_REGISTERS

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching registers for two texts to be compared exactly."""
        variance = self.registers * self.threshold * (1 - self.threshold)
        return self.registers * self.threshold - _SCREEN_STANDARD_ERRORS * math.sqrt(
            variance
        )


def find_near_duplicate_clusters(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` (its cluster's lowest id) and ``class_size``.

    Every match is verified on the full texts. A text shorter than a shingle only matches texts with
    the same words, so null and empty texts form one cluster. Duplicate rows are all counted. A row
    with a null id is clustered by its text; a cluster with only null ids has a null ``class_id``.
    The threshold is inclusive. Other columns are ignored, and empty input returns no rows.
    """
    sketches, clusters = _cluster_documents(documents, similarity)
    members = sketches.join(clusters.drop("doc_id").hint("merge"), "digest")
    return members.select(
        "doc_id", F.col("leader.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row, with all columns, per ``find_near_duplicate_clusters`` cluster."""
    _, clusters = _cluster_documents(documents, similarity)
    leaders = clusters.filter("digest = leader.digest").select(
        _null_safe_join_key("digest").alias("identity")
    )
    join_key = _null_safe_join_key(_text_digest("text")).alias("identity")
    deduplicated = documents.select(
        join_key, F.struct("*").alias("row")
    ).dropDuplicates(["identity"])
    return deduplicated.join(leaders.hint("merge"), "identity", "left_semi").select(
        "row.*"
    )


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row sketches, and each digest's lowest id, ``leader`` and cluster size."""
    signature_udf = make_text_udf(
        partial(_compute_signatures, similarity), "array<bigint>"
    )
    columns = (
        "doc_id",
        _text_digest("text").alias("digest"),
        signature_udf("text").alias("signature"),
    )
    sketches = save(documents.select(*columns), "sketches")
    distinct_sketches = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("rows"),
        F.first("signature").alias("signature"),
    )
    nodes = save(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    labels = _cluster_nodes(documents, nodes, similarity)
    labelled = save(_join_labels(nodes.drop("signature"), labels), "labels")
    leader = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest"))
    cluster_size = F.sum("rows").alias("class_size")
    cluster_stats = labelled.groupBy("label").agg(leader.alias("leader"), cluster_size)
    return sketches, labelled.join(materialize(cluster_stats).for_join, "label")


def _cluster_nodes(
    documents: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> MaterializedResult:
    """Return the cluster ``label`` of each ``node`` that has a near duplicate."""
    members = _get_bucket_members(nodes)
    find_edges = partial(_find_edges_in_tiles, documents, nodes, similarity)

    block_id = _block_id(F.col("size"), similarity)
    tile_columns = {
        "tile": F.xxhash64("bucket", block_id),
        "label": F.col("node"),
        "probes": F.lit(True),
    }
    edges = find_edges(members.withColumns(tile_columns))
    labels = _label_components(edges.packed)

    large_bucket_members = materialize(
        _join_labels(members.filter(F.col("size") > similarity.block_size), labels)
    )
    if large_bucket_members.count:
        cross_cluster_edges = find_edges(
            _build_cross_cluster_tiles(large_bucket_members.packed, similarity)
        )
        if cross_cluster_edges.count:
            return _label_components(edges.packed.union(cross_cluster_edges.packed))
    return labels


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` and ``band`` whose ``bucket`` has a ``size`` of at least two."""
    bands = nodes.select("node", F.posexplode("signature").alias("band", "value"))
    bands = bands.select("node", "band", F.xxhash64("band", "value").alias("bucket"))
    sizes = bands.groupBy("bucket").agg(F.count("*").alias("size"))
    return save(
        bands.join(materialize(sizes.filter("size > 1")).for_join, "bucket"), "members"
    )


def _build_cross_cluster_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that compare nodes outside a bucket's largest cluster with the whole bucket.

    Each tile pairs a block of those nodes (``strays``, the probe side) with a block of the bucket.
    """
    cluster_sizes = members.groupBy("bucket", "label").count()
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max_by("label", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    unresolved = members.join(
        materialize(bucket_stats.filter("strays > 0")).for_join, "bucket"
    )
    both_sides = unresolved.withColumn("probes", F.explode(F.lit([False, True])))
    side_size = F.expr("if(probes, strays, size)")
    other_side_size = F.expr("if(probes, size, strays)")
    block_columns = {
        "own": _block_id(side_size, similarity),
        "other": F.explode(
            F.sequence(F.lit(0), _block_count(other_side_size, similarity) - 1)
        ),
    }
    tile_id = F.expr("xxhash64(bucket, if(probes, own, other), if(probes, other, own))")
    block_pairs = both_sides.filter("NOT probes OR label != largest").withColumns(
        block_columns
    )
    return block_pairs.withColumn("tile", tile_id)


def _find_edges_in_tiles(
    documents: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    tiles: DataFrame,
) -> MaterializedResult:
    """Return verified ``src``-``dst`` edges that span all matching pairs in the tiles."""
    signatures = nodes.select(
        "node", "signature", _null_safe_join_key("digest").alias("identity")
    )
    members = tiles.select("tile", "node", "band", "label", "probes")
    with_signatures = members.join(signatures.hint("merge"), "node")
    candidates = save(
        _map_tiles(
            with_signatures,
            partial(_screen_candidates, similarity),
            with_signatures.schema,
        ),
        "promising",
    )

    # Filter out most non-candidate documents before the shuffle.
    texts = documents.select(
        _null_safe_join_key(_text_digest("text")).alias("identity"), "text"
    )
    deduplicated = bitmap_prefilter(texts, candidates, "identity").dropDuplicates(
        ["identity"]
    )
    with_texts = candidates.join(deduplicated.hint("merge"), "identity").drop(
        "identity"
    )
    return materialize(
        _map_tiles(
            with_texts,
            partial(_verify_candidates, similarity),
            "src bigint, dst bigint",
        )
    )


def _label_components(edges: DataFrame) -> MaterializedResult:
    string_edges = edges.selectExpr("string(src) AS src", "string(dst) AS dst")
    components = connected_components(string_edges, _MIN_EDGES_PER_TASK)
    return materialize(
        components.selectExpr("bigint(node) AS node", "bigint(component) AS label")
    )


def _join_labels(df: DataFrame, labels: MaterializedResult) -> DataFrame:
    joined = df.join(labels.for_join, "node", "left")
    return joined.withColumn("label", F.coalesce("label", "node"))


def _block_count(size: Column, similarity: SimilarityConfig) -> Column:
    return F.ceil(size / similarity.block_size)


def _block_id(size: Column, similarity: SimilarityConfig) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), _block_count(size, similarity))


def _text_digest(text_col: str) -> Column:
    return F.substring(F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)), 1, 16)


def _null_safe_join_key(digest: Column | str) -> Column:
    """Build a join key from the document id and text digest, in which null ids compare equal."""
    return F.named_struct(F.lit("doc_id"), "doc_id", F.lit("digest"), digest)


def _map_tiles(members: DataFrame, func: Callable, schema) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, with probe rows sorted first in each tile."""
    partitioned = members.repartition("tile").sortWithinPartitions(
        "tile", F.desc("probes")
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            rows = pa.concat_batches([*buffered, batch])
            tile_ids = rows["tile"].to_numpy()
            last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
            yield from func(rows[:last_tile_start])
            buffered = [rows[last_tile_start:]]
        for rows in buffered:
            yield from func(rows)

    return partitioned.mapInArrow(process_partition, schema)


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> pa.ListArray:
    shingles = Shingles.of(WordBatch.of(texts), similarity.shingle_words)
    bands = shingles.signatures(similarity.registers).view(np.int64).ravel()
    return to_list_array(bands, np.arange(len(texts) + 1) * similarity.bands)


def _generate_candidate_pairs(
    similarity: SimilarityConfig, members: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of candidate pairs, by increasing row distance within each tile.

    Each pair is assigned to its first matching band, so other bands do not check it again.
    """
    tile_ids, band_ids, labels = (
        members[name].to_numpy() for name in ("tile", "band", "label")
    )
    bands = members["signature"].flatten().to_numpy().reshape(-1, similarity.bands)
    tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
    probe_rows = np.flatnonzero(members["probes"].to_numpy(zero_copy_only=False))
    distance = 1
    while len(probe_rows := probe_rows[probe_rows + distance < tile_ends[probe_rows]]):
        left_rows = probe_rows[labels[probe_rows] != labels[probe_rows + distance]]
        differences = bands[left_rows] ^ bands[left_rows + distance]
        is_first_match = (differences == 0).argmax(axis=1) == band_ids[left_rows]
        agreement = (differences[is_first_match].view(np.uint8) == 0).sum(
            axis=1, dtype=np.int16
        )
        left_rows = left_rows[is_first_match][agreement >= similarity.least_agreement]
        yield left_rows, left_rows + distance
        distance += 1


def _screen_candidates(
    similarity: SimilarityConfig, members: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Keep the members that appear in at least one candidate pair."""
    is_candidate = np.zeros(len(members), bool)
    for left_rows, right_rows in _generate_candidate_pairs(similarity, members):
        is_candidate[left_rows] = is_candidate[right_rows] = True
    yield members.filter(is_candidate)


def _verify_candidates(
    similarity: SimilarityConfig, members: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the verified edges in a batch of tiles, processing about one text chunk at a time."""
    tile_ids = members["tile"].to_numpy()
    split_points = {
        np.searchsorted(tile_ids, tile_ids[chunk.start])
        for chunk in chunks(members["text"])
    }
    for start, stop in pairwise(sorted({*split_points, len(members)})):
        edges = np.array(
            list(_find_spanning_edges(similarity, members[start:stop])), np.int64
        )
        endpoints = members["node"].to_numpy()[start + edges.reshape(-1, 2).T]
        yield pa.record_batch({"src": endpoints[0], "dst": endpoints[1]})


def _find_spanning_edges(
    similarity: SimilarityConfig, members: pa.RecordBatch
) -> Iterator[tuple[int, int]]:
    """Yield pairs of similar rows, skipping candidates already connected by earlier edges."""
    shingles = Shingles.of(WordBatch.of(members["text"]), similarity.shingle_words)
    tile_offsets = [
        *np.flatnonzero(mark_run_starts(members["tile"].to_numpy())),
        len(members),
    ]
    shared_mass = np.concatenate(
        [shingles.shared_mass(slice(*bounds)) for bounds in pairwise(tile_offsets)]
    )
    labels = members["label"].to_numpy().copy()
    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    for left_rows, right_rows in _generate_candidate_pairs(similarity, members):
        a = shared_mass[left_rows]
        b = shared_mass[right_rows]
        needs_check = (labels[left_rows] != labels[right_rows]) & (
            a * b >= threshold * (a + b - a * b)
        )
        for left, right in zip(
            left_rows[needs_check].tolist(), right_rows[needs_check].tolist()
        ):
            if (
                labels[left] != labels[right]
                and shingles.similarity(left, right) >= threshold
            ):
                labels[labels == labels[right]] = labels[left]
                yield left, right
