"""Graph algorithms over a table of edges from ``src`` to ``dst``."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.operators.skew import (
    SLICES_PER_TASK,
    SaltedRows,
    lookup_join,
    max_rows_per_slice,
)
from linemill.scratch import MaterializedResult, cached, materialize
from linemill.session import enable_pickle_by_value

# Each task processes this many Arrow batches of edges at a time to bound its memory use.
_BATCHES_PER_CHUNK = 100

_ITERATIONS_PER_CHECKPOINT = 5

# The id of PageRank's virtual node. Real node ids start at 0.
_DANGLING_NODE_ID = -1


def connected_components(edges: DataFrame, min_edges_per_task: int = 1) -> DataFrame:
    """Label each ``node`` that has an edge with its connected ``component``. Node ids are strings.

    The graph is contracted until no edges remain. Each task finds the local components of its edge
    partition; each local component becomes one node, and those that share a node are joined by an
    edge. A high-degree node is spread over many tasks and emitted only once by each. Each round
    shrinks the graph by a large factor, so long chains need only a few extra rounds. Raising
    ``min_edges_per_task`` trades parallelism for fewer rounds.
    """
    node_window = Window.partitionBy("node").orderBy("root_priority", "root")
    leader = F.first("root").over(node_window)
    row_number = F.row_number().over(node_window)

    remaining = materialize(edges.select("src", "dst").dropna().distinct())
    contractions = []
    while remaining.count or not contractions:
        local_components = _find_local_components(
            remaining, min_edges_per_task, seed=len(contractions)
        )
        memberships = materialize(
            local_components.withColumns({"leader": leader, "nth": row_number})
        )
        contractions.append(
            memberships.packed.filter("nth = 1").select("node", "leader")
        )
        overlaps = memberships.packed.filter("root != leader").select("leader", "root")
        remaining = materialize(overlaps.toDF("src", "dst").distinct())

    labels = contractions.pop()
    for leaders in reversed(contractions):
        joined = lookup_join(
            leaders, labels.toDF("leader", "later"), ["leader"], "left"
        )
        labels = joined.select("node", F.coalesce("later", "leader"))
    return labels.toDF("node", "component")


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank ``score`` of each distinct ``node`` after exactly ``iterations`` steps.

    A node distributes its score over its outgoing edges in proportion to ``weight``; a dangling
    node distributes it uniformly to all nodes. Scores start equal and sum to 1. Edges should be
    deduplicated beforehand.

    The uniformly distributed mass is held by a virtual node whose edges are the average of all
    nodes' edges. Each iteration is then a join and a sum, with no global total to collect.
    """
    weighted_edges = materialize(edges)
    out_weights = weighted_edges.rows.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("total")
    )
    distinct_nodes = nodes.select("node").distinct().join(out_weights, "node", "left")
    indexed_nodes = materialize(
        distinct_nodes.withColumn("id", F.monotonically_increasing_id())
    )
    if not indexed_nodes.count:
        return indexed_nodes.rows.select("node", F.lit(0.0).alias("score"))

    links = _build_transition_edges(indexed_nodes, weighted_edges)
    initial_scores = nodes.sparkSession.range(
        _DANGLING_NODE_ID, _DANGLING_NODE_ID + 1
    ).withColumn("score", F.lit(1.0))
    propagate = partial(_propagate_scores, initial_scores, iterations, damping)
    # There is one score per node, so the scores can be broadcast if the node table can. In-degrees
    # are then too low to cause skew, and links partitioned by dst aggregate without a shuffle.
    if indexed_nodes.fits_broadcast:
        with cached(links.repartition(weighted_edges.tasks, "dst")) as links_by_dst:
            final_scores = propagate(
                lambda scores: links_by_dst.join(F.broadcast(scores), "id")
            )
    else:
        with SaltedRows(links, ["id"]).pinned() as links_by_src:
            final_scores = propagate(links_by_src.join)

    score = F.zeroifnull("score") + final_scores.measures["pool"] / indexed_nodes.count
    return indexed_nodes.rows.join(final_scores.rows, "id", "left").select(
        "node", score.alias("score")
    )


def _build_transition_edges(
    nodes: MaterializedResult, edges: MaterializedResult
) -> DataFrame:
    """Return transition probabilities (``share``) from ``id`` to ``dst``, virtual node included."""
    with_src_id = lookup_join(edges, nodes.renamed("src", "total", "id"), ["src"])
    normalized = with_src_id.select(
        "id", F.col("dst").alias("node"), F.expr("weight / total AS share")
    )
    with_dst_id = lookup_join(
        normalized, nodes.renamed("node", "total", "dst"), ["node"]
    )
    dangling_edges = nodes.rows.filter(F.isnull("total")).select(
        "id", F.lit(_DANGLING_NODE_ID), F.lit(1.0)
    )
    # A zero-weight self-loop keeps the virtual node as a destination even with no dangling nodes.
    self_loop = nodes.rows.sparkSession.sql(
        f"SELECT {_DANGLING_NODE_ID}, {_DANGLING_NODE_ID}, 0D"
    )
    transitions = (
        with_dst_id.select("id", "dst", "share").union(dangling_edges).union(self_loop)
    )
    mean_transitions = transitions.groupBy("dst").agg(F.sum("share") / nodes.count)
    return transitions.union(mean_transitions.select(F.lit(_DANGLING_NODE_ID), "*"))


def _propagate_scores(
    scores: DataFrame,
    iterations: int,
    damping: float,
    join_links: Callable[[DataFrame], DataFrame],
) -> MaterializedResult:
    """Run power iteration and return the scores, with the virtual node's as measure ``pool``."""
    is_virtual_node = F.col("id") == _DANGLING_NODE_ID
    incoming_score = F.sum(F.col("score") * F.col("share")).alias("received")
    score = damping * F.col("received") + F.when(
        is_virtual_node, 1 - damping
    ).otherwise(0.0)
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores).rows
        contributions = (
            join_links(scores).groupBy(F.col("dst").alias("id")).agg(incoming_score)
        )
        scores = contributions.select("id", score.alias("score"))
    return materialize(scores, pool=F.sum(F.when(is_virtual_node, F.col("score"))))


def _find_local_components(
    edges: MaterializedResult, min_edges_per_task: int, seed: int
) -> DataFrame:
    """Return each local component's nodes with its root, the node with the lowest hash priority.

    All tasks use the same priorities, so overlapping components tend to choose the same root.
    """
    enable_pickle_by_value()
    n_partitions = math.ceil(
        edges.count
        / max(SLICES_PER_TASK * max_rows_per_slice(edges), min_edges_per_task)
    )
    edges_df = edges.packed
    partitioned = (
        edges_df.repartitionByRange(n_partitions, "src", "dst")
        if n_partitions > 1
        else edges_df.coalesce(1)
    )
    sorted_edges = partitioned.sortWithinPartitions("src")
    priorities = (
        F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_priority")
        for endpoint in ("src", "dst")
    )
    return sorted_edges.select("src", "dst", *priorities).mapInArrow(
        _find_chunk_components, "node string, root string, root_priority bigint"
    )


def _find_chunk_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``_find_local_components`` rows for a partition, one chunk of edges at a time."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["src"].chunks + edges["dst"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), np.int64)
        priority[codes] = np.concatenate([edges["src_priority"], edges["dst_priority"]])

        # Assign node ids in priority order so the smallest id in each component is its root.
        order = np.argsort(priority, kind="stable")
        node_ids = np.argsort(order)[codes]
        roots = order[_label_components(*np.split(node_ids, 2), len(order))]
        yield pa.record_batch(
            [
                endpoints.dictionary.take(order),
                endpoints.dictionary.take(roots),
                pa.array(priority[roots]),
            ],
            names=["node", "root", "root_priority"],
        )


def _label_components(
    src_ids: np.ndarray, dst_ids: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    labels = np.arange(n_nodes)
    while not np.array_equal(
        src_labels := labels[src_ids], dst_labels := labels[dst_ids]
    ):
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
