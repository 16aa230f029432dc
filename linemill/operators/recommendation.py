"""Top-N unrated items per user from a ``RatingModel``, without scoring every user-item pair.

Items with similar biases and factors are grouped into blocks, which form a tree. Each block stores
the range of each coordinate, giving an upper bound on any user's score for its items. A
branch-and-bound search traverses the tree level by level for all users at once. It scores one
representative item per visited block and expands only blocks whose upper bound is at least the
user's current n-th best score. The result is exact.

Users with similar factors are colocated in a shard, and the blocks they expand are replicated to
it. User-block pairs never leave the shard's task: each user stores only a score threshold, and the
candidate blocks are recomputed from the root. Shuffled and materialized data therefore scales with
the number of users and blocks, not the number of pairs.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.colocation import ShardLayout, choose_join_hint, shards_for
from linemill.operators.factorization import RatingModel
from linemill.operators.ordering import Descending
from linemill.operators.ranking import top_n_per_group
from linemill.operators.skew import lookup_join, max_rows_per_slice
from linemill.scratch import MaterializedResult, materialize

# Number of binary coordinate splits per tree level.
_BITS_PER_LEVEL = 3
_MAX_LEVELS = 20

_USERS_PER_SHARD = 25_000

_ROUNDING_TOLERANCE = 1e-9
_SEARCH_KEYS = ["shard", "user", "part"]
_SCORE_DESC_ORDER = [Descending("score"), "item"]

_log = logging.getLogger(__name__)


def recommend(model: RatingModel, ratings_df: DataFrame, n: int = 10) -> DataFrame:
    """Return each user's top ``n`` items not in ``ratings_df``, with ``place`` and ``predicted``.

    Logs the number of distinct user-block pairs scored.
    """
    blocks_df, depth = _build_item_tree(model)
    users = materialize(model.users)
    ratings = materialize(ratings_df.select("user", "item"))
    with shards_for(ratings, least=math.ceil(users.count / _USERS_PER_SHARD)) as shards:
        searches_df, rated_df = _build_user_searches(model, users, ratings, shards)
        blocks_by_level, n_scored = [], 0
        for level in range(1, depth + 1):
            sharded_df = shards.place(searches_df)
            frontier_df = _expand_candidate_blocks(model, sharded_df, blocks_by_level)
            level_df = _flatten_factors(
                model,
                blocks_df.filter(f"level = {level}"),
                "item_factors",
                "low",
                "high",
            )
            children_df, n_pairs = _fetch_candidate_blocks(
                frontier_df, level_df, shards
            )
            blocks_by_level.append(children_df)
            n_scored += n_pairs

            scored_df = frontier_df.join(children_df, ["shard", "parent"]).withColumn(
                "score", _score_expr(model)
            )
            candidates_df = scored_df.filter(
                F.expr("score >= to_beat") & (_item_part_expr(model) == F.col("part"))
            )
            unrated_df = candidates_df.select(
                *_SEARCH_KEYS, "user_bias", "item", "score"
            ).join(rated_df.hint("merge"), ["shard", "user", "item"], "left_anti")
            top_items = top_n_per_group(unrated_df, _SEARCH_KEYS, _SCORE_DESC_ORDER, n)
            if level < depth:
                # A block's representative also represents one child, so the top items are revisited.
                thresholds_df = top_items.filter(F.col("place") == n).selectExpr(
                    *_SEARCH_KEYS, "score AS to_beat"
                )
                updated_df = sharded_df.drop("to_beat").join(
                    thresholds_df.hint("merge"), _SEARCH_KEYS, "left"
                )
                searches_df = materialize(
                    updated_df.fillna({"to_beat": -math.inf})
                ).rows
        top_items = materialize(
            top_n_per_group(
                top_items.drop("shard", "part"), ["user"], _SCORE_DESC_ORDER, n
            )
        )
    _log.info("%d pairs were scored", n_scored)
    predicted = model.rating(F.col("score")).alias("predicted")
    return top_items.rows.select("user", "place", "item", predicted)


def _build_user_searches(
    model: RatingModel,
    users: MaterializedResult,
    ratings: MaterializedResult,
    shards: ShardLayout,
) -> tuple[DataFrame, DataFrame]:
    """Return each user's search state with its ``shard``, and ratings pinned to the same shards.

    A user with too many ratings for one task gets one search per item hash bucket (``part``).
    """
    n_parts = (
        F.ceil(F.count("*") / max_rows_per_slice(ratings)).cast("int").alias("parts")
    )
    user_parts_df = users.rows.join(
        ratings.rows.groupBy("user").agg(n_parts).hint("merge"), "user", "left"
    )
    locality_key, _ = _encode_tree_paths(
        users.rows, [F.get("user_factors", i) for i in range(model.rank)]
    )
    partitioned_df = user_parts_df.withColumn("taste", locality_key).repartitionByRange(
        shards.count, "taste", "user"
    )
    base_shards_df = materialize(
        partitioned_df.fillna({"parts": 1}).withColumn("home", F.spark_partition_id())
    ).rows

    shard = F.expr(f"int((home + part) % {shards.count})").alias("shard")
    searches_df = base_shards_df.withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    ).select(shard, "user", "part", "parts", "user_bias", "user_factors")
    searches_df = _flatten_factors(model, searches_df, "user_factors")
    rated_df = lookup_join(
        ratings, base_shards_df.select("user", "home", "parts"), ["user"]
    )
    rated_df = rated_df.withColumn("part", _item_part_expr(model)).select(
        shard, "user", "item"
    )
    return searches_df.withColumn("to_beat", F.lit(-math.inf)), shards.pin(
        rated_df, "user", "item"
    )


def _flatten_factors(model: RatingModel, df: DataFrame, *array_cols: str) -> DataFrame:
    """Flatten factor arrays into one column per element for faster access."""
    factor_cols = {
        f"{name}_{i}": F.get(name, i) for name in array_cols for i in range(model.rank)
    }
    return df.withColumns(factor_cols).drop(*array_cols)


def _score_expr(model: RatingModel) -> Column:
    """Return the equivalent of ``RatingModel.score`` for flattened factor columns."""
    dot_product = sum(
        F.expr(f"user_factors_{i} * item_factors_{i}") for i in range(model.rank)
    )
    return F.zeroifnull("item_bias") + F.zeroifnull(dot_product)


def _item_part_expr(model: RatingModel) -> Column:
    """Hash ``item`` into one of the user's ``parts`` buckets."""
    # Cast first, because equal numbers of different types hash differently.
    item = F.col("item").try_cast(model.items.schema["item"].dataType)
    return F.pmod(F.hash(item), F.col("parts"))


def _expand_candidate_blocks(
    model: RatingModel, searches_df: DataFrame, blocks_by_level: list[DataFrame]
) -> DataFrame:
    """Pair each search with its unpruned blocks at the deepest given level, as ``parent``."""
    upper_bound_terms = (
        f"greatest(user_factors_{i} * low_{i}, user_factors_{i} * high_{i})"
        for i in range(model.rank)
    )
    meets_threshold = f"item_bias + {' + '.join(upper_bound_terms)} + {_ROUNDING_TOLERANCE} >= to_beat"
    frontier_df = searches_df.withColumn("parent", F.lit(0).cast("long"))
    for blocks_df in blocks_by_level:
        joined_df = frontier_df.join(blocks_df, ["shard", "parent"])
        frontier_df = joined_df.filter(meets_threshold).selectExpr(
            *searches_df.columns, "block AS parent"
        )
    return frontier_df


def _fetch_candidate_blocks(
    frontier_df: DataFrame, blocks_df: DataFrame, shards: ShardLayout
) -> tuple[DataFrame, int]:
    """Return the blocks visited by each shard, pinned to that shard, and the total visit count."""
    visits_df = frontier_df.groupBy("shard", "parent").agg(F.count("*").alias("visits"))
    replicas = materialize(
        lookup_join(blocks_df, visits_df, ["parent"]), pairs=F.sum("visits")
    )
    pinned_df = shards.pin(replicas.rows.drop("level", "visits"))
    max_shard_rows = (
        pinned_df.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    )
    join_hint = choose_join_hint(
        replicas.n_bytes * max_shard_rows / max(replicas.count, 1)
    )
    return pinned_df.hint(join_hint), replicas.measures["pairs"] or 0


def _build_item_tree(model: RatingModel) -> tuple[DataFrame, int]:
    """Return all blocks of the item tree and its depth. Each leaf block is a single item.

    Each ``block`` has a ``level``, a ``parent``, ``low`` and ``high`` factor bounds, and the
    columns of its representative item, which is the one with the highest bias.
    """
    factors = [F.get("item_factors", i) for i in range(model.rank)]
    path, n_levels = _encode_tree_paths(model.items, [F.col("item_bias"), *factors])
    level = F.explode(F.sequence(F.lit(1), F.lit(n_levels + 1))).alias("level")
    item_levels_df = model.items.select("*", path.alias("path"), level).selectExpr(
        "*",
        f"shiftright(path, {_BITS_PER_LEVEL} * ({n_levels} + 1 - level)) AS parent",
        f"shiftright(path, {_BITS_PER_LEVEL} * greatest({n_levels} - level, 0)) AS block",
        f"if(level > {n_levels}, item, NULL) AS single",
    )
    blocks_df = item_levels_df.groupBy("level", "parent", "block", "single").agg(
        F.array(*map(F.min, factors)).alias("low"),
        F.array(*map(F.max, factors)).alias("high"),
        F.max(F.struct("item_bias", "item", "item_factors")).alias("own"),
    )
    return (
        materialize(blocks_df.select("*", "own.*").drop("own", "single")).rows,
        n_levels + 1,
    )


def _encode_tree_paths(df: DataFrame, coordinates: list[Column]) -> tuple[Column, int]:
    """Return each row's bit-encoded tree path and the number of levels it covers.

    Each bit splits the coordinate with the largest remaining spread near its median in the block.
    """
    row_count, *moments = df.agg(
        F.count("*"),
        *(F.struct(F.avg(coord), F.stddev_pop(coord)) for coord in coordinates),
    ).first()
    n_levels = min(
        max(math.ceil(row_count.bit_length() / _BITS_PER_LEVEL), 1), _MAX_LEVELS
    )
    means, stddevs = ([value or 0.0 for value in values] for values in zip(*moments))
    path = F.lit(0).cast("long")
    split_counts = [0] * len(coordinates)
    for _ in range(n_levels * _BITS_PER_LEVEL):
        split_dim = max(
            range(len(coordinates)), key=lambda i: stddevs[i] / 2 ** split_counts[i]
        )
        split_counts[split_dim] += 1
        z_score = (coordinates[split_dim] - means[split_dim]) / (
            stddevs[split_dim] or 1
        )
        # Approximate the standard normal CDF.
        cdf = (1 + F.tanh(0.85 * z_score)) / 2
        path = (
            path * 2
            + F.floor(cdf * 2 ** split_counts[split_dim] * (1 - _ROUNDING_TOLERANCE))
            % 2
        )
    return path, n_levels
