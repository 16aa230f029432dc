"""Market basket analysis. A basket is the set of items whose rows share a grouping key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.skew import SaltedRows, lookup_join
from linemill.scratch import MaterializedResult, materialize

# Baskets up to this size are always treated as narrow.
NARROW_BASKET_LIMIT = 32

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_item_pairs(
    df: DataFrame, basket_cols: Sequence[str], item_col: str, min_baskets: int = 2
) -> DataFrame:
    """Find every pair ``item_a < item_b`` in at least ``min_baskets`` baskets, with counts and lift.

    Only narrow baskets are exploded into pairs. A wide basket would generate a huge number of pairs
    that occur nowhere else, so wide baskets use an inverted index, which is also exact: each item
    lists the wide baskets that contain it, and a pair's lists are intersected.
    """
    if min_baskets < 2:
        raise ValueError("min_baskets must be at least 2")
    items = _materialize_basket_items(df, basket_cols, item_col)
    sizes = _compute_basket_sizes(items)
    pair_counts = _count_pairs(items, sizes, min_baskets)

    item_counts = (
        items.rows.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    pairs = _join_item_attribute(pair_counts, item_counts, "n", "inner")
    lift = (
        F.col("n_both")
        * float(sizes.count)
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return pairs.select(*_PAIR_COLUMNS, "n_both", "n_a", "n_b", lift.alias("lift"))


def find_frequent_itemsets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_baskets: int,
    one_in: int,
) -> DataFrame:
    """Find frequent itemsets of any size, as ``items`` with the support count ``n_baskets``.

    An itemset is frequent if it is in at least ``min_baskets`` and ``1 / one_in`` of all baskets.
    Frequent pairs are found as in ``find_item_pairs``. Only frequent itemsets are then extended,
    one item at a time, and only by items that form a frequent pair with their first item. The cost
    of a wide basket therefore scales with the frequent pairs, not with the square of its size.
    """
    items = _materialize_basket_items(df, basket_cols, item_col)
    n_baskets = items.rows.select("basket").distinct().count()
    min_support = max(min_baskets, -(-n_baskets // one_in))
    is_frequent = F.col("n_baskets") >= min_support

    frequent_items = materialize(
        items.rows.groupBy("item")
        .agg(F.count("*").alias("n_baskets"))
        .filter(is_frequent)
    )
    levels = [frequent_items.rows.select(F.array("item").alias("items"), "n_baskets")]
    items = materialize(lookup_join(items, frequent_items, ["item"], "left_semi"))
    # Each prefix is a frequent itemset within a basket, with the later items that could extend it.
    prefixes = _build_singleton_itemsets(
        items,
        materialize(_count_pairs(items, _compute_basket_sizes(items), min_support)),
    )
    while True:
        prefixes = materialize(prefixes.filter(F.size("rest") > 0))
        candidates = _extend_itemsets(prefixes.rows)
        next_level = materialize(
            candidates.groupBy("items")
            .agg(F.sum("copies").alias("n_baskets"))
            .filter(is_frequent)
        )
        if not next_level.count:
            return reduce(DataFrame.union, levels).withColumn(
                "items", F.sort_array("items")
            )
        levels.append(next_level.rows)
        prefixes = lookup_join(candidates, next_level, ["items"], "left_semi")


def _build_singleton_itemsets(
    items: MaterializedResult, pairs: MaterializedResult
) -> DataFrame:
    """Build 1-itemsets with their candidate extensions ``rest`` and basket count ``copies``.

    Each pair is assigned to its lower-degree item. No item then keeps more neighbours than the
    square root of twice the number of pairs, and one that pairs with every item keeps very few.
    """
    degrees = (
        pairs.rows.select(F.explode(F.array(*_PAIR_COLUMNS)).alias("item"))
        .groupBy("item")
        .count()
    )
    with_degrees = _join_item_attribute(pairs.rows, degrees, "degree", "inner")
    oriented_pairs = with_degrees.selectExpr(
        "if(degree_a <= degree_b, item_a, item_b) AS item",
        "if(degree_a <= degree_b, item_b, item_a) AS partner",
    )
    basket_items = items.rows.select("basket", F.col("item").alias("partner")).hint(
        "merge"
    )
    cooccurrences = lookup_join(items, oriented_pairs, ["item"]).join(
        basket_items, ["basket", "partner"], "left_semi"
    )
    extensions = F.sort_array(F.collect_list("partner")).alias("rest")
    per_basket = cooccurrences.groupBy("basket", "item").agg(extensions)
    return per_basket.groupBy(F.array("item").alias("items"), "rest").agg(
        F.count("*").alias("copies")
    )


def _compute_basket_sizes(items: MaterializedResult) -> MaterializedResult:
    return materialize(items.rows.groupBy("basket").count(), widest=F.max("count"))


def _count_pairs(
    items: MaterializedResult, sizes: MaterializedResult, min_support: int
) -> DataFrame:
    """Count item pairs, keeping those whose ``n_both`` is at least ``min_support``."""
    wide_baskets = _find_wide_baskets(sizes) if min_support > 1 else None
    pair_counts = (
        _count_narrow_pairs(items.rows)
        if wide_baskets is None
        else _count_mixed_pairs(items, wide_baskets)
    )
    return pair_counts.filter(F.col("n_both") >= min_support)


def _materialize_basket_items(
    df: DataFrame, basket_cols: Sequence[str], item_col: str
) -> MaterializedResult:
    items = df.select(*basket_cols, item_col).filter(F.isnotnull(item_col)).distinct()
    return materialize(
        items.select(
            F.struct(*basket_cols).alias("basket"), F.col(item_col).alias("item")
        )
    )


def _collect_basket_items(items: DataFrame) -> DataFrame:
    """Collect the sorted ``items`` of each multi-item basket. Every basket must fit in one row."""
    # Collecting sorts rows by the grouping key, which is much faster with a leading numeric hash.
    baskets = items.groupBy(F.xxhash64("basket"), "basket")
    item_lists = baskets.agg(F.sort_array(F.collect_list("item")).alias("items"))
    return item_lists.select("items").filter(F.size("items") > 1)


def _slice_after(array_col: str, index_col: str) -> Column:
    return F.slice(array_col, F.col(index_col) + 2, F.size(array_col))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by each item in its ``rest``, producing one row per extension."""
    return itemsets.select("*", F.posexplode("rest").alias("index", "added")).select(
        F.array_append("items", F.col("added")).alias("items"),
        _slice_after("rest", "index").alias("rest"),
        "copies",
    )


def _explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode a sorted array into pairs. Its length must be within the narrow limit."""
    exploded = df.select("*", F.posexplode(array_col).alias("_index", first_col))
    return exploded.withColumn(
        second_col, F.explode(_slice_after(array_col, "_index"))
    ).drop("_index")


def _find_wide_baskets(sizes: MaterializedResult) -> MaterializedResult | None:
    """Assign a ``wide_id`` to each basket above the narrow limit, or return None if there are none.

    The limit is doubled until no more baskets exceed it than the limit itself. That keeps both
    kinds of list short: the items of a narrow basket and the wide baskets of an item.
    """
    limit = NARROW_BASKET_LIMIT
    while (sizes.measures["widest"] or 0) > limit:
        wide_baskets = sizes.rows.filter(F.col("count") > limit)
        if wide_baskets.count() <= limit:
            wide_id = F.monotonically_increasing_id().alias("wide_id")
            return materialize(wide_baskets.select("basket", wide_id))
        limit *= 2
    return None


def _count_narrow_pairs(items: DataFrame) -> DataFrame:
    """Count the baskets containing each pair as ``n_both``, assuming all baskets are narrow."""
    pairs = _explode_pairs(_collect_basket_items(items), "items", *_PAIR_COLUMNS)
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("n_both"))


def _count_mixed_pairs(
    items: MaterializedResult, wide_baskets: MaterializedResult
) -> DataFrame:
    """Compute each pair's ``n_both``, omitting pairs whose only occurrence is in a wide basket."""
    tagged = lookup_join(items, wide_baskets, ["basket"], "left")
    wide_by_item = tagged.filter(F.isnotnull("wide_id")).groupBy("item")
    inverted_index = materialize(
        wide_by_item.agg(F.sort_array(F.collect_list("wide_id")).alias("wide"))
    )
    candidates = (
        _explode_pairs(
            _collect_basket_items(tagged.filter(F.isnull("wide_id"))),
            "items",
            *_PAIR_COLUMNS,
        )
        .select(*_PAIR_COLUMNS, F.lit(1).alias("n"))
        .union(_find_repeated_wide_pairs(inverted_index.rows).withColumn("n", F.lit(0)))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("n").alias("n_narrow"))
    )
    n_wide = F.zeroifnull(F.array_size(F.array_intersect("wide_a", "wide_b")))
    with_wide_ids = _join_item_attribute(candidates, inverted_index, "wide", "left")
    return with_wide_ids.select(
        *_PAIR_COLUMNS, (F.col("n_narrow") + n_wide).alias("n_both")
    )


def _find_repeated_wide_pairs(inverted_index: DataFrame) -> DataFrame:
    """Self-join items on pairs of wide baskets, so no item pair that occurs once is generated."""
    basket_pairs = _explode_pairs(inverted_index, "wide", "one", "other").select(
        "one", "other", "item"
    )
    salted = SaltedRows(basket_pairs.toDF("one", "other", "item_a"), ["one", "other"])
    joined = salted.join(basket_pairs.toDF("one", "other", "item_b"))
    return joined.filter("item_a < item_b").select(*_PAIR_COLUMNS)


def _join_item_attribute(
    pairs: DataFrame, attributes: DataFrame | MaterializedResult, prefix: str, how: str
) -> DataFrame:
    """Join a per-item attribute onto each pair as ``<prefix>_a`` and ``<prefix>_b``."""
    lookup = materialize(attributes)
    for side in "ab":
        item_col = f"item_{side}"
        pairs = lookup_join(
            pairs, lookup.renamed(item_col, f"{prefix}_{side}"), [item_col], how
        )
    return pairs
