"""Tests for graph and market basket operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from linemill.operators import baskets, graphs
from linemill.plans.orders.queries import product_pagerank
from linemill.plans.orders.sql import ORDERS
from linemill.plans.searches.queries import query_click_components
from linemill.plans.searches.sql import PARSE_SEARCHES
from tests.event_log import EventLog
from tests.support import assert_same_rows, make_df, run_sql, collect_tuples


def reference_components(edges: list[tuple]) -> set[frozenset]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = set()
    while neighbours:
        visited = set()
        frontier = {next(iter(neighbours))}
        while frontier:
            visited |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - visited
        components.add(frozenset(visited))
    return components


def reference_pagerank(nodes: set, weights: Counter, iterations: int) -> dict:
    out_weights = Counter()
    for (src, _), weight in weights.items():
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_connected_components_on_long_chain_hub_and_random_edges(spark, as_if_large):
    rng = random.Random(5)
    chain = [f"c{i}" for i in rng.sample(range(3000), 3000)]
    edges = [
        *pairwise(chain),
        *(("", f"spoke{i}") for i in range(2000)),
        ("self", "self"),
    ]
    edges += [
        (f"r{rng.randrange(900)}", f"r{rng.randrange(900)}") for _ in range(500)
    ] * 2
    labels_df = graphs.connected_components(
        make_df(spark, edges, "src string, dst string")
    )
    members = defaultdict(list)
    for node, label in collect_tuples(labels_df):
        members[label].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, reference_components(edges))
    )


def test_query_click_components(spark, data_dir):
    clicks = collect_tuples(
        run_sql(data_dir, f"SELECT query, url FROM ({PARSE_SEARCHES})")
    )
    expected = []
    for component in reference_components(
        [(query, (url,)) for query, url in clicks if query]
    ):
        queries = sorted(node for node in component if isinstance(node, str))
        expected += [(query, queries[0], len(queries)) for query in queries]
    assert_same_rows(query_click_components(spark, str(data_dir)), expected)


@pytest.mark.parametrize(
    "weights",
    [
        Counter(),
        Counter({("", "0"): 1, ("0", ""): 2, ("lone", "0"): 1}),
        Counter(
            {("", str(i)): 1 + i % 3 for i in range(300)}
            | {("7", ""): 1, ("7", "8"): 4}
        ),
    ],
    ids=["no edges", "no dead ends", "a hub"],
)
def test_pagerank(spark, as_if_large, weights):
    nodes = {"lone", *(node for edge in weights for node in edge)}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = graphs.pagerank(
        make_df(spark, [(node,) for node in nodes], "node string"),
        make_df(spark, edges, "src string, dst string, weight bigint"),
        iterations=6,
    )
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        reference_pagerank(nodes, weights, 6), rel=1e-10
    )


def test_product_pagerank(spark, data_dir):
    orders_sql = f"SELECT user_id, product_id FROM ({ORDERS}) ORDER BY user_id, order_time, line_id"
    orders = collect_tuples(run_sql(data_dir, orders_sql))
    transitions = Counter(
        (a, b)
        for (user, a), (next_user, b) in pairwise(orders)
        if user == next_user and a != b
    )
    expected = reference_pagerank({product for _, product in orders}, transitions, 20)
    scores_df = product_pagerank(spark, str(data_dir))
    assert dict(collect_tuples(scores_df)) == pytest.approx(expected, rel=1e-10)


@pytest.fixture
def contents():
    """Return item sets for many small baskets and three large, partially overlapping ones."""
    rng = random.Random(6)
    sizes = (rng.randrange(1, 7) for _ in range(400))
    small_baskets = [
        {int(rng.paretovariate(0.6)) % 400 for _ in range(size)} for size in sizes
    ]
    return [
        *small_baskets,
        set(range(300)),
        set(range(270, 400)),
        set(range(280, 600, 3)),
    ]


@pytest.fixture
def basket_rows(spark, contents):
    rows = [
        (basket_id or None, item)
        for basket_id, basket in enumerate(contents)
        for item in basket
    ]
    return make_df(spark, rows + rows[:50], "checkout int, product int")


def test_item_pairs_with_large_baskets(basket_rows, contents, as_if_large):
    item_counts = Counter(item for basket in contents for item in basket)
    pair_counts = Counter(
        pair for basket in contents for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n * len(contents) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    assert_same_rows(
        baskets.find_item_pairs(basket_rows, ["checkout"], "product"), expected
    )


def test_item_pairs_avoid_pair_explosion_on_large_basket(spark):
    # Generating all 5 billion pairs in this basket would be infeasible in a test.
    large_basket_df = spark.range(100_000).selectExpr("0L AS checkout", "id AS product")
    df = large_basket_df.union(
        make_df(spark, [(1, 5), (1, 6)], "checkout bigint, product bigint")
    )
    assert collect_tuples(baskets.find_item_pairs(df, ["checkout"], "product")) == [
        (5, 6, 2, 2, 2, 1.0)
    ]


def test_frequent_itemsets_with_large_baskets(basket_rows, contents):
    min_support, expected, itemsets = 5, [], [()]
    while itemsets:
        baskets_by_itemset = {
            items: [b for b in contents if b.issuperset(items)] for items in itemsets
        }
        counts = Counter(
            (*items, next_item)
            for items, matching_baskets in baskets_by_itemset.items()
            for basket in matching_baskets
            for next_item in basket
            if not items or next_item > items[-1]
        )
        itemsets = [items for items, n in counts.items() if n >= min_support]
        expected += [(list(items), counts[items]) for items in itemsets]
    assert max(len(items) for items, _ in expected) >= 3
    result_df = baskets.find_frequent_itemsets(
        basket_rows, ["checkout"], "product", min_baskets=3, one_in=100
    )
    assert_same_rows(result_df, expected)


def test_frequent_itemsets_avoid_pair_explosion_on_large_basket(spark):
    single_item_rows = [
        (2 * item + copy, item) for item in range(5_000) for copy in (0, 1)
    ]
    three_item_rows = [(basket, item) for basket in (-2, -3) for item in (7, 8, 9)]
    large_basket_rows = [(-1, item) for item in range(5_000)]
    df = make_df(
        spark,
        [*single_item_rows, *three_item_rows, *large_basket_rows],
        "b int, item int",
    )
    with EventLog(spark).recording() as metrics:
        actual = collect_tuples(
            baskets.find_frequent_itemsets(
                df, ["b"], "item", min_baskets=3, one_in=10**6
            )
        )
    singletons = [([item], 5 if item in (7, 8, 9) else 3) for item in range(5_000)]
    assert_same_rows(
        actual, [*singletons, ([7, 8], 3), ([7, 9], 3), ([8, 9], 3), ([7, 8, 9], 3)]
    )
    # Materializing every suffix of the large basket would take 50 MB.
    assert metrics.bytes_read < 20_000_000
