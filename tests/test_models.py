"""Tests for trained models against held-out data and brute-force reference results."""

import math
import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from linemill.operators.colocation import shards_for
from linemill.operators.factorization import RatingModel
from linemill.operators.recommendation import recommend
from linemill.plans.orders import behaviour
from linemill.plans.orders.queries import buyer_segments
from linemill.plans.orders.sql import ORDERS
from linemill.plans.ratings import queries, tastes
from linemill.plans.ratings.sql import RATINGS_UPSERT
from linemill.scratch import materialize
from linemill.session import session_settings
from tests.event_log import EventLog
from tests.support import assert_same_rows, make_df, run_sql, collect_tuples

SPLIT_RATINGS = f"""
SELECT uid, movie, rate,
       row_number() OVER (PARTITION BY uid ORDER BY time_stamp DESC, line_id DESC)
           <= count(*) OVER (PARTITION BY uid) // 5 AS held_out
FROM ({RATINGS_UPSERT})
"""

BUYERS = f"""
SELECT user_id, count(*), sum(total_price), max(max(order_date)) OVER () - max(order_date)
FROM ({ORDERS})
GROUP BY user_id
"""

PROFILE_SCHEMA = "n_orders long, spend double, recency_days int"


def error(pairs) -> float:
    return math.sqrt(fmean((predicted - actual) ** 2 for actual, predicted in pairs))


def test_predictions_beat_movie_mean_baseline_on_held_out_ratings(spark, data_root):
    data_dir = data_root / "sf0.01"
    ratings = collect_tuples(run_sql(data_dir, SPLIT_RATINGS))
    train_ratings = defaultdict(list)
    for _, movie, rating, held_out in ratings:
        if not held_out:
            train_ratings[movie].append(rating)
    global_mean = [
        fmean(
            rating
            for movie_ratings in train_ratings.values()
            for rating in movie_ratings
        )
    ]

    predictions = collect_tuples(queries.rating_prediction(spark, str(data_dir)))
    assert_same_rows(
        [row[:3] for row in predictions], [row[:3] for row in ratings if row[3]]
    )
    assert all(1 <= predicted <= 5 for *_, predicted in predictions)
    baseline_rmse = error(
        (rating, fmean(train_ratings[movie] or global_mean))
        for _, movie, rating, _ in predictions
    )
    assert error(row[2:] for row in predictions) <= 0.85 * baseline_rmse


def test_held_out_ratings_do_not_leak_into_saved_model(spark, as_if_large, tmp_path):
    # The first user has ten times as many ratings as any other.
    def make_ratings(held_out_rating: int):
        rows = [
            (
                f"u{user}",
                movie,
                held_out_rating if movie >= 0.8 * n else 1 + (user + movie) % 5,
                movie,
                0,
            )
            for user, n in enumerate([100] + [10] * 12)
            for movie in range(n)
        ]
        return make_df(
            spark,
            rows,
            "uid string, movie int, rate int, time_stamp long, line_id long",
        )

    low_df, reported_rmse = tastes.backtest(make_ratings(1), str(tmp_path / "low"))
    high_df, _ = tastes.backtest(make_ratings(5), str(tmp_path / "high"))
    assert reported_rmse == pytest.approx(
        error(row[2:] for row in collect_tuples(low_df))
    )
    predictions = {row[:2]: row[3] for row in collect_tuples(low_df)}
    assert len(predictions) == 44
    assert {row[:2]: row[3] for row in collect_tuples(high_df)} == pytest.approx(
        predictions, abs=1e-4
    )

    loaded_model = RatingModel.load(spark, str(tmp_path / "low"))
    result_df = loaded_model.predict(
        make_df(spark, [*predictions, ("new", -1)], "user string, item int")
    )
    expected = {**predictions, ("new", -1): loaded_model.mean}
    assert {row[:2]: row[2] for row in collect_tuples(result_df)} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("rank", [2, 6])
def test_recommendations_match_brute_force_scoring(spark, rank):
    rng = np.random.default_rng(8)
    user_factors = rng.normal(0, 0.5, (1500, rank))
    item_factors = rng.normal(0, 0.5, (60, rank))
    biases = rng.normal(0, 0.3, 60)
    is_rated = rng.random((1500, 60)) < rng.random((1500, 1)) ** 4
    is_rated[0], is_rated[1, 3:] = True, True
    users = [(user, 0.0, factors.tolist()) for user, factors in enumerate(user_factors)]
    items = [
        (item, biases[item], factors.tolist())
        for item, factors in enumerate(item_factors)
    ]
    model = RatingModel(
        make_df(spark, users, "user int, user_bias double, user_factors array<double>"),
        make_df(spark, items, "item int, item_bias double, item_factors array<double>"),
        rank=rank,
        mean=3.0,
        scale=(1, 5),
    )
    scores = biases + user_factors @ item_factors.T
    expected = []
    for user in range(1500):
        top_items = [
            int(item) for item in np.argsort(-scores[user]) if not is_rated[user, item]
        ][:5]
        ratings = np.clip(3 + scores[user], 1, 5).tolist()
        expected += [
            (user, position, item, ratings[item])
            for position, item in enumerate(top_items, 1)
        ]
    rated_df = make_df(spark, np.argwhere(is_rated).tolist(), "user int, item int")
    assert_same_rows(recommend(model, rated_df, n=5), expected)


def test_model_is_independent_of_partitioning_and_skew_handling(spark, request):
    rng = np.random.default_rng(3)
    pairs = {
        (int(user), int(item)) for user, item in rng.integers(0, [40, 300], (900, 2))
    }
    rows = [
        (*pair, int(rng.integers(1, 6)))
        for pair in pairs | {(0, item) for item in range(450)}
    ]
    ratings_df = make_df(spark, rows, "user int, item int, rating int")

    def train_and_predict(num_partitions: int) -> list[tuple]:
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            model = RatingModel.train(
                ratings_df.repartition(num_partitions), (1, 5), iterations=2
            )
            return collect_tuples(model.predict(ratings_df))

    baseline_predictions = train_and_predict(2)
    request.getfixturevalue("as_if_large")
    assert_same_rows(train_and_predict(16), baseline_predictions)


def test_scoring_cost_grows_sublinearly_with_item_count(spark, caplog):
    caplog.set_level("INFO", "linemill.operators.recommendation")
    rng = np.random.default_rng(5)

    def make_factors(name: str, count: int):
        rows = [
            (n, rng.normal(0, 0.3), rng.normal(0, 0.4, 4).tolist())
            for n in range(count)
        ]
        return make_df(
            spark, rows, f"{name} int, {name}_bias double, {name}_factors array<double>"
        )

    users_df = make_factors("user", 100)
    empty_df = make_df(spark, [], "user int, item int")
    for num_items in (3_000, 30_000):
        recommend(
            RatingModel(users_df, make_factors("item", num_items), 4, 3.0, (1, 5)),
            empty_df,
        )
    base_cost, scaled_cost = (record.args[0] for record in caplog.records)
    assert scaled_cost < 4 * base_cost and scaled_cost < 0.1 * 100 * 30_000


def test_scored_pairs_are_not_shuffled(spark, as_if_large):
    rng = np.random.default_rng(6)

    def make_factors(name: str, count: int):
        rows = [
            (n, rng.normal(0, 0.3), rng.normal(0, 0.4, 4).tolist())
            for n in range(count)
        ]
        return make_df(
            spark, rows, f"{name} int, {name}_bias double, {name}_factors array<double>"
        )

    model = RatingModel(
        make_factors("user", 2_000), make_factors("item", 500), 4, 3.0, (1, 5)
    )
    with EventLog(spark).recording() as metrics:
        assert (
            recommend(model, make_df(spark, [], "user int, item int")).count()
            == 10 * 2_000
        )
    # Each user is paired with well over 100 blocks, so shuffling the pairs would exceed this limit.
    assert sum(map(sum, metrics.fetched.values())) < 40 * 2_000


def test_pinned_rows_are_not_shuffled_on_first_join(spark, as_if_large, capsys):
    table = materialize(spark.range(1_000).selectExpr("int(id % 2) AS shard", "id"))
    keys_df = make_df(spark, [(0, 4), (1, 7)], "shard int, id long")
    with shards_for(table, least=2) as shards:
        joined_df = shards.pin(table.rows, "id").join(
            shards.place(keys_df), ["shard", "id"]
        )
        joined_df.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        assert_same_rows(joined_df, [(0, 4), (1, 7)])


def test_additional_iterations_do_not_reshuffle_ratings(spark, as_if_large):
    ratings_df = spark.range(20_000).selectExpr(
        "id % 200 user", "id DIV 200 item", "id % 7 rating"
    )

    def count_shuffled_rows(iterations: int) -> int:
        with EventLog(spark).recording() as metrics:
            RatingModel.train(ratings_df, (0, 6), iterations=iterations)
        return sum(map(sum, metrics.fetched.values()))

    assert count_shuffled_rows(2) - count_shuffled_rows(1) < 20_000 / 2


def test_hot_key_user_gets_top_items_across_all_partitions(spark, as_if_large):
    users = [(user, 0.0, [sign]) for user, sign in enumerate([1.0, -1.0])]
    items = [(item, 0.0, [item / 1_000]) for item in range(400)]
    model = RatingModel(
        make_df(spark, users, "user int, user_bias double, user_factors array<double>"),
        make_df(spark, items, "item int, item_bias double, item_factors array<double>"),
        rank=1,
        mean=3.0,
        scale=(1, 5),
    )
    rated = [(0, item) for item in range(400) if item % 50] + [
        (1, 0),
        (1, 0),
        (1, None),
        (None, 1),
    ]
    result_df = recommend(
        model, make_df(spark, rated, "user long, item long"), n=3
    ).drop("predicted")
    expected = [(0, 1, 350), (0, 2, 300), (0, 3, 250), (1, 1, 1), (1, 2, 2), (1, 3, 3)]
    assert_same_rows(result_df, expected)


def test_recommends_up_to_ten_unrated_movies_per_user(spark, odd_dir):
    rated_by_user = defaultdict(set)
    recommendations = defaultdict(list)
    for uid, movie, *_ in collect_tuples(run_sql(odd_dir, RATINGS_UPSERT)):
        rated_by_user[uid].add(movie)
    for uid, position, movie, _ in collect_tuples(
        queries.movie_recommendations(spark, str(odd_dir))
    ):
        recommendations[uid].append((position, movie))
    movies = set().union(*rated_by_user.values())
    assert set(recommendations) <= set(rated_by_user)
    for uid, rated in rated_by_user.items():
        expected_count = min(10, len(movies - rated))
        assert sorted(position for position, _ in recommendations[uid]) == list(
            range(1, expected_count + 1)
        )
        assert (
            len({movie for _, movie in recommendations[uid]} & (movies - rated))
            == expected_count
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_buyer_segments_have_low_within_cluster_variance(spark, data_root, scale):
    buyers = collect_tuples(buyer_segments(spark, str(data_root / scale)))
    assert_same_rows(
        [row[:4] for row in buyers], collect_tuples(run_sql(data_root / scale, BUYERS))
    )

    orders, spend, recency, labels = np.array([row[1:] for row in buyers]).T
    points = np.column_stack([np.log1p(orders), np.log1p(spend.clip(0)), recency])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        distances[np.arange(len(points)), labels.astype(int)].sum()
        <= 0.35 * (points**2).sum()
    )


def test_saved_model_assigns_segments_to_new_buyers(spark, tmp_path):
    rng = random.Random(9)
    spends = [-5.0] * 20 + [1000 + rng.random() for _ in range(20)]
    profiles_df = make_df(spark, [(3, spend, 0) for spend in spends], PROFILE_SCHEMA)
    path = str(tmp_path / "segments.json")
    behaviour.learn_segments(profiles_df, path, segments=2)
    new_buyers_df = profiles_df.withColumn("spend", F.col("spend") * 0.7 + 6)
    segments_df = behaviour.assign_segments(new_buyers_df, path).select(
        F.col("spend") > 100, "segment"
    )
    assert set(collect_tuples(segments_df)) == {(False, 0), (True, 1)}


@pytest.mark.parametrize("buyers", [1, 3])
def test_fewer_buyers_than_segments(spark, tmp_path, buyers):
    rows = [(n, 1.0, 0) for n in range(buyers)]
    profiles_df = make_df(spark, rows, PROFILE_SCHEMA)
    path = str(tmp_path / "segments.json")
    behaviour.learn_segments(profiles_df, path)
    segments_df = behaviour.assign_segments(profiles_df, path).select("segment")
    assert_same_rows(segments_df, [(label,) for label in range(buyers)])
