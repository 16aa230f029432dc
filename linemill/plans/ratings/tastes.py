"""Movie statistics, predictions and recommendations from the output of ``current_ratings``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.factorization import RatingModel
from linemill.operators.recommendation import recommend
from linemill.operators.windows import Scan, group_size, apply_window_measures, position
from linemill.plans.ratings.records import HIGHEST_RATE, LATEST_FIRST, LOWEST_RATE
from linemill.scratch import materialize
from linemill.sources import filesystem

_RATING_SCALE = (LOWEST_RATE, HIGHEST_RATE)
_TO_MODEL_COLUMNS = {"uid": "user", "movie": "item", "rate": "rating"}
_FROM_MODEL_COLUMNS = {
    model_column: column for column, model_column in _TO_MODEL_COLUMNS.items()
}

_log = logging.getLogger(__name__)


def summarize_movie_ratings(ratings: DataFrame) -> DataFrame:
    """Compute the rating count, mean, sample standard deviation and histogram for each movie."""
    histogram_counts = (
        F.count_if(F.col("rate") == rate)
        for rate in range(LOWEST_RATE, HIGHEST_RATE + 1)
    )
    return ratings.groupBy("movie").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rate").alias("mean_rate"),
        F.stddev_samp("rate").alias("stddev_rate"),
        F.array(*histogram_counts).alias("histogram"),
    )


def train_and_save_model(ratings: DataFrame, model_path: str) -> None:
    """Train a model on ``ratings`` and save it to ``model_path``, which must not already exist."""
    filesystem.require_absent(ratings.sparkSession, model_path)
    RatingModel.train(
        _as_model_columns(ratings.select(*_TO_MODEL_COLUMNS)), _RATING_SCALE
    ).save(model_path)


def predict_ratings(pairs: DataFrame, model_path: str) -> DataFrame:
    """Add a ``predicted`` rating to each (``uid``, ``movie``) pair using a saved model."""
    model = RatingModel.load(pairs.sparkSession, model_path)
    return model.predict(_as_model_columns(pairs)).withColumnsRenamed(
        _FROM_MODEL_COLUMNS
    )


def recommend_movies(ratings: DataFrame, model_path: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` movies per user in a saved model, excluding pairs in ``ratings``."""
    model = RatingModel.load(ratings.sparkSession, model_path)
    return recommend(model, _as_model_columns(ratings), n).withColumnsRenamed(
        _FROM_MODEL_COLUMNS
    )


def backtest(
    ratings: DataFrame, model_path: str, holdout_divisor: int = 5
) -> tuple[DataFrame, float | None]:
    """Hold out the latest ``1 / holdout_divisor`` of each user's ratings and train on the rest.

    Saves the model and returns the holdout predictions with their root mean squared error (RMSE).
    """
    recency_window = Scan(LATEST_FIRST, place=position(), n=group_size())
    is_held_out = (F.col("place") * holdout_divisor <= F.col("n")).alias("held_out")
    split_ratings = materialize(
        apply_window_measures(ratings, ["uid"], recency_window).select(
            *_TO_MODEL_COLUMNS, is_held_out
        )
    ).rows

    train_and_save_model(split_ratings.filter("NOT held_out"), model_path)
    predictions = materialize(
        predict_ratings(split_ratings.filter("held_out").drop("held_out"), model_path),
        error=F.sqrt(F.avg((F.col("predicted") - F.col("rate")) ** 2)),
    )
    rmse = predictions.measures["error"]
    _log.info(
        "root mean squared error on %d held-out ratings: %s", predictions.count, rmse
    )
    return predictions.rows, rmse


def _as_model_columns(ratings: DataFrame) -> DataFrame:
    return ratings.withColumnsRenamed(_TO_MODEL_COLUMNS)
