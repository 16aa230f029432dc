"""Commands for model training and batch inference."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from linemill.cli.arguments import (
    LINE_TABLE_HELP,
    NEW_FOLDER_HELP,
    TEXT_FOLDER_HELP,
    CommandRegistry,
    positive,
)
from linemill.plans.orders import behaviour
from linemill.plans.orders.records import parse_order_lines
from linemill.plans.ratings import tastes
from linemill.plans.ratings.records import current_ratings, get_valid_ratings
from linemill.scratch import materialize
from linemill.sources.columnar import write_columnar
from linemill.sources.tables import read_lines
from linemill.sources.text import scan_text


def add_commands(commands: CommandRegistry) -> None:
    """Register the commands for the rating model and buyer segmentation."""
    command = commands.add(
        "train-ratings", _train, source=LINE_TABLE_HELP, model=NEW_FOLDER_HELP
    )
    command.add_argument(
        "--hold-out",
        type=positive,
        metavar="ONE_IN",
        help="keep the latest one in so many of each user's ratings back, and print their error",
    )

    model_help = "a folder written by train-ratings"
    pairs_help = "Parquet files with the columns uid and movie"
    commands.add(
        "predict-ratings",
        _predict,
        source=pairs_help,
        model=model_help,
        target=NEW_FOLDER_HELP,
    )

    command = commands.add(
        "recommend-movies",
        _recommend,
        source=LINE_TABLE_HELP,
        model=model_help,
        target=NEW_FOLDER_HELP,
    )
    command.add_argument("-n", type=positive, help="movies for each user")

    command = commands.add(
        "learn-segments",
        _fit_segments,
        source=TEXT_FOLDER_HELP,
        model="a new JSON file",
    )
    command.add_argument("--segments", type=positive)

    segments_help = "a file written by learn-segments"
    commands.add(
        "assign-segments",
        _assign_segments,
        source=TEXT_FOLDER_HELP,
        model=segments_help,
        target=NEW_FOLDER_HELP,
    )


def _train(
    spark: SparkSession, source: str, model: str, hold_out: int | None = None
) -> None:
    """Train a recommendation model on rating lines and save it."""
    if hold_out is None:
        tastes.train_and_save_model(_read_ratings(spark, source), model)
    else:
        _, rmse = tastes.backtest(_read_ratings(spark, source), model, hold_out)
        print(json.dumps({"root_mean_squared_error": rmse}))


def _predict(spark: SparkSession, source: str, model: str, target: str) -> None:
    """Predict ratings for user-movie pairs with a saved model."""
    write_columnar(tastes.predict_ratings(spark.read.parquet(source), model), target)


def _recommend(
    spark: SparkSession, source: str, model: str, target: str, **length
) -> None:
    """Recommend the top movies for each user in a saved model, excluding those already rated."""
    rated_pairs = materialize(
        get_valid_ratings(read_lines(spark, source)).select("uid", "movie").distinct()
    )
    write_columnar(tastes.recommend_movies(rated_pairs.rows, model, **length), target)


def _fit_segments(spark: SparkSession, source: str, model: str, **number) -> None:
    """Fit a buyer segmentation model on raw order files and save it."""
    behaviour.learn_segments(_read_buyer_profiles(spark, source), model, **number)


def _assign_segments(spark: SparkSession, source: str, model: str, target: str) -> None:
    """Assign each buyer in raw order files to the nearest saved segment and write the result."""
    write_columnar(
        behaviour.assign_segments(_read_buyer_profiles(spark, source), model), target
    )


def _read_ratings(spark: SparkSession, source: str) -> DataFrame:
    return current_ratings(get_valid_ratings(read_lines(spark, source)))


def _read_buyer_profiles(spark: SparkSession, source: str) -> DataFrame:
    return behaviour.build_buyer_profiles(parse_order_lines(scan_text(spark, source)))
