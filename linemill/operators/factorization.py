"""Collaborative filtering by matrix factorization of ``user``, ``item`` and ``rating`` rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.colocation import shards_for
from linemill.operators.skew import lookup_join
from linemill.scratch import MaterializedResult, materialize
from linemill.sources import filesystem
from linemill.sources.columnar import write_columnar


@dataclass(frozen=True)
class RatingModel:
    """Predicts ratings as global mean + user bias + item bias + dot product of latent factors.

    ``users`` has ``user``, ``user_bias`` and ``user_factors``; ``items`` has the item equivalents.
    """

    users: DataFrame
    items: DataFrame
    rank: int
    mean: float
    scale: tuple[float, float]

    @classmethod
    def train(
        cls,
        ratings: DataFrame,
        scale: tuple[float, float],
        rank: int = 4,
        regularization: float = 0.1,
        iterations: int = 8,
        bias_shrinkage: float = 5.0,
    ) -> RatingModel:
        """Fit the biases, then run alternating least squares (ALS) on the residuals.

        Each bias is shrunk as if it had ``bias_shrinkage`` extra ratings with zero residual.
        The model depends only on the ratings, not on their partitioning or skew.
        """
        table = materialize(ratings, mean=F.avg("rating"))
        mean = table.measures["mean"] if table.count else sum(scale) / 2
        residuals = table.rows.withColumn("rating", F.col("rating") - mean)
        biases = {}
        for side in ("item", "user"):
            bias = (F.sum("rating") / (F.count("*") + bias_shrinkage)).alias(
                f"{side}_bias"
            )
            biases[side] = materialize(residuals.groupBy(side).agg(bias))
            joined = lookup_join(residuals, biases[side], [side])
            residuals = joined.selectExpr(
                "user", "item", f"rating - {side}_bias AS rating"
            )

        larger_side = max(biases, key=lambda side: biases[side].count)
        factors = _run_als(
            materialize(residuals), larger_side, rank, regularization, iterations
        )
        users, items = (
            biases[side].rows.join(
                factors[side].renamed(side, f"{side}_factors").for_join, side
            )
            for side in ("user", "item")
        )
        return cls(users, items, rank, mean, scale)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load a saved model."""
        metadata = filesystem.read_json(spark, f"{path}/model.json")
        users = spark.read.parquet(f"{path}/users")
        items = spark.read.parquet(f"{path}/items")
        return cls(
            users, items, metadata["rank"], metadata["mean"], tuple(metadata["scale"])
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory. A partially written model cannot be loaded."""
        write_columnar(self.users, f"{path}/users")
        write_columnar(self.items, f"{path}/items")
        metadata = {"rank": self.rank, "mean": self.mean, "scale": self.scale}
        filesystem.write_json(self.users.sparkSession, f"{path}/model.json", metadata)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the ``predicted`` rating. Unknown users and items get zero bias and factors."""
        joined = lookup_join(pairs, self.users, ["user"], "left")
        joined = lookup_join(joined, self.items, ["item"], "left")
        return joined.select(
            *pairs.columns, self.rating(self.score()).alias("predicted")
        )

    def score(self) -> Column:
        """Return the item-dependent part of a prediction: item bias plus the factor dot product."""
        dot_product = sum(
            F.get("user_factors", i) * F.get("item_factors", i)
            for i in range(self.rank)
        )
        return F.zeroifnull("item_bias") + F.zeroifnull(dot_product)

    def rating(self, score: Column) -> Column:
        """Convert a ``score`` to a predicted rating, clipped to the rating scale."""
        min_rating, max_rating = (F.lit(float(bound)) for bound in self.scale)
        return F.least(
            F.greatest(self.mean + F.zeroifnull("user_bias") + score, min_rating),
            max_rating,
        )


def _run_als(
    residuals: MaterializedResult,
    larger_side: str,
    rank: int,
    regularization: float,
    iterations: int,
) -> dict[str, MaterializedResult]:
    """Fit user and item ``factors`` with ALS, initialising each item from a hash of its id.

    The ratings are shuffled once, by ``larger_side``. After that, only factors and partial sums
    are exchanged.
    """
    initial_factors = F.array(
        *(F.xxhash64("item", F.lit(i)) / 2.0**63 for i in range(rank))
    ).alias("factors")
    factors = {
        "item": materialize(
            residuals.rows.select("item").distinct().select("item", initial_factors)
        )
    }
    with shards_for(residuals) as shards:
        ratings = shards.deal(residuals, larger_side)
        factor_lookups = {
            side: shards.lookup(ratings, side) for side in ("user", "item")
        }
        for _ in range(iterations):
            for side, fixed_side in (("user", "item"), ("item", "user")):
                joined = factor_lookups[fixed_side](factors[fixed_side])
                factors[side] = materialize(
                    _solve_factors(joined, side, rank, regularization)
                )
    return factors


def _solve_factors(
    ratings: DataFrame, side: str, rank: int, regularization: float
) -> DataFrame:
    """For each id of ``side``, fit a ridge regression of its ratings on the other side's factors.

    The normal equations are plain sums, so hot ids are partially aggregated in each task. The
    system is positive definite, so Gauss-Jordan elimination needs no pivoting.
    """
    terms = [*(f"factors[{i}]" for i in range(rank)), "rating"]
    matrix_indices = [(i, j) for i in range(rank) for j in range(rank + 1)]
    sum_exprs = (
        f"sum({terms[i]} * {terms[j]} + {float(regularization) * (i == j)}D) AS a_{i}_{j}"
        for i, j in matrix_indices
    )
    system = ratings.groupBy(side).agg(*map(F.expr, sum_exprs))
    for p in range(rank):
        pivot_row = {j: f"(a_{p}_{j} / a_{p}_{p})" for j in range(p + 1, rank + 1)}
        reduced = {
            f"a_{i}_{j}": (
                pivot_row[j] if i == p else f"a_{i}_{j} - a_{i}_{p} * {pivot_row[j]}"
            )
            for i, j in matrix_indices
            if j > p
        }
        system = system.selectExpr(
            side, *(f"{expr} AS {name}" for name, expr in reduced.items())
        )
    return system.select(side, F.array(*system.columns[1:]).alias("factors"))
