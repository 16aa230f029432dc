"""K-means segmentation on standardised features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.sources import filesystem


@dataclass(frozen=True)
class Segmentation:
    """A k-means model: feature scaling parameters and cluster centres in standardised units."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], n_segments: int
    ) -> Segmentation:
        """Fit up to ``n_segments`` cluster centres, numbered in order of their feature values."""
        aggregates = (
            F.struct(F.avg(f), F.stddev_pop(f), F.min(f), F.max(f)) for f in features
        )
        count, *feature_stats = df.agg(F.count("*"), *aggregates).first()
        means = [mean or 0.0 for mean, *_ in feature_stats]
        stddevs = [
            stddev if count and not math.isclose(min_value, max_value) else 0.0
            for _, stddev, min_value, max_value in feature_stats
        ]
        base_model = cls(list(features), means, stddevs, [[0.0] * len(features)])
        if not any(stddevs):
            return base_model
        vectors = df.select(
            array_to_vector(F.array(*base_model._scaled())).alias("features")
        )
        kmeans_model = KMeans(k=n_segments, maxIter=100, tol=0.005, seed=0).fit(vectors)
        return replace(
            base_model,
            centres=sorted(c.tolist() for c in kmeans_model.clusterCenters()),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmentation:
        """Load a saved segmentation."""
        return cls(**filesystem.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters and cluster centres to a new JSON file."""
        filesystem.write_json(spark, path, asdict(self))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest cluster centre."""
        scaled_features = self._scaled()

        def build_candidate(segment_id: int, centre: list[float]) -> Column:
            squared_distance = sum(
                (x - c) ** 2 for x, c in zip(scaled_features, centre)
            )
            return F.struct(
                squared_distance.alias("distance"), F.lit(segment_id).alias("segment")
            )

        candidates = F.array(
            *(build_candidate(i, centre) for i, centre in enumerate(self.centres))
        )
        return df.withColumn("segment", F.array_min(candidates)["segment"])

    def _scaled(self) -> list[Column]:
        return [
            (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(self.features, self.means, self.deviations)
        ]
