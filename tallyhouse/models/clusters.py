"""K-means clustering of towns by size, turnout and yes share."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_columns
from tallyhouse.functions.frames import count_rows, create_literal_df
from tallyhouse.sources.tables import resolve_readable_path, replace_table
from tallyhouse.workspace import checkpoint

FEATURES = ("log_electors", "turnout", "share_yes")
_SCALES = tuple(f"{feature}_scale" for feature in FEATURES)
_MIN_TASKS = 8
_POINTS_PER_TASK = 2_000_000
_ATTEMPTS = 10
# The fit has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005
_ITERATION_LIMIT = 1000


def town_features(clean_df: DataFrame) -> DataFrame:
    """Select ``return_id`` and the features of each return where voters do not exceed electors."""
    return clean_df.filter("electors >= voters").selectExpr(
        "return_id",
        "ln(electors) AS log_electors",
        "voters / electors AS turnout",
        "votes_yes / voters AS share_yes",
    )


@dataclass(frozen=True)
class TownClusters:
    """Cluster centroids in original feature units, and the scale each feature is divided by."""

    means: Sequence[Sequence[float]]
    scales: Sequence[float]

    @classmethod
    def fit(cls, features_df: DataFrame, k: int = 8) -> "TownClusters":
        """Fit ``k`` clusters, or one per distinct point if there are fewer than ``k``.

        Raises ``RuntimeError`` if the centroids do not converge within ``TOLERANCE``.
        """
        # A constant feature does not affect distances at any scale, so use a scale of 1.
        stddevs = (
            F.expr(f"IF(min({f}) < max({f}), stddev_samp({f}), 1D)") for f in FEATURES
        )
        row_count, *scales = features_df.agg(F.count("*"), *stddevs).first()
        # Round so that results do not depend on the floating-point summation order across tasks.
        scales = [float(f"{scale:.9g}") for scale in scales]
        if row_count == 0:
            return cls([[0.0] * len(FEATURES)], scales)

        # Initialization samples per partition, so partitioning and order must depend only on data.
        points = count_rows(features_df, *FEATURES, name="weight")
        points = points.repartition(
            _MIN_TASKS + row_count // _POINTS_PER_TASK, *FEATURES
        )
        scaled = F.array(
            *(F.col(feature) / scale for feature, scale in zip(FEATURES, scales))
        )
        points = checkpoint(
            points.sortWithinPartitions(*FEATURES).select(
                array_to_vector(scaled).alias("features"), "weight"
            )
        )
        return cls(
            [(centroid * scales).tolist() for centroid in _fit_centres(points, k)],
            scales,
        )

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centroid."""

        def squared_distance(centroid: Sequence[float]) -> Column:
            deltas = [
                (F.col(f) - mean) / scale
                for f, mean, scale in zip(FEATURES, centroid, self.scales)
            ]
            return sum_columns(delta * delta for delta in deltas)

        distances = F.array(*map(squared_distance, self.means))
        nearest = F.array_position(distances, F.array_min(distances)) - 1
        return features_df.withColumn("cluster_id", nearest.cast("int"))

    def save(
        self, spark: SparkSession, output_dir: str, name: str = "clusters"
    ) -> None:
        """Save a table with one row per cluster, holding its centroid and the feature scales."""
        rows = [
            (cluster_id, *mean, *self.scales)
            for cluster_id, mean in enumerate(self.means)
        ]
        clusters_df = create_literal_df(
            spark, ["cluster_id", *FEATURES, *_SCALES], rows
        )
        replace_table(clusters_df, output_dir, name)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TownClusters":
        """Load the clusters that ``save`` wrote to ``path``."""
        rows = (
            spark.read.parquet(resolve_readable_path(spark, path))
            .orderBy("cluster_id")
            .collect()
        )
        return cls(
            [[row[f] for f in FEATURES] for row in rows], [rows[0][s] for s in _SCALES]
        )


def _fit_centres(points: DataFrame, k: int) -> list[np.ndarray]:
    """Fit centroids to distinct, weighted points, retrying if any cluster is empty."""
    first_points = points.take(k + 1)
    if len(first_points) <= k:
        return [row.features.toArray() for row in first_points]
    for seed in range(_ATTEMPTS):
        # k-means|| can pick fewer than k centroids on small inputs; random initialization cannot.
        init_mode = "k-means||" if seed == 0 else "random"
        kmeans = KMeans(
            k=k, seed=seed, initMode=init_mode, weightCol="weight", tol=TOLERANCE
        )
        model = kmeans.setMaxIter(_ITERATION_LIMIT).fit(points)
        if model.summary.numIter >= _ITERATION_LIMIT:
            raise RuntimeError(
                f"k-means did not converge in {_ITERATION_LIMIT} iterations"
            )
        if np.count_nonzero(model.summary.clusterSizes) == k:
            return model.clusterCenters()
    raise RuntimeError(f"k-means left a cluster empty in each of {_ATTEMPTS} attempts")
