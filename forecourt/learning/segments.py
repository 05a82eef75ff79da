"""K-means customer segmentation by visit frequency, total spend and share of service visits."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from forecourt.functions.measures import money_sum, null_to_zero
from forecourt.sources.files import Location
from forecourt.sources.scratch import checkpointed
from forecourt.sources.tables import SERVICE

SEGMENT_COUNT = 5

# A segment below this share of customers suggests that a centroid converged on a few outliers.
MIN_SEGMENT_SHARE = 0.005
MAX_KMEANS_RUNS = 4


def build_customer_features(transactions: DataFrame) -> DataFrame:
    """Return each customer's transaction count, total spend and share of service visits."""
    transaction_count = count("*")
    return (
        transactions.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            transaction_count.alias("transaction_count"),
            null_to_zero(money_sum("amount")).alias("total_spent"),
            (count_if(col("transaction_type") == SERVICE) / transaction_count).alias(
                "service_share"
            ),
        )
    )


def _feature_columns() -> list[Column]:
    """Log-scale count and spend so fleet and walk-in accounts do not form their own segments."""
    spend = greatest("total_spent", lit(0))
    return [log1p("transaction_count"), log1p(spend), col("service_share")]


def _fit_best_kmeans(
    features_df: DataFrame, num_clusters: int, seed: int
) -> KMeansModel:
    """Return the lowest-cost k-means fit, retrying with new seeds while a cluster is too small."""
    models = []
    for attempt in range(MAX_KMEANS_RUNS):
        models.append(
            KMeans(k=num_clusters, seed=seed + attempt, maxIter=100, tol=0.01).fit(
                features_df
            )
        )
        cluster_sizes = models[-1].summary.clusterSizes
        if min(cluster_sizes) >= MIN_SEGMENT_SHARE * sum(cluster_sizes):
            break
    return min(models, key=lambda model: model.summary.trainingCost)


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the three features, and the centroids in the scaled space."""

    means: list[float]
    factors: list[float]
    centres: list[list[float]]

    @classmethod
    def learn(
        cls, features_df: DataFrame, num_segments: int = SEGMENT_COUNT, seed: int = 1
    ) -> Segmentation:
        """Standardise the output of :func:`build_customer_features` and fit k-means on it."""
        stat_exprs = (
            struct(avg(feature), stddev_pop(feature)) for feature in _feature_columns()
        )
        stats = features_df.agg(*stat_exprs).first()
        scaler = cls(
            means=[mean or 0.0 for mean, _ in stats],
            factors=[1 / stddev if stddev else 0.0 for _, stddev in stats],
            centres=[[0.0] * len(stats)],
        )
        if not any(scaler.factors):
            return scaler
        scaled_df = features_df.select(
            array_to_vector(array(*scaler._point())).alias("features")
        )
        model = _fit_best_kmeans(scaled_df, num_segments, seed)
        centres = sorted(centre.tolist() for centre in model.clusterCenters())
        return replace(scaler, centres=centres)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segmentation:
        return cls(**(Location(spark, path) / "segments.json").read_json())

    def save(self, spark: SparkSession, path: str) -> None:
        (Location(spark, path) / "segments.json").write_json(asdict(self))

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add the nearest centroid's index as ``segment``; 0 has the lowest visit frequency."""
        point = self._point()
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(point, centre))
                for centre in self.centres
            )
        )
        nearest_index = array_position(distances, array_min(distances)) - 1
        return features_df.withColumn("segment", nearest_index.cast("int"))

    def _point(self) -> list[Column]:
        scales = zip(_feature_columns(), self.means, self.factors)
        return [(feature - mean) * factor for feature, mean, factor in scales]


def train_segment_model(transactions: DataFrame, path: str) -> None:
    """Fit the segmentation on all transactions and save its scaling parameters and centroids."""
    features_df = checkpointed(build_customer_features(transactions))
    Segmentation.learn(features_df).save(transactions.sparkSession, path)


def with_segment(transactions: DataFrame, path: str) -> DataFrame:
    """Return each customer's features and ``segment``, using the model saved at ``path``."""
    return Segmentation.load(transactions.sparkSession, path).assign(
        build_customer_features(transactions)
    )
