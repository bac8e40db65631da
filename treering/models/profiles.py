"""Cluster classes into metric profiles, from small and cohesive to large and tightly coupled."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.workspace import materialize, materialize_and_count

NUM_PROFILES = 5
SEED = 7

_COUNT_COLUMNS = ["wmc", "fanin", "cbo", "rfc"]
_METRIC_COLUMNS = [*_COUNT_COLUMNS, "lcom"]
_FEATURE_INDICES = range(len(_METRIC_COLUMNS))


def _with_scaled_features(classes: DataFrame) -> DataFrame:
    """Add the feature vector ``point``: the log-scaled counts and ``lcom``, standardized over all classes."""
    raw_features = [
        *[F.log1p(F.greatest(count, F.lit(0))) for count in _COUNT_COLUMNS],
        F.col("lcom"),
    ]
    stats = classes.select(
        *[
            F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x))
            for x in raw_features
        ]
    ).first()
    scaled_features = [
        (x - mean) / stddev if has_variance else F.lit(0.0)
        for x, (mean, stddev, has_variance) in zip(raw_features, stats)
    ]
    return classes.withColumn("point", F.array(*scaled_features))


def _with_profiles(points: DataFrame) -> tuple[DataFrame, int]:
    """Add ``profile`` (the cluster's rank by centroid) and ``distance`` to the centroid, and count the clusters."""
    mean = F.array(
        *[
            F.expr(f"sum(point[{axis}] * weight) / sum(weight)")
            for axis in _FEATURE_INDICES
        ]
    )
    centroids = sorted(
        (row.mean, row.cluster)
        for row in points.groupBy("cluster").agg(mean.alias("mean")).collect()
    )
    profile = (
        F.array_position(F.lit([cluster for _, cluster in centroids]), F.col("cluster"))
        - 1
    ).cast("int")
    centroid = F.get(
        F.lit([centroid for centroid, _ in centroids]).cast("array<array<double>>"),
        profile,
    )
    distance = F.sqrt(
        sum((F.col("point")[axis] - centroid[axis]) ** 2 for axis in _FEATURE_INDICES)
    )
    return points.withColumns({"profile": profile, "distance": distance}), len(
        centroids
    )


def class_profiles(
    class_metrics: DataFrame, num_profiles: int = NUM_PROFILES
) -> DataFrame:
    """Return each class's maximum metrics, its ``profile`` (by increasing complexity) and its centroid ``distance``."""
    max_metrics = class_metrics.groupBy("repo", "class_name").agg(
        *[F.max(metric).alias(metric) for metric in _METRIC_COLUMNS]
    )
    classes = _with_scaled_features(materialize(max_metrics))
    # Metrics are small counts, so many classes share a feature vector. Run k-means on deduplicated, weighted points.
    points, num_points = materialize_and_count(
        classes.groupBy("point").agg(F.count("*").alias("weight"))
    )
    if num_points > num_profiles:
        samples = points.withColumn("features", array_to_vector(F.col("point")))
        estimator = KMeans(
            k=num_profiles,
            seed=SEED,
            weightCol="weight",
            predictionCol="cluster",
            maxIter=50,
            tol=0.01,
        )
        clustered_df = estimator.fit(samples).transform(samples).drop("features")
    else:
        clustered_df = points.withColumn("cluster", F.lit(0))

    profiled_df, num_clusters = _with_profiles(clustered_df)
    while num_clusters < min(num_profiles, num_points):
        farthest_point = profiled_df.select(F.expr("max_by(point, distance)")).first()[
            0
        ]
        cluster = F.when(
            F.col("point") == F.lit(farthest_point), num_clusters
        ).otherwise(F.col("profile"))
        profiled_df, num_clusters = _with_profiles(
            materialize(profiled_df.withColumn("cluster", cluster))
        )
    return classes.join(profiled_df, "point").select(
        *max_metrics.columns, "profile", "distance"
    )
