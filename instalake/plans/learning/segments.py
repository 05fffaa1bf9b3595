"""Catalog segmentation by price and demand."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    count,
    inline,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
)

from instalake.sources.datasets import read_tables
from instalake.workspace import materialize


def segment_catalog(
    catalog: DataFrame, applications: DataFrame, num_segments: int = 6
) -> DataFrame:
    """Assign each priced phone a `segment` using k-means on its standardized log price and log `requests`.

    Segments are numbered in ascending order of centroid price.
    """
    demand = applications.groupBy("smartphone_id").agg(count("*").alias("requests"))
    phones = materialize(
        catalog.where(F.col("smartphone_price") > 0)
        .join(demand, "smartphone_id", "left")
        .select(
            "smartphone_id",
            "smartphone_price",
            coalesce("requests", lit(0)).alias("requests"),
        )
    )
    scaled = phones.withColumn(
        "features",
        _standardize_features(phones, [ln("smartphone_price"), log1p("requests")]),
    )
    centroids = _find_centroids(
        materialize(scaled.groupBy("features").agg(count("*").alias("weight"))),
        num_segments,
    )
    return scaled.select(
        "smartphone_id",
        "requests",
        _nearest_centroid(centroids)["segment"].alias("segment"),
    )


def catalog_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the published catalog into six segments."""
    return segment_catalog(*read_tables(spark, data_dir, "smartphones", "applications"))


def _standardize_features(df: DataFrame, features: Sequence[Column]) -> Column:
    stats = df.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    return array(
        *(
            (col - mean) / stddev if varies else lit(0.0)
            for col, (mean, stddev, varies) in zip(features, stats)
        )
    )


def _find_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the centroids of non-empty clusters. If k-means yields too few, add the farthest points as centroids."""
    first_points = points.limit(num_segments + 1).collect()
    if len(first_points) <= num_segments:
        return sorted(point.features for point in first_points) or [[0.0, 0.0]]
    vectors = points.withColumn("features", array_to_vector("features"))
    model = KMeans(
        k=num_segments, weightCol="weight", maxIter=100, tol=0.005, seed=1
    ).fit(vectors)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    while True:
        assigned = points.select(
            "features", inline(array(_nearest_centroid(centroids)))
        )
        farthest = (
            assigned.groupBy("segment")
            .agg(F.max(struct("distance", "features")).alias("point"))
            .collect()
        )
        if len(farthest) == num_segments:
            return centroids
        centroids = sorted(
            [
                *(centroids[row.segment] for row in farthest),
                max(row.point for row in farthest).features,
            ]
        )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (F.col("features")[dim] - value) ** 2 for dim, value in enumerate(centroid)
        )

    candidates = (
        struct(
            squared_distance(centroid).alias("distance"),
            lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids)
    )
    return array_min(array(*candidates))
