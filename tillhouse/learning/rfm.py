"""Customer segmentation by k-means clustering on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tillhouse.sources.scratch import stage_and_measure
from tillhouse.star.dimensions import UNKNOWN_CUSTOMER_ID

RFM_DIMENSIONS = ("recency", "frequency", "monetary")

_CUSTOMERS_PER_TASK = 500_000
# Centroids are rounded to this many decimals; beyond that, floating-point sums vary with task order.
_DECIMALS = 9


def rfm_clusters(
    customer_features: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Standardize each known customer's RFM features and assign the nearest k-means centroid."""
    scaled_df, customer_count = _standardize_features(customer_features)
    centroids = (
        _fit_centroids(scaled_df, customer_count, num_clusters, seed)
        if customer_count
        else [[0.0] * len(RFM_DIMENSIONS)]
    )
    candidates = [
        struct(
            sum(
                F.pow(col(dim) - coord, 2)
                for dim, coord in zip(RFM_DIMENSIONS, centroid, strict=True)
            ).alias("distance"),
            lit(cluster_id).cast("bigint").alias("cluster_id"),
            *[
                lit(coord).alias(f"centre_{dim}")
                for dim, coord in zip(RFM_DIMENSIONS, centroid, strict=True)
            ],
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    assigned_df = scaled_df.withColumn("nearest", array_min(array(*candidates)))
    return assigned_df.select("customer_id", *RFM_DIMENSIONS, "nearest.*").drop(
        "distance"
    )


def _standardize_features(customer_features: DataFrame) -> tuple[DataFrame, int]:
    rfm_df = (
        customer_features.where(col("customer_id") != UNKNOWN_CUSTOMER_ID)
        .dropna(subset=["days_inactive", "revenue"])
        .select(
            "customer_id",
            col("days_inactive").cast("double").alias("recency"),
            log1p("order_count").alias("frequency"),
            log1p(greatest("revenue", lit(0))).alias("monetary"),
        )
    )
    rfm_df, customer_count = stage_and_measure(rfm_df.distinct(), count("*"))
    moments = rfm_df.agg(
        *[
            struct(avg(dim), when(F.min(dim) < F.max(dim), stddev_pop(dim)))
            for dim in RFM_DIMENSIONS
        ]
    ).first()
    z_scores = {
        dim: (col(dim) - mean) / stddev if stddev else lit(0.0)
        for dim, (mean, stddev) in zip(RFM_DIMENSIONS, moments, strict=True)
    }
    return rfm_df.withColumns(z_scores), customer_count


def _fit_centroids(
    scaled_df: DataFrame, customer_count: int, num_clusters: int, seed: int
) -> list[list[float]]:
    # K-means initialization samples per partition, so partitioning and row order must depend only on the data.
    partitioned_df = scaled_df.repartition(
        max(8, math.ceil(customer_count / _CUSTOMERS_PER_TASK)), "customer_id"
    )
    vectors = partitioned_df.sortWithinPartitions("customer_id").select(
        array_to_vector(array(*RFM_DIMENSIONS)).alias("features")
    )
    model = KMeans(k=num_clusters, seed=seed, initSteps=5, tol=0.005).fit(vectors)
    return sorted(
        [round(float(coord), _DECIMALS) for coord in centroid]
        for centroid in model.clusterCenters()
    )
