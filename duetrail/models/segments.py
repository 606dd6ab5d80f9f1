"""Segment customers by payment speed, variability and frequency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
)

from duetrail.models.baselines import clip_to_range
from duetrail.sources.storage import materialize

MIN_INVOICES = 3
FEWEST_DAYS, MOST_DAYS = 0, 365
# A feature with a smaller standard deviation is constant apart from floating-point noise.
MIN_STDDEV = 1e-9


def build_payment_profiles(indicator: DataFrame) -> DataFrame:
    """Return the count, mean and stddev of days outstanding per customer with enough invoices."""
    days = clip_to_range(col("days_outstanding"), FEWEST_DAYS, MOST_DAYS)
    return (
        indicator.where(col("customer").isNotNull())
        .groupBy("customer")
        .agg(
            count(days).alias("n_invoices"),
            avg(days).alias("mean_days"),
            stddev_pop(days).alias("spread_days"),
        )
        .where(col("n_invoices") >= MIN_INVOICES)
    )


def _standardise_features(profiles: DataFrame) -> list[Column]:
    """Return the non-constant features, each scaled to zero mean and unit variance."""
    features = [col("mean_days"), col("spread_days"), log("n_invoices")]
    moments = [array(avg(feature), stddev_pop(feature)) for feature in features]
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, profiles.agg(*moments).first())
        if stddev is not None and stddev > MIN_STDDEV
    ]


def segment_customers(indicator: DataFrame, n_segments: int = 4) -> DataFrame:
    """Cluster the payment profiles by k-means. Segment 1 pays fastest."""
    profiles = materialize(build_payment_profiles(indicator))
    features = _standardise_features(profiles)
    if not features:
        return profiles.withColumn("segment", lit(1))
    points = profiles.withColumn("features", array_to_vector(array(*features)))
    clustered = (
        KMeans(k=n_segments, seed=1, maxIter=50, tol=1e-3).fit(points).transform(points)
    )
    cluster_means = (
        clustered.groupBy("prediction").agg(avg("mean_days").alias("days")).collect()
    )
    fastest_first = [
        row.prediction for row in sorted(cluster_means, key=lambda row: row.days)
    ]
    segment = array_position(lit(fastest_first), col("prediction")).cast("int")
    return clustered.select(*profiles.columns, segment.alias("segment"))
