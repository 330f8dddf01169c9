"""Trader segmentation by trading style, using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillbook.functions.times import utc_date
from fillbook.functions.values import ratio
from fillbook.markets import SPOT
from fillbook.runtime import materialize
from fillbook.trading.fills import ExecutionSource, executions

FEATURES = ("ln(executions)", "ln(mean_usd)", "ln(per_day)", "spot_share")

# Treat a feature as constant if its standard deviation is within rounding error.
_MIN_SPREAD = 1e-12


def build_trader_profiles(fills: ExecutionSource) -> DataFrame:
    """Compute each account's execution count, mean execution size, executions per active day and spot share."""
    daily_totals = (
        executions(fills, "dollar_value", "fill_ts")
        .groupBy("account_id", utc_date("fill_ts"))
        .agg(
            F.count("*").alias("fills"),
            F.sum("dollar_value").alias("usd"),
            F.count_if(F.col("contract_type") == SPOT.contract_type).alias("spot"),
        )
    )
    return daily_totals.groupBy("account_id").agg(
        F.sum("fills").alias("executions"),
        ratio(F.sum("usd"), F.sum("fills")).alias("mean_usd"),
        F.expr("sum(fills) / count(*) AS per_day"),
        F.expr("sum(spot) / sum(fills) AS spot_share"),
    )


def with_segments(profiles: DataFrame, n_segments: int = 5, seed: int = 7) -> DataFrame:
    """Add a ``segment`` column using k-means on standardized features, numbered from least to most active."""
    profiles = materialize(profiles)
    moments = profiles.select(
        *(F.expr(f"struct(avg({name}), stddev_pop({name}))") for name in FEATURES)
    ).first()
    scaled_features = [
        (F.expr(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if (stddev or 0) > _MIN_SPREAD
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))

    feature_vectors = profiles.select(
        array_to_vector(F.array(*scaled_features)).alias("features")
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=40, tol=0.01).fit(feature_vectors)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return profiles.withColumn("segment", _nearest_centroid(scaled_features, centroids))


def _nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(point, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
