"""K-means clustering of weather points into climate zones by monthly mean temperature.

Clusters are initialized from quantile buckets of the annual mean, so the result is deterministic and never
fits worse than those buckets. MLlib's DataFrame k-means does not accept initial centroids, so the loop is
implemented here. Each iteration runs one aggregation that collects a 12-element centroid per zone.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    array_size,
    avg,
    col,
    collect_list,
    count_if,
    expr,
    floor,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from hazeline.operators.numbering import add_row_numbers
from hazeline.sources.scratch import checkpointed

# The mean profile of each zone, or None for an empty zone.
Centroids = list[list[float] | None]

_MONTHS = 12
_TOLERANCE = 1e-9


def build_monthly_profiles(weather: DataFrame) -> DataFrame:
    """Compute the ``profile`` of monthly means and the ``annual_mean`` for each point with all twelve months."""
    return (
        weather.where(col("temp_mean").isNotNull())
        .groupBy("point_id", F.month("date").alias("month"))
        .agg(avg("temp_mean").alias("mean"))
        .groupBy("point_id")
        .agg(sort_array(collect_list(struct("month", "mean")))["mean"].alias("profile"))
        .where(array_size("profile") == _MONTHS)
        .withColumn("annual_mean", _array_sum(col("profile")) / _MONTHS)
    )


def cluster_climate_zones(
    weather: DataFrame, n_zones: int = 6, max_reassigned_fraction: float = 0.005
) -> DataFrame:
    """Assign each point to a ``zone`` and compute its ``distance`` from that zone's centroid.

    Iteration stops when at most ``max_reassigned_fraction`` of the points are closer to another centroid.
    """
    profiles = checkpointed(
        add_row_numbers(
            checkpointed(build_monthly_profiles(weather)),
            ["annual_mean", "point_id"],
            "rank",
        )
    )
    n_points = profiles.count()
    zone = _quantile_bucket(col("rank") - 1, n_points, n_zones)
    centroids, _ = _compute_centroids(profiles, zone, lit(False), n_zones)
    while True:
        distance = _centroid_distances(centroids)[zone]
        seeds = _reseed_empty_cluster(centroids, profiles, distance)
        seed_distances = _centroid_distances(seeds)
        min_distance = array_min(seed_distances)
        nearest_zone = (array_position(seed_distances, min_distance) - 1).cast("int")
        next_centroids, n_reassigned = _compute_centroids(
            profiles, nearest_zone, min_distance < distance - _TOLERANCE, n_zones
        )
        if seeds is centroids and n_reassigned <= max_reassigned_fraction * n_points:
            return profiles.select(
                "point_id",
                "annual_mean",
                zone.alias("zone"),
                distance.alias("distance"),
            )
        zone, centroids = nearest_zone, next_centroids


def _quantile_bucket(index: Column, n_points: int, n_zones: int) -> Column:
    """Map a 0-based index to one of ``n_zones`` near-equal buckets, with the larger buckets first."""
    bucket_size, remainder = divmod(n_points, n_zones)
    return greatest(
        floor(index / (bucket_size + 1)),
        floor(try_divide(index - remainder, lit(bucket_size))),
    ).cast("int")


def _compute_centroids(
    profiles: DataFrame, zone: Column, is_reassigned: Column, n_zones: int
) -> tuple[Centroids, int]:
    """Return the centroid of each zone and the number of points that match ``is_reassigned``."""
    centroid_expr = expr(
        "array(" + ", ".join(f"avg(profile[{month}])" for month in range(_MONTHS)) + ")"
    )
    zone_stats = (
        profiles.groupBy(zone.alias("zone"))
        .agg(centroid_expr, count_if(is_reassigned))
        .collect()
    )
    centroids = {zone_id: centroid for zone_id, centroid, _ in zone_stats}
    return [centroids.get(zone_id) for zone_id in range(n_zones)], sum(
        count for _, _, count in zone_stats
    )


def _reseed_empty_cluster(
    centroids: Centroids, profiles: DataFrame, distance: Column
) -> Centroids:
    """Reseed the first empty cluster with the point farthest from its centroid, unless every point fits exactly."""
    if None not in centroids:
        return centroids
    farthest = (
        profiles.where(distance > _TOLERANCE)
        .orderBy(distance.desc(), "point_id")
        .select("profile")
        .first()
    )
    empty_index = centroids.index(None)
    return (
        [*centroids[:empty_index], farthest.profile, *centroids[empty_index + 1 :]]
        if farthest
        else centroids
    )


def _centroid_distances(centroids: Centroids) -> Column:
    def distance_to(centroid: Column) -> Column:
        return sqrt(
            _array_sum(zip_with(centroid, "profile", lambda a, b: (a - b) * (a - b)))
        )

    return transform(
        from_json(lit(json.dumps(centroids)), "array<array<double>>"), distance_to
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
