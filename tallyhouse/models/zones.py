"""Cluster large sets of geographic points into zones with k-means.

MLlib runs on a grid of weighted cells, whose count is bounded by the size of the globe rather than
the data volume. The resulting centroids are then refined on all points until convergence, which
usually takes two passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.tables import literal_table
from tallyhouse.sources.workspace import materialize, materialize_with_metrics

Point = tuple[float, float]

CELLS_PER_DEGREE = 10
# Refinement stops when an iteration would reduce the squared error by less than this fraction.
CONVERGENCE_TOLERANCE = 0.005

_ZONE_SCHEMA = """
    zone int, centre_lat double, centre_lng double, point_count bigint, squared_error double"""


class Zone(NamedTuple):
    """A centroid and summary statistics for the points assigned to it."""

    position: Point
    points: int
    error: float
    mean: Point
    farthest: Point


def _fit_initial_centroids(points: DataFrame, k: int, seed: int) -> list[Point]:
    cell_keys = [F.floor(F.col(axis) * CELLS_PER_DEGREE) for axis in ("lat", "lng")]
    means = [F.avg(axis).alias(axis) for axis in ("lat", "lng")]
    grid = points.groupBy(*cell_keys).agg(*means, F.count("*").alias("weight"))
    cells, metrics = materialize_with_metrics(grid.select("lat", "lng", "weight"))
    if metrics["rows"] <= k or k == 1:
        return [(row.lat, row.lng) for row in cells.take(k)]
    vectors = VectorAssembler(inputCols=["lat", "lng"], outputCol="features").transform(
        cells
    )
    model = KMeans(k=k, seed=seed, weightCol="weight", tol=0.01).fit(vectors)
    return [(float(lat), float(lng)) for lat, lng in model.clusterCenters()]


def _assign_points_to_zones(
    points: DataFrame, centroids: Sequence[Point]
) -> list[Zone]:
    """Assign points to the nearest centroid in one pass; return non-empty zones in position order."""
    centroids = sorted(centroids)
    # One expression per centroid is several times faster than a lambda over an array, provided the
    # JVM compiles the generated code. A null check per expression would make it too large for that.
    non_null_points = points.selectExpr(
        "coalesce(lat, 0D) AS lat", "coalesce(lng, 0D) AS lng"
    )
    offsets = [(f"(lat - ({lat!r}D))", f"(lng - ({lng!r}D))") for lat, lng in centroids]
    squared_distances = ", ".join(
        f"{d_lat} * {d_lat} + {d_lng} * {d_lng}" for d_lat, d_lng in offsets
    )
    assignments = non_null_points.selectExpr(
        "*",
        f"array({squared_distances}) AS distances",
        "array_min(distances) AS error",
        "array_position(distances, error) - 1 AS centre",
    )
    zones = assignments.groupBy("centre").agg(
        F.count("*"),
        F.sum("error"),
        F.struct(F.avg("lat"), F.avg("lng")),
        F.struct(F.max_by("lat", "error"), F.max_by("lng", "error")),
    )
    return [Zone(centroids[index], *stats) for index, *stats in sorted(zones.collect())]


def _total_error(zones: Sequence[Zone]) -> float:
    return sum(zone.error for zone in zones)


def _refine_centroids(
    points: DataFrame, centroids: Sequence[Point], k: int
) -> list[Zone]:
    """Run Lloyd's algorithm, seeding missing zones from the highest-error zones' farthest points."""
    zones = _assign_points_to_zones(points, centroids)
    while _total_error(zones) > 0:
        if num_missing := k - len(zones):
            worst_zones = sorted(zones, key=lambda zone: zone.error, reverse=True)[
                :num_missing
            ]
            zones = _assign_points_to_zones(
                points, [z.position for z in zones] + [z.farthest for z in worst_zones]
            )
            continue
        updated_zones = _assign_points_to_zones(points, [zone.mean for zone in zones])
        if _total_error(updated_zones) >= (1 - CONVERGENCE_TOLERANCE) * _total_error(
            zones
        ):
            break
        zones = updated_zones
    return zones


def cluster_points(points: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Cluster distinct (`lat`, `lng`) points into `k` zones, or one per point if there are fewer.

    Distance is Euclidean in degrees. Zones are numbered from south to north and are never empty.
    """
    points = materialize(points)
    centroids = _fit_initial_centroids(points, k, seed)
    zones = _refine_centroids(points, centroids, k) if centroids else []
    rows = [
        (zone_id, *zone.position, zone.points, zone.error)
        for zone_id, zone in enumerate(zones, start=1)
    ]
    return literal_table(points.sparkSession, rows, _ZONE_SCHEMA)
