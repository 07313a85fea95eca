"""K-means clustering of streaming query workloads by batch size and duration."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    ln,
    percentile_approx,
    struct,
)

from streamgauge.operators import batches
from streamgauge.storage.workspace import materialize_with_metrics

# Stop iterating once at most this fraction of the queries would be reassigned.
CONVERGENCE_THRESHOLD = 0.01

Point = tuple[float, float]


@dataclass(frozen=True)
class _ClusterStats:
    """The cluster means, reassignment count and farthest point from one k-means iteration."""

    means: dict[int, Point]
    moved: int
    farthest: Point | None


def cluster_workloads(progress: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each query's log-scale features, cluster number (by ascending size) and centroid.

    Lloyd's algorithm runs as one aggregation per iteration. Clusters are initialized from batch
    size quantiles instead of random points, so the result is deterministic.
    """
    quantiles = [i / num_clusters for i in range(1, num_clusters)]
    points, metrics = materialize_with_metrics(
        _build_feature_points(progress),
        total=count("*"),
        cuts=percentile_approx("log_rows", quantiles),
    )
    assignment = sum(
        (
            (col("log_rows") > boundary).cast("int")
            for boundary in metrics["cuts"] or ()
        ),
        lit(0),
    )
    centroids = _compute_cluster_stats(points, assignment, assignment, lit(0.0)).means
    while centroids:
        nearest = _nearest_centroid(centroids)
        stats = _compute_cluster_stats(
            points, nearest["label"], assignment, nearest["distance"]
        )
        can_reseed = len(centroids) < num_clusters and stats.farthest is not None
        if stats.moved <= CONVERGENCE_THRESHOLD * metrics["total"] and not can_reseed:
            break
        assignment, centroids = nearest["label"], stats.means
        if len(centroids) < num_clusters and stats.farthest is not None:
            # Reseed an empty cluster with the point farthest from its centroid.
            unused_label = min(set(range(num_clusters)) - centroids.keys())
            assignment = _nearest_centroid(centroids | {unused_label: stats.farthest})[
                "label"
            ]
            centroids = _compute_cluster_stats(
                points, assignment, assignment, lit(0.0)
            ).means

    sorted_labels = sorted(centroids, key=centroids.get)
    cluster_number = array_position(
        lit(sorted_labels).cast("array<int>"), assignment
    ).cast("int")

    def centroid_coordinate(axis: int) -> Column:
        coordinates = lit([centroids[label][axis] for label in sorted_labels]).cast(
            "array<double>"
        )
        return get(coordinates, col("cluster_no") - 1)

    return points.withColumn("cluster_no", cluster_number).withColumns(
        {
            "centre_rows": centroid_coordinate(0),
            "centre_duration": centroid_coordinate(1),
        }
    )


def _build_feature_points(progress: DataFrame) -> DataFrame:
    non_empty_batches = progress.filter("num_input_rows > 0 and batch_duration > 0")
    return (
        batches.deduplicate(
            non_empty_batches, "query_id", "num_input_rows", "batch_duration"
        )
        .groupBy("query_id")
        .agg(
            ln(avg("num_input_rows")).alias("log_rows"),
            ln(avg("batch_duration")).alias("log_duration"),
        )
    )


def _nearest_centroid(centroids: dict[int, Point]) -> Column:
    """Return the `distance` and `label` of the centroid nearest to each point."""
    candidates = ", ".join(
        f"struct(hypot(log_rows - {x!r}D, log_duration - {y!r}D) as distance, {label} as label)"
        for label, (x, y) in centroids.items()
    )
    return expr(f"array_min(array({candidates}))")


def _compute_cluster_stats(
    points: DataFrame, label: Column, previous_label: Column, distance: Column
) -> _ClusterStats:
    point = struct("log_rows", "log_duration")
    clusters = (
        points.withColumns(
            {"label": label, "former_label": previous_label, "distance": distance}
        )
        .groupBy("label")
        .agg(
            struct(avg("log_rows"), avg("log_duration")).alias("mean"),
            count_if(expr("label != former_label")).alias("moved"),
            F.max(struct("distance", point)).alias("farthest"),
            (F.min(point) != F.max(point)).alias("can_split"),
        )
        .collect()
    )
    farthest = max((row.farthest for row in clusters if row.can_split), default=None)
    return _ClusterStats(
        means={row.label: tuple(row.mean) for row in clusters},
        moved=sum(row.moved for row in clusters),
        farthest=tuple(farthest[1]) if farthest else None,
    )
