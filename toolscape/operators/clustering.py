"""K-means clustering that avoids empty clusters and reports exact cluster means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    element_at,
    expr,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from toolscape.functions.aggregates import varies
from toolscape.functions.binning import map_labels
from toolscape.sources.scratch import materialize
from toolscape.sources.tables import create_small_table

_SEED = 7
_MAX_ITERATIONS = 100
# Training converges once no centroid moves further than this many standard deviations.
_TOLERANCE = 0.02
# Maximum fraction of points that may be closer to another cluster's mean than to their own.
_MAX_REASSIGNED_FRACTION = 0.01
_SQUARED_DISTANCE_EPSILON = 1e-20


def standardise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to mean 0 and population standard deviation 1. Nulls and constant columns become 0."""
    column_stats = df.agg(
        *(when(varies(name), array(avg(name), stddev_pop(name))) for name in columns)
    ).first()
    return df.withColumns(
        {
            name: zeroifnull((col(name) - stats[0]) / stats[1]) if stats else lit(0.0)
            for name, stats in zip(columns, column_stats)
        }
    )


def k_means(
    points: DataFrame, feature_cols: Sequence[str], k: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster standardised points into ``k`` segments, or one per distinct point if there are fewer than ``k``.

    Returns the points with their 1-based ``segment`` and their ``distance`` from its mean, and
    a summary of each segment's ``size`` and mean. ``points`` is scanned several times.
    """
    centroids, summaries = _refine_centroids(
        points, feature_cols, _fit_centroids(points, feature_cols, k), k
    )
    segment_ids = {
        summary.centre: segment_id
        for segment_id, summary in enumerate(summaries, start=1)
    }
    schema = ", ".join(
        [
            "segment int",
            "size bigint",
            *(f"mean_{name} double" for name in feature_cols),
        ]
    )
    summary_df = create_small_table(
        points.sparkSession,
        [(segment_ids[cluster], *stats) for cluster, *stats in summaries],
        schema,
    )
    means = lit([list(summary[2:]) for summary in summaries]).cast(
        "array<array<double>>"
    )
    assignments = (
        _assign_clusters(points, feature_cols, centroids)
        .withColumn("segment", map_labels(col("centre"), segment_ids).cast("int"))
        .withColumn("_mean", element_at(means, col("segment")))
    )
    distance = sqrt(
        _squared_distance(
            feature_cols, [f"_mean[{index}]" for index in range(len(feature_cols))]
        )
    )
    return (
        assignments.select(*points.columns, "segment", distance.alias("distance")),
        summary_df,
    )


def _fit_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int
) -> list[list[float]]:
    distinct_points = materialize(points.groupBy(*feature_cols).count())
    first_rows = distinct_points.select(*feature_cols).take(k + 1)
    if len(first_rows) <= k:
        return sorted(map(list, first_rows)) or [[0.0] * len(feature_cols)]
    weighted = distinct_points.select(
        array_to_vector(array(*feature_cols)).alias("features"), "count"
    )
    model = KMeans(
        k=k, weightCol="count", seed=_SEED, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    ).fit(weighted)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _refine_centroids(
    points: DataFrame, feature_cols: Sequence[str], centroids: list, k: int
) -> tuple[list, list[Row]]:
    """Run Lloyd iterations to convergence, reseeding empty clusters. Return the centroids and cluster summaries."""
    for _ in range(_MAX_ITERATIONS):
        summaries = _summarise_clusters(points, feature_cols, centroids)
        means = [summary[2:] for summary in summaries]
        if not means:
            return centroids, summaries
        assignments = _assign_clusters(points, feature_cols, centroids).select(
            *feature_cols, col("centre").alias("before")
        )
        new_cluster = lit([summary.centre for summary in summaries])[col("centre")]
        reassigned_fraction, (max_squared_distance, *farthest_point) = (
            _assign_clusters(assignments, feature_cols, means)
            .agg(
                avg((col("before") != new_cluster).cast("int")),
                F.max(struct("square", *feature_cols)),
            )
            .first()
        )
        needs_reseed = (
            len(means) < k and max_squared_distance > _SQUARED_DISTANCE_EPSILON
        )
        if reassigned_fraction <= _MAX_REASSIGNED_FRACTION and not needs_reseed:
            return centroids, summaries
        centroids = [*means, farthest_point] if needs_reseed else means
    raise RuntimeError(f"The segments did not settle within {_MAX_ITERATIONS} passes")


def _squared_distance(
    feature_cols: Sequence[str], coord_exprs: Sequence[str]
) -> Column:
    return expr(
        " + ".join(
            f"({name} - {coord}) * ({name} - {coord})"
            for name, coord in zip(feature_cols, coord_exprs)
        )
    )


def _assign_clusters(
    points: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the index of each point's nearest centroid (``centre``) and the squared distance to it (``square``)."""
    squared_distances = array(
        *(
            _squared_distance(feature_cols, [f"{coord!r}D" for coord in centroid])
            for centroid in centroids
        )
    )
    return points.withColumn("_squares", squared_distances).selectExpr(
        "*",
        "array_min(_squares) AS square",
        "int(array_position(_squares, array_min(_squares))) - 1 AS centre",
    )


def _summarise_clusters(
    points: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> list[Row]:
    """Collect the size and mean of each non-empty cluster: at most one row per centroid."""
    return sorted(
        _assign_clusters(points, feature_cols, centroids)
        .groupBy("centre")
        .agg(count("*"), *map(avg, feature_cols))
        .collect()
    )
