"""K-means segmentation of projects by their mix of driver families."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from hellometer.operators.enrich import with_driver_family
from hellometer.operators.joins import join_lookup
from hellometer.session import collect_bounded, run_in_parallel, materialize
from hellometer.sources.catalog import MAX_CATALOG_ROWS
from hellometer.sources.tables import TableSpec

SEGMENTS = TableSpec(
    "project_segments",
    "segment int, projects bigint, families array<string>, mean array<double>",
)


def segment_projects(
    activity: DataFrame, output: str, n_segments: int = 8, n_init: int = 4
) -> DataFrame:
    """Cluster projects by each family's share of their handshakes, keeping the best of ``n_init`` k-means runs.

    Writes each segment's size and centroid. Returns each project's ``segment`` and its Euclidean ``distance``
    from that centroid.
    """
    spark = activity.sparkSession
    families, vectors = _build_share_vectors(activity)
    if len(families) > 1:
        estimators = [
            KMeans(k=n_segments, seed=seed, tol=1e-3, predictionCol="segment")
            for seed in range(n_init)
        ]
        models = run_in_parallel(
            spark, lambda estimator: estimator.fit(vectors), estimators
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(vectors)
    else:
        assignments = vectors.withColumn("segment", lit(0))

    centroids = assignments.groupBy("segment").agg(
        count("*").alias("projects"),
        lit(families).alias("families"),
        array(*(expr(f"avg(shares[{index}])") for index in range(len(families)))).alias(
            "mean"
        ),
    )
    table = SEGMENTS.open(spark, output)
    table.replace(centroids)
    squared_diffs = "zip_with(shares, mean, (share, usual) -> pow(share - usual, 2))"
    distance = f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance"
    with_centroids = join_lookup(assignments, table.read(), "segment", spread_by="gid")
    return with_centroids.selectExpr("gid", "handshakes", "segment", distance)


def _build_share_vectors(activity: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the sorted families in use and each project's ``shares`` vector in the same order."""
    counts = with_driver_family(activity).groupBy("gid", "family").count()
    family_mixes = counts.groupBy("gid").agg(
        F.sum("count").alias("handshakes"),
        expr("map_from_entries(collect_list(struct(family, count))) AS mix"),
    )
    family_mixes = materialize(family_mixes, "family-mixes")
    distinct_families = family_mixes.selectExpr("explode(map_keys(mix))").distinct()
    families = sorted(
        row[0]
        for row in collect_bounded(
            distinct_families, MAX_CATALOG_ROWS, "the list of families"
        )
    )
    vectors = family_mixes.withColumn(
        "families", lit(families).cast("array<string>")
    ).selectExpr(
        "gid",
        "handshakes",
        "transform(families, family -> zeroifnull(mix[family]) / handshakes) AS shares",
    )
    return families, vectors.withColumn("features", array_to_vector(col("shares")))
