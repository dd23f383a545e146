"""Cluster loans by their missed-installment paths over the first six months.

Runs k-means on the distinct paths, weighted by loan count. Centroids are initialised by grouping
on the last month's arrears, so the result is deterministic and never worse than that baseline.
MLlib's k-means does not accept initial centroids, so each iteration runs as one small aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    col,
    count,
    forall,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    transform,
    when,
    zip_with,
)

from loanmart.models.cases import clamp
from loanmart.sources.scratch import materialize

PATH_MONTHS = 6
CLUSTER_COUNT = 5

Centroid = list[float]


def build_missed_installment_paths(loan_months: DataFrame) -> DataFrame:
    """Return an array of missed installments in months 1 to 6 for each loan present in all six."""
    mob = col("mob")
    missed = clamp("installments_missed", 0, PATH_MONTHS)
    missed_by_month = [
        max_by(missed, when(mob == month, col("snapshot_date")))
        for month in range(1, PATH_MONTHS + 1)
    ]
    return (
        loan_months.filter(mob.between(1, PATH_MONTHS))
        .groupBy("loan_id")
        .agg(array(*missed_by_month).alias("missed_path"))
        .filter(forall("missed_path", isnotnull))
    )


def cluster_loans(
    loan_months: DataFrame, model_path: str, num_clusters: int = CLUSTER_COUNT
) -> DataFrame:
    """Return each loan's path, assigned cluster and squared distance to the cluster centroid.

    Cluster centroids and sizes are written to `model_path`, which must not already exist.
    """
    loans = materialize(build_missed_installment_paths(loan_months))
    # Six values from 0 to 6 give at most 117,649 distinct paths, regardless of the loan count.
    paths = materialize(loans.groupBy("missed_path").agg(count("*").alias("loans")))
    centroids = _fit_centroids(paths, num_clusters)
    nearest = _nearest_centroid(centroids)
    (
        paths.groupBy(nearest.cluster_no.alias("cluster_no"))
        .agg(F.sum("loans").alias("loan_count"))
        .withColumn("mean_path", _centroids_literal(centroids)[col("cluster_no")])
        .write.parquet(str(model_path))
    )
    assignments = paths.select("missed_path", nearest.alias("nearest"))
    return loans.join(broadcast(assignments), "missed_path").select(
        "loan_id", "missed_path", "nearest.cluster_no", "nearest.squared_distance"
    )


def _fit_centroids(paths: DataFrame, num_clusters: int) -> list[Centroid]:
    """Run Lloyd's algorithm to convergence, guaranteed as each iteration lowers total distance."""
    initial_assignment = struct(
        lit(0.0).alias("squared_distance"),
        least(col("missed_path")[PATH_MONTHS - 1], lit(num_clusters - 1)).alias(
            "cluster_no"
        ),
    )
    centroids = [
        cluster.mean for cluster in _summarize_clusters(paths, initial_assignment)
    ]
    while centroids:
        clusters = _summarize_clusters(paths, _nearest_centroid(centroids))
        new_centroids = [cluster.mean for cluster in clusters]
        farthest = max(cluster.farthest for cluster in clusters)
        if len(new_centroids) < num_clusters and farthest.squared_distance > 0:
            new_centroids.append([float(missed) for missed in farthest.missed_path])
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids


def _summarize_clusters(paths: DataFrame, assignment: Column) -> list[Row]:
    """Collect the `mean` path and `farthest` member of each non-empty cluster, in cluster order."""
    path = col("missed_path")
    weight = col("loans")
    mean = array(
        *[F.sum(path[month] * weight) / F.sum(weight) for month in range(PATH_MONTHS)]
    )
    farthest = F.max(struct("assigned.squared_distance", path))
    return sorted(
        paths.withColumn("assigned", assignment)
        .groupBy("assigned.cluster_no")
        .agg(mean.alias("mean"), farthest.alias("farthest"))
        .collect()
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return the `squared_distance` and `cluster_no` of the centroid nearest to `missed_path`."""

    def compute_distance(centroid: Column, index: Column) -> Column:
        diffs = zip_with("missed_path", centroid, lambda missed, mean: missed - mean)
        distance = aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
        return struct(distance.alias("squared_distance"), index.alias("cluster_no"))

    return array_min(transform(_centroids_literal(centroids), compute_distance))


def _centroids_literal(centroids: Sequence[Centroid]) -> Column:
    return lit(list(centroids)).cast("array<array<double>>")
