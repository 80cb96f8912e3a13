"""Cluster employees into traveller segments by their distribution of reported expense categories."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.functions.text import label, trim_to_null
from cuadre.operators.joins import skew_join
from cuadre.operators.running import with_running_aggregates, running_sum
from cuadre.plans.expenses.lines import read_reported_lines
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.workspace import (
    resolve_job_folder,
    materialize,
    materialize_and_measure,
)

# Over-clustering factor: the number of k-means clusters fitted per requested segment.
CLUSTERS_PER_SEGMENT = 8


def compute_category_shares(lines: DataFrame) -> DataFrame:
    """Compute each category's `share` of an employee's total `line_count`."""
    counts = lines.groupBy(
        trim_to_null("empleado").alias("cedula"), label("categoria").alias("categoria")
    ).count()
    counts = counts.dropna()
    totals = counts.groupBy("cedula").agg(F.sum("count").alias("line_count"))
    shares = skew_join(counts, totals, "cedula", "inner")
    return shares.select(
        "cedula",
        "line_count",
        "categoria",
        (F.col("count") / F.col("line_count")).alias("share"),
    )


def merge_centers(
    centers: list[np.ndarray], sizes: list[int], max_clusters: int
) -> list[list[float]]:
    """Merge down to `max_clusters`, choosing the pair that adds the least variance at each step (Ward linkage)."""
    clusters = [(center, size) for center, size in zip(centers, sizes) if size]

    def compute_merge_cost(pair: tuple[int, int]) -> float:
        (left, left_size), (right, right_size) = (clusters[index] for index in pair)
        return (
            left_size
            * right_size
            / (left_size + right_size)
            * np.sum((left - right) ** 2)
        )

    while len(clusters) > max_clusters:
        closest_pair = min(
            combinations(range(len(clusters)), 2), key=compute_merge_cost
        )
        points, weights = zip(
            *(clusters.pop(index) for index in reversed(closest_pair))
        )
        clusters.append((np.average(points, axis=0, weights=weights), sum(weights)))
    return [
        center.tolist()
        for center, _ in sorted(clusters, key=lambda cluster: -cluster[1])
    ]


def _build_profiles(shares: DataFrame) -> tuple[DataFrame, int]:
    """Return each employee's sparse `profile` of (`coordinate`, `share`) pairs, and the number of categories."""
    categories = materialize(
        shares.select("categoria", F.lit(0).alias("all")).distinct(), "categories"
    )
    category_index = with_running_aggregates(
        categories, ["all"], ["categoria"], {"number": running_sum(F.lit(1))}
    )
    pair = F.struct((F.col("number") - 1).cast("int").alias("coordinate"), "share")
    indexed_shares = skew_join(shares, category_index, "categoria", "inner")
    profiles = indexed_shares.groupBy("cedula").agg(
        F.sort_array(F.collect_list(pair)).alias("profile")
    )
    return materialize(profiles, "profiles"), categories.count()


def _to_sparse_vector(size: int) -> Column:
    """Convert `profile` to a sparse MLlib vector via JSON, the only way to build one without a Python UDF."""
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.col("profile.coordinate").alias("indices"),
        F.col("profile.share").alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(fields.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _assign_nearest_center(
    profiles: DataFrame, centers: list[list[float]]
) -> DataFrame:
    """Assign each distinct `profile` the index of its nearest center as `segment`."""
    means = profiles.sparkSession.createDataFrame(
        pa.table(
            {
                "coordinate": pa.array(range(len(centers[0])), pa.int32()),
                "means": list(zip(*centers)),
            }
        )
    )
    center_scores = [
        F.struct(
            float(np.dot(center, center))
            - 2 * F.sum(F.col("share") * F.col("means")[index]),
            F.lit(index),
        )
        for index, center in enumerate(centers)
    ]
    pairs = skew_join(
        profiles.select("member", F.inline("profile")), means, "coordinate", "inner"
    )
    nearest = pairs.groupBy("member").agg(
        F.array_min(F.array(center_scores))["col2"].alias("segment")
    )
    return profiles.join(nearest, "member").select("profile", "segment")


def assign_segments(shares: DataFrame, segments: int, seed: int = 0) -> DataFrame:
    """Assign each employee a `segment`, using all categories as features. Segment 0 is the largest.

    Running k-means directly with k=4 often wastes a cluster on a few employees with a single expense line.
    Instead, fit many small clusters, merge their centers and assign each employee to the nearest merged center.
    """
    profiles, num_categories = _build_profiles(shares)
    if not num_categories:
        return shares.select("cedula", F.lit(0).alias("segment"))
    distinct_df = profiles.groupBy("profile").agg(
        F.count("*").alias("employees"), F.min("cedula").alias("member")
    )
    distinct_df, metrics = materialize_and_measure(
        distinct_df, "distinct-profiles", profiles=F.count("*")
    )
    k = max(2, min(CLUSTERS_PER_SEGMENT * segments, metrics["profiles"]))
    points = distinct_df.select(
        _to_sparse_vector(num_categories).alias("features"), "employees"
    )
    model = KMeans(k=k, weightCol="employees", solver="row", seed=seed).fit(points)
    sizes = dict(
        model.transform(points).groupBy("prediction").sum("employees").collect()
    )
    centers = merge_centers(
        model.clusterCenters(),
        [sizes.get(cluster, 0) for cluster in range(k)],
        segments,
    )
    return skew_join(
        profiles, _assign_nearest_center(distinct_df, centers), "profile", "inner"
    ).drop("profile")


def compute_mean_profiles(members: DataFrame) -> DataFrame:
    """Compute each segment's `size` and its `mean_share` per category."""
    sizes = members.groupBy("segment").agg(F.count_distinct("cedula").alias("size"))
    sums = members.groupBy("segment", "categoria").agg(F.sum("share").alias("shares"))
    return skew_join(sums, sizes, "segment", "inner").select(
        "segment",
        "size",
        "categoria",
        (F.col("shares") / F.col("size")).alias("mean_share"),
    )


def compute_distances_to_mean(members: DataFrame, means: DataFrame) -> DataFrame:
    """Compute each employee's Euclidean `distance` to their segment's mean profile.

    Categories that an employee never used contribute the remainder of the mean's squared norm.
    """
    mean_squared = F.col("mean_share") ** 2
    squared_norms = means.groupBy("segment").agg(
        F.sum(mean_squared).alias("length"), F.count("*").alias("categories")
    )
    used_sums = (
        skew_join(members, means, ["segment", "categoria"], "inner")
        .groupBy("cedula", "line_count", "segment")
        .agg(
            F.sum((F.col("share") - F.col("mean_share")) ** 2).alias("gap"),
            F.sum(mean_squared).alias("covered"),
            F.count("*").alias("used"),
        )
    )
    unused_sum = F.when(
        F.col("used") < F.col("categories"), F.col("length") - F.col("covered")
    )
    distance = F.sqrt(F.col("gap") + F.greatest(unused_sum, F.lit(0.0))).alias(
        "distance"
    )
    return skew_join(used_sums, squared_norms, "segment", "inner").select(
        "cedula", "line_count", "segment", distance
    )


def traveller_segments(
    spark: SparkSession, source: str, output: str | None = None, *, segments: int = 4
) -> DataFrame:
    """Cluster employees into traveller segments and also publish each segment's size and mean profile."""
    shares = materialize(
        compute_category_shares(read_reported_lines(spark, source)), "category-shares"
    )
    members = materialize(
        skew_join(shares, assign_segments(shares, segments), "cedula", "inner"),
        "segment-members",
    )
    with VersionedDataset(
        spark, resolve_job_folder(spark, output, "traveller_segments")
    ).replace() as version:
        means = version.write("segments", compute_mean_profiles(members))
        return version.write("rows", compute_distances_to_mean(members, means))
