"""Segment users by the departments they buy from."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, lit

from larder.analytics.users import join_items_to_orders
from larder.operators.joins import lookup_join
from larder.operators.sequences import number_rows
from larder.sources.scratch import STAGING_FORMAT, StagedResult, materialize


class Segmentation(NamedTuple):
    """Segment assignments (``users``) and each segment's size and mean profile (``segments``)."""

    users: DataFrame
    segments: DataFrame


def segment_users(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    num_segments: int = 8,
    seed: int = 1,
) -> Segmentation:
    """Cluster users with k-means on their profiles: each department's share of their items.

    Using shares rather than counts makes wholesale accounts and households comparable. Profiles
    are sparse, so they scale to any number of departments, and a segment's mean profile omits
    departments that none of its users buy from.
    """
    assignments = _assign_segments(
        _build_user_profiles(orders, items, products), num_segments, seed
    )
    shares = assignments.select("user_id", "total_items", "segment", inline("profile"))
    segment_sizes = assignments.groupBy("segment").agg(count("*").alias("users"))
    share_sums = shares.groupBy("segment", "department_id").agg(
        F.sum("share").alias("share")
    )
    mean_shares = materialize(
        lookup_join(share_sums, segment_sizes, ["segment"]).selectExpr(
            "* EXCEPT (share)", "share / users AS mean"
        ),
        "segment-means",
    )
    centroids = mean_shares.groupBy("segment", "users").agg(
        expr(
            "map_from_entries(collect_list(struct(department_id, mean))) AS mean_profile"
        ),
        expr("sum(mean * mean) AS from_origin"),
    )
    # ||x - c||^2 = ||c||^2 + sum(x * (x - 2c)), so only a user's non-zero shares need a term.
    distances = (
        shares.join(mean_shares, ["segment", "department_id"])
        .groupBy("user_id", "total_items", "segment")
        .agg(expr("sum(share * (share - 2 * mean)) AS own"))
        .join(centroids.select("segment", "from_origin"), "segment")
        .withColumn("squared_distance", expr("greatest(from_origin + own, 0)"))
    )
    return Segmentation(
        users=distances.select("user_id", "total_items", "segment", "squared_distance"),
        segments=centroids.drop("from_origin"),
    )


def _build_user_profiles(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute ``total_items`` and department shares for each user.

    The shares are returned as both a ``profile`` array and a sparse ``features`` vector.
    """
    departments = products.select("department_id").dropna().distinct()
    department_indices = number_rows(departments, [], ["department_id"], "axis")
    product_departments = products.select("product_id", "department_id").join(
        department_indices, "department_id"
    )
    profiles = (
        join_items_to_orders(items, orders)
        .join(product_departments, "product_id")
        .groupBy("user_id", "axis", "department_id")
        .count()
        .groupBy("user_id")
        .agg(
            expr("sum(count) AS total_items"),
            expr(
                "sort_array(collect_list(struct(axis, department_id, count))) AS counts"
            ),
        )
        .selectExpr(
            "* EXCEPT (counts)",
            """transform(counts, c -> struct(
                int(c.axis - 1) AS index, c.department_id, c.count / total_items AS share
            )) AS profile""",
        )
    )
    # Spark SQL cannot build a sparse vector, so write its struct and read it back as a VectorUDT.
    vector_struct_sql = f"""struct(0Y AS type, {department_indices.count()} AS size,
        profile.index AS indices, profile.share AS values) AS features"""
    staged = StagedResult.of(profiles.selectExpr("*", vector_struct_sql), "profiles")
    schema = staged.rows.schema[:-1].add("features", VectorUDT())
    return orders.sparkSession.read.load(staged.folder, STAGING_FORMAT, schema)


def _assign_segments(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    # The block solver, which Spark prefers for sparse vectors, fails with fewer than k profiles.
    kmeans = KMeans(k=num_segments, seed=seed, predictionCol="segment", solver="row")
    return kmeans.fit(profiles).transform(profiles)
