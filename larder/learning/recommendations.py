"""Recommend products that a user has not bought yet.

The model factorises the user-product purchase count matrix, so it trains on all order items in
linear time (Hu et al., "Collaborative Filtering for Implicit Feedback Datasets", 2008). Users are
clustered by their normalised factors, with the cluster id in the ``taste`` column. The catalogue is
ranked once per cluster, and each user gets their cluster's top products that they have not bought.
Scoring therefore scales with users plus products, and every product remains a candidate.
"""

from __future__ import annotations

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    from_json,
    lit,
    posexplode,
    row_number,
)

from larder.analytics.users import join_items_to_orders
from larder.operators.joins import flag_matches, lookup_join, anti_join
from larder.operators.sequences import number_rows
from larder.runtime import map_concurrently
from larder.sources.scratch import materialize

NUM_LATENT_FACTORS = 16
NUM_USER_CLUSTERS = 64
ITERATIONS = 8
REGULARIZATION = 0.3

_RANKS_PER_PAGE = 4096
_USER_PRODUCT_KEY = ["user_id", "product_id"]


def recommend(
    orders: DataFrame, prior_items: DataFrame, places: int = 10, seed: int = 1
) -> DataFrame:
    """Return up to ``places`` top products per user, among those bought only by other users."""
    purchase_counts = (
        join_items_to_orders(prior_items, orders).groupBy(*_USER_PRODUCT_KEY).count()
    )
    purchases = materialize(purchase_counts, "bought")
    if purchases.isEmpty():
        return purchases.selectExpr(
            "user_id", "1 AS place", "product_id", "0D AS score"
        )
    user_clusters, rankings = _rank_by_user_cluster(*_factorize(purchases, seed), seed)

    # For a user who has bought n products, the top n + places leave enough after excluding those.
    page_end = f"least(page + {_RANKS_PER_PAGE - 1}, depth)"
    candidate_ranks = (
        user_clusters.withColumn("depth", col("partners") + places)
        .selectExpr("*", f"explode(sequence(1, depth, {_RANKS_PER_PAGE})) AS page")
        .repartition("user_id", "page")
        .selectExpr("user_id", "taste", f"explode(sequence(page, {page_end})) AS rank")
    )
    candidates = anti_join(
        candidate_ranks.join(rankings, ["taste", "rank"]), purchases, _USER_PRODUCT_KEY
    )
    position = (
        row_number().over(Window.partitionBy("user_id").orderBy("rank")).alias("place")
    )
    return candidates.select("user_id", position, "product_id", "score").filter(
        col("place") <= places
    )


def mark_hits(
    recommendations: DataFrame, orders: DataFrame, holdout_items: DataFrame
) -> DataFrame:
    """Add ``is_hit``: whether the user went on to buy the recommended product."""
    return flag_matches(
        recommendations,
        join_items_to_orders(holdout_items, orders),
        _USER_PRODUCT_KEY,
        "is_hit",
    )


def _factorize(purchases: DataFrame, seed: int) -> list[DataFrame]:
    """Fit ALS and return the users and the products, with their latent factors in ``features``.

    ``partners`` is the number of distinct products per user, or of distinct buyers per product.
    """
    spark = purchases.sparkSession

    def build_id_mapping(key: str) -> DataFrame:
        # ALS only supports 32-bit ids.
        interaction_counts = purchases.groupBy(key).agg(count("*").alias("partners"))
        return number_rows(interaction_counts, [], [key], f"{key}_number")

    id_mappings = map_concurrently(spark, build_id_mapping, _USER_PRODUCT_KEY)
    ratings = purchases
    for key, id_mapping in id_mappings.items():
        ratings = lookup_join(ratings, id_mapping.drop("partners"), [key], "inner")
    model = (
        ALS(
            rank=NUM_LATENT_FACTORS,
            maxIter=ITERATIONS,
            regParam=REGULARIZATION,
            implicitPrefs=True,
        )
        .setParams(
            userCol="user_id_number", itemCol="product_id_number", ratingCol="count"
        )
        .setNumBlocks(spark.sparkContext.defaultParallelism)
        .setSeed(seed)
        .fit(ratings)
    )
    return [
        materialize(
            id_mappings[key].join(factors, expr(f"id = {key}_number")), "factors"
        )
        for key, factors in zip(
            _USER_PRODUCT_KEY, (model.userFactors, model.itemFactors)
        )
    ]


def _rank_by_user_cluster(
    user_factors: DataFrame, product_factors: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return each user's cluster (``taste``) and each product's per-cluster score and rank."""
    vectors = user_factors.withColumn("features", array_to_vector("features"))
    unit_vectors = Normalizer(inputCol="features", outputCol="direction").transform(
        vectors
    )
    model = KMeans(
        k=NUM_USER_CLUSTERS, seed=seed, featuresCol="direction", predictionCol="taste"
    ).fit(unit_vectors)
    centroids_json = json.dumps(
        [centroid.tolist() for centroid in model.clusterCenters()]
    )
    product_scores = product_factors.select(
        "*", posexplode(from_json(lit(centroids_json), "array<array<double>>"))
    ).selectExpr(
        "pos AS taste",
        "product_id",
        "aggregate(zip_with(col, features, (c, f) -> c * f), 0D, (sum, x) -> sum + x) AS score",
    )
    return (
        model.transform(unit_vectors).select("user_id", "partners", "taste"),
        number_rows(product_scores, ["taste"], [desc("score"), "product_id"], "rank"),
    )
