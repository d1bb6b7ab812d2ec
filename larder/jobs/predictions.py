"""Jobs that fit a model on the standing delivery and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.learning.departments import find_products_to_classify, suggest_departments
from larder.learning.intervals import predict_intervals
from larder.learning.recommendations import mark_hits, recommend
from larder.learning.reorders import predict_reorders
from larder.learning.segments import segment_users
from larder.plans.lake import open_lake
from larder.sources.inputs import incoming, standing


def reorder_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each product in a user's history is in their next order.

    The scores rank a "buy it again" list. Rows in the ``holdout`` fold have labels not used in
    training, so the model can be evaluated directly on the result.
    """
    delivery = standing(spark, folder)
    return predict_reorders(delivery.orders, delivery.prior, delivery.train)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten products each user has not yet purchased, based on prior baskets.

    ``is_hit`` flags recommendations that appear in the user's train order.
    """
    delivery = standing(spark, folder)
    return mark_hits(
        recommend(delivery.orders, delivery.prior), delivery.orders, delivery.train
    )


def user_segments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster users into eight segments by department mix.

    ``squared_distance`` measures how far a user is from the segment centroid. Each segment's size
    and mean mix are written to ``segment_profiles``.
    """
    delivery = standing(spark, folder)
    result = segment_users(delivery.orders, delivery.prior, delivery.products)
    open_lake(spark, output).gold.publish({"segment_profiles": result.segments})
    return result.users


def order_interval_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict days since the prior order for each test order from the user's earlier intervals.

    The actual interval is returned for comparison but is not used to make the prediction.
    """
    return predict_intervals(standing(spark, folder).orders)


def department_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a department from the name of each incoming product that is new or has no known one.

    A product without a department blocks its delivery; the suggestion speeds up the correction.
    """
    delivery = standing(spark, folder)
    unclassified_df = find_products_to_classify(
        incoming(spark, folder).products, delivery.products, delivery.departments
    )
    return suggest_departments(unclassified_df, delivery.products)
