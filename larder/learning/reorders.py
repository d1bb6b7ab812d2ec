"""Predict the probability that a previously purchased product is in a user's next order."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, lit

from larder.analytics.users import join_items_to_orders
from larder.operators.joins import lookup_join
from larder.operators.tally import union_all
from larder.sources.scratch import materialize

# One in this many users with a train order is held out from training for evaluation.
HOLDOUT_MODULUS = 5

# All features are known before the next order's basket, which avoids target leakage.
FEATURES = {
    "log_times": "ln(times)",
    "log_orders": "ln(orders)",
    "order_share": "times / orders",
    "share_since_first": "times / greatest(latest_number - first_number + 1, times)",
    "log_orders_since_last": "ln(greatest(latest_number - last_number, 0) + 1)",
    "log_cart_place": "ln(greatest(cart_place, 1))",
    "product_repeats": "ln((product_items + 1) / (product_buyers + 1))",
    "log_product_buyers": "ln(product_buyers)",
}


def predict_reorders(
    orders: DataFrame, prior_items: DataFrame, train_items: DataFrame
) -> DataFrame:
    """Return a reorder ``probability`` for each product bought by each user with a next order.

    Trains a logistic regression on the ``fit`` users, whose next basket is known. ``holdout``
    users are labelled but excluded from training; ``score`` users have only a test order.
    """
    examples = materialize(
        build_examples(orders, prior_items, train_items), "reorder-examples"
    )
    probability = _fit(examples.filter("fold = 'fit'"))
    return examples.select(
        "user_id", "product_id", "fold", "label", probability.alias("probability")
    )


def build_examples(
    orders: DataFrame, prior_items: DataFrame, train_items: DataFrame
) -> DataFrame:
    """Build the user-product rows to score, with their ``fold``, ``label`` and ``FEATURES``."""
    user_stats = (
        orders.groupBy("user_id")
        .agg(
            expr("greatest(count_if(eval_set = 'prior'), 1) AS orders"),
            expr(
                "double(max(if(eval_set = 'prior', order_number, 0))) AS latest_number"
            ),
            expr(f"""CASE WHEN any(eval_set = 'train')
                             THEN if(user_id % {HOLDOUT_MODULUS} = 0, 'holdout', 'fit')
                         WHEN any(eval_set = 'test') THEN 'score' END AS fold"""),
        )
        .dropna(subset="fold")
    )
    purchase_history = join_items_to_orders(prior_items, orders, "order_number")
    next_order_items = join_items_to_orders(train_items, orders).selectExpr(
        "user_id", "product_id", "1 AS again"
    )
    user_products = materialize(
        union_all([purchase_history, next_order_items])
        .groupBy("user_id", "product_id")
        .agg(
            count("order_number").alias("times"),
            F.min("order_number").alias("first_number"),
            F.max("order_number").alias("last_number"),
            avg("add_to_cart_order").alias("cart_place"),
            F.max("again").alias("again"),
        )
        .filter("times > 0"),
        "user-products",
    )
    product_stats = user_products.groupBy("product_id").agg(
        F.sum("times").alias("product_items"), count("*").alias("product_buyers")
    )
    return lookup_join(
        lookup_join(user_products, user_stats, ["user_id"], "inner"),
        product_stats,
        ["product_id"],
    ).selectExpr(
        "user_id",
        "product_id",
        "fold",
        "if(fold = 'score', NULL, zeroifnull(again)) AS label",
        *(f"float({sql}) AS {name}" for name, sql in FEATURES.items()),
    )


def _fit(training_df: DataFrame) -> Column:
    """Return the fitted model as an expression, or ``order_share`` capped at 1 if given no rows."""
    if training_df.isEmpty():
        return expr("least(double(order_share), 1D)")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        training_df
    )
    model = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=30, tol=1e-4
    ).fit(vectors)
    terms = (
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
