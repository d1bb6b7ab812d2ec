import numpy as np

from larder.jobs.predictions import reorder_prediction
from larder.learning.reorders import predict_reorders
from larder.sources.inputs import standing
from tests import shop
from tests.comparing import assert_rows_equal, connect_duckdb

EXAMPLES_SQL = """
    WITH bought AS (FROM order_products_prior JOIN basket_orders USING (order_id)),
    again AS (FROM order_products_train JOIN basket_orders USING (order_id)),
    users AS (
        SELECT user_id, bool_or(eval_set = 'train') AS labelled FROM basket_orders
        WHERE eval_set IN ('train', 'test') GROUP BY user_id
    )
    SELECT DISTINCT user_id, product_id,
        if(labelled, if(user_id % 5 = 0, 'holdout', 'fit'), 'score'),
        if(labelled, (again.order_id IS NOT NULL)::INTEGER, NULL)
    FROM bought JOIN users USING (user_id) LEFT JOIN again USING (user_id, product_id)
"""


def test_model_meets_auc_and_brier_score_targets_on_holdout_users(
    spark, learnable_folder
):
    rows = reorder_prediction(spark, learnable_folder).collect()
    base_rate = np.mean([row.label for row in rows if row.fold == "fit"])
    label, probability = np.array([row[3:] for row in rows if row.fold == "holdout"]).T

    auc = np.mean(probability[label == 1, None] > probability[None, label == 0])
    assert auc >= 0.75
    assert np.mean((probability - label) ** 2) < np.mean((base_rate - label) ** 2)


def test_holdout_labels_are_reported_without_leaking_into_predictions(
    spark, odd_folder
):
    data = standing(spark, odd_folder)
    predicted_df = predict_reorders(data.orders, data.prior, data.train)
    assert_rows_equal(
        predicted_df.drop("probability"),
        connect_duckdb(odd_folder).sql(EXAMPLES_SQL).fetchall(),
    )
    assert not predicted_df.filter("fold = 'holdout' AND label = 1").isEmpty()
    assert all(0 <= row.probability <= 1 for row in predicted_df.collect())

    non_holdout_df = data.train.join(
        data.orders.filter("user_id % 5 = 0"), "order_id", "anti"
    )
    predicted_without_holdout_df = predict_reorders(
        data.orders, data.prior, non_holdout_df
    )
    assert_rows_equal(
        predicted_without_holdout_df.drop("label"), predicted_df.drop("label")
    )


def test_falls_back_to_purchase_frequency_without_labels(spark):
    orders = [row for row in shop.ROWS["orders"] if row[2] == "prior"]
    data = shop.delivery(spark, orders=[*orders, (14, 1, "test", 4, 2, 0, None)])
    predicted_df = predict_reorders(data.orders, data.prior, data.train.limit(0))
    assert_rows_equal(
        predicted_df.selectExpr("product_id", "fold", "label", "round(probability, 2)"),
        [
            (101, "score", None, 1.0),
            (102, "score", None, 0.33),
            (103, "score", None, 0.67),
        ],
    )


def test_single_class_labels_produce_valid_probabilities(spark):
    data = shop.delivery(spark, order_products_train=[(14, 104, 1, 0)])
    rows = predict_reorders(data.orders, data.prior, data.train).collect()
    assert len(rows) == 4 and all(0 <= row.probability <= 1 for row in rows)
