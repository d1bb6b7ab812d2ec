import math
from statistics import mean

from larder.datasets import ORDERS
from larder.jobs.predictions import order_interval_prediction
from larder.learning.intervals import predict_intervals
from larder.sources.inputs import standing
from tests import shop


def predictions(spark, intervals, actual):
    """Predict days per user, given past intervals and a test order after ``actual`` days."""
    history = [
        (0, user, "prior", 2, 0, 0, days)
        for user in intervals
        for days in intervals[user]
    ]
    test_orders = [(user, user, "test", 9, 0, 0, actual) for user in intervals]
    predicted_df = predict_intervals(
        shop.create_bronze_df(spark, ORDERS, [*history, *test_orders])
    )
    return dict(predicted_df.select("user_id", "predicted_days").collect())


def test_interval_predictions_outperform_global_mean_baseline(spark, learnable_folder):
    train_df = standing(spark, learnable_folder).orders.filter("eval_set = 'train'")
    (global_mean,) = train_df.selectExpr("avg(days_since_prior_order)").first()
    rows = order_interval_prediction(spark, learnable_folder).dropna().collect()
    mae = mean(abs(row.predicted_days - row.actual_days) for row in rows)
    assert mae <= 0.9 * mean(abs(global_mean - row.actual_days) for row in rows)


def test_predictions_stay_in_range_for_invalid_or_missing_history(spark):
    intervals = {
        1: [2.0, 4.0],
        2: [2.0, 4.0, None],
        3: [400.0, math.inf],
        4: [math.nan],
        5: [],
    }
    days = predictions(spark, intervals, actual=None)
    assert 0 <= days[1] == days[2] < days[4] == days[5] < days[3] <= 30
    assert predictions(spark, intervals, actual=29.0) == days


def test_predicts_range_midpoint_without_training_data(spark):
    assert predictions(spark, {1: [None]}, actual=3.0) == {1: 15.0}
