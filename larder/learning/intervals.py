"""Predict the number of days until a user's next order.

Order frequency is specific to each user, so the prediction is the user's mean interval, shrunk
towards the population mean more strongly when there are fewer observations. The prior weight is
estimated from the data as the ratio of within-user to between-user variance (Bühlmann credibility).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    least,
    lit,
    var_pop,
    zeroifnull,
)

from larder.functions.expressions import safe_divide
from larder.marts.model import IS_ELIGIBLE, IS_TEST
from larder.operators.joins import lookup_join

# The source data caps intervals at this many days.
INTERVAL_CAP = 30.0

# Lower bound on the between-user variance, whose estimate can be zero or negative.
_MIN_VARIANCE = 1e-6


def predict_intervals(orders: DataFrame) -> DataFrame:
    """Return ``predicted_days`` for each test order, fitted on prior and train orders only."""
    user_stats = (
        orders.filter(IS_ELIGIBLE)
        .filter("days_since_prior_order >= 0 AND NOT isnan(days_since_prior_order)")
        .withColumn("days", least("days_since_prior_order", lit(INTERVAL_CAP)))
        .groupBy("user_id")
        .agg(
            *map(
                expr, ["count(*) AS n", "avg(days) AS mean", "var_pop(days) AS spread"]
            )
        )
    )
    prior_mean, prior_weight = _estimate_population_prior(user_stats)
    smoothed_mean = safe_divide(
        expr("n * mean") + prior_weight * prior_mean, col("n") + prior_weight
    )
    return lookup_join(orders.filter(IS_TEST), user_stats, ["user_id"]).select(
        "order_id",
        "user_id",
        col("days_since_prior_order").alias("actual_days"),
        least(coalesce(smoothed_mean, lit(prior_mean)), lit(INTERVAL_CAP)).alias(
            "predicted_days"
        ),
    )


def _estimate_population_prior(user_stats: DataFrame) -> tuple[float, float]:
    """Return the prior mean interval and its weight as an equivalent number of observations."""
    prior_mean, within_variance, variance_of_means, mean_inverse_count = (
        user_stats.select(
            coalesce(avg("mean"), lit(INTERVAL_CAP / 2)),
            zeroifnull(safe_divide("sum(n * spread)", "sum(n - 1)")),
            zeroifnull(var_pop("mean")),
            zeroifnull(expr("avg(1 / n)")),
        ).first()
    )
    between_variance = max(
        variance_of_means - within_variance * mean_inverse_count, _MIN_VARIANCE
    )
    return prior_mean, within_variance / between_variance
