import numpy as np
import pytest

from larder.jobs.predictions import user_segments
from larder.learning.segments import segment_users
from larder.plans.lake import open_lake
from tests import shop
from tests.comparing import assert_rows_equal, connect_duckdb

ITEM_COUNTS_SQL = """
    SELECT user_id, histogram(department_id)
    FROM order_products_prior JOIN basket_orders USING (order_id) JOIN products USING (product_id)
    GROUP BY user_id
"""


def test_segments_explain_user_profile_variance(spark, learnable_folder, tmp_path):
    users = user_segments(spark, learnable_folder, str(tmp_path)).collect()
    stored = (
        open_lake(spark, str(tmp_path)).gold.table("segment_profiles").read().collect()
    )
    item_counts = dict(connect_duckdb(learnable_folder).sql(ITEM_COUNTS_SQL).fetchall())
    departments = sorted(set().union(*item_counts.values()))
    counts = np.array(
        [[item_counts[row.user_id].get(d, 0) for d in departments] for row in users]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    _, items, segments, distances = np.array(users).T

    assert len(users) == len(item_counts) and list(items) == list(counts.sum(axis=1))
    assert {row.segment for row in stored} == set(segments) <= set(range(8))
    for segment, size, mean_profile in stored:
        members = profiles[segments == segment]
        centroid = members.mean(axis=0)
        assert size == len(members)
        assert mean_profile == pytest.approx(
            {d: x for d, x in zip(departments, centroid) if x}
        )
        assert distances[segments == segment] == pytest.approx(
            ((members - centroid) ** 2).sum(1)
        )
    assert distances.sum() <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_users_with_same_department_mix_share_segment_regardless_of_volume(spark):
    items = [
        (11, 101, 1, 0),
        (12, 102, 1, 0),
        (21, 101, 1, 0),
        (21, 999, 2, 0),
        (99, 103, 1, 0),
    ]
    data = shop.delivery(spark, order_products_prior=items)
    result = segment_users(data.orders, data.prior, data.products)
    assert_rows_equal(result.users, [(1, 2, 0, 0.0), (2, 1, 0, 0.0)])


def test_profiles_support_high_department_cardinality(spark):
    ids = range(1, 3001)
    data = shop.delivery(
        spark,
        products=[(i, "thing", 1, i) for i in ids],
        order_products_prior=[(11 if i > 1000 else 21, i, 1, 0) for i in ids],
    )
    result = segment_users(data.orders, data.prior, data.products)
    assert_rows_equal(result.users.drop("segment"), [(1, 2000, 0.0), (2, 1000, 0.0)])
    assert_rows_equal(
        result.segments.selectExpr("users", "size(mean_profile)"),
        [(1, 1000), (1, 2000)],
    )
