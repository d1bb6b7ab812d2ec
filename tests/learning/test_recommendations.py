import math
from collections import Counter, defaultdict

from larder.jobs.predictions import product_recommendations
from larder.learning.recommendations import recommend
from tests import shop
from tests.comparing import assert_rows_equal, connect_duckdb


def products_by_user(folder, items_table):
    query = f"SELECT user_id, product_id FROM {items_table} JOIN basket_orders USING (order_id)"
    products = defaultdict(set)
    for user, product in connect_duckdb(folder).sql(query).fetchall():
        products[user].add(product)
    return products


def test_recommends_up_to_ten_unpurchased_products_per_user(spark, odd_folder):
    history = products_by_user(odd_folder, "order_products_prior")
    ground_truth = products_by_user(odd_folder, "order_products_train")
    sold = set().union(*history.values())
    recommendations = defaultdict(list)
    for row in sorted(product_recommendations(spark, odd_folder).collect()):
        recommendations[row.user_id].append(row)

    assert (
        set(recommendations) <= set(history)
        and min(len(sold - seen) for seen in history.values()) < 10
    )
    for user, seen in history.items():
        rows, candidates = recommendations[user], sold - seen
        scores = [row.score for row in rows]
        assert [row.place for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & candidates) == len(rows)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        assert all(row.is_hit == (row.product_id in ground_truth[user]) for row in rows)


def test_recommendations_outperform_popularity_baseline(spark, learnable_folder):
    history = products_by_user(learnable_folder, "order_products_prior")
    ground_truth = products_by_user(learnable_folder, "order_products_train")
    buyer_counts = Counter(product for seen in history.values() for product in seen)
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            ground_truth[user].intersection(
                [product for product in ranking if product not in seen][:10]
            )
        )
        for user, seen in history.items()
    )
    hits = product_recommendations(spark, learnable_folder).filter("is_hit").count()
    assert hits > baseline_hits


def test_recommends_co_purchased_products_regardless_of_cart_position(spark):
    # Each user buys four of five products: 100-104 for odd user IDs, 200-204 for even ones.
    def get_products(user):
        return range(200 - user % 2 * 100, 205 - user % 2 * 100)

    users = range(1, 41)
    data = shop.delivery(
        spark,
        orders=[(user, user, "prior", 1, 0, 0, None) for user in users],
        order_products_prior=[
            (user, product, 10 * product, 0)
            for user in users
            for product in get_products(user)
            if product != get_products(user)[user % 5]
        ],
    )
    top_products_df = recommend(data.orders, data.prior, places=1).select(
        "user_id", "product_id"
    )
    assert_rows_equal(
        top_products_df, [(user, get_products(user)[user % 5]) for user in users]
    )
