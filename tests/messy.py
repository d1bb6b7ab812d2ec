"""Small input tables, made up for the tests, in which odd rows are the rule.

Values are drawn from a few choices each, so nulls, repeats, ties and conflicts meet in every
combination. The standing delivery is unusual but sound; everything else is corrupted on purpose.
"""

from __future__ import annotations

import math
from random import Random

import pyarrow as pa

from larder.datasets import DATASETS
from larder.sources.inputs import INCOMING_TABLES, LINES_SCHEMA, STANDING_TABLES
from tests import shop

FIRST_ORDER_ID = 2**40
NAMES = [
    "Oat Milk",
    " oat milk ",
    'Pie, 9" "XL"',
    "Salt\\",
    "Café",
    "Café",
    "\t",
    "🍵",
]
LOAD_HOURS = [0, 0, 5.99, 6, 24, 30, 30.01, 54, 200]


def tables(seed: int) -> dict[str, pa.Table]:
    """Generate all tables for an input folder, keyed by table name."""
    rng = Random(seed)
    baseline = _generate_baseline_rows(rng)
    deliveries = [
        (STANDING_TABLES, baseline),
        (INCOMING_TABLES, _generate_incoming_rows(rng, baseline)),
    ]
    return {
        **{
            table_names[name]: shop.bronze_arrow_table(DATASETS[name], rows)
            for table_names, delivery in deliveries
            for name, rows in delivery.items()
        },
        "csv_lines": _generate_line_archive(rng),
        "gate_requests": pa.Table.from_pylist(
            [_generate_request(rng, request_id) for request_id in range(400)]
        ),
        **_generate_tpch_tables(rng),
    }


def tables_with_invalid_baseline(seed: int) -> dict[str, pa.Table]:
    """Like ``tables``, but the baseline violates all constraints except unique keys and non-null."""
    rng = Random(seed)
    rows = _generate_baseline_rows(rng)
    boundary_values = [0, -1, 2**31 - 1, -(2**31)]
    order_ids = [row[0] for row in rows["orders"]]
    item_values = [
        [-5, 2**63 - 1, *order_ids[55:70]],
        [0, -3, 99],
        boundary_values,
        [-1, 2, 2**31 - 1],
    ]
    corrupt_values = {
        "orders": [
            [0, -5, 7, -(2**63)],
            [0, -5, 2, 2**63 - 1],
            ["", "Prior", "prior", "train", "test"],
            *[boundary_values] * 3,
            [-0.0, -4.0, 400.0, math.inf],
        ],
        "products": [[0, -3], ["", " "], [0, 9], [0, 9]],
        "order_products_prior": item_values,
        "order_products_train": item_values,
    }
    # User 25 has two train orders, and one item appears in both the prior and train sets.
    injected_rows = {
        "orders": [
            (n, 25, "train" if n > 1 else "prior", n, 0, 0, None) for n in (1, 2, 3)
        ],
        "products": [],
        "order_products_prior": [(1, 1, 1, 0), (1, 2, 2, 0)],
        "order_products_train": [(1, 1, 1, 0), (2, 2, 1, 1), (3, 2, 1, 1)],
    }

    def build_corrupted_table(name: str) -> pa.Table:
        dataset = DATASETS[name]
        choices = corrupt_values[name]
        corrupted_rows = [
            [_maybe_corrupt(rng, *cell, 0.08) for cell in zip(row, choices)]
            for row in rows[name]
        ]
        rows_by_key = {
            tuple(row[: len(dataset.key)]): row
            for row in [*corrupted_rows, *injected_rows[name]]
        }
        return shop.bronze_arrow_table(dataset, rows_by_key.values())

    return tables(seed) | {
        STANDING_TABLES[name]: build_corrupted_table(name) for name in corrupt_values
    }


def _generate_baseline_rows(rng: Random) -> dict[str, list]:
    """Generate skewed rows: user 1 has over a third of orders. Order numbers have gaps and ties."""
    order_ids = iter(rng.sample(range(FIRST_ORDER_ID, FIRST_ORDER_ID + 400), 400))
    orders = []
    items = {"prior": [], "train": [], "test": []}
    for user_id in range(1, 21):
        eval_sets = ["prior"] * (60 if user_id == 1 else rng.randint(0, 7))
        for index, eval_set in enumerate(
            [*eval_sets, rng.choice(["prior", "train", "test"])]
        ):
            order_id, order_number = next(order_ids), index + rng.randint(1, 2)
            days_since_prior = rng.choice(
                [None, 0.0, 1.5, 7.0, 30.0, math.nan if user_id == 2 else 3.0]
            )
            day = rng.choice([0, 3, 6])
            hour = rng.choice([0, 11, 23])
            orders.append(
                (order_id, user_id, eval_set, order_number, day, hour, days_since_prior)
            )
            frequent_products = rng.choice([[1, 2, 3], [1, 2, 3], [4, 5], [6]])
            basket = dict.fromkeys(
                [*frequent_products, *rng.sample(range(7, 28), rng.randint(0, 3))]
            )
            items[eval_set] += [
                (order_id, product_id, cart_position, rng.randint(0, 1))
                for cart_position, product_id in enumerate(basket, start=1)
            ]
    return {
        "orders": orders,
        "products": [
            (product_id, rng.choice(NAMES), rng.randint(1, 4), rng.randint(1, 3))
            for product_id in range(1, 31)
        ],
        "aisles": [(1, "tea"), (2, "tea"), (3, " Tea"), (4, "rice"), (5, "unused")],
        "departments": [(1, "dry"), (2, "dry"), (3, "cold"), (4, "unused")],
        "order_products_prior": items["prior"],
        "order_products_train": items["train"],
    }


def _generate_incoming_rows(rng: Random, baseline: dict[str, list]) -> dict[str, list]:
    """Generate incoming rows by randomly dropping, duplicating and corrupting baseline rows."""
    order_ids = [None, 0, -1, 7, 8, *(row[0] for row in baseline["orders"][58:64])]
    product_ids = [None, 0, -1, 1, 2, 31, 32, 99]
    item_values = [order_ids, product_ids, [None, 0, 9], [None, -1, 0, 1, 2]]
    corrupt_values = {
        "orders": [
            order_ids,
            [None, 0, 1, 2, 3, 77],
            [None, "", "Prior", "prior ", "prior", "train", "test"],
            [None, 0, 1, 2, 2**31 - 1],
            [None, -1, 7, 4],
            [None, -1, 24, 4],
            [None, -0.5, -0.0, 31.0, math.nan, math.inf],
        ],
        "products": [
            product_ids,
            [None, "", "  ", *NAMES],
            [None, 0, 1, 2, 9],
            [None, -1, 2, 9],
        ],
        "order_products_prior": item_values,
        "order_products_train": item_values,
    }

    def make_incoming_row(row: tuple, choices: list[list]) -> tuple:
        values = [
            _maybe_corrupt(rng, value, replacements, 0.07)
            for value, replacements in zip(row, choices)
        ]
        return (*values, rng.choice(LOAD_HOURS))

    def sample_copy_count(name: str) -> int:
        return rng.choice(
            [0, 2, *[1] * 12] if "order_products" in name else [0, 1, 1, 2, 4]
        )

    return {
        name: [
            make_incoming_row(row, choices)
            for row in baseline[name]
            for _ in range(sample_copy_count(name))
        ]
        for name, choices in corrupt_values.items()
    }


def _generate_line_archive(rng: Random) -> pa.Table:
    product_rows = [
        (product_id, name, 1, 7) for product_id, name in enumerate(NAMES, start=200)
    ]
    drops = {
        "sound": shop.with_extra_rows(
            products=product_rows, orders=["", "   ", '"23","+2","test",3,0,0,""']
        ),
        "empty basket": shop.with_extra_rows(orders=[(15, 3, "prior", 1, 0, 0, None)]),
        "a/b=c": shop.with_extra_rows(
            orders=[(11, 0, "Prior ", 1, 9, 0, -2.5)], products=['5,"",,']
        ),
        "no train items": {"order_products_train": []},
        "..": shop.with_extra_rows(
            products=["105,Tea, loose,2,8", "106,Tea,2.0,x"],
            order_products_prior=[
                "1,2,3",
                "1,2,3,4,",
                "1,2,2147483648,0",
                f"{2**63},1,1,1",
            ],
        ),
        "bad train item": shop.with_extra_rows(order_products_train=["14,101,3,yes"]),
        "bad order": shop.with_extra_rows(orders=["15,3,prior,1,0,0,soon"]),
    }
    files = {
        (drop, DATASETS[name].file_name): shop.csv_lines(DATASETS[name], rows)
        for drop, overrides in drops.items()
        for name, rows in (shop.ROWS | overrides).items()
    }
    files["sound", "aisles.csv"][0] = '"AISLE_ID",Aisle'
    files["sound", "notes.txt"] = ["all done", "1,2"]
    files["stray", "Orders.csv"] = files["sound", "orders.csv"]
    files["swapped", "products.csv"] = [
        "product_name,product_id,aisle_id,department_id",
        "1,1,1,1",
    ]
    files["swapped", "aisles.csv"] = ["aisle_id, aisle"]
    files["swapped", "orders.csv"] = ["", *files["sound", "orders.csv"]]
    lines = [
        (*file_key, text)
        for file_key, file_lines in files.items()
        for text in file_lines
    ]
    numbered_lines = [(3 * index - 50, *line) for index, line in enumerate(lines)]
    return shop.arrow_table(
        rng.sample(numbered_lines, len(numbered_lines)), LINES_SCHEMA
    )


def _generate_request(rng: Random, request_id: int) -> dict:
    def generate_check_result() -> dict | None:
        check_type = rng.choice(["ROW_RULE", "REFERENTIAL_INTEGRITY", "UNIQUENESS"])
        fields = {
            "dataset": _maybe_corrupt(rng, "feed", [None, "Feed"]),
            "check_name": rng.choice([None, "", "a", "b", "c"]),
            "check_type": _maybe_corrupt(
                rng, check_type, [None, "uniqueness", "EQUALITY"]
            ),
            "status": _maybe_corrupt(
                rng, rng.choice(["PASS", "FAIL"]), [None, "RUNNING"]
            ),
            "severity": _maybe_corrupt(
                rng, rng.choice(["ERROR", "WARNING"]), [None, "INFO"]
            ),
        }
        return _maybe_corrupt(rng, fields, [None])

    total, invalid = rng.choice(
        [(0, 0), (500, 0), (500, 0), (500, 5), (500, 6), (3, 1)]
    )
    rate = invalid / max(total, 1)
    perturbed_rates = [rate * (1 + 1e-10), rate * (1 + 1e-8)]
    return {
        "request_id": request_id,
        "dataset": _maybe_corrupt(rng, "feed", [None, "", " \t"]),
        "total_rows": _maybe_corrupt(rng, total, [None, -1, 1]),
        "valid_rows": _maybe_corrupt(rng, total - invalid, [None, 2**63 - 1]),
        "invalid_rows": _maybe_corrupt(rng, invalid, [-1, 2**63 - 1]),
        "error_rate": _maybe_corrupt(
            rng, rate, [None, math.nan, -math.inf, *perturbed_rates], 0.15
        ),
        "warning_rows": _maybe_corrupt(
            rng, rng.choice([0, 0, total]), [None, total + 1]
        ),
        "checked_at": shop.hour(request_id),
        "checks": _maybe_corrupt(
            rng,
            [generate_check_result() for _ in range(rng.randint(0, 3))],
            [None],
            0.1,
        ),
    }


def _generate_tpch_tables(rng: Random) -> dict[str, pa.Table]:
    def sample_column(size: int, *choices) -> list:
        return rng.choices(choices, k=size)

    return {
        "customer": pa.table(
            {"c_custkey": range(6), "c_acctbal": sample_column(6, None, -1.0, 0.0, 5.0)}
        ),
        "orders": pa.table(
            {
                "o_orderkey": range(12),
                "o_custkey": sample_column(12, None, *range(8)),
                "o_orderstatus": sample_column(12, None, "F", "O"),
            }
        ),
        "lineitem": pa.table(
            {
                "l_orderkey": sample_column(50, *range(14)),
                "l_linenumber": sample_column(50, None, 1, 2, 3),
                "l_linestatus": sample_column(50, None, "F", "f", "O"),
            }
        ),
    }


def _maybe_corrupt(rng: Random, value, replacements: list, probability: float = 0.03):
    return rng.choice(replacements) if rng.random() < probability else value
