"""Classify products into departments using only their names.

Each word votes for the department in which it is most common, weighted by the square of that
department's share of its occurrences. Words common to all departments, such as sizes, carry little
weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
)

from larder.functions.csv_text import is_blank
from larder.operators.joins import flag_matches, lookup_join

# Smoothing term added to each word's product count to avoid overconfidence in rare words.
SHRINKAGE = 2

# A sequence of Unicode letters, combining marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_products_to_classify(
    incoming_products: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return the named incoming products that are new or have a missing or unknown department."""
    named_products = incoming_products.filter(
        col("product_id").isNotNull() & ~is_blank("product_name")
    )
    flagged_products = flag_matches(
        named_products, products, ["product_id"], "published"
    )
    return (
        flag_matches(flagged_products, departments, ["department_id"], "placed")
        .filter("NOT (published AND placed)")
        .selectExpr(
            "product_id", "product_name", "department_id AS stated_department_id"
        )
        .distinct()
    )


def compute_word_votes(products: DataFrame) -> DataFrame:
    """Return each catalogue ``word`` with its most common ``department_id`` and ``vote`` weight."""
    return (
        products.select(explode(_words()).alias("word"), "department_id")
        .groupBy("word", "department_id")
        .agg(count("*").alias("n"))
        .groupBy("word")
        .agg(
            expr("min_by(department_id, (-n, department_id)) AS department_id"),
            expr(f"pow(max(n) / (sum(n) + {SHRINKAGE}), 2) AS vote"),
        )
    )


def suggest_departments(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``suggested_department_id``, learned from ``products``, to rows with a ``product_name``.

    Names with no known words fall back to the largest department.
    """
    department_sizes = products.groupBy("department_id").count()
    largest_department = department_sizes.orderBy(
        desc("count"), "department_id"
    ).first()
    if largest_department is None and not df.isEmpty():
        raise ValueError("There are no products to learn departments from")
    words = df.select("product_name").distinct().withColumn("word", explode(_words()))
    predictions = (
        lookup_join(words, compute_word_votes(products), ["word"], "inner")
        .groupBy("product_name", "department_id")
        .agg(expr("float(sum(vote)) AS votes"))
        .groupBy("product_name")
        .agg(
            expr(
                "min_by(department_id, (-votes, department_id)) AS suggested_department_id"
            )
        )
    )
    classified_df = lookup_join(df, predictions, ["product_name"])
    if largest_department is None:
        return classified_df
    return classified_df.fillna(
        {"suggested_department_id": largest_department.department_id}
    )


def _words() -> Column:
    return array_distinct(
        regexp_extract_all(lower("product_name"), lit(WORD_PATTERN), 0)
    )
