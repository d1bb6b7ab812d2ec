import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from larder.llm import mixing
from larder.llm.mixing import plan_mixture, assign_cyclic_weights, mix
from tests.comparing import assert_rows_equal
from tests.llm.corpus import table

SOURCE_SIZES = {
    "B": 30,
    "a": 900,
    "b10": 200,
    "b9": 15,
    "é": 300,
    "￮": 1,
    "😀": 60,
    None: 150,
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    rows = [
        {"doc_id": doc_id, "source": source, "text": "w " * rng.randrange(60) or None}
        for doc_id, source in enumerate(sources)
    ]
    return table(spark, rows)


def expected_targets(
    sizes: dict, weights: dict, budget_share: float, max_epochs: float
) -> dict:
    targets = {}
    budget = budget_share * sum(sizes.values())
    while unallocated := sizes.keys() - targets.keys():
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = [
            source
            for source in unallocated
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        ]
        for source in capped or unallocated:
            targets[source] = min(
                budget_per_weight * weights[source], max_epochs * sizes[source]
            )
    return targets


def test_weights_cycle_over_sources_by_code_point_with_null_last(docs):
    assert dict(assign_cyclic_weights(docs).collect()) == dict(
        zip(SOURCE_SIZES, cycle([5, 2, 1]))
    )


@pytest.mark.parametrize(
    "share, epochs, band_bits", [(1.5, 2, (8, 16)), (0.4, 1.5, (1, 2)), (9, 3, (8, 16))]
)
def test_source_allocations_match_water_filling_targets(
    docs, monkeypatch, share, epochs, band_bits
):
    monkeypatch.setattr(mixing, "BAND_BITS", band_bits)
    rows_by_source = defaultdict(list)
    for row in plan_mixture(docs, assign_cyclic_weights(docs), share, epochs).collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = expected_targets(
        sizes, dict(zip(SOURCE_SIZES, cycle([5, 2, 1]))), share, epochs
    )

    assert {
        source: len(rows) for source, rows in rows_by_source.items()
    } == SOURCE_SIZES
    for source, rows in rows_by_source.items():
        [(source_size, target)] = {(row.source_size, row.target) for row in rows}
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        sampled_size = sum(row.size * row.copies for row in rows)
        assert abs(sampled_size - target) <= max(row.size for row in rows) / 2
        assert all(abs(row.copies - target / source_size) < 1 for row in rows)


def test_mix_matches_planned_copies_and_depends_on_seed_not_partitioning(docs):
    weights_df = assign_cyclic_weights(docs)
    copies = Counter(
        {row.doc_id: row.copies for row in plan_mixture(docs, weights_df).collect()}
    )
    expected = [row for row in docs.collect() for _ in range(copies[row.doc_id])]
    assert_rows_equal(mix(docs.repartition(5), weights_df), expected)
    assert (
        Counter(row.doc_id for row in mix(docs, weights_df, seed=1).collect()) != copies
    )


def test_reallocates_budget_from_sources_without_weight_or_words(spark):
    texts = {"kept": "a b", "zero": "c", "unlisted": "d", "wordless": " "}
    docs = table(
        spark,
        ({"doc_id": 1, "source": source, "text": texts[source]} for source in texts),
    )
    weights_df = spark.sql(
        "VALUES ('kept', 1), ('zero', 0), ('wordless', 9) AS t(source, weight)"
    )
    assert [row.source for row in mix(docs, weights_df, budget_share=1).collect()] == [
        "kept"
    ] * 2
