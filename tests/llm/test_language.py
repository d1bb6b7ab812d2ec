import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from larder.llm.language import (
    fit_language_model,
    identify_languages,
    with_code_lengths,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    table,
)

# Syllables for three synthetic languages.
LANGUAGE_SYLLABLES = {
    "aa": "ka ti no su ra".split(),
    "bb": "ka ti nö sch ung".split(),
    "cc": "да ни ко ra su".split(),
}
TRAINING_TEXTS = {
    lang: [generate_text(seed, 60, syllables) for seed in range(8)]
    for lang, syllables in LANGUAGE_SYLLABLES.items()
}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        {"lang": lang, "text": text}
        for lang, texts in TRAINING_TEXTS.items()
        for text in texts
    ]
    rows += [{"text": "no language"}, {"lang": "dd"}, {"lang": "ee", "text": ""}]
    return table(spark, rows)


def contexts(text: str, order: int):
    """Yield each byte of the text with its preceding contexts, longest first."""
    padded = b"\xff" * order + text.encode()
    for i in range(order, len(padded)):
        yield padded[i], [padded[i - length : i] for length in range(order, -1, -1)]


def expected_bits(training_texts: list[str], text: str, order: int) -> float:
    context_counts = defaultdict(Counter)
    for byte, byte_contexts in (
        pair for example in training_texts for pair in contexts(example, order)
    ):
        for context in byte_contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for byte, byte_contexts in contexts(text, order):
        excluded = set()
        for counts in (
            context_counts[context]
            for context in byte_contexts
            if context in context_counts
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize(
    ("order", "grams_per_task"), [(0, 10**6), (4, 10**6), (6, 10**6), (4, 150), (6, 0)]
)
def test_code_lengths_match_reference_implementation(
    spark, examples, order, grams_per_task
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(99, 40, syllables)
            for syllables in LANGUAGE_SYLLABLES.values()
        ),
    ] * 2
    model = fit_language_model(examples, order, grams_per_task)
    assert model.languages == list(LANGUAGE_SYLLABLES)
    rows = collect_sorted(with_code_lengths(documents(spark, texts), model))
    for row, text in zip(rows, texts, strict=True):
        expected = [
            expected_bits(training_texts, text or "", order)
            for training_texts in TRAINING_TEXTS.values()
        ]
        assert row.bits == pytest.approx(expected)


def test_pruned_trees_respect_size_limit_and_probabilities_sum_to_one(examples):
    trees = fit_language_model(
        examples, order=3, grams_per_task=150
    ).common.trees.values()
    assert 100 < sum(np.count_nonzero(tree.grams) for tree in trees) <= 150
    for tree in trees:
        for context in (b" ka", b"sch", b"zzz", b"ti "):
            ngrams = int.from_bytes(b"\x01" + context) << 8 | np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams, 3)).sum() == pytest.approx(1)


def test_identifies_language_of_unseen_documents_from_full_text(spark, examples):
    mostly_bb = f"{generate_text(1, 3000, LANGUAGE_SYLLABLES['aa'])} {generate_text(2, 300_000, LANGUAGE_SYLLABLES['bb'])}"
    texts = [
        *(
            generate_text(50, 12, syllables)
            for syllables in LANGUAGE_SYLLABLES.values()
        ),
        mostly_bb,
        None,
        "",
        "12 + 3 😀",
    ]
    rows = collect_sorted(
        identify_languages(documents(spark, texts), fit_language_model(examples))
    )
    assert [row.lang_pred for row in rows] == [
        *LANGUAGE_SYLLABLES,
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [row.score for row in rows] == pytest.approx([1, 1, 1, 1, 0, 0, 0], abs=0.01)


@pytest.mark.parametrize("grams_per_task", [0, 1000])
def test_ties_resolve_to_first_language_in_sort_order(spark, grams_per_task):
    training_df = table(spark, [{"lang": lang, "text": "same"} for lang in ("y", "x")])
    model = fit_language_model(training_df, grams_per_task=grams_per_task)
    [row] = identify_languages(documents(spark, ["some"]), model).collect()
    assert (row.lang_pred, row.score) == ("x", 0.5)


def test_language_is_undetermined_without_training_examples(spark):
    docs = documents(spark, ["some"])
    [row] = identify_languages(docs, fit_language_model(docs)).collect()
    assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


def test_rare_context_join_preserves_rows_and_columns(spark, examples):
    model = fit_language_model(examples, grams_per_task=150)
    conflicting_columns = [
        "_digest",
        "_rest",
        "_size",
        "_lengths",
        "digest",
        "gram",
        "bits",
    ]
    base_df = documents(spark, [generate_text(7, 20, LANGUAGE_SYLLABLES["cc"]), None])
    docs = base_df.union(base_df).selectExpr(
        "*", *(f"7 AS {name}" for name in conflicting_columns)
    )
    result_df = identify_languages(docs, model)
    assert result_df.columns == [*docs.columns, "lang_pred", "score", "bits_per_byte"]
    rows = collect_sorted(result_df)
    assert [row.lang_pred for row in rows] == ["cc", "cc", "und", "und"]
    assert {row[name] for row in rows for name in conflicting_columns} == {7}
    assert identify_languages(docs.limit(0), model).collect() == []
