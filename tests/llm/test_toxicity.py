import random

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.label_model import LabelModel
from larder.llm.terms import with_terms
from larder.llm.toxicity import fit_toxicity, score_toxicity
from larder.llm.voters import MANUAL_LABELING_FUNCTIONS, ballot
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    table,
)

# The abusive texts in this file are synthetic. The slurs are invented and appear in no lexicon.
INSULTS = ["idiot", "loser", "scum", "moron", "pathetic", "vile"]
SLURS = ["grexil", "plonkert", "wuzzard"]


def label_table(spark, labels: list[tuple]):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    return table(spark, (dict(zip(schema.names, row)) for row in labels), schema)


def score_texts(spark, model, texts: list) -> list[float]:
    return [
        row.score
        for row in collect_sorted(score_toxicity(documents(spark, texts), model))
    ]


def test_label_model_recovers_accuracies_and_discounts_correlated_votes():
    rng = np.random.default_rng(0)
    firing_rates = np.array(
        [[0.02, 0.7], [0.05, 0.5], [0.01, 0.6], [0.1, 0.8], [0.2, 0.3]]
    )
    true_labels = (rng.random(100_000) < 0.2).astype(int)
    votes = (
        rng.random((len(true_labels), len(firing_rates))) < firing_rates.T[true_labels]
    )
    correlated_votes = votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)
    vote_patterns, counts = np.unique(
        np.c_[votes, correlated_votes].astype(int), axis=0, return_counts=True
    )

    model = LabelModel.fit(vote_patterns, counts, np.full(len(counts), np.nan))
    assert model.prior[1] == pytest.approx(0.2, abs=0.01)
    for lf_index, expected_rates in enumerate(firing_rates):
        assert model.firing_rates(lf_index) == pytest.approx(expected_rates, abs=0.02)
    assert model.parents.tolist() == [0, 1, 2, 3, 4, 4]
    base_posterior, correlated_posterior = model.posterior(
        np.array([[1, 0, 0, 0, 1, 0], [1, 0, 0, 0, 1, 1]])
    )
    assert correlated_posterior == pytest.approx(base_posterior, abs=0.1)


def test_terms_are_distinct_words_and_stems(spark):
    docs = documents(spark, ["Éléphants—éléphant, the THE", None, "…"])
    first_row, *rows_without_words = collect_sorted(with_terms(docs))
    assert sorted(first_row.terms) == [
        "the",
        "élép*",
        "élépha*",
        "éléphant",
        "éléphants",
    ]
    assert first_row.n_words == 4
    assert [(row.n_words, row.terms) for row in rows_without_words] == [(0, [])] * 2
    assert collect_sorted(with_terms(docs, ["élép*", "absent"]))[0].terms == ["élép*"]


def test_labeling_functions_match_whole_words_and_phrases(spark):
    expected = {
        "What an “IDIOT”!": {"stupidity"},
        "You’re such a loser, shut up": {"contempt", "name_calling", "silencing"},
        "I'll hurt you": {"threat"},
        "Shut the trashcan, will you? It is up there.": set(),
        None: set(),
    }
    terms_df = with_terms(documents(spark, expected))
    votes_df = terms_df.withColumn(
        "ballot", ballot(MANUAL_LABELING_FUNCTIONS, terms_df.terms)
    )
    for row in votes_df.collect():
        matched = {
            lf.name
            for bit, lf in enumerate(MANUAL_LABELING_FUNCTIONS)
            if row.ballot >> bit & 1
        }
        assert matched == expected[row.text]


def test_classifier_generalizes_beyond_labeling_functions_without_manual_labels(spark):
    rng = random.Random(0)
    texts = [generate_text(seed, 40) for seed in range(900)]
    for i in range(0, 900, 6):
        texts[i] += f" {' '.join(rng.sample(INSULTS, 3))} {rng.choice(SLURS)}"
    model = fit_toxicity(documents(spark, texts), label_table(spark, []))

    assert all(model.scorer.term_weights[slur] > 0 for slur in SLURS)
    toxic_texts = [
        f"{generate_text(1000, 40)} {words}"
        for words in (" ".join(SLURS), "vermin dimwit lowlife")
    ]
    assert min(score_texts(spark, model, toxic_texts)) > 0.5
    assert (
        max(
            score_texts(
                spark,
                model,
                [
                    generate_text(1001, 40),
                    generate_text(1002, 100_000),
                    *EDGE_CASE_TEXTS,
                ],
            )
        )
        < 0.5
    )


def test_learns_new_terms_from_manual_labels_without_overfitting_to_duplicates(spark):
    rng = random.Random(0)
    texts = [generate_text(seed, 40) for seed in range(900)]
    for i in range(0, 900, 6):
        texts[i] += f" {' '.join(rng.sample(SLURS, 2))}"
    duplicated_text = generate_text(2000, 300)
    texts += [f"{duplicated_text} {SLURS[0]} {SLURS[1]} {i}" for i in range(450)]
    labels = [
        (doc_id, int(doc_id % 6 == 0 or doc_id >= 900))
        for doc_id in range(0, len(texts), 2)
    ]
    labels += [(1, None), (None, 1), (0, 1), (99_999, 1)]
    model = fit_toxicity(documents(spark, texts), label_table(spark, labels))

    clean_texts = [generate_text(seed, 40) for seed in range(3000, 3200)]
    assert max(score_texts(spark, model, clean_texts)) < 0.5
    assert (
        min(
            score_texts(
                spark, model, [f"{text} {SLURS[1]} {SLURS[2]}" for text in clean_texts]
            )
        )
        > 0.5
    )
    assert len(model.scorer.term_weights.keys() & set(duplicated_text.split())) < 10
