"""Toxicity scoring with weak supervision (based on Ratner et al., "Data Programming", 2016).

1. Manual lexicons and patterns are combined with lexicons mined from any available hand labels.
2. These labeling functions (LFs) vote on every text, and a label model learns their accuracies and
   correlations.
3. A logistic regression over words and stems is trained on that model's posterior labels.

Scoring uses only the regression, whose only input is the text. The text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exp,
    expr,
    getbit,
    lit,
    log,
    log1p,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from larder.llm.columns import (
    array_sum,
    document_hash,
    let,
    sample_by_hash,
    with_struct_fields,
)
from larder.llm.label_model import LabelModel
from larder.llm.terms import extract_terms, term_array_literal, with_terms
from larder.llm.voters import (
    MANUAL_LABELING_FUNCTIONS,
    LabelingFunction,
    ballot,
    get_trigger_terms,
)
from larder.runtime import defaults
from larder.sources.scratch import materialize

MAX_HAND_LABELS = 200_000
TRAINING_ROWS = 50_000
MINED_LEXICONS = 8
MAX_TERMS = 5_000
REGULARIZATION = 1e-4

# Minimum log-likelihood ratio against the base toxicity rate for a term to become a candidate.
_MIN_TERM_EVIDENCE = 8.0
_MAX_CANDIDATE_TERMS = 100_000
_CANDIDATES_PER_TEXT = 12
_TEXTS_PER_TASK = 20_000

# A row with all terms of a text holds hundreds of strings, too many for Spark's default batch sizes.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


@dataclass(frozen=True)
class LinearScorer:
    """Linear model of toxicity log odds: an intercept, term weights and a log-length weight."""

    intercept: float
    length_weight: float
    term_weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted toxicity probability for the ``text`` column."""
        weights = term_array_literal(map(repr, self.term_weights.values())).cast(
            "array<double>"
        )
        weight_map = map_from_arrays(term_array_literal(self.term_weights), weights)

        def compute_log_odds(features: Column) -> Column:
            term_score = array_sum(
                transform(features["terms"], lambda term: weight_map[term]), "double"
            )
            return (
                self.intercept
                + self.length_weight * _log_word_count(features["n_words"])
                + term_score
            )

        return _logistic(let(extract_terms(self.term_weights), compute_log_odds))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted ``scorer``, with the labeling functions and label model used to train it."""

    voters: Sequence[LabelingFunction]
    label_model: LabelModel
    scorer: LinearScorer


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    manual_lfs: Sequence[LabelingFunction] = MANUAL_LABELING_FUNCTIONS,
    max_hand_labels: int = MAX_HAND_LABELS,
    training_rows: int = TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a toxicity model on documents and possibly empty ``labels`` (``doc_id``, ``toxic``).

    The label model is fitted to the votes on all documents. At most ``max_hand_labels`` labels are
    used, and the regression is trained on about ``training_rows`` documents; both are sampled by
    hash. Null labels are ignored, and multiple labels for one id are averaged. With no documents,
    the model only learns that terms in the manual lexicons indicate toxicity.
    """
    hand_labels = (
        sample_by_hash(
            labels.dropna(subset=["doc_id", "toxic"]),
            max_hand_labels,
            xxhash64("doc_id"),
        )
        .groupBy("doc_id")
        .agg(avg(col("toxic").cast("double")).alias("belief"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_hand_labels)
    )
    hand_labels = broadcast(materialize(hand_labels, "hand-labels"))
    texts = docs.select("doc_id", "text").join(hand_labels, "doc_id", "left")
    with defaults(docs.sparkSession, _SMALL_BATCH_CONF):
        return _fit(texts, manual_lfs, training_rows)


def _fit(
    texts: DataFrame, manual_lfs: Sequence[LabelingFunction], training_rows: int
) -> ToxicityModel:
    """Fit the model on texts whose ``belief`` column holds the hand label, or null if unlabeled."""
    labeled = _build_examples(texts.filter("belief IS NOT NULL")).drop("text")
    mined_terms = select_predictive_terms(materialize(labeled, "hand-labelled"))
    lexicons = (mined_terms[i::MINED_LEXICONS] for i in range(MINED_LEXICONS))
    lfs = [
        *manual_lfs,
        *(
            LabelingFunction(f"mined_{i}", terms)
            for i, terms in enumerate(lexicons)
            if terms
        ),
    ]
    label_model = _fit_label_model(texts, lfs)

    def posterior(terms: Column) -> Column:
        return let(ballot(lfs, terms), lambda votes: _posterior(label_model, votes))

    examples = _build_examples(sample_by_hash(texts, training_rows, document_hash(0)))
    weakly_labeled = examples.withColumn(
        "belief", coalesce("belief", posterior(col("terms")))
    )
    train_df = materialize(weakly_labeled.drop("text"), "weak-labels")
    manual_terms = [term for lf in manual_lfs if not lf.pattern for term in lf.terms]
    scorer = _train_scorer(
        train_df, manual_terms, mined_terms + select_predictive_terms(train_df)
    )
    return ToxicityModel(lfs, label_model, scorer)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1. Null or empty text is scored by the intercept alone."""
    return with_struct_fields(docs, struct(model.scorer.probability().alias("score")))


def select_predictive_terms(examples: DataFrame) -> list[str]:
    """Select the terms that best predict toxicity in the examples (``lot``, ``terms``, ``belief``).

    Every word of a heavily duplicated toxic text correlates with toxicity. Each toxic text therefore
    counts only toward its few highest-precision candidates, and a term is kept if those counts alone
    are significant. Texts with identical candidate lists count once for all but their top term.
    """
    base_rate = examples.agg((F.sum("belief") + 1) / (count("*") + 2)).first()[0] or 0.5
    occurrences = examples.selectExpr("lot", "belief", "explode(terms) AS term")

    def llr_component(count_col: str, prior: float) -> Column:
        return zeroifnull(
            col(count_col) * log(col(count_col) / expr("toxic + clean") / prior)
        )

    def is_predictive(min_llr: float) -> Column:
        llr = llr_component("toxic", base_rate) + llr_component("clean", 1 - base_rate)
        return expr("toxic > clean") & (llr >= min_llr)

    candidates = (
        occurrences.groupBy("term")
        .agg(
            expr("round(sum(belief), 6) AS toxic"),
            expr("round(sum(1 - belief), 6) AS clean"),
        )
        .filter(is_predictive(_MIN_TERM_EVIDENCE))
        .selectExpr("(clean + 1) / (toxic + 1) AS doubt", "term", "clean")
        .orderBy("doubt", "term")
        .limit(_MAX_CANDIDATE_TERMS)
    )
    ranked_candidates = sort_array(collect_set(struct("doubt", "term", "clean")))
    selected = (
        occurrences.filter("belief >= 0.5")
        .join(broadcast(materialize(candidates, "suspects")), "term")
        .groupBy("lot")
        .agg(F.slice(ranked_candidates, 1, _CANDIDATES_PER_TEXT).alias("nominated"))
        .groupBy("nominated")
        .count()
        .selectExpr("count", "posexplode(nominated) AS (place, suspect)")
        .groupBy("suspect.term", "suspect.clean")
        .agg(expr("sum(if(place = 0, count, 1)) AS toxic"))
        .filter(is_predictive(_MIN_TERM_EVIDENCE / 2))
        .orderBy(desc("toxic"), "term")
        .limit(MAX_TERMS)
    )
    return [row.term for row in selected.collect()]


def _build_examples(texts: DataFrame) -> DataFrame:
    return with_terms(texts).withColumn("lot", document_hash(0))


def _fit_label_model(texts: DataFrame, lfs: Sequence[LabelingFunction]) -> LabelModel:
    """Fit on text counts per vote bitmask and label. The number of LFs bounds that table's size."""
    if len(lfs) > 62:
        raise ValueError("A ballot holds at most 62 votes")
    vote_counts = (
        with_terms(texts, get_trigger_terms(lfs))
        .withColumns(
            {"ballot": ballot(lfs, col("terms")), "label": F.round("belief", 1)}
        )
        .groupBy("ballot", "label")
        .count()
        .toArrow()
        .sort_by([("ballot", "ascending"), ("label", "ascending")])
    )
    votes = vote_counts["ballot"].to_numpy()[:, None] >> np.arange(len(lfs)) & 1
    return LabelModel.fit(
        votes, vote_counts["count"].to_numpy(), vote_counts["label"].to_numpy()
    )


def _posterior(model: LabelModel, votes: Column) -> Column:
    """Compute ``LabelModel.posterior`` for a vote bitmask as a Spark expression."""

    def lookup_evidence(lf_index: int, parent_index: int) -> Column:
        vote_pair = 2 * getbit(votes, lit(parent_index)) + getbit(votes, lit(lf_index))
        return lit(model.evidence[lf_index].ravel().tolist())[vote_pair]

    contributions = (
        lookup_evidence(*edge) for edge in enumerate(model.parents.tolist())
    )
    return _logistic(sum(contributions, lit(model.prior_log_odds)))


def _train_scorer(
    train_df: DataFrame, manual_terms: list[str], mined_terms: list[str]
) -> LinearScorer:
    """Fit the logistic regression, weighting each text as both toxic and clean by its ``belief``.

    On top of the per-term weights, ``manual_terms`` share one weight and all terms share another,
    so a term that is missing from the training data still contributes to the score.
    """
    vocabulary = sorted({*manual_terms, *mined_terms})
    examples = train_df.select(
        array_intersect("terms", term_array_literal(vocabulary)).alias("present"),
        _log_word_count(col("n_words")).alias("length"),
        "belief",
    )
    # One synthetic example per class keeps the fit well defined on empty or single-class data.
    synthetic_examples = train_df.sparkSession.range(2).select(
        F.slice(term_array_literal(manual_terms), 1, col("id").cast("int") * 2),
        lit(0.0),
        "id",
    )
    weighted = (
        examples.union(synthetic_examples)
        .selectExpr(
            "present",
            "length",
            "stack(2, 1D, belief, 0D, 1 - belief) AS (label, weight)",
        )
        .withColumn("any", size("present"))
        .withColumn(
            "listed", size(array_intersect("present", term_array_literal(manual_terms)))
        )
    )
    # Spark rejects an empty vocabulary, so fall back to the empty string, which matches no term.
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary or [""], "present", "own"
    )
    assembler = VectorAssembler(
        inputCols=["length", "any", "listed", "own"], outputCol="features"
    )
    # Every iteration runs a Spark job, so compact the narrow rows into few partitions.
    compacted = materialize(
        weighted.repartition(train_df.count() // _TEXTS_PER_TASK + 1), "features"
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=REGULARIZATION, standardization=False, maxIter=60
    ).fit(assembler.transform(vectorizer.transform(compacted)))

    length_weight, shared_weight, manual_weight, *term_weights = (
        regression.coefficients.toArray().tolist()
    )
    weights = {
        term: weight + shared_weight + manual_weight * (term in manual_terms)
        for term, weight in zip(vocabulary, term_weights)
    }
    return LinearScorer(regression.intercept, length_weight, weights)


def _log_word_count(n_words: Column) -> Column:
    """Return the log word count, smoothed so that it stays nearly flat for very short texts."""
    return log1p(n_words / 100)


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
