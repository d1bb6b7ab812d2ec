"""Quality filtering with a short-circuit rule cascade, ordered by rejections per unit of cost.

A document is rejected if any rule rejects it, so rule order affects cost but not which documents
pass. The order is chosen greedily on a sample: each rule is timed, and the next rule is the one
that rejects the most remaining documents per second (Babu et al., "Adaptive Ordering of Pipelined
Stream Filters", 2004). The cascade is a single native Spark expression and needs no shuffle.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, struct, when

from larder.llm.columns import (
    WORD_PATTERN,
    document_hash,
    let,
    matches,
    sample_by_hash,
    text_or_empty,
    with_struct_fields,
)
from larder.llm.measures import TextMetrics
from larder.sources.scratch import materialize

SAMPLE_ROWS = 2000

# Shorter timings are indistinguishable from Spark job startup noise.
_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class TextRule:
    """A named rejection predicate. A null result does not reject the text."""

    name: str
    rejects: Callable[[TextMetrics], Column]


BASE_RULES = (
    TextRule("too_few_words", lambda metrics: metrics.n_words < 50),
    TextRule(
        "repeated_phrases",
        lambda metrics: 100 * metrics.n_repeat_words > 50 * metrics.n_words,
    ),
)
STANDARD_RULES = (
    *BASE_RULES,
    TextRule(
        "repeated_lines", lambda metrics: 2 * metrics.n_dup_lines > metrics.n_lines
    ),
    TextRule("many_symbols", lambda metrics: 10 * metrics.n_symbols > metrics.n_words),
    TextRule(
        "odd_word_length",
        lambda metrics: ~metrics.word_chars.between(
            2 * metrics.n_words, 15 * metrics.n_words
        ),
    ),
    TextRule(
        "mostly_capitals", lambda metrics: 2 * metrics.n_capitals > metrics.word_chars
    ),
    TextRule(
        "mostly_digits", lambda metrics: 2 * metrics.n_digits > metrics.word_chars
    ),
    TextRule("garbled", lambda metrics: 100 * metrics.n_garbled > metrics.word_chars),
)


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: runtime per rule, and document counts per set of rejecting rules."""

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Order rule names by rejections per second, counting only texts no earlier rule rejects.

        Ties are broken by lower cost, then by declaration order.
        """
        order: list[str] = []

        def score_rule(name: str) -> tuple[float, float]:
            new_rejections = sum(
                count
                for failed_rules, count in self.outcomes.items()
                if name in failed_rules and failed_rules.isdisjoint(order)
            )
            return new_rejections / self.seconds[name], -self.seconds[name]

        while remaining := [name for name in self.seconds if name not in order]:
            order.append(max(remaining, key=score_rule))
        return order


def profile_rules(
    docs: DataFrame,
    rules: Sequence[TextRule],
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> RuleProfile:
    """Measure the cost and selectivity of every rule on about ``sample_rows`` documents."""
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("Rule names must differ")
    texts = sample_by_hash(docs, sample_rows, document_hash(seed)).select(
        "doc_id", text_or_empty().alias("text")
    )
    sample = materialize(
        texts.distinct().withColumn("words", matches(col("text"), WORD_PATTERN)),
        "rule-sample",
    )
    metrics = TextMetrics(col("text"), col("words"))

    def measure_runtime(condition: Column) -> float:
        start_time = time.perf_counter()
        sample.select("*", condition).write.format("noop").mode("append").save()
        return time.perf_counter() - start_time

    # Count first to warm up every rule before it is timed.
    failed_rules = array_compact(array(*_evaluate_rules(rules, metrics)))
    outcomes = {
        frozenset(names): n
        for names, n in sample.groupBy(failed_rules).count().collect()
    }
    baseline = min(measure_runtime(lit(True)) for _ in range(2))
    seconds = {
        rule.name: max(measure_runtime(rule.rejects(metrics)) - baseline, _MIN_SECONDS)
        for rule in rules
    }
    return RuleProfile(seconds, outcomes)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[TextRule] = STANDARD_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[TextRule]:
    """Order the rules to minimize filtering cost, based on a sample of ``docs``."""
    order = profile_rules(docs, rules, sample_rows).best_order()
    return sorted(rules, key=lambda rule: order.index(rule.name))


def apply_rule_cascade(
    docs: DataFrame, cascade: Sequence[TextRule], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by``, the first rule in the cascade that rejects the text, and ``kept``.

    The ``TextMetrics`` listed in ``metric_names`` are also added as columns. They are computed once
    for every text, while other metrics are computed only for texts that reach a rule that needs
    them. All metrics are 0 for null or empty text.
    """
    evaluated = with_struct_fields(docs, _evaluate_cascade(cascade, metric_names))
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def filter_by_rules(
    docs: DataFrame, rules: Sequence[TextRule] = STANDARD_RULES
) -> DataFrame:
    """Return the documents that pass every rule, with their columns unchanged."""
    return docs.filter(
        _evaluate_cascade(plan_cascade(docs, rules), ())["rejected_by"].isNull()
    )


def _evaluate_rules(rules: Sequence[TextRule], metrics: TextMetrics) -> list[Column]:
    """Return one column per rule: its name if it rejects the text, otherwise null."""
    return [when(rule.rejects(metrics), rule.name) for rule in rules]


def _evaluate_cascade(
    cascade: Sequence[TextRule], metric_names: Sequence[str]
) -> Column:
    text = text_or_empty()

    def add_rejected_by(words: Column, reported: Column) -> Column:
        metrics = TextMetrics(
            text, words, **{name: reported[name] for name in metric_names}
        )
        rejected_by = coalesce(
            *_evaluate_rules(cascade, metrics), lit(None).cast("string")
        )
        return reported.withField("rejected_by", rejected_by)

    def evaluate_text(words: Column) -> Column:
        metrics = TextMetrics(text, words)
        reported = struct(
            *(getattr(metrics, name).alias(name) for name in metric_names)
        )
        return let(reported, lambda precomputed: add_rejected_by(words, precomputed))

    return let(matches(text, WORD_PATTERN), evaluate_text)
