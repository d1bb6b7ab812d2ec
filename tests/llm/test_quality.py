import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

from larder.llm.quality import (
    STANDARD_RULES,
    RuleProfile,
    TextRule,
    apply_rule_cascade,
    filter_by_rules,
    plan_cascade,
    profile_rules,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Synthetic low-quality texts. Each violates only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 40)} " * 3,
    "repeated_lines": "\n".join([generate_text(3, 200), *["menu", "home"] * 4]),
    "many_symbols": generate_text(4, 80).replace(" ", "# "),
    "odd_word_length": " ".join(
        generate_text(seed, 9).replace(" ", "") for seed in range(60)
    ),
    "mostly_capitals": generate_text(5, 80).upper(),
    "mostly_digits": " ".join(str(number**3) for number in range(20, 90)),
    "garbled": generate_text(6, 80).replace("a", "�"),
}


def expected_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("aab#é  \n\t", k=rng.randrange(120))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *random_texts,
        "a a a",
        "a a a a",
        generate_text(7, 200_000),
    ]
    rows = collect_sorted(
        apply_rule_cascade(documents(spark, texts), [], METRIC_COLUMNS)
    )
    actual = [tuple(row[name] for name in METRIC_COLUMNS) for row in rows]
    assert actual == [expected_metrics(text or "") for text in texts]


@pytest.mark.parametrize("cascade", [STANDARD_RULES, STANDARD_RULES[::-1]])
def test_each_rule_rejects_matching_text_regardless_of_order(spark, cascade):
    rows = collect_sorted(
        apply_rule_cascade(
            documents(spark, [*LOW_QUALITY_TEXTS.values(), generate_text(8, 50)]),
            cascade,
        )
    )
    assert [row.rejected_by for row in rows] == [*LOW_QUALITY_TEXTS, None]
    assert [row.kept for row in rows] == [False] * len(LOW_QUALITY_TEXTS) + [True]


def test_cascade_short_circuits_after_first_rejection(spark):
    raising_rule = TextRule(
        "trap", lambda metrics: raise_error(metrics.text).cast("boolean")
    )
    [row] = apply_rule_cascade(
        documents(spark, ["short"]), [STANDARD_RULES[0], raising_rule]
    ).collect()
    assert row.rejected_by == "too_few_words"


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    seconds = {"idle": 1.0, "slow": 10.0, "echo": 1.5, "quick": 1.0, "free": 0.5}
    outcomes = {
        frozenset({"quick", "echo", "slow"}): 30,
        frozenset({"slow"}): 50,
        frozenset(): 900,
    }
    assert RuleProfile(seconds, outcomes).best_order() == [
        "quick",
        "slow",
        "free",
        "idle",
        "echo",
    ]


def test_profile_records_outcome_counts_and_rule_timings(spark):
    docs = documents(
        spark, [*LOW_QUALITY_TEXTS.values(), generate_text(8, 60), generate_text(9, 60)]
    )
    profile = profile_rules(docs, STANDARD_RULES)
    assert profile.outcomes == {frozenset({name}): 1 for name in LOW_QUALITY_TEXTS} | {
        frozenset(): 2
    }
    assert (
        list(profile.seconds) == list(LOW_QUALITY_TEXTS)
        and min(profile.seconds.values()) > 0
    )


def test_cascade_plan_starts_with_the_only_selective_rule(spark):
    docs = documents(spark, [generate_text(seed, 60).upper() for seed in range(200)])
    assert plan_cascade(docs, sample_rows=20)[0].name == "mostly_capitals"


def test_filter_keeps_only_documents_passing_all_rules(spark):
    docs = documents(
        spark, [generate_text(8, 60), *EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values()]
    )
    assert filter_by_rules(docs).collect() == docs.filter("doc_id = 0").collect()


def test_rejects_duplicate_rule_names(spark):
    with pytest.raises(ValueError, match="differ"):
        plan_cascade(documents(spark, []), STANDARD_RULES[:1] * 2)
