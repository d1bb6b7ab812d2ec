import math
import random
import re
from collections import Counter, defaultdict
from statistics import NormalDist

import pytest
from pyspark.sql.functions import array, col, lit

from larder.llm import randomness
from larder.llm.columns import let
from larder.llm.secrets import find_secrets, redact_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_text

# All credentials in this file are synthetic test data.
ALPHABETS = randomness.ONE_CASE_ENCODINGS | randomness.MIXED_CASE_ENCODINGS
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 8),
    ("access", "()(AKIA[A-Z0-9]+)", 16),
    ("hex", "()([0-9a-f]+)", 32),
]
NON_RANDOM_TOKENS = [
    "internationalizations",
    "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/documentation/index",
    "the_quick_brown_fox_jumps_over",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "a1a1a1a1a1a1a1a1a1a1a1a1",
    "------------------------",
]


def keys(alphabet: str, length: int, count: int) -> list[str]:
    rng = random.Random(f"{alphabet}{length}")
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def evaluate(spark, tokens: list[str], expression) -> list:
    return [
        row.value
        for row in collect_sorted(
            documents(spark, tokens).withColumn("value", expression)
        )
    ]


def expected_secret_spans(text: str, group: int = 2) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, pattern, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[2]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detects_known_patterns_with_code_point_offsets(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        "😀",
        "\n",
        "AKIA",
        "Q7" * 6,
    ]
    fragments += ["deadbeef" * 2, "0" * 31, "x", "secret=", "ApiKey'="]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "token=secret: abcdefgh",
        "é token=abcdefgh1 " * 20_000,
    ]
    for row, text in zip(collect_sorted(find_secrets(documents(spark, texts))), texts):
        pattern_spans = [tuple(span) for span in row.secrets if span.kind != "random"]
        assert pattern_spans == expected_secret_spans(text or "")


def test_infers_narrowest_encoding(spark):
    tokens = [*ALPHABETS.values(), "onlyletters", "both+and_"]
    encodings = evaluate(spark, tokens, randomness.infer_encoding(col("text"))["name"])
    assert encodings == [*ALPHABETS, "base62", None]


def test_p_values_match_reference_formulas(spark):
    tokens = keys(ALPHABETS["hex"], 40, 50)
    randomness_tests = (
        randomness.symbol_uniformity,
        randomness.runs,
        randomness.serial_correlation,
    )
    p_values = array(
        *(test(col("text"), lit(ALPHABETS["hex"])) for test in randomness_tests)
    )
    for token, actual in zip(tokens, evaluate(spark, tokens, p_values)):
        half_chi2 = (
            sum(
                (Counter(token)[symbol] - 2.5) ** 2 / 2.5 for symbol in ALPHABETS["hex"]
            )
            / 2
        )
        chi2_cdf = sum(
            half_chi2 ** (7.5 + k) / math.gamma(8.5 + k) for k in range(100)
        ) / math.exp(half_chi2)
        lag_products = [
            (int(a, 16) - 7.5) * (int(b, 16) - 7.5) for a, b in zip(token, token[1:])
        ]
        runs_z = (
            abs(sum(product < 0 for product in lag_products) - 19.5) - 0.5
        ) / math.sqrt(39 / 4)
        serial_z = abs(sum(lag_products)) / 21.25 / math.sqrt(39)
        expected = [
            1 - chi2_cdf,
            *(2 * NormalDist().cdf(-z_score) for z_score in (runs_z, serial_z)),
        ]
        assert actual == pytest.approx(expected, abs=0.002)


def test_detects_random_keys_and_ignores_non_random_tokens(spark):
    secrets = [
        key
        for alphabet in ALPHABETS.values()
        for length in (24, 40, 90)
        for key in keys(alphabet, length, 20)
    ]
    words = [generate_text(seed, 8).replace(" ", "") for seed in range(200)]
    texts = [f"é {token}." for token in [*secrets, *NON_RANDOM_TOKENS, *words]]
    detected = {
        row.text[span.start : span.end]
        for row in find_secrets(documents(spark, texts)).collect()
        for span in row.secrets
        if span.kind == "random"
    }
    assert detected <= set(secrets) and len(detected) >= 0.98 * len(secrets)


def test_rejections_follow_benjamini_hochberg_per_length_stratum(spark):
    alphabet, fdr = ALPHABETS["base36"], 0.2
    tokens = [*keys(alphabet, 28, 200), *keys(alphabet + "0a" * 4, 70, 200)]
    tokens = [f"9z{token}" for token in tokens]
    combined_p_value = let(
        lit(alphabet),
        lambda alphabet_col: randomness.compute_randomness_p_value(
            col("text"), alphabet_col
        ),
    )
    strata = defaultdict(list)
    rows = collect_sorted(find_secrets(documents(spark, tokens), fdr))
    for row, p_value in zip(rows, evaluate(spark, tokens, combined_p_value)):
        quantized_p_value = 2 ** (math.ceil(math.log2(p_value) * 16) / 16)
        strata[len(row.text)].append((quantized_p_value, not row.secrets))

    thresholds = {}
    for length, outcomes in strata.items():
        ranked = enumerate(sorted(p_value for p_value, _ in outcomes), 1)
        thresholds[length] = max(
            (p for rank, p in ranked if p <= fdr * rank / 200), default=0
        )
        assert all(
            rejected == (p_value <= thresholds[length])
            for p_value, rejected in outcomes
        )
    assert thresholds[30] < 0.01 < thresholds[72]


def test_redaction_merges_overlapping_spans(spark):
    texts = [f'😀 token = "{"0f" * 20}" and AKIA{"X" * 16}', *EDGE_CASE_TEXTS]
    rows = collect_sorted(redact_secrets(documents(spark, texts)))
    assert [row.text for row in rows] == [
        '😀 token = "<SECRET>" and <SECRET>',
        *EDGE_CASE_TEXTS,
    ]
    assert rows[0].n_chars == len(rows[0].text)
