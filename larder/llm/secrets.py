"""Detect credentials by known patterns, and by randomness when the format is unknown.

Every long token is run through the tests in ``larder.llm.randomness``. Significantly non-random
tokens are dismissed, and the rest are reported. Significance thresholds are computed over the whole
corpus with the Benjamini-Hochberg procedure, separately for each encoding and length bucket,
because the tests have far more power on long tokens than on short ones.

Uses only native Spark expressions. The corpus is scanned twice, and only a histogram of bounded
size is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    log2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from larder.llm.columns import (
    let,
    matches,
    array_cumsum,
    text_or_empty,
    with_struct_fields,
    with_text,
)
from larder.llm.randomness import compute_randomness_p_value, infer_encoding
from larder.llm.spans import merge_spans, replace_spans

FALSE_DISCOVERY_RATE = 0.01

# P-values are binned on a log scale: bin g (``grade``) has upper bound 2 ** (-g / _BINS_PER_BIT).
_BINS_PER_BIT = 16
_MIN_P_VALUE = 2.0**-64


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret.

    ``group`` captures the secret and must end where the match ends. Values shorter than
    ``least_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
# Below 20 characters, the tests cannot distinguish a key from a word.
CANDIDATE_PATTERN = SecretPattern("random", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")


def compute_dismissal_thresholds(
    docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE
) -> dict[str, int]:
    """Return, for each stratum, the p-value bin at or above which candidates are dismissed.

    Among the dismissed candidates of a stratum, the expected fraction of truly random tokens is at
    most ``rate``. A stratum is an encoding and a power-of-two length bucket, so there are fewer
    than 256. Strata with no dismissed candidates are omitted.
    """
    if not 0 < rate < 1:
        raise ValueError("The false discovery rate must lie between 0 and 1")
    tokens = docs.select(
        explode(matches(text_or_empty(), CANDIDATE_PATTERN.pattern)).alias("token")
    )
    scored = with_struct_fields(tokens, _score_token(col("token"))).filter(
        "stratum IS NOT NULL"
    )

    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(desc("grade")))
    p_value = F.pow(2.0, -col("grade") / _BINS_PER_BIT)
    thresholds = (
        scored.groupBy("stratum", "grade")
        .count()
        .withColumn(
            "within_rate", p_value <= rate * rank / F.sum("count").over(stratum_window)
        )
        .filter("within_rate")
        .groupBy("stratum")
        .agg(F.min("grade"))
    )
    return dict(thresholds.collect())


def find_secrets(
    docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans are sorted by start, then in ``KNOWN_SECRET_PATTERNS`` order, with the ``random`` kind
    last. Spans of different kinds may overlap. Matches of known patterns are reported regardless of
    the randomness tests. A null or empty text has no secrets.

    The span of an assignment covers its value. With ``whole_matches``, it starts at the name.
    """
    secrets = _detect_secret_spans(
        compute_dismissal_thresholds(docs, rate), whole_matches
    )
    return with_struct_fields(docs, struct(secrets.alias("secrets")))


def redact_secrets(
    docs: DataFrame, replacement: str = "<SECRET>", rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Replace each merged span of secrets with ``replacement``. A null text stays null."""
    spans = let(
        _detect_secret_spans(compute_dismissal_thresholds(docs, rate)), merge_spans
    )
    redacted = let(
        spans, lambda merged: replace_spans(col("text"), merged, replacement)
    )
    return with_text(docs, redacted)


def _detect_secret_spans(
    thresholds: Mapping[str, int], whole_matches: bool = False
) -> Column:
    threshold_map = create_map(
        *(lit(part) for entry in thresholds.items() for part in entry)
    )

    def looks_random(score: Column) -> Column:
        threshold = try_element_at(
            threshold_map.cast("map<string, bigint>"), score["stratum"]
        )
        return score["stratum"].isNotNull() & (
            threshold.isNull() | (score["grade"] < threshold)
        )

    random_spans = F.filter(
        _find_pattern_spans(CANDIDATE_PATTERN),
        lambda span: let(_score_token(span["value"]), looks_random),
    )
    known_spans = {
        rule.kind: _find_pattern_spans(rule, whole_matches)
        for rule in KNOWN_SECRET_PATTERNS
    }
    spans_by_kind = known_spans | {CANDIDATE_PATTERN.kind: random_spans}

    def add_sort_keys(rank: int, kind: str) -> Column:
        return transform(
            spans_by_kind[kind],
            lambda span: struct(
                span["start"].alias("start"),
                lit(rank).alias("rank"),
                struct(lit(kind).alias("kind"), span["start"], span["end"]).alias(
                    "secret"
                ),
            ),
        )

    return sort_array(
        concat(*(add_sort_keys(*item) for item in enumerate(spans_by_kind)))
    )["secret"]


def _score_token(token: Column) -> Column:
    """Return the token's ``stratum`` and p-value bin (``grade``), or null if no encoding fits."""

    def score(encoding: Column) -> Column:
        stratum = concat_ws("/", encoding["name"], length(F.bin(length(token))))
        p_value = greatest(
            compute_randomness_p_value(token, encoding["alphabet"]), lit(_MIN_P_VALUE)
        )
        p_value_bin = floor(-log2(p_value) * _BINS_PER_BIT).alias("grade")
        return when(encoding.isNotNull(), struct(stratum.alias("stratum"), p_value_bin))

    return let(infer_encoding(token), score)


def _find_pattern_spans(rule: SecretPattern, whole_matches: bool = False) -> Column:
    """Return the ``start``, ``end`` and ``value`` of every secret that matches one pattern.

    Spark does not report match offsets. The text alternates between gaps and matches, so the
    offsets are derived from their cumulative lengths.
    """
    text = text_or_empty()

    def to_span(match: Column) -> Column:
        start = match["end"] - length(match["whole" if whole_matches else "value"])
        return struct(start.alias("start"), match["end"], match["value"])

    def locate_matches(full_matches: Column) -> Column:
        values = matches(text, rule.pattern, rule.group) if rule.group else full_matches
        segment_lengths = zip_with(
            split(text, rule.pattern),
            full_matches,
            lambda gap, match: length(gap) + length(match),
        )
        ends = array_cumsum(segment_lengths)
        zipped = arrays_zip(
            full_matches.alias("whole"), values.alias("value"), ends.alias("end")
        )
        return when(size(full_matches) > 0, transform(zipped, to_span)).otherwise(
            array()
        )

    spans = let(matches(text, rule.pattern), locate_matches)
    return F.filter(spans, lambda span: length(span["value"]) >= rule.least_length)
