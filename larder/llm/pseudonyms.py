"""Replace PII with keyed, format-preserving pseudonyms.

A pseudonym depends only on the value and the key, so equal values map consistently across
documents, tasks and runs without a lookup table or a shuffle, and distinct values never collide.
Anyone with the key can restore the original values.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    make_valid_utf8,
    size,
    when,
)

from larder.llm.columns import with_text
from larder.llm.feistel import FeistelCipher
from larder.llm.personal_formats import PII_FORMATS
from larder.operators.schema import unique_column_name

# A match cannot start in the middle of a word or a dotted number.
_PII_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])(?<![0-9]\.)(?:"
    + "|".join(f"(?P<{fmt.kind}>{fmt.pattern})" for fmt in PII_FORMATS)
    + ")"
)
_REWRITERS = {fmt.kind: fmt.rewrite for fmt in PII_FORMATS}

# Every PII format contains one of these characters. Texts without any never leave the JVM.
_PREFILTER_PATTERN = "[0-9@]"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_ARROW_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_ARROW_RESULT = pa.struct({"text": pa.string(), "spans": pa.list_(_ARROW_SPAN)})


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize the PII in ``text`` and record its spans in ``personal_data``.

    Covers card numbers, IBANs, US social security numbers, phone numbers, IPv4 addresses, dates
    from 1900 to 2099, and the ASCII letters and digits of email local parts. Values with an invalid
    check digit or an out-of-range field are left unchanged. Pseudonyms are also valid, and preserve
    the punctuation, card network, country and email domain. As with any random permutation, about
    one value per format maps to itself.

    Spans have a ``kind``, a ``start`` and an exclusive ``end``, in code points of the new text. A
    null text stays null and has no spans.
    """
    return _rewrite_documents(docs, FeistelCipher(key))


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Undo ``pseudonymize`` with the same key."""
    return _rewrite_documents(docs, FeistelCipher(key, inverse=True))


def rewrite_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Permute every valid PII value, returning the new text and the spans of the replacements."""
    spans = []
    offset = 0

    def substitute(match: re.Match) -> str:
        nonlocal offset
        replacement = _REWRITERS[match.lastgroup](match[0], cipher)
        if replacement is None:
            return match[0]
        start = match.start() + offset
        spans.append((match.lastgroup, start, start + len(replacement)))
        offset += len(replacement) - len(match[0])
        return replacement

    return _PII_PATTERN.sub(substitute, text), spans


def _rewrite_documents(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    @arrow_udf(f"struct<text: string, spans: {_SPANS_TYPE}>")
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        results = (
            rewrite_text(text.as_py(), cipher) if text.is_valid else None
            for text in texts
        )
        return pa.array(results, _ARROW_RESULT)

    result_col = unique_column_name(docs, "_rewritten")
    result = col(result_col)
    candidate_text = when(
        col("text").rlike(_PREFILTER_PATTERN), make_valid_utf8("text")
    )
    rewritten = docs.withColumn(result_col, rewrite_batch(candidate_text))
    text = when(size(result["spans"]) > 0, result["text"]).otherwise(col("text"))
    return (
        with_text(rewritten, text)
        .withColumn(
            "personal_data", coalesce(result["spans"], array().cast(_SPANS_TYPE))
        )
        .drop(result_col)
    )
