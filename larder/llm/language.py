"""Language identification using prediction by partial matching (PPM).

Each language has a byte-level context tree. A byte is encoded in the longest matching context; if
it was never seen there, an escape is encoded and the model backs off to the next shorter context,
excluding bytes already ruled out (method C of Moffat, "Implementing the PPM Data Compression
Scheme", 1990). The predicted language is the one whose static tree gives the shortest code length.

Counts and probabilities are computed in Spark over all training texts. An n-gram (``gram``) is
packed into an integer: a leading 1, the context bytes, and then the next byte.

The trees grow with the corpus and are never pruned. The most frequent contexts are sent to every
task, and the rest stay in a table. Code length is a sum with one term per context, so the few bytes
that follow a rare context get their remaining terms from a join, and the result is exact.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    log2,
    map_from_entries,
    octet_length,
    sha2,
    shiftright,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from larder.llm.batches import (
    map_texts,
    pieces,
    to_ragged_bytes,
    sum_segments,
    text_bytes,
)
from larder.llm.columns import array_sum, let, text_or_empty, with_struct_fields
from larder.operators.joins import lookup_join
from larder.operators.schema import unique_column_name
from larder.sources.scratch import materialize

UNDETERMINED = "und"

MAX_ORDER = 4
NGRAMS_PER_TASK = 1_000_000

# Pads the context at the start of a text. This byte never occurs in UTF-8.
START_BYTE = 0xFF


@dataclass(frozen=True)
class ContextTree:
    """One language's sorted n-grams, with their symbol and escape code lengths in bits."""

    grams: np.ndarray
    symbol_bits: np.ndarray
    escape_bits: np.ndarray

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given ``order`` bytes of context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            suffixes = _get_ngram_suffixes(ngrams[pending], length)
            right = np.searchsorted(self.grams, suffixes).clip(max=len(self.grams) - 1)
            # A context's n-grams are contiguous, so a known context matches at least one neighbour.
            idx = np.where(self.grams[right] >> 8 == suffixes >> 8, right, right - 1)
            has_ngram = self.grams[idx] == suffixes
            has_context = self.grams[idx] >> 8 == suffixes >> 8
            bits[pending] += np.where(
                has_ngram, self.symbol_bits[idx], self.escape_bits[idx] * has_context
            )
            pending = pending[~has_ngram]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class CommonContexts:
    """The sorted frequent ``contexts`` sent to each task, with ``trees`` sorted by language."""

    order: int
    contexts: np.ndarray
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> pa.Array:
        """Return a list of code lengths in bits for each UTF-8 text, one per language."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        lengths = np.zeros((len(texts), len(self.trees)))
        for column, tree in zip(lengths.T, self.trees.values()):
            column[:] = sum_segments(
                tree.code_lengths(distinct, self.order)[codes], offsets
            )
        return pa.array(list(lengths), pa.list_(pa.float64()))

    def grams_beyond(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (text indices, n-grams, counts) per length, for contexts not in ``contexts``."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(offsets)
        )
        for length in range(self.order + 1, 0, -1):
            encoded = pa.array(_get_ngram_suffixes(ngrams, length)).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy()
            nearest = self.contexts[
                np.searchsorted(self.contexts, distinct >> 8, "right") - 1
            ]
            is_missing = (nearest != distinct >> 8)[codes]
            ngrams = ngrams[is_missing]
            text_indices = text_indices[is_missing]
            pairs, counts = np.unique_counts(
                text_indices.astype(np.int64) << 32 | codes[is_missing]
            )
            yield pairs >> 32, distinct[pairs & 0xFFFFFFFF], counts


@dataclass(frozen=True)
class LanguageModel:
    """A fitted PPM model: in-memory ``common`` contexts and a materialized ``rare`` table."""

    common: CommonContexts
    rare: DataFrame

    @property
    def languages(self) -> list[str]:
        return list(self.common.trees)


def fit_language_model(
    examples: DataFrame, order: int = MAX_ORDER, grams_per_task: int = NGRAMS_PER_TASK
) -> LanguageModel:
    """Fit one context tree per ``lang`` on ``text``, with contexts of up to ``order`` bytes.

    ``grams_per_task`` limits the number of n-grams sent to tasks and does not affect results.
    Rows without a language or text are ignored; duplicate rows are counted each time.
    """
    if not 0 <= order <= 6:
        raise ValueError("A context can have 0 to 6 bytes")
    codes = materialize(
        _build_code_table(materialize(_count_ngrams(examples, order), "grams")), "codes"
    )
    # A context is never more frequent than its suffix, so a rarity cutoff leaves valid trees.
    rarity_counts = sorted(codes.groupBy("rarity").count().collect())
    cutoff = bisect_right(
        list(accumulate(count for _, count in rarity_counts)), grams_per_task
    )
    is_common = col("rarity").isin([rarity for rarity, _ in rarity_counts[:cutoff]])
    table = (
        codes.filter(is_common)
        .select("lang", "gram", "symbol_bits", "escape_bits")
        .toArrow()
    )

    # Prepend 0, which is not a valid n-gram, as a sentinel so a search always finds a neighbour.
    def build_tree(lang: str) -> ContextTree:
        lang_table = (
            table.filter(pc.field("lang") == lang).sort_by("gram").drop_columns("lang")
        )
        return ContextTree(
            *(np.append(0, column.to_numpy()) for column in lang_table.columns)
        )

    contexts = np.unique(np.append(0, table["gram"].to_numpy() >> 8))
    languages = sorted(row.lang for row in codes.select("lang").distinct().collect())
    common = CommonContexts(
        order, contexts, {lang: build_tree(lang) for lang in languages}
    )
    return LanguageModel(common, codes.filter(~is_common))


def with_code_lengths(
    docs: DataFrame, model: LanguageModel, output_col: str = "bits"
) -> DataFrame:
    """Add ``output_col``, an array of each text's exact code length in bits per language."""
    scored = docs.withColumn(
        output_col, map_texts(model.common.code_lengths, "array<double>")
    )
    if model.rare.isEmpty():
        return scored
    digest_col = unique_column_name(scored, "_digest")
    rare_col = unique_column_name(scored, "_rest")
    rare_bits = materialize(_compute_rare_context_bits(docs, model), "rare-bits").toDF(
        digest_col, rare_col
    )
    total_bits = transform(
        output_col, lambda bits, i: bits + zeroifnull(col(rare_col)[i])
    )
    joined = lookup_join(
        scored.withColumn(digest_col, _digest()), rare_bits, [digest_col]
    )
    return joined.withColumn(output_col, total_bits).drop(digest_col, rare_col)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` under equal priors, and ``bits_per_byte``.

    Ties are broken by language name. Texts that are null or contain no letters get ``und``, a score
    of 0 and a null ``bits_per_byte``, as do all texts if the model has no languages.
    """
    size_col = unique_column_name(docs, "_size")
    lengths_col = unique_column_name(docs, "_lengths")

    def build_prediction(lang: Column, score: Column, bits_per_byte: Column) -> Column:
        return struct(
            lang.alias("lang_pred"),
            score.alias("score"),
            bits_per_byte.alias("bits_per_byte"),
        )

    def predict(min_bits: Column) -> Column:
        normalizer = array_sum(
            transform(lengths_col, lambda bits: F.pow(2.0, min_bits - bits)), "double"
        )
        best_lang = _languages_literal(model)[
            (array_position(lengths_col, min_bits) - 1).cast("int")
        ]
        return when(
            min_bits.isNotNull() & col(size_col).isNotNull(),
            build_prediction(best_lang, 1 / normalizer, min_bits / col(size_col)),
        ).otherwise(build_prediction(lit(UNDETERMINED), lit(0.0), lit(None)))

    # Compute sizes before the join, so the text is only shuffled if the caller selects it.
    sized = docs.withColumn(
        size_col, when(text_or_empty().rlike(r"\p{L}"), octet_length("text"))
    )
    scored = with_code_lengths(sized, model, lengths_col)
    return with_struct_fields(scored, let(array_min(lengths_col), predict)).drop(
        size_col, lengths_col
    )


def _languages_literal(model: LanguageModel) -> Column:
    return lit(model.languages).cast("array<string>")


def _digest() -> Column:
    return unhex(sha2(text_bytes(), 256))


def _compute_rare_context_bits(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the bits added by rare contexts per text ``digest``, keyed by language index."""
    common = model.common

    def count_rare_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch["text"]):
                for text_indices, ngrams, counts in common.grams_beyond(
                    batch["text"][rows]
                ):
                    digests = batch["digest"][rows].take(text_indices)
                    yield pa.record_batch(
                        {"digest": digests, "gram": ngrams, "count": counts}
                    )

    rare_ngrams = (
        docs.select(_digest().alias("digest"), text_bytes().alias("text"))
        .mapInArrow(count_rare_ngrams, "digest binary, gram long, count long")
        .distinct()
        .withColumn("context", shiftright("gram", 8))
    )
    lang_index = (
        (array_position(_languages_literal(model), col("lang")) - 1)
        .cast("int")
        .alias("place")
    )
    contexts = model.rare.groupBy(
        shiftright("gram", 8).alias("context"), lang_index
    ).agg(
        F.max("escape_bits").alias("escape_bits"),
        map_from_entries(collect_list(struct("gram", "saved_bits"))).alias("saved"),
    )
    # Decimal sums are order-independent, so ties between languages are preserved.
    extra_bits = expr("count * (escape_bits - zeroifnull(saved[gram]))").cast(
        "decimal(24, 10)"
    )
    return (
        lookup_join(rare_ngrams, contexts, ["context"], "inner")
        .groupBy("digest", "place")
        .agg(F.sum(extra_bits).cast("double").alias("bits"))
        .groupBy("digest")
        .agg(map_from_entries(collect_list(struct("place", "bits"))).alias("bits"))
    )


def _get_ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Truncate each packed n-gram to its last ``length`` bytes."""
    marker = 1 << 8 * length
    return ngrams & (marker - 1) | marker


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-length n-gram ending at each byte, and the offsets of the texts."""
    content, offsets = to_ragged_bytes(texts)
    ngrams = np.ones(len(content), np.int64)
    for lag in range(order, -1, -1):
        lagged = np.roll(content, lag)
        pad_indices = (offsets[:-1, None] + np.arange(lag)).ravel()
        lagged[pad_indices[pad_indices < len(content)]] = START_BYTE
        ngrams <<= 8
        ngrams |= lagged
    return ngrams, offsets


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count the n-grams of each ``length`` up to ``order + 1``, per ``lang``."""

    def count_longest_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for rows in pieces(texts):
                    ngrams, counts = np.unique_counts(
                        _extract_ngrams(texts[rows], order)[0]
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    longest_ngrams = (
        examples.filter(col("lang").isNotNull())
        .select(col("lang").cast("string"), text_bytes().alias("text"))
        .mapInArrow(count_longest_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    return (
        longest_ngrams.withColumn("length", explode(lit(list(range(1, order + 2)))))
        .groupBy("lang", "length", _last_bytes("length").alias("gram"))
        .agg(F.sum("count").alias("count"))
    )


def _last_bytes(length: str) -> Column:
    return expr(
        f"gram & (shiftleft(1L, 8 * ({length})) - 1) | shiftleft(1L, 8 * ({length}))"
    )


def _build_code_table(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's symbol bits, escape bits, and bits saved by not escaping.

    In a context with n observed bytes and d distinct values, a byte has probability count / (n + d)
    and the escape d / (n + d). The bytes an escape excludes from the shorter context are fixed once
    the counts are final, so the renormalization factor is folded into the escape probability.

    A context's ``rarity`` is shared across languages. It is quantized to sixteenths of a bit, so it
    has at most a thousand distinct values.
    """
    # Window partitions stay small: a context has at most 256 n-grams per language.
    by_context = Window.partitionBy("context")
    by_context_lang = Window.partitionBy("context", "lang")
    ngrams = (
        counts.withColumn("context", shiftright("gram", 8))
        .withColumn("rarity", ceil(-16 * log2(F.sum("count").over(by_context))))
        .withColumn("kinds", F.count("*").over(by_context_lang))
        .withColumn("mass", F.sum("count").over(by_context_lang) + col("kinds"))
    )
    suffixes = ngrams.selectExpr(
        "lang", "gram AS suffix", "count AS suffix_count", "mass AS suffix_mass"
    )
    # The empty context backs off to a uniform distribution over all 256 bytes.
    suffix_count = coalesce("suffix_count", lit(1))
    suffix_mass = coalesce("suffix_mass", lit(256))
    gain = suffix_mass / greatest(
        suffix_mass - F.sum(suffix_count).over(by_context_lang), lit(1)
    )
    symbol_bits = expr("log2(mass / count)")
    escape_bits = log2(expr("mass / kinds") / gain)
    return (
        ngrams.withColumn("suffix", _last_bytes("length - 1"))
        .join(suffixes, ["lang", "suffix"], "left")
        .select(
            "lang",
            "gram",
            "rarity",
            symbol_bits.alias("symbol_bits"),
            escape_bits.alias("escape_bits"),
            (escape_bits + log2(suffix_mass / suffix_count) - symbol_bits).alias(
                "saved_bits"
            ),
        )
    )
