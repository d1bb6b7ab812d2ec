"""Detect and remove benchmark contamination using an FM-index per shard of the training corpus.

Each task treats a few megabytes of whole documents as one shard, indexes their words, and runs a
backward search for every benchmark n-gram. The corpus is never shuffled.

N-grams are sent to the tasks in size-limited blocks. A benchmark that spans multiple blocks
requires one pass over the corpus per block and produces the same result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from larder.llm.batches import (
    expand_ranges,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)
from larder.llm.columns import (
    array_sum,
    indices,
    let,
    matches,
    text_or_empty,
    with_struct_fields,
    with_text,
)
from larder.llm.fm_index import PADDING, FmIndex
from larder.llm.spans import merge_spans, replace_spans
from larder.llm.words import WORD_PATTERN, TokenizedBatch
from larder.operators.schema import unique_column_name
from larder.sources.scratch import materialize

NGRAM_SIZE = 10
BLOCK_BYTES = 32 << 20

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_HITS_TYPE = f"struct<n_words: long, words: {_SPANS_TYPE}, characters: {_SPANS_TYPE}, item_ids: array<string>>"


@dataclass(frozen=True)
class NgramBlock:
    """Distinct benchmark n-grams, encoded as rows of ``vocabulary`` indices, and their item IDs."""

    vocabulary: pa.Array
    phrases: np.ndarray
    item_ids: pa.Array
    item_codes: np.ndarray
    first_items: np.ndarray

    @classmethod
    def of(cls, ngrams: pa.Table) -> NgramBlock:
        encoded_ngrams = ngrams["phrase"].combine_chunks().dictionary_encode()
        items = (
            ngrams["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        ngram_codes = encoded_ngrams.indices.to_numpy()

        word_lists = pc.split_pattern(encoded_ngrams.dictionary, " ")
        words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        lengths = word_lists.value_lengths().to_numpy()
        width = lengths.max(initial=0)
        ngram_matrix = np.full((len(lengths), width), PADDING, np.int32)
        ngram_matrix[np.arange(width) >= width - lengths[:, None]] = (
            words.indices.to_numpy()
        )

        item_codes = items.indices.to_numpy()[np.argsort(ngram_codes)]
        item_offsets = lengths_to_offsets(np.bincount(ngram_codes))
        return cls(
            words.dictionary, ngram_matrix, items.dictionary, item_codes, item_offsets
        )

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, matched word and character spans, and matched item IDs."""
        shard = TokenizedBatch.of(texts)
        ngram_ids, starts = self._occurrences(shard)
        ends = starts + (self.phrases[ngram_ids] != PADDING).sum(axis=1)
        text_ids = shard.text_of(starts)
        in_bounds = ends <= shard.first_words[text_ids + 1]
        ngram_ids, starts, ends, text_ids = (
            arr[in_bounds] for arr in (ngram_ids, starts, ends, text_ids)
        )

        def to_spans(bounds: np.ndarray) -> pa.Array:
            fields = list(bounds.astype(np.int32))
            return to_list_array(
                pa.StructArray.from_arrays(fields, ["start", "end"]),
                text_ids,
                len(texts),
            )

        matched_text_ids, item_codes = self._items(text_ids, ngram_ids)
        byte_bounds = np.stack([shard.starts[starts], shard.ends[ends - 1]])
        columns = {
            "n_words": pa.array(np.diff(shard.first_words)),
            "words": to_spans(np.stack([starts, ends]) - shard.first_words[text_ids]),
            "characters": to_spans(shard.code_points(text_ids, byte_bounds)),
            "item_ids": to_list_array(
                self.item_ids.take(item_codes), matched_text_ids, len(texts)
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _occurrences(self, shard: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram index and starting word offset of every match, sorted by offset."""
        index = FmIndex(shard.codes + 1)
        # Index symbols start at 1. Words missing from the shard map to 0, and padding is preserved.
        symbols = (
            pc.index_in(self.vocabulary, shard.vocabulary).fill_null(-1).to_numpy() + 1
        )
        patterns = np.append(symbols, np.int32(PADDING))[self.phrases]
        candidate_ids = np.flatnonzero(patterns.all(axis=1))
        matched, start_rows, end_rows = index.search(patterns[candidate_ids])
        range_ids, rows = expand_ranges(start_rows, end_rows)
        starts = index.locate(rows)
        order = np.argsort(starts)
        return candidate_ids[matched[range_ids[order]]], starts[order]

    def _items(self, text_ids: np.ndarray, ngram_ids: np.ndarray) -> np.ndarray:
        """Return the distinct (text, item) pairs that share an n-gram, as a sorted 2 x N array."""
        text_ids, ngram_ids = np.unique(np.stack([text_ids, ngram_ids]), axis=1)
        range_ids, positions = expand_ranges(
            self.first_items[ngram_ids], self.first_items[ngram_ids + 1]
        )
        return np.unique(
            np.stack([text_ids[range_ids], self.item_codes[positions]]), axis=1
        )


def extract_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Return distinct (``item_id``, ``phrase``) word n-grams, keeping shorter items whole."""
    if ngram_size < 1:
        raise ValueError("A window needs at least one word")

    def build_ngrams(words: Column) -> Column:
        count = when(size(words) > 0, greatest(size(words) - ngram_size + 1, lit(1)))
        return transform(
            indices(count),
            lambda start: array_join(F.slice(words, start + 1, ngram_size), " "),
        )

    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    ngram = explode(let(matches(lowercased, WORD_PATTERN), build_ngrams)).alias(
        "phrase"
    )
    return benchmark.select(col("item_id").cast("string"), ngram).distinct()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a benchmark (``item_id``, ``text``).

    ``n_hit`` is how many of its ``n_words`` are covered by a match. ``removal_spans`` holds the
    merged matches as code point offsets, and ``item_ids`` the distinct IDs, sorted as strings.
    Null or empty texts and items have no words. Items with a null ID match but are not listed.
    """
    hits_col = unique_column_name(docs, "_hits")
    hits_df = _match_ngrams(
        docs, extract_benchmark_ngrams(benchmark, ngram_size), block_bytes, hits_col
    )
    return with_struct_fields(hits_df, _summarize_hits(col(hits_col))).drop(hits_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Replace each contaminated span with a newline, preserving the input columns.

    Documents whose fraction of matched words exceeds ``max_hit_share`` are dropped, so 0 drops all
    contaminated documents. Documents with no matches, including those with no text, are unchanged.
    """
    hits_col = unique_column_name(docs, "_hits")
    hits = col(hits_col)
    hits_df = _match_ngrams(
        docs, extract_benchmark_ngrams(benchmark, ngram_size), BLOCK_BYTES, hits_col
    )
    summary_df = with_struct_fields(
        hits_df, struct(_summarize_hits(hits).alias(hits_col))
    )
    filtered_df = summary_df.filter(hits["n_hit"] <= max_hit_share * hits["n_words"])
    cleaned_text = replace_spans(col("text"), hits["removal_spans"], "\n")
    return with_text(filtered_df, cleaned_text).drop(hits_col)


def _match_ngrams(
    docs: DataFrame, ngrams: DataFrame, block_bytes: int, hits_col: str
) -> DataFrame:
    """Add an array column ``hits_col`` with one struct of matches per n-gram block."""
    blocks = _iter_ngram_blocks(materialize(ngrams, "windows"), block_bytes)
    hits_df = docs.withColumn(hits_col, array(map_texts(next(blocks).hits, _HITS_TYPE)))
    for block in blocks:
        updated_hits = array_append(hits_col, map_texts(block.hits, _HITS_TYPE))
        hits_df = materialize(hits_df, "searched").withColumn(hits_col, updated_hits)
    return hits_df


def _iter_ngram_blocks(ngrams: DataFrame, block_bytes: int) -> Iterator[NgramBlock]:
    """Hash-partition the n-grams into one or more blocks of roughly ``block_bytes`` or less."""
    total_bytes = ngrams.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "phrase")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = pmod(xxhash64("item_id", "phrase"), lit(num_blocks))
    return (
        NgramBlock.of(ngrams.filter(block_id == i).toArrow()) for i in range(num_blocks)
    )


def _summarize_hits(hits: Column) -> Column:
    word_spans = merge_spans(flatten(hits["words"]))
    item_ids = array_compact(array_distinct(flatten(hits["item_ids"])))
    return struct(
        hits[0]["n_words"].alias("n_words"),
        array_sum(
            transform(word_spans, lambda span: span["end"] - span["start"])
        ).alias("n_hit"),
        merge_spans(flatten(hits["characters"])).alias("removal_spans"),
        sort_array(item_ids).alias("item_ids"),
    )
