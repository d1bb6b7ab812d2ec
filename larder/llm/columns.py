"""Text and array expressions shared by the operators. All of them run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from larder.operators.schema import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from each leftmost, non-overlapping match of ``pattern``."""
    return regexp_extract_all(text, lit(pattern), group)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark would otherwise re-evaluate it for every element in a higher-order function that uses it.
    """
    return transform(array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def array_sum(values: Column, dtype: str = "long") -> Column:
    return aggregate(values, lit(0).cast(dtype), lambda acc, x: acc + x)


def array_cumsum(values: Column) -> Column:
    """Return an array's cumulative sum. Doubling the stride at each step keeps this O(n log n)."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    def scan(initial: Column) -> Column:
        return aggregate(indices(F.length(F.bin(size(initial)))), initial, add_shifted)

    return let(values, scan)


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a column for each field of a struct, evaluating the struct once per row.

    The struct passes through ``explode`` so that predicate pushdown cannot duplicate its evaluation.
    """
    temp_name = unique_column_name(df, "_record")
    struct_df = df.withColumn(temp_name, explode(array(struct_column)))
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and, if present, update ``n_chars`` where the text changed."""
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", text)

    def build_text_struct(new_text: Column) -> Column:
        length = when(new_text.eqNullSafe(col("text")), col("n_chars")).otherwise(
            F.length(new_text)
        )
        return struct(new_text.alias("text"), length.alias("n_chars"))

    return with_struct_fields(docs, let(text, build_text_struct))


def document_hash(seed: int) -> Column:
    """Return a deterministic, seeded 64-bit hash of a document's id and text."""
    return xxhash64(lit(seed), "doc_id", "text")


def sample_by_hash(df: DataFrame, sample_size: int, row_hash: Column) -> DataFrame:
    """Sample about ``sample_size`` rows based only on ``row_hash``, or all if there are fewer."""
    num_buckets = 1 << 52
    fraction = sample_size / max(df.count(), 1)
    return df.filter(pmod(row_hash, lit(num_buckets)) < fraction * num_buckets)
