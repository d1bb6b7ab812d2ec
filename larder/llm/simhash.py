"""Near-duplicate detection with SimHash (Charikar, 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component is a duplicate group. Fingerprints are deduplicated first, so exact copies do not increase
the size of the join.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64
from xxhash import xxh64_intdigest

from larder.llm.batches import map_texts
from larder.llm.hamming import FINGERPRINT_BITS, find_hamming_edges
from larder.operators.components import find_component_roots
from larder.operators.joins import lookup_join
from larder.operators.schema import unique_column_name
from larder.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed integer with the bits that are set in over half of the shingle hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time.
    A text shorter than ``shingle_words`` is one shingle, and one without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the ``simhash`` of the ``text`` column."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return map_texts(hash_batch, "long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Null and empty texts have fingerprint 0 and are linked like any other. Null ids are ignored, so
    ``component_id`` is null only if every id in the group is null.
    """
    fingerprint_expr = fingerprint(shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(docs.select("doc_id", fingerprint_expr), "simhash")
    min_ids = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    grouped = _with_group_id(min_ids, max_bits)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    lookup = lookup_join(grouped, component_ids, ["group"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(doc_fingerprints, lookup, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with its columns unchanged.

    The row with the lowest id is kept, nulls last. Ties are broken by a hash of the text, and
    arbitrarily if that is also equal.
    """
    row_key = struct(
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )
    candidates = (
        docs.select(
            fingerprint(shingle_words).alias("fingerprint"), row_key.alias("identity")
        )
        .groupBy("fingerprint", "identity")
        .count()
        .groupBy("fingerprint")
        .agg(F.min(struct("identity", "count")).alias("first"))
    )
    min_keys = (
        _with_group_id(candidates, max_bits)
        .groupBy("group")
        .agg(F.min("first").alias("first"))
    )
    representatives = materialize(min_keys.select("first.*"), "leaders")

    key_col = unique_column_name(docs, "_identity")
    keys_to_keep = representatives.select(col("identity").alias(key_col))
    deduped = lookup_join(
        docs.withColumn(key_col, row_key), keys_to_keep, [key_col], "left_semi"
    )
    if not representatives.filter("count > 1").isEmpty():
        deduped = deduped.dropDuplicates([key_col])
    return deduped.drop(key_col)


def _with_group_id(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Add ``group``, the lowest fingerprint in the component. Fingerprints must be distinct."""
    nodes = materialize(fingerprints, "fingerprints")
    roots = find_component_roots(find_hamming_edges(nodes, max_bits), "one", "other")
    joined = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("group", coalesce("root", "fingerprint")).drop("root")
