"""Weighted rendezvous hashing: every shard bids for a record's key, and the highest bid wins.

A bid depends only on the key and on that shard's number and weight. So a new or heavier shard takes
records only into itself, and a removed one gives up only its own (Schindelhauer and Schomaker,
"Weighted Distributed Hash Tables", 2005). Everything here is native.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from larder.functions.expressions import quoted
from larder.llm.columns import let
from larder.operators.joins import lookup_join, anti_join
from larder.operators.schema import unique_column_name
from larder.operators.sequences import number_rows
from larder.sources.scratch import materialize

# A shard is numbered in 2 ** PIECE_BITS pieces side by side.
BUCKET_BITS = 14

# A piece is crowded if it has over so many rows, and so many times its even share of the shard.
_SKEW_ROW_THRESHOLD = 1000
_SKEW_FACTOR = 8


def uniform_shard_weights(count: int) -> dict[int, float]:
    """The weights of shards 0 to ``count - 1`` that are all to be the same size."""
    return dict.fromkeys(range(count), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard that wins a key. Each wins keys in proportion to its weight.

    Keys are compared as text, so widening their type moves nothing. All null keys go to the same
    shard, and equal bids go to the higher one.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and every shard needs a positive weight"
        )
    shards = lit(list(weights))
    strengths = lit([float(each) for each in weights.values()])

    def winner(digest: Column) -> Column:
        def bid(shard: Column, weight: Column) -> Column:
            uniform = (shiftrightunsigned(xxhash64(digest, shard), 12) + 0.5) / 2.0**52
            return struct((log(uniform) / weight).alias("bid"), shard.alias("shard"))

        return array_max(zip_with(shards, strengths, bid))["shard"]

    return let(xxhash64(key.cast("string")), winner)


def assign_shards(
    docs: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    ties: Sequence[str] = ("text",),
) -> DataFrame:
    """Add the ``shard`` of each document's key, and its ``slot`` there, gapless from 0.

    Slots follow a hash of ``doc_id``, which mixes the sources and is the same in every run. Rows
    with equal or null ids get neighbouring slots, in the order of their ``ties`` columns.

    No task sees a whole shard, or all documents of a hot key: the leading bits of that hash cut a
    shard into pieces, which are numbered apart and shifted by the sizes of the pieces before them.
    Those sizes come from a scan of the keys alone, and the documents are shuffled once. A piece
    that one id crowds, null included, is spread over many tasks and numbered in the same order.
    """
    placed = docs.withColumn("shard", shard_for_key(col(key), weights)).drop("slot")
    piece = unique_column_name(docs, "_piece")
    shift = unique_column_name(docs, "_shift")
    lot = xxhash64("doc_id")
    cut = placed.withColumn(piece, shiftright(lot, 64 - BUCKET_BITS))
    keys = ["shard", piece]
    order = [lot, "doc_id", *ties]
    columns = [quoted(name) for name in placed.columns]

    pieces = materialize(
        _compute_bucket_stats(cut.select(*keys).toDF("shard", "piece")), "pieces"
    )
    shifts = pieces.drop("crowded").toDF(*keys, shift)
    crowded = pieces.filter("crowded").drop("crowded").toDF(*keys, shift)

    def number_in_place(rows: DataFrame) -> DataFrame:
        slot = (
            col(shift)
            + row_number().over(Window.partitionBy(*keys).orderBy(*order))
            - 1
        )
        return rows.join(shifts, keys, "left").select(*columns, slot.alias("slot"))

    if crowded.isEmpty():
        return number_in_place(cut)

    # A serial number lets the ranges part even rows that are equal in everything.
    crowds = lookup_join(cut, crowded, keys, "inner").select(
        "shard",
        col(shift).alias("shift"),
        struct(*order).alias("order"),
        monotonically_increasing_id().alias("serial"),
        struct(*columns).alias("document"),
    )
    spread = number_rows(crowds, ["shard", "shift"], ["order", "serial"], "place")
    return number_in_place(anti_join(cut, crowded, keys)).union(
        spread.selectExpr("document.*", "shift + place - 1")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Store the result of ``assign_shards`` in a new folder, with a subfolder for each shard."""
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(folder)


def _compute_bucket_stats(rows: DataFrame) -> DataFrame:
    """Per ``shard`` and ``piece``, the ``shift`` of its slots and whether it is ``crowded``."""
    size = col("count")
    in_shard = Window.partitionBy("shard")
    even_share = F.sum(size).over(in_shard) / 2**BUCKET_BITS
    crowded = (size > _SKEW_ROW_THRESHOLD) & (size > _SKEW_FACTOR * even_share)
    shift = F.sum(size).over(in_shard.orderBy("piece")) - size
    sizes = rows.groupBy("shard", "piece").count()
    return sizes.select(
        "shard", "piece", shift.alias("shift"), crowded.alias("crowded")
    )
