from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from larder.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    shard_for_key,
    write_shards,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, table

NUM_KEYS = 40_000


def count_shard_moves(spark, old_weights: dict, new_weights: dict) -> Counter:
    """Count the keys for each (old shard, new shard) pair."""
    shard_cols = [
        shard_for_key(col("id"), weights) for weights in (old_weights, new_weights)
    ]
    counts_df = (
        spark.range(NUM_KEYS)
        .select(*shard_cols)
        .toDF("old", "new")
        .groupBy("old", "new")
        .count()
    )
    return Counter({(old, new): count for old, new, count in counts_df.collect()})


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1, 3: 2, 7: 5}
    sizes = count_shard_moves(spark, weights, weights)
    for shard, weight in weights.items():
        assert sizes[shard, shard] == pytest.approx(NUM_KEYS * weight / 8, rel=0.05)


def test_adding_shard_moves_only_its_share_of_keys(spark):
    transitions = count_shard_moves(
        spark, uniform_shard_weights(40), uniform_shard_weights(41)
    )
    moved = {
        (old, new): count for (old, new), count in transitions.items() if old != new
    }
    assert set(moved) == {(old, 40) for old in range(40)}
    assert sum(moved.values()) == pytest.approx(NUM_KEYS / 41, rel=0.15)


def test_removing_or_reweighting_shard_only_moves_keys_from_or_to_it(spark):
    uniform_weights = uniform_shard_weights(4)
    assert {
        old
        for old, new in count_shard_moves(spark, uniform_weights, {0: 1, 2: 1, 3: 1})
        if old != new
    } == {1}
    assert {
        new
        for old, new in count_shard_moves(
            spark, uniform_weights, uniform_weights | {2: 3}
        )
        if old != new
    } == {2}


@pytest.mark.parametrize("key", ["doc_id", "source"])
def test_slots_are_contiguous_and_independent_of_partitioning(spark, key):
    doc_ids = [*range(3000), 5, 5, None, None]
    rows = [
        {"doc_id": doc_id, "text": str(i), "source": "hot" if i % 3 else None}
        for i, doc_id in enumerate(doc_ids)
    ]
    sharded_rows = assign_shards(
        table(spark, rows), uniform_shard_weights(3), key
    ).collect()
    slots_by_shard = defaultdict(list)
    shards_by_key = defaultdict(set)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_key[row[key]].add(row.shard)
    assert len(sharded_rows) == len(rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_key.values())
    shuffled_df = table(spark, rows[::-1]).repartition(7)
    assert_rows_equal(
        assign_shards(shuffled_df, uniform_shard_weights(3), key), sharded_rows
    )


def test_written_shards_contain_all_rows(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, map(str, range(200))), uniform_shard_weights(3)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns),
        sharded_df,
    )


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_weights_must_be_positive(spark, weights):
    with pytest.raises(ValueError, match="positive"):
        shard_for_key(col("doc_id"), weights)


@pytest.mark.parametrize(
    ("hot_id", "hot_text"), [("NULL", "string(id)"), ("7", "'the very same row'")]
)
def test_slot_assignment_splits_skewed_key_across_tasks(
    spark, configure, hot_id, hot_text
):
    configure(
        {
            "spark.sql.shuffle.partitions": "6",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    docs = spark.range(9000).selectExpr(
        f"if(id < 3000, {hot_id}, id) AS doc_id",
        f"if(id < 3000, {hot_text}, 'other') AS text",
        "id < 3000 AS _piece",
        "map('kept', 1) AS `shift.order`",
    )
    sharded_df = assign_shards(docs, uniform_shard_weights(4))
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    rows = sharded_df.selectExpr("*", "spark_partition_id() AS task").collect()

    assert len(rows) == 9000
    for shard in range(4):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    hot_key_rows = sorted(
        (row for row in rows if row["_piece"]), key=lambda row: row.slot
    )
    assert hot_key_rows[-1].slot - hot_key_rows[0].slot == len(hot_key_rows) - 1 == 2999
    assert [row.text for row in hot_key_rows] == sorted(
        row.text for row in hot_key_rows
    )
    assert max(Counter(row.task for row in hot_key_rows).values()) < 1000
