from larder.sources.tables import Table
from larder.streaming.sinks import (
    STATE_DEFAULTS,
    KeyedTable,
    UpsertSink,
    process_available_input,
)
from tests import shop
from tests.comparing import assert_rows_equal


def test_keyed_table_returns_latest_row_per_key_before_and_after_compaction(
    spark, tmp_path
):
    keyed_table = KeyedTable(Table(spark, str(tmp_path)), ["key"], compact_after=2)
    expected = {}
    for changes in [{1: "a", None: "b"}, {1: None, 2: "c"}, {None: "d"}, {}, {2: "e"}]:
        keyed_table.upsert(
            shop.create_df(spark, changes.items(), "key int, label string")
        )
        expected |= changes
        assert_rows_equal(keyed_table.read(), expected.items())
    assert (
        len({path.rpartition("/")[0] for path in keyed_table.read().inputFiles()}) == 1
    )


def test_uses_rocksdb_state_store_without_modifying_session_conf(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "in"))
    stream_df = spark.readStream.schema("id long").parquet(str(tmp_path / "in"))
    counts_df = stream_df.selectExpr("id % 2 AS parity").groupBy("parity").count()
    sink = UpsertSink(counts_df, str(tmp_path / "out"), ["parity"])
    assert sink.read().isEmpty()

    process_available_input(sink)

    assert_rows_equal(sink.read(), [(0, 3), (1, 2)])
    assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/0").read_text()
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)
