from larder.datasets import ORDERS, PRIOR
from larder.jobs.streams import stream_orphan_items
from larder.sources.tables import Table
from tests import shop
from tests.comparing import assert_rows_equal


def test_micro_batch_writes_only_affected_findings(spark, tmp_path):
    def process_batch(item_order_ids, orders):
        tables = {
            "incoming_prior": shop.bronze_arrow_table(
                PRIOR, [(order_id, 5, 1, 0) for order_id in item_order_ids]
            ),
            "incoming_orders": shop.bronze_arrow_table(
                ORDERS,
                [
                    (order_id, 1, "prior", 1, 0, 0, None, hour)
                    for order_id, hour in orders
                ],
            ),
        }
        input_dir = shop.write_inputs(tmp_path / "in", tables)
        return stream_orphan_items(spark, input_dir, str(tmp_path / "out"))

    process_batch(item_order_ids=[1, 2, 3, 4, *[5] * 5000], orders=[(3, 30), (4, 24)])
    findings_df = process_batch(item_order_ids=[4, 5], orders=[(1, 2), (2, 25)])

    assert_rows_equal(
        findings_df.groupBy("order_id", "finding").count(),
        [(2, "LATE_ORDER", 1), (3, "LATE_ORDER", 1), (5, "NO_ORDER", 5001)],
    )
    last_write_df = Table(spark, str(tmp_path / "out/table")).read()
    assert_rows_equal(
        last_write_df.select("order_id", "count"), [(1, 1), (2, 1), (5, 1)]
    )
