"""Test that live tables converge to their batch results across micro-batches, failures and restarts."""

import os
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import delivery, stopping_at, tuples, write_parquet
from tillbook import cli, schemas
from tillbook.session import settings
from tillbook.sources import files
from tillbook.sources.extracts import Extracts
from tillbook.streaming import queries, tables
from tillbook.streaming.feed import start_feed


def write_landing_file(folder: Path, file_index: int, rows: list[dict]) -> None:
    """Write a landing file and set its modification time, which determines Spark's processing order."""
    path = folder / "landing" / f"{file_index}.parquet"
    write_parquet(path, rows, schemas.DELIVERIES)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def process_available_files(spark, folder: Path, live_tables) -> None:
    start_feed(
        spark,
        f"{folder}/landing",
        f"{folder}/checkpoint",
        live_tables,
        files_per_batch=1,
    ).awaitTermination()


@pytest.fixture(scope="module")
def live(spark, odd_folder, tmp_path_factory):
    """Return all live tables after three micro-batches, with the second retried after a partial commit."""
    folder = tmp_path_factory.mktemp("feed")
    rows = (
        pq.read_table(f"{odd_folder}/raw_transactions.parquet")
        .sort_by("ingest_seq")
        .to_pylist()
    )

    def open_tables():
        live_tables = tables.all_live_tables(
            spark, str(folder), Extracts.from_parquet(spark, odd_folder)
        )
        return [replace(live_table, compact_at=2) for live_table in live_tables]

    write_landing_file(folder, 1, rows[:700])
    write_landing_file(folder, 2, rows[700:1800])
    with stopping_at(files, "publish_json", call=11), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        process_available_files(spark, folder, open_tables())
    write_landing_file(folder, 3, rows[1800:])
    process_available_files(spark, folder, open_tables())
    return {
        Path(live_table.table.path).name: live_table.table.read()
        for live_table in open_tables()
    }


def test_hourly_and_untimed_counts_reconcile_with_fact_sales(live):
    (hourly_count,) = (
        live["hourly_store_revenue"].selectExpr("sum(transactions)").first()
    )
    assert (
        0 < live["untimed_sales"].count() == live["fact_sales"].count() - hourly_count
    )


def test_late_sale_merges_visits_and_duplicates_are_ignored(spark, tmp_path):
    visits = tables.customer_visits(spark, str(tmp_path))
    rows = [
        delivery(n, transaction_time=time)
        for n, time in enumerate(["12:00:00", "13:00:00", "13:30:01"])
    ]
    write_landing_file(tmp_path, 1, rows + rows)
    process_available_files(spark, tmp_path, [visits])
    assert visits.table.read().count() == 3

    write_landing_file(tmp_path, 2, rows + [delivery(9, transaction_time="12:30:00")])
    process_available_files(spark, tmp_path, [visits])
    assert sorted(tuples(visits.table.read().drop("customer_id", "store_id"))) == [
        (datetime(2024, 3, 1, 12), datetime(2024, 3, 1, 13), 3, Decimal("32.40")),
        (
            datetime(2024, 3, 1, 13, 30, 1),
            datetime(2024, 3, 1, 13, 30, 1),
            1,
            Decimal("10.80"),
        ),
    ]

    write_landing_file(tmp_path, 3, [delivery(10)])
    with pytest.raises(StreamingQueryException, match="missed earlier batches"):
        process_available_files(
            spark, tmp_path, [tables.customer_lifetime_value(spark, str(tmp_path))]
        )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start_feed(
            spark, f"{tmp_path}/landing", f"{tmp_path}/afresh", [visits]
        ).awaitTermination()


def test_sale_after_midnight_extends_previous_day_visit(spark, tmp_path):
    visits = tables.customer_visits(spark, str(tmp_path))
    write_landing_file(tmp_path, 1, [delivery(1, transaction_time="23:50:00")])
    write_landing_file(tmp_path, 2, [delivery(2, transaction_time="late")])
    write_landing_file(
        tmp_path,
        3,
        [delivery(3, transaction_date="2024-03-02", transaction_time="00:20:00")],
    )
    process_available_files(spark, tmp_path, [visits])
    actual = visits.table.read().select("visit_start", "visit_end", "transactions")
    assert tuples(actual) == [
        (datetime(2024, 3, 1, 23, 50), datetime(2024, 3, 2, 0, 20), 2)
    ]


def test_out_of_order_duplicate_fails_stream(spark, tmp_path):
    lifetime_values = tables.customer_lifetime_value(spark, str(tmp_path))
    write_landing_file(
        tmp_path, 1, [delivery(9, transaction_id="t1", total_amount="99.00")]
    )
    write_landing_file(tmp_path, 2, [delivery(1, total_amount="1.00")])
    with pytest.raises(StreamingQueryException, match="out of order: ingest_seq 1 "):
        process_available_files(spark, tmp_path, [lifetime_values])
    assert lifetime_values.table.version == 1


def test_backlog_is_processed_in_bounded_batches_with_compaction(spark, tmp_path):
    untimed = replace(tables.untimed_sales(spark, str(tmp_path)), compact_at=3)
    for seq in range(5):
        write_landing_file(tmp_path, seq, [delivery(seq, transaction_time="late")])
    start_feed(
        spark,
        f"{tmp_path}/landing",
        f"{tmp_path}/checkpoint",
        [untimed],
        bytes_per_batch=1,
    ).awaitTermination()
    assert (
        untimed.table.latest["batch"].endswith("/4")
        and len(untimed.table.latest["parts"]) < 3
    )
    assert sorted(tuples(untimed.table.read().select("ingest_seq"))) == [
        (seq,) for seq in range(5)
    ]


def test_deduplication_uses_rocksdb_and_preserves_session_config(spark, tmp_path):
    write_landing_file(tmp_path, 1, [delivery(1)])
    original_conf = spark.conf.getAll
    process_available_files(
        spark, tmp_path, [tables.untimed_sales(spark, str(tmp_path))]
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_cli_feed_joins_small_batch_to_large_master_tables(spark, odd_folder, tmp_path):
    write_landing_file(tmp_path, 1, [delivery(1), delivery(2, customer_id="nobody")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "700"}):
        assert (
            cli.main(["feed", f"{tmp_path}/landing", odd_folder, f"{tmp_path}/live"])
            == 0
        )
    master_data = Extracts.from_parquet(spark, odd_folder)
    (daily_metrics,) = (
        tables.quality_monitor(spark, f"{tmp_path}/live", master_data)
        .table.read()
        .collect()
    )
    assert (
        daily_metrics.received_rows,
        daily_metrics.invalid_customers,
        daily_metrics.invalid_products,
    ) == (2, 1, 0)
    fact_sales = tables.fact_sales(spark, f"{tmp_path}/live", master_data).table.read()
    state = master_data.customers.filter("customer_id = 'c1'").first().state
    assert dict(tuples(fact_sales.select("customer_id", "customer_state"))) == {
        "c1": state,
        "nobody": None,
    }


def test_small_batch_writes_one_file_regardless_of_state_partitions(spark, tmp_path):
    write_landing_file(
        tmp_path, 1, [delivery(n, transaction_time="late") for n in range(100)]
    )
    untimed = tables.untimed_sales(spark, str(tmp_path))
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        process_available_files(spark, tmp_path, [untimed])
    assert (untimed.table.read().count(), len(untimed.table.read().inputFiles())) == (
        100,
        1,
    )
