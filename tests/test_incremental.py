"""Incremental merges match a full rebuild regardless of batch order or interruptions."""

from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest

from tests.support import (
    delivery,
    tuples,
    write_inputs,
    write_parquet,
)
from tillbook import schemas
from tillbook.operators.frames import small_frame
from tillbook.plans import incremental, queries
from tillbook.plans.ingest import ingest_feed
from tillbook.plans.summary import (
    compare_summary,
    refresh_monthly_summary,
    summary_table,
)
from tillbook.quality import queries as quality
from tillbook.sources import files
from tillbook.sources.extracts import read_raw_csv


def test_equal_length_csv_batches_both_load_and_replay_is_idempotent(spark, tmp_path):
    sales = incremental.sales_table(spark, f"{tmp_path}/sales")
    for day, ids, quantity in [("monday", "ABC", 1), ("tuesday", "CDE", 2)]:
        lines = [
            ",".join(schemas.TRANSACTIONS.names),
            *(f"{txn_id},,,,,,{quantity},,,,,,,," for txn_id in ids),
        ]
        (tmp_path / day).mkdir()
        (tmp_path / day / "transactions.csv").write_text("\n".join(lines))
    for day in ["monday", "tuesday", "monday"]:
        incremental.merge_deliveries(
            sales, day, read_raw_csv(spark, f"{tmp_path}/{day}", "transactions")
        )
    stored_df = sales.read().select("transaction_id", "quantity")
    assert (
        sorted(tuples(stored_df)) == [("A", 1), ("B", 1), ("C", 1), ("D", 2), ("E", 2)]
        and sales.version == 2
    )


def test_backfill_reads_table_once_and_load_log_totals_come_from_data_files(
    spark, tmp_path
):
    sales = incremental.sales_table(spark, str(tmp_path))
    quarterly_rows = [
        delivery(month, received_at=datetime(2024, month, 1)) for month in (1, 4, 7)
    ]
    with mock.patch.object(sales, "read", wraps=sales.read) as read_spy:
        incremental.load_by_quarter(
            sales, small_frame(spark, quarterly_rows, schemas.DELIVERIES)
        )
    assert read_spy.call_count == 1
    extra_rows = [delivery(99, total_amount="100.00")]
    write_parquet(
        tmp_path / "data" / "merge_version=2" / "merge_action=insert" / "stray.parquet",
        extra_rows,
        sales.schema,
    )
    totals_df = incremental.load_log(sales).select("stored_rows", "stored_revenue")
    assert tuples(totals_df) == [
        (1, Decimal("10.80")),
        (3, Decimal("121.60")),
        (4, Decimal("132.40")),
    ]


def test_summary_refresh_rewrites_changed_months_and_deletes_empty_months(
    spark, tmp_path
):
    sales = incremental.sales_table(spark, f"{tmp_path}/sales")
    summary = summary_table(spark, f"{tmp_path}/summary")

    def merge_and_refresh(*rows: dict) -> set:
        incremental.merge_deliveries(
            sales, "batch", small_frame(spark, rows, schemas.DELIVERIES)
        )
        return set(refresh_monthly_summary(sales, summary))

    days = ["2024-01-05", "2024-02-05", "2024-04-05", "n/a"]
    first_batch = [delivery(10 + n, transaction_date=day) for n, day in enumerate(days)]
    assert merge_and_refresh(*first_batch) == {"2024-01", "2024-02", "2024-04", None}
    second_batch = [
        delivery(1, transaction_id="t10", transaction_date="2024-03-05"),
        delivery(2, transaction_id="t12", transaction_date="2024-04-05"),
        delivery(99, transaction_id="t11", transaction_date="2024-09-05"),
    ]
    assert merge_and_refresh(*second_batch) == {"2024-01", "2024-03", "2024-04"}
    assert merge_and_refresh(*second_batch) == set()
    rewritten_months = {
        row.year_month
        for row in summary.changes(range(2, summary.version + 1)).collect()
    }
    assert rewritten_months == {"2024-01", "2024-03", "2024-04"}
    total = Decimal("10.80")
    assert tuples(compare_summary(summary, sales_version=1).orderBy("year_month")) == [
        (None, 1, 1, total, 1, total, False),
        ("2024-02", 1, 1, total, 1, total, False),
        ("2024-03", 1, 1, total, None, None, True),
        ("2024-04", 1, 1, total, 1, total, True),
    ]


def test_later_close_date_includes_records_received_since_previous_close(
    spark, tmp_path
):
    monthly_rows = [delivery(n, received_at=datetime(2024, n, 15)) for n in (3, 4, 5)]
    for received_rows, closed_on in [
        (monthly_rows[:1], date(2024, 4, 1)),
        (monthly_rows, date(2024, 5, 1)),
    ]:
        folder = write_inputs(tmp_path / str(closed_on), raw_transactions=received_rows)
        result_df = queries.monthly_summary_refresh(
            spark, folder, f"{tmp_path}/out", closed_on
        )
    assert tuples(
        result_df.select("total_transactions", "previous_transactions", "changed")
    ) == [(3, 2, True)]


def test_ingest_loads_valid_records_and_quarantines_invalid_records_with_reason(
    spark, tmp_path
):
    # Synthetic test data with intentionally malformed records.
    valid_line = 'p1,"Kettle, ""big""",,,,"1.50",1,0, NA'
    lines = [
        ",".join(schemas.PRODUCTS.names),
        valid_line,
        "",
        None,
        "p2,short",
        'p3,"open',
        "p4,,,,,cheap,1,0,",
    ]
    records = [("a.csv", n, text) for n, text in enumerate(lines, start=1)] + [
        ("b.csv", 1, valid_line),
        ("b.csv", 2, valid_line),
    ]
    rows = [
        dict(zip(schemas.CSV_RECORDS.names, (n, "products", *record)))
        for n, record in enumerate(records)
    ]
    loaded_df, quarantined_df = ingest_feed(
        small_frame(spark, rows, schemas.CSV_RECORDS), "products", str(tmp_path)
    )
    assert tuples(loaded_df) == [
        (1, "p1", 'Kettle, "big"', None, None, None, Decimal("1.50"), 1, 0, " NA")
    ]
    assert sorted(tuples(quarantined_df.select("file_name", "line_no", "reason"))) == [
        ("a.csv", 5, "wrong field count"),
        ("a.csv", 6, "broken quoting"),
        ("a.csv", 7, "bad unit_price"),
        ("b.csv", 2, "wrong or missing header"),
    ]
