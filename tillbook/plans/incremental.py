"""Incremental load: merge delivery batches into the sales table instead of rebuilding it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, struct

from tillbook import schemas
from tillbook.functions import dates, money
from tillbook.operators.dedup import first_per_key
from tillbook.operators.frames import alias_columns, small_frame, union_all
from tillbook.sources.merge_table import ACTION, COMPACT_AT, VERSION, MergeTable
from tillbook.sources.parquet import write_table
from tillbook.sources.scratch import working_folder

# Input row count and checksum, recorded in the commit receipt to detect batches that were already merged.
_FINGERPRINT = {
    "received_rows": "count(*)",
    "checksum": f"string(sum(cast(xxhash64(to_json(struct({', '.join(schemas.DELIVERIES.names)}))) as decimal(20))))",
}

# An update affects both the sale's new month and its previous month.
_AFFECTED_MONTHS = (
    f"if({ACTION} = 'update', array(year_month, old_year_month), array(year_month))"
)

# Metrics recorded in the commit receipt that describe how the batch changed the table.
_MERGE_METRICS = {
    "inserted_rows": f"count_if({ACTION} = 'insert')",
    "replaced_rows": f"count_if({ACTION} = 'update')",
    "highest_seq": "coalesce(max(ingest_seq), 0)",
    "changed_months": f"array_distinct(flatten(collect_set({_AFFECTED_MONTHS})))",
}

_BATCH_SCHEMA = schemas.columns(
    version=schemas.LONG,
    batch=schemas.TEXT,
    received_rows=schemas.LONG,
    inserted_rows=schemas.LONG,
    replaced_rows=schemas.LONG,
)


def sales_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the sales table, which holds each transaction's row with the lowest `ingest_seq`, plus `year_month`."""
    schema = schemas.columns(schemas.DELIVERIES, year_month=schemas.TEXT)
    return MergeTable(
        spark, path, schema, key=["transaction_id"], sort_by=["year_month"]
    )


def merge_deliveries(sales: MergeTable, batch: str, deliveries_df: DataFrame) -> dict:
    """Merge one batch and return its commit receipt. Idempotent: identical rows return the existing receipt.

    Rows that come directly from the point of sale have no `received_at`, and their `ingest_seq` restarts in
    every delivery. It is offset past the highest stored value, so deduplication keeps the earliest arrival.
    """
    fingerprint = deliveries_df.agg(*alias_columns(**_FINGERPRINT)).first().asDict()
    receipts = _batch_receipts(sales)
    if receipt := _find_receipt(fingerprint, receipts):
        return receipt
    next_seq = max((receipt["highest_seq"] + 1 for receipt in receipts), default=0)
    offset_df = deliveries_df.withColumn(
        "ingest_seq", expr(f"ingest_seq + if(received_at is null, {next_seq}L, 0)")
    )
    changes_df = _changes_by_period(sales, offset_df.withColumn("period", lit(0)))
    return _commit(sales, batch, changes_df, fingerprint)


def load_by_quarter(sales: MergeTable, deliveries_df: DataFrame) -> DataFrame:
    """Merge the deliveries in one batch per arrival quarter, oldest first, and return the `load_log`.

    A quarter is skipped if its fingerprint matches a committed batch, so an interrupted load resumes and
    a quarter with new rows is merged again. Changes for all pending quarters are computed together, so
    the target table is read only once.
    """
    source_df = deliveries_df.withColumn(
        "period", expr("year(received_at) * 10 + quarter(received_at)")
    )
    pending, receipts = {}, _batch_receipts(sales)
    for row in (
        source_df.groupBy("period").agg(*alias_columns(**_FINGERPRINT)).collect()
    ):
        batch = f"{row.period // 10:04d}-Q{row.period % 10}"
        fingerprint = {name: row[name] for name in _FINGERPRINT}
        if not _find_receipt(fingerprint, receipts):
            pending[row.period] = batch, fingerprint
    if pending:
        with working_folder(sales.spark, "quarters") as staging_dir:
            changes_df = _changes_by_period(
                sales, source_df.filter(col("period").isin(*pending))
            )
            staged_df = write_table(changes_df, f"{staging_dir}/changes", ["period"])
            for period, (batch, fingerprint) in sorted(pending.items()):
                _commit(
                    sales, batch, staged_df.filter(f"period = {period}"), fingerprint
                )
    return load_log(sales)


def load_log(sales: MergeTable) -> DataFrame:
    """Return one row per committed batch, with its merge metrics and the table's resulting row count and revenue.

    Row count and revenue are running totals computed in one pass over the stored rows of all versions:
    each row contributes its delta from the row it replaces. The scan includes directories superseded by
    compaction.
    """
    receipts = _batch_receipts(sales)
    changes_df = sales.changes([receipt["version"] for receipt in receipts])
    previous_row = lag(struct("total_amount")).over(
        Window.partitionBy("transaction_id").orderBy(VERSION)
    )
    delta_aggs = alias_columns(
        rows="count_if(old is null)",
        amounts="count(total_amount) - count(old.total_amount)",
        revenue="coalesce(sum(total_amount), 0) - coalesce(sum(old.total_amount), 0)",
    )
    deltas_df = (
        changes_df.withColumn("old", previous_row)
        .groupBy(*alias_columns(version=VERSION))
        .agg(*delta_aggs)
    )
    log_df = small_frame(sales.spark, receipts, _BATCH_SCHEMA).join(
        deltas_df, "version", "left"
    )
    window_sql = "over (order by version)"
    totals = alias_columns(
        ignored_rows="received_rows - inserted_rows - replaced_rows",
        stored_rows=f"coalesce(sum(rows) {window_sql}, 0)",
        stored_revenue=money.round_to_cents(
            f"if(sum(amounts) {window_sql} > 0, sum(revenue) {window_sql}, null)"
        ),
    )
    return (
        log_df.select(*_BATCH_SCHEMA.names, *totals).orderBy("version").drop("version")
    )


def _commit(
    sales: MergeTable, batch: str, changes_df: DataFrame, fingerprint: dict
) -> dict:
    receipt = sales.merge(batch, changes_df, _MERGE_METRICS, **fingerprint)
    if sales.is_worth_compacting(COMPACT_AT):
        sales.compact()
    return receipt


def _batch_receipts(sales: MergeTable) -> list[dict]:
    return [receipt for receipt in sales.receipts() if not receipt.get("compacted")]


def _find_receipt(fingerprint: dict, receipts: list[dict]) -> dict | None:
    return next(
        (receipt for receipt in receipts if fingerprint.items() <= receipt.items()),
        None,
    )


def _changes_by_period(sales: MergeTable, source_df: DataFrame) -> DataFrame:
    """Compute the inserts and updates for each `period`, assuming the periods are merged in order.

    A transaction's first row in a period is applied only if its `ingest_seq` is lower than that of the
    existing row (whose null period sorts first) and those of all earlier periods.
    """
    deduped_df = (
        first_per_key(source_df, ["transaction_id", "period"], "ingest_seq")
        .withColumn("day", dates.parse_date_strict("transaction_date"))
        .withColumn("year_month", dates.year_month("day"))
    )
    target_df = sales.rows_for(deduped_df.select("transaction_id")).select(
        "transaction_id", "ingest_seq", "year_month"
    )
    prior_rows = (
        Window.partitionBy("transaction_id")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all([deduped_df, target_df])
        .withColumn("old", F.min(struct("ingest_seq", "year_month")).over(prior_rows))
        .filter("period is not null and (old is null or ingest_seq < old.ingest_seq)")
        .withColumn(ACTION, expr("if(old is null, 'insert', 'update')"))
        .selectExpr(
            *sales.schema.names, ACTION, "old.year_month as old_year_month", "period"
        )
    )
