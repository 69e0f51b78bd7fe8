"""A single streaming query that separates sales from resent duplicates and fans out to any number of tables.

The query intentionally has no watermark. Duplicates must be detected and sales counted however late they
arrive, so the state store keeps four numbers for every transaction id ever seen.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    format_string,
    lit,
    raise_error,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillbook import schemas
from tillbook.operators.dedup import split_by_key_condition
from tillbook.operators.frames import alias_columns, union_all
from tillbook.session import run_concurrently, settings, limit_task_size
from tillbook.sources import files
from tillbook.sources.merge_table import COMPACT_AT, MergeTable
from tillbook.sources.parquet import read_table, stored_bytes, write_table
from tillbook.sources.scratch import working_folder

# A backlog is processed in micro-batches of about this size, so that a restart repeats at most one of them.
BYTES_PER_BATCH = 64 * 2**30

# Upper bound on any batch timestamp, in epoch milliseconds.
_ERA = 10**14

# The state grows too large for the heap, so use RocksDB unless the session config overrides it.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A target table and the function that computes its changes for each micro-batch.

    `changes` receives the batch's input rows, with the columns in `reads` and an `is_sale` flag, and
    returns the input of `MergeTable.merge`. Once the table has `compact_at` version directories, the newer
    ones are compacted so that read performance does not degrade over time.
    """

    table: MergeTable
    reads: Sequence[str]
    changes: Callable[[DataFrame], DataFrame]
    compact_at: int = COMPACT_AT

    def apply(self, batch_df: DataFrame, query_id: str, batch_id: int) -> None:
        """Merge a micro-batch idempotently. A committed batch that Spark replays after a restart is skipped."""
        batch_name = f"{query_id}/{batch_id}"
        last_committed = self.table.latest["batch"]
        if last_committed == batch_name:
            return
        if batch_id == 0 and self.table.version:
            raise RuntimeError(f"{self.table.path} was filled from another checkpoint")
        if batch_id > 0 and last_committed != f"{query_id}/{batch_id - 1}":
            raise RuntimeError(
                f"{self.table.path} has missed earlier batches of this feed"
            )
        self.table.merge(batch_name, self.changes(batch_df))
        if self.table.is_worth_compacting(self.compact_at):
            self.table.compact()


def start_feed(
    spark: SparkSession,
    landing_path: str,
    checkpoint_dir: str,
    tables: Sequence[LiveTable],
    interval: str | None = None,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Start a query that updates `tables` from Parquet files arriving in `ingest_seq` order at `landing_path`.

    With a trigger `interval` such as '1 minute', the query runs until stopped; otherwise it processes the
    available files and terminates. The checkpoint and the tables must be kept or deleted together. Batch size
    is limited by `files_per_batch` if set, or else by `bytes_per_batch`. A batch fails before modifying any
    table if it contains a lower `ingest_seq` for a sale that was already counted.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_batch}
    )
    reader = spark.readStream.schema(schemas.DELIVERIES).options(**rate_limit)
    columns = {"ingest_seq", "transaction_id"}.union(*(table.reads for table in tables))
    stream_df = reader.parquet(landing_path).selectExpr(
        *(name for name in schemas.DELIVERIES.names if name in columns)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = files.read_json(spark, f"{checkpoint_dir}/metadata")["id"]
        with working_folder(spark, "batch") as staging_dir, limit_task_size(spark):
            staged_df = _store_batch(spark, batch_df, staging_dir)
            with limit_task_size(spark, 2 * stored_bytes(staged_df)):
                run_concurrently(
                    spark,
                    [
                        partial(table.apply, staged_df, query_id, batch_id)
                        for table in tables
                    ],
                )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with settings(
        spark,
        {name: spark.conf.get(name, value) for name, value in _STATE_STORE.items()},
    ):
        return (
            union_all([stream_df, _first_occurrences(stream_df)])
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def _store_batch(
    spark: SparkSession, batch_df: DataFrame, staging_dir: str
) -> DataFrame:
    """Materialize a micro-batch so that neither table updates nor executor loss rerun the stateful step.

    Returns the input rows with `is_sale`, in the caller's session, because the streaming session has adaptive
    query execution disabled. A row that shares its `ingest_seq` only with a first-occurrence marker
    (`is_sighting`) is a sale, so only the remaining rows are shuffled.
    """
    write_table(
        batch_df, f"{staging_dir}/rows", partition_by=["is_sighting"], dense=True
    )
    ambiguous_df, matched_df = split_by_key_condition(
        read_table(spark, f"{staging_dir}/rows", batch_df.schema),
        ["ingest_seq"],
        having="count(*) != 2 or count(is_sighting) != 1",
        store=partial(write_table, path=f"{staging_dir}/filter"),
    )
    sales_df = (
        matched_df.filter("is_sighting is null")
        .drop("is_sighting")
        .withColumn("is_sale", lit(True))
    )
    return sales_df.unionByName(
        write_table(_flag_sales(ambiguous_df), f"{staging_dir}/flagged")
    )


def _first_occurrences(stream_df: DataFrame) -> DataFrame:
    """Emit a marker row with the lowest `ingest_seq` of each transaction id not seen in an earlier micro-batch.

    `dropDuplicates` would keep an arbitrary duplicate within a batch, and would send all rows for a hot
    key to one task. An aggregation keeps the correct one and combines duplicates before the shuffle. In a
    stream, `current_timestamp` is the micro-batch timestamp, which stays the same on replay after a restart.
    """
    timestamped_df = stream_df.withColumn(
        "batch_time", unix_millis(current_timestamp())
    )
    # Pack the lowest `ingest_seq` and the time of the first batch that contained it into a single number.
    min_seq_batch_time = (
        f"pmod(min(cast(ingest_seq as decimal(19)) * {_ERA}BD + batch_time), {_ERA}BD)"
    )
    state_df = timestamped_df.groupBy("transaction_id").agg(
        *alias_columns(
            ingest_seq="min(ingest_seq)",
            is_sighting="min(batch_time) = max(batch_time)",
            is_overtaken=f"{min_seq_batch_time} > min(batch_time)",
        )
    )
    error_message = format_string(
        "files landed out of order: ingest_seq %d came after a later copy", "ingest_seq"
    )
    is_first_occurrence = when(
        col("is_overtaken"), raise_error(error_message)
    ).otherwise(col("is_sighting"))
    return state_df.filter(is_first_occurrence).select("ingest_seq", "is_sighting")


def _flag_sales(df: DataFrame) -> DataFrame:
    """Return the batch's input rows with `is_sale`, which is true for one row per first-occurrence marker.

    `df` contains both input rows and markers. Within each `ingest_seq`, the marker sorts just before its row.
    """
    follows_marker = "lag(is_sighting) over (partition by ingest_seq order by is_sighting nulls last) is not null"
    return (
        df.selectExpr("*", f"{follows_marker} as is_sale")
        .filter("is_sighting is null")
        .drop("is_sighting")
    )
