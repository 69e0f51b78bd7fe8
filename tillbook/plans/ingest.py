"""CSV ingestion: load valid records into a typed table and quarantine the rest."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.quality.deliveries import FEEDS, validate_feed
from tillbook.sources.parquet import write_table


class IngestResult(NamedTuple):
    """The loaded and quarantined tables. Every data record of the feed is in exactly one of them."""

    loaded: DataFrame
    quarantined: DataFrame


def ingest_feed(records_df: DataFrame, feed: str, output: str) -> IngestResult:
    """Overwrite `<output>/<feed>/outcome=loaded` and `outcome=quarantined` in one write, parsing each record once.

    Quarantined records keep their file name, line number and raw text along with the rejection reason,
    so the sender can correct them.
    """
    feed_columns = FEEDS[feed].names
    validated_df = validate_feed(records_df, feed).selectExpr(
        "record_id",
        "file_name",
        "line_no",
        *feed_columns,
        "reason",
        "if(reason is null, null, record_text) as record_text",
        "if(reason is null, 'loaded', 'quarantined') as outcome",
    )
    stored_df = write_table(validated_df, f"{output}/{feed}", partition_by=["outcome"])
    return IngestResult(
        stored_df.filter("outcome = 'loaded'").select("record_id", *feed_columns),
        stored_df.filter("outcome = 'quarantined'").select(
            "record_id", "file_name", "line_no", "reason", "record_text"
        ),
    )
