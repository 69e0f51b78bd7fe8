"""Clustered table layout for partition pruning and data skipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillbook.sources.parquet import write_table
from tillbook.sources.scratch import working_folder


def write_clustered(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str],
    partition_by: Sequence[str] = (),
    bloom_filters: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at `path`, clustered for selective reads, and return the stored table.

    The layout takes the place of database indexes. Filters on `partition_by` prune partitions. Within a
    partition, each file covers its own range of `sort_by`, so filters on those columns skip files, row
    groups and pages using min/max statistics. A hash of the whole row breaks ties, which spreads a
    skewed key across tasks. The data is staged first, because sampling for range partitioning would
    otherwise compute it twice.
    """
    sort_keys = [*partition_by, *sort_by]
    with working_folder(df.sparkSession, "unclustered") as staging_dir:
        staged_df = write_table(df, f"{staging_dir}/rows")
        sorted_df = staged_df.repartitionByRange(
            *sort_keys, xxhash64(*df.columns)
        ).sortWithinPartitions(*sort_keys)
        return write_table(sorted_df, path, partition_by, bloom_filters)
