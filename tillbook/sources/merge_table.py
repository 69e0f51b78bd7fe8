"""A keyed, merge-on-read Parquet table that applies batches of inserts, updates and deletes exactly once.

Plain Parquet has no MERGE, and rewriting partitions in place loses rows if the job fails midway. Instead,
each batch writes only its changed rows to a new directory, followed by a one-line commit manifest (receipt):

    <table>/data/merge_version=3/merge_action=insert/part-*.parquet
    <table>/receipts/0000000003.json

A manifest lists the versions that make up the table, so a reader opens only that manifest and those
directories. A version without a manifest is invisible to readers and is overwritten by the next merge.
Concurrent writers are not supported.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit, struct, to_json
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.operators.frames import (
    alias_columns,
    null_safe_key_match,
    small_frame,
    union_all,
)
from tillbook.sources import files
from tillbook.sources.outputs import replacing_writer
from tillbook.sources.parquet import DENSE_CODEC

log = logging.getLogger(__name__)

VERSION = "merge_version"
ACTION = "merge_action"
ZONE = "merge_zone"

# Minimum number of version directories before a table is considered for compaction.
COMPACT_AT = 20

# A version is compacted only once later merges have written this fraction of its size.
COMPACTION_GROWTH = 0.1

_NO_RECEIPT = {"version": 0, "batch": None, "parts": []}


class MergeTable:
    """A snapshot of the table at `path`, taken on first use, plus the merges committed through this instance.

    Key comparison is null-safe. `sort_by` orders the rows within files to enable data skipping on those
    columns. `zone` is a SQL expression for a low-cardinality integer clustering key, such as a row's day. Rows
    are sorted by it first, and a batch reads only the zones that it affects. See `write_table` for `dense`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
        zone: str | None = None,
        dense: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.sort_by = list(sort_by)
        self.zone = zone
        self.dense = dense

    @cached_property
    def latest(self) -> dict:
        """The manifest of the latest commit, found by binary search to avoid a directory listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._receipt_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self.receipt(bisect_left(range(1, upper_bound), True, key=is_missing))

    @property
    def version(self) -> int:
        """The latest committed version, or 0 for a new table."""
        return self.latest["version"]

    def receipt(self, version: int) -> dict:
        """Return a version's manifest: its `batch` name, metadata and active `parts` as (version, bytes) pairs."""
        return (
            files.read_json(self.spark, self._receipt_path(version))
            if version
            else _NO_RECEIPT
        )

    def receipts(self, after: int = 0) -> Iterator[dict]:
        """Lazily read the manifests committed after the given version, newest first."""
        return map(self.receipt, range(self.version, after, -1))

    def read(
        self, version: int | None = None, zones: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of `version` (default: latest), optionally filtered to the single-column `zones`.

        Only the keys of updates and deletes are joined against, so an append-mostly table is
        read without a shuffle, and filters are pushed down to the file scan.
        """
        manifest = self.latest if version is None else self.receipt(version)
        return self._surviving([part for part, _ in manifest["parts"]], zones)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the existing rows whose key is in `keys`. If `keys` is small, the table is not shuffled."""
        target_df = self.read(zones=keys.selectExpr(self.zone) if self.zone else None)
        return target_df.alias("old").join(
            keys.alias("new"), null_safe_key_match("old", "new", self.key), "left_semi"
        )

    def changes(self, versions: Sequence[int]) -> DataFrame:
        """Return the change records written by these versions, with each row's version and action."""
        zone_field = {ZONE: schemas.INT} if self.zone else {}
        schema = schemas.columns(
            self.schema, **zone_field, **{VERSION: schemas.LONG, ACTION: schemas.TEXT}
        )
        if not versions:
            return small_frame(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*map(self._folder, versions))

    def plan_upsert(self, source_df: DataFrame, replace_if: str = "true") -> DataFrame:
        """Return the changes that insert new keys and update existing rows where `replace_if` is true.

        `source_df` must have one row per key. The condition is SQL over `old.<column>` and `new.<column>`.
        """
        target_df = self.rows_for(source_df).selectExpr("*", "true as is_stored")
        return (
            source_df.alias("new")
            .join(
                target_df.alias("old"),
                null_safe_key_match("new", "old", self.key),
                "left",
            )
            .filter(f"is_stored is null or ({replace_if})")
            .selectExpr("new.*", f"if(is_stored, 'update', 'insert') as {ACTION}")
        )

    def merge(
        self,
        batch: str,
        changes: DataFrame,
        metrics: Mapping[str, str] | None = None,
        **metadata: object,
    ) -> dict:
        """Apply the changes atomically and return the commit manifest.

        `merge_action` gives each row's operation: 'insert' adds a key that does not exist or that the
        same batch deletes, 'update' replaces an existing row and 'delete' removes one. The manifest records
        `metadata` and `metrics`, which are SQL aggregates over the changes, observed during the write.
        """
        return self._commit(
            self.latest["parts"], changes, metrics, batch=batch, **metadata
        )

    def compact(self) -> dict:
        """Compact the newer versions into one with their net changes. Much larger, older ones are not rewritten."""
        start = self._first_outgrown() or 0
        retained_parts = self.latest["parts"][:start]
        to_compact = [part for part, _ in self.latest["parts"][start:]]
        changes = with_action(self._surviving(to_compact), "insert")
        if retained_parts:
            tombstones = (
                self.changes(to_compact)
                .filter(f"{ACTION} != 'insert'")
                .dropDuplicates(self._zoned_key)
            )
            changes = union_all([changes, with_action(tombstones, "delete")])
        return self._commit(
            retained_parts, changes, None, batch=self.latest["batch"], compacted=True
        )

    def is_worth_compacting(self, min_merges: int) -> bool:
        """Return whether there are enough version directories, and enough new data, to justify compaction."""
        return (
            len(self.latest["parts"]) >= min_merges
            and self._first_outgrown() is not None
        )

    @property
    def _zoned_key(self) -> list[str]:
        return [ZONE, *self.key] if self.zone else self.key

    def _first_outgrown(self) -> int | None:
        sizes = [size for _, size in self.latest["parts"]]
        return next(
            (
                i
                for i in range(len(sizes) - 1)
                if sum(sizes[i + 1 :]) >= COMPACTION_GROWTH * sizes[i]
            ),
            None,
        )

    def _surviving(
        self, versions: Sequence[int], zones: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of these versions that no later version among them updates or deletes.

        Assumes that an update or delete is in the same zone as the row it supersedes.
        """
        changes = self.changes(versions)
        if zones is not None and versions:
            zone_values = ", ".join(str(zone) for (zone,) in zones.distinct().collect())
            changes = changes.filter(f"{ZONE} in ({zone_values or 'null'})")
        df = changes.filter(f"{ACTION} != 'delete'").alias("old")
        if len(versions) > 1:
            updates_and_deletes = changes.filter(f"{ACTION} != 'insert'").alias("new")
            is_superseded = null_safe_key_match("old", "new", self.key) & expr(
                f"old.{VERSION} < new.{VERSION}"
            )
            df = df.join(updates_and_deletes, is_superseded, "left_anti")
        return df.selectExpr(*self.schema.names)

    def _folder(self, version: int) -> str:
        return f"{self.path}/data/{VERSION}={version}"

    def _receipt_path(self, version: int) -> str:
        return f"{self.path}/receipts/{version:010d}.json"

    def _commit(
        self,
        parts: list,
        changes: DataFrame,
        metrics: Mapping[str, str] | None,
        **metadata: object,
    ) -> dict:
        version = self.version + 1
        if files.exists(self.spark, self._receipt_path(version)):
            raise FileExistsError(
                f"{self.path} was changed by another job since it was opened"
            )
        observed_metrics = self._write(changes, self._folder(version), metrics)
        parts = [
            *parts,
            [version, files.total_bytes(self.spark, self._folder(version))],
        ]
        manifest = {"version": version, **metadata, **observed_metrics, "parts": parts}
        files.publish_json(self.spark, self._receipt_path(version), manifest)
        self.latest = manifest
        log.info("merged into %s: %s", self.path, manifest)
        return manifest

    def _write(
        self, changes: DataFrame, folder: str, metrics: Mapping[str, str] | None
    ) -> dict:
        observation = Observation()
        if metrics:
            # No shuffle follows, and Spark counts each task of a final stage once even if it is retried.
            changes = changes.observe(
                observation, to_json(struct(*alias_columns(**metrics))).alias("json")
            )
        df = changes.selectExpr(*self.schema.names, ACTION)
        sort_columns = self.sort_by
        if self.zone:
            df = df.withColumn(ZONE, expr(f"int({self.zone})"))
            sort_columns = [ZONE, *sort_columns]
        writer = replacing_writer(
            df.sortWithinPartitions(ACTION, *sort_columns), folder, [ACTION]
        )
        writer.parquet(folder, compression=DENSE_CODEC if self.dense else None)
        return json.loads(observation.get["json"]) if metrics else {}


def with_action(df: DataFrame, action: str) -> DataFrame:
    """Tag every row with the same merge action: 'insert', 'update' or 'delete'."""
    return df.withColumn(ACTION, lit(action))
