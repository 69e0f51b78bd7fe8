"""Exact deduplication using an extendible hash index on shared storage.

The leading bits of a text's hash select its key range, and each range is processed by one reduce task.
The reducer looks up the bucket in the range's directory and compares bytes along the key's chain, so a
hash collision never merges two texts. A map-side combine aggregates duplicates in bounded memory before
the shuffle, so a reducer receives a frequent text once per map task, however many rows contain it.
"""

import hashlib
import re
import uuid
from collections import OrderedDict
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import count, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.llm.documents import (
    IDENTITY_TYPE,
    SHUFFLE_CLEANUP_CONF,
    identity,
    select_documents,
)
from tillbook.llm.hash_pages import KeyRange, PageWriter
from tillbook.llm.tasks import Batches, map_batches, iter_rows, utf8_texts
from tillbook.operators.frames import union_all
from tillbook.session import settings
from tillbook.sources import files
from tillbook.sources.parquet import write_table
from tillbook.sources.scratch import staged, working_folder

BUCKET_BYTES = 1 << 20
KEY_BITS = 63

# Per-task memory budget for the map-side combine, and the approximate overhead per leader excluding its text.
FOLD_BYTES = 32 << 20
_LEADER_BYTES = 512

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SPACES = re.compile(b"  +")


class _ShuffleRow(NamedTuple):
    """A reducer input or output record.

    A leader is a map task's first row with a given text, and carries that text. A follower is a duplicate
    that only references its leader through `lead`. `root` is the address of a range's directory page.
    """

    range_no: int
    key: int | None = None
    identity: dict | None = None
    lead: dict | None = None
    copies: int | None = None
    text: bytes | None = None
    text_sha256: str | None = None
    root: str | None = None
    keep_id: int | None = None
    group_size: int | None = None
    kept: bool = False


_SHUFFLE_SCHEMA = (
    f"range_no int, key long, identity {IDENTITY_TYPE}, lead {IDENTITY_TYPE}, copies long, text binary, "
    "text_sha256 string, root string, keep_id long, group_size long, kept boolean"
)


class PartitionLayout(NamedTuple):
    """Hash partitioning scheme: `range_bits` select the key range, and the next `key_bits` the bucket and chain."""

    range_bits: int
    key_bits: int
    bucket_bytes: int

    def fold(self, batches: Batches) -> Iterator[_ShuffleRow]:
        """Combine duplicates map-side, routing leaders to their key range and spreading followers over all ranges.

        Leaders are buffered in an LRU cache of `FOLD_BYTES` and emitted on eviction or at the end of the input.
        """
        cache: OrderedDict[bytes, tuple[dict, int]] = OrderedDict()
        cache_bytes = 0
        for batch in batches:
            for row_key, text in zip(
                batch["identity"].to_pylist(), utf8_texts(batch["text"])
            ):
                text = _SPACES.sub(b" ", text.translate(_WHITESPACE_TO_SPACE))
                leader, copies = cache.pop(text, (row_key, 0))
                cache[text] = leader, copies + 1
                if copies:
                    yield _ShuffleRow(
                        (leader["row_hash"] + copies) % (1 << self.range_bits),
                        identity=row_key,
                        lead=leader,
                    )
                else:
                    cache_bytes += len(text) + _LEADER_BYTES
                while cache_bytes > FOLD_BYTES and len(cache) > 1:
                    text, (leader, copies) = cache.popitem(last=False)
                    cache_bytes -= len(text) + _LEADER_BYTES
                    yield self._lead(text, leader, copies)
        yield from (
            self._lead(text, leader, copies) for text, (leader, copies) in cache.items()
        )

    def _lead(self, text: bytes, row_key: dict, copies: int) -> _ShuffleRow:
        digest = hashlib.sha256(text).hexdigest()
        range_no, key = divmod(
            int(digest, 16) >> (256 - self.range_bits - self.key_bits),
            1 << self.key_bits,
        )
        return _ShuffleRow(
            range_no, key, row_key, copies=copies, text=text, text_sha256=digest
        )

    def own(self, batches: Batches, folder: str) -> Iterator[_ShuffleRow]:
        """Process a reduce task's key ranges. Each range's rows must be sorted by key (nulls first) and identity."""
        with closing(PageWriter(f"{folder}/{uuid.uuid4().hex}.pages")) as pages:
            for range_no, rows in groupby(
                map(_ShuffleRow._make, iter_rows(batches)), attrgetter("range_no")
            ):
                yield from self._own_range(range_no, rows, pages)

    def _own_range(
        self, range_no: int, rows: Iterable[_ShuffleRow], pages: PageWriter
    ) -> Iterator[_ShuffleRow]:
        root = index = None
        for key, key_rows in groupby(rows, attrgetter("key")):
            if key is None:
                for row in key_rows:
                    if row.root:
                        root = row.root
                    else:
                        yield row
                continue
            index = index or KeyRange(root, self.key_bits, self.bucket_bytes, pages)
            upserted = [
                (
                    row._replace(text=None),
                    *index.insert(key, row.text, row.identity["doc_id"], row.copies),
                )
                for row in key_rows
            ]
            for row, entry, is_new in upserted:
                yield row._replace(
                    keep_id=entry.keep_id, group_size=entry.copies, kept=is_new
                )
        if index or root:
            yield _ShuffleRow(range_no, root=index.save() if index else root)


class TextIndex:
    """An incremental index of distinct texts, stored in a shared folder. Supports one writer at a time.

    The first batch fixes the layout, with at least one key range per shuffle partition. A batch is
    committed only when its commit marker is published, so an interrupted batch can be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ):
        self.spark, self.folder = spark, folder
        range_bits = (
            int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2
        )
        stored_layout = files.read_json(spark, self._note(0))
        self.layout = (
            PartitionLayout(**stored_layout)
            if stored_layout
            else PartitionLayout(range_bits, key_bits, bucket_bytes)
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return its `find_exact_duplicates` result. Already indexed texts retain their `keep_id`."""
        batch_id = next(
            n for n in count() if not files.exists(self.spark, self._note(n))
        )
        layout = self.layout
        page_folder = files.qualify_path(self.spark, f"{self.folder}/pages")
        # Sort so that a retried task combines the same rows under the same leaders.
        texts = docs.select(identity(docs), "text").sortWithinPartitions("identity")
        shuffle_input = map_batches(
            texts, layout.fold, _SHUFFLE_SCHEMA, size=lambda row: len(row.text or b"")
        )
        if batch_id:
            previous_results = self.spark.read.parquet(self._answers(batch_id - 1))
            shuffle_input = union_all(
                [
                    shuffle_input,
                    previous_results.filter("root is not null").select(
                        "range_no", "root"
                    ),
                ]
            )
        partitioned = shuffle_input.repartition("range_no").sortWithinPartitions(
            "range_no", "key", "identity"
        )
        results = map_batches(
            partitioned,
            lambda batches: layout.own(batches, page_folder),
            _SHUFFLE_SCHEMA,
        )
        with settings(self.spark, SHUFFLE_CLEANUP_CONF):
            results = write_table(results.drop("key", "text"), self._answers(batch_id))
        files.publish_json(self.spark, self._note(batch_id), layout._asdict())
        return _propagate_to_followers(results)

    def _note(self, batch_id: int) -> str:
        return f"{self.folder}/delivery-{batch_id}.json"

    def _answers(self, batch_id: int) -> str:
        return f"{self.folder}/answers-{batch_id}"


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `identity` for each row of `docs`.

    Texts are compared and hashed after collapsing each run of ASCII whitespace to a single space.
    Null is treated as empty, and texts are compared in full regardless of length. Exactly one row per
    group is `kept`, even among identical rows: one with the smallest `doc_id`, nulls last. Other columns
    only break ties, and empty input produces empty output. The index is temporary; use `TextIndex` to
    persist it for later batches.
    """
    with working_folder(docs.sparkSession, "text-index") as folder:
        return staged(
            TextIndex(docs.sparkSession, folder, bucket_bytes, key_bits).add(docs)
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all columns unchanged."""
    return select_documents(find_exact_duplicates(docs).filter("kept"), docs)


def _propagate_to_followers(results: DataFrame) -> DataFrame:
    """Join each leader's result to its followers. They all come from one map task, which bounds the join fan-out."""
    leaders = results.filter("copies is not null")
    leader_lookup = leaders.filter("copies > 1").select(
        col("identity").alias("lead"), "keep_id", "group_size", "text_sha256"
    )
    followers = results.select("identity", "lead", "kept").join(
        leader_lookup.distinct(), "lead"
    )
    columns = [
        "identity.doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
        "identity",
    ]
    return leaders.select(*columns).unionByName(followers.select(*columns))
