"""One key range of an extendible hash index (Fagin et al., 1979), stored as pages on shared storage.

Pages are immutable. Each task appends the buckets it has touched, followed by its directory, to its
own file, so a failed or retried attempt cannot corrupt existing data.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from tillbook.llm.tasks import resolve_shared_file, to_batch, iter_rows

BUCKET_PAGE_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "text": pa.large_binary(),
        "keep_id": pa.int64(),
        "copies": pa.int64(),
    }
)
DIRECTORY_PAGE_SCHEMA = pa.schema(
    {"depth": pa.int32(), "start": pa.int64(), "page": pa.string()}
)

# Buckets with at most this many keys never split; otherwise two huge texts with close keys would bloat the directory.
FEW_KEYS = 4


class PageWriter:
    """Appends pages to a new file, created on the first write. A page address is `[uri, offset, length]` as JSON."""

    def __init__(self, uri: str):
        self.uri = uri
        self.stream = None

    def append(self, rows: list[tuple], schema: pa.Schema) -> str:
        if self.stream is None:
            fs, path = resolve_shared_file(self.uri)
            fs.create_dir(path.rpartition("/")[0])
            self.stream = fs.open_output_stream(path)
        page = pa.BufferOutputStream()
        offset = self.stream.tell()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(page, schema, options=options) as writer:
            writer.write_batch(to_batch(rows, schema))
        return json.dumps([self.uri, offset, self.stream.write(page.getvalue())])

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()


def read_page(address: str) -> Iterator[tuple]:
    """Read the rows of a page. The writer must have closed its file."""
    uri, offset, length = json.loads(address)
    fs, path = resolve_shared_file(uri)
    with fs.open_input_file(path) as file:
        return iter_rows(pa.ipc.open_stream(file.read_at(length, offset)))


@dataclass
class ChainEntry:
    """One distinct text in a key's collision chain."""

    text: bytes
    keep_id: int | None
    copies: int


@dataclass(eq=False)
class Bucket:
    """Holds the keys that share their first `depth` bits with `start`. `chains` is None when not loaded in memory."""

    depth: int
    start: int
    page: str | None = None
    chains: dict[int, list[ChainEntry]] | None = None
    size: int = 0

    def add(self, key: int, entry: ChainEntry) -> None:
        self.chains.setdefault(key, []).append(entry)
        self.size += len(entry.text)


class KeyRange:
    """A bucket directory for keys of `bits` bits, restored from the directory page `root` if given.

    Keys must be inserted in ascending order. Each bucket is then read and written at most once, and only
    the current bucket and those split from it are held in memory.
    """

    def __init__(
        self, root: str | None, bits: int, bucket_bytes: int, pages: PageWriter
    ):
        self.bits = bits
        self.bucket_bytes = bucket_bytes
        self.pages = pages
        buckets = [Bucket(*row) for row in read_page(root)] if root else [Bucket(0, 0)]
        self.depth = max(bucket.depth for bucket in buckets)
        self.directory = [
            bucket
            for bucket in buckets
            for _ in range(1 << (self.depth - bucket.depth))
        ]
        self.loaded: list[Bucket] = []

    def insert(
        self, key: int, text: bytes, doc_id: int | None, copies: int
    ) -> tuple[ChainEntry, bool]:
        """Upsert a text, add `copies` to its count and return `(entry, is_new)`. New entries use `doc_id` as `keep_id`."""
        bucket = self._bucket_of(key)
        for entry in bucket.chains.get(key, ()):
            if entry.text == text:
                entry.copies += copies
                return entry, False
        entry = ChainEntry(text, doc_id, copies)
        bucket.add(key, entry)
        while bucket.size > self.bucket_bytes and len(bucket.chains) > FEW_KEYS:
            self._split(bucket)
            bucket = self._bucket_of(key)
        return entry, True

    def save(self) -> str:
        """Flush the loaded buckets, write the directory and return the new root address."""
        self._unload_before(1 << self.bits)
        buckets = dict.fromkeys(self.directory)
        return self.pages.append(
            [(bucket.depth, bucket.start, bucket.page) for bucket in buckets],
            DIRECTORY_PAGE_SCHEMA,
        )

    def _slot(self, key: int) -> int:
        return key >> (self.bits - self.depth)

    def _bucket_of(self, key: int) -> Bucket:
        bucket = self.directory[self._slot(key)]
        self._unload_before(bucket.start)
        if bucket.chains is None:
            bucket.chains, bucket.size = {}, 0
            for entry_key, *entry_fields in (
                read_page(bucket.page) if bucket.page else ()
            ):
                bucket.add(entry_key, ChainEntry(*entry_fields))
            self.loaded.append(bucket)
        return bucket

    def _split(self, bucket: Bucket) -> None:
        if bucket.depth == self.depth:
            self.directory = [
                slot_bucket for slot_bucket in self.directory for _ in range(2)
            ]
            self.depth += 1
        local_depth = bucket.depth + 1
        split_key = bucket.start + (1 << (self.bits - local_depth))
        children = [
            Bucket(local_depth, start, chains={}) for start in (bucket.start, split_key)
        ]
        for key, chain in bucket.chains.items():
            for entry in chain:
                children[key >= split_key].add(key, entry)
        num_slots = 1 << (self.depth - local_depth)
        first_slot = self._slot(bucket.start)
        self.directory[first_slot : first_slot + 2 * num_slots] = [
            child for child in children for _ in range(num_slots)
        ]
        self.loaded[:1] = children

    def _unload_before(self, key: int) -> None:
        while self.loaded and self.loaded[0].start < key:
            bucket = self.loaded.pop(0)
            chains = bucket.chains.items()
            rows = [
                (entry_key, entry.text, entry.keep_id, entry.copies)
                for entry_key, chain in chains
                for entry in chain
            ]
            bucket.page = self.pages.append(rows, BUCKET_PAGE_SCHEMA) if rows else None
            bucket.chains = None
