"""Pack documents into training sequences using conflict-constrained best-fit decreasing.

A document is split only if it exceeds the sequence length (Ding et al., 2024). The pieces are
hash-partitioned into shards of bounded size, so each shard is representative of the corpus and no
source or duplicate cluster is concentrated in one task. Within a shard, pieces are assigned longest
first to the fullest sequence that has enough remaining capacity and no conflict.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from tillbook.llm.documents import identity, join_document_rows
from tillbook.llm.tasks import map_texts
from tillbook.llm.tokens import Tokenizer
from tillbook.operators.frames import alias_columns
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import staged

CAPACITY = 2048
MAX_PER_SOURCE = 2
PIECES_PER_SHARD = 2048

# Duplicate rows are expanded in blocks of this size, which are distributed across tasks.
REPEATS_PER_BLOCK = 10_000


@dataclass(eq=False)
class _Bin:
    """A sequence being packed, with bitmasks of the sources at their limit and the clusters it contains."""

    number: int
    room: int
    closed_sources: int = 0
    clusters: int = 0
    per_source: Counter = field(default_factory=Counter)


def pack_best_fit(
    pieces: Iterable[tuple[int, Hashable, Hashable]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and offset for each (size, source, cluster), in order. None never conflicts.

    Bins are indexed by remaining capacity, and a bitmask tracks which capacities have any bins.
    The search tries those capacities in ascending order until it finds a bin without a conflict.
    """
    bins_by_space: dict[int, list[_Bin]] = defaultdict(list)
    source_bits, cluster_bits = {None: 0}, {None: 0}
    space_mask = num_bins = 0
    for size, source, cluster in pieces:
        source_bit = source_bits.setdefault(source, 1 << len(source_bits))
        cluster_bit = cluster_bits.setdefault(cluster, 1 << len(cluster_bits))
        candidate_mask = space_mask >> size << size
        best_bin = None
        while candidate_mask and not best_bin:
            lowest_bit = candidate_mask & -candidate_mask
            candidate_mask ^= lowest_bit
            bins = bins_by_space[lowest_bit.bit_length() - 1]
            best_bin = next(
                (
                    b
                    for b in bins
                    if not (b.closed_sources & source_bit or b.clusters & cluster_bit)
                ),
                None,
            )
        if best_bin:
            bins_by_space[best_bin.room].remove(best_bin)
            if not bins_by_space[best_bin.room]:
                space_mask ^= 1 << best_bin.room
        else:
            best_bin = _Bin(num_bins, capacity)
            num_bins = num_bins + 1
        yield best_bin.number, capacity - best_bin.room

        best_bin.room -= size
        best_bin.clusters |= cluster_bit
        best_bin.per_source[source] += 1
        if best_bin.per_source[source] >= max_per_source:
            best_bin.closed_sources |= source_bit
        bins_by_space[best_bin.room].append(best_bin)
        space_mask |= 1 << best_bin.room


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = CAPACITY,
    max_per_source: int = MAX_PER_SOURCE,
    cluster: Column | None = None,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Return a packing plan with one row per document piece, each assigned to exactly one sequence.

    The columns are `sequence_id` and `offset`; `doc_id`, `repeat`, `source`, `cluster` and `identity`; and the
    piece's `token_start` and `n_tokens`. A sequence holds at most `capacity` tokens, `max_per_source`
    pieces per source and one piece per duplicate `cluster`, which defaults to a hash of the text.

    A null source or cluster never conflicts, and an empty or null text has only the end-of-text token.
    Duplicate rows are each packed, with `repeat` numbered from 0. Pieces of equal length are ordered by
    `doc_id`, and other columns only break ties. Empty input returns an empty result. The result does not
    depend on the input's partitioning.
    """
    if min(capacity, max_per_source, pieces_per_shard) < 1:
        raise ValueError("the capacity and the limits must be at least 1")
    cluster = xxhash64(coalesce("text", lit(""))) if cluster is None else cluster
    token_counts = tokenizer.counted(
        docs.select(identity(docs), "source", cluster.alias("cluster"), "text")
    )
    distinct_docs = staged(
        token_counts.groupBy(*token_counts.columns).agg(
            *alias_columns(repeats="count(*)")
        )
    )
    num_pieces = (
        distinct_docs.agg(
            F.sum(col("repeats") * ceil(col("n_tokens") / capacity))
        ).first()[0]
        or 1
    )

    blocks = distinct_docs.selectExpr(
        "*", f"explode(sequence(0L, repeats - 1, {REPEATS_PER_BLOCK}L)) as block"
    )
    repeat = expr(
        f"explode(sequence(block, least(block + {REPEATS_PER_BLOCK}, repeats) - 1))"
    )
    start = expr(f"explode(sequence(0L, n_tokens - 1, {capacity}L))")
    pieces = (
        blocks.repartition("identity", "block")
        .withColumn("repeat", repeat)
        .withColumn("token_start", start)
    )
    pieces = pieces.selectExpr(
        f"pmod(xxhash64(identity, repeat, token_start), {math.ceil(num_pieces / pieces_per_shard)}L) as shard",
        *("identity.doc_id", "repeat", "source", "cluster", "token_start"),
        f"least(n_tokens - token_start, {capacity}) as n_tokens",
        "identity",
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending")
            for name in ("doc_id", "identity.row_hash", "repeat", "token_start")
        ]
        shard = shard.take(
            pc.sort_indices(shard.flatten(), [("n_tokens", "descending"), *tiebreakers])
        )
        items = zip(
            *(shard[name].to_pylist() for name in ("n_tokens", "source", "cluster"))
        )
        bin_numbers, offsets = zip(*pack_best_fit(items, capacity, max_per_source))
        base_id = shard["shard"][0].as_py() << 32
        sequence_ids = pa.array(
            [base_id + bin_number for bin_number in bin_numbers], pa.int64()
        )
        return shard.set_column(0, "sequence_id", sequence_ids).add_column(
            1, "offset", pa.array(offsets, pa.int64())
        )

    schema = StructType(
        StructType.fromDDL("sequence_id long, offset long").fields
        + pieces.schema.fields[1:]
    )
    return pieces.groupBy("shard").applyInArrow(pack_shard, schema.toNullable())


def build_token_sequences(
    plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Build the unpadded `tokens` and piece `offsets` for each `sequence_id` in a `pack_documents` plan."""
    texts = join_document_rows(plan.select("identity").distinct(), docs).select(
        "identity", "row.text"
    )
    encoded = map_texts(
        texts, "text", lambda text: (tokenizer.encode(text),), "ids array<int>"
    )
    pieces = lookup(plan, encoded, "identity", row_id="sequence_id", how="inner")
    piece_expr = (
        "struct(offset, slice(ids, int(token_start) + 1, int(n_tokens)) as ids)"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        *alias_columns(pieces=f"array_sort(collect_list({piece_expr}))")
    )
    return sequences.selectExpr(
        "sequence_id", "flatten(pieces.ids) as tokens", "pieces.offset as offsets"
    )
