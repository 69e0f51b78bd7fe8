"""Connected components by iterative graph contraction."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.operators.frames import alias_columns
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import checkpoint_rows

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its `component`, the smallest reachable node.

    Tasks label bounded chunks of edges independently. When a node gets different labels in different
    chunks, those labels are connected by edges that form the next, much smaller graph. A path graph
    therefore takes a logarithmic number of levels, and no component, however large, has to fit in a
    single task.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    labeller = _chunk_labeller(edges_per_chunk)
    levels = []
    while True:
        local_labels = _partition_by_endpoint(edges, len(levels)).mapInArrow(
            labeller, f"node {node_type}, label {node_type}"
        )
        # A node has at most one label per chunk.
        labels = checkpoint_rows(
            local_labels.groupBy("node").agg(
                *alias_columns(labels="sort_array(collect_set(label))")
            )
        )
        levels.append(labels.selectExpr("node", "labels[0] as component"))
        conflicts = labels.filter("size(labels) > 1")
        if conflicts.isEmpty():
            break
        edges = conflicts.selectExpr(
            "labels[0] as a", "explode(slice(labels, 2, size(labels))) as b"
        ).distinct()

    components = levels.pop()
    for level in reversed(levels):
        merged = components.toDF("component", "merged_into")
        components = lookup(level, merged, "component", row_id="node").selectExpr(
            "node", "coalesce(merged_into, component) as component"
        )
    return components


def _partition_by_endpoint(edges: DataFrame, level: int) -> DataFrame:
    """Co-locate edges by one of their endpoints, chosen by a hash that is reseeded at each level.

    Unlike hash partitioning, range partitioning spreads a high-degree node's edges over as many tasks as needed.
    """
    is_a_first = f"xxhash64({level}, a) < xxhash64({level}, b)"
    oriented_edges = edges.selectExpr(
        f"if({is_a_first}, a, b) as leader", f"if({is_a_first}, b, a) as follower"
    )
    return oriented_edges.repartitionByRange("leader", "follower").sortWithinPartitions(
        "leader", "follower"
    )


def _chunk_labeller(
    edges_per_chunk: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the function that labels each chunk. It is self-contained, so executors do not need this package."""

    def label_chunk(chunk: pa.Table) -> pa.RecordBatch:
        nodes = pc.unique(
            pa.chunked_array(chunk.column(0).chunks + chunk.column(1).chunks)
        ).sort()
        left, right = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in chunk.columns
        )
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch({"node": nodes, "label": nodes.take(root)})

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            batch_table = pa.Table.from_batches([batch])
            buffer = (
                batch_table
                if buffer is None
                else pa.concat_tables([buffer, batch_table])
            )
            while buffer.num_rows >= edges_per_chunk:
                yield label_chunk(buffer.slice(0, edges_per_chunk))
                buffer = buffer.slice(edges_per_chunk)
        if buffer:
            yield label_chunk(buffer)

    return label_partition
