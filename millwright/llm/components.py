"""Connected components for graphs too large for a single task. Each edge links a `node` to a smaller `parent`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from millwright.llm.arrays import iter_group_batches
from millwright.llm.workspace import Groups, Workspace

EDGES_PER_CONTRACTION = 1_000_000


def connected_components(work: Workspace, edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with its `component`, the smallest node reachable from it.

    Each iteration contracts the edges within a partition to stars, then applies pointer jumping to move
    each edge to its grandparent, until only stars remain. Edges are partitioned by their larger endpoint
    and the pointer-jumping join is salted, so the root of a huge component does not cause skew.
    """
    node, parent = col("node"), col("parent")
    edges = work.stage(_contract_edges(edges))
    while True:
        parent_links = edges.select(
            node.alias("parent"), parent.alias("above"), lit(0).alias("children")
        )
        endpoints = parent_links.union(edges.select(parent, lit(None), lit(1)))
        nodes = endpoints.groupBy("parent").agg(
            F.min("above").alias("above"),
            F.max("above").alias("other"),
            F.sum("children").alias("group_size"),
        )
        is_unconverged = (col("above") < col("other")) | (
            col("above").isNotNull() & (col("group_size") > 0)
        )
        nodes, n_edges, n_unconverged = work.measure(
            nodes, F.sum("group_size"), count_if(is_unconverged)
        )
        if not n_unconverged:
            return nodes.select(
                parent.alias("node"), coalesce("above", parent).alias("component")
            )
        joined = Groups(nodes, "parent", n_edges).attach(edges, "node")
        edges = work.stage(
            _contract_edges(
                joined.select(node, coalesce("above", parent).alias("parent"))
            )
        )


def label_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 of an in-memory graph with the smallest node in their component."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels


def _contract_edges(edges: DataFrame) -> DataFrame:
    partitioned = (
        edges.select("node", "parent")
        .repartition("node")
        .distinct()
        .sortWithinPartitions("node")
    )
    return partitioned.mapInArrow(_contract_partition, "node long, parent long")


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch, _ in iter_group_batches(batches, ["node"]):
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_CONTRACTION:
            yield _build_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    roots = nodes[label_local_components(len(nodes), *endpoints.reshape(2, -1))]
    return pa.record_batch(
        [nodes[nodes != roots], roots[nodes != roots]], ["node", "parent"]
    )
