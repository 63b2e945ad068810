"""Connected components of a near-duplicate graph, each labelled with its smallest id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import Batches
from daybook.operators.components import label_components
from daybook.operators.joins import join_lookup
from daybook.scratch import materialize_with_stats

# Number of edges that a task merges at a time, using about 100 MB of memory.
LINKS_PER_MERGE = 1_000_000


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    Each task first contracts its edges to one per node. If the remaining edges fit in one merge,
    a single task labels them; otherwise distributed graph contraction produces the same result.

    Args:
        nodes: a unique 64-bit ``node``, a nullable ``first_id``, and any other columns.
        edges: undirected edges between nodes ``a`` and ``b``; duplicates are allowed.
    """
    star_edges = materialize_with_stats(_contract_edges_per_partition(edges))
    if star_edges.count() <= LINKS_PER_MERGE:
        labels = _contract_edges_per_partition(star_edges.coalesce(1)).toDF(
            "node", "component"
        )
    else:
        labels = label_components(star_edges)
    labelled_nodes = materialize_with_stats(
        labels.join(nodes.select("node", "first_id"), "node")
    )
    min_ids = labelled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_ids = join_lookup(labelled_nodes, min_ids, "component").select(
        "node", "component_id"
    )
    return nodes.join(component_ids, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )


def _contract_edges_per_partition(edges: DataFrame) -> DataFrame:
    buffer_limit = LINKS_PER_MERGE

    def to_star_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(
            list(find_local_components(*endpoints)), names=["a", "b"]
        )

    def contract_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= buffer_limit:
                yield to_star_edges(buffer)
                buffer = []
        if buffer:
            yield to_star_edges(buffer)

    return edges.select("a", "b").mapInArrow(contract_partition, "a long, b long")


def find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of edges ``(a[i], b[i])`` and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    return nodes, nodes[find_roots(*endpoints.reshape(2, -1), len(nodes))]


def find_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its connected component."""
    parent = np.arange(num_nodes)
    while a.size:
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
        a, b = a[a != b], b[a != b]
    return parent
