"""Connected components by randomised contraction.

Each iteration merges every node into a nearby representative, chosen by a hash that is reseeded per
iteration, and continues with the contracted graph. The graph is expected to shrink by a constant
factor each time, so a path of n nodes takes O(log n) iterations instead of n
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.expressions import make_struct, explode_structs
from daybook.operators.joins import join_lookup
from daybook.scratch import materialize_with_stats


def label_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node linked to another in ``edges`` (columns ``a, b``).

    ``component`` is the id of a representative node, shared by all nodes in the component.
    """
    edges = materialize_with_stats(_symmetrize_edges(edges))
    merge_history = []
    for seed in count():
        if edges.isEmpty():
            break
        merges = materialize_with_stats(_choose_merges(edges, seed))
        merge_history.append(merges)
        edges = materialize_with_stats(
            _symmetrize_edges(
                _relabel_nodes(_relabel_nodes(edges, merges, "a"), merges, "b")
            )
        )

    labels = merge_history.pop() if merge_history else edges.toDF("node", "into")
    for merges in reversed(merge_history):
        labels = materialize_with_stats(_relabel_nodes(merges, labels, "into"))
    return labels.select("node", F.col("into").alias("component"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    return (
        edges.filter(a != b)
        .select(explode_structs(make_struct(a=a, b=b), make_struct(a=b, b=a)))
        .distinct()
    )


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its merge target as ``(node, into)``.

    The target is the node's min-hash neighbour or that neighbour's own min-hash neighbour,
    whichever hashes lower. Looking two hops ahead contracts a star graph, as produced by a shared
    device, in one iteration.
    """

    def build_sort_key(node_col: str) -> Column:
        return make_struct(rank=F.xxhash64(F.lit(seed), node_col), node=F.col(node_col))

    min_neighbours = materialize_with_stats(
        edges.groupBy("a").agg(F.min(build_sort_key("b"))["node"].alias("near"))
    )
    return join_lookup(
        min_neighbours, min_neighbours.toDF("near", "far"), "near"
    ).select(
        F.col("a").alias("node"),
        F.least(build_sort_key("near"), build_sort_key("far"))["node"].alias("into"),
    )


def _relabel_nodes(df: DataFrame, merges: DataFrame, node_col: str) -> DataFrame:
    """Replace the nodes in ``node_col`` with their merge targets, leaving unmerged nodes as is."""
    node_mapping = merges.select(
        F.col("node").alias(node_col), F.col("into").alias("merged")
    )
    return (
        join_lookup(df, node_mapping, node_col, "left")
        .withColumn(node_col, F.coalesce("merged", node_col))
        .select(*df.columns)
    )
